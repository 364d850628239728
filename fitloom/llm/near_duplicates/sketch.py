"""Order MinHash (Marçais et al., Bioinformatics 2019) over word shingles.

Each shingle is labelled with its occurrence index. A sketch selects the bottom-k labelled shingles
under one hash function and lists them in text order. Two sketches match only if both texts contain
those shingles with the same occurrence indices and in the same order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.llm.arrow_text import (
    WORD_BYTES,
    combine_hashes,
    hash_ngrams,
    hash_tokens,
    mix64,
)

# Size limit for the rank matrix. Very long texts are ranked a few hash functions at a time.
_MATRIX_CELLS = 2**21


@dataclass(frozen=True)
class OrderMinHash:
    """Order MinHash for finding texts whose shingle sequences meet a ``similarity`` threshold.

    Similarity is matches / (matches + insertions + deletions) in the optimal alignment. It equals
    the Jaccard similarity if nothing was reordered, and is lower otherwise. At 0.8, a four-shingle
    sketch collides with probability about 0.4, so 24 sketches miss one such pair in 200,000.

    Texts are compared both in full and with repeated shingles removed, and either match is enough.
    This detects copies in which a line was repeated or a word changed in every repeat of a passage.
    """

    shingle_words: int = 5
    similarity: float = 0.8
    sketch_shingles: int = 4
    n_sketches: int = 24
    seed: int = 0

    def shingles(self, words: np.ndarray) -> np.ndarray:
        """Return the shingle hashes in order; a text shorter than a shingle forms a single one."""
        return hash_ngrams(
            words.astype(np.uint64), min(self.shingle_words, max(len(words), 1))
        )

    def matches_needed(
        self, lengths: np.ndarray, other_length: int | None = None
    ) -> np.ndarray:
        """Return the minimum matches needed with a text of ``other_length`` (any length if None)."""
        if other_length is None:
            min_matches = lengths * self.similarity
        else:
            min_matches = (
                (lengths + other_length) * self.similarity / (1 + self.similarity)
            )
        return np.ceil(min_matches - 1e-9).astype(np.int64)

    def buckets(self, texts: list[np.ndarray]) -> list[np.ndarray]:
        """Return the distinct sketches of each text's full and deduplicated shingle sequences."""
        bucket_keys = list(self.sketches(texts))
        deduplicated = enumerate(map(without_repeats, texts))
        changed = {
            i: shingles for i, shingles in deduplicated if len(shingles) < len(texts[i])
        }
        for i, extra_keys in zip(changed, self.sketches(list(changed.values()))):
            bucket_keys[i] = np.union1d(bucket_keys[i], extra_keys)
        return bucket_keys

    def sketches(self, texts: list[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the sketch hashes for each shingle array, or an empty array if it is empty."""
        sketch_ids = np.arange(self.n_sketches, dtype=np.uint64)
        # Multiplying by an odd number permutes the 32-bit integers.
        factors = (
            combine_hashes([sketch_ids, np.full_like(sketch_ids, self.seed)]).astype(
                np.uint32
            )
            | 1
        )
        for shingles in texts:
            if not len(shingles):
                yield np.empty(0, np.int64)
                continue
            labelled = label_occurrences(shingles).astype(np.uint32)
            chunk_size = max(1, _MATRIX_CELLS // len(shingles))
            chunks = (
                factors[i : i + chunk_size, None]
                for i in range(0, len(factors), chunk_size)
            )
            bottom_k = [
                _bottom_k_indices(chunk * labelled, self.sketch_shingles)
                for chunk in chunks
            ]
            positions = np.sort(np.concatenate(bottom_k, axis=1), axis=0)
            yield combine_hashes([sketch_ids, *shingles[positions]]).view(np.int64)


def word_hashes(texts: pa.Array) -> list[np.ndarray]:
    """Return the 64-bit word hashes of each text, ignoring case and ASCII punctuation."""
    hashes, offsets = hash_tokens(pc.utf8_lower(texts), WORD_BYTES)
    return np.split(hashes, offsets[1:-1])


def label_occurrences(shingles: np.ndarray) -> np.ndarray:
    """Make a text's shingles unique by mixing the occurrence index into each hash."""
    order = np.argsort(shingles)
    sorted_shingles = shingles[order]
    is_repeat = sorted_shingles[1:] == sorted_shingles[:-1]
    if not is_repeat.any():
        return shingles
    repeat_positions = np.sort(
        order[np.append(is_repeat, False) | np.append(False, is_repeat)]
    )
    repeat_positions = repeat_positions[
        np.argsort(shingles[repeat_positions], kind="stable")
    ]
    values = shingles[repeat_positions]
    occurrence_indices = np.arange(len(values)) - np.searchsorted(values, values)
    labelled = shingles.copy()
    labelled[repeat_positions] += mix64(occurrence_indices.astype(np.uint64))
    return labelled


def without_repeats(shingles: np.ndarray) -> np.ndarray:
    """Deduplicate shingles, keeping first occurrences (those that labelling leaves unchanged)."""
    return shingles[label_occurrences(shingles) == shingles]


def _bottom_k_indices(ranks: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` smallest entries in each row, one output column per row."""
    positions = []
    for _ in range(min(k, ranks.shape[1])):
        positions.append(ranks.argmin(axis=1))
        ranks[np.arange(len(ranks)), positions[-1]] = 2**32 - 1
    return np.array(positions)
