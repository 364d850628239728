"""Verify a small group of near-duplicate candidates by banded alignment."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np

from fitloom.llm.near_duplicates.sketch import (
    OrderMinHash,
    label_occurrences,
    without_repeats,
)

_STRIP_COLUMNS = 1024


def merge_classes(
    texts: list[np.ndarray], classes: Sequence[int], method: OrderMinHash
) -> np.ndarray:
    """Merge the classes of all near duplicates in ``texts``, given as shingle arrays.

    Returns each text's new class, the minimum id of the merged classes. A pair is aligned only if
    its classes still differ and it shares enough shingles, a necessary condition for a match.
    """
    classes = _merge_aligned(texts, np.array(classes), range(len(texts)), method)
    if classes.min() == classes.max():
        return classes
    deduplicated = [without_repeats(shingles) for shingles in texts]
    changed_indices = [
        i for i, shingles in enumerate(texts) if len(deduplicated[i]) < len(shingles)
    ]
    return (
        _merge_aligned(deduplicated, classes, changed_indices, method)
        if changed_indices
        else classes
    )


def _merge_aligned(
    texts: list[np.ndarray],
    classes: np.ndarray,
    query_indices: Sequence[int],
    method: OrderMinHash,
) -> np.ndarray:
    """Merge the classes of matching pairs that have at least one text in ``query_indices``.

    Small classes are processed first, so members of a large class have no candidates left to check.
    """
    lengths = np.array([len(shingles) for shingles in texts])
    starts = lengths.cumsum() - lengths
    labelled = np.concatenate([label_occurrences(shingles) for shingles in texts])
    _, codes, doc_freqs = np.unique(labelled, return_inverse=True, return_counts=True)
    n_shared = np.add.reduceat(doc_freqs[codes] > 1, starts, dtype=np.int64)
    is_candidate = n_shared >= method.matches_needed(lengths)

    class_sizes = Counter(classes.tolist())
    for i in sorted(query_indices, key=lambda idx: class_sizes[classes[idx]]):
        if not is_candidate[i]:
            continue
        is_candidate[i] = False
        if not (is_candidate & (classes != classes[i])).any():
            continue
        in_query = np.zeros(len(doc_freqs), bool)
        in_query[codes[starts[i] : starts[i] + lengths[i]]] = True
        common = np.add.reduceat(in_query[codes], starts, dtype=np.int64)
        min_matches = method.matches_needed(lengths, lengths[i])
        for j in np.flatnonzero(is_candidate & (common >= min_matches)):
            low, high = sorted((classes[i], classes[j]))
            if low != high and has_common_subsequence(
                texts[i], texts[j], min_matches[j], common[j]
            ):
                classes[classes == high] = low
    return classes


def has_common_subsequence(
    first: np.ndarray, second: np.ndarray, min_matches: int, common: int
) -> bool:
    """Return whether at least ``min_matches`` of the ``common`` shared symbols match in order.

    Nearly always all shared symbols match, so the narrower band for that case is tried first.
    """
    rows, columns = first.tolist(), second.tolist()
    min_lengths = dict.fromkeys([int(common), int(min_matches)])
    return any(
        banded_lcs_length(rows, columns, min_length) >= min_matches
        for min_length in min_lengths
    )


def banded_lcs_length(rows: list, columns: list, min_length: int) -> int:
    """Return the longest common subsequence length, or a lower bound if it is below ``min_length``.

    Only the diagonals reachable by an alignment with ``min_length`` matches are computed. Each
    column of that band is stored as an integer bit vector, with a 0 bit at each row where the
    match count increases (Crochemore et al. 2001).
    """
    upper_width = len(columns) - min_length
    width = upper_width + len(rows) - min_length + 1
    band_mask = (1 << width) - 1
    high_bit = 1 << (width - 1)
    bit_vector, prefix_matches = band_mask, 0
    for match_mask in _match_masks(rows, columns, upper_width, width):
        matched_bits = bit_vector & match_mask
        bit_vector = (
            (bit_vector + matched_bits) | (bit_vector ^ matched_bits)
        ) & band_mask
        prefix_matches += not bit_vector & 1
        bit_vector = bit_vector >> 1 | high_bit
    return prefix_matches + width - bit_vector.bit_count()


def _match_masks(
    rows: list, columns: list, upper_width: int, width: int
) -> Iterator[int]:
    """Yield a bitmask of the matching rows for each column, with bit 0 at the top of the band."""
    for start in range(0, len(columns), _STRIP_COLUMNS):
        symbols = columns[start : start + _STRIP_COLUMNS]
        top = start - upper_width
        masks = dict.fromkeys(symbols, 0)
        for bit, symbol in enumerate(
            rows[max(top, 0) : top + width + len(symbols)], max(-top, 0)
        ):
            if symbol in masks:
                masks[symbol] |= 1 << bit
        for shift, symbol in enumerate(symbols):
            yield masks[symbol] >> shift
