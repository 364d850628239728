r"""Pre-tokenization: split texts into the words that a byte-level tokenizer encodes separately.

The word boundaries match those of the pattern

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Whether a character starts a word depends only on nearby characters, so all boundaries in a chunk
are found by comparing shifted arrays, without creating a Python object per word.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Collection, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitloom.llm.arrow_text import utf8_bytes

_OTHER, _LETTER, _NUMBER, _WHITE = range(4)
# Suffixes that form a single word with a preceding apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
# Arrow treats the four ASCII information separators as whitespace, but Unicode does not.
_SEPARATORS = slice(0x1C, 0x20)
_SURROGATES = slice(0xD800, 0xE000)

# Large texts are processed in chunks of roughly this size, each ending at a word boundary.
_PORTION_BYTES = 2**18
_SAFE_BOUNDARY = re.compile(rb"(?<=[!-~])[ \n]")


class WordSplitter:
    """Splits texts into words, always treating a special token as a single word."""

    def __init__(self, special_tokens: Collection[str]):
        longest_first = sorted(special_tokens, key=len, reverse=True)
        self.special = re.compile(
            ("|".join(map(re.escape, longest_first)) or "(?!)").encode()
        )
        self.kinds = build_character_classes()

    def split(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return the words of all texts in order, and the offsets delimiting each text's words."""
        data, offsets = utf8_bytes(texts)
        special_spans = [
            match.span()
            for start, end in pairwise(offsets.tolist())
            for match in self.special.finditer(data, start, end)
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[offsets] = is_boundary[np.array(special_spans, int)] = True
        for chunk in _chunk_slices(data):
            is_lead_byte = data[chunk] >> 6 != 0b10
            code_points = np.frombuffer(
                str(data[chunk], "utf-8").encode("utf-32-le"), "<u4"
            )
            is_boundary[chunk.start] = True
            is_boundary[chunk][is_lead_byte] = self._word_starts(
                code_points, is_boundary[chunk][is_lead_byte]
            )
        for start, end in special_spans:
            is_boundary[start + 1 : end] = False

        boundaries = np.flatnonzero(is_boundary)
        return _to_string_array(data, boundaries), np.searchsorted(boundaries, offsets)

    def _word_starts(
        self, code_points: np.ndarray, is_segment_start: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the characters that start a word, given those that start a segment."""
        char_classes = self.kinds[code_points]
        is_whitespace = char_classes == _WHITE
        class_changes = char_classes[1:] != char_classes[:-1]
        is_word_start = is_segment_start.copy()
        # A run of one character class forms a word, including an optional leading space.
        is_word_start[1:] |= class_changes & (code_points[:-1] != ord(" "))
        # Split off the last character of a whitespace run that precedes a word.
        is_word_start[:-1] |= class_changes & is_whitespace[:-1] & ~is_segment_start[1:]

        apostrophes = np.flatnonzero(is_word_start & (code_points == ord("'")))
        for suffix in _CONTRACTIONS:
            matches = apostrophes[apostrophes + len(suffix) < len(code_points)]
            for i, letter in enumerate(suffix, 1):
                matches = matches[
                    (code_points[matches + i] == letter)
                    & ~is_segment_start[matches + i]
                ]
            ends = matches + len(suffix) + 1
            is_word_start[matches + 1] = False
            is_word_start[ends[ends < len(code_points)]] = True
        return is_word_start


def build_character_classes() -> np.ndarray:
    """Build a lookup table from code point to class: letter, number, whitespace or other."""
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    data = np.frombuffer(str(code_points, "utf-32-le").encode(), np.uint8)
    characters = _to_string_array(
        data, np.flatnonzero(np.append(data >> 6 != 0b10, True))
    )
    char_classes = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _WHITE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        char_classes[
            code_points[predicate(characters).to_numpy(zero_copy_only=False)]
        ] = char_class
    char_classes[_SEPARATORS] = _OTHER
    return char_classes


def _chunk_slices(data: np.ndarray) -> Iterator[slice]:
    start = 0
    while start < len(data):
        boundary = _SAFE_BOUNDARY.search(data, start + _PORTION_BYTES)
        end = boundary.start() if boundary else len(data)
        yield slice(start, end)
        start = end


def _to_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_string(), len(offsets) - 1, buffers)
