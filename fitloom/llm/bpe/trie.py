"""Batch BPE encoding that uses a trie to process each shared prefix once.

Removing the last token of a BPE encoding leaves the encoding of the remaining bytes. A word's
encoding can therefore be recovered by backtracking through the last token of each prefix. That
state depends only on the prefix, so a depth-first traversal propagates it down a trie of the words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

from fitloom.llm.bpe.vocabulary import BpeVocabulary

_N_BYTES = 256
_NO_TOKEN = -1
# Sorting makes words with a common prefix adjacent, so small tries lose almost no prefix sharing.
_WORDS_PER_TRIE = 1024
_PAIR_CACHE_SIZE = 2**17


class TrieNode:
    """A compressed trie node. ``edge`` labels its incoming edge; terminal nodes store ``word``."""

    __slots__ = ("children", "edge", "word")

    def __init__(self, edge: bytes):
        self.edge = edge
        self.children: dict[int, TrieNode] = {}
        self.word: str | None = None

    def insert(self, word: str) -> None:
        """Insert ``word`` below this node, splitting an edge on a partial match."""
        node, suffix = self, word.encode()
        while suffix:
            child = node.children.get(suffix[0])
            if child is None:
                child = node.children[suffix[0]] = TrieNode(suffix)
            elif not suffix.startswith(child.edge):
                match_len = 1
                while (
                    match_len < len(suffix)
                    and suffix[match_len] == child.edge[match_len]
                ):
                    match_len += 1
                split_node = node.children[suffix[0]] = TrieNode(suffix[:match_len])
                child.edge = child.edge[match_len:]
                split_node.children[child.edge[0]] = child
                child = split_node
            node, suffix = child, suffix[len(child.edge) :]
        node.word = word


class TrieEncoder:
    """Encodes words in linear time, with the same result as applying the merges in order."""

    def __init__(self, vocabulary: BpeVocabulary):
        self.ids = vocabulary.ids
        self.lengths = [len(token) for token in vocabulary.tokens]
        self.halves = [None] * _N_BYTES + vocabulary.halves
        self.merged = {
            pair: rank for rank, pair in enumerate(vocabulary.halves, _N_BYTES)
        }
        self.verdicts: dict[int, bool] = {}
        ranks = {vocabulary.tokens[rank]: rank for rank in self._reachable()}
        # Suffix links chain the tokens ending at one position, from the longest to a single byte.
        self.shorter = [
            _longest_suffix_token(token[1:], ranks) for token in vocabulary.tokens
        ]
        prefixes = {token[:end] for token in ranks for end in range(1, len(token) + 1)}
        self.longest = {
            prefix: _longest_suffix_token(prefix, ranks) for prefix in prefixes
        }

    def encode(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        """Yield each word with its token ids. ``words`` must be distinct."""
        for batch in batched(sorted(words), _WORDS_PER_TRIE):
            if len(self.verdicts) > _PAIR_CACHE_SIZE:
                self.verdicts.clear()
            yield from self._walk(batch)

    def _walk(self, words: Iterable[str]) -> Iterator[tuple[str, list[int]]]:
        root = TrieNode(b"")
        for word in words:
            root.insert(word)
        # Entry n is the last token of the first n bytes on the path to the current node.
        last_tokens = [_NO_TOKEN]
        stack = [(root, b"", 0)]
        while stack:
            node, parent_prefix, match_start = stack.pop()
            del last_tokens[len(parent_prefix) + 1 :]
            prefix = parent_prefix + node.edge
            match_start = self._extend(last_tokens, prefix, match_start)
            if node.word is not None:
                yield node.word, self._read_back(last_tokens)
            stack += [(child, prefix, match_start) for child in node.children.values()]

    def _extend(self, last_tokens: list[int], prefix: bytes, match_start: int) -> int:
        """Append the last token for each unprocessed byte position in ``prefix``.

        This is the only token ending at that position that is compatible with the preceding token.
        Returns the updated ``match_start``, the earliest offset at which a token match can begin.
        """
        longest_match = self.longest
        suffix_links = self.shorter
        lengths = self.lengths
        pair_cache, n_tokens = self.verdicts, len(lengths)
        for end in range(len(last_tokens), len(prefix) + 1):
            while (token := longest_match.get(prefix[match_start:end])) is None:
                match_start += 1
            while token >= _N_BYTES and (start := end - lengths[token]):
                pair_key = last_tokens[start] * n_tokens + token
                if (is_compatible := pair_cache.get(pair_key)) is None:
                    is_compatible = pair_cache[pair_key] = self._stay_apart(
                        last_tokens[start], token
                    )
                if is_compatible:
                    break
                token = suffix_links[token]
            last_tokens.append(token)
        return match_start

    def _read_back(self, last_tokens: list[int]) -> list[int]:
        ids, end = [], len(last_tokens) - 1
        while end:
            ids.append(self.ids[last_tokens[end]])
            end -= self.lengths[last_tokens[end]]
        return ids[::-1]

    def _stay_apart(
        self, left: int, right: int, rank_limit: float = float("inf")
    ) -> bool:
        """Check if two tokens are compatible: no merge below ``rank_limit`` crosses their boundary.

        Undoes the merges that built them, in reverse order. Each intermediate pair at the boundary
        must rank after the merge that consumed one of its two tokens.
        """
        while self.merged.get((left, right), rank_limit) >= rank_limit:
            if max(left, right) < _N_BYTES:
                return True
            if left > right:
                rank_limit, left = left, self.halves[left][1]
            else:
                # Merges of equal rank are applied left to right.
                rank_limit = right + 1
                right = self.halves[right][0]
        return False

    def _reachable(self) -> set[int]:
        """Return the ranks of tokens that encode to themselves; earlier merges block the rest."""
        ranks = set(range(_N_BYTES))
        for (left, right), rank in self.merged.items():
            if left in ranks and right in ranks and self._stay_apart(left, right, rank):
                ranks.add(rank)
        return ranks


def _longest_suffix_token(data: bytes, ranks: dict[bytes, int]) -> int:
    """Return the rank of the longest token that is a suffix of ``data``, or ``_NO_TOKEN``."""
    while data and data not in ranks:
        data = data[1:]
    return ranks.get(data, _NO_TOKEN)
