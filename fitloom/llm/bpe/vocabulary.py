"""A byte-level BPE vocabulary, loaded from a Hugging Face ``tokenizers`` JSON file."""

from __future__ import annotations

import json
from dataclasses import dataclass
from pathlib import Path

# Bytes stored as the character with the same code point. The rest map to U+0100 onwards.
_PRINTABLE = (*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100))
# Options that would change the encoding and must be disabled.
_MODEL_OPTIONS = (
    "dropout",
    "continuing_subword_prefix",
    "end_of_word_suffix",
    "ignore_merges",
)
_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip")


@dataclass(frozen=True)
class BpeVocabulary:
    """Tokens indexed by rank: the 256 single bytes, then one token per merge, in merge order.

    ``halves`` holds the ranks of the two tokens that each merge joins, and ``ids`` maps each rank
    to its token id in the file. ``special`` tokens are matched verbatim in the text.
    """

    tokens: list[bytes]
    halves: list[tuple[int, int]]
    ids: list[int]
    special: dict[str, int]

    @classmethod
    def load(cls, path: str | Path) -> BpeVocabulary:
        """Load a tokenizer file on the driver. Unsupported tokenizers raise ``ValueError``."""
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        _require_plain_byte_level(config)
        non_printable = [code for code in range(256) if code not in _PRINTABLE]
        byte_symbols = [
            chr(256 + non_printable.index(code) if code in non_printable else code)
            for code in range(256)
        ]
        ranks = {symbol: rank for rank, symbol in enumerate(byte_symbols)}
        tokens = [bytes([code]) for code in range(256)]
        merge_pairs = []
        for merge in config["model"]["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left not in ranks or right not in ranks or left + right in ranks:
                raise ValueError(
                    f"the merge {merge} does not make a new token of earlier ones"
                )
            ranks[left + right] = len(tokens)
            tokens.append(tokens[ranks[left]] + tokens[ranks[right]])
            merge_pairs.append((ranks[left], ranks[right]))
        ids = [config["model"]["vocab"][symbol] for symbol in ranks]
        special_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        return cls(tokens, merge_pairs, ids, special_tokens)

    def bytes_by_id(self) -> list[bytes]:
        """Return the bytes of each token, indexed by token id. Unused ids map to empty bytes."""
        id_to_bytes = dict(zip(self.ids, self.tokens))
        id_to_bytes.update(
            (token_id, text.encode()) for text, token_id in self.special.items()
        )
        return [
            id_to_bytes.get(token_id, b"") for token_id in range(max(id_to_bytes) + 1)
        ]


def _require_plain_byte_level(config: dict) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or pre_tokenizer.get("add_prefix_space")
        or not pre_tokenizer.get("use_regex", True)
        or config.get("normalizer")
        or any(map(config["model"].get, _MODEL_OPTIONS))
        or any(
            token.get(option)
            for token in config["added_tokens"]
            for option in _TOKEN_OPTIONS
        )
    ):
        raise ValueError("only plain byte-level BPE without normalisation is supported")
