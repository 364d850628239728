"""Byte-level BPE encoding and decoding. The encoder uses a trie to reuse shared prefixes."""

from fitloom.llm.bpe.codec import decode_tokens, encode_texts
from fitloom.llm.bpe.vocabulary import BpeVocabulary

__all__ = ["BpeVocabulary", "decode_tokens", "encode_texts"]
