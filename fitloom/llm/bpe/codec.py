"""Encode a text column to token ids and decode it back, without a shuffle."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fitloom.llm.arrow_text import (
    split_into_chunks,
    share,
    utf8_bytes,
    with_kernel_columns,
)
from fitloom.llm.bpe.trie import TrieEncoder
from fitloom.llm.bpe.vocabulary import BpeVocabulary
from fitloom.llm.bpe.words import WordSplitter
from fitloom.llm.frames import column

# Larger chunks contain more words, which increases prefix sharing.
_CHUNK_BYTES = 2 * 2**20
# A worker resets its cache of words and their token ids once it exceeds this many bytes.
_MEMORY_BYTES = 40 * 2**20
_WORD_CACHE_SCHEMA = pa.schema({"word": pa.large_string(), "ids": pa.large_binary()})


def encode_texts(
    docs: DataFrame,
    vocabulary: BpeVocabulary,
    packed: bool = False,
    round_trip: bool = False,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text and append ``token_ids`` and ``n_tokens``, treating null as empty.

    The ids are an array or, with ``packed``, a binary of little-endian 32-bit integers, the format
    training code reads. ``round_trip`` also decodes them into ``decoded`` in the same pass.
    All rows are kept, and existing columns with these names are overwritten.
    """
    broadcast_codec = share(
        docs.sparkSession, (Encoder(vocabulary), Decoder(vocabulary))
    )

    def kernel(chunks: Iterator[pa.Array]):
        encoder, decoder = broadcast_codec.value
        for texts in chunks:
            packed_ids = encoder.encode(texts)
            ids = _unpack_ids(packed_ids)
            columns = [packed_ids if packed else ids, np.diff(ids.offsets)]
            yield [*columns, decoder.decode(ids)] if round_trip else columns

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens long"
    if round_trip:
        schema += ", decoded string"
    return with_kernel_columns(docs, text_col, kernel, schema, _CHUNK_BYTES)


def decode_tokens(
    rows: DataFrame, vocabulary: BpeVocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids (array or packed binary) into ``decoded``, including special tokens.

    Null and unknown ids are skipped, a null list decodes to an empty string, and invalid UTF-8
    bytes become U+FFFD. An existing ``decoded`` column is overwritten.
    """
    broadcast_decoder = share(rows.sparkSession, Decoder(vocabulary))

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            id_chunks = (
                [batch]
                if pa.types.is_nested(batch.type)
                else map(_unpack_ids, split_into_chunks(batch))
            )
            yield from map(broadcast_decoder.value.decode, id_chunks)

    return rows.withColumn("decoded", F.arrow_udf(decode, "string")(column(ids_col)))


class Encoder:
    """Encodes texts with a word cache, using the trie only for cache misses."""

    def __init__(self, vocabulary: BpeVocabulary):
        self.trie = TrieEncoder(vocabulary)
        self.special = {
            text: _pack_ids([token_id]) for text, token_id in vocabulary.special.items()
        }
        self.splitter = WordSplitter(self.special)
        self.known = _encodings_to_table(self.special)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text."""
        words, text_starts = self.splitter.split(texts)
        words = words.dictionary_encode()
        data, word_starts = utf8_bytes(
            self._encodings(words.dictionary).take(words.indices)
        )
        offsets = word_starts[text_starts]
        buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
        return pa.Array.from_buffers(pa.large_binary(), len(texts), buffers)

    def _encodings(self, unique_words: pa.Array) -> pa.Array:
        """Return each word's packed ids. Caching them in Arrow takes a third of a dict's memory."""
        if self.known.nbytes > _MEMORY_BYTES:
            self.known = _encodings_to_table(self.special)
        cache_hits = self.known.filter(pc.is_in(self.known["word"], unique_words))
        cache_misses = unique_words.filter(
            pc.invert(pc.is_in(unique_words, cache_hits["word"]))
        )
        new_entries = _encodings_to_table(
            {
                word: _pack_ids(ids)
                for word, ids in self.trie.encode(cache_misses.to_pylist())
            }
        )
        self.known = pa.concat_tables([self.known, new_entries])
        encodings = pa.concat_tables([cache_hits, new_entries])
        return (
            encodings["ids"]
            .combine_chunks()
            .take(pc.index_in(unique_words, encodings["word"]))
        )


class Decoder:
    """Decodes token ids with a vectorized id-to-bytes lookup."""

    def __init__(self, vocabulary: BpeVocabulary):
        bytes_by_id = vocabulary.bytes_by_id()
        self.unknown = len(bytes_by_id)
        self.table = pa.array([*bytes_by_id, b""], pa.large_binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to a string."""
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < self.unknown), ids, self.unknown)
        data, token_starts = utf8_bytes(self.table.take(ids))
        ends = token_starts[
            np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        ].tolist()
        spans = zip([0, *ends], ends)
        return pa.array(
            [str(data[start:end], "utf-8", "replace") for start, end in spans],
            pa.string(),
        )


def _encodings_to_table(encodings: dict[str, bytes]) -> pa.Table:
    return pa.table(
        [list(encodings), list(encodings.values())], schema=_WORD_CACHE_SCHEMA
    )


def _pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def _unpack_ids(packed: pa.Array) -> pa.ListArray:
    data, offsets = utf8_bytes(packed)
    if (offsets % 4).any():
        raise ValueError("packed token ids take four bytes each")
    return pa.ListArray.from_arrays(
        pa.array(offsets // 4, pa.int32()), data.view("<i4")
    )
