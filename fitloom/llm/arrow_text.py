"""Utilities for running NumPy kernels over a text column in size-limited chunks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from fitloom.llm.frames import text_or_empty, with_struct_fields

CHUNK_BYTES = 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20

# Takes the chunks of one task and yields, for each, one sequence of values per result column.
Kernel = Callable[[Iterator[pa.Array]], Iterable[Sequence]]

# Lookup table of word bytes: ASCII letters and digits, and every byte of a non-ASCII character.
WORD_BYTES = np.array(
    [code > 127 or chr(code).isalnum() for code in range(256)], np.uint8
)


def with_kernel_columns(
    docs: DataFrame,
    text_col: str,
    kernel: Kernel,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Append the columns that ``kernel`` computes from each full text, treating null as empty.

    Only the text column is sent to Python, and there is no shuffle. If the session has no byte
    limit for Arrow batches, this sets it to 4 MB, as executors hold several copies of each batch.
    """
    if docs.sparkSession.conf.get(_BATCH_SETTING, None) is None:
        docs.sparkSession.conf.set(_BATCH_SETTING, _BATCH_BYTES)
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def run_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for columns in kernel(
            chunk
            for batch in batches
            for chunk in split_into_chunks(batch, chunk_bytes)
        ):
            arrays = [
                pa.array(values, field.type) for values, field in zip(columns, fields)
            ]
            yield pa.StructArray.from_arrays(arrays, fields=fields)
            # Workers are reused across tasks, and Arrow would otherwise retain its peak allocation.
            pa.default_memory_pool().release_unused()

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it twice.
    kernel_udf = F.arrow_udf(run_kernel, return_type).asNondeterministic()
    return with_struct_fields(
        docs, kernel_udf(text_or_empty(text_col)), return_type.names
    )


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model with its class pickled by value, to be loaded once per Python worker."""

    class PickleByValue:
        def __reduce__(self):
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(PickleByValue())


def split_into_chunks(
    texts: pa.Array, chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.Array]:
    """Split a batch at row boundaries into chunks of about ``chunk_bytes`` bytes."""
    _, offsets = utf8_bytes(texts)
    chunk_starts = np.unique(offsets[:-1] // chunk_bytes, return_index=True)[1].tolist()
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(texts)]):
        yield texts[start:end]


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the concatenated bytes, and the offsets delimiting each text."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_tokens(
    texts: pa.Array, byte_class_table: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Tokenize texts into runs of the same byte class and hash each token, skipping class 0.

    Returns the 64-bit hashes in text order, and the offsets delimiting each text's hashes.
    """
    data, offsets = utf8_bytes(texts)
    byte_classes = byte_class_table[data]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = byte_classes[1:] != byte_classes[:-1]
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    is_token = byte_classes[boundaries[:-1]] > 0

    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    runs = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    tokens = runs.filter(pa.array(is_token)).dictionary_encode()
    unique_tokens = tokens.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, unique_tokens), np.uint64, len(unique_tokens)
    )
    return hashes[tokens.indices.to_numpy()], np.searchsorted(
        boundaries[:-1][is_token], offsets
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def combine_hashes(hash_arrays: Sequence[np.ndarray]) -> np.ndarray:
    """Combine equal-length hash arrays element-wise. The result depends on their order."""
    combined = np.full(len(hash_arrays[0]), len(hash_arrays), np.uint64)
    for hashes in hash_arrays:
        combined *= 0x9E3779B97F4A7C15
        combined += hashes
    return mix64(combined)


def hash_ngrams(token_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash each n-gram of ``n`` consecutive tokens."""
    n_ngrams = max(len(token_hashes) - n + 1, 0)
    return combine_hashes(
        [token_hashes[offset : offset + n_ngrams] for offset in range(n)]
    )
