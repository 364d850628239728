"""Distributed aggregation over feature matrices.

Every fit in this package follows one pattern: tasks reduce their rows to a small summary (sums, a
gradient, weights), the summaries are tree-reduced, and only the merged result leaves the cluster.
A summary consists of NumPy arrays, numbers, tuples, lists and dicts.

An iterative fit is a generator that yields an ``AggregationPass`` and receives its merged summary.
This lets ``combine_fits`` run many fits, such as a whole parameter grid, with one scan per step.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Generator, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby, pairwise
from operator import itemgetter
from typing import Any, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import ArrayType, BinaryType, DoubleType, StructType

from fitloom.functions.sql_text import quoted
from fitloom.functions.values import ColumnLike, as_column
from fitloom.session import (
    cached,
    get_num_partitions,
    get_shuffle_partitions,
    task_slots,
    unless_set,
)

T = TypeVar("T")
Block = dict[str, np.ndarray]

BLOCK_ROWS = 32_768
# Size limit per block, so blocks of wide vectors hold fewer rows.
BLOCK_BYTES = 32 * 2**20
# Column that identifies each row's shard in a block of concatenated shards.
SHARD = "_shard"
_FEWEST_BUNDLES, _SHARDS_PER_BUNDLE = 12, 16
# Must be a power of two, so multi-stage and single-stage merges pair the same summaries.
_MERGE_FAN_IN = 16
# If a fit's passes would send the driver more than this, summaries are merged on the executors.
_DRIVER_BYTES = 2**18
_TILE_ROWS, _TILE_NUMBERS = 256, 2**16
# Each cached block is one row: these metadata columns, then one pickled array per data column.
_METADATA_COLUMNS = ("_bundle", "_layer", "_rows")
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20
# Spark prunes cached data only in whole batches. With one block per batch, a pass deserializes
# only its own layer; otherwise an epoch would deserialize all rows once per layer.
_CACHED_ROWS_SETTING = "spark.sql.inMemoryColumnarStorage.batchSize"
_SUMMARY_SCHEMA = StructType().add("summary", BinaryType())


def add(left: Sequence, right: Sequence) -> tuple:
    """Merge two tuples of partial sums by adding them element-wise."""
    return tuple(a + b for a, b in zip(left, right, strict=True))


class JavaFunction(NamedTuple):
    """A registered UDF that takes one struct with schema ``fields``; ``read`` parses its result."""

    name: str
    fields: str
    read: Callable[[Any], Any]


class AggregationPass(NamedTuple):
    """A single scan, defined by functions that summarize a block and merge two summaries.

    If ``layer`` is set, only that layer's blocks are scanned, about one per shard. Blocks from the
    same bundle of shards are concatenated into one block and indexed by ``SHARD``. If ``columns``
    is set, only those columns and ``id`` are read. If ``via`` is set, a scan of cached blocks
    delegates to that UDF, and ``summarize`` only builds its argument.
    """

    summarize: Callable[[Block], Any]
    merge: Callable[[Any, Any], Any] = add
    layer: int | None = None
    columns: Sequence[str] | None = None
    via: JavaFunction | None = None


Fit = Generator[AggregationPass, Any, T]


class Sharding(NamedTuple):
    """Random sharding settings: about ``rows`` rows per shard, up to ``per_round`` shards per pass."""

    rows: int = 4_096
    per_round: int = 1_024


@dataclass(frozen=True)
class RowBlocks:
    """Rows cached as NumPy blocks of bounded size, in ``depth`` layers across ``partitions``."""

    frame: DataFrame
    n_rows: int
    partitions: int
    depth: int

    def aggregate(self, step: AggregationPass, merge_on_executors: bool = False) -> Any:
        """Run one pass and return its merged summary, or None if there are no rows.

        The final merge runs on the driver to save a stage, unless ``merge_on_executors`` is set
        because the summaries are large.
        """
        blocks_df = (
            self.frame
            if step.layer is None
            else self.frame.filter(f"_layer = {step.layer}")
        )
        if step.columns is not None:
            blocks_df = blocks_df.select(
                *_METADATA_COLUMNS, *map(quoted, sorted({"id", *step.columns}))
            )
        with _summaries_per_task(blocks_df, step) as summaries_df:
            return _tree_reduce(
                summaries_df, self.partitions, step.merge, merge_on_executors
            )

    def run(self, fit: Fit[T]) -> T:
        """Execute each pass that ``fit`` yields and return its final result."""
        summary, merge_on_executors = None, False
        while True:
            try:
                step = fit.send(summary)
            except StopIteration as stop:
                return stop.value
            summary = self.aggregate(step, merge_on_executors)
            fan_in = min(self.partitions, _MERGE_FAN_IN)
            merge_on_executors = (
                merge_on_executors
                or fan_in * len(pickle.dumps(summary)) > _DRIVER_BYTES
            )

    @property
    def lanes(self) -> int:
        """Number of concurrent passes needed to saturate the cluster, even while one is merging."""
        return math.ceil(2 * task_slots(self.frame.sparkSession) / self.partitions)

    def run_side_by_side(self, fits: Sequence[Fit[T]]) -> list[T]:
        """Run the fits concurrently, each with its own passes."""
        wrap_target = inheritable_thread_target(self.frame.sparkSession)
        with ThreadPoolExecutor(max(len(fits), 1)) as pool:
            futures = [pool.submit(wrap_target(self.run), fit) for fit in fits]
            return [future.result() for future in futures]


def row_blocks(
    df: DataFrame, id_col: str, **columns: ColumnLike
) -> AbstractContextManager[RowBlocks]:
    """Cache an integer ``id`` and ``columns`` (non-null numbers or vectors) as blocks during a fit.

    Existing partitioning is preserved. The input is shuffled only if it has too few partitions to
    keep the cluster busy.
    """
    partitions = get_num_partitions(df)
    slots = task_slots(df.sparkSession)
    if 2 * partitions <= slots:
        df = df.repartition(slots, id_col).sortWithinPartitions(id_col)
        partitions = slots
    rows = _select_block_columns(df, id_col, columns).withColumn(SHARD, F.lit(0))
    return _cached_blocks(rows, partitions, BLOCK_ROWS, depth=1, bundles=[0])


def shuffled_blocks(
    df: DataFrame, id_col: str, sharding: Sharding = Sharding(), **columns: ColumnLike
) -> AbstractContextManager[RowBlocks]:
    """Cache blocks like ``row_blocks``, after one shuffle that shards and sorts rows by id hash.

    Every block is then a random shard, as mini-batch training requires, and even a long fit is
    bit-for-bit reproducible regardless of input partitioning or cluster size.
    """
    n_rows = df.count()
    n_shards = min(max(math.ceil(n_rows / sharding.rows), 1), sharding.per_round)
    mean_shard_rows = n_rows / n_shards
    depth = max(math.ceil(mean_shard_rows / sharding.rows), 1)
    # Four standard deviations of headroom keep shards from ending in a tiny trailing block.
    max_shard_rows = mean_shard_rows + 4 * math.sqrt(mean_shard_rows) + 1
    n_bundles, bundles_per_task = _plan_bundles(n_shards, task_slots(df.sparkSession))
    partitions = math.ceil(n_bundles / bundles_per_task)
    rows = (
        _select_block_columns(df, id_col, columns)
        .withColumn(SHARD, F.pmod(F.hash("id"), F.lit(n_shards)))
        .repartitionById(
            partitions,
            F.expr(f"int({SHARD} * {n_bundles}L div {n_shards * bundles_per_task})"),
        )
        .sortWithinPartitions(SHARD, F.xxhash64("id"))
    )
    bundles = [shard * n_bundles // n_shards for shard in range(n_shards)]
    return _cached_blocks(
        rows, partitions, math.ceil(max_shard_rows / depth), depth, bundles
    )


def aggregate_once(df: DataFrame, step: AggregationPass) -> Any:
    """Run a single pass over ``df`` without caching. Return None if it has no rows."""
    summaries_df = df.mapInArrow(
        partial(_summarize_batches, step.summarize, step.merge), _SUMMARY_SCHEMA
    )
    n_reducers = math.ceil(get_shuffle_partitions(df.sparkSession) / _MERGE_FAN_IN)
    return _tree_reduce(
        _merge_into_partitions(summaries_df, n_reducers, step.merge),
        n_reducers,
        step.merge,
    )


def combine_fits(
    fits: Iterable[Fit[T]],
    summarize_all: Callable | None = None,
    java_udf: JavaFunction | None = None,
) -> Fit[list[T]]:
    """Combine several fits into one, sharing each pass among those still active.

    ``summarize_all`` takes their summarizers and a block, as an optional faster alternative to
    calling each in turn. If ``java_udf`` is set, ``summarize_all`` builds that UDF's argument, and
    the UDF returns one summary per fit.
    """
    active_fits = dict(enumerate(fits))
    results: list[Any] = [None] * len(active_fits)
    summaries: Sequence = [None] * len(active_fits)
    while True:
        steps = []
        for (index, fit), summary in zip(list(active_fits.items()), summaries):
            try:
                steps.append(fit.send(summary))
            except StopIteration as stop:
                results[index] = stop.value
                del active_fits[index]
        if not steps:
            return results
        summarizers, merges, layers, columns, _ = zip(*steps)
        if len(set(layers)) > 1:
            raise ValueError("fits that share a pass must scan the same blocks")
        summaries = yield AggregationPass(
            partial(summarize_all or _summarize_each, summarizers),
            partial(_merge_each, merges),
            layers[0],
            None if None in columns else sorted(set().union(*columns)),
            java_udf,
        )


def shard_bounds(block: Block) -> list[tuple[int, int]]:
    """Return the ``(start, stop)`` row offsets of each shard in a block."""
    starts = np.flatnonzero(np.diff(block.get(SHARD, [0]))) + 1
    return list(pairwise([0, *starts.tolist(), len(block["id"])]))


def map_vectors(
    vectors: ColumnLike, function: Callable[[np.ndarray], np.ndarray]
) -> Column:
    """Apply a matrix-to-matrix ``function`` to a column of non-null vectors, one row per vector.

    Input is padded so the function always receives tiles of the same shape. Matrix libraries round
    differently on partial tiles, which would give different results for identical vectors.
    """

    def apply_tiled(column: pa.Array) -> pa.Array:
        if not len(column):
            return pa.array([], pa.list_(pa.float64()))
        matrix = to_numpy(column)
        padded = np.pad(matrix, ((0, -len(matrix) % _TILE_ROWS), (0, 0)), mode="edge")
        tiles = np.split(padded, len(padded) // _TILE_ROWS)
        return to_vectors(
            np.concatenate([function(tile) for tile in tiles])[: len(matrix)]
        )

    return F.arrow_udf(apply_tiled, ArrayType(DoubleType()))(vectors)


def row_tiles(n_rows: int, width: int) -> Iterator[slice]:
    """Return row slices sized so that a tile with ``width`` columns fits in the CPU cache."""
    tile_rows = max(_TILE_NUMBERS // max(width, 1), _TILE_ROWS)
    return (slice(start, start + tile_rows) for start in range(0, n_rows, tile_rows))


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column to a 1-D array of numbers or a 2-D matrix of vectors."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if not pa.types.is_list(column.type):
        return column.to_numpy(zero_copy_only=False)
    widths = np.diff(column.offsets.to_numpy())
    if column.null_count or widths.min() != widths.max():
        raise ValueError("vectors must be non-null and of one length")
    return (
        column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), widths[0])
    )


def to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow column with one vector per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(
        offsets, matrix.astype(np.float64, copy=False).ravel()
    )


def rebatch(size: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``size`` rows, capped at roughly ``BLOCK_BYTES`` each."""
    buffered: list[pa.RecordBatch] = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        size = min(size, math.ceil(BLOCK_BYTES / max(table[:1].nbytes, 1)))
        while len(table) >= size:
            yield table[:size]
            table = table[size:]
        buffered = table.to_batches() if len(table) else []
    if buffered:
        yield pa.Table.from_batches(buffered)


def _to_block(rows: pa.RecordBatch | pa.Table) -> Block:
    return {name: to_numpy(rows[name]) for name in rows.column_names}


def _select_block_columns(
    df: DataFrame, id_col: str, columns: Mapping[str, ColumnLike]
) -> DataFrame:
    columns_by_alias = {"id": id_col, **columns}
    return df.select(
        *(as_column(column).alias(name) for name, column in columns_by_alias.items())
    )


def _plan_bundles(n_shards: int, slots: int) -> tuple[int, int]:
    """Return the bundle count, which is independent of cluster size, and the bundles per task.

    Every task emits a summary, so this uses the fewest tasks that fill the slots evenly. The number
    of bundles per task is a power of two, which preserves the pairwise merge order.
    """
    n_bundles = min(n_shards, _FEWEST_BUNDLES)
    bundles_per_task = 1
    while n_shards > n_bundles * _SHARDS_PER_BUNDLE:
        n_bundles *= 2
    while (
        n_bundles % (2 * bundles_per_task * slots) == 0
        or n_bundles >= 8 * bundles_per_task * slots
    ):
        bundles_per_task *= 2
    return n_bundles, bundles_per_task


@contextmanager
def _cached_blocks(
    rows: DataFrame, partitions: int, size: int, depth: int, bundles: Sequence[int]
) -> Iterator[RowBlocks]:
    array_fields = [f"{quoted(name)} binary" for name in rows.columns if name != SHARD]
    schema = ", ".join([f"{name} long" for name in _METADATA_COLUMNS] + array_fields)
    blocks_df = rows.mapInArrow(
        partial(_serialize_blocks, size, depth, bundles), schema
    )
    with _limit_arrow_batch_size(rows.sparkSession), ExitStack() as stack:
        with unless_set(rows.sparkSession, _CACHED_ROWS_SETTING, 1):
            stack.enter_context(cached(blocks_df))
            n_rows, max_layer = blocks_df.agg(F.sum("_rows"), F.max("_layer")).first()
        yield RowBlocks(blocks_df, n_rows or 0, partitions, (max_layer or 0) + 1)


def _limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Cap Arrow batches at roughly one block, unless the session already sets a byte limit.

    Each block is a single row, so the usual row limit would not stop a whole partition from being
    sent to Python at once.
    """
    return unless_set(spark, _BATCH_SETTING, _BATCH_BYTES)


def _serialize_blocks(
    size: int, depth: int, bundles: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for shard, shard_batches in groupby(_split_by_shard(batches), itemgetter(0)):
        for block_index, table in enumerate(
            rebatch(size, map(itemgetter(1), shard_batches))
        ):
            row = dict(
                zip(
                    _METADATA_COLUMNS, (bundles[shard], block_index % depth, len(table))
                )
            )
            for name, array in _to_block(table).items():
                row[name] = pickle.dumps(array, pickle.HIGHEST_PROTOCOL)
            yield pa.RecordBatch.from_pylist([row])


def _split_by_shard(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for batch in batches:
        shards, starts = np.unique(batch[SHARD].to_numpy(), return_index=True)
        for shard, (start, stop) in zip(shards, pairwise([*starts, len(batch)])):
            yield shard, batch[start:stop].drop_columns(SHARD)


def _unpickle_column(batches: Iterator[pa.RecordBatch], name: str) -> Iterator:
    return (
        pickle.loads(value.as_buffer()) for batch in batches for value in batch[name]
    )


def _merge_pairwise(merge: Callable, summaries: Iterable) -> Any:
    """Merge adjacent summaries in binary tree order. Return None if there are none."""
    stack = []
    for count, summary in enumerate(summaries, 1):
        while count % 2 == 0:
            summary = merge(stack.pop(), summary)
            count = count // 2
        stack.append(summary)
    return (
        reduce(lambda right, left: merge(left, right), reversed(stack))
        if stack
        else None
    )


def _merge_and_serialize(
    merge: Callable, summaries: Iterator
) -> Iterator[pa.RecordBatch]:
    merged = _merge_pairwise(merge, summaries)
    if merged is not None:
        yield pa.record_batch(
            {"summary": [pickle.dumps(merged, pickle.HIGHEST_PROTOCOL)]}
        )


@contextmanager
def _summaries_per_task(
    packed: DataFrame, step: AggregationPass
) -> Iterator[DataFrame]:
    if not step.via:
        yield packed.mapInArrow(partial(_summarize_packed, step), _SUMMARY_SCHEMA)
        return
    fields = StructType.fromDDL(step.via.fields)
    schema = StructType().add("_bundle", "long").add("argument", fields)
    # Broadcast explicitly: in a closure, each pass's models would stay on disk until GC runs.
    prepare = packed.sparkSession.sparkContext.broadcast(step.summarize)
    try:
        build_arguments = partial(
            _prepare_arguments, prepare, step.layer, to_arrow_type(fields)
        )
        result_expr = F.call_udf(step.via.name, "argument").alias("result")
        results_df = packed.mapInArrow(build_arguments, schema).select(
            "_bundle", result_expr
        )
        yield results_df.mapInArrow(
            partial(_merge_results, step.via.read, step.merge), _SUMMARY_SCHEMA
        )
    finally:
        prepare.destroy()


def _summarize_packed(step: AggregationPass, batches: Iterator) -> Iterator:
    blocks = _scan_blocks(step.layer, batches)
    yield from _merge_by_bundle(
        step.merge, ((bundle_id, step.summarize(block)) for bundle_id, block in blocks)
    )


def _prepare_arguments(
    prepare: Broadcast, layer: int | None, fields: pa.DataType, batches: Iterator
) -> Iterator:
    for bundle_id, block in _scan_blocks(layer, batches):
        argument = pa.array([prepare.value(block)], fields)
        yield pa.record_batch({"_bundle": [bundle_id], "argument": argument})


def _merge_results(read: Callable, merge: Callable, batches: Iterator) -> Iterator:
    rows = (row for batch in batches for row in batch.to_pylist())
    yield from _merge_by_bundle(
        merge, ((row["_bundle"], read(row["result"])) for row in rows)
    )


def _merge_by_bundle(merge: Callable, summaries: Iterator[tuple[int, Any]]) -> Iterator:
    bundles = groupby(summaries, itemgetter(0))
    return _merge_and_serialize(
        merge,
        (_merge_pairwise(merge, map(itemgetter(1), group)) for _, group in bundles),
    )


def _scan_blocks(
    layer: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, Block]]:
    """Yield ``(bundle_id, block)`` pairs, concatenating each bundle's blocks if ``layer`` is set."""
    for bundle_id, group in groupby(_deserialize_blocks(batches), itemgetter(0)):
        blocks = map(itemgetter(1), group)
        yield from (
            (bundle_id, block)
            for block in (blocks if layer is None else _concat_blocks(blocks))
        )


def _deserialize_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, Block]]:
    for batch in batches:
        data_cols = batch.column_names[len(_METADATA_COLUMNS) :]
        for i, bundle_id in enumerate(batch["_bundle"].to_pylist()):
            yield bundle_id, {
                name: pickle.loads(batch[name][i].as_buffer()) for name in data_cols
            }


def _concat_blocks(blocks: Iterator[Block]) -> Iterator[Block]:
    """Concatenate blocks into chunks of about ``BLOCK_BYTES``, indexing each source in ``SHARD``."""
    while True:
        buffered, n_bytes = [], 0
        while n_bytes < BLOCK_BYTES and (block := next(blocks, None)):
            buffered.append({**block, SHARD: np.full(len(block["id"]), len(buffered))})
            n_bytes += sum(column.nbytes for column in block.values())
        if not buffered:
            return
        yield {
            name: np.concatenate([block[name] for block in buffered])
            for name in buffered[0]
        }


def _summarize_batches(
    summarize: Callable, merge: Callable, batches: Iterator
) -> Iterator:
    yield from _merge_and_serialize(
        merge, (summarize(_to_block(batch)) for batch in batches if len(batch))
    )


def _merge_summaries(merge: Callable, batches: Iterator) -> Iterator:
    yield from _merge_and_serialize(merge, _unpickle_column(batches, "summary"))


def _merge_into_partitions(
    summaries_df: DataFrame, partitions: int, merge: Callable
) -> DataFrame:
    """Merge summaries in source partition order, so floating-point rounding is deterministic."""
    tagged_df = summaries_df.withColumn("source", F.spark_partition_id())
    target_partition = F.expr(f"int(source div {_MERGE_FAN_IN})")
    repartitioned_df = tagged_df.repartitionById(
        partitions, target_partition
    ).sortWithinPartitions("source")
    return repartitioned_df.mapInArrow(
        partial(_merge_summaries, merge), _SUMMARY_SCHEMA
    )


def _tree_reduce(
    summaries_df: DataFrame,
    partitions: int,
    merge: Callable,
    merge_on_executors: bool = False,
) -> Any:
    while partitions > (1 if merge_on_executors else _MERGE_FAN_IN):
        partitions = math.ceil(partitions / _MERGE_FAN_IN)
        summaries_df = _merge_into_partitions(summaries_df, partitions, merge)
    return _merge_pairwise(
        merge, _unpickle_column(summaries_df.toArrow().to_batches(), "summary")
    )


def _summarize_each(summarizers: Sequence[Callable], block: Block) -> list:
    return [summarize(block) for summarize in summarizers]


def _merge_each(merges: Sequence[Callable], left: Sequence, right: Sequence) -> list:
    return [merge(a, b) for merge, a, b in zip(merges, left, right, strict=True)]
