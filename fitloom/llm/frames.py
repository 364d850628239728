"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.sql_text import quoted
from fitloom.operators.joins import Lookup, unique_column_name
from fitloom.session import task_slots
from fitloom.sources.folders import open_output

_SAMPLE_KEY_RANGE = 2**52


def column(name: str) -> Column:
    """Reference a column whose name may contain dots or spaces."""
    return F.col(quoted(name))


def text_or_empty(name: str) -> Column:
    """Return a text column as valid UTF-8, replacing nulls with the empty string."""
    return F.coalesce(F.make_valid_utf8(column(name).cast("string")), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    translated = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        translated
    )


def with_struct_fields(
    df: DataFrame, struct: Column, field_names: Sequence[str]
) -> DataFrame:
    """Evaluate ``struct`` once and add the given fields, replacing columns of the same name."""
    temp_col = unique_column_name(df, "fields")
    fields = {name: F.col(temp_col)[name] for name in field_names}
    return df.withColumn(temp_col, struct).withColumns(fields).drop(temp_col)


def stored(df: DataFrame) -> DataFrame:
    """Materialize ``df`` by writing it to the shared folder and reading it back.

    Unlike a checkpoint, the scan provides accurate size statistics for planning later joins and
    supports column pruning.
    """
    return open_output(df.sparkSession, None).write("rows", df)


def ensure_parallelism(df: DataFrame, id_col: str) -> DataFrame:
    """Repartition across all task slots if few partitions have rows. Use before expensive work."""
    n_slots = task_slots(df.sparkSession)
    partition_ids = df.select(F.spark_partition_id().alias("split"))
    (n_partitions,) = partition_ids.agg(F.approx_count_distinct("split")).first()
    return df if 2 * n_partitions > n_slots else df.repartition(n_slots, column(id_col))


def exclude_ids(docs: DataFrame, ids: DataFrame, id_col: str) -> DataFrame:
    """Drop the documents listed in ``ids``, without shuffling ``docs`` if ``ids`` is small."""
    remaining_docs = Lookup(ids.select(column(id_col)), [id_col]).join(
        docs, "left_anti"
    )
    return remaining_docs.select(*map(column, docs.columns))


def ticket(seed: int, *key_cols: Column | str) -> Column:
    """Hash columns to a deterministic sample key in [0, 1), so task retries pick the same rows."""
    return (
        F.pmod(F.xxhash64(F.lit(seed), *key_cols), F.lit(_SAMPLE_KEY_RANGE))
        / _SAMPLE_KEY_RANGE
    )


def sample_key_bound(size: int, population: int) -> float:
    """Return a high-probability upper bound on the ``size`` smallest of ``population`` keys."""
    return (size + 8 * size**0.5 + 32) / max(population, 1)


def bounded_sample(
    df: DataFrame, size: int, key_cols: Sequence[str], seed: int = 0
) -> DataFrame:
    """Return up to ``size`` rows with the smallest sample keys, without a full sort."""
    sample_key = ticket(seed, *key_cols)
    return (
        df.filter(sample_key < sample_key_bound(size, df.count()))
        .orderBy(sample_key, *key_cols)
        .limit(size)
    )
