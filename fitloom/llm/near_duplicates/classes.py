"""Group a corpus into equivalence classes of exact and near duplicates."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fitloom.llm.arrow_text import with_kernel_columns
from fitloom.llm.frames import column, stored, exclude_ids
from fitloom.llm.near_duplicates import groups
from fitloom.llm.near_duplicates.alignment import merge_classes
from fitloom.llm.near_duplicates.components import connected_components, relabel
from fitloom.llm.near_duplicates.overlap import find_overlap_candidates
from fitloom.llm.near_duplicates.sketch import OrderMinHash, word_hashes
from fitloom.operators.joins import Lookup, unique_column_name


def duplicate_classes(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the ``class_id`` and row count, ``n_rows``, for each integer document id.

    A class is a connected component of near duplicates, identified by its minimum id. Texts
    shorter than a shingle match only if their words are equal, and texts without words only if
    they are identical, with null treated as empty. Rows that share an id count as one document.
    Rows with a null id are excluded, and other columns are ignored.
    """
    texts = docs.select(
        column(id_col).cast("long").alias("id"), column(text_col).alias("text")
    )
    texts = texts.dropna(subset="id")
    fingerprints = stored(_compute_fingerprints(texts, method))
    representatives, exact_edges = _find_exact_duplicates(fingerprints)

    members = stored(
        groups.bucket_members(
            fingerprints.join(representatives, ["digest", "id"], "left_semi")
        )
    )
    candidates = Lookup(members.select("id").distinct(), ["id"]).join(
        texts, "left_semi"
    )
    words = stored(_encode_words(candidates))
    edges = _find_duplicate_edges(
        groups.build_initial_groups(members).withColumn("class", F.col("id")),
        words,
        method,
    )
    roots = connected_components(edges.union(exact_edges))

    id_counts = fingerprints.groupBy("id").agg(F.count("*").alias("n_rows"))
    classes = relabel(id_counts.withColumn("class", F.col("id")), roots, "class")
    hot_members = members.filter("crowded").select(
        "bucket", "id", "weight", F.col("id").alias("class")
    )
    if not hot_members.isEmpty():
        remaining_edges = _find_remaining_edges(
            stored(relabel(hot_members, roots, "class")), words, method
        )
        classes = relabel(classes, connected_components(remaining_edges), "class")
    return classes.select(
        F.col("id").alias(id_col), F.col("class").alias("class_id"), "n_rows"
    )


def drop_near_duplicates(
    docs: DataFrame,
    method: OrderMinHash = OrderMinHash(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep the row with the minimum id in each duplicate class, preserving all columns.

    If several rows have that id, the one whose text sorts first is kept. All rows with a null id
    are kept.
    """
    classes = duplicate_classes(docs, method, id_col, text_col)
    is_representative = column(id_col) == F.col("class_id")
    duplicates = stored(classes.filter(~is_representative | (F.col("n_rows") > 1)))
    unique_docs = exclude_ids(docs, duplicates, id_col)
    if duplicates.filter(is_representative).isEmpty():
        return unique_docs
    rank_col = unique_column_name(docs, "turn")
    rank = F.row_number().over(
        Window.partitionBy(column(id_col)).orderBy(column(text_col))
    )
    ranked = docs.join(
        duplicates.filter(is_representative), id_col, "left_semi"
    ).withColumn(rank_col, rank)
    return unique_docs.unionByName(ranked.filter(F.col(rank_col) == 1).drop(rank_col))


def _compute_fingerprints(texts: DataFrame, method: OrderMinHash) -> DataFrame:
    """Compute each text's exact-match digest and sketches in a single pass over the corpus."""

    def kernel(chunks: Iterator[pa.Array]):
        for chunk in chunks:
            words = word_hashes(chunk)
            contents = (
                hashes if len(hashes) else text.as_buffer()
                for hashes, text in zip(words, chunk)
            )
            shingles = [method.shingles(hashes) for hashes in words]
            digests = [xxhash.xxh3_128_digest(content) for content in contents]
            yield digests, list(map(len, shingles)), method.buckets(shingles)

    schema = "digest binary, n_shingles int, sketches array<long>"
    return with_kernel_columns(texts, "text", kernel, schema).drop("text")


def _find_exact_duplicates(fingerprints: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the minimum ``id`` per ``digest``, and edges connecting the other ids to it.

    Duplicates are pre-aggregated per file to limit skew: a text that makes up much of the corpus
    sends only one row per file to the task that handles its digest.
    """
    by_file = fingerprints.groupBy("digest", "_metadata.file_name")
    ids_per_file = stored(
        by_file.agg(F.min("id").alias("id"), F.collect_set("id").alias("ids"))
    )
    min_id = F.min("id").over(Window.partitionBy("digest"))
    representatives = ids_per_file.select("digest", "id", min_id.alias("low"))
    edges = representatives.selectExpr("id AS high", "low").union(
        ids_per_file.select(F.explode("ids"), "id")
    )
    return representatives.filter("id = low").drop("low"), edges.filter("high > low")


def _encode_words(texts: DataFrame) -> DataFrame:
    """Encode each text as four-byte word hashes for the shuffle to the alignment stage."""

    def kernel(chunks: Iterator[pa.Array]):
        for chunk in chunks:
            yield [[words.astype("<u4").tobytes() for words in word_hashes(chunk)]]

    return with_kernel_columns(texts, "text", kernel, "words binary").drop("text")


def _find_duplicate_edges(
    candidate_groups: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Align texts within each group and return edges from merged classes to their minimum class."""

    def iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            unpacked = (
                np.frombuffer(packed.as_buffer(), "<u4") for packed in batch["words"]
            )
            shingles = map(method.shingles, unpacked)
            yield from zip(
                batch["group"].to_pylist(), batch["class"].to_pylist(), shingles
            )

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        edges = set()
        for _, rows in groupby(iter_rows(batches), key=itemgetter(0)):
            _, old_classes, shingles = zip(*rows)
            new_classes = merge_classes(list(shingles), old_classes, method).tolist()
            edges.update(
                edge for edge in zip(old_classes, new_classes) if edge[0] != edge[1]
            )
        high, low = np.array(list(edges), np.int64).reshape(-1, 2).T
        yield pa.record_batch({"high": high, "low": low})

    return (
        candidate_groups.join(words.filter("length(words) > 0"), "id")
        .select("group", "class", "words")
        .repartition("group")
        .sortWithinPartitions("group")
        .mapInArrow(align_partition, "high long, low long")
    )


def _find_remaining_edges(
    hot_members: DataFrame, words: DataFrame, method: OrderMinHash
) -> DataFrame:
    """Find all near-duplicate edges between classes that still share a hot bucket."""
    unresolved = (
        groups.find_unresolved_members(hot_members).select("id", "class").distinct()
    )
    texts = stored(unresolved.join(words, "id"))
    members = stored(
        hot_members.join(find_overlap_candidates(texts, method), "id", "left_semi")
    )
    return _find_duplicate_edges(
        groups.build_exhaustive_groups(groups.find_unresolved_members(members)),
        texts.drop("class"),
        method,
    )
