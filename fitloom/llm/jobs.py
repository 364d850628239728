"""Jobs that apply a corpus operator to a whole source table. Each takes ``(spark, source)``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.bpe import BpeVocabulary, encode_texts
from fitloom.llm.decontamination import find_contamination
from fitloom.llm.frames import ensure_parallelism
from fitloom.llm.language import fit_language_model, identify_language
from fitloom.llm.licenses import known_licenses, scan_licenses
from fitloom.llm.near_duplicates import duplicate_classes
from fitloom.llm.quality import fit_quality_model, score_quality
from fitloom.llm.secret_scan import PATTERN_KINDS, find_secrets
from fitloom.llm.sharding import ShardTable, write_shards
from fitloom.llm.urls import Rule, fit_url_model, judge_urls, label_by_lists
from fitloom.llm.vector_search import build_index, calibrate, nearest_neighbors
from fitloom.operators.cleaning import require_columns
from fitloom.sources.folders import Output, open_output
from fitloom.sources.tables import get_table_filename

# Required columns for each source table.
CORPUS_TABLES = {
    "benchmark": ("item_id", "text"),
    "documents": ("doc_id", "text"),
    "embeddings": ("vec_id", "embedding"),
    "labels": ("doc_id", "quality"),
    "pages": ("page_id", "url"),
}
URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)
TOKENIZER_FILE = "byte_bpe_50k.json"
NEIGHBORS = 20
QUERY_STRIDE = 20
QUALITY_THRESHOLD = 0.3
N_SHARDS = 64


def read_corpus_table(spark: SparkSession, source: str, table_name: str) -> DataFrame:
    """Read a source table, failing fast if a required column is missing."""
    df = spark.read.parquet(f"{source}/{get_table_filename(table_name)}")
    require_columns(df, CORPUS_TABLES[table_name], f"table {table_name}")
    return df


def load_vocabulary(tokenizer_dir: str | None = None) -> BpeVocabulary:
    """Load the 50,257-token vocabulary from ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return BpeVocabulary.load(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )


def near_duplicate_classes(spark: SparkSession, source: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and flag the one to keep in each cluster."""
    clusters = duplicate_classes(_read_texts(spark, source))
    return clusters.selectExpr("doc_id", "class_id", "doc_id = class_id AS keep")


def document_licenses(spark: SparkSession, source: str) -> DataFrame:
    """List the known licenses that match each whole document or one of its paragraphs or lines."""
    return scan_licenses(_read_texts(spark, source), known_licenses(spark))


def embedding_neighbors(spark: SparkSession, source: str) -> DataFrame:
    """Find the 20 nearest neighbors by inner product for every twentieth embedding."""
    embeddings = read_corpus_table(spark, source, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % QUERY_STRIDE == 0)
    index = build_index(embeddings)
    calibration = calibrate(index, queries, NEIGHBORS)
    neighbors = nearest_neighbors(index, queries, NEIGHBORS, calibration.leaf_visits)
    return neighbors.withColumn("calibrated_recall", F.lit(calibration.recall))


def token_digests(
    spark: SparkSession, source: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the digests of its token ids and decoded text."""
    docs = _read_texts(spark, source)
    encoded = encode_texts(
        docs, load_vocabulary(tokenizer_dir), packed=True, round_trip=True
    )
    return encoded.select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def url_verdicts(spark: SparkSession, source: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to boosted trees."""
    pages = read_corpus_table(spark, source, "pages")
    model = fit_url_model(label_by_lists(pages, URL_RULES))
    classified = judge_urls(pages, model, URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_score"
    )


def quality_scores(spark: SparkSession, source: str) -> DataFrame:
    """Score every document for quality, with a fifth of the labels held out from training."""
    docs = read_corpus_table(spark, source, "documents")
    held_out = _fold_index(5) == 0
    model = fit_quality_model(
        docs, read_corpus_table(spark, source, "labels").filter(~held_out)
    )
    return score_quality(_read_texts(spark, source), model).select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )


def secret_findings(spark: SparkSession, source: str) -> DataFrame:
    """List the credentials in each document, with counts and a digest of known-pattern matches."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end))
        return F.array_join(spans, ",")

    return find_secrets(_read_texts(spark, source)).select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        F.sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
    )


def document_languages(spark: SparkSession, source: str) -> DataFrame:
    """Predict the language of every document, with a quarter of them held out from training."""
    held_out = _fold_index(4) == 2
    model = fit_language_model(
        read_corpus_table(spark, source, "documents").filter(~held_out)
    )
    predictions = identify_language(
        _read_texts(spark, source), model, score_col="score"
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def benchmark_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count the words in each document covered by a 13-word match with a benchmark item."""
    docs = _read_texts(spark, source)
    benchmark = read_corpus_table(spark, source, "benchmark")
    item_ids = F.sort_array(F.col("item_ids").cast("array<string>"))
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join(item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )


def document_shards(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Write the documents to 64 balanced shards under ``shards`` and return their assignments."""
    docs = read_corpus_table(spark, source, "documents")
    path = open_output(spark, output).path("shards")
    sharded_docs = write_shards(docs, ShardTable.fill(range(N_SHARDS)), path)
    return sharded_docs.select("doc_id", "slot", "shard")


CORPUS_JOBS = (
    near_duplicate_classes,
    document_licenses,
    embedding_neighbors,
    token_digests,
    url_verdicts,
    quality_scores,
    secret_findings,
    document_languages,
    benchmark_contamination,
    document_shards,
)


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    docs = read_corpus_table(spark, source, "documents")
    return ensure_parallelism(docs.select("doc_id", "text"), "doc_id")


def _fold_index(n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % n_folds
