"""Benchmark contamination detection using a prefix-filtered set join in pure Spark SQL.

Each window of a benchmark item is a set of word shingles. A document that contains the window
contains all of them, so only the shingle that is rarest in the corpus is needed as a join key (the
prefix token). Its offset in the window gives a candidate start position. Candidates that extend
beyond the document are dropped, and the rest are verified word for word.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.frames import ascii_lower, column, stored, text_or_empty
from fitloom.operators.joins import Lookup, unique_column_name

# Matches runs of anything except ASCII control characters, spaces, punctuation and uppercase.
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

_DOCUMENT_KEY = ["id", "row_hash"]


@dataclass(frozen=True)
class OverlapRule:
    """Contamination criteria. ``shingle_words`` affects only performance, not the results."""

    window_words: int = 13
    min_hit_share: Fraction = Fraction(1, 20)
    shingle_words: int = 4


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Find every occurrence of a window from the ``benchmark`` items (``item_id``, ``text``).

    Returns one row per document with its id, ``n_words``, ``n_hit`` (words covered by a match),
    ``hit_spans`` (those words as zero-based, end-exclusive ranges), the sorted ``item_ids`` and
    ``contaminated``. An item shorter than a window counts as one window. Null and empty texts have
    no words, so they never match. Documents are deduplicated by id and text, items that share an
    id are listed once, and an item with a null id can match but is not listed. Other columns are
    ignored.
    """
    results = _compute_contamination(docs, benchmark, rule, id_col, text_col)
    return results.select(
        F.col("id.value").alias(id_col), *results.drop(*_DOCUMENT_KEY).columns
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Drop contaminated rows, preserving all columns.

    Each row is evaluated on its own text, even if its id is null or duplicated.
    """
    key_col = unique_column_name(docs, "document")
    flagged = _compute_contamination(docs, benchmark, rule, id_col, text_col).filter(
        "contaminated"
    )
    contaminated = Lookup(
        flagged.select(F.struct(*_DOCUMENT_KEY).alias(key_col)), [key_col]
    )
    keyed_docs = docs.withColumn(
        key_col, F.struct(*_document_key_columns(id_col, text_col))
    )
    return contaminated.join(keyed_docs, "left_anti").drop(key_col)


def _document_key_columns(id_col: str, text_col: str) -> list[Column]:
    """Return a document's join key columns. Wrapping the id in a struct makes joins null-safe."""
    return [
        F.struct(column(id_col).alias("value")).alias("id"),
        F.xxhash64(column(id_col), text_or_empty(text_col)).alias("row_hash"),
    ]


def _compute_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule, id_col: str, text_col: str
) -> DataFrame:
    """Compute contamination results for each distinct (id, text) pair."""
    texts = docs.select(
        *_document_key_columns(id_col, text_col), text_or_empty(text_col).alias("text")
    )
    windows = stored(_build_benchmark_windows(benchmark, rule.window_words))
    shingles = stored(_window_shingles(windows, rule.shingle_words))

    shingle_matches = stored(_find_shingle_matches(texts, shingles))
    candidates = _find_candidates(shingle_matches.filter("known"), shingles)
    hits = _merge_hits(_verify_candidates(texts, candidates, windows))

    lengths = (
        shingle_matches.filter("position = 0")
        .select(*_DOCUMENT_KEY, "n_words")
        .distinct()
    )
    n_hit = F.coalesce("n_hit", F.lit(0)).cast("long")
    n_words = F.col("n_words").cast("long")
    threshold = rule.min_hit_share
    return lengths.join(hits, _DOCUMENT_KEY, "left").select(
        *_DOCUMENT_KEY,
        n_words.alias("n_words"),
        n_hit.alias("n_hit"),
        F.coalesce("hit_spans", F.array()).alias("hit_spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
        (
            (n_hit > 0)
            & (n_hit * threshold.denominator >= n_words * threshold.numerator)
        ).alias("contaminated"),
    )


def _tokenize(text: Column) -> Column:
    return F.regexp_extract_all(ascii_lower(text), F.lit(WORD_PATTERN), 0)


def _build_benchmark_windows(benchmark: DataFrame, window_words: int) -> DataFrame:
    """Return each distinct ``window`` as space-joined words, with the items that contain it."""
    items = benchmark.select("item_id", _tokenize(text_or_empty("text")).alias("words"))
    sliding_windows = F.expr(
        f"""transform(sequence(1, greatest(size(words) - {window_words} + 1, 1)),
            first -> array_join(slice(words, first, {window_words}), ' '))"""
    )
    return (
        items.filter("size(words) > 0")
        .select("item_id", F.explode(sliding_windows).alias("window"))
        .groupBy("window")
        .agg(F.collect_set("item_id").alias("item_ids"))
    )


def _window_shingles(windows: DataFrame, shingle_words: int) -> DataFrame:
    """Return each window's hashed shingles, with their ``offset`` and the window ``length``."""
    tokenized = windows.select(
        "window", F.split("window", " ").alias("words")
    ).withColumns(
        {
            "length": F.size("words"),
            "width": F.least(F.size("words"), F.lit(shingle_words)),
        }
    )
    return (
        tokenized.select("*", _explode_ngrams(shingle_words).alias("offset", "run"))
        .filter("offset + width <= length")
        .select(
            "window",
            "length",
            "width",
            "offset",
            _shingle_hash(shingle_words).alias("shingle"),
        )
    )


def _explode_ngrams(width: int) -> Column:
    """Explode ``words`` into one n-gram of ``width`` words per position, null-padded at the end."""
    shifted = (
        F.slice("words", i + 1, F.size("words")).alias(f"w{i}") for i in range(width)
    )
    return F.posexplode_outer(F.arrays_zip(*shifted))


def _shingle_hash(width: int) -> Column:
    # xxhash64 skips nulls, so a null-padded n-gram hashes the same as the shorter shingle.
    return F.xxhash64(*(f"run.w{i}" for i in range(width)))


def _find_shingle_matches(texts: DataFrame, shingles: DataFrame) -> DataFrame:
    """Find benchmark shingles in the corpus and mark them ``known``.

    This is the only pass over all words. Position 0 of each document is always kept, to carry its
    word count.
    """
    widths = [row.width for row in shingles.select("width").distinct().collect()] or [1]
    ngrams = (
        texts.select(*_DOCUMENT_KEY, _tokenize(F.col("text")).alias("words"))
        .withColumn("n_words", F.size("words"))
        .select(
            *_DOCUMENT_KEY,
            "n_words",
            _explode_ngrams(max(widths)).alias("position", "run"),
        )
        .fillna({"position": 0})
    )
    hashes = [_shingle_hash(width) for width in widths]
    shingle = (
        hashes[0] if len(hashes) == 1 else F.explode(F.array_distinct(F.array(*hashes)))
    )
    doc_shingles = ngrams.select(
        *_DOCUMENT_KEY, "n_words", "position", shingle.alias("shingle")
    )
    lookup = Lookup(
        shingles.select("shingle", F.lit(True).alias("known")).distinct(), ["shingle"]
    )
    return lookup.join(doc_shingles, id_col="row_hash").filter("known OR position = 0")


def _find_candidates(shingle_matches: DataFrame, shingles: DataFrame) -> DataFrame:
    """Collect each document's in-bounds spans (``places``) that match a window's rarest shingle."""
    frequencies = shingle_matches.groupBy("shingle").agg(
        F.count("*").alias("frequency")
    )
    sort_key = F.struct(
        F.coalesce("frequency", F.lit(0)), "shingle", "offset", "length"
    )
    prefixes = (
        shingles.join(frequencies, "shingle", "left")
        .groupBy("window")
        .agg(F.min(sort_key).alias("rarest"))
        .groupBy("rarest.shingle")
        .agg(F.collect_set(F.struct("rarest.offset", "rarest.length")).alias("uses"))
    )
    return (
        Lookup(prefixes, ["shingle"])
        .join(shingle_matches, "inner", id_col="row_hash")
        .select(*_DOCUMENT_KEY, "n_words", "position", F.inline("uses"))
        .withColumn("start", F.col("position") - F.col("offset"))
        .filter("start >= 0 AND start + length <= n_words")
        .groupBy(*_DOCUMENT_KEY)
        .agg(F.collect_set(F.struct("start", "length")).alias("places"))
    )


def _verify_candidates(
    texts: DataFrame, candidates: DataFrame, windows: DataFrame
) -> DataFrame:
    """Extract the words of each candidate span and keep exact matches with a benchmark window."""
    passages = F.expr(
        """transform(places, place -> struct(place.start AS start, place.length AS length,
            array_join(slice(words, place.start + 1, place.length), ' ') AS window))"""
    )
    candidate_passages = (
        Lookup(candidates, _DOCUMENT_KEY)
        .join(texts, "inner")
        # Materialize the words with a generator so the lambda does not re-tokenize for each span.
        .select(
            *_DOCUMENT_KEY,
            "places",
            F.explode(F.array(_tokenize(F.col("text")))).alias("words"),
        )
        .select(*_DOCUMENT_KEY, F.inline(passages))
    )
    return Lookup(windows, ["window"]).join(
        candidate_passages, "inner", id_col="row_hash"
    )


def _merge_hits(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping matches into contiguous spans."""
    doc_hits = matches.groupBy(*_DOCUMENT_KEY).agg(
        _sorted_union(F.expr("sequence(start, start + length - 1)")).alias("hit"),
        _sorted_union(F.col("item_ids")).alias("item_ids"),
    )
    spans = F.expr("""zip_with(
            filter(hit, (word, at) -> NOT get(hit, at - 1) <=> word - 1),
            filter(hit, (word, at) -> NOT get(hit, at + 1) <=> word + 1),
            (first, last) -> named_struct('start', first, 'end', last + 1))""")
    return doc_hits.select(
        *_DOCUMENT_KEY,
        F.size("hit").alias("n_hit"),
        spans.alias("hit_spans"),
        "item_ids",
    )


def _sorted_union(arrays: Column) -> Column:
    return F.sort_array(F.array_distinct(F.flatten(F.collect_set(arrays))))
