"""Detect licenses by the digest of their normalized text, using only Spark SQL.

Normalization lowercases the text, standardizes spelling, removes copyright lines and keeps only
letters and digits. Matching therefore ignores line wrapping, comment markers and the copyright
holder's name, but a license with even one word changed does not match the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.llm.frames import column, text_or_empty
from fitloom.operators.joins import Lookup

# Word prefixes with two equivalent spellings, based on the SPDX matching guidelines.
SPELLING_VARIANTS = {
    "acknowledgement": "acknowledgment",
    "analogue": "analog",
    "analyse": "analyze",
    "artefact": "artifact",
    "authoris": "authoriz",
    "behaviour": "behavior",
    "cancelled": "canceled",
    "catalogue": "catalog",
    "centre": "center",
    "copyright owner": "copyright holder",
    "favour": "favor",
    "fulfilment": "fulfillment",
    "https": "http",
    "judgement": "judgment",
    "labelled": "labeled",
    "labour": "labor",
    "licenc": "licens",
    "merchantibility": "merchantability",
    "offence": "offense",
    "organis": "organiz",
    "practise": "practice",
    "programme": "program",
    "recognis": "recogniz",
    "sublicenc": "sublicens",
    "utilis": "utiliz",
    "whilst": "while",
    "wilful": "willful",
}

# Words that follow "copyright" in the license body. A wrapped line that starts with such a phrase
# must not be removed as a copyright line.
_COPYRIGHT_PROSE_TERMS = (
    "notice|holder|owner|law|licen|interest|statement|protection|and\\b|or\\b"
)
_COPYRIGHT_LINE = (
    r"(?md)^[^\p{L}\p{N}\n©(]*+"
    rf"(?:copyright[\h:]*+(?!{_COPYRIGHT_PROSE_TERMS})[\p{{L}}\p{{N}}©(<\[{{]|©|\(c\)\h*+\d).*+"
    r"(?:[^\p{L}\p{N}]{0,40}+all rights reserved)?"
)


def scan_licenses(
    docs: DataFrame,
    catalogue: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Match each document's full text, paragraphs and lines against ``catalogue``.

    The catalogue has one row per known license text: a ``license`` name and either its ``digest``
    from ``license_digests`` or its ``text``. If a text is listed under several names, the first in
    sort order is used.

    Returns one row per document with its id, the normalized ``digest``, the ``license`` matching
    the full text (or null), and a sorted array of all ``licenses`` found. Null and empty texts get
    the digest of the empty string and match nothing. Rows are deduplicated by id and text. Other
    columns are ignored.
    """
    catalogue_digests = (
        catalogue if "digest" in catalogue.columns else license_digests(catalogue)
    )
    known_licenses = catalogue_digests.groupBy("digest").agg(
        F.min("license").alias("license")
    )
    texts = docs.select(
        column(id_col).alias("id"), text_or_empty(text_col).alias("text")
    )
    parts = F.concat(F.array("text"), F.split("text", "\n\n"), F.split("text", "\n"))
    digests = (
        _normalize_text(texts.withColumn("row_hash", F.xxhash64("id", "text")))
        .select("id", "row_hash", F.posexplode(parts).alias("number", "part"))
        .filter("number = 0 OR part != ''")
        .select(
            "id",
            "row_hash",
            F.expr("number = 0 AS entire"),
            _digest("part").alias("digest"),
        )
    )
    matches = (
        Lookup(known_licenses, ["digest"])
        .join(digests, id_col="row_hash")
        .filter("entire OR license IS NOT NULL")
        .groupBy("id", "row_hash")
        .agg(
            F.max(F.when(F.col("entire"), F.col("digest"))).alias("digest"),
            F.max(F.when(F.col("entire"), F.col("license"))).alias("license"),
            F.sort_array(F.collect_set("license")).alias("licenses"),
        )
    )
    return matches.select(F.col("id").alias(id_col), "digest", "license", "licenses")


def license_digests(license_texts: DataFrame) -> DataFrame:
    """Return the ``license`` and normalized ``digest`` for each row of ``license`` and ``text``.

    Texts that are null or empty after normalization are dropped.
    """
    normalized = _normalize_text(
        license_texts.select("license", text_or_empty("text").alias("text"))
    )
    digests = normalized.select("license", _digest("text").alias("digest"))
    return digests.filter(F.col("digest") != F.sha2(F.lit(""), 256))


def _normalize_text(texts: DataFrame) -> DataFrame:
    """Normalize the ``text`` column, preserving line breaks."""
    text = _replace(_replace(F.lower("text"), "\r\n", "\n"), "\r", "\n")
    text = _replace(F.regexp_replace(text, _COPYRIGHT_LINE, ""), "&", " and ")
    # From here on, every word is preceded by a space.
    text = F.concat(F.lit(" "), _replace(text, "\n", "\n "))
    tokenized = texts.withColumn(
        "text", F.regexp_replace(text, r"[^a-z\n\p{L}\p{N}]+", " ")
    )

    words = standardized = F.col("text")
    for variant, canonical in SPELLING_VARIANTS.items():
        standardized = _replace(standardized, f" {variant}", f" {canonical}")
    # A single regex check lets most texts skip the per-variant replacements.
    has_variant = words.rlike(f" (?:{'|'.join(SPELLING_VARIANTS)})")
    return tokenized.withColumn(
        "text", _replace(F.when(has_variant, standardized).otherwise(words), " ")
    )


def _digest(col_name: str) -> Column:
    return F.sha2(_replace(F.col(col_name), "\n"), 256)


def _replace(text: Column, old: str, new: str = "") -> Column:
    return F.replace(text, F.lit(old), F.lit(new))
