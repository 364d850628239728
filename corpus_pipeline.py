"""From raw documents to token ids that are ready for training.

    spark-submit corpus_pipeline.py SOURCE OUTPUT [--resume]

SOURCE contains ``documents.parquet`` and ``benchmark.parquet``. Each stage is checkpointed to its
own subfolder of OUTPUT, so an interrupted run can resume after the last completed stage.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.llm.bpe import encode_texts
from fitloom.llm.decontamination import drop_contaminated
from fitloom.llm.frames import ensure_parallelism, text_or_empty
from fitloom.llm.jobs import load_vocabulary, read_corpus_table
from fitloom.llm.language import fit_language_model, keep_identified
from fitloom.llm.near_duplicates import drop_near_duplicates
from fitloom.llm.secret_scan import redact_secrets
from fitloom.session import get_session
from fitloom.sources.folders import Output, OutputFolder, open_output


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language classifier on labelled documents and drop documents in unknown languages."""
    return keep_identified(docs, fit_language_model(docs))


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents, keeping the lowest id in each cluster of exact and near duplicates."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the words overlap with benchmark passages."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials in each text and recompute ``n_chars`` if the column exists."""
    redacted_df = redact_secrets(docs)
    if "n_chars" not in docs.columns:
        return redacted_df
    return redacted_df.withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each text with its ``token_ids``; ``round_trips`` flags whether they decode to it."""
    encoded_df = encode_texts(docs, load_vocabulary(), round_trip=True)
    checked_df = encoded_df.withColumn(
        "round_trips", F.col("decoded") == text_or_empty("text")
    )
    return checked_df.drop("text", "decoded")


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("secret_scan", mask_secrets),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output: Output = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir`` and return a scan of the final output."""
    folder = open_output(spark, output)
    docs = ensure_parallelism(read_corpus_table(spark, sf_dir, "documents"), "doc_id")
    for name, stage in STAGES:
        if folder.claim(name):
            docs = folder.write(name, stage(spark, docs, sf_dir))
        else:
            docs = folder.read(name)
    return docs


def main() -> None:
    """Run the pipeline from the command line."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("source", help="the folder of the source tables")
    parser.add_argument("output", help="the folder for the stages")
    parser.add_argument(
        "--resume", action="store_true", help="keep the stages that are finished"
    )
    args = parser.parse_args()
    spark = get_session()
    run(spark, args.source, OutputFolder(spark, args.output, args.resume))


if __name__ == "__main__":
    main()
