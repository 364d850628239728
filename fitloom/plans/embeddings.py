"""Multiclass nearest-neighbour classification of dense embeddings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.sql_text import is_finite_sql
from fitloom.jobs import job
from fitloom.operators.neighbors import NeighborSearch, NeighborSetting, classify
from fitloom.sources.tables import read_table

DIMENSIONS = 64


@job
def embedding_cosine_vote(spark: SparkSession, source: str) -> DataFrame:
    """Predict each vector's label from its three nearest other vectors by cosine distance.

    Votes are distance-weighted. Incomplete and all-zero vectors are dropped because their cosine
    distance is undefined. Unlabelled vectors get predictions but are not used as neighbours.
    """
    is_finite_nonzero = F.expr(
        f"forall(embedding, x -> {is_finite_sql('x')}) AND exists(embedding, x -> x != 0)"
    )
    vectors = (
        read_table(spark, source, "embeddings")
        .select("vec_id", "label", "embedding")
        .filter((F.size("embedding") == DIMENSIONS) & is_finite_nonzero)
    )
    search = NeighborSearch(
        "vec_id", "embedding", "label", exclude_self=True, round_decimals=9
    )
    setting = NeighborSetting(k=3, weights="distance", metric="cosine")
    predictions = classify(search, vectors, vectors.dropna(subset=["label"]), [setting])
    return predictions.select("vec_id", "label", "predicted", "nearest_id")
