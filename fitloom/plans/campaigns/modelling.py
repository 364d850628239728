"""Campaign model inputs: vector assembly, sampling, splits, folds and feature selection.

Backers and the amount per backer are known only once a campaign has ended, so models on these
vectors explain outcomes rather than forecast them at launch.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numeric import all_finite, round_half_even
from fitloom.functions.values import ColumnLike
from fitloom.functions.vectors import (
    assemble_vector,
    select_elements,
    vector_to_columns,
)
from fitloom.jobs import job
from fitloom.operators.cleaning import cast_columns, drop_non_finite
from fitloom.operators.encoding import Levels, one_hot
from fitloom.operators.sampling import (
    assign_folds,
    sample_rows,
    filter_train_rows,
    train_test_split,
)
from fitloom.operators.scaling import Standardizer
from fitloom.operators.selection import forward_select, select_k_best
from fitloom.plans.campaigns.features import (
    BUCKET_EDGES,
    CAMPAIGN_ID,
    clean_campaigns,
    load_campaigns,
    outcome_label,
    with_campaign_features,
)
from fitloom.session import materialize
from fitloom.sources.folders import Output, open_output

NUMERIC_FEATURES = (
    "average_amount_per_backer",
    "goal_level",
    "competition_quotient",
    "syllable_count",
    "backers",
    "duration",
)
CATEGORICAL_FEATURES = (
    "main_category",
    "launched_year",
    "launched_quarter",
    "is_weekend",
)

SAMPLE_SEED, FOLD_SEED, SPLIT_SEED = 0, 1, 6
NUM_SELECTED_FEATURES = 14
FORWARD_SELECTION_STEPS = 20
DECIMALS = 2
LARGE_SAMPLE, SMALL_SAMPLE = 30_000, 10_000

_BUCKET_COLUMN = "duration_level_bucket"
_BUCKET_FEATURES = tuple(
    f"{_BUCKET_COLUMN}_{n}" for n in range(len(BUCKET_EDGES["duration_level"]) - 1)
)


class ModelTable(NamedTuple):
    """Campaign rows with id and label, plus their ordered feature names."""

    rows: DataFrame
    features: Sequence[str]


def encode_campaigns(features: DataFrame, levels: Levels) -> DataFrame:
    """Drop campaigns with non-finite numeric features and add one-hot ``indicators``.

    Every duration bucket gets an indicator, including empty buckets.
    """
    numeric_types = dict.fromkeys(NUMERIC_FEATURES, "double")
    encoded = levels.with_codes(
        cast_columns(_filter_and_label(features), numeric_types), CAMPAIGN_ID
    )
    bucket_indicators = one_hot(
        F.coalesce(_BUCKET_COLUMN, F.lit(-1)), len(_BUCKET_FEATURES)
    )
    indicators = F.concat(levels.indicators(), bucket_indicators).alias("indicators")
    return encoded.select(CAMPAIGN_ID, "label", *NUMERIC_FEATURES, indicators)


def feature_names(levels: Levels) -> DataFrame:
    """Return the ``feature`` name for each ``position`` in the feature vector."""
    return levels.feature_names(NUMERIC_FEATURES, _BUCKET_FEATURES)


def assemble_vectors(features: DataFrame, levels: Levels) -> ModelTable:
    """Encode all features into one ``vector`` column; return the rows and the feature names."""
    vector = F.concat(
        assemble_vector(NUMERIC_FEATURES), F.col("indicators").cast("array<double>")
    )
    vectors = encode_campaigns(features, levels).select(
        CAMPAIGN_ID, "label", vector.alias("vector")
    )
    return ModelTable(
        vectors, [name for _, name in sorted(feature_names(levels).collect())]
    )


def build_model_vectors(spark: SparkSession, source: str) -> ModelTable:
    """Build campaign feature vectors, fitting categorical levels before dropping invalid rows."""
    features = _load_features(spark, source)
    return assemble_vectors(features, Levels(features, CATEGORICAL_FEATURES))


def load_vectors(spark: SparkSession, source: str) -> ModelTable:
    """Build and materialise the feature vectors for jobs that make multiple passes."""
    vectors, names = build_model_vectors(spark, source)
    return ModelTable(materialize(vectors), names)


def rounded(vector: ColumnLike) -> Column:
    """Round each vector element to ``DECIMALS`` places for nearest-neighbour search."""
    return F.transform(vector, lambda value: round_half_even(value, DECIMALS))


def with_train_test_split(df: DataFrame) -> DataFrame:
    """Add a ``split`` column that holds out 20% of campaigns as the test set."""
    return train_test_split(df, CAMPAIGN_ID, test_size=0.2, seed=SPLIT_SEED)


def with_stratified_folds(train: DataFrame, **fold_counts: int) -> DataFrame:
    """Assign training campaigns to cross-validation folds stratified by label."""
    return assign_folds(train, fold_counts, CAMPAIGN_ID, FOLD_SEED, stratify="label")


def load_training_table(spark: SparkSession, source: str) -> ModelTable:
    """Build the training table from the stored campaigns; see ``build_training_table``."""
    return build_training_table(*load_vectors(spark, source))


def build_training_table(vectors: DataFrame, names: Sequence[str]) -> ModelTable:
    """Return each campaign's ``split`` and top features as ``rounded`` and ``scaled`` vectors.

    Feature selection and scaling are fitted on training rows only, to avoid leakage. If there are
    no training rows, no features are selected and the table is empty.
    """
    split_df = with_train_test_split(vectors)
    ranking = select_k_best(
        filter_train_rows(split_df), "vector", names, "label", NUM_SELECTED_FEATURES
    )
    positions = sorted(
        names.index(row.feature) for row in ranking.collect() if row.selected
    )
    if not positions:
        split_df = split_df.filter("false")
    # Feature names contain free text that may differ only in case, so use positional column names.
    columns = [f"x{position}" for position in positions]
    selected = split_df.withColumn("vector", select_elements("vector", positions))
    expanded = selected.select("*", *vector_to_columns("vector", columns))
    scaled = (
        Standardizer.fit(filter_train_rows(expanded), columns).vector().alias("scaled")
    )
    table = expanded.select(
        CAMPAIGN_ID, "split", "label", rounded("vector").alias("rounded"), scaled
    )
    return ModelTable(table, [names[position] for position in positions])


def run_forward_selection(table: ModelTable) -> DataFrame:
    """Select features greedily by 5-fold logistic regression accuracy on the training set."""
    n_folds = 5
    train = filter_train_rows(with_train_test_split(table.rows))
    cv_df = materialize(with_stratified_folds(train, fold=n_folds))
    return forward_select(
        cv_df,
        CAMPAIGN_ID,
        rounded("vector"),
        table.features,
        "label",
        "fold",
        n_folds,
        FORWARD_SELECTION_STEPS,
    )


@job
def campaign_model_table(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Write the numeric, one-hot encoded model table and its ordered feature names."""
    features = _load_features(spark, source)
    folder = open_output(spark, output)
    levels = Levels(features, CATEGORICAL_FEATURES)
    folder.write("feature_names", feature_names(levels))
    encoded = encode_campaigns(features, levels)
    stored = folder.write(
        "model_table", encoded, vector_width=sum(levels.sizes.values())
    )
    # Validate the indicators by schema nullability to avoid rescanning the widest column.
    indicators_field = encoded.schema["indicators"]
    incomplete = stored.filter(
        ~all_finite(["label", *NUMERIC_FEATURES]).eqNullSafe(True)
    )
    if (
        indicators_field.nullable
        or indicators_field.dataType.containsNull
        or not incomplete.isEmpty()
    ):
        raise ValueError("the model table still has missing values")
    return stored


@job
def campaign_sample(spark: SparkSession, source: str) -> DataFrame:
    """Sample up to 30,000 valid campaigns reproducibly; flag the first 10,000 as a subsample."""
    labels = _load_labels(spark, source)
    sampled = sample_rows(
        labels, LARGE_SAMPLE, CAMPAIGN_ID, SAMPLE_SEED, allow_fewer=True
    )
    return sampled.withColumn("in_small_sample", F.col("draw_no") <= SMALL_SAMPLE)


@job
def campaign_folds(spark: SparkSession, source: str) -> DataFrame:
    """Assign training campaigns to balanced cross-validation folds, unstratified and stratified."""
    labels = _load_labels(spark, source)
    train = filter_train_rows(with_train_test_split(labels)).drop("split")
    unstratified_folds = materialize(
        assign_folds(train, {"plain_fold": 3}, CAMPAIGN_ID, FOLD_SEED)
    )
    return with_stratified_folds(unstratified_folds, fold_of_3=3, fold_of_5=5)


@job
def campaign_anova_selection(spark: SparkSession, source: str) -> DataFrame:
    """Score each feature against the label by ANOVA on the training set and select the top 14."""
    vectors, names = load_vectors(spark, source)
    train = filter_train_rows(with_train_test_split(vectors))
    return select_k_best(train, "vector", names, "label", NUM_SELECTED_FEATURES)


@job
def campaign_training_table(spark: SparkSession, source: str) -> DataFrame:
    """Return the 14 selected features in long format, rounded for k-NN and scaled for networks."""
    vectors, names = load_training_table(spark, source)
    named_vectors = vectors.withColumn("feature", F.lit(names).cast("array<string>"))
    long_df = named_vectors.select(
        CAMPAIGN_ID,
        "split",
        "label",
        F.inline(F.arrays_zip("feature", "rounded", "scaled")),
    )
    return long_df.select(CAMPAIGN_ID, "feature", "split", "label", "rounded", "scaled")


@job
def campaign_forward_selection(spark: SparkSession, source: str) -> DataFrame:
    """Forward-select 20 features by cross-validated logistic regression accuracy."""
    return run_forward_selection(load_vectors(spark, source))


def _load_features(spark: SparkSession, source: str) -> DataFrame:
    return with_campaign_features(clean_campaigns(load_campaigns(spark, source)))


def _load_labels(spark: SparkSession, source: str) -> DataFrame:
    return materialize(
        _filter_and_label(_load_features(spark, source)).select(CAMPAIGN_ID, "label")
    )


def _filter_and_label(features: DataFrame) -> DataFrame:
    return drop_non_finite(features, NUMERIC_FEATURES).withColumn(
        "label", outcome_label()
    )
