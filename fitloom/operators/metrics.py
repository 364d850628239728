"""Evaluation metrics. Grouping on the ``by`` columns lets one job evaluate every model and split.

Rows with a null label or prediction are not scored. Binary labels are 0 and 1.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fitloom.functions.numeric import safe_divide
from fitloom.operators.joins import Lookup
from fitloom.operators.ordering import GROUP, sum_preceding_ranges, with_running_totals
from fitloom.operators.profiling import finite_values
from fitloom.operators.score_ranges import wins_per_range
from fitloom.session import materialize, create_local_df


def regression_metrics(
    df: DataFrame, label: str, predicted: str = "predicted", by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``rmse`` and ``cost`` (half the mean squared error)."""
    error = (F.col(label) - F.col(predicted)).cast("double")
    mse = F.avg(error * error)
    return df.groupBy(*by).agg(
        F.count(error).alias("n_rows"),
        F.sqrt(mse).alias("rmse"),
        (mse / 2).alias("cost"),
    )


def accuracy(
    df: DataFrame,
    label: str = "label",
    predicted: str = "predicted",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``accuracy`` and ``error_rate`` of predictions. ``n_rows`` counts all labeled rows."""
    is_correct = (F.col(label) == F.col(predicted)).cast("int")
    return df.groupBy(*by).agg(
        F.count(label).alias("n_rows"),
        F.avg(is_correct).alias("accuracy"),
        F.avg(1 - is_correct).alias("error_rate"),
    )


def classification_metrics(
    df: DataFrame,
    label: str = "label",
    predicted: str = "predicted",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute counts, error rate and AUC for binary class predictions.

    For hard predictions, AUC is the mean of the true positive and true negative rates, or null if
    either class is missing. A group without predictions has only ``n_rows`` and ``n_positive``.
    """
    y_true, y_pred = F.col(label), F.col(predicted)
    tpr_plus_tnr = F.avg(F.when(y_true == 1, y_pred)) + F.avg(
        F.when(y_true == 0, 1 - y_pred)
    )
    return df.groupBy(*by).agg(
        F.count(y_true).alias("n_rows"),
        F.count_if(y_true == 1).alias("n_positive"),
        F.sum(y_pred * y_true).alias("true_positives"),
        F.sum(y_pred * (1 - y_true)).alias("false_positives"),
        F.avg((y_pred != y_true).cast("int")).alias("error_rate"),
        (tpr_plus_tnr / 2).alias("auc"),
    )


def class_roc_curve(
    df: DataFrame,
    label: str = "label",
    predicted: str = "predicted",
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the three-point ROC curve of binary predictions, with the columns of ``roc_curve``."""
    roc_points = F.expr("""stack(3, 0L, NULL, 0D, 0D,
                    1L, 1D, false_positives / (n_rows - n_positive), true_positives / n_positive,
                    2L, 0D, 1D, 1D) AS (point, threshold, fpr, tpr)""")
    metrics_df = classification_metrics(
        df.dropna(subset=[predicted]), label, predicted, by
    )
    return metrics_df.dropna(subset=["auc"]).select(*by, roc_points, "auc")


def confusion_matrix(
    df: DataFrame,
    label: str = "label",
    predicted: str = "predicted",
    by: Sequence[str] = (),
    classes: Sequence = (0, 1),
) -> DataFrame:
    """Return ``n_rows`` for each pair of true and predicted classes, including zero counts.

    Each cell also includes its group's ``accuracy`` and ``error_rate``.
    """
    counts_df = df.groupBy(*by, label, predicted).count()

    def count_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("count"))), F.lit(0))

    def build_cell(y_true: object, y_pred: object) -> Column:
        n_rows = count_where((F.col(label) == y_true) & (F.col(predicted) == y_pred))
        return F.struct(
            F.lit(y_true).alias(label),
            F.lit(y_pred).alias(predicted),
            n_rows.alias("n_rows"),
        )

    n_correct = count_where(F.col(label) == F.col(predicted))
    n_incorrect = count_where(F.col(label) != F.col(predicted))
    matrices_df = counts_df.groupBy(*by).agg(
        F.array(
            *(build_cell(y_true, y_pred) for y_true in classes for y_pred in classes)
        ).alias("cells"),
        safe_divide(n_correct, n_correct + n_incorrect).alias("accuracy"),
        safe_divide(n_incorrect, n_correct + n_incorrect).alias("error_rate"),
    )
    return matrices_df.select(*by, F.inline("cells"), "accuracy", "error_rate")


def roc_auc(
    df: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_positive``, ``n_negative`` and the exact ``auc`` (null if a class is missing).

    AUC is the fraction of positive-negative pairs in which the positive scores higher, with ties
    counted as half. It is aggregated over ranges of distinct scores to avoid materializing pairs.
    """
    return _aggregate_auc(wins_per_range(df, label, score, by), by)


def approximate_auc(
    df: DataFrame,
    features: Sequence[str],
    label: str = "label",
    max_error: float = 0.004,
) -> DataFrame:
    """Compute exact class counts and AUC within ``max_error``, using each ``feature`` as a score.

    A single pass sketches the finite values per feature and class, and AUC is estimated from evenly
    spaced quantiles. The quantile spacing and the sketch's rank error each shift a class's
    distribution by at most a quarter of ``max_error``, regardless of ties or outliers.
    """
    n_quantiles = math.ceil(2 / max_error)
    probabilities = F.expr(
        f"array({', '.join(f'{(i + 0.5) / n_quantiles}D' for i in range(n_quantiles))})"
    )
    sketches_df = (
        finite_values(df.filter(F.col(label).isin(0, 1)), features, keep=[label])
        .groupBy("column_name", label)
        .agg(
            F.count("*"),
            F.percentile_approx("value", probabilities, math.ceil(4 / max_error)),
        )
    )
    class_stats = {
        (feature, value): stats for feature, value, *stats in sketches_df.collect()
    }
    rows = []
    for feature in features:
        n_positive, pos_quantiles = class_stats.get((feature, 1), (0, []))
        n_negative, neg_quantiles = class_stats.get((feature, 0), (0, []))
        twice_u_statistic = sum(
            bisect_left(neg_quantiles, x) + bisect_right(neg_quantiles, x)
            for x in pos_quantiles
        )
        auc = (
            twice_u_statistic / (2 * n_quantiles**2)
            if n_positive and n_negative
            else None
        )
        rows.append((feature, n_positive, n_negative, auc))
    schema = "feature string, n_positive bigint, n_negative bigint, auc double"
    return create_local_df(df.sparkSession, rows, schema)


def roc_curve(
    df: DataFrame, label: str = "label", score: str = "score", by: Sequence[str] = ()
) -> DataFrame:
    """Return the false and true positive rates at each distinct score, with the curve's ``auc``.

    ``point`` is numbered from 1 by descending ``threshold``; point 0 is the origin. Groups missing
    either class are omitted.
    """
    counts_df = _counts_per_score(df, label, score, by).withColumn("points", F.lit(1))
    totals_df = with_running_totals(
        counts_df, ["points", "pos", "neg"], [F.desc("threshold")], by
    )
    curve_df = materialize(
        totals_df.filter("total_pos > 0 AND total_neg > 0").select(
            *by,
            F.struct(F.lit(0), *by).alias(GROUP),
            F.col("running_points").alias("point"),
            "threshold",
            safe_divide("running_neg", "total_neg").alias("fpr"),
            safe_divide("running_pos", "total_pos").alias("tpr"),
            F.expr("neg / total_neg * (running_pos - pos / 2) / total_pos").alias(
                "trapezoid"
            ),
        )
    )
    auc_lookup = Lookup(
        curve_df.groupBy(GROUP).agg(F.sum("trapezoid").alias("auc")), [GROUP]
    )
    origins_df = curve_df.filter("point = 1").withColumns(
        {
            "point": F.lit(0),
            "threshold": F.lit(None),
            "fpr": F.lit(0.0),
            "tpr": F.lit(0.0),
        }
    )
    return auc_lookup.join(origins_df.unionByName(curve_df), id_col="point").drop(
        GROUP, "trapezoid"
    )


def _counts_per_score(
    df: DataFrame, label: str, score: str, by: Sequence[str]
) -> DataFrame:
    return (
        df.dropna(subset=[label, score])
        .groupBy(*by, F.col(score).cast("double").alias("threshold"))
        .agg(
            F.count_if(F.col(label) == 1).alias("pos"),
            F.count_if(F.col(label) != 1).alias("neg"),
        )
    )


def _aggregate_auc(range_stats_df: DataFrame, by: Sequence[str]) -> DataFrame:
    cross_range_wins = sum_preceding_ranges("pos").cast("double") * F.col("neg")
    return (
        range_stats_df.withColumn(GROUP, F.struct(F.lit(0), *by))
        .withColumn("wins", F.col("wins") + cross_range_wins)
        .groupBy(*by)
        .agg(
            F.sum("pos").alias("n_positive"),
            F.sum("neg").alias("n_negative"),
            safe_divide(
                F.sum("wins"), F.sum("pos").cast("double") * F.sum("neg")
            ).alias("auc"),
        )
    )
