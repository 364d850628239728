"""Campaign outcome classification with neural networks."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from fitloom.jobs import job
from fitloom.operators.network import NetworkSetting, dense
from fitloom.plans.campaigns.features import CAMPAIGN_ID
from fitloom.plans.campaigns.modelling import FOLD_SEED, load_training_table
from fitloom.plans.network_studies import (
    SWEPT_ACTIVATIONS,
    SWEPT_LOSSES,
    NetworkStudy,
    shape_grid,
    vary,
)
from fitloom.session import materialize
from fitloom.sources.folders import Output, open_output

_MSLE_LOSS = "mean_squared_logarithmic_error"
_SOFTSIGN_HIDDEN_LAYERS = dense(80) + dense(80, "softsign", count=3)

BASELINE = NetworkSetting(
    dense(9) + dense(20, count=3) + dense(2),
    "cosine_proximity",
    epochs=15,
    batch_size=20,
)
TUNED = NetworkSetting(
    _SOFTSIGN_HIDDEN_LAYERS + dense(2, "softsign"), _MSLE_LOSS, epochs=10, batch_size=2
)
SEARCH_GRID = shape_grid(
    replace(TUNED, epochs=10, batch_size=5),
    hidden_layers=6,
    widths=(40, 60, 80),
    outputs=1,
)


def load_study(spark: SparkSession, source: str) -> NetworkStudy:
    """Build a ``NetworkStudy`` from the selected, standardised campaign features."""
    vectors, feature_names = load_training_table(spark, source)
    scaled = materialize(vectors.drop("rounded"))
    return NetworkStudy(scaled, CAMPAIGN_ID, "scaled", len(feature_names), FOLD_SEED)


@job
def campaign_network_study(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Predict outcomes with baseline and tuned networks; write both models and their reports."""
    models = {"baseline": BASELINE, "tuned": TUNED}
    return load_study(spark, source).compare(models, open_output(spark, output))


@job
def campaign_network_sweeps(spark: SparkSession, source: str) -> DataFrame:
    """Sweep six hyperparameters one at a time and report train and test AUC and error.

    Each sweep builds on values chosen from earlier sweeps, as in manual tuning.
    """

    def build_deep_setting(width: int, activation: str) -> NetworkSetting:
        return replace(
            BASELINE, layers=dense(width) + dense(width, activation, count=6) + dense(2)
        )

    base = replace(build_deep_setting(40, "softsign"), loss=_MSLE_LOSS, epochs=20)
    wide_first_layer = replace(
        base, layers=dense(80) + base.layers[1:], epochs=10, batch_size=6
    )
    shallow = replace(base, layers=_SOFTSIGN_HIDDEN_LAYERS + dense(2), batch_size=3)
    return load_study(spark, source).sweep(
        width={
            width: build_deep_setting(width, "linear") for width in range(20, 101, 20)
        },
        activation={
            name: replace(build_deep_setting(40, name), epochs=20)
            for name in SWEPT_ACTIVATIONS
        },
        loss=vary(base, "loss", SWEPT_LOSSES),
        batch_size=vary(base, "batch_size", (3, 4, 5, 6, 10, 20)),
        rate=vary(wide_first_layer, "rate", (0.01, 0.02, 0.03)),
        epochs=vary(shallow, "epochs", (5, 15, 20, 35)),
    )


@job
def campaign_network_grid_search(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Tune activation, loss and width by 3-fold cross-validation; refit and save the best model."""
    folder = open_output(spark, output)
    return load_study(spark, source).search(*SEARCH_GRID, folds=3, folder=folder)


@job
def campaign_network_depth_search(
    spark: SparkSession, source: str, output: Output = None
) -> DataFrame:
    """Tune network depth by 3-fold cross-validation; refit and save the best model."""
    return load_study(spark, source).search_depth(
        20, folds=3, folder=open_output(spark, output)
    )
