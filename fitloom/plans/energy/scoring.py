"""Persist the tuned spike network with its preprocessing, and score unseen homes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fitloom.functions.numeric import all_finite, threshold_label
from fitloom.jobs import job
from fitloom.operators.encoding import Vocabulary
from fitloom.operators.network import Network, NetworkSetting, fit_networks
from fitloom.operators.sampling import filter_test_rows, filter_train_rows
from fitloom.operators.scaling import Standardizer
from fitloom.plans.energy.assembly import FEEDS, assemble_readings
from fitloom.plans.energy.features import (
    TIME_OF_DAY_VOCABULARY,
    READING_ID,
    load_readings,
    with_calendar_features,
)
from fitloom.plans.energy.networks import TUNED
from fitloom.plans.energy.spikes import SPIKE_THRESHOLD_WH, split_spike_data
from fitloom.plans.network_studies import require_sound
from fitloom.session import materialize
from fitloom.sources.folders import Output, OutputFolder, open_output
from fitloom.sources.schemas import RANDOM_CONTROLS, TARGET
from fitloom.sources.tables import read_table


@dataclass(frozen=True)
class SpikeModel:
    """A spike classifier: time-of-day vocabulary, scaler (in network input order) and network.

    The network has no layers if the training set was empty.
    """

    codes: Vocabulary
    scaling: Standardizer
    network: Network

    @classmethod
    def load(cls, folder: OutputFolder) -> SpikeModel:
        """Load a model written by ``save``."""
        return cls(
            Vocabulary.from_frame(folder.read("codes")),
            Standardizer.from_frame(folder.read("scaling")),
            Network.from_frame(folder.read("network")),
        )

    def save(self, folder: OutputFolder) -> None:
        """Write each model component to a table named after its field."""
        for name, component in vars(self).items():
            folder.write_report(name, component.to_frame(folder.spark))

    def score(self, readings: DataFrame) -> DataFrame:
        """Add ``score`` (the spike class margin) and ``predicted`` columns to raw readings.

        Both are null if a feature is missing or the time of day is out of vocabulary.
        """
        score = F.lit(None).cast("double")
        if self.network.matrices:
            outputs = self.network.outputs(self.scaling.vector())
            is_complete = all_finite(self.scaling.columns) & (
                F.col("time_of_day_encoded") >= 0
            )
            score = F.when(is_complete, outputs[1] - outputs[0])
        scored = with_calendar_features(readings, self.codes).withColumn("score", score)
        return scored.withColumn("predicted", (F.col("score") > 0).cast("int"))

    def score_feeds(
        self, logs: DataFrame, messages: DataFrame, reports: DataFrame
    ) -> DataFrame:
        """Score readings assembled from raw feeds, imputing random controls with training means."""
        means = zip(self.scaling.columns, self.scaling.means)
        imputed_cols = {
            name: F.lit(mean) for name, mean in means if name in RANDOM_CONTROLS
        }
        return self.score(
            assemble_readings(logs, messages, reports).withColumns(imputed_cols)
        )


def save_spike_model(
    readings: DataFrame, folder: OutputFolder, setting: NetworkSetting = TUNED
) -> None:
    """Train on raw readings, save the model and verify that its test scores match on reload."""
    vocabulary = Vocabulary.fit(
        with_calendar_features(readings, TIME_OF_DAY_VOCABULARY), ["time_of_day"]
    )
    split_df, scaler = split_spike_data(with_calendar_features(readings, vocabulary))
    train_df = materialize(
        filter_train_rows(split_df).select(
            READING_ID, "label", scaler.vector().alias("x")
        )
    )
    (run,) = fit_networks(
        train_df, READING_ID, "x", len(scaler.columns), "label", [setting]
    )
    require_sound({"the spike network": run})
    model = SpikeModel(
        vocabulary, scaler, run.network if run.history else Network([], [])
    )
    model.save(folder)

    test_df = model.score(filter_test_rows(split_df)).selectExpr(
        *readings.columns, "score AS expected"
    )
    if (
        not SpikeModel.load(folder)
        .score(test_df)
        .filter("NOT score <=> expected")
        .isEmpty()
    ):
        raise ValueError(
            f"the model in {folder.root} does not repeat its test predictions"
        )


@job
def spike_new_home_scoring(
    spark: SparkSession, source: str, output: Output = None, model: str | None = None
) -> DataFrame:
    """Predict spikes from the raw feeds of new homes with a saved network.

    If no ``model`` path is given, a new model is trained on the stored readings and saved.
    """
    folder = open_output(spark, output)
    model_folder = OutputFolder(spark, model) if model else folder.subfolder("model")
    if not model:
        save_spike_model(load_readings(spark, source), model_folder)
    scored = SpikeModel.load(model_folder).score_feeds(
        *(read_table(spark, source, feed) for feed in FEEDS)
    )
    label = threshold_label(TARGET, SPIKE_THRESHOLD_WH).alias("label")
    predictions = scored.select("home_id", "date_time", label, "score", "predicted")
    return folder.write("predictions", predictions)
