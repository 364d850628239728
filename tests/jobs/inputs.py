"""Model inputs as NumPy arrays, loaded from the reference SQL queries rather than from Spark."""

from __future__ import annotations

import numpy as np
import pandas as pd

from fitloom.plans.energy.features import SCREENED_FEATURES
from tests.tables import run_reference_sql_as_pandas


def load_spike_points(source: str) -> tuple[pd.DataFrame, np.ndarray]:
    table = run_reference_sql_as_pandas(source, "spike_training_table", "reading_id")
    return table, table[sorted(SCREENED_FEATURES)].to_numpy()


def campaign_vectors(source: str) -> tuple[pd.DataFrame, np.ndarray]:
    table = run_reference_sql_as_pandas(source, "campaign_split", "campaign_id")
    return table, np.hstack([np.stack(table.numbers), np.stack(table.indicators)])


def load_campaign_points_in_hundredths(source: str) -> tuple[pd.DataFrame, np.ndarray]:
    """Load the rounded features scaled by 100 so that distances between them are exact."""
    long_df = run_reference_sql_as_pandas(
        source, "campaign_training_table", "campaign_id"
    )
    wide_df = long_df.pivot(
        index=["campaign_id", "split", "label"], columns="feature", values="rounded"
    )
    return wide_df.index.to_frame(index=False), np.rint(wide_df.to_numpy() * 100)


def to_sorted_pandas(df, *sort_columns: str) -> pd.DataFrame:
    return df.toArrow().to_pandas().sort_values(list(sort_columns), ignore_index=True)
