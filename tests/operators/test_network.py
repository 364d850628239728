import tracemalloc
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from fitloom.operators import blocks
from fitloom.operators.blocks import SHARD, AggregationPass, Sharding, shuffled_blocks
from fitloom.operators.network import (
    fit_networks,
)


@pytest.fixture(scope="module")
def xor(spark):
    points = np.random.default_rng(0).uniform(-1, 1, (3000, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    pdf = pd.DataFrame({"id": range(3000), "x": points.tolist(), "y": labels})
    return spark.createDataFrame(pdf)


def test_shard_aggregation_bounds_task_count_and_is_identical_across_cluster_sizes(
    spark, monkeypatch
):
    def aggregate_block(block):
        sines = np.sin(np.outer(block["id"], range(50)), dtype=np.float32)
        return len(block["id"]), len(set(block[SHARD])), sines.sum(axis=0)

    results = []
    for slots, expected_tasks in ((3, 3), (64, 24)):
        monkeypatch.setattr(blocks, "task_slots", lambda _: slots)
        with shuffled_blocks(
            spark.range(10_000), "id", Sharding(rows=50)
        ) as packed_blocks:
            n_rows, n_shards, sine_sums = packed_blocks.aggregate(
                AggregationPass(aggregate_block, layer=0)
            )
        assert (packed_blocks.partitions, n_rows, n_shards) == (
            expected_tasks,
            10_000,
            200,
        )
        results.append(sine_sums)
    np.testing.assert_array_equal(*results)
