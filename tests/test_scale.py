"""Tests for scalability properties that matter on a cluster but are not visible in small results."""

import re
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fitloom.jobs import all_jobs
from fitloom.operators import joins
from fitloom.operators.blocks import (
    BLOCK_BYTES,
    AggregationPass,
    Sharding,
    map_vectors,
    row_blocks,
    shuffled_blocks,
)
from fitloom.session import materialize, get_shared_dir, task_slots
from tests.tables import assert_tables_equal, run_reference_sql

JOBS = all_jobs()
SLOW_NODES = "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython"


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_of(spark, plan_of, monkeypatch):
    """Capture the query plans of a function's checkpoint, persist and collect calls and its result."""
    plans, df_class = [], type(spark.range(0))
    for name in ("checkpoint", "persist", "collect"):

        def record_plan(df, original_method=getattr(df_class, name)):
            plans.append(plan_of(df))
            return original_method(df)

        monkeypatch.setattr(df_class, name, record_plan)

    def explain(func, *args) -> str:
        plans.clear()
        result = func(*args)
        return "".join(
            [*plans, plan_of(result) if isinstance(result, df_class) else ""]
        )

    return explain


def is_slow_plan(plan: str) -> bool:
    """Detect ``SLOW_NODES`` or a single-partition exchange whose input is not a partial aggregate."""
    nodes = re.split(r"\n(?=\(\d+\) )", plan)
    exchange_inputs = (
        child for child, node in pairwise(nodes) if "SinglePartition" in node
    )
    return any("partial_" not in node for node in exchange_inputs) or bool(
        re.search(SLOW_NODES, plan)
    )


def test_detects_slow_plan_upstream_of_checkpoint(spark, plans_of):
    ranked_df = spark.range(9, numPartitions=2).selectExpr("rank() OVER (ORDER BY id)")
    assert is_slow_plan(plans_of(materialize, ranked_df))


@pytest.mark.parametrize(
    "name",
    [
        "campaign_sample",
        "campaign_folds",
        "campaign_value_counts",
        "spike_auc_by_site",
        "embedding_cosine_vote",
    ],
)
def test_job_avoids_single_partition_cartesian_product_and_row_udfs(
    spark, tiny, plans_of, name
):
    assert not is_slow_plan(plans_of(JOBS[name], spark, tiny))


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, tiny, plan_of):
    plan = plan_of(JOBS["category_weekly_average"](spark, tiny))
    assert "GreaterThan(goal,100.0)" in plan
    assert (
        "struct<main_category:string,goal:double,launched:timestamp_ntz,state:string>"
        in plan
    )


def test_upsert_does_not_use_salted_join(spark, tiny, tmp_path, monkeypatch):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    monkeypatch.delattr(joins.Lookup, "_salted_join")
    merged_df = JOBS["campaign_upsert"](spark, tiny, str(tmp_path))
    assert_tables_equal(merged_df.toArrow(), run_reference_sql(tiny, "campaign_upsert"))


def test_evicted_blocks_are_recomputed_deterministically(spark):
    first_ids_pass = AggregationPass(lambda block: (block["id"][:5].tolist(),))
    with shuffled_blocks(spark.range(5000).repartition(7), "id") as blocks:
        before = blocks.aggregate(first_ids_pass)
        blocks.frame.unpersist(blocking=True)
        assert blocks.aggregate(first_ids_pass) == before


def test_map_vectors_is_independent_of_partition_and_row_position(
    spark, many_partitions
):
    weights = np.random.default_rng(0).normal(size=(37, 5))
    vector = F.transform(
        F.sequence(F.lit(1), F.lit(37)), lambda n: F.sin(n + F.col("id") * 0)
    )
    result_df = spark.range(813).select(
        map_vectors(vector, lambda matrix: matrix @ weights)
    )
    assert result_df.distinct().count() == 1


def test_get_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


@pytest.fixture(scope="module")
def lopsided(tiny, tmp_path_factory) -> str:
    """Write skewed tables: a third of the rows duplicate one row and another third share a key."""
    source_dir = tmp_path_factory.mktemp("lopsided")
    for name, key in {
        "energy_readings": "site_id",
        "campaigns": "main_category",
    }.items():
        table = pq.read_table(f"{tiny}/{name}.parquet")
        rows, id_col = table.to_pylist(), table.column_names[0]
        template_row = next(
            row for row in rows if row.get("state", "successful") == "successful"
        )
        for duplicate_row, hot_key_row in zip(rows[::3], rows[1::3]):
            duplicate_row.update({**template_row, id_col: duplicate_row[id_col]})
            hot_key_row[key] = template_row[key]
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), source_dir / f"{name}.parquet"
        )
    return str(source_dir)


def test_high_cardinality_categories_are_all_encoded(spark, tiny, tmp_path):
    campaigns, updates = (
        pq.read_table(f"{tiny}/campaign{n}.parquet") for n in ("s", "_updates")
    )
    valid_id = run_reference_sql(tiny, "campaign_model_table")["campaign_id"][0].as_py()
    (template_row,) = (
        row for row in campaigns.to_pylist() if row["campaign_id"] == valid_id
    )
    rows = [
        {
            **template_row,
            "campaign_id": n,
            "update_id": n,
            "main_category": f"kind {n:05}",
        }
        for n in range(12_001)
    ]
    # Campaigns without backers add a category level but no output row, which keeps the table small.
    for row in rows:
        row["backers"] *= row["campaign_id"] % 20 == 19
    for suffix, table_rows, table in (
        ("s", rows[:-1], campaigns),
        ("_updates", rows[-3:], updates),
    ):
        path = tmp_path / f"campaign{suffix}.parquet"
        pq.write_table(pa.Table.from_pylist(table_rows, table.schema), path)
    source = str(tmp_path)
    one_hot_position = "array_position(indicators, 1)"

    assert JOBS["campaign_sample"](spark, source).count() == 600
    assert JOBS["campaign_folds"](spark, source).count() == 480
    encoded_df = JOBS["campaign_encode_new_rows"](spark, source).selectExpr(
        one_hot_position, "n_unseen"
    )
    assert sorted(encoded_df.collect()) == [(11_999, 0), (12_000, 0), (12_001, 1)]
    table = JOBS["campaign_model_table"](spark, source, f"{source}/out")
    feature_names = pq.read_table(tmp_path / "out" / "feature_names").sort_by(
        "position"
    )["feature"]
    assert feature_names[6:12_006].to_pylist() == [
        f"main_category_kind {n:05}" for n in range(12_000)
    ]
    codes = dict(table.selectExpr("campaign_id", one_hot_position).collect())
    assert codes == {n: n + 1 for n in range(19, 12_000, 20)}
    assert all(
        pq.read_metadata(file).row_group(0).num_rows < 400
        for file in table.inputFiles()
    )


def test_wide_vector_blocks_respect_byte_limit(spark):
    wide_df = spark.range(1000).selectExpr("id", "array_repeat(double(id), 12000) AS x")
    with shuffled_blocks(wide_df, "id", x="x") as blocks:
        sizes = blocks.aggregate(AggregationPass(lambda block: ([block["x"].nbytes],)))[
            0
        ]
    assert sum(sizes) == 1000 * 12_000 * 8 and max(sizes) < 1.01 * BLOCK_BYTES


def test_large_blocks_are_sent_one_per_arrow_batch(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    session = spark.newSession()
    slots = task_slots(spark)
    df = session.range(70_000 * slots, numPartitions=slots)
    with row_blocks(df, "id", x=F.array_repeat(F.lit(1.0), 20)) as blocks:
        assert {
            n for (n,) in blocks.frame.mapInArrow(get_batch_sizes, "n long").collect()
        } == {1}
    assert session.conf.get("spark.sql.execution.arrow.maxBytesPerBatch", None) is None


def test_aggregation_pass_scans_only_cached_blocks_in_its_layer(spark, monkeypatch):
    scanned_counts = []
    df_class = type(spark.range(0))

    def record_scan_count(df, original_method=df_class.toArrow):
        result = original_method(df)
        node = df._jdf.queryExecution().executedPlan().finalPhysicalPlan()
        while "QueryStage" in (node := node.collectLeaves().head()).nodeName():
            node = node.plan()
        scanned_counts.append(node.metrics().apply("numOutputRows").value())
        return result

    monkeypatch.setattr(df_class, "toArrow", record_scan_count)
    with shuffled_blocks(
        spark.range(4_000), "id", Sharding(rows=200, per_round=4)
    ) as blocks:
        passes = [
            AggregationPass(lambda block: (len(block["id"]),), layer=n)
            for n in range(blocks.depth)
        ]
        assert sum(blocks.aggregate(agg_pass)[0] for agg_pass in passes) == 4_000
        assert len(scanned_counts) == 5 and sum(scanned_counts) == blocks.frame.count()
