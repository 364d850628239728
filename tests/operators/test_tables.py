"""Tests for the cleaning, join, ordering, sampling, encoding and profiling operators."""

from collections import Counter
from math import inf, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from fitloom.functions.hashing import name_digest
from fitloom.operators import cleaning, joins, ordering, sampling
from fitloom.operators.encoding import Levels, Vocabulary, ordinal_encode
from fitloom.operators.scaling import Standardizer
from fitloom.session import RowLimitExceededError, create_local_df

pytestmark = pytest.mark.usefixtures("many_partitions")


def sort_by_hash(ids, seed):
    return sorted(ids, key=lambda row_id: name_digest(row_id, seed))


def test_drops_duplicate_columns_and_projects_by_name_or_position(spark):
    df = spark.sql("SELECT 1 AS a, 2 AS `b.c`, 3 AS a, 4 AS d")
    deduplicated_df = cleaning.drop_duplicate_columns(df)
    assert deduplicated_df.first().asDict() == {"a": 1, "b.c": 2, "d": 4}
    projected_df = cleaning.project(
        deduplicated_df, keep=[2, "b.c", 0], drop=["a"], rename={"d": "e"}
    )
    assert projected_df.first().asDict() == {"e": 4, "b.c": 2}


def test_require_features_rejects_label_column(spark):
    with pytest.raises(ValueError, match="cannot also be a feature"):
        cleaning.require_features(spark.range(1), ["id"], "id")


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_above_broadcast_threshold_matches_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(joins, "_ROWS_PER_SALT", 50)
    df = spark.range(3000).selectExpr(
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id END AS key", "id"
    )
    lookup_df = spark.range(1500).selectExpr("int(id) AS key", "-id AS value")
    lookup = joins.Lookup(lookup_df, ["key"], broadcast_bytes=1000)
    assert not lookup.is_small and joins.Lookup(lookup_df, ["key"]).is_small
    joined_df = lookup.join(df, how, "id")
    assert Counter(joined_df.collect()) == Counter(
        df.join(lookup_df, "key", how).collect()
    )


def test_salting_distributes_hot_key_across_partitions(spark, monkeypatch, request):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    )
    monkeypatch.setattr(joins, "_ROWS_PER_SALT", 50)
    lookup = joins.Lookup(spark.range(10).toDF("key"), ["key"], broadcast_bytes=0)
    joined_df = lookup.join(
        spark.range(0, 3000, 1, 1).selectExpr("id % 1 AS key", "id"), id_col="id"
    )
    assert (
        max(Counter(joined_df.select(F.spark_partition_id()).collect()).values()) < 1000
    )


def test_missing_values_sort_last_in_either_direction(spark):
    df = create_local_df(
        spark, enumerate([1.0, nan, None, 3.0, 3.0]), "id int, x double"
    )
    assert [row.id for row in ordering.top_k(df, "x", 3, "id").collect()] == [3, 4, 0]
    assert [row.id for row in ordering.sort_rows(df, "x", "id").collect()] == [
        0,
        3,
        4,
        1,
        2,
    ]


def test_running_totals_span_range_partitions_including_null_group(spark):
    df = spark.range(1000).selectExpr(
        "nullif(least(id % 7, 2), 2) AS kind", "id", "id % 5 AS n"
    )
    totals = Counter()
    rows = ordering.with_running_totals(df, ["n"], [F.desc("id")], ["kind"]).collect()
    for row in sorted(rows, key=lambda row: -row.id):
        totals[row.kind] += row.n
        assert row.running_n == totals[row.kind]
    assert len(rows) == 1000 and all(row.total_n == totals[row.kind] for row in rows)


@pytest.mark.parametrize("bins", [1, 256])
@pytest.mark.parametrize(
    ("n", "share", "held_out"),
    [(10, 0.225, 3), (100, 0.07, 7), (50_000, 0.3, 15_000), (5, 0, 0)],
)
def test_exact_split_holds_out_rows_with_lowest_hashes(
    spark, monkeypatch, bins, n, share, held_out
):
    monkeypatch.setattr(sampling, "_BINS_PER_DOUBLING", bins)
    split_df = sampling.train_test_split(
        spark.range(n).repartition(5), "id", share, seed=3
    )
    test_ids = [row.id for row in sampling.filter_test_rows(split_df).collect()]
    assert sorted(test_ids) == sorted(sort_by_hash(range(n), 3)[:held_out])


def test_stratified_split_uses_largest_remainder_allocation(spark):
    df = create_local_df(
        spark, enumerate(["a"] * 5 + ["b"] * 5 + [None] * 3), "id int, kind string"
    )
    split_df = sampling.train_test_split(df, "id", 0.3, seed=0, stratify="kind")
    stratum_counts = Counter(
        row.kind for row in sampling.filter_test_rows(split_df).collect()
    )
    assert stratum_counts == {"a": 2, "b": 1, None: 1}


def test_approximate_split_is_close_to_requested_fraction(spark):
    split_df = sampling.train_test_split(
        spark.range(10_000), "id", 0.2, seed=0, exact=False
    )
    assert sampling.filter_test_rows(split_df).count() == pytest.approx(2000, abs=150)


def test_sample_rows_returns_exact_size_and_reports_insufficient_rows(spark, caplog):
    sample = (
        sampling.sample_rows(spark.range(5000), 120, "id", seed=0)
        .orderBy("draw_no")
        .collect()
    )
    assert [row.draw_no for row in sample] == list(range(1, 121))
    assert [row.id for row in sample] == sort_by_hash(range(5000), 0)[:120]
    with pytest.raises(ValueError, match="only 3"):
        sampling.sample_rows(spark.range(3), 4, "id", seed=0)
    assert (
        sampling.sample_rows(spark.range(3), 4, "id", seed=0, allow_fewer=True).count()
        == 3
    )
    assert "only 3" in caplog.text


def test_ordinal_encode_handles_high_cardinality_column(spark):
    df = spark.range(2000).selectExpr("nullif(3 * (id % 1000), 0) AS x")
    with pytest.raises(RowLimitExceededError):
        Vocabulary.fit(df, ["x"], max_levels=100)
    encoded = ordinal_encode(df, "x", ["x"]).collect()
    assert len(encoded) == 2000 and all(
        row.x_code == (row.x or 0) // 3 - 1 for row in encoded
    )


def test_reloaded_vocabulary_encodes_null_and_unseen_values_as_zeros(spark):
    schema = "size int, blank string"
    df = create_local_df(spark, [(10, None), (9, None)], schema)
    vocabulary = Vocabulary.from_frame(Vocabulary.fit(df, df.columns).to_frame(spark))
    assert vocabulary.feature_names == ["size_9", "size_10"]
    levels = Levels(Levels(df, df.columns).table, df.columns)
    new_df = create_local_df(spark, [(10, None), (11, "x"), (None, None)], schema)
    indexed_df = levels.with_codes(new_df, "size")
    encoded = indexed_df.select(levels.indicators(), levels.count_unseen()).collect()
    assert encoded == [([0, 1], 0), ([0, 0], 2), ([0, 0], 0)]


def test_standardizer_uses_population_stddev_and_zeroes_constant_columns(spark):
    df = create_local_df(
        spark, [(x, 0.1) for x in (1.0, 2.0, 3.0, inf)] * 7, "x double, flat double"
    )
    scaled = Standardizer.fit(df, ["x", "flat"]).transform(df).collect()[:4]
    assert [row.x for row in scaled] == pytest.approx([-1.224745, 0, 1.224745, inf])
    assert [row.flat for row in scaled] == [0] * 4
