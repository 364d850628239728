from collections import Counter

import numpy as np
import pytest

from fitloom.llm import sharding
from fitloom.llm.sharding import ShardTable, assign_shards, write_shards
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted,
    documents,
    with_conflicting_columns,
)


def test_fill_assigns_slots_round_robin_by_preference(monkeypatch):
    preferences = [[3, 0, 4, 1, 5, 2, 6], [0, 2, 4, 6, 1, 3, 5], [3, 4, 5, 6, 0, 1, 2]]
    monkeypatch.setattr(
        sharding, "preferences", lambda shard, _: iter(preferences[shard])
    )
    assert ShardTable.fill([2, 0, 1], 7).owners == (1, 0, 1, 0, 2, 2, 0)


def test_shards_are_balanced_and_removal_reassigns_few_other_slots():
    before = ShardTable.fill(range(50))
    after = ShardTable.fill(set(range(50)) - {7})
    assert np.ptp(list(Counter(before.owners).values())) <= 1
    reassigned = [
        old != new for old, new in zip(before.owners, after.owners) if old != 7
    ]
    assert np.mean(reassigned) < 0.01
    assert sorted(sharding.preferences(7, 101)) == list(range(101))


@pytest.mark.parametrize(
    ("shards", "slots"), [(0, 7), (3, 9), (8, 7), (1, 1), (1, 2**31 - 1)]
)
def test_fill_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        ShardTable.fill(range(shards), slots)


def test_assign_shards_distributes_rows_evenly_without_shuffle(spark, capsys):
    table = ShardTable.fill(range(8), 1009)
    sharded_df = assign_shards(spark.range(16_000).toDF("doc_id"), table)
    rows = sharded_df.collect()
    assert all(row.shard == table.owners[row.slot] for row in rows)
    assert all(
        1800 < count < 2200 for count in Counter(row.shard for row in rows).values()
    )
    sharded_df.explain()
    assert " Exchange" not in capsys.readouterr().out


def test_write_shards_preserves_edge_case_rows(spark, tmp_path):
    docs = with_conflicting_columns(documents(spark, EDGE_CASE_TEXTS), "shard")
    table = ShardTable.fill([3, 5], 7)
    rows = collect_sorted(
        write_shards(docs, table, str(tmp_path / "shards"), key_col="text")
    )
    assert [row.text for row in rows] == EDGE_CASE_TEXTS and rows[7].slot == rows[
        8
    ].slot
    assert {path.name for path in tmp_path.glob("shards/shard=*")} == {
        "shard=3",
        "shard=5",
    }
    assert_conflicting_columns_preserved(rows)
