from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fitloom.llm.near_duplicates import (
    OrderMinHash,
    alignment,
    drop_near_duplicates,
    duplicate_classes,
    groups,
)
from fitloom.llm.near_duplicates.components import connected_components
from fitloom.llm.near_duplicates.overlap import find_overlap_candidates
from fitloom.llm.near_duplicates.sketch import label_occurrences, word_hashes
from fitloom.operators import joins
from fitloom.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    assert_conflicting_columns_preserved,
    collect_sorted,
    documents,
    with_conflicting_columns,
)

METHOD = OrderMinHash()


def count_matches_by_dp(first, second):
    row = [0] * (len(second) + 1)
    for first_item in first:
        prev_row, row = row, [0]
        for j, second_item in enumerate(second):
            row.append(
                prev_row[j] + 1
                if first_item == second_item
                else max(row[j], prev_row[j + 1])
            )
    return row[-1]


def brute_force_clusters(texts):
    shingle_lists = [
        [tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))] for w in texts
    ]
    cluster_ids = merge_clusters_pairwise(shingle_lists, list(range(len(texts))))
    return merge_clusters_pairwise(
        [list(dict.fromkeys(shingles)) for shingles in shingle_lists], cluster_ids
    )


def merge_clusters_pairwise(shingles, cluster_ids):
    shingle_counts = list(map(Counter, shingles))
    for a, b in combinations(range(len(shingles)), 2):
        total = len(shingles[a]) + len(shingles[b])
        if (
            cluster_ids[a] != cluster_ids[b]
            and (shingle_counts[a] & shingle_counts[b]).total() > 0.43 * total
        ):
            lcs_length = count_matches_by_dp(shingles[a], shingles[b])
            if 5 * lcs_length >= 4 * (total - lcs_length):
                low, high = sorted((cluster_ids[a], cluster_ids[b]))
                cluster_ids = [
                    low if cluster_id == high else cluster_id
                    for cluster_id in cluster_ids
                ]
    return cluster_ids


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(st.integers(0, 3)), st.lists(st.integers(0, 3)))
def test_banded_lcs_matches_full_dp(first, second):
    lcs_length = count_matches_by_dp(first, second)
    for min_length in range(min(len(first), len(second)) + 1):
        actual = alignment.banded_lcs_length(first, second, min_length)
        assert (
            actual == lcs_length if min_length <= lcs_length else actual <= lcs_length
        )


def test_alignment_is_exact_across_strips_and_when_narrow_band_fails(monkeypatch):
    monkeypatch.setattr(alignment, "_STRIP_COLUMNS", 16)
    generator = RandomTextGenerator(vocabulary=6)
    first = generator.words(200)
    for second in (
        generator.edited(first, 3),
        generator.edited(first, 40),
        first[20:] + first[:20],
    ):
        pair = (np.array(first), np.array(second))
        lcs_length = count_matches_by_dp(first, second)
        n_common = (Counter(first) & Counter(second)).total()
        assert alignment.has_common_subsequence(*pair, lcs_length, n_common)
        assert lcs_length == n_common or not alignment.has_common_subsequence(
            *pair, lcs_length + 1, n_common
        )


def test_sketches_are_sensitive_to_shingle_order_and_repetition():
    minhash = OrderMinHash(sketch_shingles=3, n_sketches=2000)

    def compute_collision_rate(first, second):
        return np.mean(np.equal(*minhash.sketches([first, second])))

    shingles = np.random.default_rng(0).integers(2**63, size=600).astype(np.uint64)
    assert compute_collision_rate(shingles, shingles) == 1
    assert compute_collision_rate(shingles, shingles[::-1]) == 0
    assert compute_collision_rate(shingles, np.roll(shingles, 300)) == pytest.approx(
        1 / 4, abs=0.05
    )
    assert compute_collision_rate(shingles, np.tile(shingles, 2)) == pytest.approx(
        1 / 8, abs=0.05
    )
    assert compute_collision_rate(shingles[:500], shingles[100:]) == pytest.approx(
        (2 / 3) ** 3, abs=0.05
    )


def test_occurrences_are_numbered_in_text_order():
    labelled = label_occurrences(np.array([7, 9, 7, 7, 9], np.uint64))
    assert len(set(labelled)) == 5
    assert (
        labelled[[0, 2, 3]].tolist()
        == label_occurrences(np.full(3, 7, np.uint64)).tolist()
    )


@pytest.mark.parametrize("crowd_weight", [groups.CROWD_WEIGHT, 2])
def test_clusters_match_brute_force_alignment(spark, monkeypatch, crowd_weight):
    if crowd_weight == 2:
        monkeypatch.setattr(groups, "CROWD_WEIGHT", 2)
        monkeypatch.setattr(groups, "BLOCK_WEIGHT", 8)
        monkeypatch.setattr(joins, "BROADCAST_BYTES", 0)
    generator = RandomTextGenerator()
    original = generator.words(130)
    passage = generator.words(90)
    edit_chain = [generator.words(100)]
    for _ in range(12):
        edit_chain.append(generator.edited(edit_chain[-1], 2))
    variants = [generator.edited(original, i % 6) for i in range(150)]
    shared_prefix_texts = [
        passage + generator.words(length % 40) for length in range(120)
    ]
    unrelated = [generator.words(length) for length in range(1, 30)]
    texts = [
        *edit_chain,
        *variants,
        *shared_prefix_texts,
        *unrelated,
        original[40:] + original[:40],
    ]
    repeated_block = generator.words(60)
    base_text = generator.words(80)
    texts += [generator.edited(repeated_block, i % 2) * (1 + i % 4) for i in range(12)]
    texts += [base_text + base_text[-16:] * n_repeats for n_repeats in (0, 3, 9)]
    texts = [texts[i] for i in generator.rng.permutation(len(texts))]
    actual = collect_sorted(duplicate_classes(documents(spark, map(" ".join, texts))))
    assert [row.class_id for row in actual] == brute_force_clusters(texts)


def test_detects_duplicates_regardless_of_repeat_count():
    first, second = (
        np.random.default_rng(0).integers(2**63, size=(2, 60)).astype(np.uint64)
    )
    texts = [first, np.tile(first, 5), np.tile(second, 5)]
    original_buckets, repeated_buckets, unrelated_buckets = map(
        set, METHOD.buckets(texts)
    )
    assert (
        original_buckets <= repeated_buckets
        and not repeated_buckets & unrelated_buckets
    )
    assert alignment.merge_classes(texts, [0, 1, 2], METHOD).tolist() == [0, 0, 2]


@pytest.mark.parametrize("seed", range(5))
def test_merging_partially_clustered_group_matches_brute_force(seed):
    generator = RandomTextGenerator(seed)
    original = generator.words(70)
    texts = [generator.edited(original, i % 4) * (1 + (i % 7 == 0)) for i in range(40)]
    initial_ids = [0 if generator.rng.random() < 0.4 else i for i in range(len(texts))]
    shingle_arrays = list(
        map(METHOD.shingles, word_hashes(pa.array(map(" ".join, texts))))
    )
    shingle_lists = [shingles.tolist() for shingles in shingle_arrays]
    distinct_shingles = [list(dict.fromkeys(shingles)) for shingles in shingle_lists]
    expected = merge_clusters_pairwise(
        distinct_shingles, merge_clusters_pairwise(shingle_lists, initial_ids)
    )
    assert (
        alignment.merge_classes(shingle_arrays, initial_ids, METHOD).tolist()
        == expected
        != initial_ids
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_shared_passage_alone_does_not_produce_candidates(spark, partitions):
    passage = np.arange(50)
    unique_suffixes = np.arange(1000, 2000).reshape(20, 50)
    texts = [(n, n, [*passage, *unique_suffixes[n]]) for n in range(20)]
    texts += [(20, 3, texts[3][2]), (21, 21, texts[4][2][:90]), (22, 22, passage)]
    rows = [
        (n, cluster_id, np.array(words, "<u4").tobytes())
        for n, cluster_id, words in texts
    ]
    df = create_local_df(spark, rows, "id long, class long, words binary").repartition(
        partitions
    )
    candidates_df = find_overlap_candidates(df, METHOD)
    assert sorted(row.id for row in candidates_df.collect()) == [4, 21, 22]


def test_large_cluster_is_compared_only_with_non_members(spark):
    members_df = spark.range(20_000).selectExpr(
        "0 crowd", "id", "least(id, 5) class", "1 weight"
    )
    assignments = groups.build_exhaustive_groups(members_df).toArrow().to_pandas()
    assert (
        len(assignments) < 21_000
        and assignments.group.value_counts().max() < 2 * groups.BLOCK_WEIGHT
    )
    grouped_with_non_member = assignments.group.isin(
        assignments.group[assignments.id == 3]
    )
    assert assignments.id[grouped_with_non_member].nunique() == 20_000


def test_connected_components_of_path_and_star_with_high_id_center(spark):
    path = np.random.default_rng(0).permutation(24).tolist()
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])]
    edges += [(999, n) for n in range(50, 90)]
    roots = dict(
        connected_components(
            create_local_df(spark, edges, "high long, low long")
        ).collect()
    )
    assert roots == {
        **dict.fromkeys(range(1, 24), 0),
        **dict.fromkeys([*range(51, 90), 999], 50),
    }


def test_deduplicates_edge_case_rows_to_one_per_cluster(spark):
    texts = [*EDGE_CASE_TEXTS, "The same, ROW twice!", EDGE_CASE_TEXTS[-1] + "amen"]
    docs = documents(spark, texts, first_id=-2)
    docs_with_duplicates = docs.union(docs.filter("doc_id IN (3, 6)"))
    actual = collect_sorted(
        drop_near_duplicates(
            with_conflicting_columns(docs_with_duplicates, "class_id", "n_rows")
        )
    )
    assert [row.doc_id for row in actual] == [-2, 0, 1, 2, 3, 4, 5, 7, 8]
    assert_conflicting_columns_preserved(actual)
