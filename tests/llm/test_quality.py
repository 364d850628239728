import numpy as np
import pyarrow as pa
import pytest

from fitloom.llm.quality import (
    Ftrl,
    QualitySetting,
    fit_quality_model,
    hashed_ngrams,
    score_quality,
)
from fitloom.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    RandomTextGenerator,
    assert_conflicting_columns_preserved,
    collect_sorted,
    documents,
    with_conflicting_columns,
)


def create_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


def test_ftrl_without_regularization_matches_adagrad():
    setting = QualitySetting(bits=2, l1=0, l2=0)
    rng = np.random.default_rng(0)
    optimizer = Ftrl(setting)
    weights = np.zeros(5)
    squared_gradient_sum = np.zeros(5)
    for values, label in zip(rng.normal(size=(50, 5)), rng.integers(2, size=50)):
        optimizer.update(np.arange(5), values, label)
        gradient = (1 / (1 + np.exp(-weights @ values)) - label) * values
        squared_gradient_sum += gradient**2
        weights -= (
            setting.alpha * gradient / (setting.beta + np.sqrt(squared_gradient_sum))
        )
    np.testing.assert_allclose(optimizer.weights(), weights)


def test_l1_penalty_keeps_weak_feature_weight_at_zero():
    optimizer = Ftrl(QualitySetting(bits=1))
    optimizer.update(np.arange(2), np.array([1.0, 0.1]), 1)
    assert optimizer.weights()[0] > 0 and optimizer.weights()[1] == 0


def test_feature_vectors_are_normalized_and_independent_of_batch():
    texts = ["b c c", "", "c d | e", "e"]
    setting = QualitySetting()
    for text, (features, values) in zip(
        texts, hashed_ngrams(pa.array(texts), setting).rows()
    ):
        unbatched = hashed_ngrams(pa.array([text]), setting)
        np.testing.assert_array_equal(
            [features, values], [unbatched.features, unbatched.values]
        )
        assert np.linalg.norm(values[:-1]) == pytest.approx(1 if text else 0)


def test_learns_word_order_from_sharded_sample_regardless_of_partitioning(spark):
    generator = RandomTextGenerator(vocabulary=30)
    phrases = ("not good very bad", "very good not bad")
    docs = documents(
        spark, [" ".join([*generator.words(9), phrases[n % 2]]) for n in range(900)]
    )
    labels = create_labels_df(spark, [(n, n % 2) for n in range(700)])
    setting = QualitySetting(max_examples=600, shard_examples=200)
    model = fit_quality_model(docs, labels, setting)
    retrained = fit_quality_model(docs.repartition(3), labels, setting)
    np.testing.assert_array_equal(model.weights, retrained.weights)
    held_out = score_quality(docs.filter("doc_id >= 700"), model).collect()
    assert [round(row.quality_score) for row in held_out] == [
        row.doc_id % 2 for row in held_out
    ]


def test_handles_edge_case_rows_and_labels(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "quality", "quality_score"
    )
    labels = create_labels_df(
        spark, [(0, 0), (1, 1), (1, 0), (5, None), (None, 1), (10, 1), (99, 0)]
    )
    rows = collect_sorted(score_quality(docs, fit_quality_model(docs, labels)))
    scores = [row.quality_score for row in rows]
    assert len(scores) == len(EDGE_CASE_TEXTS) and all(
        0 < score < 1 for score in scores
    )
    assert scores[0] == scores[1] < scores[10] and scores[7] == scores[8]
    assert_conflicting_columns_preserved(rows)
    untrained_scores_df = score_quality(docs, fit_quality_model(docs, labels.limit(0)))
    assert {row.quality_score for row in untrained_scores_df.collect()} == {0.5}
