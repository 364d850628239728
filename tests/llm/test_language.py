import numpy as np
import pyarrow as pa
import pytest

from fitloom.llm.language import (
    LanguageSetting,
    fit_language_model,
    identify_language,
    keep_identified,
)
from fitloom.llm.language.network import ByteGru
from fitloom.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted,
    documents,
    with_conflicting_columns,
)

# Synthetic languages. The first two share an alphabet and differ only in letter order.
SYLLABLES = {
    "up": ["abc", "def", "ghi"],
    "down": ["cba", "fed", "ihg"],
    "far": ["жу", "на", "ли"],
}
SETTING = LanguageSetting(steps=120, window_bytes=24, texts_per_language=40)


def write(language, n_words, rng):
    return " ".join("".join(rng.choice(SYLLABLES[language], 2)) for _ in range(n_words))


def labelled(spark, seed, languages):
    rng = np.random.default_rng(seed)
    rows = [
        (language, write(language, rng.integers(2, 30), rng)) for language in languages
    ]
    return create_local_df(
        spark, [*rows, (None, "abc"), ("void", None)], "lang string, text string"
    )


@pytest.fixture(scope="module")
def training_rows(spark):
    return labelled(spark, 0, ["up"] * 500 + ["down", "far"] * 20)


@pytest.fixture(scope="module")
def model(training_rows):
    return fit_language_model(training_rows, SETTING)


def test_backpropagation_through_time_matches_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteGru(*(param.astype(float) for param in ByteGru.random(3, 4, rng)))
    batch = rng.integers(97, 101, (5, 7)), rng.integers(4, size=5), rng.random((7, 5))
    for name, gradient in network.gradients(*batch)[1]._asdict().items():
        delta = 1e-6 * rng.normal(size=gradient.shape)
        net_plus, net_minus = (
            network._replace(**{name: getattr(network, name) + d})
            for d in (delta, -delta)
        )
        central_difference = (
            net_plus.gradients(*batch)[0] - net_minus.gradients(*batch)[0]
        ) / 2
        assert (gradient * delta).sum() == pytest.approx(central_difference, rel=1e-5)


def test_identifies_held_out_texts_from_byte_sequences(spark, model):
    assert model.languages == ("down", "far", "up")
    rows = identify_language(
        labelled(spark, 1, list(SYLLABLES) * 50).dropna(), model
    ).collect()
    assert [row.lang_pred for row in rows] == list(SYLLABLES) * 50


def test_model_is_invariant_to_partitioning_and_duplicates(training_rows, model):
    retrained = fit_language_model(
        training_rows.union(training_rows).repartition(5), SETTING
    )
    np.testing.assert_array_equal(retrained.network.recurrent, model.network.recurrent)


def test_pooling_covers_entire_text(model):
    rng = np.random.default_rng(0)
    texts = pa.array([write("up", 3000, rng) + write("down", 7000, rng), "abcdef"])
    np.testing.assert_allclose(model.pooled(texts)[0], [0.7, 0, 0.3], atol=0.03)
    np.testing.assert_allclose(
        model.pooled(texts)[1], model.pooled(texts[1:])[0], atol=1e-6
    )


def test_handles_edge_case_rows(spark, model):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "lang_pred", "_language"
    )
    rows = collect_sorted(identify_language(docs, model))
    assert [(row.lang_pred, row.lang_score) for row in rows[:5]] == [("und", 0.0)] * 5
    assert all(
        row.lang_pred in SYLLABLES and 1 / 3 <= row.lang_score <= 1 for row in rows[5:]
    )
    filtered_rows = collect_sorted(keep_identified(docs, model, min_score=0))
    assert filtered_rows == collect_sorted(docs)[5:]
    assert_conflicting_columns_preserved(rows + filtered_rows)


def test_filters_by_language_and_min_score(spark, model):
    docs = documents(
        spark, ["abcdef ghiabc", "жуна лижу", "abcdef " * 9 + "cbafed " * 9]
    )
    filtered_df = keep_identified(docs, model, ["up", "down"], min_score=0.7)
    assert [row.doc_id for row in filtered_df.collect()] == [0]


def test_language_is_undetermined_without_training_labels(spark, training_rows):
    model = fit_language_model(training_rows.filter("lang IS NULL"))
    assert identify_language(documents(spark, ["abc"]), model).first()[2:] == (
        "und",
        0.0,
    )
