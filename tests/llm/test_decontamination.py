import re
from collections import Counter

import pytest

from fitloom.llm.decontamination import (
    WORD_PATTERN,
    drop_contaminated,
    find_contamination,
)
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


def benchmark(spark, items):
    return create_local_df(spark, items, "item_id long, text string")


def tokenize(text):
    return re.findall(WORD_PATTERN, (text or "").encode().lower().decode())


def brute_force_overlap(text, items):
    words = tokenize(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in items
    ):
        ngram_size = min(len(item_words), 13)
        ngrams = {
            tuple(item_words[i : i + ngram_size])
            for i in range(len(item_words) - ngram_size + 1)
        }
        for i in (
            range(len(words) - ngram_size + 1) if set(item_words) & set(words) else ()
        ):
            if tuple(words[i : i + ngram_size]) in ngrams:
                hit_positions.update(range(i, i + ngram_size))
                matched_ids.add(item_id)
    return len(words), hit_positions, sorted(matched_ids - {None})


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_hits_match_brute_force_scan(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    monkeypatch.setattr(joins, "_ROWS_PER_SALT", 5)
    # With a small vocabulary, most positions that pass the prefix filter fail the exact check.
    generator = RandomTextGenerator(vocabulary=5)
    passages = [generator.words(length) for length in (3, 4, 5, 12, 13, 14, 30, 60)]
    items = [
        *enumerate(map(" ".join, passages)),
        (7, "漢字"),
        (8, "Same ROW"),
        (9, None),
        (10, "?"),
    ]
    items += [(11, items[6][1]), (None, "12345 678"), (12, "ünïcödé"), items[0]]
    padded_passages = [
        generator.words(n_before) + passage[offset:] + generator.words(n_after)
        for passage in passages
        for n_before, offset, n_after in ((0, 0, 0), (0, 1, 9), (300, 0, 0), (5, 17, 5))
    ]
    texts = [*(", ".join(words).upper() for words in padded_passages), *EDGE_CASE_TEXTS]
    docs = with_conflicting_columns(documents(spark, texts), "n_words", "window")
    actual = collect_sorted(
        find_contamination(docs.union(docs.limit(3)), benchmark(spark, items))
    )
    for row, text in zip(actual, texts, strict=True):
        n_words, hit_positions, item_ids = brute_force_overlap(text, items)
        assert (row.n_words, row.n_hit, row.item_ids) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [
            position for span in row.hit_spans for position in range(*span)
        ] == sorted(hit_positions)
        assert row.contaminated == (
            len(hit_positions) > 0 and 20 * len(hit_positions) >= n_words
        )


def test_drops_documents_with_at_least_five_percent_overlap(spark):
    generator = RandomTextGenerator()
    item_words = generator.words(13)
    texts = [
        " ".join(item_words + generator.words(length)) for length in (247, 248)
    ] + [None]
    docs = with_conflicting_columns(documents(spark, texts), "contaminated")
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, " ".join(item_words))]))
    assert clean_df.columns == docs.columns and [
        row.doc_id for row in collect_sorted(clean_df)
    ] == [1, 2]
    assert_conflicting_columns_preserved(clean_df.collect())


@pytest.mark.parametrize("broadcast_bytes", [joins.BROADCAST_BYTES, 0])
def test_rows_with_null_or_duplicate_ids_are_filtered_independently(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", broadcast_bytes)
    item_text = " ".join(RandomTextGenerator().words(13))
    clean_rows = [(None, "clean"), (None, None), (1, "clean"), (1, "clean"), (2, "")]
    rows = [*clean_rows, (None, item_text), (1, item_text), (1, item_text)]
    docs = create_local_df(spark, rows, "doc_id long, text string")
    clean_df = drop_contaminated(docs, benchmark(spark, [(1, item_text)]))
    assert Counter(map(tuple, clean_df.collect())) == Counter(clean_rows)
