import json
import os
from itertools import batched, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fitloom.llm.bpe import BpeVocabulary, codec, decode_tokens, encode_texts
from fitloom.llm.bpe import words as word_rules
from fitloom.llm.bpe.trie import TrieEncoder
from fitloom.llm.jobs import TOKENIZER_FILE, load_vocabulary
from fitloom.session import create_local_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    assert_conflicting_columns_preserved,
    collect_sorted,
    documents,
    with_conflicting_columns,
)

EDGE_CASE_FRAGMENTS = [
    "<|endoftext|>",
    "'s",
    "'LL",
    " ",
    "  ",
    "\n",
    "\r\n",
    "\x1c",
    "\x85",
    "the",
    "½",
    "==",
]
FRAGMENT_STRATEGY = st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(
    exclude_categories=["Cs"]
)


@pytest.fixture(scope="module")
def tokenizer_file():
    return Path(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


@pytest.fixture(scope="module")
def library(tokenizer_file):
    return Tokenizer.from_file(str(tokenizer_file))


@pytest.fixture(scope="module")
def vocabulary():
    return load_vocabulary()


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return codec.Encoder(vocabulary)


def encode_token_ids(encoder, text):
    return np.frombuffer(encoder.encode(pa.array([text]))[0].as_py(), "<u4").tolist()


@settings(deadline=None, max_examples=500, database=None)
@given(st.lists(FRAGMENT_STRATEGY).map("".join))
def test_encoding_matches_tokenizers_library(encoder, library, text):
    assert (
        encode_token_ids(encoder, text)
        == library.encode(text, add_special_tokens=False).ids
    )


def test_pre_tokenization_matches_tokenizers_library_for_all_code_points(
    encoder, library
):
    code_points = np.delete(np.arange(0x110000), slice(0xD800, 0xE000))
    # Sort by character class so that a single misclassified character would split a run.
    sorted_code_points = code_points[
        np.argsort(encoder.splitter.kinds[code_points], kind="stable")
    ]
    for batch in batched(sorted_code_points.tolist(), 2**16):
        text = "".join(map(chr, batch))
        expected = [
            text[start:end]
            for _, (start, end) in library.pre_tokenizer.pre_tokenize_str(text)
        ]
        assert encoder.splitter.split(pa.array([text]))[0].to_pylist() == expected


def test_words_do_not_cross_text_boundaries(encoder, library):
    fragments = ["", "'", "l", "s", "re", " ", "\u2003", "7", "<|endof", "text|>"]
    texts = list(map("".join, product(fragments, repeat=4)))
    np.random.default_rng(0).shuffle(texts)
    encoded = encoder.encode(pa.array(["left out", *texts])[1:]).to_pylist()
    expected = [encoding.ids for encoding in library.encode_batch(texts)]
    assert [np.frombuffer(ids, "<u4").tolist() for ids in encoded] == expected


def test_cache_eviction_and_chunking_do_not_affect_encoding(
    encoder, library, monkeypatch
):
    monkeypatch.setattr(codec, "_MEMORY_BYTES", 0)
    monkeypatch.setattr(word_rules, "_PORTION_BYTES", 1)
    for text in (
        "one two<|endoftext|>three",
        "".join(map("".join, product(EDGE_CASE_FRAGMENTS, repeat=3))),
    ):
        assert encode_token_ids(encoder, text) == library.encode(text).ids


def test_overlapping_and_unreachable_merges(tokenizer_file, tmp_path):
    spec = json.loads(tokenizer_file.read_text())
    merges = [
        merge.split()
        for merge in ("a a", "b c", "a b", "ab c", "aa a", "aa aa", "bc a")
    ]
    tokens = [token for token in spec["model"]["vocab"] if len(token) == 1] + list(
        map("".join, merges)
    )
    spec["model"].update(
        vocab={token: n for n, token in enumerate(tokens[::-1])}, merges=merges
    )
    (path := tmp_path / "tiny.json").write_text(json.dumps(spec | {"added_tokens": []}))
    words = [
        "".join(letters) for n in range(1, 8) for letters in product("abc", repeat=n)
    ]
    expected = [
        encoding.ids for encoding in Tokenizer.from_file(str(path)).encode_batch(words)
    ]
    assert dict(TrieEncoder(BpeVocabulary.load(path)).encode(words)) == dict(
        zip(words, expected)
    )


def test_shared_prefix_is_encoded_once(encoder, monkeypatch):
    original_extend = encoder.trie._extend
    encoded_prefixes = []

    def extend_spy(last_tokens, prefix, tail):
        encoded_prefixes.extend(
            prefix[:end] for end in range(len(last_tokens), len(prefix) + 1)
        )
        return original_extend(last_tokens, prefix, tail)

    monkeypatch.setattr(encoder.trie, "_extend", extend_spy)
    words = ["international", "internet", "inter", "internal", "into"]
    assert dict(encoder.trie.encode(words)).keys() == set(words)
    assert sorted(encoded_prefixes) == sorted(
        {w[: n + 1].encode() for w in words for n in range(len(w))}
    )


@pytest.mark.parametrize("packed", [False, True])
def test_edge_case_rows_round_trip(spark, vocabulary, library, packed):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "token_ids", "decoded"
    ).coalesce(2)
    rows = collect_sorted(
        decode_tokens(encode_texts(docs, vocabulary, packed), vocabulary)
    )
    for row, text in zip(rows, EDGE_CASE_TEXTS, strict=True):
        ids = np.frombuffer(row.token_ids, "<u4").tolist() if packed else row.token_ids
        assert ids == library.encode(text or "").ids
        assert (row.n_tokens, row.decoded, row.text) == (len(ids), text or "", text)
    assert_conflicting_columns_preserved(rows)


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, vocabulary, library
):
    invalid_utf8_ids = [*library.encode("漢字").ids[:-1], 50256, 64]
    rows = [(0, None), (1, []), (2, [64, None, -1, 99_999, 65]), (3, invalid_utf8_ids)]
    decoded_df = decode_tokens(
        create_local_df(spark, rows, "doc_id long, token_ids array<int>"), vocabulary
    )
    expected = [
        "",
        "",
        "ab",
        library.decode(invalid_utf8_ids, skip_special_tokens=False),
    ]
    assert [row.decoded for row in collect_sorted(decoded_df)] == expected


def test_rejects_non_byte_level_tokenizer(tokenizer_file):
    with pytest.raises(ValueError, match="byte-level"):
        BpeVocabulary.load(tokenizer_file.with_name("word_bpe_49k.json"))
