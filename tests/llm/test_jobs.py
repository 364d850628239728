"""End-to-end tests for the corpus jobs and the pipeline that chains the operators."""

import hashlib
import os
import re
import zlib
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from fitloom.llm import jobs
from fitloom.llm.__main__ import main
from fitloom.sources.folders import OutputFolder
from fitloom.sql_statements import build_job_sql
from tests import brute_force
from tests.jobs.inputs import to_sorted_pandas
from tests.llm.corpus import CONFLICTING_COLUMNS
from tests.tables import assert_tables_equal


def table(source, name):
    return pd.read_parquet(f"{source}/{name}.parquet")


def sha256(data):
    return hashlib.sha256(data).hexdigest()


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    )


def test_contamination_matches_reference_sql(spark, tiny):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.register(name, table(tiny, name))
        expected = pa.table(connection.sql(build_job_sql("benchmark_contamination")))
    assert any(expected["contaminated"].to_pylist())
    assert_tables_equal(jobs.benchmark_contamination(spark, tiny).toArrow(), expected)


def test_token_digests_match_tokenizers_library(spark, tiny, tokenizer):
    actual = to_sorted_pandas(jobs.token_digests(spark, tiny), "doc_id")
    for row, text in zip(
        actual.itertuples(), table(tiny, "documents").text, strict=True
    ):
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4")
        assert row[2:] == (len(ids), sha256(ids.tobytes()), sha256(text.encode()))


def test_secret_findings_include_all_known_pattern_matches(spark, small):
    actual = to_sorted_pandas(jobs.secret_findings(spark, small), "doc_id")
    assert actual.n_hex.any() and actual.spans.str.contains("literal").any()
    for row, text in zip(
        actual.itertuples(), table(small, "documents").text, strict=True
    ):
        pattern_spans = [
            span for span in row.spans.split(",") if span and "literal" not in span
        ]
        assert row.base_sha256 == sha256(",".join(pattern_spans).encode())
        assert row.n_assign + row.n_access + row.n_hex == len(pattern_spans)
        assert row.n_hex == sum(
            len(hex_run) >= 32 for hex_run in re.findall("[0-9a-f]+", text)
        )


def test_language_accuracy_on_held_out_documents(spark, small):
    actual = to_sorted_pandas(jobs.document_languages(spark, small), "doc_id")
    assert actual.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in actual.doc_id
    ]
    assert (actual.lang_pred == table(small, "documents").lang)[
        actual.held_out
    ].mean() > 0.98


def test_quality_ranks_held_out_documents_without_label_leakage(spark, small, tmp_path):
    actual = to_sorted_pandas(jobs.quality_scores(spark, small), "doc_id")
    labels = table(small, "labels").merge(actual)
    held_out = labels[labels.held_out]
    assert brute_force.auc(held_out.quality, held_out.score) > 0.95
    assert (held_out.predicted == held_out.quality).mean() > 0.93
    flipped_labels = labels.assign(quality=labels.quality ^ labels.held_out)[
        ["doc_id", "quality"]
    ]
    flipped_labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{small}/documents.parquet")
    assert to_sorted_pandas(jobs.quality_scores(spark, str(tmp_path)), "doc_id").equals(
        actual
    )


def test_cli_writes_result_and_shards(spark, tiny, tmp_path):
    main(["document_shards", "--source", tiny, "--output", str(tmp_path)])
    shards, result = (pd.read_parquet(tmp_path / name) for name in ("shards", "result"))
    assert sorted(shards.text) == sorted(table(tiny, "documents").text)
    assert dict(zip(shards.doc_id, shards.shard)) == dict(
        zip(result.doc_id, result.shard)
    )


@pytest.mark.parametrize("job", [*jobs.CORPUS_JOBS, corpus_pipeline.run])
def test_empty_tables_produce_empty_result(spark, tiny, tmp_path, job):
    for name in jobs.CORPUS_TABLES:
        empty_table = pq.read_schema(f"{tiny}/{name}.parquet").empty_table()
        pq.write_table(empty_table, tmp_path / f"{name}.parquet")
    assert job(spark, str(tmp_path)).collect() == []


def test_pipeline_applies_every_stage_and_resumes_on_rerun(
    spark, tiny, tokenizer, tmp_path
):
    docs, benchmark = table(tiny, "documents"), table(tiny, "benchmark")
    words = " ".join(docs.text[docs.lang == "en"]).split()[::-1]
    clean_texts = [" ".join(words[start : start + 200]) for start in (0, 200, 400)]
    injected_texts = {
        1000: None,
        1001: "12345 !!!",
        1002: clean_texts[0],
        1003: clean_texts[0] + " the end",
        1004: f"{clean_texts[1]} {benchmark.text[2]}",
        # This is a fake password for testing.
        1005: f'{clean_texts[2]} db_pwd = "t0p!Qz81#kLm"',
        1006: " ".join(words[600:] * 4),
    }
    injected_docs = pd.DataFrame(
        {"doc_id": injected_texts.keys(), "text": injected_texts.values(), "n_chars": 0}
    )
    docs = pd.concat([docs, injected_docs, injected_docs]).assign(
        **dict.fromkeys(CONFLICTING_COLUMNS, "mine")
    )
    docs.to_parquet(tmp_path / "documents.parquet", index=False)
    benchmark.to_parquet(tmp_path / "benchmark.parquet")

    folder = OutputFolder(spark, str(tmp_path / "out"), resume=True)
    result = to_sorted_pandas(
        corpus_pipeline.run(spark, str(tmp_path), folder), "doc_id"
    )
    stages = [
        to_sorted_pandas(folder.read(name), "doc_id")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(list(stage) == list(docs) for stage in stages)
    assert (stages[0].doc_id < 1000).sum() >= 199
    assert [stage.doc_id[stage.doc_id >= 1000].tolist() for stage in stages[1:]] == [
        [1002, 1004, 1005, 1006],
        [1002, 1005, 1006],
        [1002, 1005, 1006],
    ]
    redacted = stages[-1].set_index("doc_id")
    assert redacted.text[1005].endswith('db_pwd = "[REDACTED]"')
    assert redacted.n_chars.tolist() == redacted.text.str.len().tolist()
    assert result.round_trips.all()
    assert (
        tokenizer.decode_batch(list(map(list, result.token_ids)))
        == redacted.text.tolist()
    )

    (tmp_path / "benchmark.parquet").write_text(
        "a resumed run must not need this table"
    )
    assert corpus_pipeline.run(spark, str(tmp_path), folder).count() == len(result)
