"""End-to-end tests for the corpus pipeline. All passwords and keys are fake."""

from pathlib import Path

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from shelfstats.llm.queries import TOKENIZER
from shelfstats.llm.tokenizing import get_tokenizer_path
from shelfstats.workspace import new_folder
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    replace_words,
    make_empty_documents,
    make_edge_case_documents,
    make_random_text,
)
from tests.support import make_df, collect_sorted_rows

ITEM = make_random_text(50, 30)


def write_documents_folder(docs, path):
    docs.write.parquet(f"{path}/documents.parquet")
    make_df(
        docs.sparkSession, "item_id bigint, text string", [(1, ITEM)]
    ).write.parquet(f"{path}/benchmark.parquet")
    return str(path)


def test_each_stage_transforms_rows_and_preserves_intermediate_schema(spark, tmp_path):
    texts = {
        10: "spam " * 100,
        11: make_random_text(11, 200),
        12: replace_words(make_random_text(11, 200), [100]),
        13: f"{make_random_text(13, 60)} {replace_words(ITEM, [9, 20])}",
        14: f"{make_random_text(14, 60)} password=hunter22",
    }
    docs = make_edge_case_documents(
        spark,
        EDGE_CASE_ROWS + [(n, text, "en", "a", len(text)) for n, text in texts.items()],
    )
    data_dir = write_documents_folder(docs, tmp_path)
    expected_dtypes = docs.dtypes
    doc_ids_by_stage = []
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == expected_dtypes
        stage(spark, docs, data_dir).write.parquet(f"{data_dir}/{name}")
        docs = spark.read.parquet(f"{data_dir}/{name}")
        doc_ids_by_stage.append(
            [doc_id for (doc_id,) in collect_sorted_rows(docs, "doc_id")]
        )
    assert doc_ids_by_stage[:2] == [
        [None, 4, 4, 5, 11, 12, 13, 14],
        [None, 4, 5, 11, 13, 14],
    ]
    assert (
        doc_ids_by_stage[2]
        == doc_ids_by_stage[3]
        == list(dict.fromkeys(doc_ids_by_stage[4]))
        == [None, 4, 5, 11, 14]
    )

    ((ids,),) = collect_sorted_rows(docs.filter("doc_id = 14"), "ids")
    expected = (
        Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER)))
        .encode(f"{make_random_text(14, 60)} password=[REDACTED]")
        .ids
    )
    assert np.frombuffer(ids, "<u4").tolist() == [*expected, 0]


def test_empty_corpus_passes_through_all_stages(spark, tmp_path):
    assert corpus_pipeline.run(
        spark, write_documents_folder(make_empty_documents(spark), tmp_path)
    ).isEmpty()


def test_failed_run_resumes_after_last_completed_stage(spark, tmp_path, monkeypatch):
    calls = []

    def run_first_stage(spark, docs, data_dir):
        calls.append("first")
        return docs.filter("doc_id > 3")

    def run_second_stage(spark, docs, data_dir):
        calls.append("second")
        return docs.filter(
            "raise_error('stopped') IS NULL" if len(calls) == 2 else "doc_id < 5"
        )

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", run_first_stage), ("second", run_second_stage)],
    )
    data_dir = write_documents_folder(make_edge_case_documents(spark), tmp_path)
    with pytest.raises(Exception, match="stopped"):
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/output")
    assert collect_sorted_rows(
        corpus_pipeline.run(spark, data_dir, f"{tmp_path}/output"), "doc_id"
    ) == [(4,), (4,)]
    assert calls == ["first", "second", "second"]


def test_rejects_existing_output_from_different_input(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(
        corpus_pipeline, "STAGES", [("copy", lambda spark, docs, data_dir: docs)]
    )
    first_dir, second_dir = (
        write_documents_folder(documents(spark, [name]), tmp_path / name)
        for name in ("first", "second")
    )
    for _ in range(2):
        assert collect_sorted_rows(
            corpus_pipeline.run(spark, first_dir, f"{tmp_path}/output")
        ) == [(0, "first")]
    documents(spark, ["later"]).write.mode("append").parquet(
        f"{first_dir}/documents.parquet"
    )
    for changed_dir in (second_dir, first_dir):
        with pytest.raises(ValueError, match="other input files"):
            corpus_pipeline.run(spark, changed_dir, f"{tmp_path}/output")


@pytest.mark.parametrize("is_kept", [False, True])
def test_completed_run_cleans_up_intermediate_tables(spark, tmp_path, is_kept):
    data_dir = write_documents_folder(
        documents(spark, [make_random_text(1, 60), make_random_text(1, 60), "short"]),
        tmp_path,
    )
    workspace = Path(new_folder(spark, "any").removeprefix("file:")).parent
    existing_paths = set(workspace.glob("*"))
    packed_df = corpus_pipeline.run(
        spark, data_dir, f"{tmp_path}/output" if is_kept else None
    )
    assert collect_sorted_rows(packed_df, "doc_id") == [(0,)]
    remaining_tables = [
        path.name.partition("-")[0]
        for path in set(workspace.glob("*")) - existing_paths
    ]
    assert remaining_tables == ([] if is_kept else ["packing"])


def test_fully_redacts_secrets_and_preserves_plain_urls(spark):
    body = "MadeUp0/" * 8
    headers = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF00FF"
    key = f"-----BEGIN RSA PRIVATE KEY-----\n{headers}\n\n{body}\nab==\n-----END RSA PRIVATE KEY-----"
    expected = {
        "password=hunter22!x#Tail99 next": "password=[REDACTED] next",
        "f(token=ab!x#Tail99), next": "f(token=[REDACTED]), next",
        'password: "correct horse battery staple" next': 'password: "[REDACTED]" next',
        "secret='my \\'own\\' words', next": "secret='[REDACTED]', next",
        'user=bob pwd="a b" next': 'user=[REDACTED] pwd="[REDACTED]" next',
        f"See\n{key}\nabove": "See\n[REDACTED]\nabove",
        key.replace("\n", "\\n"): "[REDACTED]",
        f"Fixed in {'0123abcd' * 5}, see https://git.example/x": "Fixed in [REDACTED], see https://git.example/x",
        'ask("Your password: ") or fail("no")': 'ask("Your password: ") or fail("no")',
    }
    redacted_df = corpus_pipeline.redact_secrets(
        spark, documents(spark, list(expected)), ""
    )
    assert collect_sorted_rows(redacted_df) == [*enumerate(expected.values())]
