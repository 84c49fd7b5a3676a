"""Test the queries on sample tables for held-out accuracy and agreement with pure-Python references."""

import hashlib
import re
import zlib

import pandas as pd
import pytest

from shelfstats.llm import queries
from shelfstats.llm.__main__ import main
from shelfstats.llm.credentials import BASE_RULES
from tests.llm.test_credentials import reference_basic_spans


@pytest.fixture(scope="module")
def report(spark, data_dir):
    """Return a function that runs a query and joins its result with the documents and their labels."""

    def run_query(query, scale="sf0.01"):
        tables_dir = data_dir / scale
        docs, labels = (
            pd.read_parquet(tables_dir / f"{name}.parquet")
            for name in ("documents", "labels")
        )
        result = query(spark, str(tables_dir)).toArrow().to_pandas()
        assert sorted(result.doc_id) == sorted(docs.doc_id)
        return result.merge(docs).merge(labels, how="left")

    return run_query


def held_out(df, fold, n_folds):
    assert list(df.held_out) == [
        zlib.crc32(str(doc_id).encode()) % n_folds == fold for doc_id in df.doc_id
    ]
    assert df.score.between(0, 1).all()
    return df[df.held_out]


def test_predicts_held_out_languages(report):
    df = held_out(report(queries.document_languages), 1, 3)
    assert (df.lang == df.lang_pred).mean() > 0.97


def test_predicts_held_out_quality_labels(report):
    positive_rate = (
        held_out(report(queries.quality_scores, "sf0.1"), 1, 3)
        .groupby("quality")
        .predicted.mean()
    )
    assert positive_rate[0] < 0.05 and positive_rate[1] > 0.98


def test_predicts_held_out_toxicity_labels(report):
    positive_rate = (
        held_out(report(queries.toxicity_scores, "sf0.1"), 0, 5)
        .groupby("toxic")
        .predicted.mean()
    )
    assert positive_rate[0] < 0.01 and positive_rate[1] > 0.9


def test_shards_report_sizes_and_checksums(report):
    df = report(queries.document_shards)
    assert list(df["size"]) == [len(text.encode()) + 1 for text in df.text]
    assert list(df.text_crc32) == [zlib.crc32(text.encode()) for text in df.text]
    shard_sizes = df.groupby("shard")["size"].sum()
    assert (
        list(shard_sizes.index) == list(range(16))
        and shard_sizes.max() < 1.01 * shard_sizes.min()
    )


def test_secret_digest_matches_base_rule_spans(report):
    df = report(queries.secret_spans)
    rule_order = [rule.name for rule in BASE_RULES]
    for row in df.itertuples():
        spans = sorted(
            reference_basic_spans(row.text, assign_group=0),
            key=lambda span: (span[1], rule_order.index(span[0])),
        )
        serialized_spans = ",".join(
            f"{rule_name}:{start}:{end}" for rule_name, start, end in spans
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.n_assign + row.n_access + row.n_hex == len(spans)
    assert df.n_assign.sum() > 0


def test_labels_license_notices(report):
    df = report(queries.license_labels)
    mit_df = df[df.text.str.contains("Released under the MIT License", regex=False)]
    assert len(mit_df) and set(mit_df.base_labels) == set(mit_df.labels) == {"mit"}
    assert set(df[~df.text.str.contains("(?i)licen|rights")].labels) == {""}


def test_flags_documents_containing_benchmark_items(report, data_dir):
    df = report(queries.benchmark_contamination)
    items = pd.read_parquet(data_dir / "sf0.01/benchmark.parquet").text
    contains_item = df.text.map(lambda text: any(item in text for item in items))
    assert (
        contains_item.any()
        and df.contaminated[contains_item].all()
        and df.contaminated.mean() < 0.1
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.document_shards,
        queries.rule_verdicts,
        queries.secret_spans,
        queries.license_labels,
    ],
)
def test_native_query_plans_have_no_python_operators(
    spark, data_dir, monkeypatch, capsys, query
):
    original_write = type(spark.range(0)).write
    monkeypatch.setattr(
        type(spark.range(0)),
        "write",
        property(lambda df: df.explain() or original_write.fget(df)),
    )
    query(spark, str(data_dir / "sf0.001")).explain()
    plans = capsys.readouterr().out
    assert "documents.parquet" in plans and not re.search(
        "Python|Pandas|Arrow|ExistingRDD|Cartesian|NestedLoop", plans
    )


def test_cli_saves_report(spark, data_dir, tmp_path):
    main(
        [
            "packed_pieces",
            "--tables",
            str(data_dir / "sf0.001"),
            "--save",
            f"{tmp_path}/report",
        ]
    )
    pieces = pd.read_parquet(tmp_path / "report")
    assert set(pieces.doc_id) == set(
        pd.read_parquet(data_dir / "sf0.001/documents.parquet").doc_id
    )
    assert pieces.groupby("sequence_id").length.sum().max() == queries.SEQUENCE_TOKENS
