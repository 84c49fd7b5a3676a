"""Test the exact queries against their brute-force reference SQL."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfstats.llm import queries, sql
from tests.llm.support import replace_words, make_random_text
from tests.support import assert_same_rows

SQL_BY_QUERY = {
    queries.duplicate_groups: sql.DUPLICATE_GROUPS_SQL,
    queries.rule_verdicts: sql.RULE_VERDICTS_SQL,
    queries.license_labels: sql.LICENSE_LABELS_SQL,
    queries.benchmark_contamination: sql.BENCHMARK_CONTAMINATION_SQL,
    queries.archived_pages: sql.ARCHIVED_PAGES_SQL,
    queries.importance_draws: sql.IMPORTANCE_DRAWS_SQL,
}


@pytest.fixture(scope="module")
def sample_corpus(data_dir):
    return data_dir / "sf0.01"


@pytest.fixture(scope="module")
def odd_corpus(tmp_path_factory):
    """Write a synthetic corpus of edge cases and return its directory.

    Covers empty and short texts, near-duplicates, perturbed benchmark items, license notices and a spam host.
    """
    tables_dir = tmp_path_factory.mktemp("corpus")
    items = [
        make_random_text(50, 40),
        make_random_text(51, 10),
        make_random_text(52, 7),
        "何为语言",
        None,
        "",
    ]
    texts = [
        None,
        "",
        " \x0b\n",
        "a b",
        "A\tB",
        "É",
        "é",
        "MIT license; mit-License. All rights\n\nreserved",
    ]
    texts += [
        replace_words(make_random_text(1, 200), range(n, 200, 90)) for n in range(5)
    ] + ["one line\n" * 60]
    texts += [
        f"{make_random_text(step, 60)} {replace_words(items[0], range(0, 40, step))} {items[1]} {items[2]}"
        for step in range(2, 7)
    ]
    texts += [
        "问：何为语言呢",
        "SPDX-License-Identifier: MIT OR Apache-2.0, or licensed under CC BY-NC",
    ]
    rows = [(text, None) for text in texts]
    rows += [
        (
            make_random_text(100 + n, 60 if n % 6 or n == 0 else 5),
            f"https://Host{n % 6}.example/{n}",
        )
        for n in range(120)
    ]
    texts, sources = zip(*rows, strict=True)
    docs = pa.table({"doc_id": range(len(rows)), "text": texts, "source": sources})
    pq.write_table(docs, tables_dir / "documents.parquet")
    pq.write_table(
        pa.table({"item_id": range(len(items)), "text": items}),
        tables_dir / "benchmark.parquet",
    )
    urls = [
        "http://WWW.a.example/x/?b=1&a=2#top",
        "https://a.example:443/x?a=2&b=1",
        None,
        "http://b.example",
    ] * 2
    htmls = [
        None,
        "",
        "tiny",
        "tiny",
        *[make_random_text(1, 30)] * 3,
        make_random_text(2, 30),
    ]
    pq.write_table(
        pa.table({"page_id": range(8, 0, -1), "url": urls, "html": htmls}),
        tables_dir / "pages.parquet",
    )
    return tables_dir


@pytest.mark.parametrize("corpus", ["sample_corpus", "odd_corpus"])
@pytest.mark.parametrize("query", SQL_BY_QUERY)
def test_query_matches_reference_sql(spark, request, query, corpus):
    tables_dir = request.getfixturevalue(corpus)
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in ("documents", "benchmark", "pages"):
            connection.read_parquet(f"{tables_dir}/{name}.parquet").create_view(name)
        expected = connection.sql(SQL_BY_QUERY[query]).to_arrow_table()
    assert_same_rows(query(spark, str(tables_dir)).toArrow(), expected)
