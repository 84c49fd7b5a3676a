"""Test that high-cardinality aggregations match plain Spark results while keeping partition sizes bounded."""

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfstats.operators import graph, grouping, loans
from shelfstats.operators.grouping import aggregate_partitioned
from shelfstats.operators.skew import estimate_input_bytes, lookup_join
from shelfstats.streaming.counts import BranchDailyLoans
from shelfstats.workspace import materialize
from tests.support import collect_sorted_rows

N_ROWS, TASK_ROWS = 12_000, 400


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch):
    monkeypatch.setattr(grouping, "ROWS_PER_TASK", TASK_ROWS)


def table(spark, n_rows, *expressions):
    return materialize(spark.range(n_rows, numPartitions=2).selectExpr(*expressions))


def max_partition_rows(df):
    return max(
        n_rows
        for _, n_rows in df.select(spark_partition_id().alias("task"))
        .groupBy("task")
        .count()
        .collect()
    )


def test_hot_and_null_keys_are_counted_exactly_without_partition_skew(large_scale):
    df = table(
        large_scale,
        N_ROWS,
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id END AS key",
    )
    partitioned_dfs = []
    counts_df = aggregate_partitioned(
        df,
        ["key"],
        lambda input_df: partitioned_dfs.append(input_df)
        or input_df.groupBy("key").count(),
    )
    assert collect_sorted_rows(counts_df) == collect_sorted_rows(
        df.groupBy("key").count()
    )
    assert max_partition_rows(partitioned_dfs[0]) < 1.5 * TASK_ROWS


def test_dropping_managed_triples_deduplicates_in_bounded_partitions(large_scale):
    predicate = "element_at(array('recordId', 'title', 'hasNumItems'), int(id % 3) + 1) AS predicate"
    expressions = (
        "concat('pub/', id div 3) AS subject",
        predicate,
        "string(id div 3) AS object",
        "'string' AS object_type",
    )
    triples = table(large_scale, N_ROWS, *expressions)
    result_df = graph.drop_managed_triples_for_titles(
        triples.union(triples), table(large_scale, 10, "id AS biblionumber")
    )
    assert collect_sorted_rows(result_df) == collect_sorted_rows(
        triples.filter("predicate != 'hasNumItems' OR int(object) >= 10")
    )
    assert max_partition_rows(result_df) < TASK_ROWS


def make_loans_with_duplicates(spark):
    """Build same-day loans for 100 copies. The last ten rows duplicate the first ten, flagged as current loans."""
    id_expressions = f"id % {N_ROWS} AS issue_id", "id % 100 AS itemnumber"
    return table(
        spark,
        N_ROWS + 10,
        *id_expressions,
        "TIMESTAMP '2017-03-01 12:00:00Z' issuedate",
        f"id >= {N_ROWS} is_current",
    )


def make_loaned_copies(spark):
    return table(
        spark,
        100,
        "id AS itemnumber",
        "id div 2 AS biblionumber",
        "'main' AS homebranch",
    )


def test_daily_loans_are_deduplicated_in_bounded_partitions(large_scale, tmp_path):
    job = BranchDailyLoans(make_loaned_copies(large_scale), str(tmp_path))
    job.apply(job.prepare(make_loans_with_duplicates(large_scale)), 0)
    assert collect_sorted_rows(job.result(), "n_loans", "n_titles") == [(N_ROWS, 50)]
    rows_per_file = (
        large_scale.read.parquet(f"{tmp_path}/seen/data/*")
        .groupBy("_metadata.file_path")
        .count()
    )
    assert max(n_rows for _, n_rows in rows_per_file.collect()) < 1.5 * TASK_ROWS


def test_lookup_join_bounds_partition_size_despite_hot_key(large_scale):
    fact_df = table(large_scale, N_ROWS, "id", "if(id % 3 = 0, 7, id) AS key")
    lookup_df = table(large_scale, N_ROWS, "id AS key")
    joined_df = lookup_join(
        fact_df, lookup_df, "key", task_bytes=estimate_input_bytes(fact_df) // 100
    )
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        fact_df.join(lookup_df, "key")
    )
    assert max_partition_rows(joined_df) < N_ROWS / 10


def test_distinct_loans_are_computed_in_bounded_partitions(large_scale):
    raw_loans = make_loans_with_duplicates(large_scale)
    copies = make_loaned_copies(large_scale)
    ledger = loans.build_loan_ledger(raw_loans, copies)
    distinct_loans = loans.get_distinct_loans(raw_loans, copies)
    expected = [
        (n, n % 100 // 2, "2017-03", n < 10, 1 + (n < 10)) for n in range(N_ROWS)
    ]
    assert collect_sorted_rows(ledger.drop("issuedate")) == expected
    assert collect_sorted_rows(distinct_loans) == [loan[:2] for loan in expected]
    assert (
        max(max_partition_rows(ledger), max_partition_rows(distinct_loans))
        < 1.5 * TASK_ROWS
    )
