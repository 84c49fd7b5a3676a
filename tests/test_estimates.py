"""Test sketches against exact results, and models against outcomes after the training cutoff."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import col, floor, sqrt, when

from shelfstats.functions.times import months_before
from shelfstats.jobs.exports import read_id_filter, write_id_filter
from shelfstats.models import segments
from shelfstats.operators import sketches
from shelfstats.plans import estimates
from shelfstats.plans.registry import QUERIES
from shelfstats.plans.sql import expand_sql, has_sql
from shelfstats.schemas import RECORDS
from tests.odd_tables import NOW, write_tables
from tests.support import make_df, query_duckdb, collect_sorted_rows

# The sample tables exceed this size. The edge-case tables are smaller and random, so they have no signal to learn.
MIN_TRAINING_ROWS = 1_000
BRANCH_LOANS_SQL = """
    SELECT *, homebranch AS branch FROM {{loan_rows}} JOIN copies USING (itemnumber)
    WHERE issuedate IS NOT NULL AND homebranch IS NOT NULL
"""


@pytest.fixture(scope="module")
def sample(data_dir):
    return str(data_dir / "sf0.01")


@pytest.fixture(params=["sample", "odd_folder"])
def folder(request):
    return request.getfixturevalue(request.param)


def query_exact_results(folder, sql):
    return query_duckdb(folder, expand_sql(sql)).to_pandas()


def join_ground_truth(result_df, ground_truth, join_key):
    """Join the result to the ground truth, asserting that both have the same keys."""
    joined = result_df.toPandas().merge(
        ground_truth, on=join_key, how="outer", validate="one_to_one", indicator=True
    )
    assert (joined["_merge"] == "both").all()
    return joined


def metrics(path):
    return json.loads((path / "metrics.json").read_text())


@pytest.mark.parametrize("name", [name for name in QUERIES if not has_sql(name)])
def test_empty_tables_return_no_estimates(spark, empty_folder, name):
    assert QUERIES[name](spark, empty_folder).collect() == []


def test_approx_distinct_title_counts_are_within_tolerance(spark, folder):
    ground_truth = query_exact_results(
        folder,
        f"""SELECT branch, period, count(DISTINCT biblionumber) AS truth
            FROM (SELECT *, unnest(['all', strftime(timezone('UTC', issuedate), '%Y-%m')]) AS period
                  FROM ({BRANCH_LOANS_SQL}))
            GROUP BY ALL""",
    )
    joined = join_ground_truth(
        estimates.approx_titles_borrowed(spark, folder),
        ground_truth,
        ["branch", "period"],
    )
    assert (
        (joined.n_titles - joined.truth).abs() <= np.maximum(0.05 * joined.truth, 2)
    ).all()


def test_loan_length_quantile_rank_error_is_within_half_a_percent(spark, folder):
    ground_truth = query_exact_results(
        folder,
        f"""SELECT branch, list((epoch_us(returndate) - epoch_us(issuedate)) / 86400e6) AS days
            FROM (SELECT DISTINCT * FROM ({BRANCH_LOANS_SQL}) WHERE returndate >= issuedate) GROUP BY ALL""",
    )
    for row in join_ground_truth(
        estimates.approx_loan_lengths(spark, folder), ground_truth, "branch"
    ).itertuples():
        assert row.n_loans == len(row.days)
        for quantile, estimate in [
            (0.5, row.p50_days),
            (0.9, row.p90_days),
            (0.99, row.p99_days),
        ]:
            assert (row.days < estimate).mean() <= quantile + 0.005
            assert (row.days <= estimate).mean() >= quantile - 0.005


def assert_hot_ids(estimated_counts, exact_counts):
    total = sum(exact_counts.values())
    assert {
        title for title, count in exact_counts.items() if count >= 0.001 * total
    } <= estimated_counts.keys()
    assert all(
        exact_counts[title] >= 0.0005 * total >= abs(exact_counts[title] - n)
        for title, n in estimated_counts.items()
    )


def test_hot_lookups_count_all_id_formats_and_repeated_requests(spark, folder):
    ground_truth = query_exact_results(
        folder,
        """SELECT biblionumber, count(*) FROM lookup_requests JOIN {{lookup_records}} USING (request_id)
           WHERE biblionumber IS NOT NULL GROUP BY ALL""",
    )
    assert_hot_ids(
        dict(collect_sorted_rows(estimates.approx_hot_lookups(spark, folder))),
        dict(ground_truth.to_numpy().tolist()),
    )


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    row_id = col("id")
    title_id = when(row_id % 4 == 0, -floor(sqrt(row_id % 100_003) / 4)).otherwise(
        row_id
    )
    ids = spark.range(1_000_000, numPartitions=12).select(
        title_id.alias("biblionumber")
    )
    exact_counts = ids.toPandas().biblionumber.value_counts().to_dict()
    assert_hot_ids(
        dict(collect_sorted_rows(sketches.find_heavy_hitters(ids))), exact_counts
    )


@pytest.mark.parametrize("stored", [1, 200_000])
def test_id_bloom_filter_is_compact_and_has_no_false_negatives(
    large_scale, tmp_path, stored
):
    ids = large_scale.range(-20_000, stored).select(
        (col("id") * 2**33).alias("biblionumber")
    )
    write_id_filter(ids.where("biblionumber >= 0"), f"{tmp_path}/filter")
    assert (
        sum(file.stat().st_size for file in tmp_path.glob("filter/*"))
        <= 2 * stored + 4_096
    )
    results = sketches.probe_id_bloom_filter(
        ids, read_id_filter(large_scale, f"{tmp_path}/filter")
    ).toPandas()
    assert results.maybe_stored[results.biblionumber >= 0].sum() == stored
    assert results.maybe_stored[results.biblionumber < 0].mean() < 0.012


def test_record_filter_returns_one_row_per_requested_id(spark, folder):
    ground_truth = query_exact_results(
        folder,
        "SELECT DISTINCT biblionumber, status FROM {{lookup_records}} WHERE biblionumber NOTNULL",
    )
    joined = join_ground_truth(
        estimates.approx_record_filter(spark, folder), ground_truth, "biblionumber"
    )
    is_false_positive = joined.maybe_stored[joined.status != "found"]
    assert joined.maybe_stored[joined.status == "found"].all()
    assert is_false_positive.sum() <= 0.02 * len(is_false_positive) + 5


def test_forecast_outperforms_last_month_baseline(spark, folder, tmp_path):
    ground_truth = query_exact_results(
        folder,
        """SELECT biblionumber,
                  count(*) FILTER (issuedate > '2017-01-28 12:00:00Z' AND issuedate <= '2017-02-28 12:00:00Z') AS past,
                  count(*) FILTER (issuedate > '2017-02-28 12:00:00Z' AND issuedate <= '2017-03-31 12:00:00Z') AS came
           FROM {{item_counts}} LEFT JOIN {{loan_ledger}} USING (biblionumber) GROUP BY ALL""",
    )
    joined = join_ground_truth(
        estimates.forecast_checkouts(spark, folder, output=str(tmp_path)),
        ground_truth,
        "biblionumber",
    )
    assert joined.last_month.equals(joined.past) and joined.actual.equals(joined.came)
    assert (joined.forecast >= 0).all()
    model_rmsle, baseline_rmsle = (
        np.sqrt(np.mean((np.log1p(n) - np.log1p(joined.came)) ** 2))
        for n in (joined.forecast, joined.past)
    )
    assert len(joined) < MIN_TRAINING_ROWS or model_rmsle <= 0.95 * baseline_rmsle
    assert metrics(tmp_path) == pytest.approx(
        {"model_error": model_rmsle, "baseline_error": baseline_rmsle}
    )


def test_idle_scores_rank_idle_copies_first(spark, folder, tmp_path):
    ground_truth = query_exact_results(
        folder,
        """SELECT itemnumber, biblionumber, max(issuedate) <= '2016-09-30 12:00:00Z' AS idle
           FROM {{loans_with_title}} GROUP BY ALL HAVING min(issuedate) <= '2016-09-30 12:00:00Z'""",
    )
    predictions = estimates.predict_idle_copies(spark, folder, output=str(tmp_path))
    joined = join_ground_truth(
        predictions, ground_truth, ["itemnumber", "biblionumber"]
    )
    assert (
        joined.went_idle.equals(joined.idle) and joined.idle_score.between(0, 1).all()
    )
    roc_auc = (
        joined.idle_score.rank()[joined.idle].mean() - (joined.idle.sum() + 1) / 2
    ) / (~joined.idle).sum()
    assert len(joined) < MIN_TRAINING_ROWS or roc_auc >= 0.72
    assert metrics(tmp_path) == pytest.approx({"area_under_roc": roc_auc}, abs=0.001)


def test_suggestions_are_new_branches_and_comparable_to_popularity_baseline(
    spark, folder, tmp_path
):
    loans = query_exact_results(
        folder,
        f"""SELECT biblionumber, branch, min(issuedate) <= '2016-03-31 12:00:00Z' AS early,
                   max(issuedate) > '2016-03-31 12:00:00Z' AS late
            FROM ({BRANCH_LOANS_SQL}) GROUP BY ALL""",
    )
    title_counts = loans[loans.early].branch.value_counts()
    branches_by_title = loans[loans.early].groupby("biblionumber").branch.agg(set)
    ranking = sorted(
        title_counts.index, key=lambda branch: (-title_counts[branch], branch)
    )
    holdout_pairs = {
        (row.biblionumber, row.branch) for row in loans[loans.late].itertuples()
    }

    suggestions = (
        estimates.suggest_branches(spark, folder, output=str(tmp_path))
        .toPandas()
        .sort_values("place")
    )
    assert set(suggestions.biblionumber) == {
        title
        for title, branches in branches_by_title.items()
        if len(branches) < len(ranking)
    }
    hits = {"model_hits": 0, "baseline_hits": 0}
    for title, title_suggestions in suggestions.groupby("biblionumber"):
        candidates = [
            branch for branch in ranking if branch not in branches_by_title[title]
        ]
        assert list(title_suggestions.place) == list(range(1, len(candidates[:5]) + 1))
        assert (
            title_suggestions.branch.is_unique
            and title_suggestions.branch.isin(candidates).all()
        )
        assert (
            title_suggestions.score.is_monotonic_decreasing
            and np.isfinite(title_suggestions.score).all()
        )
        hits["model_hits"] += sum(
            (title, branch) in holdout_pairs for branch in title_suggestions.branch
        )
        hits["baseline_hits"] += sum(
            (title, branch) in holdout_pairs for branch in candidates[:5]
        )
    assert metrics(tmp_path) == hits
    assert (
        hits["baseline_hits"] < 100 or hits["model_hits"] >= 0.9 * hits["baseline_hits"]
    )


@pytest.mark.parametrize(
    ("name", "months_ago", "columns"),
    [
        ("forecast_checkouts", 1, ["biblionumber", "forecast"]),
        ("predict_idle_copies", 6, ["itemnumber", "idle_score"]),
        ("suggest_branches", 12, ["biblionumber", "place", "score"]),
    ],
)
def test_loans_after_cutoff_do_not_leak_into_models(
    spark, odd_rows, odd_folder, tmp_path, name, months_ago, columns
):
    after_cutoff = months_before(NOW, months_ago).replace(microsecond=1)
    future_loans = [(10_000 + n, n % 150, after_cutoff) for n in range(600)]
    modified_folder = write_tables(
        tmp_path, odd_rows | {"issues": odd_rows["issues"] + future_loans}
    )
    original, modified = (
        np.array(collect_sorted_rows(QUERIES[name](spark, path), *columns))
        for path in (odd_folder, modified_folder)
    )
    np.testing.assert_allclose(original, modified, atol=1e-6)


def test_clusters_are_compact_and_centroids_are_saved(spark, sample, tmp_path):
    ground_truth = query_exact_results(
        sample,
        """SELECT biblionumber, [items_total, checkouts_1m, checkouts_6m, len(branches), len(availability)] AS sizes
           FROM {{write_snapshot}}""",
    )
    joined = join_ground_truth(
        estimates.cluster_titles(spark, sample, output=str(tmp_path)),
        ground_truth,
        "biblionumber",
    )
    points = np.log1p(np.stack(joined.sizes).clip(0))
    labels = joined.cluster_id.to_numpy()
    centroids = np.stack(
        [points[labels == cluster].mean(axis=0) for cluster in range(8)]
    )
    assert ((points - centroids[labels]) ** 2).sum() <= 0.25 * (
        (points - points.mean(axis=0)) ** 2
    ).sum()
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    saved_clusters = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/centres"), "cluster_id", "centre", "n_titles"
    )
    assert [size for *_, size in saved_clusters] == list(np.bincount(labels))
    np.testing.assert_allclose(
        [centroid for _, centroid, _ in saved_clusters], centroids
    )


@pytest.mark.parametrize("distinct_points", [1, 8, 9])
def test_uses_as_many_clusters_as_distinct_points_allow(
    spark, tmp_path, distinct_points
):
    counts = [-1] * 300 + list(range(distinct_points))
    records = make_df(
        spark,
        RECORDS,
        [(title, NOW, n, 0, 0, None, []) for title, n in enumerate(counts)],
    )
    labels = [
        cluster
        for _, cluster in collect_sorted_rows(
            segments.cluster_titles(records, f"{tmp_path}/centres")
        )
    ]
    assert set(labels) == set(range(min(distinct_points, 8)))
    assert len(set(labels[:301])) == 1
