"""Recommend new branches for each title based on branch co-occurrence in the lending history."""

from collections.abc import Iterator
from datetime import datetime

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    col,
    collect_list,
    collect_set,
    count,
    lit,
    size,
    when,
    zeroifnull,
)

from shelfstats.models.common import report_metrics
from shelfstats.operators.branches import collect_branch_matrix, shared_titles
from shelfstats.operators.loans import issued_by, loans_with_branch
from shelfstats.schemas import BIGINT, CODES, DOUBLE, INT, STRING, columns
from shelfstats.workspace import materialize

_SUGGESTION_SCHEMA = columns(
    biblionumber=BIGINT, place=INT, branch=STRING, score=DOUBLE
)
# Prior weight, as a pseudo-count of titles, for smoothing a branch's affinities towards overall popularity.
_PRIOR_TITLES = 50


def _get_lending_branches(
    loans: DataFrame, copies: DataFrame, cutoff: datetime
) -> DataFrame:
    """Return each title lent by the cutoff, with the branches that lent it ``before`` and ``after`` the cutoff."""
    latest_per_period = loans.groupBy("itemnumber", issued_by(cutoff)).agg(
        F.max("issuedate").alias("issuedate")
    )
    return (
        loans_with_branch(latest_per_period.select("itemnumber", "issuedate"), copies)
        .groupBy("biblionumber")
        .agg(
            collect_set(when(issued_by(cutoff), col("branch"))).alias("before"),
            collect_set(when(~issued_by(cutoff), col("branch"))).alias("after"),
        )
        .filter(size("before") > 0)
    )


def _compute_affinity_matrix(model: DataFrame) -> tuple[list[str], np.ndarray]:
    """Return branches by descending title count, and the smoothed P(column branch lends a title | row branch does)."""
    pairs = collect_branch_matrix(model)
    titles_by_branch = {pair.branch_a: pair.titles_a for pair in pairs}
    branches = sorted(
        titles_by_branch, key=lambda branch: (-titles_by_branch[branch], branch)
    )
    branch_index = {branch: position for position, branch in enumerate(branches)}
    cooccurrence = np.zeros((len(branches), len(branches)))
    for pair in pairs:
        cooccurrence[branch_index[pair.branch_a], branch_index[pair.branch_b]] = (
            pair.shared_titles
        )
    title_counts = cooccurrence.diagonal()
    popularity = title_counts / (pairs[0].all_titles if pairs else 1)
    return branches, (cooccurrence + _PRIOR_TITLES * popularity) / (
        title_counts[:, None] + _PRIOR_TITLES
    )


def _select_top_branches(
    titles: DataFrame, branches: list[str], affinity: np.ndarray, top_k: int
) -> DataFrame:
    """Score all branches with one matrix product per batch, and keep the ``top_k`` that have not lent each title."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes = pa.array(branches, pa.string())
        for batch in batches:
            lenders = batch["before"]
            has_lent = np.zeros((batch.num_rows, len(codes)))
            has_lent[
                pc.list_parent_indices(lenders).to_numpy(),
                pc.index_in(lenders.flatten(), codes).to_numpy(),
            ] = 1
            scores = np.where(
                has_lent > 0,
                -np.inf,
                has_lent @ affinity / has_lent.sum(axis=1, keepdims=True),
            )
            top_indices = np.argsort(-scores, axis=1, kind="stable")[:, :top_k]
            row_idx, rank = np.nonzero(
                np.take_along_axis(has_lent, top_indices, axis=1) == 0
            )
            branch_idx = top_indices[row_idx, rank]
            values = [
                batch["biblionumber"].take(row_idx),
                rank.astype(np.int32) + 1,
                codes.take(branch_idx),
            ]
            yield pa.record_batch(
                [*values, scores[row_idx, branch_idx]], _SUGGESTION_SCHEMA.names
            )

    return titles.select("biblionumber", "before").mapInArrow(
        score_batches, _SUGGESTION_SCHEMA
    )


def suggest_branches(
    loans: DataFrame, copies: DataFrame, cutoff: datetime, path: str, top_k: int = 5
) -> DataFrame:
    """For each title lent by ``cutoff``, return the ``top_k`` branches most likely to lend it for the first time.

    A branch's ``score`` is its conditional probability of lending the title, averaged over the title's past lenders.
    The model has one row per branch pair. It is saved under ``path`` with its hit count after the cutoff and
    that of a popularity baseline that suggests the largest branches.
    """
    spark = loans.sparkSession
    titles = materialize(_get_lending_branches(loans, copies, cutoff))
    total_titles = titles.agg(count("*")).scalar()
    shared_titles(titles, "before").withColumn(
        "all_titles", total_titles
    ).write.parquet(f"{path}/model")

    branches, affinity = _compute_affinity_matrix(spark.read.parquet(f"{path}/model"))
    suggestions = materialize(_select_top_branches(titles, branches, affinity, top_k))

    baseline_branches = F.slice(
        array_except(lit(branches).cast(CODES), "before"), 1, top_k
    )
    suggestions_by_title = suggestions.groupBy("biblionumber").agg(
        collect_list("branch").alias("suggested")
    )
    hits = suggestions_by_title.join(titles, "biblionumber").agg(
        zeroifnull(F.sum(size(array_intersect("suggested", "after")))).alias(
            "model_hits"
        ),
        zeroifnull(F.sum(size(array_intersect(baseline_branches, "after")))).alias(
            "baseline_hits"
        ),
    )
    report_metrics(spark, path, hits.first().asDict())
    return suggestions
