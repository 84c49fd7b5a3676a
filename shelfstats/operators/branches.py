"""Branch-level holdings statistics. Branch cardinality is low regardless of the number of titles."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_min,
    array_position,
    col,
    count_if,
    element_at,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    transform,
    when,
)

from shelfstats.operators.holdings import summarise_branch_stock
from shelfstats.schemas import BIGINT, CODES, STRING, Stock, columns
from shelfstats.workspace import materialize

MAX_BRANCHES = 2_000
_OVERLAP_SCHEMA = columns(branch_a=STRING, branch_b=STRING, shared_titles=BIGINT)


def collect_branch_matrix(entries: DataFrame) -> list[Row]:
    """Collect a matrix with at most one row per branch pair. Raise if it exceeds ``MAX_BRANCHES**2`` rows."""
    rows = entries.limit(MAX_BRANCHES**2 + 1).collect()
    if len(rows) > MAX_BRANCHES**2:
        raise ValueError(
            f"There are more than {MAX_BRANCHES} branch codes, too many to compare in pairs"
        )
    return rows


def summarise_branch_holdings(stock: Stock) -> DataFrame:
    """Count held and available copies and titles per home branch, plus the titles held only by that branch."""
    is_held = col("held_copies") > 0
    n_holders = count_if(is_held).over(Window.partitionBy("biblionumber"))
    return (
        summarise_branch_stock(stock)
        .withColumn("holders", n_holders)
        .groupBy("branch")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_copies", "held_copies", "available_copies")
            ),
            count_if(is_held).alias("titles_held"),
            count_if(col("available_copies") > 0).alias("titles_available"),
            count_if(is_held & (col("holders") == 1)).alias("sole_titles"),
        )
    )


def shared_titles(titles: DataFrame, branches_col: str) -> DataFrame:
    """Count the titles with both ``branch_a`` and ``branch_b`` in ``branches_col``, along with each branch's total.

    Includes both orderings and self-pairs. To avoid exploding titles into pairs, each task multiplies
    a batch's membership matrix by its transpose, and Spark sums these small co-occurrence matrices.
    """

    def count_cooccurrences(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            encoded = pc.list_flatten(batch.column(0)).dictionary_encode()
            membership = np.zeros((batch.num_rows, len(encoded.dictionary)))
            membership[
                pc.list_parent_indices(batch.column(0)).to_numpy(),
                encoded.indices.to_numpy(),
            ] = 1
            cooccurrence = (membership.T @ membership).astype(np.int64)
            a, b = np.nonzero(cooccurrence)
            pairs = [
                encoded.dictionary.take(a),
                encoded.dictionary.take(b),
                cooccurrence[a, b],
            ]
            yield pa.record_batch(pairs, _OVERLAP_SCHEMA.names)

    partial_counts = (
        titles.select(branches_col)
        .filter(size(branches_col) > 0)
        .mapInArrow(count_cooccurrences, _OVERLAP_SCHEMA)
    )
    totals = partial_counts.groupBy("branch_a", "branch_b").agg(
        F.sum("shared_titles").alias("shared_titles")
    )
    # A branch's maximum overlap is its self-pair, which equals its total title count.
    return totals.withColumns(
        {
            f"titles_{side}": F.max("shared_titles").over(
                Window.partitionBy(f"branch_{side}")
            )
            for side in "ab"
        }
    )


def compute_branch_overlap(records: DataFrame) -> DataFrame:
    """Compute the shared title count and Jaccard similarity for each pair of branches with a title in common."""
    union_size = col("titles_a") + col("titles_b") - col("shared_titles")
    return (
        shared_titles(records, "branches")
        .filter(col("branch_a") < col("branch_b"))
        .select("branch_a", "branch_b", "titles_a", "titles_b", "shared_titles")
        .withColumn("jaccard", col("shared_titles") / union_size)
    )


def branch_cover(records: DataFrame) -> DataFrame:
    """Rank branches by greedy set cover: each one adds the most available titles not yet covered.

    Produces the exact greedy order without scanning the titles once per selection. Each pass scores all
    branches after every prefix of a candidate order, and those scores refine the order until it converges.
    """
    available = records.filter(size("availability") > 0)
    branch_sets = materialize(
        available.groupBy(
            sort_array(array_distinct("availability")).alias("codes")
        ).count()
    )
    order, next_order = None, []
    while next_order != order:
        order = next_order
        next_order = _refine_greedy_order(branch_sets, next_order)

    gains = branch_sets.groupBy(_first_matching_position(order).alias("first")).agg(
        F.sum("count").alias("titles")
    )
    return (
        gains.withColumn("round_no", explode(sequence("first", lit(len(order)))))
        .groupBy(
            "round_no",
            element_at(lit(order).cast(CODES), col("round_no")).alias("branch"),
        )
        .agg(
            F.sum(when(col("first") == col("round_no"), col("titles"))).alias(
                "new_titles"
            ),
            F.sum("titles").alias("covered_titles"),
        )
        .filter(col("new_titles").isNotNull())
    )


def _first_matching_position(order: Sequence[str]) -> Column:
    """Return the lowest 1-based position in ``order`` of any branch in ``codes``, or 0 if ``order`` is empty."""
    ranking = lit(list(order)).cast(CODES)
    return array_min(
        transform("codes", lambda code: array_position(ranking, code))
    ).cast("int")


def _refine_greedy_order(
    branch_sets: DataFrame, candidate_order: Sequence[str]
) -> list[str]:
    """Reorder all branches to match the greedy order for at least one more position than ``candidate_order``.

    Collects one count per position and branch to the driver.
    """
    entries = branch_sets.select(
        _first_matching_position(candidate_order).alias("first"), "codes", "count"
    )
    entries = collect_branch_matrix(
        entries.withColumn("branch", explode("codes"))
        .groupBy("first", "branch")
        .sum("count")
    )
    # gains[branch][k]: the number of the branch's titles not covered by the first k candidate branches.
    branches = sorted({branch for _, branch, _ in entries})
    gains = {branch: np.zeros(len(branches), np.int64) for branch in branches}
    for first_position, branch, n_titles in entries:
        gains[branch][: first_position or None] += n_titles

    # A branch's marginal gain is unknown past its candidate position, so use the gain at that position as an estimate.
    candidate_positions = {
        branch: position for position, branch in enumerate(candidate_order)
    }
    order = []
    for position in range(len(gains)):
        scores = [
            gains[branch][min(position, candidate_positions.get(branch, 0))]
            for branch in branches
        ]
        order.append(branches.pop(int(np.argmax(scores))))
    return order
