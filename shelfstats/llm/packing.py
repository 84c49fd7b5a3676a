"""Bin-pack document chunks into as few training sequences as possible, without splitting them further.

At most two chunks longer than a third of the capacity fit in one sequence, so those are paired up, largest first.
Smaller chunks are then placed by best-fit decreasing. Chunks of equal length are interchangeable, so the plan is
built from the counts per length: its size depends only on the capacity, and it is as efficient as packing the whole
corpus on a single machine. Spark then assigns each chunk to its planned position.

Chunks of equal length are ordered by row hash, so the result does not depend on partitioning.
Duplicate rows and rows with a null id are all packed, a null or empty text is a single separator, and an empty table
produces no sequences. ``pack`` passes other columns through and overwrites any ``sequence_id`` or ``offset``.
"""

import math
from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    call_function,
    col,
    collect_list,
    concat,
    lit,
    sort_array,
    struct,
)

from shelfstats.frames import literal_long_array, literal_dataframe
from shelfstats.llm.corpus import row_hash, with_position
from shelfstats.operators.ordering import with_range_index
from shelfstats.schemas import BIGINT, columns
from shelfstats.workspace import materialize


class Run(NamedTuple):
    """Placement of ``count`` equal-length chunks, starting at position ``first`` among the chunks of that length.

    They are assigned ``each`` per sequence to consecutive sequences, starting at ``sequence``.
    """

    length: int
    first: int
    count: int
    each: int
    sequence: int
    offset: int


class _SequenceRange(NamedTuple):
    """A range of ``count`` consecutive sequences with the same remaining capacity (``gap``)."""

    gap: int
    first: int
    count: int


class _Plan:
    """Packing state: planned runs, pending chunks, and non-full sequences in ascending order of remaining capacity."""

    def __init__(self, counts: Mapping[int, int], capacity: int) -> None:
        self.runs: list[Run] = []
        self._counts = counts
        self._waiting = Counter(counts)
        self._capacity = capacity
        self._with_room: list[_SequenceRange] = []
        self._n_sequences = 0

    def match_large(self, length: int) -> None:
        """Place each pending chunk of this length in a new sequence, paired with the longest large chunk that fits."""
        for other_length in range(
            min(length, self._capacity - length), self._capacity // 3, -1
        ):
            n_pending = self._waiting[length]
            if n_pairs := (
                n_pending // 2
                if other_length == length
                else min(n_pending, self._waiting[other_length])
            ):
                self._keep(
                    self._put(
                        other_length, 1, self._put(length, 1, self._open(n_pairs))
                    )
                )
        if self._waiting[length]:
            self._keep(self._put(length, 1, self._open(self._waiting[length])))

    def best_fit(self, length: int) -> None:
        """Place pending chunks of this length in the smallest gaps that fit, opening new sequences as needed."""
        while n_pending := self._waiting[length]:
            best_index = bisect_left(self._with_room, (length,))
            if best_index < len(self._with_room):
                gap, first, count = self._with_room.pop(best_index)
            else:
                gap, first, count = self._open(
                    math.ceil(n_pending / (self._capacity // length))
                )
            per_sequence = min(gap // length, n_pending)
            n_used = min(count, n_pending // per_sequence)
            self._keep(
                self._put(length, per_sequence, _SequenceRange(gap, first, n_used))
            )
            self._keep(_SequenceRange(gap, first + n_used, count - n_used))

    def _open(self, count: int) -> _SequenceRange:
        self._n_sequences += count
        return _SequenceRange(self._capacity, self._n_sequences - count, count)

    def _put(
        self, length: int, per_sequence: int, dest: _SequenceRange
    ) -> _SequenceRange:
        n_placed = self._counts[length] - self._waiting[length]
        self.runs.append(
            Run(
                length,
                n_placed,
                per_sequence * dest.count,
                per_sequence,
                dest.first,
                self._capacity - dest.gap,
            )
        )
        self._waiting[length] -= per_sequence * dest.count
        return dest._replace(gap=dest.gap - per_sequence * length)

    def _keep(self, sequences: _SequenceRange) -> None:
        if sequences.gap and sequences.count:
            insort(self._with_room, sequences)


def plan_runs(counts: Mapping[int, int], capacity: int) -> list[Run]:
    """Plan the placement of all chunks from the number of chunks of each length."""
    if not all(length is not None and 0 < length <= capacity for length in counts):
        raise ValueError(f"Every piece needs a length from 1 to {capacity}")
    plan = _Plan(counts, capacity)
    for length in sorted(counts, reverse=True):
        if 3 * length > capacity:
            plan.match_large(length)
        else:
            plan.best_fit(length)
    return plan.runs


def pack(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add a ``sequence_id`` and ``offset`` to each chunk from ``tokenize_documents``, both zero-based and gapless."""
    spark = chunks.sparkSession
    input_df = chunks.drop("sequence_id", "offset")
    rows = materialize(
        input_df.select("length", struct("*").alias("row")).select("*", row_hash())
    )
    counts = dict(rows.groupBy("length").count().collect())
    runs = sorted(plan_runs(counts, capacity))

    # Each run is a contiguous range in (length, position) order, so a chunk's run can be found by binary search.
    stride = max(counts.values(), default=0)
    starts = literal_long_array(run.length * stride + run.first for run in runs)
    sort_key = col("length").cast("bigint") * stride + col("position")
    indexed = with_range_index(
        with_position(rows, "length", "length", counts),
        "run_no",
        sort_key,
        starts,
        len(runs),
    )
    schema = columns(**dict.fromkeys(("run_no", *Run._fields), BIGINT))
    plan = literal_dataframe(
        spark, ((run_no, *run) for run_no, run in enumerate(runs, 1)), schema
    ).drop("length")
    index_in_run = col("position") - col("first")
    return indexed.join(broadcast(plan), "run_no").select(
        "row.*",
        (col("sequence") + call_function("div", index_in_run, col("each"))).alias(
            "sequence_id"
        ),
        (col("offset") + index_in_run % col("each") * col("length")).alias("offset"),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id``, with its unpadded ``ids`` and its chunks' ``doc_ids`` and ``offsets``."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        aggregate(chunks["ids"], lit(b""), lambda acc, ids: concat(acc, ids)).alias(
            "ids"
        ),
        chunks["doc_id"].alias("doc_ids"),
        chunks["offset"].alias("offsets"),
    )
