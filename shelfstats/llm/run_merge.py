"""External merge sort that sorts each partition locally and merges with a loser tree (Knuth, vol. 3, 5.4).

Each task sorts its partition into a *run* and splits it into blocks that do not cross key range boundaries. One task
per range then merges that range from all runs. A block's ``after`` column holds the preceding key in its run, and
blocks are sorted by it, so each arrives exactly when the merge has consumed its predecessor. A task therefore holds
only one block per run in memory, regardless of the size of its range.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import batched, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from shelfstats.operators.ordering import SLICE_COLUMN, assign_slices
from shelfstats.operators.skew import shuffle_partitions
from shelfstats.schemas import INT, columns

BLOCK_ROWS = 256
_ROW_BATCH_SIZE = 4_096


def loser_tree_merge(runs: Sequence[Iterator], key: Callable[[Any], Any]) -> Iterator:
    """Merge sorted runs in ascending key order. On equal keys, the item from the earlier run comes first.

    Each internal node of the tournament tree stores the loser of its comparison. The winning run's next item is
    compared only with the losers on its path to the root, so each item costs one comparison per level.
    """

    def next_entry(run_index: int) -> tuple:
        """Return a run's next item as a comparable tuple, or a sentinel that sorts last if the run is exhausted."""
        for item in runs[run_index]:
            return False, key(item), run_index, item
        return True, 0, run_index, None

    if not (n_runs := len(runs)):
        return
    winners = [None] * n_runs + [next_entry(run_index) for run_index in range(n_runs)]
    losers = [None] * n_runs
    for node in range(n_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    is_exhausted, _, run_index, item = winners[1]
    while not is_exhausted:
        yield item
        winner = next_entry(run_index)
        node = n_runs + run_index
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
        is_exhausted, _, run_index, item = winner


def _split_into_runs(blocks: Iterator[dict], key: str) -> list[Iterator[dict]]:
    """Split a block stream into one row iterator per run. Each reads its next block lazily from the shared stream."""
    next_block = next(blocks, None)

    def read_block() -> list[dict]:
        nonlocal next_block
        block, next_block = next_block, next(blocks, None)
        return block["rows"]

    def iter_run(rows: list[dict]) -> Iterator[dict]:
        yield from rows
        while next_block and next_block["after"] == rows[-1][key]:
            yield from (rows := read_block())

    runs = []
    while next_block and next_block["after"] is None:
        runs.append(iter_run(read_block()))
    return runs


def _build_sorted_blocks(rows: DataFrame, key: str) -> DataFrame:
    """Sort each partition into a run and split it into blocks that each have a single ``SLICE_COLUMN`` value."""

    def split_into_blocks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        last_keys = {}
        for batch in filter(len, batches):
            slices = batch[SLICE_COLUMN].to_numpy()
            bounds = np.union1d(
                np.flatnonzero(np.diff(slices)) + 1,
                [*range(0, len(batch), BLOCK_ROWS), len(batch)],
            )
            prev_keys = []
            for start, end in pairwise(bounds):
                prev_keys.append(last_keys.get(slices[start]))
                last_keys = {slices[start]: batch[key][end - 1].as_py()}
            blocks = pa.ListArray.from_arrays(
                bounds.astype(np.int32), batch.to_struct_array()
            )
            yield pa.record_batch(
                [slices[bounds[:-1]], pa.array(prev_keys, batch[key].type), blocks],
                schema.names,
            )

    runs_df = assign_slices(rows, [], [key]).sortWithinPartitions(key)
    schema = columns(
        **{SLICE_COLUMN: INT},
        after=rows.schema[key].dataType,
        rows=ArrayType(runs_df.schema),
    )
    return runs_df.mapInArrow(split_into_blocks, schema)


def merge_runs(
    rows: DataFrame,
    key: str,
    process_range: Callable[[Iterator[dict]], Iterable[dict]],
    schema: StructType,
) -> DataFrame:
    """Pass each key range's sorted rows, including ``SLICE_COLUMN``, to ``process_range``, which yields the output.

    The ``key`` column must be unique and non-null. The output partitions are the key ranges, in ascending order.
    """
    arrow_schema = to_arrow_schema(schema)

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            block.as_py() for batch in batches for block in batch.to_struct_array()
        )
        for output_rows in batched(
            process_range(
                loser_tree_merge(_split_into_runs(blocks, key), itemgetter(key))
            ),
            _ROW_BATCH_SIZE,
        ):
            yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    blocks_df = _build_sorted_blocks(rows, key).repartitionById(
        shuffle_partitions(rows.sparkSession), SLICE_COLUMN
    )
    return blocks_df.sortWithinPartitions("after").mapInArrow(merge_partition, schema)
