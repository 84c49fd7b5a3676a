"""Size-balanced sharding using fixed virtual slots.

A record's key (the ``identity`` columns, by default ``doc_id`` and ``text``) always hashes to the same one of
thousands of slots. Only the small slot-to-shard map changes, so rebalancing moves whole slots, and only as many as
necessary. Every map version is retained, so data written under an older version stays addressable.

A record's size is the UTF-8 byte length of its text plus one, so a null or empty text has size 1. Duplicate texts are
spread across slots, as are rows with duplicate or null ids. Rows with the same key share a slot and are not
deduplicated. Ties go to the lowest slot and shard. An empty table still produces a complete map. Other columns pass
through, and any existing ``virtual_slot``, ``shard`` or ``position`` column is replaced.
"""

import heapq
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

from shelfstats import files
from shelfstats.frames import literal_dataframe
from shelfstats.llm.corpus import row_hash, with_position
from shelfstats.schemas import INT, columns

DEFAULT_SLOTS = 4_096
DEFAULT_KEY_COLUMNS = ("doc_id", "text")


@dataclass(frozen=True)
class SlotMap:
    """A versioned slot-to-shard map. The ``identity`` columns hash to a slot, and ``shards[slot]`` is its shard."""

    version: int
    n_shards: int
    shards: list[int]
    identity: list[str]

    def moved_since(self, previous: "SlotMap") -> list[int]:
        """Return the slots whose shard assignment has changed since a previous map."""
        return [
            slot
            for slot, (old, new) in enumerate(
                zip(previous.shards, self.shards, strict=True)
            )
            if old != new
        ]


@dataclass(frozen=True)
class SlotMapStore:
    """Stores map versions as numbered files under ``path``. The first version fixes the slot count and key columns."""

    spark: SparkSession
    path: str

    def version(self, version: int) -> SlotMap:
        """Load the given version of the map. Versions start at 1."""
        return SlotMap(**files.read_json(self.spark, self._file(version)))

    def latest(self) -> SlotMap | None:
        """Load the latest map, or return None if the store is empty."""
        version = 0
        while files.exists(self.spark, self._file(version + 1)):
            version += 1
        return self.version(version) if version else None

    def save(self, slot_map: SlotMap) -> None:
        """Publish a new version. Fails if a concurrent writer has already published that version."""
        files.write_json_atomic(
            self.spark, self._file(slot_map.version), asdict(slot_map)
        )

    def _file(self, version: int) -> str:
        return f"{self.path}/{version:08d}.json"


def record_size() -> Column:
    """Return a document's size in a shard, in bytes: its text plus a separator."""
    return zeroifnull(octet_length("text")).cast("bigint") + 1


def _virtual_slot(identity: Sequence[str], n_slots: int) -> Column:
    """Hash the key columns to a slot. Values are cast to string so that slots are stable under type widening."""
    values = (col(name).cast("string") for name in identity)
    return pmod(xxhash64(*values), lit(n_slots)).cast("int").alias("virtual_slot")


def assign_slots_to_shards(
    sizes: Sequence[int],
    n_shards: int,
    previous: Sequence[int] | None,
    tolerance: float,
) -> list[int]:
    """Assign each slot to a shard, given the slot sizes in bytes and the ``previous`` assignment.

    If any shard deviates from the mean load by more than ``tolerance``, each shard retains the slots that fit within
    that load, largest first. Unassigned slots then go, largest first, to the least-loaded shard.
    """
    target_load = sum(sizes) / n_shards
    previous_loads = [0] * n_shards
    existing = {
        slot: shard for slot, shard in enumerate(previous or ()) if shard < n_shards
    }
    for slot, shard in existing.items():
        previous_loads[shard] += sizes[slot]
    if len(existing) == len(sizes) and all(
        abs(load - target_load) <= tolerance * target_load for load in previous_loads
    ):
        return list(previous)

    shards = [0] * len(sizes)
    loads = [0] * n_shards
    unassigned = []
    for slot in sorted(range(len(sizes)), key=lambda slot: -sizes[slot]):
        if slot in existing and loads[existing[slot]] + sizes[slot] <= target_load:
            shards[slot] = existing[slot]
            loads[shards[slot]] += sizes[slot]
        else:
            unassigned.append(slot)
    load_heap = sorted((load, shard) for shard, load in enumerate(loads))
    for slot in unassigned:
        load, shard = load_heap[0]
        # Assign empty slots round-robin, since they may receive records later.
        shards[slot] = shard if sizes[slot] else slot % n_shards
        heapq.heapreplace(load_heap, (load + sizes[slot], shard))
    return shards


def rebalance_slot_map(
    records: DataFrame,
    store: SlotMapStore,
    n_shards: int,
    *,
    size: Column | None = None,
    identity: Sequence[str] = DEFAULT_KEY_COLUMNS,
    n_slots: int = DEFAULT_SLOTS,
    tolerance: float = 0.02,
) -> SlotMap:
    """Return a balanced slot map for the records and shard count, saving a new version if the map changed.

    ``size`` defaults to ``record_size``. Only one total per slot is collected to the driver.
    """
    previous = store.latest()
    sizes = [0] * (len(previous.shards) if previous else n_slots)
    identity = previous.identity if previous else list(identity)
    if not 0 < n_shards <= len(sizes):
        raise ValueError(f"There can be 1 to {len(sizes)} shards, not {n_shards}")
    by_slot = records.groupBy(_virtual_slot(identity, len(sizes)))
    for slot, total in by_slot.agg(
        zeroifnull(F.sum(record_size() if size is None else size))
    ).collect():
        sizes[slot] = total

    shards = assign_slots_to_shards(
        sizes, n_shards, previous and previous.shards, tolerance
    )
    if previous and (previous.n_shards, previous.shards) == (n_shards, shards):
        return previous
    updated = SlotMap(
        previous.version + 1 if previous else 1, n_shards, shards, identity
    )
    store.save(updated)
    return updated


def _route_to_shards(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Wrap each record in a ``row`` struct and add its ``virtual_slot``, ``shard`` and row hash (``lot``)."""
    routes = literal_dataframe(
        records.sparkSession,
        enumerate(slot_map.shards),
        columns(virtual_slot=INT, shard=INT),
    )
    payload = records.drop("virtual_slot", "shard", "position")
    rows = payload.select(
        struct("*").alias("row"), _virtual_slot(slot_map.identity, len(slot_map.shards))
    )
    return rows.select("*", row_hash()).join(broadcast(routes), "virtual_slot")


def assign_shard_positions(records: DataFrame, slot_map: SlotMap) -> DataFrame:
    """Add ``virtual_slot``, ``shard`` and a zero-based ``position`` within the shard, ordered by slot and row hash."""
    routed = _route_to_shards(records, slot_map)
    indexed = with_position(
        routed,
        "shard",
        "virtual_slot",
        dict(routed.groupBy("virtual_slot").count().collect()),
    )
    return indexed.select("row.*", "virtual_slot", "shard", "position")


def write_shards(
    records: DataFrame, slot_map: SlotMap, path: str, slots: Sequence[int] | None = None
) -> None:
    """Write the records as Parquet to the new directory ``path``, partitioned by shard.

    Range partitioning balances rows across tasks regardless of slot skew, so many tasks can write to one shard.
    Reading a shard's files in filename order gives the order of ``assign_shard_positions``. After rebalancing, pass
    ``slots`` to write only the slots that moved.
    """
    routed = _route_to_shards(records, slot_map)
    sort_keys = ("shard", "virtual_slot", "lot")
    if slots is not None:
        routed = routed.filter(col("virtual_slot").isin(list(slots)))
    ordered = routed.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    ordered.select("row.*", "virtual_slot", "shard").write.partitionBy("shard").parquet(
        path
    )
