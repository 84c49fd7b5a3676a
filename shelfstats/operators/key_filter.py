"""Bloom filters that avoid shuffling long rows unnecessarily.

A join or ``distinct`` often affects a small part of a table but involves too many keys to broadcast. A Bloom filter
of those keys takes two bytes per key, up to 64 MB. It is stored as a table with one row per block, and all bits of a
key fall in the same block, so it can be probed with a broadcast join. Everything runs in the JVM.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitmap_construct_agg,
    broadcast,
    coalesce,
    col,
    conv,
    explode,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    when,
    xxhash64,
)

from shelfstats.frames import once
from shelfstats.operators.grouping import deduplicate_partitioned
from shelfstats.operators.skew import (
    estimate_input_bytes,
    is_broadcastable,
    materialize_unless_scan,
)
from shelfstats.workspace import materialize

# Each block is a Spark bitmap, whose bit positions are this many bits wide.
_BIT_POSITION_WIDTH = 15
_BLOCK_BITS = 1 << _BIT_POSITION_WIDTH
_MAX_BLOCKS = 16_384
_BLOOM_NUM_HASHES = 4
# Target and minimum bits per key. The false positive rate is 1 in 400 at the target and over 50% at the minimum.
_WANTED_BITS, _FEWEST_BITS = 16, 2
# The deduplication filter is sized for one duplicate per this many input bytes.
_BYTES_PER_DUPLICATE = 2_048


def _is_bit_set(place: Column) -> Column:
    byte = substring("bitmap", shiftright(place, 3).cast("int") + 1, 1)
    return (
        getbit(conv(F.hex(byte), 16, 10).cast("int"), place.bitwiseAND(7).cast("int"))
        == 1
    )


def _block_and_hash(key: Column | str, n_keys: int) -> tuple[Column, Column]:
    """Return a key's ``block`` in a filter sized for ``n_keys``, and the ``hash`` that determines its bit positions."""
    n_blocks = min(math.ceil(max(n_keys, 1) * _WANTED_BITS / _BLOCK_BITS), _MAX_BLOCKS)
    return pmod(F.hash(key), lit(n_blocks)).alias("block"), xxhash64(key).alias("hash")


def _bit_positions() -> list[Column]:
    return [
        shiftright("hash", probe * _BIT_POSITION_WIDTH).bitwiseAND(_BLOCK_BITS - 1)
        for probe in range(_BLOOM_NUM_HASHES)
    ]


def _build_bloom_blocks(hashed: DataFrame) -> DataFrame:
    positions = hashed.select("block", explode(array(*_bit_positions())).alias("place"))
    return positions.groupBy("block").agg(bitmap_construct_agg("place").alias("bitmap"))


def _split_by_bloom_blocks(
    hashed: DataFrame, blocks: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split the ``row`` values into definite non-matches and possible matches. A null ``hash`` is a possible match."""
    probed = hashed.join(broadcast(blocks), "block", "left")
    might_match = col("hash").isNull() | coalesce(
        reduce(and_, map(_is_bit_set, _bit_positions())), lit(False)
    )
    return probed.filter(~might_match).select("row.*"), probed.filter(
        might_match
    ).select("row.*")


def split_by_bloom_filter(
    rows: DataFrame, keys: DataFrame, on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows`` into those whose join key ``on`` is definitely not in ``keys`` and those that still need a join.

    No row is shuffled, but each output scans ``rows``. ``keys`` should be materialized, with ``on`` of the same
    type. Above 268 million keys the filter is ineffective, so all rows are returned as join candidates.
    """
    n_keys = keys.count()
    if n_keys * _FEWEST_BITS > _MAX_BLOCKS * _BLOCK_BITS:
        return rows.limit(0), rows
    hashes = _block_and_hash(on, n_keys)
    return _split_by_bloom_blocks(
        rows.select(struct("*").alias("row"), *hashes),
        materialize(_build_bloom_blocks(keys.select(*hashes))),
    )


def deduplicate_rows(rows: DataFrame, is_long: Column) -> DataFrame:
    """Compute ``rows.distinct()``, shuffling rows that match ``is_long`` only if their fingerprint may be a duplicate.

    Fingerprints are counted first, and the duplicates populate the Bloom filter. Long rows are thus scanned three times
    instead of being shuffled and held in a hash table once, which is not worthwhile for a broadcastable table.
    ``is_long`` must give the same result for identical rows.
    """
    if is_broadcastable(rows):
        return rows.distinct()
    rows = materialize_unless_scan(rows)
    fingerprint = xxhash64(struct("*")).alias("fingerprint")
    duplicate_fingerprints = (
        rows.filter(is_long)
        .select(fingerprint)
        .groupBy("fingerprint")
        .count()
        .filter(col("count") > 1)
    )
    block, key_hash = _block_and_hash(
        "fingerprint", estimate_input_bytes(rows) // _BYTES_PER_DUPLICATE
    )

    def split_duplicate_candidates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
        fingerprinted = df.select(
            struct("*").alias("row"),
            once(when(is_long, fingerprint)).alias("fingerprint"),
        )
        hashed = fingerprinted.select(
            "row", block, when(col("fingerprint").isNotNull(), key_hash).alias("hash")
        )
        return _split_by_bloom_blocks(
            hashed, _build_bloom_blocks(duplicate_fingerprints.select(block, key_hash))
        )

    unique_rows, _ = split_duplicate_candidates(rows)
    return unique_rows.union(
        deduplicate_partitioned(
            rows, rows.columns, lambda df: split_duplicate_candidates(df)[1]
        )
    )
