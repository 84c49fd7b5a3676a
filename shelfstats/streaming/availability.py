"""Update holdings and availability incrementally between cycles from the copy change log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from shelfstats.frames import empty_dataframe, union_all
from shelfstats.operators.changes import diff_snapshots, is_change
from shelfstats.operators.copy_log import CHANGE_ORDER, is_delete
from shelfstats.operators.holdings import get_blocked_copies, summarise_title_stock
from shelfstats.operators.ordering import get_latest_per_group
from shelfstats.schemas import (
    BIBLIOITEMS,
    BIGINT,
    BRANCHTRANSFERS,
    CODES,
    COPIES,
    COPY_CHANGES,
    DELETED,
    PUBLISHED_VALUES,
    RESERVES,
    TIMESTAMP,
    UNCHANGED,
    UPDATED,
    Stock,
    columns,
)
from shelfstats.session import run_concurrently
from shelfstats.streaming.job import StreamJob
from shelfstats.streaming.state import upsert_if_newer
from shelfstats.workspace import temporary_table

_TITLES_SCHEMA = columns(
    biblionumber=BIGINT, items_total=BIGINT, branches=CODES, availability=CODES
)
_LATEST_CHANGES_SCHEMA = columns(
    COPY_CHANGES,
    former=columns(changed_at=TIMESTAMP, change_id=BIGINT, biblionumber=BIGINT),
)


def _mark_claimed_unavailable(
    copies: DataFrame, blocked_copies: DataFrame
) -> DataFrame:
    """Set ``holdingbranch`` to null for copies blocked by a hold or transfer, so they count as unavailable."""
    flagged_copies = copies.join(
        blocked_copies.select("itemnumber", lit(True).alias("claimed")),
        "itemnumber",
        "left",
    )
    return flagged_copies.withColumn(
        "holdingbranch", when(col("claimed").isNull(), col("holdingbranch"))
    )


class Availability(StreamJob):
    """Maintain each title's copy count and branch lists, initialised from ``stock`` and updated from copy changes.

    All state tables are bucketed by copy or by title, so a batch reads only the buckets it affects.
    """

    def __init__(self, stock: Stock, path: str) -> None:
        super().__init__(stock.copies.sparkSession, path)
        self._stock = stock
        self._last_changes = self.table(
            "last_changes", _LATEST_CHANGES_SCHEMA, ["itemnumber"]
        )
        self._claims = self.table("claims", columns(itemnumber=BIGINT), ["itemnumber"])
        self._entries = self.table("entries", BIBLIOITEMS, ["biblionumber"])
        self._copies = self.table("copies", COPIES, ["biblionumber", "itemnumber"])
        self._titles = self.table("titles", _TITLES_SCHEMA, ["biblionumber"])

    def set_up(self) -> None:
        """Write the initial state. Each copy is seeded with its title and a null timestamp, so any change supersedes it."""
        stock, mark = self._stock, self.BEFORE_FIRST_BATCH
        initial_changes = union_all(
            [
                stock.copies.select("itemnumber", "biblionumber"),
                empty_dataframe(self.spark, _LATEST_CHANGES_SCHEMA),
            ]
        )
        run_concurrently(
            self.spark,
            lambda: self._last_changes.replace(initial_changes, mark),
            lambda: self._claims.replace(get_blocked_copies(stock), mark),
            lambda: self._entries.replace(
                stock.biblioitems.filter(col("deleted_on").isNull()).distinct(), mark
            ),
            lambda: self._copies.replace(
                _mark_claimed_unavailable(stock.copies, get_blocked_copies(stock)), mark
            ),
            lambda: self._titles.replace(summarise_title_stock(stock), mark),
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Upsert copy changes, ignoring stale ones, then recompute each changed copy's previous and current title."""
        latest_changes = get_latest_per_group(batch, ["itemnumber"], CHANGE_ORDER)
        changes = upsert_if_newer(
            self._last_changes,
            latest_changes,
            batch_id,
            [*CHANGE_ORDER, "biblionumber"],
        )
        is_removed_from_title = is_delete() | (
            col("former.biblionumber") != col("biblionumber")
        )
        deletes = (
            changes.filter(is_removed_from_title)
            .select("former.biblionumber", "itemnumber")
            .dropna()
        )
        upserts = _mark_claimed_unavailable(
            changes.filter(~is_delete()),
            self._claims.read(among=changes.select("itemnumber")),
        )
        merge_source = union_all(
            [deletes.withColumn("change_type", lit(DELETED)), upserts]
        ).fillna(UPDATED, "change_type")

        with temporary_table(
            self._copies.merge(merge_source, batch_id).select("biblionumber").distinct()
        ) as title_ids:
            empty_claims = empty_dataframe(self.spark, RESERVES), empty_dataframe(
                self.spark, BRANCHTRANSFERS
            )
            new_summary = summarise_title_stock(
                Stock(
                    self._entries.read(among=title_ids),
                    self._copies.read(among=title_ids),
                    *empty_claims
                )
            )
            diff = diff_snapshots(
                self._titles.read(among=title_ids), new_summary, PUBLISHED_VALUES
            )
            title_changes = diff.filter(~is_change(UNCHANGED)).select(
                "biblionumber", "new.*", "change_type"
            )
            self._titles.merge(title_changes, batch_id)

    def result(self) -> DataFrame:
        """Return ``items_total``, ``branches`` and ``availability`` for every title with at least one copy."""
        return self._titles.read()

    def feed(self, batch_id: int) -> DataFrame:
        """Return the titles that a batch inserted, updated or deleted, with their ``change_type``."""
        # The initial snapshot is commit 1, and every batch adds one commit.
        return self._titles.changes(self._titles.version(batch_id + 2))
