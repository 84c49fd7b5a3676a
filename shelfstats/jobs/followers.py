"""Downstream tables that consume the store's change feed.

Each table tracks the last store commit it applied and resumes from there after an interruption, so updates
are idempotent.
"""

from itertools import batched

from pyspark.sql import DataFrame, SparkSession

from shelfstats.frames import labelled_union
from shelfstats.operators.changes import extend_history
from shelfstats.operators.graph import get_publication_updates
from shelfstats.operators.ordering import get_latest_per_group
from shelfstats.schemas import RECORD_HISTORY
from shelfstats.sources.graph_store import GraphStore
from shelfstats.sources.store import RecordStore
from shelfstats.sources.versioned import VersionedTable

_COMMITS_PER_BATCH = 50


def sync_graph(store: RecordStore, graph: GraphStore) -> None:
    """Apply each pending cycle's changes to the publications in commit order, skipping unchanged titles."""
    if not graph.is_loaded():
        raise ValueError("Load the catalogue graph before applying cycles to it")
    for commit in store.commits_after(graph.applied()):
        graph.update(
            get_publication_updates(graph.links(), store.feed(commit)), commit.number
        )


def history_table(spark: SparkSession, path: str) -> VersionedTable:
    """Return the record history table at ``path``, which holds every version of each record."""
    return VersionedTable(
        spark, path, RECORD_HISTORY, key=["biblionumber", "version_no"]
    )


def update_history(store: RecordStore, path: str) -> DataFrame:
    """Upsert pending changes into the record history table at ``path`` and return its contents."""
    history = history_table(store.spark, path)
    for commits in batched(
        store.commits_after(history.latest().mark, with_snapshot=True),
        _COMMITS_PER_BATCH,
    ):
        feeds = labelled_union(
            {commit.number: store.feed(commit) for commit in commits}, "commit_no"
        )
        existing = history.read(among=feeds.select("biblionumber").distinct())
        history.upsert(
            extend_history(
                get_latest_per_group(existing, ["biblionumber"], ["version_no"]), feeds
            ),
            commits[-1].number,
        )
    return history.read()
