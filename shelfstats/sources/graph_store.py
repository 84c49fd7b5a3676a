"""Table storage for the catalogue graph, with atomic updates and overwrites."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from shelfstats.functions.rdf import is_link
from shelfstats.operators.graph import (
    publications_to_triples,
    drop_managed_triples_for_subjects,
)
from shelfstats.schemas import PUBLICATIONS, TRIPLES
from shelfstats.sources.retention import (
    Freed,
    register_new_path,
    list_numbered_paths_below,
    release,
)
from shelfstats.sources.versioned import Version, VersionedTable


class GraphStore:
    """A merge-on-read triple store at ``path``.

    An update commits one row per publication without rewriting the base triples, so its cost scales with the
    size of the change rather than the size of the graph. Those rows are converted to triples on read.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path
        self._loaded = VersionedTable(
            spark, f"{path}/triples", TRIPLES, sort_by=["predicate"]
        )

    def is_loaded(self) -> bool:
        """Return whether a graph, even an empty one, has been written."""
        return self._loaded.latest().number > 0

    def applied(self) -> int | None:
        """Return the high-water mark of the last applied update."""
        base_version = self._loaded.latest()
        mark = self._updates_of(base_version).latest().mark
        return base_version.notes.get("applied") if mark is None else mark

    def triples(self) -> DataFrame:
        """Return the full graph with all updates applied."""
        base_version = self._loaded.latest()
        base_triples = self._loaded.read(base_version)
        updates = self._updates_of(base_version)
        if not updates.latest().number:
            return base_triples
        publications = updates.read()
        return drop_managed_triples_for_subjects(
            base_triples, publications
        ).unionByName(publications_to_triples(publications))

    def links(self) -> DataFrame:
        """Return the triples that link publications to titles, which updates never modify.

        Raises ``ValueError`` if the graph has not been loaded.
        """
        if not self.is_loaded():
            raise ValueError("Load the catalogue graph before asking for its links")
        return self._loaded.read().filter(is_link())

    def replace(self, triples: DataFrame) -> DataFrame:
        """Overwrite the graph with already deduplicated ``triples`` and read it back, including any extra columns."""
        return replace(self._loaded, schema=triples.schema).replace(
            triples, applied=self.applied()
        )

    def update(self, publications: DataFrame, mark: int | None = None) -> None:
        """Upsert one row per subject, replacing its managed triples, unless ``mark`` has already been applied."""
        updates = self._updates_of(self._loaded.latest())
        register_new_path(self._spark, updates.path)
        updates.upsert(publications, mark)

    def expire(self, keep: int) -> Freed:
        """Expire all but the last ``keep`` full loads, and all but the last ``keep`` updates to the latest load."""
        freed = self._loaded.expire(keep) + self._updates_of(
            self._loaded.latest()
        ).expire(keep)
        return freed + release(
            self._spark,
            list_numbered_paths_below(
                self._spark, f"{self._path}/updates", self._loaded.oldest()
            ),
        )

    def _updates_of(self, base_version: Version) -> VersionedTable:
        """Return a full load's updates table. Each load has its own, so an overwrite atomically supersedes it."""
        return VersionedTable(
            self._spark,
            f"{self._path}/updates/{base_version.number}",
            PUBLICATIONS,
            key=["subject"],
        )
