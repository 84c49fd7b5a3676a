"""Retention helpers that reclaim storage by deleting obsolete files.

The library deletes only paths it created in the current run, so a long-running service keeps its storage bounded
automatically. Obsolete paths from earlier runs are reported for the operator to delete.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession

from shelfstats import files

_made_in_this_run: set[str] = set()


@dataclass(frozen=True)
class Freed:
    """Cleanup result: the number of files and bytes deleted, and the obsolete paths ``left`` in place."""

    n_files: int = 0
    n_bytes: int = 0
    left: tuple[str, ...] = ()

    def __add__(self, other: Self) -> Self:
        return Freed(
            self.n_files + other.n_files,
            self.n_bytes + other.n_bytes,
            self.left + other.left,
        )


def register_new_path(spark: SparkSession, path: str) -> str:
    """Register ``path`` as created by this run if it does not exist yet, and return it."""
    if not files.exists(spark, path):
        _made_in_this_run.add(path)
    return path


def release(spark: SparkSession, unneeded: Iterable[str]) -> Freed:
    """Delete the ``unneeded`` files and folders that this run registered, and report the rest."""
    unneeded = set(unneeded)
    freed = Freed(left=tuple(sorted(unneeded - _made_in_this_run)))
    for path in sorted(_made_in_this_run & unneeded):
        fs, hadoop_path = files.get_fs_and_path(spark, path)
        summary = fs.getContentSummary(hadoop_path)
        fs.delete(hadoop_path, True)
        freed += Freed(summary.getFileCount(), summary.getLength())
        deleted_paths = [
            registered
            for registered in list(_made_in_this_run)
            if f"{registered}/".startswith(f"{path}/")
        ]
        _made_in_this_run.difference_update(deleted_paths)
    return freed


def list_numbered_paths_below(
    spark: SparkSession, folder: str, limit: int
) -> list[str]:
    """List the paths in ``folder`` whose names, ignoring any extension, are numbers less than ``limit``."""
    stems = {name: name.partition(".")[0] for name in files.list_names(spark, folder)}
    return [
        f"{folder}/{name}"
        for name, stem in stems.items()
        if stem.isdigit() and int(stem) < limit
    ]
