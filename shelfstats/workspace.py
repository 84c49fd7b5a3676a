"""Scratch folders in the cluster's shared checkpoint directory, which survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfstats.files import get_fs_and_path

_step_scope: ContextVar[ExitStack | None] = ContextVar("step_scope", default=None)


def _get_shared_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfstats-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """Return a unique path on shared storage."""
    return f"{_get_shared_root(spark)}/shelfstats/{spark.sparkContext.applicationId}/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a ``new_folder`` path and delete it on exit."""
    path = new_folder(spark, purpose)
    fs, hadoop_path = get_fs_and_path(spark, path)
    try:
        yield path
    finally:
        fs.delete(hadoop_path, True)


def new_app_scoped_folder(spark: SparkSession, purpose: str) -> str:
    """Return an unused path inside a ``new_folder`` that is deleted when the application exits."""
    path = new_folder(spark, purpose)
    fs, hadoop_path = get_fs_and_path(spark, path)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{path}/rows"


def _materialize_to_parquet(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a Parquet table on shared storage and read it back.

    Like a checkpoint, this truncates the lineage and survives executor loss. It also gives later steps column
    pruning and accurate size statistics for choosing a join strategy. The table is kept until the innermost
    ``temporary_steps`` block exits or, outside such a block, until the application exits.
    """
    if scope := _step_scope.get():
        return scope.enter_context(temporary_table(rows))
    return _materialize_to_parquet(
        rows, new_app_scoped_folder(rows.sparkSession, "step")
    )


@contextmanager
def temporary_table(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` and delete the table on exit, for jobs that run repeatedly in one application."""
    with temporary_folder(rows.sparkSession, "step") as path:
        yield _materialize_to_parquet(rows, path)


@contextmanager
def temporary_steps() -> Iterator[None]:
    """On exit, delete every table that ``materialize`` created in the block. Write any results before it exits."""
    with ExitStack() as scope:
        scope.callback(_step_scope.reset, _step_scope.set(scope))
        yield
