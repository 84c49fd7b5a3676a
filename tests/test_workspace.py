"""Tests for the storage location and cleanup of intermediate tables."""

from types import SimpleNamespace

import pytest

from shelfstats import files
from shelfstats.session import run_concurrently
from shelfstats.workspace import (
    materialize,
    new_folder,
    temporary_steps,
    temporary_table,
)


def fake_cluster_session(conf):
    """Return a stub of a SparkSession running on a YARN cluster."""
    spark_context = SimpleNamespace(
        master="yarn", applicationId="app-1", getCheckpointDir=lambda: None
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_new_folder_uses_configured_checkpoint_dir():
    session = fake_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
    assert new_folder(session, "step").startswith(
        "hdfs:///shared/shelfstats/app-1/step-"
    )
    assert new_folder(session, "step") != new_folder(session, "step")


def test_new_folder_requires_checkpoint_dir_on_cluster():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_folder(fake_cluster_session({}), "step")


def test_temporary_table_is_deleted_on_error_without_affecting_source(spark):
    source_df = materialize(spark.range(3))
    with pytest.raises(InterruptedError), temporary_table(source_df) as temp_df:
        temp_files = temp_df.inputFiles()
        raise InterruptedError
    assert temp_files and not any(files.exists(spark, file) for file in temp_files)
    assert source_df.count() == 3


def test_temporary_steps_cleans_up_only_its_own_tables_across_threads(spark):
    def input_files_exist(df):
        return all(files.exists(spark, file) for file in df.inputFiles())

    before_df = materialize(spark.range(3))
    with temporary_steps():
        outer_df = materialize(before_df)
        with temporary_steps():
            (inner_df,) = run_concurrently(spark, lambda: materialize(outer_df))
            assert input_files_exist(inner_df)
        assert input_files_exist(outer_df) and not input_files_exist(inner_df)
    after_df = materialize(before_df)
    assert (
        input_files_exist(before_df)
        and input_files_exist(after_df)
        and not input_files_exist(outer_df)
    )
