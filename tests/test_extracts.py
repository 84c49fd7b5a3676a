"""Test ingesting extracts from Parquet directories and from a database."""

import os
import uuid
from datetime import timedelta
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfstats.jobs.service import database_source
from shelfstats.operators.summary import title_summary
from shelfstats.schemas import RESERVES
from shelfstats.sources.tables import TableFolder
from tests.odd_tables import write_table, write_tables
from tests.small_library import NOW, ROWS, EXPECTED_SUMMARY, circulation
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def source(spark, tmp_path):
    return TableFolder(spark, write_tables(tmp_path / "source", ROWS))


def test_cycle_tolerates_concurrent_database_writes_by_default(spark, source):
    reserves_snapshots = iter([ROWS["reserves"], []])

    def read_table(name):
        return (
            make_df(spark, RESERVES, next(reserves_snapshots))
            if name == "reserves"
            else source[name]
        )

    with database_source(SimpleNamespace(spark=spark, read=read_table))(NOW) as tables:
        assert collect_sorted_rows(title_summary(tables, NOW)) == EXPECTED_SUMMARY


TIMES = [NOW + timedelta(microseconds=n**5) for n in range(400)]
