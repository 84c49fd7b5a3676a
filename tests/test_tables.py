"""Tests for schema validation of multi-file tables in which a single file is malformed."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from shelfstats.schemas import TABLES
from shelfstats.sources.tables import SourceError, TableFolder


@pytest.fixture
def copies(odd_folder):
    return pq.read_table(f"{odd_folder}/copies.parquet")


def make_table_folder(spark, tmp_path, parts):
    table_path = tmp_path / "some tables" / "copies.parquet"
    table_path.mkdir(parents=True)
    for index, part in enumerate(parts):
        pq.write_table(part, table_path / f"part-{index}.parquet")
    return TableFolder(spark, str(table_path.parent))


@pytest.mark.parametrize(
    "column", ["biblionumber", "homebranch", "itemlost", "onloan", "deleted_on"]
)
def test_rejects_part_file_with_missing_column(large_scale, tmp_path, copies, column):
    tables = make_table_folder(
        large_scale, tmp_path, [copies, copies.drop_columns(column), copies]
    )
    with pytest.raises(SourceError, match=f"no column {column} in .*part-1"):
        tables.checked("copies")


def test_accepts_all_null_columns_and_extreme_values(spark, tmp_path, copies):
    nulls = pa.Table.from_pylist([dict.fromkeys(TABLES["copies"].names)], copies.schema)
    extreme_values = pa.Table.from_pylist([{"itemlost": -2109876543}], copies.schema)
    assert (
        make_table_folder(spark, tmp_path, [copies, nulls, extreme_values])[
            "copies"
        ].count()
        == copies.num_rows + 2
    )


def test_validation_reads_only_footers_of_valid_files(spark, tmp_path, copies):
    tables = make_table_folder(spark, tmp_path, [copies, copies])
    for file in tmp_path.glob("*/copies.parquet/*.parquet"):
        content = file.read_bytes()
        footer_size = int.from_bytes(content[-8:-4], "little") + 8
        # Corrupt the data pages so that any attempt to read them fails.
        file.write_bytes(
            content[:4]
            + b"?" * (len(content) - 4 - footer_size)
            + content[-footer_size:]
        )
    assert tables["copies"].columns == TABLES["copies"].names
