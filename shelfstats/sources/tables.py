"""Batch and streaming readers for input tables. Table ``name`` is the file or folder ``name.parquet``."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, fields
from functools import partial
from urllib.parse import unquote

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from shelfstats import files
from shelfstats.schemas import CIRCULATION_TABLES, TABLES, Circulation, Stock
from shelfstats.session import run_concurrently

DEFAULT_BATCH_BYTES = 64 << 30
# Data from these tables is committed to the store, so the schema of every file is validated.
_COMMITTED_TABLES = (*CIRCULATION_TABLES, "copy_changes")
# One sentinel value per type, far outside the range of real data.
_MISSING_COLUMN_SENTINELS = {
    "bigint": "-9187654321098765432L",
    "int": "-2109876543",
    "string": "'\U0010fffd'",
    "date": "DATE '9876-05-04'",
    "timestamp": "TIMESTAMP '9876-05-04 03:02:01Z'",
}


class SourceError(ValueError):
    """Raised when a source is missing, malformed or inconsistent, so a cycle must not run on it."""


def check_schema(name: str, actual_schema: StructType) -> None:
    """Validate that table ``name`` has every declared column with the expected type. Extra columns are ignored."""
    actual_types = {
        field.name: field.dataType.simpleString() for field in actual_schema
    }
    for field in TABLES[name]:
        expected_type = field.dataType.simpleString()
        if field.name not in actual_types:
            raise SourceError(f"{name} has no column {field.name}")
        if actual_types[field.name] != expected_type:
            raise SourceError(
                f"{name}.{field.name} is {actual_types[field.name]}, not {expected_type}"
            )


def _check_file_schemas(spark: SparkSession, name: str, folder: str) -> None:
    """Raise if any file of a table lacks a declared column. Spark infers a folder's schema from only one file.

    Each column gets a sentinel as its default value, and the scan filters for those sentinels. The column statistics
    of a valid file rule them out, so tasks read only its footer.
    """
    sentinels = {
        field.name: _MISSING_COLUMN_SENTINELS[field.dataType.simpleString()]
        for field in TABLES[name]
    }
    sentinel_fields = [
        StructField(f.name, f.dataType, metadata={"EXISTS_DEFAULT": sentinels[f.name]})
        for f in TABLES[name]
    ]
    has_sentinel = " OR ".join(
        f"{column} = {sentinel}" for column, sentinel in sentinels.items()
    )
    candidate_files = (
        spark.read.schema(StructType(sentinel_fields))
        .parquet(folder)
        .filter(has_sentinel)
        .select("_metadata.file_path")
    )
    for (file_path,) in candidate_files.distinct().toLocalIterator():
        try:
            check_schema(
                name,
                spark.read.option("basePath", folder)
                .parquet(unquote(file_path))
                .schema,
            )
        except SourceError as exc:
            raise SourceError(f"{exc} in {file_path}") from None


def read_checked(spark: SparkSession, name: str, location: str) -> DataFrame:
    """Read the declared columns of table ``name``. Raises if it is missing, partially written or has an invalid schema.

    Reading with the declared schema instead would treat a missing column as nulls and a folder without files as an
    empty table, and a cycle would commit either as valid data.
    """
    if not files.exists(spark, location):
        raise SourceError(f"Table {name} is missing: there is nothing at {location}")
    is_folder = not files.is_file(spark, location)
    if is_folder and files.exists(spark, f"{location}/_temporary"):
        raise SourceError(
            f"Table {name} is unfinished: a write to {location} has not ended"
        )
    try:
        df = spark.read.parquet(location)
    except AnalysisException as exc:
        raise SourceError(
            f"Table {name} has no readable data files at {location}"
        ) from exc
    check_schema(name, df.schema)
    if is_folder and name in _COMMITTED_TABLES:
        _check_file_schemas(spark, name, location)
    return df.selectExpr(*TABLES[name].names)


def read_all_checked(
    spark: SparkSession, locations: Mapping[str, str]
) -> dict[str, DataFrame]:
    """Run ``read_checked`` on several tables concurrently and return the DataFrames keyed by table name."""
    read_tasks = (
        partial(read_checked, spark, name, location)
        for name, location in locations.items()
    )
    return dict(zip(locations, run_concurrently(spark, *read_tasks), strict=True))


@dataclass(frozen=True)
class TableFolder:
    """A folder of Parquet tables, each validated against its declared schema on read."""

    spark: SparkSession
    path: str

    def location(self, name: str) -> str:
        """Return the path of table ``name``."""
        return f"{self.path}/{name}.parquet"

    def checked(self, name: str) -> DataFrame:
        """Read and validate table ``name`` with ``read_checked``. Also available as ``tables[name]``."""
        return read_checked(self.spark, name, self.location(name))

    __getitem__ = checked

    def stock(self) -> Stock:
        """Read the four tables used to compute holdings and availability."""
        return Stock(
            **read_all_checked(
                self.spark,
                {field.name: self.location(field.name) for field in fields(Stock)},
            )
        )

    def circulation(self) -> Circulation:
        """Read the six input tables of a cycle."""
        return Circulation(
            **read_all_checked(
                self.spark, {name: self.location(name) for name in CIRCULATION_TABLES}
            )
        )

    def stream(self, name: str, batch_bytes: int = DEFAULT_BATCH_BYTES) -> DataFrame:
        """Stream the table's existing and future files in micro-batches of up to roughly ``batch_bytes``."""
        location = self.location(name)
        if files.is_file(self.spark, location):
            # The file stream source requires a directory or a glob, so match a single file with a glob.
            location = re.sub(r"[^/]+$", r"{\g<0>}", location)
        reader = self.spark.readStream.schema(TABLES[name]).option(
            "maxBytesPerTrigger", batch_bytes
        )
        # By default Spark skips files a week older than the newest one, but late-arriving files must be processed.
        return reader.option("maxFileAge", "36500d").parquet(location)
