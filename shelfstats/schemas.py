"""Input table schemas and the dataclasses that group input DataFrames for operators."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
INT = IntegerType()
BOOLEAN = BooleanType()
DOUBLE = DoubleType()
BINARY = BinaryType()
STRING = StringType()
DATE = DateType()
TIMESTAMP = TimestampType()
CODES = ArrayType(STRING)


def columns(*base_schemas: StructType, **column_types: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas``, followed by one field per keyword argument."""
    fields = [field for schema in base_schemas for field in schema]
    return StructType(
        fields
        + [StructField(name, data_type) for name, data_type in column_types.items()]
    )


BIBLIOITEMS = columns(biblionumber=BIGINT, deleted_on=TIMESTAMP)
COPIES = columns(
    itemnumber=BIGINT,
    biblionumber=BIGINT,
    homebranch=STRING,
    holdingbranch=STRING,
    itemlost=INT,
    damaged=INT,
    notforloan=INT,
    onloan=DATE,
    deleted_on=TIMESTAMP,
)
RESERVES = columns(reserve_id=BIGINT, itemnumber=BIGINT, biblionumber=BIGINT)
BRANCHTRANSFERS = columns(itemnumber=BIGINT, datearrived=TIMESTAMP, datesent=TIMESTAMP)
ISSUES = columns(issue_id=BIGINT, itemnumber=BIGINT, issuedate=TIMESTAMP)
OLD_ISSUES = columns(ISSUES, returndate=TIMESTAMP)

COPY_CHANGES = columns(
    columns(change_id=BIGINT, changed_at=TIMESTAMP, change_kind=STRING), COPIES
)
_RECORD_VALUES_SCHEMA = columns(
    items_total=BIGINT,
    checkouts_1m=BIGINT,
    checkouts_6m=BIGINT,
    branches=CODES,
    availability=CODES,
)
RECORDS = columns(
    columns(biblionumber=BIGINT, updated=TIMESTAMP), _RECORD_VALUES_SCHEMA
)
RECORD_HISTORY = columns(
    columns(
        biblionumber=BIGINT, version_no=INT, valid_from=TIMESTAMP, valid_to=TIMESTAMP
    ),
    _RECORD_VALUES_SCHEMA,
)
RECORD_LINES = columns(line_id=BIGINT, json_text=STRING)
TRIPLES = columns(subject=STRING, predicate=STRING, object=STRING, object_type=STRING)
PUBLICATIONS = columns(
    subject=STRING, items_total=BIGINT, branches=CODES, availability=CODES
)
LOOKUP_REQUESTS = columns(
    request_id=BIGINT, requested_at=TIMESTAMP, http_method=STRING, url_path=STRING
)
SERVED_REPLIES = columns(
    request_id=BIGINT,
    cycle_time=TIMESTAMP,
    biblionumber=BIGINT,
    http_status=INT,
    body=STRING,
)
EXPIRY_SCHEDULE = columns(
    biblionumber=BIGINT,
    cycle_no=BIGINT,
    cycle_time=TIMESTAMP,
    checkouts_1m=BIGINT,
    checkouts_6m=BIGINT,
)
DELIVERY_LOG = columns(
    attempt_id=BIGINT,
    sent_at=TIMESTAMP,
    request_kind=STRING,
    biblionumber=BIGINT,
    num_items=BIGINT,
    home_branches=STRING,
    available_branches=STRING,
    http_status=INT,
)

# An outbound request covers the titles from ``first_id`` to ``last_id``. ``request_no`` is set only for import
# requests; ``lane`` and ``batch_no`` (the batch within that lane) are set only for an import's load requests.
REQUESTS = columns(
    request_kind=STRING,
    request_no=BIGINT,
    lane=INT,
    batch_no=BIGINT,
    n_titles=BIGINT,
    first_id=BIGINT,
    last_id=BIGINT,
    target=STRING,
    url=STRING,
    ok_status=INT,
    form=MapType(STRING, STRING),
)
REPLIES = columns(
    request_kind=STRING,
    first_id=BIGINT,
    form_body=STRING,
    sent_at=TIMESTAMP,
    http_status=INT,
    delivered=BOOLEAN,
    error=STRING,
)

RECORD_COUNTS = ("items_total", "checkouts_1m", "checkouts_6m")
RECORD_LISTS = ("branches", "availability")
RECORD_VALUES = RECORD_COUNTS + RECORD_LISTS
PUBLISHED_VALUES = ("items_total", *RECORD_LISTS)

# Values of a ``change_type`` column.
NEW = "new"
UPDATED = "updated"
DELETED = "deleted"
UNCHANGED = "unchanged"
CHANGE_COUNTS = ("n_new", "n_updated", "n_deleted", "n_unchanged")
# Values of a ``request_kind`` column, in the order in which a cycle sends them.
REQUEST_KINDS = NOTIFY, DELETE, CLEAR, LOAD = "notify", "delete", "clear", "load"

CIRCULATION_TABLES = {
    "biblioitems": BIBLIOITEMS,
    "copies": COPIES,
    "reserves": RESERVES,
    "branchtransfers": BRANCHTRANSFERS,
    "issues": ISSUES,
    "old_issues": OLD_ISSUES,
}
TABLES = CIRCULATION_TABLES | {
    "copy_changes": COPY_CHANGES,
    "stored_records": RECORDS,
    "record_lines": RECORD_LINES,
    "triples": TRIPLES,
    "lookup_requests": LOOKUP_REQUESTS,
    "delivery_log": DELIVERY_LOG,
}


@dataclass(frozen=True)
class Stock:
    """Input tables that describe copy inventory and availability."""

    biblioitems: DataFrame
    copies: DataFrame
    reserves: DataFrame
    branchtransfers: DataFrame


@dataclass(frozen=True)
class Circulation(Stock):
    """All inputs to a refresh cycle: the stock tables plus current and past loans."""

    issues: DataFrame
    old_issues: DataFrame
