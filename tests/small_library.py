"""Synthetic library data with one row per summary rule, plus hand-computed expected results."""

from datetime import date
from urllib.parse import parse_qs

from pyspark.sql import SparkSession

from shelfstats.operators.outbound import PublishOptions
from shelfstats.schemas import CIRCULATION_TABLES, RECORDS, Circulation
from shelfstats.sources.store import RecordStore
from tests.support import make_df, utc

EARLIER = utc("2017-03-31 11:45:00")
NOW = utc("2017-03-31 12:00:00")
LATER = utc("2017-03-31 12:15:00")
UPDATE_OPTIONS = PublishOptions(
    "http://services.test", "http://graph.test", send_updates=True
)

ROWS = {
    "biblioitems": [
        (1, None),
        (1, None),
        (2, None),
        (3, utc("2017-01-01")),
        (4, None),
        (6, None),
    ],
    "copies": [
        (101, 1, "west", "west", 0, 0, 0, None, None),
        (102, 1, "east", "east", 0, 0, 0, None, None),  # transfer completed
        (103, 1, "west", "west", 0, 0, 0, None, None),
        (104, 1, "north", "north", 0, 0, 0, date(2017, 4, 10), None),  # on loan
        (105, 1, "south", "west", 0, 0, 0, None, None),  # not at its home branch
        (106, 1, "park", "park", 0, 0, 0, None, None),  # reserved
        (107, 1, "quay", "quay", 0, 0, 0, None, None),  # in transit
        (
            201,
            2,
            "east",
            "east",
            0,
            1,
            0,
            None,
            None,
        ),  # damaged: available but excluded from holdings
        (
            202,
            2,
            "west",
            "west",
            0,
            0,
            -1,
            None,
            None,
        ),  # on order: included in holdings but not available
        (203, 2, "north", "north", 0, 0, 1, None, None),
        (204, 2, "south", "south", 0, 0, None, None, None),
        (301, 3, "east", "east", 0, 0, 0, None, None),  # title is withdrawn
        (401, 4, "east", "east", 1, 0, 0, None, None),  # lost
        (402, 4, "west", "west", 0, 0, 0, None, utc("2017-02-01")),  # withdrawn
        (403, 4, None, None, 0, 0, 0, None, None),
        (501, 5, "east", "east", 0, 0, 0, None, None),  # no matching biblioitems row
    ],
    "reserves": [(1, 106, 1), (2, 106, 1), (3, None, 2)],
    "branchtransfers": [
        (102, utc("2017-03-01"), None),
        (107, utc("2017-01-05"), None),
        (107, None, None),
    ],
    "issues": [(1, 104, utc("2017-03-20 10:00:00")), (2, 201, utc("2017-04-02"))],
    "old_issues": [
        (1, 104, utc("2017-03-20 10:00:00"), None),  # duplicate of a current loan
        (3, 101, utc("2017-02-28 12:00:00"), None),  # on the one-month cutoff
        (4, 101, utc("2017-02-28 12:00:01"), None),
        (5, 102, utc("2016-09-30 12:00:00"), None),  # on the six-month cutoff
        (6, 102, utc("2016-09-30 12:00:01"), None),
        (7, 402, utc("2017-01-15 09:00:00"), None),
        (8, 999, utc("2017-03-15 09:00:00"), None),
        (9, None, utc("2017-03-15 09:00:00"), None),
    ],
}
ALL_BRANCHES = ["east", "north", "park", "quay", "south", "west"]
EXPECTED_SUMMARY = [
    (1, 7, 2, 4, ALL_BRANCHES, ["east", "west"]),
    (2, 4, 1, 1, ["west"], ["east"]),
    (3, 1, 0, 0, ["east"], []),
    (4, 3, 0, 1, [], []),
    (5, 1, 0, 0, ["east"], []),
]
STORED_RECORDS = [
    (1, EARLIER, 7, 2, 4, ALL_BRANCHES, ["east"]),  # availability has changed
    (2, EARLIER, 4, 0, 1, ["west"], ["east"]),  # only a checkout count has changed
    (3, EARLIER, 1, 0, 0, ["east"], []),
    (4, EARLIER, 3, 0, 1, None, None),  # null arrays are treated as empty
    (9, EARLIER, 2, 0, 0, ["east"], ["east"]),  # deleted from the source
]
GRAPH = [
    ("p1", "recordId", "1", "string"),
    ("p1", "title", "A title", "string"),
    ("p1", "hasNumItems", "6", "integer"),
    ("p1", "hasAvailableBranch", "old", "string"),
    ("p2a", "recordId", "2", "string"),
    ("p2b", "recordId", "2", "string"),
    ("p34", "recordId", "3", "string"),
    ("p34", "recordId", "4", "string"),
    ("p9", "recordId", "9", "string"),
    ("p9", "hasNumItems", "2", "integer"),
    ("p01", "recordId", "01", "string"),
    ("px", "hasHomeBranch", "stale", "string"),
]


def circulation(spark: SparkSession, **overrides: list[tuple]) -> Circulation:
    """Build the six circulation tables, replacing the default rows of any table named in ``overrides``."""
    rows = ROWS | overrides
    return Circulation(
        **{
            name: make_df(spark, schema, rows[name])
            for name, schema in CIRCULATION_TABLES.items()
        }
    )


def make_seeded_store(spark: SparkSession, folder: object) -> RecordStore:
    """Create a store under ``folder`` seeded with ``STORED_RECORDS``."""
    store = RecordStore(spark, f"{folder}/store")
    store.write_snapshot(make_df(spark, RECORDS, STORED_RECORDS), EARLIER)
    return store


class FakeEndpoint:
    """Fake HTTP endpoint that records every request body.

    A body containing a key of ``replies`` gets the mapped status code, or raises ``ConnectionError`` if it is None.
    """

    def __init__(self, folder, replies=None):
        self.file = folder / "received.txt"
        self.file.touch()
        self.replies = replies or {}

    def transport(self):
        log_path, replies = self.file, self.replies

        def post(url, body):
            with log_path.open("a") as request_log:
                request_log.write(f"{body}\n")
            status = next(
                (replies[key] for key in replies if key in body),
                202 if "services" in url else 200,
            )
            if status is None:
                raise ConnectionError("no route")
            return status

        return post

    def received(self):
        def classify_request(form):
            update = form.get("update", [""])[0]
            return (
                "load"
                if "INSERT" in update
                else "delete" if "PREFIX" in update else "clear" if update else "notify"
            )

        return [
            classify_request(parse_qs(body))
            for body in self.file.read_text().splitlines()
        ]
