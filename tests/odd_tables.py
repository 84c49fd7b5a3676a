"""Small edge-case tables with nulls, duplicates, ties, skewed keys, graph cycles, large IDs and special characters.

All rows are synthetic, including the malformed JSON lines and request paths.
"""

import json
import random
from collections.abc import Mapping, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq

from shelfstats.schemas import TABLES
from tests.support import make_arrow_table

NOW = datetime(2017, 3, 31, 12, tzinfo=UTC)
COMMON_CODES = ["east", "west", "north"]
EDGE_CASE_CODES = [
    "East",
    " east",
    "",
    "a,b",
    'o"lv',
    "d\\t",
    "a&b=c+d *~%",
    "t\tn\n",
    "å",
    "å",
    "ｍ",
    "\U0001d426",
]
TITLES = [0, -3, 2**31, 2**32 - 1, 2**40, *range(1, 60)]
CUTOFFS = [
    datetime(2017, 2, 28, 12, tzinfo=UTC),
    datetime(2016, 9, 30, 12, tzinfo=UTC),
    NOW - timedelta(weeks=2),
]
BAD_LINES = [
    None,
    "",
    " ",
    "null",
    "{}",
    '{"Biblionumber":1',
    '{"Biblionumber":1} x',
    '{"Biblionumber":1}{"Biblionumber":2}',
    '{"Biblionumber":1},2',
    '{"Biblionumber":1}]',
    '[{"Biblionumber":1}]',
    '{"biblionumber":1}',
    '{"Biblionumber":"1"}',
    '{"Biblionumber":1.0}',
    '{"Biblionumber":1e0}',
    '{"Biblionumber":-1}',
    '{"Biblionumber":4294967296}',
    '{"Biblionumber":1,"ItemsTotal":9223372036854775808}',
    '{"Biblionumber":1,"ItemsTotal":true}',
    '{"Biblionumber":1,"Branches":"east"}',
    '{"Biblionumber":1,"Branches":["east",null]}',
    '{"Biblionumber":1,"Branches":[null]}',
    '{"Biblionumber":1,"Availability":[1]}',
    '{"Biblionumber":1,"Updated":"2017-02-30T00:00:00Z"}',
    '{"Biblionumber":1,"Updated":"2017-03-01 00:00:00Z"}',
    '{"Biblionumber":1,"Updated":"2017-03-01T00:00:00"}',
    '{"Biblionumber":1,"Updated":1490000000}',
]
EDGE_CASE_PATHS = [
    None,
    "",
    "/",
    "/record",
    "/record/",
    "/Record/1",
    "//record/1",
    "x/record/1",
    "/record/+1",
    "/record/-3",
    "/record/-0",
    "/record/ 1",
    "/record/1\n",
    "/record/1.0",
    "/record/١",
    "/record/1/copies",
    "/record/4294967297",
    "/record/9223372036854775808",
    "/record/-9223372036854775808",
    "/record/" + "0" * 50 + "2",
]


def write_table(path: Path, name: str, rows: Sequence[tuple]) -> None:
    """Write rows as one Parquet file with the schema of table ``name``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(TABLES[name], rows), path)


def write_tables(folder: Path, rows_by_table: Mapping[str, Sequence[tuple]]) -> str:
    """Write all tables to ``folder``. Tables missing from ``rows_by_table`` are written empty."""
    for name in TABLES:
        write_table(folder / f"{name}.parquet", name, rows_by_table.get(name, []))
    return str(folder)


class EdgeCaseRowGenerator:
    """Generate seeded random rows for every table, skewed so that title 1 and copy 1 get about a third of them."""

    def __init__(self, seed: int) -> None:
        self.random = random.Random(seed)

    def all_tables(self) -> dict[str, list[tuple]]:
        return {name: getattr(self, name)() for name in TABLES}

    def mostly(self, default, *alternatives, share=0.8):
        return (
            default
            if self.random.random() < share
            else self.random.choice(alternatives)
        )

    def title(self):
        return self.mostly(1, *TITLES, share=1 / 3)

    def item(self):
        return self.mostly(1, *range(1, 420), share=1 / 3)

    def code(self):
        return self.mostly(
            self.random.choice(COMMON_CODES), *EDGE_CASE_CODES, share=0.6
        )

    def codes(self):
        raw_codes = [self.code() for _ in range(self.random.randrange(5))]
        return self.mostly(sorted(set(raw_codes)), raw_codes, None)

    def instant(self):
        boundary_ts = self.random.choice(CUTOFFS) + timedelta(
            microseconds=self.random.choice([-1, 0, 1, 300_000_000])
        )
        typical_ts = NOW - timedelta(
            days=self.random.randrange(-3, self.mostly(700, 40, share=0.6))
        )
        return self.mostly(
            typical_ts,
            boundary_ts,
            boundary_ts,
            None,
            datetime(1969, 12, 31, 23, 59, tzinfo=UTC),
        )

    def with_repeats(self, rows):
        rows = rows + self.random.choices(rows, k=len(rows) // 8)
        self.random.shuffle(rows)
        return rows

    def copy(self, itemnumber):
        home_branch = self.mostly(self.code(), None, share=0.95)
        flags = [self.mostly(0, 1, -1, 2, None, share=0.92) for _ in range(3)]
        onloan = self.mostly(None, date(2017, 4, 9))
        deleted_on = self.mostly(None, NOW, share=0.95)
        title = self.title()
        holding_branch = self.mostly(home_branch, self.code(), None, share=0.9)
        return (
            itemnumber,
            title,
            home_branch,
            holding_branch,
            *flags,
            onloan,
            deleted_on,
        )

    def loan(self):
        return (
            self.random.randrange(3_000),
            self.mostly(self.item(), None, share=0.95),
            self.instant(),
        )

    def biblioitems(self):
        return [
            (title, self.mostly(None, NOW))
            for title in TITLES[2:] + [self.title() for _ in range(20)] + [999]
        ]

    def copies(self):
        return [
            copy for copy in map(self.copy, range(1, 400)) if copy[1] not in (5, 6, 7)
        ]

    def reserves(self):
        return [
            (
                reserve_id,
                self.mostly(None, self.item(), share=0.6),
                self.mostly(self.title(), None, 999),
            )
            for reserve_id in range(150)
        ]

    def branchtransfers(self):
        return self.with_repeats(
            [
                (self.item(), self.mostly(NOW, None, share=0.6), self.instant())
                for _ in range(150)
            ]
        )

    def issues(self):
        return self.with_repeats(
            [self.loan() for _ in range(150)] + [(5_000, 2, NOW), (5_001, None, None)]
        )

    def old_issues(self):
        loans = [self.loan() for _ in range(1_200)] + [
            (5_000, 2, NOW),
            (5_001, None, None),
        ]
        durations = (timedelta(days=self.random.randrange(-2, 40)) for _ in loans)
        return self.with_repeats(
            [
                (*loan, self.mostly((loan[2] or NOW) + next(durations), None))
                for loan in loans
            ]
        )

    def copy_changes(self):
        def make_change(change_id):
            changed_at = NOW + timedelta(hours=6 * self.random.randrange(14))
            return (
                change_id,
                changed_at,
                self.mostly("update", "insert", "delete", "DELETE", share=0.5),
                *self.copy(self.item()),
            )

        return self.with_repeats([make_change(change_id) for change_id in range(900)])

    def stored_records(self):
        def make_record(title):
            updated = NOW - timedelta(
                days=self.random.randrange(7, 10), microseconds=self.mostly(0, 1)
            )
            return (
                title,
                updated,
                *(self.random.randrange(-1, 6) for _ in range(3)),
                self.codes(),
                self.codes(),
            )

        return [make_record(title) for title in TITLES[:-5]]

    def record_lines(self):
        def make_document():
            fraction = self.mostly("", ".5", ".000000999")
            utc_offset = self.mostly("Z", "+02:00", "-09:30")
            fields = {
                "Updated": f"2017-03-{self.random.randrange(21, 26)}T12:00:00{fraction}{utc_offset}",
                "ItemsTotal": self.mostly(3, -1, 2**63 - 1),
                "Checkouts1m": self.random.randrange(9),
                "Checkouts6m": self.random.randrange(99),
                "Branches": self.codes(),
                "Availability": self.codes(),
                "Note": {"nested": [1.5, None]},
            }
            sampled_fields = {
                name: self.mostly(value, None)
                for name, value in fields.items()
                if self.mostly(True, False)
            }
            return json.dumps(
                sampled_fields | {"Biblionumber": self.title()},
                ensure_ascii=self.mostly(False, True),
            )

        lines = BAD_LINES + [make_document() for _ in range(250)]
        self.random.shuffle(lines)
        return list(enumerate(lines))

    def triples(self):
        def make_subject():
            return self.mostly(
                f"pub/{self.random.randrange(120)}", "pub/1", "pub/ å+*>", share=0.9
            )

        def make_series_node():
            return f"series/{self.random.randrange(25)}"

        def make_triple():
            record_id = self.mostly(
                str(self.title()), "01", "+1", " 1", "", "-0", "x", "999"
            )
            return self.random.choice(
                [
                    (
                        make_subject(),
                        "recordId",
                        record_id,
                        self.mostly("string", "integer", share=0.9),
                    ),
                    (
                        make_subject(),
                        "hasNumItems",
                        self.mostly("3", "+4", "many"),
                        self.mostly("integer", "string"),
                    ),
                    (
                        make_subject(),
                        self.mostly("hasHomeBranch", "hasAvailableBranch", share=0.5),
                        self.code(),
                        "string",
                    ),
                    (
                        make_subject(),
                        self.mostly("title", "summary", "odd name"),
                        f"{self.code()}\r ",
                        "string",
                    ),
                    (
                        self.mostly(make_subject(), make_series_node()),
                        "belongsTo",
                        self.mostly(make_series_node(), make_subject(), share=0.95),
                        "iri",
                    ),
                ]
            )

        chain = [
            (f"pub/c{n}", "recordId", f"c{(n + step) * 7 % 41}", "string")
            for n in range(20)
            for step in (0, 1)
        ]
        cycle = [
            (f"series/{n}", "belongsTo", f"series/{(n + 1) % 6}", "iri")
            for n in range(6)
        ]
        return self.with_repeats([make_triple() for _ in range(700)] + chain + cycle)

    def lookup_requests(self):
        paths = EDGE_CASE_PATHS + [f"/record/{self.title()}" for _ in range(300)]
        timestamps = (
            NOW - timedelta(minutes=5 * self.random.randrange(900)) for _ in paths
        )
        return self.with_repeats(
            [
                (n, next(timestamps), self.mostly("GET", None), path)
                for n, path in enumerate(paths)
            ]
        )

    def delivery_log(self):
        def make_attempt(attempt_id):
            sent_at = NOW - timedelta(hours=self.random.randrange(200, 260))
            kind, success_status = self.mostly(
                ("notify", 202),
                ("delete", 200),
                ("delete", 200),
                ("Notify", 202),
                share=0.6,
            )
            branch_lists = (
                self.mostly(",".join(self.codes() or []), None) for _ in range(2)
            )
            status = self.mostly(success_status, 200, 202, 503, None, None, share=0.35)
            return (
                attempt_id,
                sent_at,
                kind,
                self.title(),
                self.mostly(attempt_id, None),
                *branch_lists,
                status,
            )

        return self.with_repeats(
            [make_attempt(attempt_id) for attempt_id in range(500)]
        )
