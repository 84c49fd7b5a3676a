"""Test column expressions and date arithmetic, using the Python standard library as a reference where possible."""

from datetime import UTC, datetime, timedelta
from urllib.parse import quote, quote_plus

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from shelfstats.functions import lists, rdf, text, times
from shelfstats.operators.lookups import lookup_records
from shelfstats.schemas import LOOKUP_REQUESTS, RECORDS
from tests.small_library import NOW, STORED_RECORDS
from tests.support import make_df, collect_sorted_rows, utc

instants = st.datetimes(
    datetime(1700, 1, 1), datetime(2300, 1, 1), timezones=st.just(UTC)
)
fast_hypothesis_settings = settings(
    max_examples=5, deadline=None, derandomize=True, database=None
)


def evaluate(spark, data_type, values, *expressions):
    df = make_df(spark, f"n int, value {data_type}", list(enumerate(values)))
    result_columns = (
        expression.alias(f"result_{n}") for n, expression in enumerate(expressions)
    )
    return [row[1:] for row in collect_sorted_rows(df.select("n", *result_columns))]


@pytest.mark.parametrize(
    ("moment", "months", "expected"),
    [
        ("2017-03-31 12:00", 1, "2017-02-28 12:00"),
        ("2016-03-31 12:00", 1, "2016-02-29 12:00"),
        ("2017-03-31 12:15", 6, "2016-09-30 12:15"),
        ("2016-04-30 12:00", 1, "2016-03-30 12:00"),
        ("2017-01-15 00:00", 13, "2015-12-15 00:00"),
    ],
)
def test_months_before_preserves_time_and_clamps_day(moment, months, expected):
    assert times.months_before(utc(moment), months) == utc(expected)


def test_months_before_uses_utc():
    assert times.months_before(
        datetime.fromisoformat("2017-04-01T01:00+02:00"), 1
    ) == utc("2017-02-28 23:00")


@settings(deadline=None, database=None)
@given(instants)
def test_microseconds_round_trip(timestamp):
    assert times.from_micros(times.to_micros(timestamp)) == timestamp
    assert (
        times.to_micros(timestamp + timedelta(microseconds=1))
        == times.to_micros(timestamp) + 1
    )


@fast_hypothesis_settings
@given(st.lists(instants, min_size=20, max_size=20))
def test_dates_and_months_ignore_session_time_zone(large_scale, timestamps):
    actual = evaluate(
        large_scale,
        "timestamp",
        timestamps,
        times.utc_date("value"),
        times.utc_month("value"),
    )
    assert actual == [
        (timestamp.date(), f"{timestamp:%Y-%m}") for timestamp in timestamps
    ]


@fast_hypothesis_settings
@given(st.lists(st.text(max_size=20), min_size=10, max_size=10))
def test_percent_encoding_matches_standard_library(spark, values):
    values = [*values, "".join(map(chr, range(128))), "%7E%2F"]
    actual = evaluate(
        spark,
        "string",
        values,
        text.form_encode(col("value")),
        text.encode_iri_path(col("value")),
    )
    assert actual == [(quote_plus(value), quote(value)) for value in values]


def test_quoted_literal_escapes_special_characters(spark):
    assert evaluate(
        spark, "string", ['a\\"\n\r\tå'], text.quoted_literal(col("value"))
    ) == [(r'"a\\\"\n\r\tå"',)]


def test_codes_are_split_and_sorted_bytewise(spark):
    actual = evaluate(
        spark,
        "string",
        ["b,B,a10,a2", "w, e,w", "\U0001d426,ｍ", "", None],
        lists.split_codes("value"),
    )
    assert actual == [
        (["B", "a10", "a2", "b"],),
        ([" e", "w", "w"],),
        (["ｍ", "\U0001d426"],),
        ([""],),
        ([],),
    ]


def test_upsert_statement_omits_patterns_for_empty_code_lists(spark):
    statement = rdf.upsert_statement("urn:x%20y#").alias("statement")
    statements = dict(
        collect_sorted_rows(
            make_df(spark, RECORDS, STORED_RECORDS).select("biblionumber", statement)
        )
    )
    assert statements[4].startswith("PREFIX : <urn:x%20y#> DELETE {")
    assert (
        ' INSERT { ?pub :hasNumItems 3 } WHERE { ?pub :recordId "4" . ' in statements[4]
    )
    assert (
        '{ ?pub :hasNumItems 4. ?pub :hasHomeBranch "west". ?pub :hasAvailableBranch "east" }'
        in statements[2]
    )


def test_rejects_sparql_injection_in_namespace(spark):
    with pytest.raises(ValueError, match="angle brackets"):
        rdf.delete_statement("urn:x> CLEAR ALL")


def test_request_paths_are_routed_strictly(spark):
    paths_by_status = {
        "found": [
            "/record/1",
            "/record/+1",
            "/record/" + "0" * 30 + "1",
            "/record/1/more",
            "host/record/1",
        ],
        "not_found": [
            "/record/6",
            "/record/-1",
            "/record/4294967297",
            "/record/9223372036854775807",
        ],
        "invalid": [
            "/record/",
            "/record/abc",
            "/record/1.0",
            "/record/ 1",
            "/record/1\n",
            "/record/" + "9" * 20,
        ],
        "no_route": [None, "", "/record", "/Record/1", "//record/1"],
    }
    cases = [
        (path, status) for status, paths in paths_by_status.items() for path in paths
    ]
    requests = make_df(
        spark,
        LOOKUP_REQUESTS,
        [(n, NOW, "GET", path) for n, (path, _) in enumerate(cases)],
    )
    responses = collect_sorted_rows(
        lookup_records(requests, make_df(spark, RECORDS, STORED_RECORDS)),
        "request_id",
        "status",
    )
    assert [(cases[n][0], status) for n, status in responses] == cases
