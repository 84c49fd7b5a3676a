"""Test JSON export, import and restore of records. The malformed lines are synthetic."""

import gzip
import json
import random

import pytest

from shelfstats.functions.lists import coalesce_record_lists
from shelfstats.jobs.backups import (
    export_records,
    import_records,
    read_quarantine_errors,
    read_lines,
    restore_records,
)
from shelfstats.operators.documents import get_validation_errors, parse_documents
from shelfstats.schemas import RECORD_LINES, RECORDS
from shelfstats.sources.tables import SourceError
from tests.odd_tables import BAD_LINES
from tests.small_library import EARLIER, NOW, STORED_RECORDS, make_seeded_store
from tests.support import make_df, collect_sorted_rows, utc

MALFORMED_JSON = [
    "{'Biblionumber':1}",
    '{"Biblionumber":01}',
    '{"Biblionumber":1,}',
    '{"Biblionumber":1,"x":NaN}',
]


def make_record_lines(spark, lines):
    return make_df(spark, RECORD_LINES, list(enumerate(lines)))


def test_export_writes_gzipped_json_in_wire_format(large_scale, tmp_path):
    export_records(
        make_df(large_scale, RECORDS, [STORED_RECORDS[3]]), f"{tmp_path}/export"
    )
    assert b"".join(
        gzip.decompress(part.read_bytes()) for part in tmp_path.glob("export/*.gz")
    ) == (
        b'{"Biblionumber":4,"Updated":"2017-03-31T11:45:00.000000Z","ItemsTotal":3,'
        b'"Checkouts1m":0,"Checkouts6m":1,"Branches":null,"Availability":null}\n'
    )


def test_edge_case_records_round_trip_through_export_and_import(
    spark, odd_rows, tmp_path
):
    records_df = make_df(
        spark,
        RECORDS,
        [row for row in odd_rows["stored_records"] if 0 <= row[0] < 2**32],
    )
    export_records(records_df, f"{tmp_path}/export")
    imported_df = import_records(
        read_lines(spark, f"{tmp_path}/export"), f"{tmp_path}/import", strict=True
    )
    assert collect_sorted_rows(imported_df, *RECORDS.names) == collect_sorted_rows(
        records_df.withColumns(coalesce_record_lists())
    )


def test_invalid_lines_are_quarantined_with_raw_text(spark, tmp_path):
    invalid_lines = BAD_LINES + MALFORMED_JSON
    imported_df = import_records(
        make_record_lines(
            spark, [*invalid_lines, ' {"Other": 1e999, "Biblionumber": 0}\n']
        ),
        str(tmp_path),
    )
    assert collect_sorted_rows(
        imported_df.filter("NOT valid"), "line_id", "json_text"
    ) == list(enumerate(invalid_lines))
    assert collect_sorted_rows(imported_df.filter("valid"), *RECORDS.names) == [
        (0, None, 0, 0, 0, [], [])
    ]


def test_quarantine_reports_every_invalid_field(spark, tmp_path):
    nested_array = "[" * 1_500 + "]" * 1_500
    expected_errors = {
        **dict.fromkeys(
            [
                None,
                "",
                "null",
                nested_array,
                '{"Biblionumber":1',
                '{"Biblionumber":1} 2',
            ],
            ["document"],
        ),
        " {}": ["Biblionumber"],
        '{"Branches":["a",null],"Updated":"today","Biblionumber":-1}': [
            "Biblionumber",
            "Updated",
            "Branches",
        ],
        '{"Biblionumber":1,"ItemsTotal":"1","Checkouts1m":1,"Checkouts6m":1.0}': [
            "ItemsTotal",
            "Checkouts6m",
        ],
        f'{{"Biblionumber":1,"Availability":{nested_array}}}': ["Availability"],
        f'{{"Biblionumber":1,"Branches":{nested_array[610:-610]}}}': ["Branches"],
        '{"Biblionumber":1,"ItemsTotal":'
        + '{"a":' * 890
        + "1"
        + "}" * 891: ["ItemsTotal"],
    }
    imported_df = import_records(
        make_record_lines(spark, [*expected_errors, '{"Biblionumber":1}']),
        str(tmp_path),
    )
    assert collect_sorted_rows(read_quarantine_errors(imported_df)) == list(
        enumerate(expected_errors.values())
    )


def parsed_by_python(text):
    """Parse a document with ``json`` and return its ID, copy count and branches, or None if it is invalid."""

    def is_integer(value, low=-(2**63), high=2**63):
        return type(value) is int and low <= value < high

    def is_code_list(value):
        return isinstance(value, list) and all(isinstance(code, str) for code in value)

    try:
        fields = json.loads(text, parse_constant=int)
    except ValueError:
        return None
    if not isinstance(fields, dict) or not is_integer(
        fields.get("Biblionumber"), 0, 2**32
    ):
        return None
    count = fields.get("ItemsTotal")
    codes = fields.get("Branches")
    if (count is None or is_integer(count)) and (codes is None or is_code_list(codes)):
        return fields["Biblionumber"], count or 0, codes or []
    return None


def test_validation_of_fuzzed_documents_matches_strict_parser(spark):
    rng = random.Random(0)
    literals = [
        "0",
        "-0",
        "7",
        "100.0",
        "0.001",
        "1e400",
        "9" * 39,
        "true",
        "null",
        '"a"',
        '"\\u00e5"',
        "{}",
        "[]",
    ]

    def make_json_value():
        pair = f"[{rng.choice(literals)},{rng.choice(literals)}]"
        return rng.choice([rng.choice(literals), pair, f'{{"x":{pair}}}'])

    def make_fuzzed_document():
        title, count, codes = (
            default if rng.random() < 0.7 else make_json_value()
            for default in ("12", "3", '["a","b"]')
        )
        text = f'{{"Biblionumber":{title},"Note":{make_json_value()},"ItemsTotal":{count},"Branches":{codes}}}'
        pos = rng.randrange(len(text) + 3)
        return (
            text[:pos]
            + rng.choice(["", "", *' \t\x0c,:"\\[]{}-+.e0/'])
            + text[pos + rng.randrange(2) :]
        )

    lines = [make_fuzzed_document() for _ in range(5_000)]
    parsed_df = parse_documents(make_record_lines(spark, lines)).filter("valid")
    expected = [
        (line_id, *record)
        for line_id, record in enumerate(map(parsed_by_python, lines))
        if record
    ]
    assert (
        collect_sorted_rows(
            parsed_df, "line_id", "biblionumber", "items_total", "branches"
        )
        == expected
    )
    valid_df = get_validation_errors(make_record_lines(spark, lines)).filter(
        "size(faults) = 0"
    )
    assert collect_sorted_rows(valid_df, "line_id") == [row[:1] for row in expected]


def test_oversized_ignored_fields_do_not_affect_validation(spark):
    extra_fields = [
        '"n":' + "9" * 1_200,
        '"n":0.' + "9" * 9_000,
        '"d":' + "[" * 1_100 + "]" * 1_100,
        f'"{"x" * 60_000}":1',
    ]
    valid_lines = [
        f'{{"Biblionumber":7,{field},"Branches":["å"],"Updated":"2017-03-31T12:00:00Z"}}'
        for field in extra_fields
    ]
    invalid_lines = [
        valid_lines[0][:-1],
        valid_lines[0] + "1",
        valid_lines[1].replace('"n"', '"ItemsTotal"'),
        valid_lines[2].replace(":7", ":7.0"),
    ]
    parsed_rows = collect_sorted_rows(
        parse_documents(make_record_lines(spark, valid_lines + invalid_lines)),
        "line_id",
        "biblionumber",
        "updated",
        "branches",
    )
    assert [row[1:] for row in parsed_rows] == [(7, NOW, ["å"])] * len(valid_lines) + [
        (None, None, None)
    ] * len(invalid_lines)


@pytest.mark.parametrize("depth", [999, 1_000, 30_000, 250_000])
def test_ignored_field_syntax_is_validated_at_any_nesting_depth(spark, depth):
    def make_document(innermost, closing="}]", name="Note"):
        nested = '[{"]\\"[":' * (depth // 2) + innermost + closing * (depth // 2)
        return f'{{"{name}":{"[" * (depth % 2)}{nested}{"]" * (depth % 2)},"Biblionumber":7}}'

    invalid_lines = [
        make_document("01"),
        make_document("[1"),
        make_document("1]"),
        make_document("1", "]}"),
        make_document("1", name="Branches"),
    ]
    parsed_df = parse_documents(
        make_record_lines(
            spark, [make_document("1"), *invalid_lines, f"]{make_document('1')}["]
        )
    )
    assert collect_sorted_rows(
        parsed_df.filter("valid"), "line_id", "biblionumber"
    ) == [(0, 7)]


def test_accepts_large_arrays_of_edge_case_codes_and_rejects_stringified_arrays(spark):
    codes = [
        "",
        '"',
        "\\",
        '"],[',
        "\n\u2028",
        "Infinity",
        "å" * 20_000,
        '\\"' * 20_000,
    ] + ["a"] * 20_000
    lines = [
        json.dumps({"Biblionumber": 1, "Branches": value})
        for value in (codes, codes[:6], '["a"]', "[]", "null")
    ]
    parsed_df = parse_documents(make_record_lines(spark, lines)).filter("valid")
    assert collect_sorted_rows(parsed_df, "line_id", "branches") == [
        (0, codes),
        (1, codes[:6]),
    ]


def test_only_oversized_lines_fall_back_to_python_udf(spark, odd_folder, capsys):
    parse_documents(spark.read.parquet(f"{odd_folder}/record_lines.parquet")).explain()
    plan_lines = capsys.readouterr().out.splitlines()
    (udf_index,) = (i for i, line in enumerate(plan_lines) if "ArrowEvalPython" in line)
    assert (
        "Filter" in plan_lines[udf_index + 1]
        and "> 900" in plan_lines[udf_index + 1]
        and "<= 900" not in plan_lines[udf_index + 1]
    )


def test_restore_breaks_ties_by_keeping_last_line_across_files(large_scale, tmp_path):
    (tmp_path / "backup").mkdir()
    for filename, n_titles, counts in [
        ("a.json", 40, (1, 2, 3)),
        ("b.json", 20, (5, 4)),
    ]:
        lines = (
            f'{{"Biblionumber":{100 + title},"ItemsTotal":{n}}}\n'
            for n in counts
            for title in range(n_titles)
        )
        (tmp_path / "backup" / filename).write_text("".join(lines))
    restored_df = restore_records(
        make_seeded_store(large_scale, tmp_path),
        read_lines(large_scale, f"{tmp_path}/backup"),
    )
    assert collect_sorted_rows(restored_df, "biblionumber", "items_total") == [
        (100 + n, 4 if n < 20 else 3) for n in range(40)
    ]


@pytest.mark.parametrize("padding", [0, 50_000], ids=["ordinary", "extreme"])
def test_invalid_utf8_bytes_are_replaced_regardless_of_line_length(
    spark, tmp_path, padding
):
    inside_string = b'{"Biblionumber":1,"Branches":["a\xff"]}'
    outside_string = b'{"Biblionumber":2\xc3}'
    (tmp_path / "backup.json").write_bytes(
        b"".join(
            text + b" " * padding + b"\n" for text in (inside_string, outside_string)
        )
    )
    parsed_df = parse_documents(read_lines(spark, str(tmp_path)))
    assert collect_sorted_rows(parsed_df, "line_id", "valid", "branches") == [
        (1, True, ["a�"]),
        (2, False, None),
    ]


def test_strict_import_writes_nothing_if_any_line_is_invalid(spark, tmp_path):
    with pytest.raises(SourceError, match="Line 1 "):
        import_records(
            make_record_lines(spark, ['{"Biblionumber":1}', "{"]),
            str(tmp_path),
            strict=True,
        )
    assert not list(tmp_path.iterdir())


def test_timestamps_are_truncated_to_microseconds_at_any_utc_offset(
    large_scale, tmp_path
):
    expected_timestamps = {
        "2017-04-11T10:11:05.783324999Z": utc("2017-04-11 10:11:05.783324"),
        "2017-04-11t10:11:05.5z": utc("2017-04-11 10:11:05.5"),
        "2017-01-01T00:00:00+23:59": utc("2016-12-31 00:01:00"),
        "1969-12-31T23:59:59.9999999-00:00": utc("1969-12-31 23:59:59.999999"),
        "2016-12-31T23:59:60Z": utc("2017-01-01"),
        "0001-01-01T00:00:00Z": utc("0001-01-01"),
    }
    lines = [f'{{"Biblionumber":1,"Updated":"{text}"}}' for text in expected_timestamps]
    imported_df = import_records(make_record_lines(large_scale, lines), str(tmp_path))
    assert collect_sorted_rows(imported_df, "line_id", "updated") == list(
        enumerate(expected_timestamps.values())
    )


def test_restore_keeps_latest_version_and_is_idempotent(spark, tmp_path):
    def make_document(title, updated, items_total):
        return f'{{"Biblionumber":{title},"Updated":"{updated.isoformat()}","ItemsTotal":{items_total}}}'

    store = make_seeded_store(spark, tmp_path)
    lines = [
        make_document(1, NOW, 50),
        make_document(1, NOW, 51),
        make_document(2, EARLIER, 52),
        '{"Biblionumber":3}',
    ]
    backup_df = make_record_lines(spark, [*lines, '{"Biblionumber":0}'])
    assert collect_sorted_rows(
        restore_records(store, backup_df), "biblionumber", "line_id"
    ) == [(0, 4), (1, 1)]
    assert restore_records(store, backup_df).isEmpty()
    assert collect_sorted_rows(store.records(), "biblionumber", "items_total") == [
        (0, 0),
        (1, 51),
        (2, 4),
        (3, 1),
        (4, 3),
        (9, 2),
    ]
    assert store.cycle_time() == EARLIER
