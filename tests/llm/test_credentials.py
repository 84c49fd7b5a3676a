"""Tests for credential detection and redaction. All keys, passwords and addresses are fake."""

import random
import re

import pytest

from shelfstats.llm.credentials import (
    CREDENTIAL_RULES,
    SECRET,
    find_credentials,
    redact_credentials,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    documents,
    make_empty_documents,
    make_edge_case_documents,
)
from tests.support import collect_sorted_rows

ACCESS = "AKIA" + "MADEUP00" * 2
OPAQUE = "MadeUp0/" * 5
HEX = "0123abcd" * 3
KEY_BEGIN = "-----BEGIN MADE UP PRIVATE KEY-----"
KEY_END = "-----END MADE UP PRIVATE KEY-----"
WEB_TOKEN = "eyJmadeup.eyJmadeup." + "madeup" * 3
SERVICE_TOKEN = "ghp_" + "madeup" * 4
TEXT_FRAGMENTS = [
    *(
        f"{KEY_BEGIN}\n{OPAQUE}\n{KEY_END}",
        "Authorization: Bearer ",
        WEB_TOKEN,
        SERVICE_TOKEN,
    ),
    *(
        "token",
        "API_Key",
        "paſsword",
        "user",
        "pwd",
        "host",
        "=",
        "=",
        ": ",
        '"',
        " ",
        " ",
        "😀é",
        "\n",
        "\n \n",
    ),
    *(
        "abc",
        "hunter22",
        ACCESS,
        ACCESS[:-1],
        OPAQUE,
        HEX,
        HEX[1:],
        "https://api.example/v1",
        "db://u:p@h",
        "-" * 30,
    ),
]


def reference_basic_spans(text, assign_group=2):
    assign_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    return {
        *(
            ("assign", *m.span(assign_group))
            for m in re.finditer(assign_pattern, text, re.I | re.A)
            if len(m[2]) >= 6
        ),
        *(
            ("access", *match.span())
            for match in re.finditer("AKIA[A-Z0-9]+", text)
            if len(match[0]) >= 20
        ),
        *(
            ("hex", *match.span())
            for match in re.finditer("[0-9a-f]+", text)
            if len(match[0]) >= 24
        ),
    }


def reference_all_spans(text, max_distance):
    """Return the expected credential spans by comparing all pairs of rule matches."""
    matches = [
        (rule, *match.span(1))
        for rule in CREDENTIAL_RULES
        for match in re.finditer(rule.pattern, text, re.A)
        if re.search(rule.requires, match[1], re.A)
    ]

    def get_same_category_spans(rule):
        return [
            span
            for span in matches
            if (span[0].role == SECRET) == (rule.role == SECRET)
        ]

    def is_covered_by_strong_match(rule, start, end):
        return rule.weak and any(
            not other.weak and low <= start and end <= high
            for other, low, high in get_same_category_spans(rule)
        )

    candidates = [span for span in matches if not is_covered_by_strong_match(*span)]

    def is_reported(rule, start, end):
        counterparts = [
            span
            for span in candidates
            if span not in get_same_category_spans(rule)
            and (rule.name, span[0].name) != ("address", "hex")
        ]
        gaps = [(min(end, span[2]), max(start, span[1])) for span in counterparts]
        return not rule.weak or any(
            0 <= high - low <= max_distance
            and not re.search(r"\n[ \t\r]*\n", text[low:high])
            for low, high in gaps
        )

    return sorted(
        ((c[0].name, *c[1:]) for c in candidates if is_reported(*c)),
        key=lambda span: span[1],
    )


def collect_spans(docs, *args, start="start"):
    rows = collect_sorted_rows(find_credentials(docs, *args))
    return [
        [(span["kind"], span[start], span["end"]) for span in spans]
        for _, spans in rows
    ]


@pytest.fixture(scope="module")
def jumbles():
    rng = random.Random(0)
    return [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(50))) for _ in range(1_000)
    ]


def test_spans_match_python_reference(large_scale, jumbles):
    actual = collect_spans(documents(large_scale, jumbles), 25)
    assert actual == [reference_all_spans(text, 25) for text in jumbles]
    basic_spans = [
        {span for span in spans if span[0] in ("assign", "access", "hex")}
        for spans in actual
    ]
    assert basic_spans == [reference_basic_spans(text) for text in jumbles]
    assert {kind for spans in actual for kind, *_ in spans} == {
        rule.name for rule in CREDENTIAL_RULES
    }


def test_match_start_includes_assignment_key(spark, jumbles):
    actual = collect_spans(
        documents(spark, ["é token = hunter22", *jumbles]), start="match_start"
    )
    basic_spans = [
        {span for span in spans if span[0] in ("assign", "access", "hex")}
        for spans in actual
    ]
    assert basic_spans == [
        {("assign", 2, 18)},
        *(reference_basic_spans(text, assign_group=0) for text in jumbles),
    ]


def test_weak_matches_require_nearby_counterpart(spark):
    expected_kinds = {
        "user=anna https://api.example": [],
        f"pwd=abc {OPAQUE}": [],
        "user=anna pwd=abc": ["account", "passcode"],
        f"{ACCESS}\n{OPAQUE}": ["access", "opaque"],
        f"{ACCESS}\n\n{OPAQUE}": ["access"],
        f"{ACCESS}{' ' * 200}{OPAQUE}": ["access", "opaque"],
        f"{ACCESS}{' ' * 201}{OPAQUE}": ["access"],
        "host: db.example password: hunter22": ["host", "assign"],
        f"token={HEX}": ["assign", "hex"],
        f"secret={ACCESS}": ["assign", "access"],
        f"https://files.example/{OPAQUE}": [],
    }
    assert [
        [kind for kind, *_ in spans]
        for spans in collect_spans(documents(spark, list(expected_kinds)))
    ] == [*expected_kinds.values()]


def test_redaction_replaces_exactly_the_detected_spans(large_scale, jumbles):
    def reference_redact(text):
        redacted_positions = {
            pos
            for _, start, end in reference_all_spans(text, 25)
            for pos in range(start, end)
        }
        return re.sub(
            "\0+",
            "[REDACTED]",
            "".join("\0" if n in redacted_positions else c for n, c in enumerate(text)),
        )

    assert collect_sorted_rows(
        redact_credentials(documents(large_scale, jumbles), 25)
    ) == [*enumerate(map(reference_redact, jumbles))]


def test_redacts_known_key_and_token_formats_without_counterpart(spark):
    expected = {
        f"See\n{KEY_BEGIN}\n{OPAQUE}\nabc=\n{KEY_END}\nabove": "See\n*\nabove",
        f'"{KEY_BEGIN}\\n{OPAQUE}\\n{KEY_END}"': '"*"',
        KEY_BEGIN
        + f"\n{OPAQUE}" * 5_000
        + "\nand it breaks off": "*\nand it breaks off",
        f"It begins with {KEY_BEGIN} and so on": f"It begins with {KEY_BEGIN} and so on",
        "Authorization: Bearer made.up.value": "Authorization: Bearer *",
        "Authorization: basic rights": "Authorization: basic rights",
        f"({WEB_TOKEN})": "(*)",
        f"user=anna with {SERVICE_TOKEN}.": "user=* with *.",
        "a ghp_ token": "a ghp_ token",
    }
    assert collect_sorted_rows(
        redact_credentials(documents(spark, list(expected)), marker="*")
    ) == [*enumerate(expected.values())]


def test_large_credential_dump_is_fully_redacted(spark):
    docs = documents(spark, ["é user=anna pwd=abc\n" * 10_000])
    assert collect_sorted_rows(redact_credentials(docs, marker="*")) == [
        (0, "é user=* pwd=*\n" * 10_000)
    ]


def test_redacts_rows_with_null_or_duplicate_ids(spark):
    secret_rows = [(doc_id, f"a {HEX}", None, None, None) for doc_id in (None, 4, 4)]
    redacted_rows = [
        (doc_id, "a [REDACTED]", None, None, 12) for doc_id in (None, 4, 4)
    ]
    docs = make_edge_case_documents(spark, EDGE_CASE_ROWS + secret_rows)
    assert collect_sorted_rows(redact_credentials(docs)) == collect_sorted_rows(
        make_edge_case_documents(spark, EDGE_CASE_ROWS + redacted_rows)
    )
    assert (
        sorted(collect_spans(docs))
        == [[]] * len(EDGE_CASE_ROWS) + [[("hex", 2, 26)]] * 3
    )


def test_empty_input_returns_no_spans(spark):
    assert find_credentials(make_empty_documents(spark)).isEmpty()
