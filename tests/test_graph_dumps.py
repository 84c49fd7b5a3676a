"""Test loading N-Triples from a synthetic dump that includes malformed lines."""

from shelfstats.jobs.graph_dumps import load_dump
from shelfstats.operators.ntriples import XSD_INTEGER
from shelfstats.sources.graph_store import GraphStore
from tests.support import collect_sorted_rows

LONG_LITERAL = 'é "\\' * 30_000
VALID_LINES = {
    "<b:s%20%C3%A9+> <n:p> <b:o/1> .": ("s é+", "p", "o/1", "iri"),
    '\t<b:s><n:p>"a # <b:x> ."@en-GB.  # "note"': ("s", "p", "a # <b:x> .", "string"),
    r'<b:\u0073> <n:p> "\"@x\t\\u0041\uFEFF\U0001F600\n\"" .': (
        "s",
        "p",
        '"@x\t\\u0041\ufeff😀\n"',
        "string",
    ),
    f'<b:s> <n:p> "+007"^^<{XSD_INTEGER}> .': ("s", "p", "+007", "integer"),
    f'<b:s> <n:p> "7.5"^^<{XSD_INTEGER}> .': ("s", "p", "7.5", "string"),
    '<b:s> <n:p> "8"^^<b:other> .': ("s", "p", "8", "string"),
    '<b:s> <n:p> "" .': ("s", "p", "", "string"),
    "_:a.1 <http://other.example/p%20> _:b.": (
        "_:a.1",
        "http://other.example/p%20",
        "_:b",
        "iri",
    ),
    '<b:s> <n:p> "'
    + r"\u00E9 \"\\" * 30_000
    + '" .': ("s", "p", LONG_LITERAL, "string"),
}
MALFORMED_LINES = [
    "<b:s> <n:p> ",
    "<b:s> <n:p> 7 .",
    '<b:s> <n:p> "no full stop"',
    '"literal" <n:p> <b:o> .',
    "<b:s s> <n:p> <b:o> .",
    "<b:s%G0> <n:p> <b:o> .",
    r'<b:s> <n:p> "\x" .',
    r'<b:s> <n:p> "\uD800" .',
    r'<b:s> <n:p> "\U00110000" .',
    "<b:s> <n:p> <b:o> . more",
]


def test_load_dump_stores_valid_triples_and_quarantines_malformed_lines(
    spark, tmp_path
):
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump/a.nt").write_text(
        "\n".join([*VALID_LINES, "", "  # a comment", *MALFORMED_LINES]),
        encoding="utf-8",
    )
    (tmp_path / "dump/b.nt").write_text("\r\n".join(VALID_LINES), encoding="utf-8")
    result = load_dump(spark, f"{tmp_path}/dump", f"{tmp_path}/graph", "b:", "n:")
    assert collect_sorted_rows(result.triples) == sorted(
        (*triple, 2) for triple in VALID_LINES.values()
    )
    assert collect_sorted_rows(
        GraphStore(spark, f"{tmp_path}/graph").triples()
    ) == sorted(VALID_LINES.values())
    assert collect_sorted_rows(result.quarantine) == sorted(
        (line,) for line in MALFORMED_LINES
    )
    assert (result.n_good, result.n_bad) == (2 * len(VALID_LINES), len(MALFORMED_LINES))
