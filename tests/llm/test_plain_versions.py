"""Each ready-made query on odd and on empty tables, and against a version in plain Python. All rows are made up."""

import math
import re
import string
import struct
import zlib
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from itertools import accumulate

import numpy as np
import pytest
import regex
import xxhash
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shelfstats.llm import quality_classifier, queries, toxicity
from shelfstats.llm.__main__ import REPORTS
from shelfstats.llm.tokenizing import get_tokenizer_path
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_random_text,
)
from tests.llm.test_archives import reference_records
from tests.llm.test_language import ALPHABETS, reference_probabilities
from tests.llm.test_packing import reference_bin_packing
from tests.llm.test_resampling import reference_resample
from tests.support import make_df, collect_sorted_rows


def make_synthetic_text(number):
    """Every fourth is junk, and every fifth has an invented insult."""
    text = make_random_text(
        number, 20 + 9 * (number % 50), list(ALPHABETS.values())[number % 3]
    )
    return (
        text.upper().replace(" ", " $$ ") if number % 4 == 0 else text
    ) + ", wyxq" * (number % 5 == 0)


VECTORS = np.random.default_rng(0).normal(size=(60, 6)).astype(np.float32).tolist()
INVALID_VECTORS = [
    None,
    [1.0] * 5 + [None],
    [1.0] * 5 + [math.nan],
    [1.0] * 5 + [-math.inf],
]
TABLES = {
    "documents": (
        DOCUMENTS_SCHEMA,
        EDGE_CASE_ROWS
        + [
            (n, make_synthetic_text(n), list(ALPHABETS)[n % 3], "a", 0)
            for n in range(10, 310)
        ],
    ),
    "labels": (
        "doc_id bigint, quality int, toxic int",
        [(n, int(n % 4 > 0), int(n % 5 == 0)) for n in [*range(10, 310), 10]]
        + [(None, 1, 1), (4, None, None)],
    ),
    "benchmark": (
        "item_id bigint, text string",
        [(None, make_synthetic_text(11)), (1, None), (2, ""), *[(3, "a b")] * 2],
    ),
    "pages": (
        "page_id bigint, url string, html string",
        [
            (
                n,
                None if n % 5 else f"http://{n}.example",
                make_random_text(n % 7, 9 * (n % 7)) if n else None,
            )
            for n in range(30)
        ],
    ),
    "embeddings": (
        "vec_id bigint, embedding array<float>",
        list(enumerate(VECTORS + VECTORS[:9] + INVALID_VECTORS)),
    ),
}
TEXTS = [row[:2] for row in TABLES["documents"][1]]


def write_test_tables(spark, folder, n_rows):
    for name, (schema, rows) in TABLES.items():
        table = make_df(spark, schema, rows[:n_rows])
        others = {
            other: lit(other)
            for other in (*CONFLICTING_COLUMN_NAMES, "x")
            if other not in table.columns
        }
        table.withColumns(others).coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder)


def collect_all_reports(spark, folder):
    with ThreadPoolExecutor(4) as pool:
        return dict(
            zip(
                REPORTS,
                pool.map(lambda query: query(spark, folder).collect(), REPORTS),
                strict=True,
            )
        )


@pytest.fixture(scope="module")
def models():
    """The models that were trained for the ``reports``, by the name of their training function."""
    return {}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory, models):
    def recording(train):
        return lambda *arguments: models.setdefault(train.__name__, train(*arguments))

    trainers = {
        "train_language_model": queries,
        "train_quality_model": quality_classifier,
        "train_from_labels": toxicity,
    }
    with pytest.MonkeyPatch.context() as patch:
        for name, module in trainers.items():
            patch.setattr(module, name, recording(getattr(module, name)))
        return collect_all_reports(
            spark, write_test_tables(spark, tmp_path_factory.mktemp("odd"), None)
        )


def test_empty_tables_give_empty_reports(spark, tmp_path):
    assert collect_all_reports(
        spark, write_test_tables(spark, tmp_path, 0)
    ) == dict.fromkeys(REPORTS, [])


def test_every_odd_document_is_in_every_report(reports):
    of_other_rows = (
        queries.packed_pieces,
        queries.archived_pages,
        queries.whitened_embeddings,
    )
    for query in reports.keys() - of_other_rows:
        assert Counter(row.doc_id for row in reports[query]) == Counter(
            doc_id for doc_id, _ in TEXTS
        )


def test_languages_equal_a_byte_by_byte_run_of_the_network(reports, models):
    model = models["train_language_model"]
    texts = dict(TEXTS)
    for row in reports[queries.document_languages]:
        if not (texts[row.doc_id] or "").strip():
            assert (row.lang_pred, row.score) == ("und", 0)
        elif len(texts[row.doc_id]) < 1_000:
            expected = reference_probabilities(model.network, texts[row.doc_id])
            assert row.lang_pred == model.languages[expected.argmax()]
            assert row.score == pytest.approx(max(expected), abs=1e-4)


def test_pieces_equal_those_of_the_tokenizer_and_sequences_those_of_a_plain_packer(
    reports,
):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(queries.TOKENIZER)))
    pieces = reports[queries.packed_pieces]
    expected = []
    for doc_id, text in TEXTS:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for number, start in enumerate(range(0, len(ids), 2_048)):
            own = ids[start : start + 2_048]
            expected.append(
                (
                    doc_id,
                    number,
                    start,
                    len(own),
                    zlib.crc32(struct.pack(f"<{len(own)}I", *own)),
                )
            )
    assert Counter(
        (p.doc_id, p.piece, p.start, p.length, p.ids_crc32) for p in pieces
    ) == Counter(expected)

    fills = Counter()
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == fills[piece.sequence_id]
        fills[piece.sequence_id] += piece.length
    assert sorted(fills.values()) == sorted(
        map(sum, reference_bin_packing([piece.length for piece in pieces], 2_048))
    )


def test_shards_equal_dealing_out_the_slots_from_the_largest(reports):
    records, sizes = [], Counter()
    for doc_id, text in TEXTS:
        data, seed = (text or "").encode(), 42
        for value in (doc_id, zlib.crc32(data)):
            seed = (
                seed
                if value is None
                else xxhash.xxh64_intdigest(str(value).encode(), seed)
            )
        records.append((doc_id, len(data) + 1, zlib.crc32(data), seed % 4_096))
        sizes[seed % 4_096] += len(data) + 1
    loads, shards = [0] * 16, {}
    for slot in sorted(sizes, key=lambda slot: (-sizes[slot], slot)):
        shards[slot] = loads.index(min(loads))
        loads[shards[slot]] += sizes[slot]

    rows = reports[queries.document_shards]
    found = Counter((row.doc_id, row.size, row.text_crc32, row.shard) for row in rows)
    assert found == Counter((*record, shards[slot]) for *record, slot in records)
    counts = Counter(row.shard for row in rows)
    assert sorted((row.shard, row.slot) for row in rows) == [
        (n, slot) for n in range(16) for slot in range(counts[n])
    ]


def reference_quality_score(model, text):
    data = (text or "").encode()
    if not (words := data.lower().split()):
        return 0
    kinds = (
        string.ascii_uppercase,
        string.digits,
        " \t",
        "\r\n",
        ".",
        ",;:",
        "!?",
        "#*$%&<>=_~^@\\{}[]",
        "|",
    )
    lengths = [min(len(word), 30) for word in words]
    triples = list(zip(words, words[1:], words[2:], strict=False))
    counts = [
        sum(lengths) / 30,
        lengths.count(1),
        lengths.count(2) + lengths.count(3),
        lengths.count(30),
    ]
    counts += [
        sum(a == b for a, b in zip(words, words[1:], strict=False)),
        sum(a == c for a, _, c in triples),
    ]
    counts += [sum(a == b == c for a, b, c in triples), len(set(words))]
    shares = [sum(map(data.count, kind.encode())) / len(data) for kind in kinds] + [
        n / len(words) for n in counts
    ]
    features = [
        *map(math.sqrt, shares),
        math.log(len(words) + 1),
        (len(words) + 1) ** -0.5,
    ]
    logit = model.weights[-1]
    for number, feature in enumerate(features):
        deviation = (feature - model.centre[number]) / model.spread[number]
        logit += (
            min(abs(deviation), 6)
            * model.weights[number + len(features) * (deviation < 0)]
        )
    return 1 / (1 + math.exp(-logit))


def test_quality_scores_equal_plain_counting(reports, models):
    model = models["train_quality_model"]
    texts = dict(TEXTS)
    rows = reports[queries.quality_scores]
    for row in rows:
        assert row.score == pytest.approx(
            reference_quality_score(model, texts[row.doc_id]), abs=1e-4
        )
        assert row.predicted == (row.score >= 0.5)
    assert all(
        row.predicted == (row.doc_id % 4 > 0) for row in rows if (row.doc_id or 0) > 9
    )


def reference_toxicity_score(tagger, text):
    """Forward and backward sums, word by word, each kept as the odds of tag 1."""
    weights = Counter(
        dict(zip(tagger.features.to_pylist(), tagger.weights, strict=False))
    )
    bias, coupling = tagger.chain
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())
    own = [
        math.exp(
            bias
            + weights[f"={w}"]
            + sum(weights[w[:n]] for n in (4, 5, 6, 7) if len(w) >= n)
        )
        for w in words
    ]

    def step(before, odds):
        return odds * (1 + before * math.exp(coupling)) / (1 + before)

    forward = accumulate(own, step)
    backward = list(accumulate(own[::-1], step))[::-1]
    chances = [
        a * b / (odds + a * b)
        for a, b, odds in zip(forward, backward, own, strict=True)
    ]
    runs = re.finditer("1+", "".join(str(int(chance >= 0.5)) for chance in chances))
    surprise = sum(
        -math.log(1 - min(max(chances[run.start() : run.end()]), 0.999)) for run in runs
    )
    return (
        1 / (1 + math.exp(-tagger.curve[0] - tagger.curve[1] * max(surprise, *chances)))
        if words
        else 0
    )


def test_toxicity_scores_equal_a_word_by_word_run_of_the_field(reports, models):
    tagger = models["train_from_labels"]
    texts = dict(TEXTS)
    for row in reports[queries.toxicity_scores]:
        assert row.score == pytest.approx(
            reference_toxicity_score(tagger, texts[row.doc_id]), abs=1e-6
        )
        assert row.predicted == ("wyxq" in (texts[row.doc_id] or ""))


def test_archived_pages_equal_a_plain_search_for_copies(reports):
    expected = reference_records(
        (page_id, html) for page_id, _, html in TABLES["pages"][1]
    )
    assert sorted(row[:5] for row in reports[queries.archived_pages]) == expected


def test_whitened_embeddings_equal_those_of_a_dense_solver(reports):
    steps = np.floor(256 * np.array(VECTORS + VECTORS[:9])).astype(int)
    fitted = steps[: len(VECTORS)]
    variances, axes = (
        part[..., :-5:-1] for part in np.linalg.eigh(np.cov(fitted.T, bias=True))
    )
    deviations = ((len(fitted) * steps - fitted.sum(axis=0)) ** 2).sum(axis=1)

    rows = sorted(reports[queries.whitened_embeddings])
    assert [row[:4] for row in rows] == [
        (n, k, len(fitted), d) for n, d in enumerate(deviations) for k in (1, 2, 3, 4)
    ]
    found = np.reshape([row.whitened for row in rows], (-1, 4))
    expected = (steps - fitted.mean(axis=0)) @ axes
    assert found * np.sign(found[0] * expected[0]) == pytest.approx(
        expected / np.sqrt(variances), abs=1e-9
    )
    assert [row.explained for row in rows[:4]] == pytest.approx(
        variances / fitted.var(axis=0).sum()
    )
    assert (
        len({row.identity_error for row in rows}) == 1
        and rows[0].identity_error < 1e-12
    )


def test_a_deviation_beyond_64_bits_is_null(spark, tmp_path):
    make_df(spark, TABLES["embeddings"][0], [(0, [0.0]), (1, [3e38])]).write.parquet(
        f"{tmp_path}/embeddings.parquet"
    )
    assert collect_sorted_rows(
        queries.whitened_embeddings(spark, str(tmp_path)), "vec_id", "deviation"
    ) == [(0, None), (1, None)]


def test_draws_equal_those_of_a_plain_loop(reports):
    expected = reference_resample(
        TEXTS, [text for _, text in TABLES["benchmark"][1]], 1, 10_000, seed=2024
    )
    assert Counter(map(tuple, reports[queries.importance_draws])) == expected
