"""Tests for the similarity join of sentences and license templates, checked against a brute-force reference."""

import random
import re
from fractions import Fraction
from itertools import pairwise

import pytest

from shelfstats.llm.licenses import TEMPLATES, match_templates, scan_licenses
from tests.llm.support import (
    LONG,
    EDGE_CASE_ROWS,
    documents,
    make_empty_documents,
    make_edge_case_documents,
)
from tests.support import collect_sorted_rows

LGPL_NOTICE = """\
# This library is free software; you can redistribute it and/or
# modify it under the terms of the GNU Lesser General Public
# License as published by the Free Software Foundation; either
# version 2.1 of the License, or (at your option) any later version.
"""


def extract_unigrams(text):
    return set(re.findall("[a-z0-9]+", text.lower()))


def extract_bigrams(text):
    return {
        pair
        for segment in text.split("...")
        for pair in pairwise(re.findall("[a-z0-9]+", segment.lower()))
    }


def reference_containment(block, template):
    template_ngrams = extract_unigrams(template) | (
        extract_bigrams(template) if len(extract_unigrams(template)) < 10 else set()
    )
    return Fraction(
        len(template_ngrams & (extract_unigrams(block) | extract_bigrams(block))),
        len(template_ngrams),
    )


@pytest.mark.parametrize("percent", [60, 90, 100])
def test_filtered_similarity_join_matches_brute_force(large_scale, percent):
    rng = random.Random(percent)
    templates = [text for texts in TEMPLATES.values() for text in texts]
    word_pool = [*sorted(extract_unigrams(" ".join(templates))), *["filler"] * 50]

    def make_sentence():
        words = [
            word
            for word in rng.choice(templates).split()
            if word != "..." and rng.random() < 0.93
        ]
        words += rng.choices(word_pool, k=rng.randrange(6))
        return " ".join(rng.sample(words, len(words)) if rng.random() < 0.3 else words)

    blocks = [[make_sentence() for _ in range(3)] for _ in range(200)]
    expected = [
        (doc_id, block_index, template)
        for doc_id, sentences in enumerate(blocks)
        for block_index, block in enumerate(sentences)
        for template in templates
        if 100 * reference_containment(block, template) >= percent
    ]
    docs = documents(
        large_scale,
        [f"{first}. {second}\n\n{third}" for first, second, third in blocks],
    )
    assert collect_sorted_rows(
        match_templates(docs, percent=percent), "doc_id", "block", "template"
    ) == sorted(expected)
    assert len(expected) > 200


def test_labels_license_phrases_and_notices(spark):
    expected = {
        "MIT-License, then the GNU general\npublic license; mit.license": (
            10,
            3,
            0,
            8,
            ["gpl", "mit"],
            [],
            0,
        ),
        "Das MITé license, Apache_License": (5, 1, 3, 3, ["apache"], [], 0),
        "© All rights reserved. Licensed under CC BY-NC.": (
            9,
            0,
            None,
            None,
            [],
            ["cc-by-nc", "proprietary"],
            1,
        ),
        "All were there. The rights were theirs. Seats were reserved.": (
            10,
            0,
            None,
            None,
            [],
            [],
            0,
        ),
        LGPL_NOTICE: (44, 1, 20, 20, ["gpl"], ["lgpl"], 1),
        "Under the MIT License, or SPDX-License-Identifier: GPL": (
            9,
            1,
            2,
            2,
            ["mit"],
            ["gpl"],
            1,
        ),
    }
    columns = (
        "n_words",
        "n_phrases",
        "first_word",
        "last_word",
        "phrase_labels",
        "labels",
        "score",
    )
    actual = collect_sorted_rows(
        scan_licenses(documents(spark, list(expected))), "doc_id", *columns
    )
    assert [row[1:] for row in actual] == [
        (*row[:5], sorted(row[4] + row[5]), row[6]) for row in expected.values()
    ]


def test_detects_all_licenses_in_sentence_and_ignores_subsumed_matches_and_prose(spark):
    expected_labels = {
        "SPDX-License-Identifier: GPL-2.0 OR BSD-3-Clause": ["bsd", "gpl"],
        "// SPDX-License-Identifier: MIT OR Apache-2.0": ["apache", "mit"],
        "This work is licensed under CC BY-NC-SA 4.0": ["cc-by-nc", "cc-by-sa"],
        "It is licensed under a Creative Commons Attribution 4.0 International License": [
            "cc-by"
        ],
        LGPL_NOTICE.replace("Lesser ", ""): ["gpl"],
        "All seats were reserved for the human rights panel.": [],
        "Licensed drivers under 25 are sent a CC of the letter by post": [],
    }
    assert collect_sorted_rows(
        scan_licenses(documents(spark, list(expected_labels))), "doc_id", "labels"
    ) == [*enumerate(expected_labels.values())]


def test_labels_match_brute_force_reference(spark):
    rng = random.Random(0)
    templates = [(label, text) for label, texts in TEMPLATES.items() for text in texts]
    notices = [text.replace("...", "") for _, text in templates]
    blocks = [" or ".join(rng.sample(notices, n % 3 + 1)) for n in range(200)]

    def reference_labels(block):
        matches = [
            (
                label,
                extract_unigrams(block) & extract_unigrams(text),
                reference_containment(block, text),
            )
            for label, text in templates
        ]
        matches = [match for match in matches if match[2] >= Fraction(9, 10)]
        return {
            label
            for label, words, score in matches
            if not any(
                words < other_words or (words == other_words and score < other_score)
                for _, other_words, other_score in matches
            )
        }

    actual = collect_sorted_rows(
        scan_licenses(documents(spark, blocks)), "doc_id", "labels", "phrase_labels"
    )
    assert [labels for _, labels, _ in actual] == [
        sorted(reference_labels(blocks[doc_id]) | set(phrase_labels))
        for doc_id, _, phrase_labels in actual
    ]


def test_scans_full_text_of_edge_case_rows(spark):
    notice_rows = [
        (doc_id, f"{LONG}. All rights reserved", None, None, None)
        for doc_id in (None, 6, 6)
    ]
    actual = collect_sorted_rows(
        scan_licenses(make_edge_case_documents(spark, EDGE_CASE_ROWS + notice_rows)),
        "score",
        "doc_id",
        "n_words",
        "labels",
    )
    assert actual == [
        *(
            (0, doc_id, len((text or "").split()), [])
            for doc_id, text, *_ in EDGE_CASE_ROWS
        ),
        *((1, doc_id, 60_003, ["proprietary"]) for doc_id, *_ in notice_rows),
    ]


def test_empty_input_returns_no_labels(spark):
    assert scan_licenses(make_empty_documents(spark)).isEmpty()
