"""Test array-based tokenization against regex and ``bytes.split`` reference implementations."""

from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given
from hypothesis import strategies as st

from shelfstats.llm.words import (
    byte_to_char_offsets,
    slice_batches,
    split_unicode_words,
    split_on_whitespace,
)

TEXTS = st.lists(st.text("aB9 \n\t\x0b\x1c.'éÉß́ —語😀"), max_size=5)


def to_word_lists(words):
    tokens = words.vocabulary.take(words.codes).to_pylist()
    return [tokens[start:end] for start, end in pairwise(words.offsets)]


@given(TEXTS)
def test_split_on_whitespace_uses_only_ascii_whitespace(texts):
    expected = [
        [word.decode() for word in text.encode().lower().split()] for text in texts
    ]
    assert (
        to_word_lists(split_on_whitespace(pa.array(["skipped", *texts])[1:]))
        == expected
    )


@given(TEXTS)
def test_unicode_words_and_code_point_offsets_match_regex(texts):
    array = pa.array(texts, pa.string())
    words = split_unicode_words(array)
    matches = [list(regex.finditer(r"[\p{L}\p{M}\p{N}]+", text)) for text in texts]
    assert to_word_lists(words) == [
        [match[0].lower() for match in text_matches] for text_matches in matches
    ]
    char_offsets = byte_to_char_offsets(
        array, words.owners(), np.stack([words.starts, words.ends])
    )
    assert list(zip(*char_offsets.tolist(), strict=True)) == [
        match.span() for text_matches in matches for match in text_matches
    ]


def test_slice_batches_splits_by_size_and_preserves_all_rows():
    texts = ["abcd", "", "efgh", "ijkl", "m" * 50, "n"]
    batch = pa.record_batch({"text": texts})
    slices = [
        part["text"].to_pylist() for part in slice_batches([batch, batch[:0]], 10)
    ]
    assert slices == [texts[:4], texts[4:5], texts[5:]]
