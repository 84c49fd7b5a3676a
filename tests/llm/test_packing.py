"""Tests for tokenization and sequence packing, using reference implementations and a round-trip check."""

from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from shelfstats.llm.packing import assemble_sequences, pack, plan_runs
from shelfstats.llm.queries import TOKENIZER
from shelfstats.llm.tokenizing import Encoder, tokenize_documents, get_tokenizer_path
from shelfstats.workspace import materialize
from tests.llm.support import (
    CONFLICTING_COLUMN_NAMES,
    EDGE_CASE_ROWS,
    documents,
    make_empty_documents,
    make_edge_case_documents,
    make_random_text,
)
from tests.support import collect_sorted_rows

TEXT_FRAGMENTS = [*"aZ9 \n\x0b\x1c.,!$'ßíΣİé́  語😀", "'s", "The", "<|endoftext|>"]


@pytest.fixture(scope="module", params=[TOKENIZER, "byte_bpe_50k.json"])
def encoders(request):
    tokenizer_json = get_tokenizer_path(request.param).read_text()
    encoder = Encoder(tokenizer_json)
    assert encoder.by_word == (request.param == TOKENIZER)
    return encoder, Tokenizer.from_str(tokenizer_json)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(TEXT_FRAGMENTS)).map("".join), min_size=1))
def test_encoder_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode(pa.array(["skipped", *texts])[1:]).tolist()
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_encodes_large_batch_incrementally_with_bounded_memory():
    tokenizer_json = get_tokenizer_path(TOKENIZER).read_text()
    samples = [make_random_text(seed, 300) for seed in range(50)] + [
        "",
        "a b c d " * 2_000,
    ]
    encoder = Encoder(tokenizer_json)
    texts = pa.array(samples * 100)
    memory_pool = pa.default_memory_pool()
    tokenizer = Tokenizer.from_str(tokenizer_json)
    baseline_bytes = memory_pool.bytes_allocated()
    peak_bytes = 0
    actual = []
    for ids in encoder.encode_in_steps(texts):
        peak_bytes = max(peak_bytes, memory_pool.bytes_allocated() - baseline_bytes)
        assert len(ids) < len(texts) / 5
        actual += ids.to_pylist()
    expected = [
        np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        for text in samples
    ]
    assert actual == expected * 100
    assert peak_bytes < 1.5 * texts.nbytes


def reference_bin_packing(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    bins = []
    while large_lengths:
        bins.append([large_lengths.pop()])
        if candidate_lengths := [
            length for length in large_lengths if length + bins[-1][0] <= capacity
        ]:
            large_lengths.remove(candidate_lengths[-1])
            bins[-1].append(candidate_lengths[-1])
    for length in sorted(
        (length for length in lengths if 3 * length <= capacity), reverse=True
    ):
        if candidate_bins := [
            items for items in bins if sum(items) + length <= capacity
        ]:
            max(candidate_bins, key=sum).append(length)
        else:
            bins.append([length])
    return bins


@settings(deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 25)))
def test_histogram_plan_matches_reference_bin_packing(counts):
    positions_by_sequence = defaultdict(list)
    for run in plan_runs(counts, 30):
        for i in range(run.count):
            start = run.offset + i % run.each * run.length
            positions_by_sequence[run.sequence + i // run.each] += range(
                start, start + run.length
            )
    assert sorted(positions_by_sequence) == list(range(len(positions_by_sequence)))
    assert all(
        sorted(positions) == list(range(len(positions)))
        for positions in positions_by_sequence.values()
    )
    expected = reference_bin_packing(list(Counter(counts).elements()), 30)
    assert sorted(map(len, positions_by_sequence.values())) == sorted(
        map(sum, expected)
    )


def test_plan_stays_small_for_trillions_of_chunks():
    assert (
        len(plan_runs({length: 10**12 // length for length in range(1, 2_049)}, 2_048))
        < 20_000
    )


def test_rejects_oversized_chunk():
    with pytest.raises(ValueError, match="from 1 to 8"):
        plan_runs({9: 1}, 8)


def test_documents_round_trip_through_packed_sequences(large_scale):
    texts = [make_random_text(n, n % 60) for n in range(200)] + [
        "One copy of many."
    ] * 400
    chunks_df = tokenize_documents(
        documents(large_scale, texts), get_tokenizer_path(TOKENIZER), 64
    )
    packed_df = materialize(pack(chunks_df, 64))
    sequences = {
        sequence_id: np.frombuffer(ids, "<u4")
        for sequence_id, ids, *_ in collect_sorted_rows(assemble_sequences(packed_df))
    }
    restored = defaultdict(list)
    for doc_id, start, sequence_id, offset, length in collect_sorted_rows(
        packed_df, "doc_id", "start", "sequence_id", "offset", "length"
    ):
        assert start == len(restored[doc_id]) and start % 64 == 0
        restored[doc_id] += sequences[sequence_id][offset : offset + length].tolist()

    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(TOKENIZER)))
    assert list(restored.values()) == [
        [*tokenizer.encode(text, add_special_tokens=False).ids, 0] for text in texts
    ]
    assert max(map(len, sequences.values())) == 64
    assert len(sequences) <= 1.05 * sum(map(len, restored.values())) / 64
    assert collect_sorted_rows(
        pack(packed_df.repartition(3), 64)
    ) == collect_sorted_rows(packed_df)


def test_packs_edge_case_rows_and_preserves_extra_columns(spark):
    chunks_df = tokenize_documents(
        make_edge_case_documents(spark), get_tokenizer_path(TOKENIZER), 2_048
    )
    packed_df = pack(
        chunks_df.withColumns(
            {name: lit(name) for name in CONFLICTING_COLUMN_NAMES if name != "length"}
        ),
        2_048,
    )
    first_chunks = collect_sorted_rows(
        packed_df.filter("piece = 0"), "doc_id", "length", "position", "count"
    )
    assert [(doc_id, length == 1) for doc_id, length, *_ in first_chunks] == [
        (doc_id, not (text or "").strip()) for doc_id, text, *_ in EDGE_CASE_ROWS
    ]
    assert first_chunks[-1] == (5, 2_048, "position", "count")


def test_empty_input_returns_no_sequences(spark):
    assert pack(
        tokenize_documents(
            make_empty_documents(spark), get_tokenizer_path(TOKENIZER), 8
        ),
        8,
    ).isEmpty()
