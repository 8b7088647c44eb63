"""Tests that packing includes every token exactly once and uses a near-minimal number of sequences."""

from __future__ import annotations

from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from eventlens.llm.packing import (
    assemble_sequences,
    chunk_documents,
    pack_chunks,
    read_tokenizer,
)
from eventlens.llm.packing_plan import (
    SlotAllocator,
    best_fit_decreasing,
    fit_repeats,
    enumerate_full_patterns,
    plan_patterns,
)
from tests.llm.corpus import (
    EDGE_CASE_CHARS,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    table,
)


def count_sequences(plan) -> int:
    return sum(pattern.repeats for pattern in plan)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.integers(0, 40), min_size=1, max_size=16))
def test_allocates_contiguous_slots_for_all_chunks(counts):
    plan = plan_patterns(np.array([0, *counts]))
    lengths = np.repeat(np.arange(1, len(counts) + 1), counts)
    ranks = np.concatenate([np.arange(count) for count in counts])
    sequence_lengths = [0] * count_sequences(plan)
    for sequence_id, offset, length in sorted(
        zip(*SlotAllocator(plan).find(lengths, ranks), lengths)
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert all(0 < num_tokens <= len(counts) for num_tokens in sequence_lengths)


def test_fit_repeats_finds_least_squares_optimum():
    histogram = np.random.default_rng(3).integers(0, 1_000, 33)
    patterns = enumerate_full_patterns(histogram)
    matrix = np.array([np.bincount(pattern, minlength=33)[1:] for pattern in patterns])
    repeats = fit_repeats(patterns, histogram)
    neg_gradient = matrix @ (histogram[1:] - repeats @ matrix)
    assert (
        repeats.min() >= 0
        and neg_gradient.max() < 1
        and np.abs(neg_gradient[repeats > 0]).max() < 1
    )


def test_plan_patterns_finds_perfect_packing_that_best_fit_misses():
    histogram = np.zeros(11, np.int64)
    histogram[[3, 4]] = 2 * 10**9, 10**9
    assert (
        count_sequences(plan_patterns(histogram))
        == 10**9
        < count_sequences(best_fit_decreasing(histogram))
    )


def test_padding_overhead_is_negligible_for_realistic_histogram():
    lengths = np.random.default_rng(4).lognormal(6.4, 1, 200_000).astype(int) % 1024 + 1
    assert (
        count_sequences(plan_patterns(np.bincount(lengths))) * 1024
        < 1.001 * lengths.sum()
    )


def test_byte_level_fast_path_matches_reference_token_ids(tokenizer_dir):
    rng = Random(17)
    path = str(tokenizer_dir / "byte_bpe_50k.json")
    encode = read_tokenizer(path)
    tokenizer = Tokenizer.from_file(path)
    for batch_size in (0, 1, 2, 1_000, 1_000):
        texts = [
            "".join(rng.choices(EDGE_CASE_CHARS + "  the", k=n % 60))
            for n in range(batch_size)
        ]
        expected = [
            encoding.ids
            for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
        ]
        assert encode(pa.array(texts, pa.string())).to_pylist() == expected


@pytest.mark.parametrize("vocabulary", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_documents_round_trip_through_packed_sequences(
    spark, tokenizer_dir, vocabulary
):
    rng = Random(5)
    path = str(tokenizer_dir / vocabulary)
    texts = [
        *EDGE_CASE_TEXTS,
        " a" * 63,
        " a" * 64,
        *(generate_text(rng, num_words) for num_words in range(60)),
    ]
    docs_df = documents(spark, texts, "piece", "length")
    chunks_df = chunk_documents(docs_df, read_tokenizer(path), capacity=64, end_id=2)
    packed_df = pack_chunks(
        chunks_df.selectExpr("*", "0 AS offset", "0 AS shard"), capacity=64
    )
    sequences = dict(
        assemble_sequences(packed_df).select("sequence_id", "token_ids").collect()
    )
    assert max(map(len, sequences.values())) == 4 * 64

    unpacked_ids = [[] for _ in texts]
    for row in sorted(packed_df.collect()):
        assert row.start == len(unpacked_ids[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        token_ids = np.frombuffer(sequences[row.sequence_id], "<u4")
        unpacked_ids[row.doc_id] += token_ids[
            row.offset : row.offset + row.length
        ].tolist()
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    assert unpacked_ids == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


def test_handles_duplicate_rows_null_ids_and_empty_input(spark, tokenizer_dir):
    def get_packed_slots(rows):
        encode = read_tokenizer(str(tokenizer_dir / "byte_bpe_50k.json"))
        docs_df = table(spark, rows, "doc_id long, text string")
        packed_df = pack_chunks(
            chunk_documents(docs_df, encode, capacity=4, end_id=2), capacity=4
        )
        return sorted(packed_df.select("sequence_id", "offset").collect())

    assert get_packed_slots(2 * [(1, "a"), (None, "a")]) == [
        (0, 0),
        (0, 2),
        (1, 0),
        (1, 2),
    ]
    assert get_packed_slots([]) == []


def test_rejects_chunk_exceeding_capacity(spark):
    with pytest.raises(ValueError, match="between 1 and 4"):
        pack_chunks(
            table(spark, [(1, 0, 5)], "doc_id long, piece int, length long"), capacity=4
        )
