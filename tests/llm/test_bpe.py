"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

from __future__ import annotations

import base64
from random import Random

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from eventlens.llm.batches import BatchMemoizer
from eventlens.llm.bpe import BytePairCodec, decode_ids, encode_texts
from eventlens.llm.fragments import SPLIT_PATTERN, make_fragment_encoder
from tests.llm.corpus import (
    EDGE_CASE_CHARS,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    table,
)


def make_tiktoken_encoder(ranks: dict[bytes, int]):
    encoder = tiktoken.Encoding(
        "", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return encoder.encode_ordinary


@pytest.fixture(scope="module")
def codec(tokenizer_dir):
    return BytePairCodec.from_rank_file(
        str(tokenizer_dir / "byte_bpe_multi_50k.tiktoken")
    )


@pytest.fixture(scope="module")
def expected_ids(tokenizer_dir):
    lines = (tokenizer_dir / "byte_bpe_multi_50k.tiktoken").read_bytes().splitlines()
    return make_tiktoken_encoder(
        {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    )


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(EDGE_CASE_CHARS, max_size=30), max_size=12))
def test_full_text_and_fragment_encoding_match_tiktoken(codec, expected_ids, texts):
    array = pa.array(texts, pa.string())
    expected = list(map(expected_ids, texts))
    assert codec.encode(array).to_pylist() == expected
    assert make_fragment_encoder(codec.encode)(array).to_pylist() == expected


def test_tied_and_decreasing_merge_ranks_match_tiktoken_across_lengths():
    rng = Random(2)
    tokens = sorted({bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(70)})
    rng.shuffle(tokens)
    ranks = {
        token: i
        for i, token in enumerate([*(bytes([byte]) for byte in range(256)), *tokens])
    }
    texts = [
        "".join(rng.choices("aab", k=length))
        for length in [*range(300), 511, 512, 5_000]
    ]
    encoded = BytePairCodec(ranks).encode(pa.array(texts))
    assert encoded.to_pylist() == list(map(make_tiktoken_encoder(ranks), texts))


def test_edge_case_texts_round_trip(spark, codec, expected_ids):
    docs = documents(spark, EDGE_CASE_TEXTS, "token_ids", "decoded")
    result = decode_ids(encode_texts(docs, codec), codec)
    assert collect_by_doc_id(result, "token_ids") == [
        expected_ids(text or "") for text in EDGE_CASE_TEXTS
    ]
    assert collect_by_doc_id(result, "decoded") == [
        (text or "").encode() for text in EDGE_CASE_TEXTS
    ]
    assert decode_ids(encode_texts(documents(spark, []), codec), codec).collect() == []


def test_null_and_unknown_ids_decode_to_null(spark, codec, expected_ids):
    ids = [None, [None], [-1], [10**6], [], expected_ids("ok")]
    decoded = decode_ids(
        table(spark, enumerate(ids), "doc_id long, token_ids array<int>"), codec
    )
    assert collect_by_doc_id(decoded, "decoded") == [None, None, None, None, b"", b"ok"]


def test_memoizer_returns_correct_results_when_cache_is_full():
    calls = []

    def record_call(keys):
        calls.append(keys.to_pylist())
        return keys

    memoizer = BatchMemoizer(record_call, capacity=2)
    for values in (["a", "b", "a", "c"], ["c", "b", "d"], ["a"]):
        assert memoizer(pa.array(values)).to_pylist() == values
    assert calls == [["a", "b", "c"], ["c", "d"], []]
