"""Tests for Order MinHash: parity with a reference implementation and sensitivity to edits."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise
from random import Random

import pytest
import xxhash
from pyspark.sql import functions as F

from eventlens.llm.fingerprints import (
    CHARACTER_SEPARATOR,
    signature_to_hex,
    fingerprint_documents,
    signature_similarity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    generate_text,
    table,
)


def xxhash64_upper_bits(*values: bytes) -> int:
    """Return the upper 32 bits of Spark's xxhash64, which uses each hash to seed the next."""
    digest = 42
    for value in values:
        digest = xxhash.xxh64_intdigest(value, digest)
    return digest >> 32


def minimal_tuples(text: str) -> list[list[int]]:
    counts, indexed_kmers = Counter(), []
    for position, bigram in enumerate(pairwise([b"", *text.encode().split(), b""])):
        kmer = xxhash64_upper_bits(*bigram)
        key = (kmer << 32).to_bytes(8, "little"), counts[kmer].to_bytes(4, "little")
        indexed_kmers.append(
            (position, kmer, xxhash64_upper_bits(*key) if counts[kmer] else kmer)
        )
        counts[kmer] += 1
    tuples = []
    for offset in range(-(2**31), 2**31, 2**26):
        min_kmers = sorted(
            indexed_kmers, key=lambda entry: (entry[2] - offset) % 2**32
        )[:2]
        tuples.append(
            [(kmer + 2**31) % 2**32 - 2**31 << 32 for _, kmer, _ in sorted(min_kmers)]
        )
    return tuples


def similarity_to_first(spark, texts, **options) -> list[float]:
    signatures = fingerprint_documents(documents(spark, texts), parts=512, **options)
    first = F.lit(collect_by_doc_id(signatures, "signature")[0])
    return collect_by_doc_id(
        signatures.withColumn("near", signature_similarity(F.col("signature"), first)),
        "near",
    )


def test_signature_matches_reference_implementation(spark):
    rng = Random(6)
    texts = [" ".join(rng.choices("abcé", k=num_words)) for num_words in range(1, 70)]
    rows = enumerate(map(minimal_tuples, texts))
    tuples_df = table(spark, rows, "doc_id long, t array<array<long>>")
    expected = collect_by_doc_id(
        tuples_df.withColumn("t", F.transform("t", lambda x: F.hash(x))), "t"
    )
    assert (
        collect_by_doc_id(fingerprint_documents(documents(spark, texts)), "signature")
        == expected
    )


def test_similarity_decreases_with_edit_distance(spark):
    rng = Random(7)
    words = generate_text(rng, 1_000).split()
    replacements = generate_text(rng, 1_000, "south").split()
    variants = [
        " ".join(words[: 1_000 - n] + replacements[:n])
        for n in (0, 50, 250, 500, 1_000)
    ]
    scores = similarity_to_first(spark, variants)
    assert (
        scores[0] == 1
        and scores[-1] == 0
        and all(prev > cur for prev, cur in pairwise(scores))
    )


@pytest.mark.parametrize("first", ["a", "一", "😀"], ids=["latin", "han", "emoji"])
def test_similarity_decreases_with_edit_distance_without_whitespace(spark, first):
    # The texts are synthetic.
    rng = Random(8)
    alphabet = [chr(ord(first) + offset) for offset in range(26)]
    text, replacement = ("".join(rng.choices(alphabet, k=1_000)) for _ in range(2))
    variants = [text[: 1_000 - n] + replacement[:n] for n in (0, 50, 250, 500, 1_000)]
    scores = similarity_to_first(spark, [*variants, first + text])
    assert scores.pop() > 0.95
    assert (
        scores[0] == 1
        and scores[-1] == 0
        and all(prev > cur for prev, cur in pairwise(scores))
    )


def test_order_and_repetition_affect_similarity_for_same_token_set(spark):
    words = [f"w{i}" for i in range(600)]
    swapped = " ".join(words[300:] + words[:300])
    assert 0.3 < similarity_to_first(spark, [" ".join(words), swapped])[1] < 0.7
    assert (
        similarity_to_first(
            spark, ["漢字" * 100, "漢字" * 200], separator=CHARACTER_SEPARATOR
        )[1]
        < 0.7
    )


def test_handles_edge_case_texts_column_collisions_and_empty_input(spark):
    signatures = fingerprint_documents(documents(spark, EDGE_CASE_TEXTS, "signature"))
    digests = collect_by_doc_id(
        signatures.withColumn("hex", signature_to_hex(F.col("signature"))), "hex"
    )
    assert [digests.index(digest) for digest in digests] == [0, 0, 0, 3, 4, 4, 6, 7, 8]
    assert set(map(len, digests)) == {512}
    assert fingerprint_documents(documents(spark, [])).collect() == []
