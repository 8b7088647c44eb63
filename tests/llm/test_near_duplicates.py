"""Tests for near-duplicate text detection against a brute-force pairwise reference."""

from __future__ import annotations

import re
from random import Random
from unittest.mock import patch

import numpy as np
import pytest

from eventlens.llm import linking
from eventlens.llm.components import components
from eventlens.llm.hyperminhash import BUCKETS, JaccardEstimator, sketch
from eventlens.llm.near_duplicates import (
    band_length,
    drop_near_duplicates,
    near_duplicates,
)
from eventlens.session import create_scratch_folder
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    connected_components,
    generate_text,
    table,
)
from tests.support import assert_same_rows


def brute_force_deduplicate(texts: list[str | None], shingle_size: int) -> list[tuple]:
    def extract_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {tuple(words[start : start + shingle_size]) for start in starts}

    def is_near_duplicate(i, j):
        return (
            100 * len(shingles[i] & shingles[j])
            >= 80 * len(shingles[i] | shingles[j])
            > 0
        )

    shingles = list(map(extract_shingles, texts))
    component_ids = connected_components(len(texts), is_near_duplicate)
    return [
        (n, len(shingles[n]), component_ids[n], n == component_ids[n])
        for n in range(len(texts))
    ]


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1, "south")
    return " ".join(words)


@pytest.mark.parametrize(
    ("size", "jaccard"), [(10, 0.8), (200, 0.5), (5_000, 0), (5_000, 0.8)]
)
def test_jaccard_estimates_and_densified_registers_are_unbiased(size, jaccard):
    num_exclusive = round(size * (1 - jaccard) / 2)
    unions = np.random.default_rng(12).integers(0, 2**64, (300, size), np.uint64)
    hash_sets = np.sort(
        np.vstack([unions[:, num_exclusive:], unions[:, : size - num_exclusive]])
    )
    sketches = sketch(hash_sets.ravel(), np.arange(601) * (size - num_exclusive))
    estimator = JaccardEstimator(sketches, np.full(600, size - num_exclusive))
    estimates = estimator.jaccard(np.arange(300), np.arange(300, 600))
    assert estimates.mean() == pytest.approx(jaccard, abs=0.004)
    match_rate = (sketches[:300, :BUCKETS] == sketches[300:, :BUCKETS]).mean()
    assert match_rate == pytest.approx(jaccard + 0.01 * (1 - jaccard), abs=0.006)


def test_band_length_increases_with_threshold():
    assert [band_length(threshold) for threshold in (0.1, 0.5, 0.8, 1)] == [
        1,
        2,
        6,
        BUCKETS,
    ]


@pytest.mark.parametrize("block_size", [256, 6], ids=["whole groups", "split groups"])
def test_dense_clusters_outliers_and_chains_match_brute_force(spark, block_size):
    rng = Random(13)
    base = generate_text(rng, 100)
    chain = [generate_text(rng, 100)]
    for _ in range(40):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    cluster = [apply_random_edits(rng, base, rng.randrange(5)) for _ in range(130)]
    variants = [apply_random_edits(rng, text, 1) for text in cluster[:30]]
    texts = [
        *cluster,
        *variants,
        *chain,
        *(f"{base[:300]} {generate_text(rng, 40)}" for _ in range(40)),
    ]
    rng.shuffle(texts)
    result_df = near_duplicates(
        documents(spark, texts), shingle_words=4, block_size=block_size
    )
    assert_same_rows(result_df, brute_force_deduplicate(texts, 4))


def test_prunes_candidates_sharing_only_a_passage_without_missing_duplicates(spark):
    rng = Random(16)
    passage = generate_text(rng, 83)
    suffix_lengths = [4, 9, 11, 16, 17, *(rng.randint(17, 40) for _ in range(250))]
    texts = [
        f"{passage} {generate_text(rng, num_words, 'south')}"
        for num_words in suffix_lengths
    ]
    texts += [apply_random_edits(rng, text, 1) for text in texts[-3:]]
    original_fn = linking._stray_meetings
    member_counts = []

    def record_member_count(split_df, cores_df):
        member_counts.append(split_df.count())
        return original_fn(split_df, cores_df)

    with patch.object(linking, "_stray_meetings", record_member_count):
        result_df = near_duplicates(
            documents(spark, texts), shingle_words=4, block_size=2
        )
    assert_same_rows(result_df, brute_force_deduplicate(texts, 4))
    assert member_counts[-1] < len(texts) / 3


def test_handles_edge_case_texts_exact_threshold_and_conflicting_columns(spark):
    at_threshold = ["1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7 8 9", "1 2 3 4 5 6 7"]
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *at_threshold,
        "A\x0b",
        "É",
        "é",
        "a\xa0b",
        "a b",
        "a\x1cb",
    ]
    result_df = near_duplicates(
        documents(spark, texts, "node", "sketch", "kept", "component")
    )
    assert_same_rows(result_df, brute_force_deduplicate(texts, 5))


def test_drop_near_duplicates_removes_duplicate_rows_and_keeps_null_ids(spark):
    rows = [
        (2, "a"),
        (2, "a"),
        (3, "a"),
        (3, "b"),
        (4, "b"),
        (None, "a"),
        (None, "a"),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        table(spark, rows, "doc_id long, text string", "repeat")
    )
    assert deduplicated_df.columns == ["doc_id", "text", "repeat"]
    assert_same_rows(
        deduplicated_df.drop("repeat"), [(None, "a"), (None, "a"), (2, "a"), (5, None)]
    )


def test_empty_input_returns_no_rows(spark):
    assert near_duplicates(documents(spark, [])).collect() == []


def test_components_are_independent_of_task_count(spark):
    chain = [(node, node + 1) for node in range(-50, 250)]
    star = [(2_000, node) for node in range(1_000, 1_200)]
    edges_df = table(spark, [*chain, *star, (7_000, 7_000)], "source long, target long")
    expected = [(node, -50) for node in range(-50, 251)]
    expected += [(node, 1_000) for node in (*range(1_000, 1_200), 2_000)]
    with create_scratch_folder(spark, "test") as folder:
        assert_same_rows(components(edges_df, folder, links_per_task=60), expected)
