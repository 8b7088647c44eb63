"""Tests for the embedding similarity join against a brute-force pairwise reference."""

from __future__ import annotations

import math

import numpy as np
import pytest

from eventlens.llm.similar_vectors import assign_cells, similar_vectors
from tests.llm.corpus import connected_components, table
from tests.support import assert_same_rows

SCHEMA = "vec_id long, embedding array<double>, label int"


@pytest.mark.parametrize(
    "cell_size", [1024, 12], ids=["one cell", "many cells and blocks"]
)
def test_neighbor_counts_and_components_match_brute_force(spark, cell_size):
    rng = np.random.default_rng(14)
    cluster = 1 + rng.normal(0, 0.2, (150, 4))
    vectors = rng.permutation(
        np.vstack([rng.normal(size=(500, 4)), cluster, cluster[[0] * 50]])
    )
    labels = rng.choice([0, 0, 0, 1], len(vectors))
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels == labels[:, None])
    component_ids = connected_components(len(vectors), lambda i, j: adjacency[i, j])
    expected = [
        (n, int(adjacency[n].sum()) - 1, root, root == n)
        for n, root in enumerate(component_ids)
    ]

    vectors_df = table(
        spark, zip(range(len(vectors)), vectors.tolist(), labels.tolist()), SCHEMA
    )
    assert_same_rows(
        similar_vectors(vectors_df, label_column="label", cell_size=cell_size), expected
    )


def test_replicates_only_vectors_near_cell_boundary():
    angles = np.radians([0, 44, 46, 90])
    primary_cells, replica_mask = assign_cells(
        np.column_stack([np.cos(angles), np.sin(angles)]), np.eye(2), 0.2
    )
    assert primary_cells.tolist() == [0, 0, 1, 1] and replica_mask.sum(
        axis=1
    ).tolist() == [0, 1, 0, 0]


def test_edge_case_vectors_are_unmatched_and_duplicates_match_each_other(spark):
    invalid_vectors = 2 * [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    unmatched = [(n, vector, 1) for n, vector in enumerate(invalid_vectors)]
    unmatched += [
        (20, [3.0, 4.0], None),
        (21, [3.0, 4.0], None),
        (22, [3.0, 4.0, 0.0], 1),
    ]
    unmatched += [(None, [3.0, 4.0], 1)]
    matched = 2 * [(30, [3.0, 4.0], 1)] + [
        (31, [3e300, 4e300], 1),
        (32, [3e-300, 4e-300], 1),
    ]
    vectors_df = table(
        spark, unmatched + matched, SCHEMA, "node", "vector", "digest", "kept"
    )
    expected = [(n, 0, n, True) for n, *_ in unmatched] + [
        (n, 3, 30, n == 30) for n, *_ in matched
    ]
    assert_same_rows(similar_vectors(vectors_df, label_column="label"), expected)


def test_cosine_threshold_is_inclusive_and_labels_are_optional(spark):
    vectors_df = table(spark, [(1, [3.0, 4.0], 1), (2, [4.0, 3.0], None)], SCHEMA)
    assert_same_rows(
        similar_vectors(vectors_df, threshold=0.96), [(1, 1, 1, True), (2, 1, 1, False)]
    )


def test_empty_input_returns_no_rows(spark):
    assert similar_vectors(table(spark, [], SCHEMA)).collect() == []
