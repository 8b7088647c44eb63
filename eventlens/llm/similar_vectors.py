"""Near-duplicate embedding detection using an exact range join on unit vectors.

Each vector is assigned to the cell of its nearest pivot (its home cell) and replicated to the cells
where the triangle inequality can't rule out a match, so cells can be joined independently without
missing a pair. Replication between any two cells is one-way, so no pair is counted twice.

Exact duplicates are collapsed before the join. Large cells are split into blocks, and each task
returns only match counts and spanning edges, so its input and output don't grow with cell size.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Mapping
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.files import ManagedDirectory
from eventlens.llm.batches import Columns, map_batches
from eventlens.llm.components import components, min_reachable_nodes
from eventlens.llm.linking import block_pairs
from eventlens.llm.ragged import run_starts
from eventlens.session import materialize, create_scratch_folder

# Added to every distance bound, so rounding errors can only cause extra replication.
_EPSILON = 1e-6
_ROWS_PER_PRODUCT = 256


def similar_vectors(
    df: DataFrame,
    *,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
    threshold: float = 0.98,
    cell_size: int = 1024,
    max_pivots: int = 1024,
) -> DataFrame:
    """Match all vectors whose cosine similarity, in double precision, is at least ``threshold``.

    Only vectors of the same dimension are compared. Null, empty and zero vectors, vectors with a
    null or non-finite element, and rows with a null id never match. Duplicate rows match each
    other, and rows with the same id share a connected component. Other columns are ignored. Empty
    input produces empty output.

    Args:
        id_column: Name of an integer id column.
        label_column: If set, only rows with the same non-null value in this column are compared.
        cell_size: Number of vectors per pivot within a label. The block size is twice this value.
        max_pivots: Maximum pivots per label, selected from a sample of four times as many vectors.
            Like ``cell_size``, this only affects performance, not the result.

    Returns:
        One row per input row, with ``vec_id``, ``n_links`` (number of other matching rows),
        ``component_id`` (minimum id in the connected component, null if the row's id is null) and
        ``kept`` (whether ``component_id`` equals the row's id).
    """
    if not 0 < threshold <= 1 or min(cell_size, max_pivots) < 1:
        raise ValueError("Sizes must be positive, and the threshold between 0 and 1.")
    vectors = _with_space_and_digest(df, id_column, vector_column, label_column)
    with create_scratch_folder(df.sparkSession, "similar-vectors") as folder:
        valid_vectors = vectors.where(F.col("digest").isNotNull())
        points = valid_vectors.groupBy("digest", "space", "vector")
        points = points.agg(F.min("node").alias("node"), F.count("*").alias("copies"))
        points = materialize(points, folder)

        assignments = _build_cell_assignments(
            points, _select_pivots(points, max_pivots), threshold, cell_size, folder
        )
        matches = materialize(
            _join_cells(assignments, points, threshold, 2 * cell_size, folder), folder
        )

        duplicate_edges = valid_vectors.select("digest", "node").join(
            points.select("digest", "node"), "digest"
        )
        clusters = components(
            matches.select("source", "target").union(duplicate_edges.drop("digest")),
            folder,
        )
        duplicate_counts = points.select("digest", F.col("copies") - 1)
        counts = matches.select("digest", "links").union(duplicate_counts)
        counts = materialize(
            counts.groupBy("digest").agg(F.sum("links").alias("links")), folder
        )

        component = F.coalesce("component", "node")
        result = vectors.join(counts, "digest", "left").join(clusters, "node", "left")
        result = result.select(
            F.col("node").alias("vec_id"),
            F.zeroifnull("links").alias("n_links"),
            component.alias("component_id"),
            component.eqNullSafe(F.col("node")).alias("kept"),
        )
        return materialize(result)


def assign_cells(
    unit_vectors: np.ndarray, pivots: np.ndarray, radius: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each unit vector's home cell and a mask of the cells it is replicated to.

    If x with nearest pivot p matches y with nearest pivot q, then d(x, q) <= d(y, q) + r <=
    d(y, p) + r <= d(x, p) + 2r. The segment from x to y also crosses the bisecting hyperplane of
    p and q, so x lies within r of that hyperplane.
    """
    sq_dists, pivot_sq_dists = (
        np.maximum(2 - 2 * x @ pivots.T, 0) for x in (unit_vectors, pivots)
    )
    home = sq_dists.argmin(axis=1)
    min_sq_dist = sq_dists.min(axis=1, keepdims=True)
    is_near_pivot = np.sqrt(sq_dists) <= np.sqrt(min_sq_dist) + 2 * radius + _EPSILON
    is_near_plane = (
        sq_dists - min_sq_dist <= 2 * radius * np.sqrt(pivot_sq_dists)[home] + _EPSILON
    )
    # Alternate the replication direction to balance replicas across cells.
    offset = np.arange(len(pivots)) - home[:, None]
    is_replication_target = np.where(offset % 2, offset > 0, offset < 0)
    return home, is_near_pivot & is_near_plane & is_replication_target


def _with_space_and_digest(
    df: DataFrame, id_column: str, vector_column: str, label_column: str | None
) -> DataFrame:
    """Add ``space``, a blocking key on label and dimension, and a ``digest`` for valid rows."""
    label = F.col(label_column).cast("string") if label_column else F.lit("")
    df = df.select(F.col(id_column).cast("long"), vector_column, label)
    df = df.toDF("node", "vector", "label")
    is_finite = F.forall("vector", lambda x: F.abs(x) < math.inf)
    is_valid = is_finite & F.exists("vector", lambda x: x != 0)
    is_valid &= F.col("node").isNotNull() & F.col("label").isNotNull()
    hashes = (
        F.xxhash64(F.lit(name), "label", "vector").alias(name)
        for name in ("high", "low")
    )
    space = F.xxhash64("label", F.size("vector"))
    return df.withColumns(
        {"space": space, "digest": F.when(is_valid, F.struct(*hashes))}
    )


def _select_pivots(points: DataFrame, max_pivots: int) -> dict[int, np.ndarray]:
    """Select pivots per dimension by farthest-point sampling, so any prefix is well spread."""
    sample = (
        points.orderBy("digest")
        .limit(4 * max_pivots)
        .toArrow()["vector"]
        .combine_chunks()
    )
    dimensions = sample.value_lengths().to_numpy()
    pivots = {}
    for dimension in np.unique(dimensions).tolist():
        unit_vectors = _normalize_rows(
            _to_scaled_matrix(sample.filter(dimensions == dimension))
        )
        selected = []
        max_sim = np.full(len(unit_vectors), -np.inf)
        for _ in range(min(max_pivots, len(unit_vectors))):
            selected.append(max_sim.argmin())
            max_sim = np.maximum(
                max_sim, np.einsum("ij,j", unit_vectors, unit_vectors[selected[-1]])
            )
        pivots[dimension] = unit_vectors[selected]
    return pivots


def _build_cell_assignments(
    points: DataFrame,
    pivots: Mapping[int, np.ndarray],
    threshold: float,
    cell_size: int,
    folder: ManagedDirectory,
) -> DataFrame:
    """Return a ``digest, cell, is_home`` row for each cell a vector is assigned to."""
    radius = math.sqrt(2 - 2 * threshold)

    def assign_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        groups = (
            batch.select(["dimension", "cells"])
            .to_pandas()
            .groupby(["dimension", "cells"])
        )
        for (dimension, n_cells), indices in groups.indices.items():
            # Fall back to a single cell for rare dimensions missing from the sample.
            group_pivots = pivots.get(dimension, np.eye(1, dimension))[:n_cells]
            for chunk in np.array_split(
                indices, math.ceil(len(indices) * len(group_pivots) / 2**20)
            ):
                unit_vectors = _normalize_rows(
                    _to_scaled_matrix(batch["vector"].take(chunk))
                )
                home, is_assigned = assign_cells(unit_vectors, group_pivots, radius)
                is_assigned[np.arange(len(chunk)), home] = True
                row, pivot = np.nonzero(is_assigned)
                keys = (batch[name].take(chunk[row]) for name in ("digest", "space"))
                yield *keys, pivot, pivot == home[row]

    cell_counts = points.groupBy("space").agg(
        F.ceil(F.count("*") / cell_size).alias("cells")
    )
    joined = points.join(materialize(cell_counts, folder), "space")
    joined = joined.select(
        "digest", "space", "vector", "cells", F.size("vector").alias("dimension")
    )
    schema = (
        "digest struct<high: long, low: long>, space long, pivot int, is_home boolean"
    )
    assignments = map_batches(joined, schema, assign_batch)
    cell = F.xxhash64("space", "pivot").alias("cell")
    return materialize(assignments.select("digest", cell, "is_home"), folder)


def _join_cells(
    assignments: DataFrame,
    points: DataFrame,
    threshold: float,
    block_size: int,
    folder: ManagedDirectory,
) -> DataFrame:
    """Return a match count (``links``) and spanning edge per matched vector in each block pair."""

    def join_tiles(batch: pa.RecordBatch) -> Iterator[Columns]:
        for start, end in pairwise([*run_starts(batch["tile"].to_numpy()), len(batch)]):
            tile = batch.slice(start, end - start)
            counts, roots = _join_block_pair(tile, threshold)
            matched = np.flatnonzero(counts)
            nodes = tile["node"].to_numpy()
            yield tile["digest"].take(matched), counts[matched], nodes[matched], nodes[
                roots[matched]
            ]

    is_home = F.col("is_home")
    home_blocks = F.col("home_blocks")
    replica_blocks = F.col("visitor_blocks")
    block_counts = assignments.groupBy("cell").agg(
        F.ceil(F.count_if(is_home) / block_size).alias("home_blocks"),
        F.ceil(F.count_if(~is_home) / block_size).alias("visitor_blocks"),
    )
    row_hash = F.col("digest.low")
    block = F.when(is_home, F.pmod(row_hash, home_blocks)).otherwise(
        home_blocks + F.pmod(row_hash, replica_blocks)
    )
    tiled = assignments.join(
        materialize(block_counts.where(home_blocks > 0), folder), "cell"
    )
    tiled = tiled.select(
        "*", F.inline(block_pairs(block, home_blocks, home_blocks + replica_blocks))
    ).select(
        "digest",
        F.xxhash64("cell", "low", "high").alias("tile"),
        (block == F.col("low")).alias("is_left"),
        (block == F.col("high")).alias("is_right"),
    )
    tiled = tiled.join(points.drop("space"), "digest").repartition("tile")
    schema = (
        "digest struct<high: long, low: long>, links long, source long, target long"
    )
    return map_batches(
        tiled.sortWithinPartitions("tile"), schema, join_tiles, whole_groups="tile"
    )


def _join_block_pair(
    tile: pa.RecordBatch, threshold: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's matching row count and its component's lowest index within a tile."""
    vectors = _to_scaled_matrix(tile["vector"])
    copies = tile["copies"].to_numpy()
    is_left = np.asarray(tile["is_left"])
    right = np.flatnonzero(tile["is_right"])
    norms = np.linalg.norm(vectors, axis=1)
    left = np.flatnonzero(is_left)
    right_matrix = vectors[right].T
    counts = np.zeros(len(tile))
    roots = np.arange(len(tile))
    for start in range(0, len(left), _ROWS_PER_PRODUCT):
        chunk = left[start : start + _ROWS_PER_PRODUCT]
        is_match = (
            vectors[chunk] @ right_matrix / np.outer(norms[chunk], norms[right])
            >= threshold
        )
        # When a block is self-joined, drop mirrored pairs and self-matches.
        row, column = np.nonzero(
            is_match & ~(is_left[right] & (right <= chunk[:, None]))
        )
        sources, targets = chunk[row], right[column]
        counts += np.bincount(sources, copies[targets], len(tile))
        counts += np.bincount(targets, copies[sources], len(tile))
        roots = min_reachable_nodes(len(tile), roots[sources], roots[targets])[roots]
    return counts.astype(np.int64), roots


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Convert vectors to float64 rows. Power-of-two scaling is exact and keeps squares in range."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])


def _normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)
