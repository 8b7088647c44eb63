"""Cluster duplicates by finding the connected components of the duplicate graph.

Duplicate clusters are dense and have a small diameter, so most of the work is partition-local.
Each task contracts the components in its bounded partition of edges, and the next iteration sees
only the remaining edges between contracted nodes. Edges are partitioned round-robin rather than by
endpoint, so even a node with a third of all edges causes no skew.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.files import ManagedDirectory
from eventlens.llm.batches import Columns, map_batches
from eventlens.llm.hyperminhash import mix64
from eventlens.session import materialize

EDGES_PER_TASK = 500_000


def min_reachable_nodes(
    num_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each node's minimum reachable node ID over the undirected ``left, right`` edges."""
    roots = np.arange(num_nodes)
    while (is_unmerged := roots[left] != roots[right]).any():
        left = left[is_unmerged]
        right = right[is_unmerged]
        endpoint_roots = roots[left], roots[right]
        np.minimum.at(roots, np.maximum(*endpoint_roots), np.minimum(*endpoint_roots))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots


def components(
    edges: DataFrame,
    scratch_dir: ManagedDirectory,
    links_per_task: int = EDGES_PER_TASK,
) -> DataFrame:
    """Label each ``node`` of ``source, target`` edges with its ``component`` (minimum node ID)."""
    mappings: list[DataFrame] = []
    while True:
        endpoints = F.least("source", "target"), F.greatest("source", "target")
        edges = (
            edges.select(*endpoints)
            .toDF("source", "target")
            .filter("source != target")
            .distinct()
        )
        edges = materialize(edges, scratch_dir)
        num_partitions = math.ceil(edges.count() / links_per_task)
        merged = _merge_within_partitions(
            edges.repartition(max(num_partitions, 1)), seed=len(mappings)
        )
        if num_partitions <= 1:
            break
        merged = merged.groupBy("node").agg(
            F.min_by("leader", "lot").alias("component")
        )
        mappings.append(materialize(merged, scratch_dir))
        edges = _relabel_nodes(
            _relabel_nodes(edges, "source", mappings[-1]), "target", mappings[-1]
        )

    labels = materialize(
        merged.select("node", F.col("least").alias("component")), scratch_dir
    )
    if not mappings:
        return labels
    for mapping in reversed(mappings):
        labels = materialize(_relabel_nodes(mapping, "component", labels), scratch_dir)
    min_ids = labels.groupBy("component").agg(F.min("node")).toDF("node", "component")
    return materialize(
        _relabel_nodes(labels, "component", materialize(min_ids, scratch_dir)),
        scratch_dir,
    )


def _merge_within_partitions(edges: DataFrame, seed: int) -> DataFrame:
    """Find each node's connected component within each partition.

    ``least`` is the component's minimum node ID, and ``leader`` is its node with the lowest random
    priority (``lot``). Reseeding the priorities in every iteration shrinks even a chain of
    ascending IDs by a constant factor.
    """

    def merge_partition(batch: pa.RecordBatch) -> Iterator[Columns]:
        nodes, endpoints = np.unique(
            [batch["source"], batch["target"]], return_inverse=True
        )
        roots = min_reachable_nodes(len(nodes), *endpoints.reshape(2, -1))
        priorities = mix64(mix64(nodes.view(np.uint64)) + np.uint64(seed)).view(
            np.int64
        )
        order = np.lexsort([priorities, roots])
        representatives = order[np.searchsorted(roots[order], roots)]
        yield nodes, nodes[roots], nodes[representatives], priorities[representatives]

    schema = "node long, least long, leader long, lot long"
    return map_batches(
        edges.withColumn("task", F.lit(0)), schema, merge_partition, whole_groups="task"
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    joined = df.join(labels.toDF(column, "label"), column, "left")
    return joined.withColumn(column, F.coalesce("label", column)).select(*df.columns)
