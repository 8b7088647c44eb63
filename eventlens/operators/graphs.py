"""Connected components and PageRank for graphs stored as ``source, target`` edge lists.

Both algorithms are iterative. They truncate lineage by checkpointing to the shared scratch folder,
which also gives Spark accurate size statistics for planning subsequent joins.

Edges of hubs (high-degree nodes) are only aggregated or joined to a checkpointed table. Adaptive
query execution needs this to split a skewed join: it skips joins where one side is an
unmaterialized aggregate.
"""

from __future__ import annotations

import math
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.files import ManagedDirectory
from eventlens.session import cached, materialize, create_scratch_folder, get_task_count

_STEPS_PER_CHECKPOINT = 8
_MIN_TOLERANCE = 1e-12


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node, component`` for every node that has an edge to another node.

    Each iteration merges every node into the node with the smallest hash within two hops. Reseeding
    the hash per iteration shrinks the graph by a constant factor regardless of topology, so even
    long chains converge quickly
    (Łącki et al., "Connected components at scale via local contractions", 2018).

    Each component is identified by one of its nodes.
    """
    with create_scratch_folder(edges.sparkSession, "components") as folder:
        merges = []
        edges = materialize(_to_undirected(edges), folder)
        while not (merges and edges.isEmpty()):
            merges.append(_find_merge_targets(edges, len(merges), folder))
            for endpoint in ("source", "target"):
                edges = _relabel_nodes(edges, endpoint, merges[-1])
            edges = materialize(_to_undirected(edges), folder)
        labels = merges.pop()
        while merges:
            labels = _relabel_nodes(merges.pop(), "component", labels)
        return materialize(labels)


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    *,
    damping: float = 0.85,
    tolerance: float = 1e-9,
    edges_per_task: int = 100_000,
) -> DataFrame:
    """Add a PageRank ``score`` to ``nodes``: a random walk's stationary probability at ``node``.

    With probability ``damping`` the walk follows an outgoing edge, chosen in proportion to its
    ``weight``. Otherwise, and always from a dangling node, it teleports to a random node.

    Args:
        tolerance: Maximum relative error of a score compared with its converged value.
        edges_per_task: Nodes with more outgoing edges have them split into chunks of about this
            size.
    """
    if not 0 < damping < 1:
        raise ValueError(f"The damping must lie between 0 and 1, got {damping}.")
    if tolerance < _MIN_TOLERANCE:
        raise ValueError(f"Doubles may never settle within {tolerance}.")
    degrees = edges.groupBy(F.col("source").alias("node")).agg(
        F.sum("weight").alias("out_weight"),
        F.ceil(F.count("*") / edges_per_task).alias("chunks"),
    )
    indexed_nodes = nodes.join(degrees, "node", "left").fillna(1, ["chunks"])
    indexed_nodes = materialize(
        indexed_nodes.withColumn("id", F.monotonically_increasing_id())
    )

    # Scores are in units of per-node teleport mass, and are normalized to sum to 1 only at the end.
    score = F.col("score")
    scores = indexed_nodes.select(
        "id", "chunks", "out_weight", F.lit(1.0).alias("score")
    )
    teleport_expr = F.avg(
        F.when(F.col("out_weight").isNull(), score).otherwise((1 - damping) * score)
    )
    teleport_mass, has_hubs = scores.agg(teleport_expr, F.max("chunks") > 1).first()
    if teleport_mass is None:
        return nodes.withColumn("score", F.lit(0.0))

    with create_scratch_folder(
        nodes.sparkSession, "page-rank"
    ) as folder, ExitStack() as stack:
        # Every iteration joins the transitions, so partition and sort them by the join keys once.
        join_keys = ["id", "chunk"] if has_hubs else ["id"]
        transitions = materialize(
            _build_transition_edges(indexed_nodes, edges, damping), folder
        )
        transitions = transitions.repartition(
            get_task_count(nodes.sparkSession), *join_keys
        ).sortWithinPartitions(*join_keys)
        transitions = stack.enter_context(cached(transitions))
        # Deltas decay at about this rate or faster per checkpoint, bounding the remaining error.
        decay, delta = damping**_STEPS_PER_CHECKPOINT, math.inf
        while delta * decay / (1 - decay) > tolerance:
            # The teleport mass is recomputed once per checkpoint and converges with the scores.
            scores = scores.withColumn("score", score / teleport_mass)
            previous_scores = scores.select("id", "out_weight", score.alias("before"))
            new_scores = _propagate_scores(
                scores, transitions, has_hubs, _STEPS_PER_CHECKPOINT
            )
            scores = materialize(new_scores.join(previous_scores, "id"), folder)
            delta_expr = F.max(F.abs(1 - F.col("before") / score))
            teleport_mass, delta, total = scores.agg(
                teleport_expr, delta_expr, F.sum(score)
            ).first()
        normalized = scores.select("id", (score / total).alias("score"))
        return materialize(
            indexed_nodes.join(normalized, "id").select(*nodes.columns, score)
        )


def _to_undirected(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction and drop self-loops."""
    source = F.least("source", "target")
    target = F.greatest("source", "target")
    canonical_edges = edges.select(source.alias("source"), target.alias("target"))
    return canonical_edges.filter(F.col("source") != F.col("target")).distinct()


def _find_merge_targets(
    edges: DataFrame, seed: int, folder: ManagedDirectory
) -> DataFrame:
    """Map each node to the node with the smallest hash within two hops, as ``component``."""
    neighbours = edges.toDF("node", "other").union(edges.select("target", "source"))
    min_by_hash = F.min_by("component", F.xxhash64(F.lit(seed), "component")).alias(
        "component"
    )
    one_hop = neighbours.select(
        "node", F.explode(F.array("node", "other")).alias("component")
    )
    one_hop = materialize(
        one_hop.groupBy(F.col("node").alias("other")).agg(min_by_hash), folder
    )
    # Edges are symmetric, so the neighbours' one-hop minimums already cover the node's own.
    return materialize(
        neighbours.join(one_hop, "other").groupBy("node").agg(min_by_hash), folder
    )


def _relabel_nodes(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its component from ``labels``, if it has one."""
    mapping = labels.select(
        F.col("node").alias(column), F.col("component").alias("_label")
    )
    joined = df.join(mapping, column, "left")
    return joined.withColumn(column, F.coalesce("_label", column)).select(*df.columns)


def _build_transition_edges(
    indexed_nodes: DataFrame, edges: DataFrame, damping: float
) -> DataFrame:
    """Return edges between numeric node ids, with the damped transition probability as ``share``.

    Every node also gets a zero-weight self-loop so that it isn't dropped during propagation.
    """
    sources = indexed_nodes.select(
        F.col("node").alias("source"), "id", "chunks", "out_weight"
    )
    target_columns = [
        F.col("id").alias("target_id"),
        F.col("chunks").alias("target_chunks"),
    ]
    targets = indexed_nodes.select(F.col("node").alias("target"), *target_columns)
    chunk = 1 + F.pmod(F.xxhash64("target_id"), "chunks")
    prob = damping * F.col("weight") / F.col("out_weight")
    return (
        edges.join(sources, "source")
        .join(targets, "target")
        .select(
            "id",
            chunk.alias("chunk"),
            "target_id",
            "target_chunks",
            prob.alias("share"),
        )
        .union(indexed_nodes.select("id", F.lit(1), *target_columns, F.lit(0.0)))
    )


def _propagate_scores(
    scores: DataFrame, transitions: DataFrame, has_hubs: bool, steps: int
) -> DataFrame:
    """Propagate scores along edges. Replicating them to a hub's chunks costs a second shuffle."""
    chunk = F.expr("explode(sequence(1, chunks))")
    target = F.col("target_id").alias("id")
    aggs = [
        F.expr("max(target_chunks) AS chunks"),
        F.expr("1 + sum(score * share) AS score"),
    ]
    for _ in range(steps):
        if has_hubs:
            contributions = transitions.join(
                scores.withColumn("chunk", chunk), ["id", "chunk"]
            )
        else:
            contributions = transitions.join(scores, "id")
        scores = contributions.groupBy(target).agg(*aggs)
    return scores
