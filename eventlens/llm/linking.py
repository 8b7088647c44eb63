"""Link similar members within groups of any size, without enumerating all pairs.

Each task traverses the similarity graph and records only the edge that first reaches each member.
This spanning forest preserves connectivity, and near duplicates take one comparison per member.

A group larger than one block is split into several blocks that share a few anchor members. The
members that reach the most popular anchor form the core component and are already connected. The
remaining members (outliers) are then compared with all others, one block pair at a time, so group
size is not capped and no connection is lost. That step is quadratic in the number of outliers, so
groups with many of them are first pruned of members that provably have no match.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.files import ManagedDirectory
from eventlens.llm.batches import Columns, map_batches
from eventlens.llm.ragged import run_starts
from eventlens.session import materialize

Compare = Callable[[np.ndarray, np.ndarray], np.ndarray]

_ANCHORS = 8
# Up to this many outlier blocks, comparing block pairs directly is cheaper than pruning first.
_FEW_OUTLIER_BLOCKS = 8


def link_similar(
    members: DataFrame,
    payloads: DataFrame,
    make_comparator: Callable[[pa.RecordBatch], Compare],
    prune: Callable[[DataFrame], DataFrame],
    *,
    block_weight: float,
    folder: ManagedDirectory,
) -> DataFrame:
    """Return ``source, target`` edges that form a path between any two similar members of a group.

    Args:
        members: Rows of ``group, node, weight``.
        payloads: ``node`` and the columns used to compare it.
        make_comparator: Takes a batch of payloads with their ``cell`` and returns a function that
            tests pairs of its rows for similarity.
        prune: Filters members. It must keep every member that has a match within its group.
        block_weight: Approximate total weight of the members in a block.
    """
    totals = members.groupBy("group").agg(
        F.count("*").alias("size"), F.sum("weight").alias("load")
    )
    totals = materialize(totals.filter(F.col("size") > 1), folder)
    num_blocks = F.ceil(F.col("load") / block_weight)
    is_anchor = (num_blocks > 1) & (_hash_bucket("anchor", F.col("size")) < _ANCHORS)
    primary_block = _hash_bucket("block", num_blocks)
    block_ids = F.when(is_anchor, F.sequence(F.lit(0), num_blocks - 1)).otherwise(
        F.array(primary_block)
    )
    assignments = members.join(totals, "group").withColumn(
        "block", F.explode(block_ids)
    )
    assignments = assignments.select(
        *members.columns,
        F.xxhash64("group", "block").alias("cell"),
        is_anchor.alias("goes_first"),
        F.lit(False).alias("is_reached"),
        ((num_blocks > 1) & (F.col("block") == primary_block)).alias("is_split"),
    )
    forests = materialize(
        _build_cell_forests(assignments, payloads, make_comparator), folder
    )

    split = forests.filter("is_split")
    if not split.isEmpty():
        cores = materialize(_find_core_components(split, block_weight), folder)
        skewed_groups = cores.filter(F.col("stray_blocks") > _FEW_OUTLIER_BLOCKS)
        if not skewed_groups.isEmpty():
            regular, skewed = (
                split.join(skewed_groups, "group", how)
                for how in ("left_anti", "left_semi")
            )
            split = materialize(regular.unionByName(prune(skewed)), folder)
            cores = materialize(_find_core_components(split, block_weight), folder)
        forests = forests.union(
            _build_cell_forests(
                _stray_meetings(split, cores), payloads, make_comparator
            )
        )
    return (
        forests.filter("node != parent")
        .select("node", "parent")
        .toDF("source", "target")
    )


def block_pairs(
    block: Column, num_leading_blocks: Column, num_blocks: Column
) -> Column:
    """Return a block's ``low, high`` pairs when each leading block is paired with every block."""
    num_partners = F.when(block < num_leading_blocks, num_blocks).otherwise(
        num_leading_blocks
    )

    def make_pair(partner: Column) -> Column:
        low = F.least(block, partner)
        high = F.greatest(block, partner)
        return F.struct(low.alias("low"), high.alias("high"))

    return F.transform(F.sequence(F.lit(0), num_partners - 1), make_pair)


def spanning_forest(
    cells: np.ndarray, is_reached: np.ndarray, are_similar: Compare
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's parent and root in a spanning forest of its cell's similarity graph.

    All cells are processed together. Each step compares a cell's first reached row, or its first row
    if there is none, with its unreached rows. Initially reached rows aren't compared to each other.
    """
    parent, root, pending = (np.arange(len(cells)) for _ in range(3))
    is_reached = is_reached.copy()
    while count := len(pending):
        starts = run_starts(cells[pending])
        sizes = np.diff(starts, append=count)
        probe_indices = (
            np.minimum.reduceat(np.arange(count) + count * ~is_reached[pending], starts)
            % count
        )
        probes = np.repeat(pending[probe_indices], sizes)
        is_reached[probes] = True
        left = probes[~is_reached[pending]]
        right = pending[~is_reached[pending]]
        is_match = are_similar(left, right)
        left, right = left[is_match], right[is_match]
        parent[right], root[right], is_reached[right] = left, root[left], True
        has_unreached = np.repeat(
            np.logical_or.reduceat(~is_reached[pending], starts), sizes
        )
        pending = pending[has_unreached & (pending != probes)]
    return parent, root


def _find_core_components(split: DataFrame, block_weight: float) -> DataFrame:
    """Return the core root and the outlier and core block counts per split group with outliers."""
    trees = split.groupBy("group", "root").agg(F.sum("weight").alias("load"))
    cores = trees.groupBy("group").agg(
        F.max(F.struct("load", "root")).root.alias("core"),
        F.ceil((F.sum("load") - F.max("load")) / block_weight).alias("stray_blocks"),
        F.ceil(F.max("load") / block_weight).alias("core_blocks"),
    )
    return cores.filter("stray_blocks > 0")


def _stray_meetings(split: DataFrame, cores: DataFrame) -> DataFrame:
    """Assign members of split groups to one cell per block pair that includes an outlier block."""
    outlier_blocks = F.col("stray_blocks")
    core_blocks = F.col("core_blocks")
    in_core = F.expr("root = core")
    block = F.when(
        in_core, outlier_blocks + _hash_bucket("tile", core_blocks)
    ).otherwise(_hash_bucket("tile", outlier_blocks))
    assignments = split.join(cores, "group").select(
        "*", F.inline(block_pairs(block, outlier_blocks, outlier_blocks + core_blocks))
    )
    # Skip self-pairs: every block is paired with another, and traversal also compares within blocks.
    return assignments.filter("low != high").select(
        "group",
        "node",
        "weight",
        F.xxhash64("group", "low", "high").alias("cell"),
        in_core.alias("goes_first"),
        in_core.alias("is_reached"),
        F.lit(False).alias("is_split"),
    )


def _build_cell_forests(
    assignments: DataFrame,
    payloads: DataFrame,
    make_comparator: Callable[[pa.RecordBatch], Compare],
) -> DataFrame:
    def build_forest(batch: pa.RecordBatch) -> Iterator[Columns]:
        cells = batch["cell"].to_numpy()
        is_reached = np.asarray(batch["is_reached"])
        parent, root = spanning_forest(cells, is_reached, make_comparator(batch))
        passthrough = (batch[name] for name in ("group", "node", "weight", "is_split"))
        yield *passthrough, batch["node"].take(parent), batch["node"].take(root)

    rows = assignments.join(payloads, "node").repartition("cell")
    rows = rows.sortWithinPartitions("cell", F.desc("goes_first"), "node")
    schema = (
        "group long, node long, weight long, is_split boolean, parent long, root long"
    )
    return map_batches(rows, schema, build_forest, whole_groups="cell").filter(
        "is_split OR node != parent"
    )


def _hash_bucket(salt: str, choices: Column) -> Column:
    return F.pmod(F.xxhash64(F.lit(salt), "group", "node"), choices)
