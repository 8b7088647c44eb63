"""Range-encoded offset sets per topic partition, whose size scales with gaps rather than records.

A set is stored as range edges, ``topic, partition_no, record_offset, change``: +1 at the first
offset of a range and -1 just after the last. The shared edges of adjacent ranges cancel out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.histories import Histories, running_sum

PARTITION_KEY = ("topic", "partition_no")
RECORD_KEY = (*PARTITION_KEY, "record_offset")


def add_offsets(records: DataFrame, edges: DataFrame | None = None) -> DataFrame:
    """Add the offsets of ``records`` to a set. They must be distinct and not already in the set."""
    new_edges = _ranges_to_edges(
        records, F.col("record_offset"), F.col("record_offset")
    )
    all_edges = new_edges if edges is None else new_edges.unionByName(edges)
    return (
        all_edges.groupBy(*RECORD_KEY)
        .agg(F.sum("change").alias("change"))
        .filter(F.col("change") != 0)
    )


def offsets_up_to_latest(records: DataFrame) -> DataFrame:
    """Return the set of all offsets up to each partition's latest, including missing offsets."""
    ranges = records.groupBy(*PARTITION_KEY).agg(
        F.min("record_offset").alias("first"), F.max("record_offset").alias("last")
    )
    return _ranges_to_edges(ranges, F.least("first", F.lit(0)), F.col("last"))


def filter_unseen_records(records: DataFrame, edges: DataFrame) -> DataFrame:
    """Keep records whose offset is not in the set. ``records`` must be distinct."""
    timeline = records.unionByName(edges, allowMissingColumns=True)
    timeline = timeline.withColumn("is_record", F.col("change").isNull())
    histories = Histories.of(timeline, PARTITION_KEY, ["record_offset", "is_record"])
    df = histories.with_earlier(depth=running_sum(F.col("change"))).rows
    return df.filter(F.col("is_record") & (F.zeroifnull("depth") == 0)).select(
        *records.columns
    )


def audit_offsets(records: DataFrame) -> DataFrame:
    """Report each partition's offset gaps, duplicate deliveries and next offset to consume."""
    offset = F.col("record_offset")
    delivery_counts = records.groupBy(*RECORD_KEY).agg(F.count("*").alias("deliveries"))
    histories = Histories.of(delivery_counts, PARTITION_KEY, ["record_offset"])
    gap = F.coalesce(offset - F.col("previous") - 1, F.lit(0))
    return (
        histories.with_previous({"previous": offset})
        .rows.groupBy(*PARTITION_KEY)
        .agg(
            F.min(offset).alias("first_offset"),
            (F.max(offset) + 1).alias("next_offset"),
            F.count("*").alias("records"),
            F.sum(F.col("deliveries") - 1).alias("redelivered"),
            F.sum(gap).alias("missing"),
            F.count_if(gap > 0).alias("gaps"),
            F.max(gap).alias("longest_gap"),
        )
    )


def _ranges_to_edges(
    ranges: DataFrame, first_offset: Column, last_offset: Column
) -> DataFrame:
    deltas = F.create_map(first_offset, F.lit(1), last_offset + 1, F.lit(-1))
    return ranges.select(
        *PARTITION_KEY, F.explode(deltas).alias("record_offset", "change")
    )
