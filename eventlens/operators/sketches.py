"""Approximate aggregations using Spark's built-in sketches, which have bounded memory usage."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.numbers import floor_to
from eventlens.operators.ranking import RANK
from eventlens.operators.windows import WINDOW_END, Sliding, sliding_aggregate

# A HyperLogLog sketch of this precision has a standard error of 1.2% and takes at most 8 KB.
_DISTINCT_PRECISION_BITS = 13

# A frequent-items sketch with n counters overcounts by at most this factor * total rows / n.
_ERROR_BOUND_FACTOR = 3.5

# Shard a stream's sketches so that no single task has to merge all the partial sketches.
_SHARDS = 64


def sliding_distinct_estimate(
    events: DataFrame, keys: Sequence[str], window: Sliding, member: str
) -> DataFrame:
    """Estimate the distinct count of ``member`` per key and window.

    Builds one sketch per slide interval, then merges the sketches within each window.

    Returns:
        Columns ``*keys, window_end_s, members, events``.
    """
    slide_sketches = events.groupBy(*keys, _slide_start(window)).agg(
        F.hll_sketch_agg(member, _DISTINCT_PRECISION_BITS).alias("sketch"),
        F.count("*").alias("events"),
    )
    estimate = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return sliding_aggregate(
        slide_sketches, keys, window, {"members": estimate, "events": F.sum("events")}
    )


def sliding_top_estimate(
    events: DataFrame, key: str, window: Sliding, ranks: int, max_error: float
) -> DataFrame:
    """Estimate the ``ranks`` most frequent keys per window. Keys must not be null.

    Returns:
        Columns ``window_end_s, rank_no, key, estimate, events``. The error of each estimate is at
        most ``max_error`` times the window's ``events``.
    """
    num_counters = max(ranks, _counters_for_error(max_error / 2))
    # A sketch only reports keys whose counts exceed its error bound. Keep one arbitrary key per
    # hash bucket as a fallback, to pad the ranking when a window reports too few.
    buckets = range(2 * ranks)
    key_bucket = F.pmod(F.hash(key), F.lit(len(buckets)))
    fallback_keys = F.array(
        *(F.min(F.when(F.col("_class") == i, F.col(key))) for i in buckets)
    )
    slide_sketches = (
        events.withColumn("_class", key_bucket)
        .groupBy(_slide_start(window))
        .agg(
            _accumulate_top_k(key, num_counters).alias("sketch"),
            F.count("*").alias("events"),
            fallback_keys.alias("spares"),
        )
    )
    merge_aggs = {
        "top": _merge_top_k("sketch", ranks, num_counters),
        "events": F.sum("events"),
        "spares": F.array(*(F.min(F.col("spares")[i]) for i in buckets)),
    }
    padding_keys = F.array_except(F.array_compact("spares"), F.col("top.item"))
    padding = F.transform(
        padding_keys, lambda x: F.struct(x.alias("item"), F.lit(1).alias("count"))
    )
    top_items = F.slice(F.concat("top", padding), 1, ranks)
    sorted_items = F.sort_array(
        F.transform(
            top_items,
            lambda x: F.struct((-x["count"]).alias("negated"), x["item"].alias("item")),
        )
    )
    return (
        sliding_aggregate(slide_sketches, [], window, merge_aggs)
        .select(
            WINDOW_END, "events", F.posexplode(sorted_items).alias("place", "entry")
        )
        .select(
            WINDOW_END,
            (F.col("place") + 1).alias(RANK),
            F.col("entry.item").alias(key),
            (-F.col("entry.negated")).alias("estimate"),
            "events",
        )
    )


def sketch_frequencies(df: DataFrame, key: str, min_support: float) -> DataFrame:
    """Aggregate a batch or streaming DataFrame into sharded sketches for :func:`frequent_keys`."""
    shard = F.pmod(F.spark_partition_id(), F.lit(_SHARDS))
    return (
        df.withColumn("shard", shard)
        .groupBy("shard")
        .agg(
            _accumulate_top_k(key, _counters_for_error(min_support / 4)).alias(
                "sketch"
            ),
            F.count("*").alias("events"),
        )
    )


def frequent_keys(sketches: DataFrame, key: str, min_support: float) -> DataFrame:
    """Return all keys that occur in at least a ``min_support`` fraction of the rows.

    The result may include false positives, but none with a frequency below ``min_support / 2``.

    Returns:
        Columns ``key, estimate, events``, where ``events`` is the exact total row count. The error
        of each estimate is at most ``min_support / 4`` times ``events``.
    """
    num_counters = _counters_for_error(min_support / 4)
    # Group by a constant: a global aggregate would also merge in tasks with no sketch, which fails.
    merged = sketches.groupBy(F.lit(True)).agg(
        _merge_top_k("sketch", num_counters, num_counters).alias("top"),
        F.sum("events").alias("events"),
    )
    counts = merged.select(F.inline("top").alias(key, "estimate"), "events")
    return counts.filter(F.col("estimate") / F.col("events") >= min_support * 3 / 4)


def _counters_for_error(max_error: float) -> int:
    return math.ceil(_ERROR_BOUND_FACTOR / max_error)


def _slide_start(window: Sliding) -> Column:
    """Floor the event time to the start of an interval that crosses no window boundary."""
    return floor_to(F.col("epoch_s"), math.gcd(window.size_s, window.slide_s)).alias(
        "epoch_s"
    )


def _accumulate_top_k(key: str, num_counters: int) -> Column:
    return F.call_function("approx_top_k_accumulate", F.col(key), F.lit(num_counters))


def _merge_top_k(sketch_col: str, limit: int, num_counters: int) -> Column:
    """Merge sketches and return the most frequent items as an array of ``item, count`` structs."""
    merged = F.call_function(
        "approx_top_k_combine", F.col(sketch_col), F.lit(num_counters)
    )
    return F.call_function("approx_top_k_estimate", merged, F.lit(limit))
