"""Interval joins and filters that match events by key and time range."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.numbers import floor_to
from eventlens.operators.histories import Histories, running_max, running_sum
from eventlens.session import get_task_count

_SALTS_PER_TASK = 4


def filter_after_triggers(
    events: DataFrame, triggers: DataFrame, keys: Sequence[str], within_s: int
) -> DataFrame:
    """Keep events that occur at, or less than ``within_s`` after, a trigger with the same key.

    Both inputs need the keys, ``epoch_s`` and ``seq``. They are unioned into one timeline per key,
    so the cost scales with the total row count rather than the number of pairs.

    Returns:
        The matching events, with the match count in ``triggers`` and the latest match in the
        ``trigger`` struct.
    """
    time_s = F.col("epoch_s")
    event_fields = [name for name in events.columns if name not in keys]
    trigger = F.struct(*(name for name in triggers.columns if name not in keys))

    def build_boundary(boundary_s: Column, delta: int, started_by: Column) -> Column:
        return F.struct(
            boundary_s.alias("epoch_s"),
            F.lit(delta).alias("change"),
            started_by.alias("started_by"),
        )

    boundaries = F.array(
        build_boundary(time_s, 1, trigger),
        build_boundary(time_s + within_s, -1, F.lit(None)),
    )
    boundary_rows = triggers.select(
        *keys, "seq", F.lit(False).alias("is_event"), F.inline(boundaries)
    )
    event_rows = events.select(
        *keys,
        "seq",
        F.lit(True).alias("is_event"),
        time_s,
        F.struct(*event_fields).alias("event"),
    )
    timeline = boundary_rows.unionByName(event_rows, allowMissingColumns=True)

    interval_start = F.when(
        F.col("change") > 0, F.struct("epoch_s", "seq", "started_by")
    )
    histories = Histories.of(
        timeline, keys, ["epoch_s", "is_event", "seq"]
    ).with_earlier(
        triggers=running_sum(F.col("change")), latest=running_max(interval_start)
    )
    return histories.rows.filter(F.col("is_event") & (F.col("triggers") > 0)).select(
        *keys, "event.*", "triggers", F.col("latest.started_by").alias("trigger")
    )


def interval_join(
    events: DataFrame,
    keys: Sequence[str],
    is_start: Column,
    is_follower: Column,
    within_s: int,
    *,
    pairs_per_task: int = 1_000_000,
) -> DataFrame:
    """Left-join each start event to every follower at, or less than ``within_s`` after, its time.

    The join key includes a time bucket to avoid comparing events that are far apart. Buckets with
    more than ``pairs_per_task`` pairs are salted: their start events are distributed across as many
    salts as needed, and only their followers are replicated to each salt.

    Returns:
        ``*keys, start, follower``. An unmatched start event appears once, with a null follower.
    """
    time_s = F.col("epoch_s")
    bucket_s = 2 * within_s
    join_keys = [*keys, "bucket"]
    event = F.struct(*(name for name in events.columns if name not in keys))
    event_bucket = floor_to(time_s, bucket_s)
    candidate_buckets = F.sequence(
        floor_to(time_s - within_s + 1, bucket_s), event_bucket, F.lit(bucket_s)
    )
    left = events.filter(is_start).select(
        *keys, event_bucket.alias("bucket"), event.alias("start")
    )
    right = events.filter(is_follower)
    right = right.select(
        *keys, F.explode(candidate_buckets).alias("bucket"), event.alias("follower")
    )

    skewed_cells = _find_skewed_cells(left, right, join_keys, pairs_per_task)
    num_salts = F.coalesce("salts", F.lit(1))
    left = left.join(skewed_cells, join_keys, "left").withColumn(
        "salt", F.pmod(F.xxhash64("start"), num_salts)
    )
    right = right.join(skewed_cells, join_keys, "left")
    right = right.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))

    key_conditions = (
        F.col(f"l.{name}") == F.col(f"r.{name}") for name in (*join_keys, "salt")
    )
    delay_s = F.col("follower.epoch_s") - F.col("start.epoch_s")
    join_condition = reduce(and_, key_conditions, (delay_s >= 0) & (delay_s < within_s))
    # Force a sort-merge join: size estimates miss replicated rows, and a broadcast defeats salting.
    pairs = left.alias("l").join(right.hint("merge").alias("r"), join_condition, "left")
    return pairs.select(*(f"l.{name}" for name in keys), "start", "follower")


def _find_skewed_cells(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str], pairs_per_task: int
) -> DataFrame:
    """Return the salt count, ``salts``, for the most skewed (key, bucket) cells.

    Every other cell has less than one task's share of all pairs.
    """
    combined = left.select(*join_keys, F.lit(True).alias("is_start"))
    combined = combined.union(right.select(*join_keys, F.lit(False)))
    num_starts = F.count_if("is_start")
    num_followers = F.count_if(~F.col("is_start"))
    max_salts = _SALTS_PER_TASK * get_task_count(left.sparkSession)
    load = num_starts / pairs_per_task * F.greatest(num_followers, F.lit(1))
    num_salts = F.least(F.ceil(load), num_starts, F.lit(max_salts))
    cells = combined.groupBy(*join_keys).agg(
        load.alias("load"), num_salts.alias("salts")
    )
    return F.broadcast(
        cells.filter("salts > 1").orderBy(F.desc("load"), *join_keys).limit(max_salts)
    )
