"""Sessionization of each key's events by inactivity gap."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.numbers import floor_to
from eventlens.operators.measures import Measure, to_agg_columns, maximum, minimum
from eventlens.operators.watermarks import EVENT_TIME, Watermark


def aggregate_sessions(
    events: DataFrame,
    keys: Sequence[str],
    gap_s: int,
    measures: Mapping[str, Measure],
    *,
    watermark: Watermark = Watermark(),
) -> DataFrame:
    """Aggregate batch or streaming events per session, as ``*keys, start_s, end_s, *measures``.

    An event starts a new session if it occurs ``gap_s`` or more after its key's previous event.
    """
    time_s = F.col("epoch_s")
    measures = {"start_s": minimum(time_s), "end_s": maximum(time_s), **measures}
    if events.isStreaming:
        # Spark merges adjacent sessions, so shorten the gap by 1 ms to split at exactly `gap_s`.
        session = F.session_window(EVENT_TIME, f"{1000 * gap_s - 1} milliseconds")
        sessions = watermark.apply(events, time_s).groupBy(session, *keys)
        return sessions.agg(*to_agg_columns(measures)).select(*keys, *measures)

    # Events in the same `gap_s` time bucket always share a session. Pre-aggregating reduces even a
    # skewed key to one row per bucket, whereas `session_window` would sort all of its events.
    partial_aggs = events.groupBy(*keys, floor_to(time_s, gap_s)).agg(
        *to_agg_columns(measures)
    )
    window = Window.partitionBy(*keys).orderBy("start_s")
    is_new_session = F.col("start_s") - F.lag("end_s").over(window) >= gap_s
    return (
        partial_aggs.withColumn("_follows_gap", is_new_session)
        .withColumn("_session", F.count_if("_follows_gap").over(window))
        .groupBy(*keys, "_session")
        .agg(
            *to_agg_columns(
                {name: measure.of_parts(name) for name, measure in measures.items()}
            )
        )
        .drop("_session")
    )
