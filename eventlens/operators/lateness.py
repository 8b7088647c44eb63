"""Per-row late event detection in arrival order.

Spark advances its watermark once per micro-batch, so the rows it drops depend on batch boundaries.
This module compares each row with exactly those that have a smaller ``seq``, which is deterministic.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.histories import Histories, running_max
from eventlens.operators.windows import FIRST_END, LAST_END, Sliding


def with_lag(
    events: DataFrame, feed_keys: Sequence[str] = (), *, latest_s: int | None = None
) -> DataFrame:
    """Add ``lag_s``: how far ``epoch_s`` is behind the maximum event time so far, 0 if in order.

    Args:
        feed_keys: Columns that identify separate feeds, each with its own arrival order.
        latest_s: The maximum event time among rows that arrived before all of ``events``.
    """
    time_s = F.col("epoch_s")
    df = (
        Histories.of(events, feed_keys, ["seq"])
        .with_earlier(_latest_s=running_max(time_s))
        .rows
    )
    max_time_s = F.greatest("_latest_s", time_s, F.lit(latest_s).cast("bigint"))
    return df.withColumn("lag_s", max_time_s - time_s).drop("_latest_s")


def with_open_window_span(
    events_with_lag: DataFrame, window: Sliding, delay_s: int
) -> DataFrame:
    """Add the span of each row's windows that were open on arrival, and ``windows_missed``.

    A window closes once the maximum event time is ``delay_s`` past its end. If a row missed all of
    its windows, the span's first window end is greater than its last.
    """
    time_s = F.col("epoch_s")
    first_end = window.first_end(time_s)
    last_end = window.last_end(time_s)
    first_open_end = F.greatest(
        first_end, window.first_end(time_s + F.col("lag_s") - delay_s)
    )
    num_missed = (
        F.least(first_open_end, last_end + window.slide_s) - first_end
    ) / window.slide_s
    return events_with_lag.withColumns(
        {
            FIRST_END: first_open_end,
            LAST_END: last_end,
            "windows_missed": num_missed.cast("int"),
        }
    )


def drop_late_events(
    events_with_lag: DataFrame, window: Sliding, delay_s: int
) -> DataFrame:
    """Keep rows that arrived in time for at least one window, and add the span of those windows."""
    return with_open_window_span(events_with_lag, window, delay_s).filter(
        F.col(FIRST_END) <= F.col(LAST_END)
    )
