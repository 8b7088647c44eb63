"""Streaming window aggregations that keep one partial aggregate per key and slide as state.

An event that arrives too late for some of its windows still counts in the others. It is also
written to the ``late_events`` output with a ``windows_missed`` count.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.lateness import (
    drop_late_events,
    with_lag,
    with_open_window_span,
)
from eventlens.operators.measures import Measure, row_count
from eventlens.operators.windows import Sliding
from eventlens.streaming.carry import Feed, MicroBatch, follow
from eventlens.streaming.runs import StreamRun

LATE_OUTPUT = "late_events"


def start_dropping_late(
    run: StreamRun,
    label: str,
    events: DataFrame,
    keys: Sequence[str],
    window: Sliding,
    measures: Mapping[str, Measure],
    delay_s: int,
) -> StreamingQuery:
    """Aggregate a stream per key and window, and write each window once, when it closes.

    A window closes on the first event, in ``seq`` order, that is at least ``delay_s`` past its end.
    Subsequent events count only in windows that are still open. The job fails unless every ``seq``
    in a batch is greater than those of earlier batches.
    """

    def process_batch(batch: MicroBatch, events: DataFrame) -> None:
        lagged_df = batch.cache(
            with_lag(events, latest_s=batch.before.latest.get("events"))
        )
        _emit_late_events(batch, lagged_df, window, delay_s)
        spans_df = drop_late_events(lagged_df, window, delay_s)
        batch.emit(
            label, batch.close_windows("windows", spans_df, keys, window, measures)
        )

    return follow(
        run,
        process_batch,
        events=Feed(events, delay_s, keep_late=True, in_arrival_order=True),
    )


def start_ranking(
    run: StreamRun,
    label: str,
    events: DataFrame,
    key: str,
    window: Sliding,
    *,
    count: str,
    ranks: int,
    delay_s: int,
    finish: Callable[[DataFrame], DataFrame],
) -> StreamingQuery:
    """Count events per key, apply ``finish`` to each closed window's top keys and append the result.

    Best suited to windows that span few micro-batches. Spark's state store would hold every key
    once per window, whereas this expands only the keys that can place in the top ``ranks``.
    """
    measures = {count: row_count()}

    def process_batch(batch: MicroBatch, events: DataFrame) -> None:
        lag_s = F.greatest(
            batch.before.watermark + delay_s - F.col("epoch_s"), F.lit(0)
        )
        lagged_df = events.withColumn("lag_s", lag_s)
        if batch.late_feeds:
            _emit_late_events(batch, lagged_df, window, delay_s)
        spans_df = drop_late_events(lagged_df, window, delay_s)
        closed_df = batch.close_windows(
            "counts", spans_df, [key], window, measures, ranks=ranks
        )
        batch.emit(label, finish(closed_df))

    return follow(
        run,
        process_batch,
        events=Feed(events.select(key, "epoch_s"), delay_s, keep_late=True),
    )


def _emit_late_events(
    batch: MicroBatch, lagged_df: DataFrame, window: Sliding, delay_s: int
) -> None:
    late_df = with_open_window_span(lagged_df, window, delay_s).filter(
        F.col("windows_missed") > 0
    )
    batch.emit(LATE_OUTPUT, late_df.select(*lagged_df.columns, "windows_missed"))
