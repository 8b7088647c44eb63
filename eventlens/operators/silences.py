"""Detection of silences: periods of inactivity in which a key has no events.

Only distinct event times matter, so events are deduplicated to at most one row per key and second.
This makes a stateful processor safe on a stream, and its timers detect inactivity without new input
for the key.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import StructType

from eventlens.operators.histories import Histories
from eventlens.operators.watermarks import END_OF_TIME_S, EVENT_TIME, Watermark

_GAP_COLUMNS = {"last_seen_s": "long", "resumed_s": "long", "at_end": "boolean"}


def find_gaps(
    events: DataFrame, key: str, silence_s: int, *, watermark: Watermark = Watermark()
) -> DataFrame:
    """Find gaps of ``silence_s`` or more in batch or streaming events, for :func:`confirm_silences`.

    A stream emits one row when a gap reaches the threshold and another when it ends. The gap after a
    key's last event is marked ``at_end`` if the input ends before it is known to reach the threshold.

    Returns:
        ``key, last_seen_s, resumed_s, at_end``
    """
    time_s = F.col("epoch_s")
    if events.isStreaming:
        schema = StructType([events.schema[key]])
        for name, sql_type in _GAP_COLUMNS.items():
            schema.add(name, sql_type)
        event_times = events.select(key, time_s)
        return (
            watermark.apply(
                event_times.mapInPandas(_deduplicate_chunks, event_times.schema), time_s
            )
            .dropDuplicates([key, EVENT_TIME])
            .groupBy(key)
            .transformWithStateInPandas(
                _GapDetector(key, silence_s), schema, "Append", "EventTime"
            )
        )
    histories = Histories.of(events.select(key, time_s).distinct(), [key], ["epoch_s"])
    at_end = F.col("resumed_s").isNull()
    return (
        histories.with_next({"resumed_s": time_s})
        .rows.where(at_end | (F.col("resumed_s") - time_s >= silence_s))
        .select(key, time_s.alias("last_seen_s"), "resumed_s", at_end.alias("at_end"))
    )


def confirm_silences(gaps: DataFrame, key: str, silence_s: int) -> DataFrame:
    """Return one row per confirmed silence in a table or micro-batch. Scans ``gaps`` twice.

    A gap at the end of the input counts only if another key has an event at least ``silence_s``
    after it began. The most recently active key always has a trailing gap, which provides the
    maximum event time.

    Returns:
        ``key, last_seen_s, alert_s, resumed_s``
    """
    alert_s = F.col("last_seen_s") + silence_s
    max_time_s = gaps.agg(F.max("last_seen_s")).scalar()
    return (
        gaps.where(~F.col("at_end") | (alert_s <= max_time_s))
        .groupBy(key, "last_seen_s", alert_s.alias("alert_s"))
        .agg(F.max("resumed_s").alias("resumed_s"))
    )


def _deduplicate_chunks(chunks: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Deduplicate each chunk before the shuffle, which streaming ``dropDuplicates`` does not do."""
    return (chunk.drop_duplicates() for chunk in chunks)


class _GapDetector(StatefulProcessor):
    """Buffers a key's event times until the watermark passes them, then checks them for gaps."""

    def __init__(self, key_name: str, silence_s: int):
        self._key_name = key_name
        self._silence_s = silence_s

    def init(self, handle: StatefulProcessorHandle) -> None:
        self._handle = handle
        self._seconds = handle.getListState("seconds", "epoch_s BIGINT")

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        new_times = [time_s for chunk in rows for time_s in chunk["epoch_s"].tolist()]
        self._seconds.appendList([(time_s,) for time_s in new_times])
        self._handle.registerTimer(1000 * min(new_times))
        return iter(())

    def handleExpiredTimer(
        self, key, timerValues, expiredTimerInfo
    ) -> Iterator[pd.DataFrame]:
        watermark_s = timerValues.getCurrentWatermarkInMs() // 1000
        times = pd.Series(
            sorted(time_s for (time_s,) in self._seconds.get()), dtype="Int64"
        )
        finalized = times[times <= watermark_s]
        pending = times[times > watermark_s].tolist()
        last_seen_s = int(finalized.iloc[-1])
        self._seconds.put([(time_s,) for time_s in (last_seen_s, *pending)])
        expiry_times = [
            time_s
            for time_s in (last_seen_s + self._silence_s, *pending)
            if time_s > watermark_s
        ]
        if expiry_times:
            self._handle.registerTimer(1000 * min(expiry_times))

        resumed_s = finalized.shift(-1)
        input_ended = watermark_s > END_OF_TIME_S // 2
        gaps = pd.DataFrame(
            {
                self._key_name: key[0],
                "last_seen_s": finalized,
                "resumed_s": resumed_s,
                "at_end": resumed_s.isna() & input_ended,
            }
        )
        yield gaps[resumed_s.fillna(watermark_s) - finalized >= self._silence_s]
