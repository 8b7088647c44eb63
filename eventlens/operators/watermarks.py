"""Spark watermarks for bounded and unbounded streams with event times in epoch seconds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

EVENT_TIME = "_event_time"

# Close to the maximum timestamp that Spark can represent.
END_OF_TIME_S = 9 * 10**12
# A delay long enough to keep the watermark from advancing.
STANDSTILL_S = 10**12

END_MARKER = "end"

_IS_MARKER = "_is_marker"


@dataclass(frozen=True)
class Watermark:
    """A stream's allowed lateness, with optional markers that advance event time while it is idle.

    Attributes:
        delay_s: How far the watermark lags behind the maximum event time.
        markers: A stream with a string column ``value``. A timestamp value advances event time as
            an event would. Spark never closes the final windows on its own, so ``END_MARKER``
            advances the watermark past all of them.
    """

    delay_s: int = 0
    markers: DataFrame | None = None

    def apply(
        self, events: DataFrame, time_s: Column, where: Column | None = None
    ) -> DataFrame:
        """Add the watermarked timestamp ``_event_time`` and keep the rows that satisfy ``where``.

        Rows that are filtered out still advance the watermark.
        """
        end_of_time = F.timestamp_seconds(F.lit(END_OF_TIME_S))
        # Spark treats a row exactly at the watermark as late. Adding one millisecond to both the
        # event time and the delay keeps rows in that second from being dropped.
        timestamped = events.withColumn(
            EVENT_TIME, F.timestamp_millis(time_s * 1000 + 1)
        )
        timestamped = timestamped.withColumn(_IS_MARKER, F.lit(False))
        delay = f"{self.delay_s} seconds 1 millisecond"
        if self.markers is not None:
            value = F.col("value")
            marker_time = F.when(value == END_MARKER, end_of_time).otherwise(
                value.try_cast("timestamp")
            )
            markers = self.markers.select(
                marker_time.alias(EVENT_TIME), F.lit(True).alias(_IS_MARKER)
            )
            timestamped = timestamped.unionByName(
                markers.dropna(), allowMissingColumns=True
            )
        conditions = [F.col(EVENT_TIME) < end_of_time, ~F.col(_IS_MARKER)]
        if where is not None:
            conditions.append(where.eqNullSafe(True))
        # Use least() because Spark would split an AND and push its predicates below the watermark.
        return (
            timestamped.withWatermark(EVENT_TIME, delay)
            .filter(F.least(*conditions))
            .drop(_IS_MARKER)
        )
