"""Window aggregates and sequence matching on ``event_id, ts, user_id, event_type, value``.

Applies the generic operators to a table that no other job uses. The caller specifies the keys,
time column, aggregates and sequence steps.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.nulls import all_not_null
from eventlens.functions.numbers import is_finite
from eventlens.functions.times import HOUR_S, MICROS_PER_SECOND, epoch_micros
from eventlens.operators.measures import maximum, mean, minimum, row_count
from eventlens.operators.sequences import SequencePattern
from eventlens.operators.watermarks import Watermark
from eventlens.operators.windows import LAST_HOUR, Sliding, sliding_aggregate
from eventlens.sources import read_table
from eventlens.streaming import StreamRun, find_sequences

JOURNEY_STEPS = ("view", "click", "purchase")
JOURNEY_DEADLINE_S = 6 * HOUR_S


def value_summaries(
    events: DataFrame, window: Sliding = LAST_HOUR, watermark: Watermark | None = None
) -> DataFrame:
    """Count batch or streaming events per type and window, with min, max and mean finite value."""
    finite_value = F.when(is_finite(F.col("value")), F.col("value"))
    measures = {
        "event_count": row_count(),
        "min_value": minimum(finite_value),
        "max_value": maximum(finite_value),
        "mean_value": mean(finite_value),
    }
    has_event_type = all_not_null("event_type")
    return sliding_aggregate(
        events,
        ["event_type"],
        window,
        measures,
        time="ts",
        where=has_event_type,
        watermark=watermark,
    )


def events_sliding_aggregate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and min, max and mean value per event type and one-hour sliding window."""
    return value_summaries(read_table(spark, data_dir, "events"))


def purchase_journeys(events: DataFrame, run: StreamRun | None = None) -> DataFrame:
    """Check whether each view is immediately followed by a click and then a purchase.

    Supports batch and streaming input.
    """
    pattern = SequencePattern(
        keys=["user_id"],
        steps={step: F.col("event_type") == step for step in JOURNEY_STEPS},
        within=JOURNEY_DEADLINE_S * MICROS_PER_SECOND,
        time="epoch_us",
        units_per_second=MICROS_PER_SECOND,
        ties=("event_id", "event_type"),
        has_copies=True,
    )
    timestamped = events.filter(all_not_null("event_type")).select(
        *pattern.keys, epoch_micros(events, "ts").alias(pattern.time), *pattern.ties
    )
    return find_sequences(timestamped, pattern, run).select(
        "user_id",
        F.col("view.event_id").alias("start_event_id"),
        F.col("view.epoch_us").alias("start_us"),
        "status",
        "steps_matched",
        F.coalesce(*reversed(JOURNEY_STEPS))["epoch_us"].alias("last_us"),
    )


def events_match_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each view's progress through a strict view, click, purchase funnel within six hours."""
    return purchase_journeys(read_table(spark, data_dir, "events"))
