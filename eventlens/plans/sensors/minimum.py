"""Minimum temperature per sensor over a 15-second window that slides every five seconds.

The jobs differ in the timestamp they window on: event time (sensor), ingestion time (collector) or
processing time (job). A NaN reading propagates to the minimum so that faulty sensors are visible.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.numbers import floor_to, is_finite
from eventlens.functions.times import HOUR_S
from eventlens.operators.measures import Measure, minimum, minimum_or_nan, row_count
from eventlens.operators.ranking import DEFAULT_RANKS, rank_windows
from eventlens.operators.watermarks import Watermark
from eventlens.operators.windows import WINDOW_END, Sliding, sliding_aggregate
from eventlens.session import cached
from eventlens.sources import SENSOR, Source, schemas
from eventlens.streaming import StreamRun, replay, start_dropping_late, streaming_job

LAST_15_SECONDS = Sliding(size_s=15, slide_s=5)

MINIMUM_OUTPUT = "sensor"
MINIMUM_KEY = ("sensor_id", WINDOW_END)
WINDOW_HOUR = "hour_s"
COLDEST_OUTPUT = "coldest"


def window_minimums(
    readings: DataFrame,
    window: Sliding = LAST_15_SECONDS,
    time: str = "epoch_s",
    watermark: Watermark | None = None,
) -> DataFrame:
    """Aggregate a batch or stream into ``sensor_id, window_end_s, readings, min_temperature``."""
    return sliding_aggregate(
        readings, ["sensor_id"], window, _measures(), time=time, watermark=watermark
    )


@streaming_job
def start_sensor_minimum(
    run: StreamRun, source: Source, *, window: Sliding = LAST_15_SECONDS
) -> StreamingQuery:
    """Write each sensor's minimum per event-time window to the ``sensor`` output.

    A window is emitted once event time is one second past its end.
    """

    def compute_minimums(readings: DataFrame) -> DataFrame:
        watermark = run.watermark(SENSOR.delay_s)
        return window_minimums(readings, window, watermark=watermark).drop("readings")

    return run.start_appending(
        MINIMUM_OUTPUT, run.read_events(source, SENSOR), compute_minimums
    )


def sensor_minimum_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's minimum temperature over the last 15 seconds, every five seconds."""
    return (
        replay(spark, data_dir, start_sensor_minimum, SENSOR.feed)
        .table(MINIMUM_OUTPUT)
        .read()
    )


@streaming_job
def start_minimum_without_late(
    run: StreamRun, source: Source, *, window: Sliding = LAST_15_SECONDS
) -> StreamingQuery:
    """Write each sensor's minimum to the ``sensor`` output, dropping late readings.

    Lateness is evaluated per reading, so the result is independent of micro-batch boundaries.
    """
    readings = run.read_events(source, SENSOR, schemas.NUMBERED_LINES)
    delay_s = run.wait_s(SENSOR.delay_s)
    return start_dropping_late(
        run, MINIMUM_OUTPUT, readings, ["sensor_id"], window, _measures(), delay_s
    )


def sensor_minimum_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windowed minimums of a streaming job with a one-second watermark delay."""
    run = replay(spark, data_dir, start_minimum_without_late, SENSOR.feed)
    return run.table(MINIMUM_OUTPUT).read()


@streaming_job
def start_minimum_by_arrival(
    run: StreamRun, source: Source, *, window: Sliding = LAST_15_SECONDS
) -> StreamingQuery:
    """Upsert each sensor's minimum per ``received_at`` window into the keyed ``sensor`` output.

    No reading is treated as late, so windows never close. Instead of keeping streaming state, the
    job partitions the output by ``hour_s`` and merges each micro-batch into the affected partitions.
    """
    table = run.keyed_table(MINIMUM_OUTPUT, MINIMUM_KEY, partition_by=[WINDOW_HOUR])
    merge_funcs = {name: measure.merge for name, measure in _measures().items()}

    def upsert_batch(readings: DataFrame, batch_id: int) -> None:
        minimums = window_minimums(readings, window, time="received_at")
        with cached(
            minimums.withColumn(WINDOW_HOUR, floor_to(F.col(WINDOW_END), HOUR_S))
        ) as updates:
            merged = table.combined(updates, batch_id, merge_funcs).hint(
                "rebalance", WINDOW_HOUR
            )
            run.upsert(MINIMUM_OUTPUT, MINIMUM_KEY, merged, batch_id)

    return run.start_each(
        run.read_events(source, SENSOR, schemas.RECEIVED_LINES), upsert_batch
    )


def sensor_minimum_by_arrival(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windowed minimums by ingestion time, for sensors with unreliable clocks."""
    run = replay(spark, data_dir, start_minimum_by_arrival, SENSOR.feed)
    return run.keyed_table(MINIMUM_OUTPUT, MINIMUM_KEY).read().drop(WINDOW_HOUR)


@streaming_job
def start_minimum_by_wall_clock(
    run: StreamRun, source: Source, *, window: Sliding = LAST_15_SECONDS
) -> StreamingQuery:
    """Upsert each sensor's minimum per processing-time window into the keyed ``sensor`` output.

    Each reading is assigned the start time of its micro-batch, which is stable across retries.
    """
    return run.start_upserting(
        MINIMUM_OUTPUT,
        MINIMUM_KEY,
        run.read_events(source, SENSOR).withColumn("read_at", F.current_timestamp()),
        partial(
            window_minimums,
            window=window,
            time="read_at",
            watermark=Watermark(window.size_s),
        ),
    )


def sensor_minimum_wall_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the windowed minimums by processing time. All stored lines get the same timestamp."""
    run = replay(spark, data_dir, start_minimum_by_wall_clock, SENSOR.feed)
    return run.keyed_table(MINIMUM_OUTPUT, MINIMUM_KEY).read()


@streaming_job
def start_coldest_sensors(
    run: StreamRun,
    source: Source,
    *,
    window: Sliding = LAST_15_SECONDS,
    ranks: int = DEFAULT_RANKS,
) -> StreamingQuery:
    """Rank each window's sensors by minimum finite temperature and write them to ``coldest``."""
    temperature = F.col("temperature")
    compute_minimums = partial(
        sliding_aggregate,
        keys=["sensor_id"],
        window=window,
        measures={"min_temperature": minimum(temperature)},
        where=is_finite(temperature),
        watermark=run.watermark(SENSOR.delay_s),
    )
    rank = partial(
        rank_windows, key="sensor_id", score="min_temperature", ranks=ranks, lowest=True
    )
    return run.start_appending(
        COLDEST_OUTPUT, run.read_events(source, SENSOR), compute_minimums, rank
    )


def coldest_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five coldest sensors over the last 15 seconds, every five seconds."""
    return (
        replay(spark, data_dir, start_coldest_sensors, SENSOR.feed)
        .table(COLDEST_OUTPUT)
        .read()
    )


def _measures() -> dict[str, Measure]:
    return {
        "readings": row_count(),
        "min_temperature": minimum_or_nan(F.col("temperature")),
    }
