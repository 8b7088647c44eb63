"""Sensor health checks: temperature jumps, inactivity and drift."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.numbers import floor_to, is_finite
from eventlens.functions.times import HOUR_S, MINUTE_S
from eventlens.operators.histories import TIME_ORDER, Histories
from eventlens.operators.silences import confirm_silences, find_gaps
from eventlens.session import cached
from eventlens.sources import SENSOR, Source, read_events, schemas
from eventlens.streaming import (
    Feed,
    MicroBatch,
    StreamRun,
    follow,
    replay,
    streaming_job,
)

JUMPS_OUTPUT = "jumps"
JUMP_DEGREES = 10.0
JUMP_WITHIN_S = 15

SILENCES_OUTPUT = "silences"
SILENCE_KEY = ("sensor_id", "last_seen_s")

# A fitted value this close to zero is floating-point noise.
_EPSILON = 1e-9


def temperature_jumps(
    readings: DataFrame, degrees: float = JUMP_DEGREES, within_s: int = JUMP_WITHIN_S
) -> DataFrame:
    """Return finite readings that differ from the sensor's previous one by more than ``degrees``.

    The two readings must be less than ``within_s`` apart.
    """
    time_s = F.col("epoch_s")
    temperature = F.col("temperature")
    histories = Histories.of(
        readings.filter(is_finite(temperature)), ["sensor_id"], TIME_ORDER
    )
    return (
        histories.with_previous(
            {"previous_s": time_s, "previous_temperature": temperature}
        )
        .rows.filter(time_s - F.col("previous_s") < within_s)
        .filter(F.abs(temperature - F.col("previous_temperature")) > degrees)
    )


@streaming_job
def start_temperature_jumps(
    run: StreamRun,
    source: Source,
    *,
    degrees: float = JUMP_DEGREES,
    within_s: int = JUMP_WITHIN_S,
) -> StreamingQuery:
    """Write an alert for each sudden change in a sensor's temperature to the ``jumps`` output."""
    detect_jumps = partial(temperature_jumps, degrees=degrees, within_s=within_s)

    def process_batch(batch: MicroBatch, readings: DataFrame) -> None:
        batch.emit(
            JUMPS_OUTPUT,
            batch.settle("readings", readings, detect_jumps, reach=within_s),
        )

    readings = run.read_events(source, SENSOR, schemas.NUMBERED_LINES)
    return follow(
        run, process_batch, readings=Feed(readings, run.wait_s(SENSOR.delay_s))
    )


def sensor_temperature_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return jumps over ten degrees between a sensor's consecutive readings under 15 seconds apart."""
    return (
        replay(spark, data_dir, start_temperature_jumps, SENSOR.feed)
        .table(JUMPS_OUTPUT)
        .read()
    )


@streaming_job
def start_silence_alerts(
    run: StreamRun, source: Source, *, silence_s: int = MINUTE_S
) -> StreamingQuery:
    """Upsert an alert into ``silences`` when a sensor is inactive for at least ``silence_s``.

    The alert is written once event time has passed ``alert_s``. Its ``resumed_s`` is populated
    when the sensor resumes reporting.
    """

    def write_batch(gaps: DataFrame, batch_id: int) -> None:
        with cached(gaps):
            silences = confirm_silences(gaps, "sensor_id", silence_s)
            run.upsert(SILENCES_OUTPUT, SILENCE_KEY, silences, batch_id)

    watermark = run.watermark(SENSOR.delay_s)
    detect_gaps = partial(
        find_gaps, key="sensor_id", silence_s=silence_s, watermark=watermark
    )
    return run.start(run.read_events(source, SENSOR), write_batch, detect_gaps)


def sensor_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's reporting gaps of at least a minute, with the time reporting resumed."""
    run = replay(spark, data_dir, start_silence_alerts, SENSOR.feed)
    return run.keyed_table(SILENCES_OUTPUT, SILENCE_KEY).read()


def fit_drift_models(readings: DataFrame) -> DataFrame:
    """Fit a least-squares line to each sensor's finite readings, given two or more distinct times.

    Squared epoch seconds are too large for double precision to distinguish nearby timestamps. For
    numerical stability, readings are aggregated per sensor and hour relative to the start of the
    hour, and the partial aggregates are then merged relative to the sensor's last reading.
    """
    time_s = F.col("epoch_s")
    temperature = F.col("temperature")
    hour_offset_s = F.pmod(time_s, F.lit(HOUR_S))
    hourly_stats = (
        readings.filter(is_finite(temperature))
        .groupBy("sensor_id", floor_to(time_s, HOUR_S).alias("hour_s"))
        .agg(
            F.count("*").alias("n"),
            F.max(time_s).alias("last_s"),
            F.avg(hour_offset_s).alias("mean_time"),
            F.avg(temperature).alias("y"),
            F.regr_sxx(temperature, hour_offset_s).alias("sxx"),
            F.regr_sxy(temperature, hour_offset_s).alias("sxy"),
        )
    )
    sensor_window = Window.partitionBy("sensor_id")
    n = F.col("n")
    x = (F.col("hour_s") - F.max("last_s").over(sensor_window)) + F.col("mean_time")
    weighted_means = {
        f"{name}_centre": F.sum(n * F.col(name)).over(sensor_window)
        / F.sum(n).over(sensor_window)
        for name in ("x", "y")
    }
    dx = F.col("x") - F.col("x_centre")
    dy = F.col("y") - F.col("y_centre")
    sensor_stats = (
        hourly_stats.withColumn("x", x)
        .withColumns(weighted_means)
        .groupBy("sensor_id", *weighted_means)
        .agg(
            F.sum(n).alias("readings"),
            F.max("last_s").alias("last_s"),
            F.sum(F.col("sxx") + n * dx * dx).alias("sxx"),
            F.sum(F.col("sxy") + n * dx * dy).alias("sxy"),
        )
    )
    slope = F.col("sxy") / F.col("sxx")
    return sensor_stats.filter(F.col("sxx") > 0).select(
        "sensor_id",
        "readings",
        "last_s",
        _snap_to_zero(slope * HOUR_S).alias("drift_per_hour"),
        _snap_to_zero(F.col("y_centre") - slope * F.col("x_centre")).alias(
            "fitted_temperature"
        ),
    )


def sensor_drift_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sensor's drift in degrees per hour and the fitted value at its last reading."""
    return fit_drift_models(read_events(spark, data_dir, SENSOR))


def _snap_to_zero(value: Column) -> Column:
    return F.when(F.abs(value) <= _EPSILON, 0.0).otherwise(value)
