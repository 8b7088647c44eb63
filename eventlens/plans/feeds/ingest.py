"""Ingest raw lines into typed tables and quarantine malformed lines.

Ingestion uses streaming jobs even for daily loads: the checkpoint tracks processed files, so
rerunning on the same input is idempotent. In strict mode, a malformed line fails the job instead
of being quarantined.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.times import utc_date
from eventlens.sources import ACCESS_LOG, BEHAVIOR, SENSOR, LineFormat, Source, schemas
from eventlens.streaming import StreamRun, Until, replay, streaming_job

EVENTS_OUTPUT = "events"
QUARANTINE_OUTPUT = "quarantine"
EVENT_DATE = "event_date"


@streaming_job
def start_behavior_ingest(run: StreamRun, source: Source) -> StreamingQuery:
    """Ingest raw shop lines into ``events`` (partitioned by date) and ``quarantine``."""
    return _start_ingest(run, source, BEHAVIOR, BEHAVIOR.names)


@streaming_job
def start_access_log_ingest(run: StreamRun, source: Source) -> StreamingQuery:
    """Ingest raw access log lines into ``events`` (partitioned by date) and ``quarantine``."""
    columns = [
        "ip",
        "user_name",
        (F.col("epoch_s") * 1000).alias("epoch_ms"),
        "http_method",
        "url",
    ]
    return _start_ingest(run, source, ACCESS_LOG, columns)


@streaming_job
def start_sensor_ingest(run: StreamRun, source: Source) -> StreamingQuery:
    """Ingest raw sensor lines into ``events`` (partitioned by date) and ``quarantine``."""
    return _start_ingest(run, source, SENSOR, SENSOR.names)


def ingest_user_behavior(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored shop feed and return the typed table of shop events."""
    run = replay(
        spark, data_dir, start_behavior_ingest, BEHAVIOR.feed, until=Until.CAUGHT_UP
    )
    return run.table(EVENTS_OUTPUT).read()


def ingest_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored access log and return the typed table of requests."""
    run = replay(
        spark, data_dir, start_access_log_ingest, ACCESS_LOG.feed, until=Until.CAUGHT_UP
    )
    return run.table(EVENTS_OUTPUT).read()


def ingest_sensor_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the stored sensor feed and return the typed table of readings."""
    run = replay(
        spark, data_dir, start_sensor_ingest, SENSOR.feed, until=Until.CAUGHT_UP
    )
    return run.table(EVENTS_OUTPUT).read()


def _start_ingest(
    run: StreamRun,
    source: Source,
    line_format: LineFormat,
    columns: Sequence[Column | str],
) -> StreamingQuery:
    lines = run.read(
        source, schemas.NUMBERED_LINES if source.numbered else schemas.LINES
    )
    passthrough_cols = [name for name in lines.columns if name != "line"]
    columns = [
        *passthrough_cols,
        *columns,
        utc_date(F.col("epoch_s")).alias(EVENT_DATE),
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Parsing a batch once per output is cheaper than caching it.
        validated = line_format.check(batch_df)
        events = line_format.well_formed(validated, strict=run.strict).select(*columns)
        # Rebalance to avoid every task writing a small file for each date it has late rows for.
        events = events.hint("rebalance", EVENT_DATE)
        run.append(EVENTS_OUTPUT, events, batch_id, partition_by=[EVENT_DATE])
        malformed = line_format.malformed(
            validated.limit(0) if run.strict else validated
        )
        run.append(QUARANTINE_OUTPUT, malformed, batch_id)

    return run.start_each(lines, write_batch)
