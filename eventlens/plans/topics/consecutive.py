"""Detect consecutive matching events on a topic, using offsets as the arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.nulls import all_not_null
from eventlens.functions.text import decode_utf8
from eventlens.operators.histories import Histories
from eventlens.operators.memory import previous_rows
from eventlens.operators.offsets import RECORD_KEY
from eventlens.plans.topics.records import (
    RECORDS_TABLE,
    consume_new_records,
    stream_topic,
)
from eventlens.sources import Source
from eventlens.streaming import MicroBatch, StreamRun, replay, streaming_job

CONSECUTIVE_OUTPUT = "consecutive"

_KEY = ("partition_no", "key")


@streaming_job
def start_topic_consecutive(
    run: StreamRun,
    source: Source,
    *,
    topic: str | None = None,
    key: str = "record_key",
    time_us: str = "unix_micros(record_ts)",
    condition: str = "true",
    within_us: int = 2_000_000,
) -> StreamingQuery:
    """Compare each record on arrival with its key's previous record and write to ``consecutive``.

    ``warns`` is true if both records satisfy ``condition`` and the time gap, which may be negative,
    is less than ``within_us``. Keys are tracked per partition. Records with a null key or timestamp
    are skipped, and a new record below its key's latest offset fails the job.

    ``key``, ``time_us`` and ``condition`` are SQL expressions over a record's columns and decoded
    ``line``. For logins keyed by user, ``condition="line = 'fail'"`` detects consecutive failures.
    """
    records = stream_topic(run, source, topic).select(
        *RECORD_KEY,
        F.expr(key).alias("key"),
        F.expr(time_us).cast("bigint").alias("time_us"),
        F.expr(condition).eqNullSafe(True).alias("qualifies"),
    )
    offset = F.col("record_offset")
    previous = F.col("previous")
    gap_us = F.col("time_us") - previous["time_us"]
    out_of_order_msg = F.format_string(
        "Offset %s arrived after %s.", previous["record_offset"], offset
    )

    def process_batch(
        batch: MicroBatch, new_records: DataFrame, remembered: DataFrame
    ) -> None:
        prior_records = remembered.join(
            new_records, list(RECORD_KEY), "left_anti"
        ).distinct()
        combined = new_records.withColumn("is_fresh", F.lit(True))
        combined = combined.unionByName(
            prior_records.withColumn("is_fresh", F.lit(False))
        )
        histories = Histories.of(combined, _KEY, ["record_offset"])
        lagged = histories.with_previous(
            {"previous": F.struct(offset, "time_us", "qualifies")}
        )
        comparisons = lagged.rows.filter(previous.isNotNull()).select(
            "partition_no",
            F.when(F.col("is_fresh"), offset).otherwise(
                F.raise_error(out_of_order_msg)
            ),
            decode_utf8(F.col("key")),
            previous["record_offset"],
            gap_us,
            F.col("qualifies") & previous["qualifies"] & (gap_us < within_us),
        )
        names = (
            "partition_no",
            "record_offset",
            "key_text",
            "previous_offset",
            "gap_us",
            "warns",
        )
        batch.emit(CONSECUTIVE_OUTPUT, comparisons.toDF(*names))

    def get_previous_records(raw_records: DataFrame) -> DataFrame:
        return previous_rows(raw_records, _KEY, "record_offset")

    valid_records = records.filter(all_not_null("key", "time_us"))
    return consume_new_records(
        run, valid_records, process_batch, remember=get_previous_records
    )


def topic_consecutive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag text topic records that come within two seconds of their key's previous record."""
    run = replay(spark, data_dir, start_topic_consecutive, RECORDS_TABLE)
    return run.table(CONSECUTIVE_OUTPUT).read()
