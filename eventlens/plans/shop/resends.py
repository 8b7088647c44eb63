"""Deduplicate shop events, regardless of how often or how late they are resent."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.plans.feeds.ingest import EVENTS_OUTPUT, QUARANTINE_OUTPUT
from eventlens.sources import BEHAVIOR, Source, schemas
from eventlens.streaming import (
    Feed,
    MicroBatch,
    StreamRun,
    follow,
    replay,
    streaming_job,
)

RESENT_OUTPUT = "resent"


@streaming_job
def start_resend_filter(run: StreamRun, source: Source) -> StreamingQuery:
    """Route raw shop lines to the ``events``, ``resent`` and ``quarantine`` outputs.

    Lines are duplicates if their parsed fields are equal. The first to arrive is kept, with ties
    within a micro-batch broken by lowest ``seq``. ``events`` includes the parsed fields and the raw
    ``line``, so both the streaming rankings and the backfill can read it.
    """

    def count_occurrences(lines: DataFrame) -> DataFrame:
        events = BEHAVIOR.parse(lines, strict=run.strict)
        return events.groupBy(*BEHAVIOR.names).agg(F.count("*").alias("ever"))

    def process_batch(
        batch: MicroBatch, lines: DataFrame, remembered: DataFrame
    ) -> None:
        validated = BEHAVIOR.check(lines)
        events = BEHAVIOR.well_formed(validated, strict=run.strict)
        first_occurrences = (
            events.drop("line")
            .unionByName(remembered, allowMissingColumns=True)
            .groupBy(*BEHAVIOR.names)
            .agg(
                F.min("seq").alias("seq"),
                (F.count("seq") == F.max("ever")).alias("is_new"),
            )
        )
        flagged = batch.cache(
            events.join(first_occurrences.select("seq", "is_new"), "seq", "left")
        )
        is_new = F.col("is_new").eqNullSafe(True)
        batch.emit(
            EVENTS_OUTPUT, flagged.filter(is_new).select("seq", *BEHAVIOR.names, "line")
        )
        batch.emit(RESENT_OUTPUT, flagged.filter(~is_new).select("seq", "line"))
        batch.emit(QUARANTINE_OUTPUT, BEHAVIOR.malformed(validated))

    lines = Feed(run.read(source, schemas.NUMBERED_LINES), time=None)
    return follow(run, process_batch, remember=count_occurrences, lines=lines)


def shop_resend_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated events of the raw shop feed, keeping the lowest ``seq`` of each."""
    run = replay(spark, data_dir, start_resend_filter, BEHAVIOR.feed)
    return run.table(EVENTS_OUTPUT).read().drop("line")
