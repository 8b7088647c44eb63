"""Read a topic from Kafka or from stored records, emitting each record exactly once.

Stored records can contain duplicates from repeated fetches. The jobs track seen offsets as ranges,
which need two state rows per gap instead of one per record.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.text import decode_utf8
from eventlens.operators.offsets import (
    RECORD_KEY,
    audit_offsets,
    offsets_up_to_latest,
    filter_unseen_records,
    add_offsets,
)
from eventlens.sinks import BatchTable
from eventlens.sources import FileSource, KafkaSource, Source, read_table, schemas
from eventlens.streaming import (
    Feed,
    MicroBatch,
    StreamRun,
    follow,
    replay,
    streaming_job,
)

RECORDS_TABLE = "topic_records"
TEXT_TOPIC = "text_feed"

LINES_OUTPUT = "kafkaStream"


def stream_topic(run: StreamRun, source: Source, topic: str | None) -> DataFrame:
    """Stream the records of one topic, adding the decoded value as ``line``.

    ``topic`` defaults to the subscribed topic for a Kafka source, and to the text feed otherwise.
    """
    if topic is None:
        topic = source.topic if isinstance(source, KafkaSource) else TEXT_TOPIC
    records = run.read(source, schemas.TOPIC_RECORDS).filter(F.col("topic") == topic)
    return records.withColumn("line", decode_utf8(F.col("record_value")))


def consume_new_records(
    run: StreamRun,
    records: DataFrame,
    consume: Callable[..., None],
    *,
    skipped: DataFrame | None = None,
    remember: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Call ``consume`` with the previously unseen records of each micro-batch.

    Args:
        skipped: Initial set of offsets to treat as already seen.
        remember: See :func:`follow`. Receives all records, including duplicates.
    """

    def process_batch(
        batch: MicroBatch, records: DataFrame, **state_kwargs: DataFrame
    ) -> None:
        seen = batch.carried("seen") if batch.batch_id else skipped
        new_records = (
            records.distinct()
            if seen is None
            else filter_unseen_records(records.distinct(), seen)
        )
        if not batch.is_last:
            new_records = batch.cache(new_records)
            batch.carry("seen", add_offsets(new_records, seen))
        consume(batch, new_records, **state_kwargs)

    return follow(
        run, process_batch, remember=remember, records=Feed(records, time=None)
    )


@streaming_job
def start_topic_ingest(
    run: StreamRun, source: Source, *, topic: str | None = None
) -> StreamingQuery:
    """Write each record's value as text to the ``kafkaStream`` output.

    The source is either stored records or ``KafkaSource(brokers, topic, group)``.
    """
    records = stream_topic(run, source, topic).select(*RECORD_KEY, "line")
    return consume_new_records(run, records, _write_lines)


def topic_ingest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated records of the text topic, with values decoded as UTF-8."""
    return (
        replay(spark, data_dir, start_topic_ingest, RECORDS_TABLE)
        .table(LINES_OUTPUT)
        .read()
    )


@streaming_job
def start_topic_tail(
    run: StreamRun, source: Source, *, topic: str | None = None
) -> StreamingQuery:
    """Write only the records published after the job first starts to the ``kafkaStream`` output.

    A Kafka source starts at the latest offsets by default. For stored records, the offsets present
    on the first run are saved in the checkpoint and skipped.
    """
    skipped_offsets = None
    if isinstance(source, FileSource):
        initial_offsets = BatchTable(run.spark, f"{run.checkpoint}/joined_at")
        initial_offsets.append(
            offsets_up_to_latest(source.table(run.spark, schemas.TOPIC_RECORDS)), 0
        )
        skipped_offsets = initial_offsets.read()
    records = stream_topic(run, source, topic).select(*RECORD_KEY, "line")
    return consume_new_records(run, records, _write_lines, skipped=skipped_offsets)


def topic_offset_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's offset gaps, duplicate deliveries and resume offset."""
    return audit_offsets(read_table(spark, data_dir, RECORDS_TABLE))


def _write_lines(batch: MicroBatch, records: DataFrame) -> None:
    batch.emit(LINES_OUTPUT, records.drop("topic"))
