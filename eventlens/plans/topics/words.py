"""Word counts over a topic's records: running totals and the most frequent words per window."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.nulls import all_not_null
from eventlens.functions.text import words
from eventlens.functions.times import HOUR_S, epoch_seconds
from eventlens.operators.measures import row_count
from eventlens.operators.memory import deduplicate_records
from eventlens.operators.offsets import RECORD_KEY
from eventlens.operators.ranking import DEFAULT_RANKS, rank_windows
from eventlens.operators.watermarks import EVENT_TIME
from eventlens.operators.windows import LAST_HOUR, Sliding, sliding_aggregate
from eventlens.plans.topics.records import (
    RECORDS_TABLE,
    consume_new_records,
    stream_topic,
)
from eventlens.plans.words.counts import (
    TRACE_OUTPUT,
    WORD_KEY,
    count_words,
    trace_words,
)
from eventlens.sources import Source
from eventlens.streaming import MicroBatch, StreamRun, replay, streaming_job

TOTALS_OUTPUT = "word_totals"
HOT_WORDS_OUTPUT = "hot_words"

# Record timestamps are set by the producers, whose clocks can lag by up to an hour.
PRODUCER_DELAY_S = HOUR_S


@streaming_job
def start_topic_word_count(
    run: StreamRun, source: Source, *, topic: str | None = None
) -> StreamingQuery:
    """Upsert a topic's running word counts into the keyed ``word_totals`` output."""
    records = stream_topic(run, source, topic).select(*RECORD_KEY, "line")
    return run.start_upserting(
        TOTALS_OUTPUT, WORD_KEY, records, _count_words_in_unique_records
    )


def topic_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final count of each word in the text topic, ignoring duplicate records."""
    run = replay(spark, data_dir, start_topic_word_count, RECORDS_TABLE)
    return run.keyed_table(TOTALS_OUTPUT, WORD_KEY).read()


@streaming_job
def start_topic_word_trace(
    run: StreamRun, source: Source, *, topic: str | None = None
) -> StreamingQuery:
    """Write each token of a topic with its running count to the ``stream1`` output.

    Counts span all partitions and increase in offset order within each partition.
    """

    def emit_running_counts(
        batch: MicroBatch, records: DataFrame, remembered: DataFrame
    ) -> None:
        order_by = ["partition_no", "record_offset"]
        batch.emit(TRACE_OUTPUT, trace_words(records, remembered, order_by))

    records = stream_topic(run, source, topic).select(*RECORD_KEY, "line")
    return consume_new_records(
        run, records, emit_running_counts, remember=_count_words_in_unique_records
    )


def topic_word_trace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each token of the text topic with its running count, as emitted by the stream."""
    return (
        replay(spark, data_dir, start_topic_word_trace, RECORDS_TABLE)
        .table(TRACE_OUTPUT)
        .read()
    )


@streaming_job
def start_topic_hot_words(
    run: StreamRun,
    source: Source,
    *,
    topic: str | None = None,
    window: Sliding = LAST_HOUR,
    ranks: int = DEFAULT_RANKS,
) -> StreamingQuery:
    """Write a topic's most frequent non-empty words per window to the ``hot_words`` output."""

    def count_words_per_window(records: DataFrame) -> DataFrame:
        if records.isStreaming:
            # Duplicates share the same event time, so the watermark can evict deduplication state.
            time_s = epoch_seconds(records, "record_ts")
            records = run.watermark(PRODUCER_DELAY_S).apply(records, time_s)
            records = records.dropDuplicates([*RECORD_KEY, EVENT_TIME])
        else:
            records = records.distinct()
        tokens = records.withColumn("word", F.explode(words(F.col("line")))).filter(
            "word != ''"
        )
        measures = {"occurrences": row_count()}
        return sliding_aggregate(tokens, WORD_KEY, window, measures, time="record_ts")

    records = stream_topic(run, source, topic).filter(all_not_null("record_ts", "line"))
    records = records.select(*RECORD_KEY, "record_ts", "line")
    rank = partial(rank_windows, key="word", score="occurrences", ranks=ranks)
    return run.start_appending(HOT_WORDS_OUTPUT, records, count_words_per_window, rank)


def topic_hot_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the text topic's five most frequent words over the last hour, every five minutes."""
    return (
        replay(spark, data_dir, start_topic_hot_words, RECORDS_TABLE)
        .table(HOT_WORDS_OUTPUT)
        .read()
    )


def _count_words_in_unique_records(records: DataFrame) -> DataFrame:
    return count_words(deduplicate_records(records))
