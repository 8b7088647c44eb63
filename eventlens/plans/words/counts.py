"""Word counts over lines of text.

Lines are split on single spaces and tokens are compared without normalization. Leading and
consecutive spaces produce empty tokens, which are counted; trailing spaces do not.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.text import words
from eventlens.operators.histories import Histories, running_sum
from eventlens.operators.sketches import frequent_keys, sketch_frequencies
from eventlens.sources import Source, read_table, schemas
from eventlens.streaming import (
    Feed,
    MicroBatch,
    StreamRun,
    follow,
    replay,
    streaming_job,
)

TEXT_TABLE = "text_lines"
WORD_KEY = ("word",)

TOTALS_OUTPUT = TRACE_OUTPUT = "stream1"
FREQUENT_OUTPUT = "frequent_words"
FREQUENT_SHARE = 0.001


def split_words(lines: DataFrame) -> DataFrame:
    """Explode each ``line`` into one row per ``word``."""
    return lines.select(F.explode(words(F.col("line"))).alias("word"))


def count_words(lines: DataFrame) -> DataFrame:
    """Count the words in a batch or streaming DataFrame and return ``word, occurrences``."""
    return split_words(lines).groupBy(*WORD_KEY).agg(F.count("*").alias("occurrences"))


@streaming_job
def start_word_count(run: StreamRun, source: Source) -> StreamingQuery:
    """Maintain a running count per word and upsert changed counts into the ``stream1`` output."""
    return run.start_upserting(
        TOTALS_OUTPUT, WORD_KEY, run.read(source, schemas.LINES), count_words
    )


def word_count_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the final count of every word in the text feed."""
    return (
        replay(spark, data_dir, start_word_count, TEXT_TABLE)
        .keyed_table(TOTALS_OUTPUT, WORD_KEY)
        .read()
    )


def compute_running_counts(lines: DataFrame) -> DataFrame:
    """Return ``seq, token_no, word, running_count`` for every token in the numbered lines."""
    tokens = lines.select(
        "seq", F.posexplode(words(F.col("line"))).alias("place", "word")
    )
    histories = Histories.of(tokens, WORD_KEY, ["seq", "place"])
    return histories.with_earlier(before=running_sum(F.lit(1))).rows.select(
        "seq",
        (F.col("place") + 1).alias("token_no"),
        "word",
        (F.zeroifnull("before") + 1).alias("running_count"),
    )


def word_running_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every token in the text feed with the running count of its word."""
    return compute_running_counts(read_table(spark, data_dir, TEXT_TABLE))


def trace_words(lines: DataFrame, totals: DataFrame, order: Sequence[str]) -> DataFrame:
    """Compute per-token running counts for new ``lines`` from ``totals`` that already include them.

    Each word's total is appended as the last row of its history, and running counts are derived
    backwards from it. A join on the word would cause skew by sending all tokens of a frequent word
    to a single task.

    Returns:
        ``word, running_count, *order, token_no``
    """
    tokens = lines.select(
        *order, F.posexplode(words(F.col("line"))).alias("place", "word")
    )
    tokens = tokens.withColumns({"change": F.lit(-1), "is_total": F.lit(False)})
    totals = totals.groupBy(*WORD_KEY).agg(F.max("occurrences").alias("change"))
    totals = totals.withColumns({name: F.lit(0) for name in (*order, "place")})
    totals = totals.withColumn("is_total", F.lit(True))
    histories = Histories.of(
        tokens.unionByName(totals), WORD_KEY, ["is_total", *order, "place"]
    )
    running_counts = histories.with_later(
        running_count=running_sum(F.col("change"))
    ).rows
    token_no = (F.col("place") + 1).alias("token_no")
    return running_counts.filter(~F.col("is_total")).select(
        "word", "running_count", *order, token_no
    )


@streaming_job
def start_word_trace(run: StreamRun, source: Source) -> StreamingQuery:
    """Read numbered lines and write each token with its running count to the ``stream1`` output."""

    def process_batch(
        batch: MicroBatch, lines: DataFrame, remembered: DataFrame
    ) -> None:
        batch.emit(TRACE_OUTPUT, trace_words(lines, remembered, ["seq"]))

    lines = Feed(
        run.read(source, schemas.NUMBERED_LINES), time=None, in_arrival_order=True
    )
    return follow(run, process_batch, remember=count_words, lines=lines)


@streaming_job
def start_frequent_words(
    run: StreamRun, source: Source, *, share: float = FREQUENT_SHARE
) -> StreamingQuery:
    """Refresh ``frequent_words`` with the words estimated to reach ``share`` of all tokens.

    The job's state is a fixed number of sketches, regardless of vocabulary size.
    """

    def build_sketches(lines: DataFrame) -> DataFrame:
        return sketch_frequencies(split_words(lines), "word", share)

    def extract_frequent_words(sketches: DataFrame) -> DataFrame:
        frequent_words = frequent_keys(sketches, "word", share)
        return frequent_words.toDF("word", "estimated_occurrences", "total_tokens")

    return run.start_replacing(
        FREQUENT_OUTPUT,
        run.read(source, schemas.LINES),
        build_sketches,
        extract_frequent_words,
    )


def approx_frequent_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words that make up roughly 0.1% or more of the text feed, with estimated counts."""
    run = replay(spark, data_dir, start_frequent_words, TEXT_TABLE)
    return run.snapshot_table(FREQUENT_OUTPUT).read()
