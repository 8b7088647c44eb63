"""Sequence pattern matching on streams."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.nulls import all_not_null
from eventlens.operators.sequences import TIMEOUT, SequencePattern, match_sequence
from eventlens.streaming.carry import Feed, MicroBatch, Progress, follow
from eventlens.streaming.runs import StreamRun, Transform, Until

ATTEMPTS_OUTPUT = "attempts"

_FEED = "events"


def decided_attempts(
    batch: MicroBatch,
    name: str,
    events: DataFrame,
    pattern: SequencePattern,
    *,
    cache: bool = False,
) -> DataFrame:
    """Return the match attempts finalized by a micro-batch of ``events``.

    The state saved under ``name`` contains the events that the watermark has not passed and the
    events already matched by pending attempts.
    """
    combined_df = batch.with_carried(name, pattern.relevant(events))
    attempts_df = match_sequence(combined_df, pattern)
    if cache or not batch.is_last:
        attempts_df = batch.cache(attempts_df)
    if not batch.is_last:
        is_unexpired = F.col(pattern.time) >= batch.after.watermark
        pending_df = attempts_df.filter(F.col("decided_at") >= batch.after.watermark)
        matched_df = pending_df.select(*pattern.keys, F.inline(F.array(*pattern.steps)))
        batch.carry(
            name,
            combined_df.filter(is_unexpired).unionByName(
                matched_df.filter(~is_unexpired).distinct()
            ),
        )
    return attempts_df.filter(batch.has_just_passed("decided_at"))


def start_matching(
    run: StreamRun,
    events: DataFrame,
    pattern: SequencePattern,
    outputs: Mapping[str, Transform],
) -> StreamingQuery:
    """Match a pattern on a stream and route attempts to outputs as they are finalized.

    Args:
        outputs: Maps each output label to a transform of a micro-batch's attempts. The attempts
            have the same columns that :func:`match_sequence` returns for a batch DataFrame.
    """

    def process_batch(batch: MicroBatch, events: DataFrame) -> None:
        attempts_df = decided_attempts(
            batch, _FEED, events, pattern, cache=len(outputs) > 1
        )
        for label, transform in outputs.items():
            batch.emit(label, transform(attempts_df))

    valid_df = events.filter(all_not_null(*pattern.keys, pattern.time))
    feed = Feed(valid_df, run.wait_s() * pattern.units_per_second, pattern.time)
    return follow(run, process_batch, **{_FEED: feed})


def find_sequences(
    events: DataFrame, pattern: SequencePattern, run: StreamRun | None = None
) -> DataFrame:
    """Return the match attempts in a batch or streaming DataFrame. See :func:`match_sequence`.

    A stream is processed until the stop condition of ``run`` (end of input by default), and the
    result contains all attempts finalized so far. To run indefinitely, use :func:`start_matching`.
    """
    if not events.isStreaming:
        return match_sequence(events, pattern)
    run = run or StreamRun.one_off(events.sparkSession)
    if run.until is Until.STOPPED:
        raise ValueError(
            "A run that never stops has no result to return. Use start_matching."
        )
    start_matching(run, events, pattern, {ATTEMPTS_OUTPUT: lambda df: df})
    return run.table(ATTEMPTS_OUTPUT).read()


def waiting_attempts(run: StreamRun, pattern: SequencePattern) -> DataFrame:
    """Return the attempts still awaiting their next step in a stopped :func:`start_matching` job.

    Each row includes its ``deadline`` and the time ``remaining`` after the latest event.
    """
    progress = Progress.after(run) or Progress()
    if _FEED not in progress.carried:
        raise ValueError(
            f"The job at {run.checkpoint} has not begun, or its input has ended."
        )
    attempts_df = match_sequence(
        run.spark.read.parquet(progress.carried[_FEED]), pattern
    )
    deadline = F.col(next(iter(pattern.steps)))[pattern.time] + pattern.within
    remaining = deadline - F.lit(progress.latest.get(_FEED)).cast("bigint")
    return (
        attempts_df.filter((F.col("status") == TIMEOUT) & (remaining > 0))
        .withColumns({"deadline": deadline, "remaining": remaining})
        .drop("status", "decided_at")
    )
