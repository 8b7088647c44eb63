"""Rules for detecting repeated failures per key.

Each rule takes events with non-null key, ``epoch_s`` and ``seq`` columns, and a predicate that
identifies failures. Any event that does not satisfy the predicate counts as a non-failure.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.operators.histories import (
    TIME_ORDER,
    Histories,
    running_max,
    running_min,
)


def consecutive_failures(
    events: DataFrame,
    keys: Sequence[str],
    failed: Column,
    within_s: int,
    *,
    order: Sequence[str] = TIME_ORDER,
) -> DataFrame:
    """Return failures that directly follow another failure by less than ``within_s`` seconds.

    Adds the previous failure's timestamp as ``previous_s``. When ordering by arrival, it can be
    later than the current row's timestamp.
    """
    histories = _with_previous_failure(Histories.of(events, keys, order), failed)
    return histories.rows.filter(_is_consecutive_failure(failed, within_s))


def failure_runs(
    events: DataFrame, keys: Sequence[str], failed: Column, within_s: int
) -> DataFrame:
    """Return all failures, each with the ``first_seq`` of its run of consecutive failures."""
    histories = _with_previous_failure(Histories.of(events, keys, TIME_ORDER), failed)
    run_start = F.when(
        failed & ~_is_consecutive_failure(failed, within_s), F.struct(*TIME_ORDER)
    )
    failures = histories.with_earlier(_start=running_max(run_start)).rows.filter(failed)
    first_seq = F.coalesce(run_start, F.col("_start"))["seq"]
    return failures.withColumn("first_seq", first_seq).drop("_start", "previous_s")


def failure_bursts(
    events: DataFrame, keys: Sequence[str], failed: Column, within_s: int
) -> DataFrame:
    """Check a key ``within_s`` seconds after each failure and report two or more pending failures.

    A check runs after all events in the same second and clears the pending failures. A non-failure
    also clears them, but does not cancel scheduled checks. Each failure is therefore counted by the
    next check, unless a non-failure occurs first.

    Returns:
        ``*keys, checked_s, first_fail_s, last_fail_s, failures``
    """

    def make_entry(time_s: Column, is_check: bool, is_failure: Column) -> Column:
        return F.struct(
            time_s.alias("time_s"),
            F.lit(is_check).alias("is_check"),
            is_failure.alias("failed"),
        )

    event = make_entry(F.col("epoch_s"), False, failed.eqNullSafe(True))
    check = make_entry(F.col("epoch_s") + within_s, True, F.lit(False))
    entries = F.when(failed, F.array(event, check)).otherwise(F.array(event))
    timeline = events.select(*keys, "seq", F.inline(entries))

    next_reset = running_min(F.when(~F.col("failed"), F.struct("time_s", "is_check")))
    histories = Histories.of(timeline, keys, ["time_s", "is_check", "seq"])
    return (
        histories.with_later(cleared_by=next_reset)
        .rows.filter(F.col("failed") & F.col("cleared_by.is_check"))
        .groupBy(*keys, F.col("cleared_by.time_s").alias("checked_s"))
        .agg(
            F.min("time_s").alias("first_fail_s"),
            F.max("time_s").alias("last_fail_s"),
            F.count("*").alias("failures"),
        )
        .filter(F.col("failures") >= 2)
    )


def _with_previous_failure(histories: Histories, failed: Column) -> Histories:
    return histories.with_previous({"previous_s": F.when(failed, F.col("epoch_s"))})


def _is_consecutive_failure(failed: Column, within_s: int) -> Column:
    return (failed & (F.col("epoch_s") < F.col("previous_s") + within_s)).eqNullSafe(
        True
    )
