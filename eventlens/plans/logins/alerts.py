"""Alerts for repeated login failures per user, using three detection rules.

* **Burst**: two or more failures have accumulated two seconds after a failure. Emits one alert.
* **Consecutive**: a failure directly follows another in arrival order. Alerts immediately.
* **Pattern**: any number of consecutive failures in event-time order. Can wait for late events.

Any other event from the same user resets the failure sequence. The IP address is ignored.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.nulls import all_not_null
from eventlens.operators.failures import consecutive_failures, failure_bursts
from eventlens.operators.histories import ARRIVAL_ORDER
from eventlens.operators.memory import previous_rows
from eventlens.operators.sequences import MATCHED, SequencePattern
from eventlens.sources import Source, read_table, schemas
from eventlens.streaming import (
    Feed,
    MicroBatch,
    StreamRun,
    follow,
    replay,
    start_matching,
    streaming_job,
)

LOGINS_TABLE = "login_events"
USER_KEY = ("user_id",)
WITHIN_S = 2

BURSTS_OUTPUT = "bursts"
CONSECUTIVE_OUTPUT = "consecutive"
PATTERN_OUTPUT = "CEP"

# Alert message templates. Consumers match on the exact text, so do not fix the missing space.
WARNING = "login failed ... in {within_s} seconds"
BURST_WARNING = "login failed ... in {within_s} seconds for %stimes"


def is_failure() -> Column:
    """Return a predicate that matches failed logins."""
    return F.col("event_type") == "fail"


def is_success() -> Column:
    """Return a predicate that matches successful logins."""
    return F.col("event_type") == "success"


def read_logins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored login events, dropping rows with a null user ID or timestamp."""
    return read_table(spark, data_dir, LOGINS_TABLE).filter(
        all_not_null(*USER_KEY, "epoch_s")
    )


def stream_logins(run: StreamRun, source: Source) -> DataFrame:
    """Read the login event stream, dropping rows with a null user ID or timestamp."""
    return run.read(source, schemas.LOGIN_EVENTS).filter(
        all_not_null(*USER_KEY, "epoch_s")
    )


def find_alerts(logins: DataFrame) -> DataFrame:
    """Return failures that directly follow another failure by the same user within two seconds."""
    return consecutive_failures(logins, USER_KEY, is_failure(), WITHIN_S)


def find_new_alerts(batch: MicroBatch, logins: DataFrame) -> DataFrame:
    """Return the :func:`find_alerts` rows that are finalized in this micro-batch."""
    return batch.settle("logins", logins, find_alerts, reach=WITHIN_S)


@streaming_job
def start_login_bursts(
    run: StreamRun, source: Source, *, within_s: int = WITHIN_S
) -> StreamingQuery:
    """Write an alert for each burst of login failures to the ``bursts`` output.

    A user is checked ``within_s`` after each failure, once event time has passed that second.
    """
    detect_bursts = partial(
        failure_bursts, keys=USER_KEY, failed=is_failure(), within_s=within_s
    )
    message = F.format_string(BURST_WARNING.format(within_s=within_s), "failures")

    def process_batch(batch: MicroBatch, logins: DataFrame) -> None:
        # Double the lookback: each check depends on earlier checks, which depend on older failures.
        bursts = batch.settle(
            "logins", logins, detect_bursts, reach=2 * within_s, due="checked_s"
        )
        batch.emit(
            BURSTS_OUTPUT, bursts.drop("checked_s").withColumn("message", message)
        )

    return follow(
        run,
        process_batch,
        logins=Feed(stream_logins(run, source).drop("ip"), run.wait_s()),
    )


def login_burst_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert whenever a user has two or more failures two seconds after a failed login."""
    return (
        replay(spark, data_dir, start_login_bursts, LOGINS_TABLE)
        .table(BURSTS_OUTPUT)
        .read()
    )


@streaming_job
def start_login_consecutive(
    run: StreamRun, source: Source, *, within_s: int = WITHIN_S
) -> StreamingQuery:
    """Write an immediate alert for consecutive login failures to the ``consecutive`` output.

    Events are processed in arrival order, so an older failure arriving after a newer one also alerts.
    The job stops if new input does not continue the ``seq`` of earlier input.
    """

    def process_batch(
        batch: MicroBatch, logins: DataFrame, remembered: DataFrame
    ) -> None:
        is_processed = F.col("seq") <= F.lit(batch.before.last_seq.get("logins"))
        events = logins.unionByName(remembered.filter(is_processed))
        failures = consecutive_failures(
            events, USER_KEY, F.col("failed"), within_s, order=ARRIVAL_ORDER
        )
        alerts = failures.select(
            "seq",
            *USER_KEY,
            F.col("previous_s").alias("first_fail_s"),
            F.col("epoch_s").alias("last_fail_s"),
            F.lit(WARNING.format(within_s=within_s)).alias("message"),
        )
        batch.emit(CONSECUTIVE_OUTPUT, alerts)

    logins = stream_logins(run, source).withColumn(
        "failed", is_failure().eqNullSafe(True)
    )
    feed = Feed(logins.drop("ip", "event_type"), time=None, in_arrival_order=True)
    return follow(
        run,
        process_batch,
        remember=partial(previous_rows, keys=USER_KEY, order="seq"),
        logins=feed,
    )


def login_consecutive_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each failed login arriving directly after another, within two seconds."""
    run = replay(spark, data_dir, start_login_consecutive, LOGINS_TABLE)
    return run.table(CONSECUTIVE_OUTPUT).read()


@streaming_job
def start_login_pattern(
    run: StreamRun,
    source: Source,
    *,
    key: str = "user_id",
    steps: tuple[str, ...] = ("fail", "fail"),
    within_s: int = WITHIN_S,
) -> StreamingQuery:
    """Write an alert for each match of a login event pattern to the ``CEP`` output.

    A match consists of consecutive events for one ``key`` that have the event types in ``steps``
    and span less than ``within_s``. Matches may overlap.
    """
    conditions = {
        f"step_{i}": F.col("event_type") == step for i, step in enumerate(steps, 1)
    }
    pattern = SequencePattern([key], conditions, within_s)
    first = F.col("step_1")
    last = F.col(f"step_{len(steps)}")

    def build_alerts(attempts: DataFrame) -> DataFrame:
        return attempts.filter(F.col("status") == MATCHED).select(
            first["seq"].alias("first_seq"),
            last["seq"].alias("last_seq"),
            key,
            first["epoch_s"].alias("first_fail_s"),
            last["epoch_s"].alias("last_fail_s"),
            F.lit(WARNING.format(within_s=within_s)).alias("message"),
        )

    logins = run.read(source, schemas.LOGIN_EVENTS).select(
        key, "seq", "event_type", "epoch_s"
    )
    return start_matching(run, logins, pattern, {PATTERN_OUTPUT: build_alerts})


def login_pattern_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an alert for each pair of consecutive failures by a user within two seconds."""
    return (
        replay(spark, data_dir, start_login_pattern, LOGINS_TABLE)
        .table(PATTERN_OUTPUT)
        .read()
    )


@streaming_job
def start_repeated_failures(
    run: StreamRun, source: Source, *, failures: int = 3, within_s: int = WITHIN_S
) -> StreamingQuery:
    """Write an alert to ``CEP`` when a user fails several consecutive logins within a time limit."""
    return start_login_pattern(
        run, source, steps=("fail",) * failures, within_s=within_s
    )


def login_three_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sequence of three consecutive failed logins by a user within two seconds."""
    run = replay(spark, data_dir, start_repeated_failures, LOGINS_TABLE)
    return run.table(PATTERN_OUTPUT).read().drop("message")
