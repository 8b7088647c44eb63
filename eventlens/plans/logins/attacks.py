"""Streaming jobs that detect attacks on accounts and throttle the resulting notifications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.text import is_non_empty
from eventlens.functions.times import MINUTE_S
from eventlens.operators.histories import TIME_ORDER
from eventlens.operators.measures import row_count
from eventlens.operators.ranking import DEFAULT_RANKS, rank_windows
from eventlens.operators.sequences import MATCHED, SequencePattern
from eventlens.operators.throttle import throttle
from eventlens.operators.windows import (
    LAST_HOUR,
    LAST_MINUTE,
    Sliding,
    sliding_distinct_count,
)
from eventlens.plans.logins.alerts import (
    LOGINS_TABLE,
    USER_KEY,
    is_failure,
    is_success,
    find_new_alerts,
    stream_logins,
)
from eventlens.sources import Source
from eventlens.streaming import (
    Feed,
    MicroBatch,
    StreamRun,
    decided_attempts,
    follow,
    replay,
    streaming_job,
)

GUESSED_OUTPUT = "guessed"
SPRAYING_OUTPUT = "spraying"
ATTACKED_OUTPUT = "attacked"
NOTIFICATIONS_OUTPUT = "notifications"
NOTIFICATION_KEY = ("alert_seq",)


@streaming_job
def start_guessed_passwords(
    run: StreamRun, source: Source, *, failures: int = 3, within_s: int = MINUTE_S
) -> StreamingQuery:
    """Write an alert to ``guessed`` when a login succeeds directly after several failures.

    ``known_ip`` indicates whether the user has logged in from that IP before. To compute it, the
    job keeps the first successful login per user and IP in state.
    """
    steps = {f"fail_{i}": is_failure() for i in range(failures)} | {
        "success": is_success()
    }
    pattern = SequencePattern(USER_KEY, steps, within_s)
    user_ip_key = [*USER_KEY, "ip"]
    sort_key = F.struct(*TIME_ORDER)

    def aggregate_known_ips(logins: DataFrame) -> DataFrame:
        successes = logins.filter(is_success() & is_non_empty(F.col("ip"))).groupBy(
            *user_ip_key
        )
        return successes.agg(
            F.min(sort_key).alias("first"), F.max("epoch_s").alias("last_s")
        )

    def process_batch(
        batch: MicroBatch, logins: DataFrame, remembered: DataFrame
    ) -> None:
        known_ips = batch.with_carried("addresses", remembered).groupBy(*user_ip_key)
        known_ips = known_ips.agg(
            F.min("first").alias("first"), F.max("last_s").alias("last_s")
        )
        # A match finalized in a later batch may end with a success that has already arrived.
        batch.carry(
            "addresses", known_ips.filter(F.col("last_s") >= batch.after.watermark)
        )

        attempts = decided_attempts(batch, "logins", logins, pattern)
        matches = attempts.filter(F.col("status") == MATCHED)
        suspicious_logins = matches.select(
            *USER_KEY, "success.*", F.col("fail_0.epoch_s").alias("first_fail_s")
        )
        suspicious_logins = suspicious_logins.join(known_ips, user_ip_key, "left")
        alerts = suspicious_logins.select(
            F.col("seq").alias("success_seq"),
            *user_ip_key,
            "first_fail_s",
            F.col("epoch_s").alias("success_s"),
            (F.col("first") < sort_key).eqNullSafe(True).alias("known_ip"),
        )
        batch.emit(GUESSED_OUTPUT, alerts)

    logins = Feed(stream_logins(run, source), run.wait_s())
    return follow(run, process_batch, remember=aggregate_known_ips, logins=logins)


def login_success_after_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return possible brute-force logins: three failures followed by a success within a minute."""
    return (
        replay(spark, data_dir, start_guessed_passwords, LOGINS_TABLE)
        .table(GUESSED_OUTPUT)
        .read()
    )


@streaming_job
def start_ip_spraying(
    run: StreamRun, source: Source, *, window: Sliding = LAST_MINUTE, accounts: int = 5
) -> StreamingQuery:
    """Write IPs with failed logins on many distinct accounts to the ``spraying`` output."""

    def find_spraying_ips(logins: DataFrame) -> DataFrame:
        counts = sliding_distinct_count(
            logins,
            ["ip"],
            window,
            member="user_id",
            name="accounts",
            measures={"failures": row_count()},
            where=is_failure() & is_non_empty(F.col("ip")),
            watermark=run.watermark(),
        )
        return counts.filter(F.col("accounts") >= accounts)

    return run.start_appending(
        SPRAYING_OUTPUT, stream_logins(run, source), find_spraying_ips
    )


def login_ip_spraying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IPs with failures on five or more accounts in a minute, which per-user rules miss."""
    return (
        replay(spark, data_dir, start_ip_spraying, LOGINS_TABLE)
        .table(SPRAYING_OUTPUT)
        .read()
    )


@streaming_job
def start_most_attacked(
    run: StreamRun,
    source: Source,
    *,
    window: Sliding = LAST_HOUR,
    ranks: int = DEFAULT_RANKS,
) -> StreamingQuery:
    """Write each window's top accounts by login alert count to the ``attacked`` output."""

    def process_batch(batch: MicroBatch, logins: DataFrame) -> None:
        alerts = window.with_span(find_new_alerts(batch, logins))
        counts = batch.close_windows(
            "counts", alerts, USER_KEY, window, {"alerts": row_count()}
        )
        batch.emit(ATTACKED_OUTPUT, rank_windows(counts, "user_id", "alerts", ranks))

    return follow(
        run,
        process_batch,
        logins=Feed(stream_logins(run, source).drop("ip"), run.wait_s()),
    )


def most_attacked_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five accounts by login alerts per one-hour window, sliding every five minutes."""
    return (
        replay(spark, data_dir, start_most_attacked, LOGINS_TABLE)
        .table(ATTACKED_OUTPUT)
        .read()
    )


@streaming_job
def start_alert_throttle(
    run: StreamRun, source: Source, *, pause_s: int = MINUTE_S
) -> StreamingQuery:
    """Upsert at most one notification per account and cooldown period into ``notifications``.

    A notification is written immediately. Each alert suppressed in the following ``pause_s``
    seconds increments its ``held_back`` count.
    """

    def process_batch(batch: MicroBatch, logins: DataFrame) -> None:
        alerts = find_new_alerts(batch, logins).select(
            *USER_KEY, *TIME_ORDER, F.lit(1).alias("events")
        )
        throttled = throttle(
            batch.cache(batch.with_carried("pauses", alerts)), USER_KEY, pause_s
        )
        batch.carry(
            "pauses",
            throttled.filter(F.col("epoch_s") + pause_s > batch.after.watermark),
        )
        notifications = throttled.select(
            F.col("seq").alias("alert_seq"),
            *USER_KEY,
            F.col("epoch_s").alias("alert_s"),
            (F.col("events") - 1).alias("held_back"),
        )
        run.upsert(
            NOTIFICATIONS_OUTPUT, NOTIFICATION_KEY, notifications, batch.batch_id
        )

    return follow(
        run,
        process_batch,
        logins=Feed(stream_logins(run, source).drop("ip"), run.wait_s()),
    )


def login_alert_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return at most one notification per account per minute, with its suppressed alert count."""
    run = replay(spark, data_dir, start_alert_throttle, LOGINS_TABLE)
    return run.keyed_table(NOTIFICATIONS_OUTPUT, NOTIFICATION_KEY).read()
