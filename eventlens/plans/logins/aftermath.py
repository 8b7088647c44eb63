"""Activity after a login alert: purchases on the account and requests from the IP address."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.nulls import all_not_null
from eventlens.functions.text import is_non_empty
from eventlens.functions.times import HOUR_S, MINUTE_S
from eventlens.operators.histories import TIME_ORDER
from eventlens.operators.intervals import filter_after_triggers
from eventlens.plans.logins.alerts import (
    LOGINS_TABLE,
    USER_KEY,
    find_alerts,
    find_new_alerts,
    read_logins,
    stream_logins,
)
from eventlens.plans.shop.views import BUY, read_history
from eventlens.session import materialize
from eventlens.sources import ACCESS_LOG, Source, schemas
from eventlens.streaming import (
    Feed,
    MicroBatch,
    StreamRun,
    follow,
    replay,
    streaming_job,
)

REQUESTS_OUTPUT = "alerted_requests"


def find_purchases_after_alerts(
    shop_events: DataFrame, logins: DataFrame, within_s: int = HOUR_S
) -> DataFrame:
    """Return purchases made less than ``within_s`` after an alert on the buyer's account."""
    alerts = materialize(find_alerts(logins).select(*USER_KEY, *TIME_ORDER))
    purchases = shop_events.filter(
        (F.col("behavior") == BUY) & all_not_null(*USER_KEY, "epoch_s")
    )
    # The shop history contains duplicate rows.
    purchases = purchases.select(*USER_KEY, "item_id", *TIME_ORDER).distinct()
    return filter_after_triggers(purchases, alerts, USER_KEY, within_s).select(
        F.col("seq").alias("buy_seq"),
        *USER_KEY,
        "item_id",
        F.col("epoch_s").alias("buy_s"),
        F.col("trigger.epoch_s").alias("last_alert_s"),
        F.col("triggers").alias("alerts"),
    )


def purchases_after_login_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find possible fraud: purchases within an hour after a login alert on the same account."""
    return find_purchases_after_alerts(
        read_history(spark, data_dir), read_logins(spark, data_dir)
    )


@streaming_job
def start_alerted_requests(
    run: StreamRun,
    login_source: Source,
    log_source: Source,
    *,
    within_s: int = 15 * MINUTE_S,
) -> StreamingQuery:
    """Write the requests an IP makes after triggering a login alert to ``alerted_requests``.

    Each request is emitted with its latest preceding alert, once both feeds have advanced past its
    event time.
    """

    def process_batch(
        batch: MicroBatch, logins: DataFrame, requests: DataFrame
    ) -> None:
        alerts = find_new_alerts(batch, logins).filter(is_non_empty(F.col("ip")))
        alerts = batch.cache(
            batch.with_carried("alerts", alerts.select("ip", *USER_KEY, *TIME_ORDER))
        )
        batch.carry(
            "alerts", alerts.filter(F.col("epoch_s") + within_s > batch.after.watermark)
        )
        ready_requests = batch.settle("requests", requests, lambda df: df, reach=0)
        matched_requests = filter_after_triggers(
            ready_requests, alerts, ["ip"], within_s
        ).select(
            F.col("seq").alias("request_seq"),
            "ip",
            "url",
            F.col("epoch_s").alias("request_s"),
            F.col("trigger.epoch_s").alias("alert_s"),
            "trigger.user_id",
        )
        batch.emit(REQUESTS_OUTPUT, matched_requests)

    requests = run.read_events(log_source, ACCESS_LOG, schemas.NUMBERED_LINES)
    return follow(
        run,
        process_batch,
        logins=Feed(stream_logins(run, login_source), run.wait_s()),
        requests=Feed(
            requests.select("ip", "url", *TIME_ORDER), run.wait_s(ACCESS_LOG.delay_s)
        ),
    )


def alerted_ip_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests each IP made in the 15 minutes after it triggered a login alert."""
    run = replay(spark, data_dir, start_alerted_requests, LOGINS_TABLE, ACCESS_LOG.feed)
    return run.table(REQUESTS_OUTPUT).read()
