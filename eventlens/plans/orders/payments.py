"""Match payments to create events, flag payment exceptions and measure payment delays."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.nulls import all_not_null
from eventlens.functions.numbers import floor_to
from eventlens.functions.times import DAY_S
from eventlens.operators.histories import (
    TIME_ORDER,
    Histories,
    running_max,
    running_min,
)
from eventlens.operators.intervals import interval_join
from eventlens.plans.orders.timeouts import (
    DEADLINE_S,
    ORDER_KEY,
    ORDERS_TABLE,
    is_create,
    is_pay,
    read_orders,
    stream_orders,
)
from eventlens.sources import Source
from eventlens.streaming import (
    Feed,
    MicroBatch,
    StreamRun,
    follow,
    replay,
    streaming_job,
)

PAIRS_OUTPUT = "pairs"

# The relative rank error of approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1_000


@streaming_job
def start_payment_pairs(
    run: StreamRun, source: Source, *, deadline_s: int = DEADLINE_S
) -> StreamingQuery:
    """Join each create event to every payment before its deadline and write to ``pairs``.

    Pairs are written once the deadline has passed. Unpaid create events have null payment columns.
    """

    def process_batch(batch: MicroBatch, orders: DataFrame) -> None:
        events = batch.with_carried("orders", orders.filter(is_create() | is_pay()))
        batch.carry(
            "orders",
            events.filter(F.col("epoch_s") + deadline_s > batch.after.watermark),
        )
        events = events.withColumn("last_second_s", F.col("epoch_s") + deadline_s - 1)
        is_due = is_create() & batch.has_just_passed("last_second_s")
        create, pay = F.col("start"), F.col("follower")
        pairs = interval_join(events, ORDER_KEY, is_due, is_pay(), deadline_s).select(
            create["seq"].alias("create_seq"),
            pay["seq"].alias("pay_seq"),
            *ORDER_KEY,
            create["epoch_s"].alias("create_s"),
            pay["epoch_s"].alias("pay_s"),
            (pay["epoch_s"] - create["epoch_s"]).alias("delay_s"),
        )
        batch.emit(PAIRS_OUTPUT, pairs)

    return follow(
        run, process_batch, orders=Feed(stream_orders(run, source), run.wait_s())
    )


def order_payment_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join each create event to every payment for the same order within 15 minutes."""
    return (
        replay(spark, data_dir, start_payment_pairs, ORDERS_TABLE)
        .table(PAIRS_OUTPUT)
        .read()
    )


def payment_exceptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orphaned, duplicate and late payments, which need a refund or review."""
    events = read_orders(spark, data_dir).filter(is_create() | is_pay())
    histories = Histories.of(events, ORDER_KEY, TIME_ORDER).with_earlier(
        create=running_max(F.when(is_create(), F.struct(*TIME_ORDER))),
        pay=running_max(F.when(is_pay(), F.struct(*TIME_ORDER))),
    )
    create = F.col("create")
    reason = (
        F.when(create.isNull(), "no_create")
        .when(F.col("pay") > create, "paid_again")
        .when(F.col("epoch_s") - create["epoch_s"] >= DEADLINE_S, "after_deadline")
    )
    return histories.rows.filter(is_pay() & reason.isNotNull()).select(
        F.col("seq").alias("pay_seq"),
        *ORDER_KEY,
        F.col("epoch_s").alias("pay_s"),
        create["epoch_s"].alias("create_s"),
        reason.alias("reason"),
    )


def first_payments(orders: DataFrame) -> DataFrame:
    """Return each created order's first ``create_s`` and first ``pay_s`` at or after it, if any."""
    time_s = F.col("epoch_s")
    events = orders.filter(is_create() | is_pay()).withColumn("pays", is_pay())
    create_s = F.when(~F.col("pays"), time_s)
    # Sort create events before payments within the same second.
    histories = Histories.of(events, ORDER_KEY, ["epoch_s", "pays", "seq"])
    pay_s = F.when(F.col("pays") & all_not_null("created_s"), time_s)
    return (
        histories.with_earlier(created_s=running_min(create_s))
        .rows.groupBy(*ORDER_KEY)
        .agg(F.min(create_s).alias("create_s"), F.min(pay_s).alias("pay_s"))
        .filter(all_not_null("create_s"))
    )


def approx_payment_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily percentiles of the creation-to-payment delay, to help tune the deadline."""
    paid_orders = first_payments(read_orders(spark, data_dir)).filter(
        all_not_null("pay_s")
    )
    delay_s = F.col("pay_s") - F.col("create_s")
    quantiles = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}
    percentiles = F.percentile_approx(
        delay_s, list(quantiles.values()), _PERCENTILE_ACCURACY
    )
    return paid_orders.groupBy(
        floor_to(F.col("create_s"), DAY_S).alias("day_start_s")
    ).agg(
        F.count("*").alias("paid_orders"),
        *(percentiles[i].alias(name) for i, name in enumerate(quantiles)),
    )
