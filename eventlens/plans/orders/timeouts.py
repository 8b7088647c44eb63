"""Determine whether each created order is paid before its deadline.

Each create event is tracked independently. Under the **strict** rule the order's next event must be
the payment, and any other event before the deadline ends the match without an outcome. The
**relaxed** rule skips such events. The deadline is exclusive.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.nulls import all_not_null
from eventlens.functions.times import MINUTE_S
from eventlens.operators.measures import row_count
from eventlens.operators.sequences import MATCHED, TIMEOUT, SequencePattern
from eventlens.operators.windows import LAST_HOUR, Sliding
from eventlens.sources import Source, read_table, schemas
from eventlens.streaming import (
    Feed,
    MicroBatch,
    StreamRun,
    Until,
    decided_attempts,
    follow,
    replay,
    start_matching,
    streaming_job,
    waiting_attempts,
)

ORDERS_TABLE = "order_events"
ORDER_KEY = ("order_id",)
DEADLINE_S = 15 * MINUTE_S

PAID_OUTPUT = "pay"
TIMEOUT_OUTPUT = "timeout"
RATE_OUTPUT = "timeout_rate"

# Outcome messages. Consumers match on the exact text, so do not fix the spelling.
PAID_MESSAGE = "order payed successfully"
TIMEOUT_MESSAGE = "order time out"


def is_create() -> Column:
    """Return a predicate that matches create events."""
    return F.col("event_type") == "create"


def is_pay() -> Column:
    """Return a predicate that matches payment events."""
    return F.col("event_type") == "pay"


def read_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read stored order events, dropping rows with a null order ID or timestamp."""
    return read_table(spark, data_dir, ORDERS_TABLE).filter(
        all_not_null(*ORDER_KEY, "epoch_s")
    )


def stream_orders(run: StreamRun, source: Source) -> DataFrame:
    """Read the order event stream, dropping rows with a null order ID or timestamp."""
    return run.read(source, schemas.ORDER_EVENTS).filter(
        all_not_null(*ORDER_KEY, "epoch_s")
    )


def payment_pattern(
    deadline_s: int = DEADLINE_S, *, strict: bool = True
) -> SequencePattern:
    """Build the sequence pattern for ``create`` followed by ``pay``."""
    return SequencePattern(
        ORDER_KEY, {"create": is_create(), "pay": is_pay()}, deadline_s, strict
    )


def creation_columns() -> list[Column | str]:
    """Return ``create_seq, order_id, create_s`` for a :func:`payment_pattern` match attempt."""
    create = F.col("create")
    return [
        create["seq"].alias("create_seq"),
        *ORDER_KEY,
        create["epoch_s"].alias("create_s"),
    ]


@streaming_job
def start_order_timeouts(
    run: StreamRun, source: Source, *, deadline_s: int = DEADLINE_S
) -> StreamingQuery:
    """Route created orders to the ``pay`` or ``timeout`` output using the strict rule.

    A timeout is written once event time has reached the deadline.
    """

    def select_outcomes(
        attempts: DataFrame, status: str, channel: str, message: str
    ) -> DataFrame:
        return attempts.filter(F.col("status") == status).select(
            F.col("create.seq").alias("create_seq"),
            *ORDER_KEY,
            F.lit(channel).alias("channel"),
            F.lit(message).alias("message"),
        )

    select_paid = partial(
        select_outcomes, status=MATCHED, channel=PAID_OUTPUT, message=PAID_MESSAGE
    )
    select_unpaid = partial(
        select_outcomes, status=TIMEOUT, channel=TIMEOUT_OUTPUT, message=TIMEOUT_MESSAGE
    )
    outputs = {PAID_OUTPUT: select_paid, TIMEOUT_OUTPUT: select_unpaid}
    return start_matching(
        run, stream_orders(run, source), payment_pattern(deadline_s), outputs
    )


def order_timeout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the paid and timed-out orders under the strict rule."""
    return _read_order_outcomes(
        replay(spark, data_dir, start_order_timeouts, ORDERS_TABLE)
    )


def read_pending_orders(run: StreamRun, deadline_s: int = DEADLINE_S) -> DataFrame:
    """Read the pending orders from the state of a stopped :func:`start_order_timeouts` job."""
    return waiting_attempts(run, payment_pattern(deadline_s)).select(
        *creation_columns(),
        F.col("deadline").alias("deadline_s"),
        F.col("remaining").alias("remaining_s"),
    )


def orders_awaiting_payment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the stored events without expiring remaining state, and return the pending orders."""
    run = replay(
        spark, data_dir, start_order_timeouts, ORDERS_TABLE, until=Until.CAUGHT_UP
    )
    return read_pending_orders(run)


@streaming_job
def start_relaxed_payments(
    run: StreamRun, source: Source, *, deadline_s: int = DEADLINE_S
) -> StreamingQuery:
    """Route created orders to the ``pay`` or ``timeout`` output using the relaxed rule."""

    def select_outcomes(attempts: DataFrame, status: str) -> DataFrame:
        return attempts.filter(F.col("status") == status).select(
            *creation_columns(),
            "status",
            F.col("pay.seq").alias("pay_seq"),
            F.col("pay.epoch_s").alias("pay_s"),
        )

    outputs = {
        PAID_OUTPUT: partial(select_outcomes, status=MATCHED),
        TIMEOUT_OUTPUT: partial(select_outcomes, status=TIMEOUT),
    }
    pattern = payment_pattern(deadline_s, strict=False)
    return start_matching(run, stream_orders(run, source), pattern, outputs)


def order_payment_relaxed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each created order was paid within 15 minutes, ignoring intervening events."""
    return _read_order_outcomes(
        replay(spark, data_dir, start_relaxed_payments, ORDERS_TABLE)
    )


@streaming_job
def start_timeout_rate(
    run: StreamRun,
    source: Source,
    *,
    window: Sliding = LAST_HOUR,
    deadline_s: int = DEADLINE_S,
) -> StreamingQuery:
    """Write the timeout rate of orders created in each window to the ``timeout_rate`` output.

    A window is written once event time has reached the deadline of its last possible order.
    """
    pattern = payment_pattern(deadline_s, strict=False)
    measures = {
        "created": row_count(),
        "timed_out": row_count(F.col("status") == TIMEOUT),
    }

    def process_batch(batch: MicroBatch, orders: DataFrame) -> None:
        attempts = decided_attempts(batch, "orders", orders, pattern)
        spans = window.with_span(attempts.select("create.epoch_s", "status"))
        counts = batch.close_windows(
            "counts", spans, [], window, measures, wait_s=deadline_s - 1
        )
        rate = F.col("timed_out") / F.col("created")
        batch.emit(RATE_OUTPUT, counts.withColumn("timeout_rate", rate))

    return follow(
        run, process_batch, orders=Feed(stream_orders(run, source), run.wait_s())
    )


def order_timeout_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order timeout rate per one-hour sliding window, to detect payment outages."""
    return (
        replay(spark, data_dir, start_timeout_rate, ORDERS_TABLE)
        .table(RATE_OUTPUT)
        .read()
    )


def _read_order_outcomes(run: StreamRun) -> DataFrame:
    return run.table(PAID_OUTPUT).read().unionByName(run.table(TIMEOUT_OUTPUT).read())
