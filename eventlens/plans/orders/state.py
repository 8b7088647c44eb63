"""Maintain a table of each order's current state from the order event stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.histories import TIME_ORDER
from eventlens.plans.orders.timeouts import (
    ORDER_KEY,
    ORDERS_TABLE,
    is_create,
    is_pay,
    stream_orders,
)
from eventlens.sources import Source
from eventlens.streaming import StreamRun, replay, streaming_job

STATE_OUTPUT = "order_state"


def order_states(orders: DataFrame) -> DataFrame:
    """Aggregate batch or streaming events per order. The result is independent of arrival order."""
    time_s = F.col("epoch_s")
    last_event = F.max(F.struct(*TIME_ORDER, "event_type"))
    return orders.groupBy(*ORDER_KEY).agg(
        F.min(F.when(is_create(), time_s)).alias("created_s"),
        F.min(F.when(is_pay(), time_s)).alias("paid_s"),
        last_event["event_type"].alias("last_event_type"),
        last_event["epoch_s"].alias("last_event_s"),
        F.count("*").alias("event_count"),
    )


@streaming_job
def start_order_state(run: StreamRun, source: Source) -> StreamingQuery:
    """Upsert each changed order into the keyed output ``order_state``."""
    return run.start_upserting(
        STATE_OUTPUT, ORDER_KEY, stream_orders(run, source), order_states
    )


def order_state_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's first creation time, first payment time, last event and event count."""
    run = replay(spark, data_dir, start_order_state, ORDERS_TABLE)
    return run.keyed_table(STATE_OUTPUT, ORDER_KEY).read()
