"""Checks on the order timeout job: the orders that it leaves out, and those that it gets wrong."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.lateness import with_lag
from eventlens.operators.sequences import match_sequence
from eventlens.plans.orders.timeouts import (
    creation_columns,
    payment_pattern,
    read_orders,
)
from eventlens.session import materialize

DROPPED = "dropped"


def order_status_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every create event's status and next event, even if the strict rule emits no outcome."""
    attempts = match_sequence(
        read_orders(spark, data_dir), payment_pattern(), with_next=True
    )
    next_event = F.coalesce("pay", "next_event")
    return attempts.select(
        *creation_columns(),
        "status",
        next_event["event_type"].alias("next_type"),
        next_event["epoch_s"].alias("next_s"),
    )


def order_timeout_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the create events whose status changes if out-of-order events are dropped.

    This measures the impact of running the job with no allowed lateness. A create event that is
    itself late has the live status ``dropped``.
    """
    orders = read_orders(spark, data_dir)
    pattern = payment_pattern()
    on_time_events = materialize(
        with_lag(orders).filter(F.col("lag_s") == 0).drop("lag_s")
    )
    final_statuses, live_statuses = (
        match_sequence(events, pattern).select(
            *creation_columns(), F.col("status").alias(name)
        )
        for events, name in ((orders, "final_status"), (on_time_events, "live_status"))
    )
    join_keys = ["create_seq", "order_id", "create_s"]
    return (
        final_statuses.join(live_statuses, join_keys, "left")
        .fillna(DROPPED, ["live_status"])
        .filter(F.col("live_status") != F.col("final_status"))
        .select(*join_keys, "live_status", "final_status")
    )
