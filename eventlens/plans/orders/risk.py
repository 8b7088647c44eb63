"""Predict, at creation time, the probability that an order misses its payment deadline.

More orders go unpaid at night and during payment outages, so the features cover the time of day
and recent payment volume relative to order volume.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.nulls import all_not_null
from eventlens.functions.numbers import floor_to
from eventlens.functions.times import DAY_S, MINUTE_S
from eventlens.operators.learning import fit_logistic
from eventlens.plans.orders.payments import first_payments
from eventlens.plans.orders.timeouts import DEADLINE_S, ORDER_KEY, read_orders
from eventlens.session import materialize

SCORED_SPAN_S = 2 * DAY_S

_LOOKBACK_MINUTES = (5, 15, 45)
_DAILY_HARMONICS = (1, 2)
_MILESTONES = ("created", "paid", "expired")


def score_timeout_risk(
    events: DataFrame, deadline_s: int = DEADLINE_S, scored_span_s: int = SCORED_SPAN_S
) -> DataFrame:
    """Score orders from the last ``scored_span_s`` with a model trained on earlier outcomes.

    Returns:
        ``order_id, create_s, timed_out, risk``. Scores use only events before the order's creation.
    """
    create_s = F.col("create_s")
    is_paid = (F.col("pay_s") < create_s + deadline_s).eqNullSafe(True)
    orders = materialize(first_payments(events).withColumn("timed_out", ~is_paid))
    training_cutoff_s = (orders.agg(F.max(create_s)).first()[0] or 0) - scored_span_s
    features = _build_features()
    dataset = (
        orders.withColumn("minute_s", floor_to(create_s, MINUTE_S))
        .join(
            materialize(_count_recent_activity(orders, deadline_s)), "minute_s", "left"
        )
        .withColumns(features)
    )
    training_set = dataset.filter(create_s + deadline_s <= training_cutoff_s)
    risk = fit_logistic(training_set, list(features), "timed_out").prediction()
    scoring_set = dataset.filter(create_s > training_cutoff_s)
    return scoring_set.select(*ORDER_KEY, create_s, "timed_out", risk.alias("risk"))


def order_timeout_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the predicted risk and actual outcome of each order from the last two days."""
    return score_timeout_risk(read_orders(spark, data_dir))


def _count_recent_activity(orders: DataFrame, deadline_s: int) -> DataFrame:
    """Count the orders created, paid and expired in the lookback windows before each minute."""
    expired_s = F.when(F.col("timed_out"), F.col("create_s") + deadline_s)
    milestones = orders.select("create_s", "pay_s", expired_s).toDF(*_MILESTONES)
    per_minute = (
        milestones.unpivot([], _MILESTONES, "milestone", "epoch_s")
        .filter(all_not_null("epoch_s"))
        .groupBy("milestone", floor_to(F.col("epoch_s"), MINUTE_S).alias("minute_s"))
        .count()
    )

    def count_recent(milestone: str, minutes: int) -> Column:
        condition = (F.col("milestone") == milestone) & (F.col("age") <= minutes)
        return F.sum(F.when(condition, F.col("count"))).alias(f"{milestone}_{minutes}")

    return (
        per_minute.withColumn(
            "age", F.explode(F.sequence(F.lit(1), F.lit(max(_LOOKBACK_MINUTES))))
        )
        .groupBy((F.col("minute_s") + F.col("age") * MINUTE_S).alias("minute_s"))
        .agg(
            *(
                count_recent(name, minutes)
                for name in _MILESTONES
                for minutes in _LOOKBACK_MINUTES
            )
        )
    )


def _build_features() -> dict[str, Column]:
    features = {}
    day_angle = F.pmod("create_s", F.lit(DAY_S)) * (2 * math.pi / DAY_S)
    for harmonic in _DAILY_HARMONICS:
        features[f"day_sin_{harmonic}"] = F.sin(harmonic * day_angle)
        features[f"day_cos_{harmonic}"] = F.cos(harmonic * day_angle)
    for minutes in _LOOKBACK_MINUTES:
        created, paid, expired = (
            F.zeroifnull(f"{name}_{minutes}") for name in _MILESTONES
        )
        # Additive smoothing: one extra created and paid order stabilizes low-traffic ratios.
        features[f"paying_share_{minutes}"] = (paid + 1) / (created + paid + 2)
        features[f"expired_share_{minutes}"] = expired / (expired + paid + 1)
    return features
