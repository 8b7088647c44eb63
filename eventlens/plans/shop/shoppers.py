"""Co-purchase rankings and shopper cohort retention."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.nulls import all_not_null
from eventlens.functions.numbers import floor_to
from eventlens.functions.times import DAY_S, HOUR_S, MAX_VALID_EPOCH_S
from eventlens.operators.intervals import interval_join
from eventlens.operators.ranking import DEFAULT_RANKS, RANK, top_n
from eventlens.plans.shop.views import BUY, is_behavior, read_history
from eventlens.session import materialize
from eventlens.sources import BEHAVIOR, read_events


def rank_co_purchases(
    events: DataFrame, within_s: int = HOUR_S, ranks: int = DEFAULT_RANKS
) -> DataFrame:
    """Rank each item's co-purchases by distinct users who bought both under ``within_s`` apart.

    Only the first and last purchase per user, item and ``within_s`` time bucket are joined, since
    no other can be closest to a purchase outside the bucket. The join therefore scales with
    distinct items rather than repeat purchases.
    """
    time_s = F.col("epoch_s")
    item = F.col("start.item_id")
    partner = F.col("follower.item_id")
    purchases = events.filter(is_behavior(BUY) & all_not_null("user_id"))
    buckets = purchases.groupBy("user_id", "item_id", floor_to(time_s, within_s))
    bounds = buckets.agg(
        F.array_distinct(F.array(F.min(time_s), F.max(time_s))).alias("ends")
    )
    bounds = materialize(
        bounds.select("user_id", "item_id", F.explode("ends").alias("epoch_s"))
    )

    pairs = interval_join(bounds, ["user_id"], F.lit(True), F.lit(True), within_s)
    pairs = pairs.filter(item != partner)
    unique_pairs = pairs.select(
        "user_id", F.least(item, partner), F.greatest(item, partner)
    ).distinct()
    counts = unique_pairs.toDF("user_id", "low", "high").groupBy("low", "high").count()
    symmetric_pairs = F.explode(F.create_map("low", "high", "high", "low")).alias(
        "item_id", "partner_id"
    )
    co_purchases = counts.select(symmetric_pairs, F.col("count").alias("shared_buyers"))
    ranking = top_n(
        co_purchases, ["item_id"], [F.desc("shared_buyers"), "partner_id"], ranks
    )
    return ranking.select("item_id", RANK, "partner_id", "shared_buyers")


def items_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each item, return the five others that the most users bought within an hour of it."""
    return rank_co_purchases(read_history(spark, data_dir))


def retention(events: DataFrame) -> DataFrame:
    """Compute daily retention for cohorts defined by each user's first active UTC day.

    Events are first deduplicated by user and day, so window partitions have at most one row per day.
    """
    user_days = events.select(
        "user_id", floor_to(F.col("epoch_s"), DAY_S).alias("day_s")
    ).distinct()
    user_days = user_days.withColumn(
        "cohort_day_s", F.min("day_s").over(Window.partitionBy("user_id"))
    )
    days_later = (
        ((F.col("day_s") - F.col("cohort_day_s")) / DAY_S)
        .cast("int")
        .alias("days_later")
    )
    activity = user_days.groupBy("cohort_day_s", days_later).agg(
        F.count("*").alias("active_users")
    )
    cohort_size = F.max("active_users").over(Window.partitionBy("cohort_day_s"))
    return activity.select(
        "cohort_day_s",
        "days_later",
        cohort_size.alias("cohort_users"),
        "active_users",
        (F.col("active_users") / cohort_size).alias("retention"),
    )


def shopper_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily cohort retention across the stored history and the raw feed."""
    is_valid = all_not_null("user_id") & F.col("epoch_s").between(0, MAX_VALID_EPOCH_S)
    history = (
        read_history(spark, data_dir).filter(is_valid).select("user_id", "epoch_s")
    )
    return retention(
        history.union(read_events(spark, data_dir, BEHAVIOR).select(*history.columns))
    )
