"""Alternative item popularity rankings, plus streak and conversion metrics for top items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.nulls import all_not_null
from eventlens.operators.measures import row_count
from eventlens.operators.ranking import (
    DEFAULT_RANKS,
    RANK,
    rank_windows,
    top_n,
    with_rank,
)
from eventlens.operators.sketches import sliding_distinct_estimate
from eventlens.operators.windows import (
    HOURS,
    LAST_HOUR,
    WINDOW_END,
    aggregate_streaks,
    sliding_aggregate,
    sliding_distinct_count,
)
from eventlens.plans.shop.hot_items import hot_items
from eventlens.plans.shop.views import BUY, CART, VIEW, is_behavior, read_history


def hot_items_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most viewed items per category and hour, with the category's total views."""
    views = _read_views(spark, data_dir, "item_id", "category_id")
    counts = sliding_aggregate(
        views, ["category_id", "item_id"], HOURS, {"views": row_count()}
    )
    group_keys = [WINDOW_END, "category_id"]
    top_items = top_n(counts, group_keys, [F.desc("views"), "item_id"], DEFAULT_RANKS)
    # Summing with a window function would shuffle all of a category's items to a single task.
    totals = counts.groupBy(*group_keys).agg(F.sum("views").alias("category_views"))
    return (
        top_items.join(totals, group_keys)
        .select(*group_keys, RANK, "item_id", "views", "category_views")
        .withColumnRenamed(WINDOW_END, "hour_end_s")
    )


def hot_items_by_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank items per sliding hour by distinct viewers, which reloads and crawlers can't inflate."""
    views = _read_views(spark, data_dir, "item_id", "user_id")
    viewers = sliding_distinct_count(
        views, ["item_id"], LAST_HOUR, "user_id", "viewers"
    )
    return rank_windows(viewers, "item_id", "viewers")


def approx_unique_viewers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact views and approximate distinct viewers per category and sliding hour."""
    views = _read_views(spark, data_dir, "user_id", "category_id")
    counts = sliding_distinct_estimate(views, ["category_id"], LAST_HOUR, "user_id")
    return counts.select(
        "category_id",
        WINDOW_END,
        F.col("events").alias("views"),
        F.col("members").alias("viewers"),
    )


def hot_item_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's streaks of consecutive top-five windows, with best rank and peak views."""
    return aggregate_streaks(
        hot_items(read_history(spark, data_dir), LAST_HOUR),
        ["item_id"],
        LAST_HOUR,
        F.count("*").alias("window_count"),
        F.min(RANK).alias("best_rank"),
        F.max("views").alias("peak_views"),
    )


def trending_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five items with the largest hour-over-hour gain in views per sliding window."""
    # Duplicate each view one hour later to compute previous_views without a self-join.
    lags = F.lit([0, LAST_HOUR.size_s])
    age_s = F.col("age_s")
    views = _read_views(spark, data_dir, "item_id").withColumn("age_s", F.explode(lags))
    counts = sliding_aggregate(
        views.withColumn("epoch_s", F.col("epoch_s") + age_s),
        ["item_id"],
        LAST_HOUR,
        {"views": row_count(age_s == 0), "previous_views": row_count(age_s > 0)},
    )
    gains = counts.withColumn("gain", F.col("views") - F.col("previous_views"))
    return rank_windows(gains.filter(F.col("gain") > 0), "item_id", "gain")


def hot_item_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cart counts, purchase counts and purchase rank for each window's most viewed items."""
    events = read_history(spark, data_dir)
    measures = {
        "carts": row_count(is_behavior(CART)),
        "buys": row_count(is_behavior(BUY)),
    }
    is_conversion = is_behavior(CART, BUY)
    conversions = sliding_aggregate(
        events, ["item_id"], LAST_HOUR, measures, where=is_conversion
    )
    top_items = hot_items(events, LAST_HOUR).join(
        conversions, [WINDOW_END, "item_id"], "left"
    )
    # Reference both counts to keep the two subplans identical, so that Spark reuses the scan.
    sold_items = conversions.filter((F.col("buys") > 0) & (F.col("carts") >= 0))
    ranked = with_rank(
        top_items.fillna(0, list(measures)), sold_items, "item_id", "buys", "buy_rank"
    )
    return ranked.withColumn(
        "buy_rank", F.when(F.col("buys") > 0, F.col("buy_rank"))
    ).select(WINDOW_END, RANK, "item_id", "views", *measures, "buy_rank")


def _read_views(spark: SparkSession, data_dir: str, *required_cols: str) -> DataFrame:
    """Read the stored view events where ``epoch_s`` and all ``required_cols`` are non-null."""
    is_view = F.col("behavior") == VIEW
    return read_history(spark, data_dir).filter(
        is_view & all_not_null("epoch_s", *required_cols)
    )
