"""Forecast each active item's views for the next hour.

Uses a linear model over the item's recent view counts. Each count is first adjusted for the shop's
daily seasonality, so one set of coefficients fits both rising morning and falling evening traffic.
"""

from __future__ import annotations

from statistics import fmean

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.times import HOUR_S, MINUTE_S, utc_hour
from eventlens.operators.learning import fit_linear
from eventlens.operators.measures import row_count
from eventlens.operators.windows import HOURS, WINDOW_END, sliding_aggregate
from eventlens.plans.shop.views import VIEW, is_behavior, read_history
from eventlens.session import materialize

TEST_HOURS = 24

# The final minutes of an hour indicate whether a promotion is ramping up or winding down.
_CLOSING_S = 15 * MINUTE_S

_FEATURES = (
    "last_hour",
    "last_minutes",
    "second_last_hour",
    "third_last_hour",
    "last_day",
)


def forecast_views(events: DataFrame, test_hours: int = TEST_HOURS) -> DataFrame:
    """Train on all but the last ``test_hours`` and forecast each held-out hour one step ahead.

    Returns:
        ``item_id, hour_end_s, previous_views, actual_views, predicted_views`` for each test hour
        and each item that was viewed in the previous hour.
    """
    is_end_of_hour = F.pmod("epoch_s", F.lit(HOUR_S)) >= HOUR_S - _CLOSING_S
    measures = {"views": row_count(), "closing_views": row_count(is_end_of_hour)}
    hourly_views = materialize(
        sliding_aggregate(events, ["item_id"], HOURS, measures, where=is_behavior(VIEW))
    )
    last_end_s = hourly_views.agg(F.max(WINDOW_END)).first()[0] or 0
    train_end_s = last_end_s - test_hours * HOUR_S
    seasonality = _compute_daily_seasonality(
        hourly_views.filter(F.col(WINDOW_END) <= train_end_s)
    )
    examples = _build_training_examples(hourly_views, seasonality).filter(
        F.col("hour_end_s") <= last_end_s
    )
    is_training = F.col("hour_end_s") <= train_end_s
    model = fit_linear(examples.filter(is_training), _FEATURES, "actual_views")
    predicted = F.greatest(model.prediction(), F.lit(0.0))
    return (
        examples.filter(~is_training)
        .withColumn("predicted_views", predicted)
        .drop(*_FEATURES)
    )


def item_views_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual views of active items for the last 24 hours of the history."""
    return forecast_views(read_history(spark, data_dir))


def _compute_daily_seasonality(hourly_views: DataFrame) -> list[float]:
    """Return each UTC hour's share of daily views, based on median hourly totals."""
    totals = hourly_views.groupBy(WINDOW_END).agg(F.sum("views").alias("views"))
    medians = dict(
        totals.groupBy(utc_hour(F.col(WINDOW_END))).agg(F.median("views")).collect()
    )
    fill_value = fmean(medians.values()) if medians else 1.0
    views = [medians.get(hour, fill_value) for hour in range(24)]
    return [count / sum(views) for count in views]


def _build_training_examples(
    hourly_views: DataFrame, seasonality: list[float]
) -> DataFrame:
    """Build lag features for each item and hour with views, labelled with the next hour's views."""
    end_s = F.col(WINDOW_END)
    hourly_shares = F.lit(seasonality)
    # An item has at most one row per hour here.
    item_window = Window.partitionBy("item_id").orderBy(WINDOW_END)

    def sum_views_between(start_offset: int, end_offset: int) -> Column:
        frame = item_window.rangeBetween(start_offset * HOUR_S, end_offset * HOUR_S)
        return F.zeroifnull(F.sum("views").over(frame))

    def get_hourly_share(offset: int) -> Column:
        return F.get(hourly_shares, utc_hour(end_s + offset * HOUR_S).cast("int"))

    views_per_day = (
        F.col("views") / get_hourly_share(0),
        F.col("closing_views") / get_hourly_share(0),
        sum_views_between(-1, -1) / get_hourly_share(-1),
        sum_views_between(-2, -2) / get_hourly_share(-2),
        sum_views_between(-23, 0),
    )
    return hourly_views.select(
        "item_id",
        (end_s + HOUR_S).alias("hour_end_s"),
        F.col("views").alias("previous_views"),
        sum_views_between(1, 1).alias("actual_views"),
        *(
            (rate * get_hourly_share(1)).alias(name)
            for name, rate in zip(_FEATURES, views_per_day)
        ),
    )
