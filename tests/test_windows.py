"""Tests for sliding window aggregations and rankings."""

from __future__ import annotations

from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import functions as F

from eventlens.operators.measures import maximum, mean, row_count, total
from eventlens.operators.ranking import rank_windows, ranking_reports
from eventlens.operators.windows import (
    Sliding,
    sliding_aggregate,
    sliding_distinct_count,
)
from eventlens.plans.sensors.minimum import window_minimums
from eventlens.plans.shop.hot_items import ITEMS_REPORT, hot_items
from eventlens.plans.shop.views import count_views
from eventlens.plans.traffic.live import URLS_REPORT, count_requests
from eventlens.sources import ACCESS_LOG, BEHAVIOR, SENSOR, from_rows, schemas
from tests.brute_force import window_ends
from tests.feeds import log_line
from tests.support import assert_same_rows

WINDOWS = [Sliding(7, 7), Sliding(7, 5), Sliding(15, 5), Sliding(60, 5), Sliding(87, 3)]
REPORT_SEPARATOR = "=" * 36

SHOP_LINES = [
    "1,100,7,pv,1511658000",
    "2,100,7,pv,1511658060",
    "3, 200 ,7, pv ,1511658120",
    "4,200,7,buy,1511658180",
    "5,300,8,pv,1511658300",
]


def parse_lines(spark, line_format, lines):
    return line_format.parse(
        from_rows(spark, [(line,) for line in lines], schemas.NUMBERED_LINES)
    )


def random_events(spark, window):
    """Return a DataFrame of random events and a dict of their values by (key, window end)."""
    choice = Random(window.size_s).choice
    rows = [
        (choice("ab"), choice(range(-300, 301)), choice(range(1, 10)))
        for _ in range(80)
    ]
    values_by_group = defaultdict(list)
    for key, epoch_s, value in rows:
        for end_s in window_ends(epoch_s, window):
            values_by_group[key, end_s].append(value)
    null_time_row = ("a", None, 1)
    return (
        spark.createDataFrame(
            [*rows, null_time_row], "key STRING, epoch_s BIGINT, value INT"
        ),
        values_by_group,
    )


@pytest.mark.parametrize("window", WINDOWS, ids=str)
def test_measures_and_builtin_aggregates_match_brute_force(spark, window):
    events_df, values_by_group = random_events(spark, window)
    expected = [
        (*group, len(values), sum(values), max(values))
        for group, values in values_by_group.items()
    ]
    value_col = F.col("value")
    for measures in (
        {"n": row_count(), "sum": total(value_col), "max": maximum(value_col)},
        {"n": row_count(), "sum": F.sum(value_col), "max": F.max(value_col)},
    ):
        assert_same_rows(
            sliding_aggregate(events_df, ["key"], window, measures), expected
        )


@pytest.mark.parametrize("window", WINDOWS, ids=str)
def test_distinct_counts_match_brute_force(spark, window):
    events_df, values_by_group = random_events(spark, window)
    expected = [
        (*group, len(set(values)), len(values))
        for group, values in values_by_group.items()
    ]
    counts_df = sliding_distinct_count(
        events_df, ["key"], window, "value", "values", {"n": row_count()}
    )
    assert_same_rows(counts_df, expected)


@pytest.mark.parametrize("size_s, slide_s", [(0, 5), (5, 0), (5, 10), (-10, -5)])
def test_window_rejects_invalid_size_or_slide(size_s, slide_s):
    with pytest.raises(ValueError, match="positive and at most the size"):
        Sliding(size_s, slide_s)


def test_mean_cannot_be_merged_from_partial_aggregates(spark):
    with pytest.raises(ValueError, match="in parts"):
        mean(F.col("value")).of_parts("average")


def test_window_end_is_exclusive_and_ties_break_by_ascending_key(spark):
    events_df = parse_lines(spark, BEHAVIOR, SHOP_LINES)
    assert hot_items(events_df).count() == 36
    top_two_rows = [
        (end_s, *entry)
        for end_s in range(1511658300, 1511661601, 300)
        for entry in [(1, 100, 2), (2, 200, 1)]
    ]
    assert_same_rows(
        hot_items(events_df, ranks=2), [*top_two_rows, (1511661900, 1, 300, 1)]
    )


@pytest.mark.parametrize("ranks", [1, 3])
def test_pruning_reduces_row_count_and_preserves_rankings(spark, ranks):
    rng = Random(3)
    tied_views = [
        (item_id, epoch_s)
        for item_id in (50, 60, 70, 80)
        for epoch_s in range(0, 20_000, 1_200)
    ]
    long_tail_views = [(rng.randrange(400), rng.randrange(20_000)) for _ in range(600)]
    rows = [
        (1, item_id, 1, "pv", epoch_s)
        for item_id, epoch_s in [*tied_views, *long_tail_views, *(3 * [(-1, 9_000)])]
    ]
    events_df = from_rows(spark, rows, schemas.USER_BEHAVIOR)
    assert (
        count_views(events_df, ranks=ranks).count()
        < 0.6 * count_views(events_df).count()
    )
    unpruned_df = rank_windows(count_views(events_df), "item_id", "views", ranks)
    assert_same_rows(hot_items(events_df, ranks=ranks), unpruned_df)


def test_item_report_layout(spark):
    reports_df = ranking_reports(
        count_views(parse_lines(spark, BEHAVIOR, SHOP_LINES)), ITEMS_REPORT
    )
    assert dict(reports_df.collect())[1511658300].split("\n") == [
        REPORT_SEPARATOR,
        "时间: 2017-11-26 01:05:00.0",
        "NO.1:商品ID：100,浏览量：2,",
        "NO.2:商品ID：200,浏览量：1,",
        REPORT_SEPARATOR,
        "",
    ]


def test_url_report_layout(spark):
    lines = [
        log_line(1431857103, "/a"),
        log_line(1431857143, "/a?x=1"),
        log_line(1431857104, "/a"),
    ]
    counts_df = count_requests(parse_lines(spark, ACCESS_LOG, lines), "url")
    reports = dict(ranking_reports(counts_df, URLS_REPORT).collect())
    assert len(reports) == 20
    assert reports[1431857105].split("\n") == [
        "",
        REPORT_SEPARATOR,
        "时间: 2015-05-17 10:05:05.0",
        "No1:  URL=/a,  流量=2",
        REPORT_SEPARATOR,
        "",
    ]


def test_window_minimum_propagates_nan(spark):
    readings_df = parse_lines(
        spark, SENSOR, ["s1, 100, 35.8", "s1, 104, 33.1", "s1, 110, NaN"]
    )
    nan = float("nan")
    assert_same_rows(
        window_minimums(readings_df).drop("sensor_id"),
        [(105, 2, 33.1), (110, 2, 33.1), (115, 3, nan), (120, 1, nan), (125, 1, nan)],
    )
