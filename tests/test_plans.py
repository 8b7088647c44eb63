"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from eventlens.operators.intervals import interval_join
from eventlens.plans.index import discover_queries
from eventlens.plans.orders.timeouts import is_create, is_pay, read_orders
from eventlens.plans.shop.hot_items import hot_items
from eventlens.plans.shop.views import read_history
from eventlens.sources import ACCESS_LOG, from_rows, read_events, schemas


@pytest.fixture
def plan_of(capsys, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


def test_ranking_prunes_scan_and_applies_group_limit_before_shuffle(
    spark, stored_dir, plan_of
):
    top_items = hot_items(read_history(spark, stored_dir))
    top_items.collect()
    rank_stage, window_stage, *upstream_stages = (
        plan_of(top_items).partition("Initial Plan")[0].split("Exchange")
    )
    [scan_stage] = (stage for stage in upstream_stages if "FileScan" in stage)
    assert "WindowGroupLimit" in rank_stage and "WindowGroupLimit" in window_stage
    assert "partial_count" in scan_stage
    assert "EqualTo(behavior,pv)" in scan_stage
    assert (
        "ReadSchema: struct<item_id:bigint,behavior:string,epoch_s:bigint>"
        in scan_stage
    )


@pytest.mark.parametrize(
    "name", ["order_status_audit", "login_failure_runs", "payment_exceptions"]
)
def test_ordered_rule_shuffles_once_without_skewed_keys(
    spark, stored_dir, plan_of, name
):
    assert plan_of(discover_queries()[name](spark, stored_dir)).count("Exchange") == 1


def test_interval_join_does_not_broadcast_salted_side(spark, stored_dir, plan_of):
    pairs = interval_join(
        read_orders(spark, stored_dir), ["order_id"], is_create(), is_pay(), 900
    )
    lines = plan_of(pairs).splitlines()
    assert [
        "SortMergeJoin" in line for line in lines if "Join" in line and "salt#" in line
    ] == [True]
    broadcast_inputs = [
        child for line, child in pairwise(lines) if "BroadcastExchange" in line
    ]
    assert not any("follower" in line or "start#" in line for line in broadcast_inputs)
    assert sum("TakeOrderedAndProject(limit=32" in line for line in lines) == len(
        broadcast_inputs
    )


def test_interval_join_salts_only_skewed_keys_and_keeps_all_pairs(spark, monkeypatch):
    skewed_rows = [
        (0, kind, time_s) for time_s in range(200) for kind in ("create", "pay")
    ]
    normal_rows = [
        (order, kind, 1_000) for order in range(1, 51) for kind in ("create", "pay")
    ]
    orders = from_rows(spark, skewed_rows + normal_rows, schemas.ORDER_EVENTS)
    join_sides = {}
    original_alias = type(orders).alias

    def capture_join_side(df, name):
        join_sides[name] = df
        return original_alias(df, name)

    monkeypatch.setattr(type(orders), "alias", capture_join_side)
    pairs = interval_join(
        orders, ["order_id"], is_create(), is_pay(), 900, pairs_per_task=2_000
    )
    assert pairs.distinct().count() == pairs.count() == 200 * 201 // 2 + 50
    repartitioned = (
        join_sides["l"]
        .repartition(8, "order_id", "bucket", "salt")
        .where("order_id = 0")
    )
    assert repartitioned.select(F.spark_partition_id()).distinct().count() > 4
    assert join_sides["r"].where("order_id > 0").count() == 50


def test_hot_items_are_pruned_without_extra_scan(spark, stored_dir, plan_of):
    conversion = discover_queries()["hot_item_conversion"](spark, stored_dir)
    conversion.collect()
    assert plan_of(conversion).partition("Initial Plan")[0].count("FileScan") == 2


def test_filters_on_parsed_fields_do_not_reparse_lines(spark, stored_dir, plan_of):
    requests = read_events(spark, stored_dir, ACCESS_LOG).where(
        "epoch_s > 0 AND url != '/'"
    )
    assert plan_of(requests).count("RLIKE") == 1


@pytest.mark.parametrize(
    "name",
    [
        "view_cart_buy_funnel",
        "hot_item_conversion",
        "approx_log_lateness",
        "login_detector_comparison",
        "purchases_after_login_alert",
        "word_running_count",
        "topic_offset_audit",
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, odd_dir, split_keys, plan_of, name
):
    plan = plan_of(discover_queries()[name](spark, odd_dir))
    for node in (
        "EvalPython",
        "InPandas",
        "CartesianProduct",
        "NestedLoop",
        "SinglePartition",
    ):
        assert node not in plan
