"""Tests for output timing and late-event handling in streaming jobs."""

from __future__ import annotations

import time

from eventlens.plans.events.summaries import purchase_journeys, value_summaries
from eventlens.plans.logins.alerts import start_login_bursts, start_login_consecutive
from eventlens.plans.logins.attacks import start_alert_throttle
from eventlens.plans.orders.timeouts import start_order_timeouts, read_pending_orders
from eventlens.plans.sensors.health import SILENCE_KEY, start_silence_alerts
from eventlens.plans.sensors.minimum import (
    MINIMUM_KEY,
    sensor_minimum_wall_clock,
    start_minimum_by_wall_clock,
    start_sensor_minimum,
)
from eventlens.plans.shop.carts import start_abandoned_carts
from eventlens.plans.shop.hot_items import start_hot_items
from eventlens.plans.topics.records import start_topic_ingest, start_topic_tail
from eventlens.plans.traffic.live import start_hot_urls
from eventlens.plans.words.counts import start_word_count
from eventlens.sources import stored_source
from eventlens.streaming import Until
from eventlens.streaming.carry import Progress
from tests.feeds import log_line
from tests.support import assert_same_rows, run_reference_sql, sorted_rows

EVENTS_SCHEMA = (
    "event_id BIGINT, ts TIMESTAMP_NTZ, user_id BIGINT, event_type STRING, value DOUBLE"
)


def test_window_is_emitted_when_any_event_reaches_window_end(deliveries):
    def run_and_get_window_ends(*lines):
        start_hot_items(deliveries.run(), deliveries.send("behavior_lines", *lines))
        return [
            end_s for end_s, _ in sorted_rows(deliveries.run().table("items").read())
        ]

    assert run_and_get_window_ends("1,7,1,pv,3000", "1,7,1,buy,3299") == []
    assert run_and_get_window_ends("1,7,1,buy,3300") == [3300]


def test_url_reports_use_one_minute_watermark_delay(deliveries):
    def run_and_get_window_ends(*times):
        start_hot_urls(
            deliveries.run(), deliveries.send("access_log_lines", *map(log_line, times))
        )
        return [end_s for end_s, _ in sorted_rows(deliveries.run().table("net").read())]

    assert run_and_get_window_ends(1000, 1064) == []
    assert run_and_get_window_ends(1065) == [1005]
    assert run_and_get_window_ends(1001, 1070) == [1005, 1010]
    assert "流量=2" in sorted_rows(deliveries.run().table("net").read())[1][1]
    assert_same_rows(deliveries.run().table("late_events").read(), [("/", 1001, 64, 1)])


def test_late_reading_updates_only_open_windows(deliveries, caplog):
    def run_and_get_minimums(*lines):
        source = deliveries.send("sensor_lines", *((0, line) for line in lines))
        start_sensor_minimum(deliveries.run(), source)
        return sorted_rows(deliveries.run().table("sensor").read())

    closed_window = ("a", 105, 5.0)
    assert run_and_get_minimums("a,101,5", "b,106,9") == [closed_window]
    assert run_and_get_minimums("a,102,1", "b,111,9") == [
        closed_window,
        ("a", 110, 1.0),
        ("b", 110, 9.0),
    ]
    assert "came after their window had closed" in caplog.text


def test_burst_alert_waits_for_all_events_at_check_timestamp(deliveries):
    def run_and_get_bursts(*events):
        start_login_bursts(deliveries.run(), deliveries.send("login_events", *events))
        return sorted_rows(deliveries.run().table("bursts").read())

    assert (
        run_and_get_bursts(
            (1, "a", "fail", 10), (1, "b", "fail", 11), (2, "c", "success", 12)
        )
        == []
    )
    assert run_and_get_bursts((1, "c", "fail", 12), (2, "c", "success", 13)) == [
        (1, 10, 12, 3, "login failed ... in 2 seconds for 3times")
    ]


def test_second_consecutive_failure_alerts_immediately(deliveries):
    for time_s in (10, 11):
        run = deliveries.run()
        start_login_consecutive(
            run, deliveries.send("login_events", (1, "a", "fail", time_s))
        )
    expected_alert = (2, 1, 10, 11, "login failed ... in 2 seconds")
    assert_same_rows(run.table("consecutive").read(), [expected_alert])


def test_notification_is_immediate_and_cooldown_survives_restart(deliveries):
    def run_and_get_notifications(*times):
        events = [
            *((1, "a", "fail", time_s) for time_s in times),
            (2, "b", "success", max(times) + 1),
        ]
        start_alert_throttle(deliveries.run(), deliveries.send("login_events", *events))
        table = deliveries.run().keyed_table("notifications", ["alert_seq"])
        return sorted_rows(table.read()["alert_s", "held_back"])

    assert run_and_get_notifications(0, 1) == [(1, 0)]
    assert run_and_get_notifications(59, 60, 61) == [(1, 1), (61, 0)]


def test_pending_orders_survive_restart_and_late_events_go_to_side_output(deliveries):
    def run_and_get_order_ids(*events):
        run = deliveries.run()
        start_order_timeouts(run, deliveries.send("order_events", *events))
        tables = (
            run.table("pay").read(),
            run.table("timeout").read(),
            read_pending_orders(run),
        )
        return [sorted(row.order_id for row in table.collect()) for table in tables]

    assert run_and_get_order_ids((1, "create", 0), (2, "create", 899)) == [
        [],
        [],
        [1, 2],
    ]
    assert run_and_get_order_ids(
        (2, "pay", 899), (3, "create", 900), (1, "pay", 5)
    ) == [[2], [1], [3]]
    assert_same_rows(deliveries.run().table("late_events").read(), [(5, 1, "pay", 5)])

    last_run = deliveries.run(Until.END_OF_INPUT)
    start_order_timeouts(last_run, deliveries.source("order_events"))
    assert_same_rows(last_run.table("timeout").read().select("order_id"), [(1,), (3,)])


def test_cart_is_abandoned_when_any_event_reaches_deadline(deliveries):
    def run_and_get_abandoned_carts(*lines):
        start_abandoned_carts(
            deliveries.run(), deliveries.send("behavior_lines", *lines)
        )
        return sorted_rows(deliveries.run().table("abandoned").read())

    assert run_and_get_abandoned_carts("1,7,1,cart,100", "2,8,1,pv,999") == []
    assert run_and_get_abandoned_carts("2,8,1,pv,1000") == [(1, 1, 7, 100, 1000)]


def test_silence_alert_is_emitted_before_sensor_resumes(deliveries):
    def run_and_get_silence_alerts(*lines):
        source = deliveries.send("sensor_lines", *((0, line) for line in lines))
        start_silence_alerts(deliveries.run(), source)
        return sorted_rows(deliveries.run().keyed_table("silences", SILENCE_KEY).read())

    assert run_and_get_silence_alerts("a,100,NaN", "b,160,1") == []
    assert run_and_get_silence_alerts("b,161,1") == [("a", 100, 160, None)]
    assert run_and_get_silence_alerts("a,170,1", "b,171,1") == [("a", 100, 160, 170)]


def test_only_changed_word_totals_are_written(deliveries):
    for line in ("a b a", "b c"):
        start_word_count(deliveries.run(), deliveries.send("text_lines", line))
    totals = deliveries.run().keyed_table("stream1", ["word"])
    assert_same_rows(totals.changes.read_batch(1), [("b", 2), ("c", 1)])
    assert_same_rows(totals.read(), [("a", 2), ("b", 2), ("c", 1)])


def records(*offsets, partition=0):
    return [("text_feed", partition, offset, None, None, b"same") for offset in offsets]


def test_topic_ingest_deduplicates_redeliveries_and_fills_offset_gaps(
    spark, deliveries
):
    for offsets in ([1, 2, 5, 9], [2, 3, 9, 10], [0, 3, 4, 5, 10]):
        start_topic_ingest(
            deliveries.run(), deliveries.add("topic_records", records(*offsets))
        )
    expected = [(0, offset, "same") for offset in (0, 1, 2, 3, 4, 5, 9, 10)]
    assert_same_rows(deliveries.run().table("kafkaStream").read(), expected)
    range_boundaries = spark.read.parquet(
        Progress.after(deliveries.run()).carried["seen"]
    )
    assert_same_rows(
        range_boundaries["record_offset", "change"], [(0, 1), (6, -1), (9, 1), (11, -1)]
    )


def test_topic_tail_emits_only_records_published_after_subscribing(deliveries):
    for batch in (records(4, 6), records(3, 6, 7) + records(0, partition=1)):
        start_topic_tail(deliveries.run(), deliveries.add("topic_records", batch))
    assert_same_rows(
        deliveries.run().table("kafkaStream").read(), [(0, 7, "same"), (1, 0, "same")]
    )


def test_wall_clock_windows_use_processing_time(deliveries):
    start_s = time.time()
    for line in ("a,100,5", "b,100,7"):
        start_minimum_by_wall_clock(
            deliveries.run(), deliveries.send("sensor_lines", (0, line))
        )
    minimums = deliveries.run().keyed_table("sensor", MINIMUM_KEY).read()
    assert_same_rows(minimums.drop("window_end_s"), 3 * [("a", 1, 5.0), ("b", 1, 7.0)])
    assert all(
        start_s < row.window_end_s <= time.time() + 15 for row in minimums.collect()
    )


def test_wall_clock_query_assigns_each_reading_to_three_windows(spark, odd_dir):
    total_readings = sum(
        row.readings for row in sensor_minimum_wall_clock(spark, odd_dir).collect()
    )
    assert total_readings == 3 * run_reference_sql("readings", odd_dir).num_rows


def test_generic_operators_accept_streaming_dataframes(spark, deliveries, odd_dir):
    events = stored_source(odd_dir, "events").stream(spark, EVENTS_SCHEMA)
    assert_same_rows(
        purchase_journeys(events), run_reference_sql("events_match_sequence", odd_dir)
    )
    run = deliveries.run()
    keys = ["event_type", "window_end_s"]
    run.start_upserting("summaries", keys, events, value_summaries)
    expected = run_reference_sql("events_sliding_aggregate", odd_dir)
    assert_same_rows(run.keyed_table("summaries", keys).read(), expected)
