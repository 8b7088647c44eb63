"""Tests that streaming jobs match their reference results when stopped and restarted."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from functools import partial, reduce

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.sequences import SequencePattern
from eventlens.plans.index import discover_streaming_jobs
from eventlens.sources import read_table, schemas
from eventlens.streaming import StreamRun, Until, find_sequences
from tests.feeds import MAX_LATENESS_S, generate_feeds
from tests.support import (
    StreamingJobHarness,
    assert_same_rows,
    run_reference_sql,
    write_feeds,
)

FEEDS = generate_feeds(start_s=1_709_250_000, seed=11)
JOBS = discover_streaming_jobs()
STOP_CONDITIONS = [Until.CAUGHT_UP, Until.CAUGHT_UP, Until.END_OF_INPUT]

SHOP = "behavior_lines"
LOG = "access_log_lines"
SENSORS = "sensor_lines"
TEXT = "text_lines"
LOGINS = "login_events"
ORDERS = "order_events"
RECORDS = "topic_records"


@dataclass(frozen=True)
class JobCase:
    """A job's input feeds, its output tables and the reference query they must match."""

    feeds: list[str]
    labels: list[str]
    definition: str
    keys: tuple[str, ...] = ()
    delay_s: int | None = MAX_LATENESS_S

    def result(self, run: StreamRun) -> DataFrame:
        get_table = partial(run.keyed_table, keys=self.keys) if self.keys else run.table
        return reduce(
            DataFrame.unionByName, (get_table(label).read() for label in self.labels)
        )


CASES = {
    "hot_items": JobCase([SHOP], ["items"], "hot_items_job"),
    "abandoned_carts": JobCase([SHOP], ["abandoned"], "abandoned_carts"),
    "behavior_ingest": JobCase([SHOP], ["events"], "ingest_user_behavior"),
    "hot_urls": JobCase([LOG], ["net"], "hot_urls_job"),
    "hot_ips": JobCase([LOG], ["ips"], "hot_ips"),
    "site_traffic": JobCase([LOG], ["traffic"], "site_traffic_windows"),
    "url_counts": JobCase([LOG], ["url_counts"], "url_counts_late_drop", delay_s=None),
    "visitor_sessions": JobCase([LOG], ["sessions"], "visitor_sessions"),
    "access_log_ingest": JobCase([LOG], ["events"], "ingest_access_log"),
    "login_bursts": JobCase([LOGINS], ["bursts"], "login_burst_job"),
    "login_consecutive": JobCase(
        [LOGINS], ["consecutive"], "login_consecutive_job", delay_s=None
    ),
    "login_pattern": JobCase([LOGINS], ["CEP"], "login_pattern_job"),
    "repeated_failures": JobCase([LOGINS], ["CEP"], "login_three_failures"),
    "guessed_passwords": JobCase([LOGINS], ["guessed"], "login_success_after_failures"),
    "ip_spraying": JobCase([LOGINS], ["spraying"], "login_ip_spraying"),
    "most_attacked": JobCase([LOGINS], ["attacked"], "most_attacked_accounts"),
    "alert_throttle": JobCase(
        [LOGINS], ["notifications"], "login_alert_throttle", ("alert_seq",)
    ),
    "alerted_requests": JobCase(
        [LOGINS, LOG], ["alerted_requests"], "alerted_ip_requests"
    ),
    "order_timeouts": JobCase([ORDERS], ["pay", "timeout"], "order_timeout_job"),
    "relaxed_payments": JobCase([ORDERS], ["pay", "timeout"], "order_payment_relaxed"),
    "timeout_rate": JobCase([ORDERS], ["timeout_rate"], "order_timeout_rate"),
    "payment_pairs": JobCase([ORDERS], ["pairs"], "order_payment_pairs"),
    "order_state": JobCase(
        [ORDERS], ["order_state"], "order_state_upsert", ("order_id",), None
    ),
    "sensor_minimum": JobCase([SENSORS], ["sensor"], "sensor_minimum_job"),
    "minimum_without_late": JobCase(
        [SENSORS], ["sensor"], "sensor_minimum_late_drop", delay_s=None
    ),
    "minimum_by_arrival": JobCase(
        [SENSORS],
        ["sensor"],
        "sensor_minimum_by_arrival",
        ("sensor_id", "window_end_s"),
        None,
    ),
    "coldest_sensors": JobCase([SENSORS], ["coldest"], "coldest_sensors"),
    "temperature_jumps": JobCase([SENSORS], ["jumps"], "sensor_temperature_jumps"),
    "silence_alerts": JobCase(
        [SENSORS], ["silences"], "sensor_silence_alerts", ("sensor_id", "last_seen_s")
    ),
    "sensor_ingest": JobCase([SENSORS], ["events"], "ingest_sensor_readings"),
    "word_count": JobCase([TEXT], ["stream1"], "word_count_job", ("word",)),
    "topic_ingest": JobCase([RECORDS], ["kafkaStream"], "topic_ingest_job"),
    "topic_word_count": JobCase(
        [RECORDS], ["word_totals"], "topic_word_count", ("word",)
    ),
    "topic_consecutive": JobCase([RECORDS], ["consecutive"], "topic_consecutive_job"),
    "word_trace": JobCase([TEXT], ["stream1"], "word_running_count"),
    "resend_filter": JobCase([SHOP], ["events"], "shop_resend_filter"),
    "topic_hot_words": JobCase([RECORDS], ["hot_words"], "topic_hot_words"),
}

# These jobs have no exact reference query. The tests for their feeds cover restarts.
TESTED_ELSEWHERE = {
    "frequent_words",
    "minimum_by_wall_clock",
    "topic_tail",
    "topic_word_trace",
}


@pytest.fixture(scope="module")
def whole_dir(tmp_path_factory) -> str:
    return write_feeds(tmp_path_factory.mktemp("whole"), FEEDS)


def test_every_streaming_job_has_a_case():
    assert set(JOBS) == set(CASES) | TESTED_ELSEWHERE


@pytest.fixture(scope="module")
def restarted_runs(spark, tmp_path_factory, side_by_side):
    root = tmp_path_factory.mktemp("restarts")

    def run_with_restarts(name: str) -> StreamRun:
        case = CASES[name]
        harness = StreamingJobHarness(spark, root / name)
        for part, until in enumerate(STOP_CONDITIONS):
            sources = [
                harness.add(feed, _slice_third(FEEDS[feed], part))
                for feed in case.feeds
            ]
            run = harness.run(until, strict=False, delay_s=case.delay_s)
            JOBS[name](run, *sources)
        return run

    return side_by_side("restarted_runs", run_with_restarts)


@pytest.mark.parametrize("name", CASES)
def test_restarted_job_matches_reference_sql(restarted_runs, whole_dir, name):
    expected = run_reference_sql(CASES[name].definition, whole_dir)
    assert expected.num_rows > 0
    result = CASES[name].result(restarted_runs[name].result())
    assert_same_rows(result.select(*expected.column_names), expected)


@pytest.mark.parametrize("strict", [True, False], ids=["strict", "relaxed"])
def test_long_overlapping_patterns_resume_after_restarts(
    spark, deliveries, whole_dir, strict
):
    event_types = ["fail", "fail", "success", "fail"]
    steps = {
        f"step_{i}": F.col("event_type") == event_type
        for i, event_type in enumerate(event_types)
    }
    pattern = SequencePattern(["user_id"], steps, 200, strict)
    for part, until in enumerate(STOP_CONDITIONS):
        source = deliveries.add(LOGINS, _slice_third(FEEDS[LOGINS], part))
        run = deliveries.run(until, delay_s=MAX_LATENESS_S)
        attempts = find_sequences(run.read(source, schemas.LOGIN_EVENTS), pattern, run)
    expected = find_sequences(read_table(spark, whole_dir, LOGINS), pattern)
    assert attempts.dtypes == expected.dtypes
    assert Counter(attempts.collect()) == Counter(expected.collect())


def _slice_third(rows: list[tuple], part: int) -> list[tuple]:
    return rows[len(rows) * part // 3 : len(rows) * (part + 1) // 3]
