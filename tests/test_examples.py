"""End-to-end tests from stored events to output messages, using the sample rows in FIXTURES.md."""

from __future__ import annotations

import pytest

from eventlens.plans.logins.alerts import (
    login_burst_job,
    login_consecutive_job,
    login_pattern_job,
)
from eventlens.plans.orders.timeouts import order_payment_relaxed, order_timeout_job
from tests.support import assert_same_rows, numbered, write_feeds

# Sample logins: one user fails three times in three seconds, from three IP addresses.
LOGINS = [
    (1, "192.168.0.1", "fail", 1558430842),
    (1, "192.168.0.2", "fail", 1558430843),
    (1, "192.168.0.3", "fail", 1558430844),
    (2, "192.168.10.10", "success", 1558430845),
]

# Sample orders: the first is paid too late, the second in time but after an intervening event.
ORDERS = [
    (1, "create", 1558430842),
    (2, "create", 1558430843),
    (2, "other", 1558430845),
    (2, "pay", 1558430850),
    (1, "pay", 1558431920),
]


@pytest.fixture
def data_dir(tmp_path) -> str:
    feeds = {"login_events": numbered(LOGINS), "order_events": numbered(ORDERS)}
    return write_feeds(tmp_path, feeds)


def test_burst_rule_alerts_once_for_three_failures(spark, data_dir):
    expected_alert = (
        1,
        1558430842,
        1558430844,
        3,
        "login failed ... in 2 seconds for 3times",
    )
    assert_same_rows(login_burst_job(spark, data_dir), [expected_alert])


@pytest.mark.parametrize("query", [login_consecutive_job, login_pattern_job])
def test_consecutive_and_pattern_rules_alert_on_each_adjacent_pair(
    spark, data_dir, query
):
    assert_same_rows(
        query(spark, data_dir)["user_id", "first_fail_s", "last_fail_s", "message"],
        [
            (1, 1558430842, 1558430843, "login failed ... in 2 seconds"),
            (1, 1558430843, 1558430844, "login failed ... in 2 seconds"),
        ],
    )


def test_only_relaxed_rule_matches_payment_after_intervening_event(spark, data_dir):
    assert_same_rows(
        order_timeout_job(spark, data_dir), [(1, 1, "timeout", "order time out")]
    )
    relaxed_result = order_payment_relaxed(spark, data_dir)["order_id", "status"]
    assert_same_rows(relaxed_result, [(1, "timeout"), (2, "matched")])
