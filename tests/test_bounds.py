"""Boundary tests for each rule, with hand-computed expected results. All rows are synthetic."""

from __future__ import annotations

import pytest

from eventlens.plans.index import discover_queries
from tests.feeds import log_line
from tests.support import FEED_COLUMNS, assert_same_rows, numbered, write_feeds

# End times of the twelve one-hour sliding windows that contain epoch second 0.
WINDOW_ENDS = range(300, 3601, 300)


def make_shop_feed(*events: tuple) -> dict:
    """Build a behavior feed for user 1 from ``(item, behavior, time[, category])`` tuples."""
    rows = [
        (1, item, *(category or [1]), behavior, time_s)
        for item, behavior, time_s, *category in events
    ]
    return {"user_behavior": numbered(rows)}


def logins(*events: tuple) -> dict:
    return {"login_events": numbered(events)}


def orders(*events: tuple) -> dict:
    return {"order_events": numbered(events)}


def requests(*lines: str) -> dict:
    return {"access_log_lines": numbered(lines)}


def readings(*lines: str) -> dict:
    return {"sensor_lines": numbered((0, line) for line in lines)}


def failures(user_id: int, *times: int) -> list[tuple]:
    return [(user_id, "192.0.2.1", "fail", time_s) for time_s in times]


WORKED_EXAMPLES = {
    "hot_items_per_category": (
        make_shop_feed(
            *((item, "pv", 0) for item in range(1, 7)),
            (6, "pv", 3599),
            (6, "pv", 3600, 2),
        ),
        [
            (3600, 1, 1, 6, 2, 7),
            *((3600, 1, item + 1, item, 1, 7) for item in range(1, 5)),
            (7200, 2, 1, 6, 1, 1),
        ],
    ),
    "hot_item_streaks": (
        make_shop_feed(
            (7, "pv", 0),
            (7, "pv", 3600),
            (8, "pv", 0),
            (8, "pv", 3900),
            (8, None, 3600),
        ),
        [(7, 300, 7200, 24, 1, 1), (8, 300, 3600, 12, 2, 1), (8, 4200, 7500, 12, 1, 1)],
    ),
    "trending_items": (
        make_shop_feed(
            (7, "pv", 0),
            (7, "pv", 3600),
            (8, "pv", 0),
            (8, "pv", 3600),
            (8, "pv", 3600),
        ),
        [
            *(
                (end, rank, item, 1, 0, 1)
                for end in WINDOW_ENDS
                for rank, item in ((1, 7), (2, 8))
            ),
            *((end + 3600, 1, 8, 2, 1, 1) for end in WINDOW_ENDS),
        ],
    ),
    "hot_item_conversion": (
        make_shop_feed(
            (7, "pv", 0), (8, "pv", 0), (7, "cart", 0), (8, "buy", 0), (6, "buy", 299)
        ),
        [
            (end, *row)
            for end in WINDOW_ENDS
            for row in ((1, 7, 1, 1, 0, None), (2, 8, 1, 0, 1, 2))
        ],
    ),
    "items_bought_together": (
        make_shop_feed(
            (1, "buy", 0),
            (2, "buy", 3599),
            (2, "buy", 3599),
            (3, "buy", 3600),
            (4, "cart", 0),
        ),
        [(1, 1, 2, 1), (2, 1, 1, 1), (2, 2, 3, 1), (3, 1, 2, 1)],
    ),
    "shopper_retention": (
        make_shop_feed((7, None, 86_399), (7, "pv", -1))
        | {
            "behavior_lines": numbered(
                ["+1,7,1,pv,172800", "2,7,1,pv,0", "3,7,1,pv,86400"]
            )
        },
        [(0, 0, 2, 2, 1.0), (0, 2, 2, 1, 0.5), (86_400, 0, 1, 1, 1.0)],
    ),
    "visitor_sessions": (
        requests(
            log_line(0, "/z"),
            log_line(0, "/a"),
            log_line(1799, "/c"),
            log_line(899, "/b"),
        ),
        [
            ("192.0.2.1", 0, 899, 3, "/z", "/b"),
            ("192.0.2.1", 1799, 1799, 1, "/c", "/c"),
        ],
    ),
    "ip_flood_episodes": (
        requests(
            *29 * [log_line(0), log_line(0, ip="b")], log_line(59), log_line(60, ip="b")
        ),
        [("192.0.2.1", 60, 60, 30, 30)],
    ),
    "purchases_after_login_alert": (
        logins(*failures(1, 9, 10, 12))
        | make_shop_feed(
            (7, "buy", 9), (None, "buy", 10), (7, "buy", 3609), (7, "buy", 3610)
        ),
        [(2, 1, None, 10, 10, 1), (3, 1, 7, 3609, 10, 1)],
    ),
    "alerted_ip_requests": (
        logins(*failures(2, 9, 10), *failures(1, 10, 10), *failures(3, 10, 12))
        | requests(*map(log_line, (9, 10, 909, 910))),
        [(2, "192.0.2.1", "/", 10, 10, 1), (3, "192.0.2.1", "/", 909, 10, 1)],
    ),
    "login_success_after_failures": (
        logins(
            *(*failures(1, 0, 1, 2), (1, "a", "success", 59)),
            *(*failures(1, 100, 101, 102), (1, "a", "success", 160)),
            *(*failures(1, 200, 200, 200), (1, "a", "success", 200)),
            *(
                *failures(1, 300, 301, 302),
                (1, "a", None, 302),
                (1, "a", "success", 303),
            ),
        ),
        [(4, 1, "a", 0, 59, False), (12, 1, "a", 200, 200, True)],
    ),
    "login_failure_runs": (
        logins(
            *failures(1, 0, 1, 2, 4),
            (1, "", "fail", 5),
            (1, "a", None, 5),
            *failures(1, 5),
        ),
        [(1, 1, 0, 2, 3, 1), (4, 1, 4, 5, 2, 1)],
    ),
    "order_timeout_late_drop": (
        orders(
            *((1, "create", 0), (2, "create", 0), (3, "create", 901), (3, "pay", 901)),
            *((1, "pay", 899), (2, "pay", 900), (4, "create", 900), (4, None, 901)),
        ),
        [(1, 1, 0, "timeout", "matched"), (7, 4, 900, "dropped", "discarded")],
    ),
    "order_payment_pairs": (
        orders(
            *(
                (1, "pay", -1),
                (1, "pay", 0),
                (1, "create", 0),
                (1, "pay", 899),
                (1, "pay", 900),
            ),
            *(
                (2, "create", 1799),
                (2, None, 1800),
                (3, "create", 1799),
                (3, "pay", 2698),
            ),
        ),
        [
            (3, 2, 1, 0, 0, 0),
            (3, 4, 1, 0, 899, 899),
            (6, None, 2, 1799, None, None),
            (8, 9, 3, 1799, 2698, 899),
        ],
    ),
    "payment_exceptions": (
        orders(
            *((1, "pay", 0), (1, "create", 0), (1, "pay", 899), (1, "pay", 900)),
            *((2, "create", 0), (2, None, 1), (2, "pay", 900)),
        ),
        [
            (1, 1, 0, None, "no_create"),
            (4, 1, 900, 0, "paid_again"),
            (7, 2, 900, 0, "after_deadline"),
        ],
    ),
    "order_state_upsert": (
        orders(
            (1, "pay", 5),
            (1, "create", 9),
            (1, None, 9),
            (1, "create", 7),
            (2, "pay", None),
        ),
        [(1, 7, 5, None, 9, 4)],
    ),
    "order_timeout_rate": (
        orders(
            *(
                (1, "create", 0),
                (1, None, 1),
                (1, "pay", 899),
                (2, "create", 0),
                (2, "pay", 900),
            ),
            *((3, "pay", 0), (3, "create", 0), (4, "create", 299)),
        ),
        [(end, 4, 3, 0.75) for end in WINDOW_ENDS],
    ),
    "sensor_temperature_jumps": (
        readings("a,0,0", "a,1,10", "a,2,NaN", "a,15,20.5", "a,30,0", "a,30,-11"),
        [(4, "a", 15, 20.5, 1, 10.0), (6, "a", 30, -11.0, 30, 0.0)],
    ),
    "sensor_drift_models": (
        readings("a,0,1", "a,3600,5", "a,7200,3", "a,9000,Infinity", "b,5,1", "b,5,2"),
        [("a", 3, 7200, 1.0, 4.0)],
    ),
    "topic_hot_words": (
        {
            "topic_records": 2
            * [("text_feed", 0, 1, 299_999_999, None, "f f  é a Z b c".encode())]
        },
        [
            (end, rank, word, 1 + (word == "f"))
            for end in WINDOW_ENDS
            for rank, word in enumerate("fZabc", 1)
        ],
    ),
    "time_order_audit": (
        requests(*map(log_line, (100, 100, 40, 39)))
        | readings("a,10,0", "a,9,0", "a,8,0")
        | orders((None, None, 5), (1, "pay", 4), (1, "pay", None)),
        [
            ("access_log_lines", 60, 4, 2, 1, 61),
            ("order_events", 0, 2, 1, 1, 1),
            ("sensor_lines", 1, 3, 2, 1, 2),
        ],
    ),
}


@pytest.fixture(scope="module")
def worked_results(spark, tmp_path_factory, side_by_side):
    root = tmp_path_factory.mktemp("worked")

    def run_query(name: str):
        data_dir = write_feeds(
            root / name, dict.fromkeys(FEED_COLUMNS, ()) | WORKED_EXAMPLES[name][0]
        )
        return discover_queries()[name](spark, data_dir).toArrow()

    return side_by_side("worked_results", run_query)


@pytest.mark.parametrize("name", WORKED_EXAMPLES)
def test_query_matches_hand_computed_rows(worked_results, name):
    assert_same_rows(worked_results[name].result(), WORKED_EXAMPLES[name][1])
