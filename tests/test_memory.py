"""Check that jobs with unbounded state process small batches cheaply and never double-count."""

from __future__ import annotations

from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from eventlens.plans.shop.hot_items import start_hot_items
from eventlens.plans.topics.words import topic_word_trace
from eventlens.sources import FileSource
from eventlens.streaming import StreamRun, Until
from tests.support import assert_same_rows, run_reference_sql, sorted_rows, write_feeds
from tests.test_restarts import FEEDS, JOBS, LOGINS, ORDERS, RECORDS, SENSORS, SHOP

HISTORY_SIZE = 3_000
HOUR_US = 3_600_000_000

# Maps each job to its feed and a function that builds a row adding one new state entry.
ROW_GENERATORS = {
    "topic_word_count": (
        RECORDS,
        lambda n: ("text_feed", 0, n, None, None, b"w%d" % n),
    ),
    "guessed_passwords": (LOGINS, lambda n: (n, n, "192.0.2.1", "success", n)),
    "login_consecutive": (LOGINS, lambda n: (n, n, "192.0.2.1", "fail", n)),
    "minimum_by_arrival": (
        SENSORS,
        lambda n: (n, n // HISTORY_SIZE * HOUR_US, f"s{n},1,5"),
    ),
    "order_state": (ORDERS, lambda n: (n, n, "create", n)),
}


@pytest.mark.parametrize("job", ROW_GENERATORS)
def test_small_batch_does_not_read_or_rewrite_history(deliveries, job):
    feed, make_row = ROW_GENERATORS[job]

    def list_large_files() -> list[Path]:
        part_files = (
            file
            for file in deliveries.folder.rglob("part-*.parquet")
            if file.stat().st_size > 9
        )
        return [path for path in part_files if pq.read_metadata(path).num_rows > 10]

    JOBS[job](
        deliveries.run(), deliveries.add(feed, map(make_row, range(HISTORY_SIZE)))
    )
    # Deliberately corrupt the stored history so that the job fails if it reads it.
    for path in list_large_files():
        path.write_bytes(b"corrupted")
    query = JOBS[job](deliveries.run(), deliveries.add(feed, [make_row(HISTORY_SIZE)]))
    assert list_large_files() == []
    assert sum(state.numRowsUpdated for state in query.lastProgress.stateOperators) <= 2


def assert_valid_trace(trace, data_dir: str) -> None:
    totals = dict(sorted_rows(run_reference_sql("topic_word_count", data_dir)))
    for word, tokens in groupby(sorted_rows(trace), key=lambda token: token[0]):
        _, counts, *position_columns = zip(*tokens)
        assert counts == tuple(range(1, totals.pop(word) + 1))
        positions = list(zip(*position_columns))
        assert sorted(positions, key=lambda position: position[0]) == sorted(
            set(positions)
        )
    assert not totals


def test_topic_word_trace_counts_every_token_in_offset_order(spark, stored_dir):
    assert_valid_trace(topic_word_trace(spark, stored_dir), stored_dir)


def test_topic_word_trace_handles_restarts_and_redelivered_records(
    deliveries, split_keys
):
    records = FEEDS[RECORDS]
    midpoint = len(FEEDS[RECORDS]) // 2
    JOBS["topic_word_trace"](
        deliveries.run(), deliveries.add(RECORDS, records[:midpoint])
    )
    deliveries.add(RECORDS, records[midpoint + 1 :: 2])
    run = deliveries.run(batch_size=1)
    JOBS["topic_word_trace"](run, deliveries.add(RECORDS, records[midpoint - 20 :: 2]))
    full_feed_dir = write_feeds(deliveries.folder / "whole", {RECORDS: records})
    assert_valid_trace(run.table("stream1").read(), full_feed_dir)


def test_resends_go_to_side_output_and_rankings_use_deduplicated_events(
    spark, deliveries
):
    # The last line is deliberately malformed.
    for lines in (
        ["1,7,1,pv,5", "+1, 07,1,pv ,5,x"],
        ["1,7,1,pv,5", "1,7,1,PV,5", "1,7"],
    ):
        run = deliveries.run(strict=False)
        JOBS["resend_filter"](run, deliveries.send(SHOP, *lines))
    assert_same_rows(
        run.table("resent").read(), [(2, "+1, 07,1,pv ,5,x"), (3, "1,7,1,pv,5")]
    )
    assert_same_rows(
        run.table("events").read()["seq", "behavior"], [(1, "pv"), (4, "PV")]
    )
    assert run.table("quarantine").read().count() == 1

    ranking_run = StreamRun.one_off(spark, Until.END_OF_INPUT)
    start_hot_items(ranking_run, FileSource(run.table("events").path))
    assert "商品ID：7,浏览量：1," in ranking_run.table("items").read().first().report
