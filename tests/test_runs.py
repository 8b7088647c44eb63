"""Tests for streaming runs: crash recovery, malformed input and misconfigured directories."""

from __future__ import annotations

from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from eventlens.plans.feeds.ingest import start_behavior_ingest
from eventlens.plans.logins.alerts import start_login_consecutive
from eventlens.plans.orders.timeouts import start_order_timeouts
from eventlens.plans.shop.hot_items import start_hot_items
from eventlens.plans.topics.words import start_topic_word_count
from eventlens.plans.words.counts import start_word_count
from eventlens.sinks import BatchTable
from eventlens.streaming import StreamRun, Until
from tests.support import assert_same_rows, wait_until


@pytest.fixture
def crash(monkeypatch):
    """Return a runner that fails a job after its first write, before Spark commits the batch."""
    original_append = BatchTable.append

    def append_then_fail(*args):
        original_append(*args)
        raise OSError("power cut")

    def run_until_crash(job, run, source):
        with monkeypatch.context() as patch:
            patch.setattr(BatchTable, "append", append_then_fail)
            with pytest.raises(StreamingQueryException, match="power cut"):
                job(run, source)

    return run_until_crash


@pytest.mark.parametrize(
    "until", [Until.CAUGHT_UP, Until.END_OF_INPUT], ids=lambda until: until.value
)
def test_crash_between_sink_writes_preserves_exactly_once_output(
    deliveries, crash, until
):
    events = [(1, "create", 0), (1, "pay", 5), (2, "create", 6), (3, "other", 2_000)]
    source = deliveries.send("order_events", *events)
    crash(start_order_timeouts, deliveries.run(until), source)
    run = deliveries.run(until)
    start_order_timeouts(run, source)
    assert_same_rows(
        run.table("pay").read(), [(1, 1, "pay", "order payed successfully")]
    )
    assert_same_rows(run.table("timeout").read(), [(3, 2, "timeout", "order time out")])


def test_crash_does_not_double_count_lines(deliveries, crash):
    crash(start_word_count, deliveries.run(), deliveries.send("text_lines", "a b"))
    start_word_count(deliveries.run(), deliveries.send("text_lines", "a"))
    assert_same_rows(
        deliveries.run().keyed_table("stream1", ["word"]).read(), [("a", 2), ("b", 1)]
    )


def test_crash_does_not_double_count_records_in_stored_totals(deliveries, crash):
    def publish(offset):
        return deliveries.add(
            "topic_records", [("text_feed", 0, offset, None, None, b"a")]
        )

    start_topic_word_count(deliveries.run(), publish(0))
    crash(start_topic_word_count, deliveries.run(), publish(1))
    start_topic_word_count(deliveries.run(Until.END_OF_INPUT), publish(2))
    assert_same_rows(
        deliveries.run().keyed_table("word_totals", ["word"]).read(), [("a", 3)]
    )


@pytest.mark.parametrize("job", [start_hot_items, start_behavior_ingest])
@pytest.mark.parametrize(
    "until", [Until.CAUGHT_UP, Until.END_OF_INPUT], ids=lambda until: until.value
)
def test_strict_run_fails_on_malformed_line(deliveries, job, until):
    # The second line is intentionally malformed.
    source = deliveries.send("behavior_lines", "1,7,1,pv,5", "1,7,1,buy,soon")
    with pytest.raises(StreamingQueryException, match=r"\(bad_time\): 1,7,1,buy,soon"):
        job(deliveries.run(until), source)


def test_non_strict_restart_skips_malformed_line(deliveries):
    start_hot_items(deliveries.run(), deliveries.send("behavior_lines", "1,7,1,pv,5"))
    source = deliveries.send("behavior_lines", "1,7,1,pv,6", "corrupted on purpose")
    with pytest.raises(StreamingQueryException, match="too_few_fields"):
        start_hot_items(deliveries.run(), source)
    run = deliveries.run(Until.END_OF_INPUT, strict=False)
    start_hot_items(run, source)
    reports = [row.report for row in run.table("items").read().collect()]
    assert len(reports) == 12
    assert all("商品ID：7,浏览量：2," in report for report in reports)


def test_ingest_is_idempotent_and_partitions_by_date(deliveries):
    source = deliveries.send("behavior_lines", "1,7,1,pv,5", "1,7,1,pv,86400", "header")
    for _ in range(2):
        run = deliveries.run(strict=False)
        start_behavior_ingest(run, source)
    assert (
        run.table("events").read().count(),
        run.table("quarantine").read().count(),
    ) == (2, 1)
    partitions = sorted(path.name for path in deliveries.folder.rglob("event_date=*"))
    assert partitions == ["event_date=1970-01-01", "event_date=1970-01-02"]


def test_live_run_processes_new_input_and_echoes_rows(deliveries, capsys):
    run = deliveries.run(Until.STOPPED, trigger_s=0, echo=True)
    query = start_word_count(run, deliveries.send("text_lines", "hello"))
    try:
        query.processAllAvailable()
        deliveries.send("text_lines", "hello")
        query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(run.keyed_table("stream1", ["word"]).read(), [("hello", 2)])
    assert capsys.readouterr().out == "stream1> hello 1\nstream1> hello 2\n"


def test_echo_prints_every_row(deliveries, capsys):
    words = [f"w{i}" for i in range(250)]
    run = deliveries.run(Until.END_OF_INPUT, echo=True)
    start_word_count(run, deliveries.send("text_lines", *words))
    output_lines = capsys.readouterr().out.splitlines()
    assert sorted(output_lines) == sorted(f"stream1> {word} 1" for word in words)


def test_run_retains_only_state_needed_for_restart(deliveries):
    run = deliveries.run(Until.STOPPED, trigger_s=0)
    query = start_login_consecutive(run, deliveries.source("login_events"))
    try:
        for time_s in range(4):
            deliveries.send("login_events", (1, "a", "fail", time_s))
            wait_until(partial(run.table("consecutive").has, time_s), query)
        query.processAllAvailable()
    finally:
        query.stop()
    assert run.table("consecutive").read().count() == 3
    state_dirs = (deliveries.folder / "checkpoint" / "carry").iterdir()
    assert sorted(path.name.partition("-")[0] for path in state_dirs) == ["2", "3"]


def test_new_data_is_rejected_after_end_of_input(deliveries):
    start_word_count(
        deliveries.run(Until.END_OF_INPUT), deliveries.send("text_lines", "a")
    )
    source = deliveries.send("text_lines", "b")
    with pytest.raises(ValueError, match="end of its input"):
        start_word_count(deliveries.run(), source)
    with pytest.raises(StreamingQueryException, match="end of its input"):
        start_word_count(deliveries.run(Until.END_OF_INPUT), source)


def test_mismatched_output_and_checkpoint_are_rejected(spark, deliveries):
    source = deliveries.send("text_lines", "a")
    run = deliveries.run(Until.END_OF_INPUT)
    start_word_count(run, source)
    other_dir = str(deliveries.folder / "elsewhere")
    with pytest.raises(ValueError, match="not empty"):
        start_word_count(StreamRun(spark, run.output, other_dir, run.until), source)
    with pytest.raises(ValueError, match="writes to"):
        start_word_count(StreamRun(spark, other_dir, run.checkpoint, run.until), source)
