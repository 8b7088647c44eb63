"""Tests that backlog processing resumes without data loss and that live jobs report late data."""

from __future__ import annotations

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from eventlens.streaming import StreamRun, Until
from eventlens.streaming.backlog import Backlog
from tests.feeds import log_line
from tests.support import (
    StreamingJobHarness,
    assert_same_rows,
    run_reference_sql,
    sorted_rows,
    wait_until,
)
from tests.test_restarts import CASES, JOBS, LOG, LOGINS, RECORDS, SENSORS, SHOP

ORDER_SENSITIVE_JOBS = [
    "hot_items",
    "hot_urls",
    "sensor_minimum",
    "login_pattern",
    "login_bursts",
    "order_timeouts",
    "login_consecutive",
    "url_counts",
    "minimum_without_late",
]
BACKLOG_CASES = [
    f"{job} {until}"
    for job in ORDER_SENSITIVE_JOBS
    for until in ("end-of-input", "caught-up")
]


@pytest.fixture(scope="module")
def paced_runs(spark, stored_dir, tmp_path_factory, side_by_side):
    root = tmp_path_factory.mktemp("backlogs")
    original_hold = Backlog.hold
    interrupted_dirs = set()

    def hold_with_injected_failure(backlog: Backlog, batch_df, batch_id: int) -> bool:
        if batch_id == 1 and backlog.folder not in interrupted_dirs:
            interrupted_dirs.add(backlog.folder)
            raise OSError("power cut")
        return original_hold(backlog, batch_df, batch_id)

    class FailingRun(StreamRun):
        def append(self, label, rows, batch_id, partition_by=()):
            if batch_id == 1:
                raise OSError("power cut")
            super().append(label, rows, batch_id, partition_by)

    def fail_after_first_file_and_resume(case_name: str) -> StreamRun:
        job, until = case_name.split()
        [feed], harness = CASES[job].feeds, StreamingJobHarness(
            spark, root / job / until
        )
        stored_rows = pq.read_table(f"{stored_dir}/{feed}.parquet").to_pylist()
        for start in range(3):
            source = harness.add(feed, [row.values() for row in stored_rows[start::3]])

        run = harness.run(Until(until), strict=False, batch_size=1)
        run_args = run.spark, run.output, run.checkpoint
        failing_run = FailingRun(*run_args, run.until, strict=False, batch_size=1)
        with pytest.raises(StreamingQueryException, match="power cut"):
            JOBS[job](failing_run, source)
        # Corrupt the first file so that the job fails if it is read again.
        min(Path(source.path).iterdir()).write_bytes(b"read already")
        JOBS[job](run, source)
        JOBS[job](harness.run(Until.END_OF_INPUT, strict=False), source)
        return run

    with patch.object(Backlog, "hold", hold_with_injected_failure):
        return side_by_side("paced_runs", fail_after_first_file_and_resume)


@pytest.mark.parametrize("name", BACKLOG_CASES)
def test_restart_with_interleaved_files_matches_reference_at_default_delays(
    paced_runs, stored_dir, name
):
    case = CASES[name.split()[0]]
    expected = run_reference_sql(case.definition, stored_dir)
    assert_same_rows(
        case.result(paced_runs[name].result())[expected.column_names], expected
    )


def test_watermark_advances_after_backlog_is_ingested(deliveries):
    deliveries.send(SHOP, "1,8,1,buy,3600")
    source = deliveries.send(SHOP, "1,7,1,pv,3000")
    run = deliveries.run(batch_size=1)
    JOBS["hot_items"](run, source)
    assert [end_s for end_s, _ in sorted_rows(run.table("items").read())] == [
        3300,
        3600,
    ]
    assert run.late_drops().isEmpty()


def test_live_job_drains_backlog_first_then_deletes_its_files(deliveries):
    def add_failed_logins(*seqs):
        return deliveries.add(LOGINS, [(seq, 1, "a", "fail", seq) for seq in seqs])

    JOBS["login_consecutive"](deliveries.run(), add_failed_logins(1))
    add_failed_logins(3)
    run = deliveries.run(Until.STOPPED, batch_size=1, trigger_s=0)
    query = JOBS["login_consecutive"](run, add_failed_logins(2, 4))
    try:
        wait_until(lambda: run.table("consecutive").has(1), query)
        add_failed_logins(5)
        wait_until(lambda: run.table("consecutive").has(2), query)
    finally:
        query.stop()
    warnings_df = run.table("consecutive").read()["first_fail_s", "last_fail_s"]
    assert_same_rows(warnings_df, [(1, 2), (2, 3), (3, 4), (4, 5)])
    assert not any(Path(run.checkpoint, "backlog").rglob("*.parquet"))


def test_live_window_job_records_dropped_late_updates(deliveries):
    run = deliveries.run(Until.STOPPED, trigger_s=0)
    query = JOBS["sensor_minimum"](run, deliveries.send(SENSORS, (0, "a,1000,5")))
    try:
        wait_until(lambda: run.table("sensor").has(1), query)
        deliveries.send(SENSORS, (0, "a,100,1"))
        wait_until(lambda: not run.late_drops().isEmpty(), query)
    finally:
        query.stop()
    assert_same_rows(run.late_drops(), [(2, 3)])


@pytest.mark.parametrize(
    ("job", "feed", "row"),
    [
        ("login_consecutive", LOGINS, (1, "a", "fail", 10)),
        ("url_counts", LOG, (log_line(10),)),
        ("minimum_without_late", SENSORS, (0, "a,10,5")),
    ],
)
def test_out_of_order_sequence_number_fails_job(deliveries, job, feed, row):
    JOBS[job](deliveries.run(), deliveries.add(feed, [(5, *row)]))
    with pytest.raises(StreamingQueryException, match="goes back to seq 4"):
        JOBS[job](deliveries.run(), deliveries.add(feed, [(4, *row), (6, *row)]))


def test_processes_logins_from_topic_and_rejects_out_of_order_offsets(deliveries):
    def process_records(*records):
        rows = [
            ("text_feed", 0, offset, offset, b"user", value)
            for offset, value in records
        ]
        source = deliveries.add(RECORDS, rows)
        JOBS["topic_consecutive"](
            deliveries.run(), source, condition="line = 'fail'", within_us=2
        )

    process_records((1, b"fail"), (2, b"fail"))
    process_records((2, b"fail"), (4, b"fail"), (5, b"success"))
    result_df = (
        deliveries.run().table("consecutive").read()["record_offset", "gap_us", "warns"]
    )
    assert_same_rows(result_df, [(2, 1, True), (4, 2, False), (5, 1, False)])
    with pytest.raises(StreamingQueryException, match="Offset 3 arrived after 5"):
        process_records((3, b"fail"))
