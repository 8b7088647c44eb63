"""Tests that batch jobs that write tables are idempotent and recover from partial failures."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from eventlens.operators.windows import HOURS
from eventlens.plans.feeds.audit import run_validation
from eventlens.plans.shop.hot_items import (
    hot_items,
    ranking_table,
    run_hot_items_backfill,
)
from eventlens.plans.shop.views import (
    read_history,
    run_view_count_merge,
    run_view_counts,
    view_count_table,
)
from eventlens.plans.traffic.late_lines import (
    run_late_lines,
    run_live_url_ranking,
    run_url_corrections,
    url_ranking_table,
)
from eventlens.sinks import SnapshotTable
from eventlens.sources import read_table, stored_source
from tests.support import assert_same_rows, run_reference_sql, numbered, write_feeds


def test_second_backfill_overwrites_first(spark, odd_dir, tmp_path):
    source = stored_source(odd_dir, "user_behavior")
    output_dir = str(tmp_path)
    run_hot_items_backfill(spark, source, output_dir)
    run_hot_items_backfill(spark, source, output_dir, window=HOURS, ranks=1)
    ranking_df = ranking_table(spark, output_dir).read()
    assert_same_rows(
        ranking_df.drop("window_date"),
        hot_items(read_history(spark, odd_dir), HOURS, 1),
    )
    assert all("/window_date=1970-01-01/" in path for path in ranking_df.inputFiles())


def test_view_count_merge_is_idempotent_and_preserves_other_counts(spark, tmp_path):
    def merge_delivery(delivery_id, *lines):
        data_dir = write_feeds(
            tmp_path / str(delivery_id), {"behavior_lines": numbered(lines)}
        )
        source = stored_source(data_dir, "behavior_lines")
        run_view_count_merge(spark, source, output_dir, delivery=delivery_id)

    def read_view_counts():
        counts_df = (
            view_count_table(spark, output_dir)
            .read()
            .filter(F.col("window_end_s") == 300)
        )
        return dict(counts_df["item_id", "views"].collect())

    history = {"user_behavior": numbered([(1, 7, 1, "pv", 5), (1, 8, 1, "pv", 5)])}
    output_dir = str(tmp_path / "counts")
    run_view_counts(
        spark,
        stored_source(write_feeds(tmp_path, history), "user_behavior"),
        output_dir,
    )
    for _ in range(2):
        merge_delivery(1, "1,7,1,pv,6", "1,9,1,pv,6")
        assert read_view_counts() == {7: 2, 8: 1, 9: 1}
    with pytest.raises(Exception, match="Malformed line"):
        merge_delivery(2, "1,7,1,pv,6", "corrupted on purpose")
    assert read_view_counts() == {7: 2, 8: 1, 9: 1}
    merge_delivery(2, "1,7,1,pv,6")
    assert read_view_counts() == {7: 3, 8: 1, 9: 1}


def test_corrections_reconcile_live_ranking_with_final_ranking(
    spark, odd_dir, tmp_path
):
    source = stored_source(odd_dir, "access_log_lines")
    table = url_ranking_table(spark, str(tmp_path))
    expected = run_reference_sql("url_ranking", odd_dir)
    run_live_url_ranking(spark, source, str(tmp_path), strict=False)
    for has_changes in (True, False):
        run_url_corrections(spark, source, str(tmp_path), strict=False)
        assert table.changes.read_batch(table.changes.newest()).isEmpty() != has_changes
        assert_same_rows(table.read().select(*expected.column_names), expected)


def test_late_lines_are_stored_unchanged(spark, odd_dir, tmp_path):
    run_late_lines(
        spark, stored_source(odd_dir, "access_log_lines"), str(tmp_path), strict=False
    )
    late_df = SnapshotTable(spark, str(tmp_path)).read().select("seq", "line")
    assert late_df.count() == run_reference_sql("late_log_lines", odd_dir).num_rows
    assert late_df.exceptAll(read_table(spark, odd_dir, "access_log_lines")).isEmpty()


def test_quarantine_is_partitioned_by_feed(spark, odd_dir, tmp_path):
    run_validation(spark, odd_dir, str(tmp_path))
    feeds = sorted(path.name.removeprefix("feed=") for path in tmp_path.rglob("feed=*"))
    assert feeds == ["access_log_lines", "behavior_lines", "sensor_lines"]
