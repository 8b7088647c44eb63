"""Task count scales with input size, keeping task size bounded and results unchanged."""

from __future__ import annotations

import re
from collections import defaultdict
from random import Random

import pytest
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from eventlens import session
from eventlens.operators.measures import maximum, mean, row_count, total
from eventlens.operators.windows import (
    LAST_HOUR,
    Sliding,
    sliding_aggregate,
    sliding_distinct_count,
)
from eventlens.plans.index import discover_queries
from eventlens.plans.shop.views import (
    item_window_counts,
    item_window_counts_merge,
    read_history,
)
from eventlens.sinks import UpsertTable
from tests.brute_force import window_ends
from tests.support import assert_same_rows, run_reference_sql, numbered, write_feeds

WINDOWS = [Sliding(700, 500), Sliding(8_700, 300)]


@pytest.fixture(autouse=True)
def small_tasks(monkeypatch, settings):
    monkeypatch.setattr(session, "_FILE_BYTES_PER_TASK", 4_000)
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def upserted(monkeypatch):
    """Capture the DataFrame passed to each `UpsertTable.upsert` call."""
    batches, original_upsert = [], UpsertTable.upsert

    def record_upsert(table, df, batch_id):
        batches.append(df)
        return original_upsert(table, df, batch_id)

    monkeypatch.setattr(UpsertTable, "upsert", record_upsert)
    return batches


def write_shop_feeds(base_dir, num_events):
    """Write synthetic shop feeds with nulls, duplicates and skew (one item has a third of the events)."""
    choice = Random(num_events).choice
    user_ids = [None, *range(20)]
    timestamps = [None, *range(-3_000, 20_000, 50)]
    item_ids = [None, *range(num_events // 10), *[7] * (num_events // 20)]
    rows = [
        (choice(user_ids), choice(item_ids), 1, "pv", choice(timestamps))
        for _ in range(2 * num_events)
    ]
    lines = [",".join(map(str, row)) for row in rows[num_events:]]
    feeds = {
        "user_behavior": numbered(rows[:num_events] + rows[:9]),
        "behavior_lines": numbered(lines),
    }
    return write_feeds(base_dir / f"{num_events} events", feeds)


def max_partition_size(df, partition_col=None):
    partition_col = F.spark_partition_id() if partition_col is None else partition_col
    return (
        df.select(partition_col.alias("part"))
        .groupBy("part")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )


def mergeable_measures():
    user_id = F.col("user_id")
    amount = user_id.cast("decimal(9, 2)")
    return {"n": row_count(user_id > 9), "sum": total(amount), "max": maximum(user_id)}


def test_window_count_partition_size_stays_bounded_as_input_grows(spark, tmp_path):
    small_df, large_df = (
        item_window_counts(spark, write_shop_feeds(tmp_path, n)) for n in (1_000, 4_000)
    )
    assert max_partition_size(large_df) < 2 * max_partition_size(small_df)


@pytest.mark.parametrize(
    "name", ["trending_items", "item_window_counts", "hot_items_backfill"]
)
def test_repartitioned_queries_match_reference_sql(spark, tmp_path, name):
    data_dir = write_shop_feeds(tmp_path, 2_000)
    assert_same_rows(
        discover_queries()[name](spark, data_dir), run_reference_sql(name, data_dir)
    )


@pytest.mark.parametrize("window", WINDOWS, ids=str)
def test_repartitioning_preserves_measure_values_and_types(spark, tmp_path, window):
    file_df = read_history(spark, write_shop_feeds(tmp_path, 1_000))
    in_memory_df = spark.createDataFrame(file_df.toArrow())
    for keys, measures in [
        (["item_id"], mergeable_measures()),
        ([], {"m": mean(F.col("seq"))}),
    ]:
        actual_df, expected_df = (
            sliding_aggregate(df, keys, window, measures)
            for df in (file_df, in_memory_df)
        )
        assert actual_df.dtypes == expected_df.dtypes
        assert_same_rows(actual_df, expected_df)


def test_merge_rows_per_file_stay_bounded_as_input_grows(spark, tmp_path):
    data_dirs = [write_shop_feeds(tmp_path, n) for n in (1_000, 4_000)]
    small_df, large_df = (
        item_window_counts_merge(spark, data_dir) for data_dir in data_dirs
    )
    file_col = F.input_file_name()
    assert max_partition_size(large_df, file_col) < 2 * max_partition_size(
        small_df, file_col
    )
    assert_same_rows(
        small_df, run_reference_sql("item_window_counts_merge", data_dirs[0])
    )


def test_view_aggregation_shuffle_partitions_scale_with_input_size(
    spark, tmp_path, monkeypatch, capsys, upserted
):
    monkeypatch.setattr(session, "_FILE_BYTES_PER_TASK", 2_000)
    for num_events in (1_000, 4_000):
        item_window_counts_merge(spark, write_shop_feeds(tmp_path, num_events))
    for df in upserted:
        df.explain()
    partition_counts = re.findall(
        r"last_end_s#\w+, (\d+)\).*\n.*partial_count", capsys.readouterr().out
    )
    small_history, small_incremental, large_history, large_incremental = map(
        int, partition_counts
    )
    assert (
        large_history > 2 * small_history and large_incremental > 2 * small_incremental
    )


def test_partitioned_write_does_not_sort_counts_by_date(spark, tmp_path, upserted):
    item_window_counts_merge(spark, write_shop_feeds(tmp_path, 100))
    assert len(upserted) == 2
    output_path = tmp_path / "copy"
    upserted[0].write.partitionBy("window_date").parquet(str(output_path))
    for df in upserted:
        sql = df.sparkSession.sql
        sql(
            f"CREATE OR REPLACE TEMPORARY VIEW dated USING parquet OPTIONS (path '{output_path}')"
        )
        plan = sql("EXPLAIN INSERT INTO dated SELECT * FROM {rows}", rows=df).first()[0]
        assert "WriteFiles" in plan and "Sort [window_date" not in plan


def test_merge_across_dates_counts_duplicates_and_skips_invalid_rows(spark, tmp_path):
    rows = [
        (1, item_id, 1, "pv", day * 86_400 - 600)
        for day in range(40)
        for item_id in (7, 7, 8)
    ]
    rows += [(None, 7, 1, "pv", 5), (1, None, 1, "pv", 5), (1, 7, 1, "pv", None)]
    # The empty line and the lines containing a literal "None" are intentionally malformed.
    lines = ["", *(",".join(map(str, row)) for row in rows[::2])]
    for scenario, history, incremental in [
        ("both", rows, lines),
        ("new", [], lines),
        ("idle", rows, []),
    ]:
        feeds = {
            "user_behavior": numbered(history),
            "behavior_lines": numbered(incremental),
        }
        data_dir = write_feeds(tmp_path / scenario, feeds)
        merged_df = item_window_counts_merge(spark, data_dir)
        assert_same_rows(
            merged_df, run_reference_sql("item_window_counts_merge", data_dir)
        )


def test_merge_respects_user_config_without_modifying_it(spark, tmp_path, upserted):
    # A builder can apply configs to a running session that `conf.set` would reject.
    static_conf = {"spark.executor.memory": "2g"}
    user_session = SparkSession(
        spark.sparkContext, spark.newSession()._jsparkSession, static_conf
    )
    user_session.conf.set("spark.sql.shuffle.partitions", "2")
    user_session.conf.set("spark.sql.files.maxPartitionBytes", "1m")
    original_conf = user_session.conf.getAll
    item_window_counts_merge(user_session, write_shop_feeds(tmp_path, 1_000))
    split_sizes = {
        df.sparkSession.conf.get("spark.sql.files.maxPartitionBytes") for df in upserted
    }
    assert split_sizes == {"1m"}
    assert user_session.conf.getAll == original_conf


def test_repartitioned_read_returns_latest_row_per_key(spark, tmp_path):
    table = UpsertTable(spark, str(tmp_path), ["id"])
    for batch_id, num_rows in enumerate([100, 40]):
        table.upsert(
            spark.range(num_rows).withColumn("version", F.lit(batch_id)), batch_id
        )
    assert table.read(tasks=5).rdd.getNumPartitions() == 5
    assert_same_rows(table.read(tasks=5), [(key, int(key < 40)) for key in range(100)])


def test_distinct_count_partition_size_stays_bounded_as_input_grows(spark, tmp_path):
    data_dirs = [write_shop_feeds(tmp_path, n) for n in (1_000, 4_000)]
    small_df, large_df = (
        sliding_distinct_count(
            read_history(spark, data_dir), ["item_id"], LAST_HOUR, "user_id", "users"
        )
        for data_dir in data_dirs
    )
    assert max_partition_size(large_df) < 2 * max_partition_size(small_df)
    name = "hot_items_by_viewers"
    assert_same_rows(
        discover_queries()[name](spark, data_dirs[1]),
        run_reference_sql(name, data_dirs[1]),
    )


@pytest.mark.parametrize(
    "keys, window", [(["item_id"], WINDOWS[0]), ([], WINDOWS[1])], ids=str
)
def test_repartitioning_preserves_distinct_count_values_and_types(
    spark, tmp_path, keys, window
):
    file_df = read_history(spark, write_shop_feeds(tmp_path, 1_000))
    actual_df, expected_df = (
        sliding_distinct_count(
            df, keys, window, "user_id", "users", mergeable_measures()
        )
        for df in (file_df, spark.createDataFrame(file_df.toArrow()))
    )
    assert actual_df.dtypes == expected_df.dtypes
    assert_same_rows(actual_df, expected_df)


@pytest.mark.parametrize("partitions", ["2", "8000"])
def test_repartitioned_distinct_count_shuffles_twice_before_block_expansion(
    spark, tmp_path, monkeypatch, capsys, settings, partitions
):
    monkeypatch.setattr(session, "_FILE_BYTES_PER_TASK", 10)
    settings({"spark.sql.shuffle.partitions": partitions})
    events_df = read_history(spark, write_shop_feeds(tmp_path, 1_000))
    sliding_distinct_count(
        events_df, ["item_id"], LAST_HOUR, "user_id", "users"
    ).explain()
    final_stage, *shuffle_stages = capsys.readouterr().out.split("Exchange")
    assert len(shuffle_stages) == 2
    assert "_block" in final_stage and not any(
        "_block" in stage for stage in shuffle_stages
    )


@pytest.mark.parametrize("keys", [["item_id"], []], ids=str)
@pytest.mark.parametrize("window", [*WINDOWS, LAST_HOUR, Sliding(300, 300)], ids=str)
def test_repartitioned_distinct_count_handles_nulls_and_duplicates(
    spark, tmp_path, keys, window
):
    events_df = read_history(spark, write_shop_feeds(tmp_path, 2_000))
    users_by_group = defaultdict(set)
    for row in events_df.filter("epoch_s IS NOT NULL").collect():
        for end_s in window_ends(row.epoch_s, window):
            users_by_group[(*(row[key] for key in keys), end_s)].add(row.user_id)
    counts_df = sliding_distinct_count(events_df, keys, window, "user_id", "users")
    assert counts_df.dtypes == [
        (col_name, "bigint") for col_name in (*keys, "window_end_s", "users")
    ]
    assert_same_rows(
        counts_df,
        [(*group, len(user_ids)) for group, user_ids in users_by_group.items()],
    )


def test_repartitioned_distinct_count_returns_no_rows_for_empty_input(spark, tmp_path):
    cart_events_df = read_history(spark, write_shop_feeds(tmp_path, 1_000)).filter(
        "behavior = 'cart'"
    )
    assert sliding_distinct_count(
        cart_events_df, [], LAST_HOUR, "user_id", "users"
    ).isEmpty()


def test_distinct_count_respects_collation(spark, tmp_path):
    collated_user = F.expr(
        "elt(int(seq % 3) + 1, 'guest', 'Guest', 'GUEST') COLLATE UTF8_LCASE"
    )
    events_df = read_history(spark, write_shop_feeds(tmp_path, 2_000)).withColumn(
        "user", collated_user
    )
    counts_df = sliding_distinct_count(events_df, [], LAST_HOUR, "user", "users")
    assert_same_rows(counts_df.select("users").distinct(), [(1,)])
