"""Check that ordered per-key operations give the same results when skewed keys are split."""

from __future__ import annotations

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from eventlens.operators.histories import (
    TIME_ORDER,
    Histories,
    running_max,
    running_min,
    running_sum,
)
from tests.support import assert_same_rows


@pytest.mark.parametrize("keys", [["key"], []], ids=["per key", "one history"])
def test_split_histories_match_native_window_functions(spark, split_keys, keys):
    rng = Random(3)
    values = [None, None, *range(-50, 50, 7)]
    rows = [
        (seq, rng.choice("aaaabbbcde"), rng.randint(-3, 3), rng.choice(values))
        for seq in range(400)
    ]
    events = spark.createDataFrame(
        rows, "seq BIGINT, key STRING, epoch_s BIGINT, value BIGINT"
    )
    value = F.col("value")
    # A lag of 20 rows spans several segments.
    lag_columns = [f"previous_{offset}" for offset in range(1, 21)]
    actual = (
        Histories.of(events, keys, TIME_ORDER)
        .with_previous(*({name: value} for name in lag_columns))
        .with_next({"next": value})
        .with_earlier(total=running_sum(value), peak=running_max(value))
        .with_later(low=running_min(value))
    )
    window = Window.partitionBy(*keys).orderBy(*TIME_ORDER)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    expected = events.select(
        "*",
        *(
            F.lag(value, offset).over(window).alias(name)
            for offset, name in enumerate(lag_columns, 1)
        ),
        F.lead(value).over(window),
        F.sum(value).over(preceding_window),
        F.max(value).over(preceding_window),
        F.min(value).over(window.rowsBetween(1, Window.unboundedFollowing)),
    )
    assert_same_rows(actual.rows, expected)


def test_hot_key_with_identical_timestamps_is_spread_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    seq = F.col("id")
    key = F.when(seq % 2 == 0, -1).otherwise(seq)
    events = (
        spark.range(200_000).select(seq, key, F.lit(5)).toDF("seq", "key", "epoch_s")
    )
    result = (
        Histories.of(events, ["key"], TIME_ORDER)
        .with_earlier(before=running_sum(F.lit(1)))
        .rows
    )
    partition_counts = result.groupBy(F.spark_partition_id()).agg(
        F.count_if(F.col("key") == -1).alias("flood"),
        F.count_if(F.col("before") != F.col("seq") / 2).alias("wrong"),
    )
    max_hot_key_rows, mismatch_count = partition_counts.agg(
        F.max("flood"), F.sum("wrong")
    ).first()
    assert mismatch_count == 0
    assert max_hot_key_rows < 40_000


def test_histories_scale_to_thousands_of_segments(spark, split_keys, settings):
    settings({"spark.sql.shuffle.partitions": "4000"})
    events = spark.range(100_000).toDF("seq")
    result = (
        Histories.of(events, [], ["seq"])
        .with_earlier(before=running_sum(F.lit(1)))
        .rows
    )
    assert result.filter(F.zeroifnull("before") == F.col("seq")).count() == 100_000
