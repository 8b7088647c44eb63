"""Data quality checks for malformed lines and out-of-order events in the feeds."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.nulls import all_not_null
from eventlens.operators.lateness import with_lag
from eventlens.session import materialize, create_scratch_folder
from eventlens.sinks import SnapshotTable
from eventlens.sources import ACCESS_LOG, BEHAVIOR, SENSOR, read_events, read_table

RAW_FEEDS = (BEHAVIOR, ACCESS_LOG, SENSOR)

# Jobs that read these typed feeds assume ascending event times.
ASCENDING_FEEDS = ("login_events", "order_events")


def quarantine_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the quarantine table of malformed lines, partitioned by ``feed``."""
    return SnapshotTable(spark, path, partition_by=["feed"])


def run_validation(spark: SparkSession, data_dir: str, output: str) -> None:
    """Validate the three raw feeds and overwrite the quarantine table with their malformed lines."""
    malformed = (
        fmt.malformed(fmt.check(read_table(spark, data_dir, fmt.feed)))
        for fmt in RAW_FEEDS
    )
    quarantine_table(spark, output).replace(reduce(DataFrame.unionByName, malformed))


def quarantine_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every raw line that would fail a job in strict mode, with the reason."""
    output = create_scratch_folder(spark, "quarantine").path
    run_validation(spark, data_dir, output)
    return quarantine_table(spark, output).read()


def time_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows per feed that arrive out of order, and those beyond the allowed lateness."""

    def select_event_times(
        events: DataFrame, feed: str, allowed_lateness_s: int
    ) -> DataFrame:
        labels = [
            F.lit(feed).alias("feed"),
            F.lit(allowed_lateness_s).alias("allowed_s"),
        ]
        return events.filter(all_not_null("epoch_s")).select(*labels, "seq", "epoch_s")

    feeds = [
        select_event_times(read_events(spark, data_dir, fmt), fmt.feed, fmt.delay_s)
        for fmt in RAW_FEEDS
    ]
    feeds += [
        select_event_times(read_table(spark, data_dir, name), name, 0)
        for name in ASCENDING_FEEDS
    ]
    # Computing lag takes two passes. Materializing the event times is cheaper than parsing twice.
    event_times = materialize(reduce(DataFrame.unionByName, feeds))
    lag_s = F.col("lag_s")
    return (
        with_lag(event_times, ["feed"])
        .groupBy("feed", "allowed_s")
        .agg(
            F.count("*").alias("timed_rows"),
            F.count_if(lag_s > 0).alias("out_of_order"),
            F.count_if(lag_s > F.col("allowed_s")).alias("beyond_allowed"),
            F.max(lag_s).alias("max_lag_s"),
        )
    )
