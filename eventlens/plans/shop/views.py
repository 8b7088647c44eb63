"""View counts per item and sliding window, stored in a table that is updated incrementally."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.nulls import all_not_null
from eventlens.functions.times import utc_date
from eventlens.operators.watermarks import Watermark
from eventlens.operators.windows import LAST_HOUR, WINDOW_END, Sliding, sliding_counts
from eventlens.session import (
    cached,
    scale_shuffle_partitions,
    create_scratch_folder,
    session_with_defaults,
    estimate_tasks_for_files,
)
from eventlens.sinks import UpsertTable
from eventlens.sources import BEHAVIOR, FileSource, read_table, schemas, stored_source

# Values of the behavior column in shop events.
VIEW = "pv"
CART = "cart"
BUY = "buy"

HISTORY_TABLE = "user_behavior"
WINDOW_DATE = "window_date"

_HISTORY_BATCH = 0

_COUNT_SETTINGS = {
    # Spark sizes partitions by compressed bytes, but the counts are over 10x larger in memory.
    "spark.sql.files.maxPartitionBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "4m",
    # Each task writes few date partitions, so one open writer per partition avoids a sort by date.
    "spark.sql.maxConcurrentOutputFileWriters": "16",
}


def is_behavior(*behaviors: str) -> Column:
    """Match events with one of the given ``behaviors`` and non-null ``item_id`` and ``epoch_s``."""
    return F.col("behavior").isin(*behaviors) & all_not_null("item_id", "epoch_s")


def read_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the history table of typed shop events."""
    return read_table(spark, data_dir, HISTORY_TABLE)


def count_views(
    events: DataFrame,
    window: Sliding = LAST_HOUR,
    watermark: Watermark | None = None,
    ranks: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Count views in batch or streaming shop events as ``item_id, window_end_s, views``.

    If ``ranks`` is set, items that cannot be in a window's top ``ranks`` may be pruned. See
    :func:`sliding_counts` for ``tasks``.
    """
    return sliding_counts(
        events,
        "item_id",
        window,
        "views",
        ranks=ranks,
        tasks=tasks,
        where=is_behavior(VIEW),
        watermark=watermark,
    )


def item_window_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count historical views per item over a one-hour window that slides every five minutes."""
    return count_views(read_history(spark, data_dir))


def view_count_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of ``views`` per item and window; ``views_before`` is the previous count."""
    return UpsertTable(spark, path, ["item_id", WINDOW_END], partition_by=[WINDOW_DATE])


def run_view_counts(spark: SparkSession, source: FileSource, output_path: str) -> None:
    """Run the initial load of the view count table from typed shop events. This is idempotent."""
    spark = session_with_defaults(spark, _COUNT_SETTINGS)
    counts = count_views(source.table(spark, schemas.USER_BEHAVIOR))
    scale_shuffle_partitions(
        spark, estimate_tasks_for_files(spark, counts.inputFiles())
    )
    view_count_table(spark, output_path).upsert(
        _to_stored_schema(counts, F.lit(0)), _HISTORY_BATCH
    )


def run_view_count_merge(
    spark: SparkSession,
    source: FileSource,
    output_path: str,
    *,
    delivery: int,
    strict: bool = True,
) -> None:
    """Merge a delivery of raw shop lines into the view counts, applying late data to past windows.

    Deliveries are numbered sequentially from 1. The merge is idempotent per delivery number and
    atomic: an interrupted merge leaves the table unchanged.
    """
    spark = session_with_defaults(spark, _COUNT_SETTINGS)
    table = view_count_table(spark, output_path)
    if not _HISTORY_BATCH < delivery <= table.changes.newest() + 1:
        raise ValueError(
            f"Delivery {delivery} does not follow on from what {output_path} holds."
        )
    events = BEHAVIOR.parse(source.table(spark, schemas.LINES), strict=strict)
    count_tasks = estimate_tasks_for_files(spark, events.inputFiles())
    scale_shuffle_partitions(spark, count_tasks)
    with cached(events.select("item_id", "behavior", "epoch_s")) as new_events:
        dates = _get_affected_dates(new_events)
        counts = count_views(new_events, tasks=count_tasks)
        # A sort-merge join sorts both sides, so size the task count for the larger one.
        stored_tasks = estimate_tasks_for_files(
            spark, _list_partition_files(table.read(before=delivery), dates)
        )
        if tasks := max(filter(None, [count_tasks, stored_tasks]), default=None):
            counts = counts.repartition(tasks, *table.keys)
        stored = table.read(before=delivery, tasks=tasks).filter(
            F.col(WINDOW_DATE).isin(dates)
        )
        stored = stored.select(*table.keys, F.col("views").alias("stored_views"))
        # Force a sort-merge join: the counts compress so well that Spark would broadcast millions.
        joined = counts.join(stored.hint("merge"), table.keys, "left")
        table.upsert(_to_stored_schema(joined, F.zeroifnull("stored_views")), delivery)


def item_window_counts_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw shop lines into the historical view counts and return the changed rows."""
    output_path = create_scratch_folder(spark, "view-counts").path
    delivery = 1
    run_view_counts(spark, stored_source(data_dir, HISTORY_TABLE), output_path)
    raw_source = stored_source(data_dir, BEHAVIOR.feed)
    run_view_count_merge(
        spark, raw_source, output_path, delivery=delivery, strict=False
    )
    action = F.when(F.col("views_before") == 0, "inserted").otherwise("updated")
    return (
        view_count_table(spark, output_path)
        .changes.read_batch(delivery)
        .withColumns({"views_after": F.col("views"), "merge_action": action})
        .select("item_id", WINDOW_END, "views_before", "views_after", "merge_action")
    )


def _get_affected_dates(events: DataFrame) -> list[date]:
    """Return the dates of the daily partitions affected by ``events``, for partition pruning."""
    time_s = F.col("epoch_s")
    dates = F.array(
        utc_date(LAST_HOUR.first_end(time_s)), utc_date(LAST_HOUR.last_end(time_s))
    )
    return [row[0] for row in events.select(F.explode(dates)).distinct().collect()]


def _list_partition_files(counts: DataFrame, dates: list[date]) -> list[str]:
    partition_dirs = {f"{WINDOW_DATE}={day}" for day in dates}
    return [uri for uri in counts.inputFiles() if uri.split("/")[-2] in partition_dirs]


def _to_stored_schema(counts: DataFrame, views_before: Column) -> DataFrame:
    return counts.select(
        "item_id",
        WINDOW_END,
        (F.col("views") + views_before).alias("views"),
        views_before.cast("bigint").alias("views_before"),
        utc_date(F.col(WINDOW_END)).alias(WINDOW_DATE),
    )
