"""Most viewed items per sliding window, as a streaming report or a batch backfill."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.times import utc_date
from eventlens.operators.ranking import (
    DEFAULT_RANKS,
    ReportLayout,
    rank_windows,
    ranking_reports,
)
from eventlens.operators.windows import LAST_HOUR, WINDOW_END, Sliding
from eventlens.plans.shop.views import HISTORY_TABLE, WINDOW_DATE, count_views
from eventlens.session import create_scratch_folder
from eventlens.sinks import SnapshotTable
from eventlens.sources import BEHAVIOR, FileSource, Source, schemas, stored_source
from eventlens.streaming import StreamRun, Until, replay, streaming_job

ITEMS_OUTPUT = "items"

# Format of a report entry. The Chinese labels mean "item ID" and "views".
ITEMS_REPORT = ReportLayout("item_id", "views", entry="NO.%s:商品ID：%s,浏览量：%s,")


def hot_items(
    events: DataFrame, window: Sliding = LAST_HOUR, ranks: int = DEFAULT_RANKS
) -> DataFrame:
    """Rank the items in a static events DataFrame as ``window_end_s, rank_no, item_id, views``."""
    return rank_windows(
        count_views(events, window, ranks=ranks), "item_id", "views", ranks
    )


@streaming_job
def start_hot_items(
    run: StreamRun,
    source: Source,
    *,
    window: Sliding = LAST_HOUR,
    ranks: int = DEFAULT_RANKS,
) -> StreamingQuery:
    """Parse raw shop lines and write each window's most viewed items to the ``items`` output.

    A window is emitted once event time reaches its end. All event types advance the watermark.
    """
    watermark = run.watermark(BEHAVIOR.delay_s)
    return run.start_appending(
        ITEMS_OUTPUT,
        run.read_events(source, BEHAVIOR),
        partial(count_views, window=window, watermark=watermark, ranks=ranks),
        partial(ranking_reports, layout=ITEMS_REPORT, ranks=ranks),
    )


def hot_items_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the five most viewed items over the last hour, every five minutes."""
    return (
        replay(spark, data_dir, start_hot_items, BEHAVIOR.feed)
        .table(ITEMS_OUTPUT)
        .read()
    )


def hot_items_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reports emitted by the time the stream catches up. Later windows stay open."""
    run = replay(spark, data_dir, start_hot_items, BEHAVIOR.feed, until=Until.CAUGHT_UP)
    return run.table(ITEMS_OUTPUT).read()


def ranking_table(spark: SparkSession, path: str) -> SnapshotTable:
    """Return the rankings table, partitioned by ``window_date`` (the window's end date)."""
    return SnapshotTable(spark, path, partition_by=[WINDOW_DATE])


def run_hot_items_backfill(
    spark: SparkSession,
    source: FileSource,
    output_path: str,
    *,
    window: Sliding = LAST_HOUR,
    ranks: int = DEFAULT_RANKS,
) -> None:
    """Recompute the rankings from the full history of typed shop events and overwrite the table."""
    ranking = hot_items(source.table(spark, schemas.USER_BEHAVIOR), window, ranks)
    ranking_with_date = ranking.withColumn(WINDOW_DATE, utc_date(ranking[WINDOW_END]))
    ranking_table(spark, output_path).replace(ranking_with_date)


def hot_items_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill and return the five most viewed items per one-hour sliding window."""
    output_path = create_scratch_folder(spark, "hot-items").path
    run_hot_items_backfill(spark, stored_source(data_dir, HISTORY_TABLE), output_path)
    return ranking_table(spark, output_path).read().drop(WINDOW_DATE)
