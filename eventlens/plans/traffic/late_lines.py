"""Measure the impact of late-arriving log lines and correct the affected results.

A line is late for a window if an earlier line, by ``seq``, has an event time a minute or more past
the window's end. This makes the results independent of micro-batch boundaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.lateness import (
    drop_late_events,
    with_lag,
    with_open_window_span,
)
from eventlens.operators.measures import row_count
from eventlens.operators.ranking import RANK, rank_windows
from eventlens.operators.windows import (
    HOURS,
    LAST_MINUTE,
    WINDOW_END,
    Sliding,
    aggregate_spans,
)
from eventlens.plans.traffic.live import count_requests
from eventlens.session import create_scratch_folder
from eventlens.sinks import SnapshotTable, UpsertTable
from eventlens.sources import (
    ACCESS_LOG,
    FileSource,
    Source,
    read_events,
    schemas,
    stored_source,
)
from eventlens.streaming import StreamRun, replay, start_dropping_late, streaming_job

COUNTS_OUTPUT = "url_counts"

# The relative rank error of the approximate percentiles is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 2_000


@streaming_job
def start_url_counts(
    run: StreamRun, source: Source, *, window: Sliding = LAST_MINUTE
) -> StreamingQuery:
    """Count on-time requests per URL and window, and write to the ``url_counts`` output."""
    requests = run.read_events(source, ACCESS_LOG, schemas.NUMBERED_LINES)
    return start_dropping_late(
        run,
        COUNTS_OUTPUT,
        requests.select("seq", "epoch_s", "url"),
        ["url"],
        window,
        {"requests": row_count()},
        run.wait_s(ACCESS_LOG.delay_s),
    )


def url_counts_late_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaming request counts per URL and one-minute sliding window, dropping late lines."""
    return (
        replay(spark, data_dir, start_url_counts, ACCESS_LOG.feed)
        .table(COUNTS_OUTPUT)
        .read()
    )


def run_late_lines(
    spark: SparkSession,
    source: FileSource,
    output_path: str,
    *,
    window: Sliding = LAST_MINUTE,
    delay_s: int = ACCESS_LOG.delay_s,
    strict: bool = True,
) -> None:
    """Write the raw log lines that missed at least one window, with their event-time lag."""
    requests = _read_requests(spark, source, strict)
    late_df = with_open_window_span(with_lag(requests), window, delay_s).filter(
        F.col("windows_missed") > 0
    )
    behind_s = F.col("lag_s").alias("behind_s")
    columns = ["seq", "url", "epoch_s", behind_s, "windows_missed", "line"]
    SnapshotTable(spark, output_path).replace(late_df.select(*columns))


def late_log_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the log lines that missed at least one window, so that none is dropped silently."""
    output_path = create_scratch_folder(spark, "late-lines").path
    run_late_lines(
        spark, stored_source(data_dir, ACCESS_LOG.feed), output_path, strict=False
    )
    return SnapshotTable(spark, output_path).read().drop("line")


def url_ranking_table(spark: SparkSession, path: str) -> UpsertTable:
    """Return the table of published URL rankings, keyed by window end and rank.

    Each row holds ``url`` and ``requests``, with their previous values in ``replaced``.
    """
    return UpsertTable(spark, path, [WINDOW_END, RANK])


def run_live_url_ranking(
    spark: SparkSession,
    source: FileSource,
    output_path: str,
    *,
    delay_s: int = ACCESS_LOG.delay_s,
    strict: bool = True,
) -> None:
    """Publish the URL ranking without late lines, as a streaming job would. This is idempotent."""
    requests_with_lag = with_lag(_read_requests(spark, source, strict))
    on_time_df = drop_late_events(requests_with_lag, LAST_MINUTE, delay_s)
    counts = aggregate_spans(
        on_time_df, ["url"], LAST_MINUTE, {"requests": row_count()}
    )
    null_entry = F.lit(None).cast("struct<url: string, requests: bigint>")
    ranking = rank_windows(counts, "url", "requests").withColumn("replaced", null_entry)
    url_ranking_table(spark, output_path).upsert(ranking, 0)


def run_url_corrections(
    spark: SparkSession, source: FileSource, output_path: str, *, strict: bool = True
) -> None:
    """Recompute the URL ranking from all lines and upsert rows that differ from the published ones.

    This is idempotent: the rankings match afterwards, so a rerun finds nothing to correct.
    """
    table = url_ranking_table(spark, output_path)
    counts = count_requests(_read_requests(spark, source, strict), "url", LAST_MINUTE)
    entry = F.struct("url", "requests")
    published_df = table.read().select(*table.keys, entry.alias("replaced"))
    joined_df = rank_windows(counts, "url", "requests").join(
        published_df, table.keys, "left"
    )
    table.upsert(
        joined_df.filter(~entry.eqNullSafe(F.col("replaced"))),
        table.changes.newest() + 1,
    )


def hot_urls_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill late lines into the live URL ranking and return the changed rows."""
    source = stored_source(data_dir, ACCESS_LOG.feed)
    output_path = create_scratch_folder(spark, "url-ranking").path
    run_live_url_ranking(spark, source, output_path, strict=False)
    run_url_corrections(spark, source, output_path, strict=False)
    changes = url_ranking_table(spark, output_path).changes
    return changes.read_batch(changes.newest()).select(
        WINDOW_END,
        RANK,
        F.col("replaced.url").alias("live_url"),
        F.col("replaced.requests").alias("live_requests"),
        F.col("url").alias("final_url"),
        F.col("requests").alias("final_requests"),
    )


def approx_log_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of event-time lag, for tuning the watermark delay."""
    requests_with_lag = with_lag(read_events(spark, data_dir, ACCESS_LOG))
    percentiles = F.percentile_approx("lag_s", [0.9, 0.99], _PERCENTILE_ACCURACY)
    return requests_with_lag.groupBy(
        HOURS.first_end(F.col("epoch_s")).alias("hour_end_s")
    ).agg(
        F.count("*").alias("requests"),
        F.max("lag_s").alias("max_lag_s"),
        percentiles[0].alias("p90_s"),
        percentiles[1].alias("p99_s"),
    )


def _read_requests(spark: SparkSession, source: FileSource, strict: bool) -> DataFrame:
    return ACCESS_LOG.parse(source.table(spark, schemas.NUMBERED_LINES), strict=strict)
