"""Top URLs, top clients and traffic totals over a one-minute window sliding every five seconds.

Log lines arrive up to a minute out of order, so the streaming jobs wait that long, in event time,
before they close a window. URLs and IP addresses are compared as logged, without normalization.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlens.operators.measures import row_count
from eventlens.operators.ranking import (
    DEFAULT_RANKS,
    ReportLayout,
    rank_windows,
    ranking_reports,
)
from eventlens.operators.sketches import sliding_top_estimate
from eventlens.operators.windows import (
    LAST_MINUTE,
    WINDOW_END,
    Sliding,
    sliding_counts,
    sliding_distinct_count,
)
from eventlens.sources import ACCESS_LOG, Source, read_events
from eventlens.streaming import StreamRun, replay, start_ranking, streaming_job

URLS_OUTPUT = "net"
IPS_OUTPUT = "ips"
TRAFFIC_OUTPUT = "traffic"

# The report starts with a blank line. The second label in each entry is Chinese for "traffic".
URLS_REPORT = ReportLayout(
    "url", "requests", entry="No%s:  URL=%s,  流量=%s", preamble="\n"
)

# Error bound for an estimated count, as a fraction of the window's total requests.
ESTIMATE_ERROR = 0.01


def count_requests(
    requests: DataFrame, key: str, window: Sliding = LAST_MINUTE
) -> DataFrame:
    """Count a batch DataFrame of requests per key and window, as ``key, window_end_s, requests``."""
    return sliding_counts(requests, key, window, "requests")


@streaming_job
def start_hot_urls(
    run: StreamRun,
    source: Source,
    *,
    window: Sliding = LAST_MINUTE,
    ranks: int = DEFAULT_RANKS,
) -> StreamingQuery:
    """Read raw log lines and write a report of each window's top URLs to the ``net`` output."""
    return start_ranking(
        run,
        URLS_OUTPUT,
        run.read_events(source, ACCESS_LOG),
        "url",
        window,
        count="requests",
        ranks=ranks,
        delay_s=run.wait_s(ACCESS_LOG.delay_s),
        finish=partial(ranking_reports, layout=URLS_REPORT, ranks=ranks),
    )


def hot_urls_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a report of the five most requested URLs for each one-minute sliding window."""
    return (
        replay(spark, data_dir, start_hot_urls, ACCESS_LOG.feed)
        .table(URLS_OUTPUT)
        .read()
    )


@streaming_job
def start_hot_ips(
    run: StreamRun,
    source: Source,
    *,
    window: Sliding = LAST_MINUTE,
    ranks: int = DEFAULT_RANKS,
) -> StreamingQuery:
    """Read raw log lines and write each window's top IPs by request count to the ``ips`` output."""
    return start_ranking(
        run,
        IPS_OUTPUT,
        run.read_events(source, ACCESS_LOG),
        "ip",
        window,
        count="requests",
        ranks=ranks,
        delay_s=run.wait_s(ACCESS_LOG.delay_s),
        finish=partial(rank_windows, key="ip", score="requests", ranks=ranks),
    )


def hot_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five client IPs by request count for each one-minute sliding window."""
    return (
        replay(spark, data_dir, start_hot_ips, ACCESS_LOG.feed).table(IPS_OUTPUT).read()
    )


@streaming_job
def start_site_traffic(
    run: StreamRun, source: Source, *, window: Sliding = LAST_MINUTE
) -> StreamingQuery:
    """Count requests and distinct client IPs per window, and write to the ``traffic`` output."""

    def aggregate_traffic(requests: DataFrame) -> DataFrame:
        measures = {"requests": row_count()}
        watermark = run.watermark(ACCESS_LOG.delay_s)
        counts = sliding_distinct_count(
            requests, [], window, "ip", "distinct_ips", measures, watermark=watermark
        )
        return counts.select(WINDOW_END, "requests", "distinct_ips")

    return run.start_appending(
        TRAFFIC_OUTPUT, run.read_events(source, ACCESS_LOG), aggregate_traffic
    )


def site_traffic_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count and exact distinct IP count for each one-minute sliding window."""
    run = replay(spark, data_dir, start_site_traffic, ACCESS_LOG.feed)
    return run.table(TRAFFIC_OUTPUT).read()


def approx_hot_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the top five URLs for each one-minute sliding window.

    Memory usage is bounded regardless of URL cardinality.
    """
    requests = read_events(spark, data_dir, ACCESS_LOG)
    top_urls = sliding_top_estimate(
        requests, "url", LAST_MINUTE, DEFAULT_RANKS, ESTIMATE_ERROR
    )
    return top_urls.withColumnsRenamed(
        {"estimate": "estimated_requests", "events": "window_requests"}
    )
