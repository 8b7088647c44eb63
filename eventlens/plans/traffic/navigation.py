"""PageRank over visitor navigation, capturing page importance that raw request counts miss."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.graphs import page_rank
from eventlens.operators.histories import TIME_ORDER, Histories
from eventlens.plans.traffic.clients import SESSION_GAP_S
from eventlens.session import materialize
from eventlens.sources import ACCESS_LOG, read_events

STATIC_PATH_PREFIX = "/static/"


def compute_navigation_rank(
    requests: DataFrame, gap_s: int = SESSION_GAP_S
) -> DataFrame:
    """Run PageRank on the page transition graph and return ``page, requests, score``.

    A page is a URL without its query string; static files are excluded. A transition is a pair of
    consecutive requests from the same client for different pages, less than ``gap_s`` apart.
    """
    page = F.col("page")
    time_s = F.col("epoch_s")
    previous_page = F.col("previous")
    page_views = requests.select(
        "ip", *TIME_ORDER, F.substring_index("url", "?", 1).alias("page")
    )
    histories = Histories.of(
        page_views.filter(~page.startswith(STATIC_PATH_PREFIX)), ["ip"], TIME_ORDER
    )
    is_transition = (time_s - F.col("previous_s") < gap_s) & (previous_page != page)
    view_counts = materialize(
        histories.with_previous({"previous": page, "previous_s": time_s})
        .rows.groupBy(
            F.when(is_transition, previous_page).alias("source"), page.alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )
    nodes = view_counts.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("requests")
    )
    edges = view_counts.filter(F.col("source").isNotNull())
    return page_rank(nodes, edges).withColumnRenamed("node", "page")


def url_navigation_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's request count and PageRank score, based on visitors' page transitions."""
    return compute_navigation_rank(read_events(spark, data_dir, ACCESS_LOG))
