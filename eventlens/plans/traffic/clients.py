"""Per-client traffic analysis: sessionization and request flood detection."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.functions.times import MINUTE_S
from eventlens.operators.measures import maximum, minimum, row_count
from eventlens.operators.sessions import aggregate_sessions
from eventlens.operators.windows import LAST_MINUTE, find_bursts
from eventlens.sources import ACCESS_LOG, Source, read_events, schemas
from eventlens.streaming import StreamRun, replay, streaming_job

SESSIONS_OUTPUT = "sessions"
SESSION_GAP_S = 15 * MINUTE_S
FLOOD_REQUESTS = 30


@streaming_job
def start_visitor_sessions(
    run: StreamRun, source: Source, *, gap_s: int = SESSION_GAP_S
) -> StreamingQuery:
    """Sessionize each client's requests by inactivity gap and write to the ``sessions`` output."""

    def sessionize(requests: DataFrame) -> DataFrame:
        request = F.struct("epoch_s", "seq", "url")
        measures = {
            "requests": row_count(),
            "entry": minimum(request),
            "exit": maximum(request),
        }
        watermark = run.watermark(ACCESS_LOG.delay_s)
        return (
            aggregate_sessions(requests, ["ip"], gap_s, measures, watermark=watermark)
            .withColumns(
                {"entry_url": F.col("entry.url"), "exit_url": F.col("exit.url")}
            )
            .drop("entry", "exit")
        )

    requests = run.read_events(source, ACCESS_LOG, schemas.NUMBERED_LINES)
    return run.start_appending(SESSIONS_OUTPUT, requests, sessionize)


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client's sessions (15-minute inactivity gap) with their entry and exit URLs."""
    run = replay(spark, data_dir, start_visitor_sessions, ACCESS_LOG.feed)
    return run.table(SESSIONS_OUTPUT).read()


def ip_flood_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per burst in which a client sends 30 or more requests per minute."""
    requests = read_events(spark, data_dir, ACCESS_LOG)
    bursts = find_bursts(requests, ["ip"], LAST_MINUTE, FLOOD_REQUESTS)
    return bursts.withColumnsRenamed(
        {"peak_events": "peak_requests", "events": "requests"}
    )
