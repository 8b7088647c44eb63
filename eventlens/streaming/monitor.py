"""Handle the progress report of every micro-batch, regardless of how long a query runs."""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import (
    DataStreamWriter,
    StreamingQuery,
    StreamingQueryListener,
)
from pyspark.sql.streaming.listener import StreamingQueryProgress


class ProgressMonitor(StreamingQueryListener):
    """Forwards one query's progress reports to ``on_progress``, which may receive duplicates."""

    def __init__(
        self, spark: SparkSession, on_progress: Callable[[StreamingQueryProgress], None]
    ):
        self._streams = spark.streams
        self._record = on_progress
        self._name = f"eventlens_{uuid.uuid4().hex}"
        self._run_id = None
        self._lock = threading.Lock()

    def start(self, writer: DataStreamWriter) -> StreamingQuery:
        """Start the query and listen until it terminates."""
        self._streams.addListener(self)
        try:
            return writer.queryName(self._name).start()
        except Exception:
            self._streams.removeListener(self)
            raise

    def catch_up(self, query: StreamingQuery) -> None:
        """Record a stopped query's final reports now, since Spark delivers them asynchronously."""
        with self._lock:
            for progress in query.recentProgress:
                self._record(progress)

    def onQueryStarted(self, event) -> None:
        if event.name == self._name:
            self._run_id = event.runId

    def onQueryProgress(self, event) -> None:
        if event.progress.name == self._name:
            with self._lock:
                self._record(event.progress)

    def onQueryTerminated(self, event) -> None:
        if event.runId == self._run_id:
            self._streams.removeListener(self)
