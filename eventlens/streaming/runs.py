"""Streaming job execution: output tables, checkpointing and stop conditions."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field, replace
from enum import Enum
from functools import cached_property, wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.listener import StreamingQueryProgress

from eventlens.files import HadoopFileSystem, ManagedDirectory
from eventlens.operators.watermarks import END_MARKER, STANDSTILL_S, Watermark
from eventlens.session import (
    SHUFFLE_PARTITIONS,
    cached,
    default_settings,
    create_scratch_folder,
    get_task_count,
)
from eventlens.sinks import BatchTable, SnapshotTable, UpsertTable
from eventlens.sources import LineFormat, Source, schemas, stored_source
from eventlens.streaming.backlog import Backlog
from eventlens.streaming.monitor import ProgressMonitor

_log = logging.getLogger(__name__)

# Store state in RocksDB so its size is limited by executor disk rather than heap.
_STREAM_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition": "true",
}

LATE_DROPS_OUTPUT = "late_drops"

# Maximum number of files between checkpoints when replaying stored feeds.
_REPLAY_FILES = 2048

Transform = Callable[[DataFrame], DataFrame]
Write = Callable[[DataFrame, int], None]


class Until(Enum):
    """Stop condition for a run."""

    STOPPED = "stopped"
    """Process new data continuously until the query is stopped."""

    CAUGHT_UP = "caught-up"
    """Process available data, then stop. Open windows and timeouts carry over to the next run."""

    END_OF_INPUT = "end-of-input"
    """Treat available data as the final input, closing all windows and firing all timeouts."""


def _identity(rows: DataFrame) -> DataFrame:
    return rows


@dataclass(frozen=True)
class StreamRun:
    """Paths and execution settings for one run of a streaming job.

    Attributes:
        output: Output directory dedicated to this job, with one table per output label.
        checkpoint: Checkpoint directory. Each run resumes where the previous one stopped.
        strict: Whether to fail on malformed lines instead of skipping them.
        delay_s: Allowed lateness in event time. Overrides the feed's default delay.
        trigger_s: Trigger interval between micro-batches in a live run.
        batch_size: Maximum files or Kafka records per micro-batch of the initial backlog. Each
            batch is checkpointed, and the limit does not affect the result.
        echo: Whether to also print each output row, prefixed with its label.
        is_draining: Whether the run only ingests the backlog; see :func:`streaming_job`.
    """

    spark: SparkSession
    output: str
    checkpoint: str
    until: Until = Until.STOPPED
    strict: bool = True
    delay_s: int | None = None
    trigger_s: int = 5
    batch_size: int | None = None
    echo: bool = False
    is_draining: bool = False
    _held: list[ManagedDirectory] = field(default_factory=list, repr=False)
    _keyed_tables: dict[str, UpsertTable] = field(
        default_factory=dict, init=False, repr=False
    )

    @classmethod
    def one_off(
        cls, spark: SparkSession, until: Until = Until.END_OF_INPUT
    ) -> StreamRun:
        """Create a run that uses a new scratch directory and skips malformed lines."""
        folder = create_scratch_folder(spark, "run").path
        return cls(
            spark, f"{folder}/output", f"{folder}/checkpoint", until, strict=False
        )

    @cached_property
    def has_whole_input(self) -> bool:
        """Whether the job's first run processes the entire input, so no state is needed."""
        metadata = self._job_record()
        return metadata["whole_input"] if metadata else self.until is Until.END_OF_INPUT

    def read(self, source: Source, schema: str) -> DataFrame:
        """Read ``source`` as a stream with the given schema."""
        if not self._is_live and not source.replayable:
            raise ValueError(
                f"{source} has no waiting input, so it can only be followed live."
            )
        return source.stream(
            self.spark, schema, self.batch_size if self.is_draining else None
        )

    def read_events(
        self, source: Source, line_format: LineFormat, schema: str = schemas.LINES
    ) -> DataFrame:
        """Parse raw lines from ``source`` into a stream of typed events."""
        return line_format.parse(self.read(source, schema), strict=self.strict).drop(
            "line"
        )

    def wait_s(self, default_delay_s: int = 0) -> int:
        """Return the allowed lateness: ``delay_s`` if set, otherwise the feed's default."""
        return default_delay_s if self.delay_s is None else self.delay_s

    def markers(self) -> DataFrame:
        """Return the stream of control markers that signal backlog ingestion or end of input."""
        HadoopFileSystem(self.spark).make_folder(self._markers_folder)
        return self.spark.readStream.text(self._markers_folder)

    def watermark(self, delay_s: int = 0) -> Watermark:
        """Return a watermark that pauses while draining and closes all windows at end of input."""
        return Watermark(
            STANDSTILL_S if self.is_draining else self.wait_s(delay_s), self.markers()
        )

    def table(self, label: str, partition_by: Sequence[str] = ()) -> BatchTable:
        """Return the append-only output table for ``label``."""
        return BatchTable(self.spark, f"{self.output}/{label}", partition_by)

    def keyed_table(
        self, label: str, keys: Sequence[str], partition_by: Sequence[str] = ()
    ) -> UpsertTable:
        """Return the upsert table for ``label``, which holds the latest row per key."""
        if label not in self._keyed_tables:
            self._keyed_tables[label] = UpsertTable(
                self.spark, f"{self.output}/{label}", keys, partition_by=partition_by
            )
        return self._keyed_tables[label]

    def snapshot_table(self, label: str) -> SnapshotTable:
        """Return the snapshot table for ``label``, which each micro-batch overwrites."""
        return SnapshotTable(self.spark, f"{self.output}/{label}")

    def late_drops(self) -> DataFrame:
        """Each ``batch`` in which updates were ``dropped`` because their window had closed."""
        folder = f"{self.output}/{LATE_DROPS_OUTPUT}"
        schema = "batch BIGINT, dropped BIGINT"
        if not HadoopFileSystem(self.spark).exists(folder):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.json(folder, schema)

    def append(
        self,
        label: str,
        rows: DataFrame,
        batch_id: int,
        partition_by: Sequence[str] = (),
    ) -> None:
        """Append a micro-batch to an output table with exactly-once semantics."""
        table = self.table(label, partition_by)
        self._deliver(label, rows, lambda: table.append(rows, batch_id))

    def upsert(
        self, label: str, keys: Sequence[str], rows: DataFrame, batch_id: int
    ) -> None:
        """Upsert a micro-batch into a keyed table with exactly-once semantics."""
        table = self.keyed_table(label, keys)
        self._deliver(label, rows, lambda: table.upsert(rows, batch_id))

    def start_appending(
        self,
        label: str,
        events: DataFrame,
        transform: Transform,
        finalize: Transform = _identity,
    ) -> StreamingQuery:
        """Start a query that appends rows to an output table as they become final.

        Args:
            transform: The transformation that spans micro-batches; see :meth:`start`.
            finalize: Applied to each result micro-batch as a static DataFrame. All rows of a
                window are emitted together, so this step can rank them.
        """

        def write(rows: DataFrame, batch_id: int) -> None:
            self.append(label, finalize(rows), batch_id)

        return self.start(events, write, transform)

    def start_upserting(
        self, label: str, keys: Sequence[str], events: DataFrame, transform: Transform
    ) -> StreamingQuery:
        """Start a query that upserts changed rows from ``transform`` into a keyed table."""

        def write(rows: DataFrame, batch_id: int) -> None:
            self.upsert(label, keys, rows, batch_id)

        return self.start(events, write, transform, mode="update")

    def start_replacing(
        self,
        label: str,
        events: DataFrame,
        transform: Transform,
        finalize: Transform = _identity,
    ) -> StreamingQuery:
        """Overwrite a snapshot each micro-batch with ``finalize`` applied to the full result."""
        table = self.snapshot_table(label)

        def write(rows: DataFrame, batch_id: int) -> None:
            rows = finalize(rows)
            self._deliver(label, rows, lambda: table.replace(rows, batch_id))

        return self.start(events, write, transform, mode="complete")

    def start(
        self,
        events: DataFrame,
        write: Write,
        transform: Transform,
        mode: str = "append",
    ) -> StreamingQuery:
        """Call ``write`` with each micro-batch of ``transform(events)`` and its batch ID.

        ``transform`` must support both static and streaming DataFrames. If the entire input is
        available, it runs once on a static DataFrame, so the backlog bypasses the state store.

        Like all ``start`` methods, this returns immediately for a live run and otherwise blocks
        until the run finishes.
        """
        if self.has_whole_input:
            # The markers add no rows here. They trigger one more batch after the buffered ones.
            empty_markers = self.markers().filter(F.lit(False)).drop("value")
            events = events.unionByName(empty_markers, allowMissingColumns=True)
            return self.start_steps(
                events, lambda rows, step: write(transform(rows), step)
            )
        self._claim_locations()
        return self._launch(
            transform(events), write, mode, ProgressMonitor(self.spark, self._record)
        )

    def start_each(self, events: DataFrame, write: Write) -> StreamingQuery:
        """Call ``write`` for each micro-batch of a stateless job whose rows are independent."""
        self._claim_locations()
        return self._launch(events, write, "append")

    def start_steps(
        self, events: DataFrame, write: Write, mode: str = "append"
    ) -> StreamingQuery:
        """Call ``write`` for each micro-batch, combining a drained backlog into a single batch.

        Batches are numbered consecutively. ``events`` must include the run's :meth:`markers`.
        """
        self._claim_locations()
        backlog = Backlog(self.spark, f"{self.checkpoint}/backlog", self._held)
        backlog.turn(self.is_draining, self._next_batch())

        def buffer_or_write(rows: DataFrame, batch_id: int) -> None:
            if backlog.holds(batch_id):
                if not backlog.hold(rows, batch_id):
                    recompute(rows)
                self._mark(f"held-{batch_id}", "held")
                return
            rows, step = backlog.release(rows, batch_id)
            if step and self.has_whole_input:
                raise self.already_ended()
            write(rows, step)

        query = self._launch(events, buffer_or_write, mode)
        if not self.is_draining and not self._is_live:
            backlog.discard()
        return query

    def has_ended(self) -> bool:
        """Return whether any run has written the job's end-of-input marker."""
        return HadoopFileSystem(self.spark).exists(
            f"{self._markers_folder}/{END_MARKER}"
        )

    def already_ended(self) -> ValueError:
        """Build the error for data that arrives after the end of input."""
        return ValueError(
            f"The job at {self.checkpoint} has already seen the end of its input."
        )

    @property
    def _is_live(self) -> bool:
        return self.until is Until.STOPPED and not self.is_draining

    @property
    def _markers_folder(self) -> str:
        return f"{self.checkpoint}/markers"

    def _mark(self, name: str, text: str) -> None:
        HadoopFileSystem(self.spark).write_once(
            f"{self._markers_folder}/{name}", f"{text}\n"
        )

    def _next_batch(self) -> int:
        """Return the next batch ID after those recorded in Spark's offset log."""
        offset_files = HadoopFileSystem(self.spark).names_in(
            f"{self.checkpoint}/query/offsets"
        )
        return max(
            (int(name) + 1 for name in offset_files if name.isdigit()), default=0
        )

    def _job_record(self) -> dict | None:
        fs = HadoopFileSystem(self.spark)
        path = f"{self.checkpoint}/job.json"
        return json.loads(fs.read_text(path)) if fs.exists(path) else None

    def _claim_locations(self) -> None:
        """Validate and register the output and checkpoint paths to prevent silent data loss."""
        fs = HadoopFileSystem(self.spark)
        metadata = self._job_record()
        if metadata is None and fs.names_in(self.output):
            raise ValueError(
                f"{self.output} is not empty, and its batch numbers could clash with this job's. "
                "Resume from the checkpoint that it was written with, or use a new output."
            )
        if metadata is not None and metadata["output"] != self.output.rstrip("/"):
            raise ValueError(
                f"The job at {self.checkpoint} writes to {metadata['output']}."
            )
        if self.until is not Until.END_OF_INPUT and (
            self.has_whole_input or self.has_ended()
        ):
            raise self.already_ended()
        new_metadata = {
            "output": self.output.rstrip("/"),
            "whole_input": self.has_whole_input,
        }
        fs.write_once(f"{self.checkpoint}/job.json", json.dumps(new_metadata))
        if self.until is Until.END_OF_INPUT and not self.is_draining:
            self._mark(END_MARKER, END_MARKER)

    def _launch(
        self,
        stream: DataFrame,
        write: Write,
        mode: str,
        monitor: ProgressMonitor | None = None,
    ) -> StreamingQuery:
        writer = stream.writeStream.outputMode(mode).foreachBatch(write)
        writer = writer.option("checkpointLocation", f"{self.checkpoint}/query")
        if self._is_live:
            writer = writer.trigger(processingTime=f"{self.trigger_s} seconds")
        else:
            writer = writer.trigger(availableNow=True)
        settings = _STREAM_SETTINGS | {
            SHUFFLE_PARTITIONS: str(get_task_count(self.spark))
        }
        with default_settings(self.spark, settings):
            query = monitor.start(writer) if monitor else writer.start()
        if not self._is_live:
            try:
                query.awaitTermination()
            finally:
                if monitor:
                    monitor.catch_up(query)
        return query

    def _record(self, progress: StreamingQueryProgress) -> None:
        """Persist a batch's late-row count and max event time, which Spark does not retain."""
        fs = HadoopFileSystem(self.spark)
        batch_id = progress.batchId
        path = f"{self.output}/{LATE_DROPS_OUTPUT}/{batch_id}.json"
        dropped = sum(
            operator.numRowsDroppedByWatermark for operator in progress.stateOperators
        )
        if dropped and not fs.exists(path):
            _log.warning(
                "%d updates came after their window had closed and were dropped.",
                dropped,
            )
            fs.write_once(path, json.dumps({"batch": batch_id, "dropped": dropped}))
        if self.is_draining and (max_event_time := progress.eventTime.get("max")):
            self._mark(f"time-{batch_id}", max_event_time)

    def _deliver(self, label: str, rows: DataFrame, write: Callable[[], bool]) -> None:
        with cached(rows) if self.echo else nullcontext():
            if not write():
                recompute(rows)
            for row in rows.toLocalIterator() if self.echo else ():
                print(f"{label}>", *row, flush=True)


def streaming_job(
    start: Callable[..., StreamingQuery],
) -> Callable[..., StreamingQuery]:
    """Add ``batch_size`` support to a job function whose first argument is a :class:`StreamRun`.

    With a batch size set, the job starts twice from the same checkpoint. The first pass drains the
    backlog in batches with the watermark paused, so no windows close. The second runs without a
    limit and advances the watermark. An interruption therefore costs at most one batch of work,
    and no backlog file can cause another to be treated as late.
    """

    @wraps(start)
    def drain_and_start(run: StreamRun, *sources, **options) -> StreamingQuery:
        if run.batch_size and not run.is_draining:
            if not run.has_ended():
                start(replace(run, is_draining=True), *sources, **options)
            run = replace(run, batch_size=None)
        return start(run, *sources, **options)

    return drain_and_start


def recompute(rows: DataFrame) -> None:
    """Evaluate an already written batch after a restart; otherwise Spark won't save its state."""
    rows.write.format("noop").mode("append").save()


def replay(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., StreamingQuery],
    *feeds: str,
    until: Until = Until.END_OF_INPUT,
) -> StreamRun:
    """Run a streaming job over stored feeds in a scratch directory and return the finished run."""
    run = StreamRun.one_off(spark, until)
    sources = [stored_source(data_dir, feed) for feed in feeds]
    if any(
        len(HadoopFileSystem(spark).names_in(source.path)) > _REPLAY_FILES
        for source in sources
    ):
        run = replace(run, batch_size=_REPLAY_FILES)
    job(run, *sources)
    return run
