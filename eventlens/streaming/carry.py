"""Stateful streaming for operators that need every event for a key, in order.

A Spark stateful operator would send all of a key's new events to a single task. Instead,
``foreachBatch`` runs the regular batch operator, which splits hot keys, over the new rows and the
recent rows that the previous micro-batch saved as state. State is stored with the checkpoint by
batch ID, so a replayed batch starts from exactly the same rows.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import asdict, dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.files import HadoopFileSystem, ManagedDirectory, RotatingDirectories
from eventlens.operators.measures import Measure, to_agg_columns
from eventlens.operators.watermarks import END_MARKER
from eventlens.operators.windows import FIRST_END, LAST_END, Sliding, aggregate_spans
from eventlens.session import cached
from eventlens.streaming.runs import StreamRun, Transform, recompute

_MIN_TIME = -(2**62)
_MAX_TIME = 2**62

_FEED_COLUMN = "_feed"
_REMEMBERED = "_remembered"


@dataclass(frozen=True)
class Feed:
    """An input event stream for :func:`follow`.

    Attributes:
        delay: The watermark delay for out-of-order events, in the units of ``time``.
        time: The integer event-time column, or None if the operator does not need a watermark.
        keep_late: Whether the operator handles late events itself. Otherwise they are routed to a
            side output labelled ``late_`` plus the feed's name.
        in_arrival_order: Whether the operator processes events in ``seq`` order. If so, the job
            fails unless every ``seq`` in a batch is greater than those of earlier batches.
    """

    events: DataFrame
    delay: int = 0
    time: str | None = "epoch_s"
    keep_late: bool = False
    in_arrival_order: bool = False


@dataclass
class Progress:
    """A job's progress after a micro-batch.

    Attributes:
        latest: The maximum event time of each feed.
        watermark: The time before which input is assumed complete. Tracks the slowest feed.
        carried: The paths of the saved state tables, by name.
        last_seq: The maximum ``seq`` of each feed processed in arrival order.
    """

    latest: dict[str, int] = field(default_factory=dict)
    watermark: int = _MIN_TIME
    carried: dict[str, str] = field(default_factory=dict)
    last_seq: dict[str, int] = field(default_factory=dict)

    @classmethod
    def after(cls, run: StreamRun, batch_id: int | None = None) -> Progress | None:
        """Load a recent completed batch's progress (the latest by default), or None if not found."""
        fs = HadoopFileSystem(run.spark)
        state_root = _get_state_root(run)
        batch_dirs = (
            (int(name.partition("-")[0]), name) for name in fs.names_in(state_root)
        )
        for saved_batch_id, name in sorted(batch_dirs, reverse=True):
            path = f"{state_root}/{name}/progress.json"
            if batch_id in (None, saved_batch_id) and fs.exists(path):
                return cls(**json.loads(fs.read_text(path)))
        return None


@dataclass(frozen=True)
class MicroBatch:
    """The context passed to a job's step function for one micro-batch or a whole drained backlog.

    Attributes:
        before: The job's progress after the previous batch.
        after: The job's progress including this batch.
        late_feeds: The feeds with events older than the previous watermark.
    """

    batch_id: int
    before: Progress
    after: Progress
    late_feeds: Sequence[str]
    _run: StreamRun
    _folder: ManagedDirectory
    _cleanup: ExitStack

    @property
    def is_last(self) -> bool:
        """Whether the input has ended, making this the final batch."""
        return self.after.watermark == _MAX_TIME

    def has_just_passed(self, time: str) -> Column:
        """Return a predicate for rows whose ``time`` the watermark passes in this batch."""
        return F.col(time).between(self.before.watermark, self.after.watermark - 1)

    def emit(self, label: str, df: DataFrame) -> None:
        """Append rows to an output."""
        self._run.append(label, df, self.batch_id)

    def cache(self, df: DataFrame) -> DataFrame:
        """Cache ``df`` until the batch completes."""
        return self._cleanup.enter_context(cached(df))

    def carried(self, name: str) -> DataFrame | None:
        """Read the state that the previous batch saved under ``name``, or return None if absent."""
        path = self.before.carried.get(name)
        return self._run.spark.read.parquet(path) if path else None

    def with_carried(self, name: str, df: DataFrame) -> DataFrame:
        """Union ``df`` with any state that the previous batch saved under ``name``."""
        state_df = self.carried(name)
        return df if state_df is None else df.unionByName(state_df)

    def carry(self, name: str, df: DataFrame) -> None:
        """Save ``df`` as state for the next batch, unless this is the final batch."""
        if not self.is_last:
            self.after.carried[name] = f"{self._folder.path}/{name}"
            df.hint("rebalance").write.parquet(self.after.carried[name])

    def settle(
        self,
        name: str,
        events: DataFrame,
        transform: Transform,
        *,
        reach: int,
        due: str = "epoch_s",
    ) -> DataFrame:
        """Apply a batch operator to the stream and return the rows finalized in this batch.

        A result row may depend only on events in the lookback interval ``[due - reach, due]``.
        Events still needed for future results are saved as state under ``name``.
        """
        combined_df = self.with_carried(name, events)
        self.carry(
            name, combined_df.filter(F.col("epoch_s") >= self.after.watermark - reach)
        )
        return transform(combined_df).filter(self.has_just_passed(due))

    def close_windows(
        self,
        name: str,
        spans_df: DataFrame,
        keys: Sequence[str],
        window: Sliding,
        measures: Mapping[str, Measure],
        *,
        wait_s: int = 0,
        ranks: int | None = None,
    ) -> DataFrame:
        """Aggregate events into the windows they span and return the windows closed in this batch.

        A window closes once the watermark is ``wait_s`` past its end. Open windows are saved as
        state under ``name``, with one partial aggregate per key and span. See
        :func:`aggregate_spans` for ``ranks``.
        """
        if self._run.has_whole_input:
            return aggregate_spans(spans_df, keys, window, measures, ranks)
        merge_measures = {
            column: measure.of_parts(column) for column, measure in measures.items()
        }
        group_columns = [*keys, FIRST_END, LAST_END]
        partials_df = self.with_carried(
            name, spans_df.groupBy(*group_columns).agg(*to_agg_columns(measures))
        )
        partials_df = self.cache(
            partials_df.groupBy(*group_columns).agg(*to_agg_columns(merge_measures))
        )
        first_open_end = window.first_end(
            F.lit(self.after.watermark - wait_s).cast("bigint")
        )
        open_df = partials_df.filter(F.col(LAST_END) >= first_open_end)
        self.carry(
            name, open_df.withColumn(FIRST_END, F.greatest(FIRST_END, first_open_end))
        )
        closed_df = partials_df.filter(F.col(FIRST_END) < first_open_end)
        closed_df = closed_df.withColumn(
            LAST_END, F.least(LAST_END, first_open_end - window.slide_s)
        )
        return aggregate_spans(closed_df, keys, window, merge_measures, ranks)


def follow(
    run: StreamRun,
    step: Callable[..., None],
    *,
    remember: Transform | None = None,
    **feeds: Feed,
) -> StreamingQuery:
    """Start a job that calls ``step`` with each :class:`MicroBatch` and the feeds' new events.

    Args:
        remember: A stateful operator on the first feed, for state that never expires and so cannot
            be rewritten with every batch. It must also accept a batch DataFrame. ``step`` receives
            its updated rows as ``remembered``. After a backlog, these include the updates from
            every buffered batch.
    """
    recent_state_dirs = RotatingDirectories()
    first_feed = next(iter(feeds))

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if Progress.after(run, batch_id):
            recompute(batch_df)
            return
        before = Progress.after(run, batch_id - 1) if batch_id else Progress()
        if before is None:
            raise FileNotFoundError(
                f"{_get_state_root(run)} lacks what batch {batch_id - 1} carried."
            )
        state_dir = ManagedDirectory(run.spark, _get_state_root(run), f"{batch_id}-")
        with ExitStack() as cleanup:
            # A single feed's full backlog is scanned only a few times, which is cheaper than caching.
            if len(feeds) > 1 or not run.has_whole_input:
                cleanup.enter_context(cached(batch_df))
            after, late_feeds = _advance_watermark(run, batch_df, feeds, before)
            batch = MicroBatch(
                batch_id, before, after, late_feeds, run, state_dir, cleanup
            )
            inputs = {
                name: batch_df.filter(F.col(_FEED_COLUMN) == name).select(
                    *feed.events.columns
                )
                for name, feed in feeds.items()
            }
            for name in (
                feed_name for feed_name in late_feeds if not feeds[feed_name].keep_late
            ):
                is_late = F.col(feeds[name].time) < before.watermark
                batch.emit(f"late_{name}", inputs[name].filter(is_late))
                inputs[name] = inputs[name].filter(~is_late)
            if remember and run.has_whole_input:
                inputs["remembered"] = remember(inputs[first_feed])
            elif remember:
                updates_df = batch_df.filter(F.col(_FEED_COLUMN) == _REMEMBERED)
                inputs["remembered"] = updates_df.select(f"{_REMEMBERED}.*")
            step(batch, **inputs)
        if not run.has_whole_input:
            HadoopFileSystem(run.spark).write_once(
                f"{state_dir.path}/progress.json", json.dumps(asdict(after))
            )
            recent_state_dirs.add(state_dir)

    streams = [
        feed.events.withColumn(_FEED_COLUMN, F.lit(name))
        for name, feed in feeds.items()
    ]
    streams.append(run.markers().toDF(_FEED_COLUMN))
    if remember and not run.has_whole_input:
        updates_df = remember(feeds[first_feed].events).select(
            F.struct("*").alias(_REMEMBERED)
        )
        streams.append(updates_df.withColumn(_FEED_COLUMN, F.lit(_REMEMBERED)))
    combined_df = reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), streams
    )
    return run.start_steps(combined_df, process_batch, mode="update")


def _get_state_root(run: StreamRun) -> str:
    return f"{run.checkpoint}/carry"


def _advance_watermark(
    run: StreamRun, batch_df: DataFrame, feeds: Mapping[str, Feed], before: Progress
) -> tuple[Progress, list[str]]:
    """Advance the watermark and return the new progress and the names of feeds with late events."""
    if run.has_whole_input:
        return Progress(watermark=_MAX_TIME), []
    if before.watermark == _MAX_TIME:
        raise run.already_ended()
    timed_feeds = {name: feed for name, feed in feeds.items() if feed.time}
    time = _select_by_feed({name: feed.time for name, feed in timed_feeds.items()})
    seq = _select_by_feed(
        {name: "seq" for name, feed in feeds.items() if feed.in_arrival_order}
    )
    feed_stats = (
        batch_df.groupBy(_FEED_COLUMN)
        .agg(F.min(time), F.max(time), F.min(seq), F.max(seq))
        .collect()
    )

    after = Progress(dict(before.latest), last_seq=dict(before.last_seq))
    late_feeds = []
    for name, min_time, max_time, min_seq, max_seq in feed_stats:
        if max_seq is not None:
            if name in before.last_seq and min_seq <= before.last_seq[name]:
                raise ValueError(
                    f"A delivery of {name} goes back to seq {min_seq}, but the job has already "
                    f"judged up to {before.last_seq[name]}. Run it afresh over all deliveries."
                )
            after.last_seq[name] = max_seq
        if max_time is not None:
            after.latest[name] = max(max_time, before.latest.get(name, max_time))
            if min_time < before.watermark:
                late_feeds.append(name)
    feed_watermarks = (
        after.latest.get(name, _MIN_TIME) - feed.delay
        for name, feed in timed_feeds.items()
    )
    after.watermark = max(min(feed_watermarks, default=_MIN_TIME), before.watermark)
    if any(row[_FEED_COLUMN] == END_MARKER for row in feed_stats):
        after.watermark = _MAX_TIME
    return after, late_feeds


def _select_by_feed(columns: Mapping[str, str]) -> Column:
    """Select the column mapped to each row's feed, or null if the feed is not in ``columns``."""
    values = (
        F.when(F.col(_FEED_COLUMN) == name, F.col(column))
        for name, column in columns.items()
    )
    return F.coalesce(*values, F.lit(None))
