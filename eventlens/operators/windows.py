"""Sliding window aggregations for batch and streaming DataFrames.

Windows are half-open, ``[end - size, end)``. They start at multiples of the slide and are
identified by their end, ``window_end_s``. Empty windows produce no output.

Streaming input is grouped with Spark's ``window`` function, which copies each row into all of its
windows. Batch input is instead grouped into blocks of twelve windows, with one aggregate column per
window. This also takes a single shuffle, but shuffles about a sixth as many rows.

Blocks and their windows use far more memory than the input events. Batch input that is too large
for the session's shuffle partitions is therefore pre-aggregated to one narrow row per key and span.
A second shuffle repartitions those rows, with a task count based on the input file size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.numbers import floor_to
from eventlens.functions.times import epoch_seconds
from eventlens.operators.measures import Measure, to_agg_columns, row_count, total
from eventlens.operators.watermarks import EVENT_TIME, Watermark
from eventlens.session import get_task_count, estimate_tasks_for_files

WINDOW_END = "window_end_s"

# A span is a contiguous range of windows, identified by the end times of its first and last window.
FIRST_END = "first_end_s"
LAST_END = "last_end_s"

# A block is identified by the end of its first window, and has a bitmask of its non-empty windows.
_BLOCK = "_block"
_FILLED_MASK = "_filled"
_BLOCK_SLOTS = range(12)

# A period is a range of whole blocks, several window sizes long so that few spans cross its bounds.
_PERIOD = "_period"
_SIZES_PER_PERIOD = 6

_SALT = "_salt"


@dataclass(frozen=True)
class Sliding:
    """A window of ``size_s`` seconds that slides every ``slide_s`` seconds."""

    size_s: int
    slide_s: int

    def __post_init__(self) -> None:
        if not 0 < self.slide_s <= self.size_s:
            raise ValueError(
                f"The slide must be positive and at most the size, got {self}."
            )

    def __str__(self) -> str:
        return f"{self.size_s}/{self.slide_s}"

    def first_end(self, time_s: Column) -> Column:
        """Return the end of the earliest window containing ``time_s`` (the first end after it)."""
        return floor_to(time_s - self.size_s, self.slide_s) + (
            self.size_s + self.slide_s
        )

    def last_end(self, time_s: Column) -> Column:
        """Return the end of the latest window containing ``time_s``."""
        return floor_to(time_s, self.slide_s) + self.size_s

    def with_span(self, events: DataFrame, time: str = "epoch_s") -> DataFrame:
        """Add the end times of the first and last window containing each event."""
        time_s = epoch_seconds(events, time)
        return events.withColumns(
            {FIRST_END: self.first_end(time_s), LAST_END: self.last_end(time_s)}
        )


LAST_HOUR = Sliding(size_s=3600, slide_s=300)
LAST_MINUTE = Sliding(size_s=60, slide_s=5)
HOURS = Sliding(size_s=3600, slide_s=3600)


def sliding_aggregate(
    events: DataFrame,
    keys: Sequence[str],
    window: Sliding,
    measures: Mapping[str, Measure | Column],
    *,
    time: str = "epoch_s",
    where: Column | None = None,
    watermark: Watermark | None = None,
) -> DataFrame:
    """Aggregate batch or streaming events per key and window as ``*keys, window_end_s, *measures``.

    Args:
        measures: Any aggregate columns. Batch queries are faster if all are :class:`Measure`.
        time: A timestamp or epoch-seconds column. Events with a null time are skipped.
        where: Filters the events to aggregate. Excluded events still advance a stream's watermark.
        watermark: Closes streaming windows. If omitted, windows stay open (for update mode) unless
            ``events`` already has a watermark applied.
    """
    events = _with_event_time(events, time, where, watermark)
    if not events.isStreaming and all(
        isinstance(measure, Measure) for measure in measures.values()
    ):
        return aggregate_spans(window.with_span(events, time), keys, window, measures)
    windows = events.groupBy(_spark_window(window), *keys).agg(
        *to_agg_columns(measures)
    )
    return windows.select(
        *keys, F.unix_seconds("window.end").alias(WINDOW_END), *measures
    )


def sliding_counts(
    events: DataFrame,
    key: str,
    window: Sliding,
    name: str,
    *,
    ranks: int | None = None,
    tasks: int | None = None,
    where: Column | None = None,
    watermark: Watermark | None = None,
) -> DataFrame:
    """Count batch or streaming events per key and window as ``key, window_end_s, name``.

    See :func:`aggregate_spans` for ``ranks`` and ``tasks``, and :func:`sliding_aggregate` for the
    other arguments.
    """
    measures = {name: row_count()}
    if events.isStreaming:
        return sliding_aggregate(
            events, [key], window, measures, where=where, watermark=watermark
        )
    spans = window.with_span(_with_event_time(events, "epoch_s", where, None))
    return aggregate_spans(spans, [key], window, measures, ranks, tasks)


def sliding_distinct_count(
    events: DataFrame,
    keys: Sequence[str],
    window: Sliding,
    member: str,
    name: str,
    measures: Mapping[str, Measure] | None = None,
    *,
    time: str = "epoch_s",
    where: Column | None = None,
    watermark: Watermark | None = None,
) -> DataFrame:
    """Compute the exact distinct count of ``member`` per key and window, in batch or streaming.

    Groups rows by member and then counts the groups, which avoids holding a set of members per
    window. See :func:`sliding_aggregate` for the other arguments.

    Returns:
        Columns ``*keys, window_end_s``, the count as ``name``, and any additional ``measures``.
    """
    measures = measures or {}
    events = _with_event_time(events, time, where, watermark)
    if events.isStreaming:
        merge_measures = {name: row_count()} | {
            col: measures[col].of_parts(col) for col in measures
        }
        members = events.groupBy(_spark_window(window), *keys, member).agg(
            *to_agg_columns(measures)
        )
        windows = members.groupBy("window", *keys).agg(*to_agg_columns(merge_measures))
        return windows.select(
            *keys, F.unix_seconds("window.end").alias(WINDOW_END), *merge_measures
        )
    spark = events.sparkSession
    spans = window.with_span(events, time)
    # With no extra measures, the repartitioned plan shuffles less, so use it once it fills all cores.
    task_threshold = (
        None
        if measures
        else min(get_task_count(spark), spark.sparkContext.defaultParallelism)
    )
    # Under a collation, equal members can have different hashes, and so different salts.
    is_collated = " collate " in spans.select(member).schema.simpleString()
    tasks = (
        None
        if is_collated
        else estimate_tasks_for_files(spark, spans.inputFiles(), task_threshold)
    )
    if tasks and not measures:
        blocks = _count_distinct_members(spans, keys, window, member, name, tasks)
        return _blocks_to_windows(blocks, keys, window, [name])
    cells = {_FILLED_MASK: Measure(F.col(_FILLED_MASK), F.bit_or, F.bit_or)}
    for slot in _BLOCK_SLOTS:
        cells[_cell_name(name, slot)] = total(F.expr(f"getbit({_FILLED_MASK}, {slot})"))
        cells |= {
            _cell_name(col, slot): measures[col].of_parts(_cell_name(col, slot))
            for col in measures
        }
    if tasks:
        partials, merge_measures = _partial_aggregate(
            spans, [*keys, member, FIRST_END, LAST_END], measures
        )
        # Each member maps to one salt, so a key's distinct counts can be summed across salts.
        salted = partials.withColumn(_SALT, F.pmod(F.xxhash64(member), F.lit(tasks)))
        exploded = _explode_blocks(salted.repartition(tasks, *keys, _SALT), window)
        members = _aggregate_blocks(exploded, [*keys, _SALT, member], merge_measures)
        members, cells = _partial_aggregate(members, [*keys, _SALT, _BLOCK], cells)
        members = members.repartition(tasks, *keys, _BLOCK)
    else:
        members = _aggregate_blocks(
            _explode_blocks(spans, window), [*keys, member], measures
        )
    blocks = members.groupBy(*keys, _BLOCK).agg(*to_agg_columns(cells))
    return _blocks_to_windows(blocks, keys, window, [name, *measures])


def aggregate_spans(
    spans: DataFrame,
    keys: Sequence[str],
    window: Sliding,
    measures: Mapping[str, Measure],
    ranks: int | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Aggregate a batch DataFrame per key and window, including each row in all windows it spans.

    Args:
        ranks: Hint that only the top N counts per window, by the first measure, are needed. Most
            other keys are pruned before blocks are expanded; keys that could tie are kept.
        tasks: Number of tasks to use. Estimated from the input files by default, but cached
            DataFrames and micro-batches have no input files.
    """
    if window.size_s == window.slide_s:
        return spans.groupBy(*keys, F.col(FIRST_END).alias(WINDOW_END)).agg(
            *to_agg_columns(measures)
        )
    tasks = tasks or estimate_tasks_for_files(spans.sparkSession, spans.inputFiles())
    if tasks and all(measure.merge for measure in measures.values()):
        partials, measures = _partial_aggregate(
            spans, [*keys, FIRST_END, LAST_END], measures
        )
        # Range partitioning gives each task few windows, so few top-N rows and few dates to write.
        exploded = _explode_blocks(partials, window).repartitionByRange(
            tasks, _BLOCK, *keys
        )
    else:
        exploded = _explode_blocks(spans, window)
    blocks = _aggregate_blocks(exploded, keys, measures)
    if ranks is not None:
        blocks = _prune_top_n_candidates(blocks, next(iter(measures)), ranks)
    return _blocks_to_windows(blocks, keys, window, list(measures))


def aggregate_streaks(
    windows: DataFrame, keys: Sequence[str], window: Sliding, *aggs: Column
) -> DataFrame:
    """Aggregate each key's consecutive windows into ``*keys, first_end_s, last_end_s, *aggs``.

    ``windows`` has one row per key and window, so partition size does not grow with event count.
    """
    row_num = (
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy(WINDOW_END))
        .cast("bigint")
    )
    return (
        windows.withColumn("_streak", F.col(WINDOW_END) - row_num * window.slide_s)
        .groupBy(*keys, "_streak")
        .agg(
            F.min(WINDOW_END).alias(FIRST_END), F.max(WINDOW_END).alias(LAST_END), *aggs
        )
        .drop("_streak")
    )


def find_bursts(
    events: DataFrame, keys: Sequence[str], window: Sliding, min_events: int
) -> DataFrame:
    """Find runs of consecutive windows in which a key has at least ``min_events``. Batch only.

    Returns:
        Columns ``*keys, first_end_s, last_end_s, peak_events, events``. ``peak_events`` is the
        maximum count in a single window, and ``events`` counts each event in the burst once.
    """
    # A burst contains the events of its first window plus the new events of each later window.
    # To count new events, give every event a second span that covers only its first window.
    is_new = F.col("_is_new")
    spans = window.with_span(events).withColumn(
        "_is_new", F.explode(F.lit([False, True]))
    )
    spans = spans.withColumn(
        LAST_END, F.when(is_new, F.col(FIRST_END)).otherwise(F.col(LAST_END))
    )
    measures = {"held": row_count(~is_new), "new": row_count(is_new)}
    burst_windows = aggregate_spans(spans, keys, window, measures).filter(
        F.col("held") >= min_events
    )
    prior_events = F.min_by(F.col("held") - F.col("new"), WINDOW_END)
    aggs = [
        F.max("held").alias("peak_events"),
        (prior_events + F.sum("new")).alias("events"),
    ]
    return aggregate_streaks(burst_windows, keys, window, *aggs)


def _with_event_time(
    events: DataFrame, time: str, where: Column | None, watermark: Watermark | None
) -> DataFrame:
    """Filter the events and add the ``_event_time`` timestamp, with a watermark if applicable."""
    time_s = epoch_seconds(events, time)
    events = events.filter(F.col(time).isNotNull())
    if events.isStreaming and watermark is not None:
        return watermark.apply(events, time_s, where)
    if not (events.isStreaming and EVENT_TIME in events.columns):
        events = events.withColumn(EVENT_TIME, F.timestamp_seconds(time_s))
    return events if where is None else events.filter(where)


def _spark_window(window: Sliding) -> Column:
    return F.window(EVENT_TIME, f"{window.size_s} seconds", f"{window.slide_s} seconds")


def _cell_name(name: str, slot: int) -> str:
    return f"_{name}_{slot}"


def _partial_aggregate(
    df: DataFrame, group_cols: Sequence[str], measures: Mapping[str, Measure]
) -> tuple[DataFrame, dict[str, Measure]]:
    """Return partial aggregates per group, and measures that merge them without type widening."""
    if not measures:
        return df.select(*group_cols).distinct(), {}
    partial_cols = {name: f"_{name}_part" for name in measures}
    partials = df.groupBy(*group_cols).agg(
        *to_agg_columns({partial_cols[col]: measures[col] for col in measures})
    )

    def build_merge_measure(name: str) -> Measure:
        measure = measures[name].of_parts(partial_cols[name])
        data_type = partials.schema[partial_cols[name]].dataType
        return replace(
            measure, aggregate=lambda value: measure.aggregate(value).cast(data_type)
        )

    return partials, {name: build_merge_measure(name) for name in measures}


def _count_distinct_members(
    spans: DataFrame,
    keys: Sequence[str],
    window: Sliding,
    member: str,
    name: str,
    tasks: int,
) -> DataFrame:
    """Return blocks of distinct member counts per key, using two shuffles of narrow rows.

    Each of a member's spans is trimmed to remove its overlap with the previous one. The member then
    appears at most once per window, so counting spans gives the distinct count.
    """
    salt = F.pmod(F.xxhash64(member), F.lit(tasks))
    group_cols = [_PERIOD, *keys, _SALT]
    span_cols = [FIRST_END, LAST_END]
    # To avoid skew, salting spreads hot keys across tasks and periods spread recurring members.
    period_spans = _split_by_period(spans.select(*keys, member, *span_cols), window)
    salted = period_spans.repartition(tasks, _PERIOD, *keys, salt).withColumn(
        _SALT, salt
    )
    distinct_spans, _ = _partial_aggregate(
        salted, [*group_cols, member, *span_cols], {}
    )
    prev_end = F.lag(LAST_END).over(
        Window.partitionBy(*group_cols, member).orderBy(*span_cols)
    )
    trimmed = distinct_spans.withColumn(
        FIRST_END, F.greatest(FIRST_END, prev_end + window.slide_s)
    )
    trimmed = trimmed.filter(F.col(FIRST_END) <= F.col(LAST_END))
    partials, merge_measures = _partial_aggregate(
        trimmed, [*group_cols, *span_cols], {name: row_count()}
    )
    exploded = _explode_blocks(partials.repartition(tasks, _PERIOD, *keys), window)
    return _aggregate_blocks(exploded, [_PERIOD, *keys], merge_measures)


def _split_by_period(spans: DataFrame, window: Sliding) -> DataFrame:
    """Explode each span into one row per period, clipped to the bounds of that period."""
    block_s = len(_BLOCK_SLOTS) * window.slide_s
    period_s = block_s * math.ceil(_SIZES_PER_PERIOD * window.size_s / block_s)
    first_period = floor_to(F.col(FIRST_END) - window.size_s, period_s) + window.size_s
    spans = spans.withColumn(
        _PERIOD, F.explode(F.sequence(first_period, LAST_END, F.lit(period_s)))
    )
    period_end = F.col(_PERIOD) + (period_s - window.slide_s)
    return spans.withColumns(
        {
            FIRST_END: F.greatest(FIRST_END, _PERIOD),
            LAST_END: F.least(LAST_END, period_end),
        }
    )


def _explode_blocks(spans: DataFrame, window: Sliding) -> DataFrame:
    """Explode each span into one row per block, with a bitmask of the windows it covers."""
    block_s = len(_BLOCK_SLOTS) * window.slide_s
    first_block = f"{FIRST_END} - pmod({FIRST_END} - {window.size_s}, {block_s})"
    first_slot = (
        f"greatest(({FIRST_END} - {_BLOCK}) div {window.slide_s}, {_BLOCK_SLOTS[0]})"
    )
    last_slot = (
        f"least(({LAST_END} - {_BLOCK}) div {window.slide_s}, {_BLOCK_SLOTS[-1]})"
    )
    mask_expr = f"shiftleft(2, int({last_slot})) - shiftleft(1, int({first_slot}))"
    blocks_expr = f"explode(sequence({first_block}, {LAST_END}, {block_s})) AS {_BLOCK}"
    return spans.selectExpr("*", blocks_expr).selectExpr(
        "*", f"{mask_expr} AS {_FILLED_MASK}"
    )


def _aggregate_blocks(
    exploded: DataFrame, keys: Sequence[str], measures: Mapping[str, Measure]
) -> DataFrame:
    """Aggregate to one row per key and block, with one column (cell) per measure and window."""
    in_window = [F.expr(f"getbit({_FILLED_MASK}, {slot}) = 1") for slot in _BLOCK_SLOTS]
    cells = (
        measure.aggregate(F.when(in_window[slot], measure.value)).alias(
            _cell_name(name, slot)
        )
        for name, measure in measures.items()
        for slot in _BLOCK_SLOTS
    )
    return exploded.groupBy(*keys, _BLOCK).agg(
        F.bit_or(_FILLED_MASK).alias(_FILLED_MASK), *cells
    )


def _prune_top_n_candidates(
    blocks: DataFrame, count_name: str, ranks: int
) -> DataFrame:
    """Drop keys whose peak in a block is below a count that ``ranks`` keys reach in every window."""
    cells = [_cell_name(count_name, slot) for slot in _BLOCK_SLOTS]
    full_blocks = blocks.filter(F.col(_FILLED_MASK) == 2 ** len(_BLOCK_SLOTS) - 1)
    full_blocks = full_blocks.select(_BLOCK, F.least(*cells).alias("_floor"))
    row_num = F.row_number().over(Window.partitionBy(_BLOCK).orderBy(F.desc("_floor")))
    thresholds = full_blocks.withColumn("_rank", row_num).filter(
        F.col("_rank") == ranks
    )
    return blocks.join(thresholds, _BLOCK, "left").filter(
        F.greatest(*cells) >= F.zeroifnull("_floor")
    )


def _blocks_to_windows(
    blocks: DataFrame,
    keys: Sequence[str],
    window: Sliding,
    measure_names: Sequence[str],
) -> DataFrame:
    """Unpivot each block into one row per non-empty window.

    Sorting the far fewer blocks first leaves the windows nearly sorted, which speeds up ranking and
    enables data skipping by time on the written table.
    """

    def build_struct_expr(slot: int) -> str:
        cells = "".join(
            f", `{_cell_name(name, slot)}` AS `{name}`" for name in measure_names
        )
        return f"struct({slot} AS _place{cells})"

    window_rows = F.expr(
        f"inline(array({', '.join(map(build_struct_expr, _BLOCK_SLOTS))}))"
    )
    window_end = F.expr(f"{_BLOCK} + _place * {window.slide_s}L AS {WINDOW_END}")
    return (
        blocks.sortWithinPartitions(_BLOCK, *keys)
        .select(*keys, _BLOCK, _FILLED_MASK, window_rows)
        .filter(f"getbit({_FILLED_MASK}, _place) = 1")
        .select(*keys, window_end, *measure_names)
    )
