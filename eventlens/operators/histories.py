"""Skew-resistant ordered window operations per key.

``Window.partitionBy(key).orderBy(...)`` sends a key's whole history to one task. This module
detects skewed keys by sampling and range-partitions their histories into segments of about equal
size. The window runs per segment, and values that cross segment boundaries are computed
separately. When no key is skewed, the plan is a plain window.

Split points come from the data rather than fixed time intervals, so even a burst within one second
is split. They only control how work is distributed and never affect the result.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from eventlens.session import get_task_count

TIME_ORDER = ("epoch_s", "seq")
ARRIVAL_ORDER = ("seq",)

_SEGMENT = "_segment"
_POSITION = "_position"

_ROWS_PER_SAMPLE = 256
_SAMPLES_PER_SEGMENT = 16
_MIN_SAMPLES_PER_SEGMENT = 4
_SEGMENTS_PER_TASK = 4
_MAX_SEGMENTS = 16_384


@dataclass(frozen=True)
class RunningAggregate:
    """A running aggregate and the function that combines its results for adjacent segments."""

    value: Column
    aggregate: Callable[[Column], Column]
    combine: Callable[[Column, Column], Column]


def running_max(value: Column) -> RunningAggregate:
    """Return a running maximum that ignores nulls."""
    return RunningAggregate(value, F.max, F.greatest)


def running_min(value: Column) -> RunningAggregate:
    """Return a running minimum that ignores nulls."""
    return RunningAggregate(value, F.min, F.least)


def running_sum(value: Column) -> RunningAggregate:
    """Return a running sum that ignores nulls."""
    return RunningAggregate(
        value, F.sum, lambda left, right: F.coalesce(left + right, left, right)
    )


@dataclass(frozen=True)
class Histories:
    """Ordered rows per key. Create an instance with :meth:`of` and read the result from ``rows``."""

    _segmented: DataFrame
    _keys: tuple[str, ...]
    _order: tuple[str, ...]
    _is_large: Column | None

    @classmethod
    def of(
        cls, rows: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> Histories:
        """Build ordered histories per key. Scans ``rows`` once to sample for skew.

        Keys must not be null, and ``order`` must be unique within each key. Without keys, all
        rows form a single history.
        """
        if rows.isStreaming:
            raise ValueError(
                "This needs a table. For a stream, see eventlens.streaming."
            )
        key_hash = F.xxhash64(*keys) if keys else F.lit(0).cast("bigint")
        position = F.struct(key_hash.alias("_key_hash"), *order)
        num_segments = min(
            _SEGMENTS_PER_TASK * get_task_count(rows.sparkSession), _MAX_SEGMENTS
        )
        # Sampling on `seq` alone lets Spark skip parsing the lines that are not sampled.
        id_columns = ["seq"] if order[-1] == "seq" else [*keys, *order]
        sample = _sample_positions(
            rows, id_columns, position, num_segments * _SAMPLES_PER_SEGMENT
        )
        split_points = _choose_split_points(sample, num_segments)
        if not split_points:
            return cls(rows, tuple(keys), tuple(order), None)
        is_skewed = key_hash.isin(sorted({point.key_hash for point in split_points}))
        # Split points parsed from JSON have nullable fields. Cast once instead of per comparison.
        position = position.cast(sample.schema["position"].dataType.toNullable())
        rows = rows.withColumn(_POSITION, F.when(is_skewed, position))
        rows = _with_segment(rows, [point.position for point in split_points]).drop(
            _POSITION
        )
        return cls(rows, tuple(keys), tuple(order), is_skewed)

    @property
    def rows(self) -> DataFrame:
        """The rows, with every column added so far."""
        return self._segmented.drop(_SEGMENT)

    def with_previous(self, *columns_by_offset: Mapping[str, Column]) -> Histories:
        """Add lag columns: the first mapping at offset 1, the second at offset 2, and so on."""
        return self._with_neighbours(columns_by_offset, backward=False)

    def with_next(self, *columns_by_offset: Mapping[str, Column]) -> Histories:
        """Add lead columns: the first mapping at offset 1, the second at offset 2, and so on."""
        return self._with_neighbours(columns_by_offset, backward=True)

    def with_earlier(self, **columns: RunningAggregate) -> Histories:
        """Add aggregates over all of the key's preceding rows, null where there are none."""
        return self._with_running(columns, backward=False)

    def with_later(self, **columns: RunningAggregate) -> Histories:
        """Add aggregates over all of the key's following rows, null where there are none."""
        return self._with_running(columns, backward=True)

    def _with_neighbours(
        self, columns_by_offset: Sequence[Mapping[str, Column]], backward: bool
    ) -> Histories:
        window = self._window(self._groups, backward=False)
        shift = F.lead if backward else F.lag
        shifted_columns = {
            name: shift(value, offset).over(window)
            for offset, columns in enumerate(columns_by_offset, 1)
            for name, value in columns.items()
        }
        if not self._is_split:
            return replace(
                self, _segmented=self._segmented.withColumns(shifted_columns)
            )
        boundary_rows = self._edge_rows(len(columns_by_offset), backward).withColumn(
            "_borrowed", F.lit(True)
        )
        df = self._segmented.withColumn("_borrowed", F.lit(False)).unionByName(
            boundary_rows
        )
        df = (
            df.withColumns(shifted_columns)
            .filter(~F.col("_borrowed"))
            .drop("_borrowed")
        )
        return replace(self, _segmented=df)

    def _edge_rows(self, depth: int, backward: bool) -> DataFrame:
        """Copy into each segment the ``depth`` rows before it, or after it if ``backward``."""
        boundary_rank = F.row_number().over(self._window(self._groups, not backward))
        boundary_rows = self._split_rows.withColumn("_from_edge", boundary_rank)
        boundary_rows = boundary_rows.filter(F.col("_from_edge") <= depth).drop(
            "_from_edge"
        )
        frame = self._window(self._key_groups, backward).rowsBetween(1, depth)
        target_segments = F.array_remove(
            F.collect_set(_SEGMENT).over(frame), F.col(_SEGMENT)
        )
        boundary_rows = boundary_rows.withColumn("_borrowers", target_segments)
        return boundary_rows.withColumn(_SEGMENT, F.explode("_borrowers")).drop(
            "_borrowers"
        )

    def _with_running(
        self, columns: dict[str, RunningAggregate], backward: bool
    ) -> Histories:
        # Reverse the sort to aggregate following rows: an unbounded-following frame would be
        # recomputed for every row.
        frame = self._window(self._groups, backward).rowsBetween(
            Window.unboundedPreceding, -1
        )
        df = self._segmented.withColumns(
            {
                name: agg.aggregate(agg.value).over(frame)
                for name, agg in columns.items()
            }
        )
        if not self._is_split:
            return replace(self, _segmented=df)
        df = df.join(
            self._carried_in(columns, backward), self._groups, "left"
        ).withColumns(
            {
                name: agg.combine(F.col(name), F.col("_carried")[name])
                for name, agg in columns.items()
            }
        )
        return replace(self, _segmented=df.select(*self._segmented.columns, *columns))

    def _carried_in(
        self, columns: dict[str, RunningAggregate], backward: bool
    ) -> DataFrame:
        """For each segment, aggregate all segments before it, or after it if ``backward``."""
        partial_aggs = self._split_rows.groupBy(*self._groups).agg(
            *(agg.aggregate(agg.value).alias(name) for name, agg in columns.items())
        )
        frame = (
            Window.partitionBy(*self._key_groups)
            .orderBy(F.desc(_SEGMENT) if backward else F.asc(_SEGMENT))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        prefix_aggs = (
            columns[name].aggregate(F.col(name)).over(frame).alias(name)
            for name in columns
        )
        return partial_aggs.select(
            *self._groups, F.struct(*prefix_aggs).alias("_carried")
        )

    def _window(
        self, partition_by: Sequence[str | Column], backward: bool
    ) -> WindowSpec:
        direction = F.desc if backward else F.asc
        return Window.partitionBy(*partition_by).orderBy(*map(direction, self._order))

    @property
    def _groups(self) -> list[str]:
        return [*self._keys, _SEGMENT] if self._is_split else list(self._keys)

    @property
    def _key_groups(self) -> list[str | Column]:
        # These windows process only a few rows per segment. Without keys, a dummy partition
        # expression avoids Spark's warning about moving all data to a single partition.
        return list(self._keys) or [F.col(_SEGMENT) >= 0]

    @property
    def _split_rows(self) -> DataFrame:
        return self._segmented.filter(self._is_large)

    @property
    def _is_split(self) -> bool:
        return self._is_large is not None


def _sample_positions(
    rows: DataFrame, id_columns: Sequence[str], position: Column, size: int
) -> DataFrame:
    """Return the sorted positions of a uniform sample of at most ``size`` rows.

    Sampling is hash-based because Spark pushes a filter below a shuffle, but not a random sample.
    """
    row_hash = F.xxhash64(F.lit("cuts"), *id_columns)
    return (
        rows.filter(row_hash <= -(2**63) + (2**64 - 1) // _ROWS_PER_SAMPLE)
        .groupBy(F.pmod(row_hash, F.lit(size)))
        .agg(F.min_by(position, row_hash).alias("position"))
        .orderBy("position")
        .limit(size)
    )


def _choose_split_points(sample: DataFrame, num_segments: int) -> list[Row]:
    """Return evenly spaced positions, as JSON, for keys that exceed one task's share of rows."""
    points = sample.select(
        F.col("position._key_hash").alias("key_hash"),
        F.to_json("position").alias("position"),
    ).collect()
    stride = max(_MIN_SAMPLES_PER_SEGMENT, len(points) // num_segments)
    key_groups = (
        list(group) for _, group in groupby(points, key=lambda point: point.key_hash)
    )
    skewed_groups = (
        group for group in key_groups if len(group) > _SEGMENTS_PER_TASK * stride
    )
    return [point for group in skewed_groups for point in group[stride::stride]]


def _with_segment(rows: DataFrame, split_points: Sequence[str]) -> DataFrame:
    """Assign segment IDs with a binary search built from column expressions.

    The ID is the number of split points at or below the row's position, or 0 for a null position.
    """
    points_type = ArrayType(rows.schema[_POSITION].dataType)
    segment_id = F.col(_SEGMENT)
    rows = rows.withColumn(_SEGMENT, F.lit(0))
    for bit in reversed(range(len(split_points).bit_length())):
        midpoints = F.from_json(
            F.lit(f"[{','.join(split_points[2**bit - 1 :: 2 * 2**bit])}]"), points_type
        )
        in_upper_half = F.when(
            F.get(midpoints, segment_id) <= F.col(_POSITION), 1
        ).otherwise(0)
        rows = rows.withColumn(_SEGMENT, 2 * segment_id + in_upper_half)
    return rows
