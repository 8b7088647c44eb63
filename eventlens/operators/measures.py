"""Aggregates that store their input expression separately so it can be filtered per window."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Measure:
    """An input expression and the function that aggregates it.

    Attributes:
        value: The per-row input expression.
        aggregate: An aggregate function that ignores nulls.
        merge: An optional aggregate function that merges partial results for disjoint sets of rows.
    """

    value: Column
    aggregate: Callable[[Column], Column]
    merge: Callable[[Column], Column] | None = None

    def of_parts(self, column: str) -> Measure:
        """Return a measure that merges the partial aggregates stored in ``column``."""
        if self.merge is None:
            raise ValueError(f"{column} cannot be computed in parts.")
        return Measure(F.col(column), self.merge, self.merge)


def to_agg_columns(measures: Mapping[str, Measure | Column]) -> list[Column]:
    """Convert measures to aliased columns for ``agg``. Plain aggregate columns are only aliased."""
    return [
        (
            measure.aggregate(measure.value)
            if isinstance(measure, Measure)
            else measure
        ).alias(name)
        for name, measure in measures.items()
    ]


def row_count(condition: Column | None = None) -> Measure:
    """Count all rows, or only those that satisfy ``condition``."""
    return Measure(
        F.lit(1) if condition is None else F.when(condition, 1), F.count, F.sum
    )


def total(value: Column) -> Measure:
    """Sum the non-null values."""
    return Measure(value, F.sum, F.sum)


def mean(value: Column) -> Measure:
    """Average the non-null values."""
    return Measure(value, F.avg)


def minimum(value: Column) -> Measure:
    """Compute the minimum non-null value."""
    return Measure(value, F.min, F.min)


def maximum(value: Column) -> Measure:
    """Compute the maximum non-null value."""
    return Measure(value, F.max, F.max)


def minimum_or_nan(value: Column) -> Measure:
    """Compute the minimum of a double column, propagating NaN so faulty readings are not hidden."""
    return Measure(value, _min_or_nan, _min_or_nan)


def _min_or_nan(value: Column) -> Column:
    # Spark sorts NaN above every number, regardless of sign.
    return -F.max(-value)
