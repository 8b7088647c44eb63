"""Column expressions shared by several operators. All are evaluated natively in the JVM."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def text_or_empty(text: Column | str) -> Column:
    """Replace null text with an empty string and invalid UTF-8 sequences with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    Spark would otherwise re-evaluate an expression inside a lambda for every array element.
    """
    return F.transform(F.array(value), lambda bound_value: body(bound_value))[0]


def prefix_sums(values: Column) -> Column:
    """Compute an array's prefix sums in O(n log n). Appending one at a time would be O(n^2)."""

    def add_shifted(acc: Column, stride: Column) -> Column:
        return F.transform(
            acc, lambda total, i: total + F.zeroifnull(F.get(acc, i - stride))
        )

    return let(
        values,
        lambda array: F.aggregate(_power_of_two_strides(array), array, add_shifted),
    )


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements of a sorted array that are less than ``value``, using binary search."""

    def advance(low: Column, stride: Column) -> Column:
        return F.when(
            F.get(sorted_array, low + stride - 1) < value, low + stride
        ).otherwise(low)

    return F.aggregate(_power_of_two_strides(sorted_array), F.lit(0), advance)


def _power_of_two_strides(array: Column) -> Column:
    """Return the powers of two up to the array's size, in descending order."""
    powers = F.lit([2**bit for bit in reversed(range(31))])
    num_strides = F.log2(F.size(array) + 1.5).cast("int") + 1
    return F.slice(powers, -num_strides, num_strides)
