"""Strict numeric parsing. Invalid values become null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted formats for a double. A plain cast would also accept "nan", "inf" or "1.5d".
_DOUBLE_PATTERN = (
    r"NaN|-?Infinity|[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
)
_PADDING_PATTERN = r"[\x00-\x20]*+"


def to_integer(text: Column, sql_type: str = "bigint") -> Column:
    """Parse optionally signed ASCII digits that fit in ``sql_type``, ignoring padding."""
    # Spark's cast follows the same rules, except that it also treats U+007F as padding.
    return F.when(~text.contains("\x7f"), text.try_cast(sql_type))


def to_double(text: Column) -> Column:
    """Parse a decimal number, ``NaN``, ``Infinity`` or ``-Infinity``, ignoring padding."""
    return F.when(
        text.rlike(rf"\A{_PADDING_PATTERN}(?:{_DOUBLE_PATTERN}){_PADDING_PATTERN}\z"),
        text.try_cast("double"),
    )


def is_finite(value: Column) -> Column:
    """Check that ``value`` is neither NaN nor infinite. Spark sorts NaN above infinity."""
    return F.abs(value) < float("inf")


def floor_to(value: Column, step: int) -> Column:
    """Round an integer down to a multiple of ``step``, toward negative infinity."""
    return value - F.pmod(value, F.lit(step))


def floor_divide(value: Column, divisor: int) -> Column:
    """Divide an integer by ``divisor``, rounding toward negative infinity."""
    return F.call_function("div", floor_to(value, divisor), F.lit(divisor))
