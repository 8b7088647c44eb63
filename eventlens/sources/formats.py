"""Raw line formats for user behavior events, access logs and sensor readings."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.numbers import to_double, to_integer
from eventlens.functions.text import split_fields, trimmed
from eventlens.functions.times import parse_epoch, parse_log_time

TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"
BAD_NUMBER = "bad_number"


@dataclass(frozen=True)
class Field:
    """A field with a zero-based position and an optional converter that maps invalid text to null."""

    name: str
    position: int
    convert: Callable[[Column], Column] | None = None

    def read(self, fields: Column) -> Column:
        """Extract the typed value from a line's array of fields."""
        raw_value = F.get(fields, self.position)
        return (self.convert(raw_value) if self.convert else raw_value).alias(self.name)


@dataclass(frozen=True)
class LineFormat:
    """A delimited text format without quoting or a header, with its event time in ``epoch_s``.

    The methods take a batch or streaming DataFrame with a ``line`` column and keep all its columns.

    Attributes:
        feed: Name of the feed that uses this format.
        delay_s: Maximum expected lateness of out-of-order lines, in seconds.
    """

    feed: str
    delay_s: int
    separator: str
    fields: tuple[Field, ...]

    @property
    def names(self) -> list[str]:
        """The names of the typed fields."""
        return [field.name for field in self.fields]

    def check(self, lines: DataFrame) -> DataFrame:
        """Add the typed fields and a validation failure ``reason``, which is null for valid lines."""
        min_fields = 1 + max(field.position for field in self.fields)
        parts = F.col("_parts")
        parsed_fields = F.struct(
            (F.size(parts) >= min_fields).alias("_complete"),
            *(field.read(parts) for field in self.fields),
        )
        reason = F.when(~F.col("_complete"), TOO_FEW_FIELDS)
        reason = reason.when(F.col("epoch_s").isNull(), BAD_TIME)
        for field in self.fields:
            reason = reason.when(F.col(field.name).isNull(), BAD_NUMBER)
        return (
            lines.withColumn("_parts", split_fields(F.col("line"), self.separator))
            # The generator blocks predicate pushdown, so each line is parsed only once.
            .select(*lines.columns, F.inline(F.array(parsed_fields)))
            .withColumn("reason", reason)
            .drop("_complete")
        )

    def well_formed(self, checked_df: DataFrame, *, strict: bool) -> DataFrame:
        """Return the valid rows from :meth:`check`. With ``strict``, a malformed line fails the job."""
        is_valid = F.col("reason").isNull()
        if not strict:
            return checked_df.filter(is_valid).drop("reason")
        message = F.format_string(
            f"Malformed line in {self.feed} (%s): %s", "reason", "line"
        )
        parsed_fields = F.when(is_valid, F.struct(*self.names)).otherwise(
            F.raise_error(message)
        )
        # A filter-based check could be reordered after a downstream filter that hides the bad line.
        passthrough_cols = [
            name for name in checked_df.columns if name not in (*self.names, "reason")
        ]
        return checked_df.select(*passthrough_cols, F.inline(F.array(parsed_fields)))

    def malformed(self, checked_df: DataFrame) -> DataFrame:
        """Return the invalid rows from :meth:`check` as ``feed``, the input columns and ``reason``."""
        invalid_df = checked_df.filter(F.col("reason").isNotNull()).drop(*self.names)
        return invalid_df.select(F.lit(self.feed).alias("feed"), "*")

    def parse(self, lines: DataFrame, *, strict: bool = True) -> DataFrame:
        """Parse the typed fields. Malformed lines fail the job if ``strict``, or else are dropped."""
        return self.well_formed(self.check(lines), strict=strict)


# user_id,item_id,category_id,behavior,epoch_s
BEHAVIOR = LineFormat(
    feed="behavior_lines",
    delay_s=0,
    separator=",",
    fields=(
        Field("user_id", 0, to_integer),
        Field("item_id", 1, to_integer),
        Field("category_id", 2, partial(to_integer, sql_type="int")),
        Field("behavior", 3, trimmed),
        Field("epoch_s", 4, parse_epoch),
    ),
)

# ip - user_name dd/MM/yyyy:HH:mm:ss zone http_method url. Times are read as UTC; zone is ignored.
ACCESS_LOG = LineFormat(
    feed="access_log_lines",
    delay_s=60,
    separator=" ",
    fields=(
        Field("ip", 0),
        Field("user_name", 2),
        Field("epoch_s", 3, parse_log_time),
        Field("http_method", 5),
        Field("url", 6),
    ),
)

# sensor_id, epoch_s, temperature
SENSOR = LineFormat(
    feed="sensor_lines",
    delay_s=1,
    separator=",",
    fields=(
        Field("sensor_id", 0, trimmed),
        Field("epoch_s", 1, parse_epoch),
        Field("temperature", 2, to_double),
    ),
)
