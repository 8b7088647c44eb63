"""Test helpers for writing small feeds, sending them to streaming jobs, and comparing results."""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from contextlib import AbstractContextManager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from eventlens.definitions import definition
from eventlens.operators import histories
from eventlens.sources import FileSource
from eventlens.streaming import StreamRun, Until

Rows = DataFrame | pa.Table | Iterable[Sequence]

_LONG = pa.int64()
_INT = pa.int32()
_TEXT = pa.string()
_INSTANT = pa.timestamp("us", "UTC")
_LINE_COLUMNS = {"seq": _LONG, "line": _TEXT}

FEED_COLUMNS = {
    "user_behavior": {
        "seq": _LONG,
        "user_id": _LONG,
        "item_id": _LONG,
        "category_id": _INT,
        "behavior": _TEXT,
        "epoch_s": _LONG,
    },
    "behavior_lines": _LINE_COLUMNS,
    "access_log_lines": _LINE_COLUMNS,
    "text_lines": _LINE_COLUMNS,
    "sensor_lines": {"seq": _LONG, "received_at": _INSTANT, "line": _TEXT},
    "login_events": {
        "seq": _LONG,
        "user_id": _LONG,
        "ip": _TEXT,
        "event_type": _TEXT,
        "epoch_s": _LONG,
    },
    "account_reviews": {
        "user_id": _LONG,
        "attacked": pa.bool_(),
        "held_out": pa.bool_(),
    },
    "order_events": {
        "seq": _LONG,
        "order_id": _LONG,
        "event_type": _TEXT,
        "epoch_s": _LONG,
    },
    "topic_records": {
        "topic": _TEXT,
        "partition_no": _INT,
        "record_offset": _LONG,
        "record_ts": _INSTANT,
        "record_key": pa.binary(),
        "record_value": pa.binary(),
    },
    "events": {
        "event_id": _LONG,
        "ts": pa.timestamp("us"),
        "user_id": _LONG,
        "event_type": _TEXT,
        "value": pa.float64(),
    },
}


def write_feed(path: Path, feed: str, rows: Iterable[Sequence]) -> None:
    """Write rows to a Parquet file with the feed's schema. Timestamps are epoch microseconds."""
    columns = FEED_COLUMNS[feed]
    records = [dict(zip(columns, row, strict=True)) for row in rows]
    path.parent.mkdir(parents=True, exist_ok=True)
    # Write to a hidden file and rename it, so a running stream never reads a partial file.
    temp_path = path.with_name(f".{path.name}")
    pq.write_table(pa.Table.from_pylist(records, pa.schema(columns)), temp_path)
    temp_path.rename(path)


def write_feeds(folder: Path, feeds: Mapping[str, Iterable[Sequence]]) -> str:
    """Write one Parquet file per feed to ``folder`` and return the directory path."""
    for feed, rows in feeds.items():
        write_feed(folder / f"{feed}.parquet", feed, rows)
    return str(folder)


def numbered(rows: Iterable[Sequence | str], start: int = 1) -> list[tuple]:
    """Prepend a sequence number (``seq``) to each row or line."""
    normalized_rows = ((row,) if isinstance(row, str) else row for row in rows)
    return [(seq, *row) for seq, row in enumerate(normalized_rows, start)]


class StreamingJobHarness:
    """Manage the input, output and checkpoint directories of a streaming job under test."""

    def __init__(self, spark: SparkSession, folder: Path):
        self.folder = folder
        # Use only two state partitions to keep job restarts fast.
        self._spark = spark.newSession()
        self._spark.conf.set("spark.sql.shuffle.partitions", "2")
        self._files = 0
        self._next_seq = 1

    def source(self, feed: str) -> FileSource:
        """Return the feed's file source, creating its input directory if needed."""
        (self.folder / feed).mkdir(exist_ok=True)
        return FileSource(str(self.folder / feed))

    def add(self, feed: str, rows: Iterable[Sequence]) -> FileSource:
        """Write rows to a new input file. Each row must include all of the feed's columns."""
        self._files += 1
        # Spark processes files in modification time order, so the timestamps must differ.
        time.sleep(0.02)
        write_feed(self.folder / feed / f"{self._files:04}.parquet", feed, rows)
        return self.source(feed)

    def send(self, feed: str, *rows: Sequence | str) -> FileSource:
        """Write rows or lines to a new input file, assigning sequence numbers in send order."""
        self._next_seq += len(rows)
        return self.add(feed, numbered(rows, self._next_seq - len(rows)))

    def run(self, until: Until = Until.CAUGHT_UP, **options) -> StreamRun:
        """Create the job's next ``StreamRun``, reusing its output and checkpoint directories."""
        output_dir = str(self.folder / "output")
        checkpoint_dir = str(self.folder / "checkpoint")
        return StreamRun(self._spark, output_dir, checkpoint_dir, until, **options)


def wait_until(is_done: Callable[[], bool], query: StreamingQuery) -> None:
    """Poll until ``is_done()`` is true. Raise on timeout or if the query fails or stops first."""
    deadline = time.monotonic() + 180
    while not is_done():
        assert not query.awaitTermination(0.2) and time.monotonic() < deadline


def force_key_splitting() -> AbstractContextManager:
    """Sample every row so that hot keys are split even in small inputs."""
    return patch.object(histories, "_ROWS_PER_SAMPLE", 1)


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named SQL definition in DuckDB against the feeds stored in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS SELECT * FROM '{files}'")
        return connection.sql(definition(name)).to_arrow_table()


def sorted_rows(result: Rows) -> list[tuple]:
    """Return the rows as a sorted list of tuples, with nulls first and NaN last."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=lambda row: tuple(map(_sort_key, row)))


def assert_same_rows(actual: DataFrame | pa.Table, expected: Rows) -> None:
    """Assert rows are equal, ignoring order. Doubles use a tolerance because summation order varies."""
    if isinstance(actual, DataFrame):
        actual = actual.toArrow()
    if isinstance(expected, pa.Table):
        assert actual.column_names == expected.column_names
        assert actual.schema.types == expected.schema.types, actual.schema
    actual_rows = sorted_rows(actual)
    expected_rows = sorted_rows(expected)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == expected_row or row == tuple(
            map(_approx_if_float, expected_row)
        ), f"{row} is not {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} of {len(expected_rows)}"


def _sort_key(value) -> tuple:
    if value is None:
        return (0,)
    return (2,) if isinstance(value, float) and math.isnan(value) else (1, value)


def _approx_if_float(value):
    return (
        pytest.approx(value, rel=1e-9, abs=1e-9, nan_ok=True)
        if type(value) is float
        else value
    )
