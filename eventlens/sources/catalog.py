"""Read feeds from a data directory, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eventlens.sources import schemas
from eventlens.sources.formats import LineFormat
from eventlens.sources.readers import FileSource


def stored_source(data_dir: str, name: str) -> FileSource:
    """Return a stored feed as a source for a streaming job."""
    return FileSource(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a stored feed, using its declared schema if it has one."""
    return stored_source(data_dir, name).table(
        spark, schemas.SCHEMAS_BY_TABLE.get(name)
    )


def read_events(
    spark: SparkSession, data_dir: str, line_format: LineFormat
) -> DataFrame:
    """Read a stored raw feed and parse its typed fields, dropping malformed lines."""
    return line_format.parse(
        read_table(spark, data_dir, line_format.feed), strict=False
    )
