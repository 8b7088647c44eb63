"""Event sources and parsers that convert raw lines into typed rows."""

from eventlens.sources.catalog import read_events, read_table, stored_source
from eventlens.sources.formats import ACCESS_LOG, BEHAVIOR, SENSOR, LineFormat
from eventlens.sources.readers import (
    FileSource,
    KafkaSource,
    SocketSource,
    Source,
    from_rows,
    source_at,
)

__all__ = [
    "ACCESS_LOG",
    "BEHAVIOR",
    "SENSOR",
    "FileSource",
    "KafkaSource",
    "LineFormat",
    "SocketSource",
    "Source",
    "from_rows",
    "read_events",
    "read_table",
    "source_at",
    "stored_source",
]
