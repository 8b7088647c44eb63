"""File, TCP socket and Kafka sources, each read with an explicit schema."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from typing import ClassVar, Protocol
from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.files import HadoopFileSystem
from eventlens.functions.text import decode_utf8


class Source(Protocol):
    """An input source for a streaming job.

    Attributes:
        replayable: Whether input is retained while the job is down and can be replayed.
        numbered: Whether rows have a ``seq`` column, which order-dependent jobs require.
    """

    replayable: bool
    numbered: bool

    def stream(
        self, spark: SparkSession, schema: str, batch_size: int | None = None
    ) -> DataFrame:
        """Open a stream with ``schema``, reading up to ``batch_size`` files or records per batch."""


@dataclass(frozen=True)
class FileSource:
    """A file, directory or glob in any format Spark supports. Text files provide only ``line``."""

    path: str
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)
    replayable: ClassVar[bool] = True

    @property
    def numbered(self) -> bool:
        """Whether rows have a ``seq`` column. False for plain text."""
        return self.file_format != "text"

    def table(self, spark: SparkSession, schema: str | None = None) -> DataFrame:
        """Read the existing files as a batch DataFrame, inferring ``schema`` if it is omitted."""
        return self._load(spark.read, self.path, schema)

    def stream(
        self, spark: SparkSession, schema: str, batch_size: int | None = None
    ) -> DataFrame:
        """Stream the files as they arrive."""
        reader = spark.readStream
        if batch_size:
            reader = reader.option("maxFilesPerTrigger", batch_size)
        path = self.path
        if HadoopFileSystem(spark).is_file(path):
            # File streams require a directory or a glob, so convert a single file path to a glob.
            parent_dir, separator, filename = path.rpartition("/")
            path = parent_dir + separator + "{" + filename.replace(",", r"\,") + "}"
        return self._load(reader, path, schema)

    def _load(self, reader, path: str, schema: str | None) -> DataFrame:
        reader = reader.format(self.file_format).options(**self.options)
        if self.file_format == "text":
            return _select_schema_columns(
                reader.load(path).select(F.col("value").alias("line")), schema, self
            )
        return reader.load(path, schema=schema)


@dataclass(frozen=True)
class SocketSource:
    """Lines from a TCP connection. Lines sent while the job is down are lost."""

    host: str
    port: int
    replayable: ClassVar[bool] = False
    numbered: ClassVar[bool] = False

    def stream(
        self, spark: SparkSession, schema: str, batch_size: int | None = None
    ) -> DataFrame:
        """Read ``line`` and ``received_at``. Sockets do not support rate limiting."""
        lines_df = spark.readStream.load(
            format="socket", host=self.host, port=self.port, includeTimestamp=True
        )
        return _select_schema_columns(
            lines_df.toDF("line", "received_at"), schema, self
        )


@dataclass(frozen=True)
class KafkaSource:
    """A Kafka topic, read from the latest offsets by default. Requires Spark's Kafka connector.

    ``options``, such as ``startingOffsets``, are passed through to the connector.
    """

    brokers: str
    topic: str
    group: str | None = None
    options: Mapping[str, str] = field(default_factory=dict)
    replayable: ClassVar[bool] = True
    numbered: ClassVar[bool] = False

    def reader_options(self, batch_size: int | None = None) -> dict[str, str]:
        """Build the Kafka connector options."""
        options = {
            "kafka.bootstrap.servers": self.brokers,
            "subscribe": self.topic,
            "startingOffsets": "latest",
        }
        if self.group:
            options["kafka.group.id"] = self.group
        if batch_size:
            options["maxOffsetsPerTrigger"] = str(batch_size)
        return options | dict(self.options)

    def stream(
        self, spark: SparkSession, schema: str, batch_size: int | None = None
    ) -> DataFrame:
        """Read the topic as records or, for a line schema, as decoded lines."""
        kafka_df = spark.readStream.load(
            format="kafka", **self.reader_options(batch_size)
        )
        return _select_schema_columns(to_topic_records(kafka_df), schema, self)


def to_topic_records(kafka_df: DataFrame) -> DataFrame:
    """Rename the Kafka connector's columns to match the stored record schema, and add ``line``."""
    return kafka_df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("record_offset"),
        F.col("timestamp").alias("record_ts"),
        F.col("key").alias("record_key"),
        F.col("value").alias("record_value"),
        decode_utf8(F.col("value")).alias("line"),
    )


def from_rows(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from literal rows, prepending each row's 1-based position as ``seq``."""
    return spark.createDataFrame(
        [(seq, *row) for seq, row in enumerate(rows, 1)], schema
    )


def source_at(location: str, file_format: str = "parquet") -> Source:
    """Create a source from ``socket://host:port``, ``kafka://brokers/topic?group=name`` or a path."""
    url = urlsplit(location)
    if url.scheme == "socket":
        if not url.hostname or url.port is None:
            raise ValueError(f"Expected socket://host:port, got {location!r}.")
        return SocketSource(url.hostname, url.port)
    if url.scheme == "kafka":
        topic = url.path.strip("/")
        if not url.netloc or not topic:
            raise ValueError(f"Expected kafka://brokers/topic, got {location!r}.")
        options = dict(parse_qsl(url.query))
        return KafkaSource(url.netloc, topic, options.pop("group", None), options)
    return FileSource(location, file_format)


def _select_schema_columns(
    df: DataFrame, schema: str | None, source: Source
) -> DataFrame:
    if schema is None:
        return df
    required_columns = StructType.fromDDL(schema).fieldNames()
    missing_columns = [name for name in required_columns if name not in df.columns]
    if missing_columns:
        raise ValueError(
            f"This job needs {', '.join(missing_columns)}, which {source} cannot supply."
        )
    return df.select(*required_columns)
