"""Tests for sources. Kafka and socket tests check options and plans without opening a connection."""

from __future__ import annotations

import pytest

from eventlens.plans.feeds.ingest import start_sensor_ingest
from eventlens.plans.sensors.minimum import window_minimums
from eventlens.plans.words.counts import count_words, start_word_count
from eventlens.sources import (
    SENSOR,
    FileSource,
    KafkaSource,
    SocketSource,
    schemas,
    source_at,
)
from eventlens.sources.readers import to_topic_records
from eventlens.streaming import Until
from tests.support import assert_same_rows


def test_uris_resolve_to_sources():
    assert source_at("socket://feeds.example:9999") == SocketSource(
        "feeds.example", 9999
    )
    assert source_at("s3a://bucket/logs", "text") == FileSource(
        "s3a://bucket/logs", "text"
    )
    assert source_at(
        "kafka://a:9092,b:9092/text?group=g&startingOffsets=earliest"
    ) == KafkaSource("a:9092,b:9092", "text", "g", {"startingOffsets": "earliest"})


@pytest.mark.parametrize(
    "location", ["socket://feeds.example", "kafka://a:9092", "kafka:///text"]
)
def test_incomplete_uris_are_rejected(location):
    with pytest.raises(ValueError, match="Expected"):
        source_at(location)


def test_kafka_source_subscribes_at_latest_offsets_with_consumer_group():
    assert KafkaSource("a:9092", "text", "g").reader_options(batch_size=10) == {
        "kafka.bootstrap.servers": "a:9092",
        "subscribe": "text",
        "startingOffsets": "latest",
        "kafka.group.id": "g",
        "maxOffsetsPerTrigger": "10",
    }


def test_kafka_columns_map_to_topic_records_schema(spark):
    kafka_df = spark.createDataFrame(
        [(None, "né".encode(), "text", 3, 41, None, 0)],
        "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
        "timestamp TIMESTAMP, timestampType INT",
    )
    records = to_topic_records(kafka_df)
    assert (
        records.drop("line").dtypes
        == spark.createDataFrame([], schemas.TOPIC_RECORDS).dtypes
    )
    assert_same_rows(records["partition_no", "record_offset", "line"], [(3, 41, "né")])


def test_socket_source_supports_word_count_and_sensor_minimum(deliveries):
    run = deliveries.run(Until.STOPPED)
    socket = SocketSource("feeds.example", 9999)
    assert count_words(run.read(socket, schemas.LINES)).isStreaming
    readings = run.read_events(socket, SENSOR, schemas.RECEIVED_LINES)
    for time_col in ("epoch_s", "received_at"):
        assert window_minimums(
            readings, time=time_col, watermark=run.watermark()
        ).isStreaming
    with pytest.raises(ValueError, match="needs seq"):
        run.read(socket, schemas.NUMBERED_LINES)


def test_socket_source_requires_live_run(deliveries):
    with pytest.raises(ValueError, match="only be followed live"):
        start_word_count(deliveries.run(), SocketSource("feeds.example", 9999))


def test_plain_text_files_are_ingested(deliveries):
    path = deliveries.folder / "readings, day 1.txt"
    path.write_text("s1, 100, 35.8\nnot a reading\n")
    run = deliveries.run(strict=False)
    start_sensor_ingest(run, FileSource(str(path), "text"))
    assert_same_rows(run.table("events").read().drop("event_date"), [("s1", 100, 35.8)])
    quarantined = [("sensor_lines", "not a reading", "too_few_fields")]
    assert_same_rows(run.table("quarantine").read(), quarantined)
