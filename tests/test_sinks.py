"""Tests for output tables: idempotent batch writes and recovery from partial writes."""

from __future__ import annotations

from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from eventlens.files import HadoopFileSystem
from eventlens.session import materialize, release_scratch
from eventlens.sinks import BatchTable, SnapshotTable, UpsertTable
from tests.support import assert_same_rows


@pytest.fixture
def totals(spark):
    return lambda **counts: spark.createDataFrame(
        list(counts.items()), "key STRING, n BIGINT"
    )


def test_append_is_idempotent_per_batch_id(spark, tmp_path, totals):
    table = BatchTable(spark, str(tmp_path))
    assert table.append(totals(a=1), 0)
    assert not table.append(totals(a=2), 0)
    assert table.append(totals(a=3), 1)
    assert_same_rows(table.read(), [("a", 1), ("a", 3)])
    assert_same_rows(spark.read.parquet(str(tmp_path))["key", "n"], table.read())


def test_uncommitted_attempt_is_neither_read_nor_removed(spark, tmp_path, totals):
    table = BatchTable(spark, str(tmp_path))
    table.append(totals(a=1), 0)
    uncommitted_dir = tmp_path / "batch=1" / "attempt=0"
    writer = totals(b=2).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(str(uncommitted_dir))
    assert_same_rows(table.read(), [("a", 1)])
    assert table.append(totals(b=2), 1)
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    assert any(uncommitted_dir.iterdir())


def test_empty_partitioned_table_preserves_schema(spark, tmp_path, totals):
    table = BatchTable(spark, str(tmp_path), partition_by=["key"])
    with pytest.raises(FileNotFoundError):
        table.read()
    table.append(totals(), 0)
    assert table.read().dtypes == totals().dtypes
    assert table.read().isEmpty()


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path, totals):
    table = SnapshotTable(spark, str(tmp_path))
    table.replace(totals(a=1, b=2))
    with pytest.raises(Exception, match="disk full"):
        table.replace(totals(a=1).filter(F.raise_error(F.lit("disk full")).isNull()))
    assert_same_rows(table.read(), [("a", 1), ("b", 2)])
    table.replace(totals(c=3))
    assert_same_rows(table.read(), [("c", 3)])


@pytest.mark.parametrize("partition_by", [[], ["key"]], ids=["flat", "partitioned"])
def test_upserts_accumulate_across_snapshots_and_ignore_replays(
    spark, tmp_path, totals, partition_by
):
    table = UpsertTable(
        spark, str(tmp_path), ["key"], partition_by=partition_by, snapshot_every=2
    )
    batches = [totals(a=1, b=1), totals(a=2), totals(c=5), totals(b=1, c=1)]
    for batch_id in (0, 1, 2, 2, 3):
        table.upsert(
            table.combined(batches[batch_id], batch_id, {"n": F.sum}), batch_id
        )
    assert_same_rows(table.read(), [("a", 3), ("b", 2), ("c", 6)])
    assert not any("changes/batch=0" in path for path in table.read().inputFiles())


def test_upsert_rejects_gap_in_batch_ids(spark, tmp_path, totals):
    table = UpsertTable(spark, str(tmp_path), ["key"])
    table.upsert(totals(a=1), 0)
    with pytest.raises(ValueError, match="Batch 1 must be applied"):
        table.upsert(totals(a=1), 2)


def test_run_removes_only_its_own_superseded_versions(spark, tmp_path, totals):
    SnapshotTable(spark, str(tmp_path)).replace(totals(earlier_run=0))
    table = SnapshotTable(spark, str(tmp_path))
    for version in range(1, 4):
        table.replace(totals(this_run=version))
    assert_same_rows(spark.read.parquet(str(tmp_path)).select("n"), [(0,), (2,), (3,)])


@pytest.mark.parametrize("partition_by", [[], ["key"]], ids=["flat", "partitioned"])
def test_small_batches_are_read_from_compacted_directories(
    spark, tmp_path, totals, partition_by
):
    table = BatchTable(spark, str(tmp_path), partition_by, merge_every=2)
    for batch_id in range(7):
        table.append(totals(a=batch_id).coalesce(1), batch_id)
    assert len(table.read().inputFiles()) == 3
    assert_same_rows(
        table.read_numbered(range(1, 7)), [("a", i, i) for i in range(1, 7)]
    )
    assert_same_rows(spark.read.parquet(str(tmp_path))["key", "n"], table.read())


def test_batch_discovery_avoids_per_batch_filesystem_calls(spark, tmp_path, totals):
    table = BatchTable(spark, str(tmp_path))
    table.append(totals(a=1), 0)
    for batch_id in range(1, 2_000):
        (empty_dir := tmp_path / f"batch={batch_id}" / "attempt=0").mkdir(parents=True)
        (empty_dir / "_SUCCESS").touch()
    session = spark.newSession()
    session.conf.set("spark.sql.sources.parallelPartitionDiscovery.threshold", 10_000)
    with patch.object(
        HadoopFileSystem,
        "_resolve",
        autospec=True,
        side_effect=HadoopFileSystem._resolve,
    ) as resolve_spy:
        assert_same_rows(BatchTable(session, str(tmp_path)).read(), [("a", 1)])
    assert resolve_spy.call_count < 10


def test_small_upserts_do_not_rewrite_large_table(spark, tmp_path, totals):
    table = UpsertTable(spark, str(tmp_path), ["key"], snapshot_every=1)
    table.upsert(spark.range(50_000).selectExpr("md5(string(id)) AS key", "id AS n"), 0)
    for batch_id in (1, 2):
        table.upsert(totals(a=batch_id), batch_id)
    assert not (tmp_path / "snapshots").exists()
    assert table.read().count() == 50_001


def test_release_scratch_removes_only_its_own_tables(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", False)
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    (tmp_path / "someone-elses").mkdir()
    assert materialize(session.range(3)).count() == 3
    release_scratch(session)
    assert [path.name for path in tmp_path.iterdir()] == ["someone-elses"]
