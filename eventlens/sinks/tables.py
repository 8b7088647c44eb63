"""Single-writer Parquet tables with idempotent writes keyed by batch ID.

``foreachBatch`` replays a batch after a failure, and jobs may be rerun. Each write attempt
therefore gets a new directory, which is committed once Spark writes its ``_SUCCESS`` marker.
Nothing is overwritten in place, so an interrupted job never loses data.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

from eventlens.files import HadoopFileSystem, ManagedDirectory, RotatingDirectories

BATCH = "batch"

_SUCCESS_MARKER_OPTION = "mapreduce.fileoutputcommitter.marksuccessfuljobs"
# Spark's built-in reader skips a directory with this name, so it does not see duplicate rows.
_MERGED = "_merged"
_MAX_MERGED_BYTES = 256 << 20


class BatchTable:
    """An append-only table, laid out as ``path/batch=N/attempt=ID/<partitions>``.

    Small batches are also compacted in tiers, and readers use the compacted copies in place of the
    originals. Reading a table that has grown for weeks therefore opens only a few dozen directories.

    Args:
        merge_every: Number of batches, or compacted directories, to merge in each compaction.
        on_written: Callback that receives each batch's directory once it is committed, for tables
            whose batches are deleted later. Setting it disables compaction.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition_by: Sequence[str] = (),
        *,
        merge_every: int = 32,
        on_written: Callable[[ManagedDirectory], None] | None = None,
    ):
        if merge_every < 2:
            raise ValueError(f"Merging takes at least two batches, got {merge_every}.")
        self.path = path
        self.partition_by = list(partition_by)
        self._spark = spark
        self._files = HadoopFileSystem(spark)
        self._merge_every = merge_every
        self._on_written = on_written

    def append(self, df: DataFrame, batch_id: int) -> bool:
        """Write a batch unless it is already committed. Return whether it was written."""
        if self.has(batch_id):
            return False
        self._files.write_once(f"{self.path}/_schema.json", df.schema.json())
        attempt_dir = self._write(df, f"{BATCH}={batch_id}", "attempt=")
        if self._on_written:
            self._on_written(attempt_dir)
        else:
            self._merge_before(batch_id + 1)
        return True

    def has(self, batch_id: int) -> bool:
        """Return whether a batch has been committed."""
        return bool(self._attempts([batch_id]))

    def newest(self, before: int | None = None) -> int:
        """Return the latest committed batch ID, below ``before`` if given, or -1 if there is none."""
        started_ids = (
            batch_id
            for batch_id in reversed(self._begun())
            if before is None or batch_id < before
        )
        return next(filter(self.has, started_ids), -1)

    def size(self, batch_ids: Iterable[int]) -> int:
        """Return the number of bytes that reading the given batches would scan."""
        all_paths = (
            path for paths in self._folders(batch_ids).values() for path in paths
        )
        return sum(map(self._files.size, all_paths))

    def read(self) -> DataFrame:
        """Read all committed batches."""
        return self.read_numbered(self._begun()).drop(BATCH)

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read a single committed batch."""
        return self.read_numbered([batch_id]).drop(BATCH)

    def read_numbered(self, batch_ids: Iterable[int]) -> DataFrame:
        """Read the committed batches among ``batch_ids``, with their IDs in a ``batch`` column."""
        if not (paths_by_base := self._folders(batch_ids)):
            raise FileNotFoundError(f"Nothing has been written to {self.path}.")
        schema_json = json.loads(self._files.read_text(f"{self.path}/_schema.json"))
        schema = StructType.fromJson(schema_json).add(BATCH, LongType())
        dfs = (
            self._spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*paths)
            for base_path, paths in paths_by_base.items()
        )
        return reduce(DataFrame.union, (df.select(*schema.fieldNames()) for df in dfs))

    def _write(self, df: DataFrame, parent: str, prefix: str) -> ManagedDirectory:
        output_dir = ManagedDirectory(self._spark, f"{self.path}/{parent}", prefix)
        df.write.option(_SUCCESS_MARKER_OPTION, True).partitionBy(
            *self.partition_by
        ).parquet(output_dir.path)
        return output_dir

    def _merge_before(self, end: int) -> None:
        num_batches = self._merge_every
        while (
            end % num_batches == 0
            and self.size(range(end - num_batches, end)) <= _MAX_MERGED_BYTES
        ):
            df = self.read_numbered(range(end - num_batches, end)).coalesce(1)
            self._write(df, _MERGED, f"batches={end - num_batches}_{end}_")
            num_batches *= self._merge_every

    def _folders(self, batch_ids: Iterable[int]) -> dict[str, list[str]]:
        """Return the fewest committed directories covering exactly these batches, by base path."""
        remaining_ids = set(batch_ids)
        merged_root = f"{self.path}/{_MERGED}"
        merged_paths = []
        if len(remaining_ids) >= self._merge_every:
            dir_names = (
                marker.partition("/")[0]
                for marker in self._files.matches(merged_root, ["*/_SUCCESS"])
            )
            batch_ranges = {
                name: range(*map(int, name.partition("=")[2].split("_")[:2]))
                for name in dir_names
            }
            for dir_name in sorted(
                batch_ranges, key=lambda name: -len(batch_ranges[name])
            ):
                if remaining_ids.issuperset(batch_ranges[dir_name]):
                    remaining_ids.difference_update(batch_ranges[dir_name])
                    merged_paths.append(f"{merged_root}/{dir_name}")
        paths_by_base = {
            merged_root: merged_paths,
            self.path: self._attempts(remaining_ids),
        }
        return {base_path: paths for base_path, paths in paths_by_base.items() if paths}

    def _attempts(self, batch_ids: Iterable[int]) -> list[str]:
        """Return one committed attempt path per batch that has any, using a single file listing."""
        markers = self._files.matches(
            self.path, (f"{BATCH}={batch_id}/*/_SUCCESS" for batch_id in batch_ids)
        )
        attempt_by_batch = dict(
            marker.split("/")[:2] for marker in sorted(markers, reverse=True)
        )
        return [
            f"{self.path}/{batch}/{attempt}"
            for batch, attempt in attempt_by_batch.items()
        ]

    def _begun(self) -> list[int]:
        name_parts = (name.partition("=") for name in self._files.names_in(self.path))
        return sorted(int(value) for key, _, value in name_parts if key == BATCH)


class SnapshotTable:
    """A table that is replaced atomically. Readers see the old version until the new one commits."""

    def __init__(
        self, spark: SparkSession, path: str, partition_by: Sequence[str] = ()
    ):
        self._versions = BatchTable(
            spark, path, partition_by, on_written=RotatingDirectories().add
        )

    def replace(self, df: DataFrame, batch_id: int | None = None) -> bool:
        """Replace the table's contents with ``df``, unless this batch is already committed."""
        if batch_id is None:
            batch_id = self._versions.newest() + 1
        return self._versions.append(df, batch_id)

    def read(self) -> DataFrame:
        """Read the latest snapshot."""
        return self._versions.read_batch(self._versions.newest())


class UpsertTable:
    """A merge-on-read table with one current row per key.

    Keys must be non-null and must determine the partition.

    Each batch writes only its changed rows, and reads select the latest row per key. A full
    snapshot is written every ``snapshot_every`` batches, but only if the accumulated changes are at
    least half the size of the last snapshot. This keeps write volume proportional to change volume.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        *,
        partition_by: Sequence[str] = (),
        snapshot_every: int = 200,
    ):
        self.keys = list(keys)
        self.changes = BatchTable(spark, f"{path}/changes", partition_by)
        self._snapshots = BatchTable(
            spark,
            f"{path}/snapshots",
            partition_by,
            on_written=RotatingDirectories().add,
        )
        self._snapshot_every = snapshot_every

    def upsert(self, df: DataFrame, batch_id: int) -> bool:
        """Upsert ``df``, which must have one row per key, unless this batch was already applied.

        Batch IDs must be consecutive, starting from 0.
        """
        if batch_id and not self.changes.has(batch_id - 1):
            raise ValueError(
                f"Batch {batch_id - 1} must be applied before batch {batch_id}."
            )
        written = self.changes.append(df, batch_id)
        if batch_id and batch_id % self._snapshot_every == 0:
            base_table, base_id = self._base(batch_id)
            if 2 * self.changes.size(
                range(base_id + 1, batch_id + 1)
            ) >= base_table.size([base_id]):
                self._snapshots.append(self.read(before=batch_id + 1), batch_id)
        return written

    def read(
        self,
        *,
        before: int | None = None,
        keys_of: DataFrame | None = None,
        tasks: int | None = None,
    ) -> DataFrame:
        """Read the latest row per key, considering only batch IDs below ``before`` if given.

        Args:
            keys_of: Filters the result to this DataFrame's keys and prunes other partitions.
            tasks: Repartitions by key into this many partitions before deduplicating.
        """
        last_id = self.changes.newest() if before is None else before - 1
        base_table, base_id = self._base(last_id)
        versions = base_table.read_numbered([base_id])
        columns = [name for name in versions.columns if name != BATCH]
        if last_id > base_id:
            versions = versions.union(
                self.changes.read_numbered(range(base_id + 1, last_id + 1))
            )
        if keys_of is not None:
            for name in self.changes.partition_by:
                partition_values = [
                    row[0] for row in keys_of.select(name).distinct().collect()
                ]
                versions = versions.filter(F.col(name).isin(partition_values))
            versions = versions.join(keys_of.select(*self.keys), self.keys, "left_semi")
        if tasks is not None:
            versions = versions.repartition(tasks, *self.keys)
        if last_id > base_id:
            # Also group by the partition columns so that filters on them are pushed down to the scan.
            group_cols = [
                name
                for name in columns
                if name in (*self.keys, *self.changes.partition_by)
            ]
            latest_values = (
                F.max_by(name, BATCH).alias(name)
                for name in columns
                if name not in group_cols
            )
            versions = versions.groupBy(*group_cols).agg(*latest_values)
        return versions.select(*columns)

    def combined(
        self,
        df: DataFrame,
        batch_id: int,
        aggregations: Mapping[str, Callable[[Column], Column]],
    ) -> DataFrame:
        """Return ``df`` merged with the stored rows for its keys, one aggregate per value column."""
        if batch_id == 0:
            return df
        union_df = df.unionByName(self.read(before=batch_id, keys_of=df))
        agg_exprs = (
            aggregate(F.col(name)).alias(name)
            for name, aggregate in aggregations.items()
        )
        group_cols = [name for name in df.columns if name not in aggregations]
        return union_df.groupBy(*group_cols).agg(*agg_exprs).select(*df.columns)

    def _base(self, batch_id: int) -> tuple[BatchTable, int]:
        """Return the table and ID of the latest snapshot as of a batch, falling back to batch 0."""
        snapshot_id = self._snapshots.newest(before=batch_id + 1)
        return (self._snapshots, snapshot_id) if snapshot_id > 0 else (self.changes, 0)
