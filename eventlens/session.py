"""Helpers for Spark session configuration and the shared scratch directory."""

from __future__ import annotations

import math
import tempfile
import threading
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from statistics import fmean
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from eventlens.files import HadoopFileSystem, ManagedDirectory

SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_INITIAL_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"

# Events grow to as much as 70x their on-disk size once exploded into windows and sorted.
_FILE_BYTES_PER_TASK = 2 << 20
_MAX_TASKS = 1 << 15
_FILE_SAMPLE_SIZE = 64

# Events grouped by key and slide are about a tenth of that size, so this stage needs fewer tasks.
_TASKS_PER_GROUPING_TASK = 4

# Prevents one thread from mistaking another's temporary defaults for user-provided settings.
_settings_lock = threading.RLock()

# Maps each checkpoint root used by this application to its scratch directory.
_scratch_roots: dict[str, ManagedDirectory] = {}


def get_task_count(spark: SparkSession) -> int:
    """Return the configured number of shuffle tasks, defaulting to one per core."""
    for config_key in (_INITIAL_PARTITIONS, SHUFFLE_PARTITIONS):
        if configured := spark.conf.get(config_key, None):
            return int(configured)
    cores = spark.sparkContext.defaultParallelism
    # On a cluster, executors may not have registered yet, so use Spark's default as a lower bound.
    return (
        cores
        if _is_local(spark)
        else max(cores, int(spark.conf.get(SHUFFLE_PARTITIONS)))
    )


def estimate_tasks_for_files(
    spark: SparkSession, uris: Sequence[str], usual: int | None = None
) -> int | None:
    """Estimate the task count for ``inputFiles()`` URIs, or return None if ``usual`` is enough.

    ``usual`` defaults to :func:`get_task_count`. For long file lists, the total size is
    extrapolated from a sample.
    """
    if not uris:
        return None
    fs = HadoopFileSystem(spark)
    sampled_uris = sorted(uris)[:: math.ceil(len(uris) / _FILE_SAMPLE_SIZE)]
    estimated_bytes = len(uris) * fmean(fs.size(unquote(uri)) for uri in sampled_uris)
    tasks = min(math.ceil(estimated_bytes / _FILE_BYTES_PER_TASK), _MAX_TASKS)
    return tasks if tasks > (usual or get_task_count(spark)) else None


def session_with_defaults(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Clone the session and apply any ``settings`` that the user left unset.

    Unlike :func:`default_settings`, this suits long-running jobs: the settings are isolated from
    other jobs and no lock is held.
    """
    # `newSession()` would lose any configuration set after the application started.
    job_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in settings.items():
        if job_session.conf.get(key, None) is None:
            job_session.conf.set(key, value)
    return job_session


def scale_shuffle_partitions(job_session: SparkSession, tasks: int | None) -> None:
    """Scale a job-specific session's shuffle partitions based on :func:`estimate_tasks_for_files`.

    Unlike ``repartition``, this preserves partial aggregation of hot keys before the shuffle.
    """
    if tasks:
        num_partitions = max(
            get_task_count(job_session), tasks // _TASKS_PER_GROUPING_TASK
        )
        for config_key in (_INITIAL_PARTITIONS, SHUFFLE_PARTITIONS):
            job_session.conf.set(config_key, str(num_partitions))


def create_scratch_folder(spark: SparkSession, purpose: str) -> ManagedDirectory:
    """A new folder under ``spark.checkpoint.dir``, which every executor can reach.

    It lasts until it is removed, until :func:`release_scratch` or until the application ends.
    """
    root = _get_checkpoint_root(spark)
    if root not in _scratch_roots:
        _scratch_roots.setdefault(
            root, ManagedDirectory(spark, root, "eventlens-")
        ).remove_at_exit()
    return ManagedDirectory(spark, _scratch_roots[root].path, f"{purpose}-")


def release_scratch(spark: SparkSession) -> None:
    """Delete all of this application's scratch tables. Write out any dependent results first."""
    if scratch_dir := _scratch_roots.pop(_get_checkpoint_root(spark), None):
        scratch_dir.remove()


def materialize(rows: DataFrame, folder: ManagedDirectory | None = None) -> DataFrame:
    """Eagerly write ``rows`` to a scratch table to truncate lineage and survive executor loss.

    Unlike ``checkpoint()``, a table gives Spark accurate size statistics. A checkpoint keeps the
    size estimate, which iterative joins multiply until planning takes longer than execution.
    """
    spark = rows.sparkSession
    table_dir = (
        ManagedDirectory(spark, folder.path, "table-")
        if folder
        else create_scratch_folder(spark, "table")
    )
    rows.write.parquet(table_dir.path)
    return spark.read.schema(rows.schema).parquet(table_dir.path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` for the duration of a ``with`` block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply any ``settings`` that the user left unset for the duration of a ``with`` block."""
    with _settings_lock:
        unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
        for key in unset_keys:
            spark.conf.set(key, settings[key])
        try:
            yield
        finally:
            for key in unset_keys:
                spark.conf.unset(key)


def _get_checkpoint_root(spark: SparkSession) -> str:
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="eventlens-"))
    return sc.getCheckpointDir()


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")
