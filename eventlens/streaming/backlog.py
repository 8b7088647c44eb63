"""Buffering for micro-batches that a job has ingested but not yet processed.

Backlog files are read in no guaranteed order, so the watermark must not advance between them. While
a job drains the backlog, it only buffers each batch's typed rows. The first batch after draining
processes them all in a single step.
"""

from __future__ import annotations

from bisect import bisect_right
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession

from eventlens.files import HadoopFileSystem, ManagedDirectory
from eventlens.sinks import BatchTable


class Backlog:
    """A job's buffered batches, stored in ``folder`` under its checkpoint.

    Whether a batch is buffered is persisted before it runs, so a batch replayed after a restart is
    handled the same way regardless of the new run's rate limit.

    Args:
        written_dirs: Collects the directories written by this run, for :meth:`discard`.
    """

    def __init__(
        self, spark: SparkSession, folder: str, written_dirs: list[ManagedDirectory]
    ):
        self.folder = folder
        self._files = HadoopFileSystem(spark)
        self._written = written_dirs
        self._rows = BatchTable(spark, f"{folder}/rows", on_written=written_dirs.append)
        # Batch IDs that alternately mark the start and end of draining.
        marker_names = (
            name
            for name in self._files.names_in(f"{folder}/turns")
            if name[0].isdigit()
        )
        self._turns = sorted(int(name.partition("-")[0]) for name in marker_names)

    def turn(self, is_draining: bool, next_batch_id: int) -> None:
        """Enable or disable buffering, starting at ``next_batch_id``."""
        if len(self._turns) % 2 != is_draining:
            self._files.write_once(
                f"{self.folder}/turns/{next_batch_id}-{len(self._turns)}", ""
            )
            self._turns.append(next_batch_id)

    def holds(self, batch_id: int) -> bool:
        """Return whether a batch falls within a buffered range."""
        return bisect_right(self._turns, batch_id) % 2 == 1

    def hold(self, df: DataFrame, batch_id: int) -> bool:
        """Buffer a batch unless it is already stored. Return whether it was written."""
        return self._rows.append(df, batch_id)

    def release(self, df: DataFrame, batch_id: int) -> tuple[DataFrame, int]:
        """Union a batch with the buffered batches immediately preceding it.

        Returns:
            The combined DataFrame and the batch's index among the unbuffered batches.
        """
        if buffered_ids := list(takewhile(self.holds, reversed(range(batch_id)))):
            df = df.union(self._rows.read_numbered(buffered_ids).select(*df.columns))
        else:
            self.discard()
        buffered_ranges = zip(self._turns[::2], self._turns[1::2])
        return df, batch_id - sum(
            end - start for start, end in buffered_ranges if end <= batch_id
        )

    def discard(self) -> None:
        """Delete this run's buffered batches. The batch that consumed them must be committed first."""
        while self._written:
            self._written.pop().remove()
