"""Small-file I/O for local file systems, HDFS and object stores."""

from __future__ import annotations

import re
import uuid
from collections import deque
from collections.abc import Iterable

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop FileSystem API using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession):
        self._jvm = spark._jvm
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._settings = spark._jsc.hadoopConfiguration()

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path)

    def is_file(self, path: str) -> bool:
        """Return whether ``path`` is an existing file."""
        fs, hadoop_path = self._resolve(path)
        return fs.exists(hadoop_path) and fs.getFileStatus(hadoop_path).isFile()

    def names_in(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it does not exist."""
        fs, hadoop_path = self._resolve(directory)
        if not fs.exists(hadoop_path):
            return []
        return [
            path.rpartition("/")[2]
            for path in self._paths_of(fs.listStatus(hadoop_path))
        ]

    def matches(self, directory: str, patterns: Iterable[str]) -> list[str]:
        """Return the paths matching any of the glob patterns, relative to ``directory``.

        All patterns must have the same depth.
        """
        if not (patterns := list(patterns)):
            return []
        escaped_dir = re.sub(r"[\\{}\[\]*?]", r"\\\g<0>", directory)
        fs, glob = self._resolve(f"{escaped_dir}/{{{','.join(patterns)}}}")
        depth = 1 + patterns[0].count("/")
        return [
            "/".join(path.split("/")[-depth:])
            for path in self._paths_of(fs.globStatus(glob))
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        fs, hadoop_path = self._resolve(path)
        return fs.getContentSummary(hadoop_path).getLength()

    def make_folder(self, path: str) -> None:
        """Create a directory and its parents if they do not exist."""
        fs, hadoop_path = self._resolve(path)
        fs.mkdirs(hadoop_path)

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file into a string."""
        fs, hadoop_path = self._resolve(path)
        stream = fs.open(hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_once(self, path: str, text: str) -> None:
        """Atomically write a small file if it does not already exist."""
        fs, hadoop_path = self._resolve(path)
        if fs.exists(hadoop_path):
            return
        temp_path = self._hadoop_path(
            hadoop_path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if not fs.rename(temp_path, hadoop_path):
            raise OSError(f"Could not create {path}.")

    def _paths_of(self, statuses) -> list[str]:
        """Fetch all paths from the JVM as one string to avoid several Py4J calls per entry."""
        if not statuses:
            return []
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return self._jvm.scala.Predef.genericWrapArray(paths).mkString("\n").split("\n")

    def _resolve(self, path: str):
        hadoop_path = self._hadoop_path(path)
        return hadoop_path.getFileSystem(self._settings), hadoop_path


class ManagedDirectory:
    """A directory with a unique UUID suffix. These are the only paths the library deletes.

    When used as a context manager, the directory is deleted on exit.
    """

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.path = f"{parent.rstrip('/')}/{prefix}{uuid.uuid4()}"
        self._spark = spark

    def __enter__(self) -> ManagedDirectory:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        """Delete the directory recursively."""
        fs, hadoop_path = HadoopFileSystem(self._spark)._resolve(self.path)
        fs.delete(hadoop_path, True)

    def remove_at_exit(self) -> None:
        """Create the directory and register it for deletion when the application exits."""
        fs, hadoop_path = HadoopFileSystem(self._spark)._resolve(self.path)
        fs.mkdirs(hadoop_path)
        fs.deleteOnExit(hadoop_path)


class RotatingDirectories:
    """A rotation of managed directories that retains the two most recent.

    The previous directory is kept for restarts and for readers that still need it.
    """

    def __init__(self) -> None:
        self._folders: deque[ManagedDirectory] = deque()

    def add(self, directory: ManagedDirectory) -> None:
        """Register a fully written directory, deleting the oldest if there are more than two."""
        self._folders.append(directory)
        if len(self._folders) > 2:
            self._folders.popleft().remove()
