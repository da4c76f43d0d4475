"""File operations that Spark's readers and writers lack, for any Hadoop file system.

The library can only delete files through a `TempDirectory`, which this process created itself.
"""

from __future__ import annotations

import threading
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import Self

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

# If two threads find a target directory missing, only one may rename its directory to that path.
_creation_lock = threading.Lock()
_MAX_WORKERS = 16


def parallel_map[T](operation: Callable[[str], T], names: Sequence[str]) -> list[T]:
    """Apply an I/O-bound file operation to each name, in parallel if there are many."""
    with ThreadPoolExecutor(max_workers=_MAX_WORKERS) as pool:
        return list((pool.map if len(names) > _MAX_WORKERS else map)(operation, names))


class Location:
    """A path on any file system the session can access: HDFS, an object store or local disk."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._parse = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self.path, self._path = path, self._parse(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._path).toString()

    def children(self, pattern: str) -> list[str]:
        """Return the sorted relative paths in this directory that match a glob pattern."""
        statuses = self._files.globStatus(self._inside(pattern))
        depth = pattern.count("/") + 1
        # Concatenate in the JVM to keep the number of Py4J calls constant. Paths never contain NUL.
        paths = getattr(self._spark._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined = (
            getattr(self._spark._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
        )
        return (
            ["/".join(path.split("/")[-depth:]) for path in joined.split("\0")]
            if joined
            else []
        )

    def n_bytes(self) -> int:
        """Return the total size in bytes of all files under this path."""
        return self._files.getContentSummary(self._path).getLength()

    def make_folder(self, child: str = "") -> None:
        """Create this directory or a subdirectory if it is missing, including any parents."""
        self._files.mkdirs(self._inside(child))

    def move_to(self, path: str) -> bool:
        """Move this file or directory to an unused path.

        Return False if the source does not exist or disappears during the move.
        """
        if not self.exists():
            return False
        target = self._parse(path)
        self._files.mkdirs(target.getParent())
        try:
            if self._files.exists(target) or not self._files.rename(self._path, target):
                raise OSError(f"cannot move {self.path} to {path}")
        except (OSError, Py4JJavaError):
            if self.exists():
                raise
            return False
        return True

    def become(self, target_dir: str) -> bool:
        """Rename this directory to `target_dir` unless that exists. Return True if renamed."""
        target = self._parse(target_dir)
        if self._files.exists(target):
            return False
        with _creation_lock:
            return not self._files.exists(target) and self.move_to(target_dir)

    def move_files_to(self, target_dir: str) -> list[str]:
        """Move this directory's data files into `target_dir` and return their new paths."""

        def move_file(name: str) -> None:
            Location(self._spark, f"{self.path}/{name}").move_to(f"{target_dir}/{name}")

        names = self.children("part-*")
        if names and not self.become(target_dir):
            parallel_map(move_file, names)
        return [f"{target_dir}/{name}" for name in names]

    def _inside(self, child: str):
        return self._path.suffix(f"/{child}") if child else self._path


class TempDirectory(Location):
    """A new, randomly named directory. As a context manager, it is deleted on exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.make_folder()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()

    def rename(self, path: str) -> None:
        """Move the directory to an unused path and point this object at it."""
        self.move_to(path)
        self.path, self._path = path, self._parse(path)

    def remove(self, child: str = "") -> None:
        """Recursively delete the directory, or a child that this process placed in it."""
        self._files.delete(self._inside(child), True)

    def remove_at_exit(self) -> None:
        """Delete the directory when the application exits."""
        self._files.deleteOnExit(self._path)
