"""File system operations that the DataFrame writer API does not provide."""

from __future__ import annotations

import time

from pyspark.sql import SparkSession


class Folder:
    """A directory on a Hadoop-compatible file system, which is resolved from the path."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = path
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._new_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def create(self) -> None:
        self._files.mkdirs(self._new_path(self._path))

    def delete(self) -> None:
        self._files.delete(self._new_path(self._path), True)

    def holds(self, child: str) -> bool:
        return self._files.exists(self._child(child))

    def glob(self, pattern: str) -> list[str]:
        """Return the full paths under this directory that match ``pattern``."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._child(pattern)) or ()
        ]

    def file_count(self) -> int:
        """Count the files at or under this path without transferring the listing to Python."""
        return self._files.getContentSummary(self._new_path(self._path)).getFileCount()

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._files.getContentSummary(self._new_path(self._path)).getLength()

    def date_in_name_order(self) -> None:
        """Set increasing modification times in file name order, since file streams read by modification time."""
        listing = self._files.listFiles(self._new_path(self._path), True)
        paths = []
        while listing.hasNext():
            paths.append(listing.next().getPath())
        start_ms = time.time_ns() // 10**6 - len(paths)
        for mtime_ms, path in enumerate(
            sorted(paths, key=lambda path: path.getName()), start_ms
        ):
            self._files.setTimes(path, mtime_ms, -1)

    def rename(self, child: str, new_name: str) -> None:
        if self.holds(new_name) or not self._files.rename(
            self._child(child), self._child(new_name)
        ):
            raise OSError(
                f"could not create {self._path}/{new_name}; is another job writing there?"
            )

    def _child(self, name: str):
        return self._new_path(f"{self._path}/{name}")
