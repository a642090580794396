"""Folder operations on any Hadoop-compatible file system available to Spark."""

from __future__ import annotations

import io
import re
import time
import uuid
from typing import TextIO

from pyspark.sql import SparkSession

# Writer options for a ``ManagedFolder``. It is never read before its write completes, so it needs no _SUCCESS marker.
NO_SUCCESS_MARKER_OPTIONS = {
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"
}


class Folder:
    """A path accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._hadoop_path = _get_jvm_class(spark, "org.apache.hadoop.fs.Path")(
            self.path
        )
        self._files = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Folder:
        return Folder(self.spark, f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the path as a fully qualified, URL-encoded URI."""
        return self._files.makeQualified(self._hadoop_path).toUri().toString()

    def names(self, pattern: str) -> list[str]:
        """List the names of direct children matching a regex. Return an empty list if the folder does not exist."""
        if not self._files.exists(self._hadoop_path):
            return []
        # Fetch the listing as one "{path,path}" string: a Py4J call per entry would be slow for thousands of entries.
        paths = _get_jvm_class(self.spark, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._files.listStatus(self._hadoop_path)
        )
        listing = _get_jvm_class(
            self.spark, "org.apache.commons.lang3.ArrayUtils"
        ).toString(paths)
        return [match[1] for match in re.finditer(rf"/({pattern})[,}}]", listing)]

    def file_sizes(self) -> dict[str, int]:
        """Recursively collect file sizes, keyed by relative path. Hidden files are included."""
        sizes = {}
        for status in self._files.listStatus(self._hadoop_path):
            name = status.getPath().getName()
            if status.isDirectory():
                sizes |= {
                    f"{name}/{subpath}": size
                    for subpath, size in (self / name).file_sizes().items()
                }
            else:
                sizes[name] = status.getLen()
        return sizes

    def size(self) -> int:
        return self._files.getContentSummary(self._hadoop_path).getLength()

    def new_text_file(self) -> TextIO:
        """Create a uniquely named UTF-8 file and open it for writing from the driver."""
        stream = self._files.create(
            (self / f"{uuid.uuid4().hex}.txt")._hadoop_path, False
        )
        return io.TextIOWrapper(
            io.BufferedWriter(_JavaOutputStream(stream), 2**20), encoding="utf-8"
        )


class ManagedFolder(Folder):
    """A folder with a newly generated unique name. These are the only folders this library moves or deletes."""

    def __init__(self, parent: Folder, label: str):
        super().__init__(parent.spark, f"{parent.path}/{label}-{uuid.uuid4().hex}")

    def move_to(self, target: Folder) -> None:
        """Move the folder with a single rename. The target must not exist."""
        if self._files.exists(target._hadoop_path) or not self._files.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not rename {self.path} to {target.path}")
        self.path, self._hadoop_path = target.path, target._hadoop_path

    def date_in_name_order(self) -> None:
        """Set increasing modification times on part files so that a file stream source reads them in name order."""
        mtime_ms = 0
        for name in sorted(
            self.names(r"part-[\w.-]+"),
            key=lambda name: list(map(int, re.findall(r"\d+", name))),
        ):
            mtime_ms = max(mtime_ms + 1, time.time_ns() // 10**6)
            self._files.setTimes((self / name)._hadoop_path, mtime_ms, -1)

    def remove(self) -> None:
        self._files.delete(self._hadoop_path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._hadoop_path)


class _JavaOutputStream(io.RawIOBase):
    def __init__(self, stream):
        self._stream = stream

    def writable(self) -> bool:
        return True

    def write(self, data) -> int:
        self._stream.write(bytes(data))
        return len(data)

    def close(self) -> None:
        self._stream.close()
        super().close()


def _get_jvm_class(spark: SparkSession, class_name: str):
    return getattr(spark._jvm, class_name)
