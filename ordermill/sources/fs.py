"""File-system metadata through Hadoop's FileSystem API (works for HDFS, S3A, GCS, local).

Only metadata moves through the Spark driver here: existence checks, listings, success
markers and renames. File contents are always read and written by Spark tasks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession

SUCCESS = "_SUCCESS"


@dataclass(frozen=True)
class Entry:
    path: str
    name: str
    is_dir: bool
    length: int
    modified_ms: int


def part_order(name: str) -> tuple[int, str]:
    """Sorts part files by their number: names order only the first 100,000, which have five digits."""
    number = re.match(r"part-(\d+)", name)
    return (int(number[1]) if number else -1), name


class FileSystem:
    def __init__(self, spark: SparkSession):
        self._jvm = spark.sparkContext._jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def _fs(self, path: str):
        return self._path(path).getFileSystem(self._conf)

    def exists(self, path: str) -> bool:
        return bool(self._fs(path).exists(self._path(path)))

    def is_dir(self, path: str) -> bool:
        fs = self._fs(path)
        p = self._path(path)
        return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())

    def list(self, path: str) -> list[Entry]:
        """Direct children of a folder, sorted by name; [] when the folder is missing."""
        fs = self._fs(path)
        p = self._path(path)
        if not fs.exists(p):
            return []
        out = [Entry(str(s.getPath().toString()), str(s.getPath().getName()), bool(s.isDirectory()),
                     int(s.getLen()), int(s.getModificationTime())) for s in fs.listStatus(p)]
        return sorted(out, key=lambda e: e.name)

    def glob(self, pattern: str) -> list[Entry]:
        """Entries matching a glob pattern, sorted by path; [] when nothing matches."""
        found = self._fs(pattern).globStatus(self._path(pattern))
        if found is None:
            return []
        out = [Entry(str(s.getPath().toString()), str(s.getPath().getName()), bool(s.isDirectory()),
                     int(s.getLen()), int(s.getModificationTime())) for s in found]
        return sorted(out, key=lambda e: e.path)

    def is_complete(self, folder: str) -> bool:
        """An output folder is complete when Spark's success marker is in it."""
        return self.exists(f"{folder.rstrip('/')}/{SUCCESS}")

    def completed_ms(self, folder: str) -> int:
        """When the success marker of a complete folder was written."""
        marker = self._path(f"{folder.rstrip('/')}/{SUCCESS}")
        return int(self._fs(folder).getFileStatus(marker).getModificationTime())

    def part_files(self, folder: str) -> list[Entry]:
        """Data files of an output folder in record order (hidden and marker files skipped)."""
        parts = [e for e in self.list(folder) if not e.is_dir and not e.name.startswith(("_", "."))]
        return sorted(parts, key=lambda e: part_order(e.name))

    def mkdirs(self, path: str) -> None:
        self._fs(path).mkdirs(self._path(path))

    def rename(self, src: str, dst: str) -> bool:
        return bool(self._fs(src).rename(self._path(src), self._path(dst)))

    def touch(self, path: str) -> None:
        self._fs(path).create(self._path(path), True).close()

    def set_modified(self, path: str, millis: int) -> None:
        self._fs(path).setTimes(self._path(path), millis, -1)

    def remove_own(self, path: str) -> None:
        """Delete a folder that the calling job created itself during this run."""
        self._fs(path).delete(self._path(path), True)

    def qualify(self, path: str) -> str:
        fs = self._fs(path)
        return str(fs.makeQualified(self._path(path)).toString())
