"""Write-once tables in the shared work folder.

A job that must survive lost executors and driver restarts writes its
intermediate results as tables instead of keeping long lineages. Each
table lives in ``<root>/<name>/attempt-<id>``; an attempt counts once
Spark has committed it (its ``_SUCCESS`` marker exists). A rerun reuses a
committed attempt and never deletes anything: an unfinished attempt from a
stopped run is simply ignored.
"""

from __future__ import annotations

import hashlib
import json
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


OPEN_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"


class SharedFiles:
    """Files as Spark itself sees them: any Hadoop filesystem, and the default one where a path has no scheme."""

    def __init__(self, spark: SparkSession):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._conf = spark._jsc.hadoopConfiguration()
        self._arrays = spark._jvm.org.apache.commons.lang3.ArrayUtils

    def exists(self, path: str) -> bool:
        target = self._path(path)
        return target.getFileSystem(self._conf).exists(target)

    def folders(self, path: str) -> list[str]:
        """Names of the folders inside ``path``, in order; none if it doesn't exist."""
        target = self._path(path)
        filesystem = target.getFileSystem(self._conf)
        if not filesystem.exists(target):
            return []
        return sorted(f.getPath().getName() for f in filesystem.listStatus(target) if f.isDirectory())

    def full_path(self, path: str) -> str:
        """``path`` with its scheme, as Spark names files."""
        target = self._path(path)
        return target.getFileSystem(self._conf).makeQualified(target).toString()

    def listing(self, path: str) -> list[str]:
        """A line with name, size and modification time for every file at or below ``path``, in order.

        Each folder takes one call, however many files it holds.
        """
        target = self._path(path)
        statuses = self._arrays.toString(target.getFileSystem(self._conf).listStatus(target))
        found = []
        for status in re.split(r"(?<=[}]),(?=\w+[{]path=)", statuses[1:-1]):
            if folder := re.search(r"[{]path=(.*); isDirectory=true", status):
                found += self.listing(folder[1])
            else:
                found.append(re.sub(r"access_time=\d+", "", status))
        return sorted(found)


def input_fingerprint(spark: SparkSession, paths: Sequence[str], extra: object = None) -> str:
    """A short digest of the input files (names, sizes, modification times) and parameters.

    Only file metadata is listed; no Spark job runs and no file is opened.
    """
    files = SharedFiles(spark)
    text = json.dumps([[files.listing(path) for path in paths], extra], sort_keys=True, default=str)
    return hashlib.sha256(text.encode()).hexdigest()[:16]


class TableStore:
    """Named write-once parquet tables under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = SharedFiles(spark)

    def _committed(self, name: str) -> str | None:
        for attempt in self.files.folders(f"{self.root}/{name}"):
            path = f"{self.root}/{name}/{attempt}"
            if attempt.startswith("attempt-") and self.files.exists(f"{path}/_SUCCESS"):
                return path
        return None

    def read(self, name: str) -> DataFrame:
        """Read a committed table; fails if it was never written."""
        done = self._committed(name)
        if done is None:
            raise FileNotFoundError(f"{self.root}/{name} has no committed attempt")
        return self.spark.read.parquet(done)

    def has(self, name: str) -> bool:
        return self._committed(name) is not None

    def path(self, name: str) -> str | None:
        return self._committed(name)

    @contextmanager
    def _open_writers(self) -> Iterator[None]:
        """Lets a task keep a file open for each partition; else it would sort, and spill, all its rows first."""
        before = self.spark.conf.get(OPEN_WRITERS)
        self.spark.conf.set(OPEN_WRITERS, "16")
        try:
            yield
        finally:
            self.spark.conf.set(OPEN_WRITERS, before)

    def table(
        self,
        name: str,
        build: Callable[[], DataFrame],
        partition_by: Sequence[str] = (),
    ) -> DataFrame:
        """Read the committed table ``name``, building and writing it first if needed."""
        done = self._committed(name)
        if done is None:
            done = f"{self.root}/{name}/attempt-{uuid.uuid4().hex}"
            writer = build().write.mode("errorifexists")
            if partition_by:
                with self._open_writers():
                    writer.partitionBy(*partition_by).parquet(done)
            else:
                writer.parquet(done)
        return self.spark.read.parquet(done)
