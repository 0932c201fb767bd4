"""Text members of zip archives, read as numbered lines.

Archives are read with the ``binaryFile`` source; each archive is one row
holding its bytes, so parallelism comes from having many archives (a zip
cannot be split). The member is expanded inside ``mapInArrow`` with the
standard ``zipfile`` module, some lines at a time, so that a member may be
larger than a task's memory, and the lines are repartitioned afterwards so
later stages are not bound to archive sizes.
"""

from __future__ import annotations

import io
import zipfile
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.store import SharedFiles

ARCHIVE_LINES_SCHEMA = "source STRING, member STRING, line_no BIGINT, line STRING"
BYTES_AT_ONCE = 4_000_000  # of lines that are handed to Spark together


def _line_batches(file: Iterator[bytes]) -> Iterator[list[str]]:
    """The lines of a binary file in lists of limited size, without line feeds and the carriage returns just before them."""
    lines, size = [], 0
    for line in file:
        size += len(line)
        lines.append(line.removesuffix(b"\n").removesuffix(b"\r" if line.endswith(b"\n") else b"").decode())
        if size > BYTES_AT_ONCE:
            yield lines
            lines, size = [], 0
    if lines:
        yield lines


def _member_lines(member: str, suffix: str):
    names = ["source", "member", "line_no", "line"]

    def expand(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column("name"), batch.column("content")):
                source, before = name.as_py().removesuffix(suffix), 0
                with zipfile.ZipFile(io.BytesIO(content.as_py())) as archive:
                    if member not in archive.namelist():
                        continue
                    with archive.open(member) as file:
                        for lines in _line_batches(file):
                            n = len(lines)
                            numbers = pa.array(range(before + 1, before + n + 1), "int64")
                            columns = [pa.array([source] * n, "string"), pa.array([member] * n, "string"), numbers, pa.array(lines, "string")]
                            yield pa.RecordBatch.from_arrays(columns, names)
                            before += n

    return expand


def read_archive_members(
    spark: SparkSession,
    folder: str,
    member: str,
    suffix: str = ".zip",
    partitions: int | None = None,
) -> DataFrame:
    """One row per line of ``member`` in every ``*<suffix>`` archive below ``folder``.

    ``source`` is the archive path relative to ``folder`` without the suffix;
    a carriage return just before a line feed is not part of the line; empty
    lines are kept.
    """
    root = folder.rstrip("/")
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", f"*{suffix}")
        .option("recursiveFileLookup", "true")
        .load(root)
    )
    start = len(SharedFiles(spark).full_path(root)) + 2
    named = files.select(F.substring("path", start, 1 << 30).alias("name"), "content")
    lines = named.mapInArrow(_member_lines(member, suffix), ARCHIVE_LINES_SCHEMA)
    n = partitions or spark.sparkContext.defaultParallelism
    return lines.repartition(n, "source", "line_no")
