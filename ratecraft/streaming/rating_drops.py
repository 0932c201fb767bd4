"""Continuous load of rating drop files into the typed rating log.

The stream reads drop lines as they land (file source, declared schema)
and hands each micro-batch to the same loader as the batch job. Progress is
checkpointed; the loader appends only (source, line_no) keys absent from
the committed loads, so a micro-batch replayed after a stop, or a drop
delivered again, adds nothing twice. Invalid lines go to the quarantine log
as a side output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ratecraft.sources.drops import QUARANTINE_SCHEMA, RATING_LOG_SCHEMA, AppendLog, load_rating_drops
from ratecraft.sources.tables import RATING_LINES_SCHEMA


def start_drop_stream(
    spark: SparkSession,
    landing: str,
    rating_log_path: str,
    quarantine_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_format: str = "parquet",
) -> StreamingQuery:
    """Start the ingest stream; with ``available_now`` it stops once the landed files are loaded."""
    reader = spark.readStream.schema(RATING_LINES_SCHEMA).format(file_format).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    lines = reader.load(landing)
    rating_log = AppendLog(spark, rating_log_path, RATING_LOG_SCHEMA)
    quarantine = AppendLog(spark, quarantine_path, QUARANTINE_SCHEMA)

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load_rating_drops(batch, rating_log, quarantine)

    writer = lines.writeStream.foreachBatch(load_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_rating_log(spark: SparkSession, path: str) -> DataFrame:
    return AppendLog(spark, path, RATING_LOG_SCHEMA).read()


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    return AppendLog(spark, path, QUARANTINE_SCHEMA).read()
