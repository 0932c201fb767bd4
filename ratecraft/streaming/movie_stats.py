"""Per-movie rating statistics kept up to date from a stream of rating rows.

A streaming aggregation keeps, per movie_id, the count and sum of non-NULL
ratings and the latest rating time in the checkpointed state store (one
entry per catalog movie, so the state stays small). Each micro-batch emits
the movies it changed (update mode) and upserts them into the per-movie
table. The table is a series of committed versions; a version is the
previous one with the changed movies replaced, so replaying a micro-batch
after a stop rewrites the same values and never double counts. Late rows
count fully: there is no watermark, because the state is bounded by the
catalog, not by time.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ratecraft.functions.text import nan_to_null
from ratecraft.operators.joins import null_safe_join
from ratecraft.operators.store import SharedFiles
from ratecraft.sources.tables import RATINGS_SCHEMA

STATE_SCHEMA = "movie_id BIGINT, n BIGINT, s DOUBLE, last_epoch BIGINT"


def _latest_version(spark: SparkSession, path: str) -> str | None:
    """The newest committed version; older ones are only looked at while newer ones are unfinished."""
    files = SharedFiles(spark)
    for name in reversed(files.folders(path)):
        if name.startswith("v-") and files.exists(f"{path.rstrip('/')}/{name}/_SUCCESS"):
            return f"{path.rstrip('/')}/{name}"
    return None


def read_upsert_table(spark: SparkSession, path: str) -> DataFrame:
    """The latest committed version of the per-movie table (movie_id, n, s, last_epoch)."""
    latest = _latest_version(spark, path)
    if latest is None:
        return spark.createDataFrame([], STATE_SCHEMA)
    return spark.read.schema(STATE_SCHEMA).parquet(latest)


def upsert_batch(spark: SparkSession, path: str, updates: DataFrame, batch_id: int) -> None:
    """Write a new version: the current table with the updated movies replaced."""
    current = read_upsert_table(spark, path)
    kept = null_safe_join(current, updates.select("movie_id"), ["movie_id"], "left_anti")
    merged = kept.unionByName(updates.select("movie_id", "n", "s", "last_epoch"))
    merged.write.mode("errorifexists").parquet(f"{path.rstrip('/')}/v-{batch_id:012d}-{uuid.uuid4().hex}")


def start_movie_stats_stream(
    spark: SparkSession,
    source: str,
    table: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the per-movie statistics stream over rating files landing in ``source``."""
    reader = spark.readStream.schema(RATINGS_SCHEMA).option("recursiveFileLookup", "true")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    ratings = reader.parquet(source).withColumn("rating", nan_to_null(F.col("rating")))
    stats = ratings.groupBy("movie_id").agg(
        F.count("rating").alias("n"),
        F.sum("rating").alias("s"),
        F.max("rated_epoch").alias("last_epoch"),
    )

    def write_batch(updates: DataFrame, batch_id: int) -> None:
        updates.persist()  # read twice below, while the stream's state must be updated once
        upsert_batch(spark, table, updates, batch_id)
        updates.unpersist()

    writer = stats.writeStream.outputMode("update").foreachBatch(write_batch).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def movie_rating_stats(table: DataFrame) -> DataFrame:
    """movie_id, n, mean_rating (NULL when n is 0), last_epoch."""
    return table.select(
        "movie_id",
        F.col("n").cast("bigint").alias("n"),
        F.try_divide(F.col("s"), F.col("n")).alias("mean_rating"),
        "last_epoch",
    )
