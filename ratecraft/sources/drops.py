"""Loading rating drop lines into a typed rating log, exactly once per line.

The rating log and the quarantine are parquet tables partitioned by the
delivery date folder of each drop file (``drops/<date>/...``). A load
appends only the (source, line_no) keys that the table does not hold yet,
reading just the key columns of the delivery dates present in the new
lines (partition pruning), so the check costs the size of those days, not
of the whole log. Appends never delete anything; if a load stops after some
of its files became visible, the next load sees those keys and adds only
the rest, so rerunning or resuming neither loses nor repeats a line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.store import SharedFiles
from ratecraft.sources.rating_lines import (
    KEY,
    delivery_date,
    judge_rating_lines,
    quarantined_lines,
    valid_rating_rows,
)

RATING_LOG_SCHEMA = "source STRING, line_no BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, rated_epoch BIGINT"
QUARANTINE_SCHEMA = "source STRING, line_no BIGINT, line STRING, reason STRING"
PARTITION = "delivery_date"


class AppendLog:
    """An append-only table partitioned by delivery date."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.columns = [c.strip().split(" ")[0] for c in schema.split(",")]

    def _exists(self) -> bool:
        return SharedFiles(self.spark).exists(self.path)

    def _table(self) -> DataFrame:
        return self.spark.read.schema(f"{self.schema}, {PARTITION} STRING").parquet(self.path)

    def read(self) -> DataFrame:
        if not self._exists():
            return self.spark.createDataFrame([], self.schema)
        return self._table().select(*self.columns)

    def keys_on(self, dates: list) -> DataFrame:
        """(source, line_no) of the given delivery dates only."""
        if not self._exists():
            return self.spark.createDataFrame([], "source STRING, line_no BIGINT")
        known = [d for d in dates if d is not None]
        cond = F.col(PARTITION).isin(known) if known else F.lit(False)
        if any(d is None for d in dates):
            cond = cond | F.col(PARTITION).isNull()
        return self._table().where(cond).select(*KEY)

    def append(self, rows: DataFrame) -> None:
        rows.withColumn(PARTITION, delivery_date(F.col("source"))).write.mode("append").partitionBy(PARTITION).parquet(
            self.path
        )


def delivery_dates(rows: DataFrame) -> list:
    """Distinct delivery dates of the rows' sources: one value per drop day, not per line."""
    return [r[0] for r in rows.select(delivery_date(F.col("source"))).distinct().collect()]


def new_rows(rows: DataFrame, log: AppendLog, dates: list | None = None) -> DataFrame:
    """Rows whose (source, line_no) the log does not hold yet.

    The delivery dates of ``rows`` prune the log to those partitions.
    """
    dates = delivery_dates(rows) if dates is None else dates
    return rows.join(log.keys_on(dates), KEY, "left_anti")


def load_rating_drops(lines: DataFrame, rating_log: AppendLog, quarantine: AppendLog) -> None:
    """Judge drop lines and append new valid rows and new invalid lines to their logs.

    The judged lines are checkpointed so both appends see the same result
    and the anti joins do not re-read the drops.
    """
    judged = judge_rating_lines(lines).checkpoint()
    dates = delivery_dates(judged)
    rating_log.append(new_rows(valid_rating_rows(judged), rating_log, dates))
    quarantine.append(new_rows(quarantined_lines(judged), quarantine, dates))
