"""The latest rating of each user and movie, kept in a table that new deliveries are merged into.

The table is a series of committed versions. Next to its ratings a version lists the delivered lines
it added. A merge adds only lines that no committed version lists, so merging a delivery again changes
nothing, and a merge that stopped half-way left no version behind and is simply repeated.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.store import SharedFiles
from ratecraft.sources.drops import delivery_dates
from ratecraft.sources.rating_lines import KEY, delivery_date

RATING_COLUMNS = ["user_id", "movie_id", "rating", "rated_epoch"]
MILLISECONDS_FROM = 100_000_000_000  # later than any time in seconds that a rating can have


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """user_id, movie_id, the rating with the latest time, that time, and n_rows, once for each user and movie.

    Rows without a movie or a rating are left out. Times in milliseconds are taken as such. A row
    without a time is earlier than any other; of equal times the higher rating wins.
    """
    time = F.when(F.col("rated_epoch") >= MILLISECONDS_FROM, F.expr("rated_epoch div 1000")).otherwise(F.col("rated_epoch"))
    rated = ratings.where("movie_id is not null and rating is not null and not isnan(rating)")
    return _merged(rated.select("user_id", "movie_id", "rating", time.alias("rated_epoch"), F.lit(1).cast("bigint").alias("n_rows")))


def _merged(ratings: DataFrame) -> DataFrame:
    latest = F.max(F.struct("rated_epoch", "rating")).alias("latest")
    merged = ratings.groupBy("user_id", "movie_id").agg(latest, F.sum("n_rows").alias("n_rows"))
    return merged.select("user_id", "movie_id", "latest.rating", "latest.rated_epoch", "n_rows")


class CurrentRatings:
    """The versions of one table of current ratings, under ``path``; one merge may run at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = SharedFiles(spark)

    def versions(self) -> list[str]:
        """Names of the committed versions, oldest first."""
        return [name for name in self.files.folders(f"{self.path}/ratings") if self.files.exists(f"{self.path}/ratings/{name}/_SUCCESS")]

    def read(self) -> DataFrame:
        """The ratings of the latest version."""
        return self.spark.read.parquet(f"{self.path}/ratings/{self.versions()[-1]}")

    def start(self, ratings: DataFrame) -> None:
        """Make the first version from a rating log, unless there is one."""
        if not self.versions():
            self._commit(latest_ratings(ratings), self._next_name())

    def merge(self, delivered: DataFrame) -> bool:
        """Merge delivered rows (source, line_no and the columns of a rating); False if none is new.

        Only the lists of lines for the delivery dates at hand are read.
        """
        new = delivered
        if self.files.exists(f"{self.path}/lines"):
            days = [date or "" for date in delivery_dates(delivered)]
            lists = self.spark.read.schema("source string, line_no bigint, version string, day string").parquet(f"{self.path}/lines")
            merged = lists.where(F.col("version").isin(self.versions()) & F.coalesce("day", F.lit("")).isin(days))
            new = delivered.join(merged, KEY, "left_anti")
        if new.isEmpty():
            return False
        name = self._next_name()
        lines = f"{self.path}/lines/version={name}"
        new.select(*KEY, *RATING_COLUMNS, delivery_date(F.col("source")).alias("day")).write.partitionBy("day").parquet(lines)
        added = latest_ratings(self.spark.read.parquet(lines))
        self._commit(_merged(self.read().unionByName(added)), name)
        return True

    def _next_name(self) -> str:
        return f"v-{len(self.versions()):012d}-{uuid.uuid4().hex}"

    def _commit(self, ratings: DataFrame, name: str) -> None:
        """Write the ratings of a version, which makes it count."""
        ratings.write.parquet(f"{self.path}/ratings/{name}")
