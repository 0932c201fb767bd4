"""The rating analysis as a chain of written tables.

``RatingAnalysis`` owns the expensive shared steps and writes each one once
to the shared work folder, keyed by a fingerprint of the input files:

1. the movie catalog (one row per id) and its release-year lookup;
2. the dated ratings; what follows from the movie is joined in on reading;
3. the first holdout with its cold-start repair;
4. the labelled split table, partitioned by split, so that reading only
   'train' or 'test' prunes whole folders;
5. the effect model for the whole penalty grid.

Every later job reads these tables. A rerun after a stop reuses whatever
was committed and computes only the rest.
"""

from __future__ import annotations

import hashlib
import threading
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators.catalog import movie_years
from ratecraft.operators.effects import EffectModel, fit_effects, movie_from_sums, rated_rows, user_table
from ratecraft.operators.joins import null_safe_join
from ratecraft.operators.prepare import PREPARED_COLUMNS, dated_ratings, release_year_audit, with_movie_columns
from ratecraft.operators.profile import movie_cells, movie_stats
from ratecraft.operators.splits import cold_start_repair, known_keys, stratified_holdout
from ratecraft.operators.store import TableStore, input_fingerprint
from ratecraft.session import work_root
from ratecraft.sources.movie_lines import movie_catalog, movie_line_quarantine, parse_movie_lines
from ratecraft.sources.tables import read_table, table_path

# Penalty grid of the tuning curve: 0 to 10 in steps of 0.25.
LAMBDA_GRID = [i * 0.25 for i in range(41)]
VALIDATION_LAMBDA = 4.5
VALIDATION_SEED, VALIDATION_P = 1, "0.1"
TEST_SEED, TEST_P = 2, "0.2"
SPLIT_LABELS = ("train", "test", "validation")
RATING_COLUMNS = ["user_id", "movie_id", "rating", "year_rated"]  # the others follow from the movie
LAYOUT_VERSION = 3


def _code_digest() -> str:
    """Digest of this package's source, so tables written by other code are never reused.

    The source is read through the import system, so it is found in a zip as well.
    """
    h = hashlib.sha256()

    def add(folder, name: str) -> None:
        for item in sorted(folder.iterdir(), key=lambda i: i.name):
            if item.is_dir() and item.name not in ("__pycache__", "llm"):
                add(item, f"{name}/{item.name}")
            elif item.name.endswith(".py"):
                h.update(f"{name}/{item.name}".encode())
                h.update(item.read_bytes())

    add(resources.files("ratecraft"), "")
    return h.hexdigest()[:16]


CODE_DIGEST = _code_digest()


class RatingAnalysis:
    """Shared, written-once tables of one analysis over one folder of inputs."""

    def __init__(self, spark: SparkSession, folder: str, store_root: str | None = None, fingerprint: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        root = store_root or f"{work_root(spark)}/analysis-{fingerprint or analysis_fingerprint(spark, self.folder)}"
        self.store = TableStore(spark, root)
        self._models: dict[tuple, EffectModel] = {}

    # Inputs ----------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    def catalog(self) -> DataFrame:
        """movie_id, title, genres, line_no: one row per readable id, earliest line.

        Lines without a readable id are written aside as the catalog quarantine.
        """
        lines = self.table("movie_lines")
        self.store.table("movie_line_quarantine", lambda: movie_line_quarantine(lines))
        return self.store.table("movie_catalog", lambda: movie_catalog(parse_movie_lines(lines)))

    def catalog_quarantine(self) -> DataFrame:
        self.catalog()
        return self.store.read("movie_line_quarantine")

    def years(self) -> DataFrame:
        """Release-year lookup by movie id (catalog plus curated fixes), written once."""
        return self.store.table("movie_years", lambda: movie_years(self.catalog(), self.table("year_fixes")))

    # Prepared rows -----------------------------------------------------------
    def dated(self) -> DataFrame:
        """The written rating rows, without the columns that follow from the movie."""
        return self.store.table("prepared_ratings", lambda: dated_ratings(spread(self.table("ratings"))))

    def prepared_with_title_year(self) -> DataFrame:
        """Prepared rows plus the uncorrected title year; the year audit is written alongside."""
        self.store.table("release_year_audit", lambda: release_year_audit(self.table("ratings"), self.years()))
        return with_movie_columns(self.dated(), self.years(), ["title_year"])

    def year_audit(self) -> DataFrame:
        self.prepared_with_title_year()
        return self.store.read("release_year_audit")

    def prepared(self) -> DataFrame:
        return self.prepared_with_title_year().select(*PREPARED_COLUMNS)

    def frame(self) -> DataFrame:
        """Prepared rows that can be split: those with a rating."""
        return self.prepared().where(F.col("rating").isNotNull())

    # Splits ----------------------------------------------------------------
    def _first_holdout(self) -> DataFrame:
        def draw() -> DataFrame:
            return stratified_holdout(self.dated().where(F.col("rating").isNotNull()), VALIDATION_SEED, VALIDATION_P)

        def build() -> DataFrame:
            return cold_start_repair(self.store.table("first_holdout_draw", draw))

        return self.store.table("first_holdout", build)

    def first_holdout(self) -> DataFrame:
        """Frame rows with stratum, held_out (after repair) and repaired."""
        return with_movie_columns(self._first_holdout(), self.years(), ["stratum", "held_out", "repaired"])

    def split(self) -> DataFrame:
        """Prepared columns plus ``split``: 'train', 'test' or 'validation'."""

        def build() -> DataFrame:
            first = self._first_holdout()
            validation = first.where(F.col("held_out")).select(*RATING_COLUMNS, F.lit("validation").alias("split"))
            rest = first.where(~F.col("held_out")).select(*RATING_COLUMNS)
            second = stratified_holdout(rest, TEST_SEED, TEST_P)
            labelled = second.select(
                *RATING_COLUMNS, F.when(F.col("held_out"), "test").otherwise("train").alias("split")
            )
            return validation.unionByName(labelled)

        split = self.store.table("rating_split", build, partition_by=["split"])
        # The check leaves a mark, so that a run stopped in between is checked by the next one.
        if not self.store.has("rating_split_checked"):
            check_validation_keys(split)
            self.store.table("rating_split_checked", lambda: self.spark.range(1))
        return with_movie_columns(split, self.years(), ["split"])

    def rows(self, *labels: str) -> DataFrame:
        return self.split().where(F.col("split").isin(*labels)).select(*PREPARED_COLUMNS)

    def train(self) -> DataFrame:
        return self.rows("train")

    def test(self) -> DataFrame:
        return self.rows("test")

    def validation(self) -> DataFrame:
        return self.rows("validation")

    def modeling(self) -> DataFrame:
        return self.rows("train", "test")

    def movie_cells(self) -> DataFrame:
        """Ratings and their sum for each movie and age of the modeling rows."""
        return self.store.table("movie_cells", lambda: movie_cells(self.modeling()))

    def movie_stats(self) -> DataFrame:
        """Row count and mean rating of each movie; written, so that Spark knows how small it is."""
        return self.store.table("movie_stats", lambda: movie_stats(self.movie_cells()))

    # Models ----------------------------------------------------------------
    def model(self, lambdas: tuple[float, ...] = tuple(LAMBDA_GRID), third_key: str = "age") -> EffectModel:
        """Effects fitted on the train rows for every penalty given, written once."""
        key = (tuple(float(x) for x in lambdas), third_key)
        if key in self._models:
            return self._models[key]
        digest = hashlib.sha1(repr(key[0]).encode()).hexdigest()[:12]
        name = f"effects_{third_key}_{digest}"
        store = self.store
        several = len(key[0]) > 1
        if all(store.has(f"{name}/{part}") for part in ("mean", "movie_sums", "third", *([] if several else ["user"]))):
            mean = store.read(f"{name}/mean").first()
            movie = movie_from_sums(store.read(f"{name}/movie_sums"), mean["mu"])
            rated = rated_rows(self.train(), movie, mean["mu"], mean["n"], third_key) if several else None
            model = EffectModel(
                lambdas=list(key[0]),
                mu=mean["mu"],
                n_train=mean["n"],
                movie=movie,
                user=user_table(rated, key[0]) if several else store.read(f"{name}/user"),
                third=store.read(f"{name}/third"),
                third_key=third_key,
                rated=rated,
            )
        else:
            fitted = fit_effects(
                self.train(),
                key[0],
                third_key=third_key,
                materialize=lambda part, df: store.table(f"{name}/{part}", lambda: df),
            )
            store.table(
                f"{name}/mean",
                lambda: self.spark.range(1).select(
                    F.lit(fitted.mu).cast("double").alias("mu"), F.lit(fitted.n_train).cast("bigint").alias("n")
                ),
            )
            model = fitted
        self._models[key] = model
        return model

    def model_at(self, lam: float) -> tuple[EffectModel, int]:
        """A model fitted with penalty ``lam`` alone and the penalty's place in it; any value will do.

        It holds one effect for each user, where the model of the whole grid holds 41.
        """
        return self.model((float(lam),)), 0

    def grid_index(self, lam: float, lambdas: list[float] | None = None) -> int:
        grid = lambdas or LAMBDA_GRID
        for i, x in enumerate(grid):
            if abs(x - lam) < 1e-12:
                return i
        raise KeyError(lam)


def unknown_validation_keys(split: DataFrame) -> DataFrame:
    """Validation rows whose user or movie occurs in no train or test row (NULL matches NULL)."""
    modeling = split.where(F.col("split") != "validation")
    rows = split.where(F.col("split") == "validation").select("user_id", "movie_id", "rating")
    unseen = F.lit(False)
    for k in ("user_id", "movie_id"):
        rows = null_safe_join(rows, known_keys(modeling, k), [k], "left")
        unseen = unseen | F.col(f"_known_{k}").isNull()
    return rows.where(unseen).select("user_id", "movie_id", "rating")


def check_validation_keys(split: DataFrame) -> None:
    """Fail when a validation row has a user or movie never seen in train or test."""
    bad = unknown_validation_keys(split).limit(5).collect()
    if bad:
        raise AssertionError(f"validation rows with keys unseen in modeling rows, e.g. {bad}")


def spread(df: DataFrame) -> DataFrame:
    """Repartition an input table of too few files to use every core.

    Inputs at scale arrive as many files and keep their natural partitioning;
    a single small file would otherwise make every later scan one task. ``df``
    must be a plain scan, so that counting its partitions runs no job.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def analysis_fingerprint(spark: SparkSession, folder: str) -> str:
    """Digest of the input files as they are now and of the code."""
    inputs = [table_path(folder, n) for n in ("ratings", "movie_lines", "year_fixes")]
    return input_fingerprint(spark, inputs, extra=[LAYOUT_VERSION, CODE_DIGEST])


_CACHE: dict[tuple[str, str, str], RatingAnalysis] = {}
_LOCK = threading.Lock()


def analysis_for(spark: SparkSession, folder: str) -> RatingAnalysis:
    """The analysis of a folder as it is now: changed input files start a new one."""
    folder = folder.rstrip("/")
    key = (spark.sparkContext.applicationId, folder, analysis_fingerprint(spark, folder))
    with _LOCK:
        if key not in _CACHE:
            _CACHE[key] = RatingAnalysis(spark, folder, fingerprint=key[2])
        return _CACHE[key]
