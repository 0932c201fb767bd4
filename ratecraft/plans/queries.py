"""Named jobs of the rating analysis.

Every function takes a SparkSession and the folder holding the input tables
(``ratings``, ``rating_lines``, ``movie_lines``, ``year_fixes`` as parquet)
and returns a DataFrame. Shared steps (catalog, prepared rows, split, effect
model) are written once to the work folder by ``RatingAnalysis`` and read
back by every job.

Terms used below:

* prepared rows  - one row per rating row, enriched with title, genres,
  rating year, corrected release year, age and rating lag;
* frame          - prepared rows with a rating;
* split          - each frame row labelled train, test or validation;
* modeling rows  - train and test rows together.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratecraft.operators import effects as E
from ratecraft.operators import profile as P
from ratecraft.operators.catalog import apply_year_fixes as apply_fixes
from ratecraft.operators.catalog import extract_release_year as release_years_of
from ratecraft.operators.histogram import equal_width_histogram, log10_histogram
from ratecraft.operators.joins import null_safe_join
from ratecraft.operators.prepare import (
    PREPARED_COLUMNS,
    clean_ratings,
    enrich_ratings as enrich,
    rating_year as rating_year_of,
)
from ratecraft.operators.smoothing import loess_trend
from ratecraft.operators.splines import penalised_spline_trend
from ratecraft.operators.splits import exact_fraction, quota
from ratecraft.operators.splits import stratified_holdout as draw_holdout
from ratecraft.operators.stats import correlation_matrix, ols_summary
from ratecraft.plans.analysis import (
    VALIDATION_LAMBDA,
    VALIDATION_P,
    VALIDATION_SEED,
    analysis_for,
    unknown_validation_keys,
)
from ratecraft.sources import movie_lines as ML
from ratecraft.sources import rating_lines as RL
from ratecraft.sources.current import CurrentRatings
from ratecraft.sources.drops import QUARANTINE_SCHEMA, RATING_LOG_SCHEMA, AppendLog, load_rating_drops
from ratecraft.sources.tables import read_table
from ratecraft.session import work_root

AGE_WINDOW = (25, 75)
CORRELATION_AGE_WINDOW = (25, 70)
USER_MEANS_MIN = 100
USER_TREND_BINS = 256


def _in_open_range(col: str, lo: float, hi: float):
    return (F.col(col) > F.lit(lo)) & (F.col(col) < F.lit(hi))


# ---------------------------------------------------------------------------
# Raw sources
# ---------------------------------------------------------------------------


def parse_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Raw '::' rating lines as typed columns; unreadable fields are NULL."""
    return RL.parse_rating_lines(read_table(spark, folder, "rating_lines"))


def rating_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Drop lines that do not load, once per (source, line_no), with a reason."""
    return RL.quarantined_lines(RL.judge_rating_lines(read_table(spark, folder, "rating_lines")))


def _rating_logs(spark: SparkSession, folder: str) -> tuple[AppendLog, AppendLog]:
    """The rating log and quarantine of a drop folder: one lasting place for all its deliveries."""
    base = f"{work_root(spark)}/rating-drops-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"
    return AppendLog(spark, f"{base}/rating_log", RATING_LOG_SCHEMA), AppendLog(spark, f"{base}/quarantine", QUARANTINE_SCHEMA)


def ingest_rating_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Load the delivered drop lines into the typed rating log and return the log.

    Lines already in the log are skipped, so rerunning the load (or resuming
    a stopped one) leaves each (source, line_no) in the log exactly once.
    """
    rating_log, quarantine = _rating_logs(spark, folder)
    load_rating_drops(read_table(spark, folder, "rating_lines"), rating_log, quarantine)
    return rating_log.read()


def current_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The latest rating of each user and movie, with every delivered drop merged into the rating log once."""
    a = analysis_for(spark, folder)
    current = CurrentRatings(spark, f"{a.store.root}/current_ratings")
    current.start(a.table("ratings"))
    current.merge(ingest_rating_lines(spark, folder))
    return current.read()


def parse_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog lines split into movie_id, title and genres at the first two '::'."""
    return ML.parse_movie_lines(read_table(spark, folder, "movie_lines"))


def ingest_movie_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The written movie catalog: one row per readable id, from its earliest line."""
    return analysis_for(spark, folder).catalog().select("movie_id", "title", "genres", "line_no")


def movie_line_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog lines without a readable movie id, as stored (written beside the catalog)."""
    return analysis_for(spark, folder).catalog_quarantine()


def duplicate_movie_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Movie ids on several catalog lines, with their number of distinct titles."""
    return ML.duplicate_movie_ids(ML.parse_movie_lines(read_table(spark, folder, "movie_lines")))


# ---------------------------------------------------------------------------
# Cleaning and preparation
# ---------------------------------------------------------------------------


def rating_year(spark: SparkSession, folder: str) -> DataFrame:
    """UTC calendar year of every rating."""
    return rating_year_of(read_table(spark, folder, "ratings"))


def enrich_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Every rating row with its movie's title and genres."""
    return enrich(read_table(spark, folder, "ratings"), analysis_for(spark, folder).catalog())


def extract_release_year(spark: SparkSession, folder: str) -> DataFrame:
    """Per catalog movie: first 4-digit run, final '(yyyy)' and an implausible-year flag."""
    return release_years_of(analysis_for(spark, folder).catalog())


def apply_year_fixes(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog release years with the curated corrections applied."""
    a = analysis_for(spark, folder)
    return apply_fixes(a.catalog(), a.table("year_fixes"))


def prepare_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """The written prepared rating table."""
    return analysis_for(spark, folder).prepared()


def release_year_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Rated movies with a year after 2018 or before 1900, before and after the fixes (written with the prepared table)."""
    return analysis_for(spark, folder).year_audit()


def incomplete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows with a missing value in any column."""
    return P.incomplete_rows(analysis_for(spark, folder).prepared())


def preview_prepared(spark: SparkSession, folder: str) -> DataFrame:
    """The first six prepared rows in key order (a top-k, not a sample)."""
    order = [F.col(c).asc_nulls_first() for c in ("user_id", "movie_id", "rating", "year_rated")]
    return analysis_for(spark, folder).prepared().orderBy(*order).limit(6)


def orphan_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Movie ids of ratings that are NULL or missing from the catalog, with row counts."""
    a = analysis_for(spark, folder)
    return P.orphan_keys(a.table("ratings"), a.catalog())


def repeated_rating_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """(user, movie) pairs on two or more rows of the rating log."""
    return P.repeated_pairs(clean_ratings(read_table(spark, folder, "ratings")))


def rating_scale_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per rating year of the prepared rows: missing, zero, half-star, off-scale and early half-star ratings."""
    return P.rating_scale_audit(analysis_for(spark, folder).prepared())


def rating_key_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Share of the rating log held by the top 1, 10 and 100 users and movies."""
    ratings = read_table(spark, folder, "ratings")
    return P.key_concentration(ratings, {"user": "user_id", "movie": "movie_id"})


def approx_distinct_users_movies(spark: SparkSession, folder: str) -> DataFrame:
    """HyperLogLog++ estimates of distinct users and movies (1% relative standard error)."""
    ratings = read_table(spark, folder, "ratings")
    return ratings.agg(
        F.approx_count_distinct("user_id", 0.01).cast("bigint").alias("n_users"),
        F.approx_count_distinct("movie_id", 0.01).cast("bigint").alias("n_movies"),
    )


# ---------------------------------------------------------------------------
# Splits
# ---------------------------------------------------------------------------


def three_way_split(spark: SparkSession, folder: str) -> DataFrame:
    """The written split table: every frame row labelled train, test or validation."""
    return analysis_for(spark, folder).split()


def stratified_holdout(spark: SparkSession, folder: str, seed: int = VALIDATION_SEED, p: str = VALIDATION_P) -> DataFrame:
    """A holdout of a fraction ``p`` before cold-start repair, with strata; by default the validation split's."""
    a = analysis_for(spark, folder)
    if (seed, str(p)) != (VALIDATION_SEED, VALIDATION_P):
        return draw_holdout(a.frame(), seed, str(p)).select(*PREPARED_COLUMNS, "stratum", "held_out")
    first = a.first_holdout()
    return first.select(*PREPARED_COLUMNS, "stratum", (F.col("held_out") | F.col("repaired")).alias("held_out"))


def cold_start_repair(spark: SparkSession, folder: str) -> DataFrame:
    """The first holdout after returning rows with unseen users or movies."""
    first = analysis_for(spark, folder).first_holdout()
    return first.select(*PREPARED_COLUMNS, "held_out", "repaired")


def rating_strata(spark: SparkSession, folder: str) -> DataFrame:
    """Strata of the first holdout: size, rating range and rows to hold out."""
    first = analysis_for(spark, folder).first_holdout()
    return (
        first.groupBy("stratum")
        .agg(F.count("*").alias("n_rows"), F.min("rating").alias("min_rating"), F.max("rating").alias("max_rating"))
        .withColumn("n_held", quota(F.col("n_rows"), exact_fraction(VALIDATION_P)))
    )


def approx_rating_quartiles(spark: SparkSession, folder: str) -> DataFrame:
    """Rating quartiles of the frame within 0.01% rank error (for continuous targets)."""
    frame = analysis_for(spark, folder).frame()
    return frame.agg(
        F.percentile_approx("rating", [0.25, 0.5, 0.75], 10000).alias("q"), F.count("*").alias("n")
    ).select(F.col("q")[0].alias("q1"), F.col("q")[1].alias("q2"), F.col("q")[2].alias("q3"), "n")


def split_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Rows, users, movies and rows with keys unseen in train, per split."""
    split = analysis_for(spark, folder).split()
    train = split.where(F.col("split") == "train")
    collapsed = split.groupBy("split", "user_id", "movie_id", "age").agg(F.count("*").alias("c"))
    unseen = F.lit(False)
    for k in ("movie_id", "user_id", "age"):
        known = train.select(k).distinct().withColumn(f"_known_{k}", F.lit(True))
        collapsed = null_safe_join(collapsed, known, [k], "left")
        unseen = unseen | F.col(f"_known_{k}").isNull()
    return collapsed.groupBy("split").agg(
        F.sum("c").cast("bigint").alias("n_rows"),
        P.distinct_count("user_id").alias("n_users"),
        P.distinct_count("movie_id").alias("n_movies"),
        F.coalesce(F.sum(F.when(unseen, F.col("c"))), F.lit(0)).cast("bigint").alias("n_unscored"),
    )


def validation_keys_known(spark: SparkSession, folder: str) -> DataFrame:
    """Validation rows whose user or movie is absent from the modeling rows (expected empty)."""
    return unknown_validation_keys(analysis_for(spark, folder).split())


# ---------------------------------------------------------------------------
# Profiles
# ---------------------------------------------------------------------------


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns of the modeling and validation frames."""
    split = analysis_for(spark, folder).split()
    frame = F.when(F.col("split") == "validation", "validation").otherwise("modeling")
    counts = split.groupBy(frame.alias("frame")).agg(F.count("*").alias("n_rows"))
    names = spark.createDataFrame([("modeling",), ("validation",)], "frame STRING")
    return names.join(counts, "frame", "left").select(
        "frame", F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), F.lit(len(PREPARED_COLUMNS)).alias("n_columns")
    )


def zero_rating_count(spark: SparkSession, folder: str) -> DataFrame:
    """Modeling rows whose rating is exactly zero."""
    return analysis_for(spark, folder).modeling().agg(F.count_if(F.col("rating") == 0).alias("n"))


def distinct_users_movies(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct movies and users among the modeling rows (NULL is one value)."""
    m = analysis_for(spark, folder).modeling()
    return m.agg(P.distinct_count("movie_id").alias("n_movies"), P.distinct_count("user_id").alias("n_users"))


def profile_modeling_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Sizes, zero ratings, distinct keys and incomplete rows of the modeling data, in one scan."""
    split = analysis_for(spark, folder).split()
    modeling = F.col("split") != "validation"
    incomplete = P.missing_any(split, PREPARED_COLUMNS)
    return split.agg(
        F.count_if(modeling).alias("n_rows"),
        F.count_if(~modeling).alias("n_validation"),
        F.lit(len(PREPARED_COLUMNS)).alias("n_columns"),
        F.count_if(modeling & (F.col("rating") == 0)).alias("n_zero"),
        F.count_distinct(F.when(modeling, F.struct("movie_id"))).alias("n_movies"),
        F.count_distinct(F.when(modeling, F.struct("user_id"))).alias("n_users"),
        F.count_if(modeling & incomplete).alias("n_incomplete"),
    )


def ratings_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Modeling ratings per movie."""
    return P.count_by_key(analysis_for(spark, folder).modeling(), "movie_id")


def ratings_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """Modeling ratings per user."""
    return P.count_by_key(analysis_for(spark, folder).modeling(), "user_id")


def mean_rating_by_year_rated(spark: SparkSession, folder: str) -> DataFrame:
    """Mean modeling rating per rating year."""
    return P.mean_by_key(analysis_for(spark, folder).modeling(), "year_rated")


def mean_rating_by_age(spark: SparkSession, folder: str) -> DataFrame:
    """Mean modeling rating per movie age."""
    return P.mean_by_key(analysis_for(spark, folder).modeling(), "age")


def mean_rating_by_movie(spark: SparkSession, folder: str) -> DataFrame:
    """Mean modeling rating and count per movie."""
    return P.mean_by_key(analysis_for(spark, folder).modeling(), "movie_id")


def user_means_gated(spark: SparkSession, folder: str) -> DataFrame:
    """Per-user mean train rating, returned only when at least 100 users result."""
    return P.gated_group_means(analysis_for(spark, folder).train(), "user_id", USER_MEANS_MIN)


def user_means_min_ratings(spark: SparkSession, folder: str) -> DataFrame:
    """Mean train rating of users with at least 100 train ratings."""
    return P.group_means_min_rows(analysis_for(spark, folder).train(), "user_id", USER_MEANS_MIN)


def movie_stats_per_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Modeling rows with their movie's row count and mean rating attached."""
    a = analysis_for(spark, folder)
    m = a.modeling().select("rating", "movie_id", "user_id", "year_rated", "age", "rating_lag", "release_year")
    return null_safe_join(m, a.movie_stats(), ["movie_id"])


def global_mean_rating(spark: SparkSession, folder: str) -> DataFrame:
    """Mean train rating and train row count."""
    return analysis_for(spark, folder).train().agg(F.avg("rating").alias("mu"), F.count("*").alias("n_rows"))


# ---------------------------------------------------------------------------
# Effects, predictions and errors
# ---------------------------------------------------------------------------


def _grid_model(spark: SparkSession, folder: str) -> E.EffectModel:
    return analysis_for(spark, folder).model()


def _plain_model(spark: SparkSession, folder: str) -> E.EffectModel:
    return analysis_for(spark, folder).model_at(0.0)[0]


def movie_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Unshrunk movie effects (penalty 0)."""
    return E.single_effect_table(_plain_model(spark, folder), "movie", 0)


def user_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Unshrunk user effects on top of the movie effects."""
    return E.single_effect_table(_plain_model(spark, folder), "user", 0)


def age_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Unshrunk movie-age effects after movie and user effects."""
    return E.single_effect_table(_plain_model(spark, folder), "age", 0)


def year_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Unshrunk rating-year effects after movie and user effects."""
    model = analysis_for(spark, folder).model((0.0,), third_key="year_rated")
    return E.single_effect_table(model, "year_rated", 0)


def regularized_effects(spark: SparkSession, folder: str, lam: float = VALIDATION_LAMBDA) -> DataFrame:
    """The shrunk model at one penalty as a long table: factor, key, effect, n."""
    a = analysis_for(spark, folder)
    model, k = a.model_at(lam)
    return E.effects_long(model, k).select("factor", "key", "effect", "n")


def effects_by_lambda(spark: SparkSession, folder: str) -> DataFrame:
    """Every fitted effect for every penalty of the grid."""
    return E.effects_long(_grid_model(spark, folder))


def pick_best_lambda(sweep: DataFrame) -> DataFrame:
    """Lowest rmse, smallest penalty on ties; NULL scores are ignored."""
    best = sweep.where(F.col("rmse").isNotNull()).orderBy("rmse", "lambda").limit(1)
    return best.select(
        "lambda",
        "rmse",
        F.format_string("Best lambda %s with test RMSE %.6f", F.col("lambda").cast("string"), F.col("rmse")).alias("message"),
    )


# ---------------------------------------------------------------------------
# Statistics and chart tables
# ---------------------------------------------------------------------------


def age_trend_regression(spark: SparkSession, folder: str) -> DataFrame:
    """OLS of per-age mean rating on age for 25 < age < 75, with the full summary."""
    means = mean_rating_by_age(spark, folder).where(_in_open_range("age", *AGE_WINDOW))
    return ols_summary(means, "age", "mean_rating")


def age_movie_mean_correlation(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson matrix of age and movie mean rating over rating rows with 25 < age < 70.

    Ratings of one movie at one age are equal points, so their number is all that is needed of them.
    """
    a = analysis_for(spark, folder)
    cells = a.movie_cells().where(_in_open_range("age", *CORRELATION_AGE_WINDOW)).select("movie_id", "age", F.col("n").alias("points"))
    return correlation_matrix(null_safe_join(cells, a.movie_stats(), ["movie_id"]), ["age", "movie_mean"], "points")


def histogram_movie_effects(spark: SparkSession, folder: str) -> DataFrame:
    """10-bin histogram of unshrunk movie effects."""
    return equal_width_histogram(movie_effects(spark, folder), "effect", 10)


def histogram_user_effects(spark: SparkSession, folder: str) -> DataFrame:
    """10-bin histogram of unshrunk user effects."""
    return equal_width_histogram(user_effects(spark, folder), "effect", 10)


def histogram_year_effects(spark: SparkSession, folder: str) -> DataFrame:
    """10-bin histogram of rating-year effects."""
    return equal_width_histogram(year_effects(spark, folder), "effect", 10)


def histogram_age_effects(spark: SparkSession, folder: str) -> DataFrame:
    """10-bin histogram of movie-age effects."""
    return equal_width_histogram(age_effects(spark, folder), "effect", 10)


def histogram_user_means(spark: SparkSession, folder: str) -> DataFrame:
    """30-bin histogram of per-user mean train ratings after the result-size gate."""
    return equal_width_histogram(user_means_gated(spark, folder), "mean_rating", 30)


def log_histogram_ratings_per_movie(spark: SparkSession, folder: str) -> DataFrame:
    """30-bin histogram of log10(ratings per movie)."""
    return log10_histogram(ratings_per_movie(spark, folder), "n", 30)


def log_histogram_ratings_per_user(spark: SparkSession, folder: str) -> DataFrame:
    """30-bin histogram of log10(ratings per user)."""
    return log10_histogram(ratings_per_user(spark, folder), "n", 30)


def smooth_trend_year_means(spark: SparkSession, folder: str) -> DataFrame:
    """LOESS trend with a 95% band through mean rating by rating year."""
    return loess_trend(mean_rating_by_year_rated(spark, folder), "year_rated", "mean_rating")


def smooth_trend_age_means(spark: SparkSession, folder: str) -> DataFrame:
    """LOESS trend with a 95% band through mean rating by movie age."""
    return loess_trend(mean_rating_by_age(spark, folder), "age", "mean_rating")


def smooth_trend_age_window(spark: SparkSession, folder: str) -> DataFrame:
    """LOESS trend through mean rating by movie age for 25 < age < 75."""
    means = mean_rating_by_age(spark, folder).where(_in_open_range("age", *AGE_WINDOW))
    return loess_trend(means, "age", "mean_rating")


def smooth_trend_user_effects(spark: SparkSession, folder: str) -> DataFrame:
    """LOESS trend of the user effect against user id, users collapsed into 256 x-bins."""
    return loess_trend(user_effects(spark, folder), "user_id", "effect", bins=USER_TREND_BINS)


def gam_trend_user_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Penalised cubic spline trend (10 B-splines, GCV) of the user effect against user id."""
    return penalised_spline_trend(user_effects(spark, folder), "user_id", "effect")


# ---------------------------------------------------------------------------
# End to end
# ---------------------------------------------------------------------------
