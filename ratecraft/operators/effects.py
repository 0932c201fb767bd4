"""Shrunk mean-residual effects, fitted for a whole grid of penalties at once.

The model is  prediction = mu + b_movie + b_user + b_third  (third = movie
age, or rating year), fitted once and in that order:

    b_movie(m) = sum(r - mu) / (n_m + lam)
    b_user(u)  = sum(r - mu - b_movie) / (n_u + lam)
    b_third(a) = sum(r - mu - b_movie - b_user) / (n_a + lam)

mu is not shrunk. A NULL key is an ordinary key: it forms a group and
matches NULL.

Everything follows from a few sums, for any number of penalties:

* per movie, ``s_m = sum(r - mu)`` and ``n_m`` do not depend on lam, so the
  movie effect for every lam is ``s_m / (n_m + lam)``;
* a user's effect takes the user's rows with the sums of their movies; the
  movie table has one row per catalog movie and is joined in by broadcast;
* the third-key effects take the same rows with the effects of their users.

A user's effects are worked out where the user's rows are, so that only the
rows move, and never an effect per penalty. Rows are dealt by user, a bounded
number to each task, before anything is summed up: nearly every row has a user
and movie of its own, so sums made earlier would be as many as the rows, all
held in memory by the task that reads them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.operators.joins import null_safe_join

MAX_LAMBDAS_PER_PASS = 48
ROWS_AT_ONCE = 500_000  # that a task sorts or combines by user, which bounds its memory


@dataclass
class EffectModel:
    """mu plus one effect table per factor; effects are arrays indexed like ``lambdas``.

    movie: movie_id, n, s (sum of r - mu); effect k is s / (n + lambdas[k]).
    user:  user_id, n, effect (array).
    third: <third_key>, n, effect (array).
    rated: the train rows, from which all user effects follow; only with several penalties.
    """

    lambdas: list[float]
    mu: float | None
    n_train: int
    movie: DataFrame
    user: DataFrame
    third: DataFrame
    third_key: str = "age"
    movie_key: str = "movie_id"
    user_key: str = "user_id"
    rated: DataFrame | None = None

    def movie_effect(self, k: int, s: str = "s", n: str = "n") -> Column:
        return F.col(s) / (F.col(n) + F.lit(float(self.lambdas[k])))

    def movie_table(self) -> DataFrame:
        """movie_id, n, effect array."""
        effects = F.array(*[self.movie_effect(k) for k in range(len(self.lambdas))])
        return self.movie.select(self.movie_key, "n", effects.alias("effect"))

def _lam(x: float) -> Column:
    return F.lit(float(x))


def placed_by_user(rows: DataFrame, user_key: str, n_rows: int) -> DataFrame:
    """``rows``, about ``n_rows`` of them, dealt by user to as many tasks as they need."""
    tasks = max(rows.sparkSession.sparkContext.defaultParallelism, math.ceil(n_rows / ROWS_AT_ONCE))
    return rows.repartition(tasks, user_key)


def movie_from_sums(sums: DataFrame, mu: float | None, movie_key: str = "movie_id") -> DataFrame:
    """movie_id, n, s = sum(r - mu) from per-movie rating sums."""
    mu_lit = F.lit(mu if mu is not None else 0.0)
    return sums.select(movie_key, "n", (F.col("sum_r") - F.col("n") * mu_lit).alias("s"))


def rated_rows(
    train: DataFrame, movie: DataFrame, mu: float | None, n_train: int, third_key: str, rating: str = "rating",
    user_key: str = "user_id", movie_key: str = "movie_id",
) -> DataFrame:
    """User and third key of each train row, _t = r - mu, and the count _nm and sum _sm of its movie; placed by user."""
    rows = placed_by_user(train.select(user_key, movie_key, third_key, rating), user_key, n_train)
    stats = movie.select(movie_key, F.col("n").alias("_nm"), F.col("s").alias("_sm"))
    resid = F.col(rating) - F.lit(mu if mu is not None else 0.0)
    return null_safe_join(rows, F.broadcast(stats), [movie_key], "left").select(user_key, third_key, resid.alias("_t"), "_nm", "_sm")


def _user_effects(lambdas: Sequence[float], total: Callable[[Column], Column]) -> list[Column]:
    """A user's effect for each penalty; ``total`` sums a column of ``rated_rows`` over the user's rows."""
    t, n_movie, s_movie = map(F.col, ("_t", "_nm", "_sm"))
    of_movie = [F.when(t.isNotNull(), s_movie / (n_movie + _lam(x))) for x in lambdas]
    return [(total(t) - total(b)) / (total(F.when(t.isNotNull(), 1)) + _lam(x)) for b, x in zip(of_movie, lambdas)]


def user_table(rated: DataFrame, lambdas: Sequence[float], user_key: str = "user_id") -> DataFrame:
    """<user_key>, n and the effect array of each user."""
    return rated.groupBy(user_key).agg(F.count("*").alias("n"), F.array(*_user_effects(lambdas, F.sum)).alias("effect"))


def with_user_effects(model: EffectModel, rows: DataFrame) -> DataFrame:
    """``rows`` with ``_bu``, the effect array of their user, NULL where the user has no train rows.

    ``rows`` have the count _nm and the sum _sm of their movie.
    """
    user = Window.partitionBy(model.user_key)
    both = rows.withColumn("_given", F.lit(True)).unionByName(
        model.rated.select(model.user_key, "_t", "_nm", "_sm"), allowMissingColumns=True
    )
    # Sorted first, so that the window adds its terms for each penalty only after that.
    placed = placed_by_user(both, model.user_key, model.n_train).sortWithinPartitions(model.user_key)
    effects = _user_effects(model.lambdas, lambda value: F.sum(value).over(user))
    found = placed.withColumn("_bu", F.when(F.count("_t").over(user) > 0, F.array(*effects)))
    return found.where("_given").select(*rows.columns, "_bu")


def _third_sums(rated: DataFrame, lambdas: Sequence[float], user_key: str, third_key: str) -> DataFrame:
    """For each third key, n, t and per penalty the sum c_k of the movie and user effects of its rows."""
    of_user = _user_effects(lambdas, lambda value: F.sum(value).over(Window.partitionBy(user_key)))
    rows = rated.sortWithinPartitions(user_key).select("*", *[b.alias(f"_b{k}") for k, b in enumerate(of_user)])
    explained = [
        F.sum(F.col("_sm") / (F.col("_nm") + _lam(x)) + F.col(f"_b{k}")).alias(f"c_{k}") for k, x in enumerate(lambdas)
    ]
    return rows.groupBy(third_key).agg(F.count("*").alias("n"), F.sum("_t").alias("t"), *explained)


def fit_effects(
    train: DataFrame,
    lambdas: Sequence[float] = (0.0,),
    third_key: str = "age",
    rating: str = "rating",
    user_key: str = "user_id",
    movie_key: str = "movie_id",
    materialize: Callable[[str, DataFrame], DataFrame] | None = None,
) -> EffectModel:
    """Fit mu, movie, user and third-key effects for every penalty in ``lambdas``.

    ``train`` must not contain NULL ratings. mu is computed first and used as
    a literal; everything else is lazy unless ``materialize`` is given: it
    receives each table by name ('movie_sums', 'third' and, for a single penalty, 'user') and
    returns the table to continue from, typically a written copy, so that no
    later step recomputes an earlier one.
    """
    keep = materialize or (lambda name, df: df)
    lambdas = [float(x) for x in lambdas]
    if len(lambdas) > MAX_LAMBDAS_PER_PASS:
        names = {"third_key": third_key, "rating": rating, "user_key": user_key, "movie_key": movie_key}
        return _fit_in_passes(train, lambdas, keep, names)
    # Rating sums per movie come first; mu follows from that small table, not another scan.
    sums = keep("movie_sums", train.groupBy(movie_key).agg(F.count("*").alias("n"), F.sum(rating).alias("sum_r")))
    stats = sums.agg(F.try_divide(F.sum("sum_r"), F.sum("n")).alias("mu"), F.sum("n").alias("n")).first()
    mu, n_train = stats["mu"], stats["n"] or 0
    movie = movie_from_sums(sums, mu, movie_key)
    rated = rated_rows(train, movie, mu, n_train, third_key, rating, user_key, movie_key)
    user = user_table(rated, lambdas, user_key)
    if len(lambdas) == 1:
        user, rows = keep("user", user), None
    else:
        rows = rated
    third_effects = [(F.col("t") - F.col(f"c_{k}")) / (F.col("n") + _lam(x)) for k, x in enumerate(lambdas)]
    third = keep("third", _third_sums(rated, lambdas, user_key, third_key).select(third_key, "n", F.array(*third_effects).alias("effect")))
    return EffectModel(lambdas, mu, n_train, movie, user, third, third_key, movie_key, user_key, rows)


def _fit_in_passes(
    train: DataFrame, lambdas: list[float], keep: Callable[[str, DataFrame], DataFrame], names: dict[str, str]
) -> EffectModel:
    """A long grid, fitted some penalties at a time; the effects of all passes are then put side by side."""
    parts = []
    for i in range(0, len(lambdas), MAX_LAMBDAS_PER_PASS):
        def keep_pass(part: str, df: DataFrame, i: int = i) -> DataFrame:
            return keep(part if part == "movie_sums" else f"{part}_from_{i}", df)

        parts.append(fit_effects(train, lambdas[i : i + MAX_LAMBDAS_PER_PASS], materialize=keep_pass, **names))

    def together(tables: list[DataFrame], key: str) -> DataFrame:
        out = tables[0]
        for table in tables[1:]:
            more = table.select(key, F.col("effect").alias("_more"))
            out = null_safe_join(out, more, [key], "inner").select(key, "n", F.concat("effect", "_more").alias("effect"))
        return out

    first = parts[0]
    first.lambdas = lambdas
    first.user = keep("user", together([p.user for p in parts], names["user_key"]))
    first.third = keep("third", together([p.third for p in parts], names["third_key"]))
    return first


def effects_long(model: EffectModel, k: int | None = None) -> DataFrame:
    """The model as one long table: lambda, factor, key, effect, n.

    One ('mean', NULL) row holds mu and the training row count. With ``k``
    only that penalty's rows are returned.
    """
    spark = model.movie.sparkSession
    ks = range(len(model.lambdas)) if k is None else [k]
    idx = F.array(*[F.lit(i) for i in ks])
    lam_arr = F.array(*[F.lit(float(x)) for x in model.lambdas])

    def long_form(df: DataFrame, factor: str, key: str, effect: Column) -> DataFrame:
        return df.select(
            F.explode(idx).alias("_k"), F.col(key).cast("bigint").alias("key"), effect.alias("_e"), "n"
        ).select(
            F.element_at(lam_arr, F.col("_k") + 1).alias("lambda"),
            F.lit(factor).alias("factor"),
            "key",
            F.element_at(F.col("_e"), F.col("_k") + 1).alias("effect"),
            F.col("n").cast("bigint").alias("n"),
        )

    mean = spark.range(1).select(
        F.explode(F.array(*[F.lit(float(model.lambdas[i])) for i in ks])).alias("lambda"),
        F.lit("mean").alias("factor"),
        F.lit(None).cast("bigint").alias("key"),
        F.lit(model.mu).cast("double").alias("effect"),
        F.lit(model.n_train).cast("bigint").alias("n"),
    )
    movie = long_form(model.movie_table(), "movie", model.movie_key, F.col("effect"))
    user = long_form(model.user, "user", model.user_key, F.col("effect"))
    third = long_form(model.third, model.third_key if model.third_key != "year_rated" else "year", model.third_key, F.col("effect"))
    return mean.unionByName(movie).unionByName(user).unionByName(third)


def single_effect_table(model: EffectModel, factor: str, k: int = 0) -> DataFrame:
    """One factor's table at penalty index k: <key>, effect, n."""
    if factor == "movie":
        t, key = model.movie_table(), model.movie_key
    elif factor == "user":
        t, key = model.user, model.user_key
    else:
        t, key = model.third, model.third_key
    return t.select(key, F.col("effect")[k].alias("effect"), F.col("n").cast("bigint").alias("n"))
