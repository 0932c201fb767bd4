"""Seeded, exactly sized, rating-stratified holdouts and the three-way split.

A holdout of fraction p works per rating stratum (cut at the rating
quartiles): rows are ordered by the MD5 of 'seed:user_id:movie_id' and the
first ceil(n * p) rows of each stratum are held out. The result depends
only on row contents, never on partitioning or arrival order.

Ranking a whole stratum with one window would put a quarter of the data in
one task. Instead:

1. count rows per (stratum, hash bucket), where a bucket is a prefix of the
   hash, and find per stratum the single bucket where the quota runs out;
2. only the boundary bucket is ranked, after collapsing identical rows into
   (row, copies), so a hot group of copies is one entry, not one task's
   worth of rows; this ranking (about sqrt(n) entries) is cached because
   several steps read it;
3. the ranking gives the hash at which the quota runs out, and one pass over
   the rows compares theirs with it;
4. if the quota ends between rows with the same hash, those are looked up in
   the ranking. If it ends inside a group of copies, the held and kept ones are
   regenerated with ``spark.range``, which spreads them over many tasks.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.operators.effects import placed_by_user
from ratecraft.operators.joins import null_safe_join
from ratecraft.operators.quantiles import exact_quantiles

QUARTILES = [0.25, 0.5, 0.75]
MIN_BUCKET_BITS, MAX_BUCKET_BITS = 4, 28
ORDER_TIEBREAK = ["user_id", "movie_id", "rating", "year_rated"]


def exact_fraction(p: float | str | Fraction) -> Fraction:
    """p as an exact decimal: 0.1 means 1/10, not the nearest double."""
    return p if isinstance(p, Fraction) else Fraction(str(p))


def quota(n: Column, p: Fraction) -> Column:
    """ceil(n * p) in exact integer arithmetic."""
    scaled = n.cast("bigint") * F.lit(p.numerator) + F.lit(p.denominator - 1)
    return F.floor(scaled / F.lit(p.denominator)).cast("bigint") if p.denominator == 1 else (
        (scaled - F.pmod(scaled, F.lit(p.denominator))) / F.lit(p.denominator)
    ).cast("bigint")


def bucket_bits_for(n_rows: int) -> int:
    """Hash-prefix bits that balance the two small tables of the holdout.

    With B buckets per stratum the bucket-count table has about 4B rows and a
    boundary bucket about n / (4B) rows; B near sqrt(n / 4) keeps both near
    sqrt(n), e.g. about 500,000 rows each for a trillion ratings.
    """
    target = math.sqrt(max(n_rows, 1) / 4.0)
    bits = math.ceil(math.log2(max(target, 1.0)))
    bits = (bits + 3) // 4 * 4
    return min(max(bits, MIN_BUCKET_BITS), MAX_BUCKET_BITS)


@dataclass(frozen=True)
class StrataCuts:
    """Minimum and linearly interpolated quartiles of a frame's ratings, and its size."""

    q0: float | None
    q1: float | None
    q2: float | None
    q3: float | None
    n: int = 0

    def stratum(self, rating: Column) -> Column:
        """Number of k in 1..3 with rating > qk and qk > q(k-1)."""
        cuts = [self.q0, self.q1, self.q2, self.q3]
        expr = F.lit(0)
        for k in range(1, 4):
            if cuts[k] is None or cuts[k - 1] is None or not cuts[k] > cuts[k - 1]:
                continue
            expr = expr + F.when(rating > F.lit(cuts[k]), 1).otherwise(0)
        return expr.cast("int")


def strata_cuts(frame: DataFrame, rating: str = "rating") -> StrataCuts:
    """Exact quartiles, in bounded memory also for targets with a different value on every row."""
    lowest, quartiles, n = exact_quantiles(frame, rating, QUARTILES)
    return StrataCuts(lowest, *quartiles, n=n)


def order_hash(seed: int) -> Column:
    """Lowercase hex MD5 of 'seed:user_id:movie_id', NULL parts omitted."""
    parts = F.concat_ws(":", F.lit(str(seed)), F.col("user_id").cast("string"), F.col("movie_id").cast("string"))
    return F.md5(parts)


def stratified_holdout(
    frame: DataFrame,
    seed: int = 1,
    p: float | str | Fraction = 0.1,
    cuts: StrataCuts | None = None,
    bucket_bits: int | None = None,
) -> DataFrame:
    """Frame rows with ``stratum`` and ``held_out``; exactly ceil(n * p) held out per stratum.

    ``frame`` must not contain NULL ratings. A few small results (quartiles,
    at most four boundary buckets and four boundary rows) are collected to
    the driver; everything proportional to the data stays distributed.
    """
    spark = frame.sparkSession
    p = exact_fraction(p)
    columns = frame.columns
    cuts = cuts or strata_cuts(frame)
    bits = bucket_bits or bucket_bits_for(cuts.n)
    hex_digits = max(1, bits // 4)
    keyed = frame.select(
        *columns,
        cuts.stratum(F.col("rating")).alias("stratum"),
        order_hash(seed).alias("_h"),
    ).withColumn("_bucket", F.substring("_h", 1, hex_digits))

    # 1. Per stratum, the bucket in which the quota runs out and how much is left there.
    per_bucket = keyed.groupBy("stratum", "_bucket").agg(F.count("*").alias("cnt"))
    by_stratum = Window.partitionBy("stratum")
    running = Window.partitionBy("stratum").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, 0)
    boundary_rows = (
        per_bucket.withColumn("n", F.sum("cnt").over(by_stratum))
        .withColumn("upto", F.sum("cnt").over(running))
        .withColumn("need", quota(F.col("n"), p) - (F.col("upto") - F.col("cnt")))
        .where((F.col("need") > 0) & (F.col("need") <= F.col("cnt")))
        .select("stratum", "_bucket", "need")
        .collect()
    )
    boundary = {r["stratum"]: (r["_bucket"], r["need"]) for r in boundary_rows}

    out_cols = [*columns, "stratum"]
    if not boundary:
        return keyed.select(*out_cols, F.lit(False).alias("held_out"))

    def by_stratum_value(values: dict[int, str]) -> Column:
        """A literal for each stratum, so that the hash is referenced once."""
        return F.element_at(F.create_map(*[F.lit(x) for item in values.items() for x in item]), F.col("stratum"))

    in_boundary = F.coalesce(F.col("_bucket") == by_stratum_value({s: b for s, (b, _) in boundary.items()}), F.lit(False))

    # 2. Boundary buckets: identical rows collapse into one entry with a copy count.
    group_cols = ["stratum", "_h", *columns]
    order = [F.col("_h"), *[F.col(c).asc_nulls_first() for c in ORDER_TIEBREAK if c in columns]]
    order += [F.col(c).asc_nulls_first() for c in columns if c not in ORDER_TIEBREAK]
    need = F.lit(None).cast("bigint")
    for s, (_, n_need) in boundary.items():
        need = F.when(F.col("stratum") == F.lit(s), F.lit(n_need)).otherwise(need)
    ranked = (
        keyed.where(in_boundary)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("_copies"))
        .withColumn("_upto", F.sum("_copies").over(Window.partitionBy("stratum").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("_held", F.least(F.greatest(need - (F.col("_upto") - F.col("_copies")), F.lit(0)), F.col("_copies")))
        .cache()
    )
    # 3. All rows with a smaller hash than the first entry that isn't held are held, and none with a larger one.
    ends = ranked.groupBy("stratum").agg(
        F.min(F.when(F.col("_held") < F.col("_copies"), F.col("_h"))).alias("first_kept"),
        F.max(F.when(F.col("_held") > 0, F.col("_h"))).alias("last_held"),
    ).collect()
    past_bucket = "g"  # sorts after every hex digit
    first_kept = {r["stratum"]: r["first_kept"] or boundary[r["stratum"]][0] + past_bucket for r in ends}
    held = F.coalesce(F.col("_h") < by_stratum_value(first_kept), F.lit(False)).alias("held_out")
    shared = {r["stratum"]: r["first_kept"] for r in ends if r["first_kept"] == r["last_held"]}
    if not shared:
        return keyed.select(*out_cols, held)

    # 4. The quota ends between rows of one user and movie, which have the same hash: they are looked up.
    at_end = F.coalesce(F.col("_h") == by_stratum_value(shared), F.lit(False))
    ranked = ranked.where(at_end)
    whole = ranked.where((F.col("_held") == 0) | (F.col("_held") == F.col("_copies")))
    looked_up = null_safe_join(
        keyed.where(at_end).select(*group_cols),
        whole.select(*group_cols, (F.col("_held") > 0).alias("held_out")),
        group_cols,
        "inner",
    ).select(*out_cols, "held_out")
    result = keyed.where(~at_end).select(*out_cols, held).unionByName(looked_up)

    # At most one group of copies per stratum is split between held and kept ones.
    schema = keyed.select(*out_cols).schema
    for row in ranked.where((F.col("_held") > 0) & (F.col("_held") < F.col("_copies"))).collect():
        literal = [F.lit(row[c]).cast(schema[c].dataType).alias(c) for c in out_cols]
        held_n, copies = row["_held"], row["_copies"]
        copies_df = spark.range(copies).select(*literal, (F.col("id") < F.lit(held_n)).alias("held_out"))
        result = result.unionByName(copies_df)
    return result


def known_keys(rows: DataFrame, key: str) -> DataFrame:
    """Each value of ``key`` once, with ``_known_<key>`` true.

    Rows are dealt by user before equal users are dropped. The tasks that read rows would otherwise hold
    up to as many users as they read ratings.
    """
    values = rows.select(key)
    if key == "user_id":
        values = placed_by_user(values, key, values.count())
    return values.distinct().withColumn(f"_known_{key}", F.lit(True))


def cold_start_repair(holdout: DataFrame, keys: tuple[str, ...] = ("user_id", "movie_id")) -> DataFrame:
    """Return held-out rows with a key unseen among the kept rows; one pass, NULL matches NULL.

    Adds ``repaired``; ``held_out`` becomes the flag after repair. Known keys
    are distinct values of the kept rows, aggregated before the join so a hot
    user or movie adds one row to the lookup, not millions.
    """
    kept = holdout.where(~F.col("held_out"))
    held = holdout.where(F.col("held_out"))
    unseen = F.lit(False)
    for k in keys:
        held = null_safe_join(held, known_keys(kept, k), [k], "left")
        unseen = unseen | F.col(f"_known_{k}").isNull()
    held = held.select(
        *[c for c in holdout.columns if c != "held_out"],
        (~unseen).alias("held_out"),
        unseen.alias("repaired"),
    )
    kept = kept.withColumn("repaired", F.lit(False))
    return kept.unionByName(held)
