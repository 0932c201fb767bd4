"""Histogram tables: the counts behind a chart, including empty bins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.functions.bins import bin_index, bin_index_value, bin_width

HISTOGRAM_SCHEMA = "bin BIGINT, center DOUBLE, lower DOUBLE, upper DOUBLE, count BIGINT"


def equal_width_histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    """bin, center, lower, upper, count for the non-NULL values of ``column``.

    Min and max are computed first (one small aggregate); the counts are a
    grouped aggregate over the values, then joined to every bin index from
    the bin of min to the bin of max so empty bins appear with count 0.
    When all values are equal, one bin 0 centred on the value holds them all.
    """
    spark = values.sparkSession
    x = F.col(column).cast("double")
    v = values.select(x.alias("x")).where(F.col("x").isNotNull() & ~F.isnan("x"))
    stats = v.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    lo, hi = stats["lo"], stats["hi"]
    if lo is None:
        return spark.createDataFrame([], HISTOGRAM_SCHEMA)
    w = bin_width(lo, hi, bins)
    if w == 0:
        return v.agg(
            F.lit(0).cast("bigint").alias("bin"),
            F.lit(lo).alias("center"),
            F.lit(lo).alias("lower"),
            F.lit(lo).alias("upper"),
            F.count("*").alias("count"),
        )
    counts = v.groupBy(bin_index(F.col("x"), w).alias("bin")).agg(F.count("*").alias("count"))
    k_lo, k_hi = bin_index_value(lo, w), bin_index_value(hi, w)
    all_bins = spark.range(k_lo, k_hi + 1).select(F.col("id").alias("bin"))
    wl = F.lit(w)
    return all_bins.join(counts, "bin", "left").select(
        "bin",
        (F.col("bin") * wl).alias("center"),
        ((F.col("bin") - F.lit(0.5)) * wl).alias("lower"),
        ((F.col("bin") + F.lit(0.5)) * wl).alias("upper"),
        F.coalesce("count", F.lit(0)).cast("bigint").alias("count"),
    )


def log10_histogram(values: DataFrame, column: str, bins: int) -> DataFrame:
    """Histogram of log10 of a positive column; bins and edges are on the log scale."""
    return equal_width_histogram(values.select(F.log10(F.col(column).cast("double")).alias("_log")), "_log", bins)
