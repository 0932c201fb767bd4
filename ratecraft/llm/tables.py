"""Steps shared by the text operators: written intermediate tables and connected components."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.session import work_root


FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a new table in the cluster's shared work folder and read it back.

    This cuts lineage: an executor lost later costs a reread, not a recomputation. So Spark may delete what
    it shuffled for the table as soon as that is written, and the next step has the disk to itself.
    """
    spark = df.sparkSession
    path = f"{work_root(spark)}/text-{uuid.uuid4().hex}/{name}"
    before = spark.conf.get(FREE_SHUFFLES)
    spark.conf.set(FREE_SHUFFLES, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(FREE_SHUFFLES, before)
    return spark.read.schema(df.schema).parquet(path)


def _own_names(docs: DataFrame) -> list[str]:
    return [c if c in ("doc_id", "text") else f"column_{i}" for i, c in enumerate(docs.columns)]


def numbered(docs: DataFrame) -> DataFrame:
    """``docs`` with a unique number ``_row`` for each row, which tells rows apart whose doc_id repeats.

    The numbers are written before use, as they could change when a lost task runs again. Columns but
    doc_id and text get names of their own, so that none clashes with what an operator adds.
    """
    return written(docs.toDF(*_own_names(docs)).withColumn("_row", F.monotonically_increasing_id()), "rows")


def unnumbered(rows: DataFrame, docs: DataFrame) -> DataFrame:
    """Rows of ``numbered(docs)`` with the columns of ``docs`` again."""
    return rows.select(*_own_names(docs)).toDF(*docs.columns)


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): for every node on a link (a, b), the smallest node it can reach.

    Alternates two star operations until no link changes: each node's larger neighbours, then its
    smaller ones, are linked to its smallest neighbour. Links never grow in number, and a node with
    very many links is only ever aggregated or joined, never gathered into one task.
    """
    now = written(_distinct_links(links.select("a", "b")), "links")
    before = None
    while True:
        state = now.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state[0] == 0 or state == before:
            break
        before = state
        now = written(_small_star(_large_star(now)), "links")
    members = now.select(F.col("b").alias("node"), F.col("a").alias("component"))
    centres = now.select(F.col("a").alias("node"), F.col("a").alias("component")).distinct()
    return members.unionByName(centres)


def _distinct_links(links: DataFrame) -> DataFrame:
    """Links as (smaller, larger), once each."""
    return links.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return _distinct_links(both.join(least, "a").where("b > a").select(F.col("m").alias("a"), "b"))


def _small_star(links: DataFrame) -> DataFrame:
    least = links.groupBy("b").agg(F.min("a").alias("m"))
    moved = links.join(least, "b").select(F.col("m").alias("a"), F.col("a").alias("b"))
    return _distinct_links(moved.unionByName(least.select(F.col("m").alias("a"), "b")))
