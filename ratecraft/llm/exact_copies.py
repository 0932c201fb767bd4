"""Exact duplicates by radix partitioning on the bytes of the text.

Texts are split into groups by their first bytes; groups of more than one text are split again by
the bytes that follow, until a group holds one text or its texts have ended. Members of an ended
group are equal byte for byte, so no digest decides equality. Each round reads a longer stretch
than the one before, so a copy of any length is settled in a few rounds.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.tables import numbered, unnumbered, written

#: The same result from grouping by whole texts.
EXACT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def exact_copies(docs: DataFrame, first_bytes: int = 256, growth: int = 16) -> DataFrame:
    """For each row of ``docs`` (doc_id, text), the row that stays of all rows with an equal text.

    Returns doc_id, keep_id (the largest doc_id of the group), group_size, kept and text_sha256.
    A null text equals an empty one. Rows that repeat a doc_id count one by one, and all rows with
    the largest id are kept. A null doc_id is smaller than any other; in a group without any id,
    keep_id is null and every row is kept.
    """
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    rest = docs.select("doc_id", F.lit(0).cast("bigint").alias("grp"), text.alias("rest"), F.sha2(text, 256).alias("sha"))
    settled, width = [], first_bytes
    while True:
        split = rest.select(
            "doc_id", "sha", "grp",
            F.substring("rest", 1, width).alias("head"),
            (F.length("rest") <= width).alias("ended"),
            F.expr(f"substring(rest, {width + 1})").alias("tail"),
        )
        keys = ["grp", "head", "ended"]
        groups = split.groupBy(*keys).agg(F.count("*").alias("n"), F.max("doc_id").alias("last")).where("n > 1")
        # Group numbers must not change when a lost task runs again, so they are written before use.
        groups = written(groups.withColumn("next", F.monotonically_increasing_id()), "groups")
        found = split.join(groups, keys, "left").select(
            "doc_id", "sha",
            F.when(F.col("n").isNull(), F.col("doc_id")).otherwise(F.col("last")).alias("keep_id"),
            F.coalesce("n", F.lit(1)).cast("bigint").alias("n"),
            (F.col("n").isNotNull() & ~F.col("ended")).alias("open"),
            F.when(~F.col("ended"), F.col("next")).alias("grp"),
            F.when(F.col("n").isNotNull(), F.col("tail")).alias("rest"),
        )
        found = written(found, "radix")
        settled.append(found.where("not open"))
        rest = found.where("open").select("doc_id", "grp", "rest", "sha")
        if rest.isEmpty():
            break
        width *= growth
    return reduce(DataFrame.unionByName, settled).select(
        "doc_id",
        "keep_id",
        F.col("n").alias("group_size"),
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.col("sha").alias("text_sha256"),
    )


def without_exact_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of all with an equal text, one with the largest doc_id.

    Rows are told apart by number, so a row that was delivered twice stays once, and other texts with
    the same doc_id stay.
    """
    rows = numbered(docs)
    copies = exact_copies(rows.select(F.col("_row").alias("doc_id"), "text")).where("group_size > 1")
    copies = copies.select(F.col("doc_id").alias("_row"), F.col("keep_id").alias("_group")).join(rows.select("_row", "doc_id"), "_row")
    copies = written(copies, "copies")
    kept = copies.groupBy("_group").agg(F.max(F.struct("doc_id", "_row")).alias("kept")).select("kept._row")
    dropped = copies.select("_row").join(kept, "_row", "left_anti")
    return unnumbered(rows.join(dropped, "_row", "left_anti"), docs)
