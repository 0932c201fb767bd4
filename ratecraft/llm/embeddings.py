"""Near duplicates among embeddings, by hashing Euclidean distance with p-stable projections.

Normalised vectors are close in Euclidean distance when their cosine is high. A table projects them on
a few random directions, shifts and cuts each projection into equal steps, and puts vectors with the
same steps into one bucket. Several tables make a miss unlikely; an exact cosine decides every pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.tables import connected_components, written

BLOCK = 128
FOUND = "vec bigint, n bigint, other bigint"


def unit_vectors(vectors: pd.Series) -> np.ndarray:
    """Rows scaled to length one in double precision."""
    x = np.array(vectors.tolist(), float)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def buckets(x: np.ndarray, tables: int, projections: int, step: float, seed: int) -> np.ndarray:
    """(rows x tables) bucket numbers."""
    random = np.random.default_rng(seed)
    directions = random.standard_normal((x.shape[1], tables * projections))
    shifts = random.uniform(0, step, tables * projections)
    steps = np.floor((x @ directions + shifts) / step).astype(np.int64).reshape(len(x), tables, projections)
    mixed = np.zeros(steps.shape[:2], np.uint64)
    for i in range(projections):
        mixed = (mixed ^ steps[:, :, i].view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return mixed.view(np.int64)


def spanning_links(near: np.ndarray) -> Iterator[tuple[int, int]]:
    """Few links with the same connected parts as a symmetric matrix of links."""
    part = np.arange(len(near))
    while True:
        least = np.minimum(part, np.where(near, part, len(near)).min(1))
        if (least == part).all():
            break
        part = least
    return ((i, p) for i, p in enumerate(part.tolist()) if i != p)


def vector_links(
    vectors: DataFrame, min_cosine: float = 0.98, tables: int = 24, projections: int = 8, step: float = 0.9, seed: int = 7
) -> DataFrame:
    """For each row of ``vectors`` (vec_id, embedding, label), its links to others with the same label.

    Two vectors are linked if they share a bucket and their cosine is at least ``min_cosine``. With the
    default tables, 98 % or more of the pairs at a cosine of 0.98 are found, and nearly all above.
    Returns vec_id, n_links (other rows linked directly), component_id (the smallest vec_id that links
    reach, its own included) and kept (whether that is its own). A null label or vec_id, and a vector that is
    null, zero or has null or non-finite components, link with nothing, and vectors of different
    lengths don't link with each other. Equal vectors are linked and are compared with others once.
    """
    value = F.col("embedding").cast("array<double>")
    sound = F.coalesce(
        F.col("label").isNotNull()
        & F.col("vec_id").isNotNull()
        & F.forall(value, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)) & ~F.isnan(v))
        & F.exists(value, lambda v: v != 0),
        F.lit(False),
    )
    rows = vectors.select("vec_id", "label", F.when(sound, F.col("embedding")).alias("embedding"))
    groups = written(
        rows.where("embedding is not null").groupBy("label", "embedding").agg(F.min("vec_id").alias("vec"), F.count("*").alias("copies")),
        "distinct_vectors",
    )

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["embedding"].str.len()):
                out = same[["label", "vec", "copies", "embedding"]].copy()
                out["buckets"] = list(buckets(unit_vectors(same["embedding"]), tables, projections, step, seed))
                yield out

    hashed = written(
        groups.mapInPandas(placed, "label int, vec bigint, copies bigint, embedding array<float>, buckets array<bigint>"), "hashed_vectors"
    )
    each = hashed.select("label", F.size("embedding").alias("width"), "vec", F.posexplode("buckets").alias("place", "bucket"))
    keys = ["label", "width", "place", "bucket"]
    # Large buckets are cut into blocks, and every pair of blocks is a group of its own.
    shared = each.groupBy(*keys).agg(F.count("*").alias("n")).where("n > 1").withColumn("blocks", F.ceil(F.col("n") / BLOCK))
    block = F.pmod(F.xxhash64("vec"), F.col("blocks"))
    pairs = (
        each.join(shared, keys)
        .withColumn("block", block)
        .withColumn("other", F.explode(F.expr("sequence(0L, blocks - 1)")))
        .select(*keys, "vec", "block", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"))
        .join(hashed.select("vec", "copies", "embedding", "buckets"), "vec")
    )

    def compared(group: pd.DataFrame) -> pd.DataFrame:
        x, marks, place = unit_vectors(group["embedding"]), np.stack(group["buckets"]), int(group["place"].iloc[0])
        near = x @ x.T >= min_cosine
        for earlier in range(place):  # a pair counts in the first table that it shares
            near &= marks[:, earlier][:, None] != marks[:, earlier][None, :]
        if group["i"].iloc[0] != group["j"].iloc[0]:  # pairs within a block have their own group
            near &= group["block"].to_numpy()[:, None] != group["block"].to_numpy()[None, :]
        np.fill_diagonal(near, False)
        ids, n = group["vec"].to_numpy(), near @ group["copies"].to_numpy()
        links = dict(spanning_links(near))
        return pd.DataFrame({"vec": ids, "n": n, "other": [ids[links.get(i, i)] for i in range(len(ids))]})[n > 0]

    found = written(pairs.groupBy(*keys, "i", "j").applyInPandas(compared, FOUND), "vector_links")
    counts = found.groupBy("vec").agg(F.sum("n").alias("n"))
    parts = connected_components(found.select(F.col("vec").alias("a"), F.col("other").alias("b"))).withColumnRenamed("node", "vec")
    linked = groups.join(counts, "vec", "left").join(parts, "vec", "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "vec").alias("component_id")
    )
    return rows.join(linked, ["label", "embedding"], "left").select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"),
        F.coalesce(F.col("component_id") == F.col("vec_id"), F.lit(True)).alias("kept"),
    )
