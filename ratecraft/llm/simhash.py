"""Near duplicates by SimHash fingerprints, with candidates pruned by pigeonring chains.

Two fingerprints within ``d`` bits are cut into ``d + 1`` segments on a ring. By the pigeonring
principle some segment starts a chain in which the first ``l`` segments differ in at most
``l * d / (d + 1)`` bits together, for every ``l``. So the first segment of the chain is equal and
the second differs in one bit at most. Those two form the join key, and the remaining lengths of
the chain are checked before the full distance.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.tables import connected_components, numbered, unnumbered, written

BITS = 64


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of the word shingles of a text; 0 for a text without words."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z change case, only ASCII space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    stops = ends[shingle_words - 1 :].tolist() or [len(joined)]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts, stops)], np.uint64)
    counts = np.zeros(BITS, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """(doc_id, fp): the fingerprint of each row's whole text as a signed 64-bit number."""

    @F.pandas_udf("bigint")
    def fp(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series(np.array([fingerprint(t, shingle_words) for t in batch], np.uint64).view(np.int64))

    return docs.select("doc_id", fp("text").alias("fp"))


def _segments(max_distance: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of ``max_distance + 1`` segments of nearly equal width."""
    edges = [BITS * i // (max_distance + 1) for i in range(max_distance + 2)]
    return [(a, b - a) for a, b in zip(edges, edges[1:])]


def _bits(value: Column, segment: tuple[int, int]) -> Column:
    low, width = segment
    return F.shiftrightunsigned(value, low).bitwiseAND(F.lit((1 << width) - 1).cast("bigint"))


def close_pairs(values: DataFrame, max_distance: int) -> DataFrame:
    """(a, b): all pairs a < b of the distinct 64-bit numbers ``fp`` with 1 to ``max_distance`` differing bits.

    A pair may be found from several segments and is then returned more than once.
    """
    if not 1 <= max_distance < 32:
        raise ValueError("max_distance must lie between 1 and 31")
    ring = _segments(max_distance)
    exact, near = [], []
    for i, first in enumerate(ring):
        second = ring[(i + 1) % len(ring)]
        key = F.shiftleft(_bits(F.col("fp"), first), second[1]).bitwiseOR(_bits(F.col("fp"), second))
        exact.append(F.struct(F.lit(i).alias("i"), key.alias("key")))
        near += [F.struct(F.lit(i).alias("i"), key.bitwiseXOR(F.lit(m).cast("bigint")).alias("key")) for m in [0, *(1 << j for j in range(second[1]))]]
    one = values.select(F.col("fp").alias("a"), F.explode(F.array(*exact)).alias("x")).select("a", "x.*")
    other = values.select(F.col("fp").alias("b"), F.explode(F.array(*near)).alias("x")).select("b", "x.*")
    differing = F.col("a").bitwiseXOR(F.col("b"))
    within = F.bit_count(differing) <= max_distance
    chains = F.lit(False)
    for i in range(len(ring)):
        chain, total = F.col("i") == i, F.lit(0)
        for length in range(1, len(ring)):
            total = total + F.bit_count(_bits(differing, ring[(i + length - 1) % len(ring)]))
            if length > 2:
                chain = chain & (total <= length * max_distance // len(ring))
        chains = chains | chain
    # Each number has many keys, which Spark's size estimate leaves out: it would send them all through the driver.
    return one.hint("merge").join(other, ["i", "key"]).where((F.col("a") < F.col("b")) & chains & within).select("a", "b")


def near_copies(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """For each row of ``docs`` (doc_id, text), its fingerprint and the group it is linked to.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest doc_id that can be
    reached through fingerprints at most ``max_distance`` bits apart. A null text counts as empty;
    texts without words have fingerprint zero and link like any other. Equal fingerprints are
    compared once, however many documents share them. A null doc_id is ignored when the smallest
    one is chosen.
    """
    rows = written(fingerprints(docs, shingle_words), "fingerprints")
    values = rows.groupBy("fp").agg(F.min("doc_id").alias("first"))
    values = written(values, "values")
    reached = written(connected_components(close_pairs(values.select("fp"), max_distance)), "reached")
    linked = values.join(reached.withColumnRenamed("node", "fp"), "fp", "left").withColumn("component", F.coalesce("component", "fp"))
    smallest = linked.groupBy("component").agg(F.min("first").alias("component_id"))
    groups = linked.select("fp", "component").join(smallest, "component").select("fp", "component_id")
    return rows.join(groups, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )


def without_near_copies(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one row of each group of near copies, one with the smallest doc_id.

    Rows are told apart by number, so other texts with the doc_id of a dropped row stay. A row without
    an id stays only if no row of its group has one.
    """
    rows = numbered(docs)
    found = near_copies(rows.select(F.col("_row").alias("doc_id"), "text"), shingle_words, max_distance)
    found = found.select(F.col("doc_id").alias("_row"), F.col("component_id").alias("_group")).join(rows.select("_row", "doc_id"), "_row")
    found = written(found, "groups")
    place = F.struct(F.col("doc_id").isNull().alias("without"), "doc_id", "_row")
    kept = found.groupBy("_group").agg(F.min(place).alias("kept")).select("kept._row")
    return unnumbered(rows.join(kept, "_row", "left_semi"), docs)
