"""Repeated passages, found by content-defined chunking with a gear rolling hash.

The hash of the last bytes decides where a text is cut, so an insertion moves the cuts near it and
no others, and a passage gets the same chunks wherever it stands. Single chunks are short and common,
so stretches of neighbouring chunks that reach the minimum length are compared, by digest.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.llm.tables import numbered, unnumbered, written

#: One pseudo-random 16-bit number for each byte value.
GEAR = np.array([xxhash.xxh32_intdigest(bytes([b]), 0) & 0xFFFF for b in range(256)], np.uint16)
WINDOW = 16
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
#: First two bytes of the UTF-8 characters of scripts written without spaces: Thai and Lao, Burmese,
#: Khmer, and Chinese and Japanese with their rare characters.
UNSPACED = np.zeros(1 << 16, bool)
for low, high in ((0xE0B8, 0xE0BB), (0xE180, 0xE181), (0xE19E, 0xE19F), (0xE380, 0xE3BF), (0xE480, 0xE9BF), (0xEFA4, 0xEFAB), (0xF0A0, 0xF0BF)):
    UNSPACED[low : high + 1] = True
STRETCHES_AT_ONCE = 50_000  # handed to Spark together, which bounds memory
#: Two 32-bit numbers share a column, the one that varies less in its upper half, and columns that stay the
#: same within a text come first. That makes the shuffle of all stretches a good deal smaller.
STRETCH_SCHEMA = "row bigint, doc_id bigint, start_size bigint, word_words bigint, digest bigint"


def gear_hash(data: np.ndarray) -> np.ndarray:
    """For each byte, the gear hash h = 2h + GEAR[byte] modulo 2**16, which covers the last 16 bytes."""
    h = GEAR[data]
    reach = 1
    while reach < WINDOW:  # the hash of 2k bytes from those of k bytes
        longer = h.copy()
        longer[reach:] += h[:-reach] << np.uint16(reach)
        h, reach = longer, 2 * reach
    return h


def unspaced(data: np.ndarray) -> np.ndarray:
    """For each byte, whether a character of a script written without spaces starts there."""
    pairs = data.astype(np.uint16) << np.uint16(8)
    pairs[:-1] |= data[1:]
    return UNSPACED[pairs]


def chunk_edges(data: np.ndarray, cut_one_in: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Edges of the chunks of a UTF-8 text, and for each the start and stop of the bytes that decide it.

    A cut may follow a space or stand before a character of a script written without spaces. It is
    made if the top of the hash there is zero. Of ``2 * cut_one_in`` such places in a row without a
    cut, the one with the smallest hash is cut, so no chunk is much longer than that.
    """
    places = np.flatnonzero(SPACE[data] | np.append(unspaced(data)[1:], False))
    hashes = gear_hash(data)[places]
    cut = hashes < 0x10000 // cut_one_in
    low, high = np.arange(len(places)), np.arange(len(places))  # the places that decide each cut
    most = 2 * cut_one_in
    if len(places) >= most:
        before = np.append(0, np.cumsum(cut))
        free = np.flatnonzero(before[most:] == before[:-most])
        smallest = np.lib.stride_tricks.sliding_window_view(hashes, most)[free].argmin(1)
        chosen, first = np.unique(free + smallest, return_index=True)
        cut[chosen] = True
        low[chosen] = free[np.append(first[1:], len(free))[: len(first)] - 1]
        high[chosen] = free[first] + most - 1
    cut &= places + 1 < len(data)
    edges, since, until = places[cut] + 1, np.maximum(places[low[cut]] + 1 - WINDOW, 0), places[high[cut]] + 1
    return tuple(np.concatenate([[0], x, [len(data)]]) for x in (edges, np.minimum(since, edges), until))


def shortest_stretches(before: np.ndarray, min_words: int) -> tuple[np.ndarray, np.ndarray]:
    """First chunk and end of the stretches of chunks that are compared.

    ``before`` counts the words before each chunk and, last, all words. From each chunk the shortest
    stretch of ``min_words`` words is taken, and the shortest one up to each end that none of those
    has. So any longer run of chunks is covered from its first chunk to its last.
    """
    n = len(before) - 1
    ends = np.searchsorted(before, before[:-1] + min_words)
    firsts = np.searchsorted(before, before[1:] - min_words, "right") - 1
    stops = np.arange(1, n + 1)
    forward = np.flatnonzero(ends <= n)
    more = (firsts >= 0) & (ends[firsts] != stops)
    return np.append(forward, firsts[more]), np.append(ends[forward], stops[more])


def stretches(rows: DataFrame, min_words: int, cut_one_in: int) -> DataFrame:
    """The stretches of every whole text of ``rows`` (row, doc_id, text).

    ``start_size`` holds a stretch's start and size in bytes of UTF-8, and ``word_words`` the number of words
    before it and in it.
    """
    names = [c.split()[0] for c in STRETCH_SCHEMA.split(", ")]

    def frame(found: list[tuple[np.ndarray, ...]]) -> pd.DataFrame:
        return pd.DataFrame(dict(zip(names, map(np.concatenate, zip(*found)))))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: list[tuple[np.ndarray, ...]] = []
        waiting = 0
        for batch in batches:
            for row, doc_id, text in zip(batch["row"], batch["doc_id"], batch["text"]):
                raw = text.encode()
                data = np.frombuffer(raw, np.uint8)
                edges, since, until = chunk_edges(data, cut_one_in)
                solid = ~SPACE[data]
                begins = (solid & np.append(True, ~solid[:-1])) | unspaced(data)
                before = np.append(0, np.cumsum(np.add.reduceat(begins, edges[:-1], dtype=np.int64)))
                first, end = shortest_stretches(before, min_words)
                if not len(first):
                    continue
                # The bytes that decide its edges belong to a stretch: who holds them all has the same edges.
                leads, stops = since[first], until[end]
                digests = (xxhash.xxh3_64_intdigest(raw[a:b]) for a, b in zip(leads.tolist(), stops.tolist()))
                begins = np.flatnonzero(begins)
                word = np.searchsorted(begins, leads)
                starts = np.minimum(np.append(begins, len(data))[word], edges[first])
                same = np.ones(len(first), np.int64)
                found.append((
                    same * row, same * doc_id, starts << 32 | stops - starts, word << 32 | np.searchsorted(begins, stops) - word,
                    np.fromiter(digests, np.uint64).view(np.int64),
                ))
                waiting += len(first)
                if waiting > STRETCHES_AT_ONCE:
                    yield frame(found)
                    found, waiting = [], 0
        if found:
            yield frame(found)

    return rows.where("doc_id is not null and length(text) > 0").select("row", "doc_id", "text").mapInPandas(cut, STRETCH_SCHEMA)


def _passages(rows: DataFrame, min_words: int, cut_one_in: int) -> DataFrame:
    """Passages of ``rows`` (row, doc_id, text) that an earlier row holds, in the order of doc_id and row."""
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    same = Window.partitionBy("digest").orderBy("doc_id", "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    again = (
        stretches(rows, min_words, cut_one_in)
        .withColumns({"first_row": F.first("row").over(same), "first_doc_id": F.first("doc_id").over(same)})
        .where("row <> first_row")
        .selectExpr(
            "row", "doc_id", "first_doc_id", "cast(start_size >> 32 as int) as start",
            "cast((start_size >> 32) + (start_size & 4294967295) as int) as stop",
            "word_words >> 32 as word", "(word_words >> 32) + (word_words & 4294967295) as last_word",
        )
    )
    in_text = Window.partitionBy("row", "first_doc_id").orderBy("start", "stop")
    so_far = F.max("stop").over(in_text.rowsBetween(Window.unboundedPreceding, -1))
    found = (
        again.withColumn("breaks", F.when(F.col("start") <= so_far, 0).otherwise(1))
        .withColumn("run", F.sum("breaks").over(in_text.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy("row", "doc_id", "first_doc_id", "run")
        .agg(
            F.min("start").alias("start"), F.max("stop").alias("stop"),
            (F.max("last_word") - F.min("word")).alias("words"),
        )
    )
    # A part of a passage may have one more holder by chance, with the same word before it.
    longest_first = Window.partitionBy("row").orderBy("start", F.desc("stop"), "first_doc_id").rowsBetween(Window.unboundedPreceding, -1)
    around = found.withColumn("around", F.max(F.struct("stop", "first_doc_id")).over(longest_first))
    inside = (F.col("around.stop") >= F.col("stop")) & (F.col("around.first_doc_id") < F.col("first_doc_id"))
    return around.where(~F.coalesce(inside, F.lit(False))).drop("around", "run")


def repeated_passages(docs: DataFrame, min_words: int = 20, cut_one_in: int = 4) -> DataFrame:
    """Passages of ``docs`` (doc_id, text) that a row with a smaller doc_id also holds.

    A passage counts where one other text holds at least ``min_words`` words of it in a row; in scripts
    written without spaces, such as Chinese, Japanese and Thai, each character counts as a word. The words
    before its first cut and after its last one are not seen as repeated, about ``2 * cut_one_in``
    together and seldom more than twice that, so ``min_words`` must lie that far below the length that
    shall be found. Returns one row for
    each passage: doc_id, start, stop (bytes of the UTF-8 text), words and first_doc_id, the smallest
    id of a row that holds it. Where the first holder changes, a new passage starts; the two overlap
    if both holders have the words between. What lies within a passage of a smaller first_doc_id is not
    returned again. A passage that repeats within one text only is left
    alone, and so are null and empty texts and rows without an id.
    """
    found = _passages(docs.select(F.col("doc_id").alias("row"), "doc_id", "text"), min_words, cut_one_in)
    return found.select("doc_id", "start", "stop", "words", "first_doc_id")


def without_repeated_passages(docs: DataFrame, min_words: int = 20, cut_one_in: int = 4) -> DataFrame:
    """``docs`` with the text of every repeated passage cut out, except where it first occurs.

    All rows and columns stay; a text may become empty. Rows are told apart by number: of those with
    the same doc_id, the one with the smallest number comes first, and each gets its own cuts.
    """
    rows = numbered(docs)
    earlier = Window.partitionBy("row").orderBy("start", "stop").rowsBetween(Window.unboundedPreceding, -1)
    spans = (
        _passages(rows.select(F.col("_row").alias("row"), "doc_id", "text"), min_words, cut_one_in)
        .withColumn("start", F.greatest("start", F.max("stop").over(earlier)))  # passages may overlap
        .where("start < stop")
        .groupBy(F.col("row").alias("_row"))
        .agg(F.sort_array(F.collect_list(F.struct("start", "stop"))).alias("_cuts"))
    )
    kept = F.expr(
        "array_join(transform(sequence(0, size(_cuts)), i -> decode(substring(cast(text as binary), "
        "if(i = 0, 0, _cuts[i - 1].stop) + 1, "
        "if(i = size(_cuts), length(cast(text as binary)), _cuts[i].start) - if(i = 0, 0, _cuts[i - 1].stop)), 'UTF-8')), '')"
    )
    # Written first, so that Spark knows their size: few enough are sent to the texts, not the texts to them.
    joined = rows.join(written(spans, "cuts"), "_row", "left")
    return unnumbered(joined.withColumn("text", F.when(F.col("_cuts").isNull(), F.col("text")).otherwise(kept)), docs)
