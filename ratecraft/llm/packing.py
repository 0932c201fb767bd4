"""Packing of token sequences for training, in classes of the capacity's reciprocals.

A sequence of ``capacity`` tokens holds one piece of the full length, two of half of it, four of a
quarter, and so on. Every document is cut into pieces of such lengths, longest first. The bins of a
class then take a fixed number of pieces, whichever worker made them, and fill without padding.
Numbering the pieces needs only how many each task has in each class.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratecraft.llm.tables import written

PIECES = "doc_id bigint, start bigint, length bigint, doc_tokens bigint, task int, place bigint, ids binary"
PIECES_AT_ONCE = 4000  # handed to Spark together, which bounds memory
#: str.split() also splits here, the tokenizer does not.
SEPARATORS = re.compile("[\x1c-\x1f]")


#: Stands between words that are encoded together; its token comes from no word without it.
MARK = "0"


class WordTokenizer:
    """A ``tokenizers`` file whose pre-tokenizer never joins words across white space.

    Each different word is encoded once and its ids are remembered, for about ``remember`` words.
    """

    def __init__(self, path: str, remember: int = 800_000):
        from tokenizers import Tokenizer

        self.tokenizer, self.known, self.remember = Tokenizer.from_file(path), {}, remember

    def _ids(self, text: str) -> np.ndarray:
        return np.array(self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, np.uint32)

    def _learn(self, words: set[str]) -> None:
        """Encode words as one text with marks between them, which costs half of encoding each."""
        together = [w for w in words if MARK not in w]
        ids, mark = self._ids(f" {MARK} ".join(together)), self._ids(MARK)
        ends = np.flatnonzero(ids == mark[0]) if len(mark) == 1 else []
        if len(ends) == len(together) - 1:
            raw, size = ids.tobytes(), ids.itemsize
            starts, stops = [0, *(size * (ends + 1)).tolist()], [*(size * ends).tolist(), len(raw)]
            self.known.update((w, raw[a:b]) for w, a, b in zip(together, starts, stops))
        for word in words.difference(self.known):
            self.known[word] = self._ids(word).tobytes()

    def encode(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text, as the tokenizer gives them for the whole text without special tokens."""
        for i in range(0, len(texts), 256):
            split = [None if SEPARATORS.search(t) else t.split() for t in texts[i : i + 256]]
            if len(self.known) > self.remember:
                self.known.clear()
            self._learn(set(chain.from_iterable(w for w in split if w)).difference(self.known))
            for text, words in zip(texts[i : i + 256], split):
                if words is None:
                    yield self._ids(text)
                else:
                    yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.uint32)


@lru_cache(maxsize=1)
def kept_tokenizer(path: str) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs, so that they share its words."""
    return WordTokenizer(path)


def piece_lengths(n_tokens: int, capacity: int) -> list[int]:
    """Full sequences, then the powers of two that make up the rest, in falling order."""
    full, rest = divmod(n_tokens, capacity)
    return [capacity] * full + [1 << b for b in reversed(range(capacity.bit_length())) if rest >> b & 1]


def pack(docs: DataFrame, tokenizer_file: str, end_id: int = 2, capacity: int = 4096) -> DataFrame:
    """Pack the tokens of ``docs`` (doc_id, text), each document ended by ``end_id``, into sequences.

    Returns one row for each piece: doc_id, start (tokens of its document before it), length,
    doc_tokens, sequence_id, offset, and its ids as little-endian 32-bit numbers. ``capacity`` must be a power of two. All sequences are full but
    those made of the last tokens, fewer than ``capacity`` in all, whose lengths are powers of two;
    so nothing is padded. A null or empty text is the end id alone. Rows are packed one by one, also
    those that repeat a doc_id or have none.
    """
    if capacity < 1 or capacity & (capacity - 1):
        raise ValueError("capacity must be a power of two")

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"doc_id": "Int64"})

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words, task, places = kept_tokenizer(tokenizer_file), TaskContext.get().partitionId(), {}
        rows = []
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"], words.encode(batch["text"].tolist())):
                ids, start = np.append(ids, np.uint32(end_id)), 0
                for length in piece_lengths(len(ids), capacity):
                    piece = ids[start : start + length]
                    place = places[length] = places.get(length, -1) + 1
                    rows.append((doc_id, start, length, len(ids), task, place, piece.astype("<u4").tobytes()))
                    start += length
                    if len(rows) == PIECES_AT_ONCE:
                        yield frame(rows)
                        rows = []
        if rows:
            yield frame(rows)

    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    pieces = written(texts.mapInPandas(cut, PIECES), "pieces")

    # Longest class first, then by task: each piece starts at a multiple of its own length, so none
    # crosses the end of a sequence.
    order = Window.orderBy(F.col("length").desc(), "task")
    sizes = pieces.groupBy("length", "task").agg(F.count("*").alias("n"))  # a few rows for each task
    first = sizes.withColumn("first", F.sum(F.col("n") * F.col("length")).over(order) - F.col("n") * F.col("length"))
    total = sizes.agg(F.coalesce(F.sum(F.col("n") * F.col("length")), F.lit(0))).first()[0]
    placed = pieces.join(F.broadcast(first.drop("n")), ["length", "task"]).withColumn(
        "at", F.col("first") + F.col("place") * F.col("length")
    )
    starts = [*np.cumsum([0, *piece_lengths(total % capacity, capacity)[:-1]]).tolist()]
    last = total // capacity
    in_last = F.col("at") - last * capacity
    tail_start = F.greatest(F.lit(0), *[F.when(in_last >= s, s).otherwise(0) for s in starts])
    tail_number = sum((F.when(in_last >= s, 1).otherwise(0) for s in starts[1:]), F.lit(0))
    full = F.col("at") < last * capacity
    return placed.select(
        "doc_id", "start", "length", "doc_tokens",
        F.when(full, F.floor(F.col("at") / capacity)).otherwise(last + tail_number).cast("bigint").alias("sequence_id"),
        F.when(full, F.col("at") % capacity).otherwise(in_last - tail_start).cast("bigint").alias("offset"),
        "ids",
    )
