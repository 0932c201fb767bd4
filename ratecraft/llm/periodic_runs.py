"""Periodic runs of words, such as looping phrases, found with a dictionary of basic factors.

For each power of two, every stretch of that many words gets a number, equal for equal stretches.
Where a stretch comes again, and both places lie within twice its length, their distance is a
period. Neighbouring places with the same distance belong to one run, which is extended from the
first of them to the end of the last one's second stretch. Only stretches that come again in their
text are made longer, so ordinary prose is settled after a few steps.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WORDS_AT_ONCE = 1_000_000  # of short texts that are looked through together, which bounds memory


def find_runs(codes: np.ndarray, min_length: int, min_repeats: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and smallest period of every run in a row of numbers, by start and period.

    A run can't be extended without losing its period; it has at least ``min_length`` numbers and
    ``min_repeats`` periods, 3 or more. For each run there is then a stretch no shorter than its
    period, and less than twice as long, that comes again within it, after exactly one period.
    """
    n = len(codes)
    places, names, size = np.arange(n), codes, 1
    found = [(np.zeros(0, np.int64),) * 3]
    while len(places):
        order = np.argsort(names, kind="stable")
        sorted_places, same = places[order], np.diff(names[order]) == 0
        gap = np.where(same, np.diff(sorted_places), 0)
        # Each period is taken at one size only, the smallest that isn't shorter, so no run comes twice.
        near = (gap > size // 2) & (gap <= size)
        place, gap = sorted_places[:-1][near], gap[near]
        by_place = np.argsort(place)
        place, gap = place[by_place], gap[by_place]
        first = np.flatnonzero(np.append(True, (np.diff(place) != 1) | (np.diff(gap) != 0))[: len(place)])
        last = np.append(first[1:], len(place))[: len(first)] - 1
        start, period = place[first], gap[first]
        length = place[last] + size + period - start
        long = length >= np.maximum(min_length, min_repeats * period)
        found.append((start[long], length[long], period[long]))
        # Stretches of twice the size are looked at where both halves come again.
        again = np.append(same, False) | np.append(False, same)
        number = np.full(n + size, -1)
        number[sorted_places[again]] = np.cumsum(np.append(True, ~same))[again]
        places = np.flatnonzero((number[:n] >= 0) & (number[size:] >= 0))
        names = number[places] * (n + 1) + number[places + size]
        size *= 2
    start, length, period = map(np.concatenate, zip(*found))
    order = np.lexsort((period, start))
    return start[order], length[order], period[order]


def _collapsed(words: list[bytes], start: np.ndarray, length: np.ndarray, period: np.ndarray) -> str:
    """The words without those that any run holds after its first period."""
    if len(start):
        edges = np.zeros(len(words) + 1, np.int64)
        np.add.at(edges, start + period, 1)
        np.add.at(edges, start + length, -1)
        words = list(compress(words, np.cumsum(edges[:-1]) == 0))
    return b" ".join(words).decode()


def _judged(texts: list[list[bytes]], min_length: int, min_repeats: int) -> pd.DataFrame:
    """The runs of several texts, each a list of words."""
    numbers: dict[bytes, int] = {}
    words = np.fromiter((numbers.setdefault(w, len(numbers)) for t in texts for w in t), np.int64)
    sizes = np.fromiter(map(len, texts), np.int64, len(texts))
    starts = np.cumsum(sizes) - sizes
    # Equal words of different texts get different numbers, so no run leaves its text.
    codes = words + np.repeat(np.arange(len(texts)), sizes) * len(numbers)
    start, length, period = find_runs(codes, min_length, min_repeats)
    edges = np.searchsorted(start, starts[1:])
    own = [np.split(x, edges) for x in (start, length, period)]
    own[0] = [x - first for x, first in zip(own[0], starts)]
    return pd.DataFrame({
        "n_words": sizes, **dict(zip(("start", "length", "period"), own)),
        "collapsed": [_collapsed(*text) for text in zip(texts, *own)],
    })


def periodic_runs(docs: DataFrame, min_length: int = 6, min_repeats: int = 4) -> DataFrame:
    """Runs of words in each row's whole text that repeat with a period.

    Words are separated by ASCII white space and compared exactly. A run is a stretch of consecutive
    words that equal the words one period later, for the smallest such period, and that can't be
    extended. It counts from ``min_length`` words and ``min_repeats`` periods (3 at least). Returns
    doc_id, n_words, runs (start from 0, length and period in words; by start, then period) and
    collapsed: the words joined by single spaces, less those that a run holds after its first period.
    Null, empty and blank texts have no words and no runs; repeated rows are judged one by one.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")

    @F.pandas_udf("n_words bigint, start array<bigint>, length array<bigint>, period array<bigint>, collapsed string")
    def judged(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, waiting = [], 0
            for text in batch:
                texts.append(text.encode().split())  # bytes are split at ASCII white space only
                waiting += len(texts[-1])
                if waiting > WORDS_AT_ONCE:
                    yield _judged(texts, min_length, min_repeats)
                    texts, waiting = [], 0
            if texts:
                yield _judged(texts, min_length, min_repeats)

    found = docs.select("doc_id", judged(F.coalesce("text", F.lit(""))).alias("found"))
    runs = F.arrays_zip("found.start", "found.length", "found.period")
    return found.select("doc_id", "found.n_words", runs.alias("runs"), "found.collapsed")
