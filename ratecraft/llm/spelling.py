"""Groups of spelling variants, found by pivotal pairs of letters.

Two words that are one edit apart share most of their letter pairs. Of each word, the rarest pairs
make up a prefix, and two rare pairs that don't overlap are its pivots. One edit leaves a pivot of one
of two such words unharmed, and it lies in the other word's prefix. The edit is on one side of that
pivot; the other side is the same in both words, and so is one half of the edited side. Words are
joined on these equal beginnings and ends, and then compared.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.tables import written

LOWER = {i: i + 32 for i in range(ord("A"), ord("Z") + 1)}
#: Letters of Western European languages; there are at most 8,100 pairs of them in lower case.
WORD = re.compile("[a-zÀ-ÿ]+")
PREFIX = 3  # pairs: one edit harms at most two that overlap, and one more is left
KEYS_AT_ONCE = 50_000  # handed to Spark together, which bounds memory
TEXTS_AT_ONCE = 200
WORDS_AT_ONCE = 100_000  # different ones that a task counts before it hands them over

#: The near words of each word, by comparing all pairs.
NEAR_WORDS_SQL = """
WITH found AS (
    SELECT unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[a-zÀ-ÿ]+')) AS word
    FROM documents
), words AS (
    SELECT word, count(*) AS n FROM found WHERE length(word) >= 5 GROUP BY word HAVING count(*) >= 3
), near AS (
    SELECT a.word, b.word AS other, b.n AS other_n
    FROM words a JOIN words b ON a.word <> b.word AND abs(length(a.word) - length(b.word)) <= 1
    WHERE CASE WHEN length(a.word) = length(b.word)
               THEN len(list_filter(range(1, length(a.word) + 1), lambda i: substr(a.word, i, 1) <> substr(b.word, i, 1))) = 1
               ELSE len(list_filter(range(1, greatest(length(a.word), length(b.word)) + 1), lambda i:
                   CASE WHEN length(a.word) > length(b.word) THEN substr(a.word, 1, i - 1) || substr(a.word, i + 1) = b.word
                        ELSE substr(b.word, 1, i - 1) || substr(b.word, i + 1) = a.word END)) > 0 END
)
SELECT w.word, w.n, count(other) AS n_near,
       CASE WHEN max(other_n) >= 2 * w.n THEN arg_min(other, (-other_n, encode(other))) END AS form,
       CASE WHEN max(other_n) >= 2 * w.n THEN max(other_n) END AS form_n
FROM words w LEFT JOIN near USING (word)
GROUP BY w.word, w.n
"""


def text_words(text: str) -> list[str]:
    """The words of a text, with A-Z in lower case."""
    return WORD.findall(text.translate(LOWER))


def vocabulary(docs: DataFrame, min_length: int, min_count: int) -> DataFrame:
    """(word, n): how often each word occurs in the whole texts. Each task sums up its own before the shuffle."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[str] = Counter()
        for batch in batches:
            for i in range(0, batch.num_rows, TEXTS_AT_ONCE):
                for text in batch.column("text").slice(i, TEXTS_AT_ONCE).to_pylist():
                    counts.update(text_words(text))
                if len(counts) > WORDS_AT_ONCE:
                    yield table(counts)
                    counts.clear()
        yield table(counts)

    def table(counts: Counter[str]) -> pa.RecordBatch:
        words = [word for word in counts if len(word) >= min_length]
        return pa.RecordBatch.from_arrays([pa.array(words, "string"), pa.array([counts[word] for word in words], "int64")], ["word", "n"])

    found = docs.where("text is not null").select("text").mapInArrow(counted, "word string, n bigint")
    return found.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= min_count)


def pivots(pairs: list[tuple[int, int]]) -> tuple[int, int]:
    """Places of the two pairs (commonness, place) that don't overlap and are rarest together.

    From left to right, the best choice up to a pair either leaves it out, or adds it to the rarest
    one that ends before it starts.
    """
    best: tuple[int, int, int] | None = None
    rarest: tuple[int, int] | None = None
    waiting: list[tuple[int, int]] = []
    for common, place in sorted(pairs, key=lambda pair: pair[1]):
        while waiting and waiting[0][1] <= place - 2:
            rarest = min(rarest or waiting[0], waiting[0])
            waiting.pop(0)
        if rarest and (best is None or rarest[0] + common < best[0]):
            best = rarest[0] + common, rarest[1], place
        waiting.append((common, place))
    return best[1:]


def equal_ends(length: int, place: int) -> set[tuple[int, int]]:
    """(letters at the beginning, letters at the end) of which one choice is equal in a word's variants.

    Holds for variants that share the pair at ``place``. If the longer of the two words has k + 1
    letters on the edited side, k of them at least are equal, counted from both of its ends.
    """
    left, right = place + 2, length - place
    found = set()
    for longer in (length, length + 1):
        k = longer - left - 1
        if k >= 0:
            found |= {(left + (k + 1) // 2, 0), (left, k // 2 + 1)}
        k = longer - right - 1
        if k >= 0:
            found |= {(0, right + (k + 1) // 2), (k // 2 + 1, right)}
    return {(a, b) for a, b in found if a + b <= length}


def word_keys(words: DataFrame, commonness: dict[str, int]) -> DataFrame:
    """(id, size, letters, pivot, key) of ``words`` (id, word), for variants to meet in a join.

    Keys are digests of a word's beginnings and ends around the pairs of its prefix, and ``pivot`` marks
    those around the two pivots. ``letters`` has a bit for every letter that the word holds.
    """

    def keys(word: str) -> Iterator[tuple[bool, int]]:
        letters = [c.encode() for c in word]
        heads = list(accumulate(letters, lambda h, c: crc32(c, h), initial=0))
        tails = list(accumulate(reversed(letters), lambda h, c: crc32(c, h), initial=0))
        pairs = sorted((commonness[word[i : i + 2]], i) for i in range(len(word) - 1))
        chosen = pivots(pairs[:PREFIX])
        last = pairs[PREFIX - 1][0]
        prefix = [place for common, place in pairs if common <= last]  # every place of a pair counts
        around_pivots = set().union(*(equal_ends(len(word), place) for place in chosen))
        for a, b in around_pivots.union(*(equal_ends(len(word), place) for place in prefix)):
            yield (a, b) in around_pivots, heads[a] << 32 | tails[b]

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple[int, int, int, bool, int]] = []
        for batch in batches:
            for number, word in zip(batch["id"], batch["word"]):
                letters = sum(1 << i for i in {ord(c) % 63 for c in word})
                rows.extend((number, len(word), letters, pivot, key) for pivot, key in keys(word))
                if len(rows) > KEYS_AT_ONCE:
                    yield frame(rows)
                    rows = []
        yield frame(rows)

    def frame(rows: list[tuple[int, int, int, bool, int]]) -> pd.DataFrame:
        number, size, letters, pivot, key = zip(*rows) if rows else ((),) * 5
        key = np.array(key, np.uint64).view(np.int64)
        return pd.DataFrame({"id": number, "size": size, "letters": letters, "pivot": pivot, "key": key})

    return words.mapInPandas(listed, "id bigint, size int, letters bigint, pivot boolean, key bigint")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, other, other_n), in both directions, for all ``words`` (id, word, n) that are one edit apart."""
    counts = words.select(F.explode(F.expr("transform(sequence(1, length(word) - 1), i -> substring(word, i, 2))")).alias("pair"))
    # At most 8,100 pairs. Different pairs get different ranks, so that a prefix holds the same pairs in any word.
    ranked = counts.groupBy("pair").count().orderBy("count", "pair").collect()
    # Comparing words is more work than their size in bytes suggests, so the number of tasks is set.
    tasks = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = word_keys(words.repartition(tasks, "id"), {row["pair"]: i for i, row in enumerate(ranked)})
    keys = written(keys, "keys").repartition(tasks, "key")
    # One edit takes one letter away at most and adds one at most.
    alike = "a.id <> b.id and abs(a.size - b.size) <= 1 and bit_count(a.letters ^ b.letters) <= 2"
    met = keys.where("pivot").alias("a").join(keys.alias("b"), "key").where(alike)
    met = met.select(F.least("a.id", "b.id").alias("a"), F.greatest("a.id", "b.id").alias("b")).distinct()
    one, two = (words.select(F.col("id").alias(side), F.struct("word", "n").alias(f"{side}_word")) for side in ("a", "b"))
    near = met.join(one, "a").join(two, "b").where("levenshtein(a_word.word, b_word.word, 1) = 1")
    directions = F.array(F.struct(F.col("a_word").alias("a"), F.col("b_word").alias("b")), F.struct(F.col("b_word").alias("a"), F.col("a_word").alias("b")))
    return near.select(F.explode(directions).alias("pair")).select(
        "pair.a.word", "pair.a.n", F.col("pair.b.word").alias("other"), F.col("pair.b.n").alias("other_n")
    )


def spelling_variants(docs: DataFrame, min_length: int = 5, min_count: int = 3, times: int = 2) -> DataFrame:
    """Words of the whole texts of ``docs`` (text), each with the more common word it is a variant of.

    Words are runs of Latin letters, accented ones included, with A-Z in lower case. Those of
    ``min_length`` letters (5 at least) that occur ``min_count`` times or more are compared. Two are
    near if one inserted, deleted or replaced letter turns one into the other. A word's ``form`` is its
    most common near word (of equally common ones the first in code-point order) if that occurs at least ``times`` as
    often, 2 at least; ``root`` is where following the forms ends, the word itself if it has none. Returns word,
    form, root, n, n_near (near words) and form_n (occurrences of the form). Null and empty texts have
    no words, and repeated rows count each time.
    """
    if min_length < PREFIX + 2 or times < 2:
        raise ValueError("min_length must be at least 5 and times at least 2")
    # Numbers must not change when a lost task runs again, so they are written before use.
    words = written(vocabulary(docs, min_length, min_count).withColumn("id", F.monotonically_increasing_id()), "words")
    best = F.min(F.struct((-F.col("other_n")).alias("less"), F.col("other").alias("word"))).alias("best")
    near = near_words(words).groupBy("word").agg(F.count("*").alias("n_near"), best)
    enough = -F.col("best.less") >= times * F.col("n")
    forms = written(
        words.join(near, "word", "left").select(
            "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(enough, F.col("best.word")).alias("form"), F.when(enough, -F.col("best.less")).alias("form_n"),
        ),
        "forms",
    )
    return forms.join(_roots(forms), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """(word, root) for the words that have a form.

    Each round doubles the steps taken. A form is at least twice as common as its word, so there are
    fewer than 64 steps, and six rounds reach every root.
    """
    steps = forms.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ahead = written(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        steps = ahead.select("word", "root")
        if ahead.where("moved").isEmpty():
            return steps
