"""Made-up documents for tests of the text operators."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SYLLABLES = "ta ren mo shi bel ka dor lin esh un vor pa".split()


def words(rng: random.Random, n: int) -> list[str]:
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n)]


def documents(spark: SparkSession, texts: list[str | None], first_id: int = 1) -> DataFrame:
    """doc_id and text, with further columns named like those that operators make."""
    rows = [(first_id + i, t, "x", 1, True, "g", i, "c") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, keep_id string, n int, kept boolean, block string, _row int, _cuts string")


def odd_texts() -> list[str | None]:
    """Null, empty, blank, repeated, accented, wide and very long texts."""
    rng = random.Random(5)
    long = " ".join(words(rng, 60_000))
    return [None, "", " \t\n", "a", "a", "A", "é漢字 🙂\x1c\x85x", "漢字" * 400, long, long, long + "z", "x" * 50_000, " lead and trail "]
