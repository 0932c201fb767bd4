"""Bounded samples of labelled texts for fitting classifiers, and a small logistic regression."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_class: int, max_chars: int) -> pd.DataFrame:
    """Texts with label 0 and texts with label 1, at most ``per_class`` of each.

    ``docs`` has doc_id and text, ``labels`` has doc_id and the column ``label``. Which labels are taken
    depends on a hash of doc_id only, so a rerun takes the same. Those of them are left out that have
    no row in ``docs``, an empty text or one of more than ``max_chars`` characters.
    """
    marked = labels.select("doc_id", F.col(label).cast("int").alias("y"), F.xxhash64("doc_id", F.lit("sample")).alias("o"))
    chosen = [marked.where(F.col("y") == y).orderBy("o", "doc_id").limit(per_class) for y in (0, 1)]
    ids = F.broadcast(chosen[0].unionByName(chosen[1]))  # 2 * per_class rows at most
    rows = docs.select("doc_id", "text").where(F.length("text").between(1, max_chars)).join(ids, "doc_id")
    return rows.select("text", "y", "o").toPandas().sort_values(["o", "text"], ignore_index=True)[["text", "y"]]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))
