"""Text quality by compression.

Two zstandard dictionaries are built, from texts labelled good and from texts labelled bad. A text is
compressed with each. Which dictionary helps more, as a share of the compressed size, tells which kind
the text resembles; a logistic curve over that share and the sizes makes it a probability.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.samples import labelled_sample, sigmoid

PIECE = 2048  # bytes compressed at a time, so that a long text is judged like a short one


def build_dictionary(texts: list[str], size: int, most: int = 1000) -> bytes:
    """A dictionary of about ``size`` bytes; from very few texts, the texts themselves.

    It is built from about ``most`` pieces of ``PIECE`` bytes, taken evenly from all the texts, ends included.
    """
    pieces = [data[i : i + PIECE] for data in map(str.encode, texts) for i in range(0, len(data), PIECE)]
    pieces = pieces[:: max(1, round(len(pieces) / most))]
    try:
        return zstandard.train_dictionary(size, pieces).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(pieces)[:size]


class Sizes:
    """Compressed sizes of texts under the bad and the good dictionary."""

    def __init__(self, bad: bytes, good: bytes):
        options = {"level": 3, "write_content_size": False, "write_checksum": False, "write_dict_id": False}
        self.packers = [
            zstandard.ZstdCompressor(dict_data=zstandard.ZstdCompressionDict(d), **options) if d else zstandard.ZstdCompressor(**options)
            for d in (bad, good)
        ]

    def features(self, text: str) -> list[float]:
        """Normalised size difference, both sizes for each byte, and the log length."""
        data = text.encode()
        bad, good = (sum(len(p.compress(data[i : i + PIECE])) for i in range(0, max(1, len(data)), PIECE)) for p in self.packers)
        n = len(data) + 20
        return [(bad - good) / (bad + good), good / n, bad / n, np.log(n)]


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and the calibration curve."""

    bad: bytes
    good: bytes
    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is good."""
        sizes = Sizes(self.bad, self.good)
        x = np.array([sizes.features(t) for t in texts]).reshape(-1, 4)
        return sigmoid(np.c_[np.ones(len(x)), (x - self.mean) / self.scale] @ self.weights)


def fit_quality(sample: pd.DataFrame, dictionary_bytes: int = 1 << 15, pieces: int = 1000) -> QualityModel:
    """Fit on ``sample`` (text, y): one half builds the dictionaries, the other calibrates the score.

    Each dictionary learns from about ``pieces`` pieces of its texts.
    """
    build, rest = sample.iloc[::2], sample.iloc[1::2]
    bad, good = (build_dictionary(build["text"][build["y"] == y].tolist(), dictionary_bytes, pieces) for y in (0, 1))
    sizes = Sizes(bad, good)
    x = np.array([sizes.features(t) for t in rest["text"]]).reshape(-1, 4)
    y = rest["y"].to_numpy(float)
    if len(x) == 0:
        return QualityModel(bad, good, np.zeros(4), np.ones(4), np.zeros(5))
    mean, scale = x.mean(0), x.std(0) + 1e-9
    x, weights, ridge = np.c_[np.ones(len(x)), (x - mean) / scale], np.zeros(5), 1e-2 * np.eye(5)
    for _ in range(30):  # Newton's method
        p = sigmoid(x @ weights)
        weights = weights - np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (p - y) + ridge @ weights)
    return QualityModel(bad, good, mean, scale, weights)


def score_quality(docs: DataFrame, labels: DataFrame, learn_from: DataFrame, per_class: int = 5000, max_chars: int = 20_000) -> DataFrame:
    """(doc_id, score): the probability that each text of ``docs`` (doc_id, text) is good.

    The model is fitted on the driver, on at most ``per_class`` rows of ``learn_from`` for each value
    of ``labels.quality``, with texts of at most ``max_chars`` characters. All texts are scored whole; a
    null text counts as empty, and repeated rows are scored one by one. Without labelled rows every score is 0.5.
    """
    model = fit_quality(labelled_sample(learn_from, labels, "quality", per_class, max_chars))

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts.tolist()))

    return docs.select("doc_id", score(F.coalesce("text", F.lit(""))).alias("score"))
