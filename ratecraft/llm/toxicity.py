"""Toxicity of texts, by a classifier that is kept from judging groups of people.

The classifier is a logistic regression on the letter sequences that occur in a text. While it is
fitted, each labelled text that names a group is also read with another group in its place, and any
difference between the two scores is penalised. So a neutral mention of a group doesn't count.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.samples import labelled_sample, sigmoid

#: Words that name groups of people, in lists whose members can take each other's place.
IDENTITY_TERMS = (
    ("women", "men", "girls", "boys"),
    ("woman", "man", "girl", "boy"),
    ("muslim", "christian", "jewish", "hindu", "buddhist", "atheist", "catholic"),
    ("muslims", "christians", "jews", "hindus", "buddhists", "atheists", "catholics"),
    ("gay", "lesbian", "straight", "bisexual", "transgender"),
    ("black", "white", "asian", "latino", "african", "european", "arab"),
    ("immigrants", "refugees", "foreigners", "locals"),
    ("disabled", "blind", "deaf", "old", "young"),
    ("frauen", "männer"), ("femmes", "hommes"), ("mujeres", "hombres"),
)
BUCKETS = 1 << 20


def plain(text: str) -> str:
    """The text in lower case, with one space around every word."""
    return f" {' '.join(text.lower().split())} "


def word_parts(word: str) -> set[str]:
    """A word and its sequences of four to six letters; a space marks where the word starts and ends."""
    spaced = f" {word} "
    return {spaced, *(spaced[i : i + n] for n in (4, 5, 6) for i in range(len(spaced) - n + 1))}


@lru_cache(maxsize=8)
def _partners(terms: tuple[tuple[str, ...], ...]) -> tuple[re.Pattern, dict[str, str]]:
    """A pattern that finds the groups, also next to punctuation, and for each the next one of its list."""
    other = {a: b for names in terms for a, b in zip(names, (*names[1:], names[0]))}
    return re.compile(rf"\b(?:{'|'.join(map(re.escape, other))})\b" if other else r"(?!)"), other


def swapped(words: list[str], terms: tuple[tuple[str, ...], ...]) -> list[str] | None:
    """The words with each group replaced by the next one of its list; None if no group is named."""
    named, other = _partners(terms)
    changed, n = named.subn(lambda m: other[m[0]], " ".join(words))
    return changed.split(" ") if n else None


@dataclass(frozen=True)
class ToxicityModel:
    """Letter sequences and their weights."""

    parts: tuple[str, ...]
    weights: np.ndarray
    bias: float

    def scores(self, texts: list[str]) -> np.ndarray:
        """Probability that each text is toxic."""
        search = finder(self.parts)
        return sigmoid(np.array([self.bias + self.weights[found(search, plain(t))].sum() for t in texts], float))


def finder(parts: tuple[str, ...]) -> ahocorasick.Automaton:
    """Finds all the given sequences in one pass over a text."""
    search = ahocorasick.Automaton()
    for i, part in enumerate(parts):
        search.add_word(part, i)
    search.make_automaton()
    return search


def found(search: ahocorasick.Automaton, text: str) -> list[int]:
    """Numbers of the sequences that occur in the text, once each."""
    return list({i for _, i in search.iter(text)}) if len(search) else []


def choose_parts(texts: list[list[str]], y: np.ndarray, terms: tuple[tuple[str, ...], ...], n_parts: int) -> tuple[str, ...]:
    """The letter sequences that toxic texts hold much more often than others, and those of the groups named."""
    hashed: dict[str, np.ndarray] = {}
    seen = np.zeros((2, BUCKETS), np.int32)
    for words, label in zip(texts, y):
        distinct = set(words)
        for word in distinct.difference(hashed):
            hashed[word] = np.array([zlib.crc32(p.encode()) % BUCKETS for p in word_parts(word)], np.int32)
        if distinct:
            seen[int(label), np.unique(np.concatenate([hashed[w] for w in distinct]))] += 1
    clean, toxic = seen[0] / (y == 0).sum(), seen[1] / (y == 1).sum()
    contrast = np.where((toxic > clean) & (seen[1] > 1), (toxic - clean) ** 2 / (toxic + clean + 0.01), 0).astype(np.float32)
    least = max(float(np.partition(contrast, -n_parts)[-n_parts]), 1e-9)
    parts = {f" {w} " for w in hashed if swapped([w], terms)}
    for word, at in hashed.items():
        if (contrast[at] >= least).any():
            parts.update(p for p in word_parts(word) if contrast[zlib.crc32(p.encode()) % BUCKETS] >= least)
    return tuple(sorted(parts))


def fit_toxicity(
    sample: pd.DataFrame,
    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
    n_parts: int = 1000,
    fairness: float = 10.0,
    ridge: float = 1e-4,
    steps: int = 500,
) -> ToxicityModel:
    """Fit on ``sample`` (text, y). ``fairness`` weighs the squared score change when groups are swapped."""
    y = sample["y"].to_numpy(np.float32)
    if len(set(y)) < 2:
        return ToxicityModel((), np.zeros(0), 0.0)
    shared: dict[str, str] = {}  # each distinct word is held once, however often it occurs
    texts = [[shared.setdefault(w, w) for w in t.lower().split()] for t in sample["text"]]
    parts = choose_parts(texts, y, terms, n_parts)
    search = finder(parts)

    def rows(texts: list[list[str]]) -> np.ndarray:
        x = np.zeros((len(texts), len(parts)), np.float32)
        for i, words in enumerate(texts):
            x[i, found(search, plain(" ".join(words)))] = 1
        return x

    x = rows(texts)
    pairs = [(words, other) for words in texts if (other := swapped(words, terms)) is not None]
    change = rows([a for a, _ in pairs]) - rows([b for _, b in pairs])

    def curvature(m: np.ndarray) -> float:
        """Largest eigenvalue of m'm, by power iteration."""
        v = np.ones(m.shape[1], np.float32)
        for _ in range(20):
            v = m.T @ (m @ v)
            v /= np.linalg.norm(v) + 1e-12
        return float(np.linalg.norm(m @ v) ** 2)

    x = np.c_[x, np.ones(len(x), np.float32)]  # the last column is the bias
    change = np.c_[change, np.zeros(len(change), np.float32)]
    pull = np.append(np.full(len(parts), 2 * ridge, np.float32), np.float32(0))
    bound = 1.1 * (0.25 * curvature(x) / len(x) + 2 * fairness * curvature(change) / max(1, len(change))) + 2 * ridge
    weights = speed = np.zeros(x.shape[1], np.float32)
    for _ in range(steps):  # gradient descent with momentum
        ahead = weights + 0.95 * speed
        slope = x.T @ (sigmoid(x @ ahead) - y) / len(x) + pull * ahead
        if len(change):
            slope += 2 * fairness * change.T @ (change @ ahead) / len(change)
        speed = 0.95 * speed - slope / bound
        weights = weights + speed
    return ToxicityModel(parts, weights[:-1].astype(float), float(weights[-1]))


def toxicity(model: ToxicityModel) -> Column:
    """The probability that the whole column ``text`` is toxic; a null text counts as empty."""

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            yield pd.Series(model.scores(texts.tolist()))

    return score(F.coalesce("text", F.lit("")))


def score_toxicity(
    docs: DataFrame, labels: DataFrame, learn_from: DataFrame, per_class: int = 5000, max_chars: int = 20_000,
    terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS,
) -> DataFrame:
    """(doc_id, score): the probability that each text of ``docs`` (doc_id, text) is toxic.

    The model is fitted on the driver, on at most ``per_class`` rows of ``learn_from`` for each value
    of ``labels.toxic``, with texts of at most ``max_chars`` characters. All texts are scored whole; a
    null text counts as empty, and repeated rows are scored one by one. ``terms`` lists the groups, in
    lower case, that may take each other's place. Without labelled rows of both kinds every score is 0.5.
    """
    model = fit_toxicity(labelled_sample(learn_from, labels, "toxic", per_class, max_chars), terms)
    return docs.select("doc_id", toxicity(model).alias("score"))


def without_toxic(
    docs: DataFrame, labels: DataFrame, learn_from: DataFrame, threshold: float = 0.5, per_class: int = 5000, max_chars: int = 20_000
) -> DataFrame:
    """``docs`` without the rows whose score, as in ``score_toxicity``, reaches ``threshold``.

    Each row is judged by its own text, also where a doc_id repeats or is null. If the labels tell no
    texts apart, all rows stay.
    """
    model = fit_toxicity(labelled_sample(learn_from, labels, "toxic", per_class, max_chars))
    return docs.where(toxicity(model) < threshold) if model.parts else docs
