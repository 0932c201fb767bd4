"""Language-model scores of texts by context-tree weighting.

Each byte is predicted bit by bit, from the bytes before it. Every context of up to ``depth`` bytes
has a Krichevsky-Trofimov estimate for each of those bits, and the estimates of all depths are mixed
by how well they have coded the training texts. The counts behind them are one per distinct run of
``depth + 1`` bytes. They grow with the corpus and stay spread over the cluster:

1. each block of documents counts its own runs (and its words, for the baseline);
2. the counts meet by the two bytes before the predicted one, where the whole tree below them is fitted;
3. each block gets back the probabilities of its own runs, and adds them up for each document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratecraft.llm.tables import written

END = b"\n"  # ends every text; no word contains it
BLOCK_CHARS = 32_000_000
COUNTS = "block bigint, part int, word boolean, keys binary, counts binary"
SCORES = "doc_id bigint, n_tokens bigint, n_known bigint, words_log10 double, score double"


# One block of documents -------------------------------------------------------


def _tokens(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()  # bytes: only A-Z change case, only ASCII space splits


def _runs(texts: list[bytes], depth: int) -> tuple[np.ndarray, np.ndarray]:
    """All runs of ``depth + 1`` bytes that end inside a text or on its end, as numbers, and where each text starts."""
    pad = END * depth
    data = np.frombuffer(pad + b"".join(t + pad for t in texts), np.uint8)
    codes = np.zeros(len(data) - depth, np.uint64)
    for i in range(depth + 1):
        codes = (codes << np.uint64(8)) | data[i : i + len(codes)]
    lengths = np.array([len(t) for t in texts])
    inside = np.ones(len(codes), bool)
    ends = np.cumsum(lengths + depth)  # after each text only the first END counts
    for i in range(1, depth):
        inside[ends - i] = False
    return codes[inside], np.cumsum(lengths + 1) - (lengths + 1)


def _batches(rows: Iterable[bytes], size: int = 4_000_000) -> Iterator[list[bytes]]:
    batch, n = [], 0
    for row in rows:
        batch.append(row)
        n += len(row)
        if n > size:
            yield batch
            batch, n = [], 0
    if batch:
        yield batch


def _summed(keys: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order and the sum of their counts."""
    unique, at = np.unique(np.concatenate(keys), return_inverse=True)
    return unique, np.bincount(at, np.concatenate(counts), len(unique)).astype(np.int64)


def _hashes(words: Iterable[bytes]) -> np.ndarray:
    return np.fromiter((xxhash.xxh3_64_intdigest(w) for w in words), np.uint64)


def _pack(keys: np.ndarray) -> bytes:
    return np.diff(keys, prepend=np.uint64(0)).tobytes()  # small numbers compress well


def _unpack(data: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(data, np.uint64), dtype=np.uint64)


def _count(block: pd.DataFrame, depth: int, parts: int) -> pd.DataFrame:
    """Distinct words and byte runs of a block, with their counts in its training texts."""
    words: Counter[bytes] = Counter()
    keys, counts = [], []
    for train, weight in ((True, 1), (False, 0)):
        chosen = block["text"][block["train"] == train]
        found: Counter[bytes] = Counter()

        def texts() -> Iterator[bytes]:
            for text in chosen:
                tokens = _tokens(text)
                found.update(tokens)
                yield b" ".join(tokens)

        for batch in _batches(texts()):
            runs, n = np.unique(_runs(batch, depth)[0], return_counts=True)
            keys.append(runs)
            counts.append(weight * n)
        found[END] = len(chosen)
        for word, n in found.items():
            words[word] += weight * n
    rows = []
    runs, n = _summed(keys, counts)
    hashes, m = _summed([_hashes(words)], [np.fromiter(words.values(), np.int64)])
    near = (runs >> np.uint64(8)) & np.uint64(0xFFFF)
    near = (near * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
    for word, key, count, part in ((False, runs, n, near % np.uint64(parts)), (True, hashes, m, hashes % np.uint64(parts))):
        for p in np.unique(part):
            mine = part == p
            rows.append((block["block"].iloc[0], int(p), word, _pack(key[mine]), count[mine].astype(np.uint32).tobytes()))
    return pd.DataFrame(rows, columns=["block", "part", "word", "keys", "counts"])


# The context tree -------------------------------------------------------------


def _log_gamma(x: np.ndarray) -> np.ndarray:
    shift = sum(np.log(x + i) for i in range(6))
    x = x + 6
    return (x - 0.5) * np.log(x) - x + 0.5 * np.log(2 * np.pi) + 1 / (12 * x) - 1 / (360 * x**3) + 1 / (1260 * x**5) - shift


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Natural log of the Krichevsky-Trofimov probability of so many zeros and ones."""
    return _log_gamma(zeros + 0.5) + _log_gamma(ones + 0.5) - np.log(np.pi) - _log_gamma(zeros + ones + 1)


class Tree:
    """Context trees of all bits of a byte, over distinct runs and their counts.

    ``chance`` is the probability of each of a run's eight bits (8 x runs), mixed over the depths
    from ``depth`` down to the last one that was added.
    """

    def __init__(self, runs: np.ndarray, counts: np.ndarray):
        byte = (runs & np.uint64(255)).astype(np.int64)
        levels = np.arange(8)[:, None]
        #: Which decision each bit is, given the bits before it, and how it went.
        self.node, self.bit = ((1 << levels) | (byte >> (8 - levels))).ravel(), (byte >> (7 - levels) & 1).ravel()
        self.context, self.weight = np.tile(runs >> np.uint64(8), 8), np.tile(counts.astype(float), 8)
        self.below: tuple[np.ndarray, np.ndarray] | None = None
        self.chance = np.empty(0)

    def add(self, depth: int) -> None:
        """Mix in the estimates of the contexts of ``depth`` bytes."""
        key = (self.context & np.uint64((1 << 8 * depth) - 1)) << np.uint64(8) | self.node.astype(np.uint64)
        unique, first, at = np.unique(key, return_index=True, return_inverse=True)
        ones = np.bincount(at, self.weight * self.bit, len(unique))
        zeros = np.bincount(at, self.weight, len(unique)) - ones
        below = None if self.below is None else np.bincount(at[self.below[0]], self.below[1], len(unique))
        own, mixed = weigh(log_kt(zeros, ones), below)
        estimate = estimates(zeros, ones, self.bit, at)
        self.chance = estimate if self.below is None else own[at] * estimate + (1 - own[at]) * self.chance
        self.below = first, mixed
        self.zeros, self.ones, self.first = zeros, ones, first


def estimates(zeros: np.ndarray, ones: np.ndarray, bit: np.ndarray, at: np.ndarray) -> np.ndarray:
    """The estimate at node ``at`` for each bit."""
    return (np.where(bit == 1, ones[at], zeros[at]) + 0.5) / (zeros[at] + ones[at] + 1)


def weigh(own: np.ndarray, below: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
    """Share of a node's own estimate against its children, and the log of the mixed probability."""
    if below is None:
        return np.ones(len(own)), own
    mixed = np.logaddexp(own, below) - np.log(2)
    return np.exp(own - np.log(2) - mixed), mixed


def _merged(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    return _summed([_unpack(k) for k in rows["keys"]], [np.frombuffer(c, np.uint32) for c in rows["counts"]])


def _fitted(rows: pd.DataFrame, depth: int) -> tuple[np.ndarray, Tree]:
    runs, counts = _merged(rows)
    tree = Tree(runs, counts)
    for d in range(depth, 1, -1):
        tree.add(d)
    return runs, tree


def _roots(rows: pd.DataFrame, depth: int) -> pd.DataFrame:
    """What one part adds to the contexts of one byte; for words, how many are known and how often they occur."""
    if rows["word"].iloc[0]:
        counts = _merged(rows)[1]
        return pd.DataFrame({"byte": [-1], "node": [0], "zeros": [float((counts > 0).sum())], "ones": [float(counts.sum())], "below": [0.0]})
    tree = _fitted(rows, depth)[1]
    out = pd.DataFrame({"byte": (tree.context[tree.first] & np.uint64(255)).astype(int), "node": tree.node[tree.first], "zeros": tree.zeros, "ones": tree.ones, "below": tree.below[1]})
    return out.groupby(["byte", "node"], as_index=False).sum()


class Top:
    """The contexts of one byte and of none: at most 65,280 and 255 nodes, whatever the corpus."""

    def __init__(self, sums: pd.DataFrame):
        at = sums["byte"].to_numpy(int) * 256 + sums["node"].to_numpy(int)
        self.zeros, self.ones, below = (np.bincount(at, sums[c], 65536) for c in ("zeros", "ones", "below"))
        self.own, mixed = weigh(log_kt(self.zeros, self.ones), below)
        self.all_zeros, self.all_ones = self.zeros.reshape(256, 256).sum(0), self.ones.reshape(256, 256).sum(0)
        self.all_own, _ = weigh(log_kt(self.all_zeros, self.all_ones), mixed.reshape(256, 256).sum(0))

    def log10(self, tree: Tree) -> np.ndarray:
        """log10 of each run's probability of its last byte, mixed over all depths."""
        at = (tree.context & np.uint64(255)).astype(int) * 256 + tree.node
        chance = self.own[at] * estimates(self.zeros, self.ones, tree.bit, at) + (1 - self.own[at]) * tree.chance
        share = self.all_own[tree.node]
        chance = share * estimates(self.all_zeros, self.all_ones, tree.bit, tree.node) + (1 - share) * chance
        return np.log10(chance).reshape(8, -1).sum(0)


def _answer(rows: pd.DataFrame, depth: int, top: Top) -> pd.DataFrame:
    """For each block, the values of the keys it asked for: counts of words, log10 probabilities of runs."""
    if rows["word"].iloc[0]:
        keys, values = _merged(rows)
    else:
        keys, tree = _fitted(rows, depth)
        values = top.log10(tree)
    out = [values[np.searchsorted(keys, _unpack(k))].astype(np.float64).tobytes() for k in rows["keys"]]
    return pd.DataFrame({"block": rows["block"], "word": rows["word"], "keys": rows["keys"], "data": out})


def _score(block: pd.DataFrame, answers: pd.DataFrame, depth: int) -> pd.DataFrame:
    def table(word: bool) -> tuple[np.ndarray, np.ndarray]:
        mine = answers[answers["word"] == word]
        keys = np.concatenate([_unpack(k) for k in mine["keys"]])
        order = np.argsort(keys)
        return keys[order], np.concatenate([np.frombuffer(v) for v in mine["data"]])[order]

    hashes, counts = table(True)
    seen = {END}
    for text in block["text"]:  # one text's words at a time, which keeps memory low
        seen.update(_tokens(text))
    distinct = list(seen)
    count = counts[np.searchsorted(hashes, _hashes(distinct))]
    # One look-up for both sums: the real part adds up log10(count + 0.1), the imaginary one known tokens.
    value = dict(zip(distinct, (np.log10(count + 0.1) + 1j * (count > 0)).tolist()))
    lengths, sums, scores = [], [], []

    def texts() -> Iterator[bytes]:
        for text in block["text"]:
            tokens = _tokens(text)
            lengths.append(len(tokens) + 1)
            sums.append(sum(map(value.__getitem__, tokens), value[END]))
            yield b" ".join(tokens)

    runs, chance = table(False)
    for batch in _batches(texts()):
        codes, starts = _runs(batch, depth)
        for text in np.split(codes, starts[1:]):
            text.sort()  # the sum needs no order, and neighbours are found faster
            scores.append(chance[np.searchsorted(runs, text)].sum())
    total = np.array(sums)
    return pd.DataFrame(
        {"doc_id": block["doc_id"].astype("Int64"), "n_tokens": lengths, "n_known": total.imag.round().astype(int), "words_log10": total.real, "score": scores}
    )


def text_scores(docs: DataFrame, depth: int = 5) -> DataFrame:
    """log10 probability of each row's text in ``docs`` (doc_id, text, train), learned from rows with ``train``.

    Texts are scored as words in lower case (A-Z), joined by single spaces, and an end. Returns
    doc_id, n_tokens (words and the end), n_known (those that occur in training), train_tokens,
    base_score (the log10 probability by word frequencies, smoothed by 0.1) and score (by the context
    tree). A null text counts as empty and is its end alone; a null ``train`` is false; repeated rows
    are scored, and learned from, one by one. ``depth`` may be 2 to 7 bytes.
    """
    if not 2 <= depth <= 7:
        raise ValueError("depth must lie between 2 and 7")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = max(chars // BLOCK_CHARS + 1, docs.sparkSession.sparkContext.defaultParallelism)
    texts = docs.select(
        F.pmod(F.xxhash64("doc_id"), F.lit(parts)).cast("bigint").alias("block"),
        "doc_id", "text", F.coalesce("train", F.lit(False)).alias("train"),
    )
    counts = written(texts.groupBy("block").applyInPandas(lambda block: _count(block, depth, parts), COUNTS), "counts")
    by_part = counts.groupBy("word", "part")
    roots = by_part.applyInPandas(lambda rows: _roots(rows, depth), "byte int, node int, zeros double, ones double, below double")
    sums = roots.groupBy("byte", "node").agg(*[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).toPandas()
    known = sums[sums["byte"] < 0]
    vocabulary, train_tokens = (int(known[c].sum()) for c in ("zeros", "ones"))
    top = Top(sums[sums["byte"] >= 0])
    answers = by_part.applyInPandas(lambda rows: _answer(rows, depth, top), "block bigint, word boolean, keys binary, data binary")
    scores = texts.groupBy("block").cogroup(answers.groupBy("block")).applyInPandas(lambda block, found: _score(block, found, depth), SCORES)
    unit = F.log10(F.lit(train_tokens + 0.1 * (vocabulary + 1)))
    return scores.select(
        "doc_id", "n_tokens", "n_known", F.lit(train_tokens).cast("bigint").alias("train_tokens"),
        (F.col("words_log10") - F.col("n_tokens") * unit).alias("base_score"), "score",
    )
