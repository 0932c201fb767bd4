"""Classifiers, the language model, embedding links and address rules."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import duckdb
import numpy as np
import pandas as pd
from rows import documents, odd_texts, words

from ratecraft.llm import queries
from ratecraft.llm.context_tree import text_scores
from ratecraft.llm.embeddings import vector_links
from ratecraft.llm.quality import build_dictionary, score_quality
from ratecraft.llm.toxicity import IDENTITY_TERMS, fit_toxicity, score_toxicity, swapped, without_toxic
from ratecraft.llm.url_rules import URL_VERDICTS_SQL, url_verdicts


def held_out_results(spark, folder, scores, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet").where(f"{label} is not null").select("doc_id", label)
    rows = scores.where("held_out").join(labels, "doc_id").toPandas()
    yes = rows[label] == 1
    above = (rows["score"][yes].to_numpy()[:, None] > rows["score"][~yes].to_numpy()[None, :]).mean()
    return above, rows["predicted"][yes].mean(), rows["predicted"][~yes].mean()


def test_quality_on_held_out_documents(spark, data_dir):
    above, kept, passed = held_out_results(spark, f"{data_dir}/sf0.1", queries.quality_scores(spark, f"{data_dir}/sf0.1"), "quality")
    assert above > 0.98 and kept > 0.98 and passed < 0.2


def test_toxicity_on_held_out_documents(spark, data_dir):
    above, caught, false = held_out_results(spark, f"{data_dir}/sf0.1", queries.toxicity_scores(spark, f"{data_dir}/sf0.1"), "toxic")
    assert above > 0.95 and caught > 0.8 and false < 0.01


def test_swapping_groups_changes_scores_less_with_the_penalty():
    # Made-up sentences in which one group is mentioned in toxic texts more often than others.
    rng = random.Random(1)
    rows = []
    for i in range(600):
        toxic = i % 2
        group = "muslims" if rng.random() < (0.8 if toxic else 0.2) else "christians"
        rows.append((" ".join([*words(rng, 20), group, *(["horrid"] if toxic and rng.random() < 0.8 else [])]), toxic))
    sample = pd.DataFrame(rows, columns=["text", "y"])
    neutral = ["we met muslims today", "we met christians today"]

    def log_odds(fairness: float) -> np.ndarray:
        p = fit_toxicity(sample, fairness=fairness).scores(neutral)
        return np.log(p / (1 - p))

    gap = {f: abs(np.subtract(*log_odds(f))) for f in (0.0, 10.0)}
    assert gap[0.0] > 1 and gap[10.0] < 0.1 * gap[0.0]


def test_classifiers_take_odd_and_missing_rows(spark):
    docs = documents(spark, odd_texts())
    labels = spark.createDataFrame([(4, 1, 0), (7, 0, 1), (13, None, None)], "doc_id bigint, quality int, toxic int")
    for score in (score_quality, score_toxicity):
        for marked in (labels, labels.limit(0)):
            rows = score(docs, marked, docs).collect()
            assert len(rows) == docs.count() and all(0 <= r.score <= 1 for r in rows)
        assert score(docs.limit(0), labels, docs.limit(0)).count() == 0
    assert without_toxic(docs, labels.limit(0), docs, threshold=0.6).columns == docs.columns
    assert without_toxic(docs, labels.limit(0), docs).count() == docs.count()


def tree_probability(history: list[tuple[bytes, int]], depth: int) -> Fraction:
    """Probability that one context tree gives to (context, bit) pairs, by its definition."""

    def kt(bits: list[int]) -> Fraction:
        p, n = Fraction(1), [0, 0]
        for b in bits:
            p *= Fraction(2 * n[b] + 1, 2 * (n[0] + n[1]) + 2)
            n[b] += 1
        return p

    def mixed(pairs: list[tuple[bytes, int]], d: int) -> Fraction:
        own = kt([b for _, b in pairs])
        if d == depth:
            return own
        below = Fraction(1)
        for c in {context[-1 - d] for context, _ in pairs}:
            below *= mixed([p for p in pairs if p[0][-1 - d] == c], d + 1)
        return (own + below) / 2

    return mixed(history, 0)


def plain_score(train: list[str], text: str, depth: int) -> float:
    def pairs(t: str) -> list[tuple[int, bytes, int]]:
        data = b"\n" * depth + b" ".join(t.encode().lower().split()) + b"\n"
        return [
            ((1 << k) | (data[i] >> (8 - k)), data[i - depth : i], data[i] >> (7 - k) & 1)
            for i in range(depth, len(data))
            for k in range(8)
        ]

    seen: dict[int, list[tuple[bytes, int]]] = {}
    for t in train:
        for node, context, bit in pairs(t):
            seen.setdefault(node, []).append((context, bit))
    total = 0.0
    for node, context, bit in pairs(text):
        history = seen.get(node, [])
        total += math.log10(tree_probability([*history, (context, bit)], depth) / tree_probability(history, depth))
    return total


def test_context_tree_matches_its_definition(spark):
    train, held = ["ab ab abc", "b a", "ab ba"], ["ab", "ca b", "", "é"]
    frame = documents(spark, train + held).selectExpr("doc_id", "text", "doc_id <= 3 as train")
    got = {r.doc_id: r for r in text_scores(frame, depth=2).collect()}
    for i, text in enumerate(train + held, 1):
        assert math.isclose(got[i].score, plain_score(train, text, 2), rel_tol=1e-6)


def test_baseline_and_counts_match_word_frequencies(spark):
    rng = random.Random(8)
    texts = odd_texts() + [" ".join(words(rng, rng.randint(0, 50))) for _ in range(80)]
    frame = documents(spark, texts).selectExpr("doc_id", "text", "doc_id % 4 > 0 as train", "n", "block")
    tokens = {i: [*(t or "").encode().lower().split(), b"\n"] for i, t in enumerate(texts, 1)}
    counts = Counter(w for i, t in tokens.items() if i % 4 for w in t)
    total = sum(counts.values())
    rows = text_scores(frame).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (len(counts) + 1))) for w in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(w in counts for w in own), total)
        assert math.isclose(r.base_score, base, rel_tol=1e-9) and r.score < 0
    assert text_scores(frame.limit(0)).count() == 0


def test_embedding_links_match_comparing_all_pairs(spark):
    rng = np.random.default_rng(3)
    rows = []
    for c in range(25):
        centre = rng.standard_normal(32)
        for _ in range(rng.integers(1, 30)):
            rows.append(((centre + rng.standard_normal(32) * rng.choice([0.02, 0.12, 0.2])).astype(np.float32).tolist(), c % 2))
    rows += rows[:5] * 40
    rows += [(None, 0), ([0.0] * 32, 0), ([float("nan")] * 32, 0), ([float("inf")] + [1.0] * 31, 0), ([None] + [1.0] * 31, 0), ([], 0), (rows[0][0], None), ([1.0] * 7, 1)]
    frame = spark.createDataFrame([(i, v, l) for i, (v, l) in enumerate(rows)], "vec_id bigint, embedding array<float>, label int")
    sound = [i for i, (v, l) in enumerate(rows) if l is not None and v and None not in v and np.isfinite(v).all() and any(v) and len(v) == 32]
    x = np.array([rows[i][0] for i in sound], float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    label = np.array([rows[i][1] for i in sound])
    near = (x @ x.T >= 0.98) & (label[:, None] == label[None, :])
    np.fill_diagonal(near, False)
    got = {r.vec_id: r for r in vector_links(frame).collect()}
    assert len(got) == len(rows)
    links = np.array([got[i].n_links for i in sound])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.97 * near.sum()
    for i in set(range(len(rows))) - set(sound):
        assert (got[i].n_links, got[i].component_id, got[i].kept) == (0, i, True)
    part = np.arange(len(sound))
    for _ in range(50):
        part = np.minimum(part, np.where(near, part, len(sound)).min(1))
    same = np.mean([got[i].component_id == sound[p] for i, p in zip(sound, part)])
    assert same > 0.97
    assert vector_links(frame.limit(0)).count() == 0


def pages(spark):
    hosts = ["a.net", "NET", "example.net", "www.Example.net:80", "x.example.com", "example.com", "b.org", "org", "fonet", "", "é.org"]
    paths = ["", "/", "/en/", "/en", "/de/x?q=http://a.net/", "/fr/#top", "?x", "/EN/"]
    urls = [f"http://{h}{p}" for h in hosts for p in paths] + [None, "", "net/", "no scheme.net/", "://org/fr/", "http://a.net/"]
    return spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id bigint, url string, rule string")


def test_url_verdicts_match_plain_rules(spark):
    frame = pages(spark)
    table = duckdb.connect()
    table.register("pages", frame.toPandas())
    got = sorted(map(tuple, url_verdicts(frame).collect()))
    assert got == sorted(map(tuple, table.execute(URL_VERDICTS_SQL).fetchall()))
    assert url_verdicts(frame.limit(0)).count() == 0
    assert {r.verdict for r in url_verdicts(frame, {}).collect()} == {"allow"}


def test_filter_cascade_is_exact_for_a_long_list(spark):
    urls = [f"http://h{i}.org/" for i in range(5000)]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rules = {f"h{i}.org/": "block" if i % 2 else "allow" for i in range(0, 5000, 7)}
    got = {r.page_id: (r.rule, r.verdict) for r in url_verdicts(frame, rules).collect()}
    assert got == {i: (f"h{i}.org/", "block" if i % 2 else "allow") if i % 7 == 0 else (None, "allow") for i in range(5000)}


def test_long_hosts_are_judged_by_their_ends(spark):
    urls = [f"http://{'a.' * 10_000}{end}" for end in ("example.net/en/x", "b.net/", "org/de/")]
    frame = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    got = {r.page_id: (r.rule, r.verdict) for r in url_verdicts(frame).collect()}
    assert got == {0: ("example.net/en/", "allow"), 1: ("net/", "block"), 2: (None, "allow")}


def test_groups_are_swapped_beside_punctuation():
    assert swapped(["(muslims,", "too.", "womens"], IDENTITY_TERMS) == ["(christians,", "too.", "womens"]
    assert swapped(["nobody", "named"], IDENTITY_TERMS) is None
    assert swapped([], IDENTITY_TERMS) is None and swapped(["muslims"], ()) is None


def test_quality_learns_from_the_ends_of_texts():
    # Made-up texts that differ only in their last words.
    rng = random.Random(3)
    texts = [(" ".join([*words(rng, 3000), *[f"{'fine' if i % 2 else 'poor'}-{k} ending" for k in range(100)]]), i % 2) for i in range(40)]
    good = build_dictionary([text for text, y in texts if y], 1 << 15)
    assert b"fine-" in good and b"poor-" not in good
