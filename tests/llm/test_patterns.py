"""Licence notices, spelling variants and periodic runs against brute force."""

from __future__ import annotations

import hashlib
import random
import re
import string

import duckdb
import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from rows import documents, odd_texts, words

from ratecraft.llm import queries
from ratecraft.llm.licenses import RESTRICTIONS, evaluate, scan_licenses
from ratecraft.llm.periodic_runs import find_runs, periodic_runs
from ratecraft.llm.spelling import NEAR_WORDS_SQL, pivots, spelling_variants


@pytest.mark.parametrize("text, labels, restriction", [
    ("mit", {"mit"}, "mit"),
    ("mit or gpl-3.0-or-later", {"mit", "gpl"}, "mit"),
    ("mit and gpl-2.0+", {"mit", "gpl"}, "gpl"),
    ("gpl-2.0-only or mit and cc-by-nc-4.0", {"gpl", "mit", "cc-by-nc"}, "gpl"),
    ("(gpl-2.0-only or mit) and cc-by-nc-4.0", {"gpl", "mit", "cc-by-nc"}, "cc-by-nc"),
    ("apache-2.0 license, see below", {"apache"}, "apache"),
    ("mit or (", {"mit"}, "mit"),
    ("((mit or agpl-3.0", {"mit", "agpl"}, "mit"),
    ("mit) and agpl-3.0", {"mit"}, "mit"),
    ("(" * 3000 + "isc" + ")" * 3000 + " and mpl-2.0", {"isc", "mpl"}, "mpl"),
])
def test_expressions_are_evaluated_by_precedence(text, labels, restriction):
    terms = evaluate(text)
    assert terms.labels == labels and terms.restriction == RESTRICTIONS[restriction]


def test_exceptions_and_unlisted_licences():
    assert evaluate("gpl-2.0 with classpath-exception-2.0 or agpl-3.0").restriction == pytest.approx(RESTRICTIONS["gpl"] - 0.1)
    assert evaluate("licenseref-own and mit") == ({"other", "mit"}, 1.0)
    assert evaluate("mit with classpath-exception-2.0").labels == {"mit"}
    assert [evaluate(text) for text in ("", "and mit", ")", "((", ", mit")] == [None] * 5


def test_notices_are_placed_by_word(spark, tmp_path):
    rng = random.Random(2)
    vocabulary = "MIT mit license License apache general public lesser é 2.0 x-y".split() + ["\n", "mit\x85license", "MIT—license"]
    texts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, 60))) for _ in range(200)] + odd_texts()
    texts += ["mit license " * 50_000, "// SPDX-License-Identifier: (MIT OR GPL-2.0) AND CC-BY-NC-4.0\n", '{"license": "Zlib", "a": 1}']
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in queries.license_notices(spark, str(tmp_path)).collect()}
    fold = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    for i, text in enumerate(texts, 1):
        found = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(fold))
        phrases = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
        places = [(k, label) for p, label in phrases.items() for k in range(len(found)) if found[k : k + len(p.split())] == p.split()]
        starts, labels = [k for k, _ in places], {label for _, label in places}
        row = rows[i]
        assert (row.n_words, row.n_base, row.first_word, row.last_word) == (len(found), len(places), min(starts, default=None), max(starts, default=None))
        assert row.base_labels == ",".join(sorted(labels)) and labels <= set(row.labels.split(","))| {""}
        assert 0 <= row.score <= 1
    assert [rows[len(texts) - k].labels for k in (1, 0)] == ["cc-by-nc,gpl,mit", "zlib"]
    assert scan_licenses(documents(spark, texts).limit(0)).count() == 0


def runs_by_comparing(row: list, min_length: int, min_repeats: int) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(row) // min_repeats + 1):
        start = 0
        while start + period < len(row):
            end = start
            while end + period < len(row) and row[end] == row[end + period]:
                end += 1
            if end > start and end + period - start >= max(min_length, min_repeats * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


parts = st.tuples(st.lists(st.integers(0, 2), min_size=1, max_size=7), st.integers(1, 6))


@settings(max_examples=400, deadline=None)
@given(pieces=st.lists(parts, max_size=6), min_length=st.sampled_from([3, 6, 12]), min_repeats=st.sampled_from([3, 4, 5]))
def test_runs_equal_those_by_comparing_all_periods(pieces, min_length, min_repeats):
    row = [x for piece, times in pieces for x in piece * times]
    found = find_runs(np.array(row, np.int64), min_length, min_repeats)
    assert list(zip(*(x.tolist() for x in found))) == runs_by_comparing(row, min_length, min_repeats)


def test_runs_of_whole_texts(spark):
    rng = random.Random(8)
    texts = odd_texts() + ["a b " * 4, " ".join(["x", *"a b c".split() * 5, "a", "y\x1cz", "y\x1cz"]), "la " * 200_000]
    texts += [" ".join(w for _ in range(4) for w in words(rng, rng.randint(1, 3)) * rng.randint(1, 7)) for _ in range(300)]
    docs = periodic_runs(documents(spark, texts))
    found = {r.doc_id: r for r in docs.collect()}
    digests = {r.doc_id: r for r in queries.periodic_run_digests(documents(spark, texts)).collect()}
    for i, text in enumerate(texts, 1):
        row = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        runs = [(0, len(row), 1)] if len(set(row)) == 1 and len(row) > 5 else runs_by_comparing(row, 6, 4) if len(row) < 5000 else []
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        collapsed = " ".join(w for k, w in enumerate(row) if k not in dropped)
        assert (found[i].n_words, [tuple(r) for r in found[i].runs], found[i].collapsed) == (len(row), runs, collapsed)
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        expected = (*best, 1000 * best[1] // best[2]) if best else (None,) * 4
        listed = "".join(f"{a},{b},{c}\n" for a, b, c in runs)
        digest = digests[i]
        assert (digest.n_runs, digest.start, digest.length, digest.period, digest.exponent_milli) == (len(runs), *expected)
        assert digest.runs_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert digest.collapsed_sha256 == hashlib.sha256(collapsed.encode()).hexdigest()
    assert docs.limit(0).count() == 0
    with pytest.raises(ValueError):
        periodic_runs(docs, min_repeats=2)


def test_spelling_variants_equal_those_by_comparing_all_words(spark):
    rng = random.Random(4)
    base = ["".join(rng.choices("abcéß", k=rng.randint(4, 9))) for _ in range(50)] + ["aaaaa", "aaaaaa", "aaaaaaa", "bcbcbcbc", "cbcbcbcb", "ababa", "babab"]

    def changed(word: str) -> str:
        i = rng.randrange(len(word))
        return rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice("abcé") + word[i:], word[:i] + rng.choice("abcß") + word[i + 1 :]])

    typos = [changed(rng.choice(base)) for _ in range(150)]
    found = [w.upper() if w.isascii() and rng.random() < 0.3 else w for w in base + typos for _ in range(rng.randint(2, 12))]
    found += ["verde"] * 3 + ["verden"] * 8 + ["verdent"] * 40  # a form that has a form itself
    texts = [" ".join(found), None, "", "x" * 40_000 + " 12 " + "É÷aaaa " * 4, *["y" * 3000] * 3, "y" * 2999] + ["y" * 2999] * 9
    docs = documents(spark, texts)
    rows = spelling_variants(docs).collect()

    con = duckdb.connect()
    con.execute("CREATE TABLE documents(text TEXT)")
    con.executemany("INSERT INTO documents VALUES (?)", [(t,) for t in texts])
    expected = {w: (n, near, form, form_n) for w, n, near, form, form_n in con.execute(NEAR_WORDS_SQL).fetchall()}
    assert {r.word: (r.n, r.n_near, r.form, r.form_n) for r in rows} == expected and len(rows) == len(expected)
    forms = {r.word: r.form for r in rows}
    for r in rows:
        root = r.word
        while forms[root]:
            root = forms[root]
        assert r.root == root
    assert sum(r.form is not None for r in rows) > 30 and any(forms[r.form] for r in rows if r.form)
    assert spelling_variants(docs.limit(0)).count() == 0


@given(pairs=st.permutations(range(6)), places=st.sets(st.integers(0, 9), min_size=3, max_size=6))
def test_pivots_are_the_rarest_pairs_apart(pairs, places):
    found = list(zip(pairs, sorted(places)))
    chosen = pivots(found)
    common = {place: c for c, place in found}
    least = min(a + b for a, i in found for b, j in found if j - i >= 2)
    assert chosen[1] - chosen[0] >= 2 and common[chosen[0]] + common[chosen[1]] == least
