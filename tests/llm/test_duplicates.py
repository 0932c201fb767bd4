"""Exact copies, near copies and repeated passages against plain computations."""

from __future__ import annotations

import random
import re
import time
from collections import defaultdict

import duckdb
import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from rows import documents, odd_texts, words

from ratecraft.llm.exact_copies import EXACT_COPIES_SQL, exact_copies, without_exact_copies
from ratecraft.llm.passages import chunk_edges, repeated_passages, without_repeated_passages
from ratecraft.llm.simhash import close_pairs, near_copies, without_near_copies
from ratecraft.llm.tables import connected_components, written


def components(nodes, links) -> dict:
    """Smallest node that each node reaches."""
    part = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(part[a], part[b])
            changed |= part[a] != low or part[b] != low
            part[a] = part[b] = low
    return part


def plain_fingerprint(text: str | None) -> int:
    tokens = (text or "").encode().lower().split()
    shingles = [b" ".join(tokens[i : i + 4]) for i in range(max(1, len(tokens) - 3))] if tokens else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


@pytest.mark.parametrize("first_bytes, growth", [(1, 30), (256, 16)])
def test_exact_copies_match_grouping_by_text(spark, first_bytes, growth):
    rng = random.Random(2)
    texts = odd_texts() + ["".join(rng.choices("ab", k=rng.randint(0, 6))) for _ in range(200)] + ["same"] * 50
    frame = documents(spark, texts)
    got = {tuple(r) for r in exact_copies(frame, first_bytes, growth).collect()}
    table = duckdb.connect()
    table.execute("CREATE TABLE documents (doc_id BIGINT, text VARCHAR)")
    table.executemany("INSERT INTO documents VALUES (?, ?)", [[i + 1, t] for i, t in enumerate(texts)])
    assert got == {tuple(r) for r in table.execute(EXACT_COPIES_SQL).fetchall()}


def test_exact_copies_without_ids_and_without_rows(spark):
    frame = spark.createDataFrame([(None, "a"), (None, "a"), (3, "b"), (3, "b"), (None, "b")], "doc_id bigint, text string")
    got = sorted((str(r.doc_id), str(r.keep_id), r.group_size, r.kept) for r in exact_copies(frame).collect())
    assert got == [("3", "3", 3, True)] * 2 + [("None", "3", 3, False)] + [("None", "None", 2, True)] * 2
    assert exact_copies(frame.limit(0)).count() == 0


def test_filters_keep_columns_and_one_row_of_each_group(spark):
    frame = documents(spark, ["one two three four five", "one two three four five", None, "", "other words are here now"])
    exact = without_exact_copies(frame)
    assert exact.columns == frame.columns
    assert {r.doc_id for r in exact.collect()} == {2, 4, 5}
    near = without_near_copies(frame)
    assert near.columns == frame.columns
    assert {r.doc_id for r in near.collect()} == {1, 3, 5}


def test_close_pairs_are_all_pairs_within_the_distance(spark):
    rng = random.Random(3)
    centres = [rng.getrandbits(64) for _ in range(30)]
    values = list({c ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 6))) for c in centres for _ in range(12)} | {0, 2**64 - 1})
    signed = [v - 2**64 if v >= 2**63 else v for v in values]
    frame = spark.createDataFrame([(v,) for v in signed], "fp bigint")
    for distance in (1, 3, 4):
        expected = {
            (min(a, b), max(a, b))
            for i, a in enumerate(signed)
            for b in signed[:i]
            if ((a ^ b) & (2**64 - 1)).bit_count() <= distance
        }
        got = {tuple(r) for r in close_pairs(frame, distance).collect()}
        assert got == expected


def test_keys_of_close_numbers_are_never_sent_through_the_driver(spark, capsys):
    close_pairs(spark.range(10).select(F.xxhash64("id").alias("fp")), 4).explain()
    assert "Broadcast" not in capsys.readouterr().out


def test_near_copies_match_comparing_all_pairs(spark):
    rng = random.Random(4)
    texts = odd_texts()
    for _ in range(12):
        base = words(rng, 300)
        for _ in range(6):
            copy = list(base)
            for i in rng.sample(range(300), rng.randint(0, 3)):
                copy[i] = "edited"
            texts.append(" ".join(copy))
    fps = {i + 1: plain_fingerprint(t) for i, t in enumerate(texts)}
    links = [(a, b) for a in fps for b in fps if a < b and (fps[a] ^ fps[b]).bit_count() <= 4]
    expected = components(fps, links)
    got = near_copies(documents(spark, texts)).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{fps[i]:016x}", expected[i]) for i in fps}
    assert len(got) == len(texts)
    assert near_copies(documents(spark, texts).limit(0)).count() == 0


def test_components_of_chains_stars_and_single_links(spark):
    rng = random.Random(6)
    chain = rng.sample(range(1000, 1200), 200)
    links = list(zip(chain, chain[1:])) + [(5, i) for i in range(10, 90)] + [(7, 7), (1, 2), (2, 1)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    expected = components({x for link in links for x in link}, links)
    del expected[7]  # a link to itself joins nothing
    assert got == expected


def test_planted_passages_are_found_and_cut_once(spark):
    rng = random.Random(7)
    passage = " ".join(words(rng, 60))
    texts = [" ".join([*words(rng, 80), passage if i % 3 == 0 else "", *words(rng, 90 + i)]) for i in range(60)]
    line = "the same short line in all of them"
    frame = documents(spark, [t + "\n" + line for t in texts] + odd_texts())
    found = defaultdict(list)
    for r in repeated_passages(frame).collect():
        found[r.doc_id].append(r)
    holders = {i + 1 for i in range(60) if i % 3 == 0}
    assert {i for i in found if i <= 60} == holders - {1}
    assert all(r.first_doc_id == 1 and passage.encode()[50:-50] in texts[i - 1].encode()[r.start - 60 : r.stop + 60] for i in holders - {1} for r in found[i])

    cut = {r.doc_id: r.text for r in without_repeated_passages(frame).collect()}
    middle = " ".join(passage.split()[25:35])
    assert [i for i in range(1, 61) if middle in cut[i]] == [1]
    assert all(cut[i] == texts[i - 1] + "\n" + line for i in range(1, 61) if i not in holders - {1})
    assert cut[61] is None and cut[69] == odd_texts()[8] and cut[70] == ""
    assert len(cut) == 60 + len(odd_texts())
    assert without_repeated_passages(frame.limit(0)).count() == 0


def test_first_holder_has_the_passage_and_not_only_its_phrases(spark):
    rng = random.Random(8)
    passages = [words(rng, 60) for _ in range(2)]
    both = passages[0] + passages[1]
    phrases = [both[i : i + 6] for i in range(0, 120, 3)]
    scattered = [w for p in phrases for w in [*p, *words(rng, 9)]]  # all short phrases, no long part
    texts = [scattered, [*words(rng, 50), *passages[1]], [*words(rng, 50), *passages[0]], [*words(rng, 40), *both, *words(rng, 40)]]
    found = sorted(tuple(r) for r in repeated_passages(documents(spark, [" ".join(t) for t in texts])).collect())
    assert [(r[0], r[4]) for r in found] == [(4, 3), (4, 2)]
    text = " ".join(texts[3]).encode()
    for _, start, stop, n, first in found:
        part = text[start:stop].decode()
        assert part.strip() in " ".join(texts[first - 1]) and len(part.split()) == n >= 40


def test_phrases_from_several_texts_are_not_cut(spark):
    rng = random.Random(9)
    sentence = words(rng, 200)
    sources = [" ".join([*words(rng, 20), *sentence[i : i + 15], *words(rng, 20)]) for i in range(0, 190, 5)]
    frame = documents(spark, [*sources, " ".join(sentence)])
    assert repeated_passages(frame).count() == 0
    assert {r.text for r in without_repeated_passages(frame).collect()} == {*sources, " ".join(sentence)}


def test_filters_tell_rows_with_the_same_id_apart(spark):
    rng = random.Random(10)
    x, y, z = (" ".join(words(rng, 100)) for _ in range(3))
    near = x + " " + x.split()[0]
    schema = "doc_id bigint, text string"
    rows = [(1, x), (1, y), (2, x), (3, z), (3, z), (None, y)]
    assert sorted(map(tuple, without_exact_copies(spark.createDataFrame(rows, schema)).collect())) == sorted([(1, y), (2, x), (3, z)])

    rows = [(1, x), (2, near), (2, y), (3, z), (3, z), (None, z)]
    assert sorted(map(tuple, without_near_copies(spark.createDataFrame(rows, schema)).collect())) == sorted([(1, x), (2, y), (3, z)])

    rows = [(1, x), (2, y + " " + x), (2, z), (3, z), (3, z)]
    got = [r.text for r in without_repeated_passages(spark.createDataFrame(rows, schema)).where("doc_id > 1").collect()]
    middle = [" ".join(t.split()[40:60]) for t in (x, y, z)]
    assert [sum(m in t for t in got) for m in middle] == [0, 1, 1]


@pytest.mark.parametrize("first, last", [(0x4E00, 0x9FFF), (0x3041, 0x3096), (0x0E01, 0x0E2E)])
def test_passages_of_scripts_without_spaces_are_found(spark, first, last):
    rng = random.Random(12)
    passage, *rest = ("".join(chr(rng.randint(first, last)) for _ in range(80)) for _ in range(5))
    texts = [rest[0] + passage + rest[1], rest[2] + passage + rest[3]]
    found = repeated_passages(documents(spark, texts)).collect()
    assert [(r.doc_id, r.first_doc_id) for r in found] == [(2, 1)]
    part = texts[1].encode()[found[0].start : found[0].stop].decode()
    assert part in passage and len(part) == found[0].words >= 40


def test_every_passage_of_fifty_words_is_found(spark):
    rng = random.Random(13)
    passages = [words(rng, 50) for _ in range(1500)]
    texts = [" ".join([*words(rng, 30), *p, *words(rng, 30)]) for p in passages * 2]
    assert {r.doc_id for r in repeated_passages(documents(spark, texts)).collect()} == set(range(1501, 3001))
    text = " ".join(words(rng, 50_000)).encode()
    edges = chunk_edges(np.frombuffer(text, np.uint8), 4)[0].tolist()
    assert max(len(text[a:b].split()) for a, b in zip(edges, edges[1:])) <= 8


def test_written_tables_leave_no_shuffled_rows_on_disk(spark):
    disk = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled() -> set[str]:
        return set(re.findall(r"shuffle_\d+_\d+", disk.getAllFiles().mkString(" ")))

    before = shuffled()
    table = written(spark.range(1000).repartition(3, "id"), "numbers")
    until = time.monotonic() + 20
    while shuffled() - before and time.monotonic() < until:  # Spark deletes them in the background
        time.sleep(0.2)
    assert not shuffled() - before
    assert table.count() == 1000
