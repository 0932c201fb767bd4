"""The corpus pipeline on small tables."""

from __future__ import annotations

import random

from rows import documents, odd_texts, words

import corpus_pipeline


def test_each_stage_takes_effect(spark, tmp_path):
    # Made-up documents: two exact copies, a near copy, a shared passage and toxic words that the labels mark.
    rng = random.Random(11)
    base, passage = words(rng, 400), " ".join(words(rng, 70))
    near = [*base[:200], "changed", *base[201:]]
    texts = [" ".join(base), " ".join(base), " ".join(near)] + [" ".join([*words(rng, 60), passage, *words(rng, 60)]) for _ in range(3)]
    texts += [" ".join([*words(rng, 50), *(["horrid", "vile", "nasty"] if i % 2 else [])]) for i in range(200)]
    docs = documents(spark, texts + odd_texts())
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    marks = [(i, 1, int(i > 6 and i % 2 == 0)) for i in range(4, 207)]
    spark.createDataFrame(marks, "doc_id bigint, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")

    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, str(tmp_path))
        assert out.columns == docs.columns
        kept[name] = {r.doc_id: r.text for r in out.collect()}
        docs = out
    toxic = set(range(8, 207, 2))
    assert len(toxic & set(kept["toxicity"])) < 5 and len(set(kept["toxicity"])) > 110
    assert 1 not in kept["exact_dedup"] and 2 in kept["exact_dedup"] and 3 in kept["exact_dedup"]
    assert len({2, 3} & set(kept["near_dedup"])) == 1
    middle = " ".join(passage.split()[30:40])
    assert [i for i in (4, 5, 6) if middle in kept["substring_dedup"][i]] == [4]
    packed = corpus_pipeline.run(spark, str(tmp_path))
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == set(kept["substring_dedup"])
