"""Tokenising and packing against the public libraries."""

from __future__ import annotations

import os
import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from rows import documents, odd_texts, words

from ratecraft.llm.byte_bpe import SPLIT_PATTERN, Transducer, decode, decoded, encoded, read_ranks
from ratecraft.llm.packing import WordTokenizer, pack, piece_lengths

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def reference():
    import tiktoken

    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(RANKS), special_tokens={})


@pytest.fixture(scope="module")
def transducer():
    return Transducer(read_ranks(RANKS), limit=2000)  # small, so that states are forgotten on the way


@settings(max_examples=300, deadline=None)
@given(text=st.text(max_size=60) | st.text("aeinorst 'l.\n1é漢🙂", max_size=80))
def test_transducer_encodes_like_the_library(reference, transducer, text):
    ids = transducer.encode(regex.findall(SPLIT_PATTERN, text)).tolist()
    assert ids == reference.encode_ordinary(text)
    assert "".join(decode(ids, transducer.tokens, block=3)) == text


def test_tokens_are_emitted_before_the_piece_ends(transducer):
    read = []

    def data():
        for byte in b" internationalisation" * 3:
            read.append(byte)
            yield byte

    next(transducer.emit(data()))
    assert len(read) < 25


def test_encoding_and_decoding_whole_tables(spark, reference):
    texts = odd_texts()
    rows = encoded(documents(spark, texts), RANKS).withColumn("back", decoded("ids", RANKS)).collect()
    assert {r.doc_id: (r.ids, r.back) for r in rows} == {i + 1: (reference.encode_ordinary(t or ""), t or "") for i, t in enumerate(texts)}
    assert encoded(documents(spark, texts).limit(0), RANKS).count() == 0
    assert spark.sql("SELECT cast(null as array<int>) AS ids").select(decoded("ids", RANKS)).first()[0] is None


def test_word_by_word_ids_equal_whole_text_ids():
    from tokenizers import Tokenizer

    rng = random.Random(1)
    texts = [t or "" for t in odd_texts()] + ["".join(rng.choices("abS's <|endoftext|>.é̈12\n \x1d", k=50)) for _ in range(300)]
    whole = Tokenizer.from_file(WORDS).encode_batch(texts, add_special_tokens=False)
    assert [ids.tolist() for ids in WordTokenizer(WORDS, remember=10).encode(texts)] == [e.ids for e in whole]


@pytest.mark.parametrize("capacity", [16, 4096])
def test_pieces_cover_documents_and_fill_sequences(spark, capacity):
    rng = random.Random(9)
    texts = odd_texts() + [" ".join(words(rng, rng.randint(0, 40))) for _ in range(150)]
    pieces = pack(documents(spark, texts).repartition(5), WORDS, capacity=capacity).collect()
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p.ids) == 4 * p.length
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append((p.offset, p.length))
    expected = WordTokenizer(WORDS).encode([t or "" for t in texts])
    for i, ids in enumerate(expected, 1):
        own = sorted(by_doc[i], key=lambda p: p.start)
        assert [p.start for p in own] == list(accumulate((p.length for p in own[:-1]), initial=0))
        assert np.frombuffer(b"".join(p.ids for p in own), "<u4").tolist() == [*ids.tolist(), 2]
        assert {p.doc_tokens for p in own} == {len(ids) + 1}
    lengths = []
    for places in by_sequence.values():
        places.sort()
        assert [a for a, _ in places] == list(accumulate((n for _, n in places[:-1]), initial=0))
        lengths.append(sum(n for _, n in places))
    assert all(n & (n - 1) == 0 and n <= capacity for n in lengths)
    assert sum(n < capacity for n in lengths) <= capacity.bit_length()
    assert pack(documents(spark, texts).limit(0), WORDS).count() == 0


def test_piece_lengths_are_powers_of_two():
    assert piece_lengths(21, 8) == [8, 8, 4, 1]
    assert piece_lengths(8, 8) == [8]
