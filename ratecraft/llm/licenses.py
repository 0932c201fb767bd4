"""Licences that texts state, in notices and in identifier tags.

One Aho-Corasick automaton finds the phrases of notices among a text's words, another the tags that
come before a licence expression, such as ``MIT OR (GPL-2.0-or-later WITH Classpath-exception-2.0)``.
A shunting-yard parser evaluates the expression: what binds the reader is the freest choice of an
``or``, the strictest part of an ``and``, and less than the licence itself where an exception goes with it.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Words of notices, in lower case, and the licence they name.
NOTICES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "creative commons attribution noderivatives": "cc-by-nd",
    "cc by": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "released into the public domain": "public-domain",
    "all rights reserved": "all-rights-reserved",
}

#: Text before a licence expression, in lower case.
TAGS = ("spdx-license-identifier:", "license-expression:", '"license":')

#: How far each licence restricts the use of a text, from 0 (not at all) to 1 (no use).
RESTRICTIONS = {
    "public-domain": 0.0, "cc0": 0.0, "unlicense": 0.0, "0bsd": 0.0,
    "mit": 0.1, "bsd": 0.1, "isc": 0.1, "zlib": 0.1, "apache": 0.1, "bsl": 0.1, "psf": 0.1, "cc-by": 0.2,
    "mpl": 0.4, "epl": 0.4, "lgpl": 0.4, "cc-by-sa": 0.5, "gpl": 0.6, "agpl": 0.7,
    "cc-by-nd": 0.9, "cc-by-nc": 0.9, "cc-by-nc-sa": 0.9, "cc-by-nc-nd": 0.9, "all-rights-reserved": 1.0,
}
OTHER, OTHER_RESTRICTION = "other", 1.0  # for identifiers that aren't listed, as nothing is known of what they grant
EXCEPTION = 0.1  # by how much an exception lessens a restriction

PRECEDENCE = {"or": 1, "and": 2, "with": 3}
TOKEN = re.compile(r"""[ \t"']*([()]|[a-z0-9](?:[a-z0-9.:+-]*[a-z0-9+])?)""")
VERSION = re.compile(r"-\d|[+]|-only$|-or-later$")
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))  # A-Z in lower case
#: The same, with a space for what is neither a letter nor a digit of ASCII, nor a byte of another character.
WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in LETTERS)


class Terms(NamedTuple):
    """What a licence expression, or a part of it, comes to."""

    labels: frozenset[str]
    restriction: float


def licence_terms(identifier: str) -> Terms:
    """The terms of one licence; its version, as in ``gpl-3.0-or-later``, makes no difference."""
    name = VERSION.split(identifier, maxsplit=1)[0]
    return Terms(frozenset([name]), RESTRICTIONS[name]) if name in RESTRICTIONS else Terms(frozenset([OTHER]), OTHER_RESTRICTION)


def evaluate(text: str, start: int = 0) -> Terms | None:
    """The terms of the licence expression in lower case that begins at ``start``; None if there is none.

    The expression goes on as long as the text continues it. An operator without a second licence and
    brackets without a partner are passed over.
    """
    values: list[Terms] = []
    operators: list[str] = []

    def apply() -> None:
        operator, right, left = operators.pop(), values.pop(), values.pop()
        if operator == "with":
            values.append(Terms(left.labels, max(0.0, left.restriction - EXCEPTION)))
        else:
            choose = min if operator == "or" else max
            values.append(Terms(left.labels | right.labels, choose(left.restriction, right.restriction)))

    complete = False  # whether an operator or a closing bracket may follow
    while match := TOKEN.match(text, start):
        token, start = match[1], match.end()
        if complete and token in PRECEDENCE:
            while operators and PRECEDENCE.get(operators[-1], 0) >= PRECEDENCE[token]:
                apply()
            operators.append(token)
            complete = False
        elif complete and token == ")" and "(" in operators:
            while operators[-1] != "(":
                apply()
            operators.pop()
        elif not complete and token == "(":
            operators.append(token)
        elif not complete and token not in PRECEDENCE and token != ")":
            values.append(licence_terms(token))
            complete = True
        else:
            break
    while operators and not complete:
        complete = operators.pop() != "("
    while operators:
        if operators[-1] == "(":
            operators.pop()
        else:
            apply()
    return values[0] if values else None


@lru_cache(maxsize=8)
def automaton(phrases: tuple[str, ...]) -> ahocorasick.Automaton:
    """Finds phrases in UTF-8 texts whose bytes are given as one character each."""
    found = ahocorasick.Automaton()
    for phrase in phrases:
        key = phrase.encode().decode("latin-1")
        found.add_word(key, (len(key), phrase))
    found.make_automaton()
    return found


def find_notices(words: list[bytes], phrases: Iterable[str]) -> list[tuple[int, str]]:
    """(place of the first word, phrase) wherever the words of a phrase stand in a row, in order.

    Of phrases that start at the same word the longest counts.
    """
    spaced = b" ".join([b"", *words, b""]).decode("latin-1")
    found = {}
    for end, (length, phrase) in automaton(tuple(f" {p} " for p in phrases)).iter(spaced):
        found[end + 1 - length] = phrase  # a longer phrase ends later
    notices, word, counted = [], 0, 0
    for start in sorted(found):
        word += spaced.count(" ", counted, start)
        counted = start
        notices.append((word, found[start].strip()))
    return notices


def find_expressions(text: str) -> list[Terms]:
    """The terms of every licence expression that follows a tag; ``text`` is in lower case."""
    ends = [end + 1 for end, _ in automaton(TAGS).iter(text)]
    return [terms for end in ends if (terms := evaluate(text, end))]


def scan_licenses(docs: DataFrame, notices: dict[str, str] | None = None) -> DataFrame:
    """Licences named in each row's whole text.

    Words are runs of letters and digits, with A-Z in lower case; all characters beyond ASCII count
    as letters. ``notices`` maps the words of a notice, in lower case and joined by single spaces, to
    the label of its licence; a label without an entry in ``RESTRICTIONS`` counts as unrestricted.
    Returns doc_id, n_words, notices (word, the place of the first word from 0, and phrase, in order),
    labels (of notices and licence expressions, sorted, once each) and restriction: how far the
    strictest of them restricts the use of the text, from 0, as where none is found, to 1. Null and
    empty texts have no words; repeated rows are scanned one by one.
    """
    labels = NOTICES if notices is None else notices

    def scanned(text: str) -> tuple[int, list[int], list[str], list[str], float]:
        data = text.encode()
        words = data.translate(WORDS).split()
        places = find_notices(words, labels)
        named = {labels[phrase] for _, phrase in places}
        terms = find_expressions(data.translate(LETTERS).decode("latin-1"))
        strictest = max([RESTRICTIONS.get(label, 0.0) for label in named] + [t.restriction for t in terms], default=0.0)
        named = named.union(*(t.labels for t in terms))
        return len(words), [word for word, _ in places], [phrase for _, phrase in places], sorted(named), strictest

    @F.pandas_udf("n_words bigint, word array<bigint>, phrase array<string>, labels array<string>, restriction double")
    def scan(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(list(map(scanned, texts)), columns=["n_words", "word", "phrase", "labels", "restriction"])

    found = docs.select("doc_id", scan(F.coalesce("text", F.lit(""))).alias("found"))
    places = F.arrays_zip("found.word", "found.phrase")
    return found.select("doc_id", "found.n_words", places.alias("notices"), "found.labels", "found.restriction")
