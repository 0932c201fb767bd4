"""Block and allow rules for page addresses, looked up in cascades of Bloom filters.

A single Bloom filter may report keys that are not on its list. A cascade corrects it: the second
filter holds the first one's false positives among all keys that occur in the corpus, the third
holds the listed keys that the second wrongly reports, and so on until none is left. For every key
of that universe the answer is then exact, without a join and with a few bits for each listed key.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: The verdicts of the rules used by default, by plain string comparison.
URL_VERDICTS_SQL = """
WITH parts AS (
    SELECT page_id, CASE WHEN strpos(url, '://') > 0 THEN substr(url, strpos(url, '://') + 3) ELSE '' END AS rest
    FROM pages
), hosts AS (
    SELECT page_id, translate(regexp_extract(rest, '^[^/?#]*'), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(rest, '^[^/?#]*([^?#]*)', 1) AS path
    FROM parts
), rules(verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), ranked AS (
    SELECT page_id, host, path, rule_host || rule_path AS rule, verdict,
           row_number() OVER (PARTITION BY page_id ORDER BY length(rule_host || rule_path) DESC NULLS LAST) AS place
    FROM hosts LEFT JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host)) AND starts_with(path, rule_path)
)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict FROM ranked WHERE place = 1
"""

DEFAULT_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


@dataclass(frozen=True)
class Bloom:
    """One filter: its bits in words of 64, how many bits it has and how many a key sets."""

    words: tuple[int, ...]
    n_bits: int
    n_hashes: int
    seed: int

    def holds(self, key: Column) -> Column:
        """Whether every bit of the key is set."""
        words = F.from_json(F.lit(json.dumps(self.words)), "array<bigint>")
        found = F.lit(True)
        for place in _places(key, self.n_bits, self.n_hashes, self.seed):
            word = F.get(words, F.floor(place / 64).cast("int"))
            found = found & (F.getbit(word, (place % 64).cast("int")) == 1)
        return found


def _places(key: Column, n_bits: int, n_hashes: int, seed: int) -> list[Column]:
    first, second = F.xxhash64(key, F.lit(2 * seed)), F.xxhash64(key, F.lit(2 * seed + 1))
    n = F.lit(n_bits).cast("bigint")
    return [F.pmod(F.pmod(first, n) + i * F.pmod(second, n), n) for i in range(n_hashes)]


def _bloom(keys: DataFrame, n_keys: int, false_share: float, seed: int) -> Bloom:
    """A filter of the distinct ``key`` values, which reports about ``false_share`` of other keys too."""
    n_hashes = max(1, round(-math.log2(false_share)))
    n_bits = 64 * math.ceil(max(1, n_keys) * n_hashes / math.log(2) / 64)
    places = F.array(*_places(F.col("key"), n_bits, n_hashes, seed))
    words = (
        keys.select(F.explode(places).alias("place"))
        .groupBy(F.floor(F.col("place") / 64).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits"))
    )
    bits = [0] * (n_bits // 64)
    for row in words.collect():  # at most one row for 64 bits, a few bits for each listed key
        bits[row["word"]] = row["bits"]
    return Bloom(tuple(bits), n_bits, n_hashes, seed)


@dataclass(frozen=True)
class Cascade:
    """Filters whose levels hold listed keys and false positives in turn."""

    levels: tuple[Bloom, ...]

    def contains(self, key: Column) -> Column:
        """Whether the key is listed; exact for keys of the universe the cascade was built over."""
        answer = F.lit(len(self.levels) % 2 == 1)
        for i in reversed(range(len(self.levels))):
            answer = F.when(self.levels[i].holds(key), answer).otherwise(F.lit(i % 2 == 1))
        return answer


def build_cascade(listed: DataFrame, others: DataFrame, n_others: int) -> Cascade:
    """The cascade that tells the ``key`` values of ``listed`` from all others in ``others``.

    ``others`` may be as large as the corpus and is read once; about as many of its keys pass the
    first level as there are listed keys, and only those are looked at again. ``n_others`` sizes
    the first level and needs no precision.
    """
    n_listed = listed.count()
    if n_listed == 0:
        return Cascade(())
    share = min(0.5, math.sqrt(0.5) * n_listed / max(1, n_others))
    levels = [_bloom(listed, n_listed, share, 0)]
    inside, outside = listed, others.where(levels[0].holds(F.col("key"))).distinct().join(listed, "key", "left_anti")
    while True:
        passed = [row["key"] for row in outside.collect()]  # about as many as there are listed keys, halved at every level
        if not passed:
            return Cascade(tuple(levels))
        outside = key_table(listed.sparkSession, passed)
        levels.append(_bloom(outside, len(passed), 0.5, len(levels)))
        inside, outside = outside, inside.where(levels[-1].holds(F.col("key")))


def key_table(spark: SparkSession, keys: list[str]) -> DataFrame:
    """A table of the given strings in one column, ``key``."""
    return spark.range(1).select(F.explode(F.from_json(F.lit(json.dumps(keys)), "array<string>")).alias("key"))


def with_host_and_path(pages: DataFrame) -> DataFrame:
    """page_id, host (A-Z in lower case) and path of each url; both empty where ``://`` is missing."""
    url = F.coalesce("url", F.lit(""))
    start = F.instr(url, "://")
    rest = F.when(start > 0, F.expr("substring(coalesce(url, ''), instr(coalesce(url, ''), '://') + 3)")).otherwise("")
    return pages.select("page_id", rest.alias("rest")).select(
        "page_id",
        F.translate(F.regexp_extract("rest", r"^([^/?#]*)", 1), UPPER, LOWER).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )


def url_verdicts(pages: DataFrame, rules: dict[str, str] | None = None) -> DataFrame:
    """Judge every row of ``pages`` (page_id, url) by the longest rule that fits it.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. A rule fits its host and all subdomains
    if the path begins with the rule's path. Returns page_id, host, path, rule (null if none fits)
    and verdict; pages that no rule lists are allowed. A null url, or one without ``://``, has an
    empty host and path and is allowed. Of equally long rules, the last in alphabetical order counts.
    Repeated rows are judged one by one.
    """
    rules = DEFAULT_RULES if rules is None else rules
    spark = pages.sparkSession
    lengths = sorted({len(rule) - rule.index("/") for rule in rules})
    labels = max((rule[: rule.index("/")].count(".") + 1 for rule in rules), default=1)  # longer ends of a host fit no rule
    suffixes = F.array_distinct(F.array(*[F.substring_index("host", ".", -n) for n in range(1, labels + 1)]))
    heads = F.array(*[F.when(F.length("path") >= n, F.substring("path", 1, n)) for n in lengths]) if lengths else F.array().cast("array<string>")
    keys = F.flatten(F.transform(suffixes, lambda s: F.transform(F.array_compact(heads), lambda p: F.concat(s, p))))
    parts = with_host_and_path(pages).withColumn("keys", keys)

    listed, blocked = key_table(spark, list(rules)), [rule for rule, verdict in rules.items() if verdict == "block"]
    universe = parts.select(F.explode("keys").alias("key"))
    n_others = universe.agg(F.approx_count_distinct("key")).first()[0]
    fits = build_cascade(listed, universe, n_others)
    allowed = [rule for rule, verdict in rules.items() if verdict != "block"]
    blocks = build_cascade(key_table(spark, blocked), key_table(spark, allowed), len(allowed))

    fitting = F.filter("keys", lambda key: fits.contains(key))
    longest = F.array_max(F.transform(fitting, lambda key: F.struct(F.length(key).alias("n"), key.alias("rule"))))["rule"]
    return parts.select("page_id", "host", "path", longest.alias("rule")).select(
        "page_id", "host", "path", "rule",
        F.when(F.col("rule").isNotNull() & blocks.contains(F.col("rule")), "block").otherwise("allow").alias("verdict"),
    )
