"""Field parsing, title years and rating years on small hand-made lines."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratecraft.functions.years import epoch_year, first_year, suffix_year
from ratecraft.sources.movie_lines import movie_catalog, parse_movie_lines
from ratecraft.sources.rating_lines import judge_rating_lines, parse_rating_lines


def test_rating_line_fields(spark):
    lines = spark.createDataFrame(
        [
            ("a", 1, "1::10::4.5::946684799"),
            ("a", 2, "2::x::3::946684800"),
            ("a", 3, " 3 :: 11 :: 4 :: 5 "),
            ("a", 4, "4::12::3,5::7"),
            ("a", 5, "5::13::2::8::9"),
            ("a", 6, ""),
            ("a", 7, "6::14::1\r"),
            ("a", 8, "7::15::0::1221004800000\r"),
            ("a", 9, "99999999999999999999::1::1::1"),
        ],
        "source STRING, line_no BIGINT, line STRING",
    )
    rows = {r.line_no: tuple(r)[2:] for r in parse_rating_lines(lines).collect()}
    assert rows[1] == (1, 10, 4.5, 946684799)
    assert rows[2] == (2, None, 3.0, 946684800)
    assert rows[3] == (3, 11, 4.0, 5)
    assert rows[4] == (4, 12, None, 7)
    assert rows[5] == (None, None, None, None)
    assert rows[6] == (None, None, None, None)
    assert rows[7] == (6, 14, 1.0, None)
    assert rows[8] == (7, 15, 0.0, 1221004800000)
    assert rows[9] == (None, 1, 1.0, 1)
    judged = {r.line_no: r.reason for r in judge_rating_lines(lines).collect()}
    assert sorted(k for k, v in judged.items() if v is None) == [1, 3, 8]


def test_movie_line_fields(spark):
    lines = spark.createDataFrame(
        [
            (1, '1::"Q" Town: II (1999)::A'),
            (2, "2::T (2000)::A::B"),
            (3, "3::Solo"),
            (4, ""),
            (5, " 7::Lead Blank (1990)::C\r"),
            (6, "x8::Bad Id (1991)::D"),
            (7, "7::Later Copy (1995)::E"),
        ],
        "line_no BIGINT, line STRING",
    )
    parsed = {r.line_no: tuple(r)[1:] for r in parse_movie_lines(lines).collect()}
    assert parsed[1] == (1, '"Q" Town: II (1999)', "A")
    assert parsed[2] == (2, "T (2000)", "A::B")
    assert parsed[3] == (3, "Solo", "")
    assert parsed[4] == (None, "", "")
    assert parsed[5] == (7, "Lead Blank (1990)", "C")
    assert parsed[6][0] is None
    catalog = {r.movie_id: (r.title, r.line_no) for r in movie_catalog(parse_movie_lines(lines)).collect()}
    assert catalog[7] == ("Lead Blank (1990)", 5)
    assert set(catalog) == {1, 2, 3, 7}


@pytest.mark.parametrize(
    "title, first, suffix",
    [
        ("Robot 3000 (1996)", 3000, 1996),
        ("1492 Sails (1992)", 1492, 1992),
        ("2001 Moons (1968)", 2001, 1968),
        ("Untitled", None, None),
        ("Trailing Blank (1977)  ", 1977, 1977),
        ("12345 Digits", 1234, None),
    ],
)
def test_title_years(spark, title, first, suffix):
    row = spark.createDataFrame([(title,)], "t STRING").select(
        first_year(F.col("t")).alias("a"), suffix_year(F.col("t")).alias("b")
    ).first()
    assert (row.a, row.b) == (first, suffix)


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Tokyo"])
def test_epoch_year_ignores_session_time_zone(spark, zone):
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(946684799,), (946684800,), (None,), (-1,)], "e BIGINT")
        years = [r.y for r in df.select(epoch_year(F.col("e")).alias("y")).collect()]
    finally:
        spark.conf.unset("spark.sql.session.timeZone")
    assert years == [1999, 2000, None, 1969]


def test_open_range_excludes_bounds(spark):
    df = spark.createDataFrame([(25,), (26,), (74,), (75,), (None,)], "age INT")
    kept = [r.age for r in df.where((F.col("age") > 25) & (F.col("age") < 75)).collect()]
    assert sorted(kept) == [26, 74]


def reference_parse(line: str):
    """The parsing rules stated plainly in Python, for comparison."""
    import re

    if line.endswith("\r"):
        line = line[:-1]
    parts = line.split("::")
    if len(parts) > 4:
        return (None, None, None, None)
    parts = [re.sub(r"^[ \t]+|[ \t]+$", "", p) for p in parts] + [None] * (4 - len(parts))

    def integer(t):
        if t is None or not re.fullmatch(r"[+-]?[0-9]+", t):
            return None
        v = int(t)
        return v if -(2**63) <= v < 2**63 else None

    def decimal(t):
        if t is None or not re.fullmatch(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)", t):
            return None
        return float(t)

    return (integer(parts[0]), integer(parts[1]), decimal(parts[2]), integer(parts[3]))


def test_rating_parser_against_plain_rules(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    field = st.one_of(
        st.integers(-5, 10**12).map(str),
        st.sampled_from(["3.5", "3,5", "4.", ".5", "x1", "", " 7 ", "\t8", "99999999999999999999", "1e3", "+2", "-0"]),
    )
    line = st.builds(
        lambda fs, sep, cr: sep.join(fs) + ("\r" if cr else ""),
        st.lists(field, min_size=1, max_size=6),
        st.sampled_from(["::", " :: "]),
        st.booleans(),
    )

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(line, min_size=1, max_size=40))
    def check(lines):
        df = spark.createDataFrame([("s", i, l) for i, l in enumerate(lines)], "source STRING, line_no BIGINT, line STRING")
        got = {r.line_no: tuple(r)[2:] for r in parse_rating_lines(df).collect()}
        for i, l in enumerate(lines):
            assert got[i] == reference_parse(l), (l, got[i])

    check()


def reference_movie_parse(line: str):
    """Catalog parsing rules stated plainly in Python, for comparison."""
    import re

    if line.endswith("\r"):
        line = line[:-1]
    parts = line.split("::", 2) + ["", ""]
    id_text = re.sub(r"^[ \t]+|[ \t]+$", "", parts[0])
    movie_id = int(id_text) if re.fullmatch(r"[+-]?[0-9]+", id_text) and -(2**63) <= int(id_text) < 2**63 else None
    return (movie_id, parts[1], parts[2])


def test_movie_parser_against_plain_rules(spark):
    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    piece = st.sampled_from(["12", " 7", "x9", "", "Title (1999)", '"Q" Town: II', "A|B", "::", ":", "Ünïcødé 映画", "  "])
    line = st.builds(lambda ps, cr: "::".join(ps) + ("\r" if cr else ""), st.lists(piece, min_size=1, max_size=5), st.booleans())

    @settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
    @given(st.lists(line, min_size=1, max_size=40))
    def check(lines):
        df = spark.createDataFrame([(i, l) for i, l in enumerate(lines)], "line_no BIGINT, line STRING")
        got = {r.line_no: tuple(r)[1:] for r in parse_movie_lines(df).collect()}
        for i, l in enumerate(lines):
            assert got[i] == reference_movie_parse(l), (l, got[i])

    check()
