"""Drop ingest exactly once, zip archive reading, and the streaming jobs on lines the tests write."""

from __future__ import annotations

import io
import os
import tempfile
import zipfile

from pyspark.sql import functions as F

from ratecraft.sources.archives import read_archive_members
from ratecraft.sources.drops import QUARANTINE_SCHEMA, RATING_LOG_SCHEMA, AppendLog, load_rating_drops
from ratecraft.sources.tables import RATINGS_SCHEMA
from ratecraft.streaming.movie_stats import movie_rating_stats, read_upsert_table, start_movie_stats_stream
from ratecraft.streaming.rating_drops import read_quarantine, read_rating_log, start_drop_stream

LINES = [
    ("drops/2008-01-01/ratings-000-00.dat", 1, "1::10::4.5::946684799"),
    ("drops/2008-01-01/ratings-000-00.dat", 2, "user::movie::stars::time"),
    ("drops/2008-01-01/ratings-000-00.dat", 3, "2::11::3,5::946684800"),
    ("drops/2008-01-01/ratings-000-00.dat", 4, "3::12::4::946684801\r"),
    ("drops/2008-01-02/ratings-001-00.dat", 1, ""),
    ("drops/2008-01-02/ratings-001-00.dat", 2, "4::13::5"),
    ("drops/2008-01-02/ratings-001-00.dat", 3, "5::14::0::1221004800000"),
]


def lines_df(spark, rows):
    return spark.createDataFrame(rows, "source STRING, line_no BIGINT, line STRING")


def test_load_is_exactly_once_across_reruns(spark):
    root = tempfile.mkdtemp(prefix="drops-")
    log = AppendLog(spark, f"{root}/log", RATING_LOG_SCHEMA)
    bad = AppendLog(spark, f"{root}/bad", QUARANTINE_SCHEMA)
    first = LINES[:4]
    load_rating_drops(lines_df(spark, first + first[:2]), log, bad)
    load_rating_drops(lines_df(spark, LINES + LINES[3:5]), log, bad)
    load_rating_drops(lines_df(spark, LINES), log, bad)
    valid = sorted((r.source[-10:], r.line_no, r.rating, r.rated_epoch) for r in log.read().collect())
    assert valid == [("000-00.dat", 1, 4.5, 946684799), ("000-00.dat", 4, 4.0, 946684801), ("001-00.dat", 3, 0.0, 1221004800000)]
    keys = [(r.source, r.line_no) for r in log.read().collect()] + [(r.source, r.line_no) for r in bad.read().collect()]
    assert sorted(keys) == sorted({(s, n) for s, n, _ in LINES})
    reasons = {r.line_no: r.reason for r in bad.read().where(F.col("source").endswith("001-00.dat")).collect()}
    assert set(reasons) == {1, 2}


def test_resume_after_a_partly_visible_load(spark):
    root = tempfile.mkdtemp(prefix="drops-")
    log = AppendLog(spark, f"{root}/log", RATING_LOG_SCHEMA)
    bad = AppendLog(spark, f"{root}/bad", QUARANTINE_SCHEMA)
    # A stopped load left only the first valid row behind.
    log.append(spark.createDataFrame([(LINES[0][0], 1, 1, 10, 4.5, 946684799)], RATING_LOG_SCHEMA))
    load_rating_drops(lines_df(spark, LINES), log, bad)
    assert sorted((r.source, r.line_no) for r in log.read().collect()) == sorted(
        [(LINES[0][0], 1), (LINES[0][0], 4), (LINES[6][0], 3)]
    )


def make_zip(path, text):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        archive.writestr("ratings.dat", text)
        archive.writestr("other.txt", "not read\n")
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "wb") as out:
        out.write(buffer.getvalue())


def test_archive_round_trip(spark):
    root = tempfile.mkdtemp(prefix="zips-")
    make_zip(f"{root}/drops/a/one.dat.zip", "1::2::3::4\r\n\nlast line\n")
    make_zip(f"{root}/b.zip", "x\n")
    rows = sorted(tuple(r) for r in read_archive_members(spark, root, "ratings.dat").collect())
    assert rows == [
        ("b", "ratings.dat", 1, "x"),
        ("drops/a/one.dat", "ratings.dat", 1, "1::2::3::4"),
        ("drops/a/one.dat", "ratings.dat", 2, ""),
        ("drops/a/one.dat", "ratings.dat", 3, "last line"),
    ]


def test_drop_stream_restarts_without_loss_or_repeats(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    args = dict(
        landing=f"{root}/landing",
        rating_log_path=f"{root}/log",
        quarantine_path=f"{root}/bad",
        checkpoint=f"{root}/ckpt",
        max_files_per_trigger=1,
    )
    lines_df(spark, LINES[:4]).coalesce(1).write.parquet(f"{root}/landing/w1")
    start_drop_stream(spark, **args).awaitTermination()
    lines_df(spark, LINES[2:]).coalesce(1).write.parquet(f"{root}/landing/w2")
    start_drop_stream(spark, **args).awaitTermination()
    start_drop_stream(spark, **args).awaitTermination()
    valid = read_rating_log(spark, args["rating_log_path"]).collect()
    bad = read_quarantine(spark, args["quarantine_path"]).collect()
    assert len(valid) == 3 and len(bad) == 4
    assert len({(r.source, r.line_no) for r in valid + bad}) == 7


def test_movie_stats_stream_upserts_and_restarts(spark):
    root = tempfile.mkdtemp(prefix="stats-")
    rows1 = [(1, 10, 4.0, 100), (2, 10, float("nan"), 300), (3, None, 2.0, 50)]
    rows2 = [(4, 10, 2.0, 10), (5, 11, None, 20), (6, None, 4.0, None)]
    spark.createDataFrame(rows1, RATINGS_SCHEMA).coalesce(1).write.parquet(f"{root}/in/w1")
    args = dict(source=f"{root}/in", table=f"{root}/table", checkpoint=f"{root}/ckpt")
    start_movie_stats_stream(spark, **args).awaitTermination()
    spark.createDataFrame(rows2, RATINGS_SCHEMA).coalesce(1).write.parquet(f"{root}/in/w2")
    start_movie_stats_stream(spark, **args).awaitTermination()
    out = {r.movie_id: (r.n, r.mean_rating, r.last_epoch) for r in movie_rating_stats(read_upsert_table(spark, args["table"])).collect()}
    assert out == {10: (2, 3.0, 300), 11: (0, None, 20), None: (2, 3.0, 50)}


def test_archive_lines_of_odd_members(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("ratecraft.sources.archives.BYTES_AT_ONCE", 10)
    folder = tmp_path / "a+b (1)"
    folder.mkdir()
    with zipfile.ZipFile(folder / "x.zip", "w") as archive:
        archive.writestr("ratings.dat", "one\r\n\r\n\ntwo\r\r\nlonger than ten\x85\nend\r")
    with zipfile.ZipFile(folder / "y.zip", "w") as archive:
        archive.writestr("ratings.dat", "")
    rows = sorted(tuple(r) for r in read_archive_members(spark, str(folder), "ratings.dat").collect())
    lines = ["one", "", "", "two\r", "longer than ten\x85", "end\r"]
    assert rows == [("x", "ratings.dat", i, line) for i, line in enumerate(lines, 1)]


def test_listing_names_every_file_once_and_notices_changes(spark, tmp_path):
    from ratecraft.operators.store import SharedFiles

    for name in ("a.parquet", "b, c}.parquet", "deep/d.parquet"):
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text("x")
    files = SharedFiles(spark)
    before = files.listing(str(tmp_path))
    assert len(before) == 3 and files.listing(str(tmp_path)) == before
    (tmp_path / "deep/d.parquet").write_text("longer")
    assert len(set(files.listing(str(tmp_path))) - set(before)) == 1
    assert len(files.listing(str(tmp_path / "a.parquet"))) == 1
