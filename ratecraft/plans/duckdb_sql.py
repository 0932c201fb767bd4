"""DuckDB statements that state what several jobs return, used as test oracles.

Each statement reads the input tables as views named ``ratings``,
``movie_lines`` and ``year_fixes`` and recomputes its answer from scratch
with plain window functions (a full sort per stratum), the direct way the
distributed jobs avoid. Shared steps are common table expressions.
"""

from __future__ import annotations

# Catalog lines parsed at the first two '::'; one row per readable id, earliest line.
MOVIE_CATALOG_SQL = r"""
movie_text AS (
  SELECT line_no, line, regexp_replace(line, '\r$', '') AS l FROM movie_lines
),
movie_parts AS (
  SELECT line_no, line,
         CASE WHEN strpos(l, '::') = 0 THEN l ELSE substr(l, 1, strpos(l, '::') - 1) END AS id_text,
         CASE WHEN strpos(l, '::') = 0 THEN NULL ELSE substr(l, strpos(l, '::') + 2) END AS rest
  FROM movie_text
),
parsed_movies AS (
  SELECT line_no, line,
         CASE WHEN regexp_matches(regexp_replace(id_text, '^[ \t]+|[ \t]+$', '', 'g'), '^[+-]?[0-9]+$')
              THEN TRY_CAST(regexp_replace(id_text, '^[ \t]+|[ \t]+$', '', 'g') AS BIGINT) END AS movie_id,
         CASE WHEN rest IS NULL THEN '' WHEN strpos(rest, '::') = 0 THEN rest
              ELSE substr(rest, 1, strpos(rest, '::') - 1) END AS title,
         CASE WHEN rest IS NULL OR strpos(rest, '::') = 0 THEN '' ELSE substr(rest, strpos(rest, '::') + 2) END AS genres
  FROM movie_parts
),
catalog AS (
  SELECT movie_id, arg_min(title, line_no) AS title, arg_min(genres, line_no) AS genres, min(line_no) AS line_no
  FROM parsed_movies WHERE movie_id IS NOT NULL GROUP BY movie_id
)
"""

# Prepared rating rows: catalog join, UTC rating year, corrected release year, age, lag.
PREPARED_RATINGS_SQL = MOVIE_CATALOG_SQL + r""",
years AS (
  SELECT coalesce(c.movie_id, f.movie_id) AS movie_id, c.title, c.genres,
         TRY_CAST(regexp_extract(c.title, '[0-9]{4}') AS INTEGER) AS title_year,
         coalesce(f.release_year, TRY_CAST(regexp_extract(c.title, '[0-9]{4}') AS INTEGER)) AS release_year
  FROM catalog c FULL JOIN year_fixes f ON c.movie_id = f.movie_id
),
prepared_full AS (
  SELECT r.user_id, r.movie_id, CASE WHEN isnan(r.rating) THEN NULL ELSE r.rating END AS rating,
         y.title, y.genres,
         CAST(year(DATE '1970-01-01' + CAST(floor(r.rated_epoch / 86400) AS INTEGER)) AS INTEGER) AS year_rated,
         y.release_year, y.title_year
  FROM ratings r LEFT JOIN years y ON r.movie_id = y.movie_id
),
prepared AS (
  SELECT user_id, movie_id, rating, title, genres, year_rated, release_year,
         2020 - release_year AS age, year_rated - release_year AS rating_lag
  FROM prepared_full
)
"""


def _holdout_sql(name: str, source: str, seed: int, p: str) -> str:
    return f"""
{name}_cuts AS (
  SELECT min(rating) AS q0, quantile_cont(rating, 0.25) AS q1, quantile_cont(rating, 0.5) AS q2,
         quantile_cont(rating, 0.75) AS q3 FROM {source}
),
{name}_keyed AS (
  SELECT s.*, CAST((CASE WHEN rating > q1 AND q1 > q0 THEN 1 ELSE 0 END)
                 + (CASE WHEN rating > q2 AND q2 > q1 THEN 1 ELSE 0 END)
                 + (CASE WHEN rating > q3 AND q3 > q2 THEN 1 ELSE 0 END) AS INTEGER) AS stratum,
         md5(concat_ws(':', '{seed}', user_id, movie_id)) AS h
  FROM {source} s, {name}_cuts
),
{name} AS (
  SELECT user_id, movie_id, rating, title, genres, year_rated, release_year, age, rating_lag, stratum,
         row_number() OVER (PARTITION BY stratum ORDER BY h, user_id NULLS FIRST, movie_id NULLS FIRST,
                            rating NULLS FIRST, year_rated NULLS FIRST)
           <= ceil(count(*) OVER (PARTITION BY stratum) * {p}) AS held_out
  FROM {name}_keyed
)"""


# Stratified holdout of the rated prepared rows: seed 1, p = 0.1.
STRATIFIED_HOLDOUT_SQL = (
    "WITH "
    + PREPARED_RATINGS_SQL
    + ",\nframe AS (SELECT * FROM prepared WHERE rating IS NOT NULL),"
    + _holdout_sql("first_holdout", "frame", 1, "0.1")
)

# First holdout after the one-pass cold-start repair.
COLD_START_REPAIR_SQL = STRATIFIED_HOLDOUT_SQL + r""",
first_kept AS (SELECT * FROM first_holdout WHERE NOT held_out),
repaired AS (
  SELECT h.*, h.held_out AND NOT (
      EXISTS (SELECT 1 FROM first_kept k WHERE k.user_id IS NOT DISTINCT FROM h.user_id)
      AND EXISTS (SELECT 1 FROM first_kept k WHERE k.movie_id IS NOT DISTINCT FROM h.movie_id)) AS moved
  FROM first_holdout h
)"""

# Three-way split labels: validation after repair, then test from the rest (seed 2, p = 0.2).
THREE_WAY_SPLIT_SQL = (
    COLD_START_REPAIR_SQL
    + r""",
rest AS (
  SELECT user_id, movie_id, rating, title, genres, year_rated, release_year, age, rating_lag
  FROM repaired WHERE NOT held_out OR moved
),"""
    + _holdout_sql("second_holdout", "rest", 2, "0.2")
    + r""",
labelled AS (
  SELECT user_id, movie_id, rating, title, genres, year_rated, release_year, age, rating_lag, 'validation' AS split
  FROM repaired WHERE held_out AND NOT moved
  UNION ALL
  SELECT user_id, movie_id, rating, title, genres, year_rated, release_year, age, rating_lag,
         CASE WHEN held_out THEN 'test' ELSE 'train' END AS split
  FROM second_holdout
)"""
)

# Train, test and validation rows, the penalty grid and every effect per penalty, in long form.
EFFECTS_SQL = (
    THREE_WAY_SPLIT_SQL
    + r""",
train AS (SELECT * FROM labelled WHERE split = 'train'),
test_rows AS (SELECT * FROM labelled WHERE split = 'test'),
validation_rows AS (SELECT * FROM labelled WHERE split = 'validation'),
modeling AS (SELECT * FROM labelled WHERE split IN ('train', 'test')),
mu AS (SELECT avg(rating) AS mu, count(*) AS n FROM train),
grid AS (SELECT CAST(i AS DOUBLE) * 0.25 AS "lambda" FROM range(41) t(i)),
b_movie AS (
  SELECT g."lambda", t.movie_id, sum(t.rating - m.mu) / (count(*) + g."lambda") AS b, count(*) AS n
  FROM train t CROSS JOIN mu m CROSS JOIN grid g GROUP BY g."lambda", t.movie_id
),
b_user AS (
  SELECT g."lambda", t.user_id, sum(t.rating - m.mu - bm.b) / (count(*) + g."lambda") AS b, count(*) AS n
  FROM train t CROSS JOIN mu m CROSS JOIN grid g
  JOIN b_movie bm ON bm."lambda" = g."lambda" AND bm.movie_id IS NOT DISTINCT FROM t.movie_id
  GROUP BY g."lambda", t.user_id
),
b_age AS (
  SELECT g."lambda", t.age, sum(t.rating - m.mu - bm.b - bu.b) / (count(*) + g."lambda") AS b, count(*) AS n
  FROM train t CROSS JOIN mu m CROSS JOIN grid g
  JOIN b_movie bm ON bm."lambda" = g."lambda" AND bm.movie_id IS NOT DISTINCT FROM t.movie_id
  JOIN b_user bu ON bu."lambda" = g."lambda" AND bu.user_id IS NOT DISTINCT FROM t.user_id
  GROUP BY g."lambda", t.age
),
b_year AS (
  SELECT t.year_rated, avg(t.rating - m.mu - bm.b - bu.b) AS b, count(*) AS n
  FROM train t CROSS JOIN mu m
  JOIN b_movie bm ON bm."lambda" = 0 AND bm.movie_id IS NOT DISTINCT FROM t.movie_id
  JOIN b_user bu ON bu."lambda" = 0 AND bu.user_id IS NOT DISTINCT FROM t.user_id
  GROUP BY t.year_rated
),
effects_long AS (
  SELECT g."lambda", 'mean' AS factor, CAST(NULL AS BIGINT) AS key, m.mu AS effect, m.n AS n FROM grid g, mu m
  UNION ALL SELECT "lambda", 'movie', movie_id, b, n FROM b_movie
  UNION ALL SELECT "lambda", 'user', user_id, b, n FROM b_user
  UNION ALL SELECT "lambda", 'age', CAST(age AS BIGINT), b, n FROM b_age
)"""
)


def _scored_sql(name: str, rows: str) -> str:
    return f""",
{name} AS (
  SELECT g."lambda", r.user_id, r.movie_id, r.age, r.rating,
         m.mu AS p0, m.mu + bm.b AS p1, m.mu + bm.b + bu.b AS p2, m.mu + bm.b + bu.b + ba.b AS p3,
         m.mu + coalesce(bm.b, 0) AS z1, m.mu + coalesce(bm.b, 0) + coalesce(bu.b, 0) AS z2,
         m.mu + coalesce(bm.b, 0) + coalesce(bu.b, 0) + coalesce(ba.b, 0) AS z3
  FROM {rows} r CROSS JOIN mu m CROSS JOIN grid g
  LEFT JOIN b_movie bm ON bm."lambda" = g."lambda" AND bm.movie_id IS NOT DISTINCT FROM r.movie_id
  LEFT JOIN b_user bu ON bu."lambda" = g."lambda" AND bu.user_id IS NOT DISTINCT FROM r.user_id
  LEFT JOIN b_age ba ON ba."lambda" = g."lambda" AND ba.age IS NOT DISTINCT FROM r.age
)"""


# Every test and validation row scored by every model at every penalty.
SCORED_SQL = (
    EFFECTS_SQL
    + _scored_sql("test_scored", "test_rows")
    + _scored_sql("validation_scored", "validation_rows")
    + r""",
sweep AS (
  SELECT "lambda", sqrt(avg(power(rating - p3, 2))) AS rmse, count(*) AS n_rows, count(p3) AS n_scored
  FROM test_scored GROUP BY "lambda"
),
best AS (
  SELECT "lambda", rmse, n_rows, n_scored FROM sweep WHERE rmse IS NOT NULL ORDER BY rmse, "lambda" LIMIT 1
),
comparison AS (
  SELECT 'mean' AS model, sqrt(avg(power(rating - p0, 2))) AS rmse, count(*) AS n_rows, count(p0) AS n_scored
  FROM test_scored WHERE "lambda" = 0
  UNION ALL SELECT 'movie', sqrt(avg(power(rating - p1, 2))), count(*), count(p1) FROM test_scored WHERE "lambda" = 0
  UNION ALL SELECT 'movie_user', sqrt(avg(power(rating - p2, 2))), count(*), count(p2) FROM test_scored WHERE "lambda" = 0
  UNION ALL SELECT 'movie_user_age', sqrt(avg(power(rating - p3, 2))), count(*), count(p3) FROM test_scored WHERE "lambda" = 0
),
validation AS (
  SELECT "lambda", sqrt(avg(power(rating - p3, 2))) AS rmse, count(*) AS n_rows, count(p3) AS n_scored
  FROM validation_scored GROUP BY "lambda"
)"""
)


def _histogram_sql(values: str, bins: int) -> str:
    return f""",
hist_values AS (SELECT CAST(x AS DOUBLE) AS x FROM ({values}) v WHERE x IS NOT NULL AND NOT isnan(x)),
hist_stats AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / {bins - 1} AS w FROM hist_values),
hist_counts AS (
  SELECT CAST(ceil(x / w - 0.5) AS BIGINT) AS bin, count(*) AS c FROM hist_values, hist_stats WHERE w > 0 GROUP BY 1
),
hist_bins AS (
  SELECT unnest(range(CAST(ceil(lo / w - 0.5) AS BIGINT), CAST(ceil(hi / w - 0.5) AS BIGINT) + 1)) AS bin
  FROM hist_stats WHERE w > 0
)
SELECT b.bin, b.bin * s.w AS center, (b.bin - 0.5) * s.w AS lower, (b.bin + 0.5) * s.w AS upper,
       CAST(coalesce(c.c, 0) AS BIGINT) AS count
FROM hist_bins b LEFT JOIN hist_counts c ON b.bin = c.bin CROSS JOIN hist_stats s
UNION ALL
SELECT CAST(0 AS BIGINT), lo, lo, lo, (SELECT count(*) FROM hist_values) FROM hist_stats WHERE w = 0"""


# Raw rating lines judged field by field.
RATING_LINES_SQL = r"""
rating_parts AS (
  SELECT source, line_no, line, string_split(regexp_replace(line, '\r$', ''), '::') AS parts FROM rating_lines
),
rating_fields AS (
  SELECT source, line_no, line, len(parts) AS n_fields,
         CASE WHEN len(parts) <= 4 THEN regexp_replace(parts[1], '^[ \t]+|[ \t]+$', '', 'g') END AS f1,
         CASE WHEN len(parts) <= 4 THEN regexp_replace(parts[2], '^[ \t]+|[ \t]+$', '', 'g') END AS f2,
         CASE WHEN len(parts) <= 4 THEN regexp_replace(parts[3], '^[ \t]+|[ \t]+$', '', 'g') END AS f3,
         CASE WHEN len(parts) <= 4 THEN regexp_replace(parts[4], '^[ \t]+|[ \t]+$', '', 'g') END AS f4
  FROM rating_parts
),
rating_typed AS (
  SELECT source, line_no, line, n_fields,
         CASE WHEN regexp_matches(f1, '^[+-]?[0-9]+$') THEN TRY_CAST(f1 AS BIGINT) END AS user_id,
         CASE WHEN regexp_matches(f2, '^[+-]?[0-9]+$') THEN TRY_CAST(f2 AS BIGINT) END AS movie_id,
         CASE WHEN regexp_matches(f3, '^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$') THEN TRY_CAST(f3 AS DOUBLE) END AS rating,
         CASE WHEN regexp_matches(f4, '^[+-]?[0-9]+$') THEN TRY_CAST(f4 AS BIGINT) END AS rated_epoch
  FROM rating_fields
),
rating_judged AS (
  SELECT *,
         CASE WHEN trim(regexp_replace(line, '\r$', '')) = '' THEN 'empty line'
              WHEN n_fields < 4 THEN 'fewer than four fields'
              WHEN n_fields > 4 THEN 'more than four fields'
              WHEN user_id IS NULL THEN 'unreadable user_id'
              WHEN movie_id IS NULL THEN 'unreadable movie_id'
              WHEN rating IS NULL THEN 'unreadable rating'
              WHEN rated_epoch IS NULL THEN 'unreadable rated_epoch' END AS reason
  FROM (SELECT DISTINCT ON (source, line_no) * FROM rating_typed) d
)"""

_W = "WITH "
_PREP = _W + PREPARED_RATINGS_SQL
_CAT = _W + MOVIE_CATALOG_SQL
_SPLIT = THREE_WAY_SPLIT_SQL
_EFF = EFFECTS_SQL
_SC = SCORED_SQL
_PREPARED_COLS = "user_id, movie_id, rating, title, genres, year_rated, release_year, age, rating_lag"

ORACLES: dict[str, str] = {
    # Sources
    "parse_movie_lines": _CAT + " SELECT line_no, movie_id, title, genres FROM parsed_movies",
    "ingest_movie_lines": _CAT + " SELECT movie_id, title, genres, line_no FROM catalog",
    "movie_line_quarantine": _CAT + " SELECT line_no, line FROM parsed_movies WHERE movie_id IS NULL",
    "duplicate_movie_ids": _CAT
    + """ SELECT movie_id, count(*) AS n_lines, count(DISTINCT title) AS n_titles, min(line_no) AS first_line_no
      FROM parsed_movies WHERE movie_id IS NOT NULL GROUP BY movie_id HAVING count(*) >= 2""",
    "parse_rating_lines": _W + RATING_LINES_SQL + " SELECT source, line_no, user_id, movie_id, rating, rated_epoch FROM rating_typed",
    "rating_line_quarantine": _W + RATING_LINES_SQL + " SELECT source, line_no, line, reason FROM rating_judged WHERE reason IS NOT NULL",
    "ingest_rating_lines": _W + RATING_LINES_SQL
    + " SELECT source, line_no, user_id, movie_id, rating, rated_epoch FROM rating_judged WHERE reason IS NULL",
    # Cleaning and preparation
    "extract_release_year": _CAT
    + r""" SELECT movie_id, title, TRY_CAST(regexp_extract(title, '[0-9]{4}') AS INTEGER) AS year_first,
      TRY_CAST(NULLIF(regexp_extract(title, '\(([0-9]{4})\)\s*$', 1), '') AS INTEGER) AS year_suffix,
      TRY_CAST(regexp_extract(title, '[0-9]{4}') AS INTEGER) > 2018 OR TRY_CAST(regexp_extract(title, '[0-9]{4}') AS INTEGER) < 1900 AS flagged
      FROM catalog""",
    "apply_year_fixes": _CAT
    + r""" SELECT c.movie_id, TRY_CAST(regexp_extract(c.title, '[0-9]{4}') AS INTEGER) AS title_year,
      coalesce(f.release_year, TRY_CAST(regexp_extract(c.title, '[0-9]{4}') AS INTEGER)) AS release_year,
      f.movie_id IS NOT NULL AS fixed
      FROM catalog c LEFT JOIN year_fixes f ON c.movie_id = f.movie_id""",
    "enrich_ratings": _CAT
    + """ SELECT r.user_id, r.movie_id, CASE WHEN isnan(r.rating) THEN NULL ELSE r.rating END AS rating, r.rated_epoch,
      c.title, c.genres FROM ratings r LEFT JOIN catalog c ON r.movie_id = c.movie_id""",
    "rating_year": """SELECT user_id, movie_id, rated_epoch,
      CAST(year(DATE '1970-01-01' + CAST(floor(rated_epoch / 86400) AS INTEGER)) AS INTEGER) AS year_rated FROM ratings""",
    "prepare_ratings": _PREP + f" SELECT {_PREPARED_COLS} FROM prepared",
    "incomplete_rows": _PREP
    + f""" SELECT {_PREPARED_COLS} FROM prepared WHERE user_id IS NULL OR movie_id IS NULL OR rating IS NULL
      OR title IS NULL OR genres IS NULL OR year_rated IS NULL OR release_year IS NULL OR age IS NULL OR rating_lag IS NULL""",
    "preview_prepared": _PREP
    + f""" SELECT {_PREPARED_COLS} FROM prepared
      ORDER BY user_id NULLS FIRST, movie_id NULLS FIRST, rating NULLS FIRST, year_rated NULLS FIRST LIMIT 6""",
    "release_year_audit": _PREP
    + """ SELECT 'before' AS stage, movie_id, title, title_year AS release_year, count(*) AS n FROM prepared_full
      WHERE title_year > 2018 OR title_year < 1900 GROUP BY movie_id, title, title_year
      UNION ALL
      SELECT 'after', movie_id, title, release_year, count(*) FROM prepared_full
      WHERE release_year > 2018 OR release_year < 1900 GROUP BY movie_id, title, release_year""",
    "orphan_ratings": _CAT
    + """ SELECT r.movie_id, count(*) AS n_rows FROM ratings r
      WHERE r.movie_id IS NULL OR r.movie_id NOT IN (SELECT movie_id FROM catalog) GROUP BY r.movie_id""",
    "repeated_rating_pairs": """WITH r AS (SELECT user_id, movie_id, CASE WHEN isnan(rating) THEN NULL ELSE rating END AS rating,
        rated_epoch FROM ratings)
      SELECT user_id, movie_id, count(*) AS n_rows,
        (SELECT count(*) FROM (SELECT DISTINCT * FROM r r2 WHERE r2.user_id IS NOT DISTINCT FROM r.user_id
           AND r2.movie_id IS NOT DISTINCT FROM r.movie_id)) AS n_distinct_rows,
        count(DISTINCT rating) AS n_values, min(rated_epoch) AS first_epoch, max(rated_epoch) AS last_epoch
      FROM r GROUP BY user_id, movie_id HAVING count(*) >= 2""",
    "rating_scale_audit": _PREP
    + """ SELECT year_rated, count(*) AS n_rows, count(*) FILTER (WHERE rating IS NULL) AS n_missing,
        count(*) FILTER (WHERE rating = 0) AS n_zero,
        count(*) FILTER (WHERE rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2) AND rating * 2 % 2 = 1) AS n_half_star,
        count(*) FILTER (WHERE rating IS NOT NULL AND NOT (rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2))) AS n_off_scale,
        count(*) FILTER (WHERE rating BETWEEN 0.5 AND 5 AND rating * 2 = floor(rating * 2) AND rating * 2 % 2 = 1
                           AND year_rated < 2003) AS n_early_half_star
      FROM prepared GROUP BY year_rated""",
    "rating_key_concentration": """WITH uc AS (SELECT user_id AS k, count(*) AS n FROM ratings GROUP BY 1),
        mc AS (SELECT movie_id AS k, count(*) AS n FROM ratings GROUP BY 1),
        ur AS (SELECT n, row_number() OVER (ORDER BY n DESC, k NULLS FIRST) AS r FROM uc),
        mr AS (SELECT n, row_number() OVER (ORDER BY n DESC, k NULLS FIRST) AS r FROM mc),
        tops AS (SELECT * FROM (VALUES (1), (10), (100)) t(top_k)),
        total AS (SELECT count(*) AS t FROM ratings)
      SELECT 'user' AS dimension, top_k, CAST(coalesce((SELECT sum(n) FROM ur WHERE r <= top_k), 0) AS BIGINT) AS n_rows,
        coalesce((SELECT sum(n) FROM ur WHERE r <= top_k), 0) / (SELECT t FROM total) AS share,
        (SELECT count(*) FROM uc) AS n_keys FROM tops
      UNION ALL
      SELECT 'movie', top_k, CAST(coalesce((SELECT sum(n) FROM mr WHERE r <= top_k), 0) AS BIGINT),
        coalesce((SELECT sum(n) FROM mr WHERE r <= top_k), 0) / (SELECT t FROM total),
        (SELECT count(*) FROM mc) FROM tops""",
    # Splits
    "stratified_holdout": STRATIFIED_HOLDOUT_SQL + f" SELECT {_PREPARED_COLS}, stratum, held_out FROM first_holdout",
    "cold_start_repair": COLD_START_REPAIR_SQL
    + f" SELECT {_PREPARED_COLS}, held_out AND NOT moved AS held_out, moved AS repaired FROM repaired",
    "rating_strata": STRATIFIED_HOLDOUT_SQL
    + """ SELECT stratum, count(*) AS n_rows, min(rating) AS min_rating, max(rating) AS max_rating,
      CAST(ceil(count(*) * 0.1) AS BIGINT) AS n_held FROM first_holdout GROUP BY stratum""",
    "three_way_split": _SPLIT + f" SELECT {_PREPARED_COLS}, split FROM labelled",
    "split_sizes": _SPLIT
    + """, tr AS (SELECT * FROM labelled WHERE split = 'train')
      SELECT l.split, count(*) AS n_rows,
        count(DISTINCT l.user_id) + max(CASE WHEN l.user_id IS NULL THEN 1 ELSE 0 END) AS n_users,
        count(DISTINCT l.movie_id) + max(CASE WHEN l.movie_id IS NULL THEN 1 ELSE 0 END) AS n_movies,
        CAST(sum(CASE WHEN NOT EXISTS (SELECT 1 FROM tr WHERE tr.movie_id IS NOT DISTINCT FROM l.movie_id)
                   OR NOT EXISTS (SELECT 1 FROM tr WHERE tr.user_id IS NOT DISTINCT FROM l.user_id)
                   OR NOT EXISTS (SELECT 1 FROM tr WHERE tr.age IS NOT DISTINCT FROM l.age) THEN 1 ELSE 0 END) AS BIGINT)
          AS n_unscored
      FROM labelled l GROUP BY l.split""",
    "validation_keys_known": _SPLIT
    + """, md AS (SELECT * FROM labelled WHERE split IN ('train', 'test'))
      SELECT user_id, movie_id, rating FROM labelled v WHERE split = 'validation' AND (
        NOT EXISTS (SELECT 1 FROM md WHERE md.user_id IS NOT DISTINCT FROM v.user_id)
        OR NOT EXISTS (SELECT 1 FROM md WHERE md.movie_id IS NOT DISTINCT FROM v.movie_id))""",
    # Profiles
    "table_shape": _SPLIT
    + """ SELECT 'modeling' AS frame, count(*) FILTER (WHERE split <> 'validation') AS n_rows, 9 AS n_columns FROM labelled
      UNION ALL SELECT 'validation', count(*) FILTER (WHERE split = 'validation'), 9 FROM labelled""",
    "zero_rating_count": _SPLIT + " SELECT count(*) AS n FROM labelled WHERE split <> 'validation' AND rating = 0",
    "distinct_users_movies": _SPLIT
    + """ SELECT count(DISTINCT movie_id) + max(CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END) AS n_movies,
        count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) AS n_users
      FROM labelled WHERE split <> 'validation'""",
    "profile_modeling_rows": _SPLIT
    + """, md AS (SELECT * FROM labelled WHERE split <> 'validation')
      SELECT (SELECT count(*) FROM md) AS n_rows,
        (SELECT count(*) FROM labelled WHERE split = 'validation') AS n_validation, 9 AS n_columns,
        (SELECT count(*) FROM md WHERE rating = 0) AS n_zero,
        (SELECT count(DISTINCT movie_id) + max(CASE WHEN movie_id IS NULL THEN 1 ELSE 0 END) FROM md) AS n_movies,
        (SELECT count(DISTINCT user_id) + max(CASE WHEN user_id IS NULL THEN 1 ELSE 0 END) FROM md) AS n_users,
        (SELECT count(*) FROM md WHERE user_id IS NULL OR movie_id IS NULL OR rating IS NULL OR title IS NULL
           OR genres IS NULL OR year_rated IS NULL OR release_year IS NULL OR age IS NULL OR rating_lag IS NULL) AS n_incomplete""",
    "ratings_per_movie": _EFF + " SELECT movie_id, count(*) AS n FROM modeling GROUP BY movie_id",
    "ratings_per_user": _EFF + " SELECT user_id, count(*) AS n FROM modeling GROUP BY user_id",
    "mean_rating_by_year_rated": _EFF + " SELECT year_rated, avg(rating) AS mean_rating, count(*) AS n FROM modeling GROUP BY year_rated",
    "mean_rating_by_age": _EFF + " SELECT age, avg(rating) AS mean_rating, count(*) AS n FROM modeling GROUP BY age",
    "mean_rating_by_movie": _EFF + " SELECT movie_id, avg(rating) AS mean_rating, count(*) AS n FROM modeling GROUP BY movie_id",
    "user_means_gated": _EFF
    + """, um AS (SELECT user_id, avg(rating) AS mean_rating, count(*) AS n FROM train GROUP BY user_id)
      SELECT * FROM um WHERE (SELECT count(*) FROM um) >= 100""",
    "user_means_min_ratings": _EFF
    + " SELECT user_id, avg(rating) AS mean_rating, count(*) AS n FROM train GROUP BY user_id HAVING count(*) >= 100",
    "movie_stats_per_rating": _EFF
    + """, ms AS (SELECT movie_id, count(*) AS n, avg(rating) AS movie_mean FROM modeling GROUP BY movie_id)
      SELECT m.rating, m.movie_id, m.user_id, m.year_rated, m.age, m.rating_lag, m.release_year, s.n, s.movie_mean
      FROM modeling m JOIN ms s ON s.movie_id IS NOT DISTINCT FROM m.movie_id""",
    "global_mean_rating": _EFF + " SELECT mu, n AS n_rows FROM mu",
    # Effects and errors
    "movie_effects": _EFF + """ SELECT movie_id, b AS effect, n FROM b_movie WHERE "lambda" = 0""",
    "user_effects": _EFF + """ SELECT user_id, b AS effect, n FROM b_user WHERE "lambda" = 0""",
    "age_effects": _EFF + """ SELECT age, b AS effect, n FROM b_age WHERE "lambda" = 0""",
    "year_effects": _EFF + " SELECT year_rated, b AS effect, n FROM b_year",
    "regularized_effects": _EFF + """ SELECT factor, key, effect, n FROM effects_long WHERE "lambda" = 4.5""",
    "effects_by_lambda": _EFF + """ SELECT "lambda", factor, key, effect, n FROM effects_long""",
    # Statistics and chart tables
    "age_movie_mean_correlation": _EFF
    + """, ms AS (SELECT movie_id, avg(rating) AS movie_mean FROM modeling GROUP BY movie_id),
      pts AS (SELECT CAST(m.age AS DOUBLE) AS age, s.movie_mean FROM modeling m
              JOIN ms s ON s.movie_id IS NOT DISTINCT FROM m.movie_id WHERE m.age > 25 AND m.age < 70),
      st AS (SELECT stddev_samp(age) AS sa, stddev_samp(movie_mean) AS sm, covar_samp(age, age) AS caa,
                    covar_samp(age, movie_mean) AS cam, covar_samp(movie_mean, movie_mean) AS cmm FROM pts)
      SELECT 'age' AS var_a, 'age' AS var_b, caa / NULLIF(sa * sa, 0) AS r FROM st
      UNION ALL SELECT 'age', 'movie_mean', cam / NULLIF(sa * sm, 0) FROM st
      UNION ALL SELECT 'movie_mean', 'age', cam / NULLIF(sm * sa, 0) FROM st
      UNION ALL SELECT 'movie_mean', 'movie_mean', cmm / NULLIF(sm * sm, 0) FROM st""",
    "histogram_movie_effects": _EFF + _histogram_sql('SELECT b AS x FROM b_movie WHERE "lambda" = 0', 10),
    "histogram_user_effects": _EFF + _histogram_sql('SELECT b AS x FROM b_user WHERE "lambda" = 0', 10),
    "histogram_age_effects": _EFF + _histogram_sql('SELECT b AS x FROM b_age WHERE "lambda" = 0', 10),
    "histogram_year_effects": _EFF + _histogram_sql("SELECT b AS x FROM b_year", 10),
    "histogram_user_means": _EFF
    + """, um AS (SELECT user_id, avg(rating) AS mean_rating FROM train GROUP BY user_id)"""
    + _histogram_sql("SELECT mean_rating AS x FROM um WHERE (SELECT count(*) FROM um) >= 100", 30),
    "log_histogram_ratings_per_movie": _EFF
    + _histogram_sql("SELECT log10(count(*)) AS x FROM modeling GROUP BY movie_id", 30),
    "log_histogram_ratings_per_user": _EFF
    + _histogram_sql("SELECT log10(count(*)) AS x FROM modeling GROUP BY user_id", 30),
    # Personal jobs, by pairing every user with every movie and every movie with every other
    "current_ratings": _W + RATING_LINES_SQL
    + """, rows AS (
        SELECT user_id, movie_id, rating, rated_epoch FROM ratings
        UNION ALL SELECT user_id, movie_id, rating, rated_epoch FROM rating_judged WHERE reason IS NULL
      ), timed AS (
        SELECT user_id, movie_id, rating, CASE WHEN rated_epoch >= 100000000000 THEN rated_epoch // 1000 ELSE rated_epoch END AS rated_epoch
        FROM rows WHERE movie_id IS NOT NULL AND rating IS NOT NULL AND NOT isnan(rating)
      ), ordered AS (
        SELECT *, row_number() OVER (PARTITION BY user_id, movie_id ORDER BY rated_epoch DESC NULLS LAST, rating DESC) AS place,
               count(*) OVER (PARTITION BY user_id, movie_id) AS n_rows
        FROM timed
      )
      SELECT user_id, movie_id, rating, rated_epoch, n_rows FROM ordered WHERE place = 1""",
}
