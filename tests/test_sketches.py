"""Approximate jobs checked against exact answers computed in DuckDB."""

import math

import pytest

from reelpulse.plans import approx
from reelpulse.plans import streams as st
from reelpulse.sources import tables
from tests.compare import duck
from tests.conftest import tables_dir

FOLDERS = ["odd", "sf0.01"]

_TAGS = r"""
WITH t AS (
  SELECT ts, coalesce(list_filter(json_extract_string(value, '$.entities.hashtags[*].text'),
                                  lambda x: x IS NOT NULL), []::VARCHAR[]) AS tags
  FROM posts WHERE NOT regexp_matches(value, '^\s*$') AND json_valid(value)
        AND json_type(value) = 'OBJECT'),
occ AS (SELECT ts, unnest(tags) AS tag FROM t)
"""

_FIRST = """
WITH f AS (SELECT movie_id, split_part(coalesce(genres, ''), '|', 1) AS genre FROM movies),
r AS (SELECT f.genre, r.user_id, r.rating FROM ratings r JOIN f USING (movie_id))
"""


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_tags_per_window_within_error(spark, folder):
    d = tables_dir(folder)
    got = {r.window_start: r.approx_distinct_tags
           for r in st.run_approx_distinct_tags_per_window(spark, d).collect()}
    exact = dict(duck(d).execute(_TAGS + """
        SELECT date_trunc('minute', ts) AT TIME ZONE 'UTC', count(DISTINCT tag) FROM occ GROUP BY 1
    """).fetchall())
    assert set(got) == set(exact)
    within = 0
    for w, n in exact.items():
        if n <= 100:
            assert got[w] == n
        within += abs(got[w] - n) <= 0.05 * n
    assert within >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_distinct_raters_per_genre_within_error(spark, folder):
    d = tables_dir(folder)
    got = {r.genre: (r.n, r.approx_users) for r in approx.approx_distinct_raters_per_genre(
        tables.movies(spark, d), tables.ratings(spark, d)).collect()}
    exact = {g: (n, u) for g, n, u in duck(d).execute(
        _FIRST + "SELECT genre, count(*), count(DISTINCT user_id) FROM r GROUP BY genre").fetchall()}
    assert set(got) == set(exact)
    ok = sum(got[g][0] == exact[g][0] and abs(got[g][1] - exact[g][1]) <= 0.05 * exact[g][1]
             for g in exact)
    assert ok >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", FOLDERS)
def test_quartiles_within_rank_error(spark, folder):
    d = tables_dir(folder)
    got = {r.genre: r for r in approx.approx_median_rating_by_genre(
        tables.movies(spark, d), tables.ratings(spark, d)).collect()}
    con = duck(d)
    for genre, row in got.items():
        values = sorted(v for (v,) in con.execute(
            _FIRST + "SELECT rating FROM r WHERE genre = ?", [genre]).fetchall())
        n = len(values)
        assert row.n == n and row.q1 <= row.median <= row.q3
        for p, v in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            target = p * n
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert min(abs(r - target) for r in ranks) <= max(0.01 * n, 1)


@pytest.mark.parametrize("folder", FOLDERS)
def test_heavy_hitters_bounds(spark, folder):
    d = tables_dir(folder)
    got = {r.tag: r.est_mentions for r in st.run_approx_heavy_hitter_tags(spark, d).collect()}
    counts = dict(duck(d).execute(_TAGS + "SELECT tag, count(*) FROM occ GROUP BY tag").fetchall())
    m = sum(counts.values())
    for tag, c in counts.items():
        if c > 0.01 * m:
            assert tag in got
        if c <= 0.005 * m:
            assert tag not in got
    for tag, est in got.items():
        assert abs(est - counts[tag]) <= 0.005 * m
    assert math.isfinite(m)


def test_batch_heavy_hitters_equal_stream_form(spark):
    d = tables_dir("odd")
    batch = {r.tag for r in approx.approx_heavy_hitter_tags(tables.posts(spark, d)).collect()}
    stream = {r.tag for r in st.run_approx_heavy_hitter_tags(spark, d).collect()}
    assert batch == stream
