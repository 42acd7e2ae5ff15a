"""Property tests: generated small inputs against brute-force Python."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reelpulse.functions.text import split_pieces
from reelpulse.operators.gate import gate
from reelpulse.operators.sequence import neighbours
from reelpulse.plans import movies as mv
from reelpulse.schemas import MOVIES, RATINGS, SWITCH_ENTRIES

SETTINGS = settings(max_examples=15, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
T0 = dt.datetime(2024, 1, 1)


def _split(s, delim):
    if s == "":
        return [""]
    parts = s.split(delim)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


@SETTINGS
@given(st.lists(st.text(alphabet="ab|, ", max_size=8), min_size=1, max_size=30))
def test_split_drops_only_trailing_empty_pieces(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = [r.p for r in df.select(split_pieces("s", "|").alias("p")).collect()]
    assert got == [_split(v, "|") for v in values]


entry = st.tuples(st.sampled_from(["en", "es"]), st.integers(0, 40), st.booleans())
post = st.tuples(st.sampled_from(["en", "es", "fr"]), st.integers(0, 60))


@SETTINGS
@given(st.lists(entry, max_size=12), st.lists(post, min_size=1, max_size=20),
       st.sampled_from([1, 7, 3600]))
def test_gate_equals_latest_entry_rule(spark, entries, posts, bucket):
    rows = [(i, T0 + dt.timedelta(seconds=t), i % 2, lang, on)
            for i, (lang, t, on) in enumerate(entries)]
    e = spark.createDataFrame(rows, SWITCH_ENTRIES)
    p = spark.createDataFrame([(100 + i, T0 + dt.timedelta(seconds=t), lang)
                               for i, (lang, t) in enumerate(posts)],
                              "seq long, ts timestamp, language string")
    got = sorted((r.seq, r.set_seq) for r in gate(p, e, bucket_seconds=bucket).collect())
    want = []
    for i, (lang, t) in enumerate(posts):
        prior = [r for r in rows if r[3] == lang and r[1] <= T0 + dt.timedelta(seconds=t)]
        if prior:
            last = max(prior, key=lambda r: (r[1], r[0], r[2]))
            if last[4]:
                want.append((100 + i, last[0]))
    assert got == sorted(want)


@SETTINGS
@given(st.lists(st.tuples(st.sampled_from("xyz"), st.integers(0, 500)), min_size=1, max_size=25))
def test_neighbours_across_buckets(spark, items):
    rows = [(k, T0 + dt.timedelta(seconds=t), i) for i, (k, t) in enumerate(items)]
    df = spark.createDataFrame(rows, "k string, ts timestamp, seq long")
    got = {r.seq: (r.prev.seq if r.prev else None, r.next.seq if r.next else None)
           for r in neighbours(df, "k", ["ts", "seq"], "ts", [], bucket_seconds=60).collect()}
    for key in set(k for k, _ in items):
        ordered = sorted((r for r in rows if r[0] == key), key=lambda r: (r[1], r[2]))
        for j, r in enumerate(ordered):
            prev = ordered[j - 1][2] if j else None
            nxt = ordered[j + 1][2] if j + 1 < len(ordered) else None
            assert got[r[2]] == (prev, nxt)


@SETTINGS
@given(st.lists(st.tuples(st.integers(1, 12), st.sampled_from([0.5, 1.0, 2.5, 3.0, 4.5, 5.0])),
                min_size=1, max_size=120), st.integers(1, 4), st.integers(0, 6))
def test_top_of_band_tops_equals_top(spark, ratings, k, more_than):
    r = spark.createDataFrame([(u, m, v, None) for u, (m, v) in enumerate(ratings)], RATINGS)
    cat = spark.createDataFrame([(m, f"t{m}", "Drama") for m in range(1, 13)], MOVIES)
    bands = mv.top_k_per_band(r, k=k, more_than=more_than)
    best = [row.movie_id for row in
            bands.orderBy(F.desc("avg_rating"), "movie_id").limit(k).collect()]
    top = [row.movie_id for row in mv.top_rated_movies(cat, r, k=k, more_than=more_than).collect()]
    assert best == top


def test_repartitioned_input_gives_the_same_results(spark):
    from reelpulse.plans import controls as ct
    from reelpulse.plans import posts as ps
    from reelpulse.sources import tables
    from tests.conftest import tables_dir

    d = tables_dir("odd")
    m, r = tables.movies(spark, d), tables.ratings(spark, d)
    p, c = tables.posts(spark, d), tables.controls(spark, d)
    jobs = [
        lambda m, r, p, c: mv.avg_rating_by_genre(m, r),
        lambda m, r, p, c: mv.top_k_per_band(r),
        lambda m, r, p, c: ps.top_tags_overall(p),
        lambda m, r, p, c: ps.distinct_tags_per_window(p),
        lambda m, r, p, c: ct.gated_tags(p, c),
        lambda m, r, p, c: ct.language_switch_history(c),
    ]
    shuffled = [x.repartition(7) for x in (m, r, p, c)]
    for job in jobs:
        assert sorted(map(tuple, job(m, r, p, c).collect())) == \
            sorted(map(tuple, job(*shuffled).collect()))
