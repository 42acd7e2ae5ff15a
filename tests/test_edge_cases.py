"""Hand-made rows pinning the decisions the jobs make.  All rows are made up
for the tests."""

import datetime as dt

import pytest

from reelpulse.plans import controls as ct
from reelpulse.plans import movies as mv
from reelpulse.plans import posts as ps
from reelpulse.schemas import MESSAGES, MOVIES, RATINGS


@pytest.fixture(scope="module")
def catalogue(spark):
    rows = [
        (1, "Harbour, The (1999)", "Drama|Romance"),
        (2, "Café Nocturne (2004) ", "Comedy|Drama|Drama"),
        (3, 'The "Last" Tram (2010)', "Action|Crime|Drama|Thriller|IMAX"),
        (4, "Untitled", "(no genres listed)"),
        (5, "Near Miss (2001)", "Dramatic|drama"),
        (6, "Second Harbour (2002)", "Drama"),
        (7, "Never Rated (2015)", "Western"),
        (8, None, None),
        (9, "Pipes (1990)", "Horror|"),
        (10, "Spaced ( 1991)", " Drama | Horror"),
    ]
    return spark.createDataFrame(rows, MOVIES)


@pytest.fixture(scope="module")
def ratings(spark):
    rows = ([(u, 1, 4.0, 100) for u in range(51)] + [(u, 2, 5.0, 100) for u in range(50)]
            + [(u, 3, 4.0, 100) for u in range(60)] + [(u, 4, 0.5, 100) for u in range(51)]
            + [(u, 6, 2.0, None) for u in range(9)] + [(u, 99, 4.5, 100) for u in range(51)])
    return spark.createDataFrame(rows, RATINGS)


def test_genre_filter_keeps_exact_pieces_in_first_occurrence_order(catalogue):
    got = {r.title: r.genres for r in mv.movies_by_genre(catalogue).collect()}
    assert set(got) == {"Harbour, The (1999)", "Café Nocturne (2004) ",
                        'The "Last" Tram (2010)', "Second Harbour (2002)"}
    assert got["Café Nocturne (2004) "] == ["Comedy", "Drama"]
    assert got['The "Last" Tram (2010)'] == ["Action", "Crime", "Drama", "Thriller", "IMAX"]


def test_genre_sets_and_first_genre_edge_strings(catalogue):
    sets = {r.movie_id: r.genres for r in mv.genre_sets(catalogue).collect()}
    assert sets[8] == [""]
    assert sets[9] == ["Horror"]
    assert sets[10] == [" Drama ", " Horror"]
    firsts = {r.movie_id: r.genre for r in mv.first_genre(catalogue).collect()}
    assert firsts[8] == "" and firsts[10] == " Drama "


def test_release_year_only_at_the_end(catalogue):
    years = {r.movie_id: r.year for r in mv.movie_release_years(catalogue).collect()}
    assert years[2] == 2004      # trailing space removed first
    assert years[4] is None and years[8] is None and years[10] is None


def test_average_per_first_genre_is_a_mean_of_ratings(catalogue, ratings):
    got = [(r.genre, r.avg_rating) for r in mv.avg_rating_by_genre(catalogue, ratings).collect()]
    assert got == [("(no genres listed)", 0.5), ("Drama", pytest.approx(3.7)),
                   ("Action", 4.0), ("Comedy", 5.0)]


def test_top_rated_threshold_ties_and_missing_titles(catalogue, ratings):
    got = [r.movie_id for r in mv.top_rated_movies(catalogue, ratings).collect()]
    assert got == [1, 3, 4]          # 99 wins but has no title; 2 has exactly 50
    assert [r.movie_id for r in mv.top_rated_movies(catalogue, ratings, k=2).collect()] == [1]


def test_band_minus_one_and_per_band_rank(ratings):
    got = {(r.band, r.rank, r.movie_id) for r in mv.top_k_per_band(ratings).collect()}
    assert got == {(3, 1, 99), (3, 2, 1), (3, 3, 3), (-1, 1, 4)}


def test_latest_rating_wins_and_null_timestamp_loses(spark):
    rows = [(1, 1, 3.0, 10), (1, 1, 4.0, 20), (1, 1, 5.0, None), (2, 1, 2.0, None),
            (2, 1, 1.0, None), (3, 1, 4.0, 5), (3, 1, 4.0, 5)]
    got = {(r.user_id, r.rating, r.timestamp)
           for r in mv.latest_ratings(spark.createDataFrame(rows, RATINGS)).collect()}
    assert got == {(1, 4.0, 20), (2, 2.0, None), (3, 4.0, 5)}


T0 = dt.datetime(2024, 1, 1)


def _msgs(spark, rows):
    return spark.createDataFrame(
        [(seq, T0 + dt.timedelta(seconds=s), v) for seq, s, v in rows], MESSAGES)


# Made-up messages in the shape of a social post feed.
POSTS = [
    (1, 5, '{"text":"one","lang":"en","entities":{"hashtags":[{"text":"b"},{"text":"b"}]}}'),
    (2, 10, '{"text":"two","lang":"en","entities":{"hashtags":[{"text":"a"}]}}'),
    (3, 20, '{"text":"three","lang":"EN","entities":{"hashtags":[{"text":"A"}]}}'),
    (4, 59.999, '{"delete":{"id":7}}'),
    (5, 60, '{"text":"cinco","lang":"es","entities":{"hashtags":[{"text":"y"},{"text":"x"}]}}'),
    (6, 90, '{"text":"six","lang":"en","entities":{"hashtags":[{"text":"z"}]}}'),
    (7, 130, '{"text":"seven","lang":"en-gb","entities":{}}'),
    (8, 140, '{"text":5,"lang":null,"entities":{"hashtags":[{}]}}'),
    (9, 150, "{bad"),
    (10, 151, "   "),
    (11, 152, "[1,2]"),
]

CONTROLS = [
    (1, 10, "en=true"),
    (2, 50, "es=false,es=TRUE,"),
    (3, 75, "en=false=ignored, en=true"),
]


def test_parse_posts_defaults_and_quarantine(spark):
    msgs = _msgs(spark, POSTS)
    parsed = {r.seq: (r.language, r.text, r.tags) for r in ps.parse_posts(msgs).collect()}
    assert parsed[4] == ("", "", [])
    assert parsed[8] == ("", "5", [])
    assert set(parsed) == set(range(1, 9))
    bad = {r.seq: r.reason for r in ps.malformed_messages(msgs).collect()}
    assert bad == {9: "invalid", 10: "blank", 11: "not_object"}


def test_language_filter_ignores_ascii_case_only(spark):
    got = sorted(r.seq for r in ps.posts_in_language(_msgs(spark, POSTS)).collect())
    assert got == [1, 2, 3, 6]


def test_window_counts_and_top_tag(spark):
    msgs = _msgs(spark, POSTS)
    counts = {(r.window_end.minute, r.language): r.post_count
              for r in ps.posts_per_language(msgs).collect()}
    assert counts == {(1, "en"): 2, (1, "EN"): 1, (1, ""): 1, (2, "es"): 1, (2, "en"): 1,
                      (3, "en-gb"): 1, (3, ""): 1}
    top = {r.window_start.minute: (r.tag, r.mentions) for r in ps.top_tag_per_window(msgs).collect()}
    assert top == {0: ("b", 2), 1: ("x", 1)}


def test_gate_same_instant_control_applies_and_leading_space_is_a_new_code(spark):
    msgs, lines = _msgs(spark, POSTS), _msgs(spark, CONTROLS)
    got = sorted((r.post_seq, r.language, r.tag) for r in ct.gated_tags(msgs, lines).collect())
    assert got == [(2, "en", "a"), (5, "es", "x"), (5, "es", "y")]


def test_control_pieces_and_reasons(spark):
    lines = _msgs(spark, [(1, 0, "en"), (2, 0, "en="), (3, 0, "en=yes"), (4, 0, "en= true"),
                          (5, 0, ""), (6, 0, "de=TRUE,,fr=false,")])
    bad = {(r.seq, r.pos): r.reason for r in ct.invalid_control_entries(lines).collect()}
    assert bad == {(1, 0): "no_value", (2, 0): "no_value", (3, 0): "not_boolean",
                   (4, 0): "not_boolean", (5, 0): "blank", (6, 1): "blank"}
    good = {(r.seq, r.pos, r.language, r.enabled) for r in ct.switch_entries(lines).collect()}
    assert good == {(6, 0, "de", True), (6, 2, "fr", False)}


def test_switch_history_and_intervals(spark):
    lines = _msgs(spark, [(1, 0, "en=false"), (2, 10, "en=true,en=true"), (3, 20, "en=false"),
                          (4, 30, "en=true")])
    hist = [(r.seq, r.pos, r.enabled) for r in
            ct.language_switch_history(lines).orderBy("ts", "seq", "pos").collect()]
    assert hist == [(2, 0, True), (3, 0, False), (4, 0, True)]
    iv = sorted((r.on_from.second, r.on_until.second if r.on_until else None)
                for r in ct.language_on_intervals(lines).collect())
    assert iv == [(10, 20), (30, None)]


def test_gate_decides_with_latest_entry_and_reports_it(spark):
    lines = _msgs(spark, [(1, 0, "en=true"), (2, 10, "en=false"), (3, 10, "en=true")])
    msgs = _msgs(spark, [(10, 5, '{"lang":"en"}'), (11, 10, '{"lang":"en"}'),
                         (12, 3600 * 30, '{"lang":"en"}'), (13, 1, '{"lang":"fr"}')])
    got = sorted((r.seq, r.set_seq) for r in ct.asof_gated_posts(msgs, lines).collect())
    assert got == [(10, 1), (11, 3), (12, 3)]


def test_pairs_are_unordered_and_distinct(spark):
    msgs = _msgs(spark, [(1, 0, '{"entities":{"hashtags":[{"text":"b"},{"text":"a"},{"text":"b"}]}}'),
                         (2, 0, '{"entities":{"hashtags":[{"text":"a"},{"text":"b"},{"text":"c"}]}}')])
    got = {(r.tag_a, r.tag_b): r.posts for r in ps.tag_pair_counts(msgs).collect()}
    assert got == {("a", "b"): 2, ("a", "c"): 1, ("b", "c"): 1}


def test_genre_pairs_mean_is_null_without_ratings(spark, catalogue, ratings):
    got = {(r.genre_a, r.genre_b): (r.movies, r.avg_rating)
           for r in mv.genre_pair_counts(catalogue, ratings).collect()}
    assert got[("Dramatic", "drama")] == (1, None)
    assert got[("Drama", "Romance")] == (1, 4.0)


def test_columns_match_declared_types(spark, catalogue, ratings):
    df = mv.top_k_per_band(ratings)
    assert [f.dataType.simpleString() for f in df.schema.fields] == [
        "int", "int", "bigint", "double", "bigint"]
    assert mv.ratings_per_month(ratings).schema["month"].dataType.simpleString() == "date"


def test_tuple_and_date_rendering(spark):
    from reelpulse.functions.render import date_text, tuple_line
    df = spark.createDataFrame([(1, "Harbour", 4.5, dt.datetime(2024, 1, 1, 0, 1))],
                               "id long, title string, avg double, ts timestamp")
    row = df.select(tuple_line("id", "title", "avg").alias("t"), date_text("ts").alias("d")).first()
    assert row.t == "(1,Harbour,4.5)"
    assert row.d == "Mon Jan 01 00:01:00 UTC 2024"


def test_values_that_are_almost_json_are_malformed(spark):
    values = ['{"lang":"en"} x', "{'lang':'en'}", '{"lang":NaN}', '{"lang":"en"}', '{"lang":{"a":1}} ', '{"text":[1]}\n']
    df = spark.createDataFrame([(i, None, v) for i, v in enumerate(values)], "seq long, ts timestamp, value string")
    from reelpulse.operators import posts as po
    assert sorted(r.seq for r in po.parse_posts(df).collect()) == [3, 4, 5]
    assert sorted(r.seq for r in po.malformed_messages(df).collect()) == [0, 1, 2]


def test_line_break_behind_a_delimiter_is_a_piece(spark):
    from reelpulse.functions.text import split_pieces
    row = spark.createDataFrame([("Drama|\n",)], "g string").select(split_pieces("g", "|").alias("p")).first()
    assert row.p == ["Drama", "\n"]


def test_null_delete_field_marks_a_deletion(spark):
    msgs = _msgs(spark, [(1, 0, '{"delete":null}'), (2, 1, '{"text":"say \\"delete\\""}'), (3, 2, '{"delete":{"id":1}}')])
    row = ps.malformed_per_window(msgs).first()
    assert (row.posts, row.deletions, row.malformed) == (1, 2, 0)
