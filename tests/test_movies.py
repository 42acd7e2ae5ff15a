import pytest

from reelpulse.plans import movies as mv
from tests.compare import assert_same_rows
from tests.conftest import tables_dir

CASES = [
    ("movies_by_genre", mv.run_movies_by_genre, mv.MOVIES_BY_GENRE_SQL, False),
    ("genre_sets", mv.run_genre_sets, mv.GENRE_SETS_SQL, False),
    ("first_genre", mv.run_first_genre, mv.FIRST_GENRE_SQL, False),
    ("movies_per_genre", mv.run_movies_per_genre, mv.MOVIES_PER_GENRE_SQL, False),
    ("movie_release_years", mv.run_movie_release_years, mv.MOVIE_RELEASE_YEARS_SQL, False),
    ("avg_rating_by_genre", mv.run_avg_rating_by_genre, mv.AVG_RATING_BY_GENRE_SQL, True),
    ("avg_rating_by_every_genre", mv.run_avg_rating_by_every_genre,
     mv.AVG_RATING_BY_EVERY_GENRE_SQL, True),
    ("rating_histogram_by_genre", mv.run_rating_histogram_by_genre,
     mv.RATING_HISTOGRAM_BY_GENRE_SQL, False),
    ("genre_rating_by_year", mv.run_genre_rating_by_year, mv.GENRE_RATING_BY_YEAR_SQL, False),
    ("genre_pair_counts", mv.run_genre_pair_counts, mv.GENRE_PAIR_COUNTS_SQL, False),
    ("genre_rating_drift", mv.run_genre_rating_drift, mv.GENRE_RATING_DRIFT_SQL, False),
    ("movie_rating_trend", mv.run_movie_rating_trend, mv.MOVIE_RATING_TREND_SQL, False),
    ("avg_rating_by_release_year", mv.run_avg_rating_by_release_year,
     mv.AVG_RATING_BY_RELEASE_YEAR_SQL, False),
    ("movie_rating_stats", mv.run_movie_rating_stats, mv.MOVIE_RATING_STATS_SQL, False),
    ("movies_over_min_ratings", mv.run_movies_over_min_ratings,
     mv.MOVIES_OVER_MIN_RATINGS_SQL, False),
    ("top_rated_movies", mv.run_top_rated_movies, mv.TOP_RATED_MOVIES_SQL, True),
    ("top_k_per_band", mv.run_top_k_per_band, mv.TOP_K_PER_BAND_SQL, False),
    ("movies_per_rating_band", mv.run_movies_per_rating_band, mv.MOVIES_PER_RATING_BAND_SQL, False),
    ("most_rated_movies", mv.run_most_rated_movies, mv.MOST_RATED_MOVIES_SQL, True),
    ("top_rated_per_genre", mv.run_top_rated_per_genre, mv.TOP_RATED_PER_GENRE_SQL, False),
    ("enrich_ratings", mv.run_enrich_ratings, mv.ENRICH_RATINGS_SQL, False),
    ("ratings_without_movie", mv.run_ratings_without_movie, mv.RATINGS_WITHOUT_MOVIE_SQL, False),
    ("movies_without_ratings", mv.run_movies_without_ratings, mv.MOVIES_WITHOUT_RATINGS_SQL, False),
    ("user_rating_stats", mv.run_user_rating_stats, mv.USER_RATING_STATS_SQL, False),
    ("ratings_per_month", mv.run_ratings_per_month, mv.RATINGS_PER_MONTH_SQL, False),
    ("rater_retention", mv.run_rater_retention, mv.RATER_RETENTION_SQL, False),
    ("user_genre_affinity", mv.run_user_genre_affinity, mv.USER_GENRE_AFFINITY_SQL, False),
    ("rating_bias_per_user", mv.run_rating_bias_per_user, mv.RATING_BIAS_PER_USER_SQL, False),
    ("session_activity_per_user", mv.run_session_activity_per_user,
     mv.SESSION_ACTIVITY_PER_USER_SQL, False),
    ("repeated_rating_lines", mv.run_repeated_rating_lines, mv.REPEATED_RATING_LINES_SQL, False),
    ("merge_latest_ratings", mv.run_merge_latest_ratings, mv.MERGE_LATEST_RATINGS_SQL, False),
]


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
@pytest.mark.parametrize("name,job,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_movie_job_matches_sql(spark, folder, name, job, sql, ordered):
    d = tables_dir(folder)
    assert_same_rows(job(spark, d), d, sql, ordered=ordered)


def test_rating_lines_are_dealt_in_bounded_parts(spark, monkeypatch):
    monkeypatch.setattr(mv, "LINES_PER_TASK", 10)
    rows = [(u, 1, 3.0, None) for u in range(200)] + [(7, 1, 3.0, None), (8, 1, 4.0, 5)]
    found = mv.repeated_rating_lines(spark.createDataFrame(rows, "user_id long, movie_id long, rating double, timestamp long"))
    assert found.rdd.getNumPartitions() == 21
    assert sorted(map(tuple, found.collect())) == [(7, 1, 2, 1, 1), (8, 1, 2, 0, 2)]
