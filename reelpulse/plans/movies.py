"""Catalogue and rating jobs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse.functions import text as tx
from reelpulse.functions.render import movie_line
from reelpulse.operators import catalogue as cat
from reelpulse.operators import ratings as rt
from reelpulse.operators.ranking import top_k, top_k_per_group
from reelpulse.session import scratch_path
from reelpulse.sources import tables
from reelpulse.sources.sinks import write_table, write_text_lines


# --- catalogue -------------------------------------------------------------

def movies_by_genre(movies: DataFrame, genre: str = "Drama") -> DataFrame:
    """Movies whose genre set holds ``genre``: title and ordered genre set."""
    return cat.with_genre(movies, genre)


def write_movies_by_genre(movies: DataFrame, output: str, genre: str = "Drama") -> None:
    """Write ``Movie{name=..., genres=Set(...)}`` lines; refuses an existing folder."""
    write_text_lines(movies_by_genre(movies, genre), movie_line(), output)


def genre_sets(movies: DataFrame) -> DataFrame:
    return cat.genre_sets(movies)


def first_genre(movies: DataFrame) -> DataFrame:
    return cat.first_genres(movies)


def movies_per_genre(movies: DataFrame) -> DataFrame:
    """Number of movies carrying each genre (case and spaces significant)."""
    return cat.exploded_genres(movies).groupBy("genre").agg(F.count(F.lit(1)).alias("movies"))


def movie_release_years(movies: DataFrame) -> DataFrame:
    return cat.release_years(movies)


# --- ratings per genre ------------------------------------------------------

def avg_rating_by_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean of all ratings per first-listed genre, ascending by mean then genre.

    Ratings are reduced to one partial per movie before the join, so the join
    and the genre aggregation work on movies, not on ratings."""
    per_movie = rt.movie_partials(ratings)
    joined = per_movie.join(cat.first_genres(movies), "movie_id", "inner")
    return (joined.groupBy("genre")
            .agg(rt.mean_of_partials().alias("avg_rating"))
            .orderBy("avg_rating", "genre"))


def avg_rating_by_every_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating per genre, each movie counting toward every genre of its set."""
    per_movie = rt.movie_partials(ratings)
    joined = per_movie.join(cat.exploded_genres(movies), "movie_id", "inner")
    return (joined.groupBy("genre")
            .agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("movies"),
                 rt.mean_of_partials().alias("avg_rating"))
            .orderBy("avg_rating", "genre"))


def rating_histogram_by_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Count and share of each rating value per first-listed genre."""
    per_value = ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("n"))
    joined = per_value.join(cat.first_genres(movies), "movie_id", "inner")
    counts = joined.groupBy("genre", "rating").agg(F.sum("n").alias("n"))
    w = Window.partitionBy("genre")
    return counts.select("genre", "rating", "n", (F.col("n") / F.sum("n").over(w)).alias("share"))


def genre_rating_by_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Mean rating per first genre and UTC calendar year the rating was given."""
    dated = (ratings.where(F.col("timestamp").isNotNull())
             .withColumn("rated_year", F.year(rt.epoch_day("timestamp"))))
    per_movie = rt.movie_partials(dated, ["rated_year"])
    joined = per_movie.join(cat.first_genres(movies), "movie_id", "inner")
    return (joined.groupBy("genre", "rated_year")
            .agg(F.sum("n").alias("n"), rt.mean_of_partials().alias("avg_rating")))


def movie_rating_trend(movies: DataFrame, ratings: DataFrame, more_than: int = 50) -> DataFrame:
    """Mean rating per UTC year it was given, for catalogue movies with more than
    ``more_than`` ratings.  Undated ratings count toward that support only."""
    per_year = rt.movie_partials(
        ratings.withColumn("rated_year", F.year(rt.epoch_day("timestamp"))), ["rated_year"])
    support = F.sum("n").over(Window.partitionBy("movie_id"))
    supported = per_year.withColumn("support", support).where(
        (F.col("support") > more_than) & F.col("rated_year").isNotNull())
    return (supported.join(movies.select("movie_id", tx.null_as_empty("title").alias("title")), "movie_id")
            .select("movie_id", "title", "rated_year", "n", (F.col("total") / F.col("n")).alias("avg_rating")))


def genre_rating_drift(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per first genre and UTC year of rating: n, that year's mean, the genre's
    mean over all dated ratings, and drift, the difference of the two."""
    dated = (ratings.where(F.col("timestamp").isNotNull())
             .withColumn("rated_year", F.year(rt.epoch_day("timestamp"))))
    per_movie = rt.movie_partials(dated, ["rated_year"])
    yearly = (per_movie.join(cat.first_genres(movies), "movie_id", "inner")
              .groupBy("genre", "rated_year")
              .agg(F.sum("n").alias("n"), F.sum("total").alias("total")))
    w = Window.partitionBy("genre")
    overall = F.sum("total").over(w) / F.sum("n").over(w)
    year_avg = F.col("total") / F.col("n")
    return yearly.select("genre", "rated_year", "n", year_avg.alias("avg_rating"),
                         overall.alias("genre_avg"), (year_avg - overall).alias("drift"))


def genre_pair_counts(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Pairs of genres listed together: movies holding both and the mean of
    those movies' ratings (null when none is rated).

    The pairs of one movie are built inside its row; a movie lists a handful
    of genres, so no join or shuffle is spent on pair generation."""
    pairs = movies.select(
        "movie_id", F.explode(tx.unordered_pairs(tx.genre_set("genres"))).alias("p"))
    per_movie = rt.movie_partials(ratings)
    joined = pairs.join(per_movie, "movie_id", "left")
    return (joined.groupBy(F.col("p.a").alias("genre_a"), F.col("p.b").alias("genre_b"))
            .agg(F.count(F.lit(1)).alias("movies"), rt.mean_of_partials().alias("avg_rating")))


def avg_rating_by_release_year(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Movies, ratings and mean rating per release year found in titles."""
    years = cat.release_years(movies).where(F.col("year").isNotNull()).select("movie_id", "year")
    joined = years.join(rt.movie_partials(ratings), "movie_id", "left")
    return (joined.groupBy("year")
            .agg(F.count(F.lit(1)).alias("movies"),
                 F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("n"),
                 rt.mean_of_partials().alias("avg_rating")))


# --- per movie ---------------------------------------------------------------

def movie_rating_stats(ratings: DataFrame) -> DataFrame:
    return rt.movie_stats(ratings)


def write_movie_rating_stats(ratings: DataFrame, output: str) -> None:
    """Write the per-movie statistics as a Parquet table."""
    write_table(movie_rating_stats(ratings), output)


def movies_over_min_ratings(ratings: DataFrame, more_than: int = 50) -> DataFrame:
    return rt.supported(rt.movie_stats(ratings), more_than)


def top_rated_movies(movies: DataFrame, ratings: DataFrame, k: int = 10,
                     more_than: int = 50) -> DataFrame:
    """The k best means among movies with more than ``more_than`` ratings.

    Titles are attached after the cut: a winner missing from the catalogue is
    dropped and not replaced.  The cut holds at most k rows, so broadcasting it
    is safe whatever the table sizes."""
    best = top_k(rt.supported(rt.movie_stats(ratings), more_than), k,
                 [F.desc("avg_rating"), F.asc("movie_id")])
    titled = movies.select("movie_id", tx.null_as_empty("title").alias("title")).join(
        F.broadcast(best.select("movie_id", "avg_rating")), "movie_id", "inner")
    return titled.select("movie_id", "title", "avg_rating").orderBy(
        F.desc("avg_rating"), F.asc("movie_id"))


def top_k_per_band(ratings: DataFrame, k: int = 10, more_than: int = 50) -> DataFrame:
    """The k best-rated supported movies within each whole-star band."""
    banded = rt.supported(rt.movie_stats(ratings), more_than).withColumn(
        "band", rt.rating_band("avg_rating"))
    ranked = top_k_per_group(banded, ["band"], [F.desc("avg_rating"), F.asc("movie_id")], k)
    return ranked.select("band", F.col("rank").cast("int").alias("rank"),
                         "movie_id", "avg_rating", "n")


def movies_per_rating_band(ratings: DataFrame, more_than: int = 50) -> DataFrame:
    banded = rt.supported(rt.movie_stats(ratings), more_than).withColumn(
        "band", rt.rating_band("avg_rating"))
    return banded.groupBy("band").agg(F.count(F.lit(1)).alias("movies"),
                                      F.max("avg_rating").alias("best_avg"))


def most_rated_movies(movies: DataFrame, ratings: DataFrame, k: int = 10) -> DataFrame:
    """The k catalogue movies with most ratings, ties to the smaller id."""
    stats = rt.movie_stats(ratings).join(
        movies.select("movie_id", tx.null_as_empty("title").alias("title")), "movie_id", "inner")
    best = top_k(stats, k, [F.desc("n"), F.asc("movie_id")])
    w = Window.orderBy(F.desc("n"), F.asc("movie_id"))
    return best.select(F.row_number().over(w).alias("rank"), "movie_id", "title", "n", "avg_rating")


def top_rated_per_genre(movies: DataFrame, ratings: DataFrame, k: int = 10,
                        more_than: int = 50) -> DataFrame:
    """The k best supported movies within each genre of their sets."""
    stats = rt.supported(rt.movie_stats(ratings), more_than)
    sets = movies.select("movie_id", tx.null_as_empty("title").alias("title"),
                         F.explode(tx.genre_set("genres")).alias("genre"))
    joined = stats.join(sets, "movie_id", "inner")
    ranked = top_k_per_group(joined, ["genre"], [F.desc("avg_rating"), F.asc("movie_id")], k)
    return ranked.select("genre", F.col("rank").cast("int").alias("rank"), "movie_id",
                         "title", "avg_rating", "n")


# --- joins and data checks ----------------------------------------------------

def enrich_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Every rating of a catalogue movie with the movie's title and first genre."""
    catalogue = movies.select("movie_id", tx.null_as_empty("title").alias("title"),
                              tx.first_genre("genres").alias("genre"))
    return ratings.join(catalogue, "movie_id", "inner").select(
        "user_id", "movie_id", "rating", "timestamp", "title", "genre")


def write_enriched_ratings(movies: DataFrame, ratings: DataFrame, output: str) -> None:
    write_table(enrich_ratings(movies, ratings), output)


def ratings_without_movie(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Rating counts and distinct users per movie id missing from the catalogue.

    Ratings are counted per movie and user before the join, so a movie with many
    repeated ratings does not load one task."""
    per_user = ratings.groupBy("movie_id", "user_id").agg(F.count(F.lit(1)).alias("c"))
    unknown = per_user.join(movies.select("movie_id"), "movie_id", "left_anti")
    return unknown.groupBy("movie_id").agg(F.sum("c").alias("n"),
                                            F.count(F.lit(1)).alias("users"))


def movies_without_ratings(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    rated = ratings.select("movie_id").distinct()  # one row for a movie with many ratings
    return movies.join(rated, "movie_id", "left_anti").select(
        "movie_id", tx.null_as_empty("title").alias("title"))


def user_rating_stats(ratings: DataFrame) -> DataFrame:
    """Per user: rows, distinct movies, mean rating, first and last timestamp.

    Two-level aggregation: (user, movie) partials first, then per user, which
    counts distinct movies without a separate distinct pass."""
    per_pair = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    return per_pair.groupBy("user_id").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("movies"),
        rt.mean_of_partials().alias("avg_rating"),
        F.min("first_ts").alias("first_ts"), F.max("last_ts").alias("last_ts"))


def session_activity_per_user(ratings: DataFrame, gap_seconds: int = 3600) -> DataFrame:
    """Rating sessions: runs of one user's dated ratings with less than
    ``gap_seconds`` between consecutive ones.  One row per session: user_id,
    session_start and session_end (first and last rating time, epoch seconds),
    ratings and avg_rating.

    Built on Spark's session windows, which merge each user's time-sorted
    ratings in one pass and work the same on a stream."""
    dated = ratings.where(F.col("timestamp").isNotNull()).withColumn(
        "t", F.timestamp_seconds("timestamp"))
    # A session window also absorbs an event exactly one gap after the last
    # one; one microsecond less keeps the rule strict for whole-second times.
    gap = f"{gap_seconds * 1_000_000 - 1} microseconds"
    sessions = dated.groupBy("user_id", F.session_window("t", gap)).agg(
        F.min("timestamp").alias("session_start"), F.max("timestamp").alias("session_end"),
        F.count(F.lit(1)).alias("ratings"), F.avg("rating").alias("avg_rating"))
    return sessions.select("user_id", "session_start", "session_end", "ratings", "avg_rating")


def rating_bias_per_user(ratings: DataFrame) -> DataFrame:
    """Per user: n, their mean rating, the mean over their ratings of each rated
    movie's mean rating (all users, repeats counted), and bias, the difference:
    below 0 a harsh rater, above 0 a generous one.

    Ratings are first reduced per (user, movie) to a count and sum, and joined
    to one row per movie, so a movie holding many ratings adds one partial per
    rater rather than one row per rating."""
    per_pair = ratings.groupBy("user_id", "movie_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    joined = per_pair.join(rt.movie_stats(ratings).select(
        "movie_id", F.col("avg_rating").alias("movie_avg")), "movie_id")
    per_user = joined.groupBy("user_id").agg(
        F.sum("n").alias("n"), rt.mean_of_partials().alias("avg_rating"),
        (F.sum(F.col("movie_avg") * F.col("n")) / F.sum("n")).alias("movie_avg"))
    return per_user.select("user_id", "n", "avg_rating", "movie_avg",
                           (F.col("avg_rating") - F.col("movie_avg")).alias("bias"))


def user_genre_affinity(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Per user and first genre: the user's ratings in it, their share of the
    user's ratings of catalogue movies, the genre's share of all such ratings,
    and affinity, the ratio of the two (above 1: the user favours the genre).

    Ratings are counted per (user, movie) before the join with the catalogue;
    the per-user and per-genre totals are small aggregates joined on their keys,
    and the grand total is a scalar subquery."""
    per_pair = ratings.groupBy("user_id", "movie_id").agg(F.count(F.lit(1)).alias("c"))
    counts = (per_pair.join(cat.first_genres(movies), "movie_id", "inner")
              .groupBy("user_id", "genre").agg(F.sum("c").alias("n")))
    user_tot = counts.groupBy("user_id").agg(F.sum("n").alias("user_n"))
    genre_tot = counts.groupBy("genre").agg(F.sum("n").alias("genre_n"))
    all_n = counts.select(F.sum("n")).scalar()
    genre_share = genre_tot.select("genre", (F.col("genre_n") / all_n).alias("genre_share"))
    joined = counts.join(user_tot, "user_id").join(genre_share, "genre")
    user_share = F.col("n") / F.col("user_n")
    return joined.select("user_id", "genre", "n", user_share.alias("user_share"), "genre_share",
                         (user_share / F.col("genre_share")).alias("affinity"))


def ratings_per_month(ratings: DataFrame) -> DataFrame:
    """Ratings, raters, rated movies and mean rating per UTC calendar month.

    Each distinct count is a two-level aggregation over (month, key)
    partials; the two per-month results hold one row per month and are joined
    on it, which avoids expanding every rating once per distinct count."""
    dated = ratings.where(F.col("timestamp").isNotNull()).select(
        F.trunc(rt.epoch_day("timestamp"), "month").alias("month"),
        "user_id", "movie_id", "rating")
    by_user = dated.groupBy("month", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    per_month = by_user.groupBy("month").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("users"),
        rt.mean_of_partials().alias("avg_rating"))
    movies_per_month = dated.groupBy("month", "movie_id").agg(F.lit(1).alias("one")).groupBy(
        "month").agg(F.count(F.lit(1)).alias("movies"))
    return per_month.join(movies_per_month, "month").select(
        "month", "n", "users", "movies", "avg_rating")


def rater_retention(ratings: DataFrame) -> DataFrame:
    """Per month of users' first rating and month since then, how many of them rated.

    A user's months are collected as a set, which stays small however much the
    user rates; ratings without a time are left out."""
    per_user = (ratings.where(F.col("timestamp").isNotNull())
                .select("user_id", F.trunc(rt.epoch_day("timestamp"), "month").alias("month"))
                .groupBy("user_id").agg(F.collect_set("month").alias("months")))
    active = (per_user.select(F.array_min("months").alias("cohort_month"), F.explode("months").alias("month"))
              .groupBy("cohort_month", "month").agg(F.count(F.lit(1)).alias("active_users")))
    joined = F.first("active_users").over(Window.partitionBy("cohort_month").orderBy("month"))
    return active.withColumn("cohort_users", joined).select(
        "cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_after"),
        "cohort_users", "active_users", (F.col("active_users") / F.col("cohort_users")).alias("retention"))


LINES_PER_TASK = 500_000


def repeated_rating_lines(ratings: DataFrame) -> DataFrame:
    """(user, movie) pairs with more than one line: lines, exact copies and
    distinct rating values.  Null timestamps group together.

    Hardly any lines repeat, so adding them up before they are dealt by pair would only hold
    them all in memory.  Each task gets about ``LINES_PER_TASK``, and all three sums are made there."""
    tasks = max(ratings.sparkSession.sparkContext.defaultParallelism, math.ceil(ratings.count() / LINES_PER_TASK))
    per_line = ratings.repartition(tasks, "user_id", "movie_id").groupBy("user_id", "movie_id", "rating", "timestamp").agg(
        F.count(F.lit(1)).alias("c"))
    per_value = per_line.groupBy("user_id", "movie_id", "rating").agg(
        F.sum("c").alias("c"), F.count(F.lit(1)).alias("distinct_rows"))
    per_pair = per_value.groupBy("user_id", "movie_id").agg(
        F.sum("c").alias("lines"), F.sum("distinct_rows").alias("distinct_rows"),
        F.count(F.lit(1)).alias("ratings"))
    return per_pair.where(F.col("lines") > 1).select(
        "user_id", "movie_id", "lines",
        (F.col("lines") - F.col("distinct_rows")).alias("copies"), "ratings")


def latest_ratings(ratings: DataFrame) -> DataFrame:
    """One current row per (user, movie): greatest timestamp wins (null loses),
    then the greater rating.  Idempotent and order-free, so it also merges a
    batch into an existing table: ``latest_ratings(current.union(batch))``."""
    best = ratings.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("timestamp", "rating")).alias("w"))
    return best.select("user_id", "movie_id", F.col("w.rating").alias("rating"),
                       F.col("w.timestamp").alias("timestamp"))


# --- jobs over a tables folder -------------------------------------------------

def run_movies_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the movies of the default genre as text lines and return them."""
    movies = tables.movies(spark, tables_dir)
    write_movies_by_genre(movies, scratch_path(spark, "movie-lines"))
    return movies_by_genre(movies)


def run_genre_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_sets(tables.movies(spark, tables_dir))


def run_first_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_genre(tables.movies(spark, tables_dir))


def run_movies_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_per_genre(tables.movies(spark, tables_dir))


def run_movie_release_years(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_release_years(tables.movies(spark, tables_dir))


def run_avg_rating_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_rating_by_genre(tables.movies(spark, tables_dir), tables.ratings(spark, tables_dir))


def run_avg_rating_by_every_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_rating_by_every_genre(tables.movies(spark, tables_dir),
                                     tables.ratings(spark, tables_dir))


def run_rating_histogram_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_histogram_by_genre(tables.movies(spark, tables_dir),
                                     tables.ratings(spark, tables_dir))


def run_genre_rating_by_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_rating_by_year(tables.movies(spark, tables_dir), tables.ratings(spark, tables_dir))


def run_movie_rating_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_rating_trend(tables.movies(spark, tables_dir), tables.ratings(spark, tables_dir))


def run_genre_rating_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_rating_drift(tables.movies(spark, tables_dir), tables.ratings(spark, tables_dir))


def run_genre_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_pair_counts(tables.movies(spark, tables_dir), tables.ratings(spark, tables_dir))


def run_avg_rating_by_release_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    return avg_rating_by_release_year(tables.movies(spark, tables_dir),
                                      tables.ratings(spark, tables_dir))


def run_movie_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the statistics table and read it back."""
    path = scratch_path(spark, "movie-rating-stats")
    write_movie_rating_stats(tables.ratings(spark, tables_dir), path)
    return spark.read.parquet(path)


def run_movies_over_min_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_over_min_ratings(tables.ratings(spark, tables_dir))


def run_top_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_rated_movies(tables.movies(spark, tables_dir), tables.ratings(spark, tables_dir))


def run_top_k_per_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_k_per_band(tables.ratings(spark, tables_dir))


def run_movies_per_rating_band(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_per_rating_band(tables.ratings(spark, tables_dir))


def run_most_rated_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_rated_movies(tables.movies(spark, tables_dir), tables.ratings(spark, tables_dir))


def run_top_rated_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_rated_per_genre(tables.movies(spark, tables_dir), tables.ratings(spark, tables_dir))


def run_enrich_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the table of enriched ratings and read it back."""
    path = scratch_path(spark, "enriched-ratings")
    write_enriched_ratings(tables.movies(spark, tables_dir), tables.ratings(spark, tables_dir), path)
    return spark.read.parquet(path)


def run_ratings_without_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_without_movie(tables.movies(spark, tables_dir), tables.ratings(spark, tables_dir))


def run_movies_without_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movies_without_ratings(tables.movies(spark, tables_dir),
                                  tables.ratings(spark, tables_dir))


def run_user_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_rating_stats(tables.ratings(spark, tables_dir))


def run_session_activity_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return session_activity_per_user(tables.ratings(spark, tables_dir))


def run_rating_bias_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rating_bias_per_user(tables.ratings(spark, tables_dir))


def run_user_genre_affinity(spark: SparkSession, tables_dir: str) -> DataFrame:
    return user_genre_affinity(tables.movies(spark, tables_dir), tables.ratings(spark, tables_dir))


def run_ratings_per_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_per_month(tables.ratings(spark, tables_dir))


def run_rater_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rater_retention(tables.ratings(spark, tables_dir))


def run_repeated_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_rating_lines(tables.ratings(spark, tables_dir))


def run_merge_latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_ratings(tables.ratings(spark, tables_dir))


# --- reference SQL (DuckDB) over views movies and ratings ---------------------
# Each constant states in plain SQL what the job of the same name returns; the
# tests run it in DuckDB and compare.  `sets` is the ordered genre set and
# `firsts` the first-listed genre of each movie.

_SETS_CTE = r"""
split AS (
  SELECT movie_id, coalesce(title, '') AS title,
         CASE WHEN coalesce(genres, '') = '' THEN ['']
              WHEN regexp_replace(genres, '\|+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(genres, '\|+$', ''), '|') END AS l
  FROM movies),
sets AS (
  SELECT movie_id, title, list_filter(l, lambda x, i: list_position(l, x) = i) AS genres
  FROM split),
firsts AS (
  SELECT movie_id, split_part(coalesce(genres, ''), '|', 1) AS genre FROM movies)
"""

MOVIES_BY_GENRE_SQL = "WITH " + _SETS_CTE + """
SELECT title, genres FROM sets WHERE list_contains(genres, 'Drama')
"""

GENRE_SETS_SQL = "WITH " + _SETS_CTE + "SELECT movie_id, title, genres FROM sets"

FIRST_GENRE_SQL = "WITH " + _SETS_CTE + "SELECT movie_id, genre FROM firsts"

MOVIES_PER_GENRE_SQL = "WITH " + _SETS_CTE + """
SELECT genre, count(*) AS movies FROM (SELECT unnest(genres) AS genre FROM sets) GROUP BY genre
"""

MOVIE_RELEASE_YEARS_SQL = r"""
SELECT movie_id, coalesce(title, '') AS title,
       CAST(nullif(regexp_extract(regexp_replace(coalesce(title, ''), '\s+$', ''),
                                  '\(([0-9]{4})\)$', 1), '') AS INTEGER) AS year
FROM movies
"""

AVG_RATING_BY_GENRE_SQL = "WITH " + _SETS_CTE + """
SELECT f.genre, avg(r.rating) AS avg_rating
FROM ratings r JOIN firsts f USING (movie_id)
GROUP BY f.genre ORDER BY avg_rating, genre
"""

AVG_RATING_BY_EVERY_GENRE_SQL = "WITH " + _SETS_CTE + """,
g AS (SELECT movie_id, unnest(genres) AS genre FROM sets)
SELECT g.genre, count(*) AS n, count(DISTINCT r.movie_id) AS movies, avg(r.rating) AS avg_rating
FROM ratings r JOIN g USING (movie_id)
GROUP BY g.genre ORDER BY avg_rating, genre
"""

RATING_HISTOGRAM_BY_GENRE_SQL = "WITH " + _SETS_CTE + """,
c AS (SELECT f.genre, r.rating, count(*) AS n FROM ratings r JOIN firsts f USING (movie_id)
      GROUP BY f.genre, r.rating)
SELECT genre, rating, n, n / sum(n) OVER (PARTITION BY genre) AS share FROM c
"""

GENRE_RATING_BY_YEAR_SQL = "WITH " + _SETS_CTE + """
SELECT f.genre, CAST(year(make_timestamp(r.timestamp * 1000000)) AS INTEGER) AS rated_year,
       count(*) AS n, avg(r.rating) AS avg_rating
FROM ratings r JOIN firsts f USING (movie_id)
WHERE r.timestamp IS NOT NULL
GROUP BY ALL
"""

MOVIE_RATING_TREND_SQL = """
SELECT movie_id, coalesce(m.title, '') AS title,
       CAST(year(make_timestamp(r.timestamp * 1000000)) AS INTEGER) AS rated_year,
       count(*) AS n, avg(r.rating) AS avg_rating
FROM ratings r JOIN movies m USING (movie_id)
WHERE r.timestamp IS NOT NULL
  AND movie_id IN (SELECT movie_id FROM ratings GROUP BY movie_id HAVING count(*) > 50)
GROUP BY ALL
"""

GENRE_RATING_DRIFT_SQL = "WITH " + _SETS_CTE + """,
y AS (
  SELECT f.genre, CAST(year(make_timestamp(r.timestamp * 1000000)) AS INTEGER) AS rated_year,
         count(*) AS n, avg(r.rating) AS avg_rating
  FROM ratings r JOIN firsts f USING (movie_id)
  WHERE r.timestamp IS NOT NULL GROUP BY ALL),
g AS (
  SELECT f.genre, avg(r.rating) AS genre_avg
  FROM ratings r JOIN firsts f USING (movie_id)
  WHERE r.timestamp IS NOT NULL GROUP BY ALL)
SELECT y.genre, y.rated_year, y.n, y.avg_rating, g.genre_avg, y.avg_rating - g.genre_avg AS drift
FROM y JOIN g USING (genre)
"""

GENRE_PAIR_COUNTS_SQL = "WITH " + _SETS_CTE + """,
g AS (SELECT movie_id, unnest(genres) AS genre FROM sets),
p AS (SELECT a.movie_id, a.genre AS genre_a, b.genre AS genre_b
      FROM g a JOIN g b ON a.movie_id = b.movie_id AND a.genre < b.genre),
s AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM ratings GROUP BY movie_id)
SELECT genre_a, genre_b, count(*) AS movies, sum(s.total) / sum(s.n) AS avg_rating
FROM p LEFT JOIN s USING (movie_id)
GROUP BY genre_a, genre_b
"""

AVG_RATING_BY_RELEASE_YEAR_SQL = r"""
WITH y AS (
  SELECT movie_id,
         CAST(nullif(regexp_extract(regexp_replace(coalesce(title, ''), '\s+$', ''),
                                    '\(([0-9]{4})\)$', 1), '') AS INTEGER) AS year
  FROM movies),
s AS (SELECT movie_id, count(*) AS n, sum(rating) AS total FROM ratings GROUP BY movie_id)
SELECT year, count(*) AS movies, CAST(coalesce(sum(n), 0) AS BIGINT) AS n,
       sum(total) / sum(n) AS avg_rating
FROM y LEFT JOIN s USING (movie_id)
WHERE year IS NOT NULL
GROUP BY year
"""

MOVIE_RATING_STATS_SQL = """
SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id
"""

MOVIES_OVER_MIN_RATINGS_SQL = """
SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id
HAVING count(*) > 50
"""

TOP_RATED_MOVIES_SQL = """
WITH best AS (
  SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id
  HAVING count(*) > 50 ORDER BY avg_rating DESC, movie_id LIMIT 10)
SELECT b.movie_id, coalesce(m.title, '') AS title, b.avg_rating
FROM best b JOIN movies m USING (movie_id)
ORDER BY avg_rating DESC, movie_id
"""

TOP_K_PER_BAND_SQL = """
WITH s AS (
  SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id
  HAVING count(*) > 50),
b AS (SELECT *, CAST(floor(avg_rating) AS INTEGER) - 1 AS band FROM s),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY band ORDER BY avg_rating DESC, movie_id)
                     AS INTEGER) AS rank FROM b)
SELECT band, rank, movie_id, avg_rating, n FROM r WHERE rank <= 10
"""

MOVIES_PER_RATING_BAND_SQL = """
WITH s AS (
  SELECT movie_id, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id HAVING count(*) > 50)
SELECT CAST(floor(avg_rating) AS INTEGER) - 1 AS band, count(*) AS movies,
       max(avg_rating) AS best_avg
FROM s GROUP BY band
"""

MOST_RATED_MOVIES_SQL = """
WITH s AS (SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id)
SELECT CAST(row_number() OVER (ORDER BY n DESC, movie_id) AS INTEGER) AS rank,
       movie_id, coalesce(m.title, '') AS title, n, avg_rating
FROM s JOIN movies m USING (movie_id)
ORDER BY n DESC, movie_id LIMIT 10
"""

TOP_RATED_PER_GENRE_SQL = "WITH " + _SETS_CTE + """,
s AS (SELECT movie_id, count(*) AS n, avg(rating) AS avg_rating FROM ratings GROUP BY movie_id
      HAVING count(*) > 50),
g AS (SELECT movie_id, title, unnest(genres) AS genre FROM sets),
r AS (SELECT g.genre, s.movie_id, g.title, s.avg_rating, s.n,
             CAST(row_number() OVER (PARTITION BY g.genre ORDER BY s.avg_rating DESC, s.movie_id)
                  AS INTEGER) AS rank
      FROM s JOIN g USING (movie_id))
SELECT genre, rank, movie_id, title, avg_rating, n FROM r WHERE rank <= 10
"""

ENRICH_RATINGS_SQL = """
SELECT r.user_id, r.movie_id, r.rating, r.timestamp, coalesce(m.title, '') AS title,
       split_part(coalesce(m.genres, ''), '|', 1) AS genre
FROM ratings r JOIN movies m USING (movie_id)
"""

RATINGS_WITHOUT_MOVIE_SQL = """
SELECT movie_id, count(*) AS n, count(DISTINCT user_id) AS users
FROM ratings WHERE movie_id NOT IN (SELECT movie_id FROM movies)
GROUP BY movie_id
"""

MOVIES_WITHOUT_RATINGS_SQL = """
SELECT movie_id, coalesce(title, '') AS title FROM movies
WHERE movie_id NOT IN (SELECT movie_id FROM ratings)
"""

USER_RATING_STATS_SQL = """
SELECT user_id, count(*) AS n, count(DISTINCT movie_id) AS movies, avg(rating) AS avg_rating,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM ratings GROUP BY user_id
"""

RATINGS_PER_MONTH_SQL = """
SELECT CAST(date_trunc('month', make_timestamp(timestamp * 1000000)) AS DATE) AS month,
       count(*) AS n, count(DISTINCT user_id) AS users, count(DISTINCT movie_id) AS movies,
       avg(rating) AS avg_rating
FROM ratings WHERE timestamp IS NOT NULL GROUP BY ALL
"""

RATER_RETENTION_SQL = """
WITH m AS (SELECT DISTINCT user_id,
                  CAST(date_trunc('month', make_timestamp(timestamp * 1000000)) AS DATE) AS month
           FROM ratings WHERE timestamp IS NOT NULL),
c AS (SELECT user_id, min(month) AS cohort_month FROM m GROUP BY user_id),
n AS (SELECT cohort_month, count(*) AS cohort_users FROM c GROUP BY cohort_month)
SELECT cohort_month, CAST(datediff('month', cohort_month, month) AS INTEGER) AS months_after,
       cohort_users, count(*) AS active_users, count(*) / cohort_users AS retention
FROM m JOIN c USING (user_id) JOIN n USING (cohort_month)
GROUP BY cohort_month, month, cohort_users
"""

REPEATED_RATING_LINES_SQL = """
WITH d AS (SELECT DISTINCT user_id, movie_id, rating, timestamp FROM ratings),
dc AS (SELECT user_id, movie_id, count(*) AS distinct_rows,
              count(DISTINCT rating) AS ratings FROM d GROUP BY ALL),
l AS (SELECT user_id, movie_id, count(*) AS lines FROM ratings GROUP BY ALL HAVING count(*) > 1)
SELECT l.user_id, l.movie_id, l.lines, l.lines - dc.distinct_rows AS copies, dc.ratings
FROM l JOIN dc USING (user_id, movie_id)
"""

RATING_BIAS_PER_USER_SQL = """
WITH m AS (SELECT movie_id, avg(rating) AS movie_avg FROM ratings GROUP BY movie_id)
SELECT r.user_id, count(*) AS n, avg(r.rating) AS avg_rating, avg(m.movie_avg) AS movie_avg,
       avg(r.rating) - avg(m.movie_avg) AS bias
FROM ratings r JOIN m USING (movie_id) GROUP BY r.user_id
"""

USER_GENRE_AFFINITY_SQL = "WITH " + _SETS_CTE + """,
c AS (SELECT r.user_id, f.genre, count(*) AS n FROM ratings r JOIN firsts f USING (movie_id)
      GROUP BY ALL),
u AS (SELECT user_id, sum(n) AS user_n FROM c GROUP BY user_id),
g AS (SELECT genre, sum(n) / (SELECT sum(n) FROM c) AS genre_share FROM c GROUP BY genre)
SELECT c.user_id, c.genre, c.n, c.n / u.user_n AS user_share, g.genre_share,
       (c.n / u.user_n) / g.genre_share AS affinity
FROM c JOIN u USING (user_id) JOIN g USING (genre)
"""

SESSION_ACTIVITY_PER_USER_SQL = """
WITH d AS (
  SELECT user_id, timestamp, rating,
         CASE WHEN timestamp - lag(timestamp) OVER (PARTITION BY user_id ORDER BY timestamp)
                   < 3600 THEN 0 ELSE 1 END AS starts
  FROM ratings WHERE timestamp IS NOT NULL),
s AS (SELECT *, sum(starts) OVER (PARTITION BY user_id ORDER BY timestamp
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM d)
SELECT user_id, min(timestamp) AS session_start, max(timestamp) AS session_end,
       count(*) AS ratings, avg(rating) AS avg_rating
FROM s GROUP BY user_id, sid
"""

MERGE_LATEST_RATINGS_SQL = """
SELECT user_id, movie_id, rating, timestamp FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, movie_id
                               ORDER BY timestamp DESC NULLS LAST, rating DESC) AS rn
  FROM ratings) WHERE rn = 1
"""
