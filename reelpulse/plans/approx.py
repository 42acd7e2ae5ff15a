"""Approximate aggregates over ratings and tags, built on mergeable sketches."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.operators import catalogue as cat
from reelpulse.operators import posts as po
from reelpulse.operators import sketches as sk
from reelpulse.sources import tables


def approx_distinct_raters_per_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Exact rating count and estimated distinct raters per first-listed genre.

    One sketch of raters is built per movie, then the sketches are merged per
    genre, so the join with the catalogue works on movies, not ratings."""
    per_movie = ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n"), sk.distinct_sketch("user_id").alias("s"))
    joined = per_movie.join(cat.first_genres(movies), "movie_id", "inner")
    return joined.groupBy("genre").agg(F.sum("n").alias("n"),
                                       sk.merged_estimate("s").alias("approx_users"))


def approx_median_rating_by_genre(movies: DataFrame, ratings: DataFrame) -> DataFrame:
    """Quartiles of the ratings per first-listed genre, read off a per-genre
    histogram of rating values (counted per movie first, then per genre)."""
    per_value = ratings.groupBy("movie_id", "rating").agg(F.count(F.lit(1)).alias("c"))
    hist = (per_value.join(cat.first_genres(movies), "movie_id", "inner")
            .groupBy("genre", "rating").agg(F.sum("c").alias("c")))
    q = sk.histogram_quantiles(hist, "genre", "rating", "c",
                               {"q1": 0.25, "median": 0.5, "q3": 0.75})
    return q.select("genre", "n", "q1", "median", "q3")


def tag_mentions(messages: DataFrame) -> DataFrame:
    """One row per tag occurrence (column ``tag``)."""
    return po.post_tags(messages, keep=[]).select(F.explode("tags").alias("tag"))


def tag_frequencies(messages: DataFrame, error: float = 0.005) -> DataFrame:
    """One row: how many tag mentions there are, and a summary of the most frequent tags."""
    return tag_mentions(messages).groupBy(F.lit("tags").alias("of")).agg(
        F.count(F.lit(1)).alias("mentions"), sk.frequent_sketch("tag", sk.items_for(error)).alias("summary"))


def heavy_hitters(frequencies: DataFrame, share: float = 0.01) -> DataFrame:
    """Tags with an estimate above three quarters of ``share`` of all mentions: all that hold
    ``share`` and, if the summary errs by a quarter of it at most, none with half of it."""
    top = frequencies.select("mentions", F.explode(sk.frequent_items("summary", math.ceil(2 / share))).alias("t"))
    return top.where(F.col("t.count") > 0.75 * share * F.col("mentions")).select(
        F.col("t.item").alias("tag"), F.col("t.count").cast("double").alias("est_mentions"))


def approx_heavy_hitter_tags(messages: DataFrame, share: float = 0.01, error: float = 0.0025) -> DataFrame:
    """Tags above ``share`` of all mentions, each estimate within ``error`` of all mentions."""
    return heavy_hitters(tag_frequencies(messages, error), share)


def run_approx_distinct_raters_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_raters_per_genre(tables.movies(spark, tables_dir),
                                            tables.ratings(spark, tables_dir))


def run_approx_median_rating_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_median_rating_by_genre(tables.movies(spark, tables_dir),
                                         tables.ratings(spark, tables_dir))
