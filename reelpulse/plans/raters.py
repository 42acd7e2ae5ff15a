"""How far users' ratings can be trusted, and what raters saw before they rated."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse.session import scratch_path
from reelpulse.sources import tables
from reelpulse.sources.sinks import saved, write_table

CARELESS = 0.25  # added to a user's mean squared distance from the scores


def rater_reliability(ratings: DataFrame, output: str, error: float = 0.001) -> DataFrame:
    """Each user's number of movies and weight; writes the movie scores to ``output``.

    A movie's score is the mean of its users' values by weight, and a user's weight is
    1 / sqrt(``CARELESS`` + D) for the mean squared distance D of their values from the scores.
    Repeated ratings of a movie by one user count as their mean.

    Both rules hold where the sum over users of movies * sqrt(``CARELESS`` + D) is least, and each
    step of taking new weights and then new scores lowers that sum.  The sum bends upwards
    by at least ``bend`` per rating, so its slope, divided by ``bend``, bounds how far the scores are from
    the solution, and with them the logarithm of any weight.  The job ends once
    that is under ``error``."""
    root = scratch_path(ratings.sparkSession, "rater_reliability")
    values = saved(ratings.groupBy("user_id", "movie_id").agg(F.avg("rating").alias("value")), f"{root}/values")
    low, high = values.agg(F.min("value"), F.max("value")).first()
    bend = CARELESS * (CARELESS + ((high or 0) - (low or 0)) ** 2) ** -1.5
    distance = F.avg((F.col("value") - F.col("score")) ** 2)
    scores = values.groupBy("movie_id").agg(F.avg("value").alias("score"))
    step, slope = 0, math.inf
    while slope > error * bend:
        scores = saved(scores, f"{root}/scores-{step}").select("movie_id", "score")
        users = saved(values.join(scores, "movie_id").groupBy("user_id").agg(
            F.count(F.lit(1)).alias("movies"), (1 / F.sqrt(CARELESS + distance)).alias("weight")), f"{root}/users-{step}")
        sums = values.join(users, "user_id").groupBy("movie_id").agg(
            F.sum("weight").alias("weights"), F.sum(F.col("weight") * F.col("value")).alias("total"), F.count(F.lit(1)).alias("n"))
        moved = saved(sums.join(scores, "movie_id").select(
            "movie_id", (F.col("total") / F.col("weights")).alias("score"),
            ((F.col("weights") * F.col("score") - F.col("total")) ** 2 / F.col("n")).alias("slope")), f"{root}/moved-{step}")
        slope = math.sqrt(moved.agg(F.sum("slope")).first()[0] or 0)
        scores, step = moved.select("movie_id", "score"), step + 1
    write_table(scores, output)
    return users


def run_rater_reliability(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rater_reliability(tables.ratings(spark, tables_dir), scratch_path(spark, "movie_scores"))


DAY = 86400


def _dated(ratings: DataFrame) -> DataFrame:
    return ratings.where("timestamp is not null and movie_id is not null").select("user_id", "movie_id", "rating", "timestamp")


def _crowded(ratings: DataFrame, key: str) -> DataFrame:
    """The movies or users with more ratings than a shuffle partition's even share.

    They are fewer than the partitions, so the list can be broadcast at any number of ratings."""
    partitions = int(ratings.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = ratings.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("size"))
    share = sizes.agg((F.sum("size") / partitions).alias("share"))
    return F.broadcast(sizes.crossJoin(F.broadcast(share)).where("size > share"))


def _with_earlier(rows: DataFrame, ratings: DataFrame, key: str, prefix: str) -> DataFrame:
    """Adds to ``rows`` the number and sum of ``ratings`` with the same key and a smaller timestamp.

    The ratings of most keys are summed up in one piece.  Those of a crowded key are summed up within
    each day, and days within the key, so that a movie with a large part of all ratings is spread over tasks."""
    n, total, count = f"{prefix}_n", f"{prefix}_total", F.count(F.lit(1))
    crowded = _crowded(ratings, key)
    # both joins below read size and share, so that Spark counts and broadcasts the keys once for the two
    day = F.when(F.col("size") > F.col("share"), F.floor(F.col("timestamp") / DAY))
    days = _dated(ratings).join(crowded, key).groupBy(key, day.alias("day")).agg(count.alias("n"), F.sum("rating").alias("total"))
    before = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(key, "day", F.sum("n").over(before).alias("n"), F.sum("total").over(before).alias("total"))
    earlier = Window.partitionBy(key, "day").orderBy("timestamp").rangeBetween(Window.unboundedPreceding, -1)
    inside = rows.join(crowded, key, "left").select(*rows.columns, day.alias("day")).withColumns(
        {n: count.over(earlier), total: F.sum("rating").over(earlier)})

    def both(a: str, b: str) -> Column:
        return F.coalesce(F.col(a), F.lit(0)) + F.coalesce(F.col(b), F.lit(0))

    return inside.join(days, [key, "day"], "left").select(*rows.columns, both(n, "n").alias(n), both(total, "total").alias(total))


def ratings_with_history(ratings: DataFrame) -> DataFrame:
    """Every rating with a time, next to what its movie had received and its user had given before.
    Ratings of the same second do not count for each other."""
    rows = _dated(ratings)
    received = _with_earlier(rows, ratings, "movie_id", "movie").where("user_id is not null")
    given = _with_earlier(received, ratings, "user_id", "user")
    # means are taken last: counts and sums take less room in a shuffle
    return given.select(*rows.columns, *(c for who in ("movie", "user") for c in (
        F.col(f"{who}_n"), F.try_divide(f"{who}_total", f"{who}_n").alias(f"{who}_avg"))))


def run_ratings_with_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings_with_history(tables.ratings(spark, tables_dir))


# --- reference SQL (DuckDB) over view ratings ------------------------------------------------

RATINGS_WITH_HISTORY_SQL = """
SELECT user_id, movie_id, rating, timestamp,
       count(*) OVER m AS movie_n, avg(rating) OVER m AS movie_avg, count(*) OVER u AS user_n, avg(rating) OVER u AS user_avg
FROM ratings WHERE timestamp IS NOT NULL
WINDOW m AS (PARTITION BY movie_id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING),
       u AS (PARTITION BY user_id ORDER BY timestamp RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
"""
