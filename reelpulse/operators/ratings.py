"""Rating aggregates.

Per-movie partials (count and sum) are computed before any join with the
catalogue.  Partial aggregation runs map-side, so a movie holding a large
share of all ratings costs one row per task, and the join that follows works
on one row per movie instead of one per rating.  Ratings are half steps, so
sums of them are exact in doubles and mean = sum / count equals the plain mean.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def movie_partials(ratings: DataFrame, extra_keys: list[str | Column] | None = None) -> DataFrame:
    """movie_id (plus extra keys), n = rows, total = sum of ratings."""
    keys = ["movie_id", *(extra_keys or [])]
    return ratings.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))


def movie_stats(ratings: DataFrame) -> DataFrame:
    """movie_id, n and avg_rating per rated movie."""
    return movie_partials(ratings).select(
        "movie_id", "n", (F.col("total") / F.col("n")).alias("avg_rating"))


def supported(stats: DataFrame, more_than: int) -> DataFrame:
    """Movies with strictly more than ``more_than`` ratings."""
    return stats.where(F.col("n") > more_than)


def rating_band(avg: str | Column = "avg_rating") -> Column:
    """Whole-star band: integer part of the mean minus one (-1 below 1, 4 at 5.0)."""
    c = F.col(avg) if isinstance(avg, str) else avg
    return (F.floor(c).cast("int") - 1)


def mean_of_partials(n: str = "n", total: str = "total") -> Column:
    """sum(total) / sum(n), null when there are no ratings."""
    return F.sum(total) / F.sum(n)


def epoch_day(seconds: str | Column = "timestamp") -> Column:
    """UTC calendar date of epoch seconds, independent of the session time zone."""
    c = F.col(seconds) if isinstance(seconds, str) else seconds
    return F.date_from_unix_date(F.floor(c / F.lit(86400)).cast("int"))
