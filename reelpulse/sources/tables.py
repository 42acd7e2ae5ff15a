"""The four input tables, read from a folder holding ``<name>.parquet``.

Readers select only the columns a job names, so Parquet column pruning and
filter push-down reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MOVIES = "movies"
RATINGS = "ratings"
POSTS = "posts"
CONTROLS = "language_controls"


def spread(df: DataFrame, min_partitions: int | None = None) -> DataFrame:
    """Round-robin an under-partitioned batch input across the cluster.

    A table stored as a few large row groups scans in a few tasks, which then
    do all per-row parsing alone.  When the scan has fewer partitions than the
    default parallelism it is repartitioned once; a large table already has
    more partitions than that and is left as it is."""
    if df.isStreaming:
        return df
    try:
        want = min_partitions or df.sparkSession.sparkContext.defaultParallelism
        have = df.rdd.getNumPartitions()
    except Exception:
        # Sessions without RDD access (Spark Connect) keep the scan as it is.
        return df
    return df if have >= want else df.repartition(want)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, MOVIES).select("movie_id", "title", "genres")


def ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RATINGS).select(
        "user_id", "movie_id", "rating", "timestamp")


def posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw messages; spread over the cluster because every job parses them."""
    return spread(read_table(spark, tables_dir, POSTS).select(
        "seq", F.col("ts").cast("timestamp").alias("ts"), "value"))


def controls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, CONTROLS).select(
        "seq", F.col("ts").cast("timestamp").alias("ts"), "value")
