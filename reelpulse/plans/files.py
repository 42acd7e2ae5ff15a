"""File jobs: CSV in, text lines or typed tables out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.functions.render import movie_line
from reelpulse.operators import catalogue as cat
from reelpulse.sources.csv import read_movies_csv, read_ratings_csv
from reelpulse.sources.sinks import write_table, write_text_lines


def movie_lines(movies: DataFrame, genre: str = "Drama") -> DataFrame:
    """``Movie{name=..., genres=Set(...)}`` lines of the movies holding ``genre``."""
    return cat.with_genre(movies, genre).select(movie_line().alias("line"))


def export_movies_by_genre(spark: SparkSession, input: str, output: str,
                           genre: str = "Drama") -> None:
    """Read a catalogue CSV, keep the movies of ``genre`` and write their lines
    as text part files into ``output``, which must not exist yet."""
    if not input or not output:
        raise ValueError("both an input path and an output path are required")
    lines = movie_lines(read_movies_csv(spark, input), genre)
    write_text_lines(lines, "line", output)


def load_movies_csv(spark: SparkSession, input: str, output: str) -> None:
    """Validate a catalogue CSV and write it as a typed Parquet table."""
    write_table(read_movies_csv(spark, input), output)


def load_ratings_csv(spark: SparkSession, input: str, output: str) -> None:
    """Validate a ratings CSV and write it as a typed Parquet table."""
    write_table(read_ratings_csv(spark, input), output)
