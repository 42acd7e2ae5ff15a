"""Validated CSV readers for the catalogue and ratings files.

The schema is fixed.  The parser runs in PERMISSIVE mode with a corrupt-record
column, which it fills for rows with too few or too many fields and for
fields that do not parse as their type; the readers fail the job on any such
row.  Every column takes part in the check, so the parser validates every
field of every row even when a job later keeps only some columns.  Empty text
fields read as ''.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_CORRUPT = "_corrupt_line"

_MOVIES_CSV = T.StructType([
    T.StructField("movie_id", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
    T.StructField(_CORRUPT, T.StringType()),
])

_RATINGS_CSV = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("movie_id", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
    T.StructField(_CORRUPT, T.StringType()),
])

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": _CORRUPT,
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def _fail_unless(cond: F.Column, message: str, fields: list[str]) -> F.Column:
    """True, or a job failure naming the row.  The message lists every field,
    which also makes the parser read every field of every row even when the
    job keeps only some columns."""
    row = F.coalesce(F.col(_CORRUPT), F.to_json(F.struct(*[F.col(c) for c in fields])))
    return F.when(cond, F.lit(True)).otherwise(F.raise_error(F.concat(F.lit(message + ": "), row)))


def read_movies_csv(spark: SparkSession, path: str) -> DataFrame:
    """Catalogue CSV with header ``movieId,title,genres``.

    Fails on a missing or non-numeric id, a row with fewer than three fields or
    a row with an extra field."""
    raw = spark.read.options(**CSV_OPTIONS).schema(_MOVIES_CSV).csv(path)
    fields = ["movie_id", "title", "genres"]
    check = (
        _fail_unless(F.col(_CORRUPT).isNull(),
                     "movies CSV: malformed row (field count or movie id)", fields)
        & _fail_unless(F.col("movie_id").isNotNull(), "movies CSV: missing movie id", fields)
    )
    return raw.where(check).select(
        "movie_id", F.coalesce("title", F.lit("")).alias("title"),
        F.coalesce("genres", F.lit("")).alias("genres"))


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """Ratings CSV with header ``userId,movieId,rating,timestamp``.

    Fails on an empty or non-numeric user id, movie id or rating (``NaN`` and
    infinities included), and on rows
    with a wrong field count; an empty timestamp reads as null."""
    raw = spark.read.options(**CSV_OPTIONS).schema(_RATINGS_CSV).csv(path)
    fields = ["user_id", "movie_id", "rating", "timestamp"]
    check = (
        _fail_unless(F.col(_CORRUPT).isNull(), "ratings CSV: malformed row", fields)
        & _fail_unless(F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()
                       & F.coalesce(F.abs("rating") < float("inf"), F.lit(False)),
                       "ratings CSV: empty user id, movie id or rating", fields)
    )
    return raw.where(check).select("user_id", "movie_id", "rating", "timestamp")


def write_csv(df: DataFrame, path: str, header: list[str]) -> None:
    """Write a DataFrame as CSV part files with the given header names, quoting
    only where needed and keeping surrounding spaces."""
    renamed = df.toDF(*header)
    (renamed.write.mode("errorifexists")
     .options(header="true", quote='"', escape='"', encoding="UTF-8",
              ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false")
     .csv(path))
