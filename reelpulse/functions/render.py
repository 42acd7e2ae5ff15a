"""Printable record lines in the fixed text formats the line outputs use.
Nothing is escaped: commas, quotes and line breaks inside fields appear raw."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def movie_line(title: str | Column = "title", genres: str | Column = "genres") -> Column:
    """``Movie{name=TITLE, genres=Set(G1, G2)}``."""
    t = F.col(title) if isinstance(title, str) else title
    g = F.col(genres) if isinstance(genres, str) else genres
    return F.concat(F.lit("Movie{name="), t, F.lit(", genres=Set("), F.array_join(g, ", "), F.lit(")}"))


def post_line(language: str = "language", text: str = "text", tags: str = "tags") -> Column:
    """``Tweet{language: L, text: T, tags: List(a, b)}``, the post line format."""
    return F.concat(
        F.lit("Tweet{language: "), F.col(language),
        F.lit(", text: "), F.col(text),
        F.lit(", tags: List("), F.array_join(F.col(tags), ", "), F.lit(")}"),
    )


def tuple_line(*cols: str | Column) -> Column:
    """``(a,b,c)``: fields joined by commas inside parentheses, nothing escaped."""
    parts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in cols]
    return F.concat(F.lit("("), F.concat_ws(",", *parts), F.lit(")"))


def date_text(ts: str | Column) -> Column:
    """A timestamp as ``EEE MMM dd HH:mm:ss zzz yyyy`` in the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(c, "EEE MMM dd HH:mm:ss zzz yyyy")
