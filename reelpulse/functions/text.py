"""String helpers: delimiter splitting with dropped trailing pieces, ordered
sets, first pieces and release years in titles."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_pieces(c: str | Column, delim: str) -> Column:
    """Split on a literal delimiter and drop trailing empty pieces.

    ``''`` gives ``['']``; ``'A|B|'`` gives ``['A', 'B']``; a string made only of
    delimiters gives ``[]``.  Inner empty pieces and surrounding spaces are kept.
    """
    c = _col(c)
    esc = re.escape(delim)
    stripped = F.regexp_replace(c, f"(?:{esc})+\\z", "")
    return (
        F.when(c == "", F.array(F.lit("")))
        .when(stripped == "", F.array().cast("array<string>"))
        .otherwise(F.split(stripped, esc, -1))
    )


def null_as_empty(c: str | Column) -> Column:
    return F.coalesce(_col(c), F.lit(""))


def genre_set(genres: str | Column = "genres") -> Column:
    """Ordered set of a pipe-separated genre string: first occurrences, in order."""
    return F.array_distinct(split_pieces(null_as_empty(genres), "|"))


def first_piece(c: str | Column, delim: str) -> Column:
    """The text before the first delimiter; ``''`` for null or empty input."""
    return F.substring_index(null_as_empty(c), delim, 1)


def first_genre(genres: str | Column = "genres") -> Column:
    return first_piece(genres, "|")


def release_year(title: str | Column = "title") -> Column:
    """Year from a title ending in ``(YYYY)`` once trailing white space is removed."""
    trimmed = F.regexp_replace(null_as_empty(title), r"\s+$", "")
    digits = F.regexp_extract(trimmed, r"\(([0-9]{4})\)$", 1)
    return F.when(digits != "", digits.cast("int"))


def movie_name(title: str | Column = "title") -> Column:
    """A title without a final ``(YYYY)``; a final ``, The`` moves to the front."""
    trimmed = F.regexp_replace(null_as_empty(title), r"\s+\z", "")
    name = F.regexp_replace(trimmed, r"\s*\([0-9]{4}\)\z", "")
    return F.when(name.endswith(", The"), F.concat(F.lit("The "), F.regexp_replace(name, ", The\\z", ""))).otherwise(name)


WORD = r"[\p{L}\p{M}\p{Nd}]+"


def word_line(text: str | Column, word: str = WORD) -> Column:
    """The words of a text in lower case, one space between them.  Words are runs of letters,
    combining marks and digits."""
    return F.lower(F.array_join(F.regexp_extract_all(_col(text), F.lit(word), F.lit(0)), " "))


def unordered_pairs(arr: str | Column) -> Column:
    """All pairs (a, b) with a < b of a duplicate-free array, built inside the row.

    The pairs of one row are produced by higher-order functions, so generating
    them needs no join and no shuffle."""
    a = _col(arr)
    return F.flatten(
        F.transform(
            a,
            lambda x: F.transform(
                F.filter(a, lambda y: x < y),
                lambda y: F.struct(x.alias("a"), y.alias("b")),
            ),
        )
    )
