"""Fields of language switch entries.

A control line is ``code=bool,code=bool,...``.  It splits on ',' with trailing
empty pieces dropped; each piece splits on '='.  The code is the text before
the first '=' exactly as written; the value is the text between the first and
any second '='.  A piece is valid when that value is ``true`` or ``false`` in
any letter case with nothing else around it.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANK = "blank"
NO_VALUE = "no_value"
NOT_BOOLEAN = "not_boolean"


def _has_eq(piece: Column) -> Column:
    return F.instr(piece, "=") > 0


def code(piece: Column) -> Column:
    return F.substring_index(piece, "=", 1)


def _after_first_eq(piece: Column) -> Column:
    return F.substring(piece, F.instr(piece, "=") + 1, 1 << 30)


def raw_value(piece: Column) -> Column:
    """Text between the first '=' and any second '=' (null when there is no '=')."""
    return F.when(_has_eq(piece), F.substring_index(_after_first_eq(piece), "=", 1))


def enabled(piece: Column) -> Column:
    """The switch value of a valid piece, null for an invalid one."""
    v = F.lower(raw_value(piece))
    return F.when(v == "true", F.lit(True)).when(v == "false", F.lit(False))


def is_valid(piece: Column) -> Column:
    return F.coalesce(enabled(piece).isNotNull(), F.lit(False))


def invalid_reason(piece: Column) -> Column:
    """'blank', 'no_value' or 'not_boolean' for invalid pieces, else null."""
    return (
        F.when(piece == "", F.lit(BLANK))
        .when(~_has_eq(piece) | (_after_first_eq(piece) == ""), F.lit(NO_VALUE))
        .when(enabled(piece).isNull(), F.lit(NOT_BOOLEAN))
    )
