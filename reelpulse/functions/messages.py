"""Fields of raw JSON messages.

A message is a *post* when its value is a JSON object.  Blank values, invalid
JSON and JSON that is not an object (array, string, number, null) are
malformed.  Parsing uses ``from_json`` with a fixed narrow schema; strings come
back decoded, numbers as their JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.schemas import CORRUPT_FIELD, POST_JSON

_JSON_OPTIONS = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": CORRUPT_FIELD,
                 "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

BLANK = "blank"
INVALID = "invalid"
NOT_OBJECT = "not_object"


def _listed(value: Column) -> Column:
    """The value as the only entry of a list.  The parser stops behind the first complete value,
    so text behind a message would pass unseen if it were parsed alone."""
    return F.concat(F.lit('{"m":['), value, F.lit("]}"))


def parse_json(value: str | Column = "value", fields: T.StructType = POST_JSON) -> Column:
    """The message parsed against ``fields``; ``post`` gives its fields."""
    v = F.col(value) if isinstance(value, str) else value
    schema = T.StructType([T.StructField("m", T.ArrayType(fields)), T.StructField(CORRUPT_FIELD, T.StringType())])
    return F.from_json(_listed(v), schema, _JSON_OPTIONS)


def post(j: Column) -> Column:
    return F.get(j["m"], F.lit(0))


def is_object(j: Column) -> Column:
    """True when the value is one JSON object, whatever types its fields have."""
    return F.coalesce(F.size(j["m"]) == 1, F.lit(False)) & post(j).isNotNull()


def malformed_reason(value: Column, j: Column) -> Column:
    """'blank', 'invalid' or 'not_object' for malformed values, else null."""
    entries = F.size(F.try_variant_get(F.try_parse_json(_listed(value)), "$.m", "array<variant>"))
    return (
        F.when(value.rlike(r"^\s*$"), F.lit(BLANK))
        .when(is_object(j), F.lit(None).cast("string"))
        .when(entries == 1, F.lit(NOT_OBJECT))
        .otherwise(F.lit(INVALID))
    )


def is_deletion(value: Column, j: Column) -> Column:
    """True for an object with a ``delete`` field, even if that is null, which the
    parsed message cannot tell from a missing one."""
    named = value.contains('"delete"') & F.array_contains(F.json_object_keys(value), "delete")
    return post(j)["delete"].isNotNull() | F.coalesce(named, F.lit(False))


def _as_written(value: Column, j: Column, name: str) -> Column:
    """A text field; of a number, its text in the message, as the parser writes 1.50 as 1.5."""
    field = F.coalesce(post(j)[name], F.lit(""))
    written = F.regexp_extract_all(value, F.lit(rf'"{name}"\s*:\s*(-?[0-9][-+.eE0-9]*)'), F.lit(1))
    same = F.filter(written, lambda n: n.try_cast("double") == field.try_cast("double"))
    return F.when(field.rlike(r"^-?[0-9]+\.[0-9]+(E-?[0-9]+)?$"), F.coalesce(F.get(same, F.lit(0)), field)).otherwise(field)


def language(j: Column, value: str = "value") -> Column:
    return _as_written(F.col(value), j, "lang")


def text(j: Column, value: str = "value") -> Column:
    return _as_written(F.col(value), j, "text")


def tags(j: Column, value: str = "value") -> Column:
    """Hashtag texts in order, repeats and case kept, entries without text dropped.

    One entry of another type makes the parser give up the list; then entries are read one by one."""
    entries = F.try_variant_get(F.try_parse_json(F.col(value)), "$.entities.hashtags", "array<variant>")
    one_by_one = F.transform(entries, lambda entry: F.try_variant_get(entry, "$.text", "string"))
    return F.coalesce(
        F.array_compact(F.when(j[CORRUPT_FIELD].isNull(), post(j)["entities"]["hashtags"]["text"]).otherwise(one_by_one)),
        F.array().cast("array<string>"),
    )
