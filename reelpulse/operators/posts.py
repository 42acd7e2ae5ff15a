"""Raw messages to typed posts, tag occurrences and quarantine rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import messages as msg
from reelpulse.schemas import POST_WITH_ID

POST = "post"
DELETION = "deletion"
MALFORMED = "malformed"

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_LOWER = "abcdefghijklmnopqrstuvwxyz"


def ascii_lower(c: str | Column) -> Column:
    """Lower-case ASCII letters only, leaving every other character as it is."""
    col = F.col(c) if isinstance(c, str) else c
    return F.translate(col, _UPPER, _LOWER)


def with_parsed(messages: DataFrame, value: str = "value") -> DataFrame:
    """Adds ``j``, the message parsed against the post schema, and ``is_post``."""
    v = F.col(value)
    return (messages.withColumn("j", msg.parse_json(v))
            .withColumn("is_post", msg.is_object(F.col("j"))))


def _posts_only(messages: DataFrame, fields: list[Column]) -> DataFrame:
    """Rows of the messages that are posts, with ``fields`` computed from ``j``.

    Each value is parsed once, in a projection.  Non-posts are then dropped by
    exploding a zero-or-one element array instead of a filter: a filter on the
    parse result would be pushed below the projection and re-parse the value
    for every condition."""
    parsed = messages.withColumn("j", msg.parse_json(F.col("value")))
    one = F.when(msg.is_object(F.col("j")), F.array(F.struct(*fields)))
    return parsed.select(F.explode(one).alias("_p")).select("_p.*")


def parse_posts(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Typed posts (seq, ts, language, text, tags) of the messages that are JSON
    objects; deletion notices become ('', '', []).  Other columns named in
    ``keep`` are carried along."""
    keep = keep if keep is not None else ["seq", "ts"]
    j = F.col("j")
    return _posts_only(messages, [*[F.col(c) for c in keep], msg.language(j).alias("language"),
                                  msg.text(j).alias("text"), msg.tags(j).alias("tags")])


def post_tags(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Like ``parse_posts`` but without the text, for jobs that only count tags."""
    keep = keep if keep is not None else ["seq", "ts"]
    j = F.col("j")
    return _posts_only(messages, [*[F.col(c) for c in keep], msg.language(j).alias("language"),
                                  msg.tags(j).alias("tags")])


def post_languages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Kept columns and language of every post."""
    keep = keep if keep is not None else ["seq", "ts"]
    return _posts_only(messages, [*[F.col(c) for c in keep],
                                  msg.language(F.col("j")).alias("language")])


def classify(messages: DataFrame, text: bool = True, keep_value: Column | None = None,
             wanted: Callable[[Column], Column] | None = None) -> DataFrame:
    """Each message's ``kind`` (post, deletion or malformed), the ``reason`` if it is malformed, and
    the language, text and tags that a post has.

    The raw value stays only with malformed messages and where ``keep_value`` is true, so that
    stored results are not several times as large as the posts in them.  ``wanted`` tells from a
    result row whether a message that is not malformed is kept; as in ``_posts_only``, no filter
    makes Spark parse a value twice."""
    parsed = with_parsed(messages)
    v, j = F.col("value"), F.col("j")
    reason = msg.malformed_reason(v, j)
    kind = (F.when(~F.col("is_post"), F.lit(MALFORMED))
            .when(msg.is_deletion(v, j), F.lit(DELETION))
            .otherwise(F.lit(POST)))
    needed = ~F.col("is_post") if keep_value is None else ~F.col("is_post") | keep_value
    fields = [msg.language(j).alias("language"), *([msg.text(j).alias("text")] if text else []), msg.tags(j).alias("tags")]
    row = [*[F.when(needed, v).alias(c) if c == "value" else F.col(c) for c in messages.columns],
           kind.alias("kind"), F.when(~F.col("is_post"), reason).alias("reason"), *fields]
    if wanted is None:
        return parsed.select(*row)
    kept = F.filter(F.array(F.struct(*row)), lambda m: (m["kind"] == MALFORMED) | wanted(m))
    return parsed.select(F.explode(kept).alias("_m")).select("_m.*")


def posts_of_classified(classified: DataFrame) -> DataFrame:
    """Typed posts from the output of ``classify``, reusing its parse."""
    fields = [c for c in ("seq", "ts", "language", "text", "tags") if c in classified.columns]
    return classified.where(F.col("kind") != MALFORMED).select(*fields)


def malformed_of_classified(classified: DataFrame) -> DataFrame:
    return (classified.where(F.col("kind") == MALFORMED)
            .select("seq", "ts", "value", "reason"))


def malformed_messages(messages: DataFrame) -> DataFrame:
    """Rows whose value is not a JSON object, with 'blank', 'invalid' or 'not_object'.

    As in ``_posts_only``, no filter makes Spark parse a value twice."""
    v, j = F.col("value"), F.col("j")
    row = F.struct("seq", "ts", "value", msg.malformed_reason(v, j).alias("reason"))
    parsed = messages.withColumn("j", msg.parse_json(v))
    return parsed.select(F.explode(F.when(~msg.is_object(j), F.array(row))).alias("_m")).select("_m.*")


def tag_occurrences(posts: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """One row per tag occurrence: the kept columns, pos (0-based) and tag.
    ``first`` marks the first occurrence of a tag within its post."""
    keep = keep if keep is not None else ["seq", "ts", "language"]
    exploded = posts.select(*keep, "tags", F.posexplode("tags").alias("pos", "tag"))
    return exploded.select(
        *keep, "pos", "tag",
        (F.array_position("tags", F.col("tag")) == F.col("pos") + 1).alias("first"))


def tag_pairs(tag_sets: DataFrame) -> DataFrame:
    """(a, b) with a < b for each pair in a duplicate-free array ``tags``, made for one tag after
    the other, so that no row holds all pairs of a post."""
    firsts = tag_sets.select("tags", F.explode("tags").alias("a"))
    return firsts.select("a", F.explode(F.filter("tags", lambda t: t > F.col("a"))).alias("b"))


def is_language(c: str | Column, language: str) -> Column:
    """True where ``c`` equals ``language`` ignoring ASCII letter case."""
    return ascii_lower(c) == ascii_lower(F.lit(language))


def in_language(posts: DataFrame, language: str) -> DataFrame:
    """Posts whose language equals ``language`` ignoring ASCII letter case."""
    return posts.where(is_language("language", language))


def post_versions(messages: DataFrame) -> DataFrame:
    """(post_id, post) of messages that give or delete a post: (deleted, seq, ts, language, text,
    tags).  The greatest of a post's versions is the current one: a deletion counts for good,
    whether it comes before or after the post."""
    v, j = F.col("value"), F.col("j")
    deleted = msg.is_deletion(v, j)
    named = F.from_json(msg.post(j)["delete"], "status struct<id bigint>")["status"]["id"]
    content = [F.when(~deleted, c).alias(name) for c, name in (
        (F.col("seq"), "seq"), (F.col("ts"), "ts"), (msg.language(j), "language"), (msg.text(j), "text"), (msg.tags(j), "tags"))]
    version = F.struct(F.when(deleted, named).otherwise(msg.post(j)["id"]).alias("post_id"),
                       F.struct(deleted.alias("deleted"), *content).alias("post"))
    parsed = messages.withColumn("j", msg.parse_json(v, POST_WITH_ID))
    found = parsed.select(F.explode(F.when(msg.is_object(j), F.array(version))).alias("_v")).select("_v.*")
    return found.where("post_id is not null")
