"""The language gate on stored tables: an as-of join of posts with switch entries.

A post passes when the latest valid entry for its exact language at or before
its arrival time (entries ordered by ts, seq, pos; an entry at the same instant
applies) switched the language on.

Each entry decides the posts in ``[ts, next entry's ts)`` of its language.
Instead of sorting all posts of a language in one task, the entries that turn
a language on are spread over time buckets and joined to posts on
(language, bucket) with a range condition.  A hot language is thus split by
time, and the join runs as an ordinary equi-join that adaptive execution can
broadcast or split further.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.operators.controls import ENTRY_ORDER
from reelpulse.operators.sequence import neighbours, time_bucket

DEFAULT_BUCKET_SECONDS = 3600


def decision_intervals(entries: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Per entry: language, enabled, set_seq, from_ts and until_ts (the next
    entry's ts, null for the last one).  Entries overtaken at the same instant
    decide nothing and are dropped."""
    n = neighbours(entries, "language", ENTRY_ORDER, "ts", ["enabled"], bucket_seconds)
    iv = n.select("language", "enabled", F.col("seq").alias("set_seq"),
                  F.col("ts").alias("from_ts"), F.col("next.ts").alias("until_ts"))
    return iv.where(F.col("until_ts").isNull() | (F.col("until_ts") > F.col("from_ts")))


def gate(posts: DataFrame, entries: DataFrame,
         bucket_seconds: int = DEFAULT_BUCKET_SECONDS) -> DataFrame:
    """Posts whose language is on at their ts, with ``set_seq`` of the deciding
    entry.  ``posts`` needs columns language and ts; all its columns are kept.

    Bounded intervals are exploded over the buckets they cover.  Buckets from
    the one after the last entry onwards share one join key, which the open
    interval of each language (its last entry) also reaches, so posts need a
    single pass and no per-language lookup.  The last entry's bucket is a
    scalar subquery over the small entries table, so building the plan runs
    nothing."""
    b = "_bucket"
    width = bucket_seconds * 1_000_000
    on = decision_intervals(entries).where("enabled")
    beyond_b = entries.select(
        (F.floor(F.unix_micros(F.max("ts")) / F.lit(width)).cast("long") + F.lit(1)).alias("b")
    ).scalar()
    p = posts.withColumn(b, F.least(time_bucket("ts", bucket_seconds), beyond_b))
    until_b = F.floor((F.unix_micros("until_ts") - F.lit(1)) / F.lit(width)).cast("long")
    spans = (on.withColumn("_from_b", time_bucket("from_ts", bucket_seconds))
             .withColumn("_to_b", F.coalesce(until_b, beyond_b))
             .select("language", "set_seq", "from_ts", "until_ts",
                     F.explode(F.sequence("_from_b", "_to_b")).alias(b)))
    cond = [p["language"] == spans["language"], p[b] == spans[b],
            p["ts"] >= spans["from_ts"],
            spans["until_ts"].isNull() | (p["ts"] < spans["until_ts"])]
    joined = p.join(spans, cond, "inner")
    return joined.select(*[p[c] for c in posts.columns], spans["set_seq"])
