"""Jobs over the message stream, in their batch form.

Each function accepts the raw message table (seq, ts, value).  The stream
runners in ``reelpulse.streaming`` apply the same functions to micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse.functions.render import post_line
from reelpulse.operators import posts as po
from reelpulse.operators.ranking import argmax_struct, top_k_per_group
from reelpulse.operators.windows import MINUTE, window_of
from reelpulse.session import scratch_path
from reelpulse.sources import tables
from reelpulse.sources.sinks import write_text_lines


def parse_posts(messages: DataFrame) -> DataFrame:
    return po.parse_posts(messages)


def malformed_messages(messages: DataFrame) -> DataFrame:
    return po.malformed_messages(messages)


def tag_occurrences(messages: DataFrame) -> DataFrame:
    occ = po.tag_occurrences(po.post_tags(messages))
    return occ.select("seq", "ts", "language", "pos", "tag")


def posts_in_language(messages: DataFrame, language: str = "en") -> DataFrame:
    typed = po.in_language(po.parse_posts(messages, keep=["seq"]), language)
    return typed.select("seq", "language", "text", "tags")


def render_post_lines(messages: DataFrame, language: str = "en") -> DataFrame:
    typed = po.in_language(po.parse_posts(messages, keep=["seq"]), language)
    return typed.select("seq", post_line().alias("line"))


def write_post_lines(messages: DataFrame, output: str, language: str = "en") -> None:
    """Write the rendered lines as text part files into a new folder."""
    write_text_lines(render_post_lines(messages, language), "line", output)


def distinct_posts(messages: DataFrame) -> DataFrame:
    """One row per seq (copies share seq, ts and value)."""
    return messages.dropDuplicates(["seq"]).select("seq", "ts", "value")


# --- counts ---------------------------------------------------------------------

def _languages(messages: DataFrame) -> DataFrame:
    """seq, ts, language of every delivered post (no text, no tags)."""
    return po.post_languages(messages)


def posts_per_language(messages: DataFrame, size: str = MINUTE) -> DataFrame:
    counts = _languages(messages).groupBy(window_of("ts", size).alias("w"), "language").agg(
        F.count(F.lit(1)).alias("post_count"))
    return counts.select("language", "post_count", F.col("w.end").alias("window_end"))


def posts_per_language_total(messages: DataFrame) -> DataFrame:
    return _languages(messages).groupBy("language").agg(F.count(F.lit(1)).alias("post_count"))


def language_share_per_window(messages: DataFrame, size: str = MINUTE) -> DataFrame:
    counts = _languages(messages).groupBy(window_of("ts", size).alias("w"), "language").agg(
        F.count(F.lit(1)).alias("post_count"))
    w = Window.partitionBy("window_start")
    return (counts.select(F.col("w.start").alias("window_start"), "language", "post_count")
            .withColumn("share", F.col("post_count") / F.sum("post_count").over(w)))


def malformed_per_window(messages: DataFrame, size: str = MINUTE) -> DataFrame:
    """Rows per window split into posts, deletion notices and malformed values,
    plus redelivered copies (rows minus distinct seq)."""
    kinds = po.classify(messages).select("seq", "ts", "kind")
    per_seq = kinds.groupBy(window_of("ts", size).alias("w"), "seq").agg(
        F.count(F.lit(1)).alias("c"),
        F.sum(F.when(F.col("kind") == po.POST, 1).otherwise(0)).alias("p"),
        F.sum(F.when(F.col("kind") == po.DELETION, 1).otherwise(0)).alias("d"),
        F.sum(F.when(F.col("kind") == po.MALFORMED, 1).otherwise(0)).alias("m"))
    per_window = per_seq.groupBy("w").agg(
        F.sum("c").alias("messages"), F.sum("p").alias("posts"), F.sum("d").alias("deletions"),
        F.sum("m").alias("malformed"), F.count(F.lit(1)).alias("distinct_seq"))
    return per_window.select(
        F.col("w.start").alias("window_start"), "messages", "posts", "deletions", "malformed",
        (F.col("messages") - F.col("distinct_seq")).alias("redelivered"))


# --- tags -------------------------------------------------------------------------

def _occurrences(messages: DataFrame, keep: list[str]) -> DataFrame:
    carried = [c for c in keep if c != "language"]
    return po.tag_occurrences(po.post_tags(messages, keep=carried), keep=keep)


def tag_mentions_per_window(messages: DataFrame, size: str = MINUTE) -> DataFrame:
    occ = _occurrences(messages, ["ts"])
    counts = occ.groupBy(window_of("ts", size).alias("w"), "tag").agg(
        F.count(F.lit(1)).alias("mentions"))
    return counts.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                         "tag", "mentions")


def top_tag_from_mentions(mentions: DataFrame) -> DataFrame:
    """The most mentioned tag per window, ties to the smallest tag."""
    best = mentions.groupBy("window_start").agg(argmax_struct("tag", "mentions").alias("b"))
    return best.select("window_start", F.col("b.v").alias("tag"),
                       (-F.col("b.neg")).alias("mentions"))


def top_tag_per_window(messages: DataFrame, size: str = MINUTE) -> DataFrame:
    return top_tag_from_mentions(tag_mentions_per_window(messages, size))


def top_tags_from_mentions(mentions: DataFrame, k: int = 3) -> DataFrame:
    ranked = top_k_per_group(mentions, ["window_start"], [F.desc("mentions"), F.asc("tag")], k)
    return ranked.select("window_start", F.col("rank").cast("int").alias("rank"), "tag", "mentions")


def top_tags_per_window(messages: DataFrame, k: int = 3, size: str = MINUTE) -> DataFrame:
    return top_tags_from_mentions(tag_mentions_per_window(messages, size), k)


def tag_mentions_per_language_window(messages: DataFrame, size: str = MINUTE) -> DataFrame:
    occ = _occurrences(messages, ["ts", "language"])
    counts = occ.groupBy(window_of("ts", size).alias("w"), "language", "tag").agg(
        F.count(F.lit(1)).alias("mentions"))
    return counts.select(F.col("w.start").alias("window_start"), "language", "tag", "mentions")


def distinct_tags_per_window(messages: DataFrame, size: str = MINUTE) -> DataFrame:
    """Exact distinct tags, mentions and tagged post rows per window.

    Two-level aggregation: (window, tag) first, then window, so the distinct
    count needs no separate distinct pass.  A post row is counted through its
    first tag (pos 0)."""
    occ = _occurrences(messages, ["ts"])
    per_tag = occ.groupBy(window_of("ts", size).alias("w"), "tag").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.sum(F.when(F.col("pos") == 0, 1).otherwise(0)).alias("firsts"))
    per_window = per_tag.groupBy("w").agg(
        F.count(F.lit(1)).alias("distinct_tags"), F.sum("mentions").alias("mentions"),
        F.sum("firsts").alias("tagged_posts"))
    return per_window.select(F.col("w.start").alias("window_start"), "distinct_tags",
                             "mentions", "tagged_posts")


def top_tags_overall(messages: DataFrame, k: int = 10) -> DataFrame:
    occ = _occurrences(messages, ["seq"])
    counts = occ.groupBy("tag").agg(
        F.count(F.lit(1)).alias("mentions"),
        F.sum(F.when(F.col("first"), 1).otherwise(0)).alias("posts"))
    best = counts.orderBy(F.desc("mentions"), F.asc("tag")).limit(k)
    w = Window.orderBy(F.desc("mentions"), F.asc("tag"))
    return best.select(F.row_number().over(w).alias("rank"), "tag", "mentions", "posts")


def top_tags_per_language(messages: DataFrame, k: int = 5) -> DataFrame:
    occ = _occurrences(messages, ["language"])
    counts = occ.groupBy("language", "tag").agg(F.count(F.lit(1)).alias("mentions"))
    ranked = top_k_per_group(counts, ["language"], [F.desc("mentions"), F.asc("tag")], k)
    return ranked.select("language", F.col("rank").cast("int").alias("rank"), "tag", "mentions")


def tag_language_spread(messages: DataFrame) -> DataFrame:
    """Per hashtag: mentions, the number of post languages it is used in, and
    its most common language with that language's mentions (ties to the
    smaller language).  Two aggregations, both combined map-side."""
    occ = _occurrences(messages, ["language"])
    per_lang = occ.groupBy("tag", "language").agg(F.count(F.lit(1)).alias("c"))
    per_tag = per_lang.groupBy("tag").agg(
        F.sum("c").alias("mentions"), F.count(F.lit(1)).alias("languages"),
        argmax_struct("language", "c").alias("b"))
    return per_tag.select("tag", "mentions", "languages", F.col("b.v").alias("top_language"),
                          (-F.col("b.neg")).alias("top_language_mentions"))


def tag_pair_counts(messages: DataFrame) -> DataFrame:
    """Post rows holding both tags of each pair."""
    sets = po.post_tags(messages, keep=[]).select(F.array_distinct("tags").alias("tags"))
    return po.tag_pairs(sets).groupBy(F.col("a").alias("tag_a"), F.col("b").alias("tag_b")).agg(
        F.count(F.lit(1)).alias("posts"))


# --- trends and arrival order ----------------------------------------------------------

def tag_trend_per_hour(messages: DataFrame) -> DataFrame:
    """Mentions of each tag per UTC hour next to the hour before (0 when the
    tag had none), to spot rising tags.  The window runs per tag over its
    hourly counts, a few rows per tag and hour however hot the tag is."""
    occ = _occurrences(messages, ["ts"])
    hourly = occ.groupBy(F.window("ts", "1 hour").start.alias("hour"), "tag").agg(
        F.count(F.lit(1)).alias("mentions"))
    w = Window.partitionBy("tag").orderBy("hour")
    prev_hour = F.lag("hour").over(w)
    prev = F.when(prev_hour == F.col("hour") - F.expr("INTERVAL 1 HOUR"),
                  F.lag("mentions").over(w)).otherwise(F.lit(0))
    return hourly.select("hour", "tag", "mentions", prev.cast("long").alias("previous"),
                         (F.col("mentions") - prev).cast("long").alias("change"))


def tag_first_seen(messages: DataFrame, minutes: int = 60) -> DataFrame:
    """Each hashtag's first one-minute window and its mentions over the
    ``minutes`` windows starting there, to find new tags and how fast they
    take off.  Mentions are counted per (tag, minute) before the join with
    each tag's first minute, so a hot tag costs one row per minute, not one per
    mention."""
    occ = _occurrences(messages, ["ts"])
    per_minute = occ.groupBy("tag", window_of("ts").start.alias("minute")).agg(
        F.count(F.lit(1)).alias("c"))
    first = per_minute.groupBy("tag").agg(F.min("minute").alias("first_window"))
    joined = per_minute.join(first, "tag")
    early = F.col("minute") < F.col("first_window") + F.expr(f"INTERVAL {minutes} MINUTES")
    return joined.groupBy("tag", "first_window").agg(
        F.sum(F.when(early, F.col("c")).otherwise(0)).alias("first_hour_mentions"),
        F.sum("c").alias("mentions"))


def with_newest_before(rows: DataFrame, block: int = 1 << 20) -> DataFrame:
    """Adds ``prior``, the latest ts among rows with a smaller seq.

    The running maximum over seq is computed per block of seq values and
    carried across blocks through a table with one row per block, so no
    single task sees the whole stream."""
    rows = rows.withColumn("blk", (F.col("seq") / F.lit(block)).cast("long"))
    inside = Window.partitionBy("blk").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    local = rows.withColumn("before", F.max("ts").over(inside))
    ends = rows.groupBy("blk").agg(F.max("ts").alias("m"))
    carried = ends.select("blk", F.max("m").over(
        Window.orderBy("blk").rowsBetween(Window.unboundedPreceding, -1)).alias("carry"))
    return (local.join(carried, "blk", "left").withColumn("prior", F.greatest("before", "carry"))
            .drop("blk", "before", "carry"))


def count_on_time(languages: DataFrame, delay: str = "10 minutes", size: str = MINUTE,
                  seen: Column | None = None) -> DataFrame:
    """Posts (seq, ts, language) per language and window, without those more than
    ``delay`` behind the newest post before them.  ``seen`` is the newest ts of
    posts delivered before all of these."""
    newest = F.col("prior") if seen is None else F.greatest(F.col("prior"), seen)
    rows = with_newest_before(languages).withColumn("newest", newest)
    on_time = rows.where(F.col("newest").isNull() | (F.col("ts") >= F.col("newest") - F.expr(f"INTERVAL {delay}")))
    counts = on_time.groupBy(window_of("ts", size).alias("w"), "language").agg(
        F.count(F.lit(1)).alias("post_count"))
    return counts.select("language", "post_count", F.col("w.end").alias("window_end"))


def late_arrivals_per_window(messages: DataFrame, size: str = MINUTE,
                             block: int = 1 << 20) -> DataFrame:
    """Per window of ts: delivered messages, those that arrived late (their ts
    is behind a message with a smaller seq) and the largest such delay in
    seconds.  This is the evidence for choosing a watermark delay."""
    prior = F.col("prior")
    delay = F.unix_micros(prior) - F.unix_micros("ts")
    late = prior.isNotNull() & (F.col("ts") < prior)
    rows = with_newest_before(messages.select("seq", "ts"), block)
    per = rows.groupBy(window_of("ts", size).alias("w")).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(F.when(late, 1).otherwise(0)).alias("late"),
        F.max(F.when(late, delay / F.lit(1_000_000.0))).alias("max_delay_seconds"))
    return per.select(F.col("w.start").alias("window_start"), "messages", "late",
                      "max_delay_seconds")


# --- jobs over a tables folder ------------------------------------------------------

def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tables.posts(spark, tables_dir)


def run_parse_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_posts(_messages(spark, tables_dir))


def run_malformed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_messages(_messages(spark, tables_dir))


def run_tag_occurrences(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_occurrences(_messages(spark, tables_dir))


def run_render_post_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the lines as text files and return them."""
    messages = _messages(spark, tables_dir)
    write_post_lines(messages, scratch_path(spark, "post-lines"))
    return render_post_lines(messages)


def run_language_share_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language_share_per_window(_messages(spark, tables_dir))


def run_malformed_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return malformed_per_window(_messages(spark, tables_dir))


def run_top_tags_overall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_tags_overall(_messages(spark, tables_dir))


def run_top_tags_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_tags_per_language(_messages(spark, tables_dir))


def run_tag_pair_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_pair_counts(_messages(spark, tables_dir))


def run_tag_language_spread(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_language_spread(_messages(spark, tables_dir))


def run_tag_trend_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_trend_per_hour(_messages(spark, tables_dir))


def run_tag_first_seen(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_first_seen(_messages(spark, tables_dir))


def run_late_arrivals_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_arrivals_per_window(_messages(spark, tables_dir))


# --- reference SQL (DuckDB) over view posts -----------------------------------------
# `msgs` classifies each delivered row; `t` holds the typed posts.

POSTS_CTE = r"""
msgs AS (
  SELECT seq, ts, value,
         CASE WHEN regexp_matches(value, '^\s*$') THEN 'blank'
              WHEN NOT json_valid(value) THEN 'invalid'
              WHEN json_type(value) <> 'OBJECT' THEN 'not_object' END AS reason
  FROM posts),
t AS (
  SELECT seq, ts,
         coalesce(json_extract_string(value, '$.lang'), '') AS language,
         coalesce(json_extract_string(value, '$.text'), '') AS text,
         coalesce(list_filter(json_extract_string(value, '$.entities.hashtags[*].text'),
                              lambda x: x IS NOT NULL), []::VARCHAR[]) AS tags,
         json_type(value, '$.delete') IS NOT NULL AS is_deletion
  FROM msgs WHERE reason IS NULL),
occ AS (
  SELECT seq, ts, language, unnest(tags) AS tag,
         unnest(generate_series(0, len(tags) - 1)) AS pos
  FROM t)
"""

PARSE_POSTS_SQL = "WITH " + POSTS_CTE + "SELECT seq, ts, language, text, tags FROM t"

CURRENT_POSTS_SQL = "WITH " + POSTS_CTE + """,
ids AS (
  SELECT m.seq, t.is_deletion, t.ts, t.language, t.text, t.tags,
         CASE WHEN t.is_deletion THEN json_extract(m.value, '$.delete.status.id')
              ELSE json_extract(m.value, '$.id') END AS id
  FROM (SELECT DISTINCT seq, value FROM msgs WHERE reason IS NULL) m JOIN (SELECT DISTINCT * FROM t) t USING (seq)),
whole AS (SELECT * REPLACE (CAST(id AS BIGINT) AS id) FROM ids WHERE json_type(id) IN ('UBIGINT', 'BIGINT'))
SELECT id AS post_id, seq, ts, language, text, tags FROM whole
WHERE NOT is_deletion AND id NOT IN (SELECT id FROM whole WHERE is_deletion)
QUALIFY row_number() OVER (PARTITION BY id ORDER BY seq DESC) = 1
"""

MALFORMED_MESSAGES_SQL = "WITH " + POSTS_CTE + """
SELECT seq, ts, value, reason FROM msgs WHERE reason IS NOT NULL
"""

TAG_OCCURRENCES_SQL = "WITH " + POSTS_CTE + """
SELECT seq, ts, language, CAST(pos AS INTEGER) AS pos, tag FROM occ
"""

POSTS_IN_LANGUAGE_SQL = "WITH " + POSTS_CTE + """
SELECT seq, language, text, tags FROM t WHERE lower(language) = 'en'
"""

RENDER_POST_LINES_SQL = "WITH " + POSTS_CTE + """
SELECT seq, 'Tweet{language: ' || language || ', text: ' || text || ', tags: List('
            || array_to_string(tags, ', ') || ')}' AS line
FROM t WHERE lower(language) = 'en'
"""

DISTINCT_POSTS_SQL = "SELECT DISTINCT seq, ts, value FROM posts"

POSTS_PER_LANGUAGE_SQL = "WITH " + POSTS_CTE + """
SELECT language, count(*) AS post_count, date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end
FROM t GROUP BY ALL
"""

POSTS_PER_LANGUAGE_TOTAL_SQL = "WITH " + POSTS_CTE + """
SELECT language, count(*) AS post_count FROM t GROUP BY language
"""

LANGUAGE_SHARE_PER_WINDOW_SQL = "WITH " + POSTS_CTE + """,
c AS (SELECT date_trunc('minute', ts) AS window_start, language, count(*) AS post_count
      FROM t GROUP BY ALL)
SELECT window_start, language, post_count,
       post_count / sum(post_count) OVER (PARTITION BY window_start) AS share
FROM c
"""

MALFORMED_PER_WINDOW_SQL = "WITH " + POSTS_CTE + """,
k AS (SELECT m.seq, m.ts,
             CASE WHEN m.reason IS NOT NULL THEN 'malformed'
                  WHEN json_type(m.value, '$.delete') IS NOT NULL THEN 'deletion'
                  ELSE 'post' END AS kind
      FROM msgs m)
SELECT date_trunc('minute', ts) AS window_start, count(*) AS messages,
       count(*) FILTER (WHERE kind = 'post') AS posts,
       count(*) FILTER (WHERE kind = 'deletion') AS deletions,
       count(*) FILTER (WHERE kind = 'malformed') AS malformed,
       count(*) - count(DISTINCT seq) AS redelivered
FROM k GROUP BY ALL
"""

TAG_MENTIONS_PER_WINDOW_SQL = "WITH " + POSTS_CTE + """
SELECT date_trunc('minute', ts) AS window_start,
       date_trunc('minute', ts) + INTERVAL 1 MINUTE AS window_end, tag, count(*) AS mentions
FROM occ GROUP BY ALL
"""

TOP_TAG_PER_WINDOW_SQL = "WITH " + POSTS_CTE + """,
c AS (SELECT date_trunc('minute', ts) AS window_start, tag, count(*) AS mentions
      FROM occ GROUP BY ALL)
SELECT window_start, tag, mentions FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY mentions DESC, tag) AS r FROM c)
WHERE r = 1
"""

TOP_TAGS_PER_WINDOW_SQL = "WITH " + POSTS_CTE + """,
c AS (SELECT date_trunc('minute', ts) AS window_start, tag, count(*) AS mentions
      FROM occ GROUP BY ALL)
SELECT window_start, CAST(r AS INTEGER) AS rank, tag, mentions FROM (
  SELECT *, row_number() OVER (PARTITION BY window_start ORDER BY mentions DESC, tag) AS r FROM c)
WHERE r <= 3
"""

TAG_MENTIONS_PER_LANGUAGE_WINDOW_SQL = "WITH " + POSTS_CTE + """
SELECT date_trunc('minute', ts) AS window_start, language, tag, count(*) AS mentions
FROM occ GROUP BY ALL
"""

DISTINCT_TAGS_PER_WINDOW_SQL = "WITH " + POSTS_CTE + """
SELECT date_trunc('minute', ts) AS window_start, count(DISTINCT tag) AS distinct_tags,
       count(*) AS mentions, count(*) FILTER (WHERE pos = 0) AS tagged_posts
FROM occ GROUP BY ALL
"""

TOP_TAGS_OVERALL_SQL = "WITH " + POSTS_CTE + """,
c AS (SELECT tag, count(*) AS mentions FROM occ GROUP BY tag),
pp AS (SELECT tag, count(*) AS posts FROM (SELECT unnest(list_distinct(tags)) AS tag FROM t)
       GROUP BY tag)
SELECT CAST(row_number() OVER (ORDER BY mentions DESC, tag) AS INTEGER) AS rank,
       tag, mentions, posts
FROM c JOIN pp USING (tag) ORDER BY mentions DESC, tag LIMIT 10
"""

TOP_TAGS_PER_LANGUAGE_SQL = "WITH " + POSTS_CTE + """,
c AS (SELECT language, tag, count(*) AS mentions FROM occ GROUP BY ALL)
SELECT language, CAST(r AS INTEGER) AS rank, tag, mentions FROM (
  SELECT *, row_number() OVER (PARTITION BY language ORDER BY mentions DESC, tag) AS r FROM c)
WHERE r <= 5
"""

TAG_PAIR_COUNTS_SQL = "WITH " + POSTS_CTE + """,
s AS (SELECT row_number() OVER () AS rid, list_distinct(tags) AS tags FROM t),
u AS (SELECT rid, unnest(tags) AS tag FROM s)
SELECT a.tag AS tag_a, b.tag AS tag_b, count(*) AS posts
FROM u a JOIN u b ON a.rid = b.rid AND a.tag < b.tag
GROUP BY ALL
"""

TAG_LANGUAGE_SPREAD_SQL = "WITH " + POSTS_CTE + """,
c AS (SELECT tag, language, count(*) AS c FROM occ GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY tag ORDER BY c DESC, language) AS r FROM c)
SELECT tag, sum(c) AS mentions, count(*) AS languages,
       max(language) FILTER (WHERE r = 1) AS top_language,
       max(c) FILTER (WHERE r = 1) AS top_language_mentions
FROM r GROUP BY tag
"""

TAG_TREND_PER_HOUR_SQL = "WITH " + POSTS_CTE + """,
h AS (SELECT to_timestamp(floor(epoch(ts) / 3600) * 3600) AS hour, tag, count(*) AS mentions
      FROM occ GROUP BY ALL)
SELECT a.hour, a.tag, a.mentions, coalesce(b.mentions, 0) AS previous,
       a.mentions - coalesce(b.mentions, 0) AS change
FROM h a LEFT JOIN h b ON a.tag = b.tag AND b.hour = a.hour - INTERVAL 1 HOUR
"""

TAG_FIRST_SEEN_SQL = "WITH " + POSTS_CTE + """,
f AS (SELECT tag, min(date_trunc('minute', ts)) AS first_window FROM occ GROUP BY tag)
SELECT o.tag, f.first_window,
       count(*) FILTER (WHERE date_trunc('minute', o.ts) < f.first_window + INTERVAL 60 MINUTE)
         AS first_hour_mentions,
       count(*) AS mentions
FROM occ o JOIN f USING (tag) GROUP BY ALL
"""

LATE_ARRIVALS_PER_WINDOW_SQL = """
WITH r AS (
  SELECT seq, ts, max(ts) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS prior
  FROM posts)
SELECT date_trunc('minute', ts) AS window_start, count(*) AS messages,
       count(*) FILTER (WHERE ts < prior) AS late,
       max(epoch_us(prior) - epoch_us(ts)) FILTER (WHERE ts < prior) / 1000000.0
         AS max_delay_seconds
FROM r GROUP BY ALL
"""
