"""Jobs over the language switch lines and the language gate, in batch form."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.operators import controls as ct
from reelpulse.operators import posts as po
from reelpulse.operators.gate import gate
from reelpulse.operators.windows import MINUTE, window_of
from reelpulse.plans.posts import POSTS_CTE
from reelpulse.sources import tables


def parse_controls(lines: DataFrame) -> DataFrame:
    return ct.parse_controls(lines)


def invalid_control_entries(lines: DataFrame) -> DataFrame:
    return ct.invalid_entries(lines)


def switch_entries(lines: DataFrame) -> DataFrame:
    return ct.switch_entries(lines)


def language_switch_state(lines: DataFrame) -> DataFrame:
    return ct.switch_state(ct.switch_entries(lines))


def language_switch_history(lines: DataFrame) -> DataFrame:
    return ct.switch_history(ct.switch_entries(lines))


def language_on_intervals(lines: DataFrame) -> DataFrame:
    return ct.on_intervals(ct.switch_entries(lines))


def asof_gated_posts(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Delivered posts whose language was on at their ts, with the deciding entry."""
    posts = po.post_tags(messages).select("seq", "ts", "language")
    return gate(posts, ct.switch_entries(lines)).select("seq", "ts", "language", "set_seq")


def gated_tags(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Each tag occurrence of posts whose language is on.  Untagged posts are
    dropped before the gate, and tags are exploded after it."""
    posts = po.post_tags(messages).where(F.size("tags") > 0)
    passed = gate(posts, ct.switch_entries(lines))
    return passed.select(F.col("seq").alias("post_seq"), "language",
                         F.explode("tags").alias("tag"))


def gated_tag_counts_per_window(messages: DataFrame, lines: DataFrame,
                                size: str = MINUTE) -> DataFrame:
    posts = po.post_tags(messages).where(F.size("tags") > 0)
    passed = gate(posts, ct.switch_entries(lines))
    occ = passed.select("ts", "language", F.explode("tags").alias("tag"))
    counts = occ.groupBy(window_of("ts", size).alias("w"), "language", "tag").agg(
        F.count(F.lit(1)).alias("mentions"))
    return counts.select(F.col("w.start").alias("window_start"), "language", "tag", "mentions")


def window_language_switch_effect(messages: DataFrame, lines: DataFrame,
                                  size: str = MINUTE) -> DataFrame:
    """Per window and post language: posts, those that passed the gate and
    those blocked, to see what switch changes did.  Both sides are counted per
    (window, language) before they are joined."""
    posts = po.post_languages(messages)
    totals = posts.groupBy(window_of("ts", size).start.alias("window_start"), "language").agg(
        F.count(F.lit(1)).alias("posts"))
    passed = gate(posts, ct.switch_entries(lines)).groupBy(
        window_of("ts", size).start.alias("window_start"), "language").agg(
        F.count(F.lit(1)).alias("passed"))
    joined = totals.join(passed, ["window_start", "language"], "left")
    kept = F.coalesce(F.col("passed"), F.lit(0))
    return joined.select("window_start", "language", "posts", kept.alias("passed"),
                         (F.col("posts") - kept).alias("blocked"))


# --- jobs over a tables folder ------------------------------------------------------

def run_parse_controls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_controls(tables.controls(spark, tables_dir))


def run_invalid_control_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invalid_control_entries(tables.controls(spark, tables_dir))


def run_language_switch_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language_switch_history(tables.controls(spark, tables_dir))


def run_language_on_intervals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return language_on_intervals(tables.controls(spark, tables_dir))


def run_window_language_switch_effect(spark: SparkSession, tables_dir: str) -> DataFrame:
    return window_language_switch_effect(tables.posts(spark, tables_dir),
                                         tables.controls(spark, tables_dir))


def run_asof_gated_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return asof_gated_posts(tables.posts(spark, tables_dir), tables.controls(spark, tables_dir))


# --- reference SQL (DuckDB) over views language_controls and posts ---------------------

ENTRIES_CTE = r"""
l AS (
  SELECT seq, ts,
         CASE WHEN value = '' THEN ['']
              WHEN regexp_replace(value, ',+$', '') = '' THEN []::VARCHAR[]
              ELSE string_split(regexp_replace(value, ',+$', ''), ',') END AS parts
  FROM language_controls),
pc AS (
  SELECT seq, ts, unnest(parts) AS piece,
         CAST(unnest(generate_series(0, len(parts) - 1)) AS INTEGER) AS pos
  FROM l),
e AS (
  SELECT seq, ts, pos, piece, split_part(piece, '=', 1) AS language,
         CASE WHEN strpos(piece, '=') > 0 AND lower(split_part(piece, '=', 2)) = 'true' THEN true
              WHEN strpos(piece, '=') > 0 AND lower(split_part(piece, '=', 2)) = 'false' THEN false
         END AS enabled
  FROM pc),
v AS (SELECT seq, ts, pos, language, enabled FROM e WHERE enabled IS NOT NULL)
"""

PARSE_CONTROLS_SQL = "WITH " + ENTRIES_CTE + """
SELECT seq, ts, pos, piece, language, enabled, enabled IS NOT NULL AS valid FROM e
"""

INGEST_CONTROL_STREAM_SQL = "WITH " + ENTRIES_CTE + "SELECT seq, ts, pos, language, enabled FROM v"

INVALID_CONTROL_ENTRIES_SQL = "WITH " + ENTRIES_CTE + """
SELECT * FROM (
  SELECT seq, ts, pos, piece,
         CASE WHEN piece = '' THEN 'blank'
              WHEN strpos(piece, '=') = 0 OR substr(piece, strpos(piece, '=') + 1) = '' THEN 'no_value'
              WHEN enabled IS NULL THEN 'not_boolean' END AS reason
  FROM e) WHERE reason IS NOT NULL
"""

LANGUAGE_SWITCH_STATE_SQL = "WITH " + ENTRIES_CTE + """
SELECT language, enabled, seq AS set_seq, ts AS set_ts FROM (
  SELECT *, row_number() OVER (PARTITION BY language ORDER BY ts DESC, seq DESC, pos DESC) AS r
  FROM v) WHERE r = 1
"""

_HISTORY = """,
h AS (
  SELECT language, seq, pos, ts, enabled FROM (
    SELECT *, coalesce(lag(enabled) OVER (PARTITION BY language ORDER BY ts, seq, pos), false)
              AS prev FROM v)
  WHERE enabled <> prev)
"""

LANGUAGE_SWITCH_HISTORY_SQL = "WITH " + ENTRIES_CTE + _HISTORY + "SELECT * FROM h"

LANGUAGE_ON_INTERVALS_SQL = "WITH " + ENTRIES_CTE + _HISTORY + """
SELECT language, on_from, on_until FROM (
  SELECT language, enabled, ts AS on_from,
         lead(ts) OVER (PARTITION BY language ORDER BY ts, seq, pos) AS on_until
  FROM h) WHERE enabled
"""

_GATE = """,
u AS (
  SELECT language, ts, 1 AS kind, seq, 0 AS pos, NULL::BOOLEAN AS enabled, tags, TRUE AS is_post
  FROM t
  UNION ALL
  SELECT language, ts, 0 AS kind, seq, pos, enabled, NULL::VARCHAR[] AS tags, FALSE AS is_post
  FROM v),
g AS (
  SELECT *, last_value(CASE WHEN NOT is_post THEN struct_pack(en := enabled, s := seq) END
                       IGNORE NULLS) OVER (PARTITION BY language ORDER BY ts, kind, seq, pos
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS st
  FROM u),
passed AS (SELECT seq, ts, language, tags, st.s AS set_seq FROM g WHERE is_post AND st.en)
"""


_GATE_PREFIX = "WITH " + POSTS_CTE + "," + ENTRIES_CTE + _GATE

ASOF_GATED_POSTS_SQL = _GATE_PREFIX + "SELECT seq, ts, language, set_seq FROM passed"

WINDOW_LANGUAGE_SWITCH_EFFECT_SQL = _GATE_PREFIX + """,
tot AS (SELECT date_trunc('minute', ts) AS window_start, language, count(*) AS posts
        FROM t GROUP BY ALL),
ok AS (SELECT date_trunc('minute', ts) AS window_start, language, count(*) AS passed
       FROM passed GROUP BY ALL)
SELECT tot.window_start, tot.language, tot.posts, coalesce(ok.passed, 0) AS passed,
       tot.posts - coalesce(ok.passed, 0) AS blocked
FROM tot LEFT JOIN ok USING (window_start, language)
"""

GATED_TAGS_SQL = _GATE_PREFIX + """
SELECT seq AS post_seq, language, unnest(tags) AS tag FROM passed
"""

GATED_TAG_COUNTS_PER_WINDOW_SQL = _GATE_PREFIX + """
SELECT date_trunc('minute', ts) AS window_start, language, tag, count(*) AS mentions
FROM (SELECT ts, language, unnest(tags) AS tag FROM passed) GROUP BY ALL
"""
