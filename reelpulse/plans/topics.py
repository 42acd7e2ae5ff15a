"""What posts talk about: movies by name, the words around a hashtag, and when a hashtag surged."""

from __future__ import annotations

import math
import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse.functions import text as tx
from reelpulse.operators import posts as po
from reelpulse.operators.ranking import top_k_per_group
from reelpulse.operators.ratings import movie_stats
from reelpulse.plans.posts import POSTS_CTE
from reelpulse.session import scratch_path
from reelpulse.sources import tables
from reelpulse.sources.sinks import saved

# Executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


# --- movies mentioned by name ---------------------------------------------------------

OPENING = 3  # words by which a name is looked up


def _openings(words: Column) -> Column:
    """All runs of one to ``OPENING`` successive words, each once."""
    def runs(n: int) -> Column:
        return F.transform(words, lambda _, i: F.array_join(F.slice(words, i + 1, F.lit(n)), " "))

    return F.array_distinct(F.concat(*[runs(n) for n in range(1, OPENING + 1)]))


def movie_mentions_in_posts(movies: DataFrame, ratings: DataFrame, messages: DataFrame) -> DataFrame:
    """Movies whose name occurs in posts, word for word: the number of posts and the mean rating.

    A post meets only the names that begin with words it holds: names are looked up by their first
    ``OPENING`` words.  Longer names are then searched for in the text.  Case and
    punctuation do not matter; redelivered posts count once."""
    root = scratch_path(messages.sparkSession, "movie_mentions")
    named = movies.select("movie_id", "title", tx.word_line(tx.movie_name()).alias("name")).where("name <> ''")
    names = named.select("name", F.substring_index("name", " ", OPENING).alias("opening")).distinct()
    texts = saved(po.parse_posts(messages, keep=["seq"]).select(
        "seq", F.split(tx.word_line("text"), " ").alias("words")).distinct(), f"{root}/texts")
    looked_up = texts.select("seq", F.explode(_openings(F.col("words"))).alias("opening"))
    found = saved(looked_up.join(names, "opening").select("seq", "name", (F.col("name") == F.col("opening")).alias("whole")),
                  f"{root}/found")
    spaced = [F.concat(F.lit(" "), c, F.lit(" ")) for c in (F.array_join("words", " "), F.col("name"))]
    longer = found.where("not whole").join(texts, "seq").where(F.contains(*spaced))
    counts = found.where("whole").select("seq", "name").unionByName(longer.select("seq", "name")).distinct().groupBy(
        "name").agg(F.count(F.lit(1)).alias("posts"))
    return named.join(counts, "name").join(movie_stats(ratings), "movie_id", "left").select(
        "movie_id", "title", "posts", "avg_rating")


def run_movie_mentions_in_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return movie_mentions_in_posts(tables.movies(spark, tables_dir), tables.ratings(spark, tables_dir),
                                   tables.posts(spark, tables_dir))


# --- words that set a tag's posts apart -------------------------------------------------

def tag_keywords(messages: DataFrame, k: int = 5) -> DataFrame:
    """Per tag, the ``k`` words whose use in its posts says most: posts with both, times the log of
    how much more often they meet than by chance.  Words that meet the tag no more often than
    that are left out, as are hashtags and account names in the text."""
    root = scratch_path(messages.sparkSession, "tag_keywords")
    free = rf"(?<![#@\p{{L}}\p{{M}}\p{{Nd}}]){tx.WORD}"
    words = F.array_remove(F.array_distinct(F.split(tx.word_line("text", free), " ")), "")
    posts = saved(po.parse_posts(messages, keep=["seq"]).dropDuplicates(["seq"]).select(
        F.array_distinct("tags").alias("tags"), words.alias("words")), f"{root}/posts")
    one = F.count(F.lit(1))
    per_tag = posts.select(F.explode("tags").alias("tag")).groupBy("tag").agg(one.alias("t"))
    per_word = posts.select(F.explode("words").alias("word")).groupBy("word").agg(one.alias("w"))
    both = posts.select("words", F.explode("tags").alias("tag")).select("tag", F.explode("words").alias("word")).groupBy(
        "tag", "word").agg(one.alias("posts"))
    total = posts.agg(one.cast("double")).scalar()
    lift = total * F.col("posts") / (F.col("t").cast("double") * F.col("w"))
    scored = both.join(per_tag, "tag").join(per_word, "word").withColumn("lift", lift).where("lift > 1")
    scored = scored.withColumn("score", F.col("posts") * F.log("lift"))
    return top_k_per_group(scored, ["tag"], [F.desc("score"), F.asc("word")], k).select("tag", "rank", "word", "posts", "score")


def run_tag_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_keywords(tables.posts(spark, tables_dir))


# --- bursts -------------------------------------------------------------------------------

RISE = 3        # in a burst, a tag's share of posts is this many times its usual share
BURST_COST = 5  # what a burst's score must exceed
BURSTS = pa.schema([("tag", pa.string()), ("first", pa.int64()), ("last", pa.int64()), ("posts", pa.int64()), ("strength", pa.float64())])


def _better(x: tuple, y: tuple) -> tuple:
    """The answer with the greater total; among equals, up to rounding, the shorter one."""
    gain = x[0] - y[0]
    return x if gain > 1e-9 or (gain >= -1e-9 and x[1] < y[1]) else y


def find_bursts(minutes: pa.Table) -> pa.Table:
    """The bursts of one tag.  Each row is a minute with the tag: its posts with the tag, all its
    posts, all posts of earlier minutes, and the tag's usual share.

    Goes through the minutes in order with the two best answers so far, one whose last burst ends
    here and one for any end up to here, each as (total, length, last burst).  A burst is (first minute,
    last minute, posts, strength, burst before it)."""
    tag, share = minutes["tag"][0].as_py(), minutes["share"][0].as_py()
    columns = [minutes[name].to_pylist() for name in ("minute", "posts", "total", "earlier")]
    other = math.log((1 - RISE * share) / (1 - share))
    best, ending, last, seen = (0.0, 0, None), None, 0, 0
    for minute, posts, total, earlier in sorted(zip(*columns)):
        score = posts * math.log(RISE) + (total - posts) * other
        begun = (best[0] - BURST_COST + score, best[1] + 1, (minute, minute, posts, score, best[2]))
        if ending:
            first, _, n, strength, previous = ending[2]
            added = (earlier - seen) * other + score
            begun = _better((ending[0] + added, ending[1] + minute - last,
                             (first, minute, n + posts, strength + added, previous)), begun)
        ending, last, seen = begun, minute, earlier + total
        best = _better(ending, best)
    found, burst = [], best[2]
    while burst:
        found.append(dict(zip(BURSTS.names, (tag, *burst[:4]))))
        burst = burst[4]
    return pa.Table.from_pylist(found, BURSTS)


def tag_bursts(messages: DataFrame) -> DataFrame:
    """Periods in which a tag was used about ``RISE`` times as often as usual.

    A minute's score is the log-likelihood of its posts at the raised share less that at the usual
    one; the bursts of a tag are the periods with the greatest sum of scores, less
    ``BURST_COST`` for each.  They begin and end in minutes with the tag, so a tag's task gets one
    row for each such minute, however many posts it holds."""
    root = scratch_path(messages.sparkSession, "tag_bursts")
    one = F.count(F.lit(1))
    posts = saved(po.post_tags(messages).dropDuplicates(["seq"]).where(F.size("tags") > 0).select(
        F.floor(F.unix_seconds("ts") / 60).alias("minute"), F.array_distinct("tags").alias("tags")), f"{root}/posts")
    so_far = F.sum("total").over(Window.orderBy("minute"))  # one row per minute
    totals = posts.groupBy("minute").agg(one.alias("total")).withColumn("earlier", so_far - F.col("total"))
    counts = saved(posts.select("minute", F.explode("tags").alias("tag")).groupBy("tag", "minute").agg(one.alias("posts")),
                   f"{root}/counts")
    share = F.sum("posts") / posts.agg(one).scalar()
    able = counts.groupBy("tag").agg(share.alias("share"), F.sum("posts").alias("n")).where(
        (F.col("share") < 1 / RISE) & (F.col("n") * math.log(RISE) > BURST_COST)).drop("n")
    found = counts.join(able, "tag").join(totals, "minute").groupBy("tag").applyInArrow(
        find_bursts, "tag string, first long, last long, posts long, strength double")
    return found.select("tag", F.timestamp_seconds(F.col("first") * 60).alias("burst_start"),
                        F.timestamp_seconds(F.col("last") * 60 + 60).alias("burst_end"), "posts", "strength")


def run_tag_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_bursts(tables.posts(spark, tables_dir))


# --- reference SQL (DuckDB) over views movies, ratings and posts ----------------------------

MOVIE_MENTIONS_IN_POSTS_SQL = "WITH " + POSTS_CTE + r""",
trimmed AS (SELECT movie_id, title, regexp_replace(regexp_replace(coalesce(title, ''), '\s+$', ''),
                                                   '\s*\([0-9]{4}\)$', '') AS name FROM movies),
named AS (SELECT movie_id, title, regexp_extract_all(lower(
            CASE WHEN name LIKE '%, The' THEN 'The ' || name[:-6] ELSE name END), '[\p{L}\p{M}\p{Nd}]+') AS words
          FROM trimmed),
lines AS (SELECT DISTINCT seq, ' ' || array_to_string(regexp_extract_all(lower(text), '[\p{L}\p{M}\p{Nd}]+'), ' ') || ' ' AS line
          FROM t)
SELECT movie_id, title, count(DISTINCT seq) AS posts,
       (SELECT avg(rating) FROM ratings r WHERE r.movie_id = n.movie_id) AS avg_rating
FROM named n JOIN lines ON len(words) > 0 AND contains(line, ' ' || array_to_string(words, ' ') || ' ')
GROUP BY movie_id, title
"""

TAG_KEYWORDS_SQL = "WITH " + POSTS_CTE + r""",
p AS (SELECT seq, any_value(tags) AS tags, any_value(list_distinct(regexp_extract_all(lower(
        regexp_replace(text, '[#@][\p{L}\p{M}\p{Nd}]+', ' ', 'g')), '[\p{L}\p{M}\p{Nd}]+'))) AS words
      FROM t GROUP BY seq),
g AS (SELECT seq, unnest(list_distinct(tags)) AS tag FROM p),
w AS (SELECT seq, unnest(words) AS word FROM p),
b AS (SELECT tag, word, count(*) AS posts FROM g JOIN w USING (seq) GROUP BY ALL),
s AS (SELECT tag, word, posts, (SELECT count(*) FROM p)::DOUBLE * posts / (t.n::DOUBLE * v.n) AS lift
      FROM b JOIN (SELECT tag, count(*) AS n FROM g GROUP BY tag) t USING (tag)
             JOIN (SELECT word, count(*) AS n FROM w GROUP BY word) v USING (word))
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY posts * ln(lift) DESC, word) AS rank, word, posts, posts * ln(lift) AS score
FROM s WHERE lift > 1 QUALIFY rank <= 5
"""
