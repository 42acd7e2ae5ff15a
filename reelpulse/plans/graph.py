"""Graphs in the message stream: hashtags used together, and accounts that repost each other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.functions import messages as msg
from reelpulse.operators import posts as po
from reelpulse.operators.components import connected_components
from reelpulse.plans.posts import POSTS_CTE
from reelpulse.schemas import POST_JSON
from reelpulse.session import scratch_path
from reelpulse.sources import tables
from reelpulse.sources.sinks import saved


def tag_communities(messages: DataFrame) -> DataFrame:
    """Each tag, the smallest tag of its connected component, and the
    component's size.  Two tags are linked when they share a post.

    A post links its tags through a star around its smallest tag, which keeps
    the same components as linking every pair while emitting one edge per tag."""
    sets = po.post_tags(messages, keep=[]).select(F.array_distinct("tags").alias("t"))
    nodes = sets.select(F.explode("t").alias("node")).distinct()
    edges = (sets.where(F.size("t") > 1)
             .select(F.array_min("t").alias("a"), F.explode("t").alias("b"))
             .where(F.col("a") != F.col("b")).distinct())
    comp = connected_components(nodes, edges)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return comp.join(sizes, "component").select(
        F.col("node").alias("tag"), F.col("component").alias("community"), "size")


def run_tag_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_communities(tables.posts(spark, tables_dir))


def tag_clustering(messages: DataFrame) -> DataFrame:
    """Each tag, its neighbours (tags that share a post with it), how many pairs of them are
    neighbours too, and that number's share of all such pairs (null for under two neighbours).

    Every link points to its end with more neighbours.  No tag then has more than
    sqrt(2 * links) links going out, even one that is in most posts, and a triangle is found
    once, where the lists of both ends of its lowest link meet."""
    root = scratch_path(messages.sparkSession, "tag_clustering")
    sets = saved(po.post_tags(messages, keep=[]).select(
        F.array_sort(F.array_distinct("tags")).alias("tags")).distinct(), f"{root}/sets")
    links = saved(po.tag_pairs(sets).distinct(), f"{root}/links")
    degrees = links.select(F.explode(F.array("a", "b")).alias("tag")).groupBy("tag").agg(F.count(F.lit(1)).alias("neighbours"))
    a = degrees.select(F.col("tag").alias("a"), F.struct("neighbours", "tag").alias("x"))
    b = degrees.select(F.col("tag").alias("b"), F.struct("neighbours", "tag").alias("y"))
    upward = saved(links.join(a, "a").join(b, "b").select(
        F.least("x", "y")["tag"].alias("low"), F.greatest("x", "y")["tag"].alias("high")), f"{root}/upward")
    lists = upward.groupBy("low").agg(F.collect_list("high").alias("above"))
    ends = upward.join(lists, "low").join(lists.select(F.col("low").alias("high"), F.col("above").alias("beyond")), "high")
    thirds = ends.select("low", "high", F.explode(F.array_intersect("above", "beyond")).alias("third"))
    triangles = thirds.select(F.explode(F.array("low", "high", "third")).alias("tag")).groupBy("tag").agg(
        F.count(F.lit(1)).alias("triangles"))
    n, found = F.coalesce("neighbours", F.lit(0)).cast("long"), F.coalesce("triangles", F.lit(0)).cast("long")
    tags = sets.select(F.explode("tags").alias("tag")).distinct()
    return tags.join(degrees, "tag", "left").join(triangles, "tag", "left").select(
        "tag", n.alias("neighbours"), found.alias("triangles"), F.when(n > 1, found / (n * (n - 1) / 2)).alias("clustering"))


def run_tag_clustering(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tag_clustering(tables.posts(spark, tables_dir))


FOLLOW = 0.85  # of an account's influence, what passes on to those it reposts


def repost_links(messages: DataFrame) -> DataFrame:
    """(account, reposted): who reposted whom at least once, other than themselves."""
    v, j = F.col("value"), F.col("j")
    user = T.StructType([*POST_JSON.fields, T.StructField("user", T.StructType([T.StructField("screen_name", T.StringType())]))])
    names = F.struct(F.when(msg.is_object(j), msg.post(j)["user"]["screen_name"]).alias("account"),
                     F.regexp_extract(msg.text(j), r"^RT @([^\s:]+):", 1).alias("reposted"))
    found = messages.select("value", msg.parse_json(v, user).alias("j")).select(F.explode(F.array(names)).alias("n")).select("n.*")
    return found.where("account <> '' and reposted <> '' and account <> reposted").distinct()


def repost_influence(messages: DataFrame, error: float = 0.0005) -> DataFrame:
    """Each account in a repost, how many accounts repost it, and its share of all influence.

    An account has one unit of its own and passes ``FOLLOW`` of its influence on, in equal
    parts, to the accounts that it reposts.  Each step moves what arrived in the step before
    one link further.  What is under way loses at least 1 - ``FOLLOW`` of itself per step, so its
    sum bounds all that can still arrive; the job ends once that is under ``error`` of
    any account's influence.  Scores are shares, which spreads the influence of accounts that
    repost nobody evenly over all."""
    spark = messages.sparkSession
    root = scratch_path(spark, "repost_influence")
    links = saved(repost_links(messages), f"{root}/links")
    degrees = links.groupBy("account").agg((F.lit(FOLLOW) / F.count(F.lit(1))).alias("part"))
    links = saved(links.join(degrees, "account"), f"{root}/weighted")
    moving = links.select(F.explode(F.array("account", "reposted")).alias("account")).distinct().withColumn("moved", F.lit(1.0))
    moving, step = saved(moving, f"{root}/moved/step=0"), 0
    while (moving.agg(F.sum("moved")).first()[0] or 0) * FOLLOW / (1 - FOLLOW) > error:
        step += 1
        moving = saved(links.join(moving, "account").groupBy(F.col("reposted").alias("account")).agg(
            F.sum(F.col("moved") * F.col("part")).alias("moved")), f"{root}/moved/step={step}")
    reposters = links.groupBy(F.col("reposted").alias("account")).agg(F.count(F.lit(1)).alias("reposters"))
    totals = saved(spark.read.schema(moving.schema).parquet(f"{root}/moved").groupBy("account").agg(
        F.sum("moved").alias("influence")), f"{root}/influence")
    return totals.join(reposters, "account", "left").select(
        "account", F.coalesce("reposters", F.lit(0)).cast("long").alias("reposters"),
        (F.col("influence") / totals.agg(F.sum("influence")).scalar()).alias("score"))


def run_repost_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repost_influence(tables.posts(spark, tables_dir))


# --- reference SQL (DuckDB) over view posts -----------------------------------------

TAG_CLUSTERING_SQL = "WITH " + POSTS_CTE + """,
s AS (SELECT row_number() OVER () AS rid, list_distinct(tags) AS tags FROM t),
u AS (SELECT rid, unnest(tags) AS tag FROM s),
e AS (SELECT DISTINCT a.tag AS a, b.tag AS b FROM u a JOIN u b ON a.rid = b.rid AND a.tag <> b.tag),
n AS (SELECT a AS tag, count(*) AS neighbours FROM e GROUP BY a),
c AS (SELECT x.a AS tag, count(*) AS triangles
      FROM e x JOIN e y ON x.a = y.a AND x.b < y.b JOIN e z ON z.a = x.b AND z.b = y.b GROUP BY x.a)
SELECT tag, coalesce(neighbours, 0) AS neighbours, coalesce(triangles, 0) AS triangles,
       CASE WHEN neighbours > 1 THEN coalesce(triangles, 0) / (neighbours * (neighbours - 1) / 2) END AS clustering
FROM (SELECT DISTINCT tag FROM u) LEFT JOIN n USING (tag) LEFT JOIN c USING (tag)
"""
