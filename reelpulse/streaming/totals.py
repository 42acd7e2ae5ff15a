"""Running totals over a stream: counts per window, current rows per key.

Spark's state store holds the totals, without a time limit, so a late row counts however
late it is.  After each batch Spark hands over the totals that changed.  A job keeps them in
a result table, where the newest row per key counts:

* jobs with windows write a window's rows once a later window has rows, and again only the
  rows that late data changes; those of the window still open wait in a table of their own;
* other jobs write every changed row, and merge the table now and then.

A batch that is replayed after a failure replaces what it wrote before.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from reelpulse.operators import controls as ct
from reelpulse.operators import posts as po
from reelpulse.operators import sketches as sk
from reelpulse.plans import approx
from reelpulse.plans import posts as ps
from reelpulse.schemas import MESSAGES, RATINGS
from reelpulse.streaming.runner import BATCH_ID, CHECKPOINT, read_batches, run_batches, write_batch

QUARANTINE_OUT = "quarantine"
GROUP = "group"
MERGE_EVERY = 50


@dataclass(frozen=True)
class Totals:
    """``totals`` groups a stream by ``keys``; ``report`` turns the newest rows into the
    job's result.  ``window`` names the key that tells windows apart.  ``cut`` drops rows of
    a complete window that can never be in its report, since totals only grow.  Jobs with
    windows or ``quarantine`` set malformed messages aside."""
    name: str
    totals: Callable[[DataFrame], DataFrame]
    keys: tuple[str, ...]
    report: Callable[[DataFrame], DataFrame] = lambda rows: rows
    cut: Callable[[DataFrame], DataFrame] = lambda rows: rows
    window: str | None = None
    quarantine: bool = False
    source_schema: T.StructType = MESSAGES

    def schema(self, spark: SparkSession) -> T.StructType:
        return self.totals(spark.createDataFrame([], self.source_schema)).schema


def _newest(rows: DataFrame, job: Totals) -> DataFrame:
    """The row of the latest batch for each key."""
    columns = [c for c in rows.columns if c != BATCH_ID]
    values = [c for c in columns if c not in job.keys]
    return rows.groupBy(*job.keys).agg(F.max_by(F.struct(*values), BATCH_ID).alias("_new")).select(
        *[F.col(f"_new.{c}") if c in values else F.col(c) for c in columns])


def _open(job: Totals) -> str:
    return f"{job.name}_open"


def _write_windows(changed: DataFrame, root: str, job: Totals, batch_id: int) -> None:
    spark = changed.sparkSession
    before = read_batches(spark, root, f"{_open(job)}/{BATCH_ID}={batch_id - 1}", changed.schema)
    now = _newest(before.withColumn(BATCH_ID, F.lit(0)).unionByName(changed.withColumn(BATCH_ID, F.lit(1))), job).persist()
    try:
        latest = now.agg(F.max(job.window)).first()[0]
        write_batch(job.cut(now.where(F.col(job.window) < F.lit(latest))).coalesce(8), root, job.name, batch_id)
        write_batch(now.where(F.col(job.window) == F.lit(latest)).coalesce(1), root, _open(job), batch_id)
    finally:
        now.unpersist()


def _write_rows(changed: DataFrame, root: str, job: Totals, batch_id: int) -> None:
    """Readers need the newest group only: its first batch holds the whole table."""
    group = batch_id // MERGE_EVERY
    if batch_id and batch_id % MERGE_EVERY == 0:
        before = read_batches(changed.sparkSession, root, f"{job.name}/{GROUP}={group - 1}", changed.schema)
        changed = _newest(before.unionByName(changed.withColumn(BATCH_ID, F.lit(batch_id).cast("long"))), job)
    write_batch(changed, root, f"{job.name}/{GROUP}={group}", batch_id)


def run_totals(stream: DataFrame, root: str, job: Totals, trigger: dict | None = None) -> None:
    """Keep the job's result table up to date.  Malformed messages are set aside by a query of
    their own."""
    write = _write_windows if job.window else _write_rows
    queries = [run_batches(job.totals(stream), lambda rows, n: write(rows, root, job, n), f"{root}/{CHECKPOINT}",
                           trigger, wait=False, output_mode="update")]
    if job.window or job.quarantine:
        queries.append(run_batches(po.malformed_messages(stream), lambda rows, n: write_batch(rows, root, QUARANTINE_OUT, n),
                                   f"{root}/{CHECKPOINT}_{QUARANTINE_OUT}", trigger, wait=False))
    try:
        for query in queries:
            query.awaitTermination()
    finally:
        for query in queries:
            query.stop()


def read_finished(spark: SparkSession, root: str, job: Totals) -> DataFrame:
    """Complete windows."""
    columns = job.cut(spark.createDataFrame([], job.schema(spark))).schema
    return job.report(_newest(read_batches(spark, root, job.name, columns), job))


def read_totals(spark: SparkSession, root: str, job: Totals) -> DataFrame:
    """The job's result over everything received so far."""
    schema = job.schema(spark)
    if job.window:
        waiting = read_batches(spark, root, _open(job), schema)
        waiting = waiting.where(F.col(BATCH_ID) == waiting.select(F.max(BATCH_ID)).scalar()).drop(BATCH_ID)
        return read_finished(spark, root, job).unionByName(job.report(waiting))
    rows = read_batches(spark, root, job.name, T.StructType([*schema.fields, T.StructField(GROUP, T.LongType())]))
    newest = rows.where(F.col(GROUP) == rows.select(F.max(GROUP)).scalar()).drop(GROUP)
    return job.report(_newest(newest, job))


# --- the jobs ------------------------------------------------------------------------

POSTS_PER_LANGUAGE = Totals("posts_per_language", ps.posts_per_language, ("language", "window_end"), window="window_end")

POSTS_PER_LANGUAGE_TOTAL = Totals("posts_per_language_total", ps.posts_per_language_total, ("language",))

TAG_MENTIONS_PER_WINDOW = Totals("tag_mentions_per_window", ps.tag_mentions_per_window,
                                 ("window_start", "window_end", "tag"), window="window_start")

TAG_MENTIONS_PER_LANGUAGE_WINDOW = Totals(
    "tag_mentions_per_language_window", ps.tag_mentions_per_language_window,
    ("window_start", "language", "tag"), window="window_start")


def _mentions(messages: DataFrame) -> DataFrame:
    return ps.tag_mentions_per_window(messages).drop("window_end")


def top_tags_per_window(k: int = 3) -> Totals:
    def report(rows: DataFrame) -> DataFrame:
        return ps.top_tags_from_mentions(rows, k)
    return Totals("top_tags_per_window", _mentions, ("window_start", "tag"), report,
                  lambda rows: report(rows).drop("rank"), "window_start")


TOP_TAG_PER_WINDOW = Totals("top_tag_per_window", _mentions, ("window_start", "tag"), ps.top_tag_from_mentions,
                            ps.top_tag_from_mentions, "window_start")


def _tag_uses(messages: DataFrame) -> DataFrame:
    """Mentions of each tag per window, and of how many posts it is the first tag."""
    uses = po.tag_occurrences(po.post_tags(messages, keep=["ts"]), keep=["ts"])
    counts = uses.groupBy(F.window("ts", "1 minute").alias("w"), "tag").agg(
        F.count(F.lit(1)).alias("mentions"), F.count(F.when(F.col("pos") == 0, 1)).alias("firsts"))
    return counts.select(F.col("w.start").alias("window_start"), "tag", "mentions", "firsts")


DISTINCT_TAGS_PER_WINDOW = Totals(
    "distinct_tags_per_window", _tag_uses, ("window_start", "tag"),
    lambda rows: rows.groupBy("window_start").agg(
        F.count(F.lit(1)).alias("distinct_tags"), F.sum("mentions").alias("mentions"),
        F.sum("firsts").alias("tagged_posts")), window="window_start")

LANGUAGE_SWITCH_STATE = Totals(
    "language_switch_state",
    lambda lines: ct.switch_entries(lines).groupBy("language").agg(
        F.max(F.struct("ts", "seq", "pos", "enabled")).alias("e")), ("language",),
    lambda rows: rows.select("language", F.col("e.enabled").alias("enabled"), F.col("e.seq").alias("set_seq"),
                             F.col("e.ts").alias("set_ts")))

LATEST_RATINGS = Totals(
    "latest_ratings",
    lambda ratings: ratings.groupBy("user_id", "movie_id").agg(F.max(F.struct("timestamp", "rating")).alias("w")),
    ("user_id", "movie_id"), lambda rows: rows.select("user_id", "movie_id", "w.rating", "w.timestamp"),
    source_schema=RATINGS)

CURRENT_POSTS = Totals(
    "current_posts", lambda messages: po.post_versions(messages).groupBy("post_id").agg(F.max("post").alias("post")),
    ("post_id",), lambda rows: rows.where("not post.deleted").select("post_id", *[
        f"post.{c}" for c in ("seq", "ts", "language", "text", "tags")]), quarantine=True)

# Up to this many different tags in a window are listed, and so counted exactly.
EXACT_TAGS = 100


def _tag_sketches(messages: DataFrame) -> DataFrame:
    uses = po.tag_occurrences(po.post_tags(messages, keep=["ts"]), keep=["ts"])
    return uses.groupBy(F.window("ts", "1 minute").alias("w")).agg(
        sk.distinct_sketch("tag").alias("sketch"), sk.frequent_sketch("tag", 3 * EXACT_TAGS).alias("listed")
        ).select(F.col("w.start").alias("window_start"), "sketch", "listed")


def _tag_estimates(rows: DataFrame) -> DataFrame:
    estimate, listed = F.hll_sketch_estimate("sketch"), F.size(sk.frequent_items("listed", EXACT_TAGS + 1))
    # The list is whole as long as it has room, which the estimate tells with a wide margin.
    number = F.when((estimate < 2 * EXACT_TAGS) & (listed <= EXACT_TAGS), listed).otherwise(estimate)
    return rows.select("window_start", number.cast("double").alias("approx_distinct_tags"))


APPROX_DISTINCT_TAGS_PER_WINDOW = Totals(
    "approx_distinct_tags_per_window", _tag_sketches, ("window_start",), _tag_estimates, window="window_start")


def heavy_hitter_tags(share: float = 0.01, error: float = 0.0025) -> Totals:
    return Totals("heavy_hitter_tags", lambda messages: approx.tag_frequencies(messages, error), ("of",),
                  lambda rows: approx.heavy_hitters(rows, share))
