"""Reports printed as the clock closes each window.

Messages are timed by the clock when they arrive.  A window can only close when time moves
on, and on a quiet stream no message says that it does.  A heartbeat from Spark's ``rate``
source runs next to the messages: its rows carry the clock forward and are never counted.
"""

from __future__ import annotations

import datetime as dt
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from reelpulse.operators import posts as po
from reelpulse.streaming.runner import CHECKPOINT, read_batches, run_batches, write_batch
from reelpulse.streaming.sources import stamp_arrival

REPORTS_OUT = "reports"
REPORT = T.StructType([
    T.StructField("window_start", T.TimestampType()), T.StructField("window_end", T.TimestampType()),
    T.StructField("posts", T.LongType()),
    T.StructField("languages", T.ArrayType(T.StructType([
        T.StructField("language", T.StringType()), T.StructField("posts", T.LongType())]))),
    T.StructField("top_tag", T.StringType()), T.StructField("mentions", T.LongType())])


def _seen(messages: DataFrame) -> DataFrame:
    """(language, tag): one row per post with its language, and one per tag."""
    posts = po.post_tags(stamp_arrival(messages), keep=["ts"])
    language = F.struct(F.col("language").alias("language"), F.lit(None).cast("string").alias("tag"))
    tags = F.transform("tags", lambda t: F.struct(F.lit(None).cast("string").alias("language"), t.alias("tag")))
    return posts.select("ts", F.explode(F.concat(F.array(language), tags)).alias("s")).select("ts", "s.*")


def window_reports(messages: DataFrame, size: str = "1 minute") -> DataFrame:
    """One row per closed window with posts: its posts, posts per language (most first) and
    the most mentioned tag.  ``messages`` is a stream of (seq, ts, value); ts is not used."""
    beat = stamp_arrival(messages.sparkSession.readStream.format("rate").option("rowsPerSecond", 1).load(), "ts")
    beat = beat.select("ts", F.lit(None).cast("string").alias("language"), F.lit(None).cast("string").alias("tag"))
    rows = _seen(messages).unionByName(beat).withWatermark("ts", "0 seconds")
    counts = rows.groupBy(F.window("ts", size).alias("w"), "language", "tag").agg(F.count(F.lit(1)).alias("n"))
    # Negated counts put the most frequent first and, of equals, the smaller name.
    language = F.when(F.col("language").isNotNull(), F.struct((-F.col("n")).alias("n"), "language"))
    tag = F.when(F.col("tag").isNotNull(), F.struct((-F.col("n")).alias("n"), "tag"))
    reports = counts.groupBy(F.window("w", size).alias("w")).agg(
        F.sort_array(F.collect_list(language)).alias("languages"), F.min(tag).alias("top"))
    return reports.where(F.size("languages") > 0).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        (-F.aggregate("languages", F.lit(0).cast("long"), lambda total, l: total + l["n"])).alias("posts"),
        F.transform("languages", lambda l: F.struct(l["language"].alias("language"), (-l["n"]).alias("posts"))).alias("languages"),
        F.col("top.tag").alias("top_tag"), (-F.col("top.n")).alias("mentions"))


def _print(rows: DataFrame) -> None:
    for r in rows.orderBy("window_start").toLocalIterator():
        languages = ", ".join(f"{language or '(none)'} {n}" for language, n in r.languages)
        top = f"; top tag {r.top_tag} ({r.mentions})" if r.top_tag is not None else ""
        print(f"{r.window_start:%Y-%m-%d %H:%M:%S} to {r.window_end:%H:%M:%S}: {r.posts} posts: {languages}{top}", flush=True)


def report_windows(messages: DataFrame, root: str, size: str = "1 minute", every: str = "1 second") -> StreamingQuery:
    """Print a line for each window as it closes, and keep the reports under ``root``.  Runs
    until the returned query is stopped; started again, it goes on where it was."""
    def handle(reports: DataFrame, batch_id: int) -> None:
        write_batch(reports.coalesce(1), root, REPORTS_OUT, batch_id)
        _print(read_batches(reports.sparkSession, root, f"{REPORTS_OUT}/batch_id={batch_id}", REPORT))
    return run_batches(window_reports(messages, size), handle, f"{root}/{CHECKPOINT}", {"processingTime": every}, wait=False)


def read_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, root, REPORTS_OUT, REPORT).select(REPORT.names)


def stop_when_reported(query: StreamingQuery, size: int) -> None:
    """Stop a query over messages that have all arrived, once every window of ``size`` seconds
    that holds any of them is reported."""
    def seconds(stamp: str) -> float:
        return dt.datetime.fromisoformat(stamp).timestamp()

    last_read, closed_in = None, None
    while query.isActive:
        for p in query.recentProgress:
            if any(s.numInputRows and not s.description.startswith("Rate") for s in p.sources):
                last_read = seconds(p.timestamp)
        p = query.lastProgress
        if last_read and closed_in is None and seconds(p.eventTime["watermark"]) >= (last_read // size + 1) * size:
            closed_in = p.batchId
        if closed_in is not None and p.batchId > closed_in + 1:  # the report is counted from closed windows
            break
        time.sleep(0.2)
    query.stop()
    if query.exception():
        raise query.exception()
