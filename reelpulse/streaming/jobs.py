"""Stream jobs over the message stream and the control-line stream.

Every job here reads a streaming DataFrame and writes into a folder ``root``:
per-batch outputs under ``root/<output>/batch_id=N`` and the stream checkpoint
under ``root/_checkpoint``.  ``read_*`` functions turn a root into the job's
result table.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark import cloudpickle
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from reelpulse.operators import controls as ct
from reelpulse.operators import posts as po
from reelpulse.operators.gate import gate
from reelpulse.plans import posts as ps
from reelpulse.schemas import MESSAGES, POSTS, SWITCH_ENTRIES
from reelpulse.sources.tables import spread
from reelpulse.streaming.runner import (BATCH_ID, CHECKPOINT, batch_folder, read_batches, run_batches,
                                        write_batch)
from reelpulse.streaming.totals import QUARANTINE_OUT

# Functions of this module run in Python workers; ship them by value so that
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# --- ingest with quarantine ----------------------------------------------------------

POSTS_OUT = "posts"
ENTRIES_OUT = "entries"
INVALID_OUT = "invalid_entries"
GATED_OUT = "gated_tags"
GATED_COUNTS_OUT = "gated_tag_counts"


def ingest_posts(stream: DataFrame, root: str, language: str | None = None,
                 trigger: dict | None = None) -> None:
    """Typed posts to ``posts``, malformed messages (seq, ts, value, reason) to
    ``quarantine``.  With ``language`` only posts of that language (ignoring
    ASCII case) are kept.

    A batch's rows are stored in parts of bounded size, however large the row groups of its
    files are, so that no task reads more as batches grow."""
    wanted = None if language is None else lambda m: po.is_language(m["language"], language)

    def handle(batch: DataFrame, batch_id: int) -> None:
        kinds = po.classify(spread(batch), wanted=wanted).hint("rebalance").persist()
        try:
            write_batch(po.posts_of_classified(kinds), root, POSTS_OUT, batch_id)
            write_batch(po.malformed_of_classified(kinds), root, QUARANTINE_OUT, batch_id)
        finally:
            kinds.unpersist()
    run_batches(stream, handle, f"{root}/{CHECKPOINT}", trigger)


def read_posts(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, root, POSTS_OUT, POSTS).drop(BATCH_ID)


def read_quarantine(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([*MESSAGES.fields, T.StructField("reason", T.StringType())])
    return read_batches(spark, root, QUARANTINE_OUT, schema).drop(BATCH_ID)


def ingest_controls(stream: DataFrame, root: str, trigger: dict | None = None) -> None:
    """Valid switch entries to ``entries``, invalid pieces to ``invalid_entries``."""
    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            write_batch(ct.switch_entries(batch), root, ENTRIES_OUT, batch_id)
            write_batch(ct.invalid_entries(batch), root, INVALID_OUT, batch_id)
        finally:
            batch.unpersist()
    run_batches(stream, handle, f"{root}/{CHECKPOINT}", trigger)


def read_entries(spark: SparkSession, root: str) -> DataFrame:
    return read_batches(spark, root, ENTRIES_OUT, SWITCH_ENTRIES).drop(BATCH_ID)


# --- the gate on streams ---------------------------------------------------------------

POST_SOURCE = "post"
CONTROL_SOURCE = "control"


def tagged_union(posts: DataFrame, controls: DataFrame) -> DataFrame:
    """Both streams as one, with a ``source`` column telling them apart."""
    return (posts.withColumn("source", F.lit(POST_SOURCE))
            .unionByName(controls.withColumn("source", F.lit(CONTROL_SOURCE))))


DAY_LAST_OUT = "entries_day_last"
_DAY_MICROS = 86_400_000_000


def _day(ts: str = "ts") -> F.Column:
    return F.floor(F.unix_micros(ts) / F.lit(_DAY_MICROS)).cast("long")


def _entries_for(spark: SparkSession, root: str, batch_id: int, first_day: F.Column) -> DataFrame:
    """Switch entries that can decide posts from day ``first_day`` on (days
    since the epoch, UTC): every entry from that day on, and the last entry of
    each language before it.

    Entries are stored by (batch id, day) and each day's last entry per
    language in a small side table, so this reads the days the batch's posts
    span plus one row per language and day, not the whole history."""
    entries = read_batches(spark, root, ENTRIES_OUT, T.StructType(
        [*SWITCH_ENTRIES.fields, T.StructField("day", T.LongType())]))
    recent = entries.where((F.col(BATCH_ID) <= batch_id) & (F.col("day") >= first_day))
    last = read_batches(spark, root, DAY_LAST_OUT, T.StructType([
        T.StructField("day", T.LongType()), T.StructField("language", T.StringType()),
        T.StructField("e", T.StructType([T.StructField("ts", T.TimestampType()),
                                         T.StructField("seq", T.LongType()),
                                         T.StructField("pos", T.IntegerType()),
                                         T.StructField("enabled", T.BooleanType())]))]))
    before = (last.where((F.col(BATCH_ID) <= batch_id) & (F.col("day") < first_day))
              .groupBy("language").agg(F.max("e").alias("e"))
              .select("e.seq", "e.ts", "e.pos", "language", "e.enabled"))
    return recent.select("seq", "ts", "pos", "language", "enabled").unionByName(before)


GATE_POSTS_OUT = "gate_posts"
_GATE_POSTS = T.StructType([f for f in POSTS.fields if f.name != "text"]
                           + [T.StructField("day", T.LongType())])


def _passed(posts: DataFrame, entries: DataFrame, change: int) -> DataFrame:
    """Tag occurrences of the posts that pass, each counting as ``change``."""
    return gate(posts, entries).select("seq", "ts", "language", F.explode("tags").alias("tag"),
                                       F.lit(change).cast("long").alias("change"))


def _corrections(spark: SparkSession, root: str, batch_id: int, entries: DataFrame) -> DataFrame:
    """What a batch's ``entries`` change about posts of earlier batches.

    Only posts at or after the language's first new entry can change.  They are
    gated without and with the new entries, and occurrences that pass either way
    cancel out."""
    since = entries.select(F.min("day")).scalar()
    first = entries.groupBy("language").agg(F.min("ts").alias("first_ts"))
    stored = read_batches(spark, root, GATE_POSTS_OUT, _GATE_POSTS)
    affected = (stored.where((F.col(BATCH_ID) < batch_id) & (F.col("day") >= since))
                .join(first, "language").where(F.col("ts") >= F.col("first_ts"))
                .select("seq", "ts", "language", "tags"))
    before = _passed(affected, _entries_for(spark, root, batch_id - 1, since), -1)
    after = _passed(affected, _entries_for(spark, root, batch_id, since), 1)
    return (before.unionByName(after).groupBy("seq", "ts", "language", "tag")
            .agg(F.sum("change").alias("change")).where("change <> 0"))


def gate_stream(stream: DataFrame, root: str, trigger: dict | None = None,
                counts_per_window: bool = False) -> None:
    """The language gate over a tagged union of posts and control lines.

    Each batch stores its valid entries (by batch id and day) and each day's
    last entry per language; its posts are then gated against the entries
    received so far that can decide them, with the same as-of rule as the
    batch job.  A control line may arrive after posts that it decides, so tagged
    posts are stored too, and the batch that brings the line writes corrections
    for them.  The result is therefore the same however rows fall into batches.
    As in ``ingest_posts``, a batch's parsed rows are kept in parts of bounded size.

    The stored rows are the gate's state: keyed by batch id, they survive
    restarts, and a replayed batch sees what it saw the first time.  The gate
    itself is the bucketed interval join, so a language with most of the posts is
    still processed by many tasks."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        is_line = F.col("source") == CONTROL_SOURCE
        rows = po.classify(spread(batch), text=False, keep_value=is_line, wanted=lambda m: (
            m["source"] == CONTROL_SOURCE) | (F.size(m["tags"]) > 0)).hint("rebalance").persist()
        entries = None
        try:
            lines = rows.where(is_line).select("seq", "ts", "value")
            kinds = rows.where(F.col("source") == POST_SOURCE)
            entries = ct.switch_entries(lines).withColumn("day", _day()).persist()
            entries.write.mode("overwrite").partitionBy("day").parquet(
                batch_folder(root, ENTRIES_OUT, batch_id))
            day_last = entries.groupBy("day", "language").agg(
                F.max(F.struct("ts", "seq", "pos", "enabled")).alias("e"))
            write_batch(day_last, root, DAY_LAST_OUT, batch_id)
            write_batch(ct.invalid_entries(lines), root, INVALID_OUT, batch_id)
            write_batch(po.malformed_of_classified(kinds), root, QUARANTINE_OUT, batch_id)
            tagged = po.posts_of_classified(kinds)
            tagged.withColumn("day", _day()).write.mode("overwrite").partitionBy("day").parquet(
                batch_folder(root, GATE_POSTS_OUT, batch_id))
            first_day = tagged.select(F.min(_day())).scalar()
            changes = _passed(tagged, _entries_for(spark, root, batch_id, first_day), 1)
            if batch_id > 0 and not entries.isEmpty():
                changes = changes.unionByName(_corrections(spark, root, batch_id, entries))
            if counts_per_window:
                out = changes.groupBy(F.window("ts", "1 minute").alias("w"), "language", "tag").agg(
                    F.sum("change").alias("mentions")).select(
                    F.col("w.start").alias("window_start"), "language", "tag", "mentions")
                write_batch(out, root, GATED_COUNTS_OUT, batch_id)
            else:
                out = changes.select(F.col("seq").alias("post_seq"), "language", "tag", "change")
                write_batch(out, root, GATED_OUT, batch_id)
        finally:
            if entries is not None:
                entries.unpersist()
            rows.unpersist()
    run_batches(stream, handle, f"{root}/{CHECKPOINT}", trigger)


def read_gated_tags(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([T.StructField("post_seq", T.LongType()),
                           T.StructField("language", T.StringType()),
                           T.StructField("tag", T.StringType()),
                           T.StructField("change", T.LongType())])
    totals = read_batches(spark, root, GATED_OUT, schema).groupBy("post_seq", "language", "tag").agg(
        F.sum("change").alias("n")).where("n > 0")
    return (totals.withColumn("copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("n"))))
            .select("post_seq", "language", "tag"))


def read_gated_tag_counts(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([T.StructField("window_start", T.TimestampType()),
                           T.StructField("language", T.StringType()),
                           T.StructField("tag", T.StringType()),
                           T.StructField("mentions", T.LongType())])
    parts = read_batches(spark, root, GATED_COUNTS_OUT, schema).drop(BATCH_ID)
    return (parts.groupBy("window_start", "language", "tag").agg(F.sum("mentions").alias("mentions"))
            .where("mentions > 0"))


# --- native stateful operators ------------------------------------------------------------

def distinct_messages(stream: DataFrame, output: str, checkpoint: str,
                      trigger: dict | None = None, delay: str | None = None) -> None:
    """Drop redelivered copies: the seen seq values live in the state store,
    across batches and restarts.  The file sink is exactly-once.

    Without ``delay`` every seq ever seen is remembered.  With it, a seq is
    remembered until the watermark (latest ts minus ``delay``) passes its ts,
    which bounds the state; a copy redelivered later than that is kept."""
    deduped = (stream.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["seq"])
               if delay else stream.dropDuplicates(["seq"]))
    q = (deduped.writeStream.format("parquet")
         .option("path", output).option("checkpointLocation", checkpoint)
         .outputMode("append").trigger(**(trigger or {"availableNow": True})).start())
    q.awaitTermination()


LATE_COUNTS_OUT = "late_counts"
NEWEST_OUT = "newest_post"


def posts_per_language_with_lateness(stream: DataFrame, root: str, delay: str = "10 minutes",
                                     size: str = "1 minute", trigger: dict | None = None) -> None:
    """Per-language window counts without posts that arrive more than ``delay``
    behind the newest post before them.

    Spark's own watermark moves only between batches, so one large batch would
    drop nothing.  Here every post is compared with the posts delivered before it,
    by seq within the batch and by each earlier batch's newest ts, so the counts do
    not depend on how a replay is cut into batches."""
    spark = stream.sparkSession

    def handle(batch: DataFrame, batch_id: int) -> None:
        langs = po.post_languages(spread(batch)).persist()
        try:
            newest = read_batches(spark, root, NEWEST_OUT, T.StructType([T.StructField("ts", T.TimestampType())]))
            seen = newest.where(F.col(BATCH_ID) < batch_id).select(F.max("ts")).scalar()
            write_batch(ps.count_on_time(langs, delay, size, seen), root, LATE_COUNTS_OUT, batch_id)
            write_batch(langs.agg(F.max("ts").alias("ts")), root, NEWEST_OUT, batch_id)
        finally:
            langs.unpersist()
    run_batches(stream, handle, f"{root}/{CHECKPOINT}", trigger)


def read_late_counts(spark: SparkSession, root: str) -> DataFrame:
    schema = T.StructType([T.StructField("language", T.StringType()),
                           T.StructField("post_count", T.LongType()),
                           T.StructField("window_end", T.TimestampType())])
    parts = read_batches(spark, root, LATE_COUNTS_OUT, schema)
    return parts.groupBy("language", "window_end").agg(F.sum("post_count").alias("post_count")).select(schema.names)


# Live gate: one boolean per language in the state store.
_LIVE_OUT = T.StructType([T.StructField("post_seq", T.LongType()),
                          T.StructField("language", T.StringType()),
                          T.StructField("tag", T.StringType())])
_LIVE_STATE = T.StructType([T.StructField("enabled", T.BooleanType())])


def _live_gate(key, chunks, state: GroupState):
    """Replays one key's rows of a micro-batch in (ts, kind, seq, pos)
    order: a control sets the switch, a post passes while it is on.  The switch
    is forward-filled with pandas rather than looped over row by row."""
    on = bool(state.get[0]) if state.exists else False
    frame = pd.concat(list(chunks), ignore_index=True)
    if frame.empty:
        return
    frame = frame.sort_values(["ts", "kind", "seq", "pos"], kind="mergesort")
    switch = frame["enabled"].where(frame["kind"] == 0).astype("object")
    switch = switch.ffill().fillna(on).astype(bool)
    controls = frame[frame["kind"] == 0]
    if not controls.empty:
        on = bool(controls["enabled"].iloc[-1])
    state.update((on,))
    posts = frame[(frame["kind"] == 1) & switch]
    if posts.empty:
        return
    out = posts[["seq", "language", "tags"]].explode("tags").dropna(subset=["tags"])
    yield pd.DataFrame({"post_seq": out["seq"].astype("int64"),
                        "language": out["language"], "tag": out["tags"]})


def live_gated_tags(posts: DataFrame, controls: DataFrame, output: str, checkpoint: str,
                    time_col: str | None = None, trigger: dict | None = None, parts: int = 64) -> None:
    """The gate as a two-input keyed state machine, timed by arrival.

    Each language's posts are dealt over ``parts`` keys, and its switches go to all of them,
    so most posts being in one language does not put them in one task.  ``parts`` is fixed
    for the life of a checkpoint.

    Rows are stamped with the processing clock unless ``time_col`` names a
    column to use instead.  Text and untagged posts are dropped before the
    shuffle, and tags are exploded after the gate."""
    stamp = F.col(time_col) if time_col else F.current_timestamp()
    p = (po.post_tags(posts).where(F.size("tags") > 0)
         .select("seq", stamp.alias("ts"), "language",
                 F.pmod(F.xxhash64("seq"), F.lit(parts)).cast("int").alias("part"), "tags",
                 F.lit(1).alias("kind"), F.lit(0).alias("pos"),
                 F.lit(None).cast("boolean").alias("enabled")))
    c = (ct.switch_entries(controls)
         .select("seq", stamp.alias("ts"), "language",
                 F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part"),
                 F.lit(None).cast("array<string>").alias("tags"),
                 F.lit(0).alias("kind"), "pos", "enabled"))
    gated = p.unionByName(c).groupBy("language", "part").applyInPandasWithState(
        _live_gate, _LIVE_OUT, _LIVE_STATE, "append", GroupStateTimeout.NoTimeout)
    q = (gated.writeStream.format("parquet").option("path", output)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(**(trigger or {"availableNow": True})).start())
    q.awaitTermination()



# --- chained windows with native state -------------------------------------------------------

def top_tag_per_window_watermarked(stream: DataFrame, output: str, checkpoint: str,
                                   delay: str = "10 minutes", size: str = "1 minute",
                                   trigger: dict | None = None) -> None:
    """The top tag per window as two chained stateful aggregations in append
    mode: mentions per (window, tag), then the best tag per window of those
    windows.  Each window is written once, when the watermark passes its end;
    rows behind the watermark are dropped.  This is the stream form that keeps
    only open windows in state."""
    occ = (po.tag_occurrences(po.post_tags(stream, keep=["ts"]), keep=["ts"])
           .select("ts", "tag").withWatermark("ts", delay))
    mentions = occ.groupBy(F.window("ts", size).alias("w"), "tag").agg(
        F.count(F.lit(1)).alias("mentions"))
    best = mentions.groupBy(F.window(F.col("w"), size).alias("w2")).agg(
        F.min(F.struct((-F.col("mentions")).alias("neg"), F.col("tag").alias("v"))).alias("b"))
    out = best.select(F.col("w2.start").alias("window_start"), F.col("b.v").alias("tag"),
                      (-F.col("b.neg")).alias("mentions"))
    q = (out.writeStream.format("parquet").option("path", output)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(**(trigger or {"availableNow": True})).start())
    q.awaitTermination()
