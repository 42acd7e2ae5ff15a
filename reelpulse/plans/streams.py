"""Stream jobs run over a tables folder.

Each ``run_*`` replays the input tables as streams into a fresh folder under
the session's checkpoint root, runs until the input is consumed, and returns
the job's result table read back from that folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelpulse.session import scratch_path
from reelpulse.sources import tables
from reelpulse.streaming import jobs as sj
from reelpulse.streaming import live
from reelpulse.streaming import totals as tt
from reelpulse.streaming.sources import table_stream


def _posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, tables_dir, tables.POSTS)


def _controls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return table_stream(spark, tables_dir, tables.CONTROLS)


def _totals(spark: SparkSession, tables_dir: str, job: tt.Totals, table: str = tables.POSTS) -> DataFrame:
    root = scratch_path(spark, job.name)
    tt.run_totals(table_stream(spark, tables_dir, table, schema=job.source_schema), root, job)
    return tt.read_totals(spark, root, job)


def run_posts_per_language(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _totals(spark, tables_dir, tt.POSTS_PER_LANGUAGE)


def run_posts_per_language_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _totals(spark, tables_dir, tt.POSTS_PER_LANGUAGE_TOTAL)


def run_tag_mentions_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _totals(spark, tables_dir, tt.TAG_MENTIONS_PER_WINDOW)


def run_top_tag_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _totals(spark, tables_dir, tt.TOP_TAG_PER_WINDOW)


def run_top_tags_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _totals(spark, tables_dir, tt.top_tags_per_window(3))


def run_tag_mentions_per_language_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _totals(spark, tables_dir, tt.TAG_MENTIONS_PER_LANGUAGE_WINDOW)


def run_distinct_tags_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _totals(spark, tables_dir, tt.DISTINCT_TAGS_PER_WINDOW)


def run_language_switch_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _totals(spark, tables_dir, tt.LANGUAGE_SWITCH_STATE, tables.CONTROLS)


def run_merge_latest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _totals(spark, tables_dir, tt.LATEST_RATINGS, tables.RATINGS)


def run_ingest_posts_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "ingest_posts")
    sj.ingest_posts(_posts(spark, tables_dir), root)
    return sj.read_posts(spark, root)


def run_posts_in_language(spark: SparkSession, tables_dir: str, language: str = "en") -> DataFrame:
    root = scratch_path(spark, "posts_in_language")
    sj.ingest_posts(_posts(spark, tables_dir), root, language=language)
    return sj.read_posts(spark, root).select("seq", "language", "text", "tags")


def run_ingest_control_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "ingest_controls")
    sj.ingest_controls(_controls(spark, tables_dir), root)
    return sj.read_entries(spark, root)


def run_gated_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "gated_tags")
    stream = sj.tagged_union(_posts(spark, tables_dir), _controls(spark, tables_dir))
    sj.gate_stream(stream, root)
    return sj.read_gated_tags(spark, root)


def run_gated_tag_counts_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "gated_tag_counts")
    stream = sj.tagged_union(_posts(spark, tables_dir), _controls(spark, tables_dir))
    sj.gate_stream(stream, root, counts_per_window=True)
    return sj.read_gated_tag_counts(spark, root)


def run_distinct_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "distinct_posts")
    sj.distinct_messages(_posts(spark, tables_dir), f"{root}/out", f"{root}/{sj.CHECKPOINT}")
    return spark.read.parquet(f"{root}/out").select("seq", "ts", "value")


def run_posts_per_language_with_lateness(spark: SparkSession, tables_dir: str, delay: str = "10 minutes") -> DataFrame:
    root = scratch_path(spark, "late_counts")
    sj.posts_per_language_with_lateness(_posts(spark, tables_dir), root, delay=delay)
    return sj.read_late_counts(spark, root)


def run_live_gated_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = scratch_path(spark, "live_gated_tags")
    sj.live_gated_tags(_posts(spark, tables_dir), _controls(spark, tables_dir),
                       f"{root}/out", f"{root}/{sj.CHECKPOINT}")
    return spark.read.parquet(f"{root}/out").select("post_seq", "language", "tag")


def run_current_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _totals(spark, tables_dir, tt.CURRENT_POSTS)


def run_live_window_report(spark: SparkSession, tables_dir: str, size: int = 5) -> DataFrame:
    """A replay arrives within seconds, so its windows are shorter than the job's usual minute."""
    root = scratch_path(spark, "live_window_report")
    query = live.report_windows(_posts(spark, tables_dir), root, size=f"{size} seconds")
    live.stop_when_reported(query, size)
    return live.read_reports(spark, root)


def run_approx_distinct_tags_per_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _totals(spark, tables_dir, tt.APPROX_DISTINCT_TAGS_PER_WINDOW)


def run_approx_heavy_hitter_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _totals(spark, tables_dir, tt.heavy_hitter_tags())
