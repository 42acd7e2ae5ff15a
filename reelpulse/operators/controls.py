"""Control lines to switch entries, invalid entries and per-language switch
history, state and on-intervals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelpulse.functions import controls as ctl
from reelpulse.functions.text import split_pieces
from reelpulse.operators.sequence import neighbours

ENTRY_ORDER = ["ts", "seq", "pos"]


def pieces(lines: DataFrame) -> DataFrame:
    """One row per comma-separated piece: seq, ts, pos (0-based), piece."""
    return lines.select("seq", "ts", F.posexplode(split_pieces("value", ",")).alias("pos", "piece"))


def parse_controls(lines: DataFrame) -> DataFrame:
    p = F.col("piece")
    return pieces(lines).select(
        "seq", "ts", "pos", "piece", ctl.code(p).alias("language"),
        ctl.enabled(p).alias("enabled"), ctl.is_valid(p).alias("valid"))


def switch_entries(lines: DataFrame) -> DataFrame:
    """Valid entries only: seq, ts, pos, language, enabled."""
    parsed = parse_controls(lines)
    return parsed.where("valid").select("seq", "ts", "pos", "language", "enabled")


def invalid_entries(lines: DataFrame) -> DataFrame:
    p = F.col("piece")
    return (pieces(lines).withColumn("reason", ctl.invalid_reason(p))
            .where(F.col("reason").isNotNull())
            .select("seq", "ts", "pos", "piece", "reason"))


def switch_state(entries: DataFrame) -> DataFrame:
    """Latest entry per language (ordered by ts, seq, pos).  A plain aggregate,
    so a language with most of the entries is reduced map-side."""
    latest = entries.groupBy("language").agg(
        F.max(F.struct(*ENTRY_ORDER, "enabled")).alias("e"))
    return latest.select("language", F.col("e.enabled").alias("enabled"),
                         F.col("e.seq").alias("set_seq"), F.col("e.ts").alias("set_ts"))


def switch_history(entries: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Entries whose value differs from the language's value just before
    (off before the first entry)."""
    n = neighbours(entries, "language", ENTRY_ORDER, "ts", ["enabled"], bucket_seconds)
    prev = F.coalesce(F.col("prev.enabled"), F.lit(False))
    return (n.where(F.col("enabled") != prev)
            .select("language", "seq", "pos", "ts", "enabled"))


def on_intervals(entries: DataFrame, bucket_seconds: int = 86400) -> DataFrame:
    """Maximal runs during which a language is on: [on_from, on_until)."""
    changes = switch_history(entries, bucket_seconds)
    n = neighbours(changes, "language", ENTRY_ORDER, "ts", ["enabled"], bucket_seconds)
    return (n.where("enabled")
            .select("language", F.col("ts").alias("on_from"), F.col("next.ts").alias("on_until")))
