"""Previous and next rows within a key, in a total order, without putting a
whole key into one task.

A window partitioned by the key alone sends every row of a hot key to one
task.  Here rows are first placed in (key, time bucket) partitions, where
``lag``/``lead`` run in parallel.  The first and last row of each bucket are
then linked to the neighbouring non-empty buckets through a small table with
one row per (key, bucket), and joined back on (key, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: str, bucket_seconds: int) -> F.Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(bucket_seconds * 1_000_000)).cast("long")


def neighbours(df: DataFrame, key: str, order: Sequence[str], ts: str,
               cols: Sequence[str], bucket_seconds: int = 86400) -> DataFrame:
    """Adds struct columns ``prev`` and ``next`` holding ``order`` + ``cols`` of
    the previous and next row of the same key (null at either end)."""
    fields = list(dict.fromkeys([*order, *cols]))
    row = F.struct(*[F.col(c) for c in fields])
    b = "_bucket"
    with_b = df.withColumn(b, time_bucket(ts, bucket_seconds)).withColumn("_row", row)
    w = Window.partitionBy(key, b).orderBy(*order)
    local = (with_b.withColumn("_prev", F.lag("_row").over(w))
             .withColumn("_next", F.lead("_row").over(w)))
    # Bucket ends come from the windowed rows, so both uses of them share one
    # shuffle of the input and the input is read once.
    ends = (local.where(F.col("_prev").isNull() | F.col("_next").isNull())
            .groupBy(key, b).agg(F.min("_row").alias("_first"), F.max("_row").alias("_last")))
    wb = Window.partitionBy(key).orderBy(b)
    links = ends.select(key, b,
                        F.lag("_last").over(wb).alias("_prev_bucket_last"),
                        F.lead("_first").over(wb).alias("_next_bucket_first"))
    joined = local.join(links, [key, b], "left")
    return joined.select(
        *df.columns,
        F.coalesce("_prev", "_prev_bucket_last").alias("prev"),
        F.coalesce("_next", "_next_bucket_first").alias("next"),
    )
