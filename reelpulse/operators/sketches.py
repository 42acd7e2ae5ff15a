"""Mergeable sketches: distinct counts, heavy hitters and quantiles.

Each sketch is computed per group or per partition, shipped in bounded size,
and merged, so the work is spread over tasks and a stream can keep one small
partial per micro-batch.

* Distinct counts use Spark's HyperLogLog sketches (``hll_sketch_agg``,
  ``hll_union_agg``).  With lgConfigK = 12 the relative standard error is
  about 1.6%; small sets are held exactly.
* Heavy hitters use Spark's frequent-items sketches (``approx_top_k_accumulate``).
* Quantiles of a low-cardinality value (ratings are half steps) are read
  exactly off a per-group histogram of (value, count) pairs.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HLL_LG_K = 12


def distinct_sketch(col: str | Column, lg_k: int = HLL_LG_K) -> Column:
    return F.hll_sketch_agg(col, lg_k)


def merged_estimate(sketch: str | Column) -> Column:
    """Aggregate: union of sketches, then its distinct-count estimate."""
    return F.hll_sketch_estimate(F.hll_union_agg(sketch)).cast("double")


def frequent_sketch(col: str | Column, items: int) -> Column:
    """Aggregate: summary of the most frequent values, in room for ``items`` of them."""
    return F.call_function("approx_top_k_accumulate", F.col(col) if isinstance(col, str) else col, F.lit(items))


def frequent_items(sketch: str, k: int) -> Column:
    """The ``k`` most frequent values of a summary, as an array of (item, count)."""
    return F.call_function("approx_top_k_estimate", F.col(sketch), F.lit(k))


def items_for(error: float) -> int:
    """Room that a summary needs to be off by at most ``error`` of all rows: it may err by 3.5
    rows in as many as it has places, of which it fills three quarters."""
    return math.ceil(3.5 / error)


# --- quantiles from a histogram -------------------------------------------------------------

def histogram_quantiles(hist: DataFrame, group: str, value: str, weight: str,
                        probs: dict[str, float]) -> DataFrame:
    """Per group: n and, for each name -> p, the value at rank ceil(p * n) of the
    group's sorted values, read off (group, value, weight) rows."""
    running = Window.partitionBy(group).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(group)
    cum = (hist.withColumn("cum", F.sum(weight).over(running))
           .withColumn("n", F.sum(weight).over(whole)))
    aggs = [F.first("n").alias("n")]
    for name, p in probs.items():
        rank = F.greatest(F.ceil(F.col("n") * F.lit(p)), F.lit(1))
        aggs.append(F.min(F.when(F.col("cum") >= rank, F.col(value))).alias(name))
    return cum.groupBy(group).agg(*aggs)
