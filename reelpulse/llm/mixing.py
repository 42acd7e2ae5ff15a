"""Mixing sources to target weights by weighted sampling without replacement.

Each source gets a word budget.  Whole passes over the source (epochs) fill as
much of it as they can; the rest is drawn by Efraimidis and Spirakis's method:
every document gets an exponential random key divided by its quality weight, and
documents are taken in order of their keys until the budget is reached.

Sorting a large source needs no single task: keys are cut into slices, the
slices' word counts are summed first, and only documents of one slice are
ordered together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse.llm.tables import WORD, documents, save

SHARE_OF_ALL = 1.5           # words in the mix, as a share of the words in all sources
MAX_EPOCHS = 2.0
CYCLE = (5.0, 2.0, 1.0)      # weights of sources in order of name, repeating
SYMBOLS = r"[^#*$%&|<>{}]+"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def quality_weight(text: Column) -> Column:
    """Between 0 and 1, falling with the share of symbol characters."""
    symbols = F.length(F.regexp_replace(text, SYMBOLS, ""))
    share = symbols / F.greatest(F.length(text), F.lit(1))
    return F.coalesce(1 / (1 + 20 * share), F.lit(1.0))


def cyclic_weights(sources: DataFrame, cycle: tuple[float, ...] = CYCLE) -> DataFrame:
    """Adds ``weight``: the cycle's values in order of source name, null last."""
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    return sources.withColumn("weight", F.get(
        F.array(*[F.lit(w) for w in cycle]), F.pmod(place, F.lit(len(cycle)))))


def targets(sources: DataFrame, share: float = SHARE_OF_ALL,
            max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target`` to (source, source_size, weight) rows.

    Targets follow the weights, but stop at ``max_epochs`` times the source's
    size; what is cut off is shared out again by weight.  That fixes one level
    for all open sources: sorted by the level at which each is full, the level is
    right for the first source that it does not fill.  The windows run over one
    small row per source."""
    most = F.col("source_size") * F.lit(float(max_epochs))
    full_at = F.when(F.col("weight") > 0, most / F.col("weight")).otherwise(F.lit(float("inf")))
    order = Window.orderBy("full_at", F.col("source").asc_nulls_first())
    before, after = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(
        0, Window.unboundedFollowing)
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    left = F.sum("source_size").over(everything) * F.lit(share) - F.coalesce(
        F.sum("most").over(before), F.lit(0.0))
    levels = (sources.withColumn("most", most).withColumn("full_at", full_at)
              .withColumn("level", left / F.nullif(F.sum("weight").over(after), F.lit(0.0))))
    level = F.max(F.when(F.col("level") <= F.col("full_at"), F.col("level"))).over(everything)
    return (levels.withColumn("final", level)
            .withColumn("target", F.least("most", F.coalesce(
                F.col("final") * F.col("weight"), F.col("most"))))
            .drop("most", "full_at", "level", "final"))


def mix(docs: DataFrame, with_weights=cyclic_weights, share: float = SHARE_OF_ALL,
        max_epochs: float = MAX_EPOCHS, seed: int = 17, slices: int = 4096,
        id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """One row per input row: doc_id, source, size, source_size, target, copies
    and taken (copies times size).

    ``with_weights`` adds ``weight`` to one row per source.  Null texts have size
    0; a null source is a source of its own.  The same documents and seed give
    the same mix; equal rows share a key and follow each other.  A document is
    drawn if the budget reaches its middle, so a source misses its target by half
    a document at most."""
    uniform = (F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = save(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        word_count(F.col(text_col)).alias("size"),
        (-F.log(uniform) / quality_weight(F.col(text_col))).alias("key")), "sizes")
    # Keys are spread like exponential draws, so equal steps of exp(-key) hold
    # about equally many documents.
    sized = sized.withColumn("slice", F.floor((1 - F.exp(-F.col("key"))) * slices).cast("int"))
    per_slice = sized.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_slice.withColumn("offset", F.coalesce(F.sum("slice_size").over(earlier), F.lit(0)))
    goals = targets(with_weights(per_slice.groupBy("source").agg(
        F.sum("slice_size").alias("source_size"))), share, max_epochs)
    plan = offsets.join(goals, offsets["source"].eqNullSafe(goals["source"])).select(
        offsets["source"], "slice", "offset", "source_size", "target")
    own = Window.partitionBy("source", "slice").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    placed = sized.withColumn("upto", F.sum("size").over(own))
    joined = placed.join(plan, placed["source"].eqNullSafe(plan["source"])
                         & (placed["slice"] == plan["slice"])).select(
        "doc_id", placed["source"], "size", "source_size", "target", "offset", "upto")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))
                    ).otherwise(F.lit(0))
    drawn = (F.col("offset") + F.col("upto") - F.col("size") / 2
             < F.col("target") - epochs * F.col("source_size"))
    copies = (epochs + drawn.cast("int")).cast("long")
    return (joined.withColumn("copies", copies).drop("offset", "upto")
            .withColumn("taken", F.col("copies") * F.col("size")))


def run_mix_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mix all documents' sources with weights 5, 2 and 1 in turn."""
    return mix(documents(spark, tables_dir)).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")
