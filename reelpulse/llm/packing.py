"""Packing documents into batches of equal padded length.

Texts longer than the context are cut into pieces that fill it.  Pieces are
padded to the length of their bucket; the bucket boundaries are chosen by dynamic
programming over the lengths of all pieces, so that no other boundaries need
less padding.  Inside a bucket, pieces are put into batches of a fixed token
budget.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse.llm.mixing import word_count
from reelpulse.llm.tables import documents, save


def boundaries(histogram: dict[int, int], buckets: int) -> list[int]:
    """Longest length of each bucket, ascending, with the least total padding."""
    lengths = np.array(sorted(histogram), np.int64)
    if not len(lengths):
        return []
    below = np.concatenate([[0], np.cumsum([histogram[n] for n in lengths.tolist()])]).astype(float)
    # best[j]: least padded size of the j shortest lengths; real tokens are fixed,
    # so the least padded size has the least padding.
    best, choices = np.full(len(lengths) + 1, np.inf), []
    best[0] = 0
    for _ in range(min(buckets, len(lengths))):
        longer, choice = np.full(len(best), np.inf), np.zeros(len(best), np.int64)
        for j in range(1, len(best)):
            padded = best[:j] + lengths[j - 1] * (below[j] - below[:j])
            choice[j] = padded.argmin()
            longer[j] = padded[choice[j]]
        choices.append(choice)
        best = longer
    found, j = [], len(lengths)
    for choice in reversed(choices):
        found.append(int(lengths[j - 1]))
        j = choice[j]
    return found[::-1]


def pack(docs: DataFrame, context: int = 2048, batch_tokens: int = 65_536, buckets: int = 16,
         part_rows: int = 100_000, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per piece: doc_id, piece, first_word, n_tokens, padded_length, batch
    and slot; (padded_length, batch) names a batch.

    Tokens are words.  A text without words has one row with 0 tokens and no
    batch.  Only the last batch of a bucket can have free slots.  The histogram
    has at most ``context`` entries, whatever the size of the corpus.  Pieces of a
    bucket are numbered in parts of about ``part_rows``, not in one task."""
    size = word_count(F.col(text_col))
    pieces = F.sequence(F.lit(0), F.greatest((F.ceil(size / context) - 1).cast("int"), F.lit(0)))
    cut = save(docs.select(F.col(id_col).alias("doc_id"), size.alias("size"),
                           F.explode(pieces).alias("piece"))
               .withColumn("first_word", F.col("piece").cast("long") * context)
               .withColumn("n_tokens", F.least(F.col("size") - F.col("first_word"), F.lit(context))
                           .cast("int")).drop("size"), "pieces")
    histogram = dict(cut.where("n_tokens > 0").groupBy("n_tokens").count().collect())
    bounds = F.array(*[F.lit(b) for b in boundaries(histogram, buckets)]).cast("array<int>")
    parts = -(-sum(histogram.values()) // part_rows) or 1
    placed = (cut.withColumn("padded_length", F.when(F.col("n_tokens") > 0, F.array_min(
        F.filter(bounds, lambda b: b >= F.col("n_tokens")))))
        .withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(parts))))
    key = ["padded_length", "part"]
    earlier = Window.partitionBy("padded_length").orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = placed.where("n_tokens > 0").groupBy(*key).count().withColumn(
        "offset", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    within = Window.partitionBy(*key).orderBy("doc_id", "piece", "n_tokens")
    place = F.col("offset") + F.row_number().over(within) - 1
    slots = F.floor(F.lit(max(batch_tokens, context)) / F.col("padded_length"))
    return (placed.join(offsets, key, "left").withColumn("place", place)
            .select("doc_id", "piece", "first_word", "n_tokens", "padded_length",
                    F.floor(F.col("place") / slots).alias("batch"),
                    F.pmod("place", slots).cast("int").alias("slot")))


def run_pack_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batches over all documents."""
    return pack(documents(spark, tables_dir))
