"""From raw documents to training batches.

Each stage takes what the stage before it kept.  All but the last return the
columns of the documents table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm import language, lines, mixing, packing, simhash
from reelpulse.llm.tables import documents, save


def keep_known_languages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    verdicts = language.identify(docs, F.col("lang"), F.col("source"))
    rejected = verdicts.where(~F.col("kept")).select("row_key")
    return docs.join(rejected, F.xxhash64("doc_id", "text") == rejected["row_key"], "left_anti")


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Cut lines that an earlier line repeats; documents with nothing left go."""
    cut = lines.dedup_lines(docs)
    emptied = (F.col("n_removed_lines") > 0) & ~F.col("text").rlike(r"[^\x20\x09-\x0D]")
    n_chars = F.when(F.col("n_removed_lines") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))
    return cut.where(~F.coalesce(emptied, F.lit(False))).withColumn("n_chars", n_chars).select(docs.columns)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of near-duplicate documents, keep the one with the smallest id, once if its row is
    repeated.  Documents without an id are compared with each other only, by their whole text."""
    groups = simhash.near_duplicate_groups(docs)
    copies = groups.where("doc_id <> component_id").select("doc_id").distinct()
    row = F.struct(*docs.columns).alias("row")
    same = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).alias("same")
    kept = docs.join(copies, "doc_id", "left_anti").select("doc_id", same, row)
    return kept.dropDuplicates(["doc_id", "same"]).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    taken = mixing.mix(docs).where("copies > 0").groupBy("doc_id").agg(F.max("copies").cast("int").alias("copies"))
    joined = docs.join(taken, docs["doc_id"].eqNullSafe(taken["doc_id"]))
    row = F.struct(*[docs[c] for c in docs.columns])
    return joined.select(F.explode(F.array_repeat(row, taken["copies"])).alias("row")).select("row.*")


def pack_batches(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Put the mixed documents into batches with little padding."""
    return packing.pack(docs)


STAGES = [
    ("language", keep_known_languages),
    ("lines", drop_repeated_lines),
    ("near_duplicates", keep_one_of_each_group),
    ("mix", mix_sources),
    ("pack", pack_batches),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is written and
    read back before the next stage."""
    docs = documents(spark, tables_dir)
    for name, stage in STAGES:
        docs = save(stage(spark, docs, tables_dir), f"stage-{name}")
    return docs
