"""Document quality: rule counts and a hashed n-gram log-likelihood ratio.

Two multinomials over hashed one- and two-word grams are counted: one over all
documents, one over documents that people marked as good.  A document's score is
the mean log ratio of the two over its grams, so that length does not matter;
text written like the trusted documents scores above text that is only common in
the crawl.  Every document with a score under one fixed threshold is dropped.

Everything is built from Spark's own functions.  A document's word hashes are
computed once and combined pairwise into longer grams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.tables import WORD, documents
from reelpulse.sources.tables import read_table

WINDOW = 5          # words in a window that counts as repeated wording
MIN_WORDS = 10
MAX_REPEATED_PERCENT = 20


def _with_next(grams: Column, following: Column, step: int) -> Column:
    """Hash of every gram with the one that starts ``step`` places later."""
    n = F.greatest(F.size(following) - step, F.lit(0))
    return F.zip_with(F.slice(grams, 1, n), F.slice(following, step + 1, n), lambda a, b: F.xxhash64(a, b))


def word_grams(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """doc_id, text, and hash arrays of all words (``ones``) and word pairs (``twos``)."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    words = F.regexp_extract_all(text, F.lit(WORD), F.lit(0))
    return (docs.select(F.col(id_col).alias("doc_id"), text.alias("text"),
                        F.transform(words, lambda w: F.xxhash64(w)).alias("ones"))
            .withColumn("twos", _with_next(F.col("ones"), F.col("ones"), 1)))


def _gram_counts(grams: DataFrame, buckets: int) -> DataFrame:
    return (grams.select(F.explode(F.concat("ones", "twos")).alias("h"))
            .groupBy(F.pmod("h", F.lit(buckets)).cast("int").alias("bucket"))
            .agg(F.count(F.lit(1)).alias("n")))


def ratio_model(raw: DataFrame, target: DataFrame, buckets: int = 16384) -> DataFrame:
    """One row with ``ratios``: per bucket, the log of its share among the target's
    grams over its share among the raw corpus's grams.

    The target is smoothed toward the raw corpus with one count per bucket, so
    without any target document every ratio is 0."""
    both = (raw.sparkSession.range(buckets).select(F.col("id").cast("int").alias("bucket"))
            .join(_gram_counts(raw, buckets).withColumnRenamed("n", "raw"), "bucket", "left")
            .join(_gram_counts(target, buckets).withColumnRenamed("n", "target"), "bucket", "left")
            .na.fill(0, ["raw", "target"]))
    rows = both.agg(F.sum("raw").alias("all_raw"), F.sum("target").alias("all_target"),
                    F.sort_array(F.collect_list(F.struct("bucket", "raw", "target"))).alias("b"))
    size = F.lit(float(buckets))

    def ratio(b: Column) -> Column:
        raw_share = (b["raw"] + 1) / (F.col("all_raw") + size)
        return F.log((b["target"] + size * raw_share) / (F.col("all_target") + size) / raw_share)

    return rows.select(F.transform("b", ratio).alias("ratios"))


def _with_repeated_words(grams: DataFrame) -> DataFrame:
    """Adds ``n_repeat_words``: words covered by windows that occur twice or more.

    Every step is a column of its own, as Spark would repeat the work of an
    expression that is used more than once."""
    def following(column: str) -> Column:
        return F.slice(column, 2, F.greatest(F.size(column), F.lit(1)))

    fours = _with_next(F.col("twos"), F.col("twos"), 2)
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeats = F.size(F.array_distinct("windows")) < F.size("windows")
    twins = F.zip_with("placed", following("placed"),
                       lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
                       .otherwise(F.array().cast("array<int>")))
    new_words = F.zip_with("starts", following("starts"),
                           lambda a, b: F.least(F.lit(WINDOW), F.coalesce(b - a, F.lit(WINDOW))))
    return (grams.withColumn("windows", _with_next(fours, F.col("ones"), WINDOW - 1))
            .withColumn("placed", F.when(repeats, placed))
            .withColumn("starts", F.sort_array(F.array_distinct(F.flatten(twins))))
            .withColumn("n_repeat_words", F.coalesce(
                F.aggregate(new_words, F.lit(0), lambda total, n: total + n), F.lit(0)).cast("long"))
            .drop("windows", "placed", "starts"))


def score_quality(docs: DataFrame, trusted: DataFrame, threshold: float = -0.05,
                  target_docs: int = 10_000, buckets: int = 16384, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, the rule counts, base_failed, the ratio
    ``score`` and ``kept``.

    ``trusted`` holds ids of good documents; the target multinomial is fitted on
    at most ``target_docs`` of them, picked by hash.  Null texts count as empty;
    a text without words has score 0 and fails the rules."""
    grams = word_grams(docs, id_col, text_col)
    sample = (trusted.select(F.col(id_col).alias("doc_id")).where("doc_id is not null").distinct()
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(target_docs))
    target = word_grams(docs.join(F.broadcast(sample.withColumnRenamed("doc_id", id_col)),
                                  id_col, "left_semi"), id_col, text_col)
    model = ratio_model(grams, target, buckets)

    text = F.col("text")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    total = F.aggregate(F.concat("ones", "twos"), F.lit(0.0), lambda acc, h: acc + F.get(
        F.col("ratios"), F.pmod(h, F.lit(buckets)).cast("int")))
    n_words = F.size("ones").cast("long")
    counted = (_with_repeated_words(grams).withColumn("ratios", model.scalar())
               .select("doc_id", n_words.alias("n_words"),
                       F.length(F.regexp_replace(text, r"[\x20\x09-\x0D]+", "")).cast("long")
                       .alias("word_chars"),
                       F.length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long")
                       .alias("n_symbols"),
                       (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")
                       .alias("n_dup_lines"),
                       "n_repeat_words",
                       (total / F.greatest(F.size("ones") + F.size("twos"), F.lit(1)))
                       .alias("score")))
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    return (counted.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("score") >= threshold)))


def run_document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rule counts, score and verdict for every document; people's quality labels
    name the trusted ones."""
    labels = read_table(spark, tables_dir, "labels")
    scored = score_quality(documents(spark, tables_dir), labels.where("quality = 1"))
    return scored.select(*[c for c in scored.columns if c != "score"], "score")
