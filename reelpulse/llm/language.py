"""Language identification that weighs all evidence by Bayes' rule.

Four kinds of evidence about a document are combined:

* its text, by how likely each language makes its character triples;
* the language it declares, by how often documents of each language declare it;
* its host, by the languages of the host's other documents;
* its address suffix, which stands in for hosts with few documents.

A text may also be in none of the learned languages, or in no language at all.
That hypothesis competes with the languages: its character model is broad, with
half its weight on the corpus's characters in any order and half on any bytes.
Texts in every language hold some names, numbers and keys, so each language's model
takes a part of its triples from the broad one.

Host counts are smoothed toward their suffix and suffix counts toward the whole
corpus, so a host with one document says little and a large one says much.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.tables import documents, join_found, map_rows, save
from reelpulse.sources.tables import read_table

BUCKETS = 8192
_FACTORS = 31_337, 7_919, 101  # of a triple's characters in its bucket


def language_code(declared: Column) -> Column:
    """Primary part of a language tag (``en-GB`` is ``en``); null if it is no tag."""
    return F.nullif(F.regexp_extract(F.lower(F.trim(declared)), r"^([a-z]{2,3})(?:[-_].*)?$", 1), F.lit(""))


def address_suffix(host: Column) -> Column:
    return F.nullif(F.regexp_extract(F.lower(host), r"\.([a-z]+)$", 1), F.lit(""))


def triples(text: bytes | None) -> np.ndarray:
    """Counts of hashed character triples."""
    codes = np.frombuffer((text or b"").lower(), np.uint8).astype(np.int64)
    first, second, third = _FACTORS
    keys = (codes[:-2] * first + codes[1:-1] * second + codes[2:] * third) % BUCKETS
    return np.bincount(keys, minlength=BUCKETS)


def any_order(characters: np.ndarray) -> np.ndarray:
    """Share of each bucket if characters with these counts follow each other at random.

    A bucket is a sum modulo ``BUCKETS``, so the shares are a circular convolution."""
    spectrum = np.ones(BUCKETS // 2 + 1, complex)
    for factor in _FACTORS:
        places = np.arange(256) * factor % BUCKETS
        spectrum *= np.fft.rfft(np.bincount(places, characters / characters.sum(), BUCKETS))
    return np.maximum(np.fft.irfft(spectrum, BUCKETS), 0)


class TextModel(NamedTuple):
    languages: list[str]
    shares: np.ndarray  # log share of each bucket, by language; the last row is for none of them


def train_text(labelled: DataFrame, min_documents: int = 5, foreign: float = 0.3) -> TextModel:
    """Fit on every row of (language, text) whose language has ``min_documents``.
    ``foreign`` is the part of a text that may be in no language."""
    def rows(read: Iterator[tuple]) -> Iterator[tuple]:
        counts: dict[str, np.ndarray] = {}
        for language, text in read:
            if language not in counts:
                counts[language] = np.zeros(BUCKETS + 257, np.int64)
            counts[language][:BUCKETS] += triples(text)
            counts[language][BUCKETS:-1] += np.bincount(np.frombuffer((text or b"").lower(), np.uint8), minlength=256)
            counts[language][-1] += 1
        for language, found in counts.items():
            for bucket in np.flatnonzero(found).tolist():
                yield language, bucket, int(found[bucket])

    totals: dict[str, np.ndarray] = {}
    counted = map_rows(labelled, rows, "language string, bucket int, n long")
    for language, bucket, n in counted.groupBy("language", "bucket").agg(F.sum("n")).collect():
        totals.setdefault(language, np.zeros(BUCKETS + 257))[bucket] = n
    languages = sorted(k for k, v in totals.items() if v[-1] >= min_documents)
    characters = sum((v[BUCKETS:-1] for v in totals.values()), np.full(256, 1e-3))
    broad = (any_order(characters) + 1 / BUCKETS) / 2
    # Languages with little text stay close to the broad model, which then cannot beat them.
    table = np.array([*[totals[k][:BUCKETS] + broad * BUCKETS / 2 for k in languages], broad])
    shares = table / table.sum(axis=1, keepdims=True)
    return TextModel(languages, np.log((1 - foreign) * shares + foreign * broad))


def _normalised(logs: np.ndarray) -> np.ndarray:
    shares = np.exp(logs - logs.max())
    return shares / shares.sum()


def identify(docs: DataFrame, declared: Column, host: Column, min_probability: float = 0.5,
             text_weight: int = 100, smoothing: float = 10.0, id_col: str = "doc_id",
             text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, row_key, language, probability and kept.

    ``row_key`` is a hash of id and text.  A document is kept if one language has
    ``min_probability``.  If it is likelier in none of the learned languages than in
    the best of them, language is null and probability is that of none.  Texts under three bytes, null ones included, say
    nothing: they get the language of their other evidence, but are not kept.
    A null declaration or host is no evidence.  Triples depend on each other, so a
    text counts for at most ``text_weight`` of them.  If no language is declared
    often enough to learn it, language is null and nothing is kept."""
    rows_in = docs.select(F.xxhash64(id_col, text_col).alias("row_key"), F.col(id_col).cast("long").alias("doc_id"),
                          language_code(declared).alias("declared"), F.lower(host).alias("host"),
                          address_suffix(host).alias("suffix"), F.col(text_col).cast("binary").alias("body"))
    model = train_text(rows_in.where("declared is not null").select("declared", "body"))
    size = len(model.shares)
    if not model.languages:
        return rows_in.select("doc_id", "row_key", F.lit(None).cast("string").alias("language"),
                              F.lit(0.0).alias("probability"), F.lit(False).alias("kept"))

    def read_text(read: Iterator[tuple]) -> Iterator[tuple]:
        for *row, text in read:
            counts = triples(text)
            n = int(counts.sum())
            logs = model.shares @ counts * (min(n, text_weight) / max(n, 1))
            yield *row, n, logs.tolist(), _normalised(logs).tolist()

    scored = save(map_rows(rows_in, read_text, "row_key long, doc_id long, declared string, host string, "
                           "suffix string, n_triples int, logs array<double>, p array<double>"), "text-languages")

    def summed(df: DataFrame, name: str, *keys: str) -> DataFrame:
        return df.groupBy(*keys).agg(F.array(*[F.sum(F.get("p", F.lit(i))) for i in range(size)]).alias(name), F.count(F.lit(1)).alias("n"))

    # A tag has three letters at most, which bounds the rows collected here.
    by_tag = {tag: np.array(p) for tag, p, _ in summed(scored, "all", "declared").collect()}
    overall = sum(by_tag.values(), np.full(size, 1.0))
    tags = {tag: np.log((p + 0.1) / (overall + 0.1 * len(by_tag))) for tag, p in by_tag.items() if tag}
    hosts = summed(scored.where("host is not null"), "host_p", "host")
    suffixes = summed(scored.where("suffix is not null"), "suffix_p", "suffix")

    def fuse(read: Iterator[tuple]) -> Iterator[tuple]:
        for key, doc_id, tag, n, logs, p, host_p, suffix_p in read:
            own = np.array(p)
            prior = overall / overall.sum()
            for others in (suffix_p, host_p):
                if others is not None:  # a document is no evidence for itself
                    seen = np.maximum(np.array(others) - own, 0)
                    prior = (seen + smoothing * prior) / (seen.sum() + smoothing)
            shares = _normalised(np.array(logs) + np.log(prior) + tags.get(tag, 0.0))
            # A text that says nothing cannot speak against every language.
            best = int(shares.argmax() if n else shares[:-1].argmax())
            language = model.languages[best] if best < size - 1 else None
            yield (doc_id, key, language, float(shares[best]),
                   bool(n > 0 and language and shares[best] >= min_probability))

    joined = join_found(join_found(scored, hosts, "host", "n", "row_key").drop("n"), suffixes, "suffix", "n", "row_key")
    return map_rows(joined.select("row_key", "doc_id", "declared", "n_triples", "logs", "p", "host_p", "suffix_p"),
                    fuse, "doc_id long, row_key long, language string, probability double, kept boolean")


def run_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document; its source stands for the host."""
    docs = documents(spark, tables_dir)
    return identify(docs, F.col("lang"), F.col("source")).drop("row_key")


def run_page_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every web page, from its visible text, ``lang`` attribute and address."""
    pages = read_table(spark, tables_dir, "pages")
    bare = F.trim(F.regexp_replace("html", r"(?is)<(script|style)\b.*?</\1>|<!--.*?-->|<[^>]*>", " "))
    found = identify(pages.withColumn("text", bare),
                     F.regexp_extract("html", r"(?i)<html[^>]*\blang\s*=\s*[\"']?([\w-]+)", 1),
                     F.nullif(F.regexp_extract("url", r"^[a-z]+://(?:[^/@]*@)?([^/:?#]+)", 1), F.lit("")), id_col="page_id")
    return found.drop("row_key").withColumnRenamed("doc_id", "page_id")
