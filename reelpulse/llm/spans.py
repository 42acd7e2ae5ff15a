"""Substring deduplication by sliding spans of sentences.

Every run of several consecutive sentences is hashed.  A run that occurs more
than once anywhere in the corpus is repeated wording: its first occurrence
stays, and the sentences of every other occurrence are cut from their texts.

A passage pasted into the middle of other text shares its first and last
sentence with its surroundings.  Long sentences are therefore cut further, after
words picked by their own hash, so that the same wording is cut at the same words
wherever it stands.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.tables import documents, join_found, map_rows, save, saved_for_now

_END = re.compile(rb"(?:[.!?]\s|\n)\s*")
_WORD = re.compile(rb"\S+\s*")
LONG_SENTENCE = 14   # words from which a sentence is cut at hashed words
CUT_ONE_IN = 6


def sentences(text: bytes) -> list[tuple[int, int, bytes]]:
    """(start, end, lower-cased words) of each sentence; together they cover the text."""
    found: list[tuple[int, int, bytes]] = []
    lower, start = text.lower(), 0
    for end in [*[match.end() for match in _END.finditer(text)], len(text)]:
        words = lower[start:end].split()
        if not words:
            continue
        if len(words) > LONG_SENTENCE:
            held: list[bytes] = []
            for word in _WORD.finditer(lower, start, end):
                held.append(word.group().rstrip())
                if zlib.crc32(held[-1]) % CUT_ONE_IN == 0 and word.end() < end:
                    found.append((start, word.end(), b" ".join(held)))
                    start, held = word.end(), []
            words = held
        found.append((start, end, b" ".join(words)))
        start = end
    if found and start < len(text):  # white space at the end
        found[-1] = (found[-1][0], len(text), found[-1][2])
    return found


def runs(found: list[tuple[int, int, bytes]], run_sentences: int,
         run_words: int) -> Iterator[tuple[int, int, int]]:
    """(hash, first sentence, sentences) of the run that starts at each sentence:
    at least so many sentences, and on until it has so many words.

    The last run ends with the text and starts as early as it must, so that every
    sentence is in a run; of a short text it is all there is."""
    sizes = [words.count(b" ") + 1 for _, _, words in found]
    places = []
    for first in range(len(found) - run_sentences + 1):
        last, total = first + run_sentences, sum(sizes[first:first + run_sentences])
        while total < run_words and last < len(found):
            total += sizes[last]
            last += 1
        if total >= run_words:
            places.append((first, last))
    first, total = len(found), 0
    while first and (len(found) - first < run_sentences or total < run_words):
        first -= 1
        total += sizes[first]
    if found and (not places or places[-1][1] < len(found)):
        places.append((first, len(found)))
    for first, last in places:
        value = xxhash.xxh3_64_intdigest(b" ".join([w for _, _, w in found[first:last]]))
        yield value - (1 << 64) if value >> 63 else value, first, last - first


def dedup_spans(docs: DataFrame, run_sentences: int = 3, run_words: int = 12,
                id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per input row: doc_id, text without repeated spans, n_sentences,
    n_removed and ``removed``, the byte ranges cut from the UTF-8 text.

    The first occurrence is the one with the smallest document id (null first),
    then the earliest in its text.  A text too short for a run is compared as a
    whole.  Texts without repeats come back unchanged; null texts stay null; other
    columns are ignored.  Rows equal in id and text count as one row."""
    texts = docs.select(F.xxhash64(id_col, text_col).alias("row_key"),
                        F.col(id_col).cast("long").alias("doc_id"),
                        F.col(text_col).cast("binary").alias("body"))

    def hashed(read: Iterator[tuple]) -> Iterator[tuple]:
        for key, doc_id, body in read:
            for value, first, size in runs(sentences(body or b""), run_sentences, run_words):
                yield value, doc_id, key, first, size

    start = F.struct("doc_id", "row_key", "first")
    every_run = map_rows(texts, hashed, "run long, doc_id long, row_key long, first int, size int")
    with saved_for_now(every_run, "sentence-runs") as found:
        # Most runs occur once; they are left out by count before any place is compared.
        counts = found.groupBy("run").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
        repeated = save(join_found(found, counts, "run", "n", "row_key").where("n is not null").drop("n"), "repeated-runs")
    earliest = repeated.groupBy("run").agg(F.min(start).alias("earliest"), F.count(F.lit(1)).alias("n"))
    later = (join_found(repeated, earliest, "run", "n", "row_key").where(~start.eqNullSafe(F.col("earliest")))
             .groupBy("row_key").agg(F.collect_set(F.struct("first", "size")).alias("cuts"))
             .select("row_key", F.transform("cuts", lambda c: c["first"]).alias("firsts"),
                     F.transform("cuts", lambda c: c["size"]).alias("sizes")))

    def cut(read: Iterator[tuple]) -> Iterator[tuple]:
        for _, doc_id, body, firsts, sizes in read:
            parts = sentences(body or b"")
            gone = {i for first, size in zip(firsts or (), sizes or ()) for i in range(first, first + size)}
            removed: list[list[int]] = []
            for i in sorted(gone):
                if removed and removed[-1][1] == parts[i][0]:
                    removed[-1][1] = parts[i][1]
                else:
                    removed.append([*parts[i][:2]])
            kept, at = [], 0
            for a, b in removed:
                kept.append((body or b"")[at:a])
                at = b
            text = None if body is None else b"".join([*kept, body[at:]]).decode()
            yield doc_id, text, len(parts), len(gone), removed

    return map_rows(texts.join(later, "row_key", "left"), cut,
                    "doc_id long, text string, n_sentences int, n_removed int, "
                    "removed array<array<int>>", out_rows=2000)


def run_dedup_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without passages that an earlier document has."""
    return dedup_spans(documents(spark, tables_dir))
