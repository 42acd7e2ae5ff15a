"""Line deduplication: drop lines that repeat an earlier line up to one word.

Lines are compared by their lower-cased words.  Lines with the same words match,
however short they are.  Lines of five words or more also match if one word put
in, left out or replaced turns one into the other; they then share four fifths of
their wording or more.

Matches that differ by a word are found by deletion neighbourhoods: every line is keyed by itself and
by each variant with one word left out, and lines that share a key are matched
without comparing all pairs:

* lines that agree once the word at the same place is left out differ by a
  replaced word, so all of them match the earliest one;
* a line that equals a variant of a longer line differs from it by one word.

Writing a variant per word for the whole corpus would take more room than the
corpus.  A single edit leaves the first or the last half of the shorter line
alone, so only lines that share such a half with another line get variants; no
match is lost by that.  Keys that lines share are marked in a bitmap of fixed size,
which lets tasks drop unique lines before any text is shuffled.  A bit set by
chance only keeps a line for the exact steps that follow.  Matched lines are
compared word by word before any is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.tables import documents, join_found, map_rows, save, saved_for_now

_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15 | 1
# Bits of the map of shared keys: 16 MB, for any corpus.
_MAP_BITS = 1 << 27
_MAP_ROW_BITS = 8 * 4096  # what one bitmap of Spark's holds


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def _hash(data: bytes, seed: int = 0) -> int:
    return _signed(xxhash.xxh3_64_intdigest(data, seed))


def half_keys(words: list[bytes]) -> list[int]:
    """Keys of the halves that a line one word longer, shorter or changed shares."""
    keys = []
    for half in {len(words) // 2, (len(words) - 1) // 2}:  # of a line as long, and of one a word shorter
        keys.append(_hash(b" ".join(words[:half]), 1 + half))
        keys.append(_hash(b" ".join(words[len(words) - half:]), -1 - half & _MASK))
    return keys


def variant_hashes(words: list[bytes]) -> Iterator[int]:
    """Hash of the whole line, then of the line without its word 0, 1, ...

    A polynomial hash gives each variant from the prefix before and the suffix
    behind the missing word."""
    codes = [xxhash.xxh3_64_intdigest(w) for w in words]
    suffix, power = [0], 1
    for code in reversed(codes):
        suffix.append((suffix[-1] + code * power) & _MASK)
        power = power * _BASE & _MASK
    suffix.reverse()
    yield _signed(suffix[0])
    inverse, prefix = pow(_BASE, -1, 1 << 64), 0
    power = power * inverse & _MASK
    for i, code in enumerate(codes):
        # The words before i move down one place once word i is gone.
        yield _signed((prefix * inverse + suffix[i + 1]) & _MASK)
        prefix = (prefix + code * power) & _MASK
        power = power * inverse & _MASK


def within_one_word(a: list[bytes], b: list[bytes]) -> bool:
    """Whether at most one word put in, left out or replaced turns a into b."""
    if abs(len(a) - len(b)) > 1:
        return False
    short = min(len(a), len(b))
    front = next((i for i in range(short) if a[i] != b[i]), short)
    back = next((i for i in range(short - front) if a[-1 - i] != b[-1 - i]), short - front)
    return front + back >= max(len(a), len(b)) - 1


def _row_key(id_col: str, text_col: str) -> Column:
    return F.xxhash64(F.col(id_col), F.col(text_col))


def _lines(docs: DataFrame, min_words: int, id_col: str, text_col: str) -> DataFrame:
    def rows(read: Iterator[tuple]) -> Iterator[tuple]:
        for key, doc_id, text in read:
            for place, line in enumerate((text or b"").lower().split(b"\n")):
                words = line.split()
                if words:
                    flat = b" ".join(words)
                    halves = half_keys(words) if len(words) >= min_words else []
                    yield key, doc_id, place, _hash(flat), halves, flat

    return map_rows(docs.select(_row_key(id_col, text_col), F.col(id_col).cast("long"),
                                F.col(text_col).cast("binary")), rows,
                    "row_key long, doc_id long, place int, line long, halves array<long>, "
                    "words binary", out_rows=5000)


def _key_map(keys: DataFrame) -> np.ndarray:
    """Bitmap of a column ``key``."""
    place = F.pmod("key", F.lit(_MAP_BITS))
    rows = (keys.groupBy(F.floor(place / _MAP_ROW_BITS).alias("row"))
            .agg(F.bitmap_construct_agg(F.pmod(place, F.lit(_MAP_ROW_BITS)))).collect())
    bits = np.zeros(_MAP_BITS // 8, np.uint8)
    for row, data in rows:
        bits[row * _MAP_ROW_BITS // 8:][:len(data)] = np.frombuffer(data, np.uint8)
    return bits


def _shared_keys(keyed: DataFrame) -> DataFrame:
    """Values of ``key`` that belong to more than one ``line``."""
    return (keyed.groupBy("key").agg(F.min("line").alias("a"), F.max("line").alias("b"))
            .where("a <> b").select("key"))


def _marked(bits: np.ndarray, key: int) -> bool:
    place = key % _MAP_BITS
    return bool(bits[place >> 3] >> (place & 7) & 1)


def _lines_with_company(lines: DataFrame) -> DataFrame:
    """Every line that has copies, or that shares a half with another line (``close``)."""
    halves = _shared_keys(lines.select("line", F.explode("halves").alias("key")))
    copies = lines.groupBy(F.col("line").alias("key")).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    held = lines.sparkSession.sparkContext.broadcast(_key_map(halves.unionByName(copies.select("key"))))

    def rows(read: Iterator[tuple]) -> Iterator[tuple]:
        bits = held.value
        for *row, line, halves, words in read:
            close = any(_marked(bits, half) for half in halves)
            if close or _marked(bits, line):
                yield *row, line, close, words

    return save(map_rows(lines, rows, "row_key long, doc_id long, place int, line long, close boolean, "
                         "words binary", out_rows=5000), "shared-lines")


def _near_lines(texts: DataFrame) -> DataFrame:
    """``line`` values within one word of another line with an earlier start."""
    def all_variants(read: Iterator[tuple]) -> Iterator[tuple]:
        for line, words in read:
            for value in set(variant_hashes(words.split())):
                yield value, line

    shared = _shared_keys(map_rows(texts.select("line", "words"), all_variants, "key long, line long"))
    held = texts.sparkSession.sparkContext.broadcast(_key_map(shared))

    def shared_variants(read: Iterator[tuple]) -> Iterator[tuple]:
        bits = held.value
        for line, words in read:
            for place, value in enumerate(variant_hashes(words.split()), -1):
                if _marked(bits, value):
                    yield value, place, line

    variants = map_rows(texts.select("line", "words"), shared_variants, "variant long, place int, line long")
    keyed = save(variants.join(texts.select("line", "start"), "line"), "line-variants")
    replaced = keyed.where("place >= 0").groupBy("variant", "place").agg(
        F.min_by("line", "start").alias("earlier"), F.count(F.lit(1)).alias("n")).where("n > 1")
    same_place = keyed.join(replaced, ["variant", "place"]).select("line", "earlier")
    whole = keyed.where("place = -1").select("variant", F.col("line").alias("shorter"),
                                             F.col("start").alias("shorter_start"))
    longer = keyed.where("place >= 0").join(whole, "variant")
    later_longer = longer.where("shorter_start < start").select("line", F.col("shorter").alias("earlier"))
    later_shorter = (longer.where("shorter_start > start").groupBy("shorter")
                     .agg(F.min_by("line", "start").alias("earlier"))
                     .select(F.col("shorter").alias("line"), "earlier"))
    pairs = (same_place.unionByName(later_longer).unionByName(later_shorter)
             .where("line <> earlier").distinct())

    def verified(read: Iterator[tuple]) -> Iterator[tuple]:
        for line, own, other in read:
            if within_one_word(own.split(), other.split()):
                yield (line,)

    both = pairs.join(texts.select("line", "words"), "line").join(
        texts.select(F.col("line").alias("earlier"), F.col("words").alias("earlier_words")), "earlier")
    return map_rows(both.select("line", "words", "earlier_words"), verified, "line long").distinct()


def dedup_lines(docs: DataFrame, min_words: int = 5, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """The rows and columns of ``docs`` with later copies of lines cut from the text,
    plus ``n_lines`` and ``n_removed_lines``.

    Of matching lines the earliest stays, in order of document id (null first)
    and place in the text; a line also goes if the earlier line it matches is
    itself dropped.  Lines under ``min_words`` words match only lines with the same
    words, as one word is much of their wording.  Blank lines always stay.  Null
    texts stay null with 0 lines.
    Rows equal in id and text count as one row and keep the same lines."""
    with saved_for_now(_lines(docs, min_words, id_col, text_col), "lines") as every_line:
        lines = _lines_with_company(every_line)
    start = F.struct("doc_id", "row_key", "place")
    texts = save(lines.groupBy("line").agg(F.min(start).alias("start"), F.first("words").alias("words"),
                                           F.first("close").alias("close"),
                                           F.count(F.lit(1)).alias("n")), "distinct-lines")
    near = _near_lines(texts.where("close")).withColumn("near", F.lit(True))
    earliest = texts.select("line", F.col("start").alias("earliest"), "n").join(near, "line", "left")
    cut = (join_found(lines.select("line", "row_key", "place", start.alias("start")), earliest, "line", "n", "row_key")
           .where(F.col("near") | ~F.col("start").eqNullSafe(F.col("earliest")))
           .groupBy("row_key").agg(F.collect_set("place").alias("cut_places"))
           .withColumnRenamed("row_key", "cut_row_key"))
    joined = docs.join(cut, _row_key(id_col, text_col) == cut["cut_row_key"], "left")
    pieces = F.split(docs[text_col], "\n")
    kept = F.filter(pieces, lambda _, i: ~F.array_contains(cut["cut_places"], i))
    text = F.when(cut["cut_places"].isNull(), docs[text_col]).otherwise(F.array_join(kept, "\n"))
    return joined.select(
        *[text.alias(c) if c == text_col else docs[c] for c in docs.columns
          if c not in ("n_lines", "n_removed_lines")],
        F.when(docs[text_col].isNull(), 0).otherwise(F.size(pieces)).alias("n_lines"),
        F.coalesce(F.size(cut["cut_places"]), F.lit(0)).alias("n_removed_lines"))


def run_dedup_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's text without lines that an earlier line already has."""
    return dedup_lines(documents(spark, tables_dir).select("doc_id", "text"))
