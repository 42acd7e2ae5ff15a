"""Language-model scores from Brown class-based n-grams.

The most frequent words seed the classes by exchange clustering: each word moves to
the class that makes the training text likeliest under a model in which a class
follows a class, and a class emits a word.  Sweeps over the text then put every
other word into the class that suits the classes of its neighbours.  A text's
probability is the product, over its words and its end, of the smoothed
class transition and the word's share of its class.

Texts are read twice: once to count the training words, once to turn all texts into
codes, on which everything else works.  Tasks hold the counts of ``common_words`` words,
which make up most of a text, and a class for every code.  The counts of all other
words stay a distributed table that is joined for scoring.  For their classes alone,
these words are told apart by ``BUCKET_BITS`` bits of their hash, so a few rare words
share a class.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.tables import documents, map_rows, save

END = 0  # stands for the end of a text; no word is hashed to it
BUCKET_BITS = 22
BLOCK = 4096  # codes whose neighbours are counted together
HELD_TOKENS = 4_000_000


def hash_words(text: bytes | None) -> np.ndarray:
    """Hashes of a text's words, A-Z in lower case, and its end."""
    words = (text or b"").lower().split()
    found = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words)).astype(np.int64)
    found[found == END] = 1
    return np.append(found, END)


def _gathered(parts: Iterator[np.ndarray], held: int) -> Iterator[np.ndarray]:
    """Arrays joined to about ``held`` values at a time."""
    ready, size = [], 0
    for part in parts:
        ready.append(part)
        size += len(part)
        if size > held:
            yield np.concatenate(ready)
            ready, size = [], 0
    if size:
        yield np.concatenate(ready)


def count_words(texts: DataFrame, held: int = HELD_TOKENS) -> DataFrame:
    """(word, n) over a binary column, by the words' hashes."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words in _gathered((hash_words(text.as_py()) for batch in batches for text in batch.column(0)), held):
            found, n = np.unique(words, return_counts=True)
            for start in range(0, len(found), 100_000):
                yield pa.RecordBatch.from_arrays([pa.array(a[start:start + 100_000]) for a in (found, n)], ["word", "n"])

    return texts.mapInArrow(rows, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Vocabulary(NamedTuple):
    """Frequent words by hash, with their codes; counts by code, most frequent first behind
    the end of a text; and the numbers of all training tokens and different words."""

    words: np.ndarray
    codes: np.ndarray
    counts: np.ndarray
    n_tokens: int
    n_words: int

    def encode(self, words: np.ndarray) -> np.ndarray:
        places = np.searchsorted(self.words, words).clip(max=len(self.words) - 1)
        rare = len(self.counts) + (words.view(np.uint64) >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        return np.where(self.words[places] == words, self.codes[places], rare).astype(np.int32)


def frequent_words(counts: DataFrame, common_words: int = 500_000) -> Vocabulary:
    """The most frequent words: as many as have a count that no more than ``common_words``
    words reach."""
    totals = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1))).first()
    words = counts.where(F.col("word") != END)
    reach, least = 0, None
    for n, number in words.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator():
        reach += number
        if reach > common_words:
            break
        least = n
    top = words.where(F.col("n") >= F.lit(least)).toPandas()
    top = top.sort_values(["n", "word"], ascending=[False, True])
    n_ends = counts.where(F.col("word") == END).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    hashes = np.append(END, top["word"].to_numpy(np.int64))
    order = np.argsort(hashes)
    return Vocabulary(hashes[order], order.astype(np.int32), np.append(n_ends, top["n"].to_numpy(np.int64)), *totals)


def encode(docs: DataFrame, vocabulary: Vocabulary, learns: Column | None = None, id_col: str = "doc_id",
           text_col: str = "text") -> DataFrame:
    """Texts as codes of their words, with the hashes of the words that are not frequent.
    ``learns`` marks the rows that a model is trained on."""
    held = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def rows(read: Iterator[tuple]) -> Iterator[tuple]:
        vocabulary = held.value
        for *row, text in read:
            words = hash_words(text)
            codes = vocabulary.encode(words)
            yield *row, codes.tobytes(), words[codes >= len(vocabulary.counts)].tolist()

    learns = F.lit(True) if learns is None else learns
    return save(map_rows(
        docs.select(F.monotonically_increasing_id(), F.col(id_col).cast("long"), learns, F.col(text_col).cast("binary")),
        rows, "row long, doc_id long, learns boolean, codes binary, rare array<long>", out_rows=1000), "encoded")


def _codes(batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
    """Codes of all texts, behind the end of a text that is not there."""
    yield np.zeros(1, np.int32)
    for batch in batches:
        for codes in batch.column(0):
            yield np.frombuffer(codes.as_buffer(), np.int32)


def count_pairs(texts: DataFrame, own: np.ndarray, size: int) -> np.ndarray:
    """Counts of pairs of neighbouring classes.  ``own`` has the class of each code; codes behind
    its end have its last class.  The result has one cell per pair of classes, whatever the size
    of the corpus."""
    held = texts.sparkSession.sparkContext.broadcast(own)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, last = np.zeros(size * size, np.int64), None
        for codes in _gathered(_codes(batches), HELD_TOKENS):
            ids = held.value[np.minimum(codes, len(held.value) - 1)].astype(np.int64)
            ids = ids if last is None else np.append(last, ids)
            counts += np.bincount(ids[:-1] * size + ids[1:], minlength=size * size)
            last = ids[-1]
        found = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(counts[found])], ["pair", "n"])

    total = np.zeros(size * size)
    pairs = texts.select("codes").mapInArrow(rows, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    held.destroy()
    total[pairs["pair"]] = pairs["n"]
    return total.reshape(size, size)


def assign(texts: DataFrame, own: np.ndarray, pairs: np.ndarray, held_tokens: int = HELD_TOKENS) -> np.ndarray:
    """The class of each code that makes its neighbours likeliest; 0 for codes that no text has."""
    groups = len(pairs)
    held = texts.sparkSession.sparkContext.broadcast(own)
    sizes = np.log(pairs.sum(axis=0) + groups)
    # By class before (first half) or behind the word, and by class of the word.
    gains = np.concatenate([np.log(pairs + 1) - sizes, np.log(pairs.T + 1) - sizes])[:, 2:]
    width = BLOCK * 2 * groups

    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Counts of neighbours' classes, by block of codes."""
        for codes in _gathered(_codes(batches), held_tokens):
            around = np.concatenate([held.value[:1], held.value[codes], held.value[:1]])
            words = np.flatnonzero(codes != END)
            keys = codes[words].astype(np.int64) * 2 * groups
            keys, n = np.unique(np.concatenate([keys + around[words], keys + groups + around[words + 2]]), return_counts=True)
            blocks, starts = np.unique(keys // width, return_index=True)
            ends = np.append(starts[1:], len(keys)) if len(keys) else starts
            cells, n = (keys % width).astype(np.int32), n.astype(np.int32)
            yield pa.RecordBatch.from_arrays([
                pa.array(blocks), *[pa.array([a[i:j].tobytes() for i, j in zip(starts, ends)], pa.binary())
                                    for a in (cells, n)]], ["block", "cells", "n"])

    def best(read: Iterator[tuple]) -> Iterator[tuple]:
        block, seen = None, np.zeros(0)

        def classes() -> tuple:
            table = seen.reshape(BLOCK, 2 * groups)
            found = np.where(table.any(axis=1), 2 + (table @ gains).argmax(axis=1), 0)
            return block, found.astype(np.uint8).tobytes()

        for here, cells, n in read:
            if here != block:
                if block is not None:
                    yield classes()
                block, seen = here, np.zeros(width)
            seen[np.frombuffer(cells, np.int32)] += np.frombuffer(n, np.int32)
        if block is not None:
            yield classes()

    counted = texts.select("codes").mapInArrow(neighbours, "block long, cells binary, n binary")
    found = np.zeros(-(-len(own) // BLOCK) * BLOCK, np.uint8)
    for block, classes in map_rows(counted.repartition("block").sortWithinPartitions("block"), best,
                                   "block long, classes binary").toLocalIterator():
        found[block * BLOCK:(block + 1) * BLOCK] = np.frombuffer(classes, np.uint8)
    held.destroy()
    return found[:len(own)]


def _xlogx(x: np.ndarray) -> np.ndarray:
    return x * np.log(np.maximum(x, 1))


def _exchange_from(own: np.ndarray, pairs: np.ndarray, fixed: int, groups: int, sweeps: int) -> tuple[float, np.ndarray]:
    """Move symbols until none gains; also returns the likelihood's logarithm, but for a constant."""
    own, member, every = own.copy(), np.eye(groups)[own], np.arange(groups)
    table = member.T @ pairs @ member
    for _ in range(sweeps):
        moved = False
        for word in range(fixed, len(pairs)):
            old, twice = own[word], pairs[word, word]
            after, before = pairs[word] @ member, pairs[:, word] @ member
            after[old] -= twice
            before[old] -= twice
            rest = table.copy()
            rest[old] -= after
            rest[:, old] -= before
            rest[old, old] -= twice
            # What each class would gain: in its row, its column, where they meet, and in their sums.
            rows = _xlogx(rest + after) - _xlogx(rest)
            columns = _xlogx(rest + before[:, None]) - _xlogx(rest)
            meet = rest[every, every]
            gain = (rows.sum(1) - rows[every, every] + columns.sum(0) - columns[every, every]
                    + _xlogx(meet + after + before + twice) - _xlogx(meet))
            for sums, add in ((rest.sum(1) + before, after.sum()), (rest.sum(0) + after, before.sum())):
                gain -= _xlogx(sums + add + twice) - _xlogx(sums)
            new = fixed + int(gain[fixed:].argmax())
            if gain[new] <= gain[old] + 1e-6:
                new = old
            moved |= new != old
            own[word], member[word], table = new, every == new, rest
            table[new] += after
            table[:, new] += before
            table[new, new] += twice
        if not moved:
            break
    return float(_xlogx(table).sum() - _xlogx(table.sum(0)).sum() - _xlogx(table.sum(1)).sum()), own


def exchange(pairs: np.ndarray, fixed: int, classes: int, sweeps: int = 10, starts: int = 8) -> np.ndarray:
    """Class of each symbol.  The first ``fixed`` symbols are classes of their own; the others
    start dealt over ``classes`` classes and move, one at a time, to the best class, until none
    moves or ``sweeps`` are over.  The likeliest result of several deals counts."""
    results = []
    for start in range(starts):
        dealt = np.random.default_rng(start).permutation(len(pairs) - fixed) % classes
        own = np.append(np.arange(fixed), fixed + dealt)
        results.append(_exchange_from(own, pairs, fixed, fixed + classes, sweeps))
    return max(results, key=lambda r: r[0])[1]


class Model(NamedTuple):
    """``own`` has the class of each code: 0 for words that training did not see, 1 for the end
    of a text.  ``transitions`` is log10 by class, and ``sizes`` has the tokens of each class."""

    own: np.ndarray
    transitions: np.ndarray
    sizes: np.ndarray


def train(texts: DataFrame, vocabulary: Vocabulary, clustered_words: int = 500, classes: int = 24,
          sweeps: int = 2) -> Model:
    """Seed classes with the ``clustered_words`` most frequent words of encoded texts, then give
    every other word its class in ``sweeps`` over them."""
    seeds = min(clustered_words + 1, len(vocabulary.counts))
    symbols = np.append(np.arange(1, seeds + 1), 0)
    own = np.zeros(len(vocabulary.counts) + (1 << BUCKET_BITS), np.uint8)
    own[:seeds] = exchange(count_pairs(texts, symbols, seeds + 1), 2, classes)[1:]
    pairs = count_pairs(texts, own, 2 + classes)
    for _ in range(sweeps):
        found = assign(texts, own, pairs)
        found[:seeds] = own[:seeds]
        own = found
        pairs = count_pairs(texts, own, 2 + classes)
    sizes = pairs.sum(axis=0)
    pairs[0] = sizes
    table = pairs + 1
    return Model(own, np.log10(table / table.sum(axis=1, keepdims=True)), sizes)


def score(texts: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: Model) -> DataFrame:
    """One row per encoded text: doc_id, learns, n_tokens, n_known, base_score (add-one
    unigrams), score and perplexity.

    Of each class, all words that training did not see are one word that it saw once."""
    rare = (texts.select("row", F.explode("rare").alias("word")).join(counts, "word").groupBy("row").agg(
        F.count(F.lit(1)).alias("known"), F.sum(F.log10(F.col("n") + 1)).alias("plus_one"), F.sum(F.log10("n")).alias("logs")))
    n = vocabulary.counts.astype(float)
    held = texts.sparkSession.sparkContext.broadcast(
        (np.log10(n + 1), np.log10(np.maximum(n, 1)), n > 0, model.own, model.transitions, np.log10(model.sizes + 1)))
    all_total = np.log10(vocabulary.n_tokens + vocabulary.n_words + 1)

    def rows(read: Iterator[tuple]) -> Iterator[tuple]:
        plus_one, logs, seen, own, transitions, sizes = held.value
        for row, doc_id, learns, codes in read:
            codes = np.frombuffer(codes, np.int32)
            frequent, ids = codes[codes < len(logs)], own[codes]
            total = transitions[np.append(1, ids[:-1]), ids].sum() - sizes[ids].sum() + logs[frequent].sum()
            yield (row, doc_id, learns, len(codes), int(seen[frequent].sum()),
                   float(plus_one[frequent].sum() - all_total * len(codes)), float(total))

    known = map_rows(texts.select("row", "doc_id", "learns", "codes"), rows,
                     "row long, doc_id long, learns boolean, n_tokens long, n_known long, base_score double, score double")
    none = F.lit(0)
    found = known.join(rare, "row", "left").select(
        "doc_id", "learns", "n_tokens", (F.col("n_known") + F.coalesce("known", none)).alias("n_known"),
        (F.col("base_score") + F.coalesce("plus_one", none)).alias("base_score"),
        (F.col("score") + F.coalesce("logs", none)).alias("score"))
    return found.withColumn("perplexity", F.pow(F.lit(10.0), -F.col("score") / F.col("n_tokens")))


def held_out(doc_id: Column) -> Column:
    """A seventh of documents, picked by a checksum of their id; never a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 7 == 2, F.lit(False))


def score_documents(docs: DataFrame, learns: Column, common_words: int = 500_000, id_col: str = "doc_id",
                    text_col: str = "text", **training: int) -> DataFrame:
    """Score every row with a model of the rows that ``learns`` marks; also has train_tokens.

    Null texts count as empty: they have only their end.  Repeated rows are scored alike, and
    count as often as they stand in the training rows; other columns are ignored."""
    counts = save(count_words(docs.where(learns).select(F.col(text_col).cast("binary"))), "word-counts")
    vocabulary = frequent_words(counts, common_words)
    texts = encode(docs, vocabulary, learns, id_col, text_col)
    model = train(texts.where("learns"), vocabulary, **training)
    return score(texts, counts, vocabulary, model).withColumn("train_tokens", F.lit(vocabulary.n_tokens).cast("long"))


def run_language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document with a model of the documents that are not held out."""
    scored = score_documents(documents(spark, tables_dir), ~held_out(F.col("doc_id")))
    return scored.select("doc_id", (~F.col("learns")).alias("held_out"), "n_tokens", "n_known", "train_tokens",
                         "base_score", "score", "perplexity")
