"""Near-duplicate documents by SimHash fingerprints and BK-trees.

A document's fingerprint is the bitwise majority of the 64-bit hashes of its
word shingles.  Fingerprints within ``max_bits`` differing bits are linked, and
a document's group is everything reachable over links.

Comparing through one tree over all fingerprints would need that tree on every
executor.  Instead the 64 bits are cut into blocks: two fingerprints that
differ in at most ``max_bits`` bits agree on at least ``blocks - max_bits``
whole blocks, so each such choice of blocks is a shard key and every link shows
up in some shard.  A shard's BK-tree keeps children by their Hamming distance to
the parent, and a search follows only edges within the radius.

Equal fingerprints count once.  A shard with more than ``shard_rows`` members is
cut into parts, and every pair of parts is searched by a task of its own, so no
task holds more than two parts.  Tasks emit one link per member at most, never
all pairs of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations, groupby

import numpy as np
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelpulse.llm.tables import documents, join_found, map_rows, save
from reelpulse.operators.components import connected_components

HASH_SEED = 42
BITS_OF_OCTET = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1,
                              bitorder="little").astype(np.int64)


def fingerprint(text: bytes | None, shingle_words: int) -> int:
    """Unsigned fingerprint of a text; 0 if it has no words."""
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    last = ends[min(shingle_words, len(words)) - 1:].tolist()
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, last)],
                      dtype="<u8")
    octets = hashes.view(np.uint8).reshape(-1, 8)
    counts = np.concatenate([np.bincount(octets[:, k], minlength=256) @ BITS_OF_OCTET
                             for k in range(8)])
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """One row (doc_id, bits) per input row; ``bits`` is the fingerprint as a
    signed long.  Null texts and texts without words get 0."""
    def rows(read: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in read:
            value = fingerprint(text, shingle_words)
            yield doc_id, value - (1 << 64) if value >> 63 else value

    return map_rows(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("binary")),
                    rows, "doc_id long, bits long")


class BKTree:
    """Children are keyed by their Hamming distance to the parent."""

    def __init__(self) -> None:
        self.root: tuple[int, int, dict] | None = None

    def add(self, bits: int, node: int) -> None:
        if self.root is None:
            self.root = (bits, node, {})
            return
        at = self.root
        while True:
            distance = (at[0] ^ bits).bit_count()
            child = at[2].get(distance)
            if child is None:
                at[2][distance] = (bits, node, {})
                return
            at = child

    def within(self, bits: int, radius: int) -> Iterator[int]:
        stack = [self.root] if self.root else []
        while stack:
            own, node, children = stack.pop()
            distance = (own ^ bits).bit_count()
            if distance <= radius:
                yield node
            for edge, child in children.items():
                if -radius <= edge - distance <= radius:
                    stack.append(child)


def _shard_links(members: list[tuple[int, int, bool, bool]], radius: int) -> Iterator[tuple[int, int]]:
    """Links (node, smallest node of its group) inside one shard."""
    tree, parent = BKTree(), {}

    def find(x: int) -> int:
        while parent.setdefault(x, x) != x:
            parent[x] = x = parent[parent[x]]
        return x

    for bits, node, stored, _ in members:
        if stored:
            tree.add(bits, node)
    for bits, node, _, asks in members:
        if asks:
            for other in tree.within(bits, radius):
                a, b = sorted((find(node), find(other)))
                parent[b] = a
    for node in parent:
        if find(node) != node:
            yield node, find(node)


def block_keys(bits: F.Column, blocks: int, max_bits: int) -> F.Column:
    """Shard keys: one for each choice of ``blocks - max_bits`` blocks."""
    edges = [round(i * 64 / blocks) for i in range(blocks + 1)]
    masks = [((1 << hi) - 1) ^ ((1 << lo) - 1) for lo, hi in zip(edges, edges[1:])]
    keys = []
    for n, chosen in enumerate(combinations(masks, blocks - max_bits)):
        mask = sum(chosen)
        signed = mask - (1 << 64) if mask >> 63 else mask
        keys.append(F.xxhash64(F.lit(n), bits.bitwiseAND(F.lit(signed).cast("long"))))
    return F.array(*keys)


def links(distinct: DataFrame, max_bits: int, blocks: int, shard_rows: int) -> DataFrame:
    """Links (a, b) that connect the same groups of (bits, node) rows as all pairs
    within ``max_bits`` do."""
    keyed = distinct.select("bits", "node",
                            F.explode(block_keys(F.col("bits"), blocks, max_bits)).alias("shard"))
    sizes = keyed.groupBy("shard").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    parts = F.ceil(F.col("n") / F.lit(shard_rows)).cast("int")
    members = (keyed.join(sizes, "shard")
               .withColumn("parts", parts)
               .withColumn("own", F.pmod(F.xxhash64("bits", F.lit(1)), F.col("parts")).cast("int"))
               .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
               .select("shard", F.least("own", "other").alias("i"),
                       F.greatest("own", "other").alias("j"), "bits", "node",
                       (F.col("own") <= F.col("other")).alias("stored"),
                       (F.col("own") >= F.col("other")).alias("asks")))

    def rows(read: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(read, key=lambda r: r[:3]):
            yield from _shard_links([(r[3] % (1 << 64), *r[4:]) for r in group], max_bits)

    grouped = members.repartition("shard", "i", "j").sortWithinPartitions("shard", "i", "j", "node")
    return map_rows(grouped, rows, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3,
                          blocks: int = 5, shard_rows: int = 2048, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """One row (doc_id, bits, component_id) per input row.

    ``component_id`` is the smallest doc_id reachable over links, the document's
    own included.  Texts without words have fingerprint 0 and link like any
    other.  A row whose doc_id is null gets the group of its fingerprint, null
    if no document with an id is in it.  ``blocks`` sets the size of shards: with
    5 blocks and 3 bits a shard key has about 26 bits."""
    prints = save(fingerprints(docs, shingle_words, id_col, text_col), "fingerprints")
    distinct = prints.where("doc_id is not null").groupBy("bits").agg(
        F.min("doc_id").alias("node"), F.count(F.lit(1)).alias("n"))
    groups = connected_components(distinct.select("node"),
                                  links(distinct, max_bits, blocks, shard_rows))
    by_bits = distinct.join(groups, "node").select("bits", F.col("component").alias("component_id"), "n")
    return join_found(prints, by_bits, "bits", "n", "doc_id").select("doc_id", "bits", "component_id")


def run_near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (16 hex digits) and near-duplicate group of every document."""
    groups = near_duplicate_groups(documents(spark, tables_dir))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"),
                         "component_id")
