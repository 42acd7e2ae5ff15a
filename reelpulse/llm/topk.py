"""Exact top-k inner products over an impact-ordered index.

Vector components are postings, and a posting's impact is the size of its value.
Impacts are quantised to powers of two, and a block of vectors keeps its postings
in one segment per level.  Segments are scored from the highest impact down for a
block of queries at once.  What the segments still to come can add to a score is
bounded by the length of the vector's unscored part times the query's length; a
vector is passed over only once that bound proves that ``k`` others score higher.
Vectors that may still belong to the result are scored again exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from reelpulse.llm.tables import map_rows, save
from reelpulse.sources.tables import read_table

SCALE = 256


def _matrix(rows: list[list[int]], width: int) -> np.ndarray:
    out = np.zeros((len(rows), width), np.int64)
    for i, row in enumerate(rows):
        out[i, :len(row)] = row
    return out


class ImpactIndex:
    """Segments (values, length of the part still unscored) by descending impact."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        exact = vectors.astype(np.float64)
        levels = np.frexp(np.abs(exact))[1]
        self.segments = []
        for level in sorted(set(levels[exact != 0].tolist()), reverse=True):
            rest = np.where(levels < level, exact, 0.0)
            self.segments.append((np.where(levels == level, exact, 0.0).T.copy(),
                                  np.sqrt((rest ** 2).sum(axis=1))))

    def candidates(self, queries: np.ndarray, k: int) -> np.ndarray:
        """For each query and vector, whether the vector may be in the top k."""
        scores = np.zeros((len(queries), len(self.vectors)))
        lengths = np.sqrt((queries.astype(np.float64) ** 2).sum(axis=1))[:, None]
        possible = np.ones(scores.shape, bool)
        size = scores.shape[1]
        for values, rest in self.segments:
            scores += queries.astype(np.float64) @ values
            # A little more than the bound makes up for rounding.
            bound = lengths * rest * (1 + 1e-9) + 1e-9 * np.abs(scores)
            if size > k:
                least = np.partition(scores - bound, size - k, axis=1)[:, size - k, None]
                possible = scores + bound >= least
            if possible.sum() <= 4 * k * len(queries):
                break
        return possible

    def top(self, queries: np.ndarray, own: np.ndarray, ids: np.ndarray,
            k: int) -> Iterator[tuple[int, int, int]]:
        """(query row, vector id, score), the k best of each query with ties to the
        smaller id; rows with the query's own id are left out."""
        # The query itself may take one of the places.
        copies = int(np.unique(ids, return_counts=True)[1].max())
        for q, possible in enumerate(self.candidates(queries, k + copies)):
            at = np.flatnonzero(possible & (ids != own[q]))
            exact = self.vectors[at] @ queries[q]
            for i in np.lexsort((ids[at], -exact))[:k]:
                yield q, int(ids[at[i]]), int(exact[i])


def top_k(vectors: DataFrame, is_query: F.Column, k: int = 5, block_rows: int = 4096,
          query_rows: int = 512, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` rows with the highest integer inner product for each query row.

    Components are turned into floor(256 * x).  Rows with a null id, a null vector
    or a null or non-finite component take no part; shorter vectors count as
    padded with zeros.  Returns query_id, rank, vec_id and score, with fewer than
    k rows where there are fewer others.  Repeated rows are all candidates, but
    never for a query with their own id.

    Every block of queries meets every block of vectors in a task of its own."""
    x = F.transform(F.col(vector_col), lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    ints = save(vectors.where(F.col(id_col).isNotNull() & F.col(vector_col).isNotNull() & finite)
                .select(F.col(id_col).cast("long").alias("vec_id"),
                        F.transform(x, lambda v: F.floor(v * SCALE)).alias("v"),
                        F.coalesce(is_query, F.lit(False)).alias("asks")), "vectors")
    rows, asking = ints.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    blocks, query_blocks = -(-rows // block_rows) or 1, -(-asking // query_rows) or 1

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return (df.withColumn(own, F.pmod(F.xxhash64("vec_id", "v"), F.lit(n)))
                .withColumn(other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(m - 1).cast("long")))))

    stored = dealt(ints.withColumn("asks", F.lit(False)), "block", blocks, "query_block", query_blocks)
    asked = dealt(ints.where("asks").dropDuplicates(["vec_id"]), "query_block", query_blocks,
                  "block", blocks)
    cells = (stored.unionByName(asked).select("query_block", "block", "asks", "vec_id", "v")
             .repartition("query_block", "block").sortWithinPartitions("query_block", "block"))

    def search(read: Iterator[tuple]) -> Iterator[tuple]:
        for _, cell in groupby(read, key=lambda r: r[:2]):
            members = list(cell)
            sides = [[r[3:] for r in members if r[2] is asks] for asks in (True, False)]
            if not all(sides):
                continue
            width = max(len(v) for side in sides for _, v in side)
            (own, queries), (ids, block) = [
                (np.array([i for i, _ in side]), _matrix([v for _, v in side], width)) for side in sides]
            for q, vec_id, score in ImpactIndex(block).top(queries, own, ids, k):
                yield int(own[q]), vec_id, score

    found = map_rows(cells, search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def run_top_k_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector id."""
    return top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
