"""The items with the best predicted ratings among those a user has not rated.

A prediction is the product of the user's and the item's factors.  Users are
dealt into blocks, each of which meets all items.  What a user has rated is left
out while scores are compared, so only ``k`` items per user are ever kept.
"""

from __future__ import annotations

import math
import sys

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Functions of this module run in Python workers; ship them by value so that
# executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

USERS_AT_ONCE, ITEMS_AT_ONCE = 256, 2048


def _factors(table: pa.Table) -> np.ndarray:
    flat = table["features"].combine_chunks().flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(table.num_rows, -1).astype("float32")


def _best_k(row: np.ndarray, item: np.ndarray, score: np.ndarray, ids: np.ndarray, k: int):
    """The k best entries of each row in order, ties to the smaller id, and their places from 0."""
    order = np.lexsort((ids[item], -score, row))
    row, item, score = row[order], item[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    keep = place < k
    return row[keep], item[keep], score[keep], place[keep]


def _best_of_block(users: pa.Table, items: pa.Table, k: int) -> pa.Table:
    out = [(np.empty(0, "int32"), np.empty(0, "int64"), np.empty(0, "float32"))]
    if users.num_rows and items.num_rows:
        v = _factors(items)
        length = np.linalg.norm(v, axis=1)
        order = np.argsort(-length, kind="stable")
        v, length, ids = v[order], length[order], items["item_id"].to_numpy()[order]
        u, names = _factors(users), users["user"].to_numpy()
        rated = users["rated"].combine_chunks()
        ends = np.concatenate([[0], np.cumsum(rated.value_lengths().to_numpy(zero_copy_only=False))])
        rated, own = rated.flatten().to_numpy(zero_copy_only=False), items["item"].to_numpy()
        column = np.full(max(own.max(), rated.max(initial=0)) + 1, -1)
        column[own[order]] = np.arange(len(own))
        for at in range(0, len(u), USERS_AT_ONCE):
            end = min(at + USERS_AT_ONCE, len(u))
            seen = column[rated[ends[at]:ends[end]]]
            who = np.repeat(np.arange(end - at), np.diff(ends[at:end + 1]))
            row, item, score = _best_of_users(u[at:end], v, length, ids, who[seen >= 0], seen[seen >= 0], k)
            out.append((names[at:end][row], ids[item], score))
    user, item_id, score = map(np.concatenate, zip(*out))
    return pa.table({"user": user, "item_id": item_id, "score": score})


def _best_of_users(u, v, length, ids, who, seen, k):
    """``v`` is sorted by falling length: once no longer item can beat a user's k-th best, none behind it can."""
    by_item = np.argsort(seen, kind="stable")
    who, seen = who[by_item], seen[by_item]
    row, item, score = np.empty(0, "int64"), np.empty(0, "int64"), np.empty(0, "float32")
    reach, least = np.linalg.norm(u, axis=1), np.full(len(u), -np.inf, "float32")
    for at in range(0, len(v), ITEMS_AT_ONCE):
        part = v[at:at + ITEMS_AT_ONCE]
        most = reach * length[at]
        slack = 1e-5 * most + 1e-30  # for rounding; equal scores must all be seen
        if (most + slack < least).all():
            break
        found = u @ part.T
        first, last = np.searchsorted(seen, (at, at + len(part)))
        found[who[first:last], seen[first:last] - at] = -np.inf
        if at == 0 and len(part) > k:
            least = np.partition(found, len(part) - k, axis=1)[:, len(part) - k]
        r, c = np.divmod(np.flatnonzero(found > (least - slack)[:, None]), len(part))
        exact = np.einsum("ij,ij->i", u[r].astype("float64"), part[c].astype("float64")).astype("float32")
        row, item, score, place = _best_k(
            np.concatenate([row, r]), np.concatenate([item, c + at]), np.concatenate([score, exact]), ids, k)
        least[row[place == k - 1]] = score[place == k - 1]
    return row, item, score


def _block(column: str, blocks: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")


def _each(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def best_unrated(users: DataFrame, items: DataFrame, rated: DataFrame, k: int,
                 users_per_block: int = 1 << 16, items_per_block: int = 1 << 20) -> DataFrame:
    """Each user's ``k`` best items that are not among their ``rated`` ones: user, rank, item_id, score.

    ``users`` has user and features; ``items`` has item, item_id and features; ``rated`` has user and item.
    Equal scores go to the smaller item_id."""
    cores = users.sparkSession.sparkContext.defaultParallelism
    ub = max(cores, math.ceil(users.count() / users_per_block))
    ib = max(1, math.ceil(items.count() / items_per_block))
    lists = rated.groupBy("user", _block("item", ib).alias("ib")).agg(F.collect_list("item").alias("rated"))
    left = (users.select("user", "features", _each(ib).alias("ib")).join(lists, ["user", "ib"], "left")
            .select(_block("user", ub).alias("ub"), "ib", "user", "features",
                    F.coalesce("rated", F.array().cast("array<int>")).alias("rated")))
    right = items.select(_each(ub).alias("ub"), _block("item", ib).alias("ib"), "item", "item_id", "features")

    def best(a: pa.Table, b: pa.Table) -> pa.Table:
        return _best_of_block(a, b, k)

    found = left.groupBy("ub", "ib").cogroup(right.groupBy("ub", "ib")).applyInArrow(
        best, "user int, item_id long, score float")
    place = F.row_number().over(Window.partitionBy("user").orderBy(F.desc("score"), F.asc("item_id")))
    return found.withColumn("rank", place).where(F.col("rank") <= k).select("user", "rank", "item_id", "score")
