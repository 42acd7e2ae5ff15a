"""Prefix trie of conversations: which openings they share, and what sharing saves.

A node is a distinct sequence of first turns.  The trie is built by van Emde Boas's
recursion.  Every sequence is cut at half its depth.  The part above the cut gets a
name, which is the root of the forest below it, so that the upper trie and all lower
forests are tries of half the height and are built at the same time.  Totals take the
same way back: each lower forest's total is grafted onto the turns above the cut.

A level of the recursion is one aggregation and one join over all conversations.
Rows meet in pairs, never by conversation, so neither a very long conversation nor an
opening that most conversations share ends up in one task.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelpulse.llm.tables import join_found, map_rows, save

NODE = ["depth", "x", "y"]  # x and y are the 128-bit name of a sequence of turns
_IDS_PER_BLOCK_BITS = 12


def place_turns(turns: DataFrame) -> DataFrame:
    """(conv_id, depth, x, y, n_bytes): the place of each turn in its conversation, from 1,
    a fingerprint of place, role and text, and the text's length in UTF-8.

    Rows are sorted over the whole table, then numbered within each task's part of a
    conversation."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    thin = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", role.alias("role"),
        F.xxhash64(F.lit(1), role, text).alias("x"), F.xxhash64(F.lit(2), role, text).alias("y"),
        F.octet_length(text).cast("long").alias("n_bytes"))
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "x", "y"]
    rows = save(thin.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("at")), "turns-in-order")
    parts = rows.groupBy("conv_id", "part").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = F.expr("sum(n) over (partition by conv_id order by part) - n")
    depth = F.col("at") - F.col("first") + F.col("earlier") + 1
    return (rows.join(parts.withColumn("earlier", earlier), ["conv_id", "part"])
            .select("conv_id", depth.alias("depth"), F.xxhash64(depth, "x").alias("x"),
                    F.xxhash64(depth, "y").alias("y"), "n_bytes"))


def across_cuts(rows: DataFrame, values: list[str], deepest: int, add: Callable[[Column, Column], Column],
                above: bool) -> DataFrame:
    """Adds to each row of (conv_id, depth, values) the sum of every value over all turns
    above it, or below it, in its conversation, as ``other_<value>``.

    Neighbouring blocks of turns are joined until one block holds a conversation; then
    every block is cut in half again, and one half gets the other's sum."""
    names = [f"other_{v}" for v in values]
    blocks, cuts = rows.select("conv_id", F.col("depth").alias("block"), *values), []
    while deepest > 0:
        lower = F.col("block") % 2 == 1
        halves = [F.max(F.when(lower == side, F.col(v))).alias(f"{v}{int(side)}")
                  for v in values for side in (False, True)]
        pairs = save(blocks.groupBy("conv_id", F.shiftright("block", 1).alias("block")).agg(*halves), "trie-cuts")
        cuts.append(pairs)
        blocks = pairs.select("conv_id", "block", *[
            add(F.coalesce(f"{v}0", F.lit(0)), F.coalesce(f"{v}1", F.lit(0))).alias(v) for v in values])
        deepest //= 2
    outside = blocks.select("conv_id", "block", *[F.lit(0).cast("long").alias(c) for c in names])
    for pairs in reversed(cuts):
        def half(side: int) -> Column:
            gets = side == 1 if above else side == 0
            sums = [add(F.col(c), F.coalesce(f"{v}{1 - side}", F.lit(0))) if gets else F.col(c)
                    for v, c in zip(values, names)]
            here = F.struct((F.col("block") * 2 + side).alias("block"), *[s.alias(c) for s, c in zip(sums, names)])
            return F.when(F.col(f"{values[0]}{side}").isNotNull(), here)
        outside = (pairs.join(outside, ["conv_id", "block"])
                   .select("conv_id", F.explode(F.array_compact(F.array(half(0), half(1)))).alias("half"))
                   .select("conv_id", "half.*"))
    return rows.join(outside.withColumnRenamed("block", "depth"), ["conv_id", "depth"])


def id_digests(ends: DataFrame) -> DataFrame:
    """SHA-256, per node, of the ids in ``ends`` in ascending order, joined by commas.

    Ids are joined in blocks of near ones first; a node's blocks then pass through one
    task, one at a time, since the hash depends on their order."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv_id")), lambda c: c.cast("string")), ",")
    blocks = ends.groupBy(*NODE, F.shiftright("conv_id", _IDS_PER_BLOCK_BITS).alias("block")).agg(ids.alias("ids"))

    def rows(read: Iterator[tuple]) -> Iterator[tuple]:
        node, digest = None, hashlib.sha256()
        for *here, text in read:
            if here != node:
                if node:
                    yield *node, digest.hexdigest()
                node, digest = here, hashlib.sha256(text.encode())
            else:
                digest.update(b"," + text.encode())
        if node:
            yield *node, digest.hexdigest()

    return map_rows(blocks.repartition(*NODE).sortWithinPartitions(*NODE, "block").select(*NODE, "ids"), rows,
                    "depth long, x long, y long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node of the trie over ``turns`` (conv_id, turn, role, text).

    Columns: conv_id (the smallest that starts with the node's turns), depth,
    parent_conv_id (null for the root), n_convs, n_children, n_leaves (nodes without
    children in the node's subtree, itself included), saved_tokens (bytes of text that
    need not be stored again, over the subtree) and ends_sha256 (of the sorted ids of
    conversations that end here).

    Turns are taken by number, null first; turns with the same number follow each other
    by role and a fingerprint of their text, and repeated rows are turns of their own.
    Null roles and texts are empty ones.  Rows without a conv_id are left out, and other
    columns are ignored.  ``conversations`` may name ids (conv_id) that have no turns: they
    end at the root.  Without any conversation there is no node."""
    placed = place_turns(turns)
    ids = placed.select("conv_id") if conversations is None else placed.select("conv_id").union(
        conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")))
    none = F.lit(0).cast("long")
    rows = save(placed.unionByName(ids.distinct().select(
        "conv_id", *[none.alias(c) for c in ("depth", "x", "y", "n_bytes")])), "placed-turns")
    deepest = rows.agg(F.max("depth")).first()[0] or 0

    named = across_cuts(rows, ["x", "y"], deepest, lambda a, b: a.bitwiseXOR(b), above=True)
    named = save(named.select("conv_id", "depth", *[F.col(c).bitwiseXOR(F.col(f"other_{c}")).alias(c) for c in "xy"],
                              F.col("other_x").alias("up_x"), F.col("other_y").alias("up_y"), "n_bytes"), "named-turns")
    nodes = save(named.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *[F.max(c).alias(c) for c in ("up_x", "up_y", "n_bytes")]), "trie-nodes")
    children = nodes.where("depth > 0").groupBy(
        (F.col("depth") - 1).alias("depth"), F.col("up_x").alias("x"), F.col("up_y").alias("y")).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = save(nodes.join(children, NODE, "left").na.fill(0, ["n_children"]), "trie-nodes")

    # A node's own figures stand at one of its conversations; all others that pass it have 0.
    own = nodes.select("conv_id", "depth", (F.col("n_children") == 0).cast("long").alias("leaves"),
                       ((F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved"))
    figures = ["leaves", "saved", "turns"]
    counted = save(named.select("conv_id", *NODE).join(own, ["conv_id", "depth"], "left").na.fill(0, figures[:2])
                   .withColumn("turns", F.lit(1).cast("long")), "own-figures")
    grafted = save(across_cuts(counted, figures, deepest, lambda a, b: a + b, above=False), "grafted-figures")
    totals = grafted.groupBy(*NODE).agg(
        F.sum(F.col("leaves") + F.col("other_leaves")).alias("n_leaves"),
        F.sum(F.col("saved") + F.col("other_saved")).alias("saved_tokens"))
    ends = id_digests(grafted.where("other_turns = 0").select("conv_id", *NODE))

    parents = nodes.where("n_children > 0").select(
        F.struct("depth", "x", "y").alias("parent"), F.col("conv_id").alias("parent_conv_id"),
        F.col("n_children").alias("siblings"))
    up = F.when(F.col("depth") > 0, F.struct((F.col("depth") - 1).alias("depth"), F.col("up_x").alias("x"),
                                             F.col("up_y").alias("y")))
    full = nodes.join(totals, NODE).join(ends, NODE, "left").withColumn("parent", up)
    return join_found(full, parents, "parent", "siblings", "conv_id").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
