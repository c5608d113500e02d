"""Merkle manifest of a dataset: one root digest, and a short proof for every row.

The rows of each group are the leaves of a tree, in order. Each three consecutive nodes
have a parent, the digest of their digests, up to the group's root. The roots of the
groups are in turn the leaves of one tree, whose root stands for the whole dataset.

A tree is cut into aligned subtrees of ``HEIGHT`` levels. The nodes of a subtree are
stored in van Emde Boas order: the tree is split at half its height, the top part comes
first, then the bottom parts one by one, and each part is laid out in the same way.
Arithmetic on the address finds a node, so there are no pointers. The roots of the
subtrees are the leaves of the next tier of subtrees, so a tier costs one shuffle, and
each has a small part of the rows of the one below.

Defined results for odd input: null fields differ from empty ones; rows without an order
key come first; a null group is a group of its own and comes first; repeated rows are
leaves of their own, with equal digests but not equal proofs. An empty table gives an
empty result. All columns of the rows are kept, whatever their names.
"""

from __future__ import annotations

import hashlib
import json
from functools import cache, reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import stored
from starloom.operators.keys import sequence_key

ARITY = 3
#: Levels of a subtree above its leaves.
HEIGHT = 4
BLOCK = ARITY**HEIGHT
#: More levels than any table of 64-bit row numbers needs.
MOST_LEVELS = 40
NO_SIBLINGS = "array<struct<before:string,after:string>>"


def row_digest(*fields: Column) -> Column:
    """SHA-256 of the fields' UTF-8 lengths and values; ``-`` stands for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def nodes_in(levels: int) -> int:
    return (ARITY**levels - 1) // (ARITY - 1)


@cache
def address(levels: int, depth: int, place: int) -> int:
    """Where node ``place`` of those at ``depth`` below the root is stored in a tree of ``levels``."""
    if levels == 1:
        return 0
    top = levels // 2
    if depth < top:
        return address(top, depth, place)
    part, inside = divmod(place, ARITY ** (depth - top))
    return nodes_in(top) + part * nodes_in(levels - top) + address(levels - top, depth - top, inside)


def subtree(leaves: list[str], height: int) -> list[str]:
    """All nodes above and including up to ``ARITY ** height`` leaves, at their addresses."""
    nodes = [""] * nodes_in(height + 1)
    for depth in range(height, -1, -1):
        for place, digest in enumerate(leaves):
            nodes[address(height + 1, depth, place)] = digest
        runs = ("".join(leaves[i : i + ARITY]) for i in range(0, len(leaves), ARITY))
        leaves = [hashlib.sha256(run.encode()).hexdigest() for run in runs]
    return nodes


def depth_of(size: Column) -> Column:
    """Levels above the leaves of a tree with ``size`` of them."""
    return reduce(Column.__add__, [(size > ARITY**k).cast("int") for k in range(MOST_LEVELS)])


def siblings(nodes: Column, height: Column, place: Column) -> Column:
    """The siblings ``before`` and ``after`` leaf ``place`` of a stored subtree and each node above it."""
    table = [[[address(h + 1, h - up, i) for i in range(ARITY ** (h - up))] for up in range(h)] for h in range(HEIGHT + 1)]
    addresses = F.get(F.from_json(F.lit(json.dumps(table)), "array<array<array<int>>>"), height)
    levels = []
    for up in range(HEIGHT):
        own = F.floor(place / ARITY**up).cast("int")
        node = lambda i: F.coalesce(F.get(nodes, F.get(F.get(addresses, F.lit(up)), own - own % ARITY + i)), F.lit(""))
        before = F.concat(*[F.when(own % ARITY > i, node(i)).otherwise("") for i in range(ARITY - 1)])
        after = F.concat(*[F.when(own % ARITY < i, node(i)).otherwise("") for i in range(1, ARITY)])
        levels.append(F.when(height > up, F.struct(before.alias("before"), after.alias("after"))))
    return F.array_compact(F.array(*levels))


def build(leaves: DataFrame) -> list[DataFrame]:
    """Tiers of subtrees over ``leaves`` (``tree``, its ``size``, ``place`` from 0, ``digest``, others).

    Each tier has a row per subtree: ``block`` is its place among those of its tree, and
    ``leaves`` are its leaves with their other columns.
    """
    tiers: list[DataFrame] = []
    layout = F.pandas_udf(
        lambda digests, heights: pd.Series([subtree(list(d), h) for d, h in zip(digests, heights, strict=True)]), "array<string>"
    )
    while not tiers or not leaves.isEmpty():
        done = HEIGHT * len(tiers)
        carried = [c for c in leaves.columns if c not in ("tree", "size", "place")]
        leaf = F.struct((F.col("place") % BLOCK).cast("int").alias("at"), *carried)
        # Dealt out by block, whatever came before, because one tree may have most of the rows.
        dealt = leaves.withColumn("block", F.floor(F.col("place") / BLOCK)).repartition("tree", "block")
        blocks = dealt.groupBy("tree", "size", "block").agg(F.collect_list(leaf).alias("leaves"))
        blocks = blocks.withColumn("leaves", F.array_sort("leaves", lambda a, b: a["at"] - b["at"]))
        height = F.least(F.lit(HEIGHT), depth_of(F.col("size")) - done)
        is_top = depth_of(F.col("size")) <= done + HEIGHT
        blocks = blocks.select("*", height.alias("height"), is_top.alias("is_top"))
        tiers.append(stored(blocks.withColumn("nodes", layout("leaves.digest", "height")), "subtrees"))
        leaves = tiers[-1].where("not is_top").select("tree", "size", F.col("block").alias("place"), F.get("nodes", F.lit(0)).alias("digest"))
    return tiers


def roots(tiers: list[DataFrame]) -> DataFrame:
    """``tree`` and ``root`` of every tree."""
    return reduce(DataFrame.unionByName, [t.where("is_top").select("tree", F.get("nodes", F.lit(0)).alias("root")) for t in tiers])


def paths(tiers: list[DataFrame], above: DataFrame) -> DataFrame:
    """Every leaf of the lowest tier as ``leaf``, with the ``path`` of siblings from it to the top.

    ``above`` has the path that goes on from the root of each ``tree``, and other columns to keep.
    """
    kept = [c for c in above.columns if c not in ("tree", "path")]
    higher = None
    for tier in reversed(tiers):
        found = tier.where("is_top").join(above, "tree")
        if higher is not None:
            found = found.unionByName(tier.where("not is_top").join(higher, ["tree", "block"]))
        found = found.select("tree", "block", "nodes", "height", "path", *kept, F.explode("leaves").alias("leaf"))
        path = F.concat(siblings(F.col("nodes"), F.col("height"), F.col("leaf.at")), "path")
        place = (F.col("block") * BLOCK + F.col("leaf.at")).alias("block")
        higher = found.select("tree", place, "leaf", path.alias("path"), *kept)
        lowest, higher = higher, higher.drop("leaf")
    return lowest.select("leaf", "path", *kept)


def prove(rows: DataFrame, digest: str = "leaf", group: str = "source", order: str = "doc_id") -> DataFrame:
    """``row`` (all columns of a row), ``subroot`` of its group, ``root`` of all, and its ``path``.

    Rows of a group are ordered by ``order``, then by digest.
    """
    rows = stored(rows.select(F.struct("*").alias("row")), "leaves")
    groups = rows.groupBy(F.col(f"row.{group}").alias("group")).agg(F.count("*").alias("size"))
    groups = stored(sequence_key(groups, ["group"], start=0, name="tree"), "groups")
    numbered = rows.join(groups, F.col(f"row.{group}").eqNullSafe(F.col("group"))).select(
        "tree", "size", F.col(f"row.{order}").alias("key"), F.col(f"row.{digest}").alias("digest"), "row"
    )
    numbered = sequence_key(numbered, ["tree", "key", "digest"], start=0, name="rank")
    first = stored(numbered.groupBy("tree").agg(F.min("rank").alias("first")), "first-ranks")
    tiers = build(numbered.join(first, "tree").select("tree", "size", (F.col("rank") - F.col("first")).alias("place"), "digest", "row"))

    subroots = roots(tiers)
    tops = subroots.select(F.lit(0).alias("tree"), F.lit(groups.count()).alias("size"), F.col("tree").alias("place"), F.col("root").alias("digest"), F.col("tree").alias("of"))
    outer = build(tops)
    end = roots(outer).select("tree", "root", F.from_json(F.lit("[]"), NO_SIBLINGS).alias("path"))
    above = paths(outer, end).select(F.col("leaf.of").alias("tree"), F.col("leaf.digest").alias("subroot"), "root", "path")
    return paths(tiers, above).select("leaf.row", "subroot", "root", "path")


def fold(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf's digest and its path."""
    return F.aggregate(path, leaf, lambda digest, level: F.sha2(F.concat(level["before"], digest, level["after"]), 256))


def path_digest(path: Column) -> Column:
    """SHA-256 of all siblings of a path, from the leaf to the root."""
    return F.sha2(F.array_join(F.transform(path, lambda level: F.concat(level["before"], level["after"])), ""), 256)
