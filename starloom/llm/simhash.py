"""Near-duplicate detection by SimHash fingerprints and a binary trie self-join.

All distinct fingerprints form a binary trie. The join walks pairs of trie nodes of equal
depth together, adds up the bits in which their paths differ, and drops a pair as soon as
that exceeds the allowed distance.

Spark deals the walk out. Of ``max_bits + 1`` segments of a fingerprint, two linked
fingerprints share at least one. So each fingerprint goes to one node per segment, with
that segment's bits in front, and each node is joined with itself. Nodes with very many
fingerprints are first split into pairs of child nodes by the same rule.

Defined results for odd input: null texts count as empty; a text without words has
fingerprint zero, which links like any other; repeated rows share a fingerprint; a null
``doc_id`` never names a component unless it has no other id; an empty table gives an
empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.components import components
from starloom.llm.stored import stored

BITS = 64
SEED = 42
SHINGLE_WORDS = 3
MAX_BITS = 2
#: Nodes with more fingerprints are split; each split adds this many levels.
NODE_FINGERPRINTS = 50_000
SPLIT_LEVELS = 8
#: Shingles and node pairs that are handled at once in a task.
CHUNK = 1 << 17


def fingerprint_text(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Signed 64-bit SimHash: each bit is 1 if over half of the shingles' hashes have it."""
    words = (text or "").encode().lower().split()  # on bytes: A-Z, and ASCII white space
    if not words:
        return 0
    count = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, count, CHUNK):
        part = words[start : min(start + CHUNK, count) + shingle_words - 1]
        shingles = map(b" ".join, zip(*(part[i:] for i in range(min(shingle_words, len(part)))), strict=False))
        if len(words) < shingle_words:
            shingles = [b" ".join(words)]
        hashes = b"".join([xxhash.xxh64_digest(s, SEED) for s in shingles])
        ones += np.unpackbits(np.frombuffer(hashes, dtype=np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > count).view(">i8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint_text(t, shingle_words) for t in texts], dtype="int64")

    return F.pandas_udf(fingerprints, "long")(text)


def hex_digits(value: Column) -> Column:
    return F.lpad(F.lower(F.hex(value)), 16, "0")


def trie_nodes(prints: DataFrame, max_bits: int) -> DataFrame:
    """One row per fingerprint and segment: the trie node that holds it.

    ``path`` is the fingerprint with that segment turned to the front. A node pair is
    (``segment``, ``depth``, ``left``, ``right``, ``spent`` bits); ``side`` says on which
    side of it the fingerprint lies: 0 left, 1 right, 2 both, when the nodes are the same.
    """
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 2)]
    rows = []
    for i, (start, end) in enumerate(zip(edges, edges[1:], strict=False)):
        turned = F.col("print") if start == 0 else F.shiftleft("print", start).bitwiseOR(F.shiftrightunsigned("print", BITS - start))
        node = F.shiftrightunsigned(turned, BITS - (end - start))
        rows.append(
            F.struct(
                F.lit(i).alias("segment"), F.lit(end - start).alias("depth"), node.alias("left"), node.alias("right"),
                F.lit(0).alias("spent"), F.lit(2).alias("side"), turned.alias("path"),
            )
        )
    return prints.select(F.explode(F.array(*rows)).alias("n")).select("n.*")


NODE_PAIR = ["segment", "depth", "left", "right", "spent"]


def split_hot_nodes(nodes: DataFrame, max_bits: int, most: int) -> DataFrame:
    """Replace node pairs with more than ``most`` fingerprints by pairs of their children."""
    done = []
    while True:
        counts = nodes.groupBy(*NODE_PAIR).agg(F.count("*").alias("members")).where(F.col("members") > most)
        counts = stored(counts.where(F.col("depth") <= BITS - SPLIT_LEVELS), "hot-nodes")
        if counts.isEmpty():
            done.append(nodes)
            break
        done.append(nodes.join(counts, NODE_PAIR, "left_anti"))
        child = F.shiftrightunsigned(F.call_function("shiftleft", F.col("path"), F.col("depth")), BITS - SPLIT_LEVELS)
        masks = F.array(*[F.lit(m).cast("long") for m in range(1 << SPLIT_LEVELS) if m.bit_count() <= max_bits])
        hot = nodes.join(counts.drop("members"), NODE_PAIR).withColumn("child", child)
        hot = hot.withColumn("mask", F.explode(F.filter(masks, lambda m: F.bit_count(m) + F.col("spent") <= max_bits)))
        other = F.col("child").bitwiseXOR(F.col("mask"))
        to_right = (F.col("side") == 1) | (F.col("side") == 2) & (F.col("child") > other)
        down = lambda node, step: F.shiftleft(node, SPLIT_LEVELS).bitwiseOR(step)
        nodes = stored(
            hot.select(
                "segment", (F.col("depth") + SPLIT_LEVELS).alias("depth"),
                down("left", F.when(to_right, other).otherwise(F.col("child"))).alias("left"),
                down("right", F.when(to_right, F.col("child")).otherwise(other)).alias("right"),
                (F.col("spent") + F.bit_count("mask")).alias("spent"),
                F.when((F.col("side") == 2) & (F.col("mask") == 0), 2).when(to_right, 1).otherwise(0).alias("side"),
                "path",
            ),
            "child-nodes",
        )
    result = done[0]
    for part in done[1:]:
        result = result.unionByName(part)
    return result


def joined_pairs(paths: np.ndarray, roots: np.ndarray, budget: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Walk node pairs together; give the indexes of paths that differ in few enough bits.

    ``paths`` is sorted within each node. ``roots`` has a row per node pair: the ranges of
    its left and right paths, and the bits spent. The walk goes down chunk by chunk, so
    its memory does not depend on how many pairs there are.
    """
    zeros: dict[int, np.ndarray] = {}

    def middle(low: np.ndarray, high: np.ndarray, depth: int) -> np.ndarray:
        if depth not in zeros:
            bit = (paths >> np.uint64(BITS - 1 - depth)) & np.uint64(1)
            zeros[depth] = np.concatenate([[0], np.cumsum(bit == 0)])
        return low + zeros[depth][high] - zeros[depth][low]

    waiting = [(0, roots[i : i + CHUNK]) for i in range(0, len(roots), CHUNK)]
    while waiting:
        depth, pairs = waiting.pop()
        a, a_end, b, b_end, _ = pairs.T
        single = (a_end - a == 1) & (b_end - b == 1)
        if depth == BITS:
            single[:] = True
        if single.any():
            x, y = a[single], b[single]
            near = (x != y) & (np.bitwise_count(paths[x] ^ paths[y]) <= budget)
            yield x[near], y[near]
            pairs = pairs[~single]
        if not len(pairs):
            continue
        a, a_end, b, b_end, spent = pairs.T
        a_mid, b_mid = middle(a, a_end, depth), middle(b, b_end, depth)
        same = a == b
        children = np.concatenate(
            [
                np.stack([a, a_mid, b, b_mid, spent], 1),
                np.stack([a_mid, a_end, b_mid, b_end, spent], 1),
                np.stack([a, a_mid, b_mid, b_end, spent + 1], 1),
                np.stack([a_mid, a_end, b, b_mid, spent + 1], 1)[~same],
            ]
        )
        lone = (children[:, 0] == children[:, 2]) & (children[:, 1] - children[:, 0] == 1)
        full = (children[:, 1] > children[:, 0]) & (children[:, 3] > children[:, 2])
        children = children[full & ~lone & (children[:, 4] <= budget)]
        waiting += [(depth + 1, children[i : i + CHUNK]) for i in range(0, len(children), CHUNK)]


def star_roots(count: int, pairs: Iterator[tuple[np.ndarray, np.ndarray]]) -> np.ndarray:
    """The smallest index that each index reaches over the pairs."""
    root = np.arange(count)
    for a, b in pairs:
        while len(a):
            x, y = root[a], root[b]
            apart = x != y
            a, b, x, y = a[apart], b[apart], x[apart], y[apart]
            np.minimum.at(root, np.maximum(x, y), np.minimum(x, y))
            while (root[root] != root).any():
                root = root[root]
    return root


def node_links(batches: Iterator[pa.RecordBatch], max_bits: int) -> Iterator[pa.RecordBatch]:
    """Join the node pairs of a partition, which comes sorted by node pair.

    Gives links ``a``, ``b`` that connect what the found pairs connect, one per
    fingerprint at most instead of one per pair.
    """
    edges = [BITS * i // (max_bits + 1) for i in range(max_bits + 1)]

    def links(table: pa.Table) -> pa.RecordBatch:
        columns = {c: table[c].to_numpy() for c in [*NODE_PAIR, "side", "path"]}
        path = columns["path"].view(np.uint64)
        keys = np.stack([columns[c].astype(np.int64) for c in NODE_PAIR], 1)
        group = np.concatenate([[0], np.cumsum((keys[1:] != keys[:-1]).any(1))])
        many = np.bincount(group)[group] > 1
        path, group, side, spent, segment = (x[many] for x in (path, group, columns["side"], columns["spent"], columns["segment"]))
        if not len(path):
            return pa.RecordBatch.from_pydict({"a": pa.array([], pa.int64()), "b": pa.array([], pa.int64())})
        order = np.lexsort((path, side, group))
        path, group, side, spent, segment = (x[order] for x in (path, group, side, spent, segment))
        starts = np.flatnonzero(np.concatenate([[True], (group[1:] != group[:-1]) | (side[1:] != side[:-1])]))
        ends = np.concatenate([starts[1:], [len(path)]])
        both = side[starts] == 2
        left = np.flatnonzero((side[starts] == 0) & (np.append(group[starts][1:], -1) == group[starts]))
        roots = np.concatenate(
            [
                np.stack([starts[both], ends[both], starts[both], ends[both], 0 * starts[both]], 1),
                np.stack([starts[left], ends[left], starts[left + 1], ends[left + 1], 0 * left], 1),
            ]
        )
        # The bits on the way to a node are in its paths, so each walk starts at the top.
        root = star_roots(len(path), joined_pairs(path, roots, max_bits))
        turn = np.array(edges, dtype=np.uint64)[segment]
        back = np.where(turn == 0, path, (path >> turn) | (path << (np.uint64(BITS) - np.maximum(turn, np.uint64(1)))))
        linked = np.flatnonzero(root != np.arange(len(path)))
        a, b = back[linked].view(np.int64), back[root[linked]].view(np.int64)
        return pa.RecordBatch.from_pydict({"a": a, "b": b})

    held: list[pa.RecordBatch] = []
    rows = 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= 4 * NODE_FINGERPRINTS:
            table = pa.Table.from_batches(held)
            keys = np.stack([table[c].to_numpy().astype(np.int64) for c in NODE_PAIR], 1)
            cut = int(np.flatnonzero((keys != keys[-1]).any(1)).max(initial=-1)) + 1  # the last node may go on
            if cut:
                yield links(table.slice(0, cut))
            held = table.slice(cut).combine_chunks().to_batches()
            rows = table.num_rows - cut
    if held:
        yield links(pa.Table.from_batches(held))


def print_links(prints: DataFrame, max_bits: int = MAX_BITS, most: int = NODE_FINGERPRINTS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct ``print`` values ``max_bits`` or less apart."""
    nodes = split_hot_nodes(trie_nodes(prints, max_bits), max_bits, most)
    dealt = nodes.repartition(*NODE_PAIR).sortWithinPartitions(*NODE_PAIR)
    return dealt.mapInArrow(lambda batches: node_links(batches, max_bits), "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``doc_id``, ``print`` (signed 64-bit fingerprint) and ``component_id`` of every row.

    Two documents are linked if their fingerprints differ in at most ``max_bits`` bits;
    ``component_id`` is the smallest ``doc_id`` that links lead to.
    """
    prints = stored(docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("print")), "fingerprints")
    distinct = stored(prints.groupBy("print").agg(F.min("doc_id").alias("least_id")), "distinct-prints")
    roots = components(print_links(distinct.select("print"), max_bits))
    rooted = distinct.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "least_id", F.coalesce("root", "print").alias("root")
    )
    named = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = rooted.join(named, "root").select(F.col("print").alias("p"), "component_id")
    return prints.join(named, F.col("print") == F.col("p")).select("doc_id", "print", "component_id")
