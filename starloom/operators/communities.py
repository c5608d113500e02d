"""Communities of a graph: groups of nodes with many links inside and few between them.

Nodes move to the neighbouring community that raises modularity most. Then each community
becomes one node, and the search goes on among these, as in the Louvain method. That method
moves one node after the other. Here many move at once, each judging by where the others
were before. If all did, neighbours would keep swapping places, so only one node in
``TURNS`` moves at a time, and a level that makes the result worse is dropped.

No task holds all links of a node or all members of a community: both are only summed.
The many steps shuffle their joins. Broadcasts would bring the nodes to the driver each time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.sinks import stage_parquet
from starloom.session import temporary_folders, work_dir

TURNS = 4
#: A level ends when fewer nodes than this share moved while each had its turn, or after so many cycles.
FEW_MOVES = 0.01
MOST_CYCLES = 8


def _stored(df: DataFrame, name: str) -> DataFrame:
    return stage_parquet(df, work_dir(df.sparkSession, name))


def _join(left: DataFrame, right: DataFrame, key: str, how: str = "inner") -> DataFrame:
    return left.join(right.hint("merge"), key, how)


def _moved(state: DataFrame, links: DataFrame, ends: int, cycle: int, turn: int) -> DataFrame:
    """``state`` after the nodes whose turn it is have moved; ``moved`` marks those that did."""
    movers = state.where(F.pmod(F.xxhash64("node", F.lit(cycle)), F.lit(TURNS)) == turn).select("node", "degree", "community")
    near = _join(links, movers.select(F.col("node").alias("a")), "a")
    near = _join(near, state.select(F.col("node").alias("b"), "community"), "b")
    # Staying is an option too, also without a link into the own community.
    options = near.select(F.col("a").alias("node"), F.col("community").alias("option"), "weight")
    options = options.unionByName(movers.select("node", F.col("community").alias("option"), F.lit(0).cast("bigint").alias("weight")))
    options = _join(options.groupBy("node", "option").agg(F.sum("weight").alias("weight")), movers, "node")
    degrees = state.groupBy(F.col("community").alias("option")).agg(F.sum("degree").alias("total"))
    stays = F.col("option") == F.col("community")
    others = F.col("total") - F.when(stays, F.col("degree")).otherwise(0)
    gain = F.col("weight") - others * F.col("degree") / F.lit(float(ends))
    best = _join(options, degrees, "option").groupBy("node").agg(F.max_by("option", F.struct(gain, stays, "option")).alias("best"))
    chosen = F.coalesce("best", "community")
    return _join(state.drop("moved"), best, "node", "left").select(
        "node", "degree", chosen.alias("community"), (chosen != F.col("community")).alias("moved")
    )


def _settled(links: DataFrame, nodes: DataFrame, ends: int) -> DataFrame:
    """``node``, ``degree`` and ``community`` when hardly a node wants to move any more."""
    state = nodes.withColumn("community", F.col("node"))
    few = nodes.count() * FEW_MOVES
    for cycle in range(MOST_CYCLES):
        moves = 0
        for turn in range(TURNS):
            state = _stored(_moved(state, links, ends, cycle, turn), "communities")
            moves += state.where("moved").count()
        if moves <= few:
            break
    return state


def _connected(links: DataFrame, members: DataFrame) -> DataFrame:
    """``node`` and ``community``, named by its least node; parts without a link between them are split.

    Each node takes the least name among its neighbours, then the name which that one has.
    """
    of = lambda end: members.select(F.col("node").alias(end), F.col("community").alias(f"of_{end}"))
    inside = _stored(_join(_join(links, of("a"), "a"), of("b"), "b").where("of_a = of_b").select("a", "b"), "inside")
    names = _stored(members.select("node", F.col("node").alias("name")), "names")
    while True:
        least = _join(inside, names.select(F.col("node").alias("b"), "name"), "b").groupBy(F.col("a").alias("node")).agg(F.min("name").alias("least"))
        near = _stored(_join(names, least, "node", "left").select("node", "name", F.least("name", "least").alias("near")), "near")
        further = near.select(F.col("node").alias("near"), F.col("near").alias("next"))
        renamed = _stored(_join(near, further, "near").select("node", F.col("next").alias("name"), (F.col("next") != F.col("name")).alias("changed")), "names")
        names = renamed.drop("changed")
        if renamed.where("changed").isEmpty():
            return names.withColumnRenamed("name", "community")


def communities(links: DataFrame) -> DataFrame:
    """``node`` and ``community``, the least node in it, of all nodes of ``links(a, b)``.

    Each link is listed once, in either direction, and joins two different nodes. The members
    of a community are connected by links inside it. The result is stored in the shared folder.
    """
    result = work_dir(links.sparkSession, "communities")
    with temporary_folders(links.sparkSession):
        both = _stored(links.select("a", "b").union(links.select("b", "a")).withColumn("weight", F.lit(1).cast("bigint")), "links")
        level, ends = both, both.count()
        nodes = _stored(both.groupBy(F.col("a").alias("node")).agg(F.sum("weight").alias("degree")), "nodes")
        members = nodes.select("node", F.col("node").alias("community"))
        reached = None
        while ends:
            state = _settled(level, nodes, ends)
            of = lambda end, state=state: state.select(F.col("node").alias(end), F.col("community").alias(f"of_{end}"))
            between = _join(_join(level, of("a"), "a"), of("b"), "b").where("of_a <> of_b")
            level = _stored(between.groupBy(F.col("of_a").alias("a"), F.col("of_b").alias("b")).agg(F.sum("weight").alias("weight")), "links")
            nodes = _stored(state.groupBy(F.col("community").alias("node")).agg(F.sum("degree").alias("degree")), "nodes")
            outside = level.agg(F.sum("weight")).first()[0] or 0
            modularity = 1 - outside / ends - nodes.agg(F.sum(F.pow(F.col("degree") / ends, F.lit(2)))).first()[0]
            if reached is not None and modularity <= reached + 1e-6:
                break
            reached = modularity
            moved = state.select(F.col("node").alias("community"), F.col("community").alias("joined"))
            members = _stored(_join(members, moved, "community").select("node", F.col("joined").alias("community")), "members")
        return stage_parquet(_connected(both, members), result)
