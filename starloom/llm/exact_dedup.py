"""Exact duplicate detection by deterministic block naming.

Texts are cut into fixed-size blocks. Distinct blocks are sorted and get integer names.
Then adjacent names are paired, and distinct pairs are named in turn, until every text
has a single name. Equal texts have equal names and different texts different ones;
nothing rests on a digest having no collisions.

Defined results for odd input: null texts count as empty, and all empty texts are copies
of each other; of copies, the row with the largest ``doc_id`` stays (nulls are smallest);
repeated rows with that id all count as the row that stays; an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.stored import stored

BLOCK_BYTES = 16_384
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only."""
    ascii_only = F.octet_length(text) == F.length(text)
    return F.when(ascii_only, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def named(distinct: DataFrame, *order: str) -> DataFrame:
    """Give each row of ``distinct`` an integer ``name``, in sorted order per partition."""
    return stored(distinct.sortWithinPartitions(*order).withColumn("name", F.monotonically_increasing_id()), "names")


def name_blocks(docs: DataFrame, block_bytes: int, block_hash: Callable[[Column], Column]) -> DataFrame:
    """``row``, ``doc_id``, ``text_sha256``, ``place`` and ``name`` for every block of every text.

    A hash only deals the blocks out. Should different blocks share one, each of them
    has a name of its own, and their rows are matched by content.
    """
    data = F.col("text").cast("binary")
    count = F.greatest(F.lit(1), F.ceil(F.octet_length("text") / block_bytes)).cast("int")
    block = lambda i: F.struct(i.alias("place"), F.substring(F.col("data"), i * block_bytes + 1, F.lit(block_bytes)).alias("block"))
    blocks = (
        docs.select("doc_id", lower_ascii(F.coalesce("text", F.lit(""))).alias("text"))
        .select(F.monotonically_increasing_id().alias("row"), "doc_id", F.sha2(data, 256).alias("text_sha256"), data.alias("data"), count.alias("n"))
        .select("row", "doc_id", "text_sha256", "n", F.explode(F.transform(F.sequence(F.lit(0), F.col("n") - 1), block)).alias("b"))
        .select("row", "doc_id", "text_sha256", "n", "b.place", "b.block", block_hash(F.col("b.block")).alias("hash"))
    )
    found = blocks.groupBy("hash").agg(F.array_sort(F.collect_set("block")).alias("variants"))
    found = found.select("hash", (F.size("variants") > 1).alias("shared"), F.explode("variants").alias("block"))
    names = named(found.select("hash", F.when(F.col("shared"), F.col("block")).alias("variant")), "hash", "variant")
    names = names.withColumnRenamed("hash", "name_hash")
    match = F.col("hash") == F.col("name_hash")
    if not names.where("variant is not null").isEmpty():
        match &= F.col("variant").isNull() | (F.col("variant") == F.col("block"))
    return blocks.join(names, match).select("row", "doc_id", "text_sha256", "n", "place", "name")


def name_texts(docs: DataFrame, block_bytes: int = BLOCK_BYTES, block_hash: Callable[[Column], Column] = F.xxhash64) -> DataFrame:
    """``doc_id``, ``text_sha256`` and the identity (``level``, ``name``) of every row's text."""
    parts = stored(name_blocks(docs, block_bytes, block_hash).withColumn("level", F.lit(0)), "named-blocks")
    done = parts.where("n = 1")
    parts = parts.where("n > 1")
    while not parts.isEmpty():
        side = lambda i: F.max(F.when(F.col("place") % 2 == i, F.col("name")))
        pairs = parts.groupBy("row", "doc_id", "text_sha256", "n", "level", F.floor(F.col("place") / 2).cast("int").alias("place")).agg(
            side(0).alias("first"), F.coalesce(side(1), F.lit(-1)).alias("second")
        )
        pairs = stored(pairs, "pairs")
        names = named(pairs.select(F.col("first").alias("f"), F.col("second").alias("s")).distinct(), "f", "s")
        parts = pairs.join(names, (F.col("first") == F.col("f")) & (F.col("second") == F.col("s"))).select(
            "row", "doc_id", "text_sha256", F.ceil(F.col("n") / 2).cast("int").alias("n"), "place", "name", (F.col("level") + 1).alias("level")
        )
        parts = stored(parts, "named-pairs")
        done = done.unionByName(parts.where("n = 1"))
        parts = parts.where("n > 1")
    return done.select("doc_id", "text_sha256", "level", "name")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of every row.

    Texts are equal if they are identical after lower-casing A to Z only.
    """
    rows = name_texts(docs)
    groups = rows.groupBy(F.col("level").alias("l"), F.col("name").alias("n")).agg(
        F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")
    )
    groups = stored(groups, "copy-groups")  # lets Spark split large groups in the join below
    return rows.join(groups, (F.col("level") == F.col("l")) & (F.col("name") == F.col("n"))).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )
