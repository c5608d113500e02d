"""Surrogate keys: dense sequences in a total order, and sparse unique ids.

``sequence_key`` never runs a global window in one task. Rows are range-partitioned
on the order and sorted within each partition; each row's position inside its
partition comes from ``monotonically_increasing_id`` (partition index in the high
bits, row index in the low 33), and the small table of per-partition counts gives
each partition its offset. The numbered rows are first written as a Parquet table
in the shared folder, so the count branch (which reads one column) and the
numbering branch see the same rows even if a task is retried, and lineage is cut.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import work_dir

_ROW_BITS = 33


# Characters of the first text column kept in the range-partitioning key.
RANGE_TEXT_PREFIX = 32


def _order_cols(order: list[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def _range_key(df: DataFrame, order: list[str]) -> list[Column]:
    """A narrow key whose order never contradicts ``order``, for range partitioning.

    Range partitioning samples its key to the driver, so the key must stay small
    even when the order ends in long text. The key takes the leading fixed-width
    columns and then the first text column cut to a prefix, and stops there: for
    rows a < b in ``order`` the key of a is never above the key of b, so rows are
    split into ordered ranges and each range is then sorted on the full order.
    """
    key = []
    for c in order:
        t = df.schema[c].dataType
        if isinstance(t, T.StringType):
            key.append(F.substring(F.col(c), 1, RANGE_TEXT_PREFIX).asc_nulls_first())
            break
        if not isinstance(t, (T.NumericType, T.DateType, T.TimestampType, T.BooleanType)):
            break
        key.append(F.col(c).asc_nulls_first())
    return key or _order_cols(order[:1])


def sequence_key(
    df: DataFrame,
    order: list[str],
    start: int = 1,
    name: str = "songplay_id",
    after: int | None = None,
    width: str | None = None,
) -> DataFrame:
    """Add ``name`` = start, start+1, ... in ``order`` (or after+1, ... when ``after`` is set).

    ``order`` should be total (end with every remaining column); rows equal in all
    of it are interchangeable and get consecutive ids. With ``width``, a row takes as many
    ids as that column says, and gets the first of them.
    """
    spark = df.sparkSession
    first = (after + 1) if after is not None else start
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    path = f"{work_dir(spark, 'sequence')}/numbered"
    (
        df.repartitionByRange(parts, *_range_key(df, order))
        .sortWithinPartitions(*_order_cols(order))
        .withColumn("_rid", F.monotonically_increasing_id())
        .write.parquet(path)
    )
    numbered = spark.read.parquet(path)
    part = F.shiftright(F.col("_rid"), _ROW_BITS)
    place = F.col("_rid") - F.col("_first")
    if width is not None:
        earlier = Window.partitionBy(part).orderBy("_rid").rowsBetween(Window.unboundedPreceding, -1)
        numbered = numbered.withColumn("_place", F.coalesce(F.sum(width).over(earlier), F.lit(0)))
        place = F.col("_place")
    counts = numbered.groupBy(part.alias("_part")).agg(
        (F.count(F.lit(1)) if width is None else F.sum(width)).alias("_n"), F.min("_rid").alias("_first")
    )
    # One row per shuffle partition: bounded by the partition count, so a
    # single-task running sum and a broadcast of the result are safe.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")
    )
    out = numbered.join(F.broadcast(offsets), part == offsets["_part"], "inner")
    ident = F.lit(first) + F.col("_before") + place
    return out.withColumn(name, ident.cast("bigint")).drop("_rid", "_part", "_first", "_before", "_place")


def next_id_after(stored: DataFrame | None, name: str = "songplay_id") -> int | None:
    """Largest stored id, or None for an empty or missing table."""
    if stored is None:
        return None
    row = stored.agg(F.max(name).alias("m")).first()
    return None if row is None or row["m"] is None else int(row["m"])


def unique_key(df: DataFrame, name: str = "songplay_id") -> DataFrame:
    """Add a unique non-negative 64-bit id; values depend on partitioning."""
    return df.withColumn(name, F.monotonically_increasing_id())
