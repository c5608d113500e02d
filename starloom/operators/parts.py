"""Tables kept in parts by a key, so that a merge rewrites only the parts it touches.

Plain Parquet has no merge. Here each row lies in a folder chosen by its key's hash. A merge
reads the folders of the keys in a batch and writes those anew; all other files stay.

Folders are not replaced atomically, so the new rows are first written next to the table.
If the replacement breaks off, the same batch finds them there and only repeats that step.
A merged batch leaves that place empty.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.session import folder_names
from starloom.sources.json import path_exists

#: Parts of a table. More of them make small merges cheaper, and large ones slower.
PARTS = 32


def part_of(key: str, parts: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")


def _with_part(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema.fields, T.StructField("part", T.IntegerType())])


def read_parts(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of a table; none if nothing was merged into it yet."""
    if not path_exists(spark, table):
        return spark.createDataFrame([], _with_part(schema))
    return spark.read.schema(_with_part(schema)).parquet(table)


def merge_parts(
    table: str,
    batch: DataFrame,
    batch_id: int,
    key: str,
    schema: T.StructType,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    parts: int = PARTS,
    before_replacing: Callable[[DataFrame, DataFrame], None] | None = None,
) -> None:
    """Replace the stored rows of the parts that ``batch`` touches by ``merge(stored, batch)``.

    ``merge`` gets all stored rows of these parts, and returns at least one row for each key
    that it gets. Repeating the last batch, whole or broken off, changes nothing if merging
    its rows twice is the same as merging them once.

    ``before_replacing`` gets the stored and the new rows of the parts while both exist. It
    may be called again for a batch that is repeated, and then finds no difference if the
    replacement was complete.
    """
    spark = batch.sparkSession
    pending = f"{table}_pending"
    columns = schema.fieldNames()
    if path_exists(spark, f"{pending}/_SUCCESS") and path_exists(spark, f"{pending}/batch_id={batch_id}"):
        touched = [int(name.removeprefix("part=")) for name in folder_names(spark, f"{pending}/batch_id={batch_id}")]
    else:
        touched = [r["part"] for r in batch.select(part_of(key, parts).alias("part")).distinct().collect()]
        if not touched:
            return
        stored = read_parts(spark, table, schema).where(F.col("part").isin(touched)).drop("part")
        merged = merge(stored, batch).select(*columns, F.lit(batch_id).alias("batch_id"), part_of(key, parts).alias("part"))
        merged.repartition("part").write.mode("overwrite").partitionBy("batch_id", "part").parquet(pending)
    merged = spark.read.schema(_with_part(schema)).parquet(f"{pending}/batch_id={batch_id}")
    if before_replacing:
        before_replacing(read_parts(spark, table, schema).where(F.col("part").isin(touched)).drop("part"), merged.drop("part"))
    # Only the folders of the parts in ``merged`` are replaced.
    merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("part").parquet(table)
    spark.createDataFrame([], schema).write.mode("overwrite").parquet(pending)
