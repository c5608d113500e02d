"""Text files as numbered lines: ``(file_name, line_no, line)``.

Spark's text reader splits large files across tasks and has no line index. Each
line gets its position inside its split from ``monotonically_increasing_id``
(rows of a split are contiguous and in order within a task), and the split's
offset is the number of lines in earlier splits of the same file, taken from a
small per-split count table. No file is ever read by a single task as a whole.

Both sides come from scans in the same job, so they see one packing of files into
tasks. The offset table has one row per file split; Spark chooses the join by its size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from starloom.session import relative_path


def file_lines(spark: SparkSession, reader: DataFrameReader | DataStreamReader, root: str, glob: str) -> DataFrame:
    """``line`` and ``file_name`` of files under ``root``, without numbers; for tables and streams."""
    text = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", glob).text(root)
    return text.select(F.col("value").alias("line"), relative_path(spark, F.col("_metadata.file_path"), root).alias("file_name"))


def read_lines(spark: SparkSession, root: str, glob: str = "*") -> DataFrame:
    """All lines of files under ``root`` (any depth) whose name matches ``glob``.

    Returns ``file_name`` (path relative to ``root``), ``line_no`` (from 1) and
    ``line`` (without its line terminator; blank lines are kept).
    """
    raw = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", glob)
        .text(root)
        .select(
            F.col("value").alias("line"),
            F.col("_metadata.file_path").alias("_path"),
            F.col("_metadata.file_block_start").alias("_block"),
            F.monotonically_increasing_id().alias("_rid"),
        )
    )
    splits = raw.groupBy("_path", "_block").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(
        "_path", "_block", "_first", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")
    )
    numbered = raw.join(offsets, ["_path", "_block"], "inner")
    return numbered.select(
        relative_path(spark, F.col("_path"), root).alias("file_name"),
        (F.col("_before") + (F.col("_rid") - F.col("_first")) + 1).cast("bigint").alias("line_no"),
        "line",
    )
