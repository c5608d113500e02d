"""Cutting a compressed JSON-lines dump into files of bounded line count."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def reshard_json_lines(
    spark: SparkSession, src: str, dst: str, rows: int = 5000, partitions: int | None = None, mode: str = "errorifexists"
) -> None:
    """Write every line of the dump at ``src`` to text files of at most ``rows`` lines.

    A gzip file cannot be split, so each one is read by one task; a round-robin
    repartition then spreads the lines over all tasks before the write, and
    ``maxRecordsPerFile`` caps each output file.
    """
    lines = spark.read.text(src)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    lines.repartition(n).write.mode(mode).option("maxRecordsPerFile", rows).text(dst)


def read_resharded(spark: SparkSession, dst: str) -> DataFrame:
    return spark.read.text(dst).withColumnRenamed("value", "line")
