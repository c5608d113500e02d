"""CSV activity logs: header files in many folders, fields as text, then typed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.schemas import CSV_LOG_FIELDS
from starloom.sources.json import _typed
from starloom.sources.lines import read_lines

CSV_READ_OPTIONS = {"quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def parse_csv_lines(lines: DataFrame, fields=CSV_LOG_FIELDS) -> DataFrame:
    """Parse numbered CSV lines (header line 1 of each file skipped) into typed columns.

    Each record sits on one line; quoted fields may hold commas and doubled quotes.
    An empty field is null. Integer fields are read through decimal so exponent text
    such as ``1.61004E+12`` gives ``1610040000000``.
    """
    text = T.StructType([T.StructField(n, T.StringType()) for n, _ in fields])
    body = lines.where((F.col("line_no") > 1) & (F.col("line") != ""))
    rec = body.select("file_name", "line_no", F.from_csv(F.col("line"), text.simpleString(), CSV_READ_OPTIONS).alias("_r"))
    return rec.select(
        "file_name", "line_no", *[_typed(F.col("_r")[n], t).alias(n) for n, t in fields]
    )


def scan_csv_dir(spark: SparkSession, root: str, fields=CSV_LOG_FIELDS, glob: str = "*.csv") -> DataFrame:
    """Every data line of every CSV file under ``root`` with ``file_name`` and ``line_no``."""
    return parse_csv_lines(read_lines(spark, root, glob), fields)
