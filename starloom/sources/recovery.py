"""Recover JSON records that were pretty-printed over several lines.

A line-by-line read rejects every line of such a record. Here, records are put together
from rejected and blank lines that follow each other: a record begins at a line with only
an opening brace and ends where the lines joined are one complete object. Of records
inside each other, the outer one counts.

Lines are dealt out by stretches of line numbers, never by whole files. A task also sees
the stretch after its own, and so completes every record that begins in its own. Records
that are longer are tried again with longer stretches.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from functools import reduce

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.sinks import stage_parquet
from starloom.session import temporary_folders, work_dir
from starloom.sources.json import is_record, not_blank, tag_json_lines

STRETCH_LINES = 4_096
#: How much longer stretches become for records that did not fit.
GROWTH = 16
STRING = re.compile(r'"(?:[^"\\]|\\.)*"')
OBJECTS = "file_name string, first_line long, last_line long, text string"


def is_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except (ValueError, RecursionError):
        return False


def find_objects(lines: list[tuple[int, str]], begin_before: int, seen_before: int) -> list[tuple[int, int | None, str | None]]:
    """First line, last line and text of the objects that begin before line ``begin_before``.

    ``lines`` are numbered and in order. All lines before ``seen_before`` are among them; an
    object that may go on from there has no last line and no text.
    """
    found: list[tuple[int, int | None, str | None]] = []
    waiting: list[tuple[int, int]] = []  # place of a beginning, and how many brackets were open there
    depth = 0
    for at, (number, line) in enumerate(lines):
        if at and number != lines[at - 1][0] + 1:
            waiting = []
        if line.strip() == "{" and number < begin_before:
            waiting.append((at, depth))
        bare = STRING.sub("", line)
        if '"' in bare:  # a string cannot go on in the next line
            waiting = []
        depth += bare.count("{") + bare.count("[") - bare.count("}") - bare.count("]")
        while waiting and waiting[-1][1] >= depth:
            start, before = waiting.pop()
            text = "\n".join(part for _, part in lines[start : at + 1])
            if before == depth and is_object(text):
                while found and found[-1][0] > lines[start][0]:
                    found.pop()
                found.append((lines[start][0], number, text))
    return found + [(lines[start][0], None, None) for start, _ in waiting if lines[-1][0] == seen_before - 1]


def _in_stretches(stretch: int) -> Callable[[tuple, pd.DataFrame], pd.DataFrame]:
    def find(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.drop_duplicates("line_no").sort_values("line_no")
        found = find_objects(list(zip(rows["line_no"], rows["line"], strict=True)), (key[1] + 1) * stretch, (key[1] + 2) * stretch)
        return pd.DataFrame([(key[0], *f) for f in found], columns=["file_name", "first_line", "last_line", "text"]).astype(
            {"first_line": "Int64", "last_line": "Int64"}
        )

    return find


def join_lines(loose: DataFrame, stretch: int = STRETCH_LINES) -> DataFrame:
    """The objects (``OBJECTS``) that consecutive ``loose`` lines make up."""
    spark, size = loose.sparkSession, stretch
    found: list[DataFrame] = []
    open_ones = None
    while open_ones is None or not open_ones.isEmpty():
        part = F.floor(F.col("line_no") / size)
        parts = loose.withColumn("part", F.explode(F.array(part, part - 1)))
        if open_ones is not None:
            of_open = open_ones.select("file_name", F.floor(F.col("first_line") / size).alias("part"))
            parts = parts.join(of_open.distinct(), ["file_name", "part"], "left_semi")
        objects = stage_parquet(parts.groupBy("file_name", "part").applyInPandas(_in_stretches(size), OBJECTS), work_dir(spark, "objects"))
        if open_ones is not None:
            objects = objects.join(open_ones.select("file_name", "first_line"), ["file_name", "first_line"], "left_semi")
        found.append(objects.where("last_line is not null"))
        open_ones = objects.where("last_line is null")
        size *= GROWTH
    return _outermost(reduce(DataFrame.unionByName, found), stretch)


def _outermost(objects: DataFrame, stretch: int) -> DataFrame:
    """Leave out objects inside others; only one that crosses stretches can hold what another task found."""
    first, last = (F.floor(F.col(c) / stretch) for c in ("first_line", "last_line"))
    crossing = objects.where(first < last).select(
        F.col("file_name").alias("f"), F.col("first_line").alias("begin"), F.col("last_line").alias("end"), F.explode(F.sequence(first, last)).alias("part")
    )
    inside = (F.col("file_name") == F.col("f")) & (first == F.col("part")) & (F.col("first_line") > F.col("begin")) & (F.col("last_line") <= F.col("end"))
    return objects.join(crossing, inside, "left_anti")


def recover_records(spark: SparkSession, lines: DataFrame, out: str, stretch: int = STRETCH_LINES) -> DataFrame:
    """Write the records recovered from ``lines`` to ``{out}/records``, and return them.

    ``lines`` has ``file_name``, ``line_no`` and ``line``. Each record has the places of its
    first and last line and the log fields. Lines that are neither blank nor part of a
    record of one or more lines are written to ``{out}/rejects``.
    """
    line = F.col("line")
    with temporary_folders(spark):
        loose = lines.select("file_name", "line_no", "line").where(~not_blank(line) | ~is_record(line))
        loose = stage_parquet(loose, work_dir(spark, "loose-lines"))
        objects = stage_parquet(join_lines(loose, stretch), work_dir(spark, "recovered"))
        records = tag_json_lines(objects.withColumnRenamed("text", "line")).drop("rejected_line")
        records.write.mode("overwrite").parquet(f"{out}/records")
        used = objects.select("file_name", F.explode(F.sequence("first_line", "last_line")).alias("line_no"))
        rejects = loose.where(not_blank(line)).join(used, ["file_name", "line_no"], "left_anti")
        rejects.write.mode("overwrite").parquet(f"{out}/rejects")
    return spark.read.parquet(f"{out}/records")
