"""Reruns, replays and odd input; all rows are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import array_length_or_zero, number_text, to_whole_number
from starloom.operators.merge import new_keys
from starloom.operators.parts import merge_parts, read_parts
from starloom.plans import reviews
from starloom.sources.json import parse_json_lines, stage_json_by_paths


@pytest.mark.parametrize(
    ("fit", "expected"),
    [
        ("", []),
        ("<table></table>", []),
        ("<td><span>Small</span></td>", []),
        ("<td><span><b>Snug</b></span><span>3</span></td>", [("Snug", 3)]),
        ("<td><span>Snug</span><span>3</span><span>Large</span></td>", []),
    ],
)
def test_fit_votes_take_any_number_of_spans(spark, fit, expected):
    products = spark.createDataFrame([(fit,)], "fit string")
    assert [(r["label"], r["votes"]) for r in reviews.fit_votes(products).collect()] == expected


def test_rows_without_a_key_are_added_once(spark):
    rows = spark.createDataFrame([(None, "a"), ("k", "b")], "id string, v string")
    assert new_keys(rows, rows, "id").count() == 0
    more = spark.createDataFrame([(None, "c"), ("k", "d"), ("m", "e")], "id string, v string")
    assert sorted(r["v"] for r in new_keys(rows, more, "id").collect()) == ["c", "e"]


def test_only_whole_objects_are_good_lines(spark):
    texts = ['{"ts": 12}', '{"ts": 12}]', '{"ts": 12}] junk', "{'ts': 13}", '{"ts": 1},{"ts": 2}', '{"ts": 3', '{"ts": 1},"x":{"a":1}']
    lines = spark.createDataFrame([("f", i, t) for i, t in enumerate(texts)], "file_name string, line_no long, line string")
    good, rejects = parse_json_lines(lines)
    assert [r["ts"] for r in good.collect()] == [12]
    assert rejects.count() == len(texts) - 1


def test_numbers_come_from_the_named_field(spark):
    from pyspark.sql.types import StringType, StructField, StructType

    lines = spark.createDataFrame([('{"extra": {"ts": 5}, "ts": 7.0}',)], "line string")
    target = StructType([StructField("ts", StringType())])
    assert stage_json_by_paths(lines, ["$.ts"], target).first()["ts"] == "7.0"


def test_number_text_keeps_all_digits(spark):
    values = {
        1.5e-20: "0.000000000000000000015", 0.0012345678901234567: "0.0012345678901234567", 1559254001000.0: "1559254001000.0",
        1.5: "1.5", -2e-5: "-0.00002", 1e7: "10000000.0", 1.23456789012e9: "1234567890.12",
    }
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", number_text("v").alias("t")).collect()
    assert {r["v"]: r["t"] for r in rows} == values


def test_number_text_at_the_edges(spark):
    """Whole numbers, and those that Spark writes plainly, take a shorter way."""
    values = {
        -0.0: "-0.0", 9999999.5: "9999999.5", -12345678.0: "-12345678.0", 0.001: "0.001", 0.00099: "0.00099", 2.0**52: "4503599627370496.0",
        2.0**52 - 1: "4503599627370495.0", 1e22: "10000000000000000000000.0", float("inf"): "Infinity", None: None,
    }
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", number_text("v").alias("t")).collect()
    assert {r["v"]: r["t"] for r in rows} == values
    # A single-precision number keeps the digits that Spark gives it.
    single = spark.sql("select float(30000000000) v").select(number_text("v").alias("t"), F.col("v").cast("string").alias("digits")).first()
    assert "E" not in single["t"] and float(single["t"]) == float(single["digits"])


def test_whole_numbers_and_list_lengths(spark):
    rows = spark.createDataFrame([("2.5", ["a", None]), ("-2.5", []), ("x", None), (None, None)], "n string, items array<string>")
    found = rows.select(to_whole_number("n").alias("n"), array_length_or_zero("items").alias("size")).collect()
    assert [(r["n"] if r["n"] is None else int(r["n"]), r["size"]) for r in found] == [(3, 2), (-3, 0), (None, 0), (None, 0)]


@pytest.fixture
def log_folder(tmp_path):
    play = {"page": "NextSong", "sessionId": 1, "ts": 1614300000000, "song": "S", "artist": "A", "length": 10.0, "userId": "7"}
    for i, sessions in enumerate([[1, 2, None], [1, 3, None], [4, 3]]):
        path = tmp_path / "logs" / f"2021-02-0{i + 1}-events.json"
        path.parent.mkdir(exist_ok=True)
        path.write_text("".join(json.dumps(play | {"sessionId": s}) + "\n" for s in sessions))
        os.utime(path, (1000 + i, 1000 + i))
    return tmp_path


def test_a_merge_rewrites_only_the_parts_it_touches(spark, tmp_path):
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType())])
    rows = lambda values: spark.createDataFrame(list(values.items()), schema)
    greatest = lambda stored, new: stored.unionByName(new).groupBy("k").agg(F.max("v").alias("v"))
    table = str(tmp_path / "table")
    merge = lambda values, batch_id: merge_parts(table, rows(values), batch_id, "k", schema, greatest)
    files = lambda: set((tmp_path / "table").glob("part=*/*.parquet"))
    content = lambda: {r["k"]: r["v"] for r in read_parts(spark, table, schema).collect()}
    assert read_parts(spark, table, schema).count() == 0
    first = {f"k{i}": i for i in range(100)}
    merge(first, 0)
    before = files()
    merge({"k7": 1000, "k8": 0}, 1)
    assert content() == first | {"k7": 1000}
    assert 0 < len(before - files()) <= 2
    merge({}, 2)
    merge({"k7": 1000, "k8": 0}, 1)
    assert content() == first | {"k7": 1000}


def test_a_merge_that_broke_off_is_finished_by_its_replay(spark, tmp_path):
    """The rows of batch 1 were prepared, and one folder of the table was lost before they replaced it."""
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.IntegerType())])
    greatest = lambda stored, new: stored.unionByName(new).groupBy("k").agg(F.max("v").alias("v"))
    table = str(tmp_path / "table")
    batch = lambda *rows: spark.createDataFrame(rows, schema)
    merge_parts(table, batch(("a", 1), ("b", 2)), 0, "k", schema, greatest, parts=1)
    prepared = batch(("a", 1), ("b", 3)).select("*", F.lit(1).alias("batch_id"), F.lit(0).alias("part"))
    prepared.write.mode("overwrite").partitionBy("batch_id", "part").parquet(f"{table}_pending")
    for file in (tmp_path / "table" / "part=0").iterdir():
        file.unlink()
    merge_parts(table, batch(("b", 3)), 1, "k", schema, greatest, parts=1)
    assert sorted((r["k"], r["v"]) for r in read_parts(spark, table, schema).collect()) == [("a", 1), ("b", 3)]
