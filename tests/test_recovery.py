"""Records written over several lines, against a plain loop over each file's lines."""

from __future__ import annotations

import json
import os
from itertools import groupby

import pytest

from starloom.runs import recover_log_records
from starloom.schemas import LOG_COLUMNS
from starloom.sources.recovery import recover_records


def parsed(text: str) -> dict | None:
    try:
        value = json.loads(text)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def plain_records(lines: list[tuple[str, int, str]]) -> dict[tuple[str, int], tuple[int, dict]]:
    """From each beginning, add line after line until they are one object."""
    found = {}
    for file_name, group in groupby(sorted(set(lines)), lambda r: r[0]):
        text = {no: line for _, no, line in group}
        loose = {no for no, line in text.items() if parsed(line) is None}
        done = 0
        for first in sorted(loose):
            if first <= done or text[first].strip() != "{":
                continue
            joined, last = text[first], first
            while last + 1 in loose and parsed(joined) is None:
                last += 1
                joined += "\n" + text[last]
            if parsed(joined) is not None:
                found[file_name, first], done = (last, parsed(joined)), last
    return found


def check(records: list, rejects: list, lines: list[tuple[str, int, str]]) -> None:
    expected = plain_records(lines)
    assert {(r["file_name"], r["first_line"]): r["last_line"] for r in records} == {k: last for k, (last, _) in expected.items()}
    assert len(records) == len(expected)
    for r in records:
        value = expected[r["file_name"], r["first_line"]][1]
        for field in ("artist", "song", "page", "ts"):
            assert r[field] == value.get(field), (r, field)
    used = {(f, no) for (f, first), (last, _) in expected.items() for no in range(first, last + 1)}
    left = {(f, no) for f, no, line in lines if line.strip() and parsed(line) is None} - used
    assert {(r["file_name"], r["line_no"]) for r in rejects} == left


#: Made-up logs. Records hold other objects, blank lines and braces in text; some beginnings never end.
PRETTY = json.dumps({"artist": "A } {", "ts": 5, "more": [{"page": "inner"}, {"x": 1}]}, indent=2).split("\n")
FILES = {
    "nested": ['{"artist": "B"}', *PRETTY, "", *PRETTY, '{"ts": 1}'],
    "never ends": ["{", '"artist": "cut', "{", '"ts": 7', "", "}", "{", "{", "}", "}"],
    "broken by a record": ["{", '"ts": 1,', '{"ts": 2}', "}", " { ", '"song": "\\"q\\"", "ts": 3', "}", "{"],
    "long": ["{", *[f'"k{i}": [' + "{" + "}]," for i in range(70)], '"ts": 9', "}", *PRETTY, "{", *['"open": 1,'] * 40],
    "closed twice": ["{", '"a": {', "}}", "{", "}}", "}", "{", "}"],
}


@pytest.mark.parametrize("stretch", [3, 7, 1000])
def test_records_are_put_together(spark, tmp_path, stretch):
    lines = [(name, no, line) for name, texts in FILES.items() for no, line in enumerate(texts, 1)]
    table = spark.createDataFrame(lines + lines[:9], "file_name string, line_no long, line string").repartition(4)
    records = recover_records(spark, table, str(tmp_path), stretch).collect()
    check(records, spark.read.parquet(f"{tmp_path}/rejects").collect(), lines)


def test_no_lines(spark, tmp_path):
    none = spark.createDataFrame([], "file_name string, line_no long, line string")
    assert recover_records(spark, none, str(tmp_path)).count() == 0
    assert spark.read.parquet(f"{tmp_path}/rejects").count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_logs(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = spark.read.parquet(f"{root}/log_lines.parquet").where("file_name like '%.json'").collect()
    lines = [(r["file_name"], r["line_no"], r["line"]) for r in rows]
    found = recover_log_records(spark, root)
    assert found.columns == ["file_name", "first_line", "last_line", *LOG_COLUMNS]
    path = found.inputFiles()[0].removeprefix("file:").rsplit("/records/", 1)[0]
    records = found.collect()
    assert records
    check(records, spark.read.parquet(f"{path}/rejects").collect(), lines)
