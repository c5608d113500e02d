"""Merged profiles against exact figures of the same files."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import pytest

from starloom.operators.profiles import profile_new_files
from starloom.runs import profile_batches
from tests.bags import bag_of_spark


def check_figures(values: list, is_number: bool, non_null: int, distinct: int, median: float | None) -> None:
    """Counts are exact, distinct counts within 5 % or 1, and at most 51 % of the values lie on a side of the median."""
    filled = [math.inf if v != v else v for v in values if v is not None]
    assert non_null == len(filled)
    exact = len(set(filled))
    assert abs(distinct - exact) <= max(1, 0.05 * exact)
    if is_number and filled:
        assert sum(v < median for v in filled) <= 0.51 * len(filled) and sum(v > median for v in filled) <= 0.51 * len(filled)
    else:
        assert median is None


def check_report(found: list, rows: list, numbers: set[str]) -> None:
    files = defaultdict(list)
    for r in rows:
        files[r["file_name"]].append(r)
    columns = [c for c in rows[0].asDict() if c != "file_name"]
    assert {(r["file_name"], r["column_name"]) for r in found} == {(f, c) for f in files for c in columns} and len(found) == len(files) * len(columns)
    report, so_far = {(r["file_name"], r["column_name"]): r for r in found}, []
    for name in sorted(files):
        so_far += files[name]
        for c in columns:
            r = report[name, c]
            assert (r["total_rows"], r["rows_to_date"]) == (len(files[name]), len(so_far))
            check_figures([x[c] for x in files[name]], c in numbers, r["non_null"], r["distinct_values"], r["median"])
            check_figures([x[c] for x in so_far], c in numbers, r["non_null_to_date"], r["distinct_to_date"], r["median_to_date"])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_stored_logs(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    log = spark.read.parquet(f"{root}/listen_log.parquet")
    check_report(profile_batches(spark, root).collect(), log.collect(), {c for c, t in log.dtypes if t != "string"})


def test_odd_values_and_runs_without_new_files(spark, tmp_path):
    """Made-up files with missing numbers, both zeros, empty text and a column without values."""
    data = [("b", 1.0, "", None), ("b", math.nan, "x", None), ("b", math.nan, "x", None), ("a", None, None, None), ("c", -0.0, "", None), ("c", 0.0, " ", None)]
    rows = spark.createDataFrame(data, "file_name string, n double, t string, empty int")
    table = str(tmp_path / "profiles")
    profile_new_files(spark, rows.limit(0), table)
    found = profile_new_files(spark, rows, table)
    before = bag_of_spark(found)
    check_report(found.collect(), rows.collect(), {"n", "empty"})
    assert bag_of_spark(profile_new_files(spark, rows, table)) == before
