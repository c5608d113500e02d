"""Catching up on dated runs, compared with loading day after day; all rows are made up."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starloom.plans import jobs
from starloom.plans.backfill import backfill_intervals, run_date_of
from tests.bags import bag_of_spark
from tests.test_edge_cases import PLAY, catalog_rows, log_rows

DAYS = [dt.date(2021, 2, d) for d in (1, 2, 4)]
TABLES = ["songplays", "users", "songs", "artists", "time"]


@pytest.fixture
def star(spark):
    """A play twice in its file and again on a later day, plays without an id, and a day without plays."""
    file_of = lambda day: jobs.render_path(jobs.DEFAULT_LOG_TEMPLATE, day)
    play = lambda day, ts, **more: {**PLAY, "ts": ts, "song": "S", "artist": "A", "length": 10.2, "file_name": file_of(day), **more}
    rows = [
        {**PLAY, "page": "Home", "ts": 1, "file_name": file_of(DAYS[0])},
        play(DAYS[1], 5_000), play(DAYS[1], 5_000), play(DAYS[1], 5_400, userId="8", level="paid"), play(DAYS[1], None),
        play(DAYS[1], 9_000, sessionId=None, song="unknown"),
        play(DAYS[2], 5_000), play(DAYS[2], 7_000, level="paid"), play(DAYS[2], None), play(DAYS[2], 9_000, sessionId=None, userId=""),
        {**play(DAYS[2], 8_000), "file_name": "log_data/2021/02/2021-03-09-events.json"},
    ]
    songs = catalog_rows(spark, [("f1", "s1", "S", "a1", "A", 10.0, 2000), ("f2", "s2", "S", "a1", "A", 10.4, 2001)])
    extra = {c: F.lit(None).cast("double") for c in ("artist_latitude", "artist_longitude")} | {"artist_location": F.lit("L")}
    return log_rows(spark, rows), songs.withColumns(extra)


def tables(spark, namespace):
    return {t: bag_of_spark(spark.table(f"{namespace}.{t}")) for t in TABLES}


def test_backfill_equals_daily_runs(spark, star, tmp_path):
    log, songs = star
    checks = spark.createDataFrame([], "check_id long, check_sql string, operator string, expected_result long")
    rows = {}
    for day in DAYS:
        jobs.build_star_interval(spark, songs, log, day, checks, "daily_runs", f"{tmp_path}/daily")
        rows[day] = [spark.table(f"daily_runs.{t}").count() for t in ("songplays", "users", "time")]
    ledger = backfill_intervals(spark, log, songs, "backfilled", f"{tmp_path}/backfilled")
    assert tables(spark, "backfilled") == tables(spark, "daily_runs")
    plays = users = 0
    for r in ledger.orderBy("run_date").collect():
        plays, users = plays + r["plays_added"], users + r["users_added"]
        assert [plays, users, r["time_rows"]] == rows.pop(r["run_date"])
        assert r["passed"] == (users > 0 and r["time_rows"] > 0)
    assert not rows
    assert [r["plays_skipped"] for r in ledger.orderBy("run_date").collect()] == [0, 0, 4]


def test_backfill_goes_on_where_it_was(spark, star, tmp_path):
    log, songs = star
    backfill_intervals(spark, log, songs, "at_once", f"{tmp_path}/at_once")
    early = log.where(run_date_of(F.col("file_name")) < DAYS[2])
    for part in (log.limit(0), early, log, log):
        ledger = backfill_intervals(spark, part, songs, "in_parts", f"{tmp_path}/in_parts")
    assert bag_of_spark(ledger) == bag_of_spark(spark.table("at_once.interval_runs"))
    assert tables(spark, "in_parts") == tables(spark, "at_once")


def test_days_are_staged_where_their_rows_are(spark, star, tmp_path):
    """The log is as large as all tables together, so its rows are not shuffled to be staged."""
    log, songs = star
    backfill_intervals(spark, log.coalesce(1).repartition(2), songs, "staged_days", f"{tmp_path}/staged_days")
    staged = os.listdir(f"{tmp_path}/staged_days/staging_days/run_date={DAYS[1]}")
    assert len([f for f in staged if f.endswith(".parquet")]) == 2
