"""Loading jobs on raw files with broken lines; all rows are made up for the tests."""

from __future__ import annotations

import json
import os

import pytest
from pyspark.sql import functions as F

from starloom.operators.sinks import load_dimension, reset_tables, write_keyed
from starloom.plans import jobs, lookups
from starloom.session import shared_dir, temporary_folders, work_dir


@pytest.fixture
def raw_files(tmp_path):
    """One song file; a log of two plays, one with quoted numbers, and two broken lines."""
    song = {"num_songs": 1, "artist_id": "a1", "artist_name": "A", "song_id": "s1", "title": "S", "duration": 10.0, "year": 2000}
    play = {"page": "NextSong", "sessionId": 1, "itemInSession": 0, "ts": 1614300000000, "song": "S", "artist": "A", "length": 10.0, "userId": "7"}
    lines = [json.dumps(play), json.dumps(play | {"sessionId": "2", "ts": 1614300001000}), "{", '"ts": 5}', ""]
    (tmp_path / "songs").mkdir()
    (tmp_path / "songs" / "one.json").write_text(json.dumps(song, indent=1))
    (tmp_path / "logs").mkdir()
    (tmp_path / "logs" / "2021-02-26-events.json").write_text("\n".join(lines))
    return str(tmp_path / "songs"), str(tmp_path / "logs"), str(tmp_path / "out")


def counts(report):
    return {r["table_name"]: r["row_count"] for r in report.collect()}


def work_folders(spark):
    base = shared_dir(spark).removeprefix("file:") + "/starloom"
    return set(os.listdir(base)) if os.path.isdir(base) else set()


def test_upsert_job_runs_twice_and_leaves_no_copies(spark, raw_files):
    songs, logs, out = raw_files
    before = work_folders(spark)
    first = counts(jobs.build_star_upsert(spark, songs, logs, "upsert_twice", out))
    second = counts(jobs.build_star_upsert(spark, songs, logs, "upsert_twice", out))
    assert first == {"songs": 1, "artists": 1, "users": 1, "time": 2, "songplays": 2}
    assert second == first | {"songplays": 4}
    stored = spark.table("upsert_twice.songplays")
    assert sorted(r["songplay_id"] for r in stored.collect()) == [1, 2, 3, 4]
    assert {r["session_id"] for r in stored.collect()} == {1, 2}
    assert [r["line"] for r in spark.read.parquet(f"{out}/rejects").orderBy("line").collect()] == ['"ts": 5}', "{"]
    assert work_folders(spark) == before


def test_staged_job_from_files(spark, raw_files):
    songs, logs, out = raw_files
    expected = {"staging_events": 2, "staging_songs": 1, "songplays": 2, "users": 1, "songs": 1, "artists": 1, "time": 2, "rejects": 2}
    for _ in range(2):
        assert counts(jobs.build_star_staged_files(spark, songs, logs, "staged_files", out)) == expected


def test_lake_job_from_files(spark, raw_files):
    songs, logs, out = raw_files
    for _ in range(2):
        assert counts(jobs.build_star_lake_files(spark, songs, logs, out)) == {"songs": 1, "artists": 1, "users": 1, "time": 2, "songplays": 2}
    assert spark.read.parquet(f"{out}/rejects").count() == 2
    assert [(r["song_id"], r["year"]) for r in jobs.read_lake_fact(spark, out).collect()] == [("s1", 2021)] * 2


def test_reset_tables_are_empty(spark, tmp_path):
    for _ in range(2):
        reset_tables(spark, "reset_star", str(tmp_path), jobs.INTERVAL_SPECS)
        users = spark.table("reset_star.users")
        assert users.columns == jobs.USERS_SPEC.columns and users.count() == 0
        load_dimension(spark, spark.createDataFrame([("1", "A", "B", "F", "free")], users.schema), "reset_star.users")
        load_dimension(spark, spark.createDataFrame([("2", "C", "D", "M", "paid")], users.schema), "reset_star.users", truncate=True)
        assert [r["user_id"] for r in spark.table("reset_star.users").collect()] == ["2"]


def test_temporary_folders_end_when_the_job_fails(spark):
    with pytest.raises(ValueError), temporary_folders(spark):
        path = work_dir(spark, "failing")
        spark.range(1).write.parquet(path)
        raise ValueError
    assert not os.path.exists(path.removeprefix("file:"))


def test_lookup_reads_one_bucket_and_scans_stay_parallel(spark, tmp_path):
    rows = spark.range(1000).select(
        F.col("id").cast("int").alias("sessionId"), F.lit(0).alias("itemInSession"), F.lit("A").alias("artist"), F.lit("S").alias("song"), F.lit(1.0).alias("length")
    )
    spark.sql("CREATE DATABASE IF NOT EXISTS one_bucket")
    write_keyed(rows, "one_bucket.song_session", str(tmp_path / "t"), ["sessionId"], ["itemInSession"], 8)
    table = spark.table("one_bucket.song_session")
    size = spark.conf.get("spark.sql.files.openCostInBytes")
    # Every file becomes a task of its own, so the tasks tell how many files are read.
    spark.conf.set("spark.sql.files.openCostInBytes", str(1 << 40))
    try:
        assert table.rdd.getNumPartitions() == 8
        found = lookups.song_at(table, 7, 0)
        assert found.rdd.getNumPartitions() == 1
        assert found.count() == 1
    finally:
        spark.conf.set("spark.sql.files.openCostInBytes", size)
