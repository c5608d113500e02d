"""Datasets with a folder for every few rows."""

from __future__ import annotations

import os

from starloom.operators.sinks import write_partitioned, write_small_folders
from starloom.plans import jobs
from starloom.schemas import CATALOG_SCHEMA
from tests.bags import bag_of_spark

SCHEMA = "id int, year int, artist string, length double"
ROWS = [
    (1, 2001, "AR007", 1.5), (2, 2001, "AR007", None), (3, None, None, 2.0), (4, 0, "", 3.0), (5, 0, "007", 4.0),
    (6, 1999, "a/b=c%d:e'f\"g?h#i*j\\k{l[m]n^o", 5.0), (7, 1999, "Björk 東京 +&", 6.0), (8, 1999, "tab\tline\nend", 7.0),
]


def _folders(path: str) -> set[str]:
    return {os.path.relpath(at, path) for at, _, files in os.walk(path) if any(f.endswith(".parquet") for f in files)}


def test_same_folders_and_rows_as_spark(spark, tmp_path):
    songs = spark.createDataFrame(ROWS, SCHEMA)
    ours, sparks = f"{tmp_path}/ours", f"{tmp_path}/sparks"
    write_small_folders(songs, ours, ["year", "artist"])
    write_partitioned(songs, sparks, ["year", "artist"])
    assert _folders(ours) == _folders(sparks)
    read = lambda path: spark.read.schema(SCHEMA).parquet(path)
    assert bag_of_spark(read(ours)) == bag_of_spark(read(sparks))


def test_append_adds_and_overwrite_replaces(spark, tmp_path):
    songs, path = spark.createDataFrame(ROWS, SCHEMA), f"{tmp_path}/songs"
    count = lambda: spark.read.schema(SCHEMA).parquet(path).count()
    write_small_folders(songs, path, ["year", "artist"], "append")
    write_small_folders(songs, path, ["year", "artist"], "append")
    assert count() == 2 * len(ROWS)
    write_small_folders(songs.limit(0), path, ["year", "artist"])
    assert count() == 0


def test_spark_creates_no_file_for_each_folder(spark, tmp_path):
    """Each file that Spark's own writer makes costs a process."""
    path = f"{tmp_path}/songs"
    write_small_folders(spark.createDataFrame(ROWS, SCHEMA), path, ["year", "artist"])
    assert not [f for _, _, files in os.walk(path) for f in files if f.startswith(".part-")]


def test_written_rows_are_counted(spark, tmp_path):
    songs = spark.createDataFrame(ROWS, SCHEMA)
    assert write_small_folders(songs, f"{tmp_path}/songs", ["year", "artist"]) == len(ROWS)
    assert write_small_folders(songs.limit(0), f"{tmp_path}/songs", ["year", "artist"]) == 0


def test_lake_opens_no_song_file_to_count_songs(spark, tmp_path, monkeypatch):
    """With a folder for every few songs, opening them all takes longer than writing them."""
    log = spark.createDataFrame([], jobs.scan_log_files_schema())
    catalog = spark.createDataFrame([(f"S{i}", f"A{i}", 1990 + i) for i in range(5)], "song_id string, artist_id string, year int")
    catalog = catalog.to(CATALOG_SCHEMA)
    read, seen = type(spark.read).parquet, []
    monkeypatch.setattr(type(spark.read), "parquet", lambda self, *paths, **options: (seen.extend(paths), read(self, *paths, **options))[1])
    sizes = dict(jobs.build_star_lake(spark, log, catalog, f"{tmp_path}/lake").collect())
    assert sizes == {"songs": 5, "artists": 5, "users": 0, "time": 0, "songplays": 0}
    assert f"{tmp_path}/lake/songs" not in seen and f"{tmp_path}/lake/artists" in seen
