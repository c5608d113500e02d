"""Folder trees with one JSON object in each file."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from starloom.schemas import CATALOG_SCHEMA, STAGING_SONGS_SCHEMA
from starloom.sources.json import scan_json_tree, stage_json_by_name
from tests.bags import bag_of_spark

# Made up for the test, some of them broken on purpose.
FILES = {
    "top.json": b'{"song_id": "S0", "year": 1999}',
    "a/b/c/d/e/f/deep.json": '{"song_id": "S1",\n "title": "Björk \\u6771", "duration": 1.5e2}'.encode(),
    "a/b/x=1 %20+&/odd name.json": b'{"song_id": "", "artist_latitude": null}',
    "a/marked.json": b'\xef\xbb\xbf{"song_id": "S2"}',
    "a/array.json": b' [{"song_id": "S3"}, {"song_id": "S4"}]',
    "a/bad_field.json": b'{"song_id": "S5", "year": "none", "title": "t"}',
    "a/cut.json": b'{"song_id": "S6", "ti',
    "a/empty.json": b"",
    "a/notes.txt": b"no record",
    "a/.hidden.json": b'{"song_id": "S7"}',
    "_left/out.json": b'{"song_id": "S8"}',
}


def _tree(root) -> str:
    for name, content in FILES.items():
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    return str(root)


def test_same_records_as_sparks_reader(spark, tmp_path):
    root = _tree(tmp_path / "tree")
    sparks = spark.read.schema(CATALOG_SCHEMA).option("recursiveFileLookup", "true").option("pathGlobFilter", "*.json").option("multiLine", "true").json(root)
    ours = scan_json_tree(spark, root)
    assert bag_of_spark(ours.drop("file_path")) == bag_of_spark(sparks)
    found = {r["file_path"] for r in ours.select("file_path").collect()}
    assert found == {n for n in FILES if n.endswith(".json")} - {"a/empty.json", "a/.hidden.json", "_left/out.json"}


def test_files_are_not_listed_for_the_driver(spark, tmp_path):
    tree = scan_json_tree(spark, _tree(tmp_path / "tree"))
    assert tree.inputFiles() == []
    assert tree.where(F.col("file_path") == os.path.join("a", "marked.json")).first()["song_id"] == "S2"


def test_staging_does_not_list_the_files_either(spark, tmp_path):
    staged = stage_json_by_name(spark, _tree(tmp_path / "tree"), STAGING_SONGS_SCHEMA)
    assert staged.inputFiles() == []
    assert staged.where("song_id = 'S1'").first()["duration"] == 150.0
