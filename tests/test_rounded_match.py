"""Matches on whole seconds; the rows are made up for the test."""

from __future__ import annotations

from starloom.operators.matching import laid_out_for_rounded, match_rounded


def test_a_persisted_catalog_is_shuffled_once(spark):
    plays = [("t", "x", 0.4), ("t", "x", -0.4), ("t", "x", 2.5), ("t", "x", float("nan")), ("t", "x", None), ("u", None, 1.0)]
    plays = spark.createDataFrame(plays, "song string, artist string, length double")
    songs = [("t", "x", 0.0, "S0", "A"), ("t", "x", 3.4, "S3", "A"), ("t", "x", float("nan"), "SN", "A"), ("t", "x", None, "S?", "A")]
    songs = laid_out_for_rounded(spark.createDataFrame(songs, "title string, artist_name string, duration double, song_id string, artist_id string")).persist()
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        assert songs.count() == 3
        matched = match_rounded(plays, songs)
        assert "hashpartitioning(_title" not in matched._jdf.queryExecution().executedPlan().toString()
        assert sorted(str(r["song_id"]) for r in matched.collect()) == ["None", "None", "S0", "S0", "S3", "SN"]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
        songs.unpersist()
