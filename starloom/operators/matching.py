"""Matching plays to catalog songs: the four match rules of the music presets.

All are equi-joins; null keys never match. No side is forced to broadcast: the
catalog can be as large as the log, so Spark's size threshold and AQE decide at
run time. Where a play keeps every song of its title or artist, popular names are
spread over several tasks (``pair_by_name``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.pairs import pair_by_name
from starloom.operators.similar import may_be_similar, plain, similar_texts, similarity, sketch
from starloom.operators.sinks import stage_parquet
from starloom.session import work_dir


def find_song(catalog: DataFrame, title, name, duration) -> DataFrame:
    """Distinct (song_id, artist_id) of rows with this exact title, artist name and duration."""
    if title is None or name is None or duration is None:
        return catalog.where(F.lit(False)).select("song_id", "artist_id")
    return (
        catalog.where(
            (F.col("title") == F.lit(title))
            & (F.col("artist_name") == F.lit(name))
            & (F.col("duration") == F.lit(float(duration)))
        )
        .select("song_id", "artist_id")
        .distinct()
    )


def first_candidates(catalog: DataFrame) -> DataFrame:
    """One catalog row per (title, artist_name, duration): the smallest song_id, then artist_id.

    Pre-aggregating the catalog makes the play join one-to-at-most-one, so the
    play count is kept; the aggregate combines map-side before its shuffle.
    """
    best = F.min(F.struct("song_id", "artist_id"))
    return (
        catalog.where(
            F.col("title").isNotNull() & F.col("artist_name").isNotNull()
            & F.col("duration").isNotNull() & F.col("song_id").isNotNull()
        )
        .groupBy("title", "artist_name", "duration")
        .agg(best.alias("_best"))
        .select(
            F.col("title").alias("_title"),
            F.col("artist_name").alias("_artist"),
            F.col("duration").alias("_duration"),
            F.col("_best.song_id").alias("song_id"),
            F.col("_best.artist_id").alias("artist_id"),
        )
    )


def match_first(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each play with at most one song on exact title, artist name and duration.

    Keeps every play column and adds ``song_id``/``artist_id`` (null when unmatched).
    """
    cand = first_candidates(catalog)
    cond = (
        (plays["song"] == cand["_title"])
        & (plays["artist"] == cand["_artist"])
        & (plays["length"] == cand["_duration"])
    )
    return plays.join(cand, cond, "left").drop("_title", "_artist", "_duration")


def match_by_artist(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Each play paired with every catalog row of the same artist name (inner)."""
    return pair_by_name(plays, catalog, "artist", "artist_name", ["song_id", "artist_id"])


def match_by_title(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Each play paired with every song row of the same title (inner)."""
    return pair_by_name(plays, songs, "song", "title", ["song_id", "artist_id"])


def whole_seconds(duration: str | Column) -> Column:
    """A duration rounded half away from zero, as text.

    Joins on fractions shuffle both sides, even one that is laid out by the same columns.
    """
    return (F.round(duration, 0) + F.lit(0.0)).cast("string")  # adding 0.0 makes -0.0 equal to 0.0


def laid_out_for_rounded(catalog: DataFrame) -> DataFrame:
    """The columns that :func:`match_rounded` needs. Persisted, they are not shuffled for each match."""
    parts = int(catalog.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    songs = catalog.select("title", "artist_name", "duration", "song_id", "artist_id")
    songs = songs.where("title is not null and artist_name is not null and duration is not null")
    return songs.repartition(parts, "title", "artist_name", whole_seconds("duration"))


def match_rounded(plays: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left match on title, artist name and duration rounded half away from zero."""
    cat = catalog.where(
        F.col("title").isNotNull() & F.col("artist_name").isNotNull() & F.col("duration").isNotNull()
    ).select(
        F.col("title").alias("_title"),
        F.col("artist_name").alias("_artist"),
        whole_seconds("duration").alias("_rounded"),
        "song_id",
        "artist_id",
    )
    cond = (
        (plays["song"] == cat["_title"])
        & (plays["artist"] == cat["_artist"])
        & (whole_seconds(plays["length"]) == cat["_rounded"])
    )
    return plays.join(cat, cond, "left").drop("_title", "_artist", "_rounded")


def match_similar(plays: DataFrame, catalog: DataFrame, least: float = 0.6) -> DataFrame:
    """The most similar catalog song of each played artist and title, for spellings that differ.

    A song's ``score`` is the lesser similarity of title and artist. Artist names are compared
    once each, however many songs share them, and titles only between similar artists. Without
    a song of at least ``least``, ``song_id``, ``artist_id`` and ``score`` are null.
    """
    spark = plays.sparkSession
    played = plays.where("artist is not null and song is not null").select("artist", "song").distinct()
    played = played.select("*", plain("artist").alias("by"), plain("song").alias("called"))
    songs = catalog.where("song_id is not null and title is not null and artist_name is not null")
    songs = songs.select("song_id", "artist_id", plain("artist_name").alias("like_by"), plain("title").alias("like_called")).distinct()
    songs = songs.withColumn("like_sketch", sketch(F.col("like_called")))
    names = similar_texts(played.select(F.col("by").alias("text")), songs.select(F.col("like_by").alias("text")), least)
    wanted = played.select("by", "called").distinct().withColumn("sketch", sketch(F.col("called")))
    wanted = wanted.join(names.toDF("by", "like_by", "by_similarity"), "by")
    # Stored first: pairing reads both sides several times.
    wanted, songs = (stage_parquet(df, work_dir(spark, "similar")) for df in (wanted, songs))
    found = pair_by_name(wanted, songs, "like_by", "like_by", ["song_id", "artist_id", "like_called", "like_sketch"])
    found = found.where(may_be_similar("sketch", "like_sketch", least)).drop("sketch", "like_sketch")
    found = stage_parquet(found, work_dir(spark, "similar")).withColumn("called_similarity", similarity("called", "like_called"))
    found = found.where(F.col("called_similarity") >= least).withColumn("score", F.least("by_similarity", "called_similarity"))
    order = F.struct(-F.col("score"), "song_id", F.isnull("artist_id"), "artist_id")
    best = found.groupBy("by", "called").agg(F.min_by(F.struct("song_id", "artist_id", "score"), order).alias("best"))
    return played.join(best, ["by", "called"], "left").select("artist", "song", "best.*")


def join_dimension(fact: DataFrame, dim: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Inner join from fact to dimension on ``key``, adding ``columns`` of the dimension."""
    return fact.join(dim.select(key, *columns), key, "inner")
