"""Pairs of plays and songs, made where a bucketed table wants them."""

from __future__ import annotations

from pyspark.sql import functions as F
from starloom.plans import music
from starloom.plans.jobs import scan_log_files_schema
from starloom.schemas import CATALOG_SCHEMA
from tests.bags import bag_of_spark

BUCKETS = 5


def _songs(spark):
    rows = [(f"S{i % 37}" if i % 9 else None, f"A{i % 3}", f"name {i % 3}" if i % 7 else None) for i in range(60)]
    return spark.createDataFrame(rows, "song_id string, artist_id string, artist_name string")


def test_fact_is_the_same_in_buckets(spark):
    log = spark.range(40).select(
        F.lit("NextSong").alias("page"), (F.col("id") / 3).cast("long").alias("ts"), F.lit(1).alias("sessionId"),
        F.lit(1).alias("itemInSession"), F.col("id").cast("string").alias("userId"), F.concat(F.lit("name "), F.col("id") % 5).alias("artist"),
    )
    log = log.withColumn("ts", F.when(F.col("ts") < 4, F.col("ts")).otherwise(F.col("userId").cast("long") * 1000)).to(scan_log_files_schema())
    catalog = _songs(spark).to(CATALOG_SCHEMA)
    assert bag_of_spark(music.songplays_by_artist(log, catalog, BUCKETS)) == bag_of_spark(music.songplays_by_artist(log, catalog))
