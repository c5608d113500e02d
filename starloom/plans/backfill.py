"""Catch up on many dated runs of the interval load at once.

Loading day after day costs several jobs a day. What each day adds follows from the first
day on which a play, user or start time occurs, so all missing days are loaded together and
the ledger still tells what each of them would have added on its own.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.merge import new_rows
from starloom.operators.sinks import create_if_absent, load_dimension, load_fact, replace_table, stage_parquet, write_partitioned_in_place
from starloom.plans import music
from starloom.plans.jobs import DEFAULT_LOG_TEMPLATE, INTERVAL_SPECS
from starloom.schemas import TableSpec
from starloom.session import temporary_folders, work_dir

COUNTS = ["staged_rows", "plays_added", "plays_skipped", "users_added", "time_rows"]
LEDGER = TableSpec(
    "interval_runs",
    T.StructType([T.StructField("run_date", T.DateType()), *[T.StructField(c, T.LongType()) for c in COUNTS], T.StructField("passed", T.BooleanType())]),
    key=("run_date",),
)


def run_date_of(path: Column, template: str = DEFAULT_LOG_TEMPLATE) -> Column:
    """The date for which ``template`` gives ``path``; null for other paths."""
    digits, pattern, places = {"{yyyy}": 4, "{MM}": 2, "{dd}": 2}, "", {}
    for piece in re.split(r"(\{yyyy\}|\{MM\}|\{dd\})", template):
        if piece in places:
            pattern += f"\\{places[piece]}"
        elif piece in digits:
            places[piece] = len(places) + 1
            pattern += f"(\\d{{{digits[piece]}}})"
        else:
            pattern += re.escape(piece)
    parts = [F.regexp_extract(path, f"^{pattern}$", places[p]) for p in digits]
    return F.concat_ws("-", *parts).try_cast("date")


def _first_day(rows: DataFrame, *key: str) -> DataFrame:
    return rows.groupBy(*key).agg(F.min("run_date").alias("run_date"))


def _per_day(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("run_date").agg(F.count("*").alias(name))


def _new_plays(stored: DataFrame, plays: DataFrame) -> DataFrame:
    """Plays that neither a stored row nor an earlier day of ``plays`` has.

    A play is known by its id or, without one, by its whole row. Only few plays are
    delivered again on another day, so the days of just those are joined.
    """
    columns = stored.columns
    known_by = F.coalesce("songplay_id", F.sha2(F.to_json(F.struct(*columns)), 256)).alias("known_by")
    plays = plays.select("*", known_by)
    again = plays.groupBy("known_by").agg(F.min("run_date").alias("first_day"), F.max("run_date").alias("last_day")).where("first_day < last_day")
    plays = plays.join(again, "known_by", "left").where("first_day is null or run_date = first_day")
    # An id hashes its start second, so only stored rows of the same time span can have it.
    span = plays.agg(F.min("start_time").alias("first"), F.max("start_time").alias("last")).first()
    stored = stored.where(F.col("start_time").between(span["first"], span["last"]) | F.col("start_time").isNull())
    return plays.join(stored.select(known_by), "known_by", "left_anti").select("run_date", *columns)


def backfill_intervals(
    spark: SparkSession, log: DataFrame, catalog: DataFrame, namespace: str, location: str, template: str = DEFAULT_LOG_TEMPLATE
) -> DataFrame:
    """Load every day that has a log file and no run yet; return the ledger of all runs.

    The tables are those of the interval star in ``namespace``. The ledger has a row per
    day: the rows of its file, the plays and users that it added, the plays that were stored
    already, the start times stored after it, and whether users and time then had rows. A
    run that breaks off can be repeated and stores nothing twice, but counts what it
    had stored before as skipped.
    """
    for spec in [*INTERVAL_SPECS, LEDGER]:
        create_if_absent(spark, namespace, location, spec)
    stored = lambda name: spark.table(f"{namespace}.{name}")
    with temporary_folders(spark):
        due = log.withColumn("run_date", run_date_of(F.col("file_name"), template)).where("run_date is not null")
        due = due.join(stored(LEDGER.name).select("run_date"), "run_date", "left_anti")
        staging = f"{location}/staging_days"
        write_partitioned_in_place(due, staging, ["run_date"])
        staged = spark.read.schema(due.schema).parquet(staging)
        songs = stage_parquet(catalog, work_dir(spark, "catalog"))

        plays = stage_parquet(music.songplays_rounded(staged, songs, keep=("run_date",)), work_dir(spark, "plays"))
        new_plays = stage_parquet(_new_plays(stored("songplays"), plays), work_dir(spark, "new-plays"))
        users = _first_day(music.user_rows(staged).withColumn("run_date", run_date_of(F.col("file_name"), template)), *music.USER_COLUMNS)
        users = stage_parquet(new_rows(stored("users"), users, music.USER_COLUMNS), work_dir(spark, "users"))
        times = _first_day(new_plays.where("start_time is not null"), "start_time").join(stored("time"), "start_time", "left_anti")

        # One row a day: few enough for running sums in one task.
        runs = _per_day(staged, "staged_rows")
        for rows, name in ((plays, "found"), (new_plays, "plays_added"), (users, "users_added"), (times, "times_added")):
            runs = runs.join(_per_day(rows, name), "run_date", "left")
        runs = runs.fillna(0)
        so_far = lambda name, before: F.sum(name).over(Window.orderBy("run_date")) + before
        runs = runs.withColumn("plays_skipped", F.col("found") - F.col("plays_added")).withColumn(
            "time_rows", so_far("times_added", stored("time").count())
        )
        runs = runs.withColumn("passed", (so_far("users_added", stored("users").count()) > 0) & (F.col("time_rows") > 0))
        runs = stage_parquet(runs.select(*LEDGER.columns), work_dir(spark, "runs"))

        load_fact(spark, new_plays, f"{namespace}.songplays")
        load_dimension(spark, users, f"{namespace}.users")
        load_dimension(spark, new_rows(stored("songs"), music.songs_dim(songs)), f"{namespace}.songs")
        load_dimension(spark, new_rows(stored("artists"), music.artists_dim(songs)), f"{namespace}.artists")
        replace_table(spark, f"{namespace}.time", music.time_from_fact(stored("songplays")), f"{location}/time")
        load_fact(spark, runs, f"{namespace}.{LEDGER.name}")
    return stored(LEDGER.name)
