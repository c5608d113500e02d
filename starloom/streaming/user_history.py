"""Keep the history of users up to date as log files arrive, late plays included.

A late play can start, split, join or move periods that are stored already. It can do so
only from its own time on. So of each user in a file, the periods before the user's first
play there stay, and the rest is worked out anew from the plays since then. These come from
a table of plays by time, of which old row groups are skipped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from starloom.functions.time import millis_of_timestamp
from starloom.operators.parts import merge_parts, read_parts
from starloom.plans import music
from starloom.sources.json import path_exists, split_rejects
from starloom.streaming.incremental import read_log_stream, run_to_end

S = T.StringType()
HISTORY_SCHEMA = T.StructType([
    T.StructField("user_id", S), T.StructField("valid_from", T.TimestampType()), T.StructField("valid_to", T.TimestampType()),
    *[T.StructField(c, S) for c in music.STATE_COLUMNS],
])
LEDGER_SCHEMA = T.StructType([
    T.StructField("file_name", S), *[T.StructField(c, T.LongType()) for c in ("rows_added", "rows_removed", "rows_after")],
])


def respliced(stored: DataFrame, plays: DataFrame, since: DataFrame) -> DataFrame:
    """The stored periods with those from ``since`` (per user) on replaced by what ``plays`` tell."""
    before = stored.join(since, "user_id", "left").where("since is null or valid_from < timestamp_millis(since)")
    state = F.struct(*music.STATE_COLUMNS).alias("state")
    marks = before.select("user_id", millis_of_timestamp("valid_from").alias("ts"), state)
    return music.periods(marks.unionByName(plays.select("user_id", "ts", music.state_of("last"))))


def count_changes(stored: DataFrame, now: DataFrame) -> tuple[int, int]:
    """How many whole rows were added and removed; nulls are equal."""
    rows = now.withColumn("change", F.lit(1)).unionByName(stored.withColumn("change", F.lit(-1)))
    changes = rows.groupBy(*stored.columns).agg(F.sum("change").alias("change"))
    counts = changes.agg(F.count_if(F.col("change") > 0).alias("added"), F.count_if(F.col("change") < 0).alias("removed")).first()
    return counts["added"], counts["removed"]


def update_users_history(spark: SparkSession, root: str, out: str, checkpoint: str) -> StreamingQuery:
    """Merge each new log file under ``root`` into the history of users below ``out``.

    Files are taken one by one. The ledger says how many rows of the history each of them
    added and removed. Read both with :func:`read_users_history` and :func:`read_ledger`.
    """
    history, plays, ledger = (f"{out}/{name}" for name in ("users_history", "plays", "ledger"))

    def load(batch: DataFrame, batch_id: int) -> None:
        line = batch.select("file_name").first()
        if line is None:
            return
        arrived = music.states_by_time(split_rejects(batch)[0])
        schema = arrived.schema
        arrived.sortWithinPartitions("ts").write.mode("overwrite").parquet(f"{plays}/batch_id={batch_id}")
        arrived = spark.read.schema(schema).parquet(f"{plays}/batch_id={batch_id}")
        since = arrived.groupBy("user_id").agg(F.min("ts").alias("since"))
        earliest = arrived.agg(F.min("ts")).first()[0]
        later = spark.read.schema(schema).parquet(plays).where(F.col("ts") >= earliest).join(since, "user_id").where("ts >= since")
        later = later.groupBy("user_id", "ts").agg(F.max("last").alias("last"))

        def merge(stored: DataFrame, _: DataFrame) -> DataFrame:
            return respliced(stored, later, since)

        def note(stored: DataFrame, now: DataFrame) -> None:
            # A replay after the merge finds no changes, so the first count stays.
            if not path_exists(spark, f"{ledger}/batch_id={batch_id}/_SUCCESS"):
                added, removed = count_changes(stored, now)
                after = read_users_history(spark, out).count() + added - removed
                row = {"file_name": line["file_name"], "rows_added": added, "rows_removed": removed, "rows_after": after}
                row = spark.range(1).select(*[F.lit(value).alias(name) for name, value in row.items()])
                row.to(LEDGER_SCHEMA).write.mode("overwrite").parquet(f"{ledger}/batch_id={batch_id}")

        if earliest is None:
            nothing = spark.createDataFrame([], HISTORY_SCHEMA)
            note(nothing, nothing)
        else:
            merge_parts(history, since, batch_id, "user_id", HISTORY_SCHEMA, merge, before_replacing=note)

    return run_to_end(read_log_stream(spark, root, files_per_batch=1), load, checkpoint)


def read_users_history(spark: SparkSession, out: str) -> DataFrame:
    return read_parts(spark, f"{out}/users_history", HISTORY_SCHEMA).drop("part")


def read_ledger(spark: SparkSession, out: str) -> DataFrame:
    """One row per file: the rows of the history that it added and removed, and all rows after it."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{out}/ledger").drop("batch_id")
