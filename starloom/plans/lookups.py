"""Query-shaped lookup tables built from the flat play file.

Each table is designed for one lookup: rows are kept once per full key (the last
row in file order wins, as a keyed store's insert would), bucketed on the
partition key and sorted on the clustering key, so a lookup prunes to one bucket
and reads its rows already in order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.filters import drop_empty, lookup_by_key
from starloom.operators.merge import upsert_rows
from starloom.operators.sinks import write_keyed

FLAT_COLUMNS = [
    "artist", "firstName", "gender", "itemInSession", "lastName", "length", "level",
    "location", "sessionId", "song", "userId",
]
FILE_ORDER = ["file_name", "line_no"]


def flat_plays(log_rows: DataFrame, keep_order: bool = True) -> DataFrame:
    """Rows that name an artist (any page), cut to the eleven lookup columns.

    With ``keep_order`` the ``file_name``/``line_no`` of each row are kept so later
    steps can take the last row per key.
    """
    kept = drop_empty(log_rows, "artist")
    cols = FLAT_COLUMNS + (FILE_ORDER if keep_order else [])
    return kept.select(*cols)


# Each table: its partition and clustering key, the bucket column (one column of
# the partition key, since Spark prunes buckets only on a single column; every
# row of a partition key still lands in one bucket) and its columns.
SONG_SESSION = {"name": "song_session", "partition": ["sessionId", "itemInSession"], "clustering": [],
                "bucket": ["sessionId"], "columns": ["sessionId", "itemInSession", "artist", "song", "length"]}
USER_SESSION = {"name": "user_session", "partition": ["userId", "sessionId"], "clustering": ["itemInSession"],
                "bucket": ["sessionId"],
                "columns": ["userId", "sessionId", "itemInSession", "artist", "song", "firstName", "lastName"]}
SONG_USER = {"name": "song_user", "partition": ["song"], "clustering": ["userId"],
             "bucket": ["song"], "columns": ["song", "userId", "firstName", "lastName"]}


def keyed_rows(flat: DataFrame, layout: dict) -> DataFrame:
    """One row per full key (partition + clustering), the last in file order winning."""
    key = layout["partition"] + layout["clustering"]
    return upsert_rows(None, flat, key, FILE_ORDER, layout["columns"])


def build_keyed_table(spark: SparkSession, flat: DataFrame, layout: dict, namespace: str, location: str, buckets: int) -> DataFrame:
    """Write one lookup table and return it read back from the catalog."""
    name = f"{namespace}.{layout['name']}"
    sort = [c for c in layout["partition"] if c not in layout["bucket"]] + layout["clustering"]
    write_keyed(keyed_rows(flat, layout), name, f"{location}/{layout['name']}", layout["bucket"], sort, buckets)
    return spark.table(name)


def song_at(table: DataFrame, session: int, item: int) -> DataFrame:
    """Artist, song and length played at (session, item)."""
    return lookup_by_key(table, sessionId=session, itemInSession=item).select("artist", "song", "length")


def session_playlist(table: DataFrame, user: str, session: int) -> DataFrame:
    """One user's songs in one session, in item order."""
    return (
        lookup_by_key(table, userId=user, sessionId=session)
        .select("itemInSession", "artist", "song", "firstName", "lastName")
        .orderBy("itemInSession")
    )


def song_listeners(table: DataFrame, title: str) -> DataFrame:
    """Every user who played ``title``, once per user id, in user id order."""
    return (
        lookup_by_key(table, song=title)
        .where(F.col("userId").isNotNull())
        .select("userId", "firstName", "lastName")
        .orderBy("userId")
    )
