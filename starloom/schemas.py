"""Declared schemas of the raw inputs, staging tables and table specs.

Readers take these schemas instead of inferring, which skips an extra pass over
the data and keeps types stable when a batch happens to lack a field.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

S, I, L, D, B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Activity log record: the 18 source fields in file order.
LOG_FIELDS = [
    ("artist", S), ("auth", S), ("firstName", S), ("gender", S), ("itemInSession", I),
    ("lastName", S), ("length", D), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", D), ("sessionId", I), ("song", S), ("status", I),
    ("ts", L), ("userAgent", S), ("userId", S),
]
LOG_SCHEMA = _struct(*LOG_FIELDS)
LOG_COLUMNS = [n for n, _ in LOG_FIELDS]
# The CSV form of the log has every field but userAgent.
CSV_LOG_FIELDS = [f for f in LOG_FIELDS if f[0] != "userAgent"]
CSV_LOG_COLUMNS = [n for n, _ in CSV_LOG_FIELDS]
# A stored log row also records the file it arrived in.
LOG_TABLE_COLUMNS = LOG_COLUMNS + ["file_name"]

# Log order used wherever "first" and "last" matter: time, session position, then
# every other column as the final tie-break so the order is total.
LOG_ORDER = ["ts", "sessionId", "itemInSession"] + [
    c for c in LOG_TABLE_COLUMNS if c not in ("ts", "sessionId", "itemInSession")
]

# Song catalog record: one JSON object per file.
CATALOG_FIELDS = [
    ("num_songs", I), ("artist_id", S), ("artist_latitude", D), ("artist_longitude", D),
    ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S),
    ("duration", D), ("year", I),
]
CATALOG_SCHEMA = _struct(*CATALOG_FIELDS)
CATALOG_COLUMNS = [n for n, _ in CATALOG_FIELDS]

# Product record of the catalog dump.
ARR = T.ArrayType(S)
PRODUCT_SCHEMA = _struct(
    ("asin", S), ("title", S), ("brand", S), ("main_cat", S), ("description", ARR),
    ("feature", ARR), ("also_buy", ARR), ("also_view", ARR), ("price", S), ("rank", S),
    ("date", S), ("details", S), ("fit", S), ("similar_item", S),
)
PRODUCT_COLUMNS = PRODUCT_SCHEMA.fieldNames()

# Review record.
REVIEW_SCHEMA = _struct(
    ("asin", S), ("reviewerID", S), ("reviewerName", S), ("reviewText", S), ("summary", S),
    ("overall", D), ("verified", B), ("reviewTime", S), ("unixReviewTime", L), ("vote", S),
)
REVIEW_COLUMNS = REVIEW_SCHEMA.fieldNames()

# Staging table of log events: lower-case names; only ids and time are typed.
STAGING_EVENTS_SCHEMA = _struct(
    ("artist", S), ("auth", S), ("firstname", S), ("gender", S), ("iteminsession", S),
    ("lastname", S), ("length", S), ("level", S), ("location", S), ("method", S),
    ("page", S), ("registration", S), ("session_id", I), ("song", S), ("status", S),
    ("ts", L), ("user_agent", S), ("user_id", I),
)
# Staging table of catalog songs: coordinates kept as text.
STAGING_SONGS_SCHEMA = _struct(
    ("num_songs", I), ("artist_id", S), ("artist_latitude", S), ("artist_longitude", S),
    ("artist_location", S), ("artist_name", S), ("song_id", S), ("title", S),
    ("duration", D), ("year", I),
)
# Field paths that fill STAGING_EVENTS_SCHEMA position by position.
EVENT_JSON_PATHS = [f"$.{n}" for n in LOG_COLUMNS]


@dataclass(frozen=True)
class TableSpec:
    """What a stored table promises beyond its Parquet schema.

    ``key`` and ``not_null`` are checked by the quality operators, not enforced on
    write; ``partition_by`` picks folders, ``bucket_by``/``sort_by`` co-locate rows for
    key lookups and joins.
    """

    name: str
    schema: T.StructType
    key: tuple[str, ...] = ()
    not_null: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    bucket_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()
    buckets: int = 0
    options: dict = field(default_factory=dict)

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


SONGPLAY_FIELDS = [
    ("songplay_id", L), ("start_time", T.TimestampType()), ("user_id", S), ("level", S),
    ("song_id", S), ("artist_id", S), ("session_id", I), ("location", S), ("user_agent", S),
]
