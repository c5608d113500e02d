"""Row filters and key lookups.

Plain ``where`` predicates: Catalyst pushes them into the Parquet scan, and a
lookup on bucket columns prunes buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PLAY_PAGE = "NextSong"


def filter_plays(log: DataFrame) -> DataFrame:
    """Song plays: ``page`` equals ``NextSong`` exactly (case and spaces count)."""
    return log.where(F.col("page") == PLAY_PAGE)


def filter_plays_trimmed(log: DataFrame) -> DataFrame:
    """Song plays after removing leading and trailing spaces of ``page``."""
    return log.where(F.trim(F.col("page")) == PLAY_PAGE)


def plays(log: DataFrame, trimmed: bool = False) -> DataFrame:
    return filter_plays_trimmed(log) if trimmed else filter_plays(log)


def drop_empty(df: DataFrame, column: str) -> DataFrame:
    """Rows whose ``column`` is neither null nor empty text."""
    c = F.col(column)
    return df.where(c.isNotNull() & (c != ""))


def with_known_user(df: DataFrame, column: str = "userId") -> DataFrame:
    return drop_empty(df, column)


def lookup_by_key(table: DataFrame, **key) -> DataFrame:
    """Rows whose key columns equal the given values (conjunctive equality)."""
    cond = F.lit(True)
    for name, value in key.items():
        cond = cond & (F.col(name) == F.lit(value))
    return table.where(cond)
