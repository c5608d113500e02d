"""Hashed keys: play ids, attribute ids and review ids."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.time import utc_second_text


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def play_hash_key(session, ts_millis) -> Column:
    """MD5 hex of the session id text directly followed by the UTC start second.

    Plays of one session within the same second share the id; a null session id
    gives null.
    """
    return F.md5(F.concat(_c(session).cast("string"), utc_second_text(ts_millis)))


def attribute_hash_key(col) -> Column:
    """Lower-case SHA-256 hex of the UTF-8 text; null stays null."""
    return F.sha2(_c(col), 256)


def composite_hash_key(*cols) -> Column:
    """SHA-256 hex of the non-null values joined by one space (all null: empty text)."""
    return F.sha2(F.concat_ws(" ", *[_c(c) for c in cols]), 256)
