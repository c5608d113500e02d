"""Keyed merges on plain Parquet: insert-if-absent, column upserts, row upserts.

Each is a pure ``DataFrame -> DataFrame`` function; the caller writes the result
to a new location and swaps the table (see ``sinks.replace_table``). Winners are
chosen by ``min``/``max`` over a struct whose leading fields are the order, so the
choice is deterministic and the aggregation combines map-side: a key holding a
third of the rows is reduced in every map task before the shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _struct(order: list[str], payload: list[str]) -> Column:
    fields = [F.col(c).alias(f"_o{i}") for i, c in enumerate(order)]
    fields += [F.col(c).alias(f"_p_{c}") for c in payload]
    return F.struct(*fields)


def _key_present(key: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in key])


def first_per_key(df: DataFrame, key: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """The first row per key in ``order`` (rows with a null key part are dropped)."""
    payload = [c for c in columns if c not in key]
    best = F.min(_struct(order, payload)).alias("_w")
    out = df.where(_key_present(key)).groupBy(*key).agg(best)
    return out.select(*key, *[F.col(f"_w._p_{c}").alias(c) for c in payload]).select(*columns)


def last_per_key(df: DataFrame, key: list[str], order: list[str], columns: list[str]) -> DataFrame:
    """The last row per key in ``order`` (rows with a null key part are dropped)."""
    payload = [c for c in columns if c not in key]
    best = F.max(_struct(order, payload)).alias("_w")
    out = df.where(_key_present(key)).groupBy(*key).agg(best)
    return out.select(*key, *[F.col(f"_w._p_{c}").alias(c) for c in payload]).select(*columns)


def insert_if_absent(
    target: DataFrame | None, batch: DataFrame, key: list[str], order: list[str], columns: list[str]
) -> DataFrame:
    """``ON CONFLICT DO NOTHING``: stored rows win, then the first batch row per new key."""
    fresh = first_per_key(batch, key, order, columns)
    if target is None:
        return fresh
    stored = target.select(*columns)
    new = fresh.join(stored.select(*key), key, "left_anti")
    return stored.unionByName(new)


def upsert_columns(
    target: DataFrame | None,
    batch: DataFrame,
    key: list[str],
    update: list[str],
    order: list[str],
    columns: list[str],
) -> DataFrame:
    """``ON CONFLICT DO UPDATE``: ``update`` columns take the last value, the rest the first.

    Stored rows come before every batch row; the batch is ordered by ``order``.
    """
    keep = [c for c in columns if c not in key and c not in update]
    rank = ["_src"] + order
    b = batch.select(*columns, *[c for c in order if c not in columns]).withColumn("_src", F.lit(1))
    if target is not None:
        t = target.select(*columns)
        for c in order:
            if c not in columns:
                t = t.withColumn(c, F.lit(None).cast(batch.schema[c].dataType))
        b = t.withColumn("_src", F.lit(0)).unionByName(b)
    # Final tie-break on the payload itself keeps the pick total.
    first = F.min(_struct(rank + keep, keep)).alias("_f")
    last = F.max(_struct(rank + update, update)).alias("_l")
    out = b.where(_key_present(key)).groupBy(*key).agg(first, last)
    sel = [F.col(k) for k in key]
    sel += [F.col(f"_f._p_{c}").alias(c) for c in keep]
    sel += [F.col(f"_l._p_{c}").alias(c) for c in update]
    return out.select(*sel).select(*columns)


def upsert_rows(
    target: DataFrame | None, batch: DataFrame, key: list[str], order: list[str], columns: list[str]
) -> DataFrame:
    """Keyed-store insert: the last row written per key replaces earlier ones."""
    payload = [c for c in columns if c not in key]
    b = batch.select(*set(columns) | set(order)).withColumn("_src", F.lit(1))
    if target is not None:
        t = target.select(*columns)
        for c in order:
            if c not in columns:
                t = t.withColumn(c, F.lit(None).cast(batch.schema[c].dataType))
        b = t.withColumn("_src", F.lit(0)).unionByName(b)
    return last_per_key(b, key, ["_src"] + order + payload, columns)


def new_rows(stored: DataFrame | None, batch: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Batch rows not already stored, comparing all columns (or ``columns``); nulls are equal."""
    if stored is None:
        return batch
    cols = columns or batch.columns
    s = stored.select(*cols).distinct()
    cond = reduce(lambda a, b: a & b, [batch[c].eqNullSafe(s[c]) for c in cols])
    return batch.join(s, cond, "left_anti")


def new_keys(stored: DataFrame | None, batch: DataFrame, key: str, time_col: str | None = None) -> DataFrame:
    """Batch rows whose ``key`` value is not stored (rows within the batch all stay).

    The stored side is first cut down to the keys the batch mentions by a semi join,
    whose small side is the batch's distinct keys; the anti join then meets only
    that small set. When equal keys imply equal ``time_col`` values (a key that
    hashes its own time), the stored side is also limited to the batch's time
    range, a filter Parquet statistics turn into skipped files and row groups.

    A row with a null key is new if no stored row equals it in all columns.
    """
    if stored is None:
        return batch
    keyless = new_rows(stored.where(F.col(key).isNull()), batch.where(F.col(key).isNull()))
    batch = batch.where(F.col(key).isNotNull())
    if time_col is not None:
        span = batch.agg(F.min(time_col).alias("lo"), F.max(time_col).alias("hi")).first()
        if span["lo"] is None:
            return batch.unionByName(keyless)
        stored = stored.where(F.col(time_col).between(F.lit(span["lo"]), F.lit(span["hi"])))
    batch_keys = batch.select(key).distinct()
    seen = stored.select(key).join(batch_keys, key, "left_semi").distinct()
    return batch.join(seen, key, "left_anti").unionByName(keyless)


def absent_keys(stored: DataFrame, fresh: DataFrame, key: list[str]) -> DataFrame:
    """Rows of ``fresh`` whose key is not stored: what ``insert_if_absent`` appends."""
    return fresh.join(stored.select(*key), key, "left_anti")
