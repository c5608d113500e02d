"""Keep a stored review star up to date, one half-year of reviews after the other.

The reviews of a run are added to the fact in a folder of their own. Two tables shrink or
change instead: the fact rows of products that nobody has reviewed yet, and the users with
their latest names. Each of them is stored twice, in places that take turns: a run reads what
the run before it wrote, and overwrites what is older.

The run's line in the ledger comes last and makes all of it count. A run that broke off has no
line, so the next start does it again from the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.sinks import write_partitioned
from starloom.plans import reviews
from starloom.plans.jobs import REVIEW_LAYOUT
from starloom.sources.json import path_exists

LEDGER_SCHEMA = T.StructType([
    T.StructField("run_start", T.DateType()),
    *[T.StructField(c, T.LongType()) for c in ("reviews_added", "products_first_reviewed", "users_added", "users_renamed", "fact_rows")],
])
USER_SCHEMA = T.StructType([
    T.StructField("user_id", T.StringType()), T.StructField("review_ts", T.TimestampType()), T.StructField("user_name", T.StringType()),
])
PRODUCT_DIMENSIONS = ["dim_product", "dim_brand", "dim_category", "dim_fit"]


def half_year_of(seconds: Column) -> Column:
    """The first day, in UTC, of the half-year of epoch seconds."""
    day = F.date_add(F.lit("1970-01-01").cast("date"), F.floor(seconds / 86_400).cast("int"))
    return F.make_date(F.year(day), F.when(F.month(day) <= 6, 1).otherwise(7), F.lit(1))


def _within(start: dt.date | None) -> Column:
    """Reviews of the half-year from ``start``, as a range that skips row groups."""
    time = F.col("unixReviewTime")
    if start is None:
        return time.isNull()
    end = dt.date(start.year, 7, 1) if start.month == 1 else dt.date(start.year + 1, 1, 1)
    first, after = ((day - dt.date(1970, 1, 1)).days * 86_400 for day in (start, end))
    return (time >= first) & (time < after)


def read_ledger(spark: SparkSession, out: str) -> DataFrame:
    """One row per run: what it added and changed."""
    if not path_exists(spark, f"{out}/ledger"):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(f"{out}/ledger")


def read_star(spark: SparkSession, out: str) -> dict[str, DataFrame]:
    """The tables of the review star after the last complete run; there must be one."""
    runs = read_ledger(spark, out).count()
    last = (runs - 1) % 2
    unreviewed = spark.read.parquet(f"{out}/unreviewed-{last}")
    added = spark.read.schema(unreviewed.schema).parquet(*[f"{out}/reviewed/run-{n}" for n in range(runs)])
    users = spark.read.schema(USER_SCHEMA).parquet(f"{out}/users-{last}").select("user_id", "user_name")
    return {"fact_review": added.unionByName(unreviewed), "dim_user": users} | {
        name: spark.read.parquet(f"{out}/{name}") for name in PRODUCT_DIMENSIONS
    }


def _write_products(products: DataFrame, out: str) -> None:
    cleaned = reviews.clean_products(products)
    write_partitioned(reviews.dim_product(cleaned), f"{out}/dim_product", REVIEW_LAYOUT["dim_product"])
    for name, dimension in (("dim_brand", reviews.dim_brand), ("dim_category", reviews.dim_category), ("dim_fit", reviews.dim_fit)):
        dimension(products).write.mode("overwrite").parquet(f"{out}/{name}")
    # What the fact needs of a product, cleaned once for all runs.
    cleaned.select("asin", "category_id", "brand_id", "fit_id").write.mode("overwrite").parquet(f"{out}/product_keys")


def _run(spark: SparkSession, revs: DataFrame, start: dt.date | None, number: int, out: str) -> None:
    """Load the reviews of one half-year; ``number`` counts the runs from 0."""
    batch = reviews.clean_reviews(revs.where(_within(start)))
    asins = batch.select("asin").where("asin is not null").distinct()
    keys = spark.read.parquet(f"{out}/product_keys")
    new, old = number % 2, (number + 1) % 2

    reviewed = f"{out}/reviewed/run-{number}"
    reviews.fact_review(batch, keys.join(asins, "asin", "left_semi")).write.mode("overwrite").parquet(reviewed)
    if number:
        unreviewed = spark.read.parquet(f"{out}/unreviewed-{old}")
        users = spark.read.schema(USER_SCHEMA).parquet(f"{out}/users-{old}")
    else:
        unreviewed = reviews.fact_review(batch.limit(0), keys)
        users = spark.createDataFrame([], USER_SCHEMA)
    unreviewed.join(asins, "asin", "left_anti").select(*unreviewed.columns).write.mode("overwrite").parquet(f"{out}/unreviewed-{new}")
    first = unreviewed.join(asins, "asin", "left_semi").select("asin").distinct().count()

    named = batch.where("user_id is not null").select("user_id", "review_ts", F.col("reviewerName").alias("user_name"))
    latest = users.unionByName(named).groupBy("user_id").agg(F.max(F.struct("review_ts", "user_name")).alias("latest"))
    latest.select("user_id", "latest.*").write.mode("overwrite").parquet(f"{out}/users-{new}")
    now = spark.read.schema(USER_SCHEMA).parquet(f"{out}/users-{new}").select("user_id", F.col("user_name").alias("name_now"))
    before = users.select("user_id", "user_name", F.lit(True).alias("known"))
    changes = now.join(before, "user_id", "left").agg(
        F.count_if(F.col("known").isNull()).alias("added"), F.count_if(F.col("known") & ~F.col("user_name").eqNullSafe(F.col("name_now"))).alias("renamed")
    ).first()

    stored = [f"{out}/unreviewed-{new}", *[f"{out}/reviewed/run-{n}" for n in range(number + 1)]]
    rows = spark.read.schema(unreviewed.schema).parquet(*stored).count()
    line = (start, batch.count(), first, changes["added"], changes["renamed"], rows)
    spark.createDataFrame([line], LEDGER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{out}/ledger")


def update_review_star(spark: SparkSession, products: DataFrame, revs: DataFrame, out: str) -> DataFrame:
    """Load each half-year of ``revs`` that the star below ``out`` does not have; return the ledger.

    Reviews without a time come first, in a run of their own. The first run loads all products.
    Once a half-year is loaded, reviews that arrive for it later are not looked at.
    """
    loaded = {r["run_start"] for r in read_ledger(spark, out).select("run_start").collect()}
    starts = {r[0] for r in revs.select(half_year_of(F.col("unixReviewTime"))).distinct().collect()} - loaded
    for number, start in enumerate(sorted(starts, key=lambda s: s or dt.date.min), len(loaded)):
        if number == 0:
            _write_products(products, out)
        _run(spark, revs, start, number, out)
    return read_ledger(spark, out)
