"""Profiles of arriving files that can be put together without reading the files again.

Each file's profile keeps a sketch of every column's distinct values and, for numbers, of
their distribution. Sketches of several files merge into one with the same bounds on the
error, so the profile of all files so far costs as much as the stored profiles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.sources.json import path_exists

#: Sizes of the sketches: distinct counts are off by 0.8 % and ranks by 0.3 %, typically.
DISTINCT_BITS, RANK_SIZE = 14, 1_000


def file_profiles(rows: DataFrame, file_column: str = "file_name") -> DataFrame:
    """One row per file and other column, with counts and sketches; one pass over ``rows``.

    NaN counts as one value, infinitely large.
    """
    fields = [f for f in rows.schema.fields if f.name != file_column]

    def profile(field: T.StructField) -> Column:
        value = F.col(field.name)
        if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
            value = value + F.lit(0.0)  # one zero
        number = value.cast("double") if isinstance(field.dataType, T.NumericType) else F.lit(None).cast("double")
        number = F.when(F.isnan(number), float("inf")).otherwise(number)
        return F.struct(
            F.lit(field.name).alias("column_name"), F.count("*").alias("total_rows"), F.count(value).alias("non_null"),
            F.hll_sketch_agg(value.cast("string"), F.lit(DISTINCT_BITS)).alias("values"),
            F.kll_sketch_agg_double(number, F.lit(RANK_SIZE)).alias("ranks"), F.lit(isinstance(field.dataType, T.NumericType)).alias("is_number"),
        ).alias(field.name)

    profiles = rows.groupBy(F.col(file_column).alias("file_name")).agg(F.array(*[profile(f) for f in fields]).alias("columns"))
    return profiles.select("file_name", F.inline("columns"))


def profile_new_files(spark: SparkSession, rows: DataFrame, table: str) -> DataFrame:
    """Add the profiles of files that ``table`` lacks, and return the report on all files."""
    if path_exists(spark, table):
        rows = rows.join(spark.read.parquet(table).select("file_name").distinct(), "file_name", "left_anti")
    file_profiles(rows).write.mode("append").parquet(table)
    return report(spark.read.parquet(table))


def report(profiles: DataFrame) -> DataFrame:
    """Each file's figures, and those of it and all earlier files together, by file name."""
    so_far = Window.partitionBy("column_name").orderBy("file_name")
    median = lambda sketch, count: F.when(F.col("is_number") & (F.col(count) > 0), F.kll_sketch_get_quantile_double(sketch, F.lit(0.5)))
    profiles = profiles.select(
        "*", F.sum("total_rows").over(so_far).alias("rows_to_date"), F.sum("non_null").over(so_far).alias("non_null_to_date"),
        F.hll_union_agg("values").over(so_far).alias("all_values"), F.kll_merge_agg_double("ranks", F.lit(RANK_SIZE)).over(so_far).alias("all_ranks"),
    )
    return profiles.select(
        "file_name", "column_name", "total_rows", "non_null", F.hll_sketch_estimate("values").alias("distinct_values"),
        median("ranks", "non_null").alias("median"), "rows_to_date", "non_null_to_date",
        F.hll_sketch_estimate("all_values").alias("distinct_to_date"), median("all_ranks", "non_null_to_date").alias("median_to_date"),
    )
