"""Sinks, load modes and table management.

Tables are external Parquet tables under a folder the caller names (usually below
the shared folder), so executors of any cluster can reach them. Parquet has no
``MERGE``, and overwriting a table while reading it fails, so merges write a new
version folder and then repoint the table (``replace_table``). One writer is
assumed; the repoint is not atomic across tables.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.text import number_text
from starloom.session import mounted_path, work_dir


#: Rows of a bucket that one task can sort in memory.
ROWS_PER_BUCKET = 5_000_000
FEWEST_BUCKETS = 8


def bucket_count(rows: int) -> int:
    """Buckets for a table of ``rows`` rows, so that their size does not grow with the table."""
    return max(FEWEST_BUCKETS, -(-rows // ROWS_PER_BUCKET))


@contextmanager
def session_conf(spark: SparkSession, key: str, value: str):
    """Set a SQL setting for the duration of one action, then restore it."""
    old = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if old is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, old)


def write_partitioned(df: DataFrame, path: str, by: list[str], mode: str = "overwrite") -> None:
    """Write a dataset split into ``by`` folders.

    A ``rebalance`` on the partition columns first sends each folder's rows to one
    task, so a run writes one file per folder instead of one per task per folder;
    AQE still splits a folder that holds too many rows for one task. Merging small
    shuffle partitions is turned off for this write: with many small folders the
    cost is per file, and merging would leave a single task to create them all.
    """
    with session_conf(df.sparkSession, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        df.hint("rebalance", *by).write.mode(mode).partitionBy(*by).parquet(path)


NO_VALUE = "__HIVE_DEFAULT_PARTITION__"  # Spark's folder name for null and empty text


def write_small_folders(df: DataFrame, path: str, by: list[str], mode: str = "overwrite") -> int | None:
    """Write a dataset split into very many small ``by`` folders; return how many rows were written.

    On a mounted file system Spark starts a process for every file and folder it makes, to
    set their permissions. With a folder for every few rows that takes far longer than the
    writing, so there the tasks write the files with Arrow. The files stay hidden until all
    of them are written. Other file systems get ``write_partitioned``, which does not count rows.
    """
    spark = df.sparkSession
    root = mounted_path(spark, path)
    if root is None:
        write_partitioned(df, path, by, mode)
        return None
    run = uuid.uuid4().hex
    rows = [c for c in df.columns if c not in by]
    no_value = NO_VALUE

    def folder_of(value: str | None, column: str) -> str:
        """The folder of a partition value, as Spark names it."""
        escaped = re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", value or "")
        return f"{column}={escaped or no_value}"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task = TaskContext.get().partitionId()
        for n, batch in enumerate(batches):
            keys = list(zip(*[batch.column(f"_by_{c}").to_pylist() for c in by]))
            starts = [i for i, key in enumerate(keys) if i == 0 or key != keys[i - 1]]
            table = pa.Table.from_batches([batch.select(rows)])
            files, sizes = [], []
            for start, end in pairwise([*starts, len(keys)]):
                folder = os.path.join(root, *map(folder_of, keys[start], by))
                os.makedirs(folder, exist_ok=True)
                files.append(f"{folder}/_part-{task:05d}-{n:05d}-{run}.snappy.parquet")
                pq.write_table(table.slice(start, end - start), files[-1], store_schema=False)
                sizes.append(end - start)
            yield pa.RecordBatch.from_pydict({"file": files, "size": sizes}, pa.schema([("file", pa.string()), ("size", pa.int64())]))

    def show(files) -> None:
        for r in files:
            folder, name = os.path.split(r["file"])
            if os.path.exists(r["file"]):  # a repeated task finds some of its files shown
                os.replace(r["file"], f"{folder}/{name[1:]}")

    # Spark makes the dataset, or empties it.
    df.limit(0).write.mode(mode).partitionBy(*by).parquet(path)
    names = [f"_by_{c}" for c in by]
    dealt = df.select(*rows, *[F.col(c).cast("string").alias(n) for c, n in zip(by, names)]).hint("rebalance", *names)
    with session_conf(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        written = stage_parquet(dealt.sortWithinPartitions(*names).mapInArrow(write, "file string, size long"), work_dir(spark, "files"))
    written.select("file").foreachPartition(show)
    return written.agg(F.sum("size")).first()[0] or 0


#: Folders that one task writes to at the same time.
OPEN_FOLDERS = 24


def write_partitioned_in_place(df: DataFrame, path: str, by: list[str], mode: str = "overwrite", **options: str) -> None:
    """Write a dataset split into few ``by`` folders without moving its rows first.

    For whole logs, and results much larger than their inputs: each task writes its rows to the
    folders as they come, so they are not shuffled. A folder gets at most one file per task.
    """
    with session_conf(df.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FOLDERS)):
        df.write.mode(mode).options(**options).partitionBy(*by).parquet(path)


def stage_parquet(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` once as Parquet and read it back.

    Raw text inputs used by several outputs are parsed once this way; each later
    read is columnar, pruned to the columns it needs, and has no lineage to the
    raw files.
    """
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partition_counts(spark: SparkSession, path: str, by: list[str], schema: T.StructType | None = None) -> DataFrame:
    """Read a partitioned dataset back: one row per partition with its row count."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    df = reader.parquet(path)
    return df.groupBy(*by).agg(F.count(F.lit(1)).alias("row_count"))


CSV_QUOTED_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv_quoted(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """CSV with a header, every field quoted, inner quotes doubled, nothing trimmed."""
    text = df.select(*[
        (number_text(F.col(f.name)) if isinstance(f.dataType, (T.DoubleType, T.FloatType)) else F.col(f.name).cast("string")).alias(f.name)
        for f in df.schema.fields
    ])
    text.write.mode(mode).options(**CSV_QUOTED_OPTIONS).csv(path)


def read_csv_quoted(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    """Read ``write_csv_quoted`` output back with all fields as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in columns])
    opts = {k: v for k, v in CSV_QUOTED_OPTIONS.items() if k != "quoteAll"}
    return spark.read.options(**opts).schema(schema).csv(path)


def conform_to_schema(df: DataFrame, schema: T.StructType, by: str = "position") -> DataFrame:
    """Assign columns by position (or name) and cast each to the target type.

    Casts never fail: a value that does not fit the type (such as ``""`` for an int)
    becomes null.
    """
    if by == "position":
        if len(df.columns) != len(schema.fields):
            raise ValueError(f"{len(df.columns)} columns for {len(schema.fields)} targets")
        df = df.toDF(*schema.fieldNames())
    out = []
    for f in schema.fields:
        c = F.col(f.name)
        src = df.schema[f.name].dataType
        if isinstance(f.dataType, T.StringType) and isinstance(src, (T.DoubleType, T.FloatType)):
            out.append(number_text(c).alias(f.name))
        elif isinstance(f.dataType, T.StringType) or src == f.dataType:
            out.append(c.cast(f.dataType).alias(f.name))
        elif isinstance(f.dataType, (T.LongType, T.IntegerType)) and isinstance(src, T.StringType):
            # Text that holds a number in exponent form still reaches an integer.
            out.append(c.try_cast("decimal(38,9)").try_cast(f.dataType).alias(f.name))
        else:
            out.append(c.try_cast(f.dataType).alias(f.name))
    return df.select(*out)


# ---------------------------------------------------------------- catalog tables


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{location}'")


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def reset_tables(spark: SparkSession, namespace: str, location: str, specs) -> None:
    """Create the namespace if absent, then drop and re-create each spec's table (empty)."""
    create_namespace(spark, namespace, location)
    for spec in specs:
        name = f"{namespace}.{spec.name}"
        spark.sql(f"DROP TABLE IF EXISTS {name}")
        empty = spark.createDataFrame([], spec.schema)
        save_table(empty, name, f"{location}/{spec.name}/v-{uuid.uuid4().hex[:8]}", spec)


def create_if_absent(spark: SparkSession, namespace: str, location: str, spec) -> None:
    create_namespace(spark, namespace, location)
    name = f"{namespace}.{spec.name}"
    if not table_exists(spark, name):
        empty = spark.createDataFrame([], spec.schema)
        save_table(empty, name, f"{location}/{spec.name}/v-{uuid.uuid4().hex[:8]}", spec)


def save_table(df: DataFrame, name: str, path: str, spec=None, mode: str = "overwrite", in_buckets: bool = False) -> None:
    """Save ``df`` as an external Parquet catalog table at ``path``, laid out by ``spec``.

    ``in_buckets`` says that the rows of a bucket are in few tasks already.
    """
    w = df
    if spec is not None and spec.bucket_by and not in_buckets:
        # One task per bucket, except that AQE splits a bucket holding a hot key.
        w = w.hint("rebalance", spec.buckets, *spec.bucket_by)
    elif spec is not None and spec.sort_by and not spec.bucket_by:
        # Sorted files give Parquet min/max statistics that skip row groups.
        w = w.sortWithinPartitions(*spec.sort_by)
    writer = w.write.mode(mode).format("parquet").option("path", path)
    if spec is not None and spec.partition_by:
        writer = writer.partitionBy(*spec.partition_by)
    if spec is not None and spec.bucket_by:
        writer = writer.bucketBy(spec.buckets, *spec.bucket_by)
        if spec.sort_by:
            writer = writer.sortBy(*spec.sort_by)
    writer.saveAsTable(name)


def replace_table(spark: SparkSession, name: str, df: DataFrame, root: str, spec=None) -> None:
    """Write ``df`` (which may read ``name``) to a new version folder, then repoint ``name``.

    The data is fully written before the old table is dropped, so a failure leaves
    the previous version in place.
    """
    path = f"{root}/v-{uuid.uuid4().hex[:8]}"
    tmp = f"{name}__next_{uuid.uuid4().hex[:6]}"
    save_table(df, tmp, path, spec)
    spark.sql(f"DROP TABLE IF EXISTS {name}")
    spark.sql(f"ALTER TABLE {tmp} RENAME TO {name}")


def load_fact(spark: SparkSession, df: DataFrame, table: str) -> None:
    """Append a fact query result with no deduplication (by the table's column order)."""
    cols = spark.table(table).columns
    df.select(*cols).write.insertInto(table, overwrite=False)


def load_dimension(spark: SparkSession, df: DataFrame, table: str, truncate: bool = False) -> None:
    """Append a dimension query result, or empty the table and load it when ``truncate``."""
    cols = spark.table(table).columns
    df.select(*cols).write.insertInto(table, overwrite=truncate)


def write_keyed(
    df: DataFrame, name: str, path: str, bucket_key: list[str], sort_key: list[str], buckets: int, mode: str = "errorifexists"
) -> None:
    """Save a query-shaped table co-located by ``bucket_key`` and sorted within buckets.

    Rows are hash-partitioned on the bucket key into ``buckets`` buckets, each
    bucket file sorted by bucket key then ``sort_key``, so a key lookup prunes to
    one bucket and reads its rows in clustering order without a global sort. A
    bucket that holds a hot key is split by AQE over several files rather than
    written by one task.
    """
    (
        df.hint("rebalance", buckets, *bucket_key)
        .write.mode(mode)
        .format("parquet")
        .option("path", path)
        .bucketBy(buckets, *bucket_key)
        .sortBy(*bucket_key, *sort_key)
        .saveAsTable(name)
    )
