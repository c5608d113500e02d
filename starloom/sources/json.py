"""JSON readers: catalog trees, JSON-lines logs with rejects, inferred reads, staging loads."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.schemas import CATALOG_SCHEMA, LOG_SCHEMA
from starloom.session import mounted_path, relative_path
from starloom.sources.lines import file_lines, read_lines
from starloom.sources.trees import small_files


def read_json_tree(spark: SparkSession, root: str, schema: T.StructType, glob: str = "*.json") -> DataFrame:
    """The JSON object of each file below ``root`` whose name matches ``glob``, with ``file_path``.

    On a mounted file system the tasks find the files, so their number does not matter to the
    driver. A file that holds an array gives a row for each of its objects.
    """
    folder = mounted_path(spark, root)
    if folder is None or not path_exists(spark, root):
        reader = spark.read.schema(schema).option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
        found = reader.option("multiLine", "true").json(root)
        return found.select(relative_path(spark, F.col("_metadata.file_path"), root).alias("file_path"), *schema.fieldNames())
    text = F.col("text")
    objects = F.when(text.rlike(r"^\s*\["), F.from_json(text, T.ArrayType(schema))).otherwise(F.array(F.from_json(text, schema)))
    records = small_files(spark, folder, glob).where(not_blank(text)).select("file_path", F.explode_outer(objects).alias("record"))
    return records.select("file_path", *[F.col("record")[c].alias(c) for c in schema.fieldNames()])


def scan_json_tree(spark: SparkSession, root: str, schema: T.StructType = CATALOG_SCHEMA) -> DataFrame:
    """One record per ``*.json`` file at any depth under ``root``, with ``file_path``.

    Each file holds one JSON object (possibly spread over lines), so each file is
    parsed whole; files are small, and each task reads many of them.
    """
    return read_json_tree(spark, root, schema)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return bool(fs.exists(p))


def text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def _typed(text: Column, t: T.DataType) -> Column:
    if isinstance(t, T.StringType):
        return text
    if isinstance(t, (T.IntegerType, T.LongType)):
        # Quoted digits and exponent forms reach integers through decimal.
        return text.try_cast("decimal(38,9)").try_cast(t)
    return text.try_cast(t)


def _one_object(line: Column, schema: T.StructType) -> Column:
    """The line parsed as the only element of a JSON array (null when it is not one object).

    It must also parse as a field with another one behind it. Text after the object can
    close the array or the outer object, but not both.
    """
    strict = {"allowSingleQuotes": "false"}
    element = F.from_json(F.concat(F.lit("["), line, F.lit("]")), T.ArrayType(schema), strict)
    field = F.from_json(F.concat(F.lit('{"r":'), line, F.lit(',"_end":1}')), "r struct<_:string>, _end int", strict)
    return F.when(field["_end"] == 1, element)


def _is_one_object(arr: Column) -> Column:
    return arr.isNotNull() & (F.size(arr) == 1) & F.get(arr, F.lit(0)).isNotNull()


def not_blank(line: Column) -> Column:
    """Neither empty nor white space only."""
    return ~line.rlike(r"^\s*$")


def is_record(line: Column) -> Column:
    """Whether a line is exactly one complete JSON object."""
    return _is_one_object(_one_object(line, T.StructType([T.StructField("_", T.StringType())])))


def flag_records(lines: DataFrame) -> DataFrame:
    """Lines that are not blank, with ``is_record``: whether one is a complete JSON object."""
    return lines.where(not_blank(F.col("line"))).withColumn("is_record", is_record(F.col("line")))


def good_lines(lines: DataFrame) -> DataFrame:
    """Lines that hold exactly one complete JSON object (blank and broken lines dropped)."""
    return flag_records(lines).where("is_record").drop("is_record")


def tag_json_lines(lines: DataFrame, schema: T.StructType = LOG_SCHEMA) -> DataFrame:
    """Parse each line; ``rejected_line`` holds the text of a line that is no record.

    A line is good when it holds exactly one complete JSON object: it is parsed as
    the only element of a JSON array, which fails on cut-off text and on anything
    after the object. Blank lines are dropped. Fields are matched by exact name,
    read as text, then cast, so quoted numbers still load and non-numbers give null.
    """
    as_text = text_schema(schema)
    parsed = lines.where(not_blank(F.col("line"))).withColumn("_arr", _one_object(F.col("line"), as_text))
    good = _is_one_object(F.col("_arr"))
    record = F.when(good, F.get(F.col("_arr"), F.lit(0)))
    return parsed.select(
        *[c for c in lines.columns if c != "line"],
        *[_typed(record[f.name], f.dataType).alias(f.name) for f in schema.fields],
        F.when(~good, F.col("line")).alias("rejected_line"),
    )


def split_rejects(tagged: DataFrame, schema: T.StructType = LOG_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """The records and the rejected lines of ``tag_json_lines`` output, stored or not."""
    records = tagged.where(F.col("rejected_line").isNull()).drop("rejected_line")
    rejects = tagged.where(F.col("rejected_line").isNotNull()).withColumnRenamed("rejected_line", "line")
    return records, rejects.select(*[c for c in rejects.columns if c not in schema.fieldNames()])


def parse_json_lines(lines: DataFrame, schema: T.StructType = LOG_SCHEMA) -> tuple[DataFrame, DataFrame]:
    """Split lines into parsed records and rejects."""
    return split_rejects(tag_json_lines(lines, schema), schema)


def scan_log_files(spark: SparkSession, root: str, glob: str = "*.json") -> DataFrame:
    """Every log line of the files under ``root``, parsed and tagged, with its ``file_name``.

    Jobs store this once and take records and rejects from the stored rows.
    """
    return tag_json_lines(file_lines(spark, spark.read, root, glob))


def scan_json_lines(spark: SparkSession, root: str, schema: T.StructType = LOG_SCHEMA, glob: str = "*.json") -> tuple[DataFrame, DataFrame]:
    """Read JSON-lines files with a declared schema; return (records, rejected lines)."""
    return parse_json_lines(read_lines(spark, root, glob), schema)


def write_rejects(rejects: DataFrame, path: str) -> None:
    """Keep rejected lines as a Parquet table for inspection and replay."""
    rejects.write.mode("append").parquet(path)


def scan_json_inferred(spark: SparkSession, glob: str) -> DataFrame:
    """Read JSON-lines from a path or glob, inferring the schema from the data."""
    return spark.read.json(glob)


def _raw_number(line: Column, key: str, value: Column) -> Column:
    """The number token of a top-level ``key`` exactly as written (null if not a number).

    Nested objects can have the same key, so the token must equal the parsed ``value``.
    """
    pattern = '"' + key.replace("\\", "\\\\") + r'"\s*:\s*(-?[0-9][0-9.eE+\-]*)'
    tokens = F.regexp_extract_all(line, F.lit(pattern), F.lit(1))
    return F.get(F.filter(tokens, lambda t: t.try_cast("double") == value.try_cast("double")), F.lit(0))


def stage_json_by_paths(lines: DataFrame, json_paths: list[str], target: T.StructType) -> DataFrame:
    """Fill the n-th target column from the n-th JSON path of each good record.

    Top-level paths are read in one parse; deeper paths use ``get_json_object``.
    Text columns keep a number as written in the record (``1559254001000.0`` keeps
    its ``.0``); other columns are cast, with null for values that do not fit.
    Matching is by exact key, so a key in other letter case gives null.
    """
    if len(json_paths) != len(target.fields):
        raise ValueError("one JSON path per target column")
    top = [p[2:] for p in json_paths if p.startswith("$.") and "." not in p[2:] and "[" not in p[2:]]
    parsed = lines.withColumn(
        "_o", F.from_json(F.col("line"), T.StructType([T.StructField(k, T.StringType()) for k in dict.fromkeys(top)]))
    )
    out = []
    for path, f in zip(json_paths, target.fields):
        key = path[2:]
        if key in top:
            val = F.col("_o")[key]
            text = F.coalesce(_raw_number(F.col("line"), key, val), val)
        else:
            text = F.get_json_object(F.col("line"), path)
        out.append(_typed(text, f.dataType).alias(f.name))
    return parsed.select(*out)


def stage_json_by_name(spark: SparkSession, root: str, target: T.StructType, glob: str = "*.json", multi_line: bool = True) -> DataFrame:
    """Bulk-load JSON files, matching keys to column names and casting to the target types.

    Fields are read as text (a number keeps its JSON spelling in shortest form) and
    cast; a missing key gives null.
    """
    if multi_line:
        df = read_json_tree(spark, root, text_schema(target), glob)
    else:
        df = spark.read.schema(text_schema(target)).option("recursiveFileLookup", "true").option("pathGlobFilter", glob).json(root)
    return df.select(*[_typed(F.col(f.name), f.dataType).alias(f.name) for f in target.fields])
