"""Whole loads: each job reads raw inputs, builds its star or lookup tables, writes them.

Jobs return a small report (table name and row count, or check results). Writes
go to external Parquet tables under ``location``; nothing but reports and scalars
reaches the driver.
"""

from __future__ import annotations

import datetime as dt
import logging
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators import quality
from starloom.operators.filters import plays
from starloom.operators.keys import next_id_after
from starloom.operators.merge import absent_keys, first_per_key, new_keys, new_rows, upsert_columns
from starloom.operators.pairs import pair_counts
from starloom.operators.sinks import (
    bucket_count,
    conform_to_schema,
    create_if_absent,
    create_namespace,
    read_csv_quoted,
    replace_table,
    save_table,
    session_conf,
    stage_parquet,
    write_csv_quoted,
    write_partitioned,
    write_partitioned_in_place,
    write_small_folders,
)
from starloom.plans import lookups, music, reviews
from starloom.schemas import (
    CATALOG_SCHEMA,
    EVENT_JSON_PATHS,
    LOG_ORDER,
    LOG_SCHEMA,
    PRODUCT_SCHEMA,
    REVIEW_SCHEMA,
    STAGING_EVENTS_SCHEMA,
    STAGING_SONGS_SCHEMA,
    TableSpec,
)
from starloom.session import folder_names, temporary_folders, work_dir
from starloom.sources.csv import scan_csv_dir
from starloom.sources.json import (
    flag_records,
    parse_json_lines,
    path_exists,
    scan_json_tree,
    scan_log_files,
    split_rejects,
    stage_json_by_name,
    stage_json_by_paths,
)
from starloom.sources.lines import file_lines
from starloom.sources.parquet import scan_parquet_merged, scan_small_folders

log = logging.getLogger(__name__)

COUNT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("row_count", T.LongType())])


def _counts(spark: SparkSession, tables: list[tuple[str, DataFrame]]) -> DataFrame:
    """One row per table with its row count (each count is one aggregate job)."""
    return spark.createDataFrame([(n, int(df.count())) for n, df in tables], COUNT_SCHEMA)


def _schema_of(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in cols])


S, I, L, D = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType()
TS = T.TimestampType()
SONGS_SPEC = TableSpec("songs", _schema_of([("song_id", S), ("title", S), ("artist_id", S), ("year", I), ("duration", D)]), key=("song_id",))
ARTISTS_SPEC = TableSpec("artists", _schema_of([("artist_id", S), ("name", S), ("location", S), ("latitude", D), ("longitude", D)]), key=("artist_id",))
USERS_SPEC = TableSpec("users", _schema_of([("user_id", S), ("first_name", S), ("last_name", S), ("gender", S), ("level", S)]), key=("user_id",))
TIME_MS_SPEC = TableSpec("time", _schema_of([("start_time", TS), ("hour", I), ("day", I), ("week", I), ("month", I), ("year", I), ("weekday", I)]), key=("start_time",))
SONGPLAYS_SPEC = TableSpec("songplays", _schema_of([
    ("songplay_id", L), ("start_time", TS), ("user_id", S), ("level", S), ("song_id", S), ("artist_id", S),
    ("session_id", I), ("location", S), ("user_agent", S)]), key=("songplay_id",))


# ---------------------------------------------------------------- upsert preset


def build_star_upsert(spark: SparkSession, catalog_root: str, log_root: str, namespace: str, location: str) -> DataFrame:
    """Catalog, then logs, merged into the five music-star tables of ``namespace``.

    Songs and artists: first catalog file per key, stored rows kept. Users: names
    and gender from the first play, level from the last. Time: new start times
    only. Songplays: appended with ids continuing after the stored maximum. Log lines
    that are no record are written to ``rejects`` below ``location``.
    """
    with temporary_folders(spark):
        # Each raw input is parsed once; the five tables read the staged copies.
        catalog = stage_parquet(scan_json_tree(spark, catalog_root, CATALOG_SCHEMA), work_dir(spark, "catalog"))
        logs, rejects = split_rejects(stage_parquet(scan_log_files(spark, log_root), work_dir(spark, "log")))
        rejects.write.mode("overwrite").parquet(f"{location}/rejects")
        return merge_star(spark, catalog, logs, namespace, location)


#: The dimension that each key column of a fact refers to.
SONGPLAY_REFERENCES = {"user_id": "users", "song_id": "songs", "artist_id": "artists", "start_time": "time"}
REVIEW_REFERENCES = {"asin": "dim_product", "user_id": "dim_user", "brand_id": "dim_brand", "category_id": "dim_category", "fit_id": "dim_fit"}


def merge_star(spark: SparkSession, catalog: DataFrame, logs: DataFrame, namespace: str, location: str) -> DataFrame:
    """Merge catalog and log rows into the upsert star; count the rows of its tables."""
    for spec in (SONGS_SPEC, ARTISTS_SPEC, USERS_SPEC, TIME_MS_SPEC, SONGPLAYS_SPEC):
        create_if_absent(spark, namespace, location, spec)
    t = {n: f"{namespace}.{n}" for n in ("songs", "artists", "users", "time", "songplays")}

    # Stored rows always win an insert-if-absent, so only rows with new keys are
    # appended; the stored table is read for its keys, never rewritten.
    songs = first_per_key(catalog, ["song_id"], ["file_path"] + music.SONG_COLUMNS, music.SONG_COLUMNS)
    _append_table(spark, t["songs"], absent_keys(spark.table(t["songs"]), songs, ["song_id"]))

    artists = music.artists_first_file(catalog)
    _append_table(spark, t["artists"], absent_keys(spark.table(t["artists"]), artists, ["artist_id"]))

    tcols = TIME_MS_SPEC.columns
    _append_table(spark, t["time"], absent_keys(spark.table(t["time"]), music.time_millis(logs).select(*tcols), ["start_time"]))

    # Users change level, so their table is merged and swapped.
    users = upsert_columns(spark.table(t["users"]), music.user_rows(logs), ["user_id"], ["level"], LOG_ORDER, music.USER_COLUMNS)
    replace_table(spark, t["users"], users, f"{location}/users")

    after = next_id_after(spark.table(t["songplays"]))
    fact = music.songplays_exact(logs, catalog, after=after)
    fact.select(*SONGPLAYS_SPEC.columns).write.insertInto(t["songplays"])
    return _counts(spark, [(n, spark.table(t[n])) for n in ("songs", "artists", "users", "time", "songplays")])


# ---------------------------------------------------------------- lookup tables


def build_lookup_tables(spark: SparkSession, csv_root: str, location: str, namespace: str, buckets: int | None = None) -> DataFrame:
    """CSV logs to a quoted flat file and three keyed lookup tables.

    Without ``buckets`` their number follows from the number of rows.
    """
    with temporary_folders(spark):
        flat = stage_parquet(lookups.flat_plays(scan_csv_dir(spark, csv_root)), work_dir(spark, "flat"))
        return _write_lookup_tables(spark, flat, location, namespace, buckets or bucket_count(flat.count()))


def _write_lookup_tables(spark: SparkSession, flat: DataFrame, location: str, namespace: str, buckets: int) -> DataFrame:
    flat_path = f"{location}/flat_file"
    write_csv_quoted(flat.select(*lookups.FLAT_COLUMNS), flat_path)
    create_namespace(spark, namespace, location)
    out = [("flat_file", read_csv_quoted(spark, flat_path, lookups.FLAT_COLUMNS))]
    for layout in (lookups.SONG_SESSION, lookups.USER_SESSION, lookups.SONG_USER):
        out.append((layout["name"], lookups.build_keyed_table(spark, flat, layout, namespace, location, buckets)))
    return _counts(spark, out)


# ---------------------------------------------------------------- staged preset

STAGED_SPECS = [
    TableSpec("staging_events", STAGING_EVENTS_SCHEMA),
    TableSpec("staging_songs", STAGING_SONGS_SCHEMA),
    TableSpec("songplays", SONGPLAYS_SPEC.schema, key=("songplay_id",), bucket_by=("song_id",), sort_by=("start_time",)),
    TableSpec("users", USERS_SPEC.schema, key=("user_id",), sort_by=("user_id",)),
    TableSpec("songs", SONGS_SPEC.schema, key=("song_id",), bucket_by=("song_id",), sort_by=("song_id",)),
    TableSpec("artists", ARTISTS_SPEC.schema, key=("artist_id",), sort_by=("artist_id",)),
    TableSpec("time", TIME_MS_SPEC.schema, key=("start_time",), sort_by=("start_time",)),
]


def build_star_staged(spark: SparkSession, log: DataFrame, catalog: DataFrame, namespace: str, location: str) -> DataFrame:
    """Stage both inputs with declared types, then build the fact and dimensions anew.

    Declared keys are not enforced, so repeated keys stay. The fact and songs are
    bucketed on song_id (the distribution key), all tables sorted on their sort key.
    """
    staged_events = conform_to_schema(log.select(*[c for c in log.columns if c != "file_name"]), STAGING_EVENTS_SCHEMA)
    staged_songs = conform_to_schema(catalog.select(*STAGING_SONGS_SCHEMA.fieldNames()), STAGING_SONGS_SCHEMA, by="name")
    return _load_staged_star(spark, staged_events, staged_songs, log, catalog, namespace, location)


def build_star_staged_files(spark: SparkSession, catalog_root: str, log_root: str, namespace: str, location: str) -> DataFrame:
    """The staged star from raw JSON files; fact and dimensions come from the staged values.

    Log lines that are no record go to the table ``rejects``. Each raw file is read once.
    """
    with temporary_folders(spark):
        songs = stage_parquet(stage_json_by_name(spark, catalog_root, STAGING_SONGS_SCHEMA), work_dir(spark, "songs"))
        lines = stage_parquet(flag_records(file_lines(spark, spark.read, log_root, "*.json")), work_dir(spark, "lines"))
        events = stage_json_by_paths(lines.where("is_record"), EVENT_JSON_PATHS, STAGING_EVENTS_SCHEMA)
        events = stage_parquet(events, work_dir(spark, "events"))
        log = conform_to_schema(events, LOG_SCHEMA).withColumn("file_name", F.lit(None).cast("string"))
        report = _load_staged_star(spark, events, songs, log, conform_to_schema(songs, CATALOG_SCHEMA, by="name"), namespace, location)
        rejects = lines.where("not is_record").drop("is_record")
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.rejects")
        save_table(rejects, f"{namespace}.rejects", f"{location}/rejects/loaded")
        return report.unionByName(_counts(spark, [("rejects", spark.table(f"{namespace}.rejects"))]))


def _load_staged_star(
    spark: SparkSession,
    staged_events: DataFrame,
    staged_songs: DataFrame,
    log: DataFrame,
    catalog: DataFrame,
    namespace: str,
    location: str,
) -> DataFrame:
    """Drop all tables of the staged star, then write each of them once."""
    create_namespace(spark, namespace, location)
    for spec in STAGED_SPECS:
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{spec.name}")
    tables = {
        "staging_events": staged_events,
        "staging_songs": staged_songs,
        "users": music.users_distinct(log, trimmed=True),
        "songs": music.songs_dim(catalog),
        "artists": music.artists_dim(catalog),
        "time": music.time_seconds(log),
    }
    with temporary_folders(spark):
        # The fact has a row for each pair; their number is known without joining them.
        pairs = pair_counts(plays(log, trimmed=True), catalog, "artist", "artist_name")
        buckets = bucket_count(pairs.agg(F.sum("pairs")).first()[0] or 0)
        tables["songplays"] = music.songplays_by_artist(log, catalog, buckets)
        for spec in STAGED_SPECS:
            layout = replace(spec, buckets=buckets) if spec.bucket_by else spec
            # The pairs are made in their buckets, so that they need not be shuffled.
            with session_conf(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false"):
                save_table(
                    tables[spec.name].select(*spec.columns), f"{namespace}.{spec.name}", f"{location}/{spec.name}/loaded", layout,
                    in_buckets=spec.name == "songplays",
                )
    return _counts(spark, [(s.name, spark.table(f"{namespace}.{s.name}")) for s in STAGED_SPECS])


# ---------------------------------------------------------------- lake preset

LAKE_LAYOUT = {
    "songs": ["year", "artist_id"],
    "artists": [],
    "users": [],
    "time": ["year", "month"],
    "songplays": ["year", "month"],
}


def lake_datasets(log: DataFrame, catalog: DataFrame) -> dict[str, DataFrame]:
    return {
        "songs": music.songs_dim(catalog),
        "artists": music.artists_dim(catalog),
        "users": music.users_distinct(log),
        "time": music.time_named(log),
        "songplays": music.songplays_by_title(log, catalog),
    }


def write_lake_dataset(df: DataFrame, name: str, out: str, mode: str = "overwrite") -> int | None:
    """Write one dataset of the lake star in its layout; ``append`` adds a batch to it.

    Returns how many rows were written if the tasks counted them.
    """
    by = LAKE_LAYOUT[name]
    if name == "songplays":
        write_partitioned_in_place(df, f"{out}/{name}", by, mode)
    elif name == "songs":
        return write_small_folders(df, f"{out}/{name}", by, mode)
    elif by:
        write_partitioned(df, f"{out}/{name}", by, mode)
    else:
        df.write.mode(mode).parquet(f"{out}/{name}")
    return None


def describe_lake(spark: SparkSession, out: str) -> DataFrame:
    """Data dictionary of the datasets below ``out``: each column's type and filled values.

    Everything comes from the files. Batches of a dataset may differ in their columns.
    """
    profiles = []
    for name in folder_names(spark, out):
        scan = scan_small_folders if name == "songs" else scan_parquet_merged
        profiles.append(quality.profile_columns(scan(spark, f"{out}/{name}")).select(F.lit(name).alias("table_name"), "*"))
    return reduce(DataFrame.unionByName, profiles)


def build_star_lake(spark: SparkSession, log: DataFrame, catalog: DataFrame, out: str) -> DataFrame:
    """Five Parquet datasets replaced on each run; fact and time split by year and month.

    Songs are counted as they are written: opening a file for every few of them takes longer.
    """
    sizes = []
    for name, df in lake_datasets(log, catalog).items():
        size = write_lake_dataset(df, name, out)
        sizes.append((name, spark.read.schema(df.schema).parquet(f"{out}/{name}").count() if size is None else size))
    return spark.createDataFrame(sizes, COUNT_SCHEMA)


LAKE_FACT_SCHEMA = T.StructType(SONGPLAYS_SPEC.schema.fields + [T.StructField("year", I), T.StructField("month", I)])


def read_lake_fact(spark: SparkSession, out: str) -> DataFrame:
    """The fact of a lake star; a lake without plays gives no rows."""
    return spark.read.schema(LAKE_FACT_SCHEMA).parquet(f"{out}/songplays")


def build_star_lake_files(spark: SparkSession, catalog_root: str, log_root: str, out: str) -> DataFrame:
    """The lake star from raw JSON files; log lines that are no record go to ``rejects``."""
    with temporary_folders(spark):
        catalog = stage_parquet(scan_json_tree(spark, catalog_root), work_dir(spark, "catalog"))
        log, rejects = split_rejects(stage_parquet(scan_log_files(spark, log_root), work_dir(spark, "log")))
        rejects.write.mode("overwrite").parquet(f"{out}/rejects")
        return build_star_lake(spark, log, catalog, out)


# ---------------------------------------------------------------- interval preset

INTERVAL_FACT_SCHEMA = _schema_of([
    ("songplay_id", S), ("start_time", TS), ("user_id", I), ("level", S), ("song_id", S), ("artist_id", S),
    ("session_id", I), ("location", S), ("user_agent", S)])
INTERVAL_SPECS = [
    TableSpec("songplays", INTERVAL_FACT_SCHEMA),
    TableSpec("users", USERS_SPEC.schema),
    TableSpec("songs", SONGS_SPEC.schema),
    TableSpec("artists", ARTISTS_SPEC.schema),
    TableSpec("time", _schema_of([("start_time", TS), ("hour", I), ("day", I), ("week", I), ("month", S), ("year", I), ("weekday", S)])),
]
DEFAULT_LOG_TEMPLATE = "log_data/{yyyy}/{MM}/{yyyy}-{MM}-{dd}-events.json"


def render_path(template: str, run_date: dt.date) -> str:
    """Fill ``{yyyy}``, ``{MM}`` and ``{dd}`` of a path template from the run date."""
    return (
        template.replace("{yyyy}", f"{run_date.year:04d}")
        .replace("{MM}", f"{run_date.month:02d}")
        .replace("{dd}", f"{run_date.day:02d}")
    )


def stage_interval(
    spark: SparkSession,
    log_source: str | DataFrame,
    template: str,
    run_date: dt.date,
    staging_path: str,
    truncate: bool = True,
) -> DataFrame:
    """Stage the log file of one interval; empty the staging table first when ``truncate``.

    ``log_source`` is either the root folder of the log files or a stored log table
    with a ``file_name`` column (a filter on it prunes a table partitioned by file).
    Rows belong to the file they arrived in, whatever their own timestamps say.
    Lines of a file that are no record are written next to the staging table, in a
    folder with ``_rejects`` added to its name. Returns the staging table after the run.
    """
    rel = render_path(template, run_date)
    mode = "overwrite" if truncate else "append"
    if isinstance(log_source, DataFrame):
        rows = log_source.where(F.col("file_name") == rel)
    else:
        full = f"{log_source.rstrip('/')}/{rel}"
        if path_exists(spark, full):
            lines = spark.read.text(full).select(F.col("value").alias("line"), F.lit(rel).alias("file_name"))
            rows, rejects = parse_json_lines(lines)
            rows = rows.select(*scan_log_files_schema().fieldNames())
            rejects.write.mode(mode).parquet(f"{staging_path}_rejects")
        else:
            rows = spark.createDataFrame([], scan_log_files_schema())
    rows.write.mode(mode).parquet(staging_path)
    return spark.read.parquet(staging_path)


def scan_log_files_schema() -> T.StructType:
    return T.StructType(LOG_SCHEMA.fields + [T.StructField("file_name", S)])


def _append_table(spark: SparkSession, name: str, df: DataFrame) -> None:
    df.select(*spark.table(name).columns).write.insertInto(name)


def build_star_interval(
    spark: SparkSession,
    catalog: DataFrame,
    log_source: str | DataFrame,
    run_date: dt.date,
    checks: DataFrame,
    namespace: str,
    location: str,
    template: str = DEFAULT_LOG_TEMPLATE,
    extra_tables: dict[str, str] | None = None,
    raise_on_failure: bool = True,
) -> DataFrame:
    """One scheduled run: stage the day's log, load fact and dimensions, run the checks.

    Fact rows whose play id is stored are skipped (a replayed play, or a later play
    of the same session and second); dimension rows already stored are skipped by a
    null-safe whole-row comparison; time is rebuilt from the stored fact. Running
    the same day twice adds nothing. ``extra_tables`` registers more datasets (name to
    Parquet path) for the checks. Raises ``ChecksFailed`` after the report is built.
    """
    for spec in INTERVAL_SPECS:
        create_if_absent(spark, namespace, location, spec)
    t = {s.name: f"{namespace}.{s.name}" for s in INTERVAL_SPECS}
    staged = stage_interval(spark, log_source, template, run_date, f"{location}/staging_events", True)
    with temporary_folders(spark):
        staged_songs = stage_parquet(catalog, work_dir(spark, "catalog"))
        # The load reads the matched plays three times: for their time span, ids and rows.
        fact_batch = stage_parquet(music.songplays_rounded(staged, staged_songs), work_dir(spark, "fact"))
        fresh = new_keys(spark.table(t["songplays"]), fact_batch, "songplay_id", time_col="start_time")
        _append_table(spark, t["songplays"], fresh)
        _append_table(spark, t["users"], new_rows(spark.table(t["users"]), music.users_distinct(staged)))
        _append_table(spark, t["songs"], new_rows(spark.table(t["songs"]), music.songs_dim(staged_songs)))
        _append_table(spark, t["artists"], new_rows(spark.table(t["artists"]), music.artists_dim(staged_songs)))
    replace_table(spark, t["time"], music.time_from_fact(spark.table(t["songplays"])), f"{location}/time")

    for name, path in (extra_tables or {}).items():
        spark.sql(f"DROP TABLE IF EXISTS {namespace}.{name}")
        spark.sql(f"CREATE TABLE {namespace}.{name} USING parquet LOCATION '{path}'")
    previous = spark.catalog.currentDatabase()
    spark.catalog.setCurrentDatabase(namespace)
    try:
        return quality.run_checks(spark, checks, raise_on_failure=raise_on_failure)
    finally:
        spark.catalog.setCurrentDatabase(previous)


# ---------------------------------------------------------------- review star

REVIEW_LAYOUT = {
    "fact_review": ["year", "month"],
    "dim_product": ["year", "month"],
    "dim_user": [],
    "dim_brand": [],
    "dim_category": [],
    "dim_fit": [],
}


def read_products(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(PRODUCT_SCHEMA).option("recursiveFileLookup", "true").json(root)


def read_reviews(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(REVIEW_SCHEMA).option("recursiveFileLookup", "true").json(root)


def build_review_star(spark: SparkSession, products_root: str, reviews_root: str, out: str) -> DataFrame:
    """Clean products and reviews, write the review fact and five dimensions.

    Key violations of the fact (null or repeated review_id) are written as reports
    next to the data and logged; they do not fail the job.
    """
    with temporary_folders(spark):
        # Each raw input is parsed once; the six datasets read the staged copies.
        products = stage_parquet(read_products(spark, products_root), work_dir(spark, "products"))
        revs = stage_parquet(read_reviews(spark, reviews_root), work_dir(spark, "reviews"))
        return write_review_star(spark, products, revs, out)


def write_review_star(spark: SparkSession, products: DataFrame, revs: DataFrame, out: str) -> DataFrame:
    """Write the review star of raw product and review rows; count the rows of its tables."""
    cp = reviews.clean_products(products)
    cr = reviews.clean_reviews(revs)
    data = {
        "fact_review": reviews.fact_review(cr, cp),
        "dim_product": reviews.dim_product(cp),
        "dim_user": reviews.dim_user(cr),
        "dim_brand": reviews.dim_brand(products),
        "dim_category": reviews.dim_category(products),
        "dim_fit": reviews.dim_fit(products),
    }
    for name, df in data.items():
        by = REVIEW_LAYOUT[name]
        if by:
            write_partitioned(df, f"{out}/{name}", by)
        else:
            df.write.mode("overwrite").parquet(f"{out}/{name}")
    fact = spark.read.parquet(f"{out}/fact_review")
    nulls = quality.check_not_null(fact, ["review_id", "asin", "user_id"])
    repeats = quality.check_unique_key(fact, ["review_id"])
    nulls.write.mode("overwrite").parquet(f"{out}/_report_null_keys")
    repeats.write.mode("overwrite").parquet(f"{out}/_report_repeated_keys")
    log.info("fact_review key report written under %s", out)
    return _counts(spark, [(n, spark.read.parquet(f"{out}/{n}")) for n in data])
