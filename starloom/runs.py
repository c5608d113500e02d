"""Ready-made runs of each model over a folder of stored source tables.

Each function takes a session and the folder holding the stored source tables
(``song_catalog``, ``listen_log``, ``product_meta``, ``product_reviews``,
``quality_checks`` as ``{name}.parquet``) and returns the model's result over
all of their rows. Runs that write (tables, partitioned datasets) do so under a
fresh folder below the shared folder and return what they read back.
Parameters of lookups are picked from the data by Spark aggregates.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.keys import attribute_hash_key, composite_hash_key, play_hash_key
from starloom.functions.time import from_epoch_millis, from_epoch_millis_truncated
from starloom.operators import matching, profiles, quality
from starloom.operators.filters import filter_plays, filter_plays_trimmed, plays
from starloom.operators.keys import sequence_key, unique_key
from starloom.operators.merge import first_per_key, insert_if_absent as insert_if_absent_rows
from starloom.operators.merge import upsert_columns as upsert_columns_rows
from starloom.operators.sinks import (
    conform_to_schema as conform_rows,
    create_if_absent,
    load_dimension as load_dimension_rows,
    load_fact,
    partition_counts,
    replace_table,
    stage_parquet,
    write_partitioned,
)
from starloom.plans import backfill, erasure, jobs, music, review_updates, reviews
from starloom.schemas import LOG_COLUMNS, LOG_ORDER, STAGING_EVENTS_SCHEMA, TableSpec
from starloom.session import read_table, use_utc, work_dir
from starloom.sources import recovery


def _log(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "listen_log")


def _catalog(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "song_catalog")


def _products(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "product_meta")


def _reviews(spark: SparkSession, root: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, root, "product_reviews")


def _write_read(spark: SparkSession, df: DataFrame, name: str, by: list[str]) -> DataFrame:
    """Write ``df`` partitioned by ``by`` under a fresh folder and read it back typed."""
    path = f"{work_dir(spark, name)}/{name}"
    schema = df.schema
    write_partitioned(df, path, by)
    return spark.read.schema(schema).parquet(path).select(*schema.fieldNames())


def _month_of_file(col: str = "file_name"):
    """Month number of the date in a log file name (``...YYYY-MM-DD-events...``)."""
    return F.regexp_extract(F.col(col), r"(\d{4})-(\d{2})-(\d{2})-events", 2).try_cast("int")


# ---------------------------------------------------------------- filters and keys


def filter_plays_run(spark, root):
    return filter_plays(_log(spark, root))


def filter_plays_trimmed_run(spark, root):
    return filter_plays_trimmed(_log(spark, root))


def epoch_to_timestamp(spark, root):
    """Log epoch milliseconds as timestamps with and without milliseconds."""
    return _log(spark, root).select(
        "ts", from_epoch_millis("ts").alias("start_time_ms"), from_epoch_millis_truncated("ts").alias("start_time_s")
    )


def sequence_key_run(spark, root):
    """Dense ids from 1 in log order over all plays."""
    keyed = sequence_key(plays(_log(spark, root)), LOG_ORDER, start=1)
    return keyed.select("songplay_id", "ts", "sessionId", "itemInSession")


def unique_key_run(spark, root):
    return unique_key(plays(_log(spark, root))).select("songplay_id", "ts", "sessionId", "itemInSession")


def play_hash_key_run(spark, root):
    return plays(_log(spark, root)).select("sessionId", "ts", play_hash_key("sessionId", "ts").alias("songplay_id"))


def attribute_hash_key_run(spark, root):
    return _products(spark, root).select(
        "asin",
        attribute_hash_key("brand").alias("brand_id"),
        attribute_hash_key("main_cat").alias("category_id"),
        attribute_hash_key("fit").alias("fit_id"),
    )


def composite_hash_key_run(spark, root):
    return _reviews(spark, root).select("asin", "reviewerID", composite_hash_key("asin", "reviewerID").alias("review_id"))


# ---------------------------------------------------------------- music dimensions


def songs_dim(spark, root):
    return music.songs_dim(_catalog(spark, root))


def artists_dim(spark, root):
    return music.artists_dim(_catalog(spark, root))


def users_current(spark, root):
    return music.users_current(_log(spark, root))


def users_distinct(spark, root):
    return music.users_distinct(_log(spark, root))


def users_history(spark, root):
    """Each user's names, gender and level over time."""
    return music.users_history(_log(spark, root))


def time_millis(spark, root):
    return music.time_millis(_log(spark, root))


def time_seconds(spark, root):
    return music.time_seconds(_log(spark, root))


def time_named(spark, root):
    """The lake time table, written by year and month and read back."""
    return _write_read(spark, music.time_named(_log(spark, root)), "time_named", ["year", "month"])


def time_named_literal(spark, root):
    return music.time_named_literal(_log(spark, root))


def time_from_fact(spark, root):
    fact = music.songplays_rounded(_log(spark, root), _catalog(spark, root))
    return music.time_from_fact(fact)


def time_from_fact_literal(spark, root):
    """Legacy interval time table: one row per fact row."""
    fact = music.songplays_rounded(_log(spark, root), _catalog(spark, root))
    return music.time_from_fact(fact, literal=True)


# ---------------------------------------------------------------- matches and facts


def find_song_params(log: DataFrame) -> tuple | None:
    """The (song, artist, length) played most often; ties go to the smallest values."""
    top = (
        plays(log)
        .where(F.col("song").isNotNull() & F.col("artist").isNotNull() & F.col("length").isNotNull())
        .groupBy("song", "artist", "length")
        .count()
        .orderBy(F.desc("count"), "song", "artist", "length")
        .first()
    )
    return None if top is None else (top["song"], top["artist"], top["length"])


def find_song(spark, root):
    """Song and artist ids for the most played (title, artist, duration)."""
    params = find_song_params(_log(spark, root))
    cat = _catalog(spark, root)
    if params is None:
        return matching.find_song(cat, None, None, None)
    return matching.find_song(cat, *params)


def match_first(spark, root):
    m = music.match_first(plays(_log(spark, root)), _catalog(spark, root))
    return m.select("ts", "sessionId", "itemInSession", "userId", "song", "artist", "length", "song_id", "artist_id")


def match_by_artist(spark, root):
    return music.match_columns(matching.match_by_artist(plays(_log(spark, root), trimmed=True), _catalog(spark, root)))


def match_by_title(spark, root):
    return music.match_columns(matching.match_by_title(plays(_log(spark, root)), music.songs_dim(_catalog(spark, root))))


def match_rounded(spark, root):
    return music.match_columns(matching.match_rounded(plays(_log(spark, root)), _catalog(spark, root)))


def match_similar(spark, root):
    return matching.match_similar(plays(_log(spark, root)), _catalog(spark, root))


def songplays_exact(spark, root):
    return music.songplays_exact(_log(spark, root), _catalog(spark, root))


def plays_with_user_state(spark, root):
    return music.plays_with_user_state(_log(spark, root), _catalog(spark, root))


def songplays_by_artist(spark, root):
    return music.songplays_by_artist(_log(spark, root), _catalog(spark, root))


def songplays_by_title(spark, root):
    fact = music.songplays_by_title(_log(spark, root), _catalog(spark, root))
    out = work_dir(spark, "songplays_by_title")
    jobs.write_lake_dataset(fact, "songplays", out)
    return jobs.read_lake_fact(spark, out)


def songplays_rounded(spark, root):
    return music.songplays_rounded(_log(spark, root), _catalog(spark, root))


def top_songs(spark, root):
    """The 100 most-played titles of the upsert star (ids play no part in the count)."""
    log, cat = _log(spark, root), _catalog(spark, root)
    return music.top_songs(music.matched_plays(log, cat), music.songs_first_file(cat), 100)


def artist_audience(spark, root):
    """Weekly plays, listeners and first-time listeners of each artist."""
    return music.artist_audience(_log(spark, root), _catalog(spark, root))


def compare_stars(spark, root):
    """Plays kept, matched and written by each music preset, day by day."""
    return music.compare_stars(_log(spark, root), _catalog(spark, root))


def songs_heard_together(spark, root):
    """The ten songs most often heard in the same sessions as each song."""
    return music.songs_heard_together(_log(spark, root), _catalog(spark, root))


def join_dimension(spark, root):
    log, cat = _log(spark, root), _catalog(spark, root)
    return music.songplays_with_titles(music.songplays_exact(log, cat), music.songs_first_file(cat))


# ---------------------------------------------------------------- merges and loads


def insert_if_absent(spark, root):
    """Songs stored from year-0 catalog rows, then every catalog row inserted if absent."""
    cat = _catalog(spark, root)
    cols, order = music.SONG_COLUMNS, ["file_path"] + music.SONG_COLUMNS
    ns, loc = _namespace(spark, "insert_if_absent")
    spec = TableSpec("songs", jobs.SONGS_SPEC.schema)
    create_if_absent(spark, ns, loc, spec)
    table = f"{ns}.songs"
    replace_table(spark, table, first_per_key(cat.where(F.col("year") == 0), ["song_id"], order, cols), f"{loc}/songs")
    replace_table(spark, table, insert_if_absent_rows(spark.table(table), cat, ["song_id"], order, cols), f"{loc}/songs")
    return spark.table(table)


def upsert_columns(spark, root):
    """Users of January files stored, then February plays merged by key."""
    log = _log(spark, root)
    jan, feb = log.where(_month_of_file() == 1), log.where(_month_of_file() == 2)
    ns, loc = _namespace(spark, "upsert_columns")
    table = f"{ns}.users"
    create_if_absent(spark, ns, loc, jobs.USERS_SPEC)
    replace_table(spark, table, music.users_current(jan), f"{loc}/users")
    merged = upsert_columns_rows(spark.table(table), music.user_rows(feb), ["user_id"], ["level"], LOG_ORDER, music.USER_COLUMNS)
    replace_table(spark, table, merged, f"{loc}/users")
    return spark.table(table)


def _namespace(spark: SparkSession, name: str) -> tuple[str, str]:
    loc = work_dir(spark, name)
    ns = "sl_" + loc.rsplit("-", 1)[-1]
    return ns, loc


def load_fact_append(spark, root):
    """Fact of February files stored, then the fact of January files appended."""
    log, cat = _log(spark, root), _catalog(spark, root)
    ns, loc = _namespace(spark, "load_fact_append")
    spec = TableSpec("songplays", jobs.INTERVAL_FACT_SCHEMA)
    create_if_absent(spark, ns, loc, spec)
    table = f"{ns}.songplays"
    load_fact(spark, music.songplays_rounded(log.where(_month_of_file() == 2), cat), table)
    load_fact(spark, music.songplays_rounded(log.where(_month_of_file() == 1), cat), table)
    return spark.table(table)


def load_dimension(spark, root, truncate: bool = False):
    """Users of January files stored, then users of February files loaded (append by default)."""
    log = _log(spark, root)
    ns, loc = _namespace(spark, "load_dimension")
    create_if_absent(spark, ns, loc, jobs.USERS_SPEC)
    table = f"{ns}.users"
    load_dimension_rows(spark, music.users_distinct(log.where(_month_of_file() == 1)), table)
    load_dimension_rows(spark, music.users_distinct(log.where(_month_of_file() == 2)), table, truncate=truncate)
    return spark.table(table)


def conform_to_schema(spark, root):
    """The 18 source log columns assigned by position to the events staging table."""
    return conform_rows(_log(spark, root).select(*LOG_COLUMNS), STAGING_EVENTS_SCHEMA)


def write_partitioned_run(spark, root):
    """The time table written twice by year and month; rows per partition read back."""
    path = f"{work_dir(spark, 'write_partitioned')}/time"
    t = music.time_named(_log(spark, root))
    write_partitioned(t, path, ["year", "month"])
    write_partitioned(t, path, ["year", "month"])
    schema = T.StructType([f for f in t.schema.fields])
    return partition_counts(spark, path, ["year", "month"], schema).select(
        F.col("year").cast("int"), F.col("month").cast("int"), "row_count"
    )


def latest_log_date(log: DataFrame) -> dt.date | None:
    """Date of the latest log file, parsed from the file names."""
    d = log.select(F.max(F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2})-events", 1)).alias("d")).first()["d"]
    return dt.date.fromisoformat(d) if d else None


def stage_interval(spark, root):
    """Staging after a run for the latest day, emptying staging first."""
    log = _log(spark, root)
    path = f"{work_dir(spark, 'stage_interval')}/staging_events"
    day = latest_log_date(log) or dt.date(1970, 1, 1)
    return jobs.stage_interval(spark, log, jobs.DEFAULT_LOG_TEMPLATE, day, path, truncate=True)


# ---------------------------------------------------------------- jobs


def recover_log_records(spark, root):
    """Records of the raw JSON logs that were written over several lines, with their places."""
    lines = read_table(spark, root, "log_lines").where(F.col("file_name").endswith(".json"))
    return recovery.recover_records(spark, lines, work_dir(spark, "recover_log_records"))


def build_star_staged(spark, root):
    ns, loc = _namespace(spark, "build_star_staged")
    return jobs.build_star_staged(spark, _log(spark, root), _catalog(spark, root), ns, loc)


def build_star_lake(spark, root):
    out = work_dir(spark, "build_star_lake")
    return jobs.build_star_lake(spark, _log(spark, root), _catalog(spark, root), out)


def erase_users(spark, root):
    """Rows removed from a newly built lake star when its cancelled users are erased."""
    out = work_dir(spark, "erase_users")
    jobs.build_star_lake(spark, _log(spark, root), _catalog(spark, root), out)
    return erasure.erase_users(spark, out, erasure.cancelled_users(_log(spark, root)))


def _interval_tables(spark, root, ns, loc) -> DataFrame:
    """One interval run (the latest day) with the review star registered for checks."""
    review_out = work_dir(spark, "review_tables")
    cp = reviews.clean_products(_products(spark, root))
    cr = reviews.clean_reviews(_reviews(spark, root))
    write_partitioned(reviews.fact_review(cr, cp), f"{review_out}/fact_review", ["year", "month"])
    write_partitioned(reviews.dim_product(cp), f"{review_out}/dim_product", ["year", "month"])
    log = _log(spark, root)
    day = latest_log_date(log) or dt.date(1970, 1, 1)
    try:
        return jobs.build_star_interval(
            spark, _catalog(spark, root), log, day, read_table(spark, root, "quality_checks"), ns, loc,
            extra_tables={"fact_review": f"{review_out}/fact_review", "dim_product": f"{review_out}/dim_product"},
        )
    except quality.ChecksFailed as failed:
        # The run reported every check before raising; the report is the result.
        return failed.report


def build_star_interval(spark, root):
    """Check report of one interval run for the latest day (the run raises on failure)."""
    ns, loc = _namespace(spark, "build_star_interval")
    return _interval_tables(spark, root, ns, loc)


def orphan_keys(spark, root):
    """Keys of both facts without a dimension row, in newly built upsert and review stars."""
    ns, loc = _namespace(spark, "orphan_keys")
    jobs.merge_star(spark, _catalog(spark, root), _log(spark, root), ns, loc)
    jobs.write_review_star(spark, _products(spark, root), _reviews(spark, root), f"{loc}/reviews")
    music_star = {key: spark.table(f"{ns}.{name}") for key, name in jobs.SONGPLAY_REFERENCES.items()}
    stored = lambda name: spark.read.parquet(f"{loc}/reviews/{name}")
    review_star = {key: stored(name) for key, name in jobs.REVIEW_REFERENCES.items()}
    plays = quality.orphan_keys(spark.table(f"{ns}.songplays"), "songplays", music_star)
    return plays.unionByName(quality.orphan_keys(stored("fact_review"), "fact_review", review_star))


def backfill_intervals(spark, root):
    """The ledger after loading every day that has a log file into an empty interval star."""
    ns, loc = _namespace(spark, "backfill_intervals")
    return backfill.backfill_intervals(spark, _log(spark, root), _catalog(spark, root), ns, loc)


def run_checks(spark, root):
    """Every quality check against the interval star and the review star."""
    ns, loc = _namespace(spark, "run_checks")
    return _interval_tables(spark, root, ns, loc)


def check_min_rows(spark, root):
    """Users and time of the interval preset must hold at least one row."""
    log, cat = _log(spark, root), _catalog(spark, root)
    tables = {"users": music.users_distinct(log), "time": music.time_from_fact(music.songplays_rounded(log, cat))}
    try:
        return quality.check_min_rows(spark, tables, 1)
    except quality.TooFewRows as failed:
        return failed.report


# ---------------------------------------------------------------- review star


def clean_products(spark, root):
    return reviews.clean_products(_products(spark, root))


def clean_products_literal(spark, root):
    return reviews.clean_products(_products(spark, root), literal=True).select(
        "asin", "product_date", "first_price", "first_rank", "brand_id", "category_id", "fit_id"
    )


def clean_reviews(spark, root):
    return reviews.clean_reviews(_reviews(spark, root))


def clean_reviews_literal(spark, root):
    return reviews.clean_reviews(_reviews(spark, root), literal=True).select(
        "asin", "user_id", "review_id", "review_date", "review_ts", "votes"
    )


def join_reviews_products(spark, root):
    return reviews.join_reviews_products(_reviews(spark, root), _products(spark, root))


def fact_review(spark, root):
    cr = reviews.clean_reviews(_reviews(spark, root))
    cp = reviews.clean_products(_products(spark, root))
    return _write_read(spark, reviews.fact_review(cr, cp), "fact_review", ["year", "month"])


def dim_product(spark, root):
    cp = reviews.clean_products(_products(spark, root))
    return _write_read(spark, reviews.dim_product(cp), "dim_product", ["year", "month"])


def dim_product_literal(spark, root):
    """Legacy product dimension: one row per product record."""
    return reviews.dim_product(reviews.clean_products(_products(spark, root)), literal=True)


def dim_user(spark, root):
    return reviews.dim_user(reviews.clean_reviews(_reviews(spark, root)))


def dim_brand(spark, root):
    return reviews.dim_brand(_products(spark, root))


def dim_category(spark, root):
    return reviews.dim_category(_products(spark, root))


def dim_fit(spark, root):
    return reviews.dim_fit(_products(spark, root))


def brand_ratings(spark, root):
    """Yearly review figures of each brand."""
    return reviews.brand_ratings(reviews.clean_reviews(_reviews(spark, root)), _products(spark, root))


def review_dimensions_literal(spark, root):
    """The legacy review dimensions, one row per source record, written and read back."""
    products = _products(spark, root)
    tables = {
        "dim_user": reviews.dim_user(reviews.clean_reviews(_reviews(spark, root)), literal=True),
        "dim_brand": reviews.dim_brand(products, literal=True),
        "dim_category": reviews.dim_category(products, literal=True),
        "dim_fit": reviews.dim_fit(products, literal=True),
    }
    out = work_dir(spark, "review_dimensions")
    stored = [
        stage_parquet(df.toDF("id", "value"), f"{out}/{name}").select(F.lit(name).alias("table_name"), "id", "value")
        for name, df in tables.items()
    ]
    return reduce(DataFrame.unionByName, stored)


def update_review_star(spark, root):
    """The ledger after loading every half-year of reviews into an empty review star."""
    return review_updates.update_review_star(spark, _products(spark, root), _reviews(spark, root), work_dir(spark, "update_review_star"))


def fit_votes(spark, root):
    return reviews.fit_votes(_products(spark, root))


def brand_fit(spark, root):
    return reviews.brand_fit(_products(spark, root))


def fit_vote_map(spark, root):
    return reviews.fit_vote_map(_products(spark, root))


def fit_vote_rejects(spark, root):
    return reviews.fit_vote_rejects(_products(spark, root))


def related_products(spark, root):
    return reviews.related_products(_products(spark, root))


def product_families(spark, root):
    """Products grouped by the links between them."""
    return reviews.product_families(_products(spark, root))


def profile_columns(spark, root):
    return quality.profile_columns(_products(spark, root))


def _fact_review_df(spark, root) -> DataFrame:
    cr = reviews.clean_reviews(_reviews(spark, root))
    cp = reviews.clean_products(_products(spark, root))
    return reviews.fact_review(cr, cp)


def profile_batches(spark, root):
    """Profiles of each log file and of all files up to it; the second run adds the files since February."""
    log, table = _log(spark, root), f"{work_dir(spark, 'profile_batches')}/profiles"
    profiles.profile_new_files(spark, log.where(_month_of_file() == 1), table)
    return profiles.profile_new_files(spark, log, table)


def check_not_null(spark, root):
    return quality.check_not_null(_fact_review_df(spark, root), ["review_id", "asin", "user_id"])


def check_unique_key(spark, root):
    return quality.check_unique_key(_fact_review_df(spark, root), ["review_id"])

