"""The music-play star: song, artist, user and time dimensions, four fact presets, top songs.

Inputs are the stored activity log (18 source fields plus ``file_name``) and the
song catalog (one row per catalog file). The presets differ on purpose:

=============  ==========================  ============  =========  ==============
preset         match rule                  unmatched     play id    start_time
=============  ==========================  ============  =========  ==============
upsert         title, artist, duration     kept, null    1, 2, ...  millisecond
staged         artist name only            dropped       0, 1, ...  second
lake           title only                  dropped       sparse     millisecond
interval       title, artist, rounded dur  kept, null    MD5        second
=============  ==========================  ============  =========  ==============
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.keys import play_hash_key
from starloom.functions.time import (
    calendar_parts,
    floor_to_second_millis,
    from_epoch_millis,
    from_epoch_millis_truncated,
    millis_of_timestamp,
)
from starloom.operators.filters import plays, with_known_user
from starloom.operators.keys import sequence_key, unique_key
from starloom.operators.matching import match_by_artist, match_by_title, match_first, match_rounded
from starloom.operators.merge import first_per_key, upsert_columns
from starloom.operators.pairs import pair_by_name, pair_in_buckets
from starloom.operators.sinks import stage_parquet
from starloom.schemas import LOG_ORDER
from starloom.session import work_dir

SONG_COLUMNS = ["song_id", "title", "artist_id", "year", "duration"]
ARTIST_COLUMNS = ["artist_id", "name", "location", "latitude", "longitude"]
USER_COLUMNS = ["user_id", "first_name", "last_name", "gender", "level"]

# ---------------------------------------------------------------- dimensions


def songs_dim(catalog: DataFrame) -> DataFrame:
    """Distinct song rows; a song stored twice with different values gives two rows."""
    return catalog.select(*SONG_COLUMNS).distinct()


def artists_dim(catalog: DataFrame) -> DataFrame:
    """Distinct artist rows with location and coordinates."""
    return catalog.select(
        "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    ).distinct()


def songs_first_file(catalog: DataFrame) -> DataFrame:
    """One song row per song_id: the catalog file with the smallest path wins."""
    return first_per_key(catalog, ["song_id"], ["file_path"] + SONG_COLUMNS, SONG_COLUMNS)


def artists_first_file(catalog: DataFrame) -> DataFrame:
    """One artist row per artist_id: the catalog file with the smallest path wins."""
    renamed = catalog.select(
        "file_path", "artist_id",
        F.col("artist_name").alias("name"),
        F.col("artist_location").alias("location"),
        F.col("artist_latitude").alias("latitude"),
        F.col("artist_longitude").alias("longitude"),
    )
    return first_per_key(renamed, ["artist_id"], ["file_path"] + ARTIST_COLUMNS, ARTIST_COLUMNS)


def user_rows(log: DataFrame, trimmed: bool = False) -> DataFrame:
    """Plays of known users, with user columns renamed and the log order columns kept."""
    p = with_known_user(plays(log, trimmed))
    return p.select(
        F.col("userId").alias("user_id"),
        F.col("firstName").alias("first_name"),
        F.col("lastName").alias("last_name"),
        F.col("gender"),
        *[F.col(c) for c in LOG_ORDER if c != "gender"],
    )


def users_current(log: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One row per user: first-seen names and gender, last-seen level (may be null)."""
    return upsert_columns(stored, user_rows(log), ["user_id"], ["level"], LOG_ORDER, USER_COLUMNS)


def users_distinct(log: DataFrame, trimmed: bool = False) -> DataFrame:
    """Distinct (user, names, gender, level) rows of plays by known users."""
    return user_rows(log, trimmed).select(*USER_COLUMNS).distinct()


DAY_MILLIS = 86_400_000
STATE_COLUMNS = ["first_name", "last_name", "gender", "level"]


def day_of(ts: Column) -> Column:
    return F.floor(ts / DAY_MILLIS)


def states_by_time(log: DataFrame) -> DataFrame:
    """``user_id``, ``ts`` and the ``last`` of the user's plays at that time, in log order."""
    last = F.max(F.struct("sessionId", "itemInSession", *STATE_COLUMNS)).alias("last")
    return user_rows(log).where(F.col("ts").isNotNull()).groupBy("user_id", "ts").agg(last)


def state_of(play: str) -> Column:
    return F.struct(*[f"{play}.{c}" for c in STATE_COLUMNS]).alias("state")


def periods(rows: DataFrame) -> DataFrame:
    """From when to when each user had a state; ``rows`` have ``user_id``, ``ts`` and ``state``.

    Rows without a change are dropped within each user's days first, so that the window
    over a user's whole history sees few rows, however often they play.
    """
    for window in (Window.partitionBy("user_id", day_of(F.col("ts"))).orderBy("ts"), Window.partitionBy("user_id").orderBy("ts")):
        rows = rows.withColumn("before", F.lag("state").over(window)).where(~F.col("state").eqNullSafe(F.col("before"))).drop("before")
    until = F.lead("ts").over(Window.partitionBy("user_id").orderBy("ts"))
    return rows.withColumn("until", until).select(
        "user_id", from_epoch_millis("ts").alias("valid_from"), from_epoch_millis("until").alias("valid_to"), "state.*"
    )


def users_history(log: DataFrame) -> DataFrame:
    """From when to when each user had a given name, gender and level.

    Of a user's plays at one time the last in log order counts. ``valid_to`` is null for
    the current row.
    """
    return periods(states_by_time(log).select("user_id", "ts", state_of("last")))


# ---------------------------------------------------------------- time


def _time_from_millis(ms_df: DataFrame, weekday: str) -> DataFrame:
    parts = calendar_parts(F.col("_ms"), weekday)
    return ms_df.select(from_epoch_millis("_ms").alias("start_time"), *[c.alias(n) for n, c in parts.items()])


def time_millis(log: DataFrame) -> DataFrame:
    """Calendar parts per distinct millisecond start time; Monday = 0."""
    ms = plays(log).where(F.col("ts").isNotNull()).select(F.col("ts").alias("_ms")).distinct()
    return _time_from_millis(ms, "monday0")


def time_seconds(log: DataFrame) -> DataFrame:
    """Calendar parts per distinct start second of trimmed-filter plays; Sunday = 0."""
    ms = (
        plays(log, trimmed=True)
        .where(F.col("ts").isNotNull())
        .select(floor_to_second_millis("ts").alias("_ms"))
        .distinct()
    )
    return _time_from_millis(ms, "sunday0")


def time_named(log: DataFrame) -> DataFrame:
    """Calendar parts per distinct millisecond start time with the English weekday name."""
    ms = plays(log).where(F.col("ts").isNotNull()).select(F.col("ts").alias("_ms")).distinct()
    return _time_from_millis(ms, "name")


def time_named_literal(log: DataFrame) -> DataFrame:
    """Legacy lake time table: one row per play, no key, no deduplication."""
    parts = calendar_parts(F.col("ts"), "name")
    return plays(log).select(*[c.alias(n) for n, c in parts.items()])


def time_from_fact(fact: DataFrame, literal: bool = False) -> DataFrame:
    """Time dimension rebuilt from stored fact start times; month and weekday as digit text."""
    ms = fact.where(F.col("start_time").isNotNull()).select(millis_of_timestamp("start_time").alias("_ms"))
    if not literal:
        ms = ms.distinct()
    t = _time_from_millis(ms, "sunday0_text")
    return t.withColumn("month", F.col("month").cast("string")).select(
        "start_time", "hour", "day", "week", "month", "year", "weekday"
    )


# ---------------------------------------------------------------- facts


def _fact_columns(df: DataFrame, start_time, user_id, keep: tuple[str, ...] = ()) -> DataFrame:
    return df.select(
        *keep,
        "songplay_id",
        start_time.alias("start_time"),
        user_id.alias("user_id"),
        "level",
        "song_id",
        "artist_id",
        F.col("sessionId").alias("session_id"),
        "location",
        F.col("userAgent").alias("user_agent"),
    )


def songplays_exact(log: DataFrame, catalog: DataFrame, after: int | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Upsert preset: one row per play, dense ids from 1 (or after the stored maximum).

    ``keep`` names columns of the log that the fact rows have in front.
    """
    numbered = sequence_key(plays(log), LOG_ORDER, start=1, after=after)
    return _fact_columns(match_first(numbered, catalog), from_epoch_millis("ts"), F.col("userId"), keep)


def matched_plays(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """The upsert-preset fact without its ids: one row per play with user and song.

    Enough for counts over the fact; skips the total sort that dense ids need.
    """
    return match_first(plays(log), catalog).select(F.col("userId").alias("user_id"), "song_id", "artist_id")


def songplays_by_artist(log: DataFrame, catalog: DataFrame, buckets: int | None = None) -> DataFrame:
    """Staged preset: one row per trimmed play and catalog song by that artist, ids from 0.

    Ids follow (ts, sessionId, itemInSession, song_id, artist_id, remaining play columns).
    The pairs are many more than the plays, so they are not sorted: a play takes as many ids
    as its artist has songs, and a song's place among them gives its id. Only plays that
    share time, session and item mix their songs, and the pairs of those are sorted.
    With ``buckets``, the rows are laid out for a table with so many buckets of ``song_id``.
    """
    spark = log.sparkSession
    rows = catalog.where(F.col("artist_name").isNotNull()).select("artist_name", "song_id", "artist_id")
    sizes = rows.groupBy(F.col("artist_name").alias("artist")).agg(F.count("*").alias("songs"))
    numbered = sequence_key(plays(log, trimmed=True).join(sizes, "artist"), LOG_ORDER, start=0, name="play", width="songs")
    same = Window.partitionBy("ts", "sessionId", "itemInSession")
    narrow = numbered.select(
        "ts", "sessionId", "userId", "level", "location", "userAgent", "artist", "play",
        F.count("*").over(same).alias("alike"), F.min("play").over(same).alias("start"),
    )
    narrow = stage_parquet(narrow, work_dir(spark, "plays"))
    place = F.row_number().over(Window.partitionBy("artist_name").orderBy(F.asc_nulls_first("song_id"), F.asc_nulls_first("artist_id")))
    pairing = narrow.where("alike = 1"), rows.withColumn("place", place), "artist", "artist_name", ["song_id", "artist_id", "place"]
    placed = pair_in_buckets(*pairing, "song_id", buckets) if buckets else pair_by_name(*pairing)
    placed = placed.withColumn("songplay_id", F.col("play") + F.col("place") - 1).drop("place")
    # Stored first: ranging the pairs samples them, which would repeat the join.
    mixed = stage_parquet(match_by_artist(narrow.where("alike > 1"), catalog), work_dir(spark, "pairs"))
    mixed = sequence_key(mixed, ["start", "song_id", "artist_id", "play"], start=0, name="rank")
    least = mixed.groupBy("start").agg(F.min("rank").alias("least"))
    mixed = mixed.join(least, "start").withColumn("songplay_id", F.col("start") + F.col("rank") - F.col("least")).select(*placed.columns)
    if buckets:
        mixed = mixed.hint("rebalance", buckets, "song_id")
    return _fact_columns(placed.unionByName(mixed), from_epoch_millis_truncated("ts"), F.col("userId").cast("string"))


def songplays_by_title(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Lake preset: one row per play and same-titled song, sparse unique ids, year/month."""
    played = plays(log).select("ts", "sessionId", "userId", "level", "location", "userAgent", "song")
    keyed = unique_key(match_by_title(played, songs_dim(catalog)))
    fact = _fact_columns(keyed, from_epoch_millis("ts"), F.col("userId"))
    parts = calendar_parts(millis_of_timestamp("start_time"), None)
    return fact.withColumn("year", parts["year"]).withColumn("month", parts["month"])


def user_id_as_int(col):
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.rlike(r"^[0-9]+$"), c.try_cast("int"))


def songplays_rounded(log: DataFrame, catalog: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Interval preset: left match on rounded duration, every match kept, MD5 ids.

    ``keep`` names columns of the log that the fact rows have in front.
    """
    matched = match_rounded(plays(log), catalog)
    keyed = matched.withColumn("songplay_id", play_hash_key("sessionId", "ts"))
    return _fact_columns(keyed, from_epoch_millis_truncated("ts"), user_id_as_int("userId"), keep)


def last_known_states(log: DataFrame) -> DataFrame:
    """What was known of a user before each ``ts`` of theirs, each column on its own.

    Values are carried forward within a user's days. Between days only the last value of
    each day is carried, so a user with very many rows is split by day.
    """
    columns = dict(zip(("firstName", "lastName", "gender", "level"), STATE_COLUMNS, strict=True))
    known = with_known_user(log).where(F.col("ts").isNotNull())
    known = known.groupBy(F.col("userId").alias("user_id"), day_of(F.col("ts")).alias("day"), "ts").agg(*[F.max(c).alias(n) for c, n in columns.items()])
    earlier = lambda c, over: F.last(c, ignorenulls=True).over(over.rowsBetween(Window.unboundedPreceding, -1))
    by_day = known.groupBy("user_id", "day").agg(*[F.max_by(c, F.when(F.col(c).isNotNull(), F.col("ts"))).alias(c) for c in STATE_COLUMNS])
    days = Window.partitionBy("user_id").orderBy("day")
    by_day = by_day.select("user_id", "day", *[earlier(c, days).alias(f"{c}_before") for c in STATE_COLUMNS])
    within = Window.partitionBy("user_id", "day").orderBy("ts")
    known = known.select("user_id", "day", "ts", *[earlier(c, within).alias(c) for c in STATE_COLUMNS])
    return known.join(by_day, ["user_id", "day"]).select("user_id", "ts", *[F.coalesce(c, f"{c}_before").alias(c) for c in STATE_COLUMNS])


def plays_with_user_state(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Every play of the upsert preset with its user's last known names, gender and level.

    A play's own values stay. Only plays that lack one are joined with what was known.
    """
    fact = songplays_exact(log, catalog, keep=("ts", "firstName", "lastName", "gender"))
    fact = fact.withColumnsRenamed({"firstName": "first_name", "lastName": "last_name"})
    columns = ["songplay_id", "start_time", "user_id", "song_id", "artist_id"]
    lacks_one = reduce(Column.__or__, [F.isnull(c) for c in STATE_COLUMNS])
    gaps = fact.where(lacks_one).alias("play").join(last_known_states(log).alias("known"), ["user_id", "ts"], "left")
    filled = gaps.select(*columns, *[F.coalesce(f"play.{c}", f"known.{c}").alias(c) for c in STATE_COLUMNS])
    return fact.where(~lacks_one).select(*columns, *STATE_COLUMNS).unionByName(filled)


# ---------------------------------------------------------------- queries


def match_columns(df: DataFrame) -> DataFrame:
    return df.select("ts", "sessionId", "itemInSession", "userId", "song_id", "artist_id")


def top_songs(fact: DataFrame, songs: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most-played titles; songs sharing a title count together.

    Plays are first counted per song_id (combined map-side, so a hit song is no hot
    key), then joined to the one-row-per-song dimension and summed per title.
    """
    per_song = (
        fact.where(F.col("song_id").isNotNull())
        .groupBy("song_id")
        .agg(F.count("user_id").alias("_n"))
    )
    per_title = (
        per_song.join(songs.select("song_id", "title"), "song_id", "inner")
        .groupBy("title")
        .agg(F.sum("_n").cast("bigint").alias("play_count"))
    )
    return per_title.orderBy(F.desc("play_count"), F.asc("title")).limit(k)


def monday_of(ts: Column) -> Column:
    """The Monday, as a date in UTC, of the week of epoch milliseconds."""
    days = F.floor(ts / DAY_MILLIS).cast("int")  # day 0 was a Thursday
    return F.date_add(F.lit("1970-01-01").cast("date"), days - F.pmod(days + 3, F.lit(7)))


def artist_audience(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """Plays, listeners and first-time listeners of each artist and week.

    Plays are first counted per artist, week and user, so a popular artist is no hot key.
    A play without a user counts as a play only.
    """
    matched = match_first(plays(log), catalog).where(F.col("artist_id").isNotNull() & F.col("ts").isNotNull())
    heard = matched.groupBy("artist_id", monday_of(F.col("ts")).alias("week_start"), F.nullif("userId", F.lit("")).alias("user")).count()
    weeks = heard.groupBy("artist_id", "week_start").agg(F.sum("count").alias("plays"), F.count("user").alias("listeners"))
    first = heard.where(F.col("user").isNotNull()).groupBy("artist_id", "user").agg(F.min("week_start").alias("week_start"))
    new = first.groupBy("artist_id", "week_start").agg(F.count("*").alias("new_listeners"))
    names = artists_first_file(catalog).select("artist_id", "name")
    return weeks.join(new, ["artist_id", "week_start"], "left").join(names, "artist_id", "left").select(
        "artist_id", "week_start", "name", "plays", "listeners", F.coalesce("new_listeners", F.lit(0)).cast("bigint").alias("new_listeners")
    )


def date_of(ts: Column) -> Column:
    """The UTC date of epoch milliseconds."""
    return F.date_add(F.lit("1970-01-01").cast("date"), day_of(ts).cast("int"))


STAR_FIGURES = ["plays", "plays_kept", "plays_matched", "fact_rows"]


def compare_stars(log: DataFrame, catalog: DataFrame) -> DataFrame:
    """What each preset makes of a day's plays: how many it keeps, matches, and writes as rows.

    Plays that a preset cannot tell apart are counted first and matched once, so none of the
    four facts is built, and a popular song is no hot key. Plays without a time form a day of
    their own.
    """
    songs = songs_dim(catalog)
    # Which plays count, the columns that decide a match, and the match.
    presets = {
        "upsert": (plays(log), ["song", "artist", "length"], lambda p: match_first(p, catalog)),
        "staged": (plays(log, trimmed=True), ["artist"], lambda p: match_by_artist(p, catalog)),
        "lake": (plays(log), ["song"], lambda p: match_by_title(p, songs)),
        "interval": (plays(log), ["song", "artist", "length"], lambda p: match_rounded(p, catalog)),
    }
    figures = []
    for star, (played, columns, match) in presets.items():
        alike = played.groupBy(date_of(F.col("ts")).alias("play_date"), *columns).agg(F.count("*").alias("n"))
        found = match(alike).groupBy(*alike.columns).agg(F.count("*").alias("rows"), F.count("song_id").alias("songs"))
        matched = F.when(F.col("songs") > 0, F.col("n")).otherwise(0)
        zero = F.lit(0).cast("bigint")
        for df, counts in ((alike, [F.col("n"), zero, zero, zero]), (found, [zero, F.col("n"), matched, F.col("n") * F.col("rows")])):
            figures.append(df.select(F.lit(star), "play_date", *counts).toDF("star", "play_date", *STAR_FIGURES))
    return reduce(DataFrame.unionByName, figures).groupBy("star", "play_date").agg(*[F.sum(c).alias(c) for c in STAR_FIGURES])


def songs_heard_together(log: DataFrame, catalog: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` other songs that share the most listening sessions with each song.

    A session is one user's ``sessionId``. Of songs that share equally many, the one heard in
    fewer sessions comes first, then the smaller ``song_id``. Each pair is counted once, from
    its smaller song, and a popular song's partners are cut to ``k`` before they are shuffled.
    """
    spark = log.sparkSession
    heard = match_first(with_known_user(plays(log)), catalog).where("song_id is not null and sessionId is not null")
    # Stored first: the songs are counted, numbered and paired.
    heard = stage_parquet(heard.select("userId", "sessionId", "song_id").distinct(), work_dir(spark, "heard"))
    # Songs are numbered in the order that decides between equals, so the pairs need no more than two numbers.
    songs = sequence_key(heard.groupBy("song_id").agg(F.count("*").alias("sessions")), ["sessions", "song_id"], name="song")
    songs = songs.select("song_id", "song")
    heard = heard.join(songs, "song_id").select("userId", "sessionId", "song")
    pairs = heard.join(heard.withColumnRenamed("song", "other"), ["userId", "sessionId"]).where("song < other")
    pairs = pairs.groupBy("song", "other").agg(F.count("*").alias("shared_sessions"))
    pairs = pairs.union(pairs.select("other", "song", "shared_sessions"))
    best = Window.partitionBy("song").orderBy(F.desc("shared_sessions"), "other")
    placed = pairs.withColumn("place", F.row_number().over(best)).where(F.col("place") <= k)
    placed = placed.join(songs, "song").join(songs.toDF("other_song_id", "other"), "other")
    return placed.select("song_id", "place", "other_song_id", "shared_sessions")


def songplays_with_titles(fact: DataFrame, songs: DataFrame) -> DataFrame:
    """Fact rows with a known song, with its title (inner join to the song dimension)."""
    return fact.where(F.col("song_id").isNotNull()).join(
        songs.select("song_id", "title"), "song_id", "inner"
    ).select("songplay_id", "song_id", "title")
