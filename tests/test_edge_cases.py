"""Edge cases on small invented rows: merges, matches, time, keys, cleaning, parsing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.functions.keys import play_hash_key
from starloom.functions.time import calendar_parts, from_epoch_millis, from_epoch_millis_truncated
from starloom.operators.filters import filter_plays, filter_plays_trimmed
from starloom.operators.keys import sequence_key
from starloom.operators.matching import match_by_artist, match_by_title, match_first, match_rounded
from starloom.operators.merge import first_per_key, upsert_columns, upsert_rows
from starloom.plans import lookups, music, reviews
from starloom.schemas import LOG_ORDER, LOG_SCHEMA, PRODUCT_SCHEMA, REVIEW_SCHEMA
from starloom.sources.csv import scan_csv_dir
from starloom.sources.json import parse_json_lines
from starloom.sources.lines import read_lines

LOG_TABLE = T.StructType(LOG_SCHEMA.fields + [T.StructField("file_name", T.StringType())])


def log_rows(spark, rows):
    """Log rows from dicts; unspecified fields are null. Names and values are made up."""
    names = LOG_TABLE.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], LOG_TABLE)


def catalog_rows(spark, rows):
    schema = "file_path string, song_id string, title string, artist_id string, artist_name string, duration double, year int"
    return spark.createDataFrame(rows, schema)


PLAY = {"page": "NextSong", "sessionId": 1, "itemInSession": 0, "userId": "7", "level": "free", "file_name": "f1"}


# ---------------------------------------------------------------- merges


def test_user_merges_first_names_last_level(spark):
    rows = log_rows(spark, [
        {**PLAY, "ts": 1000, "firstName": "Ana", "level": "free"},
        {**PLAY, "ts": 2000, "itemInSession": 1, "firstName": "Anna", "level": "paid"},
    ])
    cur = music.users_current(rows).collect()
    assert [(r.first_name, r.level) for r in cur] == [("Ana", "paid")]
    first = first_per_key(music.user_rows(rows), ["user_id"], LOG_ORDER, music.USER_COLUMNS).collect()
    assert [(r.first_name, r.level) for r in first] == [("Ana", "free")]
    last = upsert_rows(None, music.user_rows(rows), ["user_id"], LOG_ORDER, music.USER_COLUMNS).collect()
    assert [(r.first_name, r.level) for r in last] == [("Anna", "paid")]
    assert sorted((r.first_name, r.level) for r in music.users_distinct(rows).collect()) == [("Ana", "free"), ("Anna", "paid")]


def test_later_null_level_wins(spark):
    rows = log_rows(spark, [
        {**PLAY, "ts": 1000, "firstName": "Ana", "level": "free"},
        {**PLAY, "ts": 2000, "itemInSession": 1, "firstName": "Ana", "level": None},
    ])
    assert music.users_current(rows).first().level is None


def test_column_upsert_keeps_stored_first_values(spark):
    stored = spark.createDataFrame([("7", "Ana", "Q", "F", "free")], "user_id string, first_name string, last_name string, gender string, level string")
    batch = log_rows(spark, [{**PLAY, "ts": 5, "firstName": "Anna", "lastName": "Q", "gender": "F", "level": "paid"}])
    out = upsert_columns(stored, music.user_rows(batch), ["user_id"], ["level"], LOG_ORDER, music.USER_COLUMNS).first()
    assert (out.first_name, out.level) == ("Ana", "paid")


# ---------------------------------------------------------------- matches

CATALOG = [
    ("a", "S1", "T", "R1", "A", 200.1, 1), ("b", "S2", "T", "R1", "A", 200.3, 1), ("c", "S3", "T", "R2", "B", 90.0, 1),
    ("d", "S4", "U", "R1", "A", 50.0, 1), ("e", "S5", "V", "R1", "A", 60.0, 1),
]


def test_match_rules_on_one_play(spark):
    cat = catalog_rows(spark, CATALOG)
    play = log_rows(spark, [{**PLAY, "ts": 1, "song": "T", "artist": "A", "length": 200.1}])
    assert match_first(play, cat).count() == 1
    assert match_by_artist(play, cat).count() == 4
    assert match_by_title(play, music.songs_dim(cat)).count() == 3
    assert match_rounded(play, cat).count() == 2


def popular_song(spark):
    """200 plays of one title, and 50 songs that have it."""
    log = log_rows(spark, [{**PLAY, "ts": i, "song": "T", "artist": "A"} for i in range(200)])
    return log, catalog_rows(spark, [(str(i), f"S{i}", "T", "R1", "A", 1.0, 1) for i in range(50)])


def test_ids_of_artist_pairs_need_no_sort_of_the_pairs(spark, monkeypatch):
    """Plays that share time, session and item mix their songs; of the others no pair is sorted."""
    sorted_rows = []
    number = music.sequence_key
    monkeypatch.setattr(music, "sequence_key", lambda df, *a, **k: (sorted_rows.append(df.count()), number(df, *a, **k))[1])
    songs = {"A": [("S3", "R1"), (None, "R1"), ("S1", "R2")], "B": [("S2", "R3"), ("S1", "R1")]}
    cat = catalog_rows(spark, [(f"{a}{i}", s, "T", r, a, 1.0, 1) for a, of in songs.items() for i, (s, r) in enumerate(of)])
    played = [(5, "A"), (5, "B"), (5, "A"), (None, "B"), (7, "A"), (6, "B"), (8, "Z")]
    fact = music.songplays_by_artist(log_rows(spark, [{**PLAY, "ts": t and t * 1000, "artist": a} for t, a in played]), cat)
    found = [(r.start_time and r.start_time.second, r.song_id, r.artist_id) for r in fact.orderBy("songplay_id").collect()]
    pairs_of = sorted(((t or 0, s or "", r) for t, a in played for s, r in songs.get(a, [])))
    assert [(t or 0, s or "", r) for t, s, r in found] == pairs_of
    assert [r.songplay_id for r in fact.orderBy("songplay_id").collect()] == list(range(len(pairs_of)))
    assert sorted_rows == [6, 8]


def test_near_miss_and_unknown_plays(spark):
    cat = catalog_rows(spark, CATALOG)
    near = log_rows(spark, [{**PLAY, "ts": 1, "song": "T", "artist": "A", "length": 200.2}])
    m = match_first(near, cat).collect()
    assert len(m) == 1 and m[0].song_id is None
    assert match_rounded(near, cat).where("song_id is not null").count() == 2
    unknown = log_rows(spark, [{**PLAY, "ts": 1, "song": "Z", "artist": "Q", "length": 1.0}])
    assert match_first(unknown, cat).count() == 1 and match_rounded(unknown, cat).count() == 1
    assert match_by_artist(unknown, cat).count() == 0 and match_by_title(unknown, music.songs_dim(cat)).count() == 0


def test_match_first_takes_smallest_song(spark):
    cat = catalog_rows(spark, [("a", "S9", "T", "R9", "A", 1.0, 1), ("b", "S2", "T", "R5", "A", 1.0, 1)])
    play = log_rows(spark, [{**PLAY, "ts": 1, "song": "T", "artist": "A", "length": 1.0}])
    assert match_first(play, cat).first().song_id == "S2"


# ---------------------------------------------------------------- filters, time, keys


def test_trimmed_page_filter(spark):
    rows = log_rows(spark, [{**PLAY, "page": " NextSong "}, {**PLAY, "page": "nextsong"}, {**PLAY, "page": "NextSong"}])
    assert filter_plays(rows).count() == 1
    assert filter_plays_trimmed(rows).count() == 2


@pytest.mark.parametrize("zone", ["UTC", "America/Los_Angeles", "Asia/Kolkata"])
def test_time_parts_ignore_session_zone(spark, zone):
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        df = spark.createDataFrame([(1546214400999,)], "ts long")
        parts = calendar_parts(F.col("ts"), "monday0")
        r = df.select(
            F.unix_millis(from_epoch_millis("ts")).alias("ms"), F.unix_millis(from_epoch_millis_truncated("ts")).alias("s"),
            *[c.alias(n) for n, c in parts.items()],
            play_hash_key(F.lit(7), F.col("ts")).alias("h"),
        ).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert (r.ms, r.s) == (1546214400999, 1546214400000)
    assert (r.hour, r.day, r.week, r.month, r.year, r.weekday) == (0, 31, 1, 12, 2018, 0)
    assert r.h == "6b217b02e7cf6b4560a42022b5123216"


def test_weekday_styles(spark):
    ms = int(dt.datetime(2018, 12, 30, tzinfo=dt.timezone.utc).timestamp() * 1000)
    df = spark.createDataFrame([(ms,)], "ts long")
    got = df.select(
        calendar_parts(F.col("ts"), "monday0")["weekday"].alias("m"),
        calendar_parts(F.col("ts"), "sunday0")["weekday"].alias("s"),
        calendar_parts(F.col("ts"), "name")["week_day"].alias("n"),
    ).first()
    assert (got.m, got.s, got.n) == (6, 0, "Sunday")


def test_sequence_is_dense_and_continues(spark):
    rows = spark.range(0, 1000).select((F.col("id") % 37).alias("a"), (F.col("id") % 5).alias("b"))
    ids = sorted(r.k for r in sequence_key(rows, ["a", "b"], start=0, name="k").collect())
    assert ids == list(range(1000))
    after = sorted(r.k for r in sequence_key(rows.limit(10), ["a", "b"], name="k", after=41).collect())
    assert after == list(range(42, 52))
    ordered = sequence_key(rows, ["a", "b"], start=1, name="k").orderBy("k").collect()
    keys = [(r.a, r.b) for r in ordered]
    assert keys == sorted(keys)


# ---------------------------------------------------------------- review cleaning


def product(spark, **kw):
    names = PRODUCT_SCHEMA.fieldNames()
    return spark.createDataFrame([tuple(kw.get(n) for n in names)], PRODUCT_SCHEMA)


@pytest.mark.parametrize(
    "price,rank,want,literal",
    [
        ("$1,249.50", "12,345inGarden(", (1249.50, 12345), (250, None)),
        ("$8.25 - $12.00", "1,234 in Toys (See Top 100 in Toys)", (8.25, 1234), (8, None)),
        ("", "", (None, None), (None, None)),
        ("$7", ">#88 in Pet Care", (7.0, 88), (None, None)),
    ],
)
def test_price_and_rank(spark, price, rank, want, literal):
    p = product(spark, asin="B0", price=price, rank=rank)
    r = reviews.clean_products(p).first()
    assert (None if r.first_price is None else float(r.first_price), r.first_rank) == want
    lit = reviews.clean_products(p, literal=True).first()
    assert (None if lit.first_price is None else int(lit.first_price), lit.first_rank) == literal


@pytest.mark.parametrize("text", ["Mar 5, 2017", "March 5, 2017", "03 5, 2017"])
def test_product_dates(spark, text):
    assert reviews.clean_products(product(spark, asin="B0", date=text)).first().product_date == dt.date(2017, 3, 5)


def test_bad_date_and_arrays(spark):
    r = reviews.clean_products(product(spark, asin="B0", date="<div>", description=None, feature=[])).first()
    assert r.product_date is None and r.description_merged == "" and r.feature_merged == ""


def test_votes_and_review_ids(spark):
    names = REVIEW_SCHEMA.fieldNames()
    rows = [dict(asin="B1", reviewerID="A1", vote="1,234", reviewTime="03 5, 2017", unixReviewTime=0), dict(asin=None, reviewerID=None, vote="3")]
    df = spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], REVIEW_SCHEMA)
    got = {r.votes: r for r in reviews.clean_reviews(df).collect()}
    assert set(got) == {1234, 3}
    assert got[3].review_id == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert got[1234].review_date == dt.date(2017, 3, 5)
    literal = {r.asin: r.votes for r in reviews.clean_reviews(df, literal=True).collect()}
    assert literal == {"B1": None, None: 3}


def test_full_join_keeps_both_sides(spark):
    names = REVIEW_SCHEMA.fieldNames()
    revs = spark.createDataFrame([tuple(dict(asin="B1", reviewerID="A1").get(n) for n in names)], REVIEW_SCHEMA)
    prods = product(spark, asin="B2", brand="x")
    fact = reviews.fact_review(reviews.clean_reviews(revs), reviews.clean_products(prods)).collect()
    by_asin = {r.asin: r for r in fact}
    assert set(by_asin) == {"B1", "B2"}
    assert by_asin["B2"].review_id is None and by_asin["B1"].brand_id is None


# Invented fit tables; the span texts follow the scraped layout.
FIT_OK = ('<table><tr><td><span> Snug </span></td><td><span>3</span></td></tr>'
          '<tr><td><span>Snug</span></td><td><span> 5 </span></td></tr>'
          '<tr><td><span>Wide</span></td><td><span>2</span></td></tr></table>')
FIT_ODD = '<table><tr><td><span>Snug</span></td><td><span>3</span></td><td><span>Wide</span></td></tr></table>'
FIT_PCT = '<table><tr><td><span>Snug</span></td><td><span>12%</span></td></tr></table>'


def test_fit_votes_and_rejects(spark):
    prods = spark.createDataFrame(
        [("B1", FIT_OK), ("B2", FIT_ODD), ("B3", FIT_PCT), ("B4", None), ("B5", FIT_OK)], "asin string, fit string"
    )
    votes = {(r.label, r.votes) for r in reviews.fit_votes(prods).collect()}
    assert votes == {("Snug", 5), ("Wide", 2)}
    rejects = {r.fit for r in reviews.fit_vote_rejects(prods).collect()}
    assert rejects == {FIT_ODD, FIT_PCT}


# Invented fit table whose first label comes back after another one.
FIT_SPLIT = ('<table><tr><td><span>Snug</span></td><td><span>1</span></td></tr>'
             '<tr><td><span>Wide</span></td><td><span>4</span></td></tr>'
             '<tr><td><span>Snug</span></td><td><span>7</span></td></tr></table>')


def test_fit_votes_keep_last_repeat_one_row_each(spark):
    prods = spark.createDataFrame([("B1", FIT_SPLIT)], "asin string, fit string")
    rows = [(r.label, r.votes) for r in reviews.fit_votes(prods).collect()]
    assert sorted(rows) == [("Snug", 7), ("Wide", 4)]
    maps = [dict(r.votes) for r in reviews.fit_vote_map(prods).collect()]
    assert maps == [{"Snug": 7, "Wide": 4}]


def test_related_products(spark):
    prods = spark.createDataFrame(
        [("B1", ["B2", "B2", None], [], '<a href="/dp/B0ABCDEFGH/ref=x">x</a><a href="/dp/B0ABCDEFGHIJ">long</a>')],
        "asin string, also_buy array<string>, also_view array<string>, similar_item string",
    )
    got = {(r.relation, r.related_asin) for r in reviews.related_products(prods).collect()}
    assert got == {("also_buy", "B2"), ("similar_item", "B0ABCDEFGH")}


# ---------------------------------------------------------------- checks


# ---------------------------------------------------------------- lookups


def test_song_listeners_once_per_user(spark):
    flat = spark.createDataFrame(
        [("Ar", "Ana", "Q", "S", "1", "f", 1), ("Ar", "Ana", "Q", "S", "1", "f", 2), ("Ar", "Ana", "Q", "S", "2", "f", 3)],
        "artist string, firstName string, lastName string, song string, userId string, file_name string, line_no long",
    )
    rows = lookups.keyed_rows(flat, lookups.SONG_USER)
    assert [r.userId for r in lookups.song_listeners(rows, "S").collect()] == ["1", "2"]


def test_playlist_in_item_order(spark):
    flat = spark.createDataFrame(
        [("u", 1, i, f"s{i}", "a", "F", "L", "f", 10 - i) for i in (3, 0, 2, 1)],
        "userId string, sessionId int, itemInSession int, song string, artist string, firstName string, lastName string, file_name string, line_no long",
    )
    rows = lookups.keyed_rows(flat, lookups.USER_SESSION)
    assert [r.itemInSession for r in lookups.session_playlist(rows, "u", 1).collect()] == [0, 1, 2, 3]


# ---------------------------------------------------------------- files


def test_line_numbers_across_splits(spark):
    folder = tempfile.mkdtemp(prefix="lines-")
    with open(os.path.join(folder, "big.txt"), "w") as fh:
        for i in range(1, 20001):
            fh.write(f"line {i} " + "x" * (i % 50) + "\n")
    with open(os.path.join(folder, "small.txt"), "w") as fh:
        fh.write("a\n\nc\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        got = read_lines(spark, folder, "*.txt").collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    big = {r.line_no: r.line for r in got if r.file_name == "big.txt"}
    assert len(big) == 20000 and all(big[n].startswith(f"line {n} ") for n in (1, 777, 12345, 20000))
    assert sorted((r.line_no, r.line) for r in got if r.file_name == "small.txt") == [(1, "a"), (2, ""), (3, "c")]


def test_json_lines_with_pretty_record(spark):
    # Made-up log lines: two good records, one pretty-printed record, one cut-off line.
    lines = ['{"sessionId": "5", "ts": 10, "UserId": "3"}', "{", '  "ts": 11', "}", '{"ts": 12, "song": "x"}', '{"ts": 13, "so', "", " \t "]
    df = spark.createDataFrame([("f", i + 1, l) for i, l in enumerate(lines)], "file_name string, line_no long, line string")
    good, rejects = parse_json_lines(df)
    g = {r.line_no: r for r in good.collect()}
    assert set(g) == {1, 5} and g[1].sessionId == 5 and g[1].userId is None
    assert sorted(r.line_no for r in rejects.collect()) == [2, 3, 4, 6]


def test_csv_round_trip(spark):
    # Made-up CSV log file: quoted commas, doubled quotes, outer spaces, non-ASCII, CRLF.
    folder = tempfile.mkdtemp(prefix="csv-")
    header = "artist,auth,firstName,gender,itemInSession,lastName,length,level,location,method,page,registration,sessionId,song,status,ts,userId"
    rec = '"Zé ""Q"", Jr",Logged In,Ana,F,3,Q,1.5,free," Town, ST ",PUT,NextSong,1.61004E+12,9,Song,200,1.61004E+12,'
    with open(os.path.join(folder, "d.csv"), "w", encoding="utf-8", newline="") as fh:
        fh.write(header + "\r\n" + rec + "\r\n")
    r = scan_csv_dir(spark, folder).first()
    assert r.artist == 'Zé "Q", Jr' and r.location == " Town, ST " and r.userId is None
    assert r.ts == 1610040000000 and r.registration == 1610040000000.0 and r.itemInSession == 3


def test_sequence_of_nothing(spark):
    empty = spark.createDataFrame([], "a int, b string")
    assert sequence_key(empty, ["a", "b"], start=1, name="k").count() == 0


def test_staging_by_paths_keeps_number_text(spark):
    # Made-up log records: a number with a trailing .0, a quoted id, a key in other case.
    from starloom.schemas import EVENT_JSON_PATHS, STAGING_EVENTS_SCHEMA
    from starloom.sources.json import stage_json_by_paths

    lines = spark.createDataFrame(
        [('{"registration": 1559254001000.0, "sessionId": "12", "UserId": "4", "userId": "", "length": 234.0393, "ts": 1610398971713}',)],
        "line string",
    )
    r = stage_json_by_paths(lines, EVENT_JSON_PATHS, STAGING_EVENTS_SCHEMA).first()
    assert r.registration == "1559254001000.0" and r.length == "234.0393"
    assert r.session_id == 12 and r.user_id is None and r.ts == 1610398971713


def test_conform_by_position_never_fails(spark):
    from starloom.operators.sinks import conform_to_schema

    df = spark.createDataFrame([("x", 1.57788e12, "")], "a string, b double, c string")
    target = T.StructType([T.StructField("p", T.StringType()), T.StructField("q", T.StringType()), T.StructField("r", T.IntegerType())])
    r = conform_to_schema(df, target).first()
    assert (r.p, r.q, r.r) == ("x", "1577880000000.0", None)


def test_sequence_orders_past_the_range_key(spark):
    # Text that differs only after the range-key prefix must still be numbered in full order.
    rows = spark.createDataFrame([(1, "x" * 40 + f"{i:04d}") for i in (7, 3, 9, 1, 5, 2)] + [(0, "z")], "a int, s string")
    got = [(r.k, r.s) for r in sequence_key(rows, ["a", "s"], start=1, name="k").orderBy("k").collect()]
    assert [s for _, s in got] == sorted([s for _, s in got], key=lambda x: (x != "z", x))
    assert [k for k, _ in got] == list(range(1, 8))


def test_file_names_relative_to_odd_roots(spark):
    # Folder and file names with spaces, plus signs and a repeated root name.
    base = tempfile.mkdtemp(prefix="data-")
    root = os.path.join(base, "data a+b", "data")
    os.makedirs(os.path.join(root, "sub dir"))
    with open(os.path.join(root, "sub dir", "x y+z.txt"), "w") as fh:
        fh.write("one\ntwo\n")
    got = sorted((r.file_name, r.line_no, r.line) for r in read_lines(spark, root, "*.txt").collect())
    assert got == [("sub dir/x y+z.txt", 1, "one"), ("sub dir/x y+z.txt", 2, "two")]
