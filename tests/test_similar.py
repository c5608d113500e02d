"""Similar titles and artists against a comparison of all pairs."""

from __future__ import annotations

import itertools
import os
import re

import pytest
from starloom.operators.matching import match_similar
from starloom.runs import match_similar as match_similar_run
from tests.test_edge_cases import catalog_rows


def pieces(text: str) -> frozenset[str]:
    text = f" {re.sub(' +', ' ', text.lower().strip(' '))} "
    return frozenset(text[i : i + 3] for i in range(len(text) - 2))


def similarity(a: frozenset, b: frozenset) -> float:
    return len(a & b) / len(a | b) if a | b else 0.0


def all_pairs(played: set[tuple[str, str]], songs: set[tuple]) -> dict:
    """``songs``: song id, artist id, title, artist name."""
    songs = [(i, a, pieces(t), pieces(n)) for i, a, t, n in songs]
    by_artist, expected = {}, {}
    for artist, song in played:
        if artist not in by_artist:
            by_artist[artist] = [(similarity(pieces(artist), n), i, a, t) for i, a, t, n in songs]
        title = pieces(song)
        scored = [(-min(s, similarity(title, t)), i, a is None, a or "") for s, i, a, t in by_artist[artist] if s >= 0.6]
        score, song_id, missing, artist_id = min([x for x in scored if x[0] <= -0.6], default=(None, None, True, None))
        expected[artist, song] = (song_id, None if missing else artist_id, score and pytest.approx(-score))
    return expected


def check(found: list, expected: dict) -> None:
    assert len(found) == len(expected)
    for r in found:
        assert (r["song_id"], r["artist_id"], r["score"]) == expected[r["artist"], r["song"]], r


def test_spellings(spark):
    """Made-up songs with ties, missing artist ids, short and empty names."""
    songs = [
        ("f1", "s2", "Summer  Rain", "a1", "The Beats", 1.0, 1), ("f2", "s1", "summer rain", None, "the beats ", 1.0, 1),
        ("f3", "s1", "Summer Rain", "a0", "The Beats", 1.0, 1), ("f4", "s3", "Sumer Rain", "a1", "The Beats", 1.0, 1),
        ("f5", "s4", "", "a1", "", 1.0, 1), ("f6", "s5", "U", "a2", "X", 1.0, 1), ("f7", None, "Lost", "a1", "The Beats", 1.0, 1),
    ]
    played = [("The Beats", "Summer Rain"), ("The Beatz", "Sumer Rain"), ("", ""), ("x", "u"), ("X", "U2"), ("The Beats", "Lost"), (None, "U"), ("The Beats", "Summer Rain")]
    found = match_similar(spark.createDataFrame(played, "artist string, song string"), catalog_rows(spark, songs)).collect()
    pairs = {p for p in played if None not in p}
    check(found, all_pairs(pairs, {(s, a, t, n) for _, s, t, a, n, *_ in songs if s}))
    assert {r["song_id"] for r in found if r["song"] == "Summer Rain"} == {"s1"}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stored_plays(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    plays = spark.read.parquet(f"{root}/listen_log.parquet").where("page = 'NextSong' and artist is not null and song is not null")
    songs = spark.read.parquet(f"{root}/song_catalog.parquet").where("song_id is not null and title is not null and artist_name is not null")
    expected = all_pairs(
        {tuple(r) for r in plays.select("artist", "song").collect()}, {tuple(r) for r in songs.select("song_id", "artist_id", "title", "artist_name").collect()}
    )
    check(match_similar_run(spark, root).collect(), expected)
