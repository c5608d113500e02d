"""Songs heard in the same sessions; all plays are made up for the test."""

from __future__ import annotations

import re

from starloom.plans import music
from starloom.schemas import CATALOG_SCHEMA, LOG_SCHEMA

HEARD = {1: "abcd", 2: "abc", 3: "ad", 4: "cda", 5: "d"}


def test_pairs_are_counted_by_number(spark):
    """Ids of songs are long texts, and there are many more pairs than songs."""
    plays = [{"page": "NextSong", "userId": "7", "sessionId": s, "song": t, "artist": "x", "length": 1.0} for s, songs in HEARD.items() for t in songs + songs[0]]
    catalog = [{"song_id": f"S{t}", "artist_id": "A", "title": t, "artist_name": "x", "duration": 1.0} for t in "abcde"]
    found = music.songs_heard_together(spark.createDataFrame(plays, LOG_SCHEMA), spark.createDataFrame(catalog, CATALOG_SCHEMA), k=2)
    assert {tuple(r) for r in found.collect()} == {
        # Sessions of a: 4, b: 2, c: 3, d: 4. Equals: fewer sessions first, then the smaller id.
        ("Sa", 1, "Sc", 3), ("Sa", 2, "Sd", 3), ("Sb", 1, "Sc", 2), ("Sb", 2, "Sa", 2),
        ("Sc", 1, "Sa", 3), ("Sc", 2, "Sb", 2), ("Sd", 1, "Sa", 3), ("Sd", 2, "Sc", 2),
    }
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"keys=\[song_id#\d+L?, other_song_id", plan)
