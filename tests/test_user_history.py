"""The stored history of users after files in any order of arrival; all rows are made up."""

from __future__ import annotations

import json
import os
import random

import pytest

from starloom.plans import music
from starloom.streaming.user_history import read_ledger, read_users_history, update_users_history
from tests.bags import bag_of_spark
from tests.test_edge_cases import PLAY, log_rows


def drawn_files(seed: int) -> list[list[dict]]:
    """Plays of three users, dealt out to files at random, so that most are late."""
    rng = random.Random(seed)
    plays = [
        {**PLAY, "userId": rng.choice(["1", "2", "3", ""]), "ts": rng.choice([None, *range(0, 400_000_000, 9_000_001)]), "sessionId": rng.randint(1, 3),
         "level": rng.choice(["free", "paid", None]), "page": rng.choice(["NextSong", "NextSong", "Home"])}
        for _ in range(90)
    ]
    return [plays[:40], [], plays[40:60], [{**PLAY, "page": "Home", "ts": 5}], plays[60:], plays[:40]]


@pytest.mark.parametrize("seed", [1, 2])
def test_history_follows_all_files_so_far(spark, tmp_path, seed):
    out, seen = str(tmp_path / "out"), []
    (tmp_path / "logs").mkdir()
    for i, rows in enumerate(drawn_files(seed)):
        path = tmp_path / "logs" / f"{i}.json"
        path.write_text("".join(json.dumps({k: v for k, v in r.items() if k != "file_name"}) + "\n" for r in rows))
        os.utime(path, (1000 + i, 1000 + i))
        before = bag_of_spark(read_users_history(spark, out))
        update_users_history(spark, str(tmp_path / "logs"), out, str(tmp_path / "checkpoint"))
        seen += rows
        after = bag_of_spark(read_users_history(spark, out))
        assert after == bag_of_spark(music.users_history(log_rows(spark, seen)), read_users_history(spark, out).columns)
        if rows:
            noted = read_ledger(spark, out).where(f"file_name = '{i}.json'").collect()
            assert [tuple(r)[1:] for r in noted] == [((after - before).total(), (before - after).total(), after.total())]


def test_a_replayed_file_changes_nothing(spark, tmp_path):
    """The last batch runs again, as after a stop before its end was noted."""
    (tmp_path / "logs").mkdir()
    for i, rows in enumerate(drawn_files(3)[::2]):
        path = tmp_path / "logs" / f"{i}.json"
        path.write_text("".join(json.dumps(r) + "\n" for r in rows))
        os.utime(path, (1000 + i, 1000 + i))
    where = str(tmp_path / "logs"), str(tmp_path / "out"), str(tmp_path / "checkpoint")
    update_users_history(spark, *where)
    tables = [bag_of_spark(read(spark, where[1])) for read in (read_users_history, read_ledger)]
    for name in ("2", ".2.crc"):
        (tmp_path / "checkpoint" / "commits" / name).unlink()
    update_users_history(spark, *where)
    assert [bag_of_spark(read(spark, where[1])) for read in (read_users_history, read_ledger)] == tables
