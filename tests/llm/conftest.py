"""Small documents with odd rows, all made up for the tests."""

from __future__ import annotations

import os

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
# Python workers import the package too.
os.environ["PYTHONPATH"] = os.pathsep.join(filter(None, [ROOT, os.environ.get("PYTHONPATH")]))

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, key long, hash string, start long, row string"
PASSAGE = " ".join(f"word{i}" for i in range(50))


def rows(texts: dict[int | None, str | None]) -> list[tuple]:
    return [(i, t, "en", f"s{(i or 0) % 3}" if i != 4 else None, len(t or ""), 1, "h", 2, "r") for i, t in texts.items()]


TEXTS = {
    1: "The quick brown fox jumps over the lazy dog",
    2: "the QUICK brown fox jumps over the lazy dog",
    3: "",
    4: None,
    5: "É" * 3 + " ß\t" + "x" * 20_000,
    6: PASSAGE + " and a tail",
    7: "A head, then " + PASSAGE,
    8: " \n ",
    9: "one two",
    10: " ".join(f"long{i % 977}" for i in range(30_000)),
    None: "no id",
}


@pytest.fixture(scope="session")
def docs(spark):
    """Nulls, empty and long texts, and extra columns with names that operators use."""
    return spark.createDataFrame(rows(TEXTS), SCHEMA)


@pytest.fixture(scope="session")
def repeated(spark):
    """Rows that occur twice."""
    return spark.createDataFrame(2 * rows({i: TEXTS[i] for i in (1, 3, 6)}), SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
