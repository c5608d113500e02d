"""Digests that the ready-made runs derive, against plain Python."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

import pytest

from starloom.llm import runs
from tests.llm.conftest import TEXTS
from tests.llm.test_duplicates import LOWER, brute_print

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(docs, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    docs.write.parquet(f"{path}/documents.parquet")
    return path


def test_near_duplicate_groups(spark, folder):
    found = {r["doc_id"]: r["fingerprint"] for r in runs.near_duplicate_groups(spark, folder).collect()}
    assert found == {i: f"{brute_print(t):016x}" for i, t in TEXTS.items()}


def test_exact_duplicate_groups(spark, folder):
    found = {r["doc_id"]: (r["group_size"], r["text_sha256"]) for r in runs.exact_duplicate_groups(spark, folder).collect()}
    lower = {i: (t or "").translate(LOWER) for i, t in TEXTS.items()}
    sizes = Counter(lower.values())
    assert found == {i: (sizes[t], sha(t)) for i, t in lower.items()}


def test_repeated_passages(spark, folder):
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", t or "") for i, t in TEXTS.items()}
    windows = Counter(tuple(w[s : s + 35]) for w in words.values() for s in range(len(w) - 34))
    for r in runs.repeated_passages(spark, folder).collect():
        w = words[r["doc_id"]]
        gone = {p for s in range(len(w) - 34) if windows[tuple(w[s : s + 35])] > 1 for p in range(s, s + 35)}
        kept = " ".join(x for p, x in enumerate(w) if p not in gone)
        assert (r["n_words"], r["n_removed"], r["kept_sha256"]) == (len(w), len(gone), sha(kept))
