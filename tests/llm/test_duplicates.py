"""Exact copies, near copies and repeated passages against brute-force versions."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest
import xxhash
from pyspark.sql import functions as F

from starloom.llm import exact_dedup, simhash, substring_dedup
from starloom.llm.components import components
from tests.llm.conftest import TEXTS

LOWER = str.maketrans(exact_dedup.UPPER, exact_dedup.UPPER.lower())


def test_copies_differ_in_case_only(docs, repeated):
    groups = defaultdict(list)
    for i in [*TEXTS, 1, 1, 3, 3, 6, 6]:
        groups[(TEXTS[i] or "").translate(LOWER)].append(i)
    expected = Counter()
    for ids in groups.values():
        keep = max((i for i in ids if i is not None), default=None)
        expected.update((i, keep, len(ids), i == keep) for i in ids)
    found = exact_dedup.exact_duplicates(docs.unionByName(repeated)).drop("text_sha256").collect()
    assert Counter(map(tuple, found)) == expected


def test_blocks_with_one_hash_keep_their_own_names(docs):
    few = lambda block: F.octet_length(block) % 3
    names = exact_dedup.name_texts(docs, block_bytes=700, block_hash=few).collect()
    assert len({(r["level"], r["name"]) for r in names}) == len({(t or "").translate(LOWER) for t in TEXTS.values()})


def brute_print(text: str | None) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or ([" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_components(docs, no_docs):
    found = simhash.near_duplicates(docs).select("doc_id", simhash.hex_digits(F.col("print")).alias("print"), "component_id").collect()
    assert {r["doc_id"]: r["print"] for r in found} == {i: f"{brute_print(t):016x}" for i, t in TEXTS.items()}
    component = {r["doc_id"]: r["component_id"] for r in found}
    assert component[2] == 1 and component[3] == component[4] == component[8] == 3 and component[None] is None
    assert simhash.near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("most", [50_000, 100])
def test_trie_join_finds_all_links(spark, most):
    rng = random.Random(1)
    center, prints = rng.getrandbits(64), {0}
    for _ in range(600):
        prints.add(center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 5))))
    signed = {p - (1 << 64) if p >> 63 else p: p for p in prints}
    root = {s: s for s in signed}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for a in signed:
        for b in signed:
            if (signed[a] ^ signed[b]).bit_count() <= 2 and find(a) != find(b):
                root[max(find(a), find(b))] = min(find(a), find(b))
    links = simhash.print_links(spark.createDataFrame([(s,) for s in signed], "print long"), 2, most)
    assert {r["node"]: r["root"] for r in components(links).collect()} == {s: find(s) for s in signed if find(s) != s}


def test_windows_that_start_elsewhere_go(docs, repeated, no_docs):
    ids = [*TEXTS, 1, 1, 3, 3, 6, 6]
    words = {i: re.findall(r"[^\x20\x09-\x0D]+", TEXTS[i] or "") for i in ids}
    for window in (35, 21):
        counts = Counter(tuple(words[i][s : s + window]) for i in ids for s in range(len(words[i]) - window + 1))
        expected = Counter()
        for i in ids:
            keep = [True] * len(words[i])
            for s in range(len(words[i]) - window + 1):
                if counts[tuple(words[i][s : s + window])] > 1:
                    keep[s : s + window] = [False] * window
            expected[i, len(keep), keep.count(False), " ".join(w for w, k in zip(words[i], keep, strict=True) if k)] += 1
        found = substring_dedup.remove_repeats(docs.unionByName(repeated), window)
        assert Counter(map(tuple, found.collect())) == expected
    assert substring_dedup.remove_repeats(no_docs).count() == 0
