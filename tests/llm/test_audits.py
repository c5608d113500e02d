"""Filter audits, license scans and manifests against brute-force versions."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import pytest
from pyspark.sql import functions as F

from starloom.llm import filter_audit, licenses, manifest
from starloom.llm.runs import filter_interactions, license_scan
from tests.llm.conftest import PASSAGE, SCHEMA, TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LABELS = "doc_id long, quality int, toxic int, text string"


def failed(text: str) -> str:
    words = WORD.findall(text)
    conditions = {
        "A": len(words) < 200,
        "B": 100 * len(set(words)) < 50 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }
    return "".join(f for f, holds in conditions.items() if holds)


def brute_audit(rows: list[tuple], labels: dict) -> set[tuple]:
    """Applies the filters of every order one after another to the documents of each part."""
    parts = defaultdict(list)
    for doc_id, text, lang in rows:
        copy = doc_id is not None and any(i is not None and i < doc_id and (t or "") == (text or "") for i, t, _ in rows)
        parts[lang or ""].append((failed(text or "") + "E" * copy, *labels.get(doc_id, (0, 0))))
    expected = set()
    for part, docs in parts.items():
        steps, removed = [], Counter()
        for order in permutations("ABCDE"):
            left = docs
            for step, f in enumerate(order, 1):
                gone = [d for d in left if f in d[0]]
                left = [d for d in left if f not in d[0]]
                removed[f] += len(gone)
                redundant = sum(f in d[0] for d in docs) - len(gone)
                only = sum(d[0] == f for d in docs)
                steps.append((part, "".join(order), step, len(left), len(gone), redundant, only, sum(d[1] == 1 for d in gone), sum(d[2] == 1 for d in gone)))
        expected |= {(*s, removed[s[1][s[2] - 1]]) for s in steps}
    return expected


def test_audit_equals_filtering_in_every_order(spark, no_docs):
    prose = " ".join(f"Word{i}" if i % 5 else "word" for i in range(300))
    texts = [prose, prose, prose.lower(), "a b " * 150, "a b " * 150, "", None, "50 % | $5", PASSAGE, PASSAGE.upper(), prose.lower() + " #"]
    rows = [(i, t, ["en", "de", None][i % 3]) for i, t in enumerate(texts)] + [(None, prose, "en"), (None, "", ""), (3, texts[3], "en"), (9, "", "de")]
    docs = spark.createDataFrame([(*r, "s", 1, 2, "h", 3, "r") for r in rows], SCHEMA)
    marks = {0: (1, 0), 3: (0, 1), 4: (1, 1), 7: (None, 1), 8: (1, None)}
    labels = spark.createDataFrame([(i, *m, "x") for i, m in marks.items()] + [(None, 1, 1, "x")], LABELS)
    found = filter_audit.audit(docs, labels).collect()
    assert len(found) == 3 * 120 * 5 and set(map(tuple, found)) == brute_audit(rows, marks)
    assert filter_audit.audit(no_docs, labels).count() == 0


def test_audit_of_stored_documents(spark, sf_tiny):
    docs = spark.read.parquet(f"{sf_tiny}/documents.parquet").select("doc_id", "text", "lang").collect()
    labels = {r["doc_id"]: (r["quality"], r["toxic"]) for r in spark.read.parquet(f"{sf_tiny}/labels.parquet").collect()}
    assert set(map(tuple, filter_interactions(spark, sf_tiny).collect())) == brute_audit(list(map(tuple, docs)), labels)


def brute_licenses(text: str | None) -> tuple:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    places = [
        (i, label) for phrase, label in licenses.PHRASES.items() for n in [len(phrase.split())]
        for i in range(len(words)) if words[i : i + n] == phrase.split()
    ]
    starts = [i for i, _ in places]
    return len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({label for _, label in places}))


#: Texts made up for the test around real notices.
NOTICES = {
    1: ("MIT License, mit license; the MIT\n License! " + "x " * 400 + "cc-BY 4.0", "cc-by,mit"),
    2: ("intro " * 130 + licenses.TEMPLATES["mit"].replace(" ", "\n * ") + " outro" * 500, "mit"),
    3: (licenses.TEMPLATES["cc-by"] + " " + licenses.TEMPLATES["bsd"], "bsd,cc-by"),
    4: ("é " * 75 + licenses.TEMPLATES["cc-by-sa"].replace("visit", "see"), "cc-by-sa"),
    5: (" ".join(licenses.TEMPLATES["isc"].split()[:12]), ""),
    6: ("The license of the summit license plates says nothing about this software and its terms of use.", ""),
    7: (None, ""),
    8: ("", ""),
    9: ("ÀB c D_e-f 1.5", ""),
}


def test_notices_are_found_wherever_they_stand(spark, no_docs, tmp_path):
    rows = [(i, t, "en", "s", 1, 2, "h", 3, "r") for i, (t, _) in NOTICES.items()]
    docs = spark.createDataFrame(rows + rows[:2], SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    found = license_scan(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) + 2
    for r in found:
        text, labels = NOTICES[r["doc_id"]]
        assert tuple(r)[1:6] == brute_licenses(text), r
        assert r["labels"] == labels and (r["score"] > 0) == bool(labels), r
    clash = docs.select("*", F.lit(1).alias("score"), F.lit(2).alias("found_licenses"))
    assert set(licenses.find_licenses(clash).columns) >= {*docs.columns, "score", "notices", "found_licenses"}
    assert licenses.find_licenses(no_docs).count() == 0


def test_filters_lose_no_match():
    """All blocks of drawn words against a plain comparison of sets."""
    rng = random.Random(3)
    vocabulary = [f"w{i}" for i in range(40)]
    templates = {f"t{i}": " ".join(rng.sample(vocabulary, rng.randint(3, 12))) for i in range(12)}
    index = licenses.index_templates(templates, {w.encode(): rng.randint(0, 9) for w in vocabulary}, 0.7)
    sets = {name: set(text.split()) for name, text in templates.items()}
    for _ in range(300):
        words = set(rng.sample(vocabulary, rng.randint(0, 25)))
        every = {n: len(s & words) / len(s) for n, s in sets.items() if len(s & words) >= 0.7 * len(s)}
        found = licenses.block_matches(sorted(index.ranks[w.encode()] for w in words if w.encode() in index.ranks), index)
        assert all(every[name] == share for share, name in found)
        near = lambda a, b: len(sets[a] & sets[b]) >= 0.7 * min(len(sets[a]), len(sets[b]))
        assert all(any(near(name, kept) and share >= every[name] for share, kept in found) for name in every)


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def brute_tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root, and each leaf's siblings before and after it and its ancestors."""
    paths, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for leaf, path in enumerate(paths):
            start = at[leaf] // 3 * 3
            path.append(("".join(nodes[start : at[leaf]]), "".join(nodes[at[leaf] + 1 : start + 3])))
            at[leaf] //= 3
        nodes = [sha(*nodes[i : i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0], paths


def brute_manifest(rows: list[tuple]) -> set[tuple]:
    """``rows``: order key, group, leaf digest."""
    groups = defaultdict(list)
    for key, group, leaf in rows:
        groups[group].append((key is not None, key or 0, leaf))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = [brute_tree([leaf for *_, leaf in sorted(groups[g])]) for g in order]
    root, outer = brute_tree([subroot for subroot, _ in trees])
    return {
        (key if filled else None, leaf, subroot, root, tuple(path + above))
        for g, (subroot, paths), above in zip(order, trees, outer, strict=True)
        for (filled, key, leaf), path in zip(sorted(groups[g]), paths, strict=True)
    }


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 1, None: 3, "": 4, "é": 9, "z": 10, "big": 82, "bigger": 600}, {f"g{i:03}": 1 + i % 3 for i in range(90)}])
def test_manifest_equals_a_plain_tree(spark, sizes):
    rows = [(None if i == 2 else 7 * i, g, sha(str(g), str(i))) for g, n in sizes.items() for i in range(n)]
    docs = spark.createDataFrame([(*r, 1, 2, "p") for r in rows], "doc_id long, source string, leaf string, place int, tree int, path string")
    found = manifest.prove(docs.repartition(5)).collect()
    paths = lambda r: tuple(map(tuple, r["path"]))
    assert {(r["row"]["doc_id"], r["row"]["leaf"], r["subroot"], r["root"], paths(r)) for r in found} == brute_manifest(rows)
    assert len(found) == len(rows)


def test_manifest_of_odd_rows(docs, no_docs, repeated):
    leaf = manifest.row_digest(*[F.col(c) for c in ("doc_id", "source", "lang", "n_chars", "text")])
    rows = docs.unionByName(repeated).withColumn("leaf", leaf)
    found = manifest.prove(rows).select("row.doc_id", "row.leaf", "root", manifest.fold(F.col("row.leaf"), F.col("path")).alias("folded")).collect()
    assert len(found) == len(TEXTS) + 6 and all(r["folded"] == r["root"] for r in found)
    field = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    assert {(r["doc_id"], r["leaf"]) for r in found} == {
        (i, sha(*map(field, (i, f"s{(i or 0) % 3}" if i != 4 else None, "en", len(t or ""), t)))) for i, t in TEXTS.items()
    }
    assert manifest.prove(no_docs.withColumn("leaf", leaf)).count() == 0


def test_addresses_fill_a_subtree_in_halves():
    order = [manifest.address(5, depth, place) for depth in range(5) for place in range(3**depth)]
    assert sorted(order) == list(range(manifest.nodes_in(5)))
    # The lower part of three levels below each node at depth 1 of the upper two levels is one run.
    assert order[:4] == [0, 1, 2, 3]
    assert sorted(manifest.address(5, 2 + d, p) for d in range(3) for p in range(3**d)) == list(range(4, 17))
