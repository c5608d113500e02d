"""Communities against a plain Louvain search and a plain search for connected parts."""

from __future__ import annotations

import os
from collections import Counter, defaultdict

import pytest

from starloom import runs
from starloom.operators.communities import _moved, communities


def modularity(links: set, group: dict) -> float:
    ends = Counter(group[n] for link in links for n in link)
    inside = sum(group[a] == group[b] for a, b in links)
    return inside / len(links) - sum((n / (2 * len(links))) ** 2 for n in ends.values())


def louvain(links: set) -> dict:
    """One node after the other moves where modularity gains most; then communities become nodes."""
    weights = Counter({(a, b): 1 for x, y in links for a, b in ((x, y), (y, x))})
    ends, group = 2 * len(links), {n: n for link in links for n in link}
    while True:
        near, degree = defaultdict(Counter), Counter()
        for (a, b), w in weights.items():
            near[a][b] += w
            degree[a] += w
        at = {n: n for n in near}
        total, changed, moving = Counter(degree), False, True
        while moving:
            moving = False
            for n in sorted(near):
                total[at[n]] -= degree[n]
                options = Counter({at[n]: 0})
                for b, w in near[n].items():
                    if b != n:
                        options[at[b]] += w
                gains = {c: w - total[c] * degree[n] / ends for c, w in options.items()}
                best = max(gains, key=gains.get)
                if gains[best] > gains[at[n]] + 1e-9:
                    at[n], moving, changed = best, True, True
                total[at[n]] += degree[n]
        if not changed:
            return group
        group = {n: at[g] for n, g in group.items()}
        joined = Counter()
        for (a, b), w in weights.items():
            joined[at[a], at[b]] += w
        weights = joined


def check(links: set, group: dict) -> None:
    """Named by the least node, connected inside, and nearly as good as the plain search."""
    near, members = defaultdict(set), defaultdict(set)
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    for n, g in group.items():
        members[g].add(n)
    for name, nodes in members.items():
        assert name == min(nodes)
        reached, todo = {name}, [name]
        while todo:
            new = (near[todo.pop()] & nodes) - reached
            reached |= new
            todo += new
        assert reached == nodes
    assert modularity(links, group) >= 0.9 * modularity(links, louvain(links))


def found(spark, links: set) -> dict:
    return dict(communities(spark.createDataFrame(sorted(links), "a string, b string")).collect())


def test_rings_of_cliques(spark):
    """Cliques of five, each with one link to the next."""
    links = {(f"{c}{i}", f"{c}{j}") for c in "abcdef" for i in range(5) for j in range(i)}
    links |= {(f"{c}0", f"{d}1") for c, d in zip("abcdef", "bcdefa", strict=True)}
    group = found(spark, links)
    check(links, group)
    assert all(group[f"{c}{i}"] == group[f"{c}0"] for c in "abcdef" for i in range(5))


def test_no_links(spark):
    assert found(spark, set()) == {}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_product_families(spark, folder):
    root = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    rows = runs.product_families(spark, root).collect()
    group = {r["asin"]: r["family_id"] for r in rows}
    asins = {r[0] for r in spark.read.parquet(f"{root}/product_meta.parquet").select("asin").collect()}
    assert len(rows) == len(group) and set(group) == asins
    sizes = Counter(group.values())
    assert all(r["family_size"] == sizes[r["family_id"]] for r in rows)
    related = runs.related_products(spark, root).collect()
    check({tuple(sorted((r["asin"], r["related_asin"]))) for r in related if r["related_asin"] in asins - {r["asin"]}}, group)


def test_nodes_do_not_pass_through_the_driver(spark):
    links = spark.createDataFrame([("x", "y", 1), ("y", "x", 1)], "a string, b string, weight long")
    state = spark.createDataFrame([("x", 1, "x"), ("y", 1, "y")], "node string, degree long, community string")
    assert "Broadcast" not in _moved(state, links, 2, 0, 0)._jdf.queryExecution().executedPlan().toString()
