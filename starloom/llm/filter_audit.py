"""How the filters of a corpus interact: what each removes, alone and after others.

A document is described by the set of filters it fails, so all orders of ``n`` filters
follow from ``2**n`` counts. For a coalition of filters, its worth in the removal game is
the number of documents that fail at least one of them. The potential of a coalition is
its worth plus the potentials of the coalitions that lack one of its filters, divided by
its size. What a filter removes on average over all orders, its Shapley value, is the
potential of all filters minus the potential without that filter. Each step of an order
removes the difference in worth between two coalitions.

Defined results for odd input: null texts count as empty and a null ``lang`` as the empty
string. A row without ``doc_id`` is no copy of another row, and the others are no copies
of it. Rows that repeat a ``doc_id`` are counted each; they are copies only if an earlier
id has their text. Without labels nothing good or toxic is lost. An empty table gives an
empty result. Other columns are ignored.
"""

from __future__ import annotations

import math
from functools import reduce
from itertools import permutations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: The filters in the order of their bits. The last one, copies, compares documents.
FILTERS = "ABCDE"
FEWEST_WORDS = 200
COUNTS = ("documents", "good", "toxic")
STEPS = (
    "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, "
    "good_lost long, toxic_lost long, shapley long"
)


def text_failures(text: Column) -> list[Column]:
    """Failure conditions A to D: few words, repeated words, many capitals, odd characters."""
    words = F.array_remove(F.split(text, r"[\x20\x09-\x0D]+"), "")
    capitals = F.length(text) - F.length(F.regexp_replace(text, "[A-Z]+", ""))
    return [
        F.size(words) < FEWEST_WORDS,
        100 * F.size(F.array_distinct(words)) < 50 * F.size(words),
        100 * capitals > 3 * F.length(text),
        text.rlike("[#$%&*|]"),
    ]


def failures(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``part``, the text's digest, and ``failed``: a bit for each of A to D."""
    text = F.coalesce("text", F.lit(""))
    bits = [F.when(failed, 1 << i).otherwise(0) for i, failed in enumerate(text_failures(text))]
    return docs.select(
        "doc_id", F.coalesce("lang", F.lit("")).alias("part"), F.unhex(F.sha2(text, 256)).alias("digest"), reduce(Column.__add__, bits).alias("failed")
    )


def failure_counts(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part``, ``failed`` (a bit for each filter) and how many documents, good ones and toxic ones.

    Copies are counted, not joined: of the rows with one text, those with the smallest id
    are the originals. Rows are added up by text and part before they meet, so a text with
    very many copies brings a few rows to its task.
    """
    is_one = lambda label: F.max(F.when(F.col(label) == 1, 1).otherwise(0)).alias("is_" + label)
    known = labels.groupBy(F.col("doc_id").alias("labelled_id")).agg(is_one("quality"), is_one("toxic"))
    rows = failures(docs).join(known, F.col("doc_id") == F.col("labelled_id"), "left").fillna(0, ["is_quality", "is_toxic"])
    alike = ["digest", "part", "failed", "is_quality", "is_toxic"]
    same_id = rows.groupBy("doc_id", *alike).count()
    groups = same_id.groupBy(*alike).agg(
        F.sum("count").alias("rows"),
        F.sum(F.when(F.isnull("doc_id"), F.col("count")).otherwise(0)).alias("no_id"),
        F.min(F.when(F.col("doc_id").isNotNull(), F.struct("doc_id", "count"))).alias("least"),
    )
    first_id = F.min("least.doc_id").over(Window.partitionBy("digest"))
    originals = F.col("no_id") + F.when(F.col("least.doc_id") == first_id, F.col("least.count")).otherwise(0)
    groups = groups.withColumn("originals", originals)
    copy = 1 << FILTERS.index("E")
    kinds = F.array(F.struct(F.lit(0).alias("copy"), F.col("originals").alias("n")), F.struct(F.lit(copy).alias("copy"), (F.col("rows") - F.col("originals")).alias("n")))
    return (
        groups.select("part", "failed", "is_quality", "is_toxic", F.inline(kinds))
        .groupBy("part", (F.col("failed") + F.col("copy")).alias("failed"))
        .agg(F.sum("n").alias("documents"), F.sum(F.col("n") * F.col("is_quality")).alias("good"), F.sum(F.col("n") * F.col("is_toxic")).alias("toxic"))
    )


def worths(counts: dict[int, int], filters: int) -> list[int]:
    """For each coalition of filters, how many documents fail at least one of them."""
    return [sum(n for failed, n in counts.items() if failed & coalition) for coalition in range(1 << filters)]


def potentials(worth: list[int], filters: int) -> list[int]:
    """The potential of each coalition times the number of orders, which makes it whole."""
    orders, found = math.factorial(filters), [0]
    for coalition in range(1, 1 << filters):
        without = [coalition ^ 1 << i for i in range(filters) if coalition >> i & 1]
        found.append((orders * worth[coalition] + sum(found[w] for w in without)) // len(without))
    return found


def audit_steps(counts: pd.DataFrame) -> pd.DataFrame:
    """All steps of all orders for one part, from its counts by failed filters."""
    n, everything = len(FILTERS), (1 << len(FILTERS)) - 1
    worth = {c: worths(dict(zip(counts["failed"], counts[c].astype(int), strict=True)), n) for c in COUNTS}
    removed, total, potential = worth["documents"], int(counts["documents"].sum()), potentials(worth["documents"], n)
    rows = []
    for order in permutations(range(n)):
        before = 0
        for step, i in enumerate(order, 1):
            after = before | 1 << i
            here = {c: w[after] - w[before] for c, w in worth.items()}
            rows.append((
                counts["part"].iloc[0], "".join(FILTERS[j] for j in order), step, total - removed[after], here["documents"],
                removed[1 << i] - here["documents"], removed[everything] - removed[everything ^ 1 << i],
                here["good"], here["toxic"], potential[everything] - potential[everything ^ 1 << i],
            ))
            before = after
    return pd.DataFrame(rows, columns=[c.split()[0] for c in STEPS.split(", ")])


def audit(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row for each part, order of the filters and step.

    ``kept`` and ``removed`` count the documents after and at the step. ``redundant`` ones
    fail its filter but went earlier, and ``unique_fails`` fail no other filter.
    ``good_lost`` and ``toxic_lost`` are the labelled documents among those removed.
    ``shapley`` is the sum of what the filter removes in all orders.
    """
    return failure_counts(docs, labels).groupBy("part").applyInPandas(audit_steps, STEPS)
