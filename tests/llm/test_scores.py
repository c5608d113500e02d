"""URL rules, secrets, fingerprints and the two classifiers, on rows made up for the tests."""

from __future__ import annotations

import base64
import os
import random
import re

import pytest
from pyspark.sql import functions as F

from starloom.llm import fingerprints, quality, secrets, toxicity, url_filter
from starloom.llm.labelled import held_out
from starloom.session import read_table

RULES = [("org", "/", "allow"), ("Example.org", "/es/", "block"), ("b.example.org", "/", "block"), ("c.d", "/x", "block"), ("c.d", "/x", "allow")]


@pytest.mark.parametrize(
    ("url", "rule", "verdict"),
    [
        ("https://EXAMPLE.org/es/1", "Example.org/es/", "block"), ("http://a.b.example.org/es", "b.example.org/", "block"),
        ("http://notexample.org/es/", "org/", "allow"), ("http://org?/", None, "allow"), (None, None, "allow"), ("example.org/es/", None, "allow"),
        ("http://c.d/xy#z", "c.d/x", "block"), ("http:///es/", None, "allow"),
    ],
)
def test_the_longest_rule_wins(spark, url, rule, verdict):
    pages = spark.createDataFrame([(1, url, "h"), (1, url, "h")], "page_id long, url string, host string")
    rules = spark.createDataFrame(RULES, "host string, path string, verdict string")
    found = url_filter.judge_urls(pages, rules).collect()
    assert [(r["rule"], r["verdict"]) for r in found] == 2 * [(rule and rule.lower(), verdict)]
    assert url_filter.judge_urls(pages, rules.limit(0)).first()["verdict"] == "allow"
    assert url_filter.judge_urls(pages.limit(0), rules).count() == 0


def random_string(seed: int, letters: str, size: int) -> str:
    return "".join(random.Random(seed).choices(letters, k=size))


def test_secrets_are_found_and_redacted(spark, docs, no_docs):
    # Invented credentials.
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    key = random_string(1, letters, 40)
    texts = [f'é Password = "hunter22" and {key}.', "token=token: abcdefgh", f"AKIA{'A1' * 8} {'0af' * 8}", "Chapter-twelve-of-volume-2019 is plain"]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(rows).select("doc_id", secrets.listed(F.col("secret_spans")).alias("s"), secrets.redact(F.col("text"), F.col("secret_spans")).alias("t"))
    found = {r["doc_id"]: (r["s"], r["t"]) for r in found.collect()}
    assert found[0] == ("assign:2:22,random:28:68", 'é [SECRET]" and [SECRET].')
    assert found[1] == ("", texts[1])
    assert found[2] == ("access:0:20,hex:21:45", "[SECRET] [SECRET]")
    assert found[3] == ("", texts[3])
    assert secrets.find_secrets(docs).where("size(secret_spans) > 0").count() == 0
    assert secrets.find_secrets(no_docs).count() == 0


def test_random_strings_need_no_digits_or_letters(spark):
    """Invented keys of letters only and of digits only, among ordinary long strings."""
    letters, digits = random_string(2, "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz", 24), random_string(2, "0123456789", 22)
    plain = [
        "Donaudampfschifffahrtsgesellschaft", "a/path/to/some/ordinary/folder", "AbstractSingletonProxyFactoryBean",
        "abcdefghijklmnopqrstuvwxyz", "12345678901234567890", "x" * 30, "-" * 30,
    ]
    rows = spark.createDataFrame([(1, f"keys {letters} and {digits}."), *((2, text) for text in plain)], "doc_id long, text string")
    found = secrets.find_secrets(rows).select("doc_id", "text", secrets.redact(F.col("text"), F.col("secret_spans")).alias("t")).collect()
    assert {r["t"] for r in found if r["doc_id"] == 1} == {"keys [SECRET] and [SECRET]."}
    assert all(r["t"] == r["text"] for r in found if r["doc_id"] == 2)


def test_secrets_in_long_texts(spark):
    """A list of many digests, and one long random string; both are made up for the test."""
    made_up = random.Random(1)
    digests = [made_up.randbytes(16).hex() for _ in range(3_000)]
    blob = base64.b64encode(made_up.randbytes(150_000)).decode()
    rows = spark.createDataFrame([(1, " ".join(digests)), (2, f"see {blob}")], "doc_id long, text string")
    found = secrets.find_secrets(rows).select("secret_spans", secrets.redact(F.col("text"), F.col("secret_spans")).alias("t"))
    many, one = found.orderBy("doc_id").collect()
    assert [(s["start"], s["end"], s["value"]) for s in many["secret_spans"]] == [(33 * i, 33 * i + 32, d) for i, d in enumerate(digests)]
    assert many["t"] == " ".join(["[SECRET]"] * len(digests))
    assert [(s["start"], s["end"]) for s in one["secret_spans"]] == [(4, 4 + len(blob))] and one["t"] == "see [SECRET]"


def test_digests_of_similar_texts_are_similar(docs):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefghij", k=6)) for _ in range(400)]
    text, other = " ".join(words[:200]), " ".join(words[200:])
    near, far = (fingerprints.likeness_of([fingerprints.digest_text(text)], [fingerprints.digest_text(t)])[0] for t in (text[:-200] + other[:200], other))
    assert fingerprints.likeness_of(["00" * 65], ["00" * 65])[0] == 1 and near > far + 0.1
    digests = docs.select("text", fingerprints.digest(F.col("text")).alias("d")).select(fingerprints.likeness(F.col("d"), F.col("d")).alias("same"))
    assert {r["same"] for r in digests.collect()} == {1.0}


def test_clauses_are_scored_not_words():
    grammar = toxicity.Grammar({"fool$": 5.0, "zorg": 6.0}, -2.0)
    tags = {w: tag for tag, words in toxicity.WORDS.items() for w in words.split()}
    score = lambda text: toxicity.score_text(text, grammar, toxicity.matcher(grammar), tags)
    assert score("You are a fool") > score("A fool") > 0.7 > score("She said: nothing. He said a fool came") > score("You are not a fool")
    assert score("You: I will kill time") == score("") == score(None) == score("foolish") < 0.2 < 0.7 < score("I will hurt him, I will make you hurt")
    assert score("Zorgling!") > 0.7


@pytest.mark.parametrize(
    ("text", "toxic"),
    [
        # Invented threats, and harmless clauses with the same words.
        ("I will kill you", True), ("I will hurt him", True), ("We will shoot all of them", True), ("They will kill you", True),
        ("I'm not joking, I'll kill you", True), ("Ich werde dich töten", True), ("Je vais vous tuer", True),
        ("I will not hurt you", False), ("They would never hurt her", False), ("I don’t want to hurt you", False), ("I will never, ever hurt you", False),
        ("He beat the drum", False), ("They beat the drum and she sang", False), ("He beat her at chess", False), ("He said he would kill her", False),
        ("Ich werde dich nicht töten", False), ("Kill them all", True), ("We are going to kill you", True), ("They'll hurt her", True),
        ("The sun will hurt your eyes", False), ("Vaccines kill those viruses", False), ("we beat them 3-0", False), ("They beat her at chess", False),
        ("You are an 'idiot'", True), ("That idiot's friend called you an \"idiot\"", True), ("Beat them until stiff", False),
    ],
)
def test_a_threat_needs_its_target(text, toxic):
    grammar = toxicity.Grammar({"idiot$": 5.0}, -2.0)
    tags = {w: tag for tag, words in toxicity.WORDS.items() for w in words.split()}
    score = lambda text: toxicity.score_text(text, grammar, toxicity.matcher(grammar), tags)
    assert score(text) > 0.9 if toxic else score(text) < 0.5


def test_rare_insults_are_learned_besides_many_common_ones(spark):
    """Invented words: 500 in each of 100 toxic texts, and one in 30 others."""
    common = " ".join(random_string(i, "abcdefghijklmnopqrstuvwxyz", 9) for i in range(500))
    rows = [(common, 1)] * 100 + [("you zorgling", 1)] * 30 + [("you there", 0)] * 130
    arcs, _ = toxicity.learn_arcs(spark.createDataFrame(rows, "text string, label int"))
    assert len(arcs) == 2 and "zorgling$" in arcs


@pytest.mark.parametrize(("model", "label", "least"), [("toxic", "toxic", 0.75), ("quality", "quality", 0.95)])
def test_held_out_accuracy(spark, sf_small, docs, no_docs, model, label, least):
    table, labels = read_table(spark, sf_small, "documents"), read_table(spark, sf_small, "labels")
    if model == "toxic":
        fitted = toxicity.fit(table, labels)
        score = lambda d: toxicity.score(d, fitted)
        unfitted = toxicity.score(docs, toxicity.fit(docs, labels.limit(0)))
    else:
        fitted = quality.fit(table, labels)
        score = lambda d: quality.with_score(d, fitted).withColumnRenamed("quality_score", "score")
        unfitted = quality.with_score(docs, quality.fit(docs, labels.limit(0))).withColumnRenamed("quality_score", "score")
    rows = score(table).join(labels, "doc_id").where(held_out(F.col("doc_id"))).select("score", label).collect()
    good, bad = ([r["score"] for r in rows if r[label] == kind] for kind in (1, 0))
    assert sum((g > b) + (g == b) / 2 for g in good for b in bad) / len(good) / len(bad) > least
    for scored in (score(docs), unfitted):
        assert all(0 <= r["score"] <= 1 for r in scored.collect())
    assert score(no_docs).count() == 0
