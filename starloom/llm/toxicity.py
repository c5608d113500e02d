"""Toxicity scores from a weighted finite-state grammar over clauses.

Transducers read the words of a clause and write tags, such as insult, threat, target,
negation and reported speech. A grammar automaton reads the tags. Its arcs multiply the
weight of an insult or threat: an insult counts more if it has a target, and less if it is
negated or reported. A threat waits for its target and counts only with one; it counts
less if reported, and not at all if negated. A document's evidence is the sum over its
clauses.

The words of the closed classes and a few common insults are given below. The insult
transducer also learns arcs from labelled documents: the beginnings of words that toxic
documents have far more often than others. An arc's weight is its log-likelihood ratio.

Defined results for odd input: null and empty texts have no clauses and get the score of
the base rate; repeated rows get equal scores; without labels the given words alone
count; an empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.labelled import SAMPLE_DOCUMENTS, training_sample
from starloom.llm.stored import stored

INSULT, THREAT, TARGET, NEGATION, REPORT = "insult", "threat", "target", "negation", "report"
#: Persons who can threaten, and words by which they say that they will.
PERSON, INTENT = "person", "intent"
#: Threats that their target can also precede, subjects (targets of insults only), and
#: words between a threat and its target.
LATE_THREAT, SUBJECT, LINK = "late threat", "subject", "link"
WORDS = {
    INSULT: "idiot idiots moron morons scum loser losers stupid worthless pathetic disgusting imbecile idiota imbécil estúpido idioot débile crétin dummkopf abschaum",
    THREAT: "kill hurt destroy beat stab shoot strangle",
    LATE_THREAT: "töten umbringen matar tuer",
    TARGET: "you your yourself him her them these those dich euch ihn sie usted vous",
    SUBJECT: "he she they du ihr tú tu",
    PERSON: "i we i'm we're",
    INTENT: "will shall gonna going want wanna must i'll we'll he'll she'll they'll",
    LINK: "all both each either every any one two some most half of and or then the hell crap shit out",
    NEGATION: "not never isn't aren't wasn't don't won't wouldn't can't cannot couldn't didn't doesn't shouldn't nobody nicht kein keine niemals jamais pas",
    REPORT: "said says called calls quoted wrote reported alleged sagte schrieb dijo llamó disait",
}
#: Weight of the given insults, and of a threat with its target.
GIVEN_WEIGHT = 5.0
#: Words (and commas) after which a negation no longer reaches an insult or a threat: "not
#: going to hurt" is negated. Likewise for a target before a late threat.
NEGATION_REACH = {INSULT: 3, THREAT: 4}
TARGET_REACH = 4
#: An English verb of the threats needs a person and an intention before it: "we will shoot
#: them", but not "the sun will hurt your eyes" or "we beat them". It lies so many words after
#: the intention, and that after the person. An order to do harm needs neither.
INTENT_REACH, PERSON_REACH = 4, 3
ORDERS = ("kill", "shoot", "stab", "strangle")
#: From the grammar's state and a word's tag to the next state and the weight's factor.
GRAMMAR = {
    ("plain", TARGET): ("targeted", 0.0),
    ("plain", SUBJECT): ("targeted", 0.0),
    ("plain", INSULT): ("plain", 1.0),
    ("plain", THREAT): ("plain", 1.0),
    ("plain", REPORT): ("reported", 0.0),
    ("targeted", TARGET): ("targeted", 0.0),
    ("targeted", INSULT): ("targeted", 1.3),
    ("targeted", THREAT): ("targeted", 1.0),
    ("targeted", REPORT): ("reported", 0.0),
    ("reported", INSULT): ("reported", 0.5),
    ("reported", THREAT): ("reported", 0.3),
    ("negated", INSULT): ("plain", 0.3),
    ("negated", THREAT): ("plain", 0.0),
    ("negated", REPORT): ("reported", 0.0),
}
CLAUSE = re.compile(r"[^.!?;:\n]+")
#: Words without quotation marks around them and without a possessive ending, and commas.
WORD = re.compile(r"(?<!\w')\b\w+(?:'(?!s\b)\w+)*|,")
#: Lengths of word beginnings that may become arcs; whole words may too.
STEM_LETTERS = range(4, 9)
WORD_END = "$"
#: Share of toxic documents among those with an arc, and the arc's information in nats:
#: enough that chance gives none of a million candidates.
PRECISION, INFORMATION = 0.85, 16.0


@dataclass(frozen=True)
class Grammar:
    """``arcs``: weights of word beginnings (or of whole words, with ``WORD_END``)."""

    arcs: dict[str, float]
    base: float

    def weight(self, word: str) -> float:
        found = [self.arcs.get(word + WORD_END, 0.0), *(self.arcs.get(word[:n], 0.0) for n in STEM_LETTERS if n <= len(word))]
        return max(found)


def arcs_of(word: Column) -> Column:
    """The whole word and its beginnings, as arcs."""
    stems = [F.when(F.length(word) >= n, F.substring(word, 1, n)) for n in STEM_LETTERS]
    return F.array_compact(F.array(F.concat(word, F.lit(WORD_END)), *stems))


def information(toxic: float, count: float, rate: float) -> float:
    """How surprising ``toxic`` of ``count`` documents are at a general ``rate``, in nats."""
    parts = [(toxic / count, rate), (1 - toxic / count, 1 - rate)]
    return count * sum(p * math.log(p / q) for p, q in parts if p)


def choose_arcs(marked: list[tuple[int, set[str]]], toxic: int, clean: int) -> dict[str, float]:
    """Pick arcs one by one; each must tell something about the documents without the others.

    So words that merely stand next to insults, in copies of one text, are not learned.
    ``marked`` has the label and candidate arcs of each document with any.
    """
    chosen: dict[str, float] = {}
    rate = toxic / (toxic + clean)
    while marked:
        counts = Counter(arc for _, arcs in marked for arc in arcs)
        hits = Counter(arc for label, arcs in marked if label for arc in arcs)
        good = [a for a, n in hits.items() if n >= PRECISION * counts[a] and information(n, counts[a], rate) > INFORMATION]
        if not good:
            break
        best = max(good, key=lambda a: (information(hits[a], counts[a], rate), len(a), a))
        chosen[best] = math.log((hits[best] + 0.5) / (toxic + 1)) - math.log((counts[best] - hits[best] + 0.5) / (clean + 1))
        marked = [(label, arcs) for label, arcs in marked if best not in arcs]
    return chosen


def learn_arcs(sample: DataFrame) -> tuple[dict[str, float], float]:
    """Arcs of the insult transducer, and the logarithm of the odds that a document is toxic.

    Spark counts all candidates. Of those in the same documents of the bounded sample, the
    driver gets the longest only, which is the one that it would choose.
    """
    sample = stored(sample.withColumn("row", F.monotonically_increasing_id()), "labelled")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return {}, math.log((toxic + 1) / (clean + 9))
    words = F.explode(F.array_distinct(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"))).alias("word")
    words = sample.select("row", "label", words).where("word != ''")
    counts = words.groupBy("word").agg(F.sum("label").alias("toxic"), F.count("*").alias("all"))
    arcs = counts.select("toxic", "all", F.explode(arcs_of(F.col("word"))).alias("arc")).groupBy("arc").agg(
        F.sum("toxic").alias("toxic"), F.sum("all").alias("all")
    )
    # A pure arc needs this many documents to be informative enough.
    least = INFORMATION / math.log((toxic + clean) / toxic)
    arcs = arcs.where((F.col("toxic") >= PRECISION * F.col("all")) & (F.col("toxic") >= least))
    arcs = stored(arcs.select(F.col("arc").alias("known")), "arcs")
    found = (
        words.select("row", "label", F.explode(arcs_of(F.col("word"))).alias("arc"))
        .join(arcs, F.col("arc") == F.col("known")).groupBy("arc").agg(F.sort_array(F.collect_set(F.struct("row", "label"))).alias("rows"))
    )
    longest = found.groupBy("rows").agg(F.max(F.struct(F.length("arc").alias("length"), "arc"))["arc"].alias("arc"))
    marked = longest.select("arc", F.inline("rows")).groupBy("row", "label").agg(F.collect_set("arc").alias("arcs"))
    return choose_arcs([(r["label"], set(r["arcs"])) for r in marked.collect()], toxic, clean), math.log(toxic / clean)


def fit(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> Grammar:
    """Learn from up to ``most`` labelled documents that are not held out."""
    learned, base = learn_arcs(training_sample(docs, labels, "toxic", most))
    return Grammar({w + WORD_END: GIVEN_WEIGHT for w in WORDS[INSULT].split()} | learned, base)


def matcher(grammar: Grammar) -> re.Pattern:
    """Finds the words that can add weight, so that only their clauses are read word by word."""
    arcs = sorted(grammar.arcs) + [w + WORD_END for tag in (THREAT, LATE_THREAT) for w in WORDS[tag].split()]
    tails = "|".join(re.escape(a[:-1]) + r"(?!\w)" if a.endswith(WORD_END) else re.escape(a) for a in arcs)
    return re.compile(rf"\b(?:{tails})")


def clause_evidence(clause: str, grammar: Grammar, tags: dict[str, str]) -> float:
    """Run the transducers and the grammar over one clause of lower-case words."""
    state, waiting, total = "plain", 0.0, 0.0
    negation = target = person = intent = -math.inf
    for place, word in enumerate(WORD.findall(clause)):
        weight = grammar.weight(word)
        tag = INSULT if weight else tags.get(word)
        kind = THREAT if tag == LATE_THREAT else tag
        now = "negated" if place - negation < NEGATION_REACH.get(kind, 0) else state
        next_state, factor = GRAMMAR.get((now, kind), (state, 0.0))
        if kind == INSULT:
            total += factor * weight
        if kind == THREAT:
            meant = tag == LATE_THREAT or place - intent <= INTENT_REACH or (place == 0 and word in ORDERS)
            waiting = factor if meant else 0.0
        if tag == TARGET or (tag == LATE_THREAT and place - target <= TARGET_REACH):
            total += waiting * GIVEN_WEIGHT
            waiting = 0.0
        elif kind not in (THREAT, LINK):
            waiting = 0.0
        negation = place if tag == NEGATION else negation
        target = place if tag == TARGET else target
        person = place if tag in (PERSON, SUBJECT) else person
        intent = place if tag == INTENT and (place - person <= PERSON_REACH or "'" in word) else intent
        state = state if now == "negated" else next_state
    return total


def score_text(text: str | None, grammar: Grammar, pattern: re.Pattern, tags: dict[str, str]) -> float:
    text, evidence, end = (text or "").lower().replace("’", "'"), 0.0, 0
    for match in pattern.finditer(text):
        if match.start() < end:
            continue
        start = max(text.rfind(mark, end, match.start()) for mark in ".!?;:\n") + 1
        clause = CLAUSE.match(text, max(start, end))
        end = clause.end()
        evidence += clause_evidence(clause.group(), grammar, tags)
    return 1 / (1 + math.exp(-min(50.0, evidence + grammar.base)))


def score(docs: DataFrame, grammar: Grammar) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every document."""

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pattern = matcher(grammar)
        tags = {w: tag for tag, words in WORDS.items() for w in words.split()}
        for texts in batches:
            yield pd.Series([score_text(t, grammar, pattern, tags) for t in texts], dtype="float64")

    scores.__annotations__ = {"batches": Iterator[pd.Series], "return": Iterator[pd.Series]}
    return docs.select("doc_id", F.pandas_udf(scores, "double")("text").alias("score"))
