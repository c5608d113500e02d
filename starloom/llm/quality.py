"""Document quality from a linear-chain conditional random field over lines.

Every line is good or bad. The field scores a line by its own features and those of the
lines next to it, and each pair of neighbouring labels by a transition weight. The
forward-backward algorithm gives each line's probability of being good; their mean,
weighted by line length, becomes the document's score.

The lines of a labelled document are trained with the document's label.

Defined results for odd input: null and empty texts are one empty line; repeated rows get
equal scores; without labels of both kinds every score is 0.5; an empty table gives an
empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.llm.labelled import training_sample

#: Documents that the field is fitted on, at most. The driver holds their texts.
SAMPLE_DOCUMENTS = 4_000
STEPS, RATE, PENALTY = 150, 0.05, 1e-3
#: Bytes of text whose features are computed at once.
CHUNK_BYTES = 1 << 22
UPPER, LOWER, DIGIT, SPACE, STOP, BAR, OTHER = range(7)
CLASS_OF_BYTE = np.full(256, OTHER, dtype=np.uint8)
CLASS_OF_BYTE[ord("A") : ord("Z") + 1] = UPPER
CLASS_OF_BYTE[ord("a") : ord("z") + 1] = CLASS_OF_BYTE[128:] = LOWER
CLASS_OF_BYTE[ord("0") : ord("9") + 1] = DIGIT
CLASS_OF_BYTE[[9, 11, 12, 13, 32]] = SPACE
CLASS_OF_BYTE[[ord(c) for c in ".,;:?'\"()-"]] = STOP
CLASS_OF_BYTE[ord("|")] = BAR


@dataclass
class Lines:
    """The lines of some documents: their features, lengths, and how many each has."""

    features: np.ndarray
    lengths: np.ndarray
    counts: np.ndarray


def line_features(texts: list[str | None]) -> Lines:
    lines = [(t or "").encode().split(b"\n") for t in texts]
    counts = np.array([len(x) for x in lines], dtype=np.int64)
    flat = [line for x in lines for line in x]
    sizes = np.array([len(x) for x in flat], dtype=np.int64)
    starts = np.cumsum(sizes + 1) - sizes - 1
    classes = CLASS_OF_BYTE[np.frombuffer(b"\n".join(flat) + b"\n", dtype=np.uint8)]
    shares = np.stack([np.add.reduceat(classes == c, starts, dtype=np.int64) for c in range(7)], 1).astype(float)
    shares[:, OTHER] -= 1  # the line's end
    letters = shares[:, UPPER] + shares[:, LOWER]
    words = [x.split() for x in flat]
    n = np.array([len(w) for w in words])
    distinct = np.array([len(set(w)) for w in words])
    own = np.column_stack(
        [
            shares / np.maximum(1, sizes)[:, None],
            shares[:, UPPER] / np.maximum(1, letters),
            1 - distinct / np.maximum(1, n),
            np.log1p(sizes) / 8,
            letters / np.maximum(1, n) / 16,
            sizes == 0,
        ]
    )
    first = np.cumsum(counts) - counts
    before, after = np.roll(own, 1, 0), np.roll(own, -1, 0)
    before[first] = own[first]
    after[first + counts - 1] = own[first + counts - 1]
    return Lines(np.column_stack([own, before, after]), sizes + 1, counts)


@dataclass
class Field:
    """Weights of the field, and of the step from mean marginals to a score."""

    mean: np.ndarray
    spread: np.ndarray
    weights: np.ndarray
    bias: float
    transitions: np.ndarray
    slope: float = 1.0
    shift: float = 0.0

    def unary(self, lines: Lines) -> np.ndarray:
        return (lines.features - self.mean) / self.spread @ self.weights + self.bias


def marginals(unary: np.ndarray, transitions: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of being good, and the expected count of each label pair.

    All documents go forward and backward together, one line at a time.
    """
    order = np.argsort(-counts, kind="stable")
    first, counts = (np.cumsum(counts) - counts)[order], counts[order]
    longest = int(counts[0]) if len(counts) else 0
    active = np.searchsorted(-counts, -np.arange(longest), side="left")  # documents with more lines than that
    scores = np.stack([np.zeros_like(unary), unary], 1)
    scores = np.exp(scores - scores.max(1, keepdims=True))
    pairs = np.exp(transitions)
    forward, backward = np.empty_like(scores), np.ones_like(scores)
    for t in range(longest):
        at = first[: active[t]] + t
        step = scores[at] * (forward[at - 1] @ pairs if t else 1)
        forward[at] = step / step.sum(1, keepdims=True)
    expected = np.zeros((2, 2))
    for t in range(longest - 2, -1, -1):
        at = first[: active[t + 1]] + t
        after = scores[at + 1] * backward[at + 1]
        joint = forward[at][:, :, None] * pairs * after[:, None, :]
        expected += (joint / joint.sum((1, 2), keepdims=True)).sum(0)
        step = after @ pairs.T
        backward[at] = step / step.sum(1, keepdims=True)
    both = forward * backward
    return both[:, 1] / both.sum(1), expected


def quality_of(field: Field, lines: Lines) -> np.ndarray:
    """Mean probability of a document's lines, weighted by their length."""
    good, _ = marginals(field.unary(lines), field.transitions, lines.counts)
    first = np.cumsum(lines.counts) - lines.counts
    return np.add.reduceat(good * lines.lengths, first) / np.add.reduceat(lines.lengths, first)


def fit_field(texts: list[str], labels: np.ndarray) -> Field | None:
    """Maximum-likelihood weights, found by gradient steps of adaptive size."""
    if len(set(labels.tolist())) < 2:
        return None
    lines = line_features(texts)
    mean, spread = lines.features.mean(0), lines.features.std(0) + 1e-6
    x = np.column_stack([(lines.features - mean) / spread, np.ones(len(lines.features))])
    y = np.repeat(labels, lines.counts)
    # Documents of either kind, and of any number of lines, weigh the same in all.
    inner = np.ones(len(y), dtype=bool)
    inner[np.cumsum(lines.counts) - 1] = False
    observed = np.zeros((2, 2))
    observed[0, 0], observed[1, 1] = (inner & (y == 0)).sum(), (inner & (y == 1)).sum()
    values = np.zeros(x.shape[1] + 4)
    speed, size = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        good, expected = marginals(x @ values[:-4], values[-4:].reshape(2, 2), lines.counts)
        gradient = np.concatenate([x.T @ (y - good), (observed - expected).ravel()]) / len(y) - PENALTY * values
        speed = 0.9 * speed + 0.1 * gradient
        size = 0.99 * size + 0.01 * gradient**2
        values += RATE * (speed / (1 - 0.9**step)) / (np.sqrt(size / (1 - 0.99**step)) + 1e-8)
    field = Field(mean, spread, values[:-5], float(values[-5]), values[-4:].reshape(2, 2))
    field.slope, field.shift = _calibrate(quality_of(field, lines), labels)
    return field


def _calibrate(quality: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the label on one value, by Newton's method."""
    x, w = np.column_stack([quality, np.ones(len(quality))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        w += np.linalg.solve(curve, x.T @ (labels - p) - 1e-2 * w)
    return float(w[0]), float(w[1])


def fit(docs: DataFrame, labels: DataFrame, most: int = SAMPLE_DOCUMENTS) -> Field | None:
    """Fit on up to ``most`` labelled documents that are not held out."""
    rows = training_sample(docs, labels, "quality", most).toPandas().sort_values(["text", "label"])
    return fit_field(rows["text"].tolist(), rows["label"].to_numpy())


def score_texts(texts: list[str | None], field: Field | None) -> np.ndarray:
    if field is None:
        return np.full(len(texts), 0.5)
    scores, start = [], 0
    while start < len(texts):
        end, size = start, 0
        while end < len(texts) and size < CHUNK_BYTES:
            size += len(texts[end] or "")
            end += 1
        quality = quality_of(field, line_features(texts[start:end]))
        scores.append(1 / (1 + np.exp(-np.clip(field.slope * quality + field.shift, -50, 50))))
        start = end
    return np.concatenate(scores) if scores else np.empty(0)


def with_score(docs: DataFrame, field: Field | None) -> DataFrame:
    """Add ``quality_score`` (0 to 1) to every document."""

    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series(score_texts(texts.tolist(), field), dtype="float64")

    return docs.withColumn("quality_score", F.pandas_udf(scores, "double")("text"))
