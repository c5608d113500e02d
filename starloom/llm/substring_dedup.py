"""Removal of passages that occur more than once, found by difference-cover anchors.

A window is ``window`` consecutive words. Hashing every window would be costly, so short
anchors are hashed first, and only at positions whose remainder modulo ``PERIOD`` is in a
difference cover. For any two positions, some common offset below the period takes both
into the cover. Two equal windows therefore share an anchor at the same offset. Around
anchors that occur more than once, all windows are then compared in full length.

What a task finds more than once in its own texts is known to repeat, and goes on as one
row. So a passage that very many documents share makes one row per task, not one per
document.

Windows are compared by 64-bit hashes. Even among 10^13 windows, one in two million would
share its hash with a different one.

Defined results for odd input: null texts have no words; documents shorter than a window
stay whole; repeated rows are copies of each other like any other texts. Different texts
under one ``doc_id`` lose the words at all places that repeat in either. An empty table
gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WINDOW_WORDS = 35
PERIOD = 21
#: Every remainder modulo the period is a difference of two of these.
COVER = (3, 6, 7, 12, 14)
#: Odd factors: of the words in a window's hash, and for spreading values out.
FACTORS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
#: Bytes of text that a task holds as words at once.
CHUNK_BYTES = 1 << 23


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()  # on bytes: ASCII white space only


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash for each run of ``size`` word hashes, from running sums."""
    count = len(words) - size + 1
    if count <= 0:
        return np.empty(0, dtype=np.uint64)
    factors = FACTORS[0], pow(FACTORS[0], -1, 1 << 64)
    powers, back = (np.cumprod(np.full(len(words), f, dtype=np.uint64)) for f in factors)
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(words * powers)])
    found = (sums[size:] - sums[:count]) * back[:count]
    return (found ^ found >> np.uint64(32)) * np.uint64(FACTORS[1])


def word_hashes(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """All words' hashes, and each text's number of words."""
    words = [split_words(t) for t in texts]
    digest = xxhash.xxh64_intdigest
    counts = np.array([len(w) for w in words], dtype=np.int64)
    return np.fromiter((digest(w) for x in words for w in x), dtype=np.uint64, count=int(counts.sum())), counts


def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pieces of the batches with about ``CHUNK_BYTES`` of text, or one row."""
    for batch in batches:
        sizes = np.cumsum([len(t.as_buffer() or b"") if t.is_valid else 0 for t in batch["text"]])
        start = 0
        while start < batch.num_rows:
            before = sizes[start - 1] if start else 0
            end = max(start + 1, int(np.searchsorted(sizes, before + CHUNK_BYTES)))
            yield batch.slice(start, end - start)
            start = end


#: ``place`` is twice the start in the document, plus 1 if it is known to repeat.
OCCURRENCES = "hash long, doc_id long, place int"


def occurrences(found: np.ndarray, ids: pa.Array, starts: np.ndarray) -> pa.RecordBatch:
    """Rows of ``OCCURRENCES``. Of equal hashes, only the first row keeps its hash.

    The others are known to repeat and need not meet any other row, so they are spread
    out by their place.
    """
    _, first, group, counts = np.unique(found, return_index=True, return_inverse=True, return_counts=True)
    again = np.ones(len(found), dtype=bool)
    again[first] = False
    spread = (np.arange(len(found), dtype=np.uint64) + found) * np.uint64(FACTORS[1])
    hashes = np.where(again, spread, found).view(np.int64)
    places = (starts * 2 + (counts[group] > 1)).astype(np.int32)
    return pa.RecordBatch.from_pydict({"hash": hashes, "doc_id": ids, "place": places})


def word_places(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """For each word: its text, its place there, and the number of words from it to the end."""
    text = np.repeat(np.arange(len(counts)), counts)
    at = np.arange(len(text)) - (np.cumsum(counts) - counts)[text]
    return text, at, counts[text] - at


def anchors(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Anchors of all texts with at least one window."""
    size = window - PERIOD + 1
    for batch in chunks(batches):
        words, counts = word_hashes(batch["text"].to_pylist())
        text, at, left = word_places(counts)
        places = np.flatnonzero(np.isin(at % PERIOD, COVER) & (left >= size) & (at + left >= window))
        if len(places):
            yield occurrences(window_hashes(words, size)[places], batch["doc_id"].take(pa.array(text[places])), at[places])


def candidate_windows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """All windows that hold an anchor from the column ``anchors``."""
    for batch in chunks(batches):
        words, counts = word_hashes(batch["text"].to_pylist())
        text, at, left = word_places(counts)
        first = np.cumsum(counts) - counts
        marks = batch["anchors"]
        of = np.repeat(np.arange(len(marks)), np.diff(marks.offsets.to_numpy()))
        offsets = marks.flatten().to_numpy()
        inside = offsets < counts[of]
        of, offsets = of[inside], offsets[inside]
        near = np.zeros(len(words) + 1, dtype=np.int64)
        np.add.at(near, first[of] + np.maximum(offsets - PERIOD + 1, 0), 1)
        np.add.at(near, first[of] + offsets + 1, -1)
        starts = np.flatnonzero((np.cumsum(near[:-1]) > 0) & (left >= window))
        if len(starts):
            yield occurrences(window_hashes(words, window)[starts], batch["doc_id"].take(pa.array(text[starts])), at[starts])


def repeated(found: DataFrame, name: str) -> DataFrame:
    """The sorted starts, as column ``name``, of what occurs more than once.

    ``found_id`` and ``no_id`` name the document; a null id is zero with ``no_id`` set.
    """
    count = F.count("*").over(Window.partitionBy("hash"))
    return (
        found.withColumn("count", count).where("place % 2 = 1 or count > 1")
        .groupBy(F.coalesce("doc_id", F.lit(0)).alias("found_id"), F.isnull("doc_id").alias("no_id"))
        .agg(F.sort_array(F.collect_set(F.shiftright("place", 1))).alias(name))
    )


def uncovered(text: str | None, starts: np.ndarray | None, window: int) -> tuple[int, int, str]:
    """Number of words, number removed, and the words left, joined by spaces."""
    words = split_words(text)
    if starts is None or not len(starts):
        return len(words), 0, b" ".join(words).decode()
    starts = np.asarray(starts)
    starts = starts[starts + window <= len(words)]
    change = np.zeros(len(words) + 1, dtype=np.int64)
    change[starts] += 1
    change[starts + window] -= 1
    keep = np.flatnonzero(np.cumsum(change[:-1]) == 0)
    return len(words), len(words) - len(keep), b" ".join([words[i] for i in keep]).decode()


def remove_repeats(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_removed`` and ``kept_text`` of every document.

    A word goes if a window covers it whose words also start anywhere else, in the same
    document or another. ``window`` is at least ``PERIOD`` words.
    """
    if window < PERIOD:
        raise ValueError(f"a window needs at least {PERIOD} words")
    # Both joins take the documents in the same form, so that Spark deals them out once.
    docs = docs.select("doc_id", "text")
    same = (F.coalesce("doc_id", F.lit(0)) == F.col("found_id")) & (F.isnull("doc_id") == F.col("no_id"))
    marks = repeated(docs.mapInArrow(lambda b: anchors(b, window), OCCURRENCES), "anchors")
    marked = docs.join(marks, same).select("doc_id", "text", "anchors")
    starts = repeated(marked.mapInArrow(lambda b: candidate_windows(b, window), OCCURRENCES), "starts")

    def keep(texts: pd.Series, starts: pd.Series) -> pd.DataFrame:
        rows = [uncovered(t, s, window) for t, s in zip(texts, starts, strict=True)]
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "kept_text"])

    kept = F.pandas_udf(keep, "n_words long, n_removed long, kept_text string")("text", "starts")
    return docs.join(starts, same, "left").select("doc_id", kept.alias("kept")).select("doc_id", "kept.*")
