"""Bounded samples of labelled documents, to fit models on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Documents that a model is fitted on, at most.
SAMPLE_DOCUMENTS = 20_000


def held_out(doc_id: Column) -> Column:
    """True for the third of all ids that no model may learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def training_sample(docs: DataFrame, labels: DataFrame, label: str, most: int = SAMPLE_DOCUMENTS) -> DataFrame:
    """``text`` and ``label`` of up to ``most`` labelled documents, chosen by a hash of their ids.

    Rows with a null text, id or label, and held-out ids, are left out. ``most`` bounds what
    goes to every task, so the texts need no shuffle.
    """
    known = labels.where(~held_out(F.col("doc_id"))).select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
    chosen = known.dropna().orderBy(F.xxhash64("labelled_id"), "labelled_id", "label").limit(most)
    return docs.select("doc_id", "text").dropna().join(F.broadcast(chosen), F.col("doc_id") == F.col("labelled_id")).select("text", "label")
