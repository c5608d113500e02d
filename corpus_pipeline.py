"""Prepare a corpus for training: filter, deduplicate, redact and pack its documents.

Every stage takes the documents that its predecessor kept, and the folder of stored
tables. All but the last return the columns of ``documents``. Between stages the rows
are written as Parquet and read again.

Rows that repeat a ``doc_id`` are one document to the deduplication stages, which keep it
once. Null texts count as empty. Any stage takes an empty table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import byte_bpe, exact_dedup, packing, quality, secrets, simhash
from starloom.llm.runs import vocabulary_file
from starloom.llm.stored import stored
from starloom.session import read_table


def as_rows(docs: DataFrame, *columns: str) -> DataFrame:
    """All columns of ``docs`` as ``row``, so that their names cannot clash, and ``columns``."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), *columns)


def only(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is in ``ids``, once for each id.

    Ids that ``ids`` lists more than once are the few whose rows need a comparison.
    """
    ids = ids.groupBy("doc_id").agg((F.count("*") > 1).alias("again"))
    kept = as_rows(docs).join(ids, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    once, again = kept.where("not again"), kept.where("again").dropDuplicates(["doc_id"])
    return once.unionByName(again).select("row.*")


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    field = quality.fit(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
    return quality.with_score(as_rows(docs, "text"), field).where("quality_score >= 0.5").select("row.*")


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all documents with the same text, ignoring the case of A to Z."""
    return only(docs, exact_dedup.exact_duplicates(docs).where("kept").select("doc_id"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each SimHash component."""
    found = simhash.near_duplicates(docs)
    return only(docs, found.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select("doc_id"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    found = secrets.find_secrets(as_rows(docs, "text"))
    found = found.select("row", secrets.redact(F.col("text"), F.col("secret_spans")).alias("text"))
    changed = {"text": F.col("text")}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    return found.select(*[changed.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns])


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of all documents into training sequences."""
    return packing.pack(docs, byte_bpe.read_vocabulary(vocabulary_file("byte_bpe_50k.json")))


STAGES = [
    ("quality classifier", keep_good),
    ("exact dedup", drop_copies),
    ("near dedup", drop_near_copies),
    ("secret scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for i, (name, stage) in enumerate(STAGES):
        docs = stage(spark, docs, sf_dir)
        if i < len(STAGES) - 1:
            docs = stored(docs, name.replace(" ", "-"))
    return docs
