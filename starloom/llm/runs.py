"""Ready-made runs of the corpus operators over a folder of stored tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import byte_bpe, exact_dedup, filter_audit, licenses, packing, quality, secrets, simhash, substring_dedup, toxicity
from starloom.llm.labelled import held_out
from starloom.session import read_table


def vocabulary_file(name: str) -> str:
    """A file of the folder that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Encode every document, decode its ids, and return digests of both."""
    vocabulary = byte_bpe.read_vocabulary(vocabulary_file("byte_bpe_50k.tiktoken"))
    both = byte_bpe.round_trip(F.col("text"), vocabulary).alias("both")
    encoded = read_table(spark, folder, "documents").select("doc_id", both).select("doc_id", "both.*")
    return encoded.select(
        "doc_id",
        byte_bpe.n_tokens(F.col("ids")).alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into sequences of 1,024 tokens; the ids appear as a checksum."""
    vocabulary = byte_bpe.read_vocabulary(vocabulary_file("byte_bpe_50k.json"))
    pieces = packing.pack(read_table(spark, folder, "documents"), vocabulary)
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate component."""
    found = simhash.near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", simhash.hex_digits(F.col("print")).alias("fingerprint"), "component_id")


def exact_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the copy that stays in its place."""
    return exact_dedup.exact_duplicates(read_table(spark, folder, "documents"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the known forms and the places of all spans."""
    found = secrets.find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    of_kind = lambda kind: F.size(F.filter("base_spans", lambda s: s["rank"] == secrets.KINDS.index(kind))).cast("long")
    return found.select(
        "doc_id",
        *[of_kind(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(secrets.listed(F.col("base_spans")), 256).alias("base_sha256"),
        secrets.listed(F.col("secret_spans")).alias("spans"),
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, by a grammar that learns from the labels not held out."""
    docs = read_table(spark, folder, "documents")
    scored = toxicity.score(docs, toxicity.fit(docs, read_table(spark, folder, "labels")))
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, by a field that learns from the labels not held out."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = quality.with_score(docs, quality.fit(docs, read_table(spark, folder, "labels"))).withColumnRenamed("quality_score", "score")
    return scored.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 35 words that occur elsewhere."""
    kept = substring_dedup.remove_repeats(read_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five filters removes from each language, in every order of the filters."""
    return filter_audit.audit(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))


def license_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The licenses that each document names or whose notice it holds."""
    found = licenses.find_licenses(read_table(spark, folder, "documents").select("doc_id", "text"))
    listed = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size("starts").cast("long").alias("n_base"),
        F.array_min("starts").cast("long").alias("first_word"),
        F.array_max("starts").cast("long").alias("last_word"),
        listed(F.col("phrases")).alias("base_labels"),
        listed(F.concat("phrases", "notices")).alias("labels"),
        "score",
    )
