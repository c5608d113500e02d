"""The pipeline's stages on odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

import corpus_pipeline


def test_stages_take_odd_and_no_rows(spark, docs, repeated, no_docs, sf_small):
    rows = docs.unionByName(repeated)
    for name, stage in corpus_pipeline.STAGES:
        result = stage(spark, rows, sf_small)
        found = result.collect()
        if name != "packing":
            assert result.columns == docs.columns
        if name in ("exact dedup", "near dedup"):
            assert len({r["doc_id"] for r in found}) == len(found)
        assert stage(spark, no_docs, sf_small).count() == 0


def test_columns_with_the_names_of_results_keep_their_values(spark, docs, sf_small):
    names = ["again", "kept_id", "quality_score", "base_spans", "secret_spans", "row", "a.b"]
    rows = docs.select("*", *[F.lit(i).alias(name) for i, name in enumerate(set(names) - set(docs.columns))])
    values = rows.first()[len(docs.columns):]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        result = stage(spark, rows, sf_small)
        assert result.columns == rows.columns
        assert all(r[len(docs.columns):] == values for r in result.collect())
