"""The stages from raw documents to packed sequences."""

import os

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import ODD_TEXTS


def test_stages_keep_the_columns_and_take_effect(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    odd = spark.createDataFrame([(10_000 + i, t, None, None, None) for i, t in enumerate(ODD_TEXTS)], docs.schema)
    # Copies with other line breaks, which only the near-copy stage can tell.
    rewrapped = docs.withColumns({"doc_id": docs.doc_id + 20_000, "text": F.replace("text", F.lit("\n"), F.lit(" "))})
    docs, sizes = docs.union(odd).union(rewrapped).cache(), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder).cache()
        assert kept.columns == docs.columns
        sizes.append((name, docs.count(), kept.count()))
        docs = kept
    assert all(after < before for _, before, after in sizes), sizes
    assert sizes[-1][2] > 100
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, folder)
    assert {r.doc_id for r in packed.collect()} == {r.doc_id for r in docs.collect()}


def test_no_documents(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet").limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0


def test_repeated_rows_and_clashing_columns(spark, data_dir):
    folder = os.path.join(data_dir, "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    names = ("removed", "n_lines", "repeating_id", "lines", "doc", "score")
    docs = docs.select("*", *[F.lit(i).alias(name) for i, name in enumerate(names)])
    kept = docs.union(docs)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, folder).cache()
        assert kept.columns == docs.columns
        rows = kept.collect()
        assert len({r.doc_id for r in rows}) == len(rows) > 50
        assert {tuple(r[name] for name in names) for r in rows} == {tuple(range(len(names)))}
