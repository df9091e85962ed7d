"""From raw documents to packed training sequences, in stages that each rewrite the table.

Every stage takes the documents that the one before it kept.  All but the last
return the columns of ``documents``.  Equal rows count once; a missing text is
treated as an empty one.  Further columns pass through, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import decontamination, jaccard_join, line_dedup, packing, quality
from tallyhouse.llm.common import read_table, stored
from tallyhouse.llm.tokens import default_tokenizer


def without_repeated_rows(docs: DataFrame) -> DataFrame:
    """One of each set of equal rows.  Only the ids are shuffled, unless one occurs twice."""
    repeated = docs.groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    return docs if repeated.isEmpty() else docs.distinct()


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop repeated rows, and documents that the quality classifier rejects."""
    docs = without_repeated_rows(docs)
    scorer = quality.learn_scorer(docs, read_table(spark, sf_dir, "labels", "doc_id", "quality"))
    return docs.where(quality.quality_score(scorer) >= 0.5)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines that occur before, and documents of which nothing but such lines is left."""
    found = line_dedup.repeated_lines(docs).where(F.size("removed") > 0).dropDuplicates(["doc_id"])
    # Each side is one column here, so no name in the documents can clash.
    rows = docs.select(F.struct(*docs.columns).alias("doc")).join(
        found.select(F.struct("*").alias("lines")), F.col("doc.doc_id") == F.col("lines.doc_id"), "left")
    text = line_dedup.without_lines("doc.text", "lines.removed")
    changed = {"text": text, "n_chars": F.when(F.col("lines").isNull(), F.col("doc.n_chars")).otherwise(F.length(text))}
    return (rows.where("lines IS NULL OR size(lines.removed) < lines.n_lines")
            .select(*[changed.get(c, F.col("doc").getField(c)).alias(c) for c in docs.columns]))


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    copies = jaccard_join.near_copies(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold passages of benchmark items."""
    found = decontamination.contamination(docs, read_table(spark, sf_dir, "benchmark", "item_id", "text"))
    return docs.join(found.where("n_hit > 0").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of the documents into training sequences."""
    return packing.packed_documents(docs, default_tokenizer())


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near copies", keep_one_of_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("best-fit packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, storing what each returns."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
