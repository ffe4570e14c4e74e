"""From raw documents to packed training sequences, in stages that each write their result.

Stages take ``(spark, docs, root)`` and return a DataFrame; all but the last return the columns of
the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimfold.llm import mixing, near_duplicates, packing, queries, secret_scan, toxicity
from dimfold.llm.tables import materialize, read


def remove_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out the documents that reports call toxic."""
    return toxicity.toxicity(docs, queries.toxicity_model(spark, root)).filter(F.col("toxicity") < queries.TOXIC).select(*docs.columns)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near duplicates, and one row of each document."""
    groups = near_duplicates.near_duplicates(docs).filter("kept and doc_id is not null").select("doc_id").distinct()
    kept = docs.join(groups, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(docs.filter("doc_id is null")).select(*docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace secrets in the texts; every document stays."""
    return secret_scan.redact(docs, queries.judged_secrets(docs).filter(F.col("score") >= queries.SECRET))


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat and sample documents until each source has its target share of the words."""
    mixed = mixing.mix_sources(docs).filter("copies > 0")
    return mixed.withColumn("copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut all documents' tokens into sequences of power-of-two length."""
    return packing.pack(docs, queries.tokenizer_path())


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table under ``root``; the last one's result."""
    docs = read(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), f"corpus-{name}")
    return docs
