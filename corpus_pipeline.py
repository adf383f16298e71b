"""From raw documents to packed training sequences.

Each stage takes the documents that its predecessor kept, with the columns of the
table ``documents``, and its decisions take effect there: documents go, or their
texts change. The last stage returns the place of each document in the training sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loadlens.llm.benchmark_leaks import benchmark_items, find_leaks
from loadlens.llm.near_copies import near_copy_groups
from loadlens.llm.packing import pack_documents
from loadlens.llm.quality import quality_rules
from loadlens.llm.secret_scan import mask_secrets
from loadlens.llm.storage import broadcast_if_small, staged


def keep_good_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rejected documents, and from the others the lines that many documents of their source repeat."""
    kept = quality_rules(docs).where("kept").withColumn("text", F.col("cleaned_text"))
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of texts that are 80 % alike in 5-word runs."""
    groups = near_copy_groups(docs, width=5, percent=80)
    copies = staged(groups.where("doc_id <> component_id").select("doc_id").distinct(), "copies")
    return docs.join(broadcast_if_small(copies), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold items of the table ``benchmark``."""
    return find_leaks(docs, benchmark_items(spark, sf_dir)).where(F.size("leaks") == 0).select(*docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets in texts by the name of their kind."""
    return mask_secrets(docs).withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Give each document its place in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality rules", keep_good_text),
    ("near copies", keep_one_of_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", hide_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``; each result is written before the next stage reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
