"""Prepares a folder of raw documents for language-model training.

Toxic documents go first, then lines that repeat across documents, then near-copies of whole
documents; what is left is packed into batches of similar length. Each stage's result is
written to the shared folder and read back, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotelake.llm import length_buckets, line_dedup, simhash, toxicity
from quotelake.session import run_dir


def remove_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the severity model, fitted on the folder's labels, finds clean."""
    return toxicity.drop_toxic(docs, toxicity.fit_severity(docs, spark.read.parquet(f"{data_dir}/labels.parquet")))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without lines seen earlier; those of which nothing is left go."""
    return line_dedup.dedupe_lines(docs, keep_emptied=False).withColumn("n_chars", F.length("text").cast("long"))


def remove_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-identical ones."""
    return simhash.drop_near_duplicates(docs, words=3)


def pack_batches(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training batches of the remaining documents."""
    return length_buckets.pack_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("line dedup", remove_repeated_lines),
    ("near-duplicates", remove_near_copies),
    ("packing", pack_batches),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Applies all stages to the folder's documents and returns the batches."""
    folder = run_dir(spark, "corpus")
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{i}")
        docs = spark.read.parquet(f"{folder}/{i}")
    return docs
