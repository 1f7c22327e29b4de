"""From raw documents to packed training sequences, in five stages.

Each stage takes (spark, docs, folder) and returns what the next one reads; all
but the last keep the columns of ``documents``.  ``run`` writes every stage's
result to shared storage before the next starts, so a lost executor repeats one
stage's tasks at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import mixing, packing, quality, secret_scan, simhash, tokens
from keyflow.llm.stage import documents, written


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    return quality.of_good_quality(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def distinct_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id."""
    return simhash.without_near_duplicates(docs, shingle=4, distance=4)


def safe_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents with their secrets masked, and their length brought up to date."""
    masked = secret_scan.without_secrets(docs)
    return masked.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))


def mixed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents repeated or left out so that sources come near their weights."""
    return mixing.mixed_documents(docs, weights=(5, 2, 1), most=3)


def packed_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Pieces of the documents' tokens, placed in sequences of 1024."""
    return packing.pack(docs, tokens.vocabulary(None, "byte_bpe_50k.json"), size=1024, end_id=2)


STAGES = [
    ("quality classifier", good_documents),
    ("near duplicates", distinct_documents),
    ("secret scan", safe_documents),
    ("source mixing", mixed_documents),
    ("sequence packing", packed_documents),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the ``documents`` table of ``folder``."""
    docs = documents(spark, folder)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
