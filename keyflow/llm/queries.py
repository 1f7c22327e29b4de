"""The operators applied to the tables of a folder.

Each function takes (spark, folder) and returns one row per document or vector.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm import (
    fingerprint,
    language,
    line_dedup,
    mixing,
    packing,
    phrases,
    quality,
    secret_scan,
    simhash,
    suffix_dedup,
    tokens,
    vectors,
    wavelet,
)
from keyflow.llm.stage import documents
from keyflow.plans.workspace import new_workspace


def secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts, spans, and whether their strings are shared."""
    return secret_scan.scan_secrets(documents(spark, folder)).drop("found")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """SimHash and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(documents(spark, folder), shingle=4, distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document's pieces and their places in sequences of 1024 tokens."""
    return packing.pack(documents(spark, folder), tokens.vocabulary(vocabulary, "byte_bpe_50k.json"), size=1024, end_id=2)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words taken of every document when sources weigh 5, 2, 1 in turn."""
    return mixing.mix(documents(spark, folder), weights=(5, 2, 1), most=3)


def token_files(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Where each document's tokens lie in the wavelet files, with their checksum as read back."""
    path = tokens.vocabulary(vocabulary, "word_bpe_49k.json")
    files = wavelet.write_token_files(documents(spark, folder), new_workspace(spark, "wavelet"), path, end_id=1)
    return wavelet.read_token_files(files)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels that are not held out."""
    return quality.score_quality(documents(spark, folder), spark.read.parquet(f"{folder}/labels.parquet"))


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with a cosine of 0.9 or more."""
    return vectors.near_duplicate_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), threshold=0.9)


def fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document, and its likeness to an edited version and to the next document."""
    return fingerprint.compare_with_edits(documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of every document that an earlier one holds already."""
    return line_dedup.repeated_passages(documents(spark, folder))


def repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without the 200-byte strings that occur elsewhere."""
    left = suffix_dedup.without_repeats(documents(spark, folder), length=200)
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the known languages of three quarters of them."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 4 == 2, F.lit(False))
    docs = documents(spark, folder).select("doc_id", "text", "lang", held_out.alias("held_out"))
    found = language.with_language(docs.drop("lang"), language.language_samples(docs.where("NOT held_out")), name="found")
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.accepted")


def collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 phrases of each language whose words belong together most."""
    return phrases.collocations(documents(spark, folder), longest=3, least=10, inside=0.5, first=2000)
