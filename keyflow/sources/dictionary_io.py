"""Key dictionaries stored as header-less ``key,code`` text lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class DictionaryError(ValueError):
    """A stored dictionary is malformed or unusable."""


def dictionary_save(dictionary: DataFrame, path: str, key: str = "neigh_key") -> None:
    """Write one ``key,code`` line per row to a folder that must not exist yet."""
    (
        dictionary.select(F.concat_ws(",", F.col(key), F.col("code").cast("string")).alias("value"))
        .write.mode("errorifexists")
        .text(path)
    )


def _parsed_lines(spark: SparkSession, path: str, key: str) -> DataFrame:
    raw = spark.read.option("lineSep", "\n").text(path)
    parts = F.split(F.col("value"), ",", -1)
    code_text = F.get(parts, 1)
    return raw.select(
        F.get(parts, 0).alias(key),
        F.when(code_text.rlike(r"^[+-]?[0-9]+$"), code_text.try_cast("int")).alias("code"),
        (F.size(parts) == 2).alias("_two_fields"),
    )


def dictionary_load(
    spark: SparkSession,
    path: str,
    key: str = "neigh_key",
    require_dense: bool = False,
) -> DataFrame:
    """Load and validate ``key,code`` lines; raise :class:`DictionaryError` if bad.

    Fails when a line does not have exactly two fields, a code is not an
    integer, or a key appears twice; with ``require_dense`` (training) also
    unless the codes are exactly 0 to n-1.  Validation is one aggregation over
    the lines; the returned frame re-reads the folder lazily.
    """
    parsed = _parsed_lines(spark, path, key)
    stats = parsed.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.when(~F.col("_two_fields") | F.col("code").isNull(), 1).otherwise(0)).alias("bad"),
        F.count_distinct(F.col(key)).alias("keys"),
        F.count_distinct(F.col("code")).alias("codes"),
        F.min("code").alias("lo"),
        F.max("code").alias("hi"),
    ).first()
    if stats["bad"]:
        raise DictionaryError(f"{stats['bad']} malformed dictionary line(s) in {path}")
    if stats["keys"] != stats["n"]:
        raise DictionaryError(f"repeated keys in dictionary {path}")
    if require_dense:
        check_dense_codes(stats["n"], stats["codes"], stats["lo"], stats["hi"])
    return parsed.select(key, "code")


def check_dense_codes(n: int, distinct_codes: int, lo, hi) -> None:
    """Raise unless ``n`` codes are exactly 0 to n-1."""
    if n == 0 or distinct_codes != n or lo != 0 or hi != n - 1:
        raise DictionaryError("dictionary codes must be exactly 0 to n-1")


def validate_dictionary(dictionary: DataFrame, key: str = "neigh_key", require_dense: bool = True) -> int:
    """Check a dictionary frame (unique keys, dense codes); return its size."""
    stats = dictionary.agg(
        F.count(F.lit(1)).alias("n"),
        F.count_distinct(F.col(key)).alias("keys"),
        F.count_distinct(F.col("code")).alias("codes"),
        F.min("code").alias("lo"),
        F.max("code").alias("hi"),
        F.sum(F.when(F.col(key).isNull() | F.col("code").isNull(), 1).otherwise(0)).alias("nulls"),
    ).first()
    if stats["nulls"] or stats["keys"] != stats["n"]:
        raise DictionaryError("dictionary keys must be unique and codes non-null")
    if require_dense:
        check_dense_codes(stats["n"], stats["codes"], stats["lo"], stats["hi"])
    return int(stats["n"])
