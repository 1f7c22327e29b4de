"""Key dictionaries: distinct keys, dense numbering, lookup joins, extension.

A dictionary is a DataFrame ``neigh_key STRING, code INT`` with unique keys.
Keys are compared exactly and ordered by their UTF-8 bytes, which is Spark's
default string ordering.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.plans.workspace import written

KEY = "neigh_key"
NEW_KEY_PATTERN = r"^Q[0-9]+\z"


def distinct_keys(listings: DataFrame, key: str = KEY) -> DataFrame:
    """One row per distinct key with its row count ``n_rows``."""
    return listings.groupBy(key).agg(F.count(F.lit(1)).alias("n_rows"))


def number_keys(keys: DataFrame, key: str = KEY, start: int = 0, partitions: int | None = None) -> DataFrame:
    """Number distinct ``keys`` densely from ``start`` in ascending key order.

    Keys are dealt to sorted ranges and written once, so the ranges are fixed.
    Each key's code is its rank inside its range plus the keys in earlier ones.
    """
    n_parts = partitions or int(keys.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = written(
        keys.select(key).repartitionByRange(n_parts, key).withColumn("_part", F.spark_partition_id()), "key-ranges"
    )
    local = ranged.withColumn("_rank", F.row_number().over(Window.partitionBy("_part").orderBy(key)) - 1)
    sizes = ranged.groupBy("_part").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return local.join(offsets, "_part").select(
        key, (F.col("_offset") + F.col("_rank") + start).cast("int").alias("code")
    )


def dictionary_build(listings: DataFrame, key: str = KEY) -> DataFrame:
    """Dictionary of the distinct keys of ``listings``, coded 0..n-1 in key order."""
    return number_keys(listings.select(key).distinct(), key)


def _unknown_key_error(key_col: Column) -> Column:
    return F.raise_error(F.concat(F.lit("key not in dictionary: "), F.coalesce(key_col, F.lit("<null>"))))


def dictionary_encode(
    rows: DataFrame,
    dictionary: DataFrame,
    on_unknown: str = "error",
    key: str = KEY,
) -> DataFrame:
    """Add each row's dictionary ``code`` by a many-to-one lookup join.

    ``on_unknown='error'`` (default) fails on the first key missing from the
    dictionary; ``'skip'`` leaves such rows out.  The dictionary side is
    broadcast when Spark finds it small enough; otherwise adaptive execution
    splits a hot key.
    Works on streams as a stateless stream-static join.
    """
    lookup = dictionary.select(F.col(key).alias("_dict_key"), "code")
    if on_unknown == "skip":
        joined = rows.join(lookup, rows[key] == lookup["_dict_key"], "inner")
    elif on_unknown == "error":
        joined = rows.join(lookup, rows[key] == lookup["_dict_key"], "left").withColumn(
            "code", F.when(F.col("code").isNull(), _unknown_key_error(F.col(key))).otherwise(F.col("code"))
        )
    else:
        raise ValueError(f"unknown on_unknown policy: {on_unknown}")
    return joined.drop("_dict_key")


def dictionary_extend(
    dictionary: DataFrame,
    listings: DataFrame,
    key: str = KEY,
    pattern: str = NEW_KEY_PATTERN,
) -> DataFrame:
    """Merge new, well-shaped keys into ``dictionary``; existing codes never change.

    New keys are distinct keys of ``listings`` absent from the dictionary and
    matching ``pattern``.  They get codes ``max(code) + 1`` upward in key
    order.  Returns ``neigh_key, code, is_new``.
    """
    existing = dictionary.select(key, "code")
    top = existing.agg(F.max("code")).first()[0]
    start = 0 if top is None else int(top) + 1
    candidates = listings.select(key).where(F.col(key).rlike(pattern)).distinct()
    fresh = candidates.join(existing.select(key), key, "left_anti")
    numbered = number_keys(fresh, key, start=start)
    return existing.withColumn("is_new", F.lit(False)).unionByName(
        numbered.withColumn("is_new", F.lit(True))
    )


def dictionary_coverage(
    feed_keys: DataFrame,
    listings: DataFrame,
    dictionary: DataFrame,
    key: str = KEY,
) -> DataFrame:
    """Keys seen in the feed or the listings but absent from the dictionary.

    Counts are pre-aggregated per key on each side before the (small) outer
    join, so no raw row is shuffled by key.
    """
    known = dictionary.select(key)
    feed = feed_keys.groupBy(key).agg(F.count(F.lit(1)).alias("feed_messages")).join(known, key, "left_anti")
    lines = listings.groupBy(key).agg(F.count(F.lit(1)).alias("listing_rows")).join(known, key, "left_anti")
    return feed.join(lines, key, "full_outer").select(
        key,
        F.coalesce("feed_messages", F.lit(0)).cast("bigint").alias("feed_messages"),
        F.coalesce("listing_rows", F.lit(0)).cast("bigint").alias("listing_rows"),
    )


def label_per_key(listings: DataFrame, key: str = KEY) -> DataFrame:
    """Per key: rows, distinct labels and label range (a lookup-model check)."""
    return listings.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("label").alias("n_labels"),
        F.min("label").alias("min_label"),
        F.max("label").alias("max_label"),
    )
