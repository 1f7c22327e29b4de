"""Feed hygiene: removing redelivered copies and finding late messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


MESSAGE_ID = ["topic", "msg_partition", "msg_offset"]
# Offsets per chunk for the running-maximum scan; bounds the rows one window
# task sorts, whatever the size of a partition.
OFFSET_CHUNK = 1 << 20


def dedupe_feed(feed: DataFrame) -> DataFrame:
    """One row per message id; copies are identical, so any one may be kept."""
    return feed.dropDuplicates(MESSAGE_ID)


def with_offset_range(feed: DataFrame) -> DataFrame:
    """Add ``offset_range``, the number of the message's range of ``OFFSET_CHUNK`` offsets."""
    return feed.withColumn("offset_range", F.floor(F.col("msg_offset") / F.lit(OFFSET_CHUNK)).cast("bigint"))


def append_new_messages(feed: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Deduplicated rows of ``feed`` that ``existing`` does not hold yet, with their ``offset_range``.

    All messages of a range of offsets come to one task, which tells copies apart
    and can write the range as one file.  Only the ranges that the feed covers are
    compared; with ``existing`` stored by topic, partition and range, no other folder is read.
    """
    place, message = ["topic", "msg_partition", "offset_range"], [*MESSAGE_ID, "offset_range"]
    ranged = with_offset_range(feed)
    fresh = ranged.repartition(*place).dropDuplicates(message)
    if existing is None:
        return fresh
    held = existing.select(*message).join(ranged.select(*place).distinct(), place, "left_semi")
    return fresh.join(held, message, "left_anti")


def late_messages(feed: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Messages whose time lies behind an earlier message of the same partition.

    ``lateness_us`` is the largest earlier ``msg_ts`` (lower offset, same
    topic and partition) minus the message's own, in microseconds.

    The running maximum is computed exactly in two levels so a hot partition
    never lands in one task: offsets are cut into chunks, a window gives the
    maximum earlier in the same chunk, and a small per-chunk table gives the
    maximum of all earlier chunks.  Copies share an offset and are dropped by
    the same window, so no separate shuffle is needed for deduplication.
    """
    rows = feed.select(*MESSAGE_ID, "msg_ts").withColumn(
        "_chunk", F.floor(F.col("msg_offset") / F.lit(chunk)).cast("bigint")
    )
    part = ["topic", "msg_partition", "_chunk"]
    in_chunk = Window.partitionBy(*part).orderBy("msg_offset")
    earlier_in_chunk = in_chunk.rangeBetween(Window.unboundedPreceding, -1)
    scanned = rows.select(
        *MESSAGE_ID,
        "msg_ts",
        "_chunk",
        F.max("msg_ts").over(earlier_in_chunk).alias("_prev_in_chunk"),
        F.lag("msg_offset").over(in_chunk).alias("_prev_offset"),
    ).where(F.col("_prev_offset").isNull() | (F.col("_prev_offset") != F.col("msg_offset")))
    chunk_max = rows.groupBy(*part).agg(F.max("msg_ts").alias("_chunk_max"))
    before = Window.partitionBy("topic", "msg_partition").orderBy("_chunk").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior = chunk_max.select(*part, F.max("_chunk_max").over(before).alias("_prev_chunks"))
    joined = scanned.join(prior, part, "left")
    prev = F.greatest(F.col("_prev_in_chunk"), F.col("_prev_chunks"))
    late = joined.where(prev.isNotNull() & (F.col("msg_ts") < prev))
    return late.select(
        *MESSAGE_ID,
        "msg_ts",
        (F.unix_micros(prev) - F.unix_micros(F.col("msg_ts"))).alias("lateness_us"),
    )


def partition_health(feed: DataFrame, chunk: int = OFFSET_CHUNK) -> DataFrame:
    """Per topic partition: deliveries, messages, copies, offset span, gaps, lateness.

    ``missing_offsets`` counts offsets inside the partition's span that no
    message carries (lost or compacted messages).  Lateness comes from
    :func:`late_messages`.  Every step aggregates per partition, so the
    output has one row per partition however large the feed is.
    """
    per_message = feed.groupBy(*MESSAGE_ID).agg(F.count(F.lit(1)).alias("_copies"))
    counts = per_message.groupBy("topic", "msg_partition").agg(
        F.sum("_copies").cast("bigint").alias("n_deliveries"),
        F.count(F.lit(1)).alias("n_messages"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
    )
    late = late_messages(feed, chunk).groupBy("topic", "msg_partition").agg(
        F.count(F.lit(1)).alias("n_late"), F.max("lateness_us").alias("max_lateness_us")
    )
    return counts.join(late, ["topic", "msg_partition"], "left").select(
        "topic",
        "msg_partition",
        "n_deliveries",
        "n_messages",
        (F.col("n_deliveries") - F.col("n_messages")).alias("n_copies"),
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("n_messages")).alias("missing_offsets"),
        F.coalesce("n_late", F.lit(0)).cast("bigint").alias("n_late"),
        "max_lateness_us",
    )
