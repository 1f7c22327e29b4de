"""Event-time windowed frequent keys on a stream.

Two forms:

* **Exact, no watermark** - late messages count in their own window however
  late they arrive, so no counter may ever be dropped.  Rather than keep
  every (window, key) counter in the state store forever, each micro-batch
  appends its own partial counts (one aggregation per batch) to a table,
  exactly once; the report sums the partials and compares each count with
  its window's total.  Executors hold no growing state.
* **Watermarked** - the same counts in append mode behind a watermark: each
  window is emitted once, when the watermark passes its end, and messages
  behind the watermark are dropped.  All keys of a window close together, so
  the share test runs inside the micro-batch that emits them.

Windows are tumbling and aligned to the epoch, i.e. to whole UTC minutes or
UTC midnight, whatever the session time zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.streaming.snapshots import latest_snapshot, read_snapshots, write_snapshot

KEY = "neigh_key"
SHARE = 0.2


def window_key_counts(keyed: DataFrame, duration: str, ts: str = "msg_ts", key: str = KEY) -> DataFrame:
    """Counts per (tumbling window, key): ``window_start, window_end, key, n_events``."""
    counted = keyed.groupBy(F.window(F.col(ts), duration).alias("w"), F.col(key)).agg(
        F.count(F.lit(1)).alias("n_events")
    )
    return counted.select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), key, "n_events"
    )


def keys_above_window_share(counts: DataFrame, share: float = SHARE, key: str = KEY) -> DataFrame:
    """Rows whose count exceeds ``share`` of their window's total (``window_events``).

    Totals come from a per-window aggregation joined back (one row per
    window, small enough for adaptive execution to broadcast), so no window's
    keys are ever gathered into one task.
    """
    totals = counts.groupBy("window_start").agg(F.sum("n_events").cast("bigint").alias("window_events"))
    with_total = counts.join(totals, "window_start")
    return with_total.where(F.col("n_events") > F.lit(share) * F.col("window_events")).select(
        "window_start", "window_end", key, "n_events", "window_events"
    )


def start_window_counts(
    keyed: DataFrame,
    duration: str,
    counts_root: str,
    checkpoint_path: str,
    trigger: str = "1 second",
    ts: str = "msg_ts",
    key: str = KEY,
) -> StreamingQuery:
    """Exact windowed counts; each micro-batch appends its partial counts once."""

    def store(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(window_key_counts(batch, duration, ts, key), counts_root, batch_id)

    return (
        keyed.select(ts, key)
        .writeStream.option("checkpointLocation", checkpoint_path)
        .trigger(processingTime=trigger)
        .foreachBatch(store)
        .start()
    )


def window_counts(spark: SparkSession, counts_root: str, key: str = KEY) -> DataFrame:
    """Exact (window, key) counts: the newest compaction plus the partials after it."""
    compacted = latest_snapshot(spark, f"{counts_root}/compacted")
    stored = read_snapshots(spark, counts_root)
    if stored is None:
        raise FileNotFoundError(f"no window counts under {counts_root}")
    parts = stored.select("batch_id", "window_start", "window_end", key, "n_events")
    if compacted is not None:
        through = compacted.select(F.max("through_batch")).first()[0]
        parts = parts.where(F.col("batch_id") > through).unionByName(
            compacted.select("batch_id", "window_start", "window_end", key, "n_events")
        )
    return parts.groupBy("window_start", "window_end", key).agg(F.sum("n_events").cast("bigint").alias("n_events"))


def compact_window_counts(spark: SparkSession, counts_root: str, key: str = KEY) -> int | None:
    """Sum every stored partial into one committed table; returns the last batch covered.

    Nothing is deleted: later reports read the compaction and only the
    batches after it, so their cost stops growing with the age of the stream.
    """
    stored = read_snapshots(spark, counts_root)
    if stored is None:
        return None
    through = stored.agg(F.max("batch_id")).first()[0]
    totals = window_counts(spark, counts_root, key).withColumn("through_batch", F.lit(int(through)))
    write_snapshot(totals, f"{counts_root}/compacted", int(through))
    return int(through)


def window_report(spark: SparkSession, counts_root: str, share: float = SHARE, key: str = KEY) -> DataFrame:
    """Keys above ``share`` per window, from the exact counts of all batches."""
    return keys_above_window_share(window_counts(spark, counts_root, key), share, key)


def start_watermarked_report(
    keyed: DataFrame,
    duration: str,
    delay: str,
    report_root: str,
    checkpoint_path: str,
    share: float = SHARE,
    trigger: str = "1 second",
    ts: str = "msg_ts",
    key: str = KEY,
) -> StreamingQuery:
    """Windows emitted once when the watermark closes them; later messages are dropped."""

    def store(batch: DataFrame, batch_id: int) -> None:
        # The closed windows are read twice (counts and totals); keep them
        # rather than re-running the micro-batch.
        closed = batch.persist()
        try:
            write_snapshot(keys_above_window_share(closed, share, key), report_root, batch_id)
        finally:
            closed.unpersist()

    counts = window_key_counts(keyed.withWatermark(ts, delay), duration, ts, key)
    return (
        counts.writeStream.outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .trigger(processingTime=trigger)
        .foreachBatch(store)
        .start()
    )
