"""Named queries for frequent keys, exact counts and windowed heavy hitters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import frequent as ops
from keyflow.operators import membership, records
from keyflow.plans import jobs, tables
from keyflow.plans.workspace import new_workspace
from keyflow.streaming import windows
from keyflow.streaming.frequent_state import latest_merged_summary
from keyflow.streaming.sinks import run_until_idle
from keyflow.streaming.snapshots import read_snapshots

MESSAGE = ["topic", "msg_partition", "msg_offset"]


def _keyed(spark: SparkSession, folder: str) -> DataFrame:
    return records.parse_event_keys(tables.feed(spark, folder))


def heavy_hitters(spark: SparkSession, folder: str) -> DataFrame:
    """5-counter summaries per partition, merged with error bounds."""
    return ops.heavy_hitters(_keyed(spark, folder))


def shard_summaries(spark: SparkSession, folder: str) -> DataFrame:
    """Each partition's own 5-counter summary and keyed message count."""
    summaries = ops.shard_summaries(_keyed(spark, folder))
    return summaries.select(F.col("shard").cast("int").alias("msg_partition"), "n_events", "keys", "counts")


def exact_key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Deliveries and distinct messages per key."""
    return ops.exact_key_counts(_keyed(spark, folder))


def top_keys_exact(spark: SparkSession, folder: str) -> DataFrame:
    """The five keys with the most distinct messages, ranked."""
    return ops.top_keys(ops.exact_key_counts(_keyed(spark, folder)), 5)


def frequent_keys_above_support(spark: SparkSession, folder: str, support: float = 0.05) -> DataFrame:
    """Keys whose share of keyed deliveries exceeds ``support``, exactly."""
    return ops.keys_above_support(_keyed(spark, folder), support)


def passing_heavy_hitters(spark: SparkSession, folder: str, list_id: int = 2) -> DataFrame:
    """Frequent keys among the messages passing one list's filter."""
    filters = membership.bloom_filters(tables.watch_lists(spark, folder))
    return ops.heavy_hitters(membership.bloom_pass_only(_keyed(spark, folder), filters, list_id))


def _run_heavy_hitter_job(spark: SparkSession, folder: str) -> str:
    work = new_workspace(spark, "heavy-hitters")
    query = jobs.heavy_hitter_job(
        spark, tables.feed_stream_path(folder), f"{work}/checkpoint", f"{work}/snapshots"
    )
    run_until_idle(query)
    return f"{work}/snapshots"


def heavy_hitter_job(spark: SparkSession, folder: str) -> DataFrame:
    """The streaming frequent-key job; its merged summary after the whole feed."""
    return latest_merged_summary(spark, _run_heavy_hitter_job(spark, folder))


def heavy_hitters_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Per-partition summaries carried across micro-batches, merged at the end."""
    return latest_merged_summary(spark, _run_heavy_hitter_job(spark, folder))


def summary_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Every micro-batch's snapshot of all shard summaries."""
    snaps = read_snapshots(spark, f"{_run_heavy_hitter_job(spark, folder)}/shards")
    return snaps.select("batch_id", F.col("shard").alias("msg_partition"), "n_events", "keys", "counts", "version")


def _window_report(spark: SparkSession, folder: str, duration: str) -> DataFrame:
    work = new_workspace(spark, "window-counts")
    keyed = records.parse_event_keys(tables.feed_stream(spark, folder))
    run_until_idle(windows.start_window_counts(keyed, duration, f"{work}/counts", f"{work}/checkpoint"))
    return windows.window_report(spark, f"{work}/counts")


def heavy_hitters_per_minute(spark: SparkSession, folder: str) -> DataFrame:
    """Per 1-minute event-time window, keys above 20 % of its messages."""
    return _window_report(spark, folder, "1 minute")


def heavy_hitters_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Per UTC day, keys above 20 % of its messages."""
    return _window_report(spark, folder, "1 day")


def heavy_hitters_per_minute_watermarked(spark: SparkSession, folder: str, delay: str = "10 minutes") -> DataFrame:
    """Per-minute heavy hitters emitted once per window behind a watermark."""
    work = new_workspace(spark, "window-watermarked")
    keyed = records.parse_event_keys(tables.feed_stream(spark, folder))
    query = windows.start_watermarked_report(keyed, "1 minute", delay, f"{work}/report", f"{work}/checkpoint")
    run_until_idle(query)
    report = read_snapshots(spark, f"{work}/report")
    if report is None:
        return spark.createDataFrame(
            [], "window_start TIMESTAMP, window_end TIMESTAMP, neigh_key STRING, n_events BIGINT, window_events BIGINT"
        )
    return report.drop("batch_id")


def heavy_hitters_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """The merged summary's bounds checked against exact counts on the same feed."""
    keyed = _keyed(spark, folder)
    return ops.summary_accuracy(ops.heavy_hitters(keyed), keyed)
