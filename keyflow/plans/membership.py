"""Named queries for allow-list membership with one-hash Bloom filters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.functions.hashing import java_string_hash_batched
from keyflow.operators import membership as ops
from keyflow.operators import records
from keyflow.plans import jobs, tables
from keyflow.plans.workspace import new_workspace
from keyflow.streaming.sinks import run_until_idle
from keyflow.streaming.snapshots import read_snapshots

MESSAGE = ["topic", "msg_partition", "msg_offset"]


def _keyed(spark: SparkSession, folder: str) -> DataFrame:
    return records.parse_event_keys(tables.feed(spark, folder)).select(*MESSAGE, "neigh_key")


def _filters(spark: SparkSession, folder: str) -> DataFrame:
    return ops.bloom_filters(tables.watch_lists(spark, folder))


def _key_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Keyed deliveries reduced to one row per key before any list is consulted."""
    return _keyed(spark, folder).groupBy("neigh_key").agg(F.count(F.lit(1)).alias("n"))


def hash_bucket(spark: SparkSession, folder: str) -> DataFrame:
    """Java string hash and 60-bit bucket of every distinct streamed key."""
    keys = _keyed(spark, folder).select("neigh_key").distinct()
    hashed = keys.select("neigh_key", java_string_hash_batched(F.col("neigh_key")).alias("hash"))
    return hashed.withColumn("bucket", F.pmod(F.abs(F.col("hash").cast("bigint")), F.lit(60)).cast("int"))


def bloom_build(spark: SparkSession, folder: str) -> DataFrame:
    """One 60-bit filter per allow-list."""
    return ops.bloom_build(tables.watch_lists(spark, folder))


def bloom_tag(spark: SparkSession, folder: str, list_id: int = 3) -> DataFrame:
    """Every keyed message tagged PASS or BLOCKED by one list's filter."""
    tagged = ops.bloom_tag(_keyed(spark, folder), _filters(spark, folder), list_id)
    return tagged.select(*MESSAGE, "neigh_key", "bucket", "verdict")


def bloom_pass_only(spark: SparkSession, folder: str, list_id: int = 2) -> DataFrame:
    """Messages whose key passes one list's filter, false positives included."""
    passing = ops.bloom_pass_only(_keyed(spark, folder), _filters(spark, folder), list_id)
    return passing.select(*MESSAGE, "neigh_key", "bucket")


def allow_list_exact(spark: SparkSession, folder: str, list_id: int = 2) -> DataFrame:
    """Messages from keys stored on the list: filter pass, then exact check."""
    lists = tables.watch_lists(spark, folder)
    exact = ops.allow_list_exact(_keyed(spark, folder), ops.bloom_filters(lists), lists, list_id)
    return exact.select(*MESSAGE, "neigh_key")


def bloom_false_positives(spark: SparkSession, folder: str) -> DataFrame:
    """Per list, streamed keys passing its filter without being on it."""
    lists = tables.watch_lists(spark, folder)
    fp = ops.bloom_false_positives(_key_counts(spark, folder), ops.bloom_filters(lists), lists)
    return fp.select("list_id", "neigh_key", "bucket", F.col("n").alias("n_messages"))


def bloom_verdict_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Messages and distinct keys per list and verdict."""
    return ops.bloom_verdict_counts(_key_counts(spark, folder), _filters(spark, folder))


def layered_bloom(spark: SparkSession, folder: str, list_id: int = 3, layers: int = 3) -> DataFrame:
    """Messages tagged by a layered filter (Java hash plus salted md5 layers)."""
    lists = tables.watch_lists(spark, folder)
    tagged = ops.layered_tag(_keyed(spark, folder), lists, list_id, layers)
    return tagged.select(*MESSAGE, "neigh_key", "layers_passed", "verdict")


def bloom_filter_job(spark: SparkSession, folder: str, list_id: int = 1) -> DataFrame:
    """The streaming tagging job over the whole feed; returns the sink's content."""
    work = new_workspace(spark, "bloom-job")
    query = jobs.bloom_filter_job(
        spark, list_id, tables.watch_lists_path(folder), tables.feed_stream_path(folder),
        f"{work}/sink", f"{work}/checkpoint",
    )
    run_until_idle(query)
    return spark.read.parquet(f"{work}/sink")


def bloom_fill_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per list: filter fill (the expected false-positive rate) against the observed rate."""
    lists = tables.watch_lists(spark, folder)
    return ops.bloom_fill_report(_key_counts(spark, folder), ops.bloom_filters(lists), lists)


def key_list_filter_job(
    spark: SparkSession, folder: str, keys: tuple[str, ...] = ("Q3297056", "Q3389521", "Q3753110")
) -> DataFrame:
    """The streaming tagging job with a filter of keys given directly; returns the sink's content."""
    work = new_workspace(spark, "key-list-job")
    run_until_idle(jobs.key_list_filter_job(spark, list(keys), tables.feed_stream_path(folder), f"{work}/sink", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/sink")


def watch_stream(spark: SparkSession, folder: str, list_id: int = 1) -> DataFrame:
    """The verdicts printed while the tagging stream ran: the first ten of every micro-batch."""
    work = new_workspace(spark, "watch")
    query = jobs.watch_stream(
        spark, list_id, tables.watch_lists_path(folder), tables.feed_stream_path(folder), f"{work}/printed", f"{work}/checkpoint"
    )
    run_until_idle(query)
    printed = read_snapshots(spark, f"{work}/printed")
    return printed.select(printed.batch_id.cast("bigint").alias("batch_id"), "batch_rows", "neigh_key", "verdict")
