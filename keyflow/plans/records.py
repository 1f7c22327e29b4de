"""Named queries over raw messages and training lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import records as ops
from keyflow.plans import jobs, tables
from keyflow.plans.workspace import new_workspace
from keyflow.sources.feed import feed_records
from keyflow.sources.feed import record_value as payloads
from keyflow.streaming.sinks import run_until_idle, start_append_sink

MESSAGE = ["topic", "msg_partition", "msg_offset"]


def record_value(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's payload as text with its shard and seq."""
    return payloads(tables.feed(spark, folder))


def drop_header(spark: SparkSession, folder: str) -> DataFrame:
    """Training lines without any line containing the header token."""
    return ops.drop_header(tables.listing_lines(spark, folder)).select("line_id", "source_file", "line")


def parse_event_keys(spark: SparkSession, folder: str) -> DataFrame:
    """The key (field 1) of every keyed message, copies included."""
    return ops.parse_event_keys(tables.feed(spark, folder)).select(*MESSAGE, "neigh_key")


def parse_event_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Key and price of every message that has both."""
    return ops.parse_event_prices(tables.feed(spark, folder)).select(*MESSAGE, "neigh_key", "price")


def parse_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Well-formed training lines as typed rows."""
    return ops.parse_listings(tables.listing_lines(spark, folder))


def quarantine_bad_events(spark: SparkSession, folder: str) -> DataFrame:
    """Messages the scorer cannot use, written to their own table with the reason."""
    out = new_workspace(spark, "quarantine")
    jobs.quarantine_job(spark, tables.feed_path(folder), tables.dictionary_path(folder), out)
    return spark.read.parquet(out)


def validate_listing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Per-file line classes of the training export, written beside the run."""
    out = new_workspace(spark, "line-report")
    return jobs.write_line_report(spark, tables.lines_path(folder), tables.dictionary_path(folder), out)


def feed_stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """The feed read as a stream from its first record, unparsed."""
    work = new_workspace(spark, "feed-source")
    stream = feed_records(tables.feed_stream(spark, folder))
    run_until_idle(start_append_sink(stream, f"{work}/sink", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/sink")


def stream_sink_append(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the feed into an append-only table; a second run on the checkpoint adds nothing."""
    work = new_workspace(spark, "append-sink")
    for _ in range(2):
        stream = feed_records(tables.feed_stream(spark, folder))
        run_until_idle(start_append_sink(stream, f"{work}/sink", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/sink")


def duplicate_listing_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Training lines repeated verbatim (exported twice), with copy and file counts."""
    return ops.duplicate_lines(tables.listing_lines(spark, folder))
