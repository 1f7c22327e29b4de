"""Named queries for feed hygiene."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import feed_ops
from keyflow.plans import jobs, tables
from keyflow.plans.workspace import new_workspace


def dedupe_feed(spark: SparkSession, folder: str) -> DataFrame:
    """The feed with one row per message, written to a table; a re-run adds nothing."""
    target = new_workspace(spark, "deduped-feed")
    jobs.dedupe_feed_job(spark, tables.feed_path(folder), target)
    return jobs.dedupe_feed_job(spark, tables.feed_path(folder), target)


def late_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages behind an earlier message of their partition, with the lateness."""
    return feed_ops.late_messages(tables.feed(spark, folder))


def feed_partition_health(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: deliveries, copies, offset gaps and late messages."""
    return feed_ops.partition_health(tables.feed(spark, folder))
