"""Named queries about listings, their prices and their neighbourhoods."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import prices, records
from keyflow.operators.bursts import key_bursts
from keyflow.operators.feed_ops import dedupe_feed
from keyflow.plans import listing_jobs, tables
from keyflow.plans.workspace import new_workspace
from keyflow.sources.feed import MESSAGE_ID
from keyflow.streaming.sinks import run_until_idle
from keyflow.streaming.snapshots import read_snapshots


def current_listings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing on the topic with its current neighbourhood and price, kept by a stream."""
    work = new_workspace(spark, "current-listings")
    run_until_idle(listing_jobs.current_listings_job(spark, tables.feed_stream_path(folder), f"{work}/table", f"{work}/checkpoint"))
    return listing_jobs.read_current_listings(spark, f"{work}/table")


def listing_history_job(spark: SparkSession, folder: str) -> DataFrame:
    """When each listing had which neighbourhood and price, kept by a stream."""
    work = new_workspace(spark, "listing-history")
    run_until_idle(listing_jobs.listing_history_job(spark, tables.feed_stream_path(folder), f"{work}/table", f"{work}/checkpoint"))
    return listing_jobs.read_listing_history(spark, f"{work}/table")


def daily_price_job(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, listings and median price per day and neighbourhood."""
    return listing_jobs.daily_price_job(
        spark, tables.feed_path(folder), tables.dictionary_path(folder), new_workspace(spark, "daily-prices")
    )


def price_drift_report(spark: SparkSession, folder: str) -> DataFrame:
    """How far each neighbourhood's streamed prices lie from those of the training export."""
    priced = records.parse_event_prices(tables.feed(spark, folder)).select(*MESSAGE_ID, "neigh_key", "price")
    return prices.price_drift(dedupe_feed(priced), records.parse_listings(tables.listing_lines(spark, folder)))


def key_bursts_per_day(spark: SparkSession, folder: str) -> DataFrame:
    """Days on which a neighbourhood appears far more often than in the week before."""
    keyed = records.parse_event_keys(tables.feed(spark, folder))
    return key_bursts(dedupe_feed(keyed.select(*MESSAGE_ID, listing_jobs.utc_day().alias("day"), "neigh_key")))


def price_outlier_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed messages whose price cannot be right for their neighbourhood, with the believable range."""
    work = new_workspace(spark, "price-outliers")
    query = listing_jobs.price_outlier_job(
        spark, tables.lines_path(folder), tables.feed_stream_path(folder), f"{work}/outliers", f"{work}/passed", f"{work}/checkpoint"
    )
    run_until_idle(query)
    return read_snapshots(spark, f"{work}/outliers").drop("batch_id")
