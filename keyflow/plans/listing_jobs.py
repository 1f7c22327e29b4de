"""Jobs on listings and their prices: current state, history, daily medians."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators import listings, prices, records
from keyflow.operators.feed_ops import dedupe_feed
from keyflow.plans.days import read_days, write_days
from keyflow.plans.tables import read_dictionary_table
from keyflow.plans.workspace import written
from keyflow.sources.feed import FEED_SCHEMA, MESSAGE_ID, read_feed, read_feed_stream
from keyflow.sources.lines import read_listing_lines
from keyflow.streaming.accumulated import accumulated, start_accumulating
from keyflow.streaming.sinks import DEFAULT_TRIGGER
from keyflow.streaming.snapshots import write_snapshot

DAILY_PRICES = "day DATE, neigh_key STRING, n_messages BIGINT, n_listings BIGINT, median_price DOUBLE"


def utc_day(ts: str = "msg_ts") -> F.Column:
    """The UTC day of a timestamp, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def current_listings_job(
    spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str, trigger: str = DEFAULT_TRIGGER, source: DataFrame | None = None
) -> StreamingQuery:
    """Keep the newest state of every listing on the topic; read it with :func:`read_current_listings`."""
    stream = source if source is not None else read_feed_stream(spark, source_path)
    return start_accumulating(listings.listing_messages(stream), listings.newest_states, table_path, checkpoint_path, trigger)


def read_current_listings(spark: SparkSession, table_path: str) -> DataFrame:
    """Neighbourhood and price of every listing that is not withdrawn."""
    return listings.current_listings(accumulated(spark, listings.newest_states, table_path))


def listing_history_job(
    spark: SparkSession, source_path: str, table_path: str, checkpoint_path: str, trigger: str = DEFAULT_TRIGGER, source: DataFrame | None = None
) -> StreamingQuery:
    """Keep every state that a listing has had; read it with :func:`read_listing_history`."""
    stream = source if source is not None else read_feed_stream(spark, source_path)
    return start_accumulating(listings.listing_messages(stream), listings.states_by_time, table_path, checkpoint_path, trigger)


def read_listing_history(spark: SparkSession, table_path: str) -> DataFrame:
    """The periods of every listing's neighbourhood and price; late messages have corrected the past."""
    return listings.listing_periods(accumulated(spark, listings.states_by_time, table_path))


def daily_messages(feed: DataFrame, dictionary: DataFrame) -> DataFrame:
    """One row for each priced message of a known neighbourhood, with its UTC day."""
    priced = records.parse_event_prices(feed).select(*MESSAGE_ID, utc_day().alias("day"), "msg_key", "neigh_key", "price")
    return dedupe_feed(priced.join(dictionary.select("neigh_key"), "neigh_key", "left_semi")).drop(*MESSAGE_ID)


def daily_price_job(spark: SparkSession, source_path: str, dictionary_path: str, report_path: str) -> DataFrame:
    """Number of messages and listings and the median price per day and neighbourhood, stored by day.

    Days that an earlier run reported are replaced.  Returns the whole report.
    """
    # Read twice below, so the messages are told from their copies only once.
    messages = written(daily_messages(read_feed(spark, source_path), read_dictionary_table(spark, dictionary_path)), "daily-messages")
    group = ["day", "neigh_key"]
    counted = messages.groupBy(*group).agg(F.count_distinct("msg_key").alias("n_listings"))
    report = prices.median_prices(messages, group).join(counted, group)
    write_days(spark, report_path, report.select("day", "neigh_key", "n_messages", "n_listings", "median_price"))
    return read_days(spark, report_path, DAILY_PRICES)


OUTLIERS = [*MESSAGE_ID, "neigh_key", "price", "low_price", "high_price"]


def price_outlier_job(
    spark: SparkSession,
    lines_path: str,
    source_path: str,
    outlier_path: str,
    passed_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
    source: DataFrame | None = None,
) -> StreamingQuery:
    """Set aside messages whose price cannot be right for their neighbourhood; pass the others on unchanged.

    Believable ranges come from the training export and are worked out once, before
    the stream starts.  Both tables hold a snapshot for each micro-batch; read them with
    ``snapshots.read_snapshots``.
    """
    own, overall = prices.plausible_prices(records.parse_listings(read_listing_lines(spark, lines_path)))
    own = written(own.select(F.col("neigh_key").alias("known"), F.col("low_price").alias("low"), F.col("high_price").alias("high")), "price-limits")
    low, high = overall.first() or (None, None)
    stream = source if source is not None else read_feed_stream(spark, source_path)
    priced = records.with_event_fields(stream)
    ranged = priced.join(own, priced["neigh_key"] == own["known"], "left")
    ranged = ranged.withColumn("low_price", F.coalesce("low", F.lit(low).cast("double"))).withColumn(
        "high_price", F.coalesce("high", F.lit(high).cast("double"))
    )
    outside = F.col("neigh_key").isNotNull() & ((F.col("price") < F.col("low_price")) | (F.col("price") > F.col("high_price")))

    def deal(batch: DataFrame, batch_id: int) -> None:
        # Not persisted: reading the messages again takes a fraction of the bytes that their unpacked copy has.
        write_snapshot(batch.where("outside").select(*OUTLIERS), outlier_path, batch_id)
        write_snapshot(batch.where("NOT outside").select(*FEED_SCHEMA.fieldNames()), passed_path, batch_id)

    marked = ranged.withColumn("outside", F.coalesce(outside, F.lit(False)))
    return marked.writeStream.option("checkpointLocation", checkpoint_path).trigger(processingTime=trigger).foreachBatch(deal).start()
