"""Feed sources: Kafka-shaped records, subscription options, payload views."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyflow.operators.records import parse_event_keys
from keyflow.plans import tables
from keyflow.sources.feed import FEED_SCHEMA, kafka_options, kafka_records_to_feed, record_value


def test_kafka_records_map_onto_the_feed(spark, smoke_folder):
    feed = tables.feed(spark, smoke_folder)
    records = feed.select(
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
        "topic",
        F.col("msg_partition").alias("partition"),
        F.col("msg_offset").alias("offset"),
        F.col("msg_ts").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    mapped = kafka_records_to_feed(records)
    assert mapped.schema == FEED_SCHEMA or [f.name for f in mapped.schema] == FEED_SCHEMA.fieldNames()
    assert sorted(map(tuple, mapped.collect()), key=str) == sorted(map(tuple, feed.collect()), key=str)


def test_subscription_starts_at_latest_offset():
    options = kafka_options("broker:9092", "listing-updates", max_offsets_per_trigger=50000)
    assert options["subscribe"] == "listing-updates"
    assert options["startingOffsets"] == "latest"
    assert options["maxOffsetsPerTrigger"] == "50000"
    assert "assign" not in options and "subscribePattern" not in options


def test_live_topic_has_a_limit_per_micro_batch(spark, monkeypatch):
    from pyspark.sql.streaming.readwriter import DataStreamReader

    from keyflow.sources import feed

    chosen = []
    records = spark.createDataFrame([], feed.KAFKA_RECORD_SCHEMA)
    monkeypatch.setattr(DataStreamReader, "options", lambda self, **options: chosen.append(options) or self)
    monkeypatch.setattr(DataStreamReader, "load", lambda self: records)
    feed.subscribe_topic(spark, "broker:9092", "listings")
    feed.subscribe_topic(spark, "broker:9092", "listings", max_offsets_per_trigger=7)
    limits = [int(o["maxOffsetsPerTrigger"]) for o in chosen]
    assert limits == [spark.sparkContext.defaultParallelism * feed.MESSAGES_PER_CORE, 7]


def test_record_value_keeps_nulls(spark, smoke_folder):
    feed = tables.feed(spark, smoke_folder)
    view = record_value(feed)
    assert view.columns == ["shard", "seq", "line"]
    assert view.where("line IS NULL").count() == feed.where("msg_value IS NULL").count()


def test_fail_policy_raises_on_keyless_message(spark):
    # A made-up keyless message for the test.
    df = spark.createDataFrame([("t", 0, 1, "x,Q1,2"), ("t", 0, 2, "x")], "topic STRING, msg_partition INT, msg_offset BIGINT, msg_value STRING")
    assert parse_event_keys(df).count() == 1
    with pytest.raises(Exception, match="without a key"):
        parse_event_keys(df, on_error="fail").collect()


def test_kafka_replay_drives_the_tagging_job(spark, smoke_folder, scratch):
    from keyflow.operators import membership
    from keyflow.plans import jobs
    from keyflow.sources.feed import read_kafka_replay
    from keyflow.streaming.sinks import run_until_idle

    feed = tables.feed(spark, smoke_folder)
    recorded = feed.select(
        F.col("msg_key").cast("binary").alias("key"),
        F.col("msg_value").cast("binary").alias("value"),
        "topic",
        F.col("msg_partition").alias("partition"),
        F.col("msg_offset").alias("offset"),
        F.col("msg_ts").alias("timestamp"),
        F.lit(0).alias("timestampType"),
    )
    recorded.repartition(3).write.parquet(f"{scratch}/records")
    query = jobs.bloom_filter_job(
        spark, 1, tables.watch_lists_path(smoke_folder), "", f"{scratch}/sink", f"{scratch}/ck",
        source=read_kafka_replay(spark, f"{scratch}/records"),
    )
    run_until_idle(query)
    got = sorted(map(tuple, spark.read.parquet(f"{scratch}/sink").collect()))
    keyed = parse_event_keys(feed)
    expected = membership.bloom_tag(keyed, membership.bloom_filters(tables.watch_lists(spark, smoke_folder)), 1)
    assert got == sorted(map(tuple, expected.select(*jobs.TAG_COLUMNS).collect()))
