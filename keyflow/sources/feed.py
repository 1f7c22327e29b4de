"""The listing topic, as a table, a replayable file stream or a Kafka subscription.

Every reader returns the same *feed shape*: ``topic, msg_partition,
msg_offset, msg_ts, msg_key, msg_value``.  Kafka's record columns map onto it
one to one (partition, offset, timestamp, key, value), so every operator works
unchanged whichever source is used.  Schemas are always declared, never
inferred.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FEED_SCHEMA = StructType(
    [
        StructField("topic", StringType()),
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("msg_ts", TimestampType()),
        StructField("msg_key", StringType()),
        StructField("msg_value", StringType()),
    ]
)

# Bytes of input that a core reads in one task of a micro-batch.
SPLIT_BYTES = 128 << 20
# Messages of a live topic that a core takes in one micro-batch.
MESSAGES_PER_CORE = 250_000

# The message identity: copies of one delivery agree on all three.
MESSAGE_ID = ["topic", "msg_partition", "msg_offset"]


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed table (Parquet) with its declared schema, in its column order.

    A table partitioned by topic and partition reads the same way.
    """
    return spark.read.schema(FEED_SCHEMA).parquet(path).select(*FEED_SCHEMA.fieldNames())


def _one_split_per_core(spark: SparkSession) -> int:
    return spark.sparkContext.defaultParallelism * SPLIT_BYTES


def read_feed_stream(
    spark: SparkSession, path: str, max_bytes_per_trigger: int | None = None
) -> DataFrame:
    """Replay feed files (a folder or a glob) as a stream, oldest file first.

    A micro-batch takes files of ``max_bytes_per_trigger`` in total, by default
    enough to give every core of the session a full file split.
    """
    reader = spark.readStream.schema(FEED_SCHEMA)
    reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger or _one_split_per_core(spark))
    return reader.parquet(path)


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options for a one-topic Kafka subscription.

    A new query starts at the latest offset, as a fresh consumer group does;
    after that the query's own checkpoint tracks its offsets, so concurrent
    jobs never compete for partitions.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "true",
    }
    if max_offsets_per_trigger:
        options["maxOffsetsPerTrigger"] = str(max_offsets_per_trigger)
    options.update(extra or {})
    return options


def kafka_records_to_feed(records: DataFrame) -> DataFrame:
    """Map Kafka source columns to the feed shape (payloads as text)."""
    return records.select(
        F.col("topic").cast("string").alias("topic"),
        F.col("partition").cast("int").alias("msg_partition"),
        F.col("offset").cast("bigint").alias("msg_offset"),
        F.col("timestamp").cast("timestamp").alias("msg_ts"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("msg_value"),
    )


KAFKA_RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
        StructField("timestampType", IntegerType()),
    ]
)


def read_kafka_replay(spark: SparkSession, path: str, max_bytes_per_trigger: int | None = None) -> DataFrame:
    """Stream files of recorded Kafka records (the Kafka source's columns) in the feed shape.

    Lets every streaming job replay a captured topic exactly as it would read
    the live one.
    """
    reader = spark.readStream.schema(KAFKA_RECORD_SCHEMA)
    reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger or _one_split_per_core(spark))
    return kafka_records_to_feed(reader.parquet(path))


def subscribe_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    extra: dict[str, str] | None = None,
) -> DataFrame:
    """Stream one Kafka topic in the feed shape.

    A micro-batch takes at most ``max_offsets_per_trigger`` messages, by default
    ``MESSAGES_PER_CORE`` for each core, so that a backlog is worked off in
    batches that fit into memory.
    ``extra`` holds further options of the source, such as security settings.
    Needs the ``spark-sql-kafka`` connector on the classpath.
    """
    max_offsets_per_trigger = max_offsets_per_trigger or spark.sparkContext.defaultParallelism * MESSAGES_PER_CORE
    records = (
        spark.readStream.format("kafka")
        .options(**kafka_options(bootstrap_servers, topic, starting_offsets, max_offsets_per_trigger, extra))
        .load()
    )
    return kafka_records_to_feed(records)


def record_value(feed: DataFrame) -> DataFrame:
    """Each message's payload as text, with its shard (partition) and seq (offset)."""
    return feed.select(
        F.col("msg_partition").alias("shard"),
        F.col("msg_offset").alias("seq"),
        F.col("msg_value").cast("string").alias("line"),
    )


def feed_records(feed: DataFrame) -> DataFrame:
    """The stream-source view: topic, shard, seq, msg_ts and the raw line."""
    return feed.select(
        "topic",
        F.col("msg_partition").alias("shard"),
        F.col("msg_offset").alias("seq"),
        "msg_ts",
        F.col("msg_value").alias("line"),
    )
