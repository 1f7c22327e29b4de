"""The input tables of a folder, read with declared schemas.

A folder holds ``listing_feed``, ``listing_lines``, ``neighbourhoods`` and
``watch_lists`` as Parquet.  The feed can also be replayed as a file stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import IntegerType, StringType, StructField, StructType, TimestampType

from keyflow.sources.feed import read_feed, read_feed_stream
from keyflow.sources.lines import read_listing_lines

DICTIONARY_SCHEMA = StructType([StructField("neigh_key", StringType()), StructField("code", IntegerType())])
WATCH_LIST_SCHEMA = StructType(
    [
        StructField("list_id", IntegerType()),
        StructField("list_name", StringType()),
        StructField("neigh_key", StringType()),
        StructField("added_at", TimestampType()),
    ]
)


def feed_path(folder: str) -> str:
    return f"{folder}/listing_feed.parquet"


def feed_stream_path(folder: str) -> str:
    """A glob a file stream can follow (it needs a folder or a pattern)."""
    return f"{folder}/listing_feed*.parquet"


def lines_path(folder: str) -> str:
    return f"{folder}/listing_lines.parquet"


def dictionary_path(folder: str) -> str:
    return f"{folder}/neighbourhoods.parquet"


def watch_lists_path(folder: str) -> str:
    return f"{folder}/watch_lists.parquet"


def feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed(spark, feed_path(folder))


def feed_stream(spark: SparkSession, folder: str) -> DataFrame:
    return read_feed_stream(spark, feed_stream_path(folder))


def listing_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_listing_lines(spark, lines_path(folder))


def read_dictionary_table(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(DICTIONARY_SCHEMA).parquet(path)


def dictionary(spark: SparkSession, folder: str) -> DataFrame:
    return read_dictionary_table(spark, dictionary_path(folder))


def read_watch_lists(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(WATCH_LIST_SCHEMA).parquet(path)


def watch_lists(spark: SparkSession, folder: str) -> DataFrame:
    return read_watch_lists(spark, watch_lists_path(folder))
