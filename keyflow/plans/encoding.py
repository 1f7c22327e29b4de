"""Named queries for key dictionaries and encoded training rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from keyflow.operators import dictionary as ops
from keyflow.operators import libsvm, records, regression
from keyflow.plans import jobs, tables
from keyflow.plans.workspace import new_workspace, written
from keyflow.sources.dictionary_io import dictionary_load, dictionary_save as save_lines
from keyflow.streaming.sinks import run_until_idle, start_append_sink


def _listings(spark: SparkSession, folder: str) -> DataFrame:
    return records.parse_listings(tables.listing_lines(spark, folder))


def distinct_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct keys of the training export with their row counts."""
    return ops.distinct_keys(_listings(spark, folder))


def dictionary_build(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct training keys numbered 0..n-1 in key order."""
    return ops.dictionary_build(_listings(spark, folder))


def dictionary_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Training rows with their key's code; unknown keys left out (skip policy)."""
    encoded = ops.dictionary_encode(_listings(spark, folder), tables.dictionary(spark, folder), on_unknown="skip")
    return encoded.select("line_id", "neigh_key", "code", "price", "label")


def dictionary_encode_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed messages with their key's code, the dictionary fixed at start."""
    work = new_workspace(spark, "encode-stream")
    lookup = written(tables.dictionary(spark, folder), "dictionary")
    prices = records.parse_event_prices(tables.feed_stream(spark, folder))
    encoded = ops.dictionary_encode(prices, lookup, on_unknown="skip").select(
        "topic", "msg_partition", "msg_offset", "neigh_key", "code", "price"
    )
    run_until_idle(start_append_sink(encoded, f"{work}/sink", f"{work}/checkpoint"))
    return spark.read.parquet(f"{work}/sink")


def dictionary_extend(spark: SparkSession, folder: str) -> DataFrame:
    """The dictionary with new well-shaped training keys appended, committed as a new version."""
    root = new_workspace(spark, "dictionary")
    jobs.committed_dictionary(spark, root, tables.dictionary(spark, folder))
    return jobs.extend_dictionary_job(spark, root, tables.lines_path(folder))


def dictionary_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Keys of the feed or the training export that the dictionary lacks."""
    feed_keys = records.parse_event_keys(tables.feed(spark, folder))
    return ops.dictionary_coverage(feed_keys, _listings(spark, folder), tables.dictionary(spark, folder))


def label_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Per key: rows, distinct labels and label range."""
    return ops.label_per_key(_listings(spark, folder))


def dictionary_save(spark: SparkSession, folder: str) -> DataFrame:
    """Write the dictionary as key,code lines to a new folder and read it back."""
    out = new_workspace(spark, "dictionary-lines")
    save_lines(tables.dictionary(spark, folder), out)
    return dictionary_load(spark, out)


def dictionary_job(spark: SparkSession, folder: str) -> DataFrame:
    """Build the dictionary from the training export and write it as key,code lines."""
    out = new_workspace(spark, "dictionary-job")
    jobs.dictionary_job(spark, tables.lines_path(folder), out)
    return dictionary_load(spark, out)


def assemble_features(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled rows: label and [code, price], slot 0 nominal over the dictionary."""
    encoded, labels = jobs.encoded_listings(spark, tables.lines_path(folder), tables.dictionary_path(folder))
    return regression.features_as_array(regression.assemble_features(encoded, labels))


def libsvm_export(spark: SparkSession, folder: str) -> DataFrame:
    """Encoded training rows as LIBSVM lines, also written as a text folder."""
    encoded, _ = jobs.encoded_listings(spark, tables.lines_path(folder), tables.dictionary_path(folder))
    out = new_workspace(spark, "libsvm")
    libsvm.write_libsvm(encoded, out)
    return libsvm.libsvm_lines(encoded)
