"""The jobs a data team runs: tagging, frequent keys, training, scoring, dictionaries.

Each job takes its input and output locations as arguments.  Streaming jobs
return the running ``StreamingQuery``; they read the feed as a stream, keep
their source offsets in their own checkpoint (so a restart resumes and two
jobs never compete), and append to exactly-once sinks.  Everything a stream
needs from static tables (filters, models, dictionaries) is built once before
the stream starts.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructField, StructType

from keyflow.operators import dictionary as dict_ops
from keyflow.operators import membership, records, regression
from keyflow.operators.feed_ops import append_new_messages
from keyflow.plans.tables import read_dictionary_table, read_watch_lists
from keyflow.plans.versions import commit_version, current_version
from keyflow.plans.workspace import is_missing_path, written
from keyflow.sources.dictionary_io import dictionary_save, validate_dictionary
from keyflow.sources.feed import FEED_SCHEMA, read_feed, read_feed_stream
from keyflow.sources.lines import read_listing_lines
from keyflow.streaming.frequent_state import start_heavy_hitters_stream
from keyflow.streaming.sinks import DEFAULT_TRIGGER, start_append_sink, start_watching

TAG_COLUMNS = ["topic", "msg_partition", "msg_offset", "neigh_key", "verdict"]
SCORE_COLUMNS = ["topic", "msg_partition", "msg_offset", "neigh_key", "price", "prediction"]


def frozen_filters(spark: SparkSession, allow_lists: DataFrame, num_bits: int = membership.NUM_BITS) -> DataFrame:
    """Build the filters once and store them, so that no micro-batch reads the lists again.

    A filter has at most ``ceil(num_bits / 64)`` words per list.
    """
    return written(membership.bloom_filters(allow_lists, num_bits), "filters")


def bloom_filter_job(
    spark: SparkSession,
    list_id: int,
    allow_list_path: str,
    source_path: str,
    sink_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
    source: DataFrame | None = None,
) -> StreamingQuery:
    """Tag every keyed message PASS/BLOCKED by one allow-list's filter, appending to a sink.

    ``source`` may be given instead of ``source_path`` (e.g. a Kafka stream in
    the feed shape).
    """
    stream = source if source is not None else read_feed_stream(spark, source_path)
    tagged = tagged_messages(stream, read_watch_lists(spark, allow_list_path), list_id)
    return start_append_sink(tagged, sink_path, checkpoint_path, trigger)


def tagged_messages(stream: DataFrame, allow_lists: DataFrame, list_id: int) -> DataFrame:
    """Keyed messages of a stream with the verdict of one list's filter, which is built now."""
    filters = frozen_filters(stream.sparkSession, allow_lists)
    return membership.bloom_tag(records.parse_event_keys(stream), filters, list_id).select(*TAG_COLUMNS)


def key_list_filter_job(
    spark: SparkSession,
    keys: list[str],
    source_path: str,
    sink_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
    source: DataFrame | None = None,
) -> StreamingQuery:
    """Like :func:`bloom_filter_job`, with the filter built from ``keys`` as given; no list table is read."""
    allowed = spark.createDataFrame([(0, key) for key in keys], "list_id INT, neigh_key STRING")
    stream = source if source is not None else read_feed_stream(spark, source_path)
    return start_append_sink(tagged_messages(stream, allowed, 0), sink_path, checkpoint_path, trigger)


def watch_stream(
    spark: SparkSession,
    list_id: int,
    allow_list_path: str,
    source_path: str,
    printed_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
    source: DataFrame | None = None,
) -> StreamingQuery:
    """Tag every keyed message as :func:`bloom_filter_job` does, and print each micro-batch's size and first ten verdicts."""
    stream = source if source is not None else read_feed_stream(spark, source_path)
    tagged = tagged_messages(stream, read_watch_lists(spark, allow_list_path), list_id).select("neigh_key", "verdict")
    return start_watching(tagged, printed_path, checkpoint_path, num_rows=10, trigger=trigger)


def heavy_hitter_job(
    spark: SparkSession,
    source_path: str,
    checkpoint_path: str,
    snapshot_path: str,
    trigger: str = DEFAULT_TRIGGER,
    source: DataFrame | None = None,
) -> StreamingQuery:
    """Keep 5-counter summaries per partition over the whole stream, with a
    snapshot of the shard states and of the merged summary per micro-batch."""
    stream = source if source is not None else read_feed_stream(spark, source_path)
    return start_heavy_hitters_stream(records.parse_event_keys(stream), snapshot_path, checkpoint_path, trigger)


def encoded_listings(spark: SparkSession, lines_path: str, dictionary_path: str) -> tuple[DataFrame, list[str]]:
    """Parsed training lines with known keys, and the dictionary labels in code order."""
    dictionary = read_dictionary_table(spark, dictionary_path)
    validate_dictionary(dictionary)
    labels = regression.dictionary_labels(dictionary)
    listings = records.parse_listings(read_listing_lines(spark, lines_path))
    encoded = dict_ops.dictionary_encode(listings, dictionary, on_unknown="skip")
    return encoded, labels


def save_model(spark: SparkSession, model: PipelineModel, model_path: str, n_train: int | None = None) -> str:
    """Put ``model`` (dictionary stage included) in place of the path's current one.

    ``n_train`` is kept with it: the number of rows that it was fitted on.
    """

    def write(path: str) -> None:
        model.write().save(path)
        spark.createDataFrame([(n_train,)], "n_train BIGINT").coalesce(1).write.parquet(f"{path}/training")

    return commit_version(spark, model_path, write, keep_replaced=False)


def load_model(spark: SparkSession, model_path: str) -> PipelineModel:
    """Load the path's current model version."""
    path = current_version(spark, model_path)
    if path is None:
        raise FileNotFoundError(f"no model saved under {model_path}")
    return PipelineModel.load(path)


def train_job(
    spark: SparkSession,
    lines_path: str,
    dictionary_path: str,
    model_path: str,
    report_path: str | None = None,
) -> DataFrame:
    """Parse, encode, split 80/20, fit the forest, evaluate, save; returns the metrics row.

    Header, malformed and unknown-key lines are left out.  The split rows are
    persisted across fitting and evaluation.  With ``report_path`` the per-file
    line report is written beside the run.
    """
    encoded, labels = encoded_listings(spark, lines_path, dictionary_path)
    split = regression.train_test_split(encoded).persist(StorageLevel.MEMORY_AND_DISK)
    train = split.where("is_train")
    test = split.where("NOT is_train")
    model = regression.forest_train(train, labels)
    metrics = regression.regression_metrics(regression.forest_score(model, test)).first()
    n_train = train.count()
    save_model(spark, model, model_path, n_train)
    if report_path:
        write_line_report(spark, lines_path, dictionary_path, report_path)
    split.unpersist()
    return spark.createDataFrame(
        [(n_train, metrics["n"], metrics["mse"], metrics["rmse"], metrics["r2"])],
        "n_train BIGINT, n_test BIGINT, mse DOUBLE, rmse DOUBLE, r2 DOUBLE",
    )


def write_line_report(spark: SparkSession, lines_path: str, dictionary_path: str, report_path: str) -> DataFrame:
    """Write the per-file validation report (header/blank/malformed/unknown/good)."""
    report = records.validate_listing_lines(
        read_listing_lines(spark, lines_path), read_dictionary_table(spark, dictionary_path)
    )
    report.write.mode("errorifexists").parquet(report_path)
    return spark.read.parquet(report_path)


def score_messages(
    model: PipelineModel,
    stream: DataFrame,
    filters: DataFrame | None = None,
    list_id: int | None = None,
    columns: list[str] = SCORE_COLUMNS,
) -> DataFrame:
    """Usable messages of ``stream`` scored by ``model``; optionally only those
    passing an allow-list's filter first."""
    prices = records.parse_event_prices(stream)
    if filters is not None:
        prices = membership.bloom_pass_only(prices, filters, list_id).drop("bucket")
    return regression.forest_score(model, prices).select(*columns)


def prediction_job(
    spark: SparkSession,
    model_path: str,
    source_path: str,
    sink_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
    source: DataFrame | None = None,
    allow_list_path: str | None = None,
    list_id: int | None = None,
) -> StreamingQuery:
    """Load the current model once, then score every usable streamed message.

    Messages lacking a key or price, or whose key is not in the model's
    dictionary, are left out.  With ``allow_list_path`` and ``list_id`` only
    messages passing that list's filter are scored.
    """
    model = load_model(spark, model_path)
    filters = None
    if allow_list_path is not None:
        filters = frozen_filters(spark, read_watch_lists(spark, allow_list_path))
    stream = source if source is not None else read_feed_stream(spark, source_path)
    return start_append_sink(score_messages(model, stream, filters, list_id), sink_path, checkpoint_path, trigger)


def dictionary_job(spark: SparkSession, lines_path: str, output_path: str) -> DataFrame:
    """Build the key dictionary from the training lines and write ``key,code`` lines.

    Fails if ``output_path`` exists.  Returns the dictionary as written.
    """
    listings = records.parse_listings(read_listing_lines(spark, lines_path))
    built = dict_ops.dictionary_build(listings)
    dictionary_save(built, output_path)
    return built


def extend_dictionary_job(spark: SparkSession, dictionary_root: str, lines_path: str) -> DataFrame:
    """Merge new keys into the current dictionary version and commit the result.

    The new version replaces the old one in one step; existing codes never
    change.  Returns the committed dictionary with ``is_new``.
    """
    path = current_version(spark, dictionary_root)
    if path is None:
        raise FileNotFoundError(f"no dictionary under {dictionary_root}")
    base = read_dictionary_table(spark, path)
    listings = records.parse_listings(read_listing_lines(spark, lines_path))
    extended = dict_ops.dictionary_extend(base, listings)
    written = commit_version(spark, dictionary_root, lambda p: extended.write.parquet(p))
    return spark.read.parquet(written)


def dedupe_feed_job(spark: SparkSession, source_path: str, target_path: str) -> DataFrame:
    """Append the source's messages that the target lacks, one row per message.

    The target is stored by topic, partition and range of offsets.
    A re-run adds nothing twice.  Returns the target table.
    """
    place = ["topic", "msg_partition", "offset_range"]
    try:
        existing = spark.read.schema(StructType([*FEED_SCHEMA, StructField("offset_range", LongType())])).parquet(target_path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        existing = None
    fresh = append_new_messages(read_feed(spark, source_path), existing)
    fresh.sortWithinPartitions(*place, "msg_offset").write.mode("append").partitionBy(*place).parquet(target_path)
    return read_feed(spark, target_path)


def quarantine_job(
    spark: SparkSession, source_path: str, dictionary_path: str, quarantine_path: str
) -> DataFrame:
    """Write unusable messages with their reason to their own table; return the usable ones."""
    usable, bad = records.split_usable_events(read_feed(spark, source_path), read_dictionary_table(spark, dictionary_path))
    bad.select("topic", "msg_partition", "msg_offset", "msg_value", "reason").write.mode("errorifexists").parquet(
        quarantine_path
    )
    return usable.select(*FEED_SCHEMA.fieldNames())


def committed_dictionary(spark: SparkSession, dictionary_root: str, dictionary: DataFrame) -> str:
    """Store ``dictionary`` as the first (or next) version under ``dictionary_root``."""
    return commit_version(spark, dictionary_root, lambda p: dictionary.select("neigh_key", "code").write.parquet(p))


__all__ = [
    "bloom_filter_job",
    "key_list_filter_job",
    "watch_stream",
    "heavy_hitter_job",
    "train_job",
    "prediction_job",
    "dictionary_job",
    "extend_dictionary_job",
    "dedupe_feed_job",
    "quarantine_job",
]
