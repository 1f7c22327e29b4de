"""Command-line entry point for the jobs, for ``spark-submit``.

    spark-submit keyflow/plans/cli.py bloom-filter --list-id 1 \\
        --allow-lists /data/watch_lists.parquet --source /data/feed/ \\
        --sink /data/verdicts --checkpoint /chk/verdicts

Streaming jobs run until stopped (``--until-idle`` stops them once the
available input is processed, for replays).  Batch jobs print their result.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession

from keyflow.plans import jobs, listing_jobs, model_jobs
from keyflow.sources.feed import subscribe_topic
from keyflow.streaming.sinks import run_until_idle


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="keyflow")
    sub = parser.add_subparsers(dest="job", required=True)

    bloom = sub.add_parser("bloom-filter", help="tag streamed messages by the Bloom filter of an allow-list or of given keys")
    bloom.add_argument("--list-id", type=int)
    bloom.add_argument("--allow-lists")
    bloom.add_argument("--key", action="append", dest="keys", help="an allowed key; repeat it, in place of an allow-list")
    for name in ("--source", "--sink", "--checkpoint"):
        bloom.add_argument(name, required=True)

    watch = sub.add_parser("watch", help="tag streamed messages and print the first ten verdicts of every micro-batch")
    watch.add_argument("--list-id", type=int, required=True)
    for name in ("--allow-lists", "--source", "--printed", "--checkpoint"):
        watch.add_argument(name, required=True)

    listings = sub.add_parser("current-listings", help="keep each listing's newest neighbourhood and price")
    for name in ("--source", "--table", "--checkpoint"):
        listings.add_argument(name, required=True)

    daily = sub.add_parser("daily-prices", help="report the median price per day and neighbourhood")
    for name in ("--source", "--dictionary", "--report"):
        daily.add_argument(name, required=True)

    hitters = sub.add_parser("heavy-hitters", help="keep frequent-key summaries over the stream")
    for name in ("--source", "--checkpoint", "--snapshots"):
        hitters.add_argument(name, required=True)

    train = sub.add_parser("train", help="fit, evaluate and save the forest")
    for name in ("--lines", "--dictionary", "--model"):
        train.add_argument(name, required=True)
    train.add_argument("--report")

    for name, text in (("tune", "choose the forest's size by cross-validation"), ("promote", "retrain, and replace the model only by a better one")):
        chosen = sub.add_parser(name, help=text)
        for option in ("--lines", "--dictionary", "--model"):
            chosen.add_argument(option, required=True)

    predict = sub.add_parser("predict", help="stream-score messages with the saved forest")
    for name in ("--model", "--source", "--sink", "--checkpoint"):
        predict.add_argument(name, required=True)
    predict.add_argument("--allow-lists")
    predict.add_argument("--list-id", type=int)

    dictionary = sub.add_parser("dictionary", help="build the key dictionary as key,code lines")
    dictionary.add_argument("--lines", required=True)
    dictionary.add_argument("--output", required=True)

    dedupe = sub.add_parser("dedupe", help="append new messages of the feed to a deduplicated table")
    dedupe.add_argument("--source", required=True)
    dedupe.add_argument("--target", required=True)

    quarantine = sub.add_parser("quarantine", help="write unusable messages with their reason")
    for name in ("--source", "--dictionary", "--output"):
        quarantine.add_argument(name, required=True)

    for p in (bloom, watch, listings, hitters, predict):
        p.add_argument("--topic", help="read this Kafka topic; --source then names its bootstrap servers")
        p.add_argument("--kafka-option", action="append", default=[], metavar="NAME=VALUE", help="e.g. kafka.security.protocol=SSL")
        p.add_argument("--trigger", default="1 second")
        p.add_argument("--until-idle", action="store_true")
    return parser


def live_source(spark: SparkSession, args: argparse.Namespace) -> DataFrame | None:
    """The Kafka topic that the arguments name, or None to follow the files at ``--source``."""
    if not getattr(args, "topic", None):
        return None
    return subscribe_topic(spark, args.source, args.topic, extra=dict(o.split("=", 1) for o in args.kafka_option))


def main(argv: list[str] | None = None) -> int:
    parser = _parser()
    args = parser.parse_args(argv)
    if args.job == "bloom-filter" and bool(args.keys) == (args.list_id is not None and bool(args.allow_lists)):
        parser.error("give either --key or both --list-id and --allow-lists")
    spark = SparkSession.builder.appName(f"keyflow-{args.job}").getOrCreate()
    query = None
    live = live_source(spark, args)
    if args.job == "bloom-filter" and args.keys:
        query = jobs.key_list_filter_job(spark, args.keys, args.source, args.sink, args.checkpoint, args.trigger, source=live)
    elif args.job == "watch":
        query = jobs.watch_stream(
            spark, args.list_id, args.allow_lists, args.source, args.printed, args.checkpoint, args.trigger, source=live
        )
    elif args.job == "current-listings":
        query = listing_jobs.current_listings_job(spark, args.source, args.table, args.checkpoint, args.trigger, source=live)
    elif args.job == "daily-prices":
        print(listing_jobs.daily_price_job(spark, args.source, args.dictionary, args.report).count(), "rows in the report")
    elif args.job == "tune":
        model_jobs.forest_tuning_job(spark, args.lines, args.dictionary, args.model).show(truncate=False)
    elif args.job == "promote":
        model_jobs.model_promotion_job(spark, args.lines, args.dictionary, args.model).show(truncate=False)
    elif args.job == "bloom-filter":
        query = jobs.bloom_filter_job(
            spark, args.list_id, args.allow_lists, args.source, args.sink, args.checkpoint, args.trigger,
            source=live,
        )
    elif args.job == "heavy-hitters":
        query = jobs.heavy_hitter_job(spark, args.source, args.checkpoint, args.snapshots, args.trigger, source=live)
    elif args.job == "predict":
        query = jobs.prediction_job(
            spark, args.model, args.source, args.sink, args.checkpoint, args.trigger,
            allow_list_path=args.allow_lists, list_id=args.list_id, source=live,
        )
    elif args.job == "train":
        jobs.train_job(spark, args.lines, args.dictionary, args.model, args.report).show(truncate=False)
    elif args.job == "dictionary":
        print(jobs.dictionary_job(spark, args.lines, args.output).count(), "keys written")
    elif args.job == "dedupe":
        print(jobs.dedupe_feed_job(spark, args.source, args.target).count(), "messages in target")
    elif args.job == "quarantine":
        jobs.quarantine_job(spark, args.source, args.dictionary, args.output)
    if query is not None:
        if args.until_idle:
            run_until_idle(query)
        else:
            query.awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
