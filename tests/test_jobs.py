"""Job behaviour: refusing to overwrite, idempotent re-runs, side tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyflow.operators import records
from keyflow.plans import jobs, tables
from keyflow.plans.versions import current_version
from keyflow.sources.dictionary_io import dictionary_load


def test_dictionary_job_refuses_existing_folder(spark, smoke_folder, scratch):
    out = f"{scratch}/dict"
    built = jobs.dictionary_job(spark, tables.lines_path(smoke_folder), out)
    loaded = dictionary_load(spark, out, require_dense=True)
    assert sorted(tuple(r) for r in loaded.collect()) == sorted(tuple(r) for r in built.collect())
    with pytest.raises(Exception):
        jobs.dictionary_job(spark, tables.lines_path(smoke_folder), out)
    assert dictionary_load(spark, out).count() == loaded.count()


def test_dedupe_job_rerun_adds_nothing(spark, smoke_folder, scratch):
    target = f"{scratch}/deduped"
    first = jobs.dedupe_feed_job(spark, tables.feed_path(smoke_folder), target).count()
    second = jobs.dedupe_feed_job(spark, tables.feed_path(smoke_folder), target).count()
    distinct = tables.feed(spark, smoke_folder).select("topic", "msg_partition", "msg_offset").distinct().count()
    assert first == second == distinct


def test_quarantine_and_usable_cover_the_feed(spark, smoke_folder, scratch):
    usable = jobs.quarantine_job(
        spark, tables.feed_path(smoke_folder), tables.dictionary_path(smoke_folder), f"{scratch}/q"
    )
    bad = spark.read.parquet(f"{scratch}/q")
    total = tables.feed(spark, smoke_folder).count()
    assert usable.count() + bad.count() == total
    assert {r[0] for r in bad.select("reason").distinct().collect()} <= set(records.QUARANTINE_REASONS)
    assert usable.columns == tables.feed(spark, smoke_folder).columns


def test_line_report_is_written_and_adds_up(spark, smoke_folder, scratch):
    report = jobs.write_line_report(
        spark, tables.lines_path(smoke_folder), tables.dictionary_path(smoke_folder), f"{scratch}/report"
    )
    for r in report.collect():
        assert r["n_lines"] == r["n_header"] + r["n_blank"] + r["n_malformed"] + r["n_unknown_key"] + r["n_good"]
    assert report.agg(F.sum("n_lines")).first()[0] == tables.listing_lines(spark, smoke_folder).count()


def test_dictionary_extension_commits_a_new_version(spark, smoke_folder, scratch):
    root = f"{scratch}/dictionaries"
    first = jobs.committed_dictionary(spark, root, tables.dictionary(spark, smoke_folder))
    extended = jobs.extend_dictionary_job(spark, root, tables.lines_path(smoke_folder))
    assert current_version(spark, root) != first
    again = jobs.extend_dictionary_job(spark, root, tables.lines_path(smoke_folder))
    assert again.where("is_new").count() == 0
    assert sorted((r[0], r[1]) for r in again.collect()) == sorted((r[0], r[1]) for r in extended.collect())


def test_dedupe_job_appends_only_new_messages(spark, odd_folder, scratch):
    feed = tables.feed(spark, odd_folder)
    spans = feed.groupBy("msg_partition").agg(((F.min("msg_offset") + F.max("msg_offset")) / 2).alias("mid"))
    first = feed.join(spans, "msg_partition").where("msg_offset <= mid").select(*feed.columns)
    first.write.parquet(f"{scratch}/first")
    target = f"{scratch}/deduped"
    jobs.dedupe_feed_job(spark, f"{scratch}/first", target)
    result = jobs.dedupe_feed_job(spark, tables.feed_path(odd_folder), target)
    ids = ["topic", "msg_partition", "msg_offset"]
    assert result.count() == result.select(*ids).distinct().count() == feed.select(*ids).distinct().count()
    assert sorted(map(tuple, result.collect()), key=str) == sorted(map(tuple, feed.distinct().collect()), key=str)


def test_command_line_runs_batch_and_stream_jobs(spark, smoke_folder, scratch):
    from keyflow.plans.cli import main

    assert main(["dictionary", "--lines", tables.lines_path(smoke_folder), "--output", f"{scratch}/d"]) == 0
    assert dictionary_load(spark, f"{scratch}/d").count() > 0
    assert main([
        "bloom-filter", "--list-id", "1", "--allow-lists", tables.watch_lists_path(smoke_folder),
        "--source", tables.feed_stream_path(smoke_folder), "--sink", f"{scratch}/sink",
        "--checkpoint", f"{scratch}/ck", "--until-idle",
    ]) == 0
    keyed = records.parse_event_keys(tables.feed(spark, smoke_folder)).count()
    assert spark.read.parquet(f"{scratch}/sink").count() == keyed
