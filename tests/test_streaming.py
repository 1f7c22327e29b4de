"""Streams equal batch results, restarts resume, and large inputs are split."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyflow.operators import feed_ops, frequent, membership, records
from keyflow.plans import jobs, tables
from keyflow.sources.lines import scan_text_lines, write_lines_as_files
from keyflow.sources.feed import read_feed_stream
from keyflow.streaming.frequent_state import latest_merged_summary
from keyflow.streaming.sinks import run_until_idle
from keyflow.streaming.snapshots import read_snapshots


def _stage_parts(spark, folder, root, n=4):
    """Write the feed as ``n`` files cut by offset within each partition."""
    fd = tables.feed(spark, folder)
    span = fd.groupBy("topic", "msg_partition").agg(F.min("msg_offset").alias("lo"), F.max("msg_offset").alias("hi"))
    cut = fd.join(span, ["topic", "msg_partition"]).withColumn(
        "part", F.least(F.lit(n - 1), F.floor((F.col("msg_offset") - F.col("lo")) * n / (F.col("hi") - F.col("lo") + 1)))
    )
    paths = []
    for i in range(n):
        p = f"{root}/src/p{i}"
        cut.where(F.col("part") == i).drop("lo", "hi", "part").coalesce(1).write.parquet(p)
        paths.append(p)
    return f"{root}/src/*/*.parquet"


def test_tagging_stream_with_restart_equals_batch(spark, smoke_folder, scratch):
    glob = _stage_parts(spark, smoke_folder, scratch)
    for _ in range(2):
        run_until_idle(
            jobs.bloom_filter_job(spark, 1, tables.watch_lists_path(smoke_folder), glob, f"{scratch}/sink", f"{scratch}/ck")
        )
    streamed = sorted(tuple(r) for r in spark.read.parquet(f"{scratch}/sink").collect())
    keyed = records.parse_event_keys(tables.feed(spark, smoke_folder))
    batch = membership.bloom_tag(keyed, membership.bloom_filters(tables.watch_lists(spark, smoke_folder)), 1)
    assert streamed == sorted(tuple(r) for r in batch.select(*jobs.TAG_COLUMNS).collect())


def test_summary_stream_over_several_batches_equals_batch(spark, smoke_folder, scratch):
    glob = _stage_parts(spark, smoke_folder, scratch)
    one_file_each = read_feed_stream(spark, glob, max_bytes_per_trigger=1)
    run_until_idle(jobs.heavy_hitter_job(spark, glob, f"{scratch}/ck", f"{scratch}/snap", source=one_file_each))
    streamed = sorted(tuple(r) for r in latest_merged_summary(spark, f"{scratch}/snap").collect())
    batch = frequent.heavy_hitters(records.parse_event_keys(tables.feed(spark, smoke_folder)))
    assert streamed == sorted(tuple(r) for r in batch.collect())
    batches = read_snapshots(spark, f"{scratch}/snap/merged").select("batch_id").distinct().count()
    assert batches >= 2


def test_late_messages_with_small_chunks(spark, smoke_folder):
    fd = tables.feed(spark, smoke_folder)
    whole = sorted(tuple(r) for r in feed_ops.late_messages(fd).collect())
    chunked = sorted(tuple(r) for r in feed_ops.late_messages(fd, chunk=64).collect())
    assert whole == chunked and whole


def test_scan_numbers_lines_across_splits(spark, smoke_folder, scratch):
    lines = tables.listing_lines(spark, smoke_folder)
    write_lines_as_files(lines, f"{scratch}/files")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2048")
    try:
        scanned = scan_text_lines(spark, f"{scratch}/files")
        assert scanned.rdd.getNumPartitions() >= 1
        got = sorted(tuple(r) for r in scanned.collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    rows = lines.collect()
    expected = []
    for name in {r["source_file"] for r in rows}:
        mine = sorted((r["line_id"], r["line"]) for r in rows if r["source_file"] == name)
        for i, (_, text) in enumerate(mine, start=1):
            expected.append((name, i, text[:-1] if text.endswith("\r") else text))
    assert got == sorted(expected)


def test_scan_keeps_file_names_as_text(spark, scratch):
    # Made-up lines for the test, in files whose names look like numbers.
    lines = spark.createDataFrame(
        [(1, "007", "a,b\r"), (2, "007", ""), (3, "1e3", "x"), (4, "007", "c")],
        "line_id BIGINT, source_file STRING, line STRING",
    )
    write_lines_as_files(lines, f"{scratch}/files")
    got = sorted(tuple(r) for r in scan_text_lines(spark, f"{scratch}/files").collect())
    assert got == [("007", 1, "a,b"), ("007", 2, ""), ("007", 3, "c"), ("1e3", 1, "x")]


def test_compacted_window_counts_equal_the_partials(spark, smoke_folder, scratch):
    from keyflow.streaming import windows

    glob = _stage_parts(spark, smoke_folder, scratch, n=2)
    counts, ck = f"{scratch}/counts", f"{scratch}/ck"

    def run():
        keyed = records.parse_event_keys(read_feed_stream(spark, glob, max_bytes_per_trigger=1))
        run_until_idle(windows.start_window_counts(keyed, "1 minute", counts, ck))

    def from_partials():
        parts = read_snapshots(spark, counts)
        summed = parts.groupBy("window_start", "window_end", "neigh_key").agg(F.sum("n_events").cast("bigint").alias("n_events"))
        return sorted(tuple(r) for r in windows.keys_above_window_share(summed).collect())

    run()
    before = sorted(tuple(r) for r in windows.window_report(spark, counts).collect())
    assert windows.compact_window_counts(spark, counts) == 1
    assert sorted(tuple(r) for r in windows.window_report(spark, counts).collect()) == before == from_partials()
    # A redelivered copy of the first part arrives after the compaction.
    spark.read.parquet(f"{scratch}/src/p0").write.parquet(f"{scratch}/src/p2")
    run()
    assert sorted(tuple(r) for r in windows.window_report(spark, counts).collect()) == from_partials()
