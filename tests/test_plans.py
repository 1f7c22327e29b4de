"""Physical plans: pruning, broadcast lookups and where the key hash runs."""

from __future__ import annotations

import re

from keyflow.plans import encoding, feed, frequency, membership


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def read_schemas(df) -> list[str]:
    return re.findall(r"ReadSchema: (struct<[^>]*>)", plan_of(df))


def test_per_key_reports_hash_keys_not_messages(spark, smoke_folder):
    for df in (
        membership.bloom_verdict_counts(spark, smoke_folder),
        membership.bloom_false_positives(spark, smoke_folder),
        membership.bloom_fill_report(spark, smoke_folder),
    ):
        plan = plan_of(df)
        assert "java_hashes(CASE WHEN" not in plan, plan


def test_tagging_reads_only_needed_columns_and_broadcasts_the_filter(spark, smoke_folder):
    df = membership.bloom_tag(spark, smoke_folder)
    schemas = read_schemas(df)
    assert "struct<topic:string,msg_partition:int,msg_offset:bigint,msg_value:string>" in schemas
    assert all("msg_key" not in s and "msg_ts" not in s for s in schemas)
    plan = plan_of(df)
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


def test_late_messages_never_reads_payloads(spark, smoke_folder):
    schemas = read_schemas(feed.late_messages(spark, smoke_folder))
    assert schemas and all("msg_value" not in s for s in schemas)


def test_dictionary_lookup_is_a_broadcast_join(spark, smoke_folder):
    plan = plan_of(encoding.dictionary_encode(spark, smoke_folder))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_frequent_keys_shuffle_three_columns(spark, smoke_folder):
    schemas = read_schemas(frequency.heavy_hitters(spark, smoke_folder))
    assert schemas == ["struct<msg_partition:int,msg_offset:bigint,msg_value:string>"]


def test_line_report_and_coverage_use_broadcast_lookups(spark, smoke_folder):
    from keyflow.operators import records as record_ops
    from keyflow.plans import tables

    report = record_ops.validate_listing_lines(tables.listing_lines(spark, smoke_folder), tables.dictionary(spark, smoke_folder))
    coverage = encoding.dictionary_coverage(spark, smoke_folder)
    plan = plan_of(report)
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan, plan
    assert "partial_" in plan, plan
    # Coverage joins the two sides only after each is one row per key; the
    # dictionary lookups on each side are broadcast anti-joins.
    plan = plan_of(coverage)
    assert plan.count("LeftAnti, BuildRight") == 2, plan
    assert plan.count("partial_count") == 2, plan


def test_line_numbers_do_not_shuffle_the_text(spark, scratch):
    from keyflow.sources.lines import scan_text_lines

    spark.range(1000).selectExpr("cast(id as string) value").coalesce(1).write.text(f"{scratch}/lines")
    df = scan_text_lines(spark, f"{scratch}/lines")
    assert [int(r.line) + 1 for r in df.collect()] == [r.line_no for r in df.collect()]
    exchanged = [line for line in plan_of(df).splitlines() if "Exchange hashpartitioning" in line]
    assert exchanged and "SortMergeJoin" not in plan_of(df)
    kept = df.where("line_no > 990 and line like '%5'").collect()
    assert [(r.line_no, r.line) for r in kept] == [(996, "995")]


def test_deduplicated_feed_is_stored_by_offset_range(spark, smoke_folder, scratch, monkeypatch):
    from pathlib import Path

    from keyflow.operators import feed_ops
    from keyflow.plans import jobs, tables

    monkeypatch.setattr(feed_ops, "OFFSET_CHUNK", 300)
    jobs.dedupe_feed_job(spark, tables.feed_path(smoke_folder), f"{scratch}/deduped")
    folders = {p.parent for p in Path(scratch).rglob("*.parquet")}
    ranges = feed_ops.with_offset_range(tables.feed(spark, smoke_folder)).select("topic", "msg_partition", "offset_range").distinct().count()
    assert len(folders) == len(list(Path(scratch).rglob("*.parquet"))) == ranges > 4
