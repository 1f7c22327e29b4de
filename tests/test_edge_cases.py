"""Line ends, column metadata, fixed lookups and folder checks."""

import os

import pytest

from keyflow.operators import records, regression
from keyflow.operators.dictionary import dictionary_extend
from keyflow.plans import cli, encoding, jobs
from keyflow.plans.workspace import written
from keyflow.sources.lines import scan_text_lines
from keyflow.streaming.sinks import run_until_idle


def test_one_carriage_return_is_cut(spark, scratch):
    with open(f"{scratch}/lines.csv", "wb") as f:
        f.write(b"a\r\r\nb\r\nc\n")
    assert sorted(r.line for r in scan_text_lines(spark, f"{scratch}/lines.csv").collect()) == ["a\r", "b", "c"]


def test_new_keys_end_with_a_digit(spark):
    known = spark.createDataFrame([("Q1", 0)], "neigh_key string, code int")
    seen = spark.createDataFrame([("Q7\r",), ("Q7\n",), ("Q8",)], "neigh_key string")
    assert {r.neigh_key for r in dictionary_extend(known, seen).collect()} == {"Q1", "Q8"}


def test_features_stay_marked_as_categories(spark, smoke_folder):
    assert regression.slot_is_nominal(encoding.assemble_features(spark, smoke_folder)) == 300


def test_a_written_lookup_outlives_its_source(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/t")
    kept = written(spark.read.parquet(f"{scratch}/t"), "lookup")
    spark.range(9).write.mode("append").parquet(f"{scratch}/t")
    assert kept.count() == 3


def test_duplicates_are_well_formed_lines_only(spark):
    good = "Q1,5,x,2,100,50.5"
    lines = spark.createDataFrame([(i, "f", t) for i, t in enumerate(["", "", "Q1,5", "Q1,5", good, good])], "line_id long, source_file string, line string")
    assert [r.line for r in records.duplicate_lines(lines).collect()] == [good]


def test_snapshots_of_another_query_are_refused(spark, smoke_folder, scratch):
    source = f"{smoke_folder}/listing_feed*.parquet"
    run_until_idle(jobs.heavy_hitter_job(spark, source, f"{scratch}/chk", f"{scratch}/snap"))
    with pytest.raises(ValueError, match="another query"):
        jobs.heavy_hitter_job(spark, source, f"{scratch}/fresh", f"{scratch}/snap")
    run_until_idle(jobs.heavy_hitter_job(spark, source, f"{scratch}/chk", f"{scratch}/snap"))


def test_many_files_share_a_micro_batch(spark, smoke_folder, scratch):
    spark.read.parquet(f"{smoke_folder}/listing_feed.parquet").repartition(20).write.parquet(f"{scratch}/feed")
    run_until_idle(jobs.heavy_hitter_job(spark, f"{scratch}/feed", f"{scratch}/chk", f"{scratch}/snap"))
    assert len([n for n in os.listdir(f"{scratch}/chk/commits") if n.isdigit()]) < 20


def test_command_line_reads_a_live_topic(spark, monkeypatch):
    asked = {}
    monkeypatch.setattr(cli, "subscribe_topic", lambda spark, servers, topic, extra: asked.update(extra, servers=servers, topic=topic))
    args = cli._parser().parse_args(
        ["heavy-hitters", "--source", "host:9092", "--checkpoint", "c", "--snapshots", "s", "--topic", "listings",
         "--kafka-option", "kafka.security.protocol=SSL"]
    )
    cli.live_source(spark, args)
    assert asked == {"servers": "host:9092", "topic": "listings", "kafka.security.protocol": "SSL"}
