"""Bloom filters: bits, verdicts, exact membership and layers."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from keyflow.operators.membership import (
    allow_list_exact,
    bloom_build,
    bloom_filters,
    bloom_tag,
    layered_tag,
)

LIST_SCHEMA = "list_id INT, neigh_key STRING"
ROW_SCHEMA = "topic STRING, msg_partition INT, msg_offset BIGINT, neigh_key STRING"


def test_three_key_filter_bits(spark):
    # The built-in three-key allow-list: buckets 21, 22 and 3.
    lists = spark.createDataFrame([(1, "Q3297056"), (1, "Q3389521"), (1, "Q3753110"), (1, "Q3753110")], LIST_SCHEMA)
    row = bloom_build(lists).collect()[0]
    assert (row["list_id"], row["n_keys"], row["bits"]) == (1, 3, 6291464)


def test_lists_do_not_accumulate(spark):
    lists = spark.createDataFrame([(1, "Aa"), (2, "é")], LIST_SCHEMA)
    got = {r["list_id"]: r["bits"] for r in bloom_build(lists).collect()}
    assert got == {1: 1 << 12, 2: 1 << 53}


def test_verdicts_and_false_positive(spark):
    lists = spark.createDataFrame([(1, "Aa")], LIST_SCHEMA)
    rows = spark.createDataFrame([("t", 0, 1, "Aa"), ("t", 0, 2, "BB"), ("t", 0, 3, "aa"), ("t", 0, 4, "")], ROW_SCHEMA)
    tagged = {r["neigh_key"]: r["verdict"] for r in bloom_tag(rows, bloom_filters(lists), 1).collect()}
    assert tagged == {"Aa": "PASS", "BB": "PASS", "aa": "BLOCKED", "": "BLOCKED"}
    exact = [r["neigh_key"] for r in allow_list_exact(rows, bloom_filters(lists), lists, 1).collect()]
    assert exact == ["Aa"]


def test_wide_filter_uses_several_words(spark):
    keys = [f"Q{i}" for i in range(40)]
    lists = spark.createDataFrame([(7, k) for k in keys], LIST_SCHEMA)
    rows = spark.createDataFrame([("t", 0, i, k) for i, k in enumerate(keys)], ROW_SCHEMA)
    filters = bloom_filters(lists, num_bits=1000)
    assert filters.select("word").distinct().count() > 1
    verdicts = {r["verdict"] for r in bloom_tag(rows, filters, 7, num_bits=1000).collect()}
    assert verdicts == {"PASS"}


@settings(max_examples=10, deadline=None)
@given(st.lists(st.text(min_size=0, max_size=8), min_size=1, max_size=15, unique=True))
def test_no_false_negatives(spark, members):
    lists = spark.createDataFrame([(1, k) for k in members], LIST_SCHEMA)
    rows = spark.createDataFrame([("t", 0, i, k) for i, k in enumerate(members)], ROW_SCHEMA)
    verdicts = [r["verdict"] for r in bloom_tag(rows, bloom_filters(lists), 1).collect()]
    assert set(verdicts) == {"PASS"}
    layered = [r["verdict"] for r in layered_tag(rows, lists, 1, layers=3).collect()]
    assert set(layered) == {"PASS"}


def test_layers_remove_most_false_positives(spark):
    members = [f"Q{i}" for i in range(3)]
    others = [f"Z{i}" for i in range(400)]
    lists = spark.createDataFrame([(1, k) for k in members], LIST_SCHEMA)
    rows = spark.createDataFrame([("t", 0, i, k) for i, k in enumerate(others)], ROW_SCHEMA)
    one = sum(r["verdict"] == "PASS" for r in bloom_tag(rows, bloom_filters(lists), 1).collect())
    three = sum(r["verdict"] == "PASS" for r in layered_tag(rows, lists, 1, layers=3).collect())
    assert three < one
