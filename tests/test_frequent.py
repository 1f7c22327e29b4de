"""The counter rule, its run-length form, shard summaries and the merge."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.operators.frequent import exact_key_counts, heavy_hitters, merge_summaries, shard_summaries, top_keys, update_counters


def naive(keys, k=5):
    """The rule one message at a time, as stated."""
    counters: dict[str, int] = {}
    for x in keys:
        counters[x] = counters.get(x, 0) + 1
        if len(counters) > k:
            counters = {a: c - 1 for a, c in counters.items() if c - 1 > 0}
    return counters


RULE_CASES = [
    ("a b c d e", {"a": 1, "b": 1, "c": 1, "d": 1, "e": 1}),
    ("a b c d e f", {}),
    ("a a a b b c d e f", {"a": 2, "b": 1}),
    ("a a a b b c d e f a g", {"a": 3, "b": 1, "g": 1}),
    ("a b c d e f g", {"g": 1}),
    ("g a b c d e f", {"f": 1}),
]


def test_rule_cases():
    for text, expected in RULE_CASES:
        counters: dict[str, int] = {}
        update_counters(counters, np.array(text.split(), dtype=object), 5)
        assert counters == expected, text
        assert naive(text.split()) == expected


def test_restart_gives_same_counts():
    counters: dict[str, int] = {}
    update_counters(counters, np.array("a a a b b c d e f".split(), dtype=object), 5)
    update_counters(counters, np.array("a g".split(), dtype=object), 5)
    assert counters == {"a": 3, "b": 1, "g": 1}


@settings(max_examples=200, deadline=None)
@given(st.lists(st.sampled_from("abcdefghij"), max_size=80), st.integers(1, 6))
def test_run_length_form_equals_single_steps(keys, k):
    counters: dict[str, int] = {}
    if keys:
        update_counters(counters, np.array(keys, dtype=object), k)
    assert counters == naive(keys, k)


def _rows(keys_per_shard):
    # Made-up messages for the test: (partition, offset, key).
    rows = []
    for shard, keys in keys_per_shard.items():
        for i, key in enumerate(keys):
            rows.append(("t", shard, 1000 * shard + i, key))
    return rows


def test_shard_summaries_in_offset_order(spark):
    rows = _rows({0: "a a a b b c d e f a g".split(), 1: "g a b c d e f".split()})
    df = spark.createDataFrame(rows[::-1], "topic STRING, msg_partition INT, msg_offset BIGINT, neigh_key STRING")
    got = {r["shard"]: (r["n_events"], dict(zip(r["keys"], r["counts"]))) for r in shard_summaries(df).collect()}
    assert got == {0: (11, {"a": 3, "b": 1, "g": 1}), 1: (7, {"f": 1})}


@settings(max_examples=15, deadline=None)
@given(
    st.dictionaries(st.integers(0, 4), st.lists(st.sampled_from(["x"] * 6 + list("abcdefg")), min_size=1, max_size=60), min_size=1, max_size=4)
)
def test_merged_bounds_hold(spark, keys_per_shard):
    rows = _rows(keys_per_shard)
    df = spark.createDataFrame(rows, "topic STRING, msg_partition INT, msg_offset BIGINT, neigh_key STRING")
    merged = {r["neigh_key"]: (r["min_count"], r["max_count"]) for r in heavy_hitters(df).collect()}
    true = Counter(r[3] for r in rows)
    n = len(rows)
    s = sum(lo for lo, _ in merged.values())
    assert len(merged) <= 5
    for key, (lo, hi) in merged.items():
        assert lo <= true[key] <= hi
        assert hi - lo <= (n - s) // 6
    for key, c in true.items():
        if c > n / 6:
            assert key in merged


def test_merge_subtracts_sixth_largest(spark):
    # Made-up shard summaries for the test.
    df = spark.createDataFrame(
        [(0, 20, ["a", "b", "c"], [6, 4, 2]), (1, 15, ["a", "d", "e", "f"], [3, 3, 2, 1]), (2, 3, [], [])],
        "shard INT, n_events BIGINT, keys ARRAY<STRING>, counts ARRAY<BIGINT>",
    )
    got = {r["neigh_key"]: (r["min_count"], r["max_count"]) for r in merge_summaries(df).collect()}
    # sums: a 9, b 4, d 3, c 2, e 2, f 1 -> sixth largest 1; S = 8+3+2+1+1 = 15; slack = (38-15)//6 = 3
    assert got == {"a": (8, 11), "b": (3, 6), "d": (2, 5), "c": (1, 4), "e": (1, 4)}


def test_exact_counts_and_top_keys(spark):
    # Made-up deliveries for the test; offset 2 is delivered twice.
    rows = [("t", 0, 1, "b"), ("t", 0, 2, "a"), ("t", 0, 2, "a"), ("t", 1, 2, "a"), ("t", 0, 3, "c"), ("t", 0, 4, "b")]
    df = spark.createDataFrame(rows, "topic STRING, msg_partition INT, msg_offset BIGINT, neigh_key STRING")
    counts = exact_key_counts(df)
    assert {r[0]: (r[1], r[2]) for r in counts.collect()} == {"a": (3, 2), "b": (2, 2), "c": (1, 1)}
    assert [tuple(r) for r in top_keys(counts, 2).collect()] == [(1, "a", 2), (2, "b", 2)]


@settings(max_examples=10, deadline=None)
@given(st.lists(st.sampled_from(["x"] * 8 + list("abcdefg")), min_size=1, max_size=120), st.integers(3, 40))
def test_offset_split_summaries_keep_the_bounds(spark, keys, span):
    rows = _rows({0: keys})
    df = spark.createDataFrame(rows, "topic STRING, msg_partition INT, msg_offset BIGINT, neigh_key STRING")
    merged = {r["neigh_key"]: (r["min_count"], r["max_count"]) for r in heavy_hitters(df, split_offsets=span).collect()}
    true = Counter(keys)
    n = len(keys)
    for key, (lo, hi) in merged.items():
        assert lo <= true[key] <= hi
    for key, c in true.items():
        if c > n / 6:
            assert key in merged


def test_one_large_partition_is_sorted_by_several_tasks(spark):
    from keyflow.operators.frequent import apply_runs, offset_ranges

    rng = random.Random(8)
    keys = [rng.choice("aaaabbbccdefgh") for _ in range(5000)]
    rows = [(0, i, key) for i, key in enumerate(keys)]
    rng.shuffle(rows)
    ranges = offset_ranges(spark.createDataFrame(rows, "shard long, seq long, key string"), 8, offsets=250)
    packed = ranges.withColumn("task", F.spark_partition_id()).orderBy("range").collect()
    assert len(packed) == 20 and len({r.task for r in packed}) > 4
    assert [r.names[c] for r in packed for c, n in zip(r.codes, r.lengths) for _ in range(n)] == keys
    whole, parts = {}, {}
    update_counters(whole, np.array(keys, dtype=object), 5)
    for r in packed:
        apply_runs(parts, r.names, np.array(r.codes), np.array(r.lengths), 5)
    assert whole == parts
