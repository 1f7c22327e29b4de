"""Queries without an exact SQL statement, checked against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter, defaultdict


from keyflow.plans import frequency, membership, modeling, tables
from keyflow.operators import records
from tests.test_functions import java_hash


def _bucket(h: int) -> int:
    return abs(h) % 60


def _md5_layer(salt: str, key: str) -> int:
    v = int(hashlib.md5(f"{salt}:{key}".encode("utf-8")).hexdigest()[:8], 16)
    return v - (1 << 32) if v >= (1 << 31) else v


def test_layered_bloom_equals_python(spark, odd_folder):
    layers = [java_hash] + [lambda k, i=i: _md5_layer(f"layer{i}", k) for i in (1, 2)]
    members = [r["neigh_key"] for r in tables.watch_lists(spark, odd_folder).where("list_id = 3").collect()]
    bits = [{_bucket(fn(k)) for k in members} for fn in layers]
    got = membership.layered_bloom(spark, odd_folder).collect()
    assert got
    for r in got:
        passed = sum(_bucket(fn(r["neigh_key"])) in b for fn, b in zip(layers, bits))
        assert r["layers_passed"] == passed
        assert r["verdict"] == ("PASS" if passed == 3 else "BLOCKED")
    assert {r["verdict"] for r in got if r["neigh_key"] in members} <= {"PASS"}


def test_watermarked_windows_are_the_closed_exact_windows(spark, smoke_folder):
    keyed = records.parse_event_keys(tables.feed(spark, smoke_folder)).select("msg_ts", "neigh_key").collect()
    horizon = max(r["msg_ts"] for r in keyed).timestamp() - 600
    counts: dict = defaultdict(Counter)
    for r in keyed:
        start = int(r["msg_ts"].timestamp() // 60) * 60
        counts[start][r["neigh_key"]] += 1
    expected = set()
    for start, per_key in counts.items():
        if start + 60 > horizon:
            continue
        total = sum(per_key.values())
        for key, c in per_key.items():
            if c > 0.2 * total:
                expected.add((start, key, c, total))
    got = {
        (int(r["window_start"].timestamp()), r["neigh_key"], r["n_events"], r["window_events"])
        for r in frequency.heavy_hitters_per_minute_watermarked(spark, smoke_folder).collect()
    }
    assert got == expected


def test_passing_scoring_is_the_passing_part_of_scoring(spark, smoke_folder):
    cols = ["topic", "msg_partition", "msg_offset"]
    passing = {tuple(r) for r in modeling.passing_scoring_stream(spark, smoke_folder).select(*cols).collect()}
    tagged = membership.bloom_tag(spark, smoke_folder, list_id=2).where("verdict = 'PASS'")
    scored = modeling.forest_score_table(spark, smoke_folder).select(*cols)
    expected = {tuple(r) for r in scored.join(tagged.select(*cols), cols, "left_semi").collect()}
    assert passing == expected and passing
