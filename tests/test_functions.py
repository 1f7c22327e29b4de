"""Hashing, field splitting and number parsing on small literal cases."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from keyflow.functions.hashing import bloom_bucket, java_string_hash
from keyflow.functions.text import parse_decimal
from keyflow.operators.records import event_key, event_price, listing_fields


def java_hash(s: str) -> int:
    """String.hashCode over UTF-16 code units, in plain Python."""
    data = s.encode("utf-16-be")
    h = 0
    for i in range(0, len(data), 2):
        h = (31 * h + int.from_bytes(data[i : i + 2], "big")) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


HASH_CASES = [
    ("Q3297056", -1062451581, 21),
    ("Q3389521", -1034681662, 22),
    ("Q3753110", -923118243, 3),
    ("Q3596095", -976593796, 16),
    ("Q17154", -1929066247, 7),
    ("", 0, 0),
    ("Aa", 2112, 12),
    ("BB", 2112, 12),
    ("é", 233, 53),
    ("\U0001F600", 1772899, 19),
    ("polygenelubricants", -2147483648, 8),
]


def test_hash_and_bucket_cases(spark):
    df = spark.createDataFrame([(k,) for k, _, _ in HASH_CASES], "k STRING")
    got = {
        r["k"]: (r["h"], r["b"])
        for r in df.select("k", java_string_hash(F.col("k")).alias("h"), bloom_bucket(F.col("k")).alias("b")).collect()
    }
    for key, h, b in HASH_CASES:
        assert got[key] == (h, b), key


@settings(max_examples=25, deadline=None)
@given(st.lists(st.text(max_size=12), min_size=1, max_size=20))
def test_hash_matches_utf16_fold(spark, keys):
    df = spark.createDataFrame([(k,) for k in keys], "k STRING")
    got = [r[0] for r in df.select(java_string_hash(F.col("k"))).collect()]
    assert got == [java_hash(k) for k in keys]


def _eval(spark, expr_fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    return [r[0] for r in df.select(expr_fn(F.col("v"))).collect()]


def test_event_keys(spark):
    cases = {
        "t,Q1,2.5": "Q1",
        "t,Q1,2.5,x": "Q1",
        "t,Q1": "Q1",
        "t,,2.5": "",
        "t, Q1 ,2": " Q1 ",
        't,"Q,1",2.5': '"Q',
        "t,": None,
        ",": None,
        "": None,
        None: None,
    }
    assert _eval(spark, event_key, list(cases)) == list(cases.values())


def test_event_prices(spark):
    cases = {
        "t,Q1,2.5": 2.5,
        "t,Q1,2.5,x": 2.5,
        "t,Q1,2.5,": 2.5,
        "t,Q1, 7 ": 7.0,
        "t,Q1,2.85E+05": 285000.0,
        "t,Q1": None,
        "t,Q1,n/a": None,
        "t,Q1,1.2.3": None,
        't,"Q,1",2.5': None,
        "t,Q1,": None,
        "t,Q1,-1": -1.0,
        "t,Q1,1e9": 1e9,
    }
    assert _eval(spark, event_price, list(cases)) == list(cases.values())


def test_parse_decimal(spark):
    cases = {"285000.5": 285000.5, ".5": 0.5, "+3": 3.0, "\r82.2\r": 82.2, "NaN": None, "1,0": None, "": None}
    assert _eval(spark, parse_decimal, list(cases)) == list(cases.values())


def test_listing_fields(spark):
    lines = [
        "Q1,7,Old Mill,2,285000,82.2",
        "Q1,7,Old Mill,2,285000,82.2,",
        "Q1,7,Old Mill,2,285000,82.2\r",
        "Q1,7,Old Mill,2",
        "Q1,7,Old Mill,2,n/d,82.2",
        "Q1,,Old Mill,2,285000,82.2",
    ]
    df = spark.createDataFrame([(x,) for x in lines], "line STRING")
    f = listing_fields(F.col("line"))
    rows = df.select(*[c.alias(n) for n, c in f.items()]).collect()
    assert [r["ok"] for r in rows] == [True, True, True, False, False, True]
    assert (rows[0]["neigh_key"], rows[0]["listing_id"], rows[0]["price"], rows[0]["label"]) == ("Q1", "7", 285000.0, 82.2)
    assert rows[2]["label"] == 82.2
    assert rows[5]["listing_id"] == ""


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.none(), st.text(max_size=30)), min_size=1, max_size=40))
def test_batched_hash_equals_sql_hash(spark, keys):
    from keyflow.functions.hashing import java_string_hash_batched

    df = spark.createDataFrame([(k,) for k in keys], "k STRING")
    rows = df.select(java_string_hash(F.col("k")).alias("a"), java_string_hash_batched(F.col("k")).alias("b")).collect()
    assert [r["a"] for r in rows] == [r["b"] for r in rows]
    assert [r["b"] for r in rows] == [None if k is None else java_hash(k) for k in keys]


def test_cluster_settings_scale_with_input():
    from keyflow.plans.settings import cluster_settings

    small = cluster_settings(10 << 20, cores=8)
    large = cluster_settings(100 << 40, cores=8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 24
    assert int(large["spark.sql.shuffle.partitions"]) == (100 << 40) // (256 << 20)
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"
    stream = cluster_settings(100 << 40, cores=8000, streaming_state=True)
    assert int(stream["spark.sql.shuffle.partitions"]) == 24_000
    assert "RocksDB" in stream["spark.sql.streaming.stateStore.providerClass"]
    assert not any("stateStore" in name for name in large)


def java_split(line: str) -> list[str]:
    """Java's ``split(",")``: split at every comma, then drop trailing empty fields."""
    parts = line.split(",")
    if line and "," not in line:
        return parts
    while parts and parts[-1] == "":
        parts.pop()
    return parts if line else [""]


def python_decimal(text):
    import re

    if text is None:
        return None
    cleaned = re.sub(r"^[\x00-\x20\x7f]+|[\x00-\x20\x7f]+$", "", text)
    if re.fullmatch(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?", cleaned):
        return float(cleaned)
    return None


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet="Q1,. e-+\r\t9x\"é", max_size=24), min_size=1, max_size=40))
def test_event_parsing_equals_java_split(spark, lines):
    df = spark.createDataFrame([(x,) for x in lines], "v STRING")
    got = df.select(event_key(F.col("v")).alias("k"), event_price(F.col("v")).alias("p")).collect()
    for line, row in zip(lines, got):
        fields = java_split(line)
        key = fields[1] if len(fields) >= 2 else None
        price = python_decimal(fields[2]) if len(fields) >= 3 else None
        assert (row["k"], row["p"]) == (key, price), line
