"""Dictionary numbering, lookups, extension and the key,code text format."""

from __future__ import annotations

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.utils import CapturedException

from keyflow.operators.dictionary import dictionary_encode, dictionary_extend, number_keys
from keyflow.sources.dictionary_io import DictionaryError, dictionary_load, dictionary_save


def test_numbering_is_dense_in_byte_order(spark):
    keys = ["Q2", "Q10", "q1", " Q1", "Q1", "é", ""]
    df = spark.createDataFrame([(k,) for k in keys], "neigh_key STRING")
    got = {r[0]: r[1] for r in number_keys(df).collect()}
    ordered = sorted(keys, key=lambda s: s.encode("utf-8"))
    assert got == {k: i for i, k in enumerate(ordered)}


def test_partitioned_numbering_equals_single_task(spark):
    df = spark.range(5000).selectExpr("concat('Q', cast(id * 7919 % 100003 as string)) AS neigh_key").distinct()
    small = {r[0]: r[1] for r in number_keys(df).collect()}
    large = {r[0]: r[1] for r in number_keys(df, partitions=7).collect()}
    assert small == large
    assert sorted(large.values()) == list(range(len(large)))


def _listings(spark, keys):
    # Made-up training rows for the test.
    return spark.createDataFrame(
        [(i, k, str(i), 1.0, 2.0) for i, k in enumerate(keys)],
        "line_id BIGINT, neigh_key STRING, listing_id STRING, price DOUBLE, label DOUBLE",
    )


def test_encode_policies(spark):
    dictionary = spark.createDataFrame([("Q1", 0), ("Q2", 1)], "neigh_key STRING, code INT")
    rows = _listings(spark, ["Q1", "Q2", "q1", "Q1"])
    skipped = dictionary_encode(rows, dictionary, on_unknown="skip")
    assert sorted((r["line_id"], r["code"]) for r in skipped.collect()) == [(0, 0), (1, 1), (3, 0)]
    with pytest.raises((PySparkException, CapturedException, Exception), match="key not in dictionary"):
        dictionary_encode(rows, dictionary).collect()


def test_extend_keeps_codes_and_is_idempotent(spark):
    dictionary = spark.createDataFrame([("Q5", 0), ("Q1", 1)], "neigh_key STRING, code INT")
    rows = _listings(spark, ["Q1", "Q9", "Q10", "q7", "Q3x", "Q9"])
    extended = dictionary_extend(dictionary, rows)
    got = {r[0]: (r[1], r[2]) for r in extended.collect()}
    assert got == {"Q5": (0, False), "Q1": (1, False), "Q10": (2, True), "Q9": (3, True)}
    again = dictionary_extend(extended.select("neigh_key", "code"), rows)
    assert {r[0]: r[1] for r in again.collect()} == {k: v[0] for k, v in got.items()}
    assert not any(r[2] for r in again.collect())


def _write_lines(spark, path, lines):
    spark.createDataFrame([(x,) for x in lines], "value STRING").coalesce(1).write.text(path)


def test_save_load_round_trip_and_refusals(spark, scratch):
    dictionary = spark.createDataFrame([("Q1", 1), ("Q2", 0)], "neigh_key STRING, code INT")
    dictionary_save(dictionary, f"{scratch}/d")
    assert sorted(tuple(r) for r in dictionary_load(spark, f"{scratch}/d").collect()) == [("Q1", 1), ("Q2", 0)]
    with pytest.raises(Exception):
        dictionary_save(dictionary, f"{scratch}/d")
    assert dictionary_load(spark, f"{scratch}/d").count() == 2


@pytest.mark.parametrize(
    "lines,dense",
    [
        (["Q1,0", "Q2"], False),
        (["Q1,0", "Q2,x"], False),
        (["Q1,0", "Q1,1"], False),
        (["Q1,0", "Q2,1,2"], False),
        (["Q1,0", "Q2,5"], True),
    ],
)
def test_load_rejects_bad_dictionaries(spark, scratch, lines, dense):
    _write_lines(spark, f"{scratch}/bad", lines)
    with pytest.raises(DictionaryError):
        dictionary_load(spark, f"{scratch}/bad", require_dense=dense)
