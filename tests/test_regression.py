"""Metrics, the split, feature metadata, the forest and versioned saving."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from keyflow.operators.regression import (
    assemble_features,
    forest_score,
    forest_train,
    regression_metrics,
    slot_is_nominal,
    train_test_split,
)
from keyflow.plans.jobs import load_model, save_model


def test_metrics_are_coefficient_of_determination(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 3.0), (3.0, 4.0), (4.0, 5.0)], "label DOUBLE, prediction DOUBLE")
    r = regression_metrics(df).collect()[0]
    assert (r["n"], r["mse"], r["rmse"]) == (4, 1.0, 1.0)
    assert r["r2"] == pytest.approx(0.2)


def test_metrics_constant_labels_give_null_r2(spark):
    df = spark.createDataFrame([(1.0, 2.0), (1.0, 3.0)], "label DOUBLE, prediction DOUBLE")
    r = regression_metrics(df).collect()[0]
    assert r["mse"] == 2.5 and r["rmse"] == pytest.approx(1.5811, abs=1e-4) and r["r2"] is None


def _rows(spark, n=400):
    # Made-up encoded listings: the label depends on the key alone.
    keys = ["Q1", "Q2", "Q3", "Q4"]
    labels = {"Q1": 40.0, "Q2": 90.0, "Q3": 150.0, "Q4": 210.0}
    rows = [(i, keys[i % 4], str(i // 2), 1000.0 + (i * 37) % 500, labels[keys[i % 4]]) for i in range(n)]
    return spark.createDataFrame(rows, "line_id BIGINT, neigh_key STRING, listing_id STRING, price DOUBLE, label DOUBLE"), keys


def test_split_is_deterministic_and_keeps_listings_together(spark):
    df, _ = _rows(spark)
    a = {r["line_id"]: r["is_train"] for r in train_test_split(df).collect()}
    b = {r["line_id"]: r["is_train"] for r in train_test_split(df.repartition(7).orderBy(F.rand(3))).collect()}
    assert a == b
    by_listing = {}
    for r in train_test_split(df).collect():
        by_listing.setdefault(r["listing_id"], set()).add(r["is_train"])
    assert all(len(v) == 1 for v in by_listing.values())
    share = sum(a.values()) / len(a)
    assert 0.65 < share < 0.95


def test_features_mark_key_slot_nominal(spark):
    df, keys = _rows(spark, 20)
    feats = assemble_features(df, keys)
    assert slot_is_nominal(feats) == len(keys)


def test_exact_fit_forest_and_versioned_save(spark, scratch):
    df, keys = _rows(spark)
    model = forest_train(df, keys, numTrees=1, bootstrap=False, featureSubsetStrategy="all", maxDepth=10)
    scored = forest_score(model, df).collect()
    assert all(r["prediction"] == pytest.approx(r["label"]) for r in scored)
    other = forest_train(df, keys, numTrees=1, maxDepth=1)
    save_model(spark, other, f"{scratch}/m")
    save_model(spark, model, f"{scratch}/m")
    reloaded = forest_score(load_model(spark, f"{scratch}/m"), df).collect()
    assert [r["prediction"] for r in reloaded] == [r["prediction"] for r in scored]


def test_unknown_keys_drop_out_of_scoring(spark):
    df, keys = _rows(spark, 40)
    model = forest_train(df, keys)
    extra = spark.createDataFrame([(999, "q1", "x", 1.0, 1.0)], df.schema)
    assert forest_score(model, df.unionByName(extra)).count() == 40


def test_trees_split_the_key_by_category_sets(spark):
    df, keys = _rows(spark)
    model = forest_train(df, keys)
    text = " ".join(t.toDebugString for t in model.stages[-1].trees)
    assert "feature 0 in {" in text or "feature 0 not in {" in text


def test_libsvm_round_trip_is_exact(spark, scratch):
    from keyflow.operators.libsvm import libsvm_lines, points_as_arrays, read_libsvm, write_libsvm

    # Made-up encoded rows for the test, with awkward doubles.
    rows = [(1, "Q1", 0, 285000.5, 82.2), (2, "Q2", 1, 1e9, 38.6), (3, "Q1", 0, 0.1 + 0.2, 248.8), (4, "Q2", 1, 0.0, 40.0)]
    df = spark.createDataFrame(rows, "line_id BIGINT, neigh_key STRING, code INT, price DOUBLE, label DOUBLE")
    for r in libsvm_lines(df).collect():
        label, c, p = r["line"].split(" ")
        source = rows[r["line_id"] - 1]
        assert (float(label), int(c.split(":")[1]), float(p.split(":")[1])) == (source[4], source[2], source[3])
    write_libsvm(df, f"{scratch}/points")
    back = read_libsvm(spark, f"{scratch}/points", ["Q1", "Q2"])
    assert slot_is_nominal(back) == 2
    got = sorted((r["label"], tuple(r["features"])) for r in points_as_arrays(back).collect())
    assert got == sorted((r[4], (float(r[2]), r[3])) for r in rows)
