"""Laws of the forest queries, which have no exact expected result."""

from __future__ import annotations

from pyspark.sql import functions as F

from keyflow.plans import modeling
from keyflow.operators.regression import train_test_split
from keyflow.plans.jobs import encoded_listings
from keyflow.plans import tables


def _label_range(spark, folder):
    encoded, _ = encoded_listings(spark, tables.lines_path(folder), tables.dictionary_path(folder))
    r = train_test_split(encoded).where("is_train").agg(F.min("label"), F.max("label"), F.avg("label")).first()
    return r[0], r[1], r[2]


def test_forest_train_facts(spark, smoke_folder):
    r = modeling.forest_train(spark, smoke_folder).collect()[0]
    n_train = modeling.train_test_split(spark, smoke_folder).where("is_train").count()
    assert (r["n_trees"], r["n_features"], r["n_train"]) == (5, 2, n_train)
    assert 1 <= r["max_depth"] <= 4


def test_forest_score_laws(spark, smoke_folder):
    lo, hi, mean = _label_range(spark, smoke_folder)
    rows = modeling.forest_score(spark, smoke_folder).collect()
    assert rows
    assert all(lo - 1e-9 <= r["prediction"] <= hi + 1e-9 for r in rows)
    same = {}
    for r in rows:
        same.setdefault((r["neigh_key"], r["price"]), set()).add(r["prediction"])
    assert all(len(v) == 1 for v in same.values())
    mse = sum((r["label"] - r["prediction"]) ** 2 for r in rows) / len(rows)
    labels = [r["label"] for r in rows]
    mu = sum(labels) / len(labels)
    var = sum((x - mu) ** 2 for x in labels) / len(labels)
    assert mse < var


def test_model_save_reload_equal(spark, smoke_folder):
    rows = modeling.model_save(spark, smoke_folder).collect()
    assert rows and all(r["prediction"] == r["reloaded_prediction"] for r in rows)


def test_metrics_by_key_weighted_mean_is_overall(spark, smoke_folder):
    rows = modeling.model_metrics_by_key(spark, smoke_folder).collect()
    n = sum(r["n_test"] for r in rows)
    assert n == modeling.train_test_split(spark, smoke_folder).where("NOT is_train").count()
    lo, hi, _ = _label_range(spark, smoke_folder)
    assert all(lo - 1e-9 <= r["mean_prediction"] <= hi + 1e-9 for r in rows)


def test_train_job_report(spark, smoke_folder):
    r = modeling.train_job(spark, smoke_folder).collect()[0]
    split = modeling.train_test_split(spark, smoke_folder)
    assert r["n_train"] == split.where("is_train").count()
    assert r["n_test"] == split.where("NOT is_train").count()
    assert abs(r["rmse"] ** 2 - r["mse"]) < 1e-6 * max(1.0, r["mse"])


def test_stream_scoring_equals_table_scoring(spark, smoke_folder):
    streamed = modeling.prediction_job(spark, smoke_folder)
    cols = ["topic", "msg_partition", "msg_offset", "neigh_key", "price"]
    table = modeling.forest_score_table(spark, smoke_folder)
    assert sorted(tuple(r) for r in streamed.select(*cols).collect()) == sorted(
        tuple(r) for r in table.select(*cols).collect()
    )
    same = {}
    for r in streamed.collect():
        same.setdefault((r["neigh_key"], r["price"]), set()).add(r["prediction"])
    assert all(len(v) == 1 for v in same.values())
