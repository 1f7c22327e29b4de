"""Jobs that choose, replace and watch the model: their laws on the smoke tables."""

from __future__ import annotations

from collections import defaultdict
from math import isclose, sqrt

import pytest
from pyspark.sql import functions as F

from keyflow.operators import records, regression
from keyflow.plans import jobs, listing_jobs, membership, model_jobs, tables
from keyflow.plans.versions import current_version
from keyflow.streaming.sinks import run_until_idle
from tests.conftest import data_root


def model_versions(root):
    from pathlib import Path

    return [p.name for p in Path(root).iterdir() if p.name.startswith("v")], [p.name for p in (Path(root) / "commits").iterdir()]


@pytest.fixture(scope="module")
def trained(spark, smoke_folder, tmp_path_factory):
    """A trained model's path and its metrics."""
    root = str(tmp_path_factory.mktemp("model"))
    return root, jobs.train_job(spark, tables.lines_path(smoke_folder), tables.dictionary_path(smoke_folder), root).first()


def test_a_second_save_leaves_only_the_second_model(spark, trained, scratch):
    model = jobs.load_model(spark, trained[0])
    first = jobs.save_model(spark, model, scratch, 1)
    second = jobs.save_model(spark, model, scratch, 2)
    assert first != second == current_version(spark, scratch)
    name = second.rpartition("/")[2]
    assert model_versions(scratch) == ([name], [name])


def test_tuning_chooses_by_training_rows_only(spark, smoke_folder, scratch):
    paths = tables.lines_path(smoke_folder), tables.dictionary_path(smoke_folder)
    rows = model_jobs.forest_tuning_job(spark, *paths, scratch, trees=(2, 3), depths=(1, 3)).collect()
    assert [(r.n_trees, r.max_depth) for r in rows] == [(2, 1), (2, 3), (3, 1), (3, 3)]
    (chosen,) = [r for r in rows if r.chosen]
    assert chosen.cv_rmse == min(r.cv_rmse for r in rows) and [r.test_rmse is not None for r in rows] == [r.chosen for r in rows]
    assert regression.forest_of(jobs.load_model(spark, scratch)).getCacheNodeIds()
    saved = regression.forest_summary(jobs.load_model(spark, scratch), chosen.n_rows)
    assert saved["n_trees"] == chosen.n_trees and saved["max_depth"] <= chosen.max_depth

    encoded, labels = jobs.encoded_listings(spark, *paths)
    train = regression.train_test_split(encoded).where("is_train").withColumn("fold", regression.split_bucket(F.col("listing_id"), "fold", 3)).cache()
    assert all(r.n_rows == train.count() for r in rows)
    errors = 0.0
    for fold in range(3):
        model = regression.forest_train(train.where(F.col("fold") != fold), labels, numTrees=2, maxDepth=1)
        errors += sum((r.label - r.prediction) ** 2 for r in regression.forest_score(model, train.where(F.col("fold") == fold)).collect())
    assert isclose(rows[0].cv_rmse, sqrt(errors / train.count()), rel_tol=1e-6)


def test_forests_on_many_rows_are_fitted_one_after_the_other():
    found = [model_jobs.fits_at_once(rows, cores=12, most=4) for rows in (0, 1000, 3_000_000, 5_000_000, 12_000_000, 40_000_000)]
    assert found == [4, 4, 4, 2, 1, 1]


def test_only_a_better_model_replaces_the_one_in_service(spark, smoke_folder, scratch):
    paths = tables.lines_path(smoke_folder), tables.dictionary_path(smoke_folder)
    (only,) = model_jobs.model_promotion_job(spark, *paths, scratch).collect()
    assert (only.model, only.serves) == ("new", True)
    serving = current_version(spark, scratch)
    old, new = model_jobs.model_promotion_job(spark, *paths, scratch).collect()
    assert (old.model, old.serves, new.serves) == ("in_service", True, False)
    assert old.rmse == new.rmse and old.n_train == new.n_train == only.n_train and old.n_test == new.n_test
    assert current_version(spark, scratch) == serving
    encoded, labels = jobs.encoded_listings(spark, *paths)
    weak = regression.forest_train(encoded.limit(20), labels, numTrees=1, maxDepth=1)
    jobs.save_model(spark, weak, scratch, 20)
    old, new = model_jobs.model_promotion_job(spark, *paths, scratch).collect()
    assert (old.n_train, old.serves, new.serves) == (20, False, True) and new.rmse < old.rmse


def test_added_keys_are_trained_on_and_scored(spark, smoke_folder, scratch):
    known = tables.dictionary(spark, smoke_folder)
    # Leaving out the last codes makes their neighbourhoods new to the dictionary.
    known.where("code < 250").write.parquet(f"{scratch}/dictionary")
    feed, lines = tables.feed_path(smoke_folder), tables.lines_path(smoke_folder)
    report = model_jobs.new_keys_retrain_job(spark, lines, f"{scratch}/dictionary", feed, f"{scratch}/model", f"{scratch}/predictions").collect()
    predictions = spark.read.parquet(f"{scratch}/predictions")
    listings = records.parse_listings(tables.listing_lines(spark, smoke_folder))
    train = regression.train_test_split(listings).where("is_train")
    lowest, highest = train.agg(F.min("label"), F.max("label")).first()
    n_train = {r[0]: r[1] for r in train.groupBy("neigh_key").count().collect()}
    priced = records.parse_event_prices(tables.feed(spark, smoke_folder))
    n_messages = {r[0]: r[1] for r in priced.groupBy("neigh_key").count().collect()}
    assert len(report) > 10 and min(r.code for r in report) == 250
    for r in report:
        assert (r.n_train, r.n_messages) == (n_train.get(r.neigh_key, 0), n_messages.get(r.neigh_key, 0))
        assert r.mean_prediction is None if r.n_messages == 0 else lowest <= r.mean_prediction <= highest
    old = {r[0] for r in known.where("code < 250").collect()}
    assert {k for k in n_messages if k in old} <= {r[0] for r in predictions.select("neigh_key").distinct().collect()}


def test_monitor_equals_a_scored_table(spark, smoke_folder, trained, scratch):
    feed = tables.feed(spark, smoke_folder).repartition(3)
    feed.write.parquet(f"{scratch}/feed")
    stream = spark.readStream.schema(feed.schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch}/feed")
    query = model_jobs.prediction_monitor_job(
        spark, trained[0], tables.lines_path(smoke_folder), "", f"{scratch}/table", f"{scratch}/checkpoint", source=stream
    )
    run_until_idle(query)
    found = {r.day: r for r in model_jobs.read_prediction_monitor(spark, f"{scratch}/table").collect()}
    labels = defaultdict(list)
    for r in records.parse_listings(tables.listing_lines(spark, smoke_folder)).select("neigh_key", "label").collect():
        labels[r.neigh_key].append(r.label)
    scored = jobs.score_messages(jobs.load_model(spark, trained[0]), feed, columns=["neigh_key", "prediction", listing_jobs.utc_day().alias("day")])
    days = defaultdict(list)
    for r in scored.collect():
        if r.neigh_key in labels:
            days[r.day].append((sum(labels[r.neigh_key]) / len(labels[r.neigh_key]), r.prediction))
    assert set(found) == set(days) and len(days) > 20
    for day, pairs in days.items():
        r, n = found[day], len(pairs)
        assert r.n_scored == n
        expected = (sum(a for a, _ in pairs) / n, sum(p for _, p in pairs) / n, sqrt(sum((a - p) ** 2 for a, p in pairs) / n))
        assert all(isclose(x, y, rel_tol=1e-9) for x, y in zip((r.mean_actual, r.mean_prediction, r.rmse), expected))


def test_watching_prints_ten_rows_of_every_batch(spark, smoke_folder, scratch, capsys):
    from keyflow.plans.cli import main
    from keyflow.streaming.snapshots import read_snapshots

    feed = tables.feed(spark, smoke_folder)
    feed.repartition(3).write.parquet(f"{scratch}/feed")
    feed.limit(4).where("msg_value is null and false").coalesce(1).write.mode("append").parquet(f"{scratch}/feed")
    options = ["--allow-lists", tables.watch_lists_path(smoke_folder), "--source", f"{scratch}/feed", "--printed", f"{scratch}/printed"]
    assert main(["watch", "--list-id", "1", *options, "--checkpoint", f"{scratch}/checkpoint", "--until-idle"]) == 0
    printed = read_snapshots(spark, f"{scratch}/printed").collect()
    sizes = {r.batch_id: r.batch_rows for r in printed}
    verdicts = {(r.neigh_key, r.verdict) for r in membership.bloom_tag(spark, smoke_folder, list_id=1).select("neigh_key", "verdict").distinct().collect()}
    assert sum(sizes.values()) == records.parse_event_keys(feed).count()
    assert all(sum(r.batch_id == b for r in printed) == min(10, n) for b, n in sizes.items())
    assert {(r.neigh_key, r.verdict) for r in printed} <= verdicts
    text = capsys.readouterr().out
    assert all(f"micro-batch {b}: {n} rows" in text for b, n in sizes.items()) and text.count("|PASS") + text.count("|BLOCKED") == len(printed)


def test_key_list_needs_keys_or_a_list(spark, smoke_folder, scratch):
    from keyflow.plans.cli import main

    places = ["--source", tables.feed_stream_path(smoke_folder), "--sink", f"{scratch}/s", "--checkpoint", f"{scratch}/c"]
    with pytest.raises(SystemExit):
        main(["bloom-filter", *places])
    with pytest.raises(SystemExit):
        main(["bloom-filter", *places, "--key", "Q1", "--list-id", "1", "--allow-lists", "x"])


def test_training_explains_the_labels(spark, scratch):
    folder = f"{data_root()}/sf0.01"
    metrics = jobs.train_job(spark, tables.lines_path(folder), tables.dictionary_path(folder), scratch).first()
    assert metrics.n_train >= 5000 and metrics.r2 >= 0.5 and isclose(metrics.rmse**2, metrics.mse)


def test_unseen_neighbourhoods_are_predicted_from_other_folds(spark, scratch):
    folder = f"{data_root()}/sf0.01"
    paths = tables.lines_path(folder), tables.dictionary_path(folder)
    rows = model_jobs.unseen_neighbourhood_job(spark, *paths, f"{scratch}/metrics").collect()
    listings = jobs.encoded_listings(spark, *paths)[0].groupBy("neigh_key").agg(F.count("label").alias("n"), F.avg("label").alias("mean"))
    known = {r.neigh_key: r for r in listings.collect()}
    assert len(rows) == len(known) > 100 and {r.fold for r in rows} == set(range(5))
    assert all(r.n_rows == known[r.neigh_key].n and isclose(r.actual, known[r.neigh_key].mean) for r in rows)
    for r in rows:
        others = [x.actual for x in rows if x.fold != r.fold]
        assert min(others) <= r.predicted <= max(others)
    metrics = spark.read.parquet(f"{scratch}/metrics").first()
    assert metrics.r2 > 0 and isclose(metrics.mse, sum((r.actual - r.predicted) ** 2 for r in rows) / len(rows))


def test_fold_of_a_key(spark):
    assert spark.range(1).select(regression.split_bucket(F.lit("Q1"), "fold", 5)).first()[0] == 1


def test_keys_are_repaired_only_when_one_key_can_be_meant(spark, trained, smoke_folder, scratch):
    known = [r.neigh_key for r in tables.read_dictionary_table(spark, tables.dictionary_path(smoke_folder)).sort("code").limit(2).collect()]
    first, second = known
    dictionary = f"{scratch}/dictionary"
    spark.createDataFrame([(first, 0), ("twin", 1), ("TWIN", 2), (second, 3)], "neigh_key string, code int").write.parquet(dictionary)
    # Misspelt keys made up for the test.
    keys = [f" {first} ", first.lower() + "\t", f"x{first}", "Twin", "", first[:1] + " " + first[1:], second.lower() + " "]
    rows = [("t", 0, i, f"now,{k},10.5", "unknown_key") for i, k in enumerate(keys)]
    rows += [rows[0], ("t", 0, 50, None, "null_value"), ("t", 0, 51, f"now, {first},many", "bad_price")]
    quarantine, repairs = f"{scratch}/quarantine", f"{scratch}/repairs"
    spark.createDataFrame(rows, "topic string, msg_partition int, msg_offset long, msg_value string, reason string").write.parquet(quarantine)
    for _ in range(2):
        found = model_jobs.quarantine_repair_job(spark, trained[0], dictionary, quarantine, repairs).collect()
        want = [(0, keys[0], first), (0, keys[0], first), (1, keys[1], first), (6, keys[6], second)]
        assert sorted((r.msg_offset, r.raw_key, r.neigh_key) for r in found) == want
    assert len({r.prediction for r in found if r.neigh_key == first}) == 1
    left = model_jobs.still_quarantined(spark, quarantine, repairs).collect()
    assert sorted(r.msg_offset for r in left) == [2, 3, 4, 5, 50, 51]


def test_repairs_are_read_beside_the_scorers_sink(spark, trained, smoke_folder, scratch):
    dictionary, feed = tables.dictionary_path(smoke_folder), tables.feed_path(smoke_folder)
    sink, quarantine, repairs = f"{scratch}/sink", f"{scratch}/quarantine", f"{scratch}/repairs"
    run_until_idle(jobs.prediction_job(spark, trained[0], tables.feed_stream_path(smoke_folder), sink, f"{scratch}/checkpoint"))
    jobs.quarantine_job(spark, feed, dictionary, quarantine)
    repaired = model_jobs.quarantine_repair_job(spark, trained[0], dictionary, quarantine, repairs)
    streamed = spark.read.parquet(sink)
    place = ["topic", "msg_partition", "msg_offset"]
    assert repaired.join(streamed, place, "left_semi").count() == 0
    assert model_jobs.all_predictions(spark, sink, repairs).count() == streamed.count() + repaired.count()
    same = repaired.join(streamed.withColumnRenamed("prediction", "there").drop(*place), ["neigh_key", "price"])
    assert same.where("prediction != there").count() == 0
