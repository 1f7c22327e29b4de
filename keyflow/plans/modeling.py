"""Named queries for training, evaluating, saving and scoring the forest."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.operators import regression
from keyflow.plans import jobs, model_jobs, tables
from keyflow.plans.workspace import new_workspace
from keyflow.sources.feed import read_feed
from keyflow.streaming.sinks import run_until_idle


def _split(spark: SparkSession, folder: str) -> tuple[DataFrame, list[str]]:
    encoded, labels = jobs.encoded_listings(spark, tables.lines_path(folder), tables.dictionary_path(folder))
    return regression.train_test_split(encoded).persist(StorageLevel.MEMORY_AND_DISK), labels


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Every encoded row with its side of the reproducible 80/20 split."""
    encoded, _ = jobs.encoded_listings(spark, tables.lines_path(folder), tables.dictionary_path(folder))
    return regression.train_test_split(encoded).select("line_id", "listing_id", "is_train")


def _fit(spark: SparkSession, folder: str):
    split, labels = _split(spark, folder)
    train = split.where("is_train")
    model = regression.forest_train(train, labels)
    return model, split, train


def forest_train(spark: SparkSession, folder: str) -> DataFrame:
    """Facts about the fitted forest: trees, features, training rows, depth."""
    model, split, train = _fit(spark, folder)
    facts = regression.forest_summary(model, train.count())
    return spark.createDataFrame([facts], "n_trees INT, n_features INT, n_train BIGINT, max_depth INT")


def forest_score(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out rows with the forest's prediction."""
    model, split, _ = _fit(spark, folder)
    scored = regression.forest_score(model, split.where("NOT is_train"))
    return scored.select("line_id", "neigh_key", "price", "label", "prediction")


def regression_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """MSE, RMSE and R2 of the predict-the-training-mean baseline on the test rows."""
    split, _ = _split(spark, folder)
    mean = split.where("is_train").agg(F.avg("label")).first()[0]
    baseline = split.where("NOT is_train").withColumn("prediction", F.lit(mean).cast("double"))
    return regression.regression_metrics(baseline)


def model_metrics_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """Held-out error of the forest per key."""
    return regression.metrics_by_key(forest_score(spark, folder))


def model_save(spark: SparkSession, folder: str) -> DataFrame:
    """Save over an earlier model at the path, reload, and compare predictions."""
    model, split, train = _fit(spark, folder)
    root = new_workspace(spark, "model")
    earlier = regression.forest_train(train, regression.dictionary_labels(tables.dictionary(spark, folder)), numTrees=1, maxDepth=1)
    jobs.save_model(spark, earlier, root)
    jobs.save_model(spark, model, root)
    reloaded = jobs.load_model(spark, root)
    test = split.where("NOT is_train").select("line_id", "neigh_key", "price", "label")
    before = regression.forest_score(model, test).select("line_id", "prediction")
    after = regression.forest_score(reloaded, test).select("line_id", F.col("prediction").alias("reloaded_prediction"))
    return before.join(after, "line_id")


def model_load(spark: SparkSession, folder: str) -> DataFrame:
    """Score the test rows with a model loaded once from where it was saved."""
    model, split, _ = _fit(spark, folder)
    root = new_workspace(spark, "model")
    jobs.save_model(spark, model, root)
    loaded = jobs.load_model(spark, root)
    return regression.forest_score(loaded, split.where("NOT is_train")).select("line_id", "prediction")


def _trained_model(spark: SparkSession, folder: str) -> str:
    root = new_workspace(spark, "model")
    jobs.train_job(spark, tables.lines_path(folder), tables.dictionary_path(folder), root)
    return root


def train_job(spark: SparkSession, folder: str) -> DataFrame:
    """The training job: split sizes and held-out MSE, RMSE and R2."""
    root = new_workspace(spark, "model")
    return jobs.train_job(
        spark, tables.lines_path(folder), tables.dictionary_path(folder), root, report_path=f"{root}-line-report"
    )


def _score_stream(spark: SparkSession, folder: str, list_id: int | None = None) -> DataFrame:
    model_root = _trained_model(spark, folder)
    work = new_workspace(spark, "scoring")
    query = jobs.prediction_job(
        spark, model_root, tables.feed_stream_path(folder), f"{work}/sink", f"{work}/checkpoint",
        allow_list_path=tables.watch_lists_path(folder) if list_id is not None else None, list_id=list_id,
    )
    run_until_idle(query)
    return spark.read.parquet(f"{work}/sink")


def prediction_job(spark: SparkSession, folder: str) -> DataFrame:
    """Train and save, then stream-score every usable message into a sink."""
    return _score_stream(spark, folder)


def forest_score_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Key, price and prediction per usable streamed message."""
    return _score_stream(spark, folder)


def passing_scoring_stream(spark: SparkSession, folder: str, list_id: int = 2) -> DataFrame:
    """Stream-score only messages passing one list's filter."""
    return _score_stream(spark, folder, list_id)


def forest_score_table(spark: SparkSession, folder: str) -> DataFrame:
    """Score the whole feed in one batch with the saved model."""
    model = jobs.load_model(spark, _trained_model(spark, folder))
    return jobs.score_messages(model, read_feed(spark, tables.feed_path(folder)))


def forest_tuning_job(spark: SparkSession, folder: str) -> DataFrame:
    """Cross-validated error of four forest sizes, and the chosen one's error on the test rows."""
    return model_jobs.forest_tuning_job(
        spark, tables.lines_path(folder), tables.dictionary_path(folder), new_workspace(spark, "tuned-model")
    )


def new_keys_retrain_job(spark: SparkSession, folder: str) -> DataFrame:
    """What a retrained forest makes of the neighbourhoods that the dictionary lacked."""
    work = new_workspace(spark, "new-keys")
    return model_jobs.new_keys_retrain_job(
        spark, tables.lines_path(folder), tables.dictionary_path(folder), tables.feed_path(folder), f"{work}/model", f"{work}/predictions"
    )


def prediction_monitor_job(spark: SparkSession, folder: str) -> DataFrame:
    """Streamed predictions against each neighbourhood's known value, day by day."""
    work = new_workspace(spark, "monitor")
    query = model_jobs.prediction_monitor_job(
        spark, _trained_model(spark, folder), tables.lines_path(folder), tables.feed_stream_path(folder), f"{work}/table", f"{work}/checkpoint"
    )
    run_until_idle(query)
    return model_jobs.read_prediction_monitor(spark, f"{work}/table")


def unseen_neighbourhood_job(spark: SparkSession, folder: str) -> DataFrame:
    """Known and predicted income index of each neighbourhood, predicted without any of its rows."""
    out = f"{new_workspace(spark, 'unseen')}/metrics"
    return model_jobs.unseen_neighbourhood_job(spark, tables.lines_path(folder), tables.dictionary_path(folder), out)


def quarantine_repair_job(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined messages whose key could be repaired, with their predictions."""
    work = new_workspace(spark, "repair")
    dictionary = tables.dictionary_path(folder)
    jobs.quarantine_job(spark, tables.feed_path(folder), dictionary, f"{work}/quarantine")
    return model_jobs.quarantine_repair_job(spark, _trained_model(spark, folder), dictionary, f"{work}/quarantine", f"{work}/repairs")
