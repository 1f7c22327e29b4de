"""Jobs that choose, replace and watch the model in service."""

from __future__ import annotations

from math import sqrt
from multiprocessing.pool import ThreadPool

from pyspark import StorageLevel, inheritable_thread_target
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.operators import dictionary as dict_ops
from keyflow.operators import records, regression
from keyflow.plans.jobs import SCORE_COLUMNS, encoded_listings, load_model, save_model, score_messages
from keyflow.plans.listing_jobs import utc_day
from keyflow.plans.tables import read_dictionary_table
from keyflow.plans.versions import current_version
from keyflow.plans.workspace import is_missing_path, written
from keyflow.sources.feed import read_feed, read_feed_stream
from keyflow.sources.lines import read_listing_lines
from keyflow.streaming.accumulated import accumulated, start_accumulating
from keyflow.streaming.sinks import DEFAULT_TRIGGER

TUNING = "n_trees INT, max_depth INT, n_rows BIGINT, cv_rmse DOUBLE, chosen BOOLEAN, test_rmse DOUBLE"
# Training rows for each core up to which a further forest may be fitted at the same time.
ROWS_PER_CORE = 1_000_000


def fits_at_once(rows: int, cores: int, most: int) -> int:
    """How many forests to fit at the same time: several on few rows, which leave cores idle, one on many, which fill the memory."""
    return max(1, min(most, cores * ROWS_PER_CORE // max(1, rows)))


def forest_tuning_job(
    spark: SparkSession,
    lines_path: str,
    dictionary_path: str,
    model_path: str,
    trees: tuple[int, ...] = (5, 20),
    depths: tuple[int, ...] = (4, 8),
    folds: int = 3,
    at_once: int = 4,
) -> DataFrame:
    """Choose the forest's size by cross-validation on the training rows, then save the chosen forest.

    A hash of the listing id gives the fold, so all lines of a listing share one.
    Each candidate's error is taken over all training rows, each predicted by a forest
    that has not seen its fold.  Test rows only measure the chosen forest.
    Forests remember the node of each row, so a row does not walk down from the root for each level.
    Up to ``at_once`` are fitted at the same time.  Returns one row per candidate.
    """
    encoded, labels = encoded_listings(spark, lines_path, dictionary_path)
    split = regression.train_test_split(encoded).withColumn("fold", regression.split_bucket(F.col("listing_id"), "fold", folds))
    split = split.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = split.where("is_train")
        sizes = {r["fold"]: r["count"] for r in train.groupBy("fold").count().collect()}
        if len(sizes) < 2:
            raise ValueError("cross-validation needs training rows in two folds at least")

        def squared_error(task: tuple[int, int, int]) -> float:
            n_trees, depth, fold = task
            model = regression.forest_train(train.where(F.col("fold") != fold), labels, numTrees=n_trees, maxDepth=depth, cacheNodeIds=True)
            scored = regression.forest_score(model, train.where(F.col("fold") == fold))
            return scored.agg(F.sum(F.pow(F.col("label") - F.col("prediction"), 2))).first()[0]

        tasks = [(t, d, f) for t in trees for d in depths for f in sizes]
        n_rows = sum(sizes.values())
        with ThreadPool(fits_at_once(n_rows, spark.sparkContext.defaultParallelism, at_once)) as pool:
            errors = pool.map(inheritable_thread_target(spark)(squared_error), tasks)
        found = {c: sqrt(sum(e for t, e in zip(tasks, errors) if t[:2] == c) / n_rows) for c in dict.fromkeys(t[:2] for t in tasks)}
        best = min(found, key=lambda c: (found[c], c))
        model = regression.forest_train(train, labels, numTrees=best[0], maxDepth=best[1], cacheNodeIds=True)
        test_rmse = regression.regression_metrics(regression.forest_score(model, split.where("NOT is_train"))).first()["rmse"]
        save_model(spark, model, model_path, n_rows)
    finally:
        split.unpersist()
    return spark.createDataFrame([(*c, n_rows, rmse, c == best, test_rmse if c == best else None) for c, rmse in found.items()], TUNING)


def unseen_neighbourhood_job(
    spark: SparkSession, lines_path: str, dictionary_path: str, report_path: str | None = None, folds: int = 5
) -> DataFrame:
    """How well prices alone tell the income index of neighbourhoods that the forest never saw.

    A hash of the key gives a neighbourhood's fold; its rows are predicted by a forest
    fitted on the other folds, with the price as its only feature.  Returns one
    row per neighbourhood.  With ``report_path``, mse, rmse and r2 over the neighbourhoods are written there.
    """
    encoded, _ = encoded_listings(spark, lines_path, dictionary_path)
    rows = encoded.withColumn("fold", regression.split_bucket(F.col("neigh_key"), "fold", folds).cast("int"))
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    scored = None
    try:
        for fold in sorted(r[0] for r in rows.select("fold").distinct().collect()):
            others, own = rows.where(F.col("fold") != fold), rows.where(F.col("fold") == fold)
            if others.isEmpty():
                predicted = own.withColumn("prediction", F.lit(None).cast("double"))
            else:
                predicted = regression.forest_score(regression.price_forest_train(others), own)
            predicted = predicted.select("neigh_key", "fold", "label", "prediction")
            scored = predicted if scored is None else scored.unionByName(predicted)
        if scored is None:
            scored = rows.select("neigh_key", "fold", "label", F.lit(None).cast("double").alias("prediction"))
        per_key = scored.groupBy("neigh_key", "fold").agg(
            F.count(F.lit(1)).alias("n_rows"), F.avg("label").alias("actual"), F.avg("prediction").alias("predicted")
        )
        report = written(per_key, "unseen-neighbourhoods")
    finally:
        rows.unpersist()
    if report_path:
        regression.regression_metrics(report, "actual", "predicted").write.mode("errorifexists").parquet(report_path)
    return report


def model_promotion_job(spark: SparkSession, lines_path: str, dictionary_path: str, model_path: str) -> DataFrame:
    """Retrain the forest and let it serve only if it beats the model at ``model_path``.

    Both predict the same held-out rows: the test rows whose key both dictionaries
    hold.  If the new one is not strictly better, the path is left as it is; if
    there is no model yet, the new one serves.  Returns one row per model.
    """
    encoded, labels = encoded_listings(spark, lines_path, dictionary_path)
    split = regression.train_test_split(encoded).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        train = split.where("is_train")
        n_train = train.count()
        new = regression.forest_train(train, labels)
        scored = regression.forest_score(new, split.where("NOT is_train")).withColumnRenamed("prediction", "new")
        serving = current_version(spark, model_path)
        if serving is not None:
            scored = regression.forest_score(load_model(spark, model_path), scored).withColumnRenamed("prediction", "in_service")
        error = lambda name: F.sqrt(F.avg(F.pow(F.col("label") - F.col(name), 2))).alias(name)
        names = ["new"] if serving is None else ["in_service", "new"]
        measured = scored.agg(F.count(F.lit(1)).alias("n_test"), *[error(n) for n in names]).first()
        better = serving is None or (measured["n_test"] > 0 and measured["new"] < measured["in_service"])
        fitted_on = {"new": n_train}
        if serving is not None:
            fitted_on["in_service"] = spark.read.parquet(f"{serving}/training").first()["n_train"]
        if better:
            save_model(spark, new, model_path, n_train)
    finally:
        split.unpersist()
    rows = [(n, fitted_on[n], measured["n_test"], measured[n], (n == "new") == better) for n in names]
    return spark.createDataFrame(rows, "model STRING, n_train BIGINT, n_test BIGINT, rmse DOUBLE, serves BOOLEAN")


def new_keys_retrain_job(
    spark: SparkSession, lines_path: str, dictionary_path: str, source_path: str, model_path: str, predictions_path: str
) -> DataFrame:
    """Extend the dictionary with the export's new keys, retrain on it, and score the whole feed anew.

    The extended dictionary is a stage of the new model, so the two are replaced
    together.  All predictions are written to ``predictions_path``, which must not
    exist.  Returns one row per added key: its code, training rows, scored messages and their mean prediction.
    """
    listings = records.parse_listings(read_listing_lines(spark, lines_path))
    extended = written(dict_ops.dictionary_extend(read_dictionary_table(spark, dictionary_path), listings), "extended-dictionary")
    encoded = dict_ops.dictionary_encode(listings, extended.select("neigh_key", "code"), on_unknown="skip")
    train = regression.train_test_split(encoded).where("is_train").persist(StorageLevel.MEMORY_AND_DISK)
    try:
        rows_per_key = written(train.groupBy("neigh_key").agg(F.count(F.lit(1)).alias("n_train")), "rows-per-key")
        model = regression.forest_train(train, regression.dictionary_labels(extended))
        save_model(spark, model, model_path, rows_per_key.agg(F.sum("n_train")).first()[0])
    finally:
        train.unpersist()
    score_messages(model, read_feed(spark, source_path)).write.mode("errorifexists").parquet(predictions_path)
    scored = spark.read.parquet(predictions_path).groupBy("neigh_key").agg(
        F.count(F.lit(1)).alias("n_messages"), F.avg("prediction").alias("mean_prediction")
    )
    report = extended.where("is_new").join(rows_per_key, "neigh_key", "left").join(scored, "neigh_key", "left")
    zero = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return report.select("neigh_key", "code", zero("n_train"), zero("n_messages"), "mean_prediction")


MESSAGE = ["topic", "msg_partition", "msg_offset"]
REPAIR_SCHEMA = "topic STRING, msg_partition INT, msg_offset BIGINT, raw_key STRING, neigh_key STRING, price DOUBLE, prediction DOUBLE"


def read_repairs(spark: SparkSession, repairs_path: str) -> DataFrame:
    """The messages repaired so far; none if the path does not exist yet."""
    try:
        return spark.read.schema(REPAIR_SCHEMA).parquet(repairs_path)
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return spark.createDataFrame([], REPAIR_SCHEMA)


def quarantine_repair_job(
    spark: SparkSession, model_path: str, dictionary_path: str, quarantine_path: str, repairs_path: str
) -> DataFrame:
    """Score the quarantined messages whose key misses the dictionary only by case or outer white space.

    Predictions are appended to ``repairs_path``; :func:`all_predictions` reads them
    together with the scorer's sink, which only its stream may write.  Messages repaired
    by an earlier run are left out, so a re-run adds nothing twice.  Returns all repairs.
    """
    repaired = records.repair_keys(spark.read.parquet(quarantine_path), read_dictionary_table(spark, dictionary_path))
    fresh = repaired.join(read_repairs(spark, repairs_path), MESSAGE, "left_anti")
    scored = regression.forest_score(load_model(spark, model_path), fresh)
    scored.select(*MESSAGE, "raw_key", "neigh_key", "price", "prediction").write.mode("append").parquet(repairs_path)
    return read_repairs(spark, repairs_path)


def still_quarantined(spark: SparkSession, quarantine_path: str, repairs_path: str) -> DataFrame:
    """Quarantined messages that no repair has scored."""
    return spark.read.parquet(quarantine_path).join(read_repairs(spark, repairs_path), MESSAGE, "left_anti")


def all_predictions(spark: SparkSession, sink_path: str, repairs_path: str) -> DataFrame:
    """Predictions of the streaming scorer and of repaired messages."""
    return spark.read.parquet(sink_path).select(*SCORE_COLUMNS).unionByName(read_repairs(spark, repairs_path).select(*SCORE_COLUMNS))


def _daily_errors(rows: DataFrame) -> DataFrame:
    return rows.groupBy("day").agg(*[F.sum(c).alias(c) for c in ("n", "actual", "prediction", "squared")])


def prediction_monitor_job(
    spark: SparkSession,
    model_path: str,
    lines_path: str,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
    source: DataFrame | None = None,
) -> StreamingQuery:
    """Keep sums of the model's errors per UTC day; read them with :func:`read_prediction_monitor`.

    The actual value of a neighbourhood is its mean label in the training export.  It
    and the model are loaded once, before the stream starts.  Sums of different
    micro-batches add up, so a late message reaches its own day.
    """
    listings = records.parse_listings(read_listing_lines(spark, lines_path))
    actual = written(listings.groupBy(F.col("neigh_key").alias("known")).agg(F.avg("label").alias("actual")), "known-values")
    stream = source if source is not None else read_feed_stream(spark, source_path)
    scored = score_messages(load_model(spark, model_path), stream, columns=[*SCORE_COLUMNS, "msg_ts"])
    compared = scored.join(actual, F.col("neigh_key") == F.col("known")).select(
        utc_day().alias("day"), F.lit(1).cast("bigint").alias("n"), "actual", "prediction",
        F.pow(F.col("actual") - F.col("prediction"), 2).alias("squared"),
    )
    return start_accumulating(compared, _daily_errors, table_path, checkpoint_path, trigger)


def read_prediction_monitor(spark: SparkSession, table_path: str) -> DataFrame:
    """Per day: scored messages, mean actual and predicted value, and the root of the mean squared error."""
    mean = lambda name: F.col(name) / F.col("n")
    return accumulated(spark, _daily_errors, table_path).select(
        "day", F.col("n").alias("n_scored"), mean("actual").alias("mean_actual"), mean("prediction").alias("mean_prediction"),
        F.sqrt(mean("squared")).alias("rmse"),
    )
