"""Random-forest regression of the income index from key and price.

Feature 0 is the key's dictionary code, declared *nominal* with one category
per dictionary entry, so trees split it by category sets and never treat the
code as a number.  Feature 1 is the asking price.  The model is a Spark ML
``PipelineModel`` whose first stage is the dictionary itself (a string
indexer built from the dictionary's labels in code order), so a saved model
can never drift from its dictionary.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import StringIndexerModel, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = "neigh_key"
SPLIT_SEED = 12345
FOREST_SEED = 12345
# Forest settings: 5 trees, depth 4, variance impurity, one of the two
# features tried per node.
FOREST_PARAMS = dict(numTrees=5, maxDepth=4, impurity="variance", featureSubsetStrategy="onethird", seed=FOREST_SEED)


def dictionary_labels(dictionary: DataFrame, key: str = KEY) -> list[str]:
    """The dictionary's keys in code order (code i is label i).

    Bounded by the dictionary size, which the forest's bin count already
    limits; codes must be exactly 0..n-1.
    """
    rows = dictionary.select(key, "code").orderBy("code").collect()
    labels = [r[key] for r in rows]
    if [r["code"] for r in rows] != list(range(len(rows))):
        raise ValueError("dictionary codes must be exactly 0 to n-1")
    return labels


def key_indexer(labels: list[str], key: str = KEY, handle_invalid: str = "skip") -> StringIndexerModel:
    """The dictionary as a model stage: key -> ``code_index`` with nominal metadata."""
    return StringIndexerModel.from_labels(
        labels, inputCol=key, outputCol="code_index", handleInvalid=handle_invalid
    )


def feature_stages(labels: list[str], key: str = KEY) -> list:
    """Dictionary lookup and assembly of ``features = [code, price]``."""
    return [
        key_indexer(labels, key),
        VectorAssembler(inputCols=["code_index", "price"], outputCol="features", handleInvalid="skip"),
    ]


def assemble_features(encoded: DataFrame, labels: list[str], key: str = KEY) -> DataFrame:
    """Labelled feature rows: ``line_id, label, features`` (a vector, slot 0 nominal)."""
    staged = encoded
    for stage in feature_stages(labels, key):
        staged = stage.transform(staged)
    return staged.select("line_id", "label", "features")


def features_as_array(df: DataFrame, col: str = "features") -> DataFrame:
    """Replace a vector column by ``ARRAY<DOUBLE>`` that keeps its column metadata."""
    return df.withColumn(col, vector_to_array(F.col(col)).alias(col, metadata=df.schema[col].metadata))


def slot_is_nominal(df: DataFrame, slot: int = 0, col: str = "features") -> int | None:
    """Number of categories declared for a vector slot, or None if it is numeric."""
    meta = df.schema[col].metadata.get("ml_attr", {})
    for attr in meta.get("attrs", {}).get("nominal", []):
        if attr.get("idx") == slot:
            return len(attr.get("vals", [])) or attr.get("num_vals")
    return None


def split_bucket(listing_id: Column, seed: int | str = SPLIT_SEED, buckets: int = 100) -> Column:
    """``md5(seed:listing_id)``'s first 8 hex digits as an unsigned integer, mod ``buckets``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), listing_id))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets))


def train_test_split(
    encoded: DataFrame, train_percent: int = 80, seed: int = SPLIT_SEED, id_col: str | None = "listing_id"
) -> DataFrame:
    """Add ``is_train``: a hash of the listing id, so repeats of a listing stay
    together and the split ignores partitioning and row order.

    Rows without an id column (``id_col=None``) fall back to a seeded
    ``randomSplit``, which is reproducible only for the same partitioning.
    """
    if id_col is not None:
        return encoded.withColumn("is_train", split_bucket(F.col(id_col), seed) < train_percent)
    train, test = encoded.randomSplit([train_percent, 100 - train_percent], seed)
    return train.withColumn("is_train", F.lit(True)).unionByName(test.withColumn("is_train", F.lit(False)))


def forest_estimator(n_categories: int, **overrides) -> RandomForestRegressor:
    """The forest, with one bin per category (at least 2)."""
    params = dict(FOREST_PARAMS)
    params.update(overrides)
    return RandomForestRegressor(
        featuresCol="features", labelCol="label", predictionCol="prediction", maxBins=max(2, n_categories), **params
    )


def forest_train(train_rows: DataFrame, labels: list[str], key: str = KEY, **overrides) -> PipelineModel:
    """Fit dictionary lookup + assembly + forest on rows with key, price and label.

    Spark needs at least one row per category; fewer are repeated, all equally often.
    """
    few = train_rows.limit(len(labels)).count()
    if 0 < few < len(labels):
        times = F.sequence(F.lit(1), F.lit(-(-len(labels) // few)))
        train_rows = train_rows.withColumn("_copy", F.explode(times)).drop("_copy")
    stages = feature_stages(labels, key) + [forest_estimator(len(labels), **overrides)]
    return Pipeline(stages=stages).fit(train_rows)


def price_forest_train(train_rows: DataFrame, bins: int = 300) -> PipelineModel:
    """The same forest with the price as its only feature, so that it can score any neighbourhood."""
    stages = [VectorAssembler(inputCols=["price"], outputCol="features", handleInvalid="skip"), forest_estimator(bins)]
    return Pipeline(stages=stages).fit(train_rows)


def forest_of(model: PipelineModel) -> RandomForestRegressionModel:
    """The forest stage of a fitted pipeline."""
    return model.stages[-1]


def forest_summary(model: PipelineModel, n_train: int) -> dict:
    """Model facts: tree count, feature count, training rows, deepest tree."""
    forest = forest_of(model)
    return {
        "n_trees": int(forest.getNumTrees),
        "n_features": int(forest.numFeatures),
        "n_train": int(n_train),
        "max_depth": int(max(t.depth for t in forest.trees)),
    }


def forest_score(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Add ``prediction`` (mean of the trees); rows with unknown keys drop out."""
    scored = model.transform(rows)
    return scored.drop("code_index", "features")


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """One row: n, mse, rmse and r2 = 1 - mse / var_pop(label) (null if 0).

    R2 here is the coefficient of determination, not squared correlation.
    """
    err = F.pow(F.col(label) - F.col(prediction), 2)
    agg = scored.agg(
        F.count(F.lit(1)).alias("n"), F.avg(err).alias("mse"), F.var_pop(F.col(label)).alias("_var")
    )
    return agg.select(
        "n",
        "mse",
        F.sqrt("mse").alias("rmse"),
        F.when(F.col("_var") > 0, 1 - F.col("mse") / F.col("_var")).alias("r2"),
    )


def metrics_by_key(scored: DataFrame, key: str = KEY) -> DataFrame:
    """Held-out error per key: n_test, mean label, mean prediction, mse."""
    return scored.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_test"),
        F.avg("label").alias("mean_label"),
        F.avg("prediction").alias("mean_prediction"),
        F.avg(F.pow(F.col("label") - F.col("prediction"), 2)).alias("mse"),
    )
