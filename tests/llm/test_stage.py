from collections import Counter

import pytest
from pyspark.sql import functions as F

from keyflow.llm.stage import evenly_joined


@pytest.fixture
def plain_shuffles(spark):
    """Shuffles as planned: no small partitions put together, no small table broadcast unasked."""
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_a_key_with_most_rows_is_dealt_to_several_partitions(spark, plain_shuffles, how):
    keys = [7] * 3000 + list(range(100, 1100)) + [None]
    rows = spark.createDataFrame(list(enumerate(keys)), "row long, key long")
    few = spark.createDataFrame([(k, n, f"v{k}") for k, n in Counter(keys).items() if k is not None and k != 1099], "match long, n long, value string")
    joined = evenly_joined(rows, few, {"key": "match"}, "n", "row", how)
    assert joined.columns == ["row", "key", "match", "value"]
    value = lambda k: None if k in (None, 1099) else f"v{k}"
    want = {(i, value(k)) for i, k in enumerate(keys) if how == "left" or value(k)}
    found = joined.withColumn("place", F.spark_partition_id()).collect()
    assert len(found) == len(want) and {(r.row, r.value) for r in found} == want
    assert max(Counter(r.place for r in found if r.key == 7).values()) < 2500


def test_joining_with_an_empty_table(spark):
    rows, few = spark.range(3).withColumnRenamed("id", "row"), spark.createDataFrame([], "match long, n long, value string")
    assert evenly_joined(rows, few, {"row": "match"}, "n", "row", "left").count() == 3
    assert evenly_joined(rows, few, {"row": "match"}, "n", "row").count() == 0
