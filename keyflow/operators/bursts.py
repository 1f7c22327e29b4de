"""Days on which a key appears far more often than in the days before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = "neigh_key"


def key_bursts(messages: DataFrame, days: int = 7, deviations: float = 5.0, key: str = KEY, day: str = "day") -> DataFrame:
    """(day, key, n_messages, expected, share) where a key's count is far above what is expected.

    Expected is the day's number of messages times the key's share of the
    ``days`` calendar days before.  The count must exceed it by ``deviations`` times
    the square root of expected + 1.  Days are left out unless each of those days has messages.

    Messages are counted per day and key first; only these counts are ordered by day.
    """
    number = F.datediff(F.col(day), F.lit("1970-01-01").cast("date"))
    counts = messages.groupBy(day, key).agg(F.count(F.lit(1)).alias("n_messages")).withColumn("_number", number)
    before = lambda window: window.orderBy("_number").rangeBetween(-days, -1)
    # One row a day: small enough for a single task.
    totals = counts.groupBy("_number").agg(F.sum("n_messages").alias("_all")).withColumn("_one", F.lit(1))
    earlier = before(Window.partitionBy("_one"))
    totals = totals.select(
        "_number", "_all", F.sum("_all").over(earlier).alias("_all_before"), F.count("_all").over(earlier).alias("_days")
    ).where(F.col("_days") == days)
    own = counts.withColumn("_before", F.coalesce(F.sum("n_messages").over(before(Window.partitionBy(key))), F.lit(0)))
    expected = F.col("_all") * F.col("_before") / F.col("_all_before")
    found = own.join(totals, "_number").withColumn("expected", expected)
    return found.where(F.col("n_messages") > F.col("expected") + deviations * F.sqrt(F.col("expected") + 1)).select(
        day, key, "n_messages", "expected", (F.col("n_messages") / F.col("_all")).alias("share")
    )
