"""Exact medians and distances of price distributions, for groups of any size.

Prices are counted first, so equal ones become one row.  The counted prices are
dealt to sorted ranges; running totals are built inside the ranges and then
continued across them.  A group with very many prices spans many ranges, so no
group has to fit into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.plans.workspace import written

KEY = "neigh_key"


def running_totals(counts: DataFrame, group: list[str], value: str, totals: list[str], ranges: int | None = None) -> DataFrame:
    """Turn each column of ``totals`` into its sum over the group's rows up to this ``value``.

    ``counts`` has one row for each group and value, neither of them null.
    """
    ranges = ranges or int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = counts.repartitionByRange(ranges, *group, value).withColumn("_range", F.spark_partition_id())
    dealt = written(dealt, "price-ranges")
    inside = Window.partitionBy("_range", *group).orderBy(value)
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    local = dealt.select("_range", *group, value, *[F.sum(t).over(inside).alias(t) for t in totals])
    sums = dealt.groupBy("_range", *group).agg(*[F.sum(t).alias(f"_{t}") for t in totals])
    before = sums.select("_range", *group, *[F.coalesce(F.sum(f"_{t}").over(earlier), F.lit(0)).alias(f"_{t}") for t in totals])
    joined = local.join(before, ["_range", *group])
    return joined.select(*group, value, *[(F.col(t) + F.col(f"_{t}")).alias(t) for t in totals])


def median_prices(prices: DataFrame, group: list[str], price: str = "price", ranges: int | None = None) -> DataFrame:
    """(group, n_messages, median_price): the middle price, or the mean of the two middle ones."""
    counts = prices.groupBy(*group, price).agg(F.count(F.lit(1)).alias("n"))
    sizes = counts.groupBy(*group).agg(F.sum("n").alias("n_messages"))
    placed = running_totals(counts, group, price, ["n"], ranges).join(sizes, group)
    # The first price whose running total passes a place (from 0) stands there.
    lower = F.min(F.when(F.col("n") > F.expr("(n_messages - 1) div 2"), F.col(price)))
    upper = F.min(F.when(F.col("n") > F.expr("n_messages div 2"), F.col(price)))
    found = placed.groupBy(*group, "n_messages").agg(lower.alias("_lower"), upper.alias("_upper"))
    return found.select(*group, "n_messages", (F.col("_lower") / 2 + F.col("_upper") / 2).alias("median_price"))


def price_drift(feed: DataFrame, export: DataFrame, key: str = KEY, price: str = "price", ranges: int | None = None) -> DataFrame:
    """(key, n_feed, n_export, distance) of every key with prices in both tables.

    ``distance`` is the largest gap between the shares of prices up to any x, the
    Kolmogorov-Smirnov distance: 0 for equal distributions, 1 if they do not overlap.
    """
    sides = feed.select(key, price, F.lit(1).alias("n_feed"), F.lit(0).alias("n_export")).unionByName(
        export.select(key, price, F.lit(0).alias("n_feed"), F.lit(1).alias("n_export"))
    )
    both = ["n_feed", "n_export"]
    counts = sides.where(F.col(key).isNotNull()).groupBy(key, price).agg(*[F.sum(c).alias(c) for c in both])
    sizes = counts.groupBy(key).agg(*[F.sum(c).alias(f"_all_{c}") for c in both]).where("_all_n_feed > 0 AND _all_n_export > 0")
    placed = running_totals(counts, [key], price, both, ranges).join(sizes, key)
    gap = F.abs(F.col("n_feed") / F.col("_all_n_feed") - F.col("n_export") / F.col("_all_n_export"))
    return placed.groupBy(key).agg(
        F.max("_all_n_feed").alias("n_feed"), F.max("_all_n_export").alias("n_export"), F.max(gap).alias("distance")
    )


def price_quantiles(prices: DataFrame, group: list[str], shares: dict[str, float], price: str = "price", ranges: int | None = None) -> DataFrame:
    """(group, n, one column for each of ``shares``) with quantiles of the prices' natural logarithms.

    A quantile lies at place share * (n - 1) of the ascending order, counted from
    0, and is interpolated linearly between its neighbours.  Prices must be positive.
    """
    counts = prices.groupBy(*group, price).agg(F.count(F.lit(1)).alias("upto"))
    sizes = counts.groupBy(*group).agg(F.sum("upto").alias("n"))
    placed = running_totals(counts, group, price, ["upto"], ranges).join(sizes, group)
    ends, found = [], []
    for name, share in shares.items():
        place = share * (F.col("n") - 1)
        for end, at in (("low", F.floor(place)), ("high", F.ceil(place))):
            ends.append(F.min(F.when(F.col("upto") > at, F.log(price))).alias(f"_{end}_{name}"))
        part = place - F.floor(place)
        found.append((F.col(f"_low_{name}") * (1 - part) + F.col(f"_high_{name}") * part).alias(name))
    return placed.groupBy(*group, "n").agg(*ends).select(*group, "n", *found)


def plausible_prices(export: DataFrame, least: int = 20, reach: float = 3.0, key: str = KEY, price: str = "price") -> tuple[DataFrame, DataFrame]:
    """The range of believable prices (low_price, high_price): of each key, and of all keys together.

    A range goes from the lower quartile to the upper one of the logarithms and ``reach`` times
    their distance beyond.  Keys with fewer than ``least`` positive prices have none of their own.
    """
    positive = export.where(F.col(price) > 0).select(key, price)
    shares = {"q1": 0.25, "q3": 0.75}
    width = reach * (F.col("q3") - F.col("q1"))
    ends = [F.exp(F.col("q1") - width).alias("low_price"), F.exp(F.col("q3") + width).alias("high_price")]
    own = price_quantiles(positive.where(F.col(key).isNotNull()), [key], shares).where(F.col("n") >= least).select(key, *ends)
    return own, price_quantiles(positive.withColumn("_all", F.lit(0)), ["_all"], shares).select(*ends)
