"""Number the rows of each group from 0 without sorting a group in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.stage import partitions


def ranked_within(df: DataFrame, keys: list[str], order: list[str], rank: str, seed: int = 0) -> DataFrame:
    """Add ``rank``: 0..n-1 within the rows that share ``keys``, in a seeded order.

    The order is that of a hash of ``order``.  Each group is cut into slices, which
    are ranges of the hash; rows are numbered within their slice, and the sizes of
    earlier slices are added.  So a group with a third of all rows is still spread
    over every task, and ranks do not depend on the number of slices.  ``df`` is
    read twice and should be a written table.  Null keys form a group of their own;
    rows equal in ``order`` are interchangeable.
    """
    slices = partitions(df.sparkSession)
    mixed = F.xxhash64(F.lit(seed), *order)
    df = df.withColumn("_slice", F.shiftright((F.shiftright(mixed, 32) + F.lit(2**31)) * F.lit(slices), 32).cast("int"))
    sizes = df.groupBy(*keys, "_slice").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(
        *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)],
        F.col("_slice").alias("_s"),
        F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_start"),
    )
    inside = Window.partitionBy(*keys, "_slice").orderBy(mixed, *order)
    numbered = df.withColumn("_row", F.row_number().over(inside) - 1)
    same = F.col("_slice") == F.col("_s")
    for i, k in enumerate(keys):
        same = same & F.col(k).eqNullSafe(F.col(f"_k{i}"))
    joined = numbered.join(starts, same)
    return joined.withColumn(rank, F.col("_start") + F.col("_row")).drop(
        "_slice", "_row", "_s", "_start", *[f"_k{i}" for i in range(len(keys))]
    )
