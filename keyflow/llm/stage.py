"""Intermediate tables on shared storage, and row numbers that stay put."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.plans.workspace import new_workspace


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and return it as read back.

    Work before this point is done once, and is not lost with an executor.
    """
    spark = df.sparkSession
    path = new_workspace(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def text_of(column: str = "text") -> F.Column:
    """The text column with null read as the empty text."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def evenly_joined(rows: DataFrame, few: DataFrame, on: dict[str, str], count: str, spread: str, how: str = "inner") -> DataFrame:
    """Join each of ``rows`` with the row of ``few`` for its key, however many share the key.

    ``on`` maps key columns of ``rows`` to those of ``few``, whose ``count`` tells how
    many rows have the key.  A key that would fill more than an average partition is
    dealt to several by a hash of ``spread``.  As there are fewer such keys than
    partitions, only they are broadcast.  ``few`` is read three times and should be a stored table.
    """
    total = few.agg(F.sum(count)).first()[0] or 1
    share = F.ceil(F.col(count) * F.lit(partitions(rows.sparkSession)) / F.lit(total))
    sized = few.withColumn("_parts", share)
    large = sized.where("_parts > 1").select(*[F.col(b).alias(f"_of_{b}") for b in on.values()], F.col("_parts").alias("_dealt"))
    same = [F.col(a) == F.col(f"_of_{b}") for a, b in on.items()]
    part = F.coalesce(F.pmod(F.xxhash64(F.lit(5), spread), "_dealt"), F.lit(0))
    dealt = rows.join(F.broadcast(large), same, "left").withColumn("_part", part).select(*rows.columns, "_part")
    copies = sized.withColumn("_to", F.explode(F.sequence(F.lit(0).cast("long"), F.col("_parts") - 1)))
    joined = dealt.join(copies, [*[F.col(a) == F.col(b) for a, b in on.items()], F.col("_part") == F.col("_to")], how)
    return joined.drop("_part", "_to", "_parts", count)
