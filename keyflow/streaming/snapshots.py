"""Per-micro-batch snapshot tables for ``foreachBatch`` sinks.

Each micro-batch writes its snapshot to ``root/batch_id=<n>/attempt=<id>``
with a fresh attempt id, so a batch that is re-run after a failure never
overwrites or deletes anything.  A finished attempt is then recorded under
``root/commits/``; readers take only recorded attempts, one per batch (a
re-run batch computes the same rows), so a half-written attempt is never read.  Writes go to the shared storage the caller
names, never to a machine-local folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from keyflow.plans.workspace import is_missing_path


def write_snapshot(rows: DataFrame, root: str, batch_id: int) -> str:
    """Write ``rows`` as the snapshot of ``batch_id``, then record it; returns the folder."""
    attempt = f"a{uuid.uuid4().hex}"
    folder = f"{root}/batch_id={int(batch_id)}/attempt={attempt}"
    rows.write.mode("errorifexists").parquet(folder)
    spark = rows.sparkSession
    spark.createDataFrame([(int(batch_id), attempt)], "batch_id BIGINT, attempt STRING").coalesce(1).write.mode(
        "errorifexists"
    ).parquet(f"{root}/commits/{int(batch_id)}-{attempt}")
    return folder


def read_snapshots(spark: SparkSession, root: str) -> DataFrame | None:
    """All snapshots with a ``batch_id`` column, one attempt per batch; None if none yet."""
    try:
        raw = spark.read.option("basePath", root).parquet(f"{root}/batch_id=*/attempt=*")
        commits = spark.read.parquet(f"{root}/commits/*")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None
    first = F.min("attempt").over(Window.partitionBy("batch_id"))
    chosen = commits.withColumn("_first", first).where(F.col("attempt") == F.col("_first")).drop("_first")
    return raw.join(chosen, ["batch_id", "attempt"], "left_semi").drop("attempt")


def snapshot_of(spark: SparkSession, root: str, batch_id: int) -> DataFrame | None:
    """The recorded snapshot of one batch (reads only that batch's folders), or None."""
    try:
        commits = spark.read.parquet(f"{root}/commits/{int(batch_id)}-*").collect()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None
    if not commits:
        return None
    attempt = min(r["attempt"] for r in commits)
    return spark.read.parquet(f"{root}/batch_id={int(batch_id)}/attempt={attempt}")


def latest_snapshot(spark: SparkSession, root: str, before: int | None = None) -> DataFrame | None:
    """Rows of the newest snapshot (optionally the newest before batch ``before``).

    Only the small commit records are listed; the data of a single batch is read.
    """
    try:
        commits = spark.read.parquet(f"{root}/commits/*")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None
    if before is not None:
        commits = commits.where(F.col("batch_id") < before)
    newest = commits.agg(F.max("batch_id")).first()[0]
    if newest is None:
        return None
    return snapshot_of(spark, root, int(newest)).withColumn("batch_id", F.lit(int(newest)))
