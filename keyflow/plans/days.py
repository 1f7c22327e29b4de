"""Reports stored by day, where a new run replaces the days that it covers.

Every run writes its days to a folder of its own and then records them.  Readers
take each day from the newest run that has it, so running a report again adds
no row twice, and a run that failed halfway is never read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.plans.versions import new_version_name
from keyflow.plans.workspace import is_missing_path


def _recorded(spark: SparkSession, root: str) -> DataFrame | None:
    try:
        return spark.read.schema("version STRING, day DATE").parquet(f"{root}/runs/*")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None


def write_days(spark: SparkSession, root: str, report: DataFrame) -> None:
    """Store ``report``, which has a column ``day``, in place of the days it covers."""
    runs = _recorded(spark, root)
    name = new_version_name(None if runs is None else runs.agg(F.max("version")).first()[0])
    folder = f"{root}/version={name}"
    report.repartition("day").write.mode("errorifexists").partitionBy("day").parquet(folder)
    days = spark.read.schema(report.schema).parquet(folder).select(F.lit(name).alias("version"), "day").distinct()
    days.coalesce(1).write.mode("errorifexists").parquet(f"{root}/runs/{name}")


def read_days(spark: SparkSession, root: str, schema: str) -> DataFrame:
    """The report with the columns of ``schema``, each day from the newest run that has it."""
    runs = _recorded(spark, root)
    if runs is None:
        raise FileNotFoundError(f"no finished report under {root}")
    newest = runs.groupBy("day").agg(F.max("version").alias("version"))
    names = [c.split()[0] for c in schema.split(",")]
    stored = spark.read.schema(f"{schema}, version STRING").option("basePath", root).parquet(f"{root}/version=*")
    return stored.join(newest, ["day", "version"], "left_semi").select(*names)
