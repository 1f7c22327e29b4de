"""Where jobs keep checkpoints, sinks, snapshots and intermediate tables.

Everything goes under the session's checkpoint folder (``spark.checkpoint.dir``
or ``SparkContext.setCheckpointDir``), which every executor and a restarted
driver can reach.  A local session without one gets a fresh temporary folder; a
cluster session without one is an error, because a machine-local folder would
lose data there.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; created only for a local session that has none."""
    context = spark.sparkContext
    chosen = context.getCheckpointDir() or context.getConf().get("spark.checkpoint.dir")
    if chosen:
        return chosen.rstrip("/")
    if not context.master.startswith("local[") and context.master != "local":
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    context.setCheckpointDir(tempfile.mkdtemp(prefix="keyflow-"))
    return context.getCheckpointDir().rstrip("/")


def new_workspace(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder for one run of a job."""
    return f"{shared_root(spark)}/keyflow/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder on shared storage and return it as read back.

    What it holds stays fixed, whatever happens to the tables it came from.
    """
    spark = df.sparkSession
    path = new_workspace(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def is_missing_path(error: AnalysisException) -> bool:
    """Whether a read failed only because nothing is stored there yet."""
    return error.getCondition() == "PATH_NOT_FOUND"
