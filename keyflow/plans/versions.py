"""Versioned folders: replace a stored artifact in one step.

A root folder holds immutable versions ``v<millis>-<id>/`` and a commit
record per finished version under ``commits/``.  Readers take the newest
committed version, which always ranks above the one it replaces, whatever the
writer's clock says, so a replacement becomes visible at once and completely,
and a half-written version is never read.  A writer may remove the version that
it replaces if the same process wrote that one.  Versions of earlier runs stay for rollback
until a retention job outside this library removes them.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from keyflow.plans.workspace import is_missing_path


def new_version_name(last: str | None) -> str:
    """A name that sorts after ``last``, whatever the writer's clock says."""
    after = int(last[1:16]) + 1 if last else 0
    return f"v{max(after, int(time.time() * 1000)):015d}-{uuid.uuid4().hex[:8]}"


#: Versions that this process has committed, the only ones it may remove.
_own_versions: set[str] = set()


def _remove(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


def commit_version(spark: SparkSession, root: str, write: Callable[[str], None], keep_replaced: bool = True) -> str:
    """Write a new version with ``write(path)``, then commit it; returns its path.

    Without ``keep_replaced`` the version before it is removed if this process wrote it.
    """
    last = current_version(spark, root)
    name = new_version_name(last and last.rpartition("/")[2])
    path = f"{root.rstrip('/')}/{name}"
    write(path)
    spark.createDataFrame([(name,)], "value STRING").coalesce(1).write.mode("errorifexists").text(
        f"{root.rstrip('/')}/commits/{name}"
    )
    if not keep_replaced and last in _own_versions:
        replaced = last.rpartition("/")[2]
        _remove(spark, f"{root.rstrip('/')}/commits/{replaced}")
        _remove(spark, last)
        _own_versions.remove(last)
    _own_versions.add(path)
    return path


def current_version(spark: SparkSession, root: str) -> str | None:
    """Path of the newest committed version, or None."""
    try:
        names = spark.read.text(f"{root.rstrip('/')}/commits/*")
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return None
    newest = names.agg(F.max("value")).first()[0]
    return None if newest is None else f"{root.rstrip('/')}/{newest}"
