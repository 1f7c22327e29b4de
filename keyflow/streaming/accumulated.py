"""Tables that a stream keeps up to date by merging rows of equal keys.

A merge takes rows and returns fewer of the same shape: the newest row of
each key, or sums per key.  Merging merged rows again, in any order, gives what
merging all rows at once gives.  So every micro-batch merges only its own rows and
appends them, exactly once; readers merge what is stored.  From time to time the
stored rows are merged into one table, which bounds what readers have to merge.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.streaming.snapshots import latest_snapshot, read_snapshots, write_snapshot

Merge = Callable[[DataFrame], DataFrame]
#: Micro-batches between two merges of everything stored.
FOLD_EVERY = 500


def start_accumulating(
    stream: DataFrame, merge: Merge, root: str, checkpoint_path: str, trigger: str = "1 second", fold_every: int = FOLD_EVERY
) -> StreamingQuery:
    """Keep the merged rows of ``stream`` under ``root``; read them with :func:`accumulated`."""

    def store(batch: DataFrame, batch_id: int) -> None:
        write_snapshot(merge(batch), root, batch_id)
        if (batch_id + 1) % fold_every == 0:
            fold(batch.sparkSession, merge, root)

    writer = stream.writeStream.option("checkpointLocation", checkpoint_path).trigger(processingTime=trigger)
    return writer.foreachBatch(store).start()


def accumulated(spark: SparkSession, merge: Merge, root: str) -> DataFrame:
    """The merged rows of all micro-batches so far: the newest fold and the batches after it."""
    stored = read_snapshots(spark, root)
    if stored is None:
        raise FileNotFoundError(f"no finished micro-batch under {root}")
    folded = latest_snapshot(spark, f"{root}/folded")
    if folded is not None:
        through = folded.first()
        # A fold without rows covers nothing that later batches would repeat.
        if through is not None:
            stored = stored.where(F.col("batch_id") > through["batch_id"]).unionByName(folded)
    return merge(stored.drop("batch_id"))


def fold(spark: SparkSession, merge: Merge, root: str) -> None:
    """Merge everything stored into one table.  Nothing is deleted."""
    last = read_snapshots(spark, root).agg(F.max("batch_id")).first()[0]
    if last is not None:
        write_snapshot(accumulated(spark, merge, root), f"{root}/folded", int(last))
