"""Misra-Gries summaries carried across micro-batches in Spark state.

``applyInPandasWithState`` keeps one summary per shard (topic partition):
at most k counters, the shard's message count and a version that rises with
every update.  State is checkpointed, so a restarted query continues its
counts instead of starting over.  State never expires: the summary covers the
whole stream since the start.

Within a micro-batch Spark does not promise row order, so the shard's rows
of that batch are sorted by offset before the counter rule runs.  They take
12 bytes each, and the source's per-trigger limit (``maxBytesPerTrigger`` or
``maxOffsetsPerTrigger``) bounds their number.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from keyflow.operators.frequent import K, KEY, merge_summaries, update_counters
from keyflow.plans.workspace import is_missing_path
from keyflow.streaming.snapshots import latest_snapshot, snapshot_of, write_snapshot

# Ship this module's code with the functions Spark sends to Python workers.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Keys handed to the counter rule at a time.
CHUNK = 1_000_000
STATE_SCHEMA = "keys ARRAY<STRING>, counts ARRAY<BIGINT>, n_events BIGINT, version BIGINT"
OUTPUT_SCHEMA = "shard INT, n_events BIGINT, keys ARRAY<STRING>, counts ARRAY<BIGINT>, version BIGINT"


def _step(k: int):
    def step(group: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        shard = int(group[0])
        if state.exists:
            keys, counts, n, version = state.get
            counters = dict(zip(keys, (int(c) for c in counts)))
            n, version = int(n), int(version)
        else:
            counters, n, version = {}, 0, 0
        # Twelve bytes a row: its offset, and the number of its key.
        numbers: dict[str | None, int] = {}
        seqs, codes = [np.empty(0, np.int64)], [np.empty(0, np.int32)]
        for batch in batches:
            local, names = pd.factorize(batch["key"])
            places = np.array([numbers.setdefault(x, len(numbers)) for x in names], np.int32)
            seqs.append(batch["seq"].to_numpy(np.int64))
            codes.append(places[local])
        order = np.argsort(np.concatenate(seqs), kind="stable")
        arrived, names = np.concatenate(codes)[order], np.array([*numbers, None], dtype=object)
        for at in range(0, len(arrived), CHUNK):
            update_counters(counters, names[arrived[at : at + CHUNK]], k)
        n += len(arrived)
        version += 1
        ordered = sorted(counters)
        counts_out = [counters[x] for x in ordered]
        state.update((ordered, counts_out, n, version))
        yield pd.DataFrame(
            {"shard": [shard], "n_events": [n], "keys": [ordered], "counts": [counts_out], "version": [version]}
        )

    return step


def shard_summaries_stream(
    keyed: DataFrame,
    key: str = KEY,
    shard: str = "msg_partition",
    seq: str = "msg_offset",
    k: int = K,
) -> DataFrame:
    """Streaming per-shard summaries: one updated row per shard that got data."""
    rows = keyed.select(
        F.col(shard).cast("int").alias("shard"), F.col(seq).alias("seq"), F.col(key).alias("key")
    )
    return rows.groupBy("shard").applyInPandasWithState(
        _step(k), OUTPUT_SCHEMA, STATE_SCHEMA, "update", GroupStateTimeout.NoTimeout
    )


def snapshot_writer(spark: SparkSession, snapshot_root: str, k: int = K, key: str = KEY):
    """A ``foreachBatch`` function storing shard states and the merged summary.

    ``shards/`` holds every shard's latest state as of the batch (the previous
    snapshot updated with this batch's rows); ``merged/`` holds the merged
    summary.  Both are tiny: shards x k rows.
    """
    shards_root = f"{snapshot_root}/shards"
    merged_root = f"{snapshot_root}/merged"

    def write(batch: DataFrame, batch_id: int) -> None:
        updates = batch.select("shard", "n_events", "keys", "counts", "version")
        # Spark starts batch n only after batch n-1 committed, and every batch
        # stores all shards, so batch n-1's snapshot is the state before this one.
        previous = snapshot_of(spark, shards_root, batch_id - 1) if batch_id > 0 else None
        if batch_id > 0 and previous is None:
            raise RuntimeError(f"the snapshot of batch {batch_id - 1} is missing under {shards_root}")
        if previous is not None:
            updates = updates.unionByName(previous)
        newest = F.max("version").over(Window.partitionBy("shard"))
        current = updates.withColumn("_v", newest).where(F.col("version") == F.col("_v")).drop("_v")
        folder = write_snapshot(current, shards_root, batch_id)
        merged = merge_summaries(spark.read.parquet(folder), k, key)
        write_snapshot(merged, merged_root, batch_id)

    return write


def _has_started(spark: SparkSession, checkpoint_path: str) -> bool:
    try:
        return not spark.read.text(f"{checkpoint_path}/metadata").isEmpty()
    except AnalysisException as error:
        if not is_missing_path(error):
            raise
        return False


def start_heavy_hitters_stream(
    keyed: DataFrame,
    snapshot_root: str,
    checkpoint_path: str,
    trigger: str = "1 second",
    k: int = K,
    key: str = KEY,
) -> StreamingQuery:
    """Run the stateful summary with a snapshot per micro-batch."""
    spark = keyed.sparkSession
    if latest_snapshot(spark, f"{snapshot_root}/shards") is not None and not _has_started(spark, checkpoint_path):
        raise ValueError(f"{snapshot_root} holds the snapshots of another query; use a new folder")
    summaries = shard_summaries_stream(keyed, key=key, k=k)
    return (
        summaries.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_path)
        .trigger(processingTime=trigger)
        .foreachBatch(snapshot_writer(spark, snapshot_root, k, key))
        .start()
    )


def latest_merged_summary(spark: SparkSession, snapshot_root: str) -> DataFrame | None:
    """The merged summary of the newest micro-batch."""
    snap = latest_snapshot(spark, f"{snapshot_root}/merged")
    return None if snap is None else snap.drop("batch_id")


def latest_shard_states(spark: SparkSession, snapshot_root: str) -> DataFrame | None:
    """Every shard's summary as of the newest micro-batch."""
    snap = latest_snapshot(spark, f"{snapshot_root}/shards")
    return None if snap is None else snap.drop("batch_id")
