"""Session settings for running the jobs on a cluster.

The plans rely on Spark's own machinery for scale: adaptive execution
re-plans joins and splits skewed partitions at run time, and the state store
keeps streaming state on executors.  These settings size it for the input.
"""

from __future__ import annotations

import math

MB = 1 << 20
# Target bytes per shuffle partition and per file split.
PARTITION_BYTES = 256 * MB
SPLIT_BYTES = 256 * MB


def cluster_settings(input_bytes: int, cores: int, streaming_state: bool = False) -> dict[str, str]:
    """Spark settings for an input of ``input_bytes`` on ``cores`` executor cores.

    Shuffle partitions start at the larger of 3 x cores and input /
    PARTITION_BYTES, so every partition fits comfortably in executor memory;
    adaptive execution then coalesces small ones and splits skewed ones.  Set
    ``streaming_state`` for a stateful stream: it keeps its number of partitions for
    good, so that follows the cores alone, and the RocksDB state store keeps
    large, never-expiring state (frequent-key summaries) off the JVM heap.
    """
    partitions = 3 * cores if streaming_state else max(3 * cores, math.ceil(input_bytes / PARTITION_BYTES))
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(PARTITION_BYTES // 2),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(SPLIT_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": str(64 * MB),
        "spark.sql.execution.arrow.maxRecordsPerBatch": "10000",
    }
    if streaming_state:
        conf["spark.sql.streaming.stateStore.providerClass"] = (
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
        )
    return conf


def apply_settings(builder, conf: dict[str, str]):
    """Add ``conf`` to a ``SparkSession.builder``; returns the builder."""
    for key, value in conf.items():
        builder = builder.config(key, value)
    return builder
