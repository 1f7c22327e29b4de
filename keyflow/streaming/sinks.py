"""Stream sinks and run control.

The append sink is Spark's Parquet file sink: its commit log makes every
micro-batch land exactly once, even when a batch is re-run after a failure,
and the query's checkpoint tracks source offsets so a restart resumes where
the last run stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from keyflow.streaming.snapshots import write_snapshot

DEFAULT_TRIGGER = "1 second"


def start_append_sink(
    stream: DataFrame,
    sink_path: str,
    checkpoint_path: str,
    trigger: str = DEFAULT_TRIGGER,
    name: str | None = None,
) -> StreamingQuery:
    """Append every row of ``stream`` to a Parquet table in processing-time micro-batches."""
    writer = (
        stream.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .trigger(processingTime=trigger)
    )
    if name:
        writer = writer.queryName(name)
    return writer.start(sink_path)


def start_watching(
    stream: DataFrame, printed_path: str, checkpoint_path: str, num_rows: int = 10, trigger: str = DEFAULT_TRIGGER
) -> StreamingQuery:
    """Print the size of every micro-batch and its first ``num_rows`` rows while the stream runs.

    Every row of the batch is computed.  What was printed is also stored, with ``batch_rows``,
    the size of its batch; read it with ``snapshots.read_snapshots``.
    """

    def show(batch: DataFrame, batch_id: int) -> None:
        kept = batch.persist()
        try:
            total = kept.count()
            first = batch.sparkSession.createDataFrame(kept.limit(num_rows).collect(), batch.schema)
            print(f"micro-batch {batch_id}: {total} rows", flush=True)
            if total:
                first.show(num_rows, truncate=False)
            write_snapshot(first.withColumn("batch_rows", F.lit(total).cast("bigint")), printed_path, batch_id)
        finally:
            kept.unpersist()

    return stream.writeStream.option("checkpointLocation", checkpoint_path).trigger(processingTime=trigger).foreachBatch(show).start()


def run_until_idle(query: StreamingQuery) -> StreamingQuery:
    """Let ``query`` process everything available now, then stop it."""
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    if query.exception() is not None:
        raise query.exception()
    return query
