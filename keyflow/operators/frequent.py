"""Frequent keys: Misra-Gries summaries per shard, their merge, and exact counts.

The counter rule (k counters): add 1 to the key's counter, creating it if
needed; if there are now more than k counters, subtract 1 from all of them,
the new one included, and drop those at 0.  After N messages every counter is
a lower bound on its key's true count, and misses it by at most
``(N - sum of counters) / (k + 1)``.

The rule is sequential, so it runs per shard (a topic partition) in offset
order.  The costly part, sorting messages and reading their keys, is done in parallel for
ranges of offsets; the rule then takes compact key numbers.  Summaries are mergeable: sum counters
per key over shards, subtract the (k+1)-th largest sum, keep positive results.
The merge reads at most shards x k rows.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

KEY = "neigh_key"
K = 5
# Offsets that one task sorts and packs at a time.
RANGE_OFFSETS = 1 << 18

# Ship this module's code with the functions Spark sends to Python workers,
# so executors need no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

SUMMARY_SCHEMA = StructType(
    [
        StructField("shard", LongType()),
        StructField("n_events", LongType()),
        StructField("keys", ArrayType(StringType())),
        StructField("counts", ArrayType(LongType())),
    ]
)


def update_counters(counters: dict[str, int], keys: np.ndarray, k: int) -> None:
    """Feed ``keys`` (in arrival order) to ``counters`` in place.

    Keys are factorised to integer codes and cut into runs of equal keys; a
    run of ``r`` arrivals is applied at once.  A new key facing full counters
    decrements them all until the smallest reach zero, then enters with what
    is left of its run, exactly as ``r`` single updates would.
    """
    if len(keys):
        apply_runs(counters, *key_runs(keys), k)


def key_runs(keys: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
    """The different keys, and the runs of equal ones: each run's key number and length."""
    codes, uniques = pd.factorize(keys)
    starts = np.concatenate(([0], np.flatnonzero(codes[1:] != codes[:-1]) + 1))
    return list(uniques), codes[starts], np.diff(np.append(starts, len(keys)))


def apply_runs(counters: dict[str, int], names: list[str], codes: np.ndarray, lengths: np.ndarray, k: int) -> None:
    """Feed runs of keys, as :func:`key_runs` gives them, to ``counters`` in place."""
    lookup = {name: i for i, name in enumerate(names)}
    cnt: dict[int, int] = {}
    for name, count in counters.items():
        code = lookup.get(name)
        if code is None:
            code = len(names)
            names.append(name)
        cnt[code] = count
    for code, run in zip(codes.tolist(), lengths.tolist()):
        have = cnt.get(code)
        if have is not None:
            cnt[code] = have + run
        elif len(cnt) < k:
            cnt[code] = run
        else:
            low = min(cnt.values())
            step = min(run, low)
            cnt = {c: v - step for c, v in cnt.items() if v > step}
            if run > low:
                cnt[code] = run - low
    counters.clear()
    counters.update({names[c]: v for c, v in cnt.items()})


def summary_row(shard, n_events: int, counters: dict[str, int]) -> dict:
    """A summary row with keys in UTF-8 byte order (= code point order)."""
    keys = sorted(counters)
    return {"shard": shard, "n_events": n_events, "keys": keys, "counts": [counters[x] for x in keys]}


def _runs_of_ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each range of offsets, from rows sorted by shard, range and offset."""
    current, held = None, []

    def packed() -> pd.DataFrame:
        names, codes, lengths = key_runs(np.concatenate(held))
        row = {"shard": current[0], "range": current[1], "names": names, "codes": codes, "lengths": lengths}
        return pd.DataFrame([row])

    for pdf in batches:
        for place, rows in pdf.groupby(["shard", "range"], sort=False):
            if place != current:
                if held:
                    yield packed()
                current, held = place, []
            held.append(rows["key"].to_numpy(dtype=object))
    if held:
        yield packed()


RUNS = "shard BIGINT, range BIGINT, names ARRAY<STRING>, codes ARRAY<INT>, lengths ARRAY<INT>"


def offset_ranges(rows: DataFrame, tasks: int, offsets: int = RANGE_OFFSETS) -> DataFrame:
    """The keys of ``shard, seq, key`` rows as runs, one row for each shard and range of ``offsets`` offsets.

    Ranges are sorted in parallel, so a shard with many messages is spread over many tasks.
    """
    ranged = rows.withColumn("range", F.floor(F.col("seq") / F.lit(offsets)).cast("bigint"))
    return ranged.repartition(tasks, "shard", "range").sortWithinPartitions("shard", "range", "seq").mapInPandas(_runs_of_ranges, RUNS)


def _summaries_of_ranges(k: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, counters, n = None, {}, 0
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                if row.shard != shard:
                    if shard is not None:
                        yield pd.DataFrame([summary_row(shard, n, counters)])
                    shard, counters, n = row.shard, {}, 0
                apply_runs(counters, list(row.names), row.codes, row.lengths, k)
                n += int(row.lengths.sum())
        if shard is not None:
            yield pd.DataFrame([summary_row(shard, n, counters)])

    return run


def shard_summaries(
    keyed: DataFrame,
    key: str = KEY,
    shard: str = "msg_partition",
    seq: str = "msg_offset",
    k: int = K,
    split_offsets: int | None = None,
) -> DataFrame:
    """Each shard's own k-counter summary after all its messages, in ``seq`` order.

    Only the three needed columns are shuffled.  Ranges of offsets are sorted and
    packed in parallel; then one task for each shard reads about eight bytes for
    each run of equal keys, with O(k) state.  Returns ``shard, n_events, keys, counts``.

    With ``split_offsets`` every shard is cut into ranges of that many offsets,
    each with a summary of its own, so that the rule runs in parallel too; merging
    those summaries keeps the same error bounds but no longer reproduces the
    one-summary-per-partition result exactly.
    """
    shard_id = F.col(shard).cast("bigint")
    if split_offsets:
        shard_id = shard_id * F.lit(1 << 40) + F.floor(F.col(seq) / F.lit(split_offsets)).cast("bigint")
    rows = keyed.select(shard_id.alias("shard"), F.col(seq).alias("seq"), F.col(key).alias("key"))
    tasks = _shard_tasks(keyed)
    ordered = offset_ranges(rows, tasks).repartition(tasks, "shard").sortWithinPartitions("shard", "range")
    return ordered.mapInPandas(_summaries_of_ranges(k), SUMMARY_SCHEMA)


def _shard_tasks(df: DataFrame) -> int:
    """Task count for the per-shard pass.

    An explicit count keeps adaptive execution from coalescing the exchange,
    which would chain every shard through one task; twice the cores leaves few
    hash collisions between shards.
    """
    spark = df.sparkSession
    configured = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(configured, 2 * spark.sparkContext.defaultParallelism)


def merge_summaries(summaries: DataFrame, k: int = K, key: str = KEY) -> DataFrame:
    """Merge shard summaries into ``key, min_count, max_count`` (at most k rows).

    The input has one row per shard (``n_events, keys, counts``), so every
    window here runs over at most shards x k rows.
    """
    everything = Window.partitionBy()
    with_total = summaries.withColumn("_n", F.sum("n_events").over(everything))
    items = with_total.select(
        "_n", F.explode_outer(F.arrays_zip(F.col("keys").alias("k"), F.col("counts").alias("c"))).alias("_it")
    )
    sums = items.groupBy(F.col("_it.k").alias(key)).agg(
        F.sum("_it.c").alias("_sum"), F.max("_n").alias("_n")
    )
    sums = sums.withColumn("_n", F.max("_n").over(everything)).where(F.col(key).isNotNull())
    ranked = sums.withColumn("_rank", F.row_number().over(Window.orderBy(F.desc("_sum"), key)))
    kth = F.max(F.when(F.col("_rank") == k + 1, F.col("_sum"))).over(everything)
    kept = ranked.withColumn("min_count", F.col("_sum") - F.coalesce(kth, F.lit(0))).where(
        F.col("min_count") > 0
    )
    slack = F.floor((F.col("_n") - F.sum("min_count").over(everything)) / (k + 1))
    return kept.select(
        key,
        F.col("min_count").cast("bigint").alias("min_count"),
        (F.col("min_count") + slack).cast("bigint").alias("max_count"),
    )


def heavy_hitters(
    keyed: DataFrame,
    k: int = K,
    key: str = KEY,
    shard: str = "msg_partition",
    seq: str = "msg_offset",
    split_offsets: int | None = None,
) -> DataFrame:
    """Frequent keys with error bounds: per-shard summaries, then the merge."""
    return merge_summaries(shard_summaries(keyed, key, shard, seq, k, split_offsets), k, key)


def exact_key_counts(keyed: DataFrame, key: str = KEY, message_id: list[str] | None = None) -> DataFrame:
    """Per key: deliveries (copies included) and distinct messages."""
    ids = message_id or ["topic", "msg_partition", "msg_offset"]
    return keyed.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_deliveries"), F.count_distinct(*[F.col(c) for c in ids]).alias("n_messages")
    )


def top_keys(counts: DataFrame, n: int = 5, by: str = "n_messages", key: str = KEY) -> DataFrame:
    """The ``n`` keys with the largest ``by``, ranked; ties by key bytes ascending.

    ``orderBy().limit()`` plans as a per-partition top-n and a final merge, so
    no task sees more than n rows per partition.
    """
    top = counts.orderBy(F.desc(by), F.asc(key)).limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc(by), F.asc(key))).cast("int")
    return top.select(rank.alias("rank"), key, by)


def keys_above_support(keyed: DataFrame, support: float, key: str = KEY) -> DataFrame:
    """Every key whose share of the rows exceeds ``support``, exactly.

    Rows are first reduced to one count per key (kept for the second pass);
    the total is the sum of those counts.
    """
    counts = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("n_events")).persist()
    total = counts.agg(F.sum("n_events")).first()[0] or 0
    return counts.where(F.col("n_events") > F.lit(support) * F.lit(total)).select(
        key, "n_events", (F.col("n_events") / F.lit(total)).alias("share")
    )


def summary_accuracy(summary: DataFrame, keyed: DataFrame, key: str = KEY) -> DataFrame:
    """Each kept key's bounds beside its exact delivery count, and whether they hold."""
    exact = keyed.groupBy(key).agg(F.count(F.lit(1)).alias("true_count"))
    kept = summary.select(key, "min_count", "max_count")
    # The summary holds at most k rows.
    joined = exact.join(F.broadcast(kept), key, "inner")
    return joined.select(
        key,
        "min_count",
        "true_count",
        "max_count",
        ((F.col("min_count") <= F.col("true_count")) & (F.col("true_count") <= F.col("max_count"))).alias("within_bounds"),
    )
