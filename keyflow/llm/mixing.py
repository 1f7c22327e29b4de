"""Mix sources to target weights by whole documents, in words.

Each source gets a share of all words by its weight, up to ``most`` times its
own size.  Whole passes over the source come first.  What is left of its budget
is a subset-sum problem over the number of documents of each size: most of it is
spread in proportion, and a bounded knapsack fills the rest to the word.  Which
documents of a size are taken once more follows from a seed.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.ranking import ranked_within
from keyflow.llm.stage import text_of, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = r"[^\x20\x09-\x0D]+"


def knapsack(sizes: np.ndarray, spare: np.ndarray, budget: int) -> dict[int, int]:
    """How many of each size to take so that their sum comes closest below ``budget``."""
    reach, steps = 1, []
    full = (1 << (budget + 1)) - 1
    for i, (size, count) in enumerate(zip(sizes.tolist(), spare.tolist())):
        count, chunk = min(count, budget // size), 1
        while count and not reach >> budget & 1:
            chunk = min(chunk, count)
            steps.append((i, chunk, size * chunk, reach))
            reach |= reach << size * chunk & full
            count, chunk = count - chunk, chunk * 2
    at, taken = reach.bit_length() - 1, dict[int, int]()
    for i, chunk, width, before in reversed(steps):
        if not before >> at & 1:
            taken[i] = taken.get(i, 0) + chunk
            at -= width
    return taken


def extra_documents(sizes: np.ndarray, counts: np.ndarray, budget: int, reserve: int = 8192) -> np.ndarray:
    """How many documents of each size to take for ``budget`` words, each at most once.

    A proportional share of every size comes first, then single documents from
    the longest down until about ``reserve`` words are left for the knapsack.
    """
    total = int((sizes * counts).sum())
    if budget <= 0 or not total:
        return np.zeros_like(counts)
    taken = np.minimum(counts, np.floor(counts * (budget / total)).astype(counts.dtype))
    left = budget - int((sizes * taken).sum())
    for i in np.argsort(-sizes, kind="stable"):
        if sizes[i] and left > reserve and (more := min(int(counts[i] - taken[i]), (left - reserve) // int(sizes[i]))):
            taken[i] += more
            left -= more * int(sizes[i])
    fits = np.flatnonzero((sizes > 0) & (sizes <= left) & (counts > taken))
    for i, more in knapsack(sizes[fits], (counts - taken)[fits], left).items():
        taken[fits[i]] += more
        left -= more * int(sizes[fits[i]])
    over = np.flatnonzero((sizes > 0) & (counts > taken) & (sizes < 2 * left))
    if len(over):
        taken[over[np.argmin(np.abs(sizes[over] - left))]] += 1
    return taken


def targets(sources: DataFrame, weights: tuple[float, ...], most: float) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Weights repeat over the sources in code-point order, null last.  All sizes
    are shared by weight; a target stops at ``most`` times its source, and the
    excess goes to the others by weight.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighed = sources.withColumn("w", F.get(cycle, (F.row_number().over(order) - 1) % len(weights)))
    weighed = weighed.withColumn("cap", F.col("source_size") * F.lit(float(most))).withColumn("ratio", F.col("cap") / F.col("w"))
    by_ratio = Window.orderBy("ratio", F.col("source").asc_nulls_last())
    everything = Window.partitionBy()
    level = (F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(by_ratio.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))) / (
        F.sum("w").over(by_ratio.rowsBetween(0, Window.unboundedFollowing))
    )
    levelled = weighed.withColumn("level", level)
    share = F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything)
    return levelled.withColumn("target", F.least("cap", F.col("w") * F.coalesce(share, F.lit(float("inf"))))).select(
        *sources.columns, "target"
    )


def _chosen(pdf: pd.DataFrame) -> pd.DataFrame:
    """For one source's table of sizes: whole passes, and documents taken once more."""
    total, target = int(pdf["source_size"].iloc[0]), float(pdf["target"].iloc[0])
    passes = int(target // total) if total else 0
    pdf = pdf.sort_values("size")
    pdf["passes"] = passes
    pdf["extra"] = extra_documents(
        pdf["size"].to_numpy(), pdf["n"].to_numpy(), round(target) - passes * total
    )
    return pdf[["source", "size", "source_size", "target", "passes", "extra"]]


def mix(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 0,
    id: str = "doc_id", text: str = "text", source: str = "source",
) -> DataFrame:
    """(id, size, source_size, target, taken) for every row: ``taken`` words, repeats counted.

    Sizes are words split at ASCII white space; a text without words is never
    taken.  No document is taken more than ``most`` times, and runs with the same
    ``seed`` agree.  One row per source and size leaves the shuffle, whatever
    the number of documents.
    """
    sized = written(
        docs.select(F.col(id), F.col(source).cast("string").alias("source"), F.regexp_count(text_of(text), F.lit(WORD)).cast("long").alias("size")),
        "document-sizes",
    )
    histogram = sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n"))
    histogram = written(histogram, "size-counts")
    totals = targets(histogram.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size")), weights, most)
    totals = totals.withColumnRenamed("source", "_source")
    known = histogram.join(totals, F.col("source").eqNullSafe(F.col("_source"))).drop("_source")
    chosen = written(
        known.groupBy("source").applyInPandas(
            _chosen, "source string, size long, source_size long, target double, passes int, extra long"
        ),
        "size-choices",
    ).withColumnsRenamed({"source": "_source", "size": "_size"})
    ranked = ranked_within(sized, ["source", "size"], [id], "_rank", seed)
    times = F.col("passes") + F.when(F.col("_rank") < F.col("extra"), 1).otherwise(0)
    same = F.col("source").eqNullSafe(F.col("_source")) & (F.col("size") == F.col("_size"))
    return ranked.join(chosen, same).select(
        id, "size", "source_size", "target", (F.col("size") * times).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), most: int = 3, seed: int = 0,
                    id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The rows of ``docs`` repeated as often as the mix takes them.

    Ids should be unique; rows that repeat an id share its smallest count.
    """
    taken = mix(docs, weights, most, seed, id, text, source).where("taken > 0")
    times = taken.groupBy(F.col(id).alias("at")).agg(F.min(F.col("taken") / F.col("size")).cast("int").alias("times"))
    # The table's own columns travel in a struct, so none can clash with these.
    joined = docs.select(F.struct("*").alias("row"), F.col(id).alias("id")).join(times, F.col("id").eqNullSafe(F.col("at")))
    return joined.select("row", F.explode(F.sequence(F.lit(1), F.col("times")))).select("row.*")
