"""Near-duplicate texts by SimHash and covering locality-sensitive hashing.

A text's fingerprint has 64 bits: the majority, bit by bit, of the hashes of its
word shingles.  To find fingerprints within a small distance, each is masked
in several ways and texts that agree under a mask are compared.  The masks are
built so that any ``distance`` differing bits are all hidden by some mask, so no
pair is missed.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from keyflow.llm.links import LINKS, LinkSet, components
from keyflow.llm.stage import evenly_joined, partitions, text_of, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SEED = 42


def simhash(text: str, shingle: int) -> int:
    """The fingerprint of a text as a signed 64-bit number; 0 when it has no words.

    A-Z are lower-cased, words are split at ASCII white space, and shingles are
    counted as often as they occur.
    """
    words = text.encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    if len(words) <= shingle:
        hashes = [xxh64_intdigest(joined, SEED)]
    else:
        after = list(accumulate(map(len, words), lambda end, size: end + 1 + size))
        starts = [0, *(end + 1 for end in after)]
        hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(starts, after[shingle - 1 :])]
    rows = np.array(hashes, np.uint64).view(np.uint8).reshape(-1, 8)
    ones = np.zeros(64, np.int64)
    for at in range(0, len(rows), 8192):
        ones += np.unpackbits(rows[at : at + 8192], axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(rows), bitorder="little").view(np.int64)[0])


def with_fingerprint(docs: DataFrame, shingle: int, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the SimHash of each text as a long."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle) for t in texts], dtype="int64")

    return docs.withColumn(name, fingerprint(text_of(text)))


def covering_masks(distance: int) -> list[int]:
    """Signed 64-bit masks of which at least one hides any ``distance`` bits.

    Bit i gets a non-zero vector over GF(2) of ``distance + 1`` elements; the mask
    of a vector v keeps the bits whose vectors have an odd product with v.  Any
    ``distance`` vectors leave a v that is orthogonal to all of them.
    """
    size = distance + 1
    vectors = [i % ((1 << size) - 1) + 1 for i in range(64)]
    masks = [sum(((u & v).bit_count() & 1) << i for i, u in enumerate(vectors)) for v in range(1, 1 << size)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def _compared(distance: int):
    """Link fingerprints within ``distance`` bits in each run of equal buckets."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links = LinkSet()
        held_bucket, held_print = np.empty(0, np.int64), np.empty(0, np.int64)

        def compare(bucket: np.ndarray, prints: np.ndarray) -> None:
            at = np.arange(len(bucket) - 1)
            step = 1
            while len(at := at[at + step < len(bucket)]) and len(at := at[bucket[at] == bucket[at + step]]):
                apart = np.bitwise_count((prints[at] ^ prints[at + step]).view(np.uint64))
                near = at[(apart <= distance) & (apart > 0)]
                links.add(prints[near], prints[near + step])
                step += 1

        for batch in batches:
            bucket = np.concatenate([held_bucket, batch["bucket"].to_numpy()])
            prints = np.concatenate([held_print, batch["print"].to_numpy()])
            if not len(bucket):
                continue
            cut = int(np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])[-1])
            compare(bucket[:cut], prints[:cut])
            held_bucket, held_print = bucket[cut:], prints[cut:]
        compare(held_bucket, held_print)
        yield links.batch()

    return run


def near_fingerprints(prints: DataFrame, distance: int, crowd: int = 4096) -> DataFrame:
    """Links (node, root) that join the distinct longs of ``print`` within ``distance`` bits.

    The links connect exactly the pairs within the distance; a group of near
    copies is linked as stars, never as all its pairs.  A bucket with more than
    ``crowd`` members is cut into blocks, and every two blocks meet in a group of
    their own, so one group never fills a task and still no pair is lost.
    """
    tables = F.array(*[F.struct(F.lit(i).alias("t"), F.lit(m).alias("mask")) for i, m in enumerate(covering_masks(distance))])
    masked = prints.select("print", F.explode(tables).alias("m")).select(
        "print", F.xxhash64("m.t", F.col("print").bitwiseAND(F.col("m.mask"))).alias("bucket")
    )
    crowded = written(
        masked.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > crowd)
        .select(F.col("bucket").alias("full"), F.ceil(F.col("n") / crowd).alias("blocks")),
        "crowded",
    )
    block = F.pmod(F.xxhash64(F.lit(1), "print"), F.col("blocks"))
    dealt = masked.join(crowded, F.col("bucket") == F.col("full"), "left").select(
        "print",
        F.when(F.col("blocks").isNull(), F.array("bucket"))
        .otherwise(
            F.transform(
                F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                lambda other: F.xxhash64("bucket", F.least(block, other), F.greatest(block, other)),
            )
        )
        .alias("buckets"),
    )
    buckets = dealt.select("print", F.explode("buckets").alias("bucket"))
    sorted_runs = buckets.repartition(partitions(prints.sparkSession), "bucket").sortWithinPartitions("bucket")
    return sorted_runs.mapInArrow(_compared(distance), LINKS)


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 4, distance: int = 4, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(id, fingerprint long, component_id) for each row of ``docs``.

    Rows are linked when their fingerprints differ in at most ``distance`` bits;
    component_id is the smallest id reachable through links.  Texts without
    words share fingerprint 0 and are linked like any other.  A component of
    null ids only has a null component_id.
    """
    hashed = written(with_fingerprint(docs, shingle, text).select(id, "fingerprint"), "fingerprints")
    distinct = written(
        hashed.groupBy(F.col("fingerprint").alias("print")).agg(F.min(id).alias("first"), F.count(F.lit(1)).alias("copies")), "distinct-fingerprints"
    )
    roots = components(near_fingerprints(distinct, distance))
    rooted = distinct.join(roots, F.col("print") == F.col("node"), "left").select(
        "print", "first", "copies", F.coalesce("root", "print").alias("root")
    )
    rooted = written(rooted, "rooted-fingerprints")
    lowest = written(
        rooted.groupBy(F.col("root").alias("top")).agg(F.min("first").alias("component_id"), F.count(F.lit(1)).alias("members")),
        "lowest-ids",
    )
    named = evenly_joined(rooted, lowest, {"root": "top"}, "members", "print")
    named = written(named.select("print", "component_id", "copies"), "named-fingerprints")
    return evenly_joined(hashed, named, {"fingerprint": "print"}, "copies", id).select(id, "fingerprint", "component_id")


def without_near_duplicates(docs: DataFrame, shingle: int = 4, distance: int = 4, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Keep the row with the smallest id of each near-duplicate group, all columns.

    ``id`` should be unique; rows that repeat the kept id all stay, and rows with a
    null id stay only if their whole group has none.
    """
    groups = near_duplicate_groups(docs, shingle, distance, id, text)
    kept = groups.where(F.col(id).eqNullSafe(F.col("component_id"))).select(F.col(id).alias("_kept")).distinct()
    return docs.join(kept, docs[id].eqNullSafe(kept["_kept"]), "left_semi")
