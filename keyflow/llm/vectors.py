"""Near-duplicate vectors by cosine, compared in tiles of principal components.

Vectors are turned so that their first components carry most of the variance.
Blocks of vectors meet in pairs.  Within a pair, products of the leading
components are added up first; the rest of a product cannot exceed the product
of the two suffix norms, so a pair is dropped as soon as its bound falls below the
threshold.  What remains is checked on the vectors themselves.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.links import LinkSet, components
from keyflow.llm.stage import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MET = "a long, b long, n long"


def _rows(column: pa.Array) -> np.ndarray:
    """A batch of equally long lists as a matrix of doubles."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def principal_axes(vectors: DataFrame, vector: str = "vector") -> np.ndarray:
    """The axes of all unit vectors, largest variance first, one per column.

    Tasks add up their rows' products; one row per pair of components comes back.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0.0
        for batch in batches:
            if len(batch):
                rows = _unit(_rows(batch[vector]))
                total = total + rows.T @ rows
        flat = np.ravel(total) if np.ndim(total) else np.empty(0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(flat)), pa.int32()), pa.array(flat, pa.float64())], names=["place", "total"])

    sums = vectors.select(vector).mapInArrow(products, "place int, total double")
    found = sorted(map(tuple, sums.groupBy("place").agg(F.sum("total")).collect()))
    width = int(len(found) ** 0.5)
    return np.linalg.eigh(np.array([t for _, t in found]).reshape(width, width))[1][:, ::-1]


def near_pairs(a: np.ndarray, b: np.ndarray, axes: np.ndarray, threshold: float, tile: int = 1024, depth: int = 16):
    """Yield index arrays (i, j) of rows of ``a`` and ``b`` with cosine >= ``threshold``.

    ``depth`` components are added at a time for whole tiles until few pairs are
    left; those are then finished from the unit vectors, in double precision.
    """
    turned_a, turned_b = a @ axes, b @ axes
    steps = list(range(depth, a.shape[1], depth))
    rest_a = [np.linalg.norm(turned_a[:, s:], axis=1) for s in steps]
    rest_b = [np.linalg.norm(turned_b[:, s:], axis=1) for s in steps]
    for i in range(0, len(a), tile):
        for j in range(0, len(b), tile):
            rows, columns = slice(i, i + tile), slice(j, j + tile)
            total, done = 0.0, 0
            for s, ra, rb in zip(steps, rest_a, rest_b):
                total = total + turned_a[rows, done:s] @ turned_b[columns, done:s].T
                done = s
                x, y = np.nonzero(total + np.outer(ra[rows], rb[columns]) >= threshold - 1e-9)
                if len(x) <= total.size // 32:
                    break
            else:
                x, y = np.nonzero(total + turned_a[rows, done:] @ turned_b[columns, done:].T >= threshold - 1e-9)
            for at in range(0, len(x), 200_000):
                p, q = x[at : at + 200_000] + i, y[at : at + 200_000] + j
                near = np.einsum("ij,ij->i", a[p], b[q]) >= threshold
                yield p[near], q[near]


def _compared(axes: np.ndarray, threshold: float):
    """For two blocks (or one): each vector's number of partners, and links as stars."""

    def run(group: pa.Table) -> pa.Table:
        ids = group["row"].to_numpy()
        vectors = _unit(_rows(group["vector"].combine_chunks()))
        second = group["second"].to_numpy(zero_copy_only=False).astype(bool)
        alone = group["low"][0] == group["high"][0]
        left = np.flatnonzero(~second)
        right = left if alone else np.flatnonzero(second)
        counts, links = np.zeros(len(ids), np.int64), LinkSet()
        for i, j in near_pairs(vectors[left], vectors[right], axes, threshold):
            p, q = left[i], right[j]
            if alone:
                p, q = p[i < j], q[i < j]
            counts += np.bincount(p, minlength=len(ids)) + np.bincount(q, minlength=len(ids))
            links.add(ids[p], ids[q])
        a, b = links.reduce()
        some = counts > 0
        columns = [np.r_[a, ids[some]], np.r_[b, ids[some]], np.r_[np.zeros(len(a), np.int64), counts[some]]]
        return pa.table({n: pa.array(c, pa.int64()) for n, c in zip("abn", columns)})

    return run


def near_duplicate_vectors(
    table: DataFrame, threshold: float = 0.9, block: int = 4096, id: str = "vec_id", vector: str = "embedding"
) -> DataFrame:
    """(id, n_links, component_id, kept) for each row of ``table``.

    n_links counts the other rows with cosine of at least ``threshold``,
    component_id is the smallest id reachable through links, and kept marks it.
    Vectors that are null, empty, zero, or hold a null or non-finite component
    link with nothing, and only vectors of equal length are compared.  Each
    vector is sent once to every other block, never to a single task, and linked
    pairs stay inside the tasks.
    """
    values = F.col(vector).cast("array<double>")
    usable = F.coalesce(
        F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(values, lambda x: x != 0), F.lit(False)
    )
    numbered = written(
        table.select(F.col(id), F.when(usable, values).alias("vector"), F.monotonically_increasing_id().alias("row")), "vectors"
    )
    found = None
    sizes = numbered.where("vector is not null").groupBy(F.size("vector").alias("width")).count().collect()
    for width, count in map(tuple, sizes):
        same = numbered.where(F.size("vector") == width)
        axes = principal_axes(same)
        blocks = -(-count // block)
        own = F.pmod(F.xxhash64("row"), F.lit(blocks))
        dealt = same.select("row", "vector", own.alias("own"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
        low, high = F.least("own", "other"), F.greatest("own", "other")
        met = dealt.select("row", "vector", low.alias("low"), high.alias("high"), (F.col("own") > F.col("other")).alias("second"))
        pairs = met.groupBy("low", "high").applyInArrow(_compared(axes, threshold), MET)
        found = pairs if found is None else found.unionByName(pairs)
    if found is None:
        found = table.sparkSession.createDataFrame([], MET)
    found = written(found, "vector-links")
    roots = components(found.where("n = 0").select(F.col("a").alias("node"), F.col("b").alias("root")))
    counts = found.where("n > 0").groupBy(F.col("a").alias("at")).agg(F.sum("n").alias("n_links"))
    rooted = numbered.select(id, "row").join(roots, F.col("row") == F.col("node"), "left")
    rooted = rooted.join(counts, F.col("row") == F.col("at"), "left").select(
        id, F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("root", "row").alias("top")
    )
    rooted = written(rooted, "rooted-vectors")
    lowest = written(rooted.where("n_links > 0").groupBy(F.col("top").alias("under")).agg(F.min(id).alias("lowest")), "lowest-vectors")
    named = rooted.join(lowest, F.col("top") == F.col("under"), "left")
    component = F.when(F.col("n_links") > 0, F.col("lowest")).otherwise(F.col(id))
    return named.select(id, "n_links", component.alias("component_id"), component.eqNullSafe(F.col(id)).alias("kept"))
