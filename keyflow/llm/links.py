"""Connected components of links between items, locally and across the cluster."""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.stage import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LINKS = "node long, root long"


def stars(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links a-b by one link per node, to the smallest node it can reach."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = place[: len(a)], place[len(a) :]
    root = np.arange(len(nodes))
    while len(x):
        rx, ry = root[x], root[y]
        apart = rx != ry
        x, y, rx, ry = x[apart], y[apart], rx[apart], ry[apart]
        np.minimum.at(root, np.maximum(rx, ry), np.minimum(rx, ry))
        while not np.array_equal(above := root[root], root):
            root = above
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


class LinkSet:
    """Links found in one task, kept as stars so that memory follows nodes, not pairs."""

    def __init__(self, limit: int = 2_000_000):
        self.a, self.b, self.held, self.limit = [], [], 0, limit

    def add(self, a: np.ndarray, b: np.ndarray) -> None:
        if len(a):
            self.a.append(a)
            self.b.append(b)
            self.held += len(a)
            if self.held > self.limit:
                self.reduce()

    def reduce(self) -> tuple[np.ndarray, np.ndarray]:
        none = np.empty(0, np.int64)
        a, b = stars(np.concatenate([none, *self.a]), np.concatenate([none, *self.b]))
        self.a, self.b, self.held = [a], [b], 0
        return a, b

    def batch(self) -> pa.RecordBatch:
        a, b = self.reduce()
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["node", "root"])


def _reduced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    links = LinkSet()
    for batch in batches:
        links.add(batch["node"].to_numpy(), batch["root"].to_numpy())
    yield links.batch()


def _signature(links: DataFrame) -> tuple:
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(20,0)"))).first()
    return tuple(row)


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots: the smallest node it can reach.

    ``links`` has columns node and root, any two linked nodes in a row.  Every
    pass moves the larger neighbours of each node to its smallest one, then
    the smaller ones, so the number of passes grows with the logarithm of the
    longest chain.  Passes read and write tables of links; a node with very
    many links is a skewed join key, which adaptive execution splits.
    """
    found = written(
        links.where("node != root").mapInArrow(_reduced, LINKS), "links"
    )
    before = None
    while (now := _signature(found)) != before and now[0]:
        before = now
        both = found.unionByName(found.select(F.col("root").alias("node"), F.col("node").alias("root")))
        nearest = written(
            both.groupBy("node").agg(F.min("root").alias("low")).select(F.col("node").alias("at"), F.least("node", "low").alias("low")),
            "nearest",
        )
        raised = written(
            found.join(nearest, F.col("root") == F.col("at")).select("node", F.col("low").alias("root")).distinct(), "raised"
        )
        lowest = written(raised.groupBy(F.col("node").alias("at")).agg(F.min("root").alias("low")), "lowest")
        moved = raised.join(lowest, F.col("node") == F.col("at")).select(
            F.explode(
                F.when(F.col("root") == F.col("low"), F.array(F.struct("node", F.col("low").alias("root")))).otherwise(
                    F.array(F.struct(F.col("root").alias("node"), F.col("low").alias("root")))
                )
            ).alias("link")
        )
        found = written(moved.select("link.*").where("node != root").distinct(), "links")
    return found
