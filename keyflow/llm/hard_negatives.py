"""Find hard negatives: rows of another label that score almost as high as an anchor's nearest rows.

Scores are inner products of vectors rounded down to whole numbers, so they are exact.  Every
vector's angles to a few reference directions are stored.  Two vectors' angles to
one reference bound the angle between them, and with their norms that bounds
their score.  Vectors are kept in tiles of similar angles; an anchor is scored
only against tiles whose bounds reach the scores it looks for.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.stage import written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

NO_ID = 2**63 - 1
MET = "anchor long, place int, row long, id long, score long"
FIELDS = ["row", "id", "label", "vector", "norm", "angles"]


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def measured(rows: np.ndarray, references: np.ndarray, scale: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Whole-number vectors, their norms, and their angles to the reference directions."""
    whole = np.floor(rows * scale)
    norms = np.linalg.norm(whole, axis=1)
    units = whole / np.where(norms > 0, norms, 1)[:, None]
    return whole, norms, np.arccos((units @ references.T).clip(-1, 1))


def scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows of whole numbers.

    Doubles hold them as long as no sum can pass 2**53; beyond that Python's numbers do.
    """
    if len(a) and len(b) and np.linalg.norm(a, axis=1).max() * np.linalg.norm(b, axis=1).max() >= 2**52:
        exact = np.frompyfunc(int, 1, 1)
        found = exact(a) @ exact(b).T
        if max(found.max(), -found.min()) >= 2**56:
            raise OverflowError("scores pass 2**56; use a smaller scale")
        return found.astype(np.int64)
    return (a @ b.T).astype(np.int64)


class Tiles:
    """A block of vectors in tiles, with the range of norms, labels and angles in each."""

    def __init__(self, parts: list[dict[str, np.ndarray]], size: int = 256):
        rows = {name: np.concatenate([p[name] for p in parts]) for name in FIELDS}
        near = rows["angles"].argmin(axis=1)
        order = np.lexsort((rows["angles"].min(axis=1), near, rows["label"]))
        self.rows = {name: column[order] for name, column in rows.items()}
        self.starts = np.arange(0, len(order), size)
        self.size = size
        angles, norms, labels = self.rows["angles"], self.rows["norm"], self.rows["label"]
        self.low, self.high = np.minimum.reduceat(angles, self.starts), np.maximum.reduceat(angles, self.starts)
        self.short, self.long = np.minimum.reduceat(norms, self.starts), np.maximum.reduceat(norms, self.starts)
        self.first, self.last = labels[self.starts], np.maximum.reduceat(labels, self.starts)

    def bounds(self, angles: np.ndarray, norms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The least and the largest score that each asking vector can have in each tile."""
        own = angles[:, None, :]
        least = np.maximum(own - self.high, self.low - own).max(axis=2).clip(0)
        most = (own + self.high).min(axis=2).clip(0, np.pi)
        top, bottom = np.cos(least), np.cos(most)
        high = top * np.where(top > 0, self.long, self.short) * norms[:, None]
        low = bottom * np.where(bottom > 0, self.short, self.long) * norms[:, None]
        # Angles are rounded; the slack is far above what that can change.
        slack = 1 + 1e-6 * norms[:, None] * self.long
        return low - slack, high + slack

    def tile(self, at: int) -> dict[str, np.ndarray]:
        part = slice(self.starts[at], self.starts[at] + self.size)
        return {name: column[part] for name, column in self.rows.items()}


def _first(found: list[tuple], keep: int) -> list[np.ndarray]:
    """Of (asking, row, id, score) the ``keep`` best for each asking vector, highest score first."""
    asking, row, id, score = (np.concatenate(c) for c in zip(*found))
    order = np.lexsort((row, id, -score, asking))
    asking, row, id, score = asking[order], row[order], id[order], score[order]
    kept = np.arange(len(order)) - np.searchsorted(asking, asking) < keep
    return [asking[kept], row[kept], id[kept], score[kept]]


NONE = tuple(np.empty(0, np.int64) for _ in range(4))


def nearest_alike(tiles: Tiles, asked: dict[str, np.ndarray], keep: int) -> tuple[np.ndarray, ...]:
    """The ``keep`` best rows of each asking vector's own label, itself left out."""
    floor = np.full(len(asked["row"]), -(2**63), np.int64)
    high = tiles.bounds(asked["angles"], asked["norm"])[1]
    found = [NONE]
    for t in np.argsort(-high.max(axis=0)):
        able = (high[:, t] >= floor) & (tiles.first[t] <= asked["label"]) & (asked["label"] <= tiles.last[t])
        asking = np.flatnonzero(able)
        if not len(asking):
            continue
        own = tiles.tile(t)
        score = scores(asked["vector"][asking], own["vector"])
        alike = (asked["label"][asking, None] == own["label"]) & (asked["row"][asking, None] != own["row"])
        if score.shape[1] >= keep:
            reached = np.partition(np.where(alike, score, -(2**63)), -keep, axis=1)[:, -keep]
            floor[asking] = np.maximum(floor[asking], reached)
        x, y = np.nonzero(alike & (score >= floor[asking, None]))
        found.append((asking[x], own["row"][y], own["id"][y], score[x, y]))
    asking, row, id, score = _first(found, keep)
    return asking, np.zeros(len(row), np.int32), row, id, score


def nearest_unlike(tiles: Tiles, asked: dict[str, np.ndarray], keep: int, least: int, most: int) -> tuple[np.ndarray, ...]:
    """For each asking vector and each of its positives the ``keep`` best rows of other labels.

    Scores lie between ``least`` and ``most`` per cent of the positive's.
    """
    wanted = asked["wanted"]
    windows = [np.outer(scores, (least, most)) / 100 for scores in wanted]
    lowest, highest = np.array([w.min() for w in windows]), np.array([w.max() for w in windows])
    low, high = tiles.bounds(asked["angles"], asked["norm"])
    found = [NONE]
    for t in range(len(tiles.starts)):
        asking = np.flatnonzero((high[:, t] >= lowest) & (low[:, t] <= highest))
        if not len(asking):
            continue
        own = tiles.tile(t)
        score = scores(asked["vector"][asking], own["vector"])
        inside = (score >= lowest[asking, None]) & (score <= highest[asking, None])
        x, y = np.nonzero(inside & (asked["label"][asking, None] != own["label"]))
        found.append((asking[x], own["row"][y], own["id"][y], score[x, y]))
    asking, row, id, score = _first(found, NO_ID)
    starts = np.searchsorted(asking, np.arange(len(wanted) + 1))
    picked = [(np.empty(0, np.int64), np.empty(0, np.int32))]
    for a, (start, end) in enumerate(zip(starts, starts[1:])):
        falling = -100 * score[start:end]
        for place, positive in enumerate(wanted[a]):
            first = np.searchsorted(falling, -most * positive, side="left")
            last = np.searchsorted(falling, -least * positive, side="right")
            at = np.arange(start + first, start + min(last, first + keep))
            picked.append((at, np.full(len(at), place, np.int32)))
    at, place = (np.concatenate(c) for c in zip(*picked))
    return asking[at], place, row[at], id[at], score[at]


def _asked(blocks: DataFrame, anchors: DataFrame, find, chunk: int = 256) -> DataFrame:
    """Put every anchor to every block of vectors; tasks hold one block and pass anchors by in turn."""
    last = blocks.agg(F.max("block")).first()[0]
    if last is None:
        return blocks.sparkSession.createDataFrame([], MET)
    spread = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(last)))).withColumn("asks", F.lit(True))
    held = blocks.withColumn("asks", F.lit(False)).withColumn("wanted", F.lit(None).cast("array<long>"))
    columns = ["block", "asks", *FIELDS, "wanted"]
    met = held.select(*columns).unionByName(spread.select(*columns)).repartition("block").sortWithinPartitions("block", "asks")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, parts, tiles = None, [], None
        for batch in batches:
            turn = 2 * batch["block"].to_numpy().astype(np.int64) + batch["asks"].to_numpy(zero_copy_only=False)
            cuts = [0, *(np.flatnonzero(np.diff(turn)) + 1), len(turn)]
            for start, end in zip(cuts, cuts[1:]):
                if start == end:
                    continue
                block, asks = divmod(int(turn[start]), 2)
                if block != current:
                    current, parts, tiles = block, [], None
                for at in range(start, end, chunk if asks else end - start):
                    piece = batch.slice(at, min(chunk, end - at) if asks else end - at)
                    rows = {n: _matrix(piece[n]) if n in ("vector", "angles") else piece[n].to_numpy() for n in FIELDS}
                    if not asks:
                        parts.append(rows)
                    elif parts:
                        tiles = tiles or Tiles(parts)
                        rows["wanted"] = [w.values.to_numpy() if w.is_valid else None for w in piece["wanted"]]
                        asking, *rest = find(tiles, rows)
                        columns = [pa.array(c) for c in (rows["row"][asking], *rest)]
                        yield pa.RecordBatch.from_arrays(columns, names=["anchor", "place", "row", "id", "score"])

    return met.mapInArrow(run, MET)


def _ranked(found: DataFrame, keep: int) -> DataFrame:
    order = Window.partitionBy("anchor", "place").orderBy(F.desc("score"), "id", "row")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= keep)


def _references(rows: DataFrame, number: int) -> np.ndarray:
    """Directions of ``number`` different vectors, picked by their hash."""
    keys = rows.select(F.xxhash64("vector").alias("key")).distinct().orderBy("key").limit(number)
    picked = rows.select(F.xxhash64("vector").alias("at"), "vector").join(keys, F.col("at") == F.col("key")).groupBy("key").agg(F.min("vector").alias("vector"))
    found = np.array([r["vector"] for r in picked.orderBy("key").collect()], float)
    found = found / np.abs(found).max(axis=1, keepdims=True).clip(1e-300)
    return found / np.linalg.norm(found, axis=1, keepdims=True).clip(1e-300)


def _mined(rows: DataFrame, count: int, positives: int, negatives: int, least: int, most: int, scale: float, block: int, references: int) -> DataFrame:
    directions = _references(rows, references)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                whole, norms, angles = measured(_matrix(batch["vector"]), directions, scale)
                near = angles.argmin(axis=1)
                columns = [pa.array(list(whole)), pa.array(norms), pa.array(list(angles)), pa.array(near, pa.int32()), pa.array(angles.min(axis=1))]
                kept = [batch[n] for n in ("row", "id", "label", "anchor")]
                yield pa.RecordBatch.from_arrays(kept + columns, names=["row", "id", "label", "anchor", "vector", "norm", "angles", "near", "angle"])

    schema = "row long, id long, label long, anchor boolean, vector array<double>, norm double, angles array<double>, near int, angle double"
    stored = written(rows.mapInArrow(measure, schema), "angles")
    ranges = stored.repartitionByRange(-(-count // block), "near", "angle", "row")
    blocks = written(ranges.withColumn("block", F.spark_partition_id()), "angle-blocks")
    anchors = stored.where("anchor").withColumn("wanted", F.lit(None).cast("array<long>"))
    alike = written(_ranked(_asked(blocks, anchors, lambda t, q: nearest_alike(t, q, positives)), positives), "positives")
    wanted = alike.groupBy("anchor").agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).alias("found"))
    asking = anchors.drop("wanted", "anchor").join(
        wanted.select(F.col("anchor").alias("by"), F.col("found.score").alias("wanted")), F.col("row") == F.col("by")
    )
    unlike = _ranked(_asked(blocks, asking, lambda t, q: nearest_unlike(t, q, negatives, least, most)), negatives)
    known = alike.select(
        F.col("anchor").alias("by"), (F.col("rank") - 1).alias("at"), F.col("id").alias("positive"), F.col("score").alias("positive_score")
    )
    named = unlike.join(known, (F.col("anchor") == F.col("by")) & (F.col("place") == F.col("at")))
    ids = stored.where("anchor").select(F.col("row").alias("own"), F.col("id").alias("anchor_id"))
    real = lambda c: F.nullif(F.col(c), F.lit(NO_ID))
    return named.join(ids, F.col("anchor") == F.col("own")).select(
        real("anchor_id").alias("anchor_id"), real("positive").alias("positive_id"), "rank", real("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"),
    )


def hard_negatives(
    table: DataFrame, anchors: Column, positives: int = 5, negatives: int = 5, least: int = 80, most: int = 100, scale: float = 256,
    block: int = 8192, references: int = 32, id: str = "vec_id", vector: str = "embedding", label: str = "label",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score).

    A score is the inner product of two vectors whose components are
    floor(``scale`` * x).  An anchor is a row where the condition ``anchors`` holds; its positives are the
    ``positives`` highest-scoring other rows of its label.  For each positive come
    the ``negatives`` highest-scoring rows of other labels with ``least`` to
    ``most`` per cent of its score, ranked from 1.  Equal scores go by id, null ids last.

    Rows with a null label, or a vector that is null, empty or has a null or
    non-finite component, take no part, and only vectors of equal length meet.
    Labels are whole numbers.  Repeated rows count as rows of their own.  Scores of
    2**56 or more raise an error.
    """
    values = F.col(vector).cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & (F.size(values) > 0)
    rows = table.select(
        F.monotonically_increasing_id().alias("row"), F.coalesce(F.col(id).cast("long"), F.lit(NO_ID)).alias("id"),
        F.col(label).cast("long").alias("label"), F.coalesce(anchors, F.lit(False)).alias("anchor"), values.alias("vector"), usable.alias("usable"),
    )
    rows = written(rows.where(F.col("usable") & F.col("label").isNotNull()).drop("usable"), "vectors")
    found = None
    for width, count in map(tuple, rows.groupBy(F.size("vector")).count().collect()):
        same = _mined(rows.where(F.size("vector") == width), count, positives, negatives, least, most, scale, block, references)
        found = same if found is None else found.unionByName(same)
    if found is None:
        names = ["anchor_id long", "positive_id long", "rank int", "negative_id long", "positive_score long", "negative_score long"]
        found = table.sparkSession.createDataFrame([], ", ".join(names))
    return found
