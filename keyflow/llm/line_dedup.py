"""Remove repeated lines and passages: the earliest copy of each stays.

Whole lines are compared by a digest of their words.  Passages that lie inside
longer lines, or that are wrapped differently, are found by seeds: of every few
runs of words next to each other, the one with the smallest hash is a seed, so
two copies of a passage hold the same ones.  From the outermost seeds on, a copy
is compared with the earliest one word by word.  Offsets always refer to the
original text, in code points.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from keyflow.llm.stage import evenly_joined, text_of, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = re.compile(r"\S+")
SIDES = "row long, word int, side int, near array<string>, edges array<int>"


class WordHashes(dict):
    """Hashes of words; remembers a bounded number of them."""

    def __missing__(self, word: str) -> int:
        value = xxh3_64_intdigest(word.encode("utf-8", "replace"))
        if len(self) < 200_000:
            self[word] = value
        return value


def seeds(hashes: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and digests of the picked runs of ``size`` words.

    Of any ``size`` runs that start next to each other at least one is picked,
    by its digest alone, so passages of 2 * size - 1 words share a seed and the
    seeds of a passage leave no gap.
    """
    n = len(hashes) - size + 1
    if n < 1:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    runs = np.zeros(n, np.uint64)
    for i in range(size):
        runs = runs * np.uint64(0x9E3779B97F4A7C15) + hashes[i : n + i]
    runs ^= runs >> np.uint64(32)
    runs *= np.uint64(0xD6E8FEB86659FD93)
    runs ^= runs >> np.uint64(32)
    windows = max(1, n - size + 1)
    least = runs[:windows].copy()
    for i in range(1, min(size, n)):
        np.minimum(least, runs[i : windows + i], out=least)
    highest = np.zeros(n, np.uint64)
    for i in range(min(size, n)):
        np.maximum(highest[i : windows + i], least, out=highest[i : windows + i])
    places = np.flatnonzero(runs == highest)
    return places, runs[places]


def units(text: str, known: WordHashes, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows of (first word, end word, start, end), and their digests.

    The first row stands for the whole text, then come its lines, then its
    seeds, which have no offsets yet.
    """
    words: list[str] = []
    rows, digests, at = [(0, 0, -1, -1)], [0], 0
    for line in text.split("\n"):
        if own := line.lower().split():
            rows.append((len(words), len(words) + len(own), at + len(line) - len(line.lstrip()), at + len(line.rstrip())))
            digests.append(xxh3_64_intdigest(" ".join(own).encode("utf-8", "replace"), 1))
            words += own
        at += len(line) + 1
    rows[0] = (0, len(words), -1, -1)
    places, found = seeds(np.fromiter(map(known.__getitem__, words), np.uint64, len(words)), size)
    none = np.full(len(places), -1)
    return np.r_[np.array(rows), np.c_[places, places + size, none, none]], np.r_[np.array(digests, np.uint64), found]


def surroundings(text: str, word: int, side: int, spans: list[tuple[int, int]], reach: int) -> tuple[list[str], list[int]]:
    """Up to ``reach`` words before (side -1) or from (side 1) a word on, and where a passage ends that takes in 0, 1, 2... of them."""
    if side < 0:
        near = spans[max(0, word - reach) : word][::-1]
        edges = [spans[word][0], *(a for a, _ in near)]
    else:
        near = spans[word : word + reach]
        edges = [spans[word - 1][1], *(b for _, b in near)]
    return [text[a:b].lower() for a, b in near], edges


def _joined(spans: DataFrame) -> DataFrame:
    """Add ``run``, the same for spans of a row that touch or overlap."""
    before = Window.partitionBy("row").orderBy("first", "last")
    reached = F.max("last").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opened = spans.withColumn("opens", F.when(F.col("first") <= reached, 0).otherwise(1))
    return opened.withColumn("run", F.sum("opens").over(before.rowsBetween(Window.unboundedPreceding, 0))).drop("opens")


def repeated_passages(
    docs: DataFrame, min_words: int = 10, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(id, n_units, n_removed, removed_chars, spans) for every row of ``docs``.

    The first copy of each line stays, by smallest id and then by place; every
    later one goes, however short.  Other passages go from ``min_words`` words
    on, so that short phrases that many texts share by chance stay; those of
    2 * ``min_words`` - 1 words are always found, shorter ones if they hold a
    seed.  Units are words, and ``spans`` is an array of (start, end) in order.
    Null ids come first, and rows that repeat an id are documents of their own.
    """
    texts = written(docs.select(F.col(id).alias("id"), text_of(text).alias("content")).withColumn("row", F.monotonically_increasing_id()), "texts")
    numbers = [StructField(n, IntegerType()) for n in ("first", "last", "start", "end")]
    schema = StructType([texts.schema["id"], StructField("row", LongType()), *numbers, StructField("digest", LongType())])

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                found = [units(t, known, min_words) for t in part["content"].to_pylist()]
                owner = pa.array(np.repeat(np.arange(len(part)), [len(d) for _, d in found]))
                rows = np.concatenate([r for r, _ in found]).astype(np.int32)
                digests = np.concatenate([d for _, d in found]).view(np.int64)
                columns = [part["id"].take(owner), part["row"].take(owner), *(pa.array(c) for c in rows.T.copy()), pa.array(digests)]
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), 500):
                out = []
                for r in batch.slice(at, 500).to_pylist():
                    spans = [m.span() for m in WORD.finditer(r["content"])]
                    for p in r["places"]:
                        near, edges = surroundings(r["content"], p["word"], p["side"], spans, min_words)
                        out.append((r["row"], p["word"], p["side"], near, edges))
                kinds = [pa.int64(), pa.int32(), pa.int32(), pa.list_(pa.string()), pa.list_(pa.int32())]
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*out), kinds)], names=["row", "word", "side", "near", "edges"])

    everything = written(texts.select("id", "row", "content").mapInArrow(cut, schema), "units")
    whole = (F.col("digest") == 0) & (F.col("start") < 0)
    each = everything.where(~whole)
    often = written(each.groupBy(F.col("digest").alias("same")).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1"), "repeated-digests")
    copies = written(evenly_joined(each, often, {"digest": "same"}, "copies", "row").drop("same"), "copies")
    earliest = copies.groupBy(F.col("digest").alias("same")).agg(F.min(F.struct("id", "row", "first")).alias("f"), F.count(F.lit(1)).alias("copies"))
    earliest = written(earliest.select("same", "copies", F.col("f.row").alias("from_row"), F.col("f.first").alias("from_word")), "earliest-copies")
    later = written(
        evenly_joined(copies, earliest, {"digest": "same"}, "copies", "row").where("row != from_row or first != from_word")
        .select("row", "first", "last", "start", "end", "from_row", "from_word"),
        "later-copies",
    )

    source = F.struct("from_row", "from_word")
    runs = _joined(later.where("start < 0")).groupBy("row", "run").agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min_by(source, "first").alias("left"), F.max_by(source, "first").alias("right")
    )
    side = lambda n, word, like, skip: F.struct(
        F.lit(n).alias("side"), F.col(word).alias("word"), F.col(f"{like}.from_row").alias("from_row"), (F.col(f"{like}.from_word") + skip).alias("from_word")
    )
    ends = written(
        runs.select("row", "run", F.explode(F.array(side(-1, "first", "left", 0), side(1, "last", "right", min_words))).alias("e")).select("row", "run", "e.*"),
        "passage-ends",
    )
    asked = ends.select("row", "word", "side").union(ends.select("from_row", "from_word", "side")).distinct()
    places = asked.groupBy(F.col("row").alias("at")).agg(F.collect_list(F.struct("word", "side")).alias("places"))
    near = written(texts.join(places, F.col("row") == F.col("at")).select("row", "content", "places").mapInArrow(look, SIDES), "surroundings")
    there = near.select(F.col("row").alias("from_row"), F.col("word").alias("from_word"), "side", F.col("near").alias("other"))
    compared = ends.join(near, ["row", "word", "side"]).join(there, ["from_row", "from_word", "side"])
    differs = F.array_position(F.zip_with("near", "other", lambda a, b: a.eqNullSafe(b)), False)
    compared = compared.withColumn("more", F.when(differs == 0, F.size("near")).otherwise(differs - 1).cast("int"))
    reached, edge = F.col("word") + F.col("side") * F.col("more"), F.get("edges", F.col("more"))
    passages = compared.groupBy("row", "run").agg(
        F.min(reached).alias("first"), F.max(reached).alias("last"), F.min(edge).alias("start"), F.max(edge).alias("end")
    )

    gone = passages.drop("run").union(later.where("start >= 0").select("row", "first", "last", "start", "end"))
    spans = _joined(gone).groupBy("row", "run").agg(*[f(c).alias(c) for f, c in ((F.min, "first"), (F.max, "last"), (F.min, "start"), (F.max, "end"))])
    removed = spans.groupBy(F.col("row").alias("at")).agg(
        F.sum(F.col("last") - F.col("first")).alias("n_removed"), F.sum(F.col("end") - F.col("start")).alias("removed_chars"),
        F.array_sort(F.collect_list(F.struct("start", "end"))).alias("spans"),
    )
    return everything.where(whole).join(removed, F.col("row") == F.col("at"), "left").select(
        F.col("id").alias(id), F.col("last").alias("n_units"),
        F.coalesce("n_removed", F.lit(0)).alias("n_removed"),
        F.coalesce("removed_chars", F.lit(0)).alias("removed_chars"),
        F.coalesce("spans", F.array().cast("array<struct<start:int,end:int>>")).alias("spans"),
    )
