"""Fingerprint texts so that two versions can be compared paragraph by paragraph.

A fingerprint is an invertible Bloom lookup table of paragraph digests, large
enough to give all of them back.  Two tables subtract cell by cell, the larger
one folded to the size of the smaller: what both texts share cancels, and the
rest is recovered by peeling cells that hold a single digest.  Texts too far
apart for that are compared by the digests that each table gives back.
"""

from __future__ import annotations

import hashlib
import sys
from base64 import b64decode, b64encode
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType
from xxhash import xxh3_64_intdigest

from keyflow.llm.line_dedup import WordHashes
from keyflow.llm.ordering import with_shard
from keyflow.llm.stage import text_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

HASHES = 3
#: A stored cell.
CELL = np.dtype([("count", "<i4"), ("keys", "<u8"), ("checks", "<u8")])


def _blocks(parts: list[str], words: int, known: WordHashes) -> Iterator[str]:
    """Blocks of about ``words`` words, at most four times as many.

    They end behind three words in a row that are picked by their hash, so that
    blocks line up again after an edit.
    """
    hashes = np.fromiter(map(known.__getitem__, parts), np.uint64, len(parts))
    runs = hashes[:-2] + np.uint64(3) * hashes[1:-1] + np.uint64(5) * hashes[2:]
    ends = np.flatnonzero(runs % np.uint64(words) == 0) + 3
    for a, b in pairwise(sorted({0, *ends.tolist(), len(parts)})):
        for at in range(a, b, 4 * words):
            yield " ".join(parts[at : min(b, at + 4 * words)])


def paragraphs(text: str, words: int = 16, known: WordHashes | None = None) -> np.ndarray:
    """Digests of the text's lines, those of more than ``words`` words in blocks.

    The nth copy of a block has a digest of its own, so repeats count.  No digest
    comes twice, as a table could never give back one that cancels itself.  ``known``
    remembers the hashes of words from one text to the next.
    """
    known = WordHashes() if known is None else known
    seen: Counter[str] = Counter()
    first, copy = [], []
    for line in text.split("\n"):
        parts = line.split(" ")
        for block in [line] if len(parts) <= words else _blocks(parts, words, known):
            first.append(xxh3_64_intdigest(block.encode("utf-8", "replace")))
            copy.append(seen[block])
            seen[block] += 1
    # The copy's number is no seed of the hash: seeds that differ by little make short blocks clash.
    digests = np.array(first, np.uint64)
    if len(seen) < len(first):
        nth = np.array(copy, np.uint64)
        digests = np.where(nth > 0, _mixed(digests ^ _mixed(nth, HASHES + 1), HASHES + 2), digests)
    return np.unique(digests)


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A second hash of 64-bit keys."""
    x = keys + np.uint64(seed * 0x9E3779B97F4A7C15 % 2**64)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


class Tables:
    """One lookup table per text (or pair of texts), each with ``third`` cells for each hash.

    A cell holds how many digests fell into it, and the exclusive or of the
    digests and of their checks.  Every digest falls into one cell of each third.
    """

    def __init__(self, tables: int, third: int):
        self.third = third
        self.count = np.zeros(tables * HASHES * third, np.int64)
        self.keys = np.zeros(tables * HASHES * third, np.uint64)
        self.checks = np.zeros(tables * HASHES * third, np.uint64)

    def load(self, prints: list[bytes], sign: int = 1) -> np.ndarray:
        """Add a stored table to each one, or take it away with sign -1; returns how many digests each stored one holds.

        Larger ones are folded: sizes are powers of two, so a digest's cell in a
        smaller table is the remainder of its cell in a larger one.
        """
        held = np.zeros(len(prints), np.int64)
        width = HASHES * self.third
        for i, data in enumerate(prints):
            cells, own = np.frombuffer(data, CELL), slice(i * width, (i + 1) * width)
            count, keys, checks = cells["count"], cells["keys"], cells["checks"]
            if len(cells) > width:
                folded = (HASHES, -1, self.third)
                count = count.reshape(folded).sum(axis=1).ravel()
                keys, checks = (np.bitwise_xor.reduce(c.reshape(folded), axis=1).ravel() for c in (keys, checks))
            self.count[own] += sign * count
            self.keys[own] ^= keys
            self.checks[own] ^= checks
            held[i] = count[: self.third].sum()
        return held

    def stored(self) -> bytes:
        cells = np.empty(len(self.count), CELL)
        cells["count"], cells["keys"], cells["checks"] = self.count, self.keys, self.checks
        return cells.tobytes()

    def add(self, table: np.ndarray, keys: np.ndarray, sign: np.ndarray | int) -> None:
        """Add digests to their tables, or take them away with sign -1."""
        checks = _mixed(keys, 0)
        for h in range(HASHES):
            cell = (table * HASHES + h) * self.third + (_mixed(keys, h + 1) % np.uint64(self.third)).astype(np.int64)
            np.add.at(self.count, cell, sign)
            np.bitwise_xor.at(self.keys, cell, keys)
            np.bitwise_xor.at(self.checks, cell, checks)

    def peel(self, tables: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Recover digests until no cell holds exactly one.

        Returns the table and digest of each one recovered, and whether each table
        came out empty, so that nothing is missing.
        """
        owners, digests = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        single = np.flatnonzero(np.abs(self.count) == 1)
        while len(single := single[self.checks[single] == _mixed(self.keys[single], 0)]):
            owner, key, sign = single // (HASHES * self.third), self.keys[single], self.count[single]
            order = np.lexsort((key, owner))
            new = np.r_[True, (np.diff(owner[order]) != 0) | (np.diff(key[order]) != 0)]
            pick = order[new]
            self.add(owner[pick], key[pick], -sign[pick])
            owners.append(owner[pick])
            digests.append(key[pick])
            single = np.flatnonzero(np.abs(self.count) == 1)
        left = (self.count != 0) | (self.keys != 0)
        return np.concatenate(owners), np.concatenate(digests), ~left.reshape(tables, -1).any(axis=1)


def _flat(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    return owner, np.concatenate([np.empty(0, np.uint64), *sets])


def _by_size(thirds: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    for third in np.unique(thirds).tolist():
        yield third, np.flatnonzero(thirds == third)


def sketches(sets: list[np.ndarray]) -> list[str]:
    """A table for each set of digests, as base64 text.

    It is the smallest from 1.3 cells a digest on that gives back the whole set.
    """
    out = [""] * len(sets)
    thirds = np.array([1 << max(0, int(np.ceil(np.log2(max(1, len(s)) * 1.3 / HASHES)))) for s in sets], np.int64)
    while thirds.any():
        for third, some in _by_size(thirds):
            if not third:
                continue
            tables = Tables(len(some), third)
            tables.add(*_flat([sets[i] for i in some]), 1)
            data, width = tables.stored(), HASHES * third * CELL.itemsize
            done = tables.peel(len(some))[2]
            for k in np.flatnonzero(done).tolist():
                out[some[k]] = b64encode(data[k * width : (k + 1) * width]).decode()
            thirds[some] = np.where(done, 0, 2 * third)
    return out


def _digests(prints: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All digests that the tables hold, each with the number of its table."""
    owners, digests = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
    for third, some in _by_size(_thirds(prints)):
        tables = Tables(len(some), third)
        tables.load([prints[i] for i in some])
        owner, keys, _ = tables.peel(len(some))
        owners.append(some[owner])
        digests.append(keys)
    return np.concatenate(owners), np.concatenate(digests)


def _thirds(prints: list[bytes]) -> np.ndarray:
    return np.array([len(p) // (HASHES * CELL.itemsize) for p in prints], np.int64)


def likeness(a: list[str], b: list[str]) -> np.ndarray:
    """Shared digests over all digests of each pair of fingerprints."""
    left, right = [b64decode(x) for x in a], [b64decode(x) for x in b]
    total, apart, open_ = np.zeros(len(a), np.int64), np.zeros(len(a), np.int64), []
    for third, some in _by_size(np.minimum(_thirds(left), _thirds(right))):
        tables = Tables(len(some), third)
        total[some] = tables.load([left[i] for i in some]) + tables.load([right[i] for i in some], -1)
        owner, _, done = tables.peel(len(some))
        apart[some] = np.bincount(owner, minlength=len(some))
        open_ += some[~done].tolist()
    if open_:
        owners, digests = map(np.concatenate, zip(_digests([left[i] for i in open_]), _digests([right[i] for i in open_])))
        order = np.lexsort((digests, owners))
        owners, digests = owners[order], digests[order]
        twice = (owners[1:] == owners[:-1]) & (digests[1:] == digests[:-1])
        apart[open_] = total[open_] - 2 * np.bincount(owners[1:][twice], minlength=len(open_))
    return (total - apart) / (total + apart)


def slices(batch: pa.RecordBatch, text: str, rows: int = 1000, size: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of at most ``rows`` rows and ``size`` bytes of text; a longer text is alone."""
    ends = np.cumsum(pc.binary_length(batch[text]).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(batch):
        full = np.searchsorted(ends, (ends[at - 1] if at else 0) + size, side="right")
        to = min(at + rows, max(at + 1, int(full)))
        yield batch.slice(at, to - at)
        at = to


def edited(text: str, other: str) -> str:
    """The text with its last half replaced by as much of the start of ``other``."""
    half = len(text) // 2
    return text[: len(text) - half] + other[:half]


def compare_with_edits(docs: DataFrame, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Fingerprint every text and its edited version, and compare neighbours.

    The next document is the one before it by id; the first row follows the last.
    Returns (id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next) for every row.  Null ids rank highest, and rows that
    share an id are ordered by text.  Texts move once, to shards of neighbouring
    ids; each shard also gets the first row of the next one.
    """
    narrow = docs.select(F.col(id).cast("long").alias("id"), text_of(text).alias("content"))
    dealt, shards = with_shard(narrow, "id")
    tops = dealt.groupBy("shard").agg(F.max("id").alias("top"), F.count_if(F.col("id").isNull()).alias("nulls")).orderBy("shard").collect()
    rows = [(r["shard"], None if r["nulls"] else r["top"], tops[(i + 1) % len(tops)]["shard"]) for i, r in enumerate(tops)]
    heads = docs.sparkSession.createDataFrame(rows, "of int, top long, before int")
    marked = dealt.join(F.broadcast(heads), (F.col("shard") == F.col("of")) & F.col("id").eqNullSafe(F.col("top")), "left")
    own = F.struct(F.col("shard").alias("to"), F.lit(0).alias("guest"))
    copy = F.struct(F.col("before").alias("to"), F.lit(1).alias("guest"))
    sent = marked.select("id", "content", F.explode(F.when(F.col("before").isNull(), F.array(own)).otherwise(F.array(own, copy))).alias("s"))
    sent = sent.select("id", "content", "s.*").repartitionById(shards, F.col("to"))
    ordered = sent.sortWithinPartitions("guest", F.col("id").desc_nulls_first(), "content")
    schema = StructType(
        [StructField(id, LongType()), StructField("n_chars", LongType())]
        + [StructField(n, StringType()) for n in ("edited_sha256", "fingerprint", "edited_fingerprint")]
        + [StructField(n, DoubleType()) for n in ("near_edited", "near_next")]
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = WordHashes()
        ids, texts, guests = [], [], []
        for batch in batches:
            for part in slices(batch, "content"):
                ids += part["id"].to_pylist()
                texts += part["content"].to_pylist()
                guests += part["guest"].to_pylist()
                own = sum(not g for g in guests[:-1])
                if own:
                    yield answer(ids[:own], texts[: own + 1], known)
                # What is left is one row that waits for the next, or guests, of which the first is enough.
                ids, texts, guests = ids[own : own + 1], texts[own : own + 1], guests[own : own + 1]

    def answer(ids: list, texts: list[str], known: WordHashes) -> pa.RecordBatch:
        prints = sketches([paragraphs(t, known=known) for t in texts])
        changed = [edited(t, other) for t, other in zip(texts, texts[1:])]
        changed_prints = sketches([paragraphs(t, known=known) for t in changed])
        columns = [
            ids, [len(t) for t in texts[:-1]],
            [hashlib.sha256(t.encode("utf-8", "replace")).hexdigest() for t in changed],
            prints[:-1], changed_prints,
            likeness(prints[:-1], changed_prints), likeness(prints[:-1], prints[1:]),
        ]
        return pa.RecordBatch.from_arrays([pa.array(c) if i else pa.array(c, pa.int64()) for i, c in enumerate(columns)], names=schema.names)

    return ordered.mapInArrow(run, schema)
