"""Token ids in compressed files that can be counted and searched without unpacking.

A wavelet matrix stores a sequence as one bit-plane per binary digit.  Each
plane is ordered by the digits before it, and small running counts make its ones
countable up to any place.  From the planes alone one can read any token, count a
token in any range, and find its occurrences.
"""

from __future__ import annotations

import io
import sys
from collections.abc import Iterator
from uuid import uuid4
from zlib import crc32

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from keyflow.llm.ordering import with_shard
from keyflow.llm.stage import text_of, written
from keyflow.llm.tokens import shared_tokenizer

cloudpickle.register_pickle_by_value(sys.modules[__name__])

MANIFEST = "shard int, part int, path string, documents long, tokens long"


def _blocks(ones: np.ndarray, zeros: int, size: int = 1 << 18) -> Iterator[tuple[slice, np.ndarray, slice]]:
    """Per block of places: the block, its zeros or ones, and where those lie when all zeros come first."""
    ends = [0, zeros]
    for at in range(0, len(ones), size):
        block = slice(at, at + size)
        for bit, bits in enumerate((~ones[block], ones[block])):
            places = np.flatnonzero(bits)
            ends[bit] += len(places)
            yield block, places, slice(ends[bit] - len(places), ends[bit])


def _narrow(digits: int) -> type:
    """The smallest type for numbers of so many binary digits."""
    return np.uint16 if digits <= 16 else np.uint32


class BitPlane:
    """Bits with counts of ones before any place, and the place of any one or zero."""

    def __init__(self, words: np.ndarray, size: int):
        self.words, self.size = words, size
        ones = np.bitwise_count(words).astype(np.int64)
        self.before = np.r_[0, np.add.reduceat(ones, np.arange(0, len(ones), 8)).cumsum()] if len(ones) else np.zeros(1, np.int64)

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little")
        return cls(np.pad(packed, (0, -len(packed) % 8)).view("<u8"), len(bits))

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8), count=self.size, bitorder="little").view(bool)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each place, 0 <= at <= size."""
        at = np.asarray(at, np.int64)
        word, total = at >> 6, self.before[at >> 9].copy()
        for back in range(1, 8):
            seen = word - back >= at >> 9 << 3
            total[seen] += np.bitwise_count(self.words[(word - back)[seen]])
        part = (at & 63) > 0
        low = (np.uint64(1) << (at[part] & 63).astype(np.uint64)) - np.uint64(1)
        total[part] += np.bitwise_count(self.words[word[part]] & low)
        return total

    def select(self, nth: np.ndarray, bit: bool) -> np.ndarray:
        """Places of the nth ones (or zeros), counted from 0."""
        low, high = np.zeros(len(nth), np.int64), np.full(len(nth), self.size, np.int64)
        while (low < high).any():
            middle = (low + high) // 2
            ones = self.rank(middle + 1)
            enough = (ones if bit else middle + 1 - ones) > nth
            open_ = low < high
            high = np.where(open_ & enough, middle, high)
            low = np.where(open_ & ~enough, middle + 1, low)
        return low


class WaveletMatrix:
    """A sequence of whole numbers as bit-planes, highest digit first."""

    def __init__(self, planes: list[BitPlane], size: int):
        self.planes, self.size = planes, size
        self.zeros = [p.size - int(p.rank(np.array([p.size]))[0]) for p in planes]

    @classmethod
    def of(cls, ids: np.ndarray) -> WaveletMatrix:
        digits = max(1, int(ids.max(initial=0)).bit_length())
        planes, rest = [], ids.astype(_narrow(digits))
        for digit in reversed(range(digits)):
            ones = rest & rest.dtype.type(1 << digit) != 0
            planes.append(BitPlane.of(ones))
            sorted_ = np.empty_like(rest)
            for block, places, to in _blocks(ones, len(ones) - np.count_nonzero(ones)):
                sorted_[to] = rest[block].take(places)
            rest = sorted_
        return cls(planes, len(ids))

    def tokens(self) -> np.ndarray:
        """The whole sequence."""
        kind = _narrow(len(self.planes))
        out = np.zeros(self.size, kind)
        for digit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            out[zeros:] |= kind(1 << digit)
            above = np.empty_like(out)
            for block, places, to in _blocks(plane.bits(), zeros):
                above[block][places] = out[to]
            out = above
        return out.astype(np.uint32)

    def access(self, at: np.ndarray) -> np.ndarray:
        """The tokens at the given places."""
        at = np.asarray(at, np.int64)
        out = np.zeros(len(at), np.int64)
        for plane, zeros in zip(self.planes, self.zeros):
            one, rank = plane.get(at), plane.rank(at)
            out = out << 1 | one
            at = np.where(one, zeros + rank, at - rank)
        return out

    def _range(self, token: int, start: int, end: int) -> tuple[int, int]:
        """The token's occurrences in [start, end) as a range below the last plane."""
        if token >> len(self.planes):
            return 0, 0
        span = np.array([start, end])
        for digit, (plane, zeros) in enumerate(zip(self.planes, self.zeros)):
            rank = plane.rank(span)
            span = zeros + rank if token >> len(self.planes) - 1 - digit & 1 else span - rank
        return int(span[0]), int(span[1])

    def count(self, token: int, start: int = 0, end: int | None = None) -> int:
        """How often a token occurs in [start, end)."""
        low, high = self._range(token, start, self.size if end is None else end)
        return high - low

    def occurrences(self, token: int) -> np.ndarray:
        """All places of a token, in order."""
        at = np.arange(*self._range(token, 0, self.size))
        for digit, (plane, zeros) in enumerate(zip(reversed(self.planes), reversed(self.zeros))):
            one = bool(token >> digit & 1)
            at = plane.select(at - zeros if one else at, one)
        return at


def pack_file(ids: np.ndarray, doc_ids: list[int | None], lengths: list[int]) -> bytes:
    """One file: the documents' ids and lengths, and the planes of their tokens."""
    matrix = WaveletMatrix.of(ids)
    out = io.BytesIO()
    known = np.array([i is not None for i in doc_ids], bool)
    np.savez(
        out, documents=np.array([i or 0 for i in doc_ids], np.int64), known=known, lengths=np.array(lengths, np.int64),
        planes=np.array([p.words for p in matrix.planes], "<u8"),
    )
    return zstandard.ZstdCompressor(level=1).compress(out.getvalue())


def open_file(data: bytes) -> tuple[WaveletMatrix, list[int | None], np.ndarray]:
    """The matrix, document ids and lengths that ``pack_file`` stored."""
    with np.load(io.BytesIO(zstandard.ZstdDecompressor().decompress(data))) as parts:
        lengths, size = parts["lengths"], int(parts["lengths"].sum())
        matrix = WaveletMatrix([BitPlane(words, size) for words in parts["planes"]], size)
        doc_ids = [int(i) if k else None for i, k in zip(parts["documents"], parts["known"])]
    return matrix, doc_ids, lengths


def _store(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI, and the path in it."""
    scheme, colon, rest = path.partition(":")
    return fs.FileSystem.from_uri(f"file://{rest}" if colon and scheme == "file" and not rest.startswith("//") else path)


def write_token_files(
    docs: DataFrame, folder: str, vocabulary: str, end_id: int = 1, id: str = "doc_id", text: str = "text", file_tokens: int = 4_000_000
) -> DataFrame:
    """Write the ids of ``docs`` to files in ``folder``, in ascending order of ``id``.

    Returns one row per file (shard, part, path, documents, tokens), in whose order
    the files follow one another.  A file ends after ``file_tokens`` ids or one
    document, so memory stays bounded.  Every attempt at a task writes under new
    names and only those of the successful one are listed.  ``folder`` must be
    reachable from every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, end = shared_tokenizer(vocabulary), end_id.to_bytes(4, "little")
        shard, part, held, doc_ids, total = None, 0, [], [], 0

        def flush() -> pa.RecordBatch:
            name = f"{folder}/{shard:06d}-{part:04d}-{uuid4().hex}.wm"
            store, path = _store(name)
            store.create_dir(path.rpartition("/")[0], recursive=True)
            with store.open_output_stream(path) as out:
                out.write(pack_file(np.frombuffer(b"".join(held), "<u4"), doc_ids, [len(h) // 4 for h in held]))
            row = {"shard": shard, "part": part, "path": name, "documents": len(held), "tokens": total}
            kinds = [pa.int32(), pa.int32(), pa.string(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row.values(), kinds)], names=list(row))

        for batch in batches:
            for at, doc_id, content in zip(batch["shard"].to_pylist(), batch["id"].to_pylist(), batch["content"]):
                if held and (at != shard or total >= file_tokens):
                    yield flush()
                    part = part + 1 if at == shard else 0
                    held, doc_ids, total = [], [], 0
                shard = at
                held.append(tokenizer.encode(content.as_py()) + end)
                doc_ids.append(doc_id)
                total += len(held[-1]) // 4
        if held:
            yield flush()

    dealt, shards = with_shard(docs.select(F.col(id).cast("long").alias("id"), text_of(text).alias("content")), "id")
    ordered = dealt.repartitionById(shards, F.col("shard")).sortWithinPartitions("shard", F.col("id").asc_nulls_last(), "content")
    return written(ordered.mapInArrow(run, MANIFEST), "token-files")


def read_token_files(files: DataFrame, id: str = "doc_id") -> DataFrame:
    """(id, start, n_tokens, ids_crc32) of every document in the listed files.

    ``start`` counts the ids of all documents before it.  Files are read one at a time.
    """
    schema = StructType([StructField(n, LongType()) for n in (id, "start", "n_tokens", "ids_crc32")])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, start in zip(batch["path"].to_pylist(), batch["before"].to_pylist()):
                store, place = _store(path)
                with store.open_input_stream(place) as f:
                    matrix, doc_ids, lengths = open_file(f.read())
                ids = matrix.tokens().astype("<u4").data
                ends = lengths.cumsum()
                checks = [crc32(ids[b - n : b]) for b, n in zip(ends.tolist(), lengths.tolist())]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, pa.int64()) for x in (doc_ids, start + ends - lengths, lengths, checks)], names=schema.names
                )

    before = Window.orderBy("shard", "part").rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("before", F.coalesce(F.sum("tokens").over(before), F.lit(0)))
    return placed.repartition(files.count() or 1).mapInArrow(run, schema)
