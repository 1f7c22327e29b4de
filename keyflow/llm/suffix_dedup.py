"""Remove every byte of the corpus that lies in a long string occurring elsewhere.

Two equal strings of ``length`` bytes have the same smallest hash among their
first short substrings, at the same place.  These places are anchors: about one
byte in fifty, chosen by content alone.  Only anchors whose following bytes occur
twice can lie in a repeated string, so all others are dropped early.

A suffix array of the surroundings brings equal strings side by side, and
comparing neighbours tells exactly which ones repeat.  However many anchors have
equal surroundings, two of them are compared and the rest take their answer.
Where copies differ nearby (at edits and at the ends of passages) one of each kind
of surroundings meets all others that share its core.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType
from xxhash import xxh3_64_intdigest

from keyflow.llm.stage import evenly_joined, partitions, text_of, written
from keyflow.llm.suffix_array import suffix_array

cloudpickle.register_pickle_by_value(sys.modules[__name__])

GRAM = 16
#: Bytes that UTF-8 never uses: one stands for the shared core, one ends a string.
CORE, END = b"\xfe", b"\xff"
ANSWER = "seed long, whole long, low int, high int, places long"
#: Surroundings that should be equal are compared in letters of so many bytes, and so many at a time.
LETTER, TOGETHER = 50, 2000


def _signed(digest: int) -> int:
    return digest - (digest >> 63 << 64)


def anchors(data: bytes, window: int) -> np.ndarray:
    """Places whose 16-byte string has the smallest hash in some window, the last if tied."""
    if len(data) < window + GRAM - 1:
        return np.empty(0, np.int64)
    x = np.frombuffer(data, np.uint8).astype(np.uint64)
    size = 1
    while size < GRAM:
        x = (x[:-size] * np.uint64(0x9E3779B97F4A7C15 + 2 * size)) ^ (x[size:] + (x[size:] >> np.uint64(29)))
        size *= 2
    x = (x ^ x >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    x = (x >> np.uint64(32) << np.uint64(32)) | (np.uint64(2**32 - 1) - np.arange(len(x), dtype=np.uint64))
    size = 1
    while 2 * size <= window:
        x = np.minimum(x[:-size], x[size:])
        size *= 2
    if size < window:
        x = np.minimum(x[: size - window], x[window - size :])
    x = x[np.r_[True, x[1:] != x[:-1]]]
    return np.unique(2**32 - 1 - (x & np.uint64(2**32 - 1)).astype(np.int64))


def _keyed(docs: DataFrame, text: str) -> DataFrame:
    """Texts with a 128-bit key; equal texts share it."""
    content = text_of(text)
    return docs.withColumns({"content": content, "ka": F.xxhash64(content), "kb": F.xxhash64(F.lit(1), content)})


def _anchored(length: int):
    """For each text: its anchors, and digests of their cores and of all their surroundings."""
    side = length // 2 - 1
    core = length - side

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 2000):
                part = batch.slice(first, 2000)
                rows = []
                for content in part["content"]:
                    data = content.as_py().encode("utf-8", "replace")
                    found = anchors(data, side + 1) if len(data) >= length else np.empty(0, np.int64)
                    found = found[np.maximum(0, length - len(data) + found) <= np.minimum(side, found)].tolist()
                    rows.append([
                        (at, _signed(xxh3_64_intdigest(data[at : at + core])),
                         _signed(xxh3_64_intdigest(data[max(0, at - side) : at + length], min(at, side))))
                        for at in found
                    ])
                kinds = {"at": pa.int32(), "seed": pa.int64(), "whole": pa.int64()}
                lists = [pa.array([[a[i] for a in r] for r in rows], pa.list_(k)) for i, k in enumerate(kinds.values())]
                yield pa.RecordBatch.from_arrays([part["id"], part["ka"], part["kb"], *lists], names=["id", "ka", "kb", *kinds])

    return run


def _surroundings(length: int):
    """Cut the bytes on both sides of the core of each wanted anchor."""
    side = length // 2 - 1
    core = length - side

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                data = batch["content"][i].as_py().encode("utf-8", "replace")
                wanted = batch["wanted"][i].as_py()
                columns = {
                    "seed": pa.array([w["seed"] for w in wanted], pa.int64()),
                    "whole": pa.array([w["whole"] for w in wanted], pa.int64()),
                    "differs": pa.array([w["differs"] for w in wanted], pa.bool_()),
                    "copies": pa.array([w["copies"] for w in wanted], pa.int32()),
                    "places": pa.array([w["places"] for w in wanted], pa.int64()),
                    "left": pa.array([data[max(0, w["at"] - side) : w["at"]] for w in wanted], pa.binary()),
                    "right": pa.array([data[w["at"] + core : w["at"] + length] for w in wanted], pa.binary()),
                }
                yield pa.RecordBatch.from_arrays(list(columns.values()), names=list(columns))

    return run


def _common(a: bytes, b: bytes) -> int:
    """How many first bytes two strings share."""
    n = min(len(a), len(b))
    apart = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (apart.bit_length() + 7) // 8


def _shared(strings: list[bytes]) -> tuple[int, list[int]]:
    """How many first bytes all strings share, and how many each shares with its closest."""
    order = sorted(range(len(strings)), key=strings.__getitem__)
    most, last = [0] * len(strings), 0
    for i, j in zip(order, order[1:]):
        here = _common(strings[i], strings[j])
        most[i], last = max(last, here), here
    most[order[-1]] = last
    return _common(strings[order[0]], strings[order[-1]]), most


def repeated_offsets(members: list[tuple[bytes, bytes]], side: int) -> list[tuple[int, int] | None]:
    """For surroundings of one core: how far before it repeated strings start.

    A string that starts ``n`` bytes before the core also takes ``side - n`` bytes
    after it.  Returns the least and greatest n at which a member's string
    equals another member's, or None.  What all members share counts as part of
    the core, and bytes that a member shares with no other are left out, so the
    suffix array holds only what tells members apart.
    """
    lefts, rights = [left[::-1] for left, _ in members], [right for _, right in members]
    (all_left, most_left), (all_right, most_right) = _shared(lefts), _shared(rights)
    parts, owner, before = [], [], []
    for i, (left, right) in enumerate(zip(lefts, rights)):
        part = left[all_left : most_left[i]][::-1] + CORE + right[all_right : most_right[i]] + END
        parts.append(part)
        owner += [i] * len(part)
        before += range(most_left[i], most_left[i] - len(part), -1)
    data = b"".join(parts)
    found: list[tuple[int, int] | None] = [None] * len(members)

    def repeated(i: int, low: int, high: int) -> None:
        known = found[i] or (low, high)
        found[i] = min(known[0], low), max(known[1], high)

    last, last_core = None, None
    for at in suffix_array(data):
        i, n = owner[at], before[at]
        if n < all_left:
            continue
        if n == all_left:  # the core: any string that starts in what all members share
            if last_core is not None:
                after = all_right + _common(data[last_core + 1 : last_core + 1 + side], data[at + 1 : at + 1 + side].partition(END)[0])
                if (low := max(0, side - after)) <= all_left:
                    repeated(i, low, all_left)
                    repeated(owner[last_core], low, all_left)
            last_core = at
        elif side - n <= most_right[i]:
            size = n - all_left + 1 + max(0, side - n - all_right)
            if last is not None and data[last : last + size] == data[at : at + size]:
                repeated(i, n, n)
                repeated(owner[last], n, n)
            last = at
    return found


def _answers(rows: list[tuple]) -> pa.RecordBatch:
    kinds = {"seed": pa.int64(), "whole": pa.int64(), "low": pa.int32(), "high": pa.int32(), "places": pa.int64()}
    return pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds.values())], names=list(kinds))


def equal_surroundings(members: list[tuple[int, bytes, bytes]]) -> list[bool]:
    """For each (core, bytes before it, bytes after it): whether another member equals it.

    Bytes are grouped into letters from the core outwards, so those of equal members line up.
    """
    letters, starts, ends = [], {}, []
    for i, (seed, left, right) in enumerate(members):
        starts[len(letters)] = i
        letters += [left[max(0, end - LETTER) : end] for end in range(len(left), 0, -LETTER)][::-1]
        letters.append(CORE + seed.to_bytes(8, "big", signed=True))
        letters += [right[at : at + LETTER] for at in range(0, len(right), LETTER)]
        letters.append(END)
        ends.append(len(letters))
    found, last, string = [False] * len(members), None, None
    for at in suffix_array(letters):
        if (i := starts.get(at)) is not None:
            before, string = string, letters[at : ends[i]]
            if string == before:
                found[i] = found[last] = True
            last = i
    return found


def _confirmed(side: int):
    """Answer surroundings that occur twice; rows with the same digests follow each other."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys: list[tuple[int, int, int]] = []
        members: list[tuple[int, bytes, bytes]] = []

        def finish() -> pa.RecordBatch:
            same = sorted({key for key, found in zip(keys, equal_surroundings(members)) if found})
            keys.clear()
            members.clear()
            return _answers([(seed, whole, 0, side, places) for seed, whole, places in same])

        for batch in batches:
            for *key, copies, left, right in zip(*(batch[c].to_pylist() for c in ("seed", "whole", "places", "copies", "left", "right"))):
                if len(keys) >= TOGETHER and keys[-1] != tuple(key):
                    yield finish()
                keys += [tuple(key)] * copies
                members += [(key[0], left, right)] * copies
        yield finish()

    return run


def _compared(side: int):
    """Answer each run of rows with one seed from the suffix array of its surroundings."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, tuple[bytes, bytes]] = {}
        current, out = None, []

        def finish() -> None:
            for whole, found in zip(held, repeated_offsets(list(held.values()), side) if len(held) > 1 else ()):
                if found:
                    out.append((current, whole, *found, 1))

        for batch in batches:
            for seed, whole, left, right in zip(*(batch[c].to_pylist() for c in ("seed", "whole", "left", "right"))):
                if seed != current:
                    finish()
                    current, held = seed, {}
                held[whole] = (left, right)
            yield _answers(out)
            out.clear()
        finish()
        yield _answers(out)

    return run


def _crowded_answers(rows: DataFrame, side: int) -> DataFrame:
    """The same answers for cores with very many surroundings, by counting digests of every string."""
    whole_length = F.length("left")
    least = F.greatest(F.lit(0), side - F.length("right"))
    each = rows.where(least <= whole_length).select("seed", "whole", "left", "right", F.explode(F.sequence(least, whole_length)).alias("n"))
    string = F.concat(F.expr("substring(`left`, length(`left`) - n + 1, n)"), F.lit(CORE), F.expr(f"substring(`right`, 1, {side} - n)"))
    each = written(each.select("seed", "whole", "n", F.xxhash64(string).alias("a"), F.xxhash64(F.lit(1), string).alias("b")).distinct(), "crowded-strings")
    same = written(each.groupBy("seed", "n", "a", "b").count().where("count > 1").drop("count"), "crowded-repeats")
    return each.join(same, ["seed", "n", "a", "b"]).groupBy("seed", "whole").agg(F.min("n").cast("int").alias("low"), F.max("n").cast("int").alias("high"), F.lit(1).cast("long").alias("places"))


def repeated_spans(docs: DataFrame, length: int, id: str = "doc_id", text: str = "text", crowd: int = 20_000) -> DataFrame:
    """(ka, kb, copies, spans) for every text that has copies or holds a repeated string of ``length`` bytes.

    Cores with more than ``crowd`` different surroundings are answered by counting
    strings across the cluster instead of in one task.
    """
    side = length // 2 - 1
    keyed = _keyed(docs.select(F.col(id).alias("id"), F.col(text).alias("text")), "text").select("id", "ka", "kb", "content")
    lists = [StructField("at", ArrayType(IntegerType())), StructField("seed", ArrayType(LongType())), StructField("whole", ArrayType(LongType()))]
    found = written(keyed.mapInArrow(_anchored(length), StructType([*keyed.schema.fields[:3], *lists])), "anchors")
    texts = written(
        found.groupBy(F.col("ka").alias("ta"), F.col("kb").alias("tb")).agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")),
        "distinct-texts",
    )
    each = found.select("ka", "kb", F.explode(F.arrays_zip("at", "seed", "whole")).alias("x")).select("ka", "kb", "x.*")
    shared = written(
        each.groupBy(F.col("seed").alias("core")).agg(F.count(F.lit(1)).alias("n"), (F.min("whole") != F.max("whole")).alias("mixed"))
        .where("n > 1").select("core", "mixed"),
        "shared-cores",
    )
    candidates = written(each.join(shared, F.col("seed") == F.col("core")).drop("core"), "repeat-candidates")
    place = F.struct("ka", "kb", "at")
    kinds = written(
        candidates.groupBy("seed", "whole").agg(F.count(F.lit(1)).alias("n"), F.max("mixed").alias("mixed"), F.min(place).alias("first"), F.max(place).alias("last")),
        "surroundings",
    )
    many = written(
        kinds.where("mixed").groupBy(F.col("seed").alias("core")).agg(F.count(F.lit(1)).alias("kinds")).where(F.col("kinds") > crowd).select("core"), "crowded-cores"
    )
    # Two places stand for all with equal surroundings; where only rows with equal texts have them, one place stands for two.
    places = kinds.select("seed", "whole", "mixed", "n", "first", F.explode(F.array_distinct(F.array("first", "last"))).alias("x"), (F.col("first") == F.col("last")).alias("one"))
    copies = F.when(F.col("n") == 1, 0).when(F.col("one"), 2).otherwise(1)
    wanted = places.groupBy(F.col("x.ka").alias("wa"), F.col("x.kb").alias("wb")).agg(
        F.collect_list(
            F.struct("seed", "whole", F.col("x.at").alias("at"), (F.col("mixed") & (F.col("x") == F.col("first"))).alias("differs"), copies.alias("copies"), F.col("n").alias("places"))
        ).alias("wanted")
    )
    # Only the first copy of a text is cut; its id in the join key deals the others to all tasks.
    wanted = wanted.join(texts, (F.col("wa") == F.col("ta")) & (F.col("wb") == F.col("tb"))).select("wa", "wb", "first", "wanted")
    first_copy = (F.col("ka") == F.col("wa")) & (F.col("kb") == F.col("wb")) & F.col("id").eqNullSafe(F.col("first"))
    with_text = keyed.join(wanted, first_copy).select("content", "wanted")
    cut = written(
        with_text.mapInArrow(_surroundings(length), "seed long, whole long, differs boolean, copies int, places long, left binary, right binary"), "cut-surroundings"
    )
    differing = cut.where("differs").select("seed", "whole", "left", "right")
    usual = differing.join(many, F.col("seed") == F.col("core"), "left_anti")
    crowded = differing.join(many, F.col("seed") == F.col("core"), "left_semi")
    together = usual.repartition(partitions(docs.sparkSession), "seed").sortWithinPartitions("seed")
    pairs = cut.where("copies > 0").drop("differs").repartition(partitions(docs.sparkSession), "seed", "whole").sortWithinPartitions("seed", "whole")
    answers = together.mapInArrow(_compared(side), ANSWER).unionByName(_crowded_answers(crowded, side)).unionByName(pairs.mapInArrow(_confirmed(side), ANSWER))
    answers = written(
        answers.groupBy(F.col("seed").alias("core"), F.col("whole").alias("around"))
        .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.max("places").alias("places")),
        "repeat-answers",
    )
    once = candidates.select("ka", "kb", "at", "seed", "whole").distinct()
    every = evenly_joined(once, answers, {"seed": "core", "whole": "around"}, "places", "kb").select("ka", "kb", "at", "low", "high")
    spans = every.groupBy("ka", "kb").agg(F.collect_list(F.struct("at", "low", "high")).alias("spans"))
    known = texts.join(spans, (F.col("ka") == F.col("ta")) & (F.col("kb") == F.col("tb")), "left")
    return known.where("copies > 1 or spans is not null").select(F.col("ta").alias("ka"), F.col("tb").alias("kb"), "copies", "spans")


def cut_spans(data: bytes, spans: list[dict], length: int) -> tuple[int, int, bytes]:
    """Removed bytes, removed runs and what is left, given anchors with their offsets."""
    kept, at, removed, runs, last = [], 0, 0, 0, -1
    for start, end in sorted((max(0, s["at"] - s["high"]), min(len(data), s["at"] - s["low"] + length)) for s in spans):
        if start > last:
            runs += 1
        kept.append(data[at : max(at, start)])
        removed += max(0, end - max(at, start))
        at = last = max(at, end)
    return removed, runs, b"".join(kept) + data[at:]


def without_repeats(docs: DataFrame, length: int = 200, id: str = "doc_id", text: str = "text", crowd: int = 20_000) -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) for every row of ``docs``.

    Texts count as UTF-8 bytes.  Every byte covered by a ``length``-byte string
    that also starts anywhere else, in the same text or another, is removed, all
    judged on the input.  ``kept`` holds the remaining bytes.  Rows that repeat a
    text are copies of each other.
    """
    spans = written(repeated_spans(docs, length, id, text, crowd), "repeated-spans").withColumnsRenamed({"ka": "sa", "kb": "sb"})
    keyed = _keyed(docs.select(F.col(id), F.col(text)), text).select(id, "ka", "kb", "content")
    joined = evenly_joined(keyed, spans, {"ka": "sa", "kb": "sb"}, "copies", id, "left").select(id, "content", "spans")

    @F.pandas_udf("n_bytes long, n_removed long, n_spans long, kept binary")
    def cut(texts: pd.Series, spans: pd.Series) -> pd.DataFrame:
        rows = []
        for text_, found in zip(texts, spans):
            data = text_.encode("utf-8", "replace")
            rows.append((len(data), *cut_spans(data, found if found is not None else [], length)))
        return pd.DataFrame(rows, columns=["n_bytes", "n_removed", "n_spans", "kept"])

    return joined.select(id, cut("content", "spans").alias("cut")).select(id, "cut.*")
