"""Pack tokenised documents into as few fixed-size sequences as possible.

Only the number of pieces of each length matters for the plan, so the plan is
made from that small table: around the largest piece left, the fillings that no
other filling dominates are tried in order of waste (bin completion), branches
that cannot beat the best plan so far are cut, and a largest-first best-fit plan
is the first to beat.  Each filling is used as often as the counts allow, so the
plan's size follows the number of lengths and not the number of documents.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from zlib import crc32

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.ranking import ranked_within
from keyflow.llm.stage import text_of, written
from keyflow.llm.tokens import shared_tokenizer

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PIECES = "array<struct<piece:int,start:long,length:long,ids_crc32:long>>"
SLOTS = "length long, first long, until long, uses long, sequence long, at long"

Counts = dict[int, int]


def cut(ids: bytes, size: int) -> list[dict]:
    """Pieces of at most ``size`` ids; only the first may be shorter than the rest."""
    n = len(ids) // 4
    edges = [0, *range((n - 1) % size + 1, n + 1, size)]
    return [
        {"piece": i, "start": a, "length": b - a, "ids_crc32": crc32(ids[4 * a : 4 * b])}
        for i, (a, b) in enumerate(zip(edges, edges[1:]))
    ]


def tokenised_pieces(docs: DataFrame, vocabulary: str, size: int, end_id: int, id: str, text: str) -> DataFrame:
    """(id, piece, start, length, ids_crc32) of each document's ids with ``end_id`` behind them."""
    end = end_id.to_bytes(4, "little")

    @F.pandas_udf(PIECES)
    def pieces(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        tokenizer = shared_tokenizer(vocabulary, remember=250_000)
        for texts in batches:
            yield pd.Series([cut(tokenizer.encode(t) + end, size) for t in texts], dtype=object)

    return docs.select(F.col(id), F.explode(pieces(text_of(text))).alias("p")).select(id, "p.*")


def fillings(counts: Counts, room: int, keep: int = 4, tries: int = 300) -> list[tuple[int, Counts]]:
    """Up to ``keep`` undominated ways to fill ``room``, least waste first.

    A filling is dominated when another piece still fits, or when one of its
    pieces can be exchanged for a longer one.  ``tries`` bounds the search.
    """
    lengths = sorted((n for n, c in counts.items() if c and n <= room), reverse=True)
    found: list[tuple[int, Counts]] = []

    def extend(at: int, left: int, chosen: Counts) -> bool:
        """Whether to stop: nothing is wasted, or the tries are used up."""
        nonlocal tries
        tries -= 1
        spare = [n for n in lengths if n <= left + max(chosen, default=0) and counts[n] > chosen.get(n, 0)]
        if left and left in spare:
            found.append((0, chosen | {left: chosen.get(left, 0) + 1}))
            return True
        fits = [i for i in range(at, len(lengths)) if lengths[i] <= left]
        if not fits:
            if not any(n <= left or any(c < n <= c + left for c in chosen) for n in spare):
                found.append((left, chosen))
            return left == 0 or tries < 0
        for i in fits:
            n = lengths[i]
            for uses in range(min(counts[n], left // n), 0, -1):
                if extend(i + 1, left - n * uses, chosen | {n: uses}) or tries < 0:
                    return True
        return False

    extend(0, room, {})
    return sorted(found, key=lambda f: f[0])[:keep]


def largest_first(counts: Counts, room: int) -> Counts:
    """Fill ``room`` by always taking the longest piece that fits."""
    chosen: Counts = {}
    for n in sorted((n for n, c in counts.items() if c and n <= room), reverse=True):
        if uses := min(counts[n], room // n):
            chosen[n] = uses
            room -= n * uses
    return chosen


def _around_largest(counts: Counts, filling) -> tuple[int, Counts, Counts]:
    """Use one filling around the largest piece as often as possible: times, the bin, what is left."""
    top = max(counts)
    bin_ = dict(filling)
    bin_[top] = bin_.get(top, 0) + 1
    times = min(counts[n] // uses for n, uses in bin_.items())
    left = {n: c - times * bin_.get(n, 0) for n, c in counts.items()}
    return times, bin_, {n: c for n, c in left.items() if c}


def _without_one(counts: Counts, n: int) -> Counts:
    return counts | {n: counts[n] - 1}


def plan_sequences(counts: Counts, size: int, effort: int = 200) -> list[tuple[int, Counts]]:
    """(times, uses of each length) for every kind of sequence, as few sequences as found.

    ``effort`` bounds how many branches are opened after the first full plan.
    """
    counts = {n: c for n, c in counts.items() if c}
    total = sum(n * c for n, c in counts.items())
    least = max(-(-total // size), sum(c for n, c in counts.items() if 2 * n > size))
    best, rest = [], counts
    while rest:
        times, bin_, rest = _around_largest(rest, largest_first(_without_one(rest, max(rest)), size - max(rest)))
        best.append((times, bin_))
    fewest = sum(t for t, _ in best)
    branches = [(counts, None, 0, total, None)]
    complete = False
    while branches and fewest > least and effort:
        rest, filling, used, left, plan = branches.pop()
        if filling is not None:
            times, bin_, rest = _around_largest(rest, filling)
            used += times
            left -= times * sum(n * u for n, u in bin_.items())
            plan = (plan, (times, bin_))
        if used + -(-left // size) >= fewest:
            complete = True
            continue
        effort -= complete
        if not rest:
            fewest, best, complete = used, [], True
            while plan:
                plan, entry = plan
                best.append(entry)
            continue
        top = max(rest)
        room = _without_one(rest, top)
        options = [f for _, f in fillings(room, size - top)] or [largest_first(room, size - top)]
        branches += [(rest, f, used, left, plan) for f in reversed(options)]
    return best


def slots(plan: list[tuple[int, Counts]]) -> list[tuple[int, int, int, int, int, int]]:
    """For each length, which ranks go to which sequences, and where in them."""
    rows, taken, sequence = [], dict[int, int](), 0
    for times, bin_ in plan:
        at = 0
        for n, uses in sorted(bin_.items(), reverse=True):
            first = taken.get(n, 0)
            taken[n] = first + times * uses
            rows.append((n, first, taken[n], uses, sequence, at))
            at += n * uses
        sequence += times
    return rows


def pack(
    docs: DataFrame, vocabulary: str, size: int = 1024, end_id: int = 2, id: str = "doc_id", text: str = "text"
) -> DataFrame:
    """(id, piece, start, length, ids_crc32, sequence_id, offset) for every piece.

    ``vocabulary`` is a tokenizers file.  Documents longer than ``size`` ids are
    cut, the rest stay whole; an empty text is the end id alone.  Only the table
    of lengths, ``size`` rows at most, passes through the driver.
    """
    pieces = written(tokenised_pieces(docs, vocabulary, size, end_id, id, text), "pieces")
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = docs.sparkSession.createDataFrame(slots(plan_sequences(counts, size)), SLOTS).withColumnRenamed("length", "_length")
    ranked = ranked_within(pieces, ["length"], [id, "piece", "ids_crc32"], "_rank")
    here = (F.col("length") == F.col("_length")) & (F.col("_rank") >= F.col("first")) & (F.col("_rank") < F.col("until"))
    within = F.col("_rank") - F.col("first")
    return ranked.join(F.broadcast(table), here).select(
        id, "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(within / F.col("uses"))).alias("sequence_id"),
        (F.col("at") + within % F.col("uses") * F.col("length")).alias("offset"),
    )
