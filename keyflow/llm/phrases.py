"""Find phrases whose words stand together more often than their parts suggest.

Set-oriented mining of occurrences: the occurrences of every word are stored in
order of text, piece and position.  Occurrences of longer phrases come from merging that
relation with itself at the next position.  After each length, equal phrases are
counted over all texts, and only occurrences of frequent ones are extended.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from itertools import count
from math import ceil, log2

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.stage import text_of, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

OCCURRENCES = "lang string, words array<string>, keys array<long>, counts array<long>, items array<int>"
#: Lower-cases A-Z, turns tabs into spaces and everything that ends a piece into a newline.
PLAIN = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz " + b"\n" * 9)
#: Bits that the filter of frequent phrases may take (32 MB), whatever their number.
MOST_BITS = 1 << 28


class Block:
    """Occurrences of the words of some texts in one language.

    A word's place in ``words`` stands for it in ``items``, which has one entry for
    each position; -1 stands between pieces.
    """

    def __init__(self):
        self.codes = defaultdict(count().__next__, {b"": -2, b"\n": -1})
        self.items = []

    def add(self, text: str) -> int:
        found = text.encode("utf-8", "replace").translate(PLAIN).replace(b"\n", b" \n ").split(b" ")
        items = np.fromiter(map(self.codes.__getitem__, found), np.int32, len(found))
        self.items += [items[items != -2], np.array([-1], np.int32)]
        return len(found) + 1

    def row(self, lang: str, seed: int) -> pa.RecordBatch:
        items, words = np.concatenate(self.items), list(self.codes)[2:]
        start = lang.encode("utf-8", "replace") + b"\n"
        keys = np.array([xxhash.xxh3_64_intdigest(start + w, seed) for w in words], np.uint64).view(np.int64)
        counts = np.bincount(items[items >= 0], minlength=len(words))
        columns = {"lang": lang, "words": [w.decode() for w in words], "keys": keys, "counts": counts, "items": items}
        kinds = [pa.string(), pa.list_(pa.string()), pa.list_(pa.int64()), pa.list_(pa.int64()), pa.list_(pa.int32())]
        return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(columns.values(), kinds)], names=list(columns))


def occurrences(docs: DataFrame, text: str, lang: str, seed: int = 0, held: int = 1_000_000) -> DataFrame:
    """The words of all texts in blocks of about ``held`` words, each with its own list of words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks, size = defaultdict(Block), 0
        for batch in batches:
            for language, content in zip(batch["lang"].to_pylist(), batch["text"]):
                size += blocks[language].add(content.as_py())
                if size >= held:
                    yield from (b.row(l, seed) for l, b in blocks.items())
                    blocks, size = defaultdict(Block), 0
        yield from (b.row(l, seed) for l, b in blocks.items())

    named = F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang")
    return docs.select(named, text_of(text).alias("text")).mapInArrow(run, OCCURRENCES)


class PhraseFilter:
    """A set of phrases in a bounded number of bits: it may hold a few others, but misses none."""

    def __init__(self, bits: np.ndarray):
        self.bits = bits

    @staticmethod
    def places(keys: np.ndarray, size: int) -> np.ndarray:
        """Four bit positions for each row of word keys."""
        mixed = np.zeros(len(keys), np.uint64)
        for column in keys.T:
            mixed = (mixed ^ column.view(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
            mixed ^= mixed >> np.uint64(29)
        step = (mixed >> np.uint64(32)) | np.uint64(1)
        return (mixed + np.arange(4, dtype=np.uint64)[:, None] * step) % np.uint64(size)

    @classmethod
    def of(cls, phrases: DataFrame, length: int) -> PhraseFilter:
        """Of the phrases with word keys k0, k1, ...; tasks set bits, and only words of bits are collected."""
        size = min(MOST_BITS, 1 << ceil(log2(16 * phrases.count() + 64)))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                at = np.unique(cls.places(np.column_stack([c.to_numpy() for c in batch.columns]), size))
                bit = (np.uint64(1) << (at & np.uint64(63))).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array((at >> np.uint64(6)).astype(np.int64)), pa.array(bit)], names=["word", "bits"])

        keys = phrases.select(*[f"k{i}" for i in range(length)])
        found = keys.mapInArrow(run, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
        bits = np.zeros(size // 64, np.int64)
        bits[found["word"].to_numpy()] = found["bits"].to_numpy()
        return cls(bits.view(np.uint64))

    def holds(self, keys: np.ndarray) -> np.ndarray:
        at = self.places(keys, 64 * len(self.bits))
        return ((self.bits[at >> np.uint64(6)] >> (at & np.uint64(63))) & np.uint64(1)).all(axis=0)


def extended(items: np.ndarray, keys: np.ndarray, frequent: PhraseFilter) -> tuple[np.ndarray, np.ndarray]:
    """Occurrences of phrases one word longer, from the frequent ones of this length.

    ``items`` has at each position the phrase that starts there, as a row of
    ``keys``, or -1.  A phrase goes on where another one starts at the next position.
    """
    kept = np.append(frequent.holds(keys), False)
    items = np.where(kept[items], items, -1)
    both = (items[:-1] >= 0) & (items[1:] >= 0)
    met, codes = np.unique(items[:-1][both].astype(np.int64) * len(keys) + items[1:][both], return_inverse=True)
    longer = np.full(len(both), -1, np.int64)
    longer[both] = codes
    return longer, np.column_stack([keys[met // len(keys)], keys[met % len(keys), -1]])


def counted(relation: DataFrame, frequent: list[PhraseFilter]) -> DataFrame:
    """(k0, k1, ..., n) for phrases of one word more than ``frequent`` has filters, counted over all texts."""
    names = [f"k{i}" for i in range(len(frequent) + 1)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own, placed in zip(batch["keys"], batch["items"]):
                keys, items = own.values.to_numpy()[:, None], placed.values.to_numpy()
                for shorter in frequent:
                    if len(keys):
                        items, keys = extended(items, keys, shorter)
                if len(keys):
                    columns = [*keys.T, np.bincount(items[items >= 0], minlength=len(keys))]
                    yield pa.RecordBatch.from_arrays([pa.array(np.ascontiguousarray(c), pa.int64()) for c in columns], names=[*names, "n"])

    found = relation.select("keys", "items").mapInArrow(run, ", ".join(f"{n} long" for n in [*names, "n"]))
    return found.groupBy(*names).agg(F.sum("n").alias("n"))


def _share_of_parts(a: Column, first: Column, rest: Column) -> Column:
    """floor(1000000 * a * a / (first * rest)), in whole numbers of up to 38 digits."""
    a, first, rest = (c.cast("decimal(19,0)") for c in (a, first, rest))
    return F.call_function("div", F.lit(1_000_000).cast("decimal(7,0)") * a * a, first * rest)


def _parts(keys: Column, start: int, length: int) -> Column:
    return F.slice(keys, start, length)


def collocations(
    docs: DataFrame, longest: int = 3, least: int = 10, inside: float = 0.5, first: int = 2000, text: str = "text", lang: str = "lang"
) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score) of each language's ``first`` best phrases.

    Phrases have 2 to ``longest`` words, stand ``a`` >= ``least`` times within
    pieces of text, and are cut in two where the score, 1000000 * a * a / (l * r), is
    lowest; l and r count the two parts and n all words of the language.  A phrase
    inside a longer one that has at least the share ``inside`` of its occurrences
    is left out.  Equal scores go by a, then by phrase.

    Null texts are empty, a null language is ``und``, repeated rows count each time.
    Words meet under hashed keys; the words themselves show whether two share a
    key, and if a frequent one does, all is done again with other keys.
    """
    for seed in count():
        relation = written(occurrences(docs, text, lang, seed), "occurrences")
        listed = relation.select("lang", F.explode(F.arrays_zip("words", "keys", "counts")).alias("w"))
        words = written(
            listed.groupBy("lang", F.col("w.words").alias("word"), F.col("w.keys").alias("k0")).agg(F.sum("w.counts").alias("n")), "words"
        )
        shared = words.groupBy("k0").agg(F.count(F.lit(1)).alias("words"), F.max("n").alias("n"))
        if shared.where((F.col("words") > 1) & (F.col("n") >= least)).isEmpty():
            break
    frequent = words.where(F.col("n") >= least)
    phrases = {1: frequent.select("lang", F.array("k0").alias("keys"), F.array("word").alias("text"), "n")}
    filters, common = [], frequent
    for length in range(2, longest + 1):
        filters.append(PhraseFilter.of(common, length - 1))
        common = written(counted(relation, filters).where(F.col("n") >= least), "phrases")
        keyed = common.select(F.array(*[f"k{i}" for i in range(length)]).alias("keys"), "n")
        # The filters may let a rare part through, which has no row here.
        head = phrases[length - 1].select("lang", F.col("keys").alias("head"), F.col("text").alias("start"))
        tail = phrases[1].select(F.col("keys").alias("tail"), F.col("text").alias("end"))
        named = keyed.join(head, _parts(F.col("keys"), 1, length - 1) == F.col("head")).join(tail, _parts(F.col("keys"), length, 1) == F.col("tail"))
        phrases[length] = written(named.select("lang", "keys", F.concat("start", "end").alias("text"), "n"), "phrases")

    candidates = None
    for length in range(2, longest + 1):
        scored = phrases[length].select("lang", "keys", "text", F.col("n").alias("a"))
        cuts = []
        for k in range(1, length):
            left = phrases[k].select(F.col("keys").alias("left"), F.col("n").alias(f"l{k}"))
            right = phrases[length - k].select(F.col("keys").alias("right"), F.col("n").alias(f"r{k}"))
            scored = scored.join(left, _parts(F.col("keys"), 1, k) == F.col("left")).drop("left")
            scored = scored.join(right, _parts(F.col("keys"), k + 1, length - k) == F.col("right")).drop("right")
            score = _share_of_parts(F.col("a"), F.col(f"l{k}"), F.col(f"r{k}"))
            cuts.append(F.struct(score.alias("score"), F.lit(k).alias("k"), F.col(f"l{k}").alias("l"), F.col(f"r{k}").alias("r")))
        lowest = F.array_min(F.array(*cuts))
        for longer in range(length + 1, longest + 1):
            part = F.explode(F.array(*[_parts(F.col("keys"), i + 1, length) for i in range(longer - length + 1)]))
            around = phrases[longer].select(part.alias("part"), "n").groupBy("part").agg(F.max("n").alias("around"))
            scored = scored.join(around, F.col("keys") == F.col("part"), "left").where(
                F.col("around").isNull() | (F.col("around") < inside * F.col("a"))
            ).drop("part", "around")
        scored = scored.withColumn("cut", lowest).select("lang", F.array_join("text", " ").alias("phrase"), "a", "cut.l", "cut.r", "cut.score")
        candidates = scored if candidates is None else candidates.unionByName(scored)
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = candidates.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= first)
    totals = words.groupBy(F.col("lang").alias("of")).agg(F.sum("n").alias("n"))
    return best.join(totals, F.col("lang") == F.col("of")).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
