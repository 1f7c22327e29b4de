"""Tell the language of a text by which language's sample compresses it best.

Every language gets a sample of its known texts.  A text is compressed once with
each sample as zstandard's raw-content dictionary: a sample in the text's own
language holds more of its letter sequences, so the result is smallest there.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
import zstandard
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from keyflow.llm.stage import text_of

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = re.compile(r"[^\W\d_]+")
UNKNOWN = "und"
#: Bytes that all samples together may take, in the driver and in every task.
ALL_SAMPLES = 64 << 20


def words_only(text: str) -> str:
    """The lower-cased words of a text; empty if it has no letter."""
    words = " ".join(WORD.findall(text.lower()))
    return words if any(map(str.isalpha, words)) else ""


def language_samples(known: DataFrame, text: str = "text", lang: str = "lang", size: int = 64 << 10, passage: int = 512) -> dict[str, bytes]:
    """At most ``size`` bytes of sample for each language, the most common language first.

    A sample is made of passages of ``passage`` characters from different texts,
    4 * size / passage texts at most.  Texts and places are chosen by the text's hash, so equal texts
    count once and the choice does not depend on how rows are spread.
    """
    rows = known.where(F.col(lang).isNotNull() & F.col(text).isNotNull()).select(
        F.col(lang).alias("lang"), F.xxhash64(text).alias("key"), F.col(text).alias("text")
    )
    counts = rows.groupBy("lang").agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("key").alias("texts")).collect()
    if not counts:
        return {}
    size = min(size, ALL_SAMPLES // len(counts))
    texts = max(1, 4 * size // passage)
    limits = known.sparkSession.createDataFrame([(r["lang"], min(1.0, 2 * texts / r["texts"])) for r in counts], "at string, share double")
    room = F.greatest(F.char_length("text") - 2 * passage, F.lit(0)) + 1
    chosen = (
        rows.join(F.broadcast(limits), F.col("lang") == F.col("at"))
        .where(F.shiftrightunsigned("key", 33) < F.col("share") * 2**31)
        .select("lang", "key", F.substring("text", F.pmod("key", room) + 1, F.lit(2 * passage)).alias("passage"))
        .groupBy("lang", "key")
        .agg(F.min("passage").alias("passage"))
    )
    first = F.row_number().over(Window.partitionBy("lang").orderBy("key"))
    parts: dict[str, list[str]] = {}
    for r in chosen.withColumn("place", first).where(F.col("place") <= texts).orderBy("lang", "place").collect():
        parts.setdefault(r["lang"], []).append(words_only(r["passage"])[:passage])
    common = sorted(counts, key=lambda r: (-r["n"], r["lang"]))
    return {r["lang"]: " ".join(filter(None, parts.get(r["lang"], []))).encode("utf-8", "replace")[:size] for r in common}


class Compressors:
    """One zstandard compressor for each language's sample."""

    def __init__(self, samples: dict[str, bytes]):
        settings = zstandard.ZstdCompressionParameters(
            window_log=17, hash_log=16, chain_log=16, search_log=4, min_match=3, strategy=zstandard.STRATEGY_LAZY2,
            write_content_size=False, write_checksum=False, write_dict_id=False,
        )
        self.languages, self.compressors = list(samples), []
        for sample in samples.values():
            content = None
            # zstandard takes no dictionary of fewer than 8 bytes.
            if len(sample) >= 8:
                content = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                content.precompute_compress(compression_params=settings)
            self.compressors.append(zstandard.ZstdCompressor(compression_params=settings, dict_data=content))

    def sizes(self, text: str, block: int = 1024) -> np.ndarray:
        """Bytes that the whole text takes with each sample.

        Blocks are compressed one by one, so that a long text keeps being compared
        with the samples and not with its own beginning.
        """
        data = text.encode("utf-8", "replace")
        blocks = [data[i : i + block] for i in range(0, len(data), block)]
        return np.array([sum(len(c.compress(b)) for b in blocks) for c in self.compressors])

    def best(self, text: str) -> tuple[str, float]:
        """The language with the smallest size (of equal ones the most common), and its weight.

        A language's weight halves with every byte that it takes more; weights add up to 1.
        """
        words = words_only(text)
        if not words or not self.languages:
            return UNKNOWN, 0.0
        sizes = self.sizes(words)
        weights = np.exp2((sizes.min() - sizes).clip(-1000))
        return self.languages[int(sizes.argmin())], float(1 / weights.sum())


def with_language(docs: DataFrame, samples: dict[str, bytes], text: str = "text", least: float = 0.9, name: str = "language") -> DataFrame:
    """Add a struct ``name`` with the fields lang, score and accepted.

    lang is a key of ``samples``, or ``und`` for a text that is null or has no letter, or if there are no samples; its score is
    then 0.  accepted is false if the score is below ``least``: the margin to the next language is then too narrow to rely on.
    """

    @F.pandas_udf("lang string, score double")
    def identified(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressors = Compressors(samples)
        for batch in texts:
            yield pd.DataFrame([compressors.best(t) for t in batch], columns=["lang", "score"])

    found = docs.withColumn(name, identified(text_of(text)))
    return found.withColumn(name, F.col(name).withField("accepted", F.col(f"{name}.score") >= least))
