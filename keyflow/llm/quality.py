"""Score text quality with a regularised quadratic discriminant.

Each text becomes a few transformed counts (letters, symbols, repeats, word
lengths).  Both classes get a mean and a covariance, shrunk towards its
diagonal, and a text's score follows from the difference of its two Gaussian
log densities, computed from Mahalanobis distances with cached Cholesky factors.
"""

from __future__ import annotations

import re
import sys
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyflow.llm.stage import text_of, written

cloudpickle.register_pickle_by_value(sys.modules[__name__])

WORD = re.compile(r"[^\W\d_]+")
#: ASCII bytes by kind, in the order of the shares in ``statistics``; other bytes are parts of letters.
KINDS = (b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()?-", b"!", b"|", b"#$%&*+/<=>@[\\]^_`{}~")


def statistics(text: str) -> list[float]:
    """The transformed statistics of a text.

    Every share starts from a little ordinary text, so that a short text looks
    ordinary unless it shows otherwise.
    """
    data, words, lines = text.encode("utf-8", "replace"), text.split(), text.split("\n")
    solid = len(data) - sum(data.count(c) for c in (b" ", b"\n", b"\t"))
    low = [w.lower() for w in words]
    n = len(words)
    letters = sum(map(len, WORD.findall(text)))
    repeats = sum(a == b for a, b in zip(low, low[1:]))
    full = [x for x in lines if len(x) > 20]
    counts = [len(data) - len(data.translate(None, kind)) for kind in KINDS]
    return [
        *(float(np.log((c + usual) / (solid + 100))) for c, usual in zip(counts, (2, 0.5, 2, 0.5, 0.5, 0.5))),
        float(np.log((repeats + 0.3) / (n + 20))),
        float(np.log((len(set(low)) + 20) / (n + 20)) / np.log(n + 20)),
        float(np.log((len(full) - len(set(full)) + 0.2) / (len(full) + 5))),
        float(np.log((letters + 100) / (n + 20))),
        float(np.log((sum(len(w) <= 3 for w in words) + 8) / (n + 20))),
    ]


@dataclass(frozen=True)
class QuadraticDiscriminant:
    """Per class: mean, inverse Cholesky factor and log density at the mean, with its log share."""

    means: np.ndarray
    whiteners: np.ndarray
    offsets: np.ndarray

    @classmethod
    def fit(cls, n: np.ndarray, sums: np.ndarray, products: np.ndarray, shrinkage: float = 0.1, floor: float = 0.02):
        """From each class's row count, sum of rows and sum of their outer products.

        ``shrinkage`` is the weight of the diagonal in each covariance, and
        ``floor`` a variance added to every statistic.  A class without rows gets
        the other's shape and half a row, so scores stay defined.
        """
        n = n.astype(float)
        width = sums.shape[1]
        whole = max(n.sum(), 1.0)
        mean_all = sums.sum(0) / whole
        cov_all = products.sum(0) / whole - np.outer(mean_all, mean_all)
        means, whiteners, offsets = [], [], []
        for k in range(2):
            mean = sums[k] / n[k] if n[k] else mean_all
            cov = products[k] / n[k] - np.outer(mean, mean) if n[k] > width else cov_all
            cov = (1 - shrinkage) * cov + shrinkage * np.diag(np.diag(cov)) + floor * np.eye(width)
            factor = np.linalg.cholesky(cov)
            means.append(mean)
            whiteners.append(np.linalg.inv(factor))
            offsets.append(np.log((n[k] + 0.5) / (whole + 1)) - np.log(np.diag(factor)).sum())
        return cls(np.array(means), np.array(whiteners), np.array(offsets))

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 for each row."""
        density = [o - 0.5 * (((rows - m) @ w.T) ** 2).sum(1) for m, w, o in zip(self.means, self.whiteners, self.offsets)]
        return 1 / (1 + np.exp(np.clip(density[0] - density[1], -500, 500)))


def with_statistics(docs: DataFrame, text: str = "text", name: str = "statistics") -> DataFrame:
    @F.pandas_udf("array<double>")
    def measured(texts: pd.Series) -> pd.Series:
        return pd.Series([statistics(t) for t in texts], dtype=object)

    return docs.withColumn(name, measured(text_of(text)))


def learn(labelled: DataFrame, label: str = "quality") -> QuadraticDiscriminant:
    """Fit from all rows with ``statistics`` and a label of 0 or 1.

    Every task adds up its rows; only sums, one for each pair of statistics and
    class, reach the driver.
    """
    width = len(statistics(""))

    def sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((2, 1 + width, 1 + width))
        for pdf in batches:
            for k in range(2):
                if len(own := pdf["statistics"][pdf["label"] == k]):
                    rows = np.column_stack([np.ones(len(own)), np.stack(own.to_list())])
                    total[k] += rows.T @ rows
        yield pd.DataFrame({"place": np.arange(total.size), "total": total.ravel()})

    rows = labelled.select("statistics", F.col(label).cast("int").alias("label")).where("label in (0, 1)")
    found = rows.mapInPandas(sums, "place int, total double").groupBy("place").agg(F.sum("total").alias("total")).collect()
    total = np.zeros(2 * (1 + width) ** 2)
    for r in found:
        total[r["place"]] = r["total"]
    total = total.reshape(2, 1 + width, 1 + width)
    return QuadraticDiscriminant.fit(total[:, 0, 0], total[:, 0, 1:], total[:, 1:, 1:])


def held_out(id: str) -> F.Column:
    """Whether a document is kept from training, by the checksum of its id."""
    return F.coalesce(F.crc32(F.col(id).cast("string")) % 3 == 1, F.lit(False))


def learn_from(measured: DataFrame, labels: DataFrame, id: str = "doc_id", label: str = "quality", name: str = "statistics") -> QuadraticDiscriminant:
    """A model of the labels that are not held out, from rows with their statistics."""
    known = labels.select(F.col(id).alias("of"), F.col(label).alias("quality")).where(~held_out("of"))
    return learn(measured.select(F.col(id).alias("id"), F.col(name).alias("statistics")).join(known, F.col("id") == F.col("of")))


def scored(measured: DataFrame, model: QuadraticDiscriminant, name: str = "statistics") -> F.Column:
    """The score of the statistics in column ``name``."""

    @F.pandas_udf("double")
    def score(rows: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.stack(rows.to_list())) if len(rows) else [], dtype=float)

    return score(measured[name])


def score_quality(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """(id, held_out, score, predicted) for every row of ``docs``.

    Only labels of documents that are not held out are learned from; null labels
    are left out, and a label table without rows gives every text the same score.
    """
    measured = written(with_statistics(docs.select(F.col(id), F.col(text)), text).select(id, "statistics"), "text-statistics")
    rated = measured.withColumn("score", scored(measured, learn_from(measured, labels, id, label)))
    return rated.select(
        id, held_out(id).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )


def of_good_quality(docs: DataFrame, labels: DataFrame, id: str = "doc_id", text: str = "text", label: str = "quality") -> DataFrame:
    """The rows of ``docs`` whose text scores 0.5 or more, all columns.

    The rows are stored once with their statistics, so that no text is measured twice.
    """
    name = "_".join(["statistics", *docs.columns])
    measured = written(with_statistics(docs, text, name), "measured-documents")
    return measured.where(scored(measured, learn_from(measured, labels, id, label, name), name) >= 0.5).select(*docs.columns)
