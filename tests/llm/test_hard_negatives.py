import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from keyflow.llm import hard_negatives as hn

SCHEMA = "vec_id long, embedding array<float>, label int, row string, id string, block string"


def mined_plainly(rows, positives=5, negatives=5, least=80, most=100):
    """Every anchor against every row, in Python's whole numbers."""
    usable = [
        (n, i, label, [math.floor(256 * x) for x in v])
        for n, (i, v, label, *_) in enumerate(rows)
        if label is not None and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for n, i, label, v in usable:
        if i is None or i % 10:
            continue
        seen = [(-sum(map(int.__mul__, v, w)), j is None, j or 0, m, j, other) for m, j, other, w in usable if m != n and len(w) == len(v)]
        seen.sort()
        for score, _, _, _, p, _ in [s for s in seen if s[5] == label][:positives]:
            near = [s for s in seen if s[5] != label and least * -score <= 100 * -s[0] <= most * -score]
            out += [(i, p, rank, s[4], -score, -s[0]) for rank, s in enumerate(near[:negatives], 1)]
    return sorted(out, key=str)


def made_up_vectors():
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(6, 12))
    rows = [centres[k % 6] + rng.normal(size=12) * rng.choice([0, 0.1, 0.5]) for k in range(260)] + [rng.normal(size=12) for _ in range(60)]
    rows += [rows[3]] * 30 + [-r for r in rows[:10]]
    rows = [[float(x) for x in np.float32(r)] for r in rows]
    odd = [None, [], [float("nan")] * 12, [float("inf")] + [0.0] * 11, [None] * 12, [0.0] * 12, [0.001] * 12, [1.0, 2.0], [2.0, 4.5], [1.5, 2.0]]
    label = random.Random(2)
    return [(i, v, label.randrange(4), "clash", "", "") for i, v in enumerate(rows + odd)] + [
        (10, rows[10], None, "", "", ""), (None, rows[20], 1, "", "", ""), (None, rows[21], 2, "", "", ""), (20, rows[20], 1, "", "", "")
    ]


def test_negatives_equal_brute_force(spark):
    rows = made_up_vectors()
    df = spark.createDataFrame(rows, SCHEMA).repartition(5).orderBy("vec_id")
    for block in (40, 8192):
        found = hn.hard_negatives(df, F.col("vec_id") % 10 == 0, block=block)
        assert sorted(map(tuple, found.collect()), key=str) == mined_plainly(rows)
    few = hn.hard_negatives(df, F.col("vec_id") % 10 == 0, positives=2, negatives=9, least=50, most=95)
    assert sorted(map(tuple, few.collect()), key=str) == mined_plainly(rows, 2, 9, 50, 95)


def tiles_of(vectors, references, size):
    whole, norms, angles = hn.measured(vectors, references, 256)
    number = np.arange(len(whole))
    return whole, norms, angles, hn.Tiles([dict(row=number, id=number, label=number * 0, vector=whole, norm=norms, angles=angles)], size)


def test_bounds_hold_and_skip_far_tiles():
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(8, 16))
    vectors = np.repeat(centres, 50, axis=0) + rng.normal(size=(400, 16)) * 0.02
    references = centres / np.linalg.norm(centres, axis=1)[:, None]
    whole, norms, angles, tiles = tiles_of(vectors, references, 50)
    low, high = tiles.bounds(angles, norms)
    for t in range(len(tiles.starts)):
        real = whole @ tiles.tile(t)["vector"].T
        assert (low[:, t] <= real.min(axis=1)).all() and (real.max(axis=1) <= high[:, t]).all()
    assert (high < 0.8 * norms[:, None] ** 2).mean() > 0.5


def test_large_scores_are_exact():
    a, b = np.array([[2.0**27 + 1, 3.0]]), np.array([[2.0**27 + 5, 7.0]])
    assert hn.scores(a, b)[0, 0] == (2**27 + 1) * (2**27 + 5) + 21
    with pytest.raises(OverflowError):
        hn.scores(a * 4, b * 4)


def test_tables_without_anchors_or_rows(spark):
    df = spark.createDataFrame([(3, [1.0, 2.0], 1, "", "", ""), (4, [1.0, 2.0], 2, "", "", "")], SCHEMA)
    for table in (df, df.limit(0)):
        found = hn.hard_negatives(table, F.col("vec_id") % 10 == 0)
        assert found.count() == 0
        assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
