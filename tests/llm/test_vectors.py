import numpy as np

from keyflow.llm import vectors
from tests.llm.brute import reachable

SCHEMA = "vec_id long, embedding array<float>, row int, n_links string, vector string"


def made_up_vectors():
    rng = np.random.default_rng(7)
    centres = rng.normal(size=(12, 24))
    rows = [c + rng.normal(size=24) * s for c in centres for s in (0.0, 0.1, 0.2, 0.3, 0.35, 0.4)]
    rows += [rows[0] * 50, rows[0], *rng.normal(size=(150, 24))]
    out = [[float(x) for x in np.float32(r)] for r in rows]
    return out + [None, [], [0.0] * 24, [float("nan")] + [1.0] * 23, [None] + [1.0] * 23, [float("inf")] * 24, [1.0, 2.0], [2.0, 4.0], [1e-30] * 24]


def test_links_equal_brute_force(spark):
    data = made_up_vectors()
    ids = {i * 7 + 3: v for i, v in enumerate(data)}
    df = spark.createDataFrame([(i, v, 0, "clash", "") for i, v in ids.items()], SCHEMA).repartition(5)

    def near(i, j):
        a, b = ids[i], ids[j]
        if not a or not b or len(a) != len(b) or None in a or None in b:
            return False
        x, y = np.array(a), np.array(b)
        if not (np.isfinite(x).all() and np.isfinite(y).all() and x.any() and y.any()):
            return False
        return x @ y / np.linalg.norm(x) / np.linalg.norm(y) >= 0.9

    roots = reachable(sorted(ids), near)
    for block in (17, 50, 4096):
        found = {r.vec_id: r for r in vectors.near_duplicate_vectors(df, 0.9, block=block).collect()}
        assert {i: r.component_id for i, r in found.items()} == roots
        assert {i: r.n_links for i, r in found.items()} == {i: sum(near(i, j) for j in ids if j != i) for i in ids}
        assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_tables_without_usable_vectors(spark):
    assert vectors.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    only = vectors.near_duplicate_vectors(spark.createDataFrame([(4, None, 0, "", "")], SCHEMA)).collect()
    assert [tuple(r) for r in only] == [(4, 0, 4, True)]


def test_blocks_without_vectors_count_no_pair_twice(spark):
    # Six blocks for six vectors: some pairs of blocks hold vectors of one block only.
    alike = [(i, [1.0, 0.01 * i], 0, "", "") for i in range(6)]
    found = vectors.near_duplicate_vectors(spark.createDataFrame(alike, SCHEMA), 0.9, block=1).collect()
    assert [(r.n_links, r.component_id) for r in found] == [(5, 0)] * 6
