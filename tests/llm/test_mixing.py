import random
from itertools import product

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from keyflow.llm import mixing
from keyflow.llm.ranking import ranked_within

SCHEMA = "doc_id long, text string, source string, size string, target int, n int"


def plain_targets(sizes, weights=(5, 2, 1), most=3):
    """Share, stop at the cap, share the excess again until none is above."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    capped = {}
    while True:
        free = [s for s in order if s not in capped]
        left = sum(sizes.values()) - sum(capped.values())
        share = {s: left * weight[s] / sum(weight[f] for f in free) for s in free}
        over = [s for s in free if share[s] > most * sizes[s]]
        if not over:
            return capped | share
        capped |= {s: most * sizes[s] for s in over}


def test_targets_and_whole_words(spark):
    rng = random.Random(8)
    sources = ["b", "a", None, "é", "Z", "tiny"]
    rows = [(i, " w \n" * rng.randrange(0, 90), rng.choice(sources[:5]), "", 0, 0) for i in range(600)]
    rows += [(1000, "one two", "tiny", "", 0, 0), (1001, None, "a", "", 0, 0), (None, "x y z", "a", "", 0, 0), (5, "again", "b", "", 0, 0)]
    df = spark.createDataFrame(rows, SCHEMA)
    found = mixing.mix(df).toPandas()
    assert len(found) == len(rows)
    sizes = {}
    for _, text, source, *_ in rows:
        sizes[source] = sizes.get(source, 0) + len((text or "").encode().split())
    want = sorted((sizes[s], t) for s, t in plain_targets(sizes).items())
    got = found.groupby(["source_size", "target"]).taken.sum().reset_index()
    assert np.allclose(got[["source_size", "target"]].to_numpy(), want)
    assert (abs(got.taken - got.target) <= 1).all()
    assert (found.taken <= 3 * found["size"]).all() and (found.taken % found["size"].clip(lower=1) == 0).all()
    again = mixing.mix(df.repartition(5)).toPandas()
    key = ["doc_id", "size", "taken"]
    assert sorted(map(str, found[key].values)) == sorted(map(str, again[key].values))
    repeated = mixing.mixed_documents(df.where("doc_id != 5"))
    assert repeated.columns == df.columns and repeated.count() > 0


@settings(max_examples=100, deadline=None)
@given(st.dictionaries(st.integers(1, 12), st.integers(1, 3), min_size=1, max_size=4), st.integers(0, 60))
def test_knapsack_finds_the_best_sum(spare, budget):
    sizes, counts = np.array(list(spare)), np.array(list(spare.values()))
    taken = mixing.knapsack(sizes, counts, budget)
    got = sum(int(sizes[i]) * n for i, n in taken.items())
    sums = (sum(s * n for s, n in zip(spare, ns)) for ns in product(*[range(c + 1) for c in spare.values()]))
    assert all(n <= counts[i] for i, n in taken.items())
    assert got == max(s for s in sums if s <= budget)


def test_ranks_do_not_depend_on_the_number_of_tasks(spark):
    df = spark.range(500).selectExpr("id", "id % 3 as kind")
    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for tasks in (1, 3, 8):
            spark.conf.set("spark.sql.shuffle.partitions", tasks)
            found.append(sorted(map(tuple, ranked_within(df, ["kind"], ["id"], "rank", seed=5).select("kind", "rank", "id").collect())))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] == found[2]
    assert [r[:2] for r in found[0]] == [(k, i) for k in range(3) for i in range(len(range(k, 500, 3)))]


def test_empty_table(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
