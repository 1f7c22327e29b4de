import random
import re
from itertools import combinations

import pytest
import xxhash

from keyflow.llm import links, simhash
from tests.llm.brute import reachable

SCHEMA = "doc_id long, text string, source string, fingerprint string, node long"


def plain_simhash(text, k=4):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    grams = [" ".join(words[i : i + k]) for i in range(max(1, len(words) - k + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def made_up_texts():
    rng = random.Random(5)
    words = [f"w{i}" for i in range(60)] + ["É", "Ünï", "A B", "x\x1cy"]
    texts = []
    for _ in range(25):
        base = rng.choices(words, k=rng.choice([3, 40, 400]))
        texts.append(" ".join(base))
        for _ in range(3):
            near = list(base)
            near[rng.randrange(len(near))] = rng.choice(words)
            texts.append("\n".join(near))
    return texts + [None, "", "  \t ", "One", "one", texts[0], texts[0]] + ["long " * 30_000]


def test_groups_equal_brute_force(spark):
    texts = made_up_texts()
    rows = [(i * 3, t, None, "clash", 1) for i, t in enumerate(texts)]
    found = simhash.near_duplicate_groups(spark.createDataFrame(rows, SCHEMA)).collect()
    prints = {i * 3: plain_simhash(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint & (2**64 - 1) for r in found} == prints
    roots = reachable(sorted(prints), lambda a, b: (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {r.doc_id: r.component_id for r in found} == roots
    assert len(set(roots.values())) < len(rows) - 10


def test_every_small_difference_is_hidden_by_a_mask():
    masks = [m & (2**64 - 1) for m in simhash.covering_masks(3)]
    assert len(masks) == 15
    for bits in combinations(range(64), 3):
        change = sum(1 << b for b in bits)
        assert any(change & m == 0 for m in masks)


@pytest.mark.parametrize("crowd", [3, 4096])
def test_crowded_buckets_lose_no_link(spark, crowd):
    rng = random.Random(9)
    centre = rng.getrandbits(62)
    prints = {centre} | {centre ^ sum(1 << b for b in rng.sample(range(62), 3)) for _ in range(60)}
    prints |= {rng.getrandbits(62) for _ in range(30)}
    df = spark.createDataFrame([(p,) for p in prints], "print long")
    found = links.components(simhash.near_fingerprints(df, 4, crowd=crowd)).collect()
    roots = {p: p for p in prints} | {r.node: r.root for r in found}
    assert roots == reachable(sorted(prints), lambda a, b: (a ^ b).bit_count() <= 4)


def test_long_chains_join(spark):
    chain = list(range(300))
    random.Random(2).shuffle(chain)
    df = spark.createDataFrame(list(zip(chain, chain[1:])), "node long, root long").repartition(8)
    found = {r.node: r.root for r in links.components(df).collect()}
    assert found == {n: 0 for n in range(1, 300)}


def test_keeps_one_row_per_group(spark):
    rows = [(5, "a b c d e", None, "", 0), (2, "A b c d e", None, "", 0), (9, "other words stand here alone", None, "", 0)]
    kept = simhash.without_near_duplicates(spark.createDataFrame(rows, SCHEMA))
    assert kept.columns == ["doc_id", "text", "source", "fingerprint", "node"]
    assert {r.doc_id for r in kept.collect()} == {2, 9}


def test_empty_table(spark):
    found = simhash.near_duplicate_groups(spark.createDataFrame([], SCHEMA))
    assert found.columns == ["doc_id", "fingerprint", "component_id"] and found.count() == 0
