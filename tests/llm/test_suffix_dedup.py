import random
from collections import Counter

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from keyflow.llm import suffix_dedup
from keyflow.llm.suffix_array import suffix_array

SCHEMA = "doc_id long, text string, content string, seed long"


@settings(max_examples=400, deadline=None)
@given(st.binary(max_size=40) | st.lists(st.sampled_from([b"a", b"b", b"ab"]), max_size=40).map(b"".join))
def test_suffixes_come_out_sorted(data):
    assert suffix_array(data) == sorted(range(len(data)), key=lambda i: data[i:])


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.text("ab", max_size=6), st.text("ab", max_size=6)), min_size=2, max_size=7, unique=True))
def test_offsets_equal_comparing_every_string(pairs):
    side, members = 6, [(a.encode(), b.encode()) for a, b in pairs]
    string = lambda m, n: (m[0][len(m[0]) - n :], m[1][: side - n]) if n <= len(m[0]) and side - n <= len(m[1]) else None
    want = []
    for m in members:
        hits = [n for n in range(side + 1) if string(m, n) and sum(string(o, n) == string(m, n) for o in members) > 1]
        want.append((min(hits), max(hits)) if hits else None)
    assert suffix_dedup.repeated_offsets(members, side) == want


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.integers(-1, 1), st.text("ab", max_size=60), st.text("ab", max_size=60)), max_size=6), st.data())
def test_equal_surroundings_are_found(members, data):
    members = [(seed, a.encode(), b.encode()) for seed, a, b in members]
    members += data.draw(st.lists(st.sampled_from(members), max_size=3)) if members else []
    assert suffix_dedup.equal_surroundings(members) == [members.count(m) > 1 for m in members]


def no_order(letters):
    return []


def plain_rows(texts, length):
    datas = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in datas for i in range(len(d) - length + 1))
    rows = []
    for data in datas:
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if seen[data[i : i + length]] > 1:
                gone[i : i + length] = b"\1" * length
        runs = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        rows.append((len(data), sum(gone), runs, bytes(c for c, g in zip(data, gone) if not g)))
    return rows


def made_up_texts(length):
    rng = random.Random(length)
    letters = "abcdefghij é\n"
    noise = lambda n: "".join(rng.choices(letters, k=n))
    passages = [noise(length + d) for d in (-1, 0, 1, 30, 90)] + [noise(5 * length)]
    texts = [noise(rng.randrange(0, 60)).join(rng.choices(passages, k=rng.randrange(1, 4))) for _ in range(60)]
    for _ in range(25):
        edited = list(passages[-1])
        for _ in range(rng.randrange(1, 4)):
            edited[rng.randrange(len(edited))] = rng.choice("XYZ€")
        texts.append(noise(20) + "".join(edited))
    return texts + [None, "", "x", "a" * 3 * length, "ab" * length, noise(2000), texts[0], texts[0]]


@pytest.mark.parametrize(("length", "crowd"), [(40, 20_000), (41, 3), (200, 20_000)])
def test_equals_brute_force(spark, length, crowd):
    texts = made_up_texts(length)
    rows = [(i, t, "clash", 0) for i, t in enumerate(texts)]
    found = suffix_dedup.without_repeats(spark.createDataFrame(rows, SCHEMA), length=length, crowd=crowd).collect()
    got = [(r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in sorted(found, key=lambda r: r.doc_id)]
    assert got == plain_rows(texts, length)


def test_suffix_array_decides_every_repeat(spark, monkeypatch):
    monkeypatch.setattr(suffix_dedup, "suffix_array", no_order)
    texts = made_up_texts(40)
    found = suffix_dedup.without_repeats(spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], SCHEMA), length=40)
    assert found.where("n_removed > 0").count() == 0


def test_empty_table(spark):
    assert suffix_dedup.without_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
