import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa

from keyflow.llm import fingerprint

SCHEMA = "doc_id long, text string, shard int, content string"


def plain_likeness(a, b):
    a, b = Counter(fingerprint.paragraphs(a).tolist()), Counter(fingerprint.paragraphs(b).tolist())
    return (a & b).total() / (a | b).total()


def test_rows_equal_plain_comparison(spark):
    rng = random.Random(6)
    words = ["é", "alpha", "beta", "😀", "gamma", "x\ny"]
    texts = [" ".join(rng.choices(words, k=rng.choice([0, 3, 60, 900]))) for _ in range(150)] + [None, "", "line\n" * 20_000]
    texts[9] = texts[8]
    rows = [(i * 2 + 1, t, 0, "clash") for i, t in enumerate(texts)]
    found = {r.doc_id: r for r in fingerprint.compare_with_edits(spark.createDataFrame(rows, SCHEMA).repartition(7)).collect()}
    assert len(found) == len(rows)
    down = rows[::-1]
    for (doc_id, text, *_), (_, after, *_) in zip(down, down[1:] + down[:1]):
        text, after, r = text or "", after or "", found[doc_id]
        half = len(text) // 2
        changed = text[: len(text) - half] + after[:half]
        assert r.n_chars == len(text) and r.edited_sha256 == hashlib.sha256(changed.encode()).hexdigest()
        assert np.isclose(r.near_edited, plain_likeness(text, changed)) and np.isclose(r.near_next, plain_likeness(text, after))
    prints = {}
    for doc_id, text, *_ in rows:
        assert prints.setdefault(text or "", found[doc_id].fingerprint) == found[doc_id].fingerprint
    assert len(set(prints.values())) == len(prints)


def test_returned_fingerprints_compare_any_two_texts(spark):
    rng = random.Random(9)
    lines = [f"line {i}" for i in range(400)]
    texts = ["\n".join(rng.sample(lines, n)) for n in (1, 2, 3, 5, 8, 30, 31, 100, 399, 400)] + [""]
    rows = fingerprint.compare_with_edits(spark.createDataFrame([(i, t, 0, "clash") for i, t in enumerate(texts)], SCHEMA)).collect()
    prints = {r.doc_id: r.fingerprint for r in rows}
    pairs = [(i, j) for i in prints for j in prints]
    found = fingerprint.likeness([prints[i] for i, _ in pairs], [prints[j] for _, j in pairs])
    assert np.allclose(found, [plain_likeness(texts[i], texts[j]) for i, j in pairs])


def test_a_word_added_early_in_a_long_line_changes_little():
    rng = random.Random(10)
    for words in ([f"w{i}" for i in range(5000)], ["same"]):
        line = rng.choices(words, k=8000)
        assert plain_likeness(" ".join(line), " ".join([*line[:3], "new", *line[3:]])) > 0.9


def test_repeated_short_lines_have_digests_of_their_own():
    texts = ["\n".join(f"{i % a}.{i % b}" for i in range(300)) for a, b in ((7, 5), (3, 8))]
    sets = [fingerprint.paragraphs(t) for t in texts]
    assert [len(set(s.tolist())) for s in sets] == [300, 300]
    lines = [Counter(t.split("\n")) for t in texts]
    expected = (lines[0] & lines[1]).total() / (lines[0] | lines[1]).total()
    a, b = fingerprint.sketches(sets)
    assert np.allclose(fingerprint.likeness([a, a], [b, a]), [expected, 1])


def test_long_texts_are_compared_a_few_at_a_time():
    texts = ["a" * n for n in (3, 3, 3, 3, 50, 0, 9, 9, 9)]
    found = [s["t"].to_pylist() for s in fingerprint.slices(pa.record_batch({"t": texts}), "t", rows=3, size=20)]
    assert found == [texts[:3], texts[3:4], texts[4:5], texts[5:8], texts[8:]]


def test_single_row_and_empty_table(spark):
    one = fingerprint.compare_with_edits(spark.createDataFrame([(None, "a b", 0, "")], SCHEMA)).collect()
    assert len(one) == 1 and one[0].near_next == 1.0
    assert fingerprint.compare_with_edits(spark.createDataFrame([], SCHEMA)).count() == 0
