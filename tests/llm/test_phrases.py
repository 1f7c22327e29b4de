import random
import re
from collections import Counter, defaultdict

import numpy as np

from keyflow.llm import phrases

SCHEMA = "doc_id long, text string, lang string, word string, n string, keys string"


def counted_plainly(rows, least=10, first=2000):
    """All counts by sliding over every piece."""
    total, seen = Counter(), defaultdict(Counter)
    for text, lang in rows:
        lang, low = lang or "und", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(words)
            for k in (1, 2, 3):
                seen[lang].update(tuple(words[i : i + k]) for i in range(len(words) - k + 1))
    out = []
    for lang, f in seen.items():
        found = []
        for phrase, a in f.items():
            if len(phrase) < 2 or a < least:
                continue
            if any(len(p) == 3 and phrase in (p[:2], p[1:]) and 100 * b >= 50 * a for p, b in f.items() if len(phrase) == 2 and b >= least):
                continue
            cuts = [(1000000 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k) for k in range(1, len(phrase))]
            score, k = min(cuts)
            found.append((-score, -a, " ".join(phrase).encode(), f[phrase[:k]], f[phrase[k:]]))
        for rank, (score, a, phrase, l, r) in enumerate(sorted(found)[:first], 1):
            out.append((lang, rank, phrase.decode(), -a, l, r, total[lang], -score))
    return sorted(out)


def made_up_rows():
    rng = random.Random(3)
    words = ["Of", "the", "new", "York", "times", "é", "É", "\U0001f600", "a_b", "x\x00y", "in", "and"]
    weights = [20, 20, 5, 5, 3, 2, 2, 2, 2, 1, 8, 8]
    joins = [" "] * 12 + ["  ", "\t", ". ", ",", "\n", "\r\n", " "]
    rows = []
    for _ in range(300):
        text = "".join(w + rng.choice(joins) for w in rng.choices(words, weights, k=rng.randrange(0, 60)))
        rows.append((text, rng.choice(["en", "en", "de", None, "und"])))
    return rows + [("New York times " * 40, "en")] * 3 + [(None, "en"), ("", None), (" .\t,", "en"), ("the " * 20_000, "de")]


def test_phrases_equal_plain_counts(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame([(i, *r, "clash", "", "") for i, r in enumerate(rows)], SCHEMA).repartition(6)
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == counted_plainly(rows)
    few = phrases.collocations(docs, least=25, first=5)
    assert sorted(map(tuple, few.collect())) == counted_plainly(rows, least=25, first=5)


def test_small_blocks_and_shared_keys_change_nothing(spark, monkeypatch):
    rows = made_up_rows()[:120]
    docs = spark.createDataFrame([(i, *r, "", "", "") for i, r in enumerate(rows)], SCHEMA)
    tried, whole = [], phrases.occurrences

    def colliding(docs, text, lang, seed):
        tried.append(seed)
        found = whole(docs, text, lang, seed, held=500)
        return found.selectExpr("lang", "words", "transform(keys, k -> k % 3) keys", "counts", "items") if seed == 0 else found

    monkeypatch.setattr(phrases, "occurrences", colliding)
    assert sorted(map(tuple, phrases.collocations(docs).collect())) == counted_plainly(rows)
    assert tried == [0, 1]


def test_counts_beyond_64_bits_are_exact(spark):
    a, l, r = 7_000_000_019, 9_000_000_007, 8_000_000_021
    df = spark.createDataFrame([(a, l, r)], "a long, l long, r long")
    assert df.select(phrases._share_of_parts(df.a, df.l, df.r)).first()[0] == 1_000_000 * a * a // (l * r)


def test_filter_misses_nothing(spark):
    rng = np.random.default_rng(1)
    keys = rng.integers(-(2**63), 2**63 - 1, (5000, 2))
    kept = phrases.PhraseFilter.of(spark.createDataFrame(keys[:2500].tolist(), "k0 long, k1 long"), 2)
    found = kept.holds(keys)
    assert found[:2500].all() and found[2500:].mean() < 0.02


def test_tables_without_phrases(spark):
    docs = spark.createDataFrame([(1, "one two", "en", "", "", "")], SCHEMA)
    assert phrases.collocations(docs).collect() == []
    assert phrases.collocations(docs.limit(0)).columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert phrases.collocations(docs.limit(0)).count() == 0
