import random

from keyflow.llm import line_dedup, quality

SCHEMA = "doc_id long, text string, score string, units int"


def test_held_out_accuracy_on_made_up_texts(spark):
    rng = random.Random(2)
    words = ["the", "house", "stands", "on", "a", "hill", "near", "water", "and", "trees"]
    good = lambda: " ".join(rng.choices(words, k=rng.randrange(3, 200))).capitalize() + "."
    bad = lambda: " ".join(w.upper() + "!!" for w in rng.choices(words, k=rng.randrange(5, 100)))
    rows = [(i, good() if i % 3 else bad(), "clash", 0) for i in range(600)] + [(None, None, "", 0), (9999, "", "", 0), (9999, "", "", 0)]
    docs = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(600)] + [(9999, None)], "doc_id long, quality int")
    found = quality.score_quality(docs, labels).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in found)
    held = [r for r in found if r.held_out and r.doc_id < 600]
    assert len(held) > 100 and sum(r.predicted == (r.doc_id % 3 > 0) for r in held) >= 0.98 * len(held)
    kept = quality.of_good_quality(docs, labels)
    assert kept.columns == docs.columns and 380 < kept.count() < 420
    assert quality.score_quality(docs, labels.limit(0)).count() == len(rows)
    assert quality.score_quality(docs.limit(0), labels).count() == 0


def test_later_copies_of_a_passage_go(spark):
    rng = random.Random(4)
    noise = lambda n: " ".join(f"w{rng.randrange(10**6)}" for _ in range(n))
    passage = noise(80)
    texts = [noise(50), f"{noise(30)} {passage} {noise(30)}", f"{noise(12)}\n{passage.upper()}\n{noise(5)}", f"{noise(3)} {passage}", None, "", noise(20_000)]
    df = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r for r in line_dedup.repeated_passages(df).collect()}
    assert [found[i].n_removed for i in (0, 1, 4, 5, 6)] == [0] * 5
    for i in (2, 3):
        gone = " ".join(texts[i][s.start : s.end] for s in found[i].spans).lower()
        assert len(set(gone.split()) & set(passage.split())) >= 50 and set(gone.split()) <= set(passage.split())
        assert found[i].removed_chars == sum(s.end - s.start for s in found[i].spans)
    assert line_dedup.repeated_passages(df.limit(0)).count() == 0


def test_every_later_copy_of_a_short_line_goes(spark):
    texts = ["Read  more\nfirst text", "second text\n read MORE \nand its end", "third text\nread more", "we read more books"]
    df = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: [texts[r.doc_id][s.start : s.end] for s in r.spans] for r in line_dedup.repeated_passages(df).collect()}
    assert found == {0: [], 1: ["read MORE"], 2: ["read more"], 3: []}


def test_passages_inside_lines_go_from_their_first_to_their_last_word(spark):
    rng = random.Random(11)
    noise = lambda n: " ".join(f"w{rng.randrange(10**9)}" for _ in range(n))
    passages = [noise(n) for n in (19, 25, 50, 60) for _ in range(40)]
    texts = [f"{noise(20)} {p} {noise(20)}" for p in passages] + [f"{noise(7)}\n{noise(9)} {p} {noise(15)}" for p in passages]
    df = spark.createDataFrame([(i, t, "clash", 0) for i, t in enumerate(texts)], SCHEMA)
    for r in line_dedup.repeated_passages(df).collect():
        gone = [texts[r.doc_id][s.start : s.end] for s in r.spans]
        assert gone == ([] if r.doc_id < len(passages) else [passages[r.doc_id - len(passages)]])
        assert r.n_removed == sum(len(g.split()) for g in gone)
