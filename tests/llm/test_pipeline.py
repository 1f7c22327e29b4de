"""The stages from raw documents to packed sequences, on a small made-up corpus."""

import random

from pyspark.sql import functions as F

import corpus_pipeline

OWN = ["_id", "_key", "_copy", "_kept", "at", "row", "score", "statistics", "spans", "times"]


def made_up_corpus(spark, folder):
    """Plain texts, shouted ones that are labelled poor, near copies, and one text with a made-up password."""
    rng = random.Random(12)
    words = ["the", "house", "stands", "on", "a", "hill", "near", "water", "and", "trees", "under", "clouds", "every", "morning"]
    texts = [" ".join(rng.choices(words, k=rng.randrange(40, 90))).capitalize() + "." for _ in range(120)]
    texts += [" ".join(w.upper() + "!!" for w in rng.choices(words, k=60)) for _ in range(60)]
    texts += [texts[5], texts[6], " ".join(rng.choices(words, k=70)) + " password: made-up-8472-word and more."]
    rows = [(i, t, "en", f"s{i % 3}", len(t), *[f"{c} {i}" for c in OWN]) for i, t in enumerate(texts)]
    schema = "doc_id long, text string, lang string, source string, n_chars int, " + ", ".join(f"`{c}` string" for c in OWN)
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(not 120 <= i < 180)) for i in range(180)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return texts


def test_stages_take_effect_and_keep_other_columns(spark, scratch):
    texts = made_up_corpus(spark, scratch)
    docs = spark.read.parquet(f"{scratch}/documents.parquet")
    kept = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        columns, docs = docs.columns, stage(spark, docs, scratch).cache()
        rows = docs.collect()
        assert docs.columns == columns
        assert all(r[c] == f"{c} {r.doc_id}" for r in rows for c in OWN)
        kept.append(rows)
    good, distinct, safe, mixed = [{r.doc_id: r.text for r in rows} for rows in kept]
    assert set(good) == set(range(180)) - set(range(120, 180)) | {180, 181, 182}
    assert {5, 6} <= set(distinct) and not {180, 181} & set(distinct)
    assert "made-up-8472" in distinct[182] and "made-up-8472" not in safe[182] and "[secret]" in safe[182]
    assert all(safe[i] == texts[i] for i in safe if i != 182)
    assert set(mixed) <= set(safe) and max(sum(r.doc_id == i for r in kept[3]) for i in mixed) <= 3
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch)
    assert packed.select("doc_id").distinct().count() == len(mixed)
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).agg(F.max("n")).first()[0] <= 1024


def test_the_whole_run_gives_packed_pieces(spark, scratch):
    made_up_corpus(spark, scratch)
    pieces = corpus_pipeline.run(spark, scratch)
    assert pieces.count() > 50 and "sequence_id" in pieces.columns
