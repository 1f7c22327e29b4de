import random

from pyspark.sql import functions as F

from keyflow.llm import language, queries

SCHEMA = "doc_id long, text string, lang string, language string, score string"

# Made-up languages: each draws its words from its own syllables.
SYLLABLES = {"aa": ["ba", "lo", "mi", "tek", "ru", "san"], "bb": ["sch", "ung", "ver", "ein", "keit", "zu"], "cc": ["eau", "ille", "que", "ment", "ou", "ré"]}


def made_up_text(rng, lang, words):
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randrange(1, 4))) for _ in range(words)).capitalize() + "."


def test_held_out_texts_are_told_apart(spark):
    rng = random.Random(5)
    rows = [(i, made_up_text(rng, lang, rng.randrange(8, 300)), lang, "clash", "") for i, lang in enumerate(rng.choices(list(SYLLABLES), k=600))]
    docs = spark.createDataFrame(rows, SCHEMA).repartition(7)
    samples = language.language_samples(docs.where("doc_id % 2 = 0"), size=4096)
    assert set(samples) == set(SYLLABLES) and all(1000 < len(s) <= 4096 for s in samples.values())
    found = language.with_language(docs.where("doc_id % 2 = 1"), samples, name="found").collect()
    assert sum(r.found.lang == r.lang for r in found) >= 0.99 * len(found)
    assert all(1 / 3 <= r.found.score <= 1 and r.found.accepted == (r.found.score >= 0.9) for r in found)
    assert all(r.language == "clash" for r in found)


def test_samples_do_not_depend_on_copies_or_partitions(spark):
    rng = random.Random(6)
    rows = [(i, made_up_text(rng, "aa", 200), "aa", "", "") for i in range(50)]
    docs = spark.createDataFrame(rows, SCHEMA)
    copied = docs.unionByName(docs.where("doc_id = 3").withColumn("doc_id", F.explode(F.sequence(F.lit(100), F.lit(400)))))
    assert language.language_samples(docs, size=2048) == language.language_samples(copied.repartition(5), size=2048)


def test_narrow_margins_odd_texts_and_empty_tables(spark):
    rng = random.Random(7)
    both = made_up_text(rng, "aa", 100)
    known = [(1, both, "aa", "", ""), (2, both, "bb", "", ""), (3, both, "bb", "", ""), (4, None, "bb", "", ""), (5, both, None, "", "")]
    odd = [None, "", " \n", "123 ½ ² _ !!", "x", both, both * 200]
    docs = spark.createDataFrame([(i, t, None, "", "") for i, t in enumerate(odd)], SCHEMA)
    samples = language.language_samples(spark.createDataFrame(known, SCHEMA))
    assert list(samples) == ["bb", "aa"]
    found = [r.found for r in language.with_language(docs, samples, name="found").orderBy("doc_id").collect()]
    assert [tuple(f) for f in found[:4]] == [("und", 0.0, False)] * 4
    assert [tuple(f) for f in found[4:]] == [("bb", 0.5, False)] * 3
    assert language.language_samples(docs.limit(0)) == {}
    unlearned = language.with_language(docs, {}, name="found").select("found.lang").distinct().collect()
    assert [r.lang for r in unlearned] == ["und"]
    assert language.with_language(docs.limit(0), samples).count() == 0


def test_held_out_documents(spark, smoke_folder):
    found = queries.languages(spark, smoke_folder)
    known = spark.read.parquet(f"{smoke_folder}/documents.parquet").select("doc_id", "lang")
    held = found.where("held_out").join(known.where("lang IS NOT NULL"), "doc_id").collect()
    assert found.count() == known.count()
    assert len(held) > 20 and sum(r.lang_pred == r.lang for r in held) >= 0.95 * len(held)
