import math
import os
import random
from functools import cache
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyflow.llm import packing, tokens

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SCHEMA = "doc_id long, text string, length int, piece string"
PIECES = ["a", "Hello", "'s", "'LL", " ", "  ", "\n", "\t", "é", "Σ", "İ", "ß", "1", "23", "!?", "\x1c", "\xa0", "中文", "😀", "<|endoftext|>", "_"]


@cache
def tokenizer(name):
    return tokens.WordTokenizer(os.path.join(os.environ["TOKENIZER_DIR"], name), remember=50)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.sampled_from(PIECES), max_size=15).map("".join))
def test_ids_equal_the_library(text):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        own = tokenizer(name)
        assert np.frombuffer(own.encode(text), "<u4").tolist() == own.tokenizer.encode(text, add_special_tokens=False).ids


def test_tokens_added_whole_keep_their_single_id():
    for name, end in (("byte_bpe_50k.json", 50256), ("word_bpe_49k.json", 49407)):
        plain = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
        for text in ("one<|endoftext|>two", "one <|endoftext|> two", "<|endoftext|>", "a  <|endoftext|>\n<|startoftext|>b"):
            ids = np.frombuffer(tokenizer(name).encode(text), "<u4").tolist()
            assert ids == plain.encode(text, add_special_tokens=False).ids and end in ids


def fewest_bins(items, size):
    """The true minimum by trying every partition."""
    best = len(items)

    def place(i, bins):
        nonlocal best
        if len(bins) >= best:
            return
        if i == len(items):
            best = len(bins)
            return
        for k in {b: k for k, b in enumerate(bins)}.values():
            if bins[k] + items[i] <= size:
                place(i + 1, [b + items[i] * (j == k) for j, b in enumerate(bins)])
        place(i + 1, [*bins, items[i]])

    place(0, [])
    return best


@settings(max_examples=150, deadline=None)
@given(st.lists(st.integers(1, 30), max_size=9))
def test_plans_use_the_fewest_sequences(items):
    counts = {n: items.count(n) for n in items}
    plan = packing.plan_sequences(counts, 30)
    used = {}
    for times, bin_ in plan:
        assert sum(n * u for n, u in bin_.items()) <= 30
        for n, u in bin_.items():
            used[n] = used.get(n, 0) + times * u
    assert used == counts
    assert sum(t for t, _ in plan) == fewest_bins(sorted(items, reverse=True), 30)


def test_every_piece_has_its_place(spark):
    rng = random.Random(3)
    texts = [" ".join(rng.choices(["alpha", "beta", "gamma"], k=rng.randrange(1, 900))) for _ in range(120)]
    texts += [None, "", "long text " * 40_000] + ["copy of one text"] * 300
    rows = [(None if i == 7 else i // 2 if i < 4 else i, t, 1, "clash") for i, t in enumerate(texts)]
    size = 256
    found = packing.pack(spark.createDataFrame(rows, SCHEMA), VOCABULARY, size=size).toPandas()
    assert set(found.columns) == {"doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"}
    plain = Tokenizer.from_file(VOCABULARY)
    expected = []
    for (doc_id, text, *_), e in zip(rows, plain.encode_batch([r[1] or "" for r in rows], add_special_tokens=False)):
        ids = [*e.ids, 2]
        edges = [0, *range(len(ids) % size or size, len(ids) + 1, size)]
        expected += [(doc_id, i, a, b - a, crc32(np.array(ids[a:b], "<u4").tobytes())) for i, (a, b) in enumerate(zip(edges, edges[1:]))]
    got = [tuple(None if v != v else int(v) for v in r) for r in found[["doc_id", "piece", "start", "length", "ids_crc32"]].itertuples(index=False)]
    assert sorted(got, key=str) == sorted(expected, key=str)
    for _, one in found.sort_values("offset").groupby("sequence_id"):
        assert one.offset.tolist() == [0, *one.length.cumsum().tolist()[:-1]] and one.length.sum() <= size
    assert found.sequence_id.nunique() <= math.ceil(found.length.sum() / size) + 1


def test_empty_table(spark):
    assert packing.pack(spark.createDataFrame([], SCHEMA), VOCABULARY).count() == 0
