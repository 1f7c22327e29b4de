import os
import random
from zlib import crc32

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from keyflow.llm import wavelet

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
SCHEMA = "doc_id long, text string, start string, shard int"


@settings(max_examples=200, deadline=None)
@given(st.lists(st.integers(0, 9) | st.sampled_from([60_000, 511]), max_size=1500), st.data())
def test_matrix_answers_like_a_list(ids, data):
    raw = wavelet.pack_file(np.array(ids, np.uint32), [None, 5], [len(ids), 0])
    matrix, doc_ids, lengths = wavelet.open_file(raw)
    assert matrix.tokens().tolist() == ids and doc_ids == [None, 5] and lengths.tolist() == [len(ids), 0]
    assert matrix.access(np.arange(len(ids))).tolist() == ids
    token, start = data.draw(st.sampled_from([*ids, 3, 70_000])), data.draw(st.integers(0, len(ids)))
    assert matrix.count(token, start) == ids[start:].count(token)
    assert matrix.occurrences(token).tolist() == [i for i, t in enumerate(ids) if t == token]


def test_documents_read_back_in_order(spark, scratch):
    rng = random.Random(1)
    texts = [" ".join(rng.choices(["One", "two,", "Thrée"], k=rng.randrange(300))) for _ in range(80)] + [None, "", "word " * 50_000]
    rows = [(i * 5 - 20, t, "clash", 0) for i, t in enumerate(texts)]
    files = wavelet.write_token_files(spark.createDataFrame(rows, SCHEMA).repartition(6), f"{scratch}/files", VOCABULARY, file_tokens=900)
    assert files.count() > 8
    found = {r.doc_id: tuple(r) for r in wavelet.read_token_files(files).collect()}
    start, tokenizer = 0, Tokenizer.from_file(VOCABULARY)
    for doc_id, text, *_ in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert found[doc_id] == (doc_id, start, len(ids), crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_empty_table(spark, scratch):
    files = wavelet.write_token_files(spark.createDataFrame([], SCHEMA), f"{scratch}/none", VOCABULARY)
    assert wavelet.read_token_files(files).count() == 0
