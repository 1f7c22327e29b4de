"""All credentials here are made up for the tests."""

import hashlib
import random
import re
import time

from keyflow.llm import secret_scan

SCHEMA = "doc_id long, text string, source string, spans string, found int, n_hex int"
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)


def plain_spans(text):
    text = text or ""
    spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    spans += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(spans)


def listed(spans):
    return ",".join(f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in spans)


def made_up_texts():
    rng = random.Random(4)
    parts = [
        "token", "Secret", "api_key", "APIKEY", "=", ":", " ", '"', "'", "é😀", "abc", "deadbeef" * 4, "AKIA", "ABCDEFGH1234",
        "password: token: abcdefghijk", "short", "\n", "0123456789abcdef", "==", "passwd='hunter2hunter2'", "-",
    ]
    return ["".join(rng.choices(parts, k=rng.randrange(1, 40))) for _ in range(400)] + [None, "", "x" * 200_000 + "token=abcdefgh1"]


def test_base_spans_equal_python_matches(spark):
    texts = made_up_texts()
    df = spark.createDataFrame([(i, t, "s", "clash", 0, 0) for i, t in enumerate(texts)], SCHEMA)
    rows = {r.doc_id: r for r in secret_scan.scan_secrets(df).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        want = plain_spans(text)
        assert [rows[i].n_assign, rows[i].n_access, rows[i].n_hex] == [sum(k == j for _, k, _ in want) for j in range(3)]
        assert rows[i].base_sha256 == hashlib.sha256(listed(want).encode()).hexdigest()
        assert set(listed(want).split(",")) - {""} <= set(rows[i].spans.split(","))


def test_ownership_separates_examples_from_live_strings(spark):
    shared, owned = "Qx7" + "aB3dE5gH" * 3, "Zk9" + "pL2mN4oR" * 3
    rows = [(1, f"see {shared} here", "a", "", 0, 0), (2, f"see {shared}", "b", "", 0, 0), (3, f"mine {owned}", "a", "", 0, 0),
            (3, f"mine {owned}", "a", "", 0, 0), (None, f"mine {owned}", "a", "", 0, 0), (4, f"token={shared}", None, "", 0, 0)]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, SCHEMA)).select("doc_id", "spans", "n_live", "n_shared").collect()
    assert sorted(map(tuple, found), key=str) == sorted(
        [(1, "", 0, 0), (2, "", 0, 0), (3, "mixed:5:32", 1, 0), (3, "mixed:5:32", 1, 0), (None, "mixed:5:32", 1, 0), (4, "assign:0:33", 0, 1)],
        key=str,
    )


def test_examples_repeated_by_one_owner_are_not_live(spark):
    example, owned = "Qx7" + "aB3dE5gH" * 3, "Zk9" + "pL2mN4oR" * 3
    rows = [(i, f"see {example}", "a", "", 0, 0) for i in range(11)] + [(20 + i, f"mine {owned}", "a", "", 0, 0) for i in range(10)]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, SCHEMA)).collect()
    assert all((r.spans, r.n_live) == (("", 0) if r.doc_id < 20 else ("mixed:5:32", 1)) for r in found)


def test_one_credential_assigned_in_two_ways_is_shared(spark):
    rows = [(1, "token=abcdefgh12", "a", "", 0, 0), (2, 'its "secret": "abcdefgh12".', "b", "", 0, 0), (3, "token=mnopqrst34", "a", "", 0, 0)]
    found = secret_scan.scan_secrets(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.doc_id: (r.n_assign, r.n_live, r.n_shared) for r in found} == {1: (1, 0, 1), 2: (1, 0, 1), 3: (1, 1, 0)}


def test_masking(spark):
    rows = [(1, "é token=abcdefgh1 and " + "ab" * 20 + "!", "a", "", 0, 0), (1, "clean", "a", "", 0, 0), (None, None, None, None, None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    out = secret_scan.without_secrets(df)
    assert out.columns == df.columns
    assert sorted((r.text for r in out.collect()), key=str) == sorted(["é [secret] and [secret]!", "clean", None], key=str)


def test_masking_equals_replacing_every_run_of_spans(spark):
    texts = [t for t in made_up_texts() if t] + ["é😀" * 1500 + " token=abcdefgh1 " + "z" * 3000 + " secret: abcdefgh2", "token=" + "a" * 994, "token=" + "a" * 1994]
    df = spark.createDataFrame([(i, t, "s", "clash", 0, 0) for i, t in enumerate(texts)], SCHEMA)
    found = {r.doc_id: r.found for r in secret_scan.scan_secrets(df).collect()}
    for r in secret_scan.without_secrets(df).collect():
        text, want, at = texts[r.doc_id], "", 0
        for s in found[r.doc_id]:
            if s.start >= at:
                want += text[at : s.start] + "[secret]"
            at = max(at, s.end)
        assert r.text == want + text[at:]


def test_candidates_inside_base_spans_are_left_out(spark):
    key = "Zk9" + "pL2mN4oR" * 3
    rows = [(1, f"token={key}/x {key} secret={key}", "a", "", 0, 0), (2, f"{key}token=abcdefgh1 {key}", "a", "", 0, 0)]
    found = {r.doc_id: r.spans for r in secret_scan.scan_secrets(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {1: "assign:0:35,mixed:36:63,assign:64:98", 2: "assign:27:42,mixed:43:70"}


def test_many_secrets_in_one_text_take_time_in_proportion(spark):
    line = "token=abcdefgh1 Zk9pL2mN4oRpL2mN4oRpL2mN4oR\n"
    df = spark.createDataFrame([(1, line * 60_000, "a", "", 0, 0)], SCHEMA)
    began = time.monotonic()
    text = secret_scan.without_secrets(df).first().text
    assert text == "[secret] [secret]\n" * 60_000
    assert time.monotonic() - began < 60  # copying the list for each match takes many minutes


def test_empty_table(spark):
    assert secret_scan.scan_secrets(spark.createDataFrame([], SCHEMA)).count() == 0
