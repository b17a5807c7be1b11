"""Secrets by format and by learned grammar. All credentials are made up for the tests."""

from __future__ import annotations

import random
import re

from sparkmart.llm import secret_scan


def test_fixed_spans_equal_a_plain_search():
    rng = random.Random(3)
    parts = ["token", "Secret", "PASSWD", "api_key", "apiKEY", "toKen", "=", ":", " ", "  ", '"', "'", "abcdef", "x1",
             "0123456789abcdef", "AKIA", "ABCDEFGH", "é", "\n", "."]
    assigned = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
    for _ in range(3000):
        text = "".join(rng.choices(parts, k=rng.randrange(25)))
        raw = text.encode()
        want = [(len(raw[:m.start()].decode()), 0, len(raw[:m.end()].decode()), m[2].decode())
                for m in assigned.finditer(raw) if len(m[2]) >= 6]
        want += [(m.start(), 1, m.end(), m[0]) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
        want += [(m.start(), 2, m.end(), m[0]) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
        assert secret_scan.fixed_spans(text) == sorted(want)


def test_merged_states_keep_the_format():
    rng = random.Random(5)
    grammar = secret_scan.infer("".join(rng.choices("0123456789", k=3)) + "-" + "".join(
        rng.choices("XYZ", k=rng.randrange(4, 9))) for _ in range(500))
    assert len(grammar.ends) < 20  # the prefix tree has thousands of states
    assert grammar.log_likelihood("481-XZYZX") > grammar.log_likelihood("4815XZYZX") + 5
    assert grammar.log_likelihood("481-XZYZX") > grammar.log_likelihood("481XZ-YZX") + 5


def test_unnamed_secrets_are_learned(spark):
    rng = random.Random(8)
    words = "the river bends north past old mills and quiet farms".split()
    key = lambda n: "".join(rng.choices("0123456789abcdef", k=n))
    rows = [(i, f"{' '.join(rng.choices(words, k=20))} token = {key(40)} {rng.choice(words)}", "") for i in range(60)]
    bare = key(22)
    rows += [(100, f"é send {bare} now", ""), (101, "see product-page-version-12 at 4111111111111111 today", ""),
             (102, None, None), (103, "", ""), (104, "token=short", "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fixed string")
    found = {r["doc_id"]: r for r in secret_scan.secret_spans(docs).collect()}
    assert len(found) == len(rows)
    assert all(len(found[i]["fixed"]) == 2 and not found[i]["learned"] for i in range(60))
    assert [(s["start"], s["end"]) for s in found[100]["learned"]] == [(7, 29)]
    assert not any(found[i]["fixed"] or found[i]["learned"] for i in (101, 102, 103))
    assert [(s["start"], s["end"]) for s in found[104]["fixed"]] == []
    assert secret_scan.secret_spans(docs.limit(0)).isEmpty()
