"""Secret scans on made-up texts: every credential here is random and was never in use."""

from __future__ import annotations

import base64
import random
import re

from nestflow.llm import secrets


def written_out(text):
    spans = []
    for order, (kind, pattern, size) in enumerate([
            ("assign", r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 8),
            ("access", r"(AKIA)([A-Z0-9]+)", 12), ("hex", r"()([0-9a-f]+)", 32)]):
        spans += [(m.start(), order, m.end(), kind) for m in re.finditer(pattern, text) if len(m[2]) >= size]
    return [(a, b, kind) for a, _, b, kind in sorted(spans)]


def test_patterns_equal_a_written_out_version():
    rng = random.Random(1)
    parts = ["password", "PassWd", "secret", "toKen", "token=token:", "api_key", "apikey", '"', "'", " ", "  ", ":", "=", " = ", "AKIA", "AKIAAKIA",
             "abcdefgh", "0123456789abcdef" * 2, "Q7", "\n", "é", "ſecret", "toKen=12345678", "İ", "ABCDEFGHIJKL", "f"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(5000)]
    assert [secrets.pattern_spans(t) for t in texts] == [written_out(t) for t in texts]
    assert sum(map(len, map(written_out, texts))) > 5000


def test_novel_strings_in_telling_places(spark):
    rng = random.Random(2)

    def key(n):
        return base64.b64encode(rng.randbytes(n)).decode().rstrip("=")

    names = ["billing", "account", "customer", "service", "primary", "storage", "archive", "request", "handler", "session"]
    rows, expected = [], {}
    for k in range(60):  # a random key on the first line, a name made of common words on the second
        value, name = key(30), "_".join(rng.sample(names, 4)) + "_v2"
        text = f"client.authorization('Bearer {value}')\nprivate key name: {name} for " + " ".join(rng.sample(names, 6))
        start = text.index(value)
        rows.append((k, text, "x"))
        expected[k] = [(start, start + len(value), "novel")]
    repeated = key(30)  # copies of one secret do not make it a known identifier
    rows += [(100 + k, f"bearer {repeated}", "x") for k in range(50)]
    expected |= {100 + k: [(7, 7 + len(repeated), "novel")] for k in range(50)}
    plain = f"the string {key(30)} stands alone, far from any key 1234567890123456"
    rows += [(200, plain, "x"), (201, None, "x"), (202, "", "x"), (203, "token = abcdefgh1 " * 3000, "x")]
    expected |= {200: [], 201: [], 202: [], 203: [(18 * k, 18 * k + 17, "assign") for k in range(3000)]}
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string").repartition(3)
    found = {r["doc_id"]: [tuple(s) for s in r["spans"]] for r in secrets.find_secrets(docs).collect()}
    assert found == expected
    assert secrets.find_secrets(docs.where("false")).count() == 0
    repeated_rows = spark.createDataFrame([(None, "x", "x")] * 2 + [(1, "x", "x")] * 2, "doc_id long, text string, spans string")
    assert secrets.find_secrets(repeated_rows).count() == 4
