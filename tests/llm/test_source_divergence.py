"""The source audit against a written-out version, on small made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from nestflow.llm import source_divergence


def written_out(rows, min_documents, top):
    counts, documents = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text or "")]
        counts[lang or "", source or ""].update(terms)
        documents[lang or ""].update(set(terms))
    out = set()
    for (lang, source), own in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= min_documents]

        def shares(count):
            total = sum(count[t] for t in kept)
            return {t: 1 + 10**9 * (count[t] + 5) // (total + 5 * len(kept)) for t in kept}

        p, q = shares(own), shares(sum((c for (g, _), c in counts.items() if g == lang), Counter()))
        pairs = [(sum(abs(p[t] - r) for t, r in shares(c).items()), s) for (g, s), c in counts.items() if g == lang and s != source]
        terms = [(p[t] - q[t], t) for t in kept if own[t] and p[t] > q[t]]
        for part, items, limit in (("pair", pairs, None), ("term", terms, top)):
            for rank, (value, item) in enumerate(sorted(items, key=lambda i: (-i[0], i[1].encode()))[:limit], 1):
                out.add((lang, source, part, item, value, rank))
    return out


def test_equals_a_written_out_version(spark):
    rng = random.Random(3)
    words = [f"{chr(97 + k % 26)}{'é' * (k % 3)}{chr(97 + k // 26)}" for k in range(300)] + ["The", "THE", "ß", "İ"]
    rows = []
    for k in range(400):
        source = rng.choice(["a", "b", "c", "", None, "ü"])
        first = 40 * len(source or "") + (source == "b") * 90
        text = rng.choice([" ", "-", "\n", "1"]).join(words[min(first + int(rng.expovariate(0.03)), 303)] for _ in range(rng.randint(0, 60)))
        rows.append((rng.choice(["en", "en", "fr", None]), source, text, "x"))
    # A language without common terms, groups without terms, and a repeated row.
    rows += [("xx", "a", "one two", "x"), ("xx", "b", None, "x"), ("en", "empty", "12 34", "x"), ("en", "empty", "12 34", "x")]
    docs = spark.createDataFrame(rows, "lang string, source string, text string, term string").repartition(5)
    for min_documents, top in ((8, 50), (3, 4)):
        got = source_divergence.audit_sources(docs, min_documents, top).collect()
        assert len(got) == len(set(got))
        assert {tuple(r) for r in got} == written_out([r[:3] for r in rows], min_documents, top)


def test_an_empty_table_gives_no_rows(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert source_divergence.audit_sources(docs).count() == 0
