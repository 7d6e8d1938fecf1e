"""Runs in word sequences against brute force, on made-up texts."""

from __future__ import annotations

import hashlib
import random

import pytest

from nestflow.llm import periodic_runs


def brute_force(words, min_length):
    """Every maximal stretch with each period; the smallest period counts where several fit."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_length, 2 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def random_words(rng, longest):
    kinds = rng.choice([1, 2, 3, 5, 40])
    words = [b"%d" % rng.randrange(kinds) for _ in range(rng.randint(0, longest))]
    if len(words) > 5 and rng.random() < 0.6:
        first = rng.randrange(len(words))
        period = rng.randint(1, max(1, (len(words) - first) // 3))
        words = [w if k < first else words[first + (k - first) % period] for k, w in enumerate(words)]
    return words


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_runs_equal_brute_force(min_length):
    rng = random.Random(min_length)
    for _ in range(1500):
        words = random_words(rng, 60)
        assert periodic_runs.find_runs(words, min_length) == brute_force(words, min_length)


def test_digests_of_odd_rows(spark):
    rng = random.Random(9)
    texts = [b" ".join(random_words(rng, 300)).decode() for _ in range(60)]
    rows = list(enumerate(texts)) + [(None, None), (None, None), (70, ""), (71, " \n"), (72, "a\u00a0b " * 5000), (73, "x y\tz\n" * 9), (73, "x y\tz\n" * 9)]
    docs = spark.createDataFrame([(k, t, "x") for k, t in rows], "doc_id long, text string, runs string").repartition(3)
    expected = []
    for doc, text in rows:
        words = (text or "").encode().split()
        runs = brute_force(words, 12) if doc != 72 else [(0, 5000, 1)]
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        kept = b" ".join(w for k, w in enumerate(words) if k not in dropped)
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=(None,) * 3)
        expected.append((doc, len(runs), start, length, period, 1000 * length // period if runs else None,
                         hashlib.sha256("".join(f"{a},{n},{p}\n" for a, n, p in runs).encode()).hexdigest(), hashlib.sha256(kept).hexdigest()))
    assert sorted(map(repr, map(tuple, periodic_runs.run_digests(docs).collect()))) == sorted(map(repr, expected))
    assert periodic_runs.run_digests(docs.where("false")).count() == 0
