"""The corpus operators against brute-force versions, on small made-up rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
import time
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nestflow.llm import (bpe, decontamination, katz, line_dedup, near_duplicates, page_text, quality_rules, token_counts,
                          token_files, url_filter)
from nestflow.llm.words import tokenizer_file

# Invented texts: nulls, empty and blank texts, repeated rows and ids, special strings, long and mixed-script text.
ODD_TEXTS = [(1, "The cat, the dog. It's 42!"), (1, "The cat, the dog. It's 42!"), (None, "A <|endoftext|> b<|endoftext|>"), (3, None),
             (4, ""), (5, " \n\t "), (6, "x" * 5000), (7, "İstanbul ΣΑΣ  á ﬁ\x1cz\n\nnew line "), (8, "word " * 3000), (1, "Other text")]


@pytest.fixture(scope="module")
def odd_docs(spark):
    # Extra columns carry names that the operators use themselves.
    return spark.createDataFrame([(i, t, 9, "k") for i, t in ODD_TEXTS], "doc_id long, text string, n_tokens int, ids string")


@pytest.fixture(scope="module")
def empty_docs(odd_docs):
    return odd_docs.where("false")


def by_id(rows):
    return sorted((tuple(r) for r in rows), key=lambda r: tuple((v is not None, v) for v in r))


def test_encoding_equals_the_tokenizers_library(odd_docs, empty_docs):
    path = tokenizer_file("word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    expected = []
    for doc, text in ODD_TEXTS:
        ids = library.encode(text or "", add_special_tokens=False).ids
        expected.append((doc, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                         hashlib.sha256(library.decode(ids, skip_special_tokens=False).encode()).hexdigest()))
    assert by_id(bpe.token_digests(odd_docs, path).collect()) == by_id(expected)
    decoded = bpe.decode_ids(bpe.encode_texts(odd_docs.where("doc_id = 8"), path), path).first()["text"]
    assert decoded == " ".join(["word</w>"] * 3000)
    assert bpe.token_digests(empty_docs, path).count() == 0


def test_automaton_on_random_words():
    spec, automaton = bpe.compile_tokenizer(tokenizer_file("word_bpe_49k.json"))
    model = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json")).model
    rng = random.Random(1)
    words = ["".join(rng.choices("abehinort", k=rng.randint(1, 40))) for _ in range(2000)] + ["a" * k for k in range(1, 50)]
    assert [automaton.encode(w) for w in words] == [[t.id for t in model.tokenize(w)] for w in words]


def test_token_counts(odd_docs, empty_docs):
    path = tokenizer_file("byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = [(d, len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for d, t in ODD_TEXTS]
    assert by_id(token_counts.count_tokens(odd_docs, path).collect()) == by_id(expected)
    assert token_counts.count_tokens(empty_docs, path).count() == 0


def test_token_files_round_trip(spark, odd_docs, empty_docs, tmp_path):
    path = tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(odd_docs, str(tmp_path / "t"), path)
    stored = token_files.read_token_files(spark, str(tmp_path / "t"))
    library = Tokenizer.from_file(path)
    tokens = Counter((d, *library.encode(t or "", add_special_tokens=False).ids, 1) for d, t in ODD_TEXTS)
    assert Counter((r["doc_id"], *r["tokens"]) for r in stored.collect()) == tokens
    rows = sorted(token_files.document_positions(stored).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in rows] == sorted((d for d, _ in ODD_TEXTS), key=lambda d: (d is not None, d))
    assert [r["start"] for r in rows] == [sum(r["n_tokens"] for r in rows[:k]) for k in range(len(rows))]
    assert rows[-1]["ids_crc32"] == zlib.crc32(np.array([*library.encode(ODD_TEXTS[8][1]).ids, 1], "<u4").tobytes())
    token_files.write_token_files(empty_docs, str(tmp_path / "e"), path)


def test_quality_figures_and_cleaning(spark, odd_docs):
    good = "\n".join(" ".join(f"{w}{k}" for k in range(9)) + "." for w in "red old new big odd shy".split())
    noisy = good + "\n" + "All rights reserved."
    menu = "\n".join(" | ".join(f"page{k}{j}" for j in range(9)) for k in range(9))
    docs = spark.createDataFrame([(1, good, 1), (2, noisy, 1), (3, menu, 1), (4, None, 1), (5, "again and again " * 40, 1)],
                                 "doc_id long, text string, n_chars long")
    kept = {r["doc_id"]: (r["text"], r["n_chars"]) for r in quality_rules.clean_documents(docs).collect()}
    assert kept == {1: (good, 1), 2: (good, len(good))}
    for text in ["a b c a b c a b", "a a a a", "a b", "x y z\nx y z\n\nq", ""]:
        words = text.split()
        windows = Counter(zip(words, words[1:], words[2:]))
        brute = sum(any(windows[tuple(words[s:s + 3])] > 1 for s in range(max(0, k - 2), min(k, len(words) - 3) + 1)) for k in range(len(words)))
        assert quality_rules.judge(text)["n_repeat_words"] == brute
    assert odd_docs.select(quality_rules.quality_verdict("text").alias("v")).where("v.kept").count() == 0


def test_near_duplicate_groups_equal_brute_force(spark, odd_docs, empty_docs):
    rng = random.Random(4)
    base = [rng.getrandbits(64) for _ in range(60)]
    prints = {p ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))) for p in base for _ in range(6)} | set(base)
    group = {p: p for p in prints}

    def top(p):
        return p if group[p] == p else top(group[p])

    for p in prints:
        for q in prints:
            if (p ^ q).bit_count() <= 3:
                group[top(p)] = top(q)
    signed = {p: p - (1 << 64) if p >> 63 else p for p in prints}
    for bucket in (8000, 10):  # a small bucket makes the search deal its entries again and again
        found = near_duplicates.find_links(spark.createDataFrame([(v,) for v in signed.values()], "fingerprint long"), 3, bucket)
        parts = {r["vertex"]: r["component"] for r in near_duplicates.connected_components(found).collect()}
        for p in prints:
            same = {signed[q] for q in prints if top(q) == top(p)}
            assert parts.get(signed[p], signed[p]) == min(same)
    rows = near_duplicates.group_documents(odd_docs, 3, 3).collect()
    assert len(rows) == len(ODD_TEXTS) and {r["component_id"] for r in rows if r["fingerprint"] == 0} == {3}
    assert near_duplicates.one_of_each_group(odd_docs).columns == odd_docs.columns
    assert near_duplicates.one_of_each_group(empty_docs).count() == 0


def test_line_dedup_removes_later_passages_only(spark, odd_docs, empty_docs):
    def passage(name):
        return "\n".join(f"{name} {k} has words that only {name} line {k} holds here" for k in range(7))

    shared = passage("shared")
    docs = spark.createDataFrame([(1, passage("a") + "\n" + shared), (2, shared + "\n" + passage("b")), (3, passage("c") + "\nshort common line"),
                                  (4, passage("d") + "\nshort common line"), (5, shared), (None, None), (6, "")], "doc_id long, text string")
    left = {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(docs).collect()}
    assert left == {r["doc_id"]: r["text"] for r in docs.collect() if r["doc_id"] != 5} | {2: passage("b")}
    assert line_dedup.dedup_lines(odd_docs).count() == len(ODD_TEXTS)
    assert line_dedup.dedup_lines(empty_docs).count() == 0


def test_line_dedup_finds_passages_around_a_frequent_line(spark):
    # Made-up lines: the first one of the repeated passage also stands alone in an earlier document.
    docs, expected = [], {}
    for n in range(8):  # whichever line has the smaller hash
        common, other, rest = (" ".join(f"{name}{n}w{k}" for k in range(30)) for name in ("common", "other", "rest"))
        docs += [(3 * n, f"{common}\n{other}"), (3 * n + 1, f"{common}\n{rest}"), (3 * n + 2, f"{common}\n{rest}\nown end")]
        expected[3 * n + 2] = "own end"
    left = line_dedup.dedup_lines(spark.createDataFrame(docs, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["text"] for r in left} == dict(docs) | expected


def test_line_dedup_equals_brute_force_in_changing_surroundings(spark):
    rng = random.Random(6)
    lines = [" ".join(f"l{k}w{j}" for j in range(rng.choice((3, 10, 12, 25, 60)))) for k in range(60)]
    passages = [rng.choices(range(60), k=rng.randint(3, 9)) for _ in range(12)]
    docs = [[k for _ in range(3) for k in (*rng.choices(range(60), k=rng.randint(0, 4)), *rng.choice(passages))] for _ in range(80)]
    first, expected = {}, {}
    for doc, text in enumerate(docs):
        gone = set()
        for begin in range(len(text)):
            for end in range(begin + 1, len(text) + 1):
                run = tuple(text[begin:end])
                if sum(len(lines[k].split()) for k in run) >= line_dedup.RUN_WORDS:
                    other, _, last = first.setdefault(run, (doc, begin, end))
                    if other < doc or last <= begin:
                        gone.update(range(begin, end))
        if len(gone) < len(text):
            expected[doc] = "\n".join(lines[k] for at, k in enumerate(text) if at not in gone)
    table = spark.createDataFrame([(doc, "\n".join(lines[k] for k in text)) for doc, text in enumerate(docs)], "doc_id long, text string")
    assert {r["doc_id"]: r["text"] for r in line_dedup.dedup_lines(table).collect()} == expected


def test_line_dedup_keeps_one_whole_copy_of_a_refrain(spark):
    line = "ten words make up this line of a made-up song"
    rows = [(n, "\n".join([f"{line} {n}"] * n)) for n in (4, 8, 9, 10, 14)]
    left = line_dedup.dedup_lines(spark.createDataFrame(rows * 2, "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], len(r["text"].split("\n"))) for r in left) == sorted([(4, 4), (8, 8), (9, 9), (10, 5), (14, 5)] * 2)


def test_benchmark_items_are_found_despite_replaced_words(spark, odd_docs, empty_docs):
    rng = random.Random(2)
    items = [[f"w{rng.randrange(500)}" for _ in range(n)] for n in (15, 20, 40)]
    docs = []
    for k in range(60):
        words = list(items[k % 3])
        for at in rng.sample(range(len(words)), len(words) // 5 if k < 45 else len(words) // 2):
            words[at] = f"other{at}"
        docs.append((k, "before it, " + " ".join(words).title() + " after."))
    items = spark.createDataFrame([(k, " ".join(i)) for k, i in enumerate(items)] + [(9, None), (8, "")], "item_id long, text string")
    docs = spark.createDataFrame(docs, "doc_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_items(docs, items).collect()}
    assert found == {(k, k % 3) for k in range(45)}
    assert {r["doc_id"] for r in decontamination.without_items(docs, items).collect()} == set(range(45, 60))
    assert decontamination.without_items(odd_docs, items).count() == len(ODD_TEXTS)
    assert decontamination.find_items(empty_docs, items).count() == decontamination.find_items(docs, items.where("false")).count() == 0


def test_short_and_unspaced_benchmark_items_are_found(spark):
    # Made-up items: 1 to 14 words, and sentences in scripts without spaces.
    items = {n: [f"item{n}w{k}" for k in range(n)] for n in range(1, 15)}
    docs, expected = [], set()
    for n, words in items.items():
        for replaced in combinations(range(n), n // 5):
            expected.add((len(docs), n))
            docs.append((len(docs), "before " + " ".join("other" if k in replaced else w for k, w in enumerate(words)) + " after"))
    unspaced = {20: "水在多少度时会结冰", 21: "東京はどこの国の首都ですか", 22: "เมืองหลวงของไทยคืออะไร"}
    for n, text in unspaced.items():
        expected.add((len(docs), n))
        docs.append((len(docs), f"前{text}后"))
    docs.append((len(docs), "item2w1 item2w0 item4w0 item4w1 item4w2"))
    rows = [(n, " ".join(words)) for n, words in items.items()] + list(unspaced.items())
    found = decontamination.find_items(spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(rows, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"]) for r in found.collect()} == expected


def test_page_text(spark):
    def page(k):
        return (f"<html><body><div class='top'>Shop<p>since 1900</div><div id='content'><h2>Title {k}</h2>text  {k} &amp; more"
                "<div class=comments>bad</div></div><div class='x'><ul><li>Same<li>links</ul></div><script>x</script></body></html>")

    pages = [(k, f"http://a.b/{k}", page(k)) for k in range(8)] + [(8, None, None), (9, "http://c.d/", ""), (10, "http://c.d/", "<nav>m</nav><p>one<p>two")]
    texts = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert texts == {k: f"Title {k}\ntext {k} & more" for k in range(8)} | {8: "", 9: "", 10: "one\ntwo"}


def test_page_text_keeps_articles_with_listed_names(spark):
    # Made-up pages of one site.
    def page(k):
        return (f"<html class='menu'><body class='has-sidebar'><div id='social'><article class='social-share'><h2 id='related-work'>Work {k}</h2>"
                f"<p>text {k}, long enough<div class='share'>Tell all</div></article></div><div class='related'><article>See also</article></div></body></html>")

    pages = [(k, f"http://a.b/{k}", page(k)) for k in range(8)] + [(8, "http://c.d/", "<body class='no-sidebar'><p>one")]
    texts = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert texts == {k: f"Work {k}\ntext {k}, long enough" for k in range(8)} | {8: "one"}


def test_page_text_drops_menus_of_rare_templates(spark):
    # A made-up site with 20 templates, each on a twentieth of its pages.
    pages = [(k, f"http://a.b/{k}", f"<body><div class='t{k % 20}'><ul><li>Same<li>links</ul></div><p>text {k}") for k in range(120)]
    texts = {r["page_id"]: r["text"] for r in page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert texts == {k: f"text {k}" for k in range(120)}


def test_page_text_drops_comments_that_differ(spark):
    """Pages made up for the test, with reader comments and adverts of their own in each article."""
    def page(k: int, wrap: str) -> str:
        comments = "".join(f'<div class="comment"><b>Reader {k}{c}</b><p>Opinion {k * 7 + c}</p></div>' for c in range(k % 3 + 1))
        return (f'<body class="has-sidebar"><{wrap} class="post"><h2 id="related-work">Title {k}</h2><p>{f"Long story {k}. " * 30}</p>'
                f'<div class="advert"><p>Buy {k} now</p></div><section id="comments">{comments}</section></{wrap}></body>')

    for wrap in ("article", "div"):
        pages = [(k, f"http://{wrap}{k // 3}.org/{k}", page(k, wrap)) for k in range(9)]
        out = page_text.extract_text(spark.createDataFrame(pages, "page_id long, url string, html string"))
        assert {r["page_id"]: r["text"] for r in out.collect()} == {k: f"Title {k}\n" + (f"Long story {k}. " * 30).strip() for k in range(9)}


def test_page_text_takes_deep_nesting_in_stride():
    began = time.process_time()
    assert page_text.main_text("<i>" * 20_000 + "</b>" * 20_000 + "<p>text" * 20_000).count("text") == 20_000
    assert time.process_time() - began < 5


def test_items_without_id_and_short_items(spark):
    docs = spark.createDataFrame([(1, "it is what it is"), (2, "a line of seven words stands here")], "doc_id long, text string")
    items = spark.createDataFrame([(None, "is"), (None, "line of seven words stands"), (4, "what it")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_items(docs, items).collect()}
    assert found == {(1, None), (2, None), (1, 4)}
    assert [r["doc_id"] for r in decontamination.without_items(docs, items).collect()] == [1]


def test_url_trees_learn_from_rare_urls_beside_a_frequent_one(spark):
    often = spark.range(200_000).selectExpr("'http://a.com/news' AS url", "0 AS blocked")
    rare = spark.range(400).selectExpr("concat('http://b.net/es/', id, '?x=1&y=', id) AS url", "1 AS blocked")
    model = url_filter.UrlModel(often.unionByName(rare))
    assert model.predict(rare.select("url")).where("predicted != 1").count() == 0


def test_url_rules_and_learnt_verdicts(spark):
    urls = ["http://Shop.COM/a", "https://www.example.com/en/1", "http://example.com/en/2", "http://x.example.com/en/2", "http://a.net/es/1?x=1",
            "http://notcom/", "http://a.com?x=/", "no scheme", None, ""]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    got = {r["page_id"]: r for r in url_filter.filter_urls(pages).collect()}
    assert [got[k]["rule"] for k in range(10)] == ["com/", "www.example.com/en/", "example.com/en/", "example.com/en/", "net/es/"] + [None] * 5
    assert (got[0]["host"], got[0]["path"], got[8]["host"]) == ("shop.com", "/a", "")
    assert all(r["verdict"] in ("allow", "block") for r in got.values())
    # Held-out accuracy on invented URLs whose label follows from digits and parameters.
    rng = random.Random(3)
    rows = [(f"http://h{k % 40}.org/" + (f"{rng.getrandbits(60)}?a=1&b={k}" if k % 2 else "about/some-page"), k % 2) for k in range(600)]
    model = url_filter.UrlModel(spark.createDataFrame(rows[:400], "url string, blocked int"))
    judged = model.predict(spark.createDataFrame(rows[400:], "url string, blocked int"))
    assert judged.where("predicted = blocked").count() >= 190


def test_katz_scores(spark, odd_docs, empty_docs):
    rng = random.Random(5)
    docs = [(k, " ".join(rng.choices(["the", "of", "a", "tree", "sea", *(f"n{j}" for j in range(80))], k=30)) + f" own{k}") for k in range(80)] + [(80, None)]
    held = {k for k, _ in docs if k % 5 == 1}
    rows = katz.score_texts(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") % 5 == 1).collect()
    counts = Counter(w for k, t in docs if k not in held for w in [*(t or "").split(), None])
    total = sum(counts.values())
    for r in rows:
        tokens = [*(dict(docs)[r["doc_id"]] or "").split(), None]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (len(tokens), sum(counts[t] > 0 for t in tokens), total)
        assert r["base_score"] == pytest.approx(sum(math.log10((counts[t] + 0.5) / (total + 0.5 * (len(counts) + 1))) for t in tokens))
    # The model written out: after any word, the probabilities of all words and of an unseen one add up to 1.
    texts = [[*(t or "").split(), None] for k, t in docs if k not in held]
    pairs = Counter(p for t in texts for p in zip([None, *t], t))
    kept, kept_pairs = (katz.discounts(Counter(c.values())) for c in (counts, pairs))
    lower = {w: n * (kept[n] if n <= 5 else 1) / total for w, n in counts.items()}
    unseen = max(1 - sum(lower.values()), 1 / (total + 1))
    lower = {w: p * (1 - unseen) / sum(lower.values()) for w, p in lower.items()}
    after = {}
    for h in counts:
        seen = {w: n * (kept_pairs[n] if n <= 5 else 1) / counts[h] for (b, w), n in pairs.items() if b == h}
        most = min(sum(seen.values()), counts[h] / (counts[h] + 1))
        seen = {w: p * most / sum(seen.values()) for w, p in seen.items()}
        rest = (1 - most) / (1 - sum(lower[w] for w in seen))
        after[h] = {w: seen.get(w, rest * lower[w]) for w in counts} | {"unseen": rest * unseen}
        assert sum(after[h].values()) == pytest.approx(1)
    expected = {}
    for k, t in docs:
        tokens = [*(t or "").split(), None]
        expected[k] = sum(math.log10(after[h].get(w, after[h]["unseen"]) if h in after else lower.get(w, unseen))
                          for h, w in zip([None, *tokens], tokens))
    assert {r["doc_id"]: r["score"] for r in rows} == pytest.approx(expected)
    few = katz.score_texts(spark.createDataFrame(docs, "doc_id long, text string"), F.col("doc_id") % 5 == 1, frequent_words=7, frequent_pairs=3)
    assert {r["doc_id"]: r["score"] for r in few.collect()} == pytest.approx(expected)
    everything = F.lit(False)
    assert katz.score_texts(odd_docs, everything).count() == len(ODD_TEXTS)
    assert katz.score_texts(odd_docs, F.lit(True)).where("n_known > 0").count() == 0
    assert katz.score_texts(empty_docs, everything).count() == 0


def test_pipeline_stages_keep_the_columns(spark):
    import corpus_pipeline

    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.dtypes == docs.dtypes
        assert stage(spark, docs.where("false"), folder).count() == 0
    assert 0 < corpus_pipeline.run(spark, folder).count() <= docs.count()
