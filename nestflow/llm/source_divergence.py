"""Auditing how the vocabulary of a corpus differs between its sources.

Within a language, each source gives every common term a smoothed share of its words.  Two
sources differ by the sum of the absolute differences of these shares over all common terms.

A share depends on the term's count alone, and many terms have equal counts.  So each source
keeps one bitmap of term numbers per count, in words of 64 terms.  For two sources, a bitwise
AND and a count of the set bits give the terms that have one count here and another there, and
the difference is computed once for all of them.  Terms that a source lacks are the complement:
their number follows from the totals.  Terms are numbered by falling frequency, so that terms
of similar counts share bitmap words.

Shares are integers in parts per billion, so all sums are exact.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nestflow.llm.bpe import slices
from nestflow.runtime import cut_lineage
from nestflow.sources.tables import read_table

MIN_DOCUMENTS = 30
TOP_TERMS = 50
#: Different terms that a task counts before it hands its counts on.
HELD_TERMS = 500_000

#: Lower-cases A-Z and turns every other ASCII character into a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: str) -> list[bytes]:
    """The terms of a text: stretches of letters and non-ASCII characters, A-Z lower-cased."""
    return text.encode().translate(_LETTERS).split()


def count_terms(docs: DataFrame) -> DataFrame:
    """``(lang, source, term, n, documents)`` of ``docs`` ``(lang, source, text)``.

    Every group also has a row with an empty term and no counts, so that groups without terms are known.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple, tuple[Counter, Counter]] = defaultdict(lambda: (Counter({b"": 0}), Counter()))

        def rows() -> Iterator[pa.RecordBatch]:
            for (lang, source), (n, documents) in counts.items():
                size = len(n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([lang] * size, pa.string()), pa.array([source] * size, pa.string()),
                     pa.array(n.keys(), pa.binary()).cast(pa.string()), pa.array(n.values(), pa.int64()),
                     pa.array([documents[t] for t in n], pa.int64())], ["lang", "source", "term", "n", "documents"])
            counts.clear()

        for batch in batches:
            for part in slices(batch):
                for lang, source, text in zip(*(c.to_pylist() for c in part.columns)):
                    n, documents = counts[lang, source]
                    found = terms(text)
                    n.update(found)
                    documents.update(set(found))
                if sum(len(n) for n, _ in counts.values()) > HELD_TERMS:
                    yield from rows()
        yield from rows()

    return (docs.mapInArrow(run, "lang string, source string, term string, n long, documents long")
            .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")))


def number_terms(counts: DataFrame, min_documents: int) -> DataFrame:
    """``(lang, term, lang_n, id)``: the terms in enough documents of their language, frequent ones first."""
    kept = (counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("lang_n"), F.sum("documents").alias("documents"))
            .where(F.col("documents") >= min_documents).drop("documents"))
    ordered = kept.orderBy("lang", F.desc("lang_n"), "term").withColumn("id", F.monotonically_increasing_id())
    return cut_lineage(ordered, "kept-terms")


def share(n: Column | str, total: Column | str, types: Column | str) -> Column:
    """Smoothed share of a term with count ``n``, in parts per billion; decimals keep large counts exact."""
    n, total, types = (F.col(c) if isinstance(c, str) else c for c in (n, total, types))
    part = (n + 5).cast("decimal(20,0)") * F.lit(1_000_000_000).cast("decimal(10,0)")
    whole = (total + 5 * types).cast("decimal(20,0)")
    return 1 + F.call_function("div", part, whole)


def pair_differences(levels: DataFrame, groups: DataFrame) -> DataFrame:
    """``(lang, source, item, value)``: the summed difference of every two sources of a language.

    ``levels`` holds the bitmaps ``(lang, source, block, bits, p)`` and ``groups`` every source with
    its number of common terms and the share ``p0`` of those it lacks.
    """
    other = groups.select("lang", F.col("source").alias("item"), F.col("p0").alias("q0"))
    pairs = groups.select("lang", "source", "types", "p0").join(other, "lang").where("source != item")
    p, q, p0, q0 = (F.col(c) for c in ("p", "q", "p0", "q0"))

    def gap(a: Column, b: Column) -> Column:
        return F.abs(a - b)

    # As if both sources lacked every term, then corrected for the terms that one has, then for those that both have.
    neither = pairs.select("lang", "source", "item", (F.col("types") * gap(p0, q0)).alias("value"))
    sizes = levels.groupBy("lang", "source", "p").agg(F.sum(F.bit_count("bits")).alias("terms"))
    single = (sizes.join(pairs, ["lang", "source"]).groupBy("lang", "source", "item")
              .agg(F.sum(F.col("terms") * (gap(p, q0) - gap(p0, q0))).alias("value")))
    own = levels.join(groups.select("lang", "source", "p0"), ["lang", "source"])
    others = own.select("lang", "block", F.col("source").alias("item"), F.col("bits").alias("item_bits"), p.alias("q"), p0.alias("q0"))
    both = F.bit_count(F.col("bits").bitwiseAND(F.col("item_bits")))
    joint = (own.join(others, ["lang", "block"]).where((F.col("source") < F.col("item")) & (both > 0)).groupBy("lang", "source", "item")
             .agg(F.sum(both * (gap(p, q) - gap(p, q0) - gap(p0, q) + gap(p0, q0))).alias("value")))

    def mirrored(df: DataFrame) -> DataFrame:
        return df.select("lang", F.col("item").alias("source"), F.col("source").alias("item"), "value")

    parts = neither.unionByName(single).unionByName(mirrored(single)).unionByName(joint).unionByName(mirrored(joint))
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``(lang, source, part, item, value, rank)``: how sources differ, and by which terms.

    * ``part`` "pair": ``item`` is another source of the language, ``value`` the summed difference.
    * ``part`` "term": ``item`` is a term to which the source gives a larger share than its
      language does, ``value`` how much larger; the ``top_terms`` largest.

    Only terms in ``min_documents`` documents of a language count.  ``rank`` starts at 1 in each
    source and part, largest value first, then by item.  Null texts, languages and sources count
    as empty ones.  A source without common terms still has its pairs, with a value of 0 if the
    whole language has none.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("lang", "source", "text")))
    counts = cut_lineage(count_terms(texts), "term-counts")
    kept = number_terms(counts, min_documents)
    held = counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"])
    languages = kept.groupBy("lang").agg(F.count("*").alias("types"), F.sum("lang_n").alias("lang_total"))
    totals = held.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = (counts.where("term = ''").select("lang", "source").join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
              .na.fill(0, ["total", "types", "lang_total"]))
    groups = cut_lineage(groups.withColumn("p0", F.when(F.col("types") > 0, share(F.lit(0), "total", "types")).otherwise(0)), "source-totals")
    held = cut_lineage(held.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", "id", share("n", "total", "types").alias("p"),
        share("lang_n", "lang_total", "types").alias("q")), "source-shares")

    # The share stands for the count: it is the same for equal counts of a source.
    levels = held.groupBy("lang", "source", "p", F.shiftright("id", 6).alias("block")).agg(
        F.bit_or(F.expr("shiftleft(1L, int(id & 63))")).alias("bits"))
    pairs = pair_differences(cut_lineage(levels, "count-bitmaps"), groups).withColumn("part", F.lit("pair"))
    larger = held.where("p > q").select("lang", "source", F.col("term").alias("item"), (F.col("p") - F.col("q")).alias("value"),
                                        F.lit("term").alias("part"))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    columns = ["lang", "source", "part", "item", "value"]
    return (pairs.select(*columns, rank)
            .unionByName(larger.select(*columns, rank).where(F.col("rank") <= top_terms)))


def audited_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compare the sources of all ``documents``, language by language."""
    return audit_sources(read_table(spark, tables_dir, "documents"))
