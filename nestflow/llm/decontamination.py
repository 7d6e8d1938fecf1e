"""Finding benchmark items inside training documents.

Spaced seeds find the candidates: a fixed mask over a few consecutive words hashes some
positions and ignores the others, so a replaced word at an ignored position changes
nothing.  The masks depend on the item's length: they hit items of 5 to 24 words with every
fifth word replaced, wherever those stand, and items of up to four words as a whole.  Only
the masks that the benchmark's lengths need are laid over the documents.  Seeds of documents and benchmark meet in a broadcast join.
Around each hit, the whole item is then laid over the document and compared word by
word; ``MIN_OVERLAP`` of the item's words must agree.

Words are runs of letters and digits, lower-cased; in scripts without spaces between words,
each letter is one.  Everything runs as Spark
expressions.  The benchmark's seeds are broadcast in blocks of a bounded size.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.runtime import cut_lineage
from nestflow.sources.tables import read_table

#: By the fewest words of an item: the word offsets that each mask hashes; offsets left out are ignored.
MASKS = {1: ((0,),), 2: ((0, 1),), 3: ((0, 1, 2),), 4: ((0, 1, 2, 3),),
         5: ((0, 1, 2, 3), (0, 2, 3, 4), (0, 1, 3, 4), (0, 1, 2, 4)),
         12: ((0, 1, 2, 4, 5), (0, 1, 2, 3, 4))}
#: Share of an item's words that must agree with the document, position by position.
MIN_OVERLAP = 0.8
#: Benchmark seeds in one broadcast, about 50 MB as a hash table.
SEEDS_PER_BROADCAST = 1_000_000

_UNSPACED = "([" + "".join(rf"\p{{Is{script}}}" for script in "Han Hiragana Katakana Thai Lao Khmer Myanmar".split()) + "])"


def word_hashes(text: Column) -> Column:
    """Hashes of the words of a text, in order."""
    spaced = F.regexp_replace(F.lower(text), _UNSPACED, " $1 ")
    words = F.array_remove(F.split(spaced, r"[^\p{L}\p{N}]+"), "")
    return F.transform(words, lambda w: F.xxhash64(w))


def spaced_seeds(rows: DataFrame, words: str, masks: list[tuple[int, ...]]) -> DataFrame:
    """``rows`` without the array ``words`` and with one row per mask and position: ``at``, ``seed``."""
    keep = [c for c in rows.columns if c != words]
    span = max(map(max, masks)) + 1
    shifted = rows.select(*keep, *(F.slice(words, k + 1, F.size(words)).alias(f"w{k}") for k in range(span)))
    windows = shifted.select(*keep, F.posexplode(F.arrays_zip(*(f"w{k}" for k in range(span)))).alias("at", "w"))
    seeds = [F.when(F.col(f"w.w{mask[-1]}").isNotNull(), F.xxhash64(F.lit(sum(1 << k for k in mask)), *(F.col(f"w.w{k}") for k in mask)))
             for mask in masks]
    return windows.select(*keep, "at", F.explode(F.array(*seeds)).alias("seed")).where(F.col("seed").isNotNull())


def find_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, text_hash, item_id, position, overlap)``: benchmark items found in documents.

    ``items`` has ``item_id`` and ``text``.  ``position`` is the document word at which the
    item begins (below zero if the document starts within it), ``overlap`` the share of
    the item's words that agree; of several places the best counts.  Items with the same
    words are reported under their smallest id.  Items of fewer than five words
    match only as a whole, null or empty texts never.  Rows with equal id and text count once;
    ``text_hash`` tells apart texts under one id.
    """
    items = cut_lineage(items.select("item_id", word_hashes(F.col("text")).alias("item_words"))
                        .groupBy("item_words").agg(F.min("item_id").alias("item_id"))
                        .withColumn("item", F.monotonically_increasing_id()), "benchmark")
    fewest = F.array_max(F.filter(F.array(*map(F.lit, MASKS)), lambda n: n <= F.size("item_words")))
    sized = items.drop("item_id").withColumn("fewest", fewest)
    lengths = [r["fewest"] for r in sized.where("fewest > 0").select("fewest").distinct().collect()] or [max(MASKS)]
    wanted = reduce(DataFrame.unionByName, (spaced_seeds(sized.where(F.col("fewest") == n), "item_words", MASKS[n]) for n in lengths))
    wanted = cut_lineage(wanted.withColumnRenamed("at", "item_at"), "seeds")
    blocks = wanted.count() // SEEDS_PER_BROADCAST + 1

    texts = docs.select(F.col(id_column).alias("doc"), F.xxhash64(text_column).alias("text_hash"), F.col(text_column).alias("text"))
    found = spaced_seeds(texts.select("doc", "text_hash", word_hashes(F.col("text")).alias("words")), "words",
                         list(dict.fromkeys(mask for n in lengths for mask in MASKS[n])))
    hits = reduce(DataFrame.unionByName, (
        found.join(F.broadcast(wanted.where(F.pmod("seed", F.lit(blocks)) == block)), "seed")
        for block in range(blocks)))
    # Items that match as a whole are equally good everywhere, so their last place is enough.
    position = F.col("at") - F.col("item_at")
    hits = hits.groupBy("doc", "text_hash", "item", F.when(F.col("fewest") >= 5, position).alias("place")).agg(F.max(position).alias("position"))
    hits = cut_lineage(hits.drop("place"), "hits")

    same_doc = texts["doc"].eqNullSafe(hits["doc"]) & (texts["text_hash"] == hits["text_hash"])
    placed = hits.join(texts, same_doc).select(hits["doc"], hits["text_hash"], "item", "position", "text").join(items, "item")
    own = F.slice(word_hashes(F.col("text")), F.greatest("position", F.lit(0)) + 1, F.size("item_words"))
    item = F.slice("item_words", F.greatest(-F.col("position"), F.lit(0)) + 1, F.size("item_words"))
    agree = F.size(F.filter(F.zip_with(own, item, lambda a, b: a == b), lambda same: same))
    scored = placed.select("doc", "text_hash", "item_id", "position", (agree / F.size("item_words")).alias("overlap"))
    return (scored.where(F.col("overlap") >= MIN_OVERLAP).groupBy("doc", "text_hash", "item_id")
            .agg(F.max(F.struct("overlap", "position")).alias("best"))
            .select(F.col("doc").alias(id_column), "text_hash", "item_id", "best.position", "best.overlap"))


def without_items(docs: DataFrame, items: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 5) -> DataFrame:
    """The documents that hold no benchmark item of ``min_words`` words or more, with all their columns.

    Shorter items, such as "Yes", stand in many documents that have nothing to do with the benchmark.
    """
    items = items.where(F.size(word_hashes(F.col("text"))) >= min_words)
    found = find_items(docs, items, id_column, text_column).select(F.col(id_column).alias("found_id"), "text_hash").distinct()
    found = cut_lineage(found, "leaks")
    same = docs[id_column].eqNullSafe(found["found_id"]) & (F.xxhash64(docs[text_column]) == found["text_hash"])
    return docs.join(found, same, "left_anti")


def leaked_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Items of ``benchmark`` found in ``documents``: one row per document and item."""
    found = find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id", "position", "overlap")
