"""Scoring texts with a Katz backoff language model.

The model gives every token a probability after the token before it.  Pairs seen in
training have their own counts, discounted by Good and Turing's rule.  The mass that the
discounts free goes to all other words after that history, in proportion to their unigram
probability; the backoff weight is computed so that the probabilities after any history add
up to exactly 1.  Unigram counts are discounted the same way, and the freed mass is the
probability of a word that training never saw.

All words and all pairs of the training texts are counted.  The model lies in two tables:

* Histories: one row per distinct word, with its count and backoff weight.
* Pairs: one row per distinct pair, with what it adds to the score of backing off.

The entries of the most frequent words and pairs, a fixed number, also go to every task.  They
answer most look-ups in place and keep hot keys out of the joins; the rest is joined with the
tables.  Words are held as 64-bit hashes, the frequent ones as their position in the broadcast
list.  Each text ends with an end token, which also stands before the first.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from nestflow.llm.bpe import slices
from nestflow.runtime import cut_lineage, temporary_copy
from nestflow.sources.tables import read_table

#: Words and pairs whose entries are broadcast, 24 and 12 bytes each.
FREQUENT_WORDS = 200_000
FREQUENT_PAIRS = 2_000_000
#: Counts above it are not discounted.
DISCOUNTED = 5

#: Set in the number of every word that is not broadcast, which makes it negative.
_RARE = -2**63


def token_hashes(text: str) -> np.ndarray:
    """Hashes of a text's words, A-Z lower-cased, and of an empty word as the end token."""
    return np.array([*map(xxh64_intdigest, text.encode().lower().split()), xxh64_intdigest(b"")], np.uint64).view(np.int64)


def word_numbers(text: str, frequent: np.ndarray) -> np.ndarray:
    """A text's tokens as positions in the sorted hashes ``frequent``, or as negative numbers."""
    hashes = token_hashes(text)
    if not len(frequent):
        return hashes | _RARE
    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
    return np.where(frequent[at] == hashes, at, hashes | _RARE)


def discounts(times: dict[int, int]) -> np.ndarray:
    """Good-Turing discount of the counts 0 to ``DISCOUNTED``, given how many items have each count.

    A count keeps its full weight where the rule gives no value between 0 and 1.
    """
    n = [0, *(times.get(r, 0) for r in range(1, DISCOUNTED + 2))]
    rest = (DISCOUNTED + 1) * n[-1] / n[1] if n[1] else 1.0
    kept = np.ones(DISCOUNTED + 1)
    for r in range(1, DISCOUNTED + 1):
        if n[r] and rest < 1:
            value = ((r + 1) * n[r + 1] / (r * n[r]) - rest) / (1 - rest)
            kept[r] = value if 0 < value <= 1 else 1.0
    return kept


class Unigrams(NamedTuple):
    """Totals of the training tokens, and the discounts of their counts."""

    tokens: int
    types: int
    kept: list[float]
    scale: float  # weight of all discounted counts, 1 unless nothing was discounted
    unseen: float  # probability of a word that training never saw

    def log_probability(self, n: Column) -> Column:
        """Log10 probability of a word that training saw ``n`` times."""
        seen = F.log10(discounted(n, self.kept) * (self.scale / max(self.tokens, 1)))
        return F.when(n > 0, seen).otherwise(float(np.log10(self.unseen)))

    def log_base(self, n: Column) -> Column:
        """Log10 probability under the add-half unigram model."""
        return F.log10((n + 0.5) / (self.tokens + 0.5 * (self.types + 1)))


class Model(NamedTuple):
    """A trained model: its tables, and the entries that go to every task."""

    unigrams: Unigrams
    histories: DataFrame  # word, n, alone, backoff, weight
    pairs: DataFrame  # before, word, gain
    words: np.ndarray  # sorted hashes of the frequent words
    alone: np.ndarray  # score of each as a word and as the history of the next, both backed off
    base: np.ndarray
    pair_keys: np.ndarray  # the frequent pairs, sorted
    pair_gains: np.ndarray


def discounted(n: Column, kept: list[float]) -> Column:
    """The count ``n`` after its discount."""
    weights = F.array(*(F.lit(float(k)) for k in [*kept, 1.0]))
    return n * F.element_at(weights, F.least(n, F.lit(DISCOUNTED + 1)).cast("int") + 1)


def count_discounts(table: DataFrame) -> tuple[int, int, list[float]]:
    """``(sum, rows, discounts)`` of a table's counts ``n``."""
    low = [F.count(F.when(F.col("n") == r, 1)) for r in range(1, DISCOUNTED + 2)]
    total, rows, *times = table.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*"), *low).first()
    return total, rows, discounts(dict(enumerate(times, 1))).tolist()


def count_words(texts: DataFrame) -> DataFrame:
    """``(word, n)``: how often each token occurs in ``texts``, one column of text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, n = np.unique(np.concatenate([token_hashes(t.as_py() or "") for t in batch.column(0)]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(n)], ["word", "n"])

    return texts.mapInArrow(run, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def count_pairs(texts: DataFrame, frequent: np.ndarray) -> DataFrame:
    """``(before, word, n)``: how often each token follows another, by their numbers."""
    shared = texts.sparkSession.sparkContext.broadcast(frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = [word_numbers(t.as_py() or "", shared.value) for t in batch.column(0)]
            pairs = pd.DataFrame({"before": np.concatenate([np.roll(a, 1) for a in numbers]), "word": np.concatenate(numbers)})
            yield pa.RecordBatch.from_pandas(pairs.groupby(["before", "word"]).size().reset_index(name="n"), preserve_index=False)

    return texts.mapInArrow(run, "before long, word long, n long").groupBy("before", "word").agg(F.sum("n").alias("n"))


def with_value(rows: DataFrame, key: str, name: str, frequent: np.ndarray, rare: DataFrame) -> DataFrame:
    """Add the value of the word in column ``key``: from ``frequent`` by position, or from ``rare`` (``word``, ``name``)."""
    shared = rows.sparkSession.sparkContext.broadcast(frequent)

    @F.pandas_udf("double")
    def at(numbers: pd.Series) -> pd.Series:
        return pd.Series(shared.value[numbers.to_numpy()])

    joined = rows.where(F.col(key) < 0).join(rare.select(F.col("word").alias(key), name), key)
    return rows.where(F.col(key) >= 0).withColumn(name, at(key)).unionByName(joined)


def train(texts: DataFrame, frequent_words: int = FREQUENT_WORDS, frequent_pairs: int = FREQUENT_PAIRS) -> Model:
    """The model of ``texts``, one column of text."""
    with temporary_copy(count_words(texts), "word-counts") as counts:
        tokens, types, kept = count_discounts(counts)
        n = F.col("n")
        freed = 1 - (counts.agg(F.sum(discounted(n, kept))).first()[0] or 0) / max(tokens, 1)
        unseen = max(freed, 1 / (tokens + 1))
        unigrams = Unigrams(tokens, types, kept, (1 - unseen) / (1 - freed) if tokens else 1.0, unseen)

        single = unigrams.log_probability(n).alias("single")
        top = counts.orderBy(F.desc("n"), "word").limit(frequent_words).select("word", single).toArrow().sort_by("word")
        words = top["word"].to_numpy()
        rare = counts.select(F.col("word").bitwiseOR(F.lit(_RARE)).alias("word"), single)

        with temporary_copy(count_pairs(texts, words), "pair-counts") as pairs:
            _, _, kept_pairs = count_discounts(pairs)
            seen = with_value(pairs.withColumn("kept", discounted(n, kept_pairs)), "word", "single", top["single"].to_numpy(), rare)
            # Every token is followed by one other, so the pairs of a history add up to its own count.
            sums = seen.groupBy("before").agg(F.sum("n").alias("n"), F.sum("kept").alias("kept"), F.sum(F.pow(F.lit(10.0), "single")).alias("taken"))
            # Where the discounts free nothing, one more unseen occurrence frees a little.
            share = F.least(F.col("kept") / n, n / (n + 1))
            backoff = F.log10((1 - share) / (1 - F.col("taken")))
            histories = cut_lineage(sums.select(
                F.col("before").alias("word"), "n", (backoff + unigrams.log_probability(n)).alias("alone"), backoff.alias("backoff"),
                (F.log10(share / F.col("kept")) - backoff).alias("weight"), unigrams.log_base(n).alias("base")), "histories")
            own = histories.where("word >= 0").toArrow().sort_by("word")  # one row per frequent word

            gain = F.log10("kept") + F.col("weight") - F.col("single")
            gains = cut_lineage(with_value(seen, "before", "weight", own["weight"].to_numpy(), histories.where("word < 0"))
                                .select("before", "word", "n", gain.cast("float").alias("gain")), "pairs")
    hot = (gains.where("before >= 0 AND word >= 0").orderBy(F.desc("n"), "before", "word").limit(frequent_pairs)
           .select((F.shiftleft("before", 32) + F.col("word")).alias("pair"), "gain"))
    with temporary_copy(hot, "frequent-pairs") as copy:  # so that the sorted pairs leave the disk
        hot = copy.toArrow().sort_by("pair")
    return Model(unigrams, histories, gains.drop("n"), words, own["alone"].to_numpy(), own["base"].to_numpy(),
                 hot["pair"].to_numpy(), hot["gain"].to_numpy())


def score_texts(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text",
                frequent_words: int = FREQUENT_WORDS, frequent_pairs: int = FREQUENT_PAIRS) -> DataFrame:
    """Score every row's whole text with a model of the rows where ``held_out`` is false.

    Returns ``(id_column, held_out, n_tokens, n_known, train_tokens, base_score, score)``; scores are
    log10 probabilities of the text, ``base_score`` that of an add-half unigram model.  Null
    texts count as empty and have the end token alone.  Each input row gives one output
    row, also when ids repeat or are null.  How many words and pairs are broadcast changes
    the speed, never the scores.
    """
    rows = docs.select(F.col(id_column).alias("id"), held_out.alias("held_out"), F.col(text_column).alias("text"))
    model = train(rows.where(~F.col("held_out")).select("text"), frequent_words, frequent_pairs)
    shared = docs.sparkSession.sparkContext.broadcast(tuple(model[3:]))

    def score(text: str) -> tuple[int, int, float, float, np.ndarray, np.ndarray]:
        """Tokens, known ones and both sums as far as the broadcast entries go, and the pairs left to look up."""
        words, alone, base, pair_keys, pair_gains = shared.value
        own = word_numbers(text, words)
        before, common = np.roll(own, 1), own[own >= 0]
        total, left = alone[common].sum(), np.ones(len(own), bool)
        if len(pair_keys):
            pairs = np.where((own >= 0) & (before >= 0), (before << 32) + own, -1)
            at = np.minimum(np.searchsorted(pair_keys, pairs), len(pair_keys) - 1)
            left = pair_keys[at] != pairs
            total += pair_gains[at[~left]].sum(dtype=float)
        return len(own), len(common), float(base[common].sum()), float(total), before[left], own[left]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for part in slices(batch):
                *sums, before, word = zip(*(score(t.as_py() or "") for t in part.column(2)))
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:2], pa.array(range(row, row + len(word)), pa.int64()), *map(pa.array, sums),
                     pa.array(before, pa.list_(pa.int64())), pa.array(word, pa.list_(pa.int64()))],
                    ["id", "held_out", "row", "n_tokens", "known", "base", "score", "before", "word"])
                row += len(word)

    key = docs.schema[id_column].dataType.simpleString()
    scored = cut_lineage(rows.mapInArrow(run, f"id {key}, held_out boolean, row long, n_tokens long, known long, base double, "
                                              "score double, before array<long>, word array<long>"), "scored-texts")
    # A pair that training never saw adds nothing: its words are scored alone already.
    pairs = (scored.select("row", F.inline(F.arrays_zip("before", "word"))).join(model.pairs, ["before", "word"])
             .groupBy("row").agg(F.lit(0).alias("known"), F.lit(0.0).alias("base"), F.sum("gain").alias("score")))
    unigrams, none = model.unigrams, F.lit(0)
    rare = (scored.select("row", F.explode(F.filter("word", lambda w: w < 0)).alias("word")).join(model.histories, "word", "left")
            .groupBy("row").agg(F.count("n").alias("known"), F.sum(F.coalesce("base", unigrams.log_base(none))).alias("base"),
                                F.sum(F.coalesce("alone", unigrams.log_probability(none))).alias("score")))
    first = scored.select("row", "known", "base", "score", "id", "held_out", "n_tokens")
    return (first.unionByName(pairs.unionByName(rare), allowMissingColumns=True).groupBy("row")
            .agg(F.max("id").alias(id_column), F.max("held_out").alias("held_out"), F.max("n_tokens").alias("n_tokens"),
                 F.sum("known").alias("n_known"), F.lit(unigrams.tokens).cast("long").alias("train_tokens"),
                 F.sum("base").alias("base_score"), F.sum("score").alias("score")).drop("row"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all ``documents``; one in five, by a checksum of the id, is held out from training."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1, F.lit(False))
    return score_texts(read_table(spark, tables_dir, "documents"), held_out)
