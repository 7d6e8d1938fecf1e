"""Near-duplicate documents by SimHash, searched with unequal pigeonholes.

A document's fingerprint has 64 bits: each is the majority of that bit over the hashes
of the document's word shingles.  Documents are linked when their fingerprints differ
in ``max_bits`` bits or fewer, and linked documents form groups.

Equal fingerprints are merged first.  To find the other links, the 64 bits are dealt
into parts, with correlated bits together.  Each part gets a threshold of its own, and
the thresholds add up so that any two linked fingerprints agree in some part up to its
threshold.  Dynamic programming picks the thresholds with the fewest expected
candidates, counted from the part's values over all fingerprints.  Fingerprints that
agree under a bit mask meet in a bucket.

A bucket above ``BUCKET`` fingerprints is never compared as a whole.  Its members are
dealt into smaller buckets by the bits that the mask leaves open, in the same way and as
often as needed, which loses no link.  Within a bucket, links are reduced to a forest
before they leave the task, so a group of n copies gives fewer than n links.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from nestflow.llm.words import release_kept
from nestflow.operators.graph import connected_components
from nestflow.runtime import cut_lineage
from nestflow.sources.tables import read_table

BITS = 64
PARTS = 4
MAX_BITS = 3
SHINGLE_WORDS = 3
SEED = 42
#: Fingerprints compared with each other in one bucket, at most.
BUCKET = 8_000
#: Fingerprints compared with the whole bucket at a time, which bounds a task's memory.
BLOCK = 256
#: A bucket entry is shuffled and costs as much as this many comparisons.
ENTRY_COST = 200


def simhash(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """Fingerprint of a whole text as a signed 64-bit integer; 0 without words."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words])
    begins = [0, *ends[:-1].tolist()]
    stops = (ends[shingle_words - 1:] - 1).tolist() or [len(joined)]
    ones = np.zeros(BITS, np.int64)
    for at in range(0, len(stops), 1 << 16):
        hashes = [xxh64_intdigest(joined[a:b], SEED) for a, b in zip(begins[at:], stops[at:at + (1 << 16)])]
        ones += np.unpackbits(np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
    return int(np.packbits(2 * ones > len(stops), bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int, id_column: str, text_column: str) -> DataFrame:
    """``(id_column, text_hash, fingerprint)`` for every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_kept()
        for batch in batches:
            prints = [simhash(text.as_py() or "", shingle_words) for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(prints, pa.int64())],
                                             [id_column, "text_hash", "fingerprint"])

    key = docs.schema[id_column].dataType.simpleString()
    return docs.select(id_column, F.xxhash64(text_column), text_column).mapInArrow(
        run, f"`{id_column}` {key}, text_hash long, fingerprint long")


def correlated_parts(prints: DataFrame) -> list[list[int]]:
    """The 64 bits in ``PARTS`` groups of equal size, bits that agree most together."""

    def agreement(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((BITS, BITS))
        for batch in batches:
            bits = np.unpackbits(batch.column(0).to_numpy().view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            signs = 2 * bits.astype(np.float32) - 1
            total += signs.T @ signs
        a, b = np.triu_indices(BITS, 1)
        yield pa.RecordBatch.from_arrays([pa.array(a, pa.int32()), pa.array(b, pa.int32()), pa.array(total[a, b])], ["a", "b", "n"])

    rows = prints.select("fingerprint").mapInArrow(agreement, "a int, b int, n double").groupBy("a", "b").agg(F.sum("n").alias("n"))
    alike = np.full((BITS, BITS), -1.0)
    for a, b, n in rows.collect():  # one row per pair of bits
        alike[a, b] = alike[b, a] = abs(n)
    left, parts = list(range(BITS)), []
    while left:
        part = [left.pop(0)]
        while len(part) < BITS // PARTS:
            best = max(left, key=lambda bit: alike[bit, part].sum())
            left.remove(best)
            part.append(best)
        parts.append(sorted(part))
    return parts


def mask_of(bits) -> int:
    """Signed 64-bit mask of the given bit positions."""
    mask = sum(1 << b for b in bits)
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def expected_candidates(values: np.ndarray, counts: np.ndarray, width: int, most: int) -> list[float]:
    """Pairs and bucket entries that a part costs at thresholds -1 (not probed), 0, 1, ... ``most``."""
    times = np.zeros(1 << width)
    times[values] = counts
    pairs, entries, costs = 0.0, 0.0, [0.0]
    for off in range(min(most, width) + 1):
        for flips in combinations(range(width), off):
            pairs += times @ times[np.arange(1 << width) ^ sum(1 << f for f in flips)] / 2
            entries += times.sum()
        costs.append(pairs + ENTRY_COST * entries)
    return costs


def choose_masks(prints: DataFrame, max_bits: int) -> list[int]:
    """Bit masks such that any two fingerprints within ``max_bits`` bits agree under one of them."""
    parts = correlated_parts(prints)
    value = [sum((F.shiftrightunsigned("fingerprint", bit).bitwiseAND(1) * (1 << k) for k, bit in enumerate(part)), F.lit(0).cast("long"))
             for part in parts]
    seen = (prints.select(F.posexplode(F.array(*value)).alias("part", "value")).groupBy("part", "value").count()
            .toPandas())  # at most PARTS * 2 ** 16 rows
    # best[s]: cheapest thresholds of the parts so far whose sum is s.
    best = {0: (0.0, ())}
    for k, part in enumerate(parts):
        own = seen[seen["part"] == k]
        costs = expected_candidates(own["value"].to_numpy(), own["count"].to_numpy(), len(part), max_bits)
        step: dict[int, tuple[float, tuple[int, ...]]] = {}
        for total, (cost, chosen) in best.items():
            for threshold, more in enumerate(costs, start=-1):
                option = (cost + more, (*chosen, threshold))
                step[total + threshold] = min(step.get(total + threshold, option), option)
        best = step
    _, thresholds = best[max_bits - len(parts) + 1]
    return [mask_of(set(part) - set(open_bits)) for part, threshold in zip(parts, thresholds) if threshold >= 0
            for open_bits in combinations(part, threshold)]


def finer_masks(mask: int, max_bits: int) -> list[int]:
    """Masks that deal a bucket of ``mask`` into smaller ones and keep every link together once at least."""
    still_open = [b for b in range(BITS) if not mask >> b & 1]
    fixed = [b for b in range(BITS) if mask >> b & 1]
    return [mask_of(fixed + still_open[k::max_bits + 1]) for k in range(max_bits + 1)]


def bucket_links(buckets: DataFrame, max_bits: int) -> DataFrame:
    """Links ``(src, dst)`` within each bucket's array ``members``, as a forest per bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sources, targets = [], []
            for row in batch.column(0):
                members = np.sort(row.values.to_numpy())
                bits, label = members.view(np.uint64), np.arange(len(members))
                while True:  # every member takes the smallest label among its links
                    smaller = np.concatenate([
                        np.where(np.bitwise_count(bits[at:at + BLOCK, None] ^ bits) <= max_bits, label, len(members)).min(1)
                        for at in range(0, len(members), BLOCK)])
                    smaller = smaller[smaller]
                    if (smaller == label).all():
                        break
                    label = smaller
                linked = label != np.arange(len(members))
                sources.append(members[linked])
                targets.append(members[label[linked]])
            if sources:
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(sources)), pa.array(np.concatenate(targets))], ["src", "dst"])

    return buckets.select("members").mapInArrow(run, "src long, dst long")


def _same(a: Column, b: Column) -> Column:
    """Equality that also compares hashes: near copies differ in few bits, which long join keys alone spread badly."""
    return (a == b) & (F.xxhash64(a) == F.xxhash64(b))


def find_links(prints: DataFrame, max_bits: int = MAX_BITS, bucket: int = BUCKET) -> DataFrame:
    """Links that connect all distinct fingerprints within ``max_bits`` bits of each other.

    ``prints`` holds each fingerprint once.  Groups under the links are the groups under all
    close pairs, although not every pair is listed.  ``bucket`` must be at least ``2 ** max_bits``, the
    most fingerprints that a mask with ``max_bits`` open bits can hold.
    """
    if bucket < 2 ** max_bits:
        raise ValueError(f"bucket must be at least {2 ** max_bits}")
    spark = prints.sparkSession
    masks = F.explode(F.array(*(F.lit(m).cast("long") for m in choose_masks(prints, max_bits)))).alias("mask")
    entries = prints.select("fingerprint", masks)
    links = None
    while True:
        keyed = entries.withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = keyed.groupBy("mask", "key").count().where("count > 1").withColumnRenamed("mask", "of")
        # The extra hash gives both sides a shuffle of their own, so that a large bucket can be split.
        sizes = sizes.select("of", F.col("key").alias("at"), F.xxhash64("of", "key").alias("hash"), "count")
        keyed = cut_lineage(keyed.join(sizes, (F.col("mask") == F.col("of")) & (F.col("key") == F.col("at"))
                                       & (F.xxhash64("mask", "key") == F.col("hash"))).select("fingerprint", "mask", "key", "count"), "buckets")
        small = keyed.where(F.col("count") <= bucket).groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("members"))
        found = bucket_links(small, max_bits)
        links = found if links is None else links.unionByName(found)
        large = keyed.where(F.col("count") > bucket)
        finer = [(r["mask"], m) for r in large.select("mask").distinct().collect() for m in finer_masks(r["mask"], max_bits)]
        if not finer:
            return links
        entries = large.join(F.broadcast(spark.createDataFrame(finer, "mask long, finer long")), "mask").select(
            "fingerprint", F.col("finer").alias("mask")).distinct()


def group_documents(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, text_hash, fingerprint, group, component_id)`` for every row.

    ``group`` names the group of linked fingerprints and ``component_id`` is the smallest
    document id in it (null if all its ids are null).  Texts without words, null ones
    included, have fingerprint 0 and are linked like any other.  Repeated rows each keep
    their row; ``text_hash`` tells apart texts under one id.
    """
    rows = cut_lineage(fingerprints(docs, shingle_words, id_column, text_column), "fingerprints")
    prints = cut_lineage(rows.groupBy("fingerprint").agg(F.min(id_column).alias("first_id")), "distinct-fingerprints")
    groups = connected_components(find_links(prints.select("fingerprint"), max_bits))
    member = prints.join(groups, _same(prints["fingerprint"], groups["vertex"]), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group"))
    member = cut_lineage(member, "groups")
    firsts = cut_lineage(member.groupBy("group").agg(F.min("first_id").alias("component_id")), "group-ids")
    named = cut_lineage(member.join(firsts, _same(member["group"], firsts["group"]))
                        .select(F.col("fingerprint").alias("print"), member["group"], "component_id"), "named-groups")
    return rows.join(named, _same(F.col("fingerprint"), F.col("print"))).select(id_column, "text_hash", "fingerprint", "group", "component_id")


def one_of_each_group(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The document with the smallest id of each group, with all its columns.

    Documents with a null id are kept only if their group has no other; of rows with
    equal id and text, one stays.
    """
    rows = group_documents(docs, shingle_words, max_bits, id_column, text_column)
    first = F.min(F.struct(F.col(id_column).isNull().alias("unnamed"), F.col(id_column).alias("id"), "text_hash"))
    chosen = cut_lineage(rows.groupBy("group").agg(first.alias("first")).select("first.id", "first.text_hash"), "kept")
    same = docs[id_column].eqNullSafe(chosen["id"]) & (F.xxhash64(docs[text_column]) == chosen["text_hash"])
    return docs.join(chosen, same, "left_semi").dropDuplicates([id_column, text_column])


def grouped_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and group of every row of ``documents``."""
    rows = group_documents(read_table(spark, tables_dir, "documents"))
    return rows.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
