"""Removing passages that repeat across documents, by winnowing over line hashes.

A passage is a run of whole lines with ``RUN_WORDS`` words or more; lines without words do not
count.  A window slides over the lines of a text: each stretch that falls under ``RUN_WORDS``
words without its first or without its last line.  The smallest line hash of a window is its
fingerprint.  Equal windows have equal fingerprints wherever they stand, so a fingerprint that
the corpus holds once rules out a repeat, and only the others are looked at further.

Around each of these, matches extend over the lines before and after it: every window that has
this fingerprint is compared as a whole, by a hash of all its lines, with the place where the
same lines stand first.  Neighbouring matches overlap and so add up to the full repeated run.
Comparing whole windows keeps frequent lines from pairing up with everything.

The later run is deleted.  A repeat that overlaps its own first copy does not count, so one
whole copy of a refrain stays.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StringType
from xxhash import xxh3_128_digest

from nestflow.llm.bpe import slices
from nestflow.llm.words import release_kept
from nestflow.runtime import cut_lineage
from nestflow.sources.tables import read_table

RUN_WORDS = 50


def windows(text: str) -> Iterator[tuple[int, list[tuple[bytes, int, int]]]]:
    """The fingerprints of a text, each with the windows ``(hash, begin, end)`` that have it.

    Lines are numbered among those with words.
    """
    lines = [words for line in text.split("\n") if (words := line.split())]
    total = [0, *accumulate(map(len, lines))]  # words before each line
    n = len(lines)
    if total[n] < RUN_WORDS:
        return
    hashes = [xxh3_128_digest(" ".join(words)) for words in lines]
    ends = [bisect_left(total, words + RUN_WORDS) for words in total]
    smallest, held = -1, []
    for begin in range(n):
        if ends[begin] > n:
            break
        for end in range(ends[begin], max(ends[begin] + 1, ends[begin + 1])):
            at = min(range(begin, end), key=hashes.__getitem__)
            if at != smallest and held:
                yield int.from_bytes(hashes[smallest][:8], "little", signed=True), held
                held = []
            smallest = at
            held.append((xxh3_128_digest(b"".join(hashes[begin:end])), begin, end))
    yield int.from_bytes(hashes[smallest][:8], "little", signed=True), held


def fingerprint_rows(docs: DataFrame) -> DataFrame:
    """``(doc, text_hash, fingerprint, windows)`` of ``docs`` ``(doc, text_hash, text)``."""
    window = pa.struct([("hash", pa.binary()), ("begin", pa.int32()), ("end", pa.int32())])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_kept()
        for batch in batches:
            for part in slices(batch):
                rows = [(k, *found) for k, text in enumerate(part.column(2)) for found in windows(text.as_py() or "")]
                if rows:
                    k, fingerprints, held = zip(*rows)
                    parts = [pa.array(column, kind.type) for column, kind in zip(zip(*(w for ws in held for w in ws)), window)]
                    ends = pa.array([0, *accumulate(map(len, held))], pa.int32())
                    own = part.select([0, 1]).take(pa.array(k))
                    yield pa.RecordBatch.from_arrays(
                        [*own.columns, pa.array(fingerprints, pa.int64()), pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(parts, fields=list(window)))],
                        ["doc", "text_hash", "fingerprint", "windows"])

    key = docs.schema["doc"].dataType.simpleString()
    return docs.mapInArrow(run, f"doc {key}, text_hash long, fingerprint long, windows array<struct<hash: binary, begin: int, end: int>>")


def repeated_lines(docs: DataFrame) -> DataFrame:
    """``(doc, text_hash, matches)``: ranges of lines ``(begin, end)`` that stand earlier in the corpus."""
    rows = cut_lineage(fingerprint_rows(docs), "fingerprints")
    often = rows.groupBy("fingerprint").count().where("count > 1").select("fingerprint")
    found = cut_lineage(rows.join(often, "fingerprint", "left_semi").select("doc", "text_hash", F.inline("windows")), "repeated-fingerprints")
    # Null ids sort first, as elsewhere in Spark.
    place = F.struct("doc", "text_hash", "begin", "end")
    first = found.groupBy("hash").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    same_text = F.col("doc").eqNullSafe(F.col("first.doc")) & (F.col("text_hash") == F.col("first.text_hash"))
    later = found.join(cut_lineage(first, "first-copies"), "hash").where(~same_text | (F.col("begin") >= F.col("first.end")))
    return later.groupBy("doc", "text_hash").agg(F.collect_set(F.struct("begin", "end")).alias("matches"))


def delete_lines(text: str, matches: list[dict]) -> str:
    """``text`` without its matched lines and the blank lines between them."""
    lines = text.split("\n")
    worded = [k for k, line in enumerate(lines) if line.split()]
    matched = {k for m in matches for k in range(m["begin"], m["end"])}
    gone: set[int] = set()
    for k in matched:
        gone.update(range(worded[k], worded[k + 1] if k + 1 in matched else worded[k] + 1))
    return "\n".join(line for k, line in enumerate(lines) if k not in gone)


@arrow_udf(StringType())
def _without_lines(text: pa.Array, matches: pa.Array) -> pa.Array:
    """Cleaned texts; null where the text is null."""
    return pa.array([None if t is None else delete_lines(t, m) for t, m in zip(text.to_pylist(), matches.to_pylist())], pa.string())


def dedup_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without later repeats of long passages, with all their columns.

    A document left without any word goes, while one that had none before stays as it was.
    A column ``n_chars`` is brought up to date where there is one.  Rows with equal id and text
    are one document and lose the same lines.  Passages under ``RUN_WORDS`` words stay.
    """
    keyed = docs.select(F.struct(*docs.columns).alias("row"), F.col(id_column).alias("doc"), F.xxhash64(text_column).alias("text_hash"))
    text = F.col("row")[text_column]
    found = cut_lineage(repeated_lines(keyed.select("doc", "text_hash", text.alias("text"))), "repeated-lines").select(
        F.col("doc").alias("found_doc"), F.col("text_hash").alias("found_hash"), "matches")
    same = F.col("doc").eqNullSafe(F.col("found_doc")) & (F.col("text_hash") == F.col("found_hash"))
    # Only texts with matches go through Python.
    matched = F.when(F.col("matches").isNotNull(), text)
    # Merged at any size: the number of documents with matches grows with the corpus.
    cleaned = keyed.join(found.hint("merge"), same, "left").select("row", _without_lines(matched, "matches").alias("cleaned"))
    changed = F.coalesce(F.col("cleaned") != text, F.lit(False))
    cleaned = cleaned.where(~changed | F.col("cleaned").rlike(r"\S"))
    columns = {c: F.col("row")[c] for c in docs.columns} | {text_column: F.coalesce("cleaned", text)}
    if "n_chars" in columns:
        length = F.char_length("cleaned").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.when(changed, length).otherwise(columns["n_chars"])
    return cleaned.select(*(c.alias(name) for name, c in columns.items()))


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``documents`` after line deduplication: id, remaining text and its length."""
    docs = dedup_lines(read_table(spark, tables_dir, "documents"))
    return docs.select("doc_id", "text", F.char_length("text").cast("long").alias("n_chars"))
