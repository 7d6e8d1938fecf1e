r"""Counting tokens without encoding every word again.

A byte-level BPE tokenizer encodes a word, with the single space before it, on its
own.  Corpora repeat most words, so token counts are looked up in two tiers on the
map side:

1. a compact table of frequent pieces and their token counts, broadcast to all
   tasks (``FREQUENT`` entries at most, under 1 MB);
2. a bounded cache in each Python worker, filled by the tokenizer on a miss.

The frequent pieces come from one pass over all texts with Spark's ``approx_top_k``:
every task keeps a small sketch and only the sketches travel.  Pieces themselves are
never shuffled, and a piece missing from the table costs time, never correctness.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nestflow.llm.words import ChunkCache, keep_in_worker, tokenizer_file
from nestflow.sources.tables import read_table

#: Pieces in the broadcast table, and pieces that each task's sketch tracks to find them.
FREQUENT, TRACKED = 5_000, 20_000
#: Merged sketches that the last task reads, about 150 KB each.
MERGE_GROUPS = 1_000

#: White space as Unicode defines it.
SPACE = r"\t-\r\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: A word with one space before it; white space that stands before another white space or the end; one white space.
PIECE = rf" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]"


def load_tokenizer(path_or_text: str, is_text: bool = False) -> Tokenizer:
    """A tokenizer that neither truncates nor pads."""
    tokenizer = Tokenizer.from_str(path_or_text) if is_text else Tokenizer.from_file(path_or_text)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceCounter:
    """Counts the tokens of whole texts piece by piece."""

    def __init__(self, tokenizer: Tokenizer, frequent: dict[str, int]):
        special = sorted((t.content for t in tokenizer.get_added_tokens_decoder().values()), key=len, reverse=True)
        self.marks = re.compile("|".join(map(re.escape, special)) or "(?!)")
        self.pieces = re.compile(PIECE)
        self.frequent = frequent
        self.cache = ChunkCache(lambda piece: len(tokenizer.encode(piece, add_special_tokens=False)))

    def count(self, text: str) -> int:
        """Tokens of one text; each special string in it is one token."""
        parts = self.marks.split(text)
        known, cache = self.frequent.get, self.cache
        return len(parts) - 1 + sum([known(p) or cache[p] for part in parts for p in self.pieces.findall(part)])


def frequent_pieces(docs: DataFrame, text_column: str = "text") -> list[str]:
    """About the ``FREQUENT`` most frequent pieces of all texts, among those that begin with a space."""
    pieces = docs.select(F.explode(F.split(text_column, " ")).alias("word")).select(F.concat(F.lit(" "), "word").alias("piece"))
    # Tasks' sketches are merged in groups first, so that the last step reads a fixed number at most.
    groups = (pieces.where("octet_length(piece) <= 64").withColumn("part", F.spark_partition_id() % MERGE_GROUPS)
              .groupBy("part").agg(F.expr(f"approx_top_k_accumulate(piece, {TRACKED})").alias("sketch")))
    # Grouped by a constant, since Spark cannot combine no sketches at all.
    top = groups.groupBy(F.lit("all")).agg(F.expr(f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED}), {FREQUENT})").alias("top")).first()
    return [item["item"] for item in top["top"]] if top else []


def count_tokens(docs: DataFrame, tokenizer_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``(id_column, n_bytes, n_tokens)`` for every row's whole text.

    A null text counts as empty: no bytes, no tokens.  Each input row gives one output
    row, also when ids repeat or are null; other input columns are not carried along.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        spec = f.read()
    tokenizer = load_tokenizer(spec, is_text=True)
    frequent = {p: len(tokenizer.encode(p, add_special_tokens=False)) for p in frequent_pieces(docs, text_column)}
    shared = docs.sparkSession.sparkContext.broadcast((spec, frequent))
    job = uuid4().hex

    def make_counter() -> PieceCounter:
        spec, frequent = shared.value
        return PieceCounter(load_tokenizer(spec, is_text=True), frequent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = keep_in_worker(job, make_counter)
        for batch in batches:
            counts = [counter.count(text.as_py() or "") for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(counts, pa.int64())],
                                             [id_column, "n_bytes", "n_tokens"])

    key = docs.schema[id_column].dataType.simpleString()
    n_bytes = F.coalesce(F.octet_length(text_column), F.lit(0)).cast("long")
    return docs.select(id_column, n_bytes, text_column).mapInArrow(run, f"`{id_column}` {key}, n_bytes long, n_tokens long")


def counted_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, limit: int = 512) -> DataFrame:
    """Bytes and tokens of every text of ``documents``, and whether it exceeds a context of ``limit`` tokens."""
    docs = read_table(spark, tables_dir, "documents")
    counts = count_tokens(docs, tokenizer_file("byte_bpe_50k.json", tokenizer_dir))
    return counts.withColumn("over_limit", F.col("n_tokens") > limit)
