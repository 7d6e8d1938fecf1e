"""Token ids of a corpus as ORC files, in document order.

Documents are range-partitioned and sorted by id, encoded and written as ORC.  Token
ids are stored as integer arrays, which ORC packs with its integer run-length
encoding.  Each file keeps a row index and a Bloom filter on the document id, so a
reader takes stripes in parallel and skips those that cannot hold a document.

``shard`` numbers the sorted partitions, and ``offset`` and ``end`` count the ids before and
up to the end of a document in its shard.  Global positions follow from one sum per shard, so no task
ever sees the whole corpus.
"""

from __future__ import annotations

import zlib
from array import array
from collections.abc import Iterator
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from nestflow.llm.bpe import slices
from nestflow.llm.token_counts import load_tokenizer
from nestflow.llm.words import ChunkCache, WordRules, chunks, keep_in_worker, tokenizer_file
from nestflow.runtime import new_work_dir
from nestflow.sources.tables import read_table

END_OF_DOCUMENT = 1


class ChunkEncoder:
    """Encodes whole texts with a tokenizer whose tokens never span white space."""

    def __init__(self, tokenizer: Tokenizer):
        self.rules = rules = WordRules(tokenizer)

        def encode(chunk: str) -> bytes:
            if parts := rules.parts(chunk):
                return b"".join([self.ids[p] for p in parts])
            if word := rules.symbols(chunk):
                return array("I", [t.id for t in tokenizer.model.tokenize(word)]).tobytes()
            return np.array(tokenizer.encode(chunk, add_special_tokens=False).ids, "<i4").tobytes()

        self.ids = ChunkCache(encode)

    def encode(self, text: str) -> bytes:
        ids = self.ids
        return b"".join([ids[c] for c in chunks(self.rules.folded(text))])


def write_token_files(docs: DataFrame, path: str, tokenizer_path: str, end_id: int = END_OF_DOCUMENT,
                      id_column: str = "doc_id", text_column: str = "text") -> None:
    """Write ``(shard, doc_id, offset, end, tokens)`` as ORC under ``path``, in ascending document id order.

    Every row gives one stored document that ends with ``end_id``; a null or empty text
    stores the end id alone.  Null ids come first, and rows with equal ids follow the
    order of a hash of their text.  The tokenizer must drop white space, as word-level
    vocabularies do.
    """
    with open(tokenizer_path, encoding="utf-8") as f:
        shared = docs.sparkSession.sparkContext.broadcast(f.read())
    job = uuid4().hex
    key = docs.schema[id_column].dataType.simpleString()
    end = np.array([end_id], "<i4").tobytes()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = keep_in_worker(job, lambda: ChunkEncoder(load_tokenizer(shared.value, is_text=True)))
        shard, written = TaskContext.get().partitionId(), 0
        for batch in (part for whole in batches for part in slices(whole, 1024)):
            ids = [encoder.encode(text.as_py() or "") + end for text in batch.column(1)]
            ends = np.cumsum([0, *(len(i) // 4 for i in ids)])
            tokens = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.frombuffer(b"".join(ids), "<i4")))
            yield pa.RecordBatch.from_arrays(
                [pa.array([shard] * len(ids), pa.int32()), batch.column(0), pa.array(written + ends[:-1], pa.int64()),
                 pa.array(written + ends[1:], pa.int64()), tokens],
                ["shard", "doc_id", "offset", "end", "tokens"])
            written += int(ends[-1])

    order = [F.col(id_column), F.xxhash64(text_column)]
    (docs.repartitionByRange(*order).sortWithinPartitions(*order).select(id_column, text_column)
     .mapInArrow(run, f"shard int, doc_id {key}, offset long, end long, tokens array<int>")
     .write.option("orc.compress", "ZSTD").option("orc.create.index", "true")
     .option("orc.bloom.filter.columns", "doc_id").option("orc.bloom.filter.fpp", "0.01").orc(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents; filters on ``doc_id`` reach the files' indexes and Bloom filters."""
    return spark.read.orc(path)


def document_positions(stored: DataFrame) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` of every stored document.

    ``start`` counts the ids of all documents before it, ``ids_crc32`` is the CRC-32 of its
    ids as little-endian unsigned 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            tokens = batch.column(3)
            ids = tokens.flatten().to_numpy().astype("<u4", copy=False)
            ends = np.cumsum([0, *tokens.value_lengths().to_pylist()])
            sums = [zlib.crc32(ids[a:b]) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(np.diff(ends), pa.int64()), pa.array(sums, pa.int64())],
                                             ["shard", "doc_id", "offset", "n_tokens", "ids_crc32"])

    key = stored.schema["doc_id"].dataType.simpleString()
    docs = stored.select("shard", "doc_id", "offset", "tokens").mapInArrow(
        run, f"shard int, doc_id {key}, offset long, n_tokens long, ids_crc32 long")
    # One row per shard: the ids before it.  This reads no token ids.
    totals = stored.groupBy("shard").agg(F.max("end").alias("ids"))
    before = totals.select("shard", (F.sum("ids").over(Window.orderBy("shard")) - F.col("ids")).alias("before"))
    return docs.join(before, "shard").select("doc_id", (F.col("before") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32")


def stored_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None, path: str | None = None) -> DataFrame:
    """Write the token files of ``documents`` and describe every document from what the files hold."""
    path = f"{path or new_work_dir(spark, 'tokens')}/orc"
    write_token_files(read_table(spark, tables_dir, "documents"), path, tokenizer_file("word_bpe_49k.json", tokenizer_dir))
    return document_positions(read_token_files(spark, path))
