"""From raw documents to token ids: the corpus pipeline.

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)`` and returns a
DataFrame; all but the last keep the columns of ``documents``.  ``run`` applies them to the
table, writing each result as Parquet in the shared checkpoint folder and reading it again,
so that a later stage never repeats an earlier one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestflow.llm import bpe, decontamination, line_dedup, near_duplicates, quality_rules
from nestflow.llm.words import tokenizer_file
from nestflow.runtime import cut_lineage
from nestflow.sources.tables import read_table


def keep_good_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove bad lines, and documents that fail the quality rules."""
    return quality_rules.clean_documents(docs)


def drop_repeated_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove later copies of passages that documents share."""
    return line_dedup.dedup_lines(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group with nearly equal fingerprints."""
    return near_duplicates.one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Remove documents that hold an item of ``benchmark``."""
    return decontamination.without_items(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token counts and digests of the encoded and decoded texts."""
    return bpe.token_digests(docs, tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("quality rules", keep_good_text),
    ("line dedup", drop_repeated_passages),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("BPE encoding and decoding", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the last one's result."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
