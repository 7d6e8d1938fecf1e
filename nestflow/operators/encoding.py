"""Frequency-ranked category vocabularies and ordinal indexing.

``fit_vocabulary`` ranks a column's non-NULL labels by frequency (descending),
ties by label in binary order, starting at index 0 — the ordering of a
frequency-ordered string indexer.  ``index_column`` appends the index; NULL
and unseen labels share one extra index, the vocabulary size.

The vocabulary is one row per distinct label, so it is computed with a
partial (map-side) aggregation and ranked by one global window over that
small result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def fit_vocabulary(df: DataFrame, column: str) -> DataFrame:
    """``(label, frequency, label_index)``, one row per distinct non-NULL label."""
    counts = (df.where(F.col(column).isNotNull())
              .groupBy(F.col(column).alias("label"))
              .agg(F.count(F.lit(1)).alias("frequency")))
    w = Window.orderBy(F.col("frequency").desc(), F.col("label").asc())
    return counts.withColumn("label_index", (F.row_number().over(w) - 1).cast("int"))


def index_column(df: DataFrame, column: str, vocabulary: DataFrame, output: str | None = None) -> DataFrame:
    """Append ``output`` (default ``<column>_index``): the label's index, else the vocabulary size.

    The size is a scalar subquery and the join strategy is left to Spark.  Pass a vocabulary
    that was read from storage: its size is known before planning, so a small one is broadcast
    and the rows are not shuffled on a handful of labels.
    """
    output = output or f"{column}_index"
    vocab = vocabulary.select(F.col("label").alias("_label"), F.col("label_index").alias("_idx"))
    size = vocabulary.select(F.count(F.lit(1)).cast("int")).scalar()
    joined = df.join(vocab, df[column] == F.col("_label"), "left")
    return (joined.withColumn(output, F.coalesce(F.col("_idx"), size).cast("int"))
            .drop("_label", "_idx"))
