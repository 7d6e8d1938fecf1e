"""Range lookups: labelling values by the closed interval that contains them.

Two forms are offered.  ``label_by_range`` inlines the (small, fixed) ranges
as one CASE expression: no join, no shuffle, fully inside whole-stage
codegen.  ``range_mapping`` performs the same lookup as an inner range join
against a small ranges DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nestflow.functions.postal import PROVINCE_RANGES, label_for_value, postal_value


def ranges_frame(spark: SparkSession, ranges=PROVINCE_RANGES) -> DataFrame:
    """The ranges as a ``(lo, hi, label)`` DataFrame."""
    return spark.createDataFrame(list(ranges), "lo int, hi int, label string")


def label_by_range(df: DataFrame, value: Column, output: str, ranges=PROVINCE_RANGES) -> DataFrame:
    """Append ``output``: label of the range containing ``value``, NULL when none does."""
    return df.withColumn(output, label_for_value(value, ranges))


def range_mapping(df: DataFrame, code_column: str, ranges_df: DataFrame, output: str = "label",
                  value_of=postal_value) -> DataFrame:
    """Inner range join of ``df`` to ``ranges_df`` on ``lo <= value(code) <= hi``.

    Rows whose code falls in no range are left out.  The ranges are
    broadcast: disjoint ranges of postal codes of up to five digits are few.
    """
    v = df.withColumn("_value", value_of(F.col(code_column))).filter(F.col("_value").isNotNull())
    r = ranges_df.select(F.col("lo").alias("_lo"), F.col("hi").alias("_hi"), F.col("label").alias(output))
    joined = v.join(F.broadcast(r), F.col("_value").between(F.col("_lo"), F.col("_hi")))
    return joined.drop("_value", "_lo", "_hi")
