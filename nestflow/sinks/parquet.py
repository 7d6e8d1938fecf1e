"""Publishing DataFrames as partitioned Parquet to one or more targets.

* ``write_partitioned`` replaces a whole dataset (static overwrite), creating
  the folder when absent; NULL and empty partition values land in Spark's
  default partition and read back as NULL.
* ``publish`` writes one result to several targets.  The result is
  computed once and later targets copy the first written one, so every
  target receives identical rows — even when the rows hold random values
  such as encryption tokens — and every target is attempted before failures
  are raised.
* Rows are counted per partition value *during* the write with
  ``DataFrame.observe`` when the possible values are known in advance.

Writes are rebalanced on the partition column (``REBALANCE`` hint): adaptive
execution then splits large partitions, where a plain
``repartition(column)`` would leave one task per partition value.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T



class PublishError(RuntimeError):
    """Raised after all targets were attempted and at least one failed."""

    def __init__(self, outcomes: dict[str, str]):
        self.outcomes = outcomes
        super().__init__("; ".join(f"{t}: {o}" for t, o in outcomes.items()))


def _check_target(uri: str) -> str:
    if uri is None or not str(uri).strip():
        raise ValueError("target path is empty")
    return uri


def _value_counts(df: DataFrame, column: str, values: Sequence[str | None]) -> tuple[DataFrame, Observation]:
    obs = Observation("rows_by_" + column)
    metrics = [F.count(F.lit(1)).alias("__total")]
    for i, v in enumerate(values):
        cond = F.col(column).isNull() if v is None else (F.col(column) == F.lit(v))
        metrics.append(F.count(F.when(cond, 1)).alias(f"__v{i}"))
    return df.observe(obs, *metrics), obs


@dataclass
class WriteReport:
    """Rows written in total and per partition value (when the values were given)."""

    total: int | None = None
    by_value: dict[str | None, int] = field(default_factory=dict)


def write_partitioned(df: DataFrame, uri: str, by: str, count_values: Sequence[str | None] | None = None,
                      rebalance: bool = True) -> WriteReport:
    """Replace the dataset at ``uri`` with ``df`` partitioned by column ``by``."""
    _check_target(uri)
    out = df.hint("rebalance", by) if rebalance else df
    obs = None
    if count_values is not None:
        out, obs = _value_counts(out, by, count_values)
    (out.write.mode("overwrite").option("partitionOverwriteMode", "static")
     .partitionBy(by).parquet(uri))
    report = WriteReport()
    if obs is not None:
        m = obs.get
        report.total = m["__total"]
        report.by_value = {v: m[f"__v{i}"] for i, v in enumerate(count_values) if m[f"__v{i}"] > 0}
    return report


def read_partitioned(spark: SparkSession, uri: str, schema: T.StructType, by: str) -> DataFrame:
    """Read a partitioned dataset back with its written schema (partition column last, not re-typed)."""
    ordered = T.StructType([f for f in schema.fields if f.name != by] + [schema[by]])
    return spark.read.schema(ordered).parquet(uri)


def publish(df: DataFrame, targets: dict[str, str], by: str,
            count_values: Sequence[str | None] | None = None) -> dict[str, WriteReport]:
    """Write ``df`` to every target (``tag -> uri``), partitioned by ``by``.

    The result is computed once: the first target that is written becomes
    the source of the following ones, which copy its files' rows, so every
    target holds the same rows (and the same random tokens).  Every target
    is attempted; if any failed, ``PublishError`` lists each outcome.
    """
    for uri in targets.values():
        _check_target(uri)
    spark = df.sparkSession
    source = df
    copied = False
    reports: dict[str, WriteReport] = {}
    outcomes: dict[str, str] = {}
    for tag, uri in targets.items():
        try:
            reports[tag] = write_partitioned(source, uri, by, count_values)
            outcomes[tag] = "written"
            if not copied:
                source = read_partitioned(spark, uri, df.schema, by).select(*df.columns)
                copied = True
        except Exception as exc:  # every target is attempted before failing
            outcomes[tag] = f"failed ({type(exc).__name__}: {str(exc).splitlines()[0][:200]})"
    if any(o != "written" for o in outcomes.values()):
        raise PublishError(outcomes)
    return reports


def overwrite_partitions(df: DataFrame, uri: str, by: Sequence[str]) -> None:
    """Replace only the partitions of ``uri`` that ``df`` has rows for (dynamic overwrite)."""
    _check_target(uri)
    (df.hint("rebalance", *by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*by).parquet(uri))


def partition_dir(uri: str, column: str, value) -> str:
    """Folder of one partition value (NULL maps to Spark's default partition name)."""
    text = "__HIVE_DEFAULT_PARTITION__" if value is None else str(value)
    return f"{uri.rstrip('/')}/{column}={text}"


def remove_partition(spark: SparkSession, uri: str, column: str, value) -> None:
    """Delete one partition folder of a dataset this job created (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(partition_dir(uri, column, value))
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)
