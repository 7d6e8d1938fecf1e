"""Session-level helpers: the shared work folder and lineage cuts.

Jobs that publish tables or cut long lineages need a folder that every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir`` (a shared file system or object store).  We only ever
read that setting; when it is unset and Spark runs in local mode (tests, a
laptop) a private folder is made and registered instead.
"""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder of the session.

    Reads ``spark.checkpoint.dir`` (or the folder already registered with the
    SparkContext).  If neither is set and the master is local, a new private
    folder is created and registered; on a cluster an unset folder is an error,
    since a machine-local folder would not be visible to the executors.
    """
    sc = spark.sparkContext
    registered = sc.getCheckpointDir() if hasattr(sc, "getCheckpointDir") else None
    if registered:
        # The context appends a per-application sub-folder; use its parent.
        return registered.rstrip("/").rsplit("/", 1)[0]
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        master = sc.master or ""
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; nestflow needs a folder shared by all "
                "executors to publish tables and cut lineage"
            )
        configured = tempfile.mkdtemp(prefix="nestflow-")
    sc.setCheckpointDir(configured)
    return configured


def local_path(uri: str) -> str | None:
    """The file-system path of a local ``uri`` (plain path or ``file:`` URI), else ``None``."""
    if uri.startswith("file://"):
        return uri[len("file://"):]
    if uri.startswith("file:"):
        return uri[len("file:"):]
    if "://" in uri:
        return None
    return uri


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """Create a fresh, uniquely named folder under the checkpoint root and return it.

    Local folders are returned as plain paths; folders on a shared file
    system or object store as URIs (created by the first writer).
    """
    root = checkpoint_root(spark).rstrip("/")
    name = f"{purpose}-{uuid.uuid4().hex[:12]}"
    local = local_path(root)
    if local is not None:
        path = os.path.join(local, name)
        os.makedirs(path, exist_ok=True)
        return path
    return f"{root}/{name}"


#: Spark deletes a query's shuffle files when it ends, and not only when the driver collects garbage.
_DELETE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def _write_copy(df: DataFrame, path: str) -> DataFrame:
    spark = df.sparkSession
    previous = spark.conf.get(_DELETE_SHUFFLES, "false")
    spark.conf.set(_DELETE_SHUFFLES, "true")
    try:
        df.write.mode("overwrite").option("compression", "zstd").parquet(path)
    finally:
        spark.conf.set(_DELETE_SHUFFLES, previous)
    return spark.read.parquet(path)


def cut_lineage(df: DataFrame, purpose: str = "stage") -> DataFrame:
    """Write ``df`` as Parquet into a new folder under the shared checkpoint folder and
    return it read back.

    The result is computed once, survives executor loss (unlike local
    checkpoints) and gives iterative jobs a short plan to build on.
    """
    return _write_copy(df, new_work_dir(df.sparkSession, purpose))


@contextmanager
def temporary_copy(df: DataFrame, purpose: str = "stage") -> Iterator[DataFrame]:
    """As ``cut_lineage``, for a result that only the ``with`` block needs: its folder is deleted at the end."""
    spark, path = df.sparkSession, new_work_dir(df.sparkSession, purpose)
    try:
        yield _write_copy(df, path)
    finally:
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def path_exists(spark: SparkSession, uri: str) -> bool:
    """Whether a file or folder exists, on any Hadoop file system."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(uri)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(path)
