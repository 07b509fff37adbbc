"""Shared-storage helpers: checkpoint folders, scratch tables and output roots.

Iterative graph algorithms cut their lineage by writing each round to a
Parquet table in the cluster's checkpoint folder (``spark.checkpoint.dir``).
That setting is read from the session; only when the session has none is a
folder under the SQL warehouse chosen, which is shared storage on a cluster.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """Folder for lineage cuts: the session's checkpoint dir, set once if missing."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_root(spark) + "/_riskgraph_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def warehouse_root(spark: SparkSession) -> str:
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def _input_stamp(spark: SparkSession, path: str) -> str:
    """Names, sizes and times of the files at or directly in ``path``.  Folders count by
    name only, so a table stored as a folder may get new files."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return ""
    return repr(sorted((s.getPath().getName(), 0, 0) if s.isDirectory()
                       else (s.getPath().getName(), s.getLen(), s.getModificationTime())
                       for s in fs.listStatus(jpath)))


def output_root(spark: SparkSession, data_dir: str, kind: str) -> str:
    """Stable folder for what a job keeps about one input folder.

    Running a job again on the same inputs finds the same folder; once an input file
    is replaced, what was kept about the old one no longer answers.
    """
    tag = hashlib.sha1((data_dir.rstrip("/") + _input_stamp(spark, data_dir)).encode()).hexdigest()[:12]
    return f"{warehouse_root(spark)}/riskgraph_{kind}/{tag}"


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new folder under the checkpoint root for one run; it goes when the application ends."""
    path = f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex}"
    keep_until_end(spark, path)
    return path


def keep_until_end(spark: SparkSession, path: str) -> None:
    """Make a folder that this run owns, to be deleted when the application ends."""
    fs, jpath = _fs_path(spark, path)
    fs.mkdirs(jpath)
    fs.deleteOnExit(jpath)


def delete_at_end(spark: SparkSession, path: str) -> None:
    """Delete a folder that this run made (never a caller's path) when the application ends."""
    fs, jpath = _fs_path(spark, path)
    fs.deleteOnExit(jpath)


def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, jpath


def qualified_path(spark: SparkSession, path: str) -> str:
    """The path with its file system; one without a scheme is on Spark's default file system."""
    fs, jpath = _fs_path(spark, path)
    return fs.makeQualified(jpath).toString()


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, jpath = _fs_path(spark, path)
    return bool(fs.exists(jpath))


def remove_own_dir(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created itself (never a caller's path)."""
    fs, jpath = _fs_path(spark, path)
    if fs.exists(jpath):
        fs.delete(jpath, True)


class Materializer:
    """Writes intermediate DataFrames to Parquet under one scratch folder.

    Reading a written table back gives a plan with no lineage: an executor
    lost later recomputes from these files, not from the whole loop.  Tables
    of earlier rounds are removed once the next round is on disk.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = scratch_dir(spark, name)
        self._step = 0

    def write(self, df: DataFrame, label: str = "step") -> tuple[DataFrame, str]:
        self._step += 1
        path = f"{self.root}/{self._step:04d}-{label}"
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path), path

    def release(self, path: str | None) -> None:
        if path:
            remove_own_dir(self.spark, path)

    def close(self) -> None:
        remove_own_dir(self.spark, self.root)


def list_children(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty if it does not exist)."""
    fs, jpath = _fs_path(spark, path)
    if not fs.exists(jpath):
        return []
    return [str(s.getPath().getName()) for s in fs.listStatus(jpath)]
