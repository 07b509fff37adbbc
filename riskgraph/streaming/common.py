"""Stream sources, idempotent per-batch sinks and triggers shared by the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.session import output_root, path_exists
from riskgraph.sources.tables import CONTACT_LINKS_SCHEMA, table_path


def link_stream(spark: SparkSession, source: str, files_per_trigger: int | None = None,
                file_name: str | None = None) -> DataFrame:
    """Contact-link records arriving as Parquet files under ``source``.

    ``file_name`` restricts the stream to files of that name inside the
    folder (a table stored as a single file next to other tables).
    """
    reader = spark.readStream.schema(CONTACT_LINKS_SCHEMA)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    if file_name:
        reader = reader.option("pathGlobFilter", file_name)
    return reader.parquet(source)


def table_stream(spark: SparkSession, data_dir: str, files_per_trigger: int | None = None) -> DataFrame:
    """The ``contact_links`` table of a data folder read as a stream (file or folder)."""
    path = table_path(data_dir, "contact_links")
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(jpath).isDirectory():
        return link_stream(spark, path, files_per_trigger)
    return link_stream(spark, data_dir, files_per_trigger, file_name=jpath.getName())


def write_batch(df: DataFrame, folder: str, batch_id: int) -> None:
    """Replace the output of one micro-batch; a replayed batch overwrites itself."""
    df.write.mode("overwrite").parquet(f"{folder}/batch_id={batch_id}")


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """All batch outputs under ``folder`` (with ``batch_id``), or none yet."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], f"{schema}, batch_id long")
    return spark.read.schema(f"{schema}, batch_id long").parquet(folder)


def latest_per_key(batches: DataFrame, key: str, values: list[str]) -> DataFrame:
    """The value columns of each key from its latest batch."""
    return batches.groupBy(key).agg(*[
        F.max_by(F.col(v), F.col("batch_id")).alias(v) for v in values])


def job_root(spark: SparkSession, data_dir: str, name: str) -> str:
    return output_root(spark, data_dir, "streaming") + f"/{name}"


def run_available(query) -> None:
    """Block until a query started with an available-now trigger has drained its input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
