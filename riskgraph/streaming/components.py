"""Connected components maintained as links arrive.

The state is the component of every linked borrower, kept as a versioned
Parquet table.  A micro-batch maps the ends of its new links to their current
components, finds the components those links join (a small graph over
component ids, solved with the same star algorithm as the batch job) and
relabels the borrowers of merged components.  Version n is computed only
from version n-1 and batch n, so replaying a batch rewrites the same version.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.operators import graph as G
from riskgraph.session import list_children, path_exists, remove_own_dir
from riskgraph.sources import tables
from riskgraph.streaming.common import job_root, run_available, table_stream

ASSIGNMENT = "node_id bigint, component bigint"


def _version_path(root: str, batch_id: int) -> str:
    return f"{root}/assignment/v={batch_id:010d}"


def _latest_version(spark: SparkSession, root: str, before: int) -> DataFrame:
    """The assignment written by the newest batch earlier than ``before``, or an empty one."""
    done = sorted(int(name[2:]) for name in list_children(spark, f"{root}/assignment")
                  if name.startswith("v=") and int(name[2:]) < before
                  and path_exists(spark, _version_path(root, int(name[2:])) + "/_SUCCESS"))
    if not done:
        return spark.createDataFrame([], ASSIGNMENT)
    return spark.read.schema(ASSIGNMENT).parquet(_version_path(root, done[-1]))


def start(links: DataFrame, borrowers: DataFrame, root: str, available_now: bool = True):
    ids = borrowers.select("node_id")
    written: list[int] = []

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        known = batch.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        known = known.join(ids.select(F.col("node_id").alias("src")), "src", "left_semi")
        known = known.join(ids.select(F.col("node_id").alias("dst")), "dst", "left_semi")
        previous = _latest_version(spark, root, batch_id)
        merged = G.merge_into_components(spark, previous, known.select("src", "dst"))
        merged.write.mode("overwrite").parquet(_version_path(root, batch_id))
        # Keep the previous version for a replay; drop older ones this run wrote.
        for old in [b for b in written if b < batch_id - 1]:
            remove_own_dir(spark, _version_path(root, old))
            written.remove(old)
        written.append(batch_id)

    writer = links.writeStream.foreachBatch(per_batch).option("checkpointLocation", f"{root}/checkpoint")
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def current_components(spark: SparkSession, borrowers: DataFrame, root: str) -> DataFrame:
    """Every borrower with its component; borrowers not yet linked are their own."""
    latest = _latest_version(spark, root, 1 << 62)
    return (borrowers.select("node_id").join(latest, "node_id", "left")
            .select("node_id", F.coalesce("component", "node_id").alias("component")))


def streaming_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Components of the contact graph after all arriving links are merged in."""
    root = job_root(spark, data_dir, "components")
    borrowers = tables.read_borrowers(spark, data_dir)
    run_available(start(table_stream(spark, data_dir), borrowers, root))
    return current_components(spark, borrowers, root)
