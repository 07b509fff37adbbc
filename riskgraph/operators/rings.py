"""Close groups of borrowers: fraud rings, triangles of contacts and bursts of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgraph.operators.graph import component_edges, known_links


def fraud_rings(spark: SparkSession, borrowers: DataFrame, links: DataFrame) -> DataFrame:
    """``(node_id, ring, members, first_day, last_day)`` of fraud borrowers linked to each other.

    Only links between two different fraud borrowers count, so a contact that
    everybody shares joins nobody.
    """
    fraud = borrowers.where(F.col("label") == 1).select("node_id")
    between = links.where("src <> dst").groupBy("src", "dst").agg(
        F.min("edge_timestamp").alias("first"), F.max("edge_timestamp").alias("last"))
    between = known_links(fraud, between)
    stars = component_edges(spark, between)
    ring = stars.select(F.col("x").alias("node_id"), F.col("y").alias("ring")).unionByName(
        stars.select(F.col("y").alias("node_id"), F.col("y").alias("ring")).distinct())
    sizes = ring.groupBy("ring").agg(F.count(F.lit(1)).alias("members"))
    days = (between.join(ring, F.col("src") == F.col("node_id")).groupBy("ring")
            .agg(F.min("first").cast("int").alias("first_day"), F.max("last").cast("int").alias("last_day")))
    return ring.join(sizes.join(days, "ring"), "ring").select("node_id", "ring", "members", "first_day", "last_day")


def contact_triangles(nodes: DataFrame, pairs: DataFrame) -> DataFrame:
    """``(node_id, neighbours, triangles, clustering)`` of every node; direction is ignored.

    Links point from the end with fewer neighbours to the one with more.  A node then
    points to at most ``sqrt(2 * links)`` others, however many share it as a contact,
    so the lists that meet at a link stay short.
    """
    joined = (pairs.where("src <> dst")
              .select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct())
    degree = (joined.select(F.explode(F.array("a", "b")).alias("node_id"))
              .groupBy("node_id").agg(F.count(F.lit(1)).alias("neighbours")))
    of_a = degree.select(F.col("node_id").alias("a"), F.struct("neighbours", "node_id").alias("_a"))
    of_b = degree.select(F.col("node_id").alias("b"), F.struct("neighbours", "node_id").alias("_b"))
    pointed = joined.join(of_a, "a").join(of_b, "b").select(
        F.least("_a", "_b")["node_id"].alias("low"), F.greatest("_a", "_b")["node_id"].alias("high"))
    lists = pointed.groupBy("low").agg(F.collect_list("high").alias("to"))
    met = (pointed.join(lists, "low").withColumnRenamed("to", "_low_to")
           .join(lists.select(F.col("low").alias("high"), "to"), "high")
           .select("low", "high", F.array_intersect("_low_to", "to").alias("third")).where(F.size("third") > 0))
    corners = met.select(F.explode(F.concat(
        F.array(F.struct(F.col("low").alias("node_id"), F.size("third").alias("n")),
                F.struct(F.col("high").alias("node_id"), F.size("third").alias("n"))),
        F.transform("third", lambda v: F.struct(v.alias("node_id"), F.lit(1).alias("n"))))).alias("c"))
    triangles = corners.groupBy(F.col("c.node_id").alias("node_id")).agg(F.sum("c.n").alias("triangles"))
    k, found = F.coalesce("neighbours", F.lit(0)).cast("long"), F.coalesce("triangles", F.lit(0)).cast("long")
    return (nodes.join(degree, "node_id", "left").join(triangles, "node_id", "left")
            .select("node_id", k.alias("neighbours"), found.alias("triangles"),
                    F.when(k > 1, found / (k * (k - 1) / 2)).alias("clustering")))


def link_bursts(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """``(node_id, links, burst_links, largest_burst)`` per borrower that names contacts.

    A link is in a burst if its borrower named another one at most a day apart.  A
    record delivered again, equal in all columns, is the same link.
    """
    usable = known_links(nodes, links.where("edge_timestamp IS NOT NULL").distinct())
    # From here on there is one row per borrower and day.
    days = usable.groupBy(F.col("src").alias("node_id"), "edge_timestamp").agg(F.count(F.lit(1)).alias("n"))
    near = lambda first, last: F.coalesce(F.sum("n").over(
        Window.partitionBy("node_id").orderBy("edge_timestamp").rangeBetween(first, last)), F.lit(0))
    days = days.select("node_id", "n", near(-1, 1).alias("around"), near(0, 1).alias("two_days"))
    return days.groupBy("node_id").agg(
        F.sum("n").alias("links"), F.sum(F.when(F.col("around") > 1, F.col("n")).otherwise(0)).alias("burst_links"),
        F.max("two_days").alias("largest_burst"))
