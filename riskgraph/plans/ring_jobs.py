"""Jobs that look for close groups of borrowers and for bursts of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riskgraph.operators import circles, rings
from riskgraph.plans.graph_jobs import _EDGES_CTE, load_graph
from riskgraph.sources import tables


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of fraud borrowers linked among themselves, with the days of their links."""
    return rings.fraud_rings(spark, tables.read_borrowers(spark, data_dir), tables.read_contact_links(spark, data_dir))


FRAUD_RINGS_SQL = """WITH RECURSIVE
l AS (SELECT src, dst, edge_timestamp FROM contact_links
      WHERE src <> dst AND src IN (SELECT node_id FROM borrowers WHERE label = 1)
        AND dst IN (SELECT node_id FROM borrowers WHERE label = 1)),
nb AS (SELECT src AS v, dst AS u FROM l UNION SELECT dst, src FROM l),
reached(v, u) AS (SELECT v, v FROM nb UNION SELECT r.v, nb.u FROM reached r JOIN nb ON nb.v = r.u),
ring AS (SELECT v AS node_id, min(u) AS ring, count(*) AS members FROM reached GROUP BY v),
days AS (SELECT ring, min(edge_timestamp) AS first_day, max(edge_timestamp) AS last_day
         FROM l JOIN ring ON node_id = src GROUP BY ring)
SELECT node_id, ring, members, first_day, last_day FROM ring JOIN days USING (ring)"""


def naming_circles(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every borrower, the circle in which all name each other, directly or through others."""
    _, graph = load_graph(spark, data_dir)
    return circles.naming_circles(spark, graph)


def contact_triangles(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many pairs of each borrower's contacts are contacts of each other."""
    borrowers, graph = load_graph(spark, data_dir)
    return rings.contact_triangles(borrowers.select("node_id"), graph.pairs)


CONTACT_TRIANGLES_SQL = f"""WITH {_EDGES_CTE},
nb AS (SELECT src AS v, dst AS u FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
k AS (SELECT v, count(*) AS k FROM nb GROUP BY v),
t AS (SELECT a.v, count(*) AS t FROM nb a JOIN nb b ON b.v = a.u JOIN nb c ON c.v = a.v AND c.u = b.u
      WHERE a.u < b.u GROUP BY a.v)
SELECT node_id, coalesce(k, 0) AS neighbours, coalesce(t, 0) AS triangles,
       CASE WHEN k > 1 THEN coalesce(t, 0) / (k * (k - 1) / 2) END AS clustering
FROM borrowers LEFT JOIN k ON k.v = node_id LEFT JOIN t ON t.v = node_id"""


def link_burst_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per borrower, how many of its links were named within a day of another one."""
    return rings.link_bursts(tables.read_borrowers(spark, data_dir), tables.read_contact_links(spark, data_dir))


LINK_BURST_REPORT_SQL = """WITH
l AS (SELECT DISTINCT src, dst, edge_type, edge_timestamp AS day, loaded_at FROM contact_links
      WHERE edge_timestamp IS NOT NULL AND src IN (SELECT node_id FROM borrowers)
        AND dst IN (SELECT node_id FROM borrowers)),
d AS (SELECT src, day, count(*) AS n FROM l GROUP BY src, day),
near AS (SELECT a.src, a.day, any_value(a.n) AS n, sum(b.n) AS around, sum(b.n) FILTER (WHERE b.day >= a.day) AS two_days
         FROM d a JOIN d b ON b.src = a.src AND b.day BETWEEN a.day - 1 AND a.day + 1 GROUP BY a.src, a.day)
SELECT src AS node_id, sum(n)::BIGINT AS links, coalesce(sum(n) FILTER (WHERE around > 1), 0)::BIGINT AS burst_links,
       max(two_days)::BIGINT AS largest_burst
FROM near GROUP BY src"""
