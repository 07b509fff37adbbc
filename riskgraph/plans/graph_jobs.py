"""Graph jobs: topology, degrees, components and PageRank of the contact graph."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskgraph.operators import graph as G
from riskgraph.sources import tables


def load_graph(spark: SparkSession, data_dir: str) -> tuple[DataFrame, G.Graph]:
    borrowers = tables.read_borrowers(spark, data_dir)
    links = tables.read_contact_links(spark, data_dir)
    return borrowers, G.Graph.from_tables(borrowers, links)


def graph_topology(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contact links reduced to (src, dst) where both ends are known borrowers."""
    borrowers = tables.read_borrowers(spark, data_dir)
    links = tables.read_contact_links(spark, data_dir)
    return G.topology(borrowers.select("node_id"), links)


def distinct_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The node spine: every distinct borrower id."""
    return tables.read_borrowers(spark, data_dir).select("node_id").distinct()


def in_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links naming each borrower as a contact (borrowers with none omitted)."""
    _, graph = load_graph(spark, data_dir)
    return G.in_degrees(graph.pairs)


def out_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links each borrower recorded as namer (borrowers with none omitted)."""
    _, graph = load_graph(spark, data_dir)
    return G.out_degrees(graph.pairs)


def total_degree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edge ends touching each borrower; a self-link counts twice."""
    _, graph = load_graph(spark, data_dir)
    return G.total_degrees(graph.pairs)


def zero_filled_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-, out- and total degree of every borrower, zeros included."""
    _, graph = load_graph(spark, data_dir)
    return G.zero_filled_degrees(graph)


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weakly connected component of every borrower, named by its smallest id."""
    _, graph = load_graph(spark, data_dir)
    return G.connected_components(spark, graph.persist())


def component_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers per component, isolated borrowers as components of one."""
    return G.component_sizes(connected_components(spark, data_dir))


def top_components(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """The k largest components, largest first (ties broken by component id)."""
    sizes = component_sizes(spark, data_dir)
    top = sizes.orderBy(F.desc("size"), F.asc("component")).limit(k)
    # At most k rows reach this window: it ranks the top-k result only.
    w = Window.orderBy(F.desc("size"), F.asc("component"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "component", "size")


def component_size_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many components have each size, and how many borrowers they hold."""
    sizes = component_sizes(spark, data_dir)
    return (sizes.groupBy("size").agg(F.count(F.lit(1)).alias("components"))
            .select("size", "components", (F.col("size") * F.col("components")).alias("borrowers")))


def pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten-round PageRank of every borrower, summing to the borrower count."""
    _, graph = load_graph(spark, data_dir)
    return G.pagerank(spark, graph.persist())


def graph_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Component, PageRank and zero-filled degrees of every borrower."""
    _, graph = load_graph(spark, data_dir)
    return G.graph_features(spark, graph.persist())


# Usable edges: links whose two ends are known borrowers.
_EDGES_CTE = """e AS (SELECT l.src, l.dst FROM contact_links l
       JOIN borrowers a ON a.node_id = l.src JOIN borrowers b ON b.node_id = l.dst)"""

GRAPH_TOPOLOGY_SQL = f"WITH {_EDGES_CTE} SELECT src, dst FROM e"

DISTINCT_NODES_SQL = "SELECT DISTINCT node_id FROM borrowers"

IN_DEGREE_SQL = f"WITH {_EDGES_CTE} SELECT dst AS node_id, count(*) AS in_degree FROM e GROUP BY dst"

OUT_DEGREE_SQL = f"WITH {_EDGES_CTE} SELECT src AS node_id, count(*) AS out_degree FROM e GROUP BY src"

TOTAL_DEGREE_SQL = f"""WITH {_EDGES_CTE}
SELECT node_id, count(*) AS degree
FROM (SELECT src AS node_id FROM e UNION ALL SELECT dst FROM e) GROUP BY node_id"""

ZERO_FILLED_DEGREES_SQL = f"""WITH {_EDGES_CTE},
i AS (SELECT dst AS node_id, count(*) AS n FROM e GROUP BY dst),
o AS (SELECT src AS node_id, count(*) AS n FROM e GROUP BY src)
SELECT b.node_id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree,
       coalesce(i.n, 0) + coalesce(o.n, 0) AS degree
FROM borrowers b LEFT JOIN i ON i.node_id = b.node_id LEFT JOIN o ON o.node_id = b.node_id"""

# Minimum-label propagation with a keyed recursive CTE: each round keeps one
# label per node and only lowers it.
_LABELS = """u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
lab(node_id, c) USING KEY (node_id) AS (
  SELECT node_id, node_id FROM borrowers
  UNION
  (SELECT u.b, min(lab.c) FROM lab JOIN u ON u.a = lab.node_id
   GROUP BY u.b
   HAVING min(lab.c) < (SELECT min(r.c) FROM recurring.lab r WHERE r.node_id = u.b)))"""

_COMPONENTS_CTE = f"{_EDGES_CTE},\n{_LABELS}"

CONNECTED_COMPONENTS_SQL = (f"WITH RECURSIVE {_COMPONENTS_CTE} "
                            "SELECT node_id, c AS component FROM lab")

COMPONENT_SIZES_SQL = (f"WITH RECURSIVE {_COMPONENTS_CTE} "
                       "SELECT c AS component, count(*) AS size FROM lab GROUP BY c")

TOP_COMPONENTS_SQL = f"""WITH RECURSIVE {_COMPONENTS_CTE},
s AS (SELECT c AS component, count(*) AS size FROM lab GROUP BY c)
SELECT (row_number() OVER (ORDER BY size DESC, component))::INT AS rank, component, size
FROM s ORDER BY size DESC, component LIMIT 20"""

COMPONENT_SIZE_DISTRIBUTION_SQL = f"""WITH RECURSIVE {_COMPONENTS_CTE},
s AS (SELECT c AS component, count(*) AS size FROM lab GROUP BY c)
SELECT size, count(*) AS components, size * count(*) AS borrowers FROM s GROUP BY size"""

# Ten rounds of the PageRank recurrence, then the rescale to the node count.
_RANKS = """w AS (SELECT src, dst, 1.0::DOUBLE / count(*) OVER (PARTITION BY src) AS w FROM e),
p(i, node_id, r) AS (
  SELECT 0, node_id, 1.0::DOUBLE FROM borrowers
  UNION ALL
  SELECT i + 1, node_id, 0.15 + 0.85 * sum(m)
  FROM (SELECT i, node_id, 0.0::DOUBLE AS m FROM p
        UNION ALL
        SELECT i, w.dst, r * w.w FROM p JOIN w ON w.src = p.node_id)
  WHERE i < 10 GROUP BY i, node_id),
pr AS (SELECT node_id, r * count(*) OVER () / sum(r) OVER () AS pagerank FROM p WHERE i = 10)"""

_PAGERANK_CTE = f"{_EDGES_CTE},\n{_RANKS}"

_DEGREES = """i AS (SELECT dst AS node_id, count(*) AS n FROM e GROUP BY dst),
o AS (SELECT src AS node_id, count(*) AS n FROM e GROUP BY src)"""

# Every borrower with component, PageRank and zero-filled degrees.
_FEATURES_CTE = f"""{_EDGES_CTE},
{_LABELS},
{_RANKS},
{_DEGREES},
gf AS (SELECT b.node_id, lab.c AS component, pr.pagerank,
              coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree,
              coalesce(i.n, 0) + coalesce(o.n, 0) AS degree
       FROM borrowers b JOIN lab ON lab.node_id = b.node_id JOIN pr ON pr.node_id = b.node_id
       LEFT JOIN i ON i.node_id = b.node_id LEFT JOIN o ON o.node_id = b.node_id)"""

GRAPH_FEATURES_SQL = f"WITH RECURSIVE {_FEATURES_CTE} SELECT * FROM gf"

MERGED_FEATURES_SQL = f"""WITH RECURSIVE {_FEATURES_CTE}
SELECT b.node_id, b.features, b.label, gf.component, gf.pagerank, gf.in_degree, gf.out_degree,
       gf.degree
FROM borrowers b JOIN gf ON gf.node_id = b.node_id WHERE b.label IN (0, 1)"""

ASSEMBLED_FEATURES_SQL = f"""WITH RECURSIVE {_FEATURES_CTE}
SELECT b.node_id, b.label,
       list_concat(list_transform(b.features, lambda v: v::DOUBLE),
                   [gf.component::DOUBLE, gf.pagerank, gf.in_degree::DOUBLE,
                    gf.out_degree::DOUBLE, gf.degree::DOUBLE]) AS inputs
FROM borrowers b JOIN gf ON gf.node_id = b.node_id
WHERE b.label IN (0, 1) AND len(b.features) = 17
  AND NOT list_bool_or(list_transform(b.features, lambda v: v IS NULL OR isnan(v)))"""

TOP_PAGERANK_NODES_SQL = f"""WITH RECURSIVE {_FEATURES_CTE}
SELECT (row_number() OVER (ORDER BY gf.pagerank DESC, gf.node_id))::INT AS rank, gf.node_id,
       gf.pagerank, b.label, gf.in_degree, gf.out_degree
FROM gf JOIN borrowers b ON b.node_id = gf.node_id
ORDER BY gf.pagerank DESC, gf.node_id LIMIT 20"""

PAGERANK_SQL = f"WITH RECURSIVE {_PAGERANK_CTE} SELECT node_id, pagerank FROM pr"
