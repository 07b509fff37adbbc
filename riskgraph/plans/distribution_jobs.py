"""Distribution summaries behind the graph profile: log-scale histograms of
PageRank and degrees, the PageRank density curve and exact degree counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.functions.histogram import log_density, log_histogram
from riskgraph.operators import graph as G
from riskgraph.plans.graph_jobs import _EDGES_CTE, _PAGERANK_CTE, load_graph

MEASURES = (("in", "in_degree"), ("out", "out_degree"), ("total", "degree"))


def degree_long(degrees: DataFrame) -> DataFrame:
    """``(node_id, measure, value)`` with measure 'in', 'out' or 'total'."""
    return degrees.select("node_id", F.explode(F.array(*[
        F.struct(F.lit(name).alias("measure"), F.col(col).alias("value"))
        for name, col in MEASURES])).alias("m")).select("node_id", "m.measure", "m.value")


def pagerank_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of all borrowers in 50 bins equally wide on a log10 scale."""
    _, graph = load_graph(spark, data_dir)
    ranks = G.pagerank(spark, graph.persist())
    return log_histogram(ranks, "pagerank").select("bin", "lower", "upper", "count")


def degree_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """In-, out- and total-degree histograms, 50 log bins each over its own range."""
    _, graph = load_graph(spark, data_dir)
    long = degree_long(G.zero_filled_degrees(graph))
    return log_histogram(long, "value", group="measure").select(
        "measure", "bin", "lower", "upper", "count")


def pagerank_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaussian density of log10 PageRank on 200 points, scaled to the 50-bin histogram."""
    _, graph = load_graph(spark, data_dir)
    ranks = G.pagerank(spark, graph.persist())
    return log_density(ranks, "pagerank")


def degree_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers at each in-, out- and total degree value, zeros included."""
    _, graph = load_graph(spark, data_dir)
    long = degree_long(G.zero_filled_degrees(graph))
    return (long.groupBy("measure", F.col("value").alias("degree"))
            .agg(F.count(F.lit(1)).alias("borrowers")))


_DEGREES_CTE = f"""{_EDGES_CTE},
i AS (SELECT dst AS node_id, count(*) AS n FROM e GROUP BY dst),
o AS (SELECT src AS node_id, count(*) AS n FROM e GROUP BY src),
d AS (SELECT b.node_id, coalesce(i.n, 0) AS in_degree, coalesce(o.n, 0) AS out_degree,
             coalesce(i.n, 0) + coalesce(o.n, 0) AS degree
      FROM borrowers b LEFT JOIN i ON i.node_id = b.node_id LEFT JOIN o ON o.node_id = b.node_id),
long AS (SELECT 'in' AS measure, in_degree AS value FROM d
         UNION ALL SELECT 'out', out_degree FROM d
         UNION ALL SELECT 'total', degree FROM d)"""

DEGREE_DISTRIBUTION_SQL = f"""WITH {_DEGREES_CTE}
SELECT measure, value AS degree, count(*) AS borrowers FROM long GROUP BY measure, value"""


def _histogram_sql(values_cte: str, group: str | None) -> str:
    """Log-bin histogram over ``vals(g, v)``; bins follow the edge rule of log_histogram.

    With ``group`` the measure ``g`` is returned under that name, else dropped.
    """
    grid_group = f"grid.g AS {group}, " if group else ""
    st_group = "g, " if group else ""
    return f"""{values_cte},
st AS (SELECT g, min(log10(v)) FILTER (WHERE v > 0) AS lo, max(log10(v)) FILTER (WHERE v > 0) AS hi,
              count(*) FILTER (WHERE NOT coalesce(v > 0, false)) AS excluded
       FROM vals GROUP BY g),
st2 AS (SELECT *, (hi - lo) / 50 AS w FROM st),
x AS (SELECT vals.g, log10(v) AS x, st2.lo, st2.w,
             floor((log10(v) - st2.lo) / st2.w) AS raw
      FROM vals JOIN st2 ON st2.g = vals.g WHERE v > 0),
xb AS (SELECT g, CASE WHEN w = 0 THEN 0 ELSE
             least(greatest(CASE WHEN x < lo + raw * w THEN raw - 1
                                 WHEN x >= lo + (raw + 1) * w THEN raw + 1 ELSE raw END, 0), 49)
             END::INT AS bin
       FROM x),
c AS (SELECT g, bin, count(*) AS n FROM xb GROUP BY g, bin),
grid AS (SELECT st2.g, st2.lo, st2.w, r.range::INT AS bin FROM st2, range(50) r)
SELECT {grid_group}grid.bin, pow(10.0, grid.lo + grid.bin * grid.w) AS lower,
       pow(10.0, grid.lo + (grid.bin + 1) * grid.w) AS upper, coalesce(c.n, 0) AS count
FROM grid LEFT JOIN c ON c.g = grid.g AND c.bin = grid.bin
UNION ALL
SELECT {st_group}-1, NULL, NULL, excluded FROM st2"""


DEGREE_HISTOGRAMS_SQL = ("WITH " + _histogram_sql(
    f"{_DEGREES_CTE}, vals AS (SELECT measure AS g, value::DOUBLE AS v FROM long)", "measure"))

PAGERANK_HISTOGRAM_SQL = ("WITH RECURSIVE " + _histogram_sql(
    f"{_PAGERANK_CTE}, vals AS (SELECT 0 AS g, pagerank AS v FROM pr)", None))

PAGERANK_DENSITY_SQL = f"""WITH RECURSIVE {_PAGERANK_CTE},
x AS (SELECT log10(pagerank) AS x FROM pr WHERE pagerank > 0),
st AS (SELECT count(*) AS n, min(x) AS lo, max(x) AS hi, stddev_samp(x) AS sd FROM x),
h AS (SELECT n, lo, hi, sd, sd * pow(n::DOUBLE, -0.2) AS bw, (hi - lo) / 199 AS step FROM st
      WHERE sd > 0 AND n >= 2),
g AS (SELECT r.range::INT AS point, h.lo + r.range * h.step AS gx FROM h, range(200) r)
SELECT g.point, g.gx AS x,
       (h.hi - h.lo) / 50 * sum(exp(-0.5 * pow((g.gx - x.x) / h.bw, 2))) / (h.bw * sqrt(2 * pi()))
         AS density
FROM g, h, x GROUP BY g.point, g.gx, h.hi, h.lo, h.bw"""
