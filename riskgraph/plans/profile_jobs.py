"""Profiles of the raw tables: label codings, link volumes, lateness, repeats,
feature completeness, mask balance and the headline row counts.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
``borrowers``, ``contact_links`` and ``split_masks``; the tests run it on
DuckDB and compare.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.functions import features as feat
from riskgraph.operators import graph as G
from riskgraph.operators import profiles, sampling
from riskgraph.sources import tables


def label_coding_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers per raw label code, mapped to fraud / normal / background / missing / unknown."""
    return profiles.label_coding_profile(tables.read_borrowers(spark, data_dir))


LABEL_CODING_PROFILE_SQL = """
SELECT label,
       CASE WHEN label IS NULL THEN 'missing' WHEN label = 1 THEN 'fraud'
            WHEN label = 0 THEN 'normal' WHEN label IN (-1, 2, 3) THEN 'background'
            ELSE 'unknown' END AS class,
       count(*) AS borrowers
FROM borrowers GROUP BY label
"""


def edge_day_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links per obfuscated day: rows, distinct namers, rows named by fraud borrowers."""
    return profiles.edge_day_profile(tables.read_contact_links(spark, data_dir),
                                     tables.read_borrowers(spark, data_dir))


EDGE_DAY_PROFILE_SQL = """
SELECT l.edge_timestamp, count(*) AS link_rows, count(DISTINCT l.src) AS distinct_src,
       count(*) FILTER (WHERE b.label = 1) AS fraud_src_rows
FROM contact_links l LEFT JOIN borrowers b ON b.node_id = l.src
GROUP BY l.edge_timestamp
"""


def edge_type_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Links per relation code: rows, distinct pairs, self-links, links touching fraud."""
    return profiles.edge_type_profile(tables.read_contact_links(spark, data_dir),
                                      tables.read_borrowers(spark, data_dir))


EDGE_TYPE_PROFILE_SQL = """
SELECT l.edge_type, count(*) AS link_rows,
       count(DISTINCT CASE WHEN l.src IS NOT NULL AND l.dst IS NOT NULL
                           THEN l.src::VARCHAR || ':' || l.dst::VARCHAR END) AS distinct_pairs,
       count(*) FILTER (WHERE l.src = l.dst) AS self_links,
       count(*) FILTER (WHERE bs.label = 1 OR bd.label = 1) AS fraud_links
FROM contact_links l
LEFT JOIN borrowers bs ON bs.node_id = l.src
LEFT JOIN borrowers bd ON bd.node_id = l.dst
GROUP BY l.edge_type
"""


def late_link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per day: rows, rows arriving over a day after the day began, largest delay in hours."""
    return profiles.late_link_report(tables.read_contact_links(spark, data_dir))


LATE_LINK_REPORT_SQL = """
SELECT edge_timestamp, count(*) AS link_rows,
       count(*) FILTER (WHERE delay_us > 86400000000) AS late_rows,
       max(delay_us) / 3600000000.0 AS max_delay_hours
FROM (SELECT edge_timestamp,
             epoch_us(loaded_at) - (1735689600 + (edge_timestamp::BIGINT - 1) * 86400) * 1000000
               AS delay_us
      FROM contact_links WHERE edge_timestamp IS NOT NULL)
GROUP BY edge_timestamp
"""


def duplicate_link_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link records delivered more than once, with their number of copies."""
    return profiles.duplicate_link_report(tables.read_contact_links(spark, data_dir))


DUPLICATE_LINK_REPORT_SQL = """
SELECT src, dst, edge_type, edge_timestamp, timezone('UTC', loaded_at) AS loaded_at,
       count(*) AS copies
FROM contact_links GROUP BY ALL HAVING count(*) > 1
"""


def feature_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feature-array widths over all borrowers: NULL, full and ragged rows."""
    return feat.width_report(tables.read_borrowers(spark, data_dir))


FEATURE_WIDTH_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE features IS NULL) AS null_arrays,
       min(len(features))::INT AS min_width, max(len(features))::INT AS max_width,
       count(*) FILTER (WHERE len(features) = 17) AS full_rows,
       count(*) FILTER (WHERE features IS NOT NULL AND len(features) <> 17) AS ragged_rows
FROM borrowers
"""


def feature_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per class and feature position: missing codes, NaN and NULL counts, mean of the rest."""
    borrowers = tables.read_borrowers(spark, data_dir)
    prof = feat.missing_profile(sampling.labelled(borrowers))
    # Every (label, position) cell appears, even with no arrays reaching it.
    cells = spark.range(2 * feat.FEATURE_WIDTH).select(
        (F.col("id") / feat.FEATURE_WIDTH).cast("int").alias("label"),
        (F.col("id") % feat.FEATURE_WIDTH).cast("int").alias("position"))
    out = cells.join(prof, ["label", "position"], "left")
    zero = F.lit(0).cast("long")
    return out.select("label", "position",
                      *[F.coalesce(c, zero).alias(c) for c in
                        ("present", "missing_code", "nan_values", "null_values")],
                      "mean_value")


FEATURE_MISSING_PROFILE_SQL = """
WITH cells AS (
  SELECT b.label, r.pos - 1 AS position, b.features[r.pos] AS v
  FROM borrowers b, range(1, len(b.features) + 1) r(pos)
  WHERE b.label IN (0, 1) AND b.features IS NOT NULL AND r.pos <= 17),
grid AS (SELECT l.label, p.position FROM (VALUES (0), (1)) l(label),
         (SELECT range AS position FROM range(17)) p)
SELECT g.label::INT AS label, g.position::INT AS position,
       count(c.position) AS present,
       count(c.position) FILTER (WHERE c.v = -1) AS missing_code,
       count(c.position) FILTER (WHERE isnan(c.v)) AS nan_values,
       count(c.position) FILTER (WHERE c.v IS NULL) AS null_values,
       avg(c.v::DOUBLE) FILTER (WHERE c.v IS NOT NULL AND NOT isnan(c.v) AND c.v <> -1) AS mean_value
FROM grid g LEFT JOIN cells c ON c.label = g.label AND c.position = g.position
GROUP BY g.label, g.position
"""


def labelled_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers labelled normal (0) or fraud (1), rows unchanged."""
    return sampling.labelled(tables.read_borrowers(spark, data_dir))


LABELLED_NODES_SQL = "SELECT node_id, features, label FROM borrowers WHERE label IN (0, 1)"


def expanded_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labelled borrowers with the feature array spread over feat_0 .. feat_16."""
    return feat.expand(sampling.labelled(tables.read_borrowers(spark, data_dir)))


EXPANDED_FEATURES_SQL = (
    "SELECT node_id, label, "
    + ", ".join(f"features[{i + 1}] AS feat_{i}" for i in range(feat.FEATURE_WIDTH))
    + " FROM borrowers WHERE label IN (0, 1)")


def split_class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per mask: distinct listed borrowers by class, unknown ids, fraud share."""
    return profiles.split_class_balance(tables.read_split_masks(spark, data_dir),
                                        tables.read_borrowers(spark, data_dir))


SPLIT_CLASS_BALANCE_SQL = """
WITH e AS (SELECT DISTINCT node_id, mask FROM split_masks)
SELECT e.mask,
       count(*) FILTER (WHERE b.label = 0) AS normal,
       count(*) FILTER (WHERE b.label = 1) AS fraud,
       count(*) FILTER (WHERE b.node_id IS NOT NULL AND (b.label IS NULL OR b.label NOT IN (0, 1)))
         AS other,
       count(*) FILTER (WHERE b.node_id IS NULL) AS unknown,
       CASE WHEN count(*) FILTER (WHERE b.label IN (0, 1)) = 0 THEN NULL
            ELSE (count(*) FILTER (WHERE b.label = 1))::DOUBLE
                 / count(*) FILTER (WHERE b.label IN (0, 1)) END AS fraud_share
FROM e LEFT JOIN borrowers b ON b.node_id = e.node_id
GROUP BY e.mask
"""


def graph_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row: node, link, usable-edge, class and mask counts."""
    raw = tables.read_all(spark, data_dir)
    nodes = raw.borrowers.select("node_id")
    usable = G.topology(nodes, raw.contact_links)
    fg = sampling.foreground(raw.split_masks, raw.borrowers)
    return profiles.graph_counts(spark, raw.borrowers, raw.contact_links, usable,
                                 raw.split_masks, fg)


GRAPH_COUNTS_SQL = """
SELECT (SELECT count(*) FROM borrowers) AS nodes,
       (SELECT count(*) FROM contact_links) AS link_rows,
       (SELECT count(*) FROM contact_links l
          JOIN borrowers a ON a.node_id = l.src JOIN borrowers b ON b.node_id = l.dst) AS edges,
       (SELECT count(*) FROM borrowers WHERE label IN (0, 1)) AS labelled,
       (SELECT count(*) FROM borrowers WHERE label = 1) AS fraud,
       (SELECT count(*) FROM borrowers WHERE label = 0) AS normal,
       (SELECT count(*) FROM borrowers WHERE label IS NULL OR label NOT IN (0, 1)) AS background,
       (SELECT count(*) FROM split_masks WHERE mask = 'train') AS train_entries,
       (SELECT count(*) FROM split_masks WHERE mask = 'valid') AS valid_entries,
       (SELECT count(*) FROM split_masks WHERE mask = 'test') AS test_entries,
       (SELECT count(DISTINCT m.node_id) FROM split_masks m
          JOIN borrowers b ON b.node_id = m.node_id) AS foreground
"""
