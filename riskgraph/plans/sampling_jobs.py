"""Node-set jobs: foreground and background, the exact stratified sample,
dense renumbering, subgraph extraction and the seeded train/test split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskgraph.operators import sampling
from riskgraph.sources import tables

EVALUATION_MASK = "test"


def foreground_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers listed in any split mask, once, with the number of masks listing them."""
    return sampling.foreground(tables.read_split_masks(spark, data_dir),
                               tables.read_borrowers(spark, data_dir))


FOREGROUND_NODES_SQL = """
SELECT m.node_id, count(DISTINCT m.mask)::INT AS masks
FROM split_masks m WHERE m.node_id IN (SELECT node_id FROM borrowers)
GROUP BY m.node_id
"""


def background_nodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Borrowers listed in no split mask, whatever their label."""
    return sampling.background(tables.read_borrowers(spark, data_dir),
                               tables.read_split_masks(spark, data_dir))


BACKGROUND_NODES_SQL = """
SELECT node_id, label FROM borrowers
WHERE node_id NOT IN (SELECT node_id FROM split_masks)
"""


def stratified_sample(spark: SparkSession, data_dir: str,
                      fraction: float = sampling.SAMPLE_FRACTION,
                      seed: int = sampling.SAMPLE_SEED) -> DataFrame:
    """Exactly floor(n x fraction) borrowers from the foreground and from the background."""
    strata = sampling.strata(tables.read_borrowers(spark, data_dir),
                             tables.read_split_masks(spark, data_dir))
    return sampling.stratified_sample(strata, fraction, seed)


def dense_reindex(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every borrower with a dense new id 0..N-1 in ascending node_id order."""
    return sampling.renumber(tables.read_borrowers(spark, data_dir))


DENSE_REINDEX_SQL = """
SELECT node_id, (row_number() OVER (ORDER BY node_id) - 1) AS new_id FROM borrowers
"""


def _mask_set(spark: SparkSession, data_dir: str, mask: str) -> DataFrame:
    masks = tables.read_split_masks(spark, data_dir)
    return masks.where(F.col("mask") == mask).select("node_id")


def sampled_nodes(spark: SparkSession, data_dir: str, mask: str = EVALUATION_MASK) -> DataFrame:
    """Features and labels of the borrowers listed in one mask."""
    return sampling.nodes_in(tables.read_borrowers(spark, data_dir),
                             _mask_set(spark, data_dir, mask))


SAMPLED_NODES_SQL = """
SELECT node_id, features, label FROM borrowers
WHERE node_id IN (SELECT node_id FROM split_masks WHERE mask = 'test')
"""


def _known_mask_set(spark: SparkSession, data_dir: str, mask: str) -> DataFrame:
    borrowers = tables.read_borrowers(spark, data_dir)
    return sampling.nodes_in(borrowers.select("node_id"), _mask_set(spark, data_dir, mask))


def induced_edges(spark: SparkSession, data_dir: str, mask: str = EVALUATION_MASK) -> DataFrame:
    """Links with both ends among the borrowers of one mask, attributes unchanged."""
    links = tables.read_contact_links(spark, data_dir)
    kept = sampling.induced_links(links, _known_mask_set(spark, data_dir, mask))
    return kept.select("src", "dst", "edge_type", "edge_timestamp")


_TEST_SET_CTE = """s AS (SELECT DISTINCT m.node_id FROM split_masks m
       JOIN borrowers b ON b.node_id = m.node_id WHERE m.mask = 'test')"""

INDUCED_EDGES_SQL = f"""WITH {_TEST_SET_CTE}
SELECT l.src, l.dst, l.edge_type, l.edge_timestamp FROM contact_links l
WHERE l.src IN (SELECT node_id FROM s) AND l.dst IN (SELECT node_id FROM s)"""


def remapped_edges(spark: SparkSession, data_dir: str, mask: str = EVALUATION_MASK) -> DataFrame:
    """Induced links of one mask's borrowers with both ends renumbered densely."""
    links = tables.read_contact_links(spark, data_dir)
    id_map = sampling.renumber(_known_mask_set(spark, data_dir, mask))
    out = sampling.remap_links(links.select("src", "dst", "edge_type", "edge_timestamp"), id_map)
    return out.select("src", "dst", "edge_type", "edge_timestamp")


REMAPPED_EDGES_SQL = f"""WITH {_TEST_SET_CTE},
k AS (SELECT node_id, row_number() OVER (ORDER BY node_id) - 1 AS new_id FROM s)
SELECT a.new_id AS src, b.new_id AS dst, l.edge_type, l.edge_timestamp FROM contact_links l
JOIN k a ON a.node_id = l.src JOIN k b ON b.node_id = l.dst"""


def train_test_split(spark: SparkSession, data_dir: str,
                     test_ratio: float = sampling.TEST_RATIO,
                     seed: int = sampling.SPLIT_SEED) -> DataFrame:
    """Labelled borrowers, each on 'train' or 'test' (about 30 % test), seeded."""
    lab = sampling.labelled(tables.read_borrowers(spark, data_dir)).select("node_id")
    return sampling.train_test_split(lab, test_ratio, seed)
