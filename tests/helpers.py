"""Row normalisation shared by tests that compare results across engines."""

from __future__ import annotations

import math


def norm(v, places: int = 6):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, places)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, places) for x in v)
    if hasattr(v, "tolist"):
        return norm(v.tolist(), places)
    if hasattr(v, "timestamp"):
        return round(v.timestamp(), 3)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def rows_of(rows, places: int = 6):
    return sorted((tuple(norm(x, places) for x in r) for r in rows), key=_key)


def graph_tables(spark, nodes, links, labels=None):
    """Borrower and link DataFrames for a small hand-built graph."""
    from riskgraph.sources.tables import BORROWERS_SCHEMA, CONTACT_LINKS_SCHEMA
    labels = labels or {}
    b = spark.createDataFrame([(n, [0.5] * 17, labels.get(n, 0)) for n in nodes], BORROWERS_SCHEMA)
    ln = spark.createDataFrame([(s, d, 0, 1, None) for s, d in links], CONTACT_LINKS_SCHEMA)
    return b, ln
