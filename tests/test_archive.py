"""The npz data source on small arrays written by the test itself."""

from __future__ import annotations

import math

import numpy as np
import pytest

from riskgraph.plans import stages


def _arrays(n=700, e=50):
    rng = np.random.default_rng(0)
    x = rng.random((n, 17)).astype(np.float32)
    x[3, 4] = np.nan
    x[5, 0] = -1.0
    return {"x": x, "y": (np.arange(n) % 4) - 1, "edge_index": rng.integers(0, n, (e, 2)),
            "edge_type": rng.integers(0, 12, e), "edge_timestamp": rng.integers(1, 822, e),
            "train_mask": np.array([1, 2, 2]), "valid_mask": np.array([4]), "test_mask": np.array([], dtype=np.int64)}


def test_run_from_archive_to_model(spark, tmp_path):
    a = _arrays(4000, 9000)
    a["train_mask"] = np.arange(0, 4000, 3)
    reports = []
    for order, save in (("C", np.savez), ("F", np.savez_compressed)):
        path = str(tmp_path / f"{order}.npz")
        save(path, **{name: np.asarray(values, order=order) for name, values in a.items()})
        reports.append(stages.archive_fraud_run(spark, path).first())
    row = reports[0]
    assert reports[1] == row
    assert (row.archive_nodes, row.archive_edges) == (4000, 9000)
    assert row.sampled_nodes == 1334 // 10 + 2666 // 10
    assert row.tp + row.fp + row.tn + row.fn == row.test_rows
