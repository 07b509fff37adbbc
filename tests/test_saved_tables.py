"""Saved tables across applications that share one warehouse, and complete report grids."""

from __future__ import annotations

import subprocess
import sys
import time
from pathlib import Path

import pytest

from riskgraph.functions.features import missing_profile
from riskgraph.operators.profiles import split_class_balance

RUN = """
import sys
from pyspark.sql import SparkSession
from riskgraph.plans import stages, table_jobs
warehouse, data = sys.argv[1:]
spark = (SparkSession.builder.master("local[2]").config("spark.sql.warehouse.dir", warehouse)
         .config("spark.ui.enabled", "false").config("spark.sql.shuffle.partitions", "4").getOrCreate())
rows = table_jobs.managed_table(spark, data).count()
assert stages.ingest_edges(spark, data).count() > 0 and rows > 0
print("rows", rows)
"""


def test_jobs_share_a_warehouse_at_once_and_in_turn(small_dir, tmp_path):
    command = [sys.executable, "-c", RUN, str(tmp_path / "warehouse"), small_dir]
    start = lambda: subprocess.Popen(command, cwd=Path(__file__).parents[1], stdout=subprocess.PIPE, text=True)
    together = [start(), start()]
    answers = [p.communicate(timeout=300)[0] for p in together]
    answers.append(start().communicate(timeout=300)[0])
    assert len({a[a.index("rows"):] for a in answers}) == 1


def test_reports_list_empty_groups(spark):
    rows = spark.createDataFrame([(1, [0.5, -1.0], 0)], "node_id long, features array<float>, label int")
    profile = {(r.label, r.position): r.present for r in missing_profile(rows).collect()}
    assert len(profile) == 34 and profile[0, 1] == 1 and profile[1, 16] == 0
    masks = spark.createDataFrame([(1, "train")], "node_id long, mask string")
    balance = {r.mask: r.normal for r in split_class_balance(masks, rows).collect()}
    assert balance == {"train": 1, "valid": 0, "test": 0}


def test_nothing_is_left_when_an_application_ends(small_dir, tmp_path):
    warehouse = tmp_path / "warehouse"
    subprocess.run([sys.executable, "-c", RUN, str(warehouse), small_dir], cwd=Path(__file__).parents[1], check=True, timeout=300)
    left = lambda: [f for f in warehouse.rglob("*") if f.is_file()]
    for _ in range(60):  # the Java process cleans up after the Python one has ended
        if left():
            time.sleep(0.5)
    assert not left()
