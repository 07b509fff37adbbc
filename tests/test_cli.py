"""The command-line runner finds every job and runs one."""

from __future__ import annotations

from riskgraph.__main__ import main


def test_runs_a_job(spark, small_dir, tmp_path, capsys):
    out = str(tmp_path / "top")
    main(["top_components", small_dir, "--output", out])
    assert spark.read.parquet(out).count() == 20
    main(["list"])
    assert "connected_components" in capsys.readouterr().out
