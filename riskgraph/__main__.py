"""Run one job from the command line.

    spark-submit --py-files riskgraph.zip -m riskgraph top_components /data/fraud --show 20
    python -m riskgraph fraud_risk_run /data/fraud --output /data/out/report

The job is looked up by name among the functions of ``riskgraph.plans`` and
``riskgraph.streaming`` that take ``(spark, data_dir)``.  The result is shown
or written as Parquet.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from pyspark.sql import SparkSession

import riskgraph.plans
import riskgraph.streaming


def jobs() -> dict[str, object]:
    """Public ``job(spark, data_dir)`` functions by name."""
    found = {}
    for package in (riskgraph.plans, riskgraph.streaming):
        for info in pkgutil.iter_modules(package.__path__):
            module = importlib.import_module(f"{package.__name__}.{info.name}")
            for name, fn in inspect.getmembers(module, inspect.isfunction):
                sig = inspect.signature(fn)
                if (fn.__module__ == module.__name__ and not name.startswith("_")
                        and list(sig.parameters)[:2] == ["spark", "data_dir"]
                        and sig.return_annotation in ("DataFrame", "pyspark.sql.DataFrame")):
                    found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="riskgraph", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder with the input tables")
    parser.add_argument("--show", type=int, default=20, help="rows to print (default 20)")
    parser.add_argument("--output", help="write the result to this Parquet folder instead")
    args = parser.parse_args(argv)
    available = jobs()
    if args.job == "list":
        for name in sorted(available):
            summary = (available[name].__doc__ or "").strip().split("\n")[0]
            print(f"{name:32s} {summary}")
        return
    if args.job not in available or not args.data_dir:
        parser.error(f"unknown job {args.job!r} or missing data_dir; try 'list'")
    spark = SparkSession.builder.appName(f"riskgraph {args.job}").getOrCreate()
    result = available[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
