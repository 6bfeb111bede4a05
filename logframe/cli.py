"""Run a log job from the command line and write its result.

    python -m logframe list
    python -m logframe run conversion.conversion_score_report --root /data/logs --out /data/out/report

Under ``spark-submit`` (with this package shipped by ``--py-files``) the
cluster's session is used; ``--master`` starts a session of its own.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import sys

MODULES = (
    "ad_log", "attribution", "content", "conversion", "exposure", "instances", "placement", "profiles", "rec_log",
    "score_checks", "score_tables", "traffic", "training", "users",
)


def jobs() -> dict:
    """Every ``(spark, root)`` job of the plans, as ``module.function``."""
    found = {}
    for name in MODULES:
        module = importlib.import_module(f"logframe.plans.{name}")
        for attr, fn in vars(module).items():
            if attr.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"]:
                found[f"{name}.{attr}"] = fn
    return found


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="logframe")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run a job and write its result")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", required=True, help="where to write the result")
    run.add_argument("--format", default="parquet")
    run.add_argument("--mode", default="overwrite")
    run.add_argument("--master", default=None, help="start a session with this master instead of the current one")
    args = parser.parse_args(argv)

    available = jobs()
    if args.command == "list":
        for name, fn in sorted(available.items()):
            summary = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name}: {summary}")
        return 0
    if args.job not in available:
        parser.error(f"unknown job {args.job!r}; see 'list'")

    from pyspark.sql import SparkSession

    builder = SparkSession.builder.appName(f"logframe {args.job}")
    if args.master:
        builder = builder.master(args.master).config("spark.ui.enabled", "false")
    spark = builder.getOrCreate()
    result = available[args.job](spark, args.root)
    result.write.format(args.format).mode(args.mode).save(args.out)
    return 0


if __name__ == "__main__":
    sys.exit(main())
