"""Run one job from the command line and write its result as Parquet.

    python -m spatialep rank_gene_shift /data/tables /results/rank_gene_shift
    python -m spatialep --list

The session is built with the library's recommended settings; pass Spark
options with ``--conf key=value`` (repeatable), e.g. the shared
``spark.checkpoint.dir`` on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from spatialep import jobs


def available_jobs() -> dict:
    """Public job functions of ``spatialep.jobs`` taking (spark, data_dir)."""
    found = {}
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        if name.startswith("_") or fn.__module__ != jobs.__name__:
            continue
        params = list(inspect.signature(fn).parameters)
        if params[:2] == ["spark", "data_dir"]:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="spatialep", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name")
    parser.add_argument("data_dir", nargs="?", help="folder holding one Parquet dataset per table")
    parser.add_argument("output", nargs="?", help="where to write the job's result (Parquet)")
    parser.add_argument("--conf", action="append", default=[], help="Spark setting key=value")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    catalogue = available_jobs()
    if args.list or not args.job:
        for name, fn in sorted(catalogue.items()):
            summary = (inspect.getdoc(fn) or "").split("\n", 1)[0]
            print(f"{name}: {summary}")
        return 0
    if args.job not in catalogue or not args.data_dir or not args.output:
        parser.error("give a known job, a data folder and an output path (see --list)")
    from pyspark.sql import SparkSession

    from spatialep.session import build_session

    extra = dict(item.split("=", 1) for item in args.conf)
    existing = SparkSession.getActiveSession()
    spark = build_session(app_name=f"spatialep-{args.job}", extra=extra)
    result = catalogue[args.job](spark, args.data_dir)
    result.write.mode("errorifexists").parquet(args.output)
    if existing is None:
        spark.stop()  # only a session this call started
    return 0


if __name__ == "__main__":
    sys.exit(main())
