"""Command line: run a job over a folder of raw tables.

    python -m cartograph build  /data/retail
    python -m cartograph run    /data/retail mart_sales_by_state --show 20
    python -m cartograph run    /data/retail sales_kpis --years 2022 2023 --states Ohio Texas
    python -m cartograph run    /data/retail quality_report --output /shared/reports/quality
    python -m cartograph list

``build`` runs the batch build (staging, wide table, fact, dimensions and
the build's quality report); ``publish`` writes every mart; ``run`` runs any
job by name and either shows rows or writes them as Parquet to a new folder.
Options such as ``--years`` narrow the jobs that take them.  ``build``,
``quality_report`` and ``audit_and_publish_marts`` print failed assertions and
then exit with code 1.
Use ``spark-submit`` with this module's file to run on a cluster.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pyspark.sql import DataFrame

from cartograph.plans import jobs


def job_names() -> list[str]:
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and fn.__module__ == jobs.__name__
                  and not name.startswith("_")
                  and list(inspect.signature(fn).parameters)[:2] == ["spark", "tables_dir"])


# Command-line options of selections, by the name of the job's parameter.
SELECTIONS = {"years": {"type": int, "nargs": "*"}, "states": {"nargs": "*"}, "brackets": {"nargs": "*"},
              "months": {"type": int, "nargs": 2}, "year": {"type": int}}


def report_failures(report: DataFrame) -> int:
    """Print the assertions of a quality report that failed; the exit code."""
    failed = report.filter("failures > 0")
    if failed.isEmpty():
        return 0
    failed.show(1_000, truncate=False)
    return 1


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="cartograph", description=__doc__.split("\n")[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    for name in ("build", "publish"):
        cmd = sub.add_parser(name)
        cmd.add_argument("tables")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("tables")
    run.add_argument("job", choices=job_names())
    run.add_argument("--show", type=int, default=0, help="print this many rows")
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    for name, options in SELECTIONS.items():
        run.add_argument(f"--{name}", **options)
    parser.add_argument("--master", help="Spark master (default: the cluster's)")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(job_names()))
        return 0

    from cartograph.session import build_session
    chosen = {}
    if args.command == "run":
        chosen = {k: v for k in SELECTIONS if (v := getattr(args, k)) is not None}
        if unknown := chosen.keys() - inspect.signature(getattr(jobs, args.job)).parameters.keys():
            parser.error(f"{args.job} does not take --{' --'.join(sorted(unknown))}")
    spark = build_session(master=args.master)
    if args.command == "build":
        jobs.build_star_schema(spark, args.tables)
        return report_failures(jobs.build_quality_report(spark, args.tables))
    if args.command == "publish":
        jobs.publish_marts(spark, args.tables).show(truncate=False)
    else:
        result = getattr(jobs, args.job)(spark, args.tables, **chosen)
        if args.output:
            result.write.mode("errorifexists").parquet(args.output)
        if args.show or not args.output:
            result.show(args.show or 20, truncate=False)
        if args.job == "quality_report":
            return report_failures(result)
        if args.job == "audit_and_publish_marts":
            return report_failures(jobs.mart_audit(spark, args.tables))
    return 0


if __name__ == "__main__":
    sys.exit(main())
