"""Run one report from the command line.

    python -m lectern course_ranking /data/platform --output /data/reports/ranking
    python -m lectern log_monthly_counts /data/platform --show 20

The report is read from the table folder, then written as Parquet to ``--output`` or
shown on the console.
"""

from __future__ import annotations

import argparse
import inspect

from . import jobs
from .session import build_session
from .sources.files import write_table


def available_jobs() -> dict[str, object]:
    """Every report of ``lectern.jobs``: functions of (spark, data_dir) whose other
    parameters are optional."""
    found = {}
    for name, fn in vars(jobs).items():
        if name.startswith("_") or not inspect.isfunction(fn):
            continue
        params = list(inspect.signature(fn).parameters.values())
        names = [p.name for p in params]
        optional_rest = all(p.default is not inspect.Parameter.empty for p in params[2:])
        if names[:2] == ["spark", "data_dir"] and optional_rest:
            found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    reports = available_jobs()
    parser = argparse.ArgumentParser(prog="python -m lectern", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(reports))
    parser.add_argument("data_dir", help="folder holding one <table>.parquet per table")
    parser.add_argument("--output", help="write the report as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --output")
    parser.add_argument("--master", help="Spark master, e.g. local[8]; default: from spark-submit")
    args = parser.parse_args(argv)
    spark = build_session(f"lectern-{args.job}", master=args.master)
    report = reports[args.job](spark, args.data_dir)
    if args.output:
        write_table(report, args.output)
    else:
        report.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
