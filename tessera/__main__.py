"""Command line: list the jobs, or run one and show or save its result.

    python -m tessera list
    python -m tessera run JOB --tables DIR [--out PATH] [--format parquet] [--show N]
"""

from __future__ import annotations

import argparse
import inspect

from tessera.plans import catalog
from tessera.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tessera")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding <name>.parquet tables")
    run.add_argument("--out", help="write the result to this new folder instead of showing it")
    run.add_argument("--format", default="parquet", help="output format (parquet, csv, json, orc)")
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    run.add_argument("--master", default=None, help="Spark master for a local run; under spark-submit leave it out")
    args = parser.parse_args(argv)

    jobs = catalog()
    if args.command == "list":
        for name, fn in sorted(jobs.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:42s} {doc}")
        return
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'python -m tessera list'")
    spark = build_session(args.master)
    result = jobs[args.job](spark, args.tables)
    if args.out:
        result.write.format(args.format).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
