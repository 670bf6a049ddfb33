"""Command line: run one job over a data folder and show or write its result.

    python -m ledgerline list
    python -m ledgerline run top_customers_by_volume --root /data/bank --show 10
    python -m ledgerline run fct_transactions --root s3a://bank/tables --out s3a://bank/marts/fct
    python -m ledgerline daily --root s3a://bank/tables --target s3a://bank/marts --run-at 2026-05-22T02:00:00Z

`daily` makes one daily run, going on from the state under --target. It exits with status 3 when
the published tables fail their checks.
"""

from __future__ import annotations

import argparse
import inspect
import sys


def jobs() -> dict:
    """Every job taking (spark, root) with other parameters optional, by name."""
    from ledgerline.jobs import changes, coverage, daily, dashboard, feed, landing, ledger, models, privacy, quality, recovery, refresh, streams

    out = {}
    for module in (models, dashboard, ledger, quality, changes, landing, streams, refresh, daily, coverage, privacy, feed, recovery):
        for name, fn in vars(module).items():
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_"):
                params = list(inspect.signature(fn).parameters.values())
                required = [p.name for p in params if p.default is inspect.Parameter.empty]
                if required == ["spark", "root"]:
                    out[name] = fn
    return out


def run_daily(args) -> int:
    """One daily run; the exit status tells whether its tables passed their checks."""
    from ledgerline.jobs.daily import run_day
    from ledgerline.operators.quality import QualityGateError
    from ledgerline.session import build_session

    try:
        run_day(build_session(args.master), args.root, args.target, args.run_at).show(truncate=False)
    except QualityGateError as e:
        print(e, file=sys.stderr)
        return 3
    return 0


def main(argv=None) -> int:
    """Parse the command line and run it; returns the exit status."""
    parser = argparse.ArgumentParser(prog="ledgerline")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--root", required=True, help="folder holding <table>.parquet")
    run.add_argument("--out", help="write the result as Parquet to this new path")
    run.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    run.add_argument("--master", help="Spark master, for example local[8]")
    day = sub.add_parser("daily", help="make one daily run from stored state")
    day.add_argument("--root", required=True, help="folder holding <table>.parquet")
    day.add_argument("--target", required=True, help="folder of the published tables and their state")
    day.add_argument("--run-at", required=True, help="run time, for example 2026-05-22T02:00:00Z")
    day.add_argument("--master", help="Spark master, for example local[8]")
    args = parser.parse_args(argv)
    if args.command == "daily":
        return run_daily(args)
    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").split("\n")[0]
            print(f"{name:36s} {doc}")
        return 0
    if args.job not in registry:
        print(f"unknown job {args.job!r}; see 'python -m ledgerline list'", file=sys.stderr)
        return 2
    from ledgerline.session import build_session

    spark = build_session(args.master)
    df = registry[args.job](spark, args.root)
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
