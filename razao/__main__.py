"""Command line: list the jobs, or run one over a folder of tables.

    python -m razao list
    python -m razao run monthly_report /data/tables --show 20
    python -m razao run append_transactions /data/tables --store /data/books
    python -m razao run monthly_report /data/books
    python -m razao run read_csv_statements /data/tables --out /data/parsed --format parquet

On a cluster, submit the module with spark-submit; the master and resources
come from the submission.
"""

from __future__ import annotations

import argparse
import inspect

from razao.plans import ingest, ledger_jobs, reporting, sales_jobs, streaming_jobs
from razao.session import build_session

JOB_MODULES = [reporting, ingest, ledger_jobs, streaming_jobs, sales_jobs]


# Options that only some jobs take: the job's parameter, its type and a description.
OPTIONS = {
    "--store": ("store_root", str, "folder of the ledger store that the job changes"),
    "--model": ("model_path", str, "folder of a saved categorizer"),
    "--account": ("account", str, "account of the imported statements"),
    "--n": ("n", int, "number of rows to list"),
    "--as-of": ("as_of", str, "day to report for, as yyyy-mm-dd"),
}


def jobs() -> dict:
    """Every job: a public function of (spark, folder) defined in a plans module."""
    found = {}
    for module in JOB_MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            returns = sig.return_annotation
            returns_df = returns == "DataFrame" or getattr(returns, "__name__", "") == "DataFrame"
            if list(sig.parameters)[:2] == ["spark", "folder"] and returns_df:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="razao", description=__doc__.splitlines()[0])
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("folder", help="folder holding <table>.parquet datasets")
    run.add_argument("--out", help="write the result here instead of showing it")
    run.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    run.add_argument("--show", type=int, default=20, help="rows to show when not writing")
    for flag, (name, kind, text) in OPTIONS.items():
        run.add_argument(flag, dest=name, type=kind, help=text)
    args = parser.parse_args(argv)

    registry = jobs()
    if args.command == "list":
        for name, fn in sorted(registry.items()):
            doc = (inspect.getdoc(fn) or "").splitlines()
            print(f"{name:40s} {doc[0] if doc else ''}")
        return
    if args.job not in registry:
        parser.error(f"unknown job {args.job!r}; see 'python -m razao list'")
    given = {name: getattr(args, name) for name, _, _ in OPTIONS.values()
             if getattr(args, name) is not None}
    if unknown := given.keys() - inspect.signature(registry[args.job]).parameters.keys():
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")
    spark = build_session(app_name=f"razao-{args.job}")
    result = registry[args.job](spark, args.folder, **given)
    if args.out:
        result.write.mode("errorifexists").format(args.format).option("header", True).save(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
