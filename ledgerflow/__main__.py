"""Command line: run a job over exported tables, or ingest a landing folder.

    python -m ledgerflow list
    python -m ledgerflow run monthly_expense_series --tables /data/export --out /data/reports/series
    python -m ledgerflow ingest --landing /data/landing --rules /data/export/category_rules.parquet \\
        --ledger ledger --location /data/ledger [--skip-bad-files] [--processed /data/processed]
"""

from __future__ import annotations

import argparse
import inspect
import sys

from ledgerflow.plans import jobs


def _jobs() -> dict:
    return {
        name: fn
        for name, fn in inspect.getmembers(jobs, inspect.isfunction)
        if fn.__module__ == jobs.__name__ and not name.startswith("_")
    }


def main(argv=None) -> int:
    parser = argparse.ArgumentParser(prog="ledgerflow")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    run = sub.add_parser("run", help="run one job over a folder of exported tables")
    run.add_argument("job")
    run.add_argument("--tables", required=True, help="folder holding the exported Parquet tables")
    run.add_argument("--out", help="write the result here as Parquet; otherwise print some rows")
    run.add_argument("--show", type=int, default=20)
    ing = sub.add_parser("ingest", help="ingest the statement CSV folders of a landing root")
    ing.add_argument("--landing", required=True)
    ing.add_argument("--rules", required=True, help="Parquet keyword rule table")
    ing.add_argument("--ledger", required=True, help="catalog table name of the ledger")
    ing.add_argument("--location", required=True, help="where the ledger's files live")
    ing.add_argument("--run-id", help="name of this run; a stopped run that is started again under its name skips the files it stored")
    ing.add_argument("--skip-bad-files", action="store_true")
    ing.add_argument("--processed", help="move each stored file below this folder, so that no later run stores it again")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(_jobs())))
        return 0

    from ledgerflow.runtime import build_session

    spark = build_session()
    if args.command == "run":
        found = _jobs()
        if args.job not in found:
            parser.error(f"unknown job {args.job!r}; see 'list'")
        result = found[args.job](spark, args.tables)
        if args.out:
            result.write.mode("overwrite").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
        return 0

    from ledgerflow.plans.ingest import ingest_statements, rule_categorizer
    from ledgerflow.plans.ledger import Ledger
    from ledgerflow.plans.set_aside import ingest_and_set_aside
    from ledgerflow.sources.landing import read_landing

    categorize = rule_categorizer(spark.read.parquet(args.rules))
    ledger = Ledger(spark, args.ledger, args.location)
    if args.processed:
        result = ingest_and_set_aside(spark, args.landing, args.processed, categorize, ledger, skip_bad_files=args.skip_bad_files)
    else:
        files, lines = read_landing(spark, args.landing)
        result = ingest_statements(spark, files, lines, categorize, ledger, run_id=args.run_id, skip_bad_files=args.skip_bad_files)
    print(f"appended {result.appended.count()} rows; problems and skipped files under {result.report_dir}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
