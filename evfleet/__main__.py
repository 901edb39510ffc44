"""Command line: run the whole refresh as one Spark application.

    python -m evfleet refresh --root /data/landed --store /shared/ev \\
        [--reset] [--skip-load] [--skip-reports] [--top-counties 20] ...

    python -m evfleet rebuild --documents '/data/raw/*.json' --store /shared/ev

``rebuild`` empties the table and loads raw ``rows.json`` files instead.
``--root`` holds the landed tables (feed_files, feed_rows, and the
registrations table to start from when the store is new); ``--store`` is
the table's snapshot store on shared storage. Exits non-zero when a
document is rejected.
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import SparkSession

from evfleet.plans.load import LoadResult
from evfleet.plans.pipeline import ReportLimits, rebuild_from_documents, refresh
from evfleet.sources.envelope import read_landed_files
from evfleet.sources.store import SnapshotStore
from evfleet.sources.tables import read_table, table_path


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="evfleet")
    sub = parser.add_subparsers(dest="command", required=True)
    run = sub.add_parser("refresh", help="ensure, optionally reset, load, report")
    run.add_argument("--root", required=True, help="folder of the landed tables")
    run.add_argument("--store", required=True, help="snapshot store of the table")
    run.add_argument("--reports", help="report output folder (default: <store>/reports)")
    run.add_argument("--reset", action="store_true", help="empty the table first")
    run.add_argument("--skip-load", action="store_true")
    run.add_argument("--skip-reports", action="store_true")
    run.add_argument("--top-counties", type=int, default=20)
    run.add_argument("--top-per-city", type=int, default=5)
    run.add_argument("--top-utilities", type=int, default=20)
    raw = sub.add_parser("rebuild", help="empty the table, load raw JSON documents, report")
    raw.add_argument("--documents", required=True, help="path or pattern of the rows.json files")
    raw.add_argument("--store", required=True, help="snapshot store of the table")
    raw.add_argument("--reports", help="report output folder (default: <store>/reports)")
    args = parser.parse_args(argv)

    spark = SparkSession.builder.appName(f"evfleet-{args.command}").getOrCreate()
    store = SnapshotStore(spark, args.store)
    reports_dir = args.reports or f"{store.root}/reports"
    if args.command == "rebuild":
        return _summary(rebuild_from_documents(store, read_landed_files(spark, args.documents), reports_dir))
    results = refresh(
        spark,
        store,
        read_table(spark, args.root, "feed_files"),
        read_table(spark, args.root, "feed_rows"),
        table_path(args.root, "registrations"),
        reports_dir,
        reset=args.reset,
        skip_load=args.skip_load,
        skip_reports=args.skip_reports,
        limits=ReportLimits(args.top_counties, args.top_per_city, args.top_utilities),
    )
    return _summary(results)


def _summary(results: list[LoadResult]) -> int:
    """Print what each document's load did; 1 if any was rejected."""
    for r in results:
        print(f"document {r.document}: {r.status}, {r.entries} entries, "
              f"{r.inserted} inserted, {r.updated} updated, {r.violations} violations")
    return 1 if any(r.status == "rejected" for r in results) else 0


if __name__ == "__main__":
    sys.exit(main())
