"""Command line: run one report job over a folder of tables.

    python -m tessera report    TABLES OUT
    python -m tessera workbooks TABLES OUT --slot "2027-01-08 06:00:00" [--row-limit N]
    python -m tessera files     TABLES OUT [--format csv|parquet]
    python -m tessera snapshot  TABLES OUT
    python -m tessera changes   TABLES OUT

``TABLES`` holds ``<table>.parquet`` for classification, case_file,
applicant, file_metadata (and file_changes for ``changes``); ``OUT`` is a
shared folder for the results. Run it with ``spark-submit`` on a cluster;
``--master`` is only for local runs.
"""

from __future__ import annotations

import argparse

from tessera.plans.build import ReportBuild
from tessera.plans.changes import write_merged_case_file
from tessera.plans.report_queries import write_report
from tessera.plans.runs import DEFAULT_RUN_SLOT, scheduled_run, slot_folder
from tessera.session import build_session
from tessera.sinks.files import write_tenant_folders
from tessera.sinks.xlsx import MAX_DATA_ROWS
from tessera.sources.snapshot import write_snapshot
from tessera.sources.tables import read_sources


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run one job."""
    parser = argparse.ArgumentParser(prog="tessera", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=["report", "workbooks", "files", "snapshot", "changes"])
    parser.add_argument("tables", help="folder holding <table>.parquet")
    parser.add_argument("out", help="shared folder for the results")
    parser.add_argument("--slot", default=DEFAULT_RUN_SLOT, help="run slot, local time")
    parser.add_argument("--row-limit", type=int, default=MAX_DATA_ROWS)
    parser.add_argument("--format", default="csv", choices=["csv", "parquet"])
    parser.add_argument("--master", default=None, help="Spark master for local runs")
    parser.add_argument("--checkpoint-dir", default=None,
                        help="shared checkpoint folder, if the cluster names none")
    args = parser.parse_args(argv)

    spark = build_session(master=args.master, app_name=f"tessera-{args.job}",
                          shuffle_partitions=None, checkpoint_dir=args.checkpoint_dir)
    sources = read_sources(spark, args.tables)
    build = ReportBuild(sources, persist=True)
    if args.job == "report":
        result = write_report(build, args.out)
    elif args.job == "workbooks":
        result = scheduled_run(build, slot_folder(args.out, args.slot), args.slot, args.row_limit)
    elif args.job == "files":
        result = write_tenant_folders(build, args.out, args.format)
    elif args.job == "snapshot":
        result = write_snapshot(sources, args.out)
    else:
        result = write_merged_case_file(sources, f"{args.out}/case_file")
    if args.job == "report":
        result = result.groupBy("tenant").count()
    result.show(truncate=False)
    spark.stop()


if __name__ == "__main__":
    main()
