"""Command line: run the report batch job or the nightly job.

    spark-submit --py-files dialtone.zip dialtone/__main__.py report-batch \\
        --activity s3://.../activity_csv --profiles s3://.../profiles_csv \\
        --deal-lines s3://.../deal_lines_csv --out s3://.../reports [--preview]
    spark-submit --py-files dialtone.zip dialtone/__main__.py nightly \\
        --feeds s3://.../feeds --out s3://.../2026-01-31

or ``python -m dialtone ...`` with a local Spark. Prints one line per report or
table with the number of rows written.
"""

from __future__ import annotations

import argparse

from dialtone.plans.batch import preview_reports, run_report_batch
from dialtone.plans.nightly import FEEDS, run_nightly
from dialtone.session import build_session
from dialtone.sources.tables import load_tables


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="dialtone")
    commands = parser.add_subparsers(dest="command", required=True)
    batch = commands.add_parser("report-batch", help="CSV inputs in, one CSV folder per report out")
    batch.add_argument("--activity", required=True, help="folder of the agent activity CSV")
    batch.add_argument("--profiles", required=True, help="folder of the agent profiles CSV")
    batch.add_argument("--deal-lines", required=True, help="folder of the deal lines CSV")
    batch.add_argument("--out", required=True, help="folder that receives one folder per report")
    batch.add_argument("--preview", action="store_true", help="show the first 20 rows of each report")
    batch.add_argument(
        "--one-line-records",
        action="store_true",
        help="no field of the inputs holds a line break, so large files can be read by many tasks",
    )
    nightly = commands.add_parser("nightly", help="clean the raw feeds and run all reports; start again after a stop")
    nightly.add_argument("--feeds", required=True, help="folder of the raw feeds, as Parquet tables")
    nightly.add_argument("--out", required=True, help="folder of this night's tables and reports")
    args = parser.parse_args(argv)

    spark = build_session()
    if args.command == "nightly":
        for name, table in run_nightly(spark, load_tables(spark, args.feeds, *FEEDS), args.out).items():
            print(f"{name}\t{table.count()}")
        return
    inputs = {"agent_activity": args.activity, "agent_profiles": args.profiles, "deal_lines": args.deal_lines}
    for row in run_report_batch(spark, inputs, args.out, multi_line=not args.one_line_records).collect():
        print(f"{row.report}\t{row.row_count}")
    if args.preview:
        preview_reports(spark, args.out).show(200, truncate=False)


if __name__ == "__main__":
    main()
