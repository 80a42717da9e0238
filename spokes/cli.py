"""Command line for the run-all jobs, for ``spark-submit``.

    spark-submit spokes/cli.py reports --archives /landing --out /reports
    spark-submit spokes/cli.py reports --tables /data/trips --out /reports
    spark-submit spokes/cli.py reports --published /tables/trips --out /reports
    spark-submit spokes/cli.py publish --tables /data/trips --out /tables/trips

``--archives`` reads every ``*.zip`` under the folder (any depth) on the
executors; ``--tables`` reads ``legacy_trips.parquet`` and
``modern_rides.parquet`` from the folder. The session comes from
``spark-submit`` (master, memory, ``spark.checkpoint.dir``); the command
prints one line per report with its row count.
"""

from __future__ import annotations

import argparse
import os
import sys


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="spokes", description="Bike-share trip reports on Spark")
    sub = p.add_subparsers(dest="command", required=True)
    rep = sub.add_parser("reports", help="write the six trip reports as CSV folders")
    src = rep.add_mutually_exclusive_group(required=True)
    src.add_argument("--archives", help="landing folder of zip drops")
    src.add_argument("--tables", help="folder holding the trip tables")
    src.add_argument("--published", help="trip table partitioned by start date")
    rep.add_argument("--out", required=True, help="folder for the report folders")
    pub = sub.add_parser("publish", help="write enriched trips partitioned by start date")
    pub.add_argument("--tables", required=True, help="folder holding the trip tables")
    pub.add_argument("--out", required=True, help="table folder (replaced)")
    return p


def main(argv=None) -> int:
    args = _parser().parse_args(argv)
    sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
    from pyspark.sql import SparkSession

    from spokes.plans import jobs
    from spokes.plans.common import enriched_from_tables
    from spokes.sinks.writers import publish_partitioned

    spark = SparkSession.builder.appName(f"spokes-{args.command}").getOrCreate()
    if args.command == "publish":
        publish_partitioned(enriched_from_tables(spark, args.tables), args.out, "start_date")
        print(f"published {args.out}")
        return 0
    if args.archives:
        landed = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip")
                  .option("recursiveFileLookup", "true").load(args.archives))
        summary = jobs.run_reports_from_archives(spark, landed, args.out)
    elif args.tables:
        summary = jobs.run_reports_from_tables(spark, args.tables, args.out)
    else:
        summary = jobs.run_reports_from_published(spark, args.published, args.out)
    for row in summary.collect():
        print(f"{row.report}\t{row.rows}")
    return 0


if __name__ == "__main__":
    sys.exit(main())
