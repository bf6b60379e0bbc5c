"""Command-line jobs: ``python -m tripyard <job> <tables_dir> [--out DIR]``.

Jobs
----
star-build     build the star schema below --out
star-refresh   refresh the star schema below --out (incremental fact)
quality-suite  run the 21 data tests; exit status 1 when any fails
gated-job      land, gate, clean and report below --out; exit status 2 on a gate failure
merge-updates  merge the restatement feed into the fact stored at --out

Inputs are Parquet tables in <tables_dir>. ``--trip-files DIR`` reads the trips
from monthly files instead, ``--zone-csv FILE`` the zone lookup from a CSV file.
"""

from __future__ import annotations

import argparse
import sys

from tripyard.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tripyard")
    parser.add_argument("job", choices=["star-build", "star-refresh", "quality-suite",
                                        "gated-job", "merge-updates"])
    parser.add_argument("tables_dir")
    parser.add_argument("--out", default=None, help="output folder (shared storage)")
    parser.add_argument("--trip-files", default=None, help="folder of monthly trip files")
    parser.add_argument("--zone-csv", default=None, help="zone lookup as a CSV file")
    parser.add_argument("--master", default=None)
    args = parser.parse_args(argv)
    if args.job != "quality-suite" and not args.out:
        parser.error(f"{args.job} needs --out")
    spark = build_session(args.master)

    from tripyard.plans import checks, jobs, merge
    from tripyard.plans.model import TripModel
    from tripyard.sources.readers import TripTables

    tables = TripTables(spark, args.tables_dir, args.trip_files, args.zone_csv)
    if args.job in ("star-build", "star-refresh"):
        jobs.run_star_schema(spark, TripModel(spark, tables), args.out).show(truncate=False)
        return 0
    if args.job == "quality-suite":
        result = checks.quality_suite(spark, tables).collect()
        for row in result:
            print(f"{row['table_name']}.{row['column_name']} {row['rule']}: {row['failures']}")
        return 0 if all(r["passed"] for r in result) else 1
    if args.job == "gated-job":
        try:
            jobs.run_gated_batch_job(spark, tables, args.out).show(truncate=False)
        except jobs.GateFailure as err:
            err.summary.show(truncate=False)
            print(str(err), file=sys.stderr)
            return 2
        return 0
    merge.merge_restatements(spark, args.out, TripModel(spark, tables).tables.updates)
    return 0


if __name__ == "__main__":
    sys.exit(main())
