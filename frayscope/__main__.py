"""Run one job over a data folder from the command line.

    python -m frayscope list
    python -m frayscope build_panel /data/folder --show 20
    python -m frayscope region_incident_counts /data/folder --output /data/out/region_counts

With ``--output`` the result is written as Parquet (replacing earlier
output there); otherwise ``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import sys

from frayscope.plans import events, forecasts, indicators, model, panel, snapshot, spatial, trends

MODULES = (events, indicators, panel, spatial, model, forecasts, snapshot, trends)


def jobs() -> dict:
    """Job name -> function of (spark, data folder), from the ``JOBS`` list
    of each plans module."""
    found = {}
    for module in MODULES:
        for name in getattr(module, "JOBS", ()):
            found[name] = getattr(module, name)
    return found


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="frayscope", description=__doc__, formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", help="job name, or 'list'")
    parser.add_argument("data_dir", nargs="?", help="folder holding the input tables")
    parser.add_argument("--output", help="write the result as Parquet here")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    args = parser.parse_args(argv)

    table = jobs()
    if args.job == "list":
        for name in sorted(table):
            print(name)
        return 0
    if args.job not in table or not args.data_dir:
        parser.error(f"unknown job or missing data folder: {args.job}")

    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"frayscope-{args.job}").getOrCreate()
    result = table[args.job](spark, args.data_dir)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
