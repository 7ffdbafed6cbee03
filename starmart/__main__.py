"""Command line for the mart's three routine tasks.

    python -m starmart generate --out DIR [--scale 1.0] [--seed 1]
    python -m starmart load --sources DIR --warehouse DIR [--loaded-at "YYYY-MM-DD HH:MM:SS"]
    python -m starmart check --warehouse DIR

``generate`` writes a synthetic delivery of the eight sources, ``load`` loads
a delivery into a warehouse (first or repeat load; rerunning the same
delivery with the same load time is safe), and ``check`` prints the failure
count of each of the mart's 32 data checks and exits non-zero if any fails.
The same module runs under ``spark-submit``.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from starmart.session import configure


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="starmart")
    sub = parser.add_subparsers(dest="command", required=True)
    gen = sub.add_parser("generate", help="write a synthetic delivery")
    gen.add_argument("--out", required=True)
    gen.add_argument("--scale", type=float, default=1.0)
    gen.add_argument("--seed", type=int, default=1)
    load = sub.add_parser("load", help="load a delivery into a warehouse")
    load.add_argument("--sources", required=True)
    load.add_argument("--warehouse", required=True)
    load.add_argument("--loaded-at", default=None, help="load time; defaults to now (UTC)")
    check = sub.add_parser("check", help="run the data checks on a loaded warehouse")
    check.add_argument("--warehouse", required=True)
    args = parser.parse_args(argv)

    spark = configure(SparkSession.builder.appName(f"starmart-{args.command}").getOrCreate())
    if args.command == "generate":
        from starmart.sources.synthetic import write_sources

        write_sources(spark, args.out, scale=args.scale, seed=args.seed)
        return 0

    from starmart.plans.mart import Mart, refresh
    from starmart.sources import Sources, TableStore

    if args.command == "load":
        loaded_at = args.loaded_at or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
        mart = refresh(Sources(spark, args.sources), TableStore(spark, args.warehouse), loaded_at)
        print(f"loaded {args.sources} at {loaded_at}: {mart.fact().count()} fact rows")
        return 0

    from starmart.plans.checks import mart_quality_report
    from starmart.plans.schemas import CORE_TABLES

    mart = Mart(TableStore(spark, args.warehouse))
    report = mart_quality_report({name: mart.table(name) for name in CORE_TABLES}).orderBy("table_name", "check_name")
    rows = report.collect()
    for r in rows:
        print(f"{r.table_name:16s} {r.check_name:32s} {r.failures}")
    return 1 if any(r.failures for r in rows) else 0


if __name__ == "__main__":
    sys.exit(main())
