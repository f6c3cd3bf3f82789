"""Command-line entry points of the loading jobs.

    python -m alertlake load-day   --run-date 2025-03-30 --raw-root RAW --warehouse WH
    python -m alertlake backfill   --start 2025-03-01 --end 2025-03-31 --raw-root RAW --warehouse WH
    python -m alertlake load-zones --zones RAW/zones.json --warehouse WH
    python -m alertlake catch-up   --landing RAW/landed --warehouse WH --checkpoint CKPT

``--raw-root`` holds one JSON array per landing day (``<day>.json``) or, with
``--layout json_lines``, landed JSON lines under ``batch_date=<day>/``.
Table locations default to the layout under ``--warehouse``; each can be
overridden (``--staging``, ``--production``, ``--zone-lookup``).
"""

from __future__ import annotations

import argparse
import dataclasses
import sys

from alertlake.plans import loads
from alertlake.plans.tables import TableLocations
from alertlake.session import build_session


def _tables(args) -> TableLocations:
    tables = TableLocations.under(args.warehouse)
    overrides = {
        k: v
        for k, v in (("staging", args.staging), ("production", args.production), ("zone_lookup", args.zone_lookup))
        if v
    }
    return dataclasses.replace(tables, **overrides)


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="alertlake")
    sub = parser.add_subparsers(dest="command", required=True)
    for name in ("load-day", "backfill", "load-zones", "catch-up"):
        p = sub.add_parser(name)
        p.add_argument("--warehouse", required=True)
        p.add_argument("--staging")
        p.add_argument("--production")
        p.add_argument("--zone-lookup")
        p.add_argument("--master")
        if name in ("load-day", "backfill"):
            p.add_argument("--raw-root", required=True)
            p.add_argument("--layout", default="day_files", choices=["day_files", "json_lines"])
        if name == "load-day":
            p.add_argument("--run-date", required=True)
        if name == "backfill":
            p.add_argument("--start", required=True)
            p.add_argument("--end", required=True)
        if name == "load-zones":
            p.add_argument("--zones", required=True)
            p.add_argument("--allow-empty", action="store_true")
        if name == "catch-up":
            p.add_argument("--landing", required=True)
            p.add_argument("--checkpoint", required=True)
            p.add_argument("--max-files-per-trigger", type=int)
    args = parser.parse_args(argv)
    spark = build_session(f"alertlake-{args.command}", master=args.master)
    tables = _tables(args)

    from alertlake.sources.features import read_batches, read_zone_json

    if args.command == "load-day":
        raw = read_batches(spark, args.raw_root, args.run_date, args.run_date, layout=args.layout)
        print(loads.load_day(spark, raw, args.run_date, tables))
    elif args.command == "backfill":
        raw = read_batches(spark, args.raw_root, args.start, args.end, layout=args.layout)
        loads.backfill(spark, raw, args.start, args.end, tables).show(1000, truncate=False)
    elif args.command == "load-zones":
        loads.load_zones(spark, read_zone_json(spark, args.zones), tables, allow_empty=args.allow_empty)
    elif args.command == "catch-up":
        from pyspark.sql import types as T

        from alertlake.schemas import RAW_ALERT_FEATURE
        from alertlake.streaming import ingest_stream

        schema = T.StructType(RAW_ALERT_FEATURE.fields + [T.StructField("batch_date", T.DateType())])
        ingest_stream(spark, args.landing, schema, tables, args.checkpoint, fmt="json",
                      max_files_per_trigger=args.max_files_per_trigger).awaitTermination()
    return 0


if __name__ == "__main__":
    sys.exit(main())
