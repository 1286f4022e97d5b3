"""Command line: ``spark-submit -m ordermill <command> ...`` or ``python -m ordermill ...``.

Commands:
  convert  <root> [--overwrite] [--strict] [--expect T ...]
                                              dump folder -> <batch>/<table>.csv
  load     <root> <out>                       dump folder -> typed Parquet tables
  validate <tables>                           constraint, key and reference checks
  reports  <tables> <out>                     all twenty-two reports, one output each
  export   <tables> <out> [--overwrite]       typed tables -> CSV folders

``<tables>`` is a folder of ``dss_<table>.parquet`` files. Each command prints its status
rows; the exit code is 1 when any file or table failed.
"""

from __future__ import annotations

import argparse
import sys

from ordermill.session import build_session


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="ordermill")
    sub = parser.add_subparsers(dest="command", required=True)
    c = sub.add_parser("convert")
    c.add_argument("root")
    c.add_argument("--overwrite", action="store_true")
    c.add_argument("--strict", action="store_true")
    c.add_argument("--expect", nargs="*", default=None, help="table names every batch should hold")
    ld = sub.add_parser("load")
    ld.add_argument("root")
    ld.add_argument("out")
    v = sub.add_parser("validate")
    v.add_argument("tables")
    r = sub.add_parser("reports")
    r.add_argument("tables")
    r.add_argument("out")
    e = sub.add_parser("export")
    e.add_argument("tables")
    e.add_argument("out")
    e.add_argument("--overwrite", action="store_true")
    args = parser.parse_args(argv)

    from ordermill.plans import conversion, export, loading, suites, validation
    from ordermill.sources.tables import load_tables

    spark = build_session(master=None, shuffle_partitions=None)
    failed = False
    if args.command == "convert":
        rows = conversion.convert_folder(spark, args.root, overwrite=args.overwrite, strict=args.strict,
                                         expected=args.expect).collect()
        failed = any(r.status in ("failed", "missing") for r in rows)
    elif args.command == "load":
        rows = loading.load_typed_tables(spark, args.root, args.out).collect()
    elif args.command == "validate":
        t = load_tables(spark, args.tables)
        rows = (validation.constraint_violations(t).collect() + validation.key_uniqueness(t).collect()
                + validation.orphan_references(t).collect())
    elif args.command == "reports":
        rows = suites.run_report_suite(spark, load_tables(spark, args.tables), args.out).collect()
    else:
        rows = export.export_tables_csv(spark, load_tables(spark, args.tables), args.out,
                                        overwrite=args.overwrite).collect()
    for row in rows:
        print("\t".join("" if v is None else str(v) for v in row))
    spark.stop()
    return 1 if failed else 0


if __name__ == "__main__":
    sys.exit(main())
