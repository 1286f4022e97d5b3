"""CSV export: exact round trip, quoting rules, rerun safety."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from pathlib import Path

from ordermill import jobs, schemas
from ordermill.plans import export
from ordermill.plans.sql import read_sql
from ordermill.sources.tables import conform, load_tables
from tests.conftest import assert_same_rows, normalize


def test_export_counts_match_reference(spark, odd, tmp_path):
    assert_same_rows(jobs.export_tables_csv(spark, odd, str(tmp_path / "out")), read_sql("exported_table_rows"), odd)


def test_export_round_trips_every_table(spark, odd, tmp_path):
    out = str(tmp_path / "out")
    tables = load_tables(spark, odd)
    export.export_tables_csv(spark, tables, out).collect()
    for name in schemas.TABLES:
        back = spark.read.schema(schemas.struct_type(name)).csv(
            f"{out}/dss_{name}", quote='"', escape='"', ignoreLeadingWhiteSpace=False,
            ignoreTrailingWhiteSpace=False, multiLine=True)
        assert normalize(back.collect()) == normalize(tables[name].collect()), name


def test_export_rerun_skips_complete_folders(spark, sf0001, tmp_path):
    out = str(tmp_path / "out")
    first = {r.table_name: r.status for r in jobs.export_tables_csv(spark, sf0001, out).collect()}
    again = {r.table_name: (r.status, r.rows) for r in jobs.export_tables_csv(spark, sf0001, out).collect()}
    assert set(first.values()) == {"written"}
    assert set(again.values()) == {("skipped", None)}


def test_export_text_rules(spark, tmp_path):
    # made-up rows covering NULL, the empty string, quotes, commas, blanks and Unicode
    rows = [(1, "Supplier#1", "12, Main \"A\" St", 3, None, Decimal("5.00"), ""),
            (2, "  Ünïcode name ", "plain", 4, "11-222-333-4444", Decimal("-0.50"), "x")]
    df = conform(spark.createDataFrame(rows, "s_suppkey long, s_name string, s_address string, "
                                             "s_nationkey long, s_phone string, s_acctbal decimal(15,2), "
                                             "s_comment string"), "supplier")
    out = str(tmp_path / "out")
    export.export_tables_csv(spark, {"supplier": df}, out, names=["supplier"]).collect()
    text = "".join(p.read_text(encoding="utf-8") for p in sorted(Path(out, "dss_supplier").glob("part-*")))
    assert sorted(text.splitlines()) == sorted([
        '1,Supplier#1,"12, Main ""A"" St",3,,5.00,""',
        "2,  Ünïcode name ,plain,4,11-222-333-4444,-0.50,x",
    ])


def test_dates_are_iso(spark, tmp_path):
    df = spark.createDataFrame([(dt.date(1995, 3, 5),)], "d date")
    assert export.csv_ready(df).collect()[0].d == "1995-03-05"


def test_empty_strings_and_nulls_round_trip(spark, tmp_path):
    from ordermill.plans.conversion import CSV_READ

    # made-up rows: NULL, empty string, blanks and a quote in the same text column
    rows = [(0, "AFRICA", None), (1, "AMERICA", ""), (2, "ASIA", "  "), (3, 'EU"RO', "a,b")]
    df = conform(spark.createDataFrame(rows, "r_regionkey long, r_name string, r_comment string"), "region")
    out = str(tmp_path / "out")
    export.export_tables_csv(spark, {"region": df}, out, names=["region"]).collect()
    back = spark.read.schema(schemas.struct_type("region")).options(**CSV_READ).csv(f"{out}/dss_region")
    assert sorted(back.collect()) == sorted(df.collect())
