"""Typed loading of dumps and of converted CSV."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ordermill import schemas
from ordermill.plans import conversion, loading
from tests.test_conversion import make_folder

# Made-up order lines for the test; the second, third and fifth are deliberately malformed.
GOOD = "1|1|1|1|5.00|100.50|0.05|0.01|R|F|1995-01-02|1995-01-03|1995-01-04|NONE|AIR|fine|"
LINEITEM = "\n".join([
    GOOD,
    "2|1|1|2|abc|12,50|0.05|0.01|R|F|1995-02-30|1995-01-03|1995-01-04|NONE|AIR|bad numbers|",
    "3|1|1|3|5.00|",
    "",
    GOOD.replace("fine|", "fine|extra|more|"),
    GOOD,
]) + "\n"


def test_typed_load_counts_and_values(spark, tmp_path):
    root = make_folder(tmp_path / "in", {"b1/lineitem.tbl": LINEITEM, "b2/lineitem.tbl": GOOD + "\r\n",
                                          "b1/region.tbl": "0|AFRICA||\n1|AMERICA|note|\n"})
    out = str(tmp_path / "typed")
    stats = {r.table_name: r for r in loading.load_typed_tables(spark, root, out).collect()}
    assert set(stats) == {"lineitem", "region"}
    li = stats["lineitem"]
    assert (li.rows, li.bad_values, li.short_rows, li.long_rows) == (6, 3, 1, 1)
    rows = spark.read.parquet(f"{out}/lineitem").orderBy("l_orderkey", "l_linenumber").collect()
    assert [r.l_orderkey for r in rows] == [1, 1, 1, 1, 2, 3]
    bad = [r for r in rows if r.l_orderkey == 2][0]
    assert (bad.l_quantity, bad.l_extendedprice, bad.l_shipdate) == (None, None, None)
    assert bad.l_commitdate == dt.date(1995, 1, 3)
    short = [r for r in rows if r.l_orderkey == 3][0]
    assert short.l_quantity == Decimal("5.00") and short.l_extendedprice is None and short.l_comment is None
    loaded = spark.read.parquet(f"{out}/lineitem").schema
    assert [(f.name, f.dataType) for f in loaded] == [(f.name, f.dataType) for f in schemas.struct_type("lineitem")]
    regions = {r.r_regionkey: r.r_comment for r in spark.read.parquet(f"{out}/region").collect()}
    assert regions == {0: None, 1: "note"}


def test_converted_csv_loads_like_the_dump(spark, tmp_path):
    root = make_folder(tmp_path / "in", {"b1/lineitem.tbl": LINEITEM})
    conversion.convert_folder(spark, root).collect()
    from_dump = loading.load_typed_tables(spark, root, str(tmp_path / "a")).collect()[0]
    from_csv = loading.load_converted_csv(spark, root, str(tmp_path / "b")).collect()[0]
    assert (from_csv.rows, from_csv.bad_values) == (from_dump.rows, from_dump.bad_values)
    a = spark.read.parquet(str(tmp_path / "a" / "lineitem"))
    b = spark.read.parquet(str(tmp_path / "b" / "lineitem"))
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
