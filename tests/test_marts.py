"""The wide order-line table, against reference SQL and with missing and repeated rows made up for the test."""

from __future__ import annotations

from ordermill.plans import marts
from ordermill.plans.sql import read_sql
from ordermill.sources.tables import Tables, load_tables
from tests.conftest import assert_same_rows


def test_order_lines_equal_reference(spark, sf001):
    assert_same_rows(marts.order_lines(load_tables(spark, sf001)), read_sql("order_lines"), sf001)


def test_each_line_gives_one_row_with_missing_and_repeated_rows(spark, sf0001):
    t = load_tables(spark, sf0001)
    lines = t["lineitem"].limit(200).checkpoint()
    lines = lines.unionAll(lines.limit(5))
    doubled = {name: t[name].unionAll(t[name]) for name in t if name != "lineitem"}
    known = marts.order_lines(Tables({**doubled, "lineitem": lines}))
    assert known.count() == 205 and known.where("cust_region is null or supp_region is null or p_brand is null or profit is null").count() == 0
    without = {name: t[name].limit(0) if name in ("customer", "partsupp") else t[name] for name in t}
    rows = marts.order_lines(Tables({**without, "lineitem": lines})).collect()
    assert len(rows) == 205
    for r in rows:
        assert r.c_mktsegment is r.cust_nation is r.cust_region is r.profit is None
        assert None not in (r.o_custkey, r.o_orderdate, r.supp_nation, r.supp_region, r.p_type, r.revenue)
