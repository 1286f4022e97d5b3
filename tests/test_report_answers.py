"""Reports over a handful of made-up rows, with answers worked out by hand."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from ordermill.plans import reports

D = dt.date


@pytest.fixture(scope="module")
def small(spark):
    def table(columns: str, *rows):
        return spark.createDataFrame([tuple(Decimal(v) if isinstance(v, float) else v for v in r) for r in rows], columns)

    money = "decimal(15,2)"
    late, early = (D(1993, 5, 1), D(1993, 5, 9)), (D(1993, 5, 9), D(1993, 5, 1))
    line = lambda order, part, supplier, quantity, price, discount, ship, commit, receipt, flag, mode: (
        order, part, supplier, quantity, price, discount, ship, commit, receipt, flag, mode, "DELIVER IN PERSON")
    return {
        "region": table("r_regionkey long, r_name string", (0, "ASIA"), (1, "EUROPE")),
        "nation": table("n_nationkey long, n_name string, n_regionkey long", (0, "NORTH", 0), (1, "SOUTH", 0), (2, "WEST", 1)),
        "supplier": table(f"s_suppkey long, s_name string, s_address string, s_nationkey long, s_phone string, s_acctbal {money}, s_comment string",
                          (1, "one", "a1", 0, "", 0.0, ""), (2, "two", "a2", 1, "", 0.0, None), (3, "three", "a3", 2, "", 0.0, "Customer has Complaints")),
        "customer": table(f"c_custkey long, c_name string, c_address string, c_nationkey long, c_phone string, c_acctbal {money}, c_mktsegment string, c_comment string",
                          (1, "ann", "", 0, "", 0.0, "BUILDING", ""), (2, "bo", "", 1, "", 0.0, "BUILDING", ""), (3, "cy", "", 2, "", 0.0, "MACHINERY", "")),
        "part": table("p_partkey long, p_name string, p_brand string, p_type string, p_size int, p_container string",
                      (1, "green stone", "B1", "ECONOMY TIN", 1, "JAR"), (2, "red stone", "B2", "SMALL TIN", 2, None), (3, "blue", "Brand#12", "X", 3, "SM BOX")),
        "partsupp": table(f"ps_partkey long, ps_suppkey long, ps_availqty int, ps_supplycost {money}",
                          (1, 1, 1, 2.0), (1, 2, 1, 3.0), (1, 3, 1, 4.0), (2, 2, 1, 1.0), (3, 3, 1, 1.0)),
        "orders": table("o_orderkey long, o_custkey long, o_orderdate date, o_orderpriority string, o_orderstatus string, o_shippriority int",
                        (1, 1, D(1995, 2, 1), "1-URGENT", "F", 0), (2, 2, D(1995, 3, 1), "5-LOW", "F", 0), (3, 1, D(1996, 5, 1), "5-LOW", "O", 0),
                        (4, 3, D(1992, 5, 1), "5-LOW", "F", 0), (5, 2, D(1993, 4, 1), "5-LOW", "F", 0)),
        "lineitem": table(f"l_orderkey long, l_partkey long, l_suppkey long, l_quantity {money}, l_extendedprice {money}, l_discount {money}, "
                          "l_shipdate date, l_commitdate date, l_receiptdate date, l_returnflag string, l_shipmode string, l_shipinstruct string",
                          line(1, 1, 1, 10.0, 100.0, 0.1, D(1995, 3, 20), D(1995, 3, 10), D(1995, 3, 25), "R", "MAIL"),
                          line(1, 2, 2, 5.0, 200.0, 0.0, D(1995, 4, 1), D(1995, 4, 3), D(1995, 4, 5), "N", "SHIP"),
                          line(2, 1, 2, 1.0, 50.0, 0.0, D(1995, 3, 10), D(1995, 3, 1), D(1995, 3, 12), "R", "MAIL"),
                          line(3, 1, 3, 2.0, 300.0, 0.0, D(1996, 6, 1), D(1996, 7, 1), D(1996, 6, 3), "N", "RAIL"),
                          line(4, 3, 3, 5.0, 10.0, 0.0, D(1992, 6, 1), D(1992, 7, 1), D(1992, 6, 3), "A", "AIR"),
                          line(5, 2, 1, 1.0, 7.0, 0.0, D(1993, 4, 20), *late, "A", "RAIL"),
                          line(5, 2, 2, 1.0, 7.0, 0.0, D(1993, 4, 20), *early, "A", "RAIL")),
    }


ANSWERS = [
    ("q03_shipping_priority", {}, [(1, 290, D(1995, 2, 1), 0)]),
    ("q04_order_priority", {"start": "1995-01-01"}, [("1-URGENT", 1), ("5-LOW", 1)]),
    ("q05_local_supplier_volume", {"region": "ASIA", "start": "1995-01-01"}, [("NORTH", 90), ("SOUTH", 50)]),
    ("q07_volume_shipping", {"nation1": "NORTH", "nation2": "SOUTH"}, [("SOUTH", "NORTH", 1995, 200)]),
    ("q08_market_share", {"nation": "SOUTH", "region": "ASIA", "part_type": "ECONOMY TIN"}, [(1995, pytest.approx(50 / 140)), (1996, 0)]),
    ("q09_product_profit", {"color": "green"}, [("NORTH", 1995, 70), ("SOUTH", 1995, 47), ("WEST", 1996, 292)]),
    ("q12_shipping_modes", {"start": "1995-01-01"}, [("SHIP", 1, 0)]),
    ("q16_parts_supplier", {"sizes": (1, 2)}, [("B1", "ECONOMY TIN", 1, 2), ("B2", "SMALL TIN", 2, 1)]),
    ("q19_discounted_revenue", {}, [(10,)]),
    ("q20_part_promotion", {"color": "green", "start": "1995-01-01", "nation": "SOUTH"}, [("two", "a2")]),
    ("q21_waiting_suppliers", {"nation": "NORTH"}, [("one", 1)]),
]


@pytest.mark.parametrize("name, parameters, answer", ANSWERS, ids=[a[0] for a in ANSWERS])
def test_report_answer(small, name, parameters, answer):
    assert [tuple(r) for r in reports.REPORTS[name](small, **parameters).collect()] == answer


def test_returned_items(small):
    rows = reports.q10_returned_items(small, start="1995-01-01").collect()
    assert [(r["c_custkey"], r["revenue"]) for r in rows] == [(1, 90), (2, 50)]


def test_repeated_customers_and_orders_form_one_group(spark):
    # customer 1 and order 10 are stored twice, customer 2 has no order, and one order mentions both words
    customer = spark.createDataFrame([(1, "ann"), (1, "ann"), (2, "bo"), (3, "cy")], "c_custkey long, c_name string")
    orders = spark.createDataFrame(
        [(10, 1, D(1995, 1, 1), 5, "x"), (10, 1, D(1995, 1, 1), 5, "x"), (11, 3, D(1995, 1, 2), 6, "y"), (12, 3, D(1995, 1, 2), 7, "special requests"),
         (None, 3, None, None, "z")],
        "o_orderkey long, o_custkey long, o_orderdate date, o_totalprice int, o_comment string")
    lineitem = spark.createDataFrame([(10, 200), (10, 100), (11, 250), (12, 251)], "l_orderkey long, l_quantity int")
    t = {"customer": customer, "orders": orders, "lineitem": lineitem}
    assert [tuple(r) for r in reports.q13_customer_distribution(t).collect()] == [(4, 1), (1, 1), (0, 1)]
    assert [tuple(r) for r in reports.q18_large_volume_customer(t).collect()] == [
        ("cy", 3, 12, D(1995, 1, 2), 7, 251), ("ann", 1, 10, D(1995, 1, 1), 5, 1200)]


def test_top_suppliers_of_a_quarter(small):
    assert [(r["s_suppkey"], r["total_revenue"]) for r in reports.q15_top_supplier(small, start="1995-01-01").collect()] == [(1, 90)]
    assert [r["s_suppkey"] for r in reports.q15_top_supplier(small, start="1993-04-01").collect()] == [1, 2]


def test_stock_fraction_is_exact(small):
    # supplier two holds 3 and 1 of a total of 4: exactly a quarter doesn't exceed a quarter
    assert [r[0] for r in reports.q11_important_stock(small, "SOUTH", "0.25").collect()] == [1]
    assert [r[0] for r in reports.q11_important_stock(small, "SOUTH", "0.2499999999").collect()] == [1, 2]


def test_values_end_where_the_line_does(spark):
    from pyspark.sql import functions as F
    from pyspark.sql import types as T

    from ordermill.functions.parsing import parse_exact

    # deliberately malformed numbers
    rows = spark.createDataFrame([("12",), ("12\r",), ("12\n",), (" 12",)], "v string")
    assert [r[0] for r in rows.select(parse_exact(F.col("v"), T.IntegerType())).collect()] == [12, None, None, None]
