"""Typed table loading, views and parameterised SQL."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ordermill import schemas
from ordermill.plans import reports
from ordermill.sources.tables import load_tables, run_sql


def test_tables_have_declared_types(spark, sf001):
    t = load_tables(spark, sf001)
    for name in schemas.TABLES:
        assert [(f.name, f.dataType) for f in t[name].schema] == \
               [(f.name, f.dataType) for f in schemas.struct_type(name)], name


def test_schema_has_61_columns_and_lengths():
    assert sum(schemas.width(n) for n in schemas.TABLES) == 61
    assert schemas.columns("customer")[1].max_length == 25
    assert schemas.columns("lineitem")[15].max_length == 44
    assert schemas.columns("orders")[0].spark_type.simpleString() == "bigint"
    assert schemas.columns("part")[5].spark_type.simpleString() == "int"


def test_parameterised_sql_matches_report(spark, sf001):
    t = load_tables(spark, sf001)
    text = """
        SELECT CAST(sum(l_extendedprice * l_discount) AS DECIMAL(38,4)) AS revenue
        FROM lineitem
        WHERE l_shipdate >= :start AND l_shipdate < add_months(:start, 12)
          AND l_discount BETWEEN :discount - 0.01 AND :discount + 0.01 AND l_quantity < :quantity
    """
    got = run_sql(spark, t, text, start=dt.date(1995, 1, 1), discount=Decimal("0.06"),
                  quantity=Decimal("24")).collect()[0].revenue
    want = reports.q06_forecast_revenue(t, start="1995-01-01", discount="0.06", quantity="24").collect()[0].revenue
    assert got == want and got is not None
    for view in schemas.TABLES:
        spark.catalog.dropTempView(view)


def test_bucketed_tables_join_orders_without_shuffle(spark, sf001, tmp_path):
    from ordermill.sources.tables import catalog_tables, save_bucketed
    from tests.conftest import plan_text

    save_bucketed(spark, load_tables(spark, sf001), "bucketed_check", 8, location=str(tmp_path / "db"))
    t = catalog_tables(spark, "bucketed_check")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        df = reports.q18_large_volume_customer(t)
        plan = plan_text(df)
        rows = df.collect()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    assert "SortMergeJoin" in plan
    assert "hashpartitioning(l_orderkey" not in plan and "hashpartitioning(o_orderkey" not in plan
    want = reports.q18_large_volume_customer(load_tables(spark, sf001)).collect()
    assert rows == want
    spark.sql("DROP DATABASE bucketed_check CASCADE")
