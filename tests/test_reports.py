"""Every report against its reference SQL, on the regular and the irregular data."""

from __future__ import annotations

import pytest
from pyspark.sql import types as T

from ordermill.plans import reports
from ordermill.plans.sql import REPORT_SQL, read_sql
from ordermill.sources.tables import load_tables
from tests.conftest import assert_same_rows, plan_text

EXPECTED_TYPES = {
    "q01_pricing_summary": ["string", "string", "decimal(38,2)", "decimal(38,2)", "decimal(38,4)",
                            "decimal(38,6)", "double", "double", "double", "bigint"],
    "q03_shipping_priority": ["bigint", "decimal(38,4)", "date", "int"],
    "q06_forecast_revenue": ["decimal(38,4)"],
    "q07_volume_shipping": ["string", "string", "int", "decimal(38,4)"],
    "q08_market_share": ["int", "double"],
    "q11_important_stock": ["bigint", "decimal(38,2)"],
    "q13_customer_distribution": ["bigint", "bigint"],
    "q18_large_volume_customer": ["string", "bigint", "bigint", "date", "decimal(15,2)", "decimal(38,2)"],
    "q22_sales_opportunity": ["string", "bigint", "decimal(38,2)"],
}


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_report_matches_reference(spark, request, name, which):
    folder = request.getfixturevalue(which)
    df = reports.REPORTS[name](load_tables(spark, folder))
    ordered = name in {"q01_pricing_summary", "q03_shipping_priority", "q10_returned_items",
                       "q18_large_volume_customer", "q21_waiting_suppliers", "q02_min_cost_supplier"}
    assert_same_rows(df, read_sql(REPORT_SQL[name]), folder, ordered=ordered)
    if name in EXPECTED_TYPES:
        assert [f.dataType.simpleString() for f in df.schema.fields] == EXPECTED_TYPES[name]


def test_reports_have_rows_at_default_parameters(spark, sf001):
    t = load_tables(spark, sf001)
    empty = [n for n, fn in reports.REPORTS.items() if fn(t).count() == 0]
    assert empty == []


def test_no_python_udf_or_cartesian_product(spark, sf001):
    t = load_tables(spark, sf001)
    for name, fn in reports.REPORTS.items():
        plan = fn(t)._jdf.queryExecution().executedPlan().toString()
        assert "CartesianProduct" not in plan, name
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name


def test_date_filter_reaches_the_scan(spark, sf001):
    df = reports.q06_forecast_revenue(load_tables(spark, sf001))
    plan = plan_text(df)
    assert "GreaterThanOrEqual(l_shipdate,1994-01-01), LessThan(l_shipdate,1995-01-01)" in plan
    assert "ReadSchema: struct<l_quantity:decimal(15,2),l_extendedprice:decimal(15,2),l_discount:decimal(15,2),l_shipdate:date>" in plan
    assert T.DecimalType(38, 4) == df.schema["revenue"].dataType


@pytest.fixture(scope="module")
def doubled(spark, odd, tmp_path_factory):
    """The irregular tables with every row stored twice (as dumps sent twice load)."""
    folder = tmp_path_factory.mktemp("doubled")
    t = load_tables(spark, odd)
    for name in t:
        t[name].unionAll(t[name]).write.parquet(str(folder / f"dss_{name}.parquet"))
    return str(folder)


@pytest.mark.parametrize("name", sorted(REPORT_SQL))
def test_reports_keep_join_multiplicity_with_repeated_rows(spark, doubled, name):
    df = reports.REPORTS[name](load_tables(spark, doubled))
    assert_same_rows(df, read_sql(REPORT_SQL[name]), doubled)
