"""Validation jobs against reference SQL, on regular and irregular data."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ordermill import jobs
from ordermill.plans import validation
from ordermill.plans.sql import read_sql
from ordermill.sources.tables import load_tables
from tests.conftest import assert_same_rows

CASES = [
    (jobs.check_constraints, "constraint_violations"),
    (jobs.check_key_uniqueness, "key_uniqueness"),
    (jobs.check_references, "orphan_references"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_validation_matches_reference(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), read_sql(sql), folder)


def test_constraints_cover_all_61_columns(spark, odd):
    rows = jobs.check_constraints(spark, odd).collect()
    assert len(rows) == 61
    assert sum(r.null_violations for r in rows) > 0
    assert sum(r.length_violations for r in rows) > 0


def test_key_uniqueness_counts_repeats_on_irregular_data(spark, odd):
    rows = {r.table_name: r for r in jobs.check_key_uniqueness(spark, odd).collect()}
    li = rows["dss_lineitem"]
    assert li.exact_repeat_rows > 0
    assert li.repeated_key_rows >= li.exact_repeat_rows


def test_order_totals_are_reconciled(spark):
    # made-up orders: right, half a cent off, wrong, without lines, and with a line sent twice
    orders = spark.createDataFrame([(1, "10.01"), (2, "5.00"), (3, "9.99"), (4, "1.00"), (5, "6.00")], "o_orderkey long, p string")
    orders = orders.select("o_orderkey", F.col("p").cast("decimal(15,2)").alias("o_totalprice"))
    lines = [(1, 1, "10.01", "0"), (2, 1, "10.01", "0.50"), (3, 1, "10.01", "0"), (5, 1, "6.00", "0"), (5, 1, "6.00", "0"), (9, 1, "1", "0")]
    lines = spark.createDataFrame(lines, "l_orderkey long, l_linenumber int, p string, d string").select(
        "l_orderkey", "l_linenumber", F.col("p").cast("decimal(15,2)").alias("l_extendedprice"),
        F.col("d").cast("decimal(15,2)").alias("l_discount"), F.lit(0).cast("decimal(15,2)").alias("l_tax"))
    rows = validation.order_total_differences({"orders": orders, "lineitem": lines}).collect()
    assert {(r.o_orderkey, r.lines, r.repeated_lines, str(r.difference)) for r in rows} == {
        (3, 1, 0, "-0.020000"), (4, 0, 0, "1.000000"), (5, 2, 1, "-6.000000")}


def test_references_count_composite_keys_once(spark, odd):
    plan = validation.orphan_references(load_tables(spark, odd))
    plan.collect()
    text = plan._jdf.queryExecution().executedPlan().toString()
    assert "ReusedExchange" in text
