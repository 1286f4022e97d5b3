"""Report suite, parameter sweep and concurrent streams."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from ordermill import jobs
from ordermill.plans import reports, suites
from ordermill.plans.sql import read_sql
from ordermill.sources.tables import load_tables
from tests.conftest import assert_same_rows


def test_sweep_matches_reference(spark, sf001):
    got = assert_same_rows(jobs.sweep_report_parameters(spark, sf001), read_sql("forecast_revenue_sweep"), sf001)
    assert len(got) == 80
    assert any(r[3] is not None for r in got)


def test_sweep_agrees_with_single_report(spark, sf001):
    t = load_tables(spark, sf001)
    grid = suites.forecast_revenue_grid(spark, [dt.date(1995, 1, 1)], [Decimal("0.06")], [Decimal("24")])
    swept = suites.sweep_forecast_revenue(t["lineitem"], grid).collect()[0].revenue
    single = reports.q06_forecast_revenue(t, start="1995-01-01", discount="0.06", quantity="24").collect()[0].revenue
    assert swept == single


def test_sweep_keeps_sets_without_lines(spark, sf001):
    t = load_tables(spark, sf001)
    grid = suites.forecast_revenue_grid(spark, [dt.date(1900, 1, 1)], [Decimal("0.06")], [Decimal("24")])
    rows = suites.sweep_forecast_revenue(t["lineitem"], grid).collect()
    assert len(rows) == 1 and rows[0].revenue is None


def test_report_suite_writes_every_report(spark, sf001, tmp_path):
    out = str(tmp_path / "suite")
    rows = {r.report: r.rows for r in jobs.run_report_suite(spark, sf001, out).collect()}
    assert set(rows) == set(reports.REPORTS)
    for single in ("q06_forecast_revenue", "q14_promotion_effect", "q17_small_quantity_revenue",
                   "q19_discounted_revenue"):
        assert rows[single] == 1
    t = load_tables(spark, sf001)
    assert rows["q13_customer_distribution"] == reports.q13_customer_distribution(t).count()
    written = spark.read.parquet(f"{out}/q01_pricing_summary").collect()
    assert [(r.l_returnflag, r.l_linestatus) for r in written] == sorted((r.l_returnflag, r.l_linestatus)
                                                                         for r in written)


def test_streams_run_every_report_per_stream(spark, sf0001):
    rows = suites.report_throughput_streams(spark, load_tables(spark, sf0001), streams=2).collect()
    assert len(rows) == 44
    for stream in (1, 2):
        assert sorted(r.report for r in rows if r.stream == stream) == sorted(reports.REPORTS)
    orders = {s: [r.report for r in sorted(rows, key=lambda r: r.position) if r.stream == s] for s in (1, 2)}
    assert orders[1] != orders[2]


def test_report_suite_counts_match_reference(spark, odd, tmp_path):
    from ordermill.plans import reports

    got = {r["report"]: r["rows"] for r in jobs.run_report_suite(spark, odd, str(tmp_path / "suite")).collect()}
    t = load_tables(spark, odd)
    assert got == {name: report(t).count() for name, report in reports.REPORTS.items()}


def test_stream_parameters_come_from_the_data(spark, sf0001):
    t = load_tables(spark, sf0001)
    domain = suites.parameter_domain(t)
    nations = {r.n_name for r in t["nation"].collect()}
    assert set(domain["nations"]) <= nations and len(domain["nations"]) == len(nations)
    params = suites.stream_parameters(3, domain)
    assert params["q07_volume_shipping"]["nation1"] in nations
    assert params == suites.stream_parameters(3, domain)
    assert set(params) == set(reports.REPORTS)


def test_differing_rows_counts_surplus_copies_and_tolerates_rounding(spark):
    table = lambda *rows: spark.createDataFrame(rows, "a string, x double")
    same = [("u", 1.0), ("u", 1.0), ("u", 2.0), (None, None), ("v", None)]
    count = suites.differing_rows
    assert count(table(*same), table(*reversed(same))) == 0
    assert count(table(*same), table(*same[1:])) == 1
    assert count(table(("u", 1.0)), table(("u", 1.0 + 1e-12))) == 0
    assert count(table(("u", 1.0)), table(("u", 1.001))) == 2
    assert count(table(("u", None)), table(("u", 0.0))) == 2
    assert count(table(("U", 1.0), ("w", 1.0)), table(("u", 1.0))) == 3
    assert count(table(*same).select("a"), table(*same, *same).select("a")) == 5
    assert count(table(*same).where("false"), table(*same).where("false")) == 0
