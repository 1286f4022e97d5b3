"""Line-level dump jobs against reference SQL, plus hand-built edge cases."""

from __future__ import annotations

import pytest

from ordermill import jobs
from ordermill.plans import dump_lines
from ordermill.plans.sql import read_sql
from tests.conftest import assert_same_rows

CASES = [
    (jobs.infer_field_count, "file_field_counts"),
    (jobs.profile_dump_quality, "dump_quality_profile"),
    (jobs.split_positional_fields, "positional_fields"),
    (jobs.parse_lenient_values, "lenient_lineitem_values"),
    (jobs.scan_inferred_types, "inferred_field_types"),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_line_jobs_match_reference(spark, request, job, sql, which):
    folder = request.getfixturevalue(which)
    assert_same_rows(job(spark, folder), read_sql(sql), folder)


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_plain_rewrite_matches_reference(spark, request, which):
    folder = request.getfixturevalue(which)
    lines = spark.read.parquet(f"{folder}/dump_lines.parquet")
    assert_same_rows(dump_lines.plain_rewrite(lines), read_sql("plain_delimited_lines"), folder)


def _lines(spark, rows):
    return spark.createDataFrame(rows, "file_name string, line_no long, line string")


# Made-up dump lines for the test, deliberately malformed, with a repeated blank line.
EDGE_LINES = [
    ("b1/t.tbl", 1, "1|plain|1.50|"),
    ("b1/t.tbl", 2, "2|comma, inside|2.00|\r"),
    ("b1/t.tbl", 3, '3|"quoted" word|007|'),
    ("b1/t.tbl", 4, "4| padded |4.00|"),
    ("b1/t.tbl", 5, "5||5.00|"),
    ("b1/t.tbl", 6, "6|short|"),
    ("b1/t.tbl", 7, "7|long|7.00|extra|"),
    ("b1/t.tbl", 8, "8|bad number|abc|"),
    ("b1/t.tbl", 9, "9|no closing pipe|9.00"),
    ("b1/t.tbl", 10, ""),
    ("b1/t.tbl", 10, ""),
    ("b1/t.tbl", 11, "\r"),
]


def test_field_counts_on_edge_lines(spark):
    got = {(r.n_fields, r.n_lines, r.width) for r in dump_lines.field_counts(_lines(spark, EDGE_LINES)).collect()}
    assert got == {(3, 7, 3), (2, 1, 3), (4, 1, 3), (0, 3, 3)}


def test_quality_profile_on_edge_lines(spark):
    rows = dump_lines.quality_profile(_lines(spark, EDGE_LINES)).collect()
    assert len(rows) == 1
    r = rows[0]
    # table "t" has no declared width, so short and long rows are not counted
    assert (r.lines, r.blank_lines, r.crlf_lines, r.no_closing_pipe, r.repeated_lines) == (12, 3, 2, 1, 1)
    assert r.max_line_chars == len("9|no closing pipe|9.00")


def test_inferred_types_on_edge_lines(spark):
    rows = [("b/x.tbl", 1, "1|5000000000|1.5|2024-02-29||a|"),
            ("b/x.tbl", 2, "-2|7|2|2024-03-01||1|"),
            ("b/x.tbl", 3, "3|8|x|2023-02-29|||")]
    got = {r.field_index: r.inferred_type for r in dump_lines.inferred_types(_lines(spark, rows)).collect()}
    assert got == {0: "int", 1: "bigint", 2: "string", 3: "string", 4: "string", 5: "string"}


def test_lenient_values_reject_inexact_text(spark):
    good = "1|2|3|4|1.00|2.50|0.05|0.01|R|F|1995-01-02|1995-01-03|1995-01-04|NONE|AIR|c|"
    bad = "x|2 |3|4.0|12,50|N/A|--|1.2.3|R|F|1995-02-30|95-01-03||NONE|AIR|c|"
    rows = dump_lines.lenient_values(_lines(spark, [("b/lineitem.tbl", 1, good), ("b/lineitem.tbl", 2, bad)])) \
        .orderBy("line_no").collect()
    assert rows[0].l_orderkey == 1 and str(rows[0].l_extendedprice) == "2.50"
    b = rows[1]
    assert (b.l_orderkey, b.l_partkey, b.l_linenumber, b.l_quantity, b.l_extendedprice, b.l_discount,
            b.l_tax, b.l_shipdate, b.l_commitdate, b.l_receiptdate) == (None,) * 10
    assert b.l_suppkey == 3 and b.l_returnflag == "R"


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_arrival_lateness_matches_reference(spark, request, which):
    folder = request.getfixturevalue(which)
    got = assert_same_rows(jobs.dump_arrival_lateness(spark, folder), read_sql("file_arrival_lateness"), folder)
    assert any(r[4] for r in got)


def test_arrival_lateness_brute_force(spark):
    import datetime as dt

    t0 = dt.datetime(2026, 1, 1)
    rows = [("b1/a.tbl", 1, "x|", t0), ("b1/b.tbl", 1, "x|", t0 + dt.timedelta(hours=30)),
            ("b2/a.tbl", 1, "x|", t0 + dt.timedelta(hours=6)), ("b3/a.tbl", 1, "x|", t0 + dt.timedelta(hours=12))]
    df = spark.createDataFrame(rows, "file_name string, line_no long, line string, arrived_at timestamp_ntz")
    got = {(r.batch, r.table_name): (r.late, round(r.hours_late, 6)) for r in dump_lines.arrival_lateness(df).collect()}
    assert got == {("b1", "a"): (False, 0.0), ("b1", "b"): (True, 24.0), ("b2", "a"): (False, 0.0),
                   ("b3", "a"): (False, 0.0)}
