"""Merging deliveries into stored tables and strict loading, on rows made up for the test."""

from __future__ import annotations

import os
from decimal import Decimal

import pytest

from ordermill import schemas
from ordermill.plans import deliveries
from ordermill.sources.tables import Tables

NATION = "n_nationkey long, n_name string, n_regionkey long, n_comment string"
SUPPLIER = "s_suppkey long, s_name string, s_address string, s_nationkey long, s_phone string, s_acctbal decimal(15,2), s_comment string"


def dump(root, name: str, text: str, time: int) -> None:
    path = root / name
    path.parent.mkdir(exist_ok=True)
    path.write_text(text)
    os.utime(path, (time, time))


def test_last_arrival_wins_and_a_second_merge_changes_nothing(spark, tmp_path):
    supplier = lambda key, name, balance: (key, name, "a", 0, "p", None if balance is None else Decimal(balance), "c")
    stored = Tables({
        "supplier": spark.createDataFrame([supplier(1, "one", "1.50"), supplier(1, "one", "1.50"), supplier(2, "two", "2.00"), supplier(3, "three", "3.00")], SUPPLIER),
        "nation": spark.createDataFrame([(1, "X", 0, None)], NATION)})
    line = lambda key, name, balance: f"{key}|{name}|a|0|p|{balance}|c|\n"
    # the first batch arrives last; its last line of a key counts, and a bad balance is taken as NULL
    dump(tmp_path, "b1/supplier.tbl", line(2, "early", "1.00") + line(2, "late", "9.25") + line(3, "three", "3.00") + "\n" + line("", "no key", "1.00"), 2000)
    dump(tmp_path, "b2/supplier.tbl", line(2, "older", "7.00") + line(4, "four", "x"), 1000)
    out = str(tmp_path / "out")
    got = deliveries.merge_deliveries(spark, stored, str(tmp_path), out, names=["nation", "supplier"]).collect()
    assert [tuple(r) for r in got] == [("nation", 0, 0, 1, 0), ("supplier", 1, 1, 4, Decimal("13.75"))]
    merged = Tables(loader=lambda name: spark.read.parquet(f"{out}/{name}"))
    assert {(r.s_suppkey, r.s_name, r.s_acctbal) for r in merged["supplier"].collect()} == {
        (1, "one", Decimal("1.50")), (2, "late", Decimal("9.25")), (3, "three", Decimal("3.00")), (4, "four", None)}
    again = deliveries.merge_deliveries(spark, merged, str(tmp_path), str(tmp_path / "again"), names=["nation", "supplier"]).collect()
    assert [tuple(r) for r in again] == [("nation", 0, 0, 1, 0), ("supplier", 0, 0, 4, Decimal("13.75"))]


def plain_fault(line: str, table: str) -> tuple | None:
    """The rule in plain Python."""
    body = line.removesuffix("\r")
    fields = body.removesuffix("|").split("|")
    columns = schemas.columns(table)
    if len(fields) != len(columns):
        return "field_count", None
    for value, c in zip(fields, columns):
        if value == "":
            if not c.nullable:
                return "missing", c.name
        elif c.max_length is not None:
            if len(value) > c.max_length:
                return "too_long", c.name
        elif c.ddl_type == "INTEGER" and not value.removeprefix("-").isdigit():
            return "unparsable", c.name
        elif c.ddl_type.startswith("DECIMAL") and not value.replace(".", "", 1).isdigit():
            return "unparsable", c.name
    return None


def test_every_line_is_loaded_or_quarantined_once(spark, tmp_path):
    nation = ["1|X|0||", "2|X|0|note", "3|X|0|note|\r", "4||0|note|", "x||0|note|", f"5|{'é' * 25}|0|c|", f"6|{'é' * 26}|x|c|", "7|X|0|", "8|X|0|a|b|", "", "\r"]
    supplier = ["1|one|a|0|p|1.50|c|", "2|two|a|0|p|1,50|c|", "3|three|a|0|p||c|", "4|four|a||p|x|c|"]
    lines = [(f"b1/{table}.tbl", i, line) for table, found in (("nation", nation), ("supplier", supplier)) for i, line in enumerate(found, 1)]
    given = spark.createDataFrame([*lines, lines[0], lines[3], ("b1/other.tbl", 1, "1|")], "file_name string, line_no long, line string")
    bad = {(r.file_name, r.line_no): (r.reason, r.column_name, r.line) for r in deliveries.load_strictly(given, str(tmp_path / "out")).collect()}
    want = {(name, i): (*fault, line) for name, i, line in lines if line.strip() and (fault := plain_fault(line, name[3:-4]))}
    assert bad == {**want, ("b1/other.tbl", 1): ("no_schema", None, "1|")}
    loaded = {t: spark.read.parquet(str(tmp_path / "out" / t)) for t in schemas.TABLES}
    assert sorted(r.n_nationkey for r in loaded["nation"].collect()) == [1, 2, 3, 5]
    assert [r.s_suppkey for r in loaded["supplier"].collect()] == [1]
    assert loaded["lineitem"].columns == [c.name for c in schemas.columns("lineitem")] and loaded["lineitem"].count() == 0
    assert not (tmp_path / "out" / "_lines").exists()


@pytest.mark.parametrize("rows", [[], [("b/nation.tbl", 1, "\r")]])
def test_nothing_to_load(spark, tmp_path, rows):
    lines = spark.createDataFrame(rows, "file_name string, line_no long, line string")
    assert deliveries.load_strictly(lines, str(tmp_path / "out")).count() == 0
