"""The stored pricing summary against one computed anew for each month, on lines made up for the test."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

from ordermill.plans import summaries

SCHEMA = ("l_orderkey long, l_linenumber int, l_returnflag string, l_linestatus string, l_quantity decimal(15,2), "
          "l_extendedprice decimal(15,2), l_discount decimal(15,2), l_tax decimal(15,2), month date, received boolean")


def month(n: int) -> dt.date:
    return dt.date(1995 + n // 12, n % 12 + 1, 1)


def computed_anew(rows: list[tuple], until: dt.date) -> dict:
    """Totals over one version of each line: the first received one, else the first shipped one."""
    lines = {}
    for row in sorted((r for r in rows if r[8] and r[8] <= until), key=lambda r: (not r[9], r[8])):
        lines.setdefault(row[:2], row)
    found = {}
    for _, _, flag, status, qty, price, discount, tax, _, _ in lines.values():
        measures = [qty, price, price * (1 - discount), price * (1 - discount) * (1 + tax)]
        before = found.get((until, flag, status), [None] * 4 + [0])
        found[until, flag, status] = [(b or 0) + m if m is not None else b for b, m in zip(before, measures)] + [before[4] + 1]
    return found


def test_totals_equal_a_full_computation_after_every_delivery(spark, tmp_path):
    pick = random.Random(5)
    rows = []
    for i in range(120):
        shipped = pick.choice([0, 1, 2, 3, 9, 10, 12])
        key = (None if i == 7 else i // 3, i % 3)
        amounts = (None if i % 10 == 0 else Decimal(pick.randrange(1, 50)), Decimal(pick.randrange(100, 99999)) / 100, Decimal(pick.randrange(10)) / 100, Decimal("0.07"))
        rows.append((*key, "N", "O", *amounts, month(shipped), False))
        if i % 4:  # some lines never arrive, some in the month they are shipped in, some before it
            rows.append((*key, pick.choice("AR"), "F", *amounts, month(max(0, shipped + pick.choice([-1, 0, 1, 2]))), True))
    rows += rows[:20] + [(900, 1, "N", "O", *rows[0][4:8], None, False)]
    deliveries = spark.createDataFrame(rows, SCHEMA)
    state = str(tmp_path / "state")
    for first, last in [(0, 0), (1, 1), (0, 2), (3, 9), (3, 9), (10, 14)]:  # the second and fifth bring months again
        summaries.update_pricing_summary(deliveries.where(f"month between '{month(first)}' and '{month(last)}'"), state)
    got = {tuple(r)[:3]: list(r)[3:] for r in summaries.stored_pricing_summary(spark, state).collect()}
    want = {}
    for n in range(max(r[8] for r in rows if r[8]).month + 12 * (max(r[8] for r in rows if r[8]).year - 1995)):
        want |= computed_anew(rows, month(n))
    assert got == want
    assert not [p for p in (tmp_path / "state").iterdir() if p.name.startswith("_staging")]


def test_only_open_lines_are_carried_on(spark, tmp_path):
    amounts = (Decimal(1), Decimal(2), Decimal(0), Decimal(0))
    rows = [(n, 1, "N", "O", *amounts, month(0), False) for n in range(9)]
    rows += [(n, 1, "R", "F", *amounts, month(1 + n % 2), True) for n in range(7)]
    deliveries, state = spark.createDataFrame(rows, SCHEMA), str(tmp_path / "state")
    for n, still_open in enumerate([9, 5, 2]):
        summaries.update_pricing_summary(deliveries.where(f"month = '{month(n)}'"), state)
        assert spark.read.parquet(f"{state}/through-{month(n)}/changes").where("open").count() == still_open


def test_nothing_delivered(spark, tmp_path):
    summaries.update_pricing_summary(spark.createDataFrame([], SCHEMA), str(tmp_path / "state"))
    assert summaries.stored_pricing_summary(spark, str(tmp_path / "state")).count() == 0
