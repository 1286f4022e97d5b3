"""Inferred column types against exact arithmetic in plain Python, on fields made up for the test."""

from __future__ import annotations

import datetime as dt
import random
import re
from decimal import Decimal, localcontext

from ordermill.plans import inferred


def plain_summary(values: list[str]) -> tuple:
    """Type, filled values, lowest and highest value, by the rules."""
    filled = [v for v in values if v]
    numbers = [Decimal(v) for v in filled if re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", v)]
    whole = all(re.fullmatch(r"-?[0-9]+", v) for v in filled)

    def is_date(v: str) -> bool:
        try:
            return bool(re.fullmatch(r"\d{4}-\d\d-\d\d", v)) and bool(dt.date.fromisoformat(v))
        except ValueError:
            return False

    if filled and len(numbers) == len(filled):
        scale = max(len(v.partition(".")[2]) for v in filled)
        digits = max(len(v.partition(".")[0].lstrip("-").lstrip("0")) for v in filled)
        kind = next((k for k, bits in (("int", 31), ("bigint", 63)) if whole and all(-2**bits <= n < 2**bits for n in numbers)), None)
        if kind or digits + scale <= 38:
            with localcontext(prec=60):
                ends = [str(x.quantize(Decimal(1).scaleb(-scale)) + 0) for x in (min(numbers), max(numbers))]
            return kind or f"decimal({max(digits + scale, 1)},{scale})", len(filled), *(f"{Decimal(e):f}" for e in ends)
    kind = "date" if filled and all(map(is_date, filled)) else "string"
    return kind, len(filled), min(filled, default=None), max(filled, default=None)


def test_types_and_ends_equal_exact_arithmetic(spark, tmp_path):
    rng = random.Random(6)
    number = lambda whole, places: f"{rng.choice(['', '-'])}{rng.randrange(10**whole)}" + (f".{rng.randrange(10**places):0{places}}" if places else "")
    columns = [[number(rng.choice([1, w]), rng.choice([0, p])) for _ in range(30)]
               for w, p in ((3, 0), (9, 0), (11, 0), (25, 0), (39, 0), (2, 2), (14, 5), (30, 8), (31, 8), (1, 12))]
    columns += [["1.5", "-0", "0.00"] * 10, ["007", "", "12"] * 10, [""] * 30, ["2024-02-29", "1999-12-31", ""] * 10, ["2024-02-29", "2023-02-29", "1"] * 10,
                ["é", "z", "Z"] * 10, [" 1", "2", "3"] * 10, ["-5.25", "-5.3", "-0.1"] * 10, ["0"] * 30, ["1", "2", "n/a"] * 10]
    (tmp_path / "b").mkdir()
    lines = ["|".join(row) + "|" for row in zip(*columns)]
    (tmp_path / "b" / "x.tbl").write_text("\n".join([*lines[:10], "", lines[10] + "\r", *lines[11:]]) + "\n")
    (tmp_path / "b" / "y.tbl").write_text("1|a\n2\n")
    got = inferred.load_inferred(spark, str(tmp_path), str(tmp_path / "out")).collect()
    x = {r.field_index: tuple(r)[2:] for r in got if r.file_name == "b/x.tbl"}
    assert x == {i: plain_summary(values) for i, values in enumerate(columns)}
    assert {tuple(r) for r in got if r.file_name == "b/y.tbl"} == {("b/y.tbl", 0, "int", 2, "1", "2"), ("b/y.tbl", 1, "string", 1, "a", "a")}
    table = spark.read.parquet(str(tmp_path / "out" / "b" / "x"))
    assert [f.dataType.simpleString() for f in table.schema] == [x[i][0] for i in range(len(columns))]
    assert sorted(r[6] for r in table.collect()) == sorted(Decimal(v) for v in columns[6])
    assert spark.read.parquet(str(tmp_path / "out" / "b" / "y")).count() == 2
