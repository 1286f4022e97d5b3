"""Parsing and CSV quoting expressions against plain-Python brute force on generated lines."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from ordermill.functions import parsing as P

# Generated lines mix pipes, quotes, commas, CR and bad values on purpose.
ALPHABET = st.sampled_from(list("ab1 |,\"'-.é\r\t") + ["12", "2024-02-29", "abc", "N/A"])
LINES = st.lists(st.lists(ALPHABET, max_size=12).map("".join), min_size=1, max_size=40)


def brute_fields(line: str) -> tuple[int, list[str]]:
    body = line[:-1] if line.endswith("\r") else line
    if body == "":
        return 0, [""]
    stripped = body[:-1] if body.endswith("|") else body
    parts = stripped.split("|")
    return len(parts), parts


@settings(max_examples=8, deadline=None)
@given(LINES)
def test_field_count_and_split_match_brute_force(spark, lines):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "i int, line string")
    body = P.line_body("line")
    rows = df.select("i", P.field_count(body).alias("n"), P.split_fields(body).alias("f")).orderBy("i").collect()
    for r, line in zip(rows, lines):
        n, parts = brute_fields(line)
        assert r.n == n, line
        if n:
            assert list(r.f) == parts, line


@settings(max_examples=8, deadline=None)
@given(st.lists(st.lists(st.one_of(st.none(), st.text(alphabet=st.sampled_from(list('ab ,"\r\nü|')), max_size=6)),
                         min_size=1, max_size=5), min_size=1, max_size=20))
def test_csv_records_read_back_with_a_csv_parser(spark, records):
    width = max(len(r) for r in records)
    padded = [r + [None] * (width - len(r)) for r in records]
    schema = ", ".join(f"c{i} string" for i in range(width))
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(padded)], f"i int, {schema}")
    from pyspark.sql import functions as F

    got = df.select("i", P.csv_record(F.array(*[f"c{i}" for i in range(width)])).alias("v")).orderBy("i").collect()
    for r, want in zip(got, padded):
        fields = csv_tokens(r.v)
        assert len(fields) == width, r.v
        for (value, was_quoted), expected in zip(fields, want):
            if expected is None:  # an empty line would be skipped, so a lone NULL is quoted
                assert (value, was_quoted) == ("", width == 1), r.v
            else:
                assert value == expected, r.v
                assert was_quoted == (expected == "" or any(c in expected for c in ',"\r\n')), r.v


def csv_tokens(record: str) -> list[tuple[str, bool]]:
    """Fields of one CSV record as (value, was_quoted), '"' quoting with doubled quotes."""
    out, i, n = [], 0, len(record)
    while True:
        if i < n and record[i] == '"':
            j, buf = i + 1, []
            while True:
                if record[j] == '"':
                    if j + 1 < n and record[j + 1] == '"':
                        buf.append('"')
                        j += 2
                        continue
                    break
                buf.append(record[j])
                j += 1
            out.append(("".join(buf), True))
            i = j + 1
        else:
            j = record.find(",", i)
            j = n if j == -1 else j
            out.append((record[i:j], False))
            i = j
        if i >= n:
            return out
        i += 1
        if i == n:
            out.append(("", False))
            return out


def test_exact_number_and_date_forms(spark):
    from pyspark.sql import types as T

    cases = {"12": True, "-3": True, "+3": False, " 1": False, "1.5": False, "2147483648": False}
    df = spark.createDataFrame([(k,) for k in cases], "v string")
    got = {r.v: r.ok for r in df.select("v", P.parses_as("v", T.IntegerType()).alias("ok")).collect()}
    assert got == cases
    money = {"1.5": True, "-0.25": True, "1.234": False, "12,50": False, "1.": False, "1e3": False}
    df = spark.createDataFrame([(k,) for k in money], "v string")
    got = {r.v: r.ok for r in df.select("v", P.parses_as("v", T.DecimalType(15, 2)).alias("ok")).collect()}
    assert got == money
    dates = {"2024-02-29": True, "2023-02-29": False, "2024-2-3": False, "2024-13-01": False}
    df = spark.createDataFrame([(k,) for k in dates], "v string")
    got = {r.v: r.ok for r in df.select("v", P.parses_as("v", T.DateType()).alias("ok")).collect()}
    assert got == dates
