"""Expressions that take apart pipe-terminated dump lines and parse their fields exactly.

A dump line holds one record; every field is *followed* by ``|``. A line may end in a
carriage return (Windows line ending), which belongs to the line ending, not to the data.
A blank line is one that is empty once that carriage return is removed.

Everything here is a built-in Spark expression, so parsing stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Exact textual forms accepted for each declared type. A value is either in this form
# (and in range) or it is a bad value; blanks, signs other than '-', thousands separators
# and decimal commas are all rejected.
INTEGER_TEXT = r"^-?[0-9]+\z"
DECIMAL_TEXT = r"^-?[0-9]+(\.[0-9]+)?\z"
MONEY_TEXT = r"^-?[0-9]{1,13}(\.[0-9]{1,2})?\z"
DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def batch_of(file_name: str | Column) -> Column:
    """Delivery folder of a dump file path (everything before the last '/')."""
    return F.regexp_extract(_c(file_name), r"^(.*)/[^/]*$", 1)


def table_of(file_name: str | Column) -> Column:
    """Table name of a dump file path: the file name without its '.tbl' suffix."""
    return F.regexp_replace(F.regexp_extract(_c(file_name), r"([^/]*)$", 1), r"\.tbl$", "")


def line_body(line: str | Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(_c(line), "\r\\z", "")


def has_cr(line: str | Column) -> Column:
    return _c(line).endswith("\r")


def is_blank(body: str | Column) -> Column:
    return _c(body) == ""


def closes_with_pipe(body: str | Column) -> Column:
    return _c(body).endswith("|")


def split_fields(body: str | Column) -> Column:
    """Fields of a (carriage-return-free) line: the pieces between '|' after removing one
    closing '|'. Empty pieces are kept as empty strings."""
    return F.split(F.regexp_replace(_c(body), r"\|\z", ""), r"\|", -1)


def field_count(body: str | Column) -> Column:
    """Number of fields: '|' count when the line closes with '|', else one more; 0 if blank."""
    b = _c(body)
    return F.when(is_blank(b), F.lit(0)).otherwise(F.size(split_fields(b))).cast("int")


def padded(fields: Column, width: int | Column, empty_as_null: bool) -> list[Column] | Column:
    """The first ``width`` fields; positions past the end are NULL."""
    if isinstance(width, int):
        out = [F.get(fields, i) for i in range(width)]
        return [F.nullif(c, F.lit("")) for c in out] if empty_as_null else out
    # one slice of the longer array, so that the line is split once and not for every field
    filled = F.concat(fields, F.array_repeat(F.lit(None).cast("string"), F.greatest(width, F.lit(1))))
    picked = F.slice(filled, F.lit(1), F.greatest(width, F.lit(1)))
    return F.transform(picked, lambda v: F.nullif(v, F.lit(""))) if empty_as_null else picked


def parses_as(value: str | Column, spark_type: T.DataType) -> Column:
    """True when a non-empty text value is in the exact form of ``spark_type`` and in range."""
    v = _c(value)
    if isinstance(spark_type, (T.IntegerType, T.LongType)):
        return v.rlike(INTEGER_TEXT) & v.try_cast(spark_type).isNotNull()
    if isinstance(spark_type, T.DecimalType):
        return v.rlike(MONEY_TEXT) & v.try_cast(spark_type).isNotNull()
    if isinstance(spark_type, T.DateType):
        return v.rlike(DATE_TEXT) & F.try_to_date(v, "yyyy-MM-dd").isNotNull()
    return F.lit(True)


def parse_exact(value: str | Column, spark_type: T.DataType) -> Column:
    """Typed value of a text field; NULL when empty, missing or not exactly parseable."""
    v = F.nullif(_c(value), F.lit(""))
    if isinstance(spark_type, T.StringType):
        return v
    if isinstance(spark_type, T.DateType):
        typed = F.try_to_date(v, "yyyy-MM-dd")
    else:
        typed = v.try_cast(spark_type)
    return F.when(parses_as(v, spark_type), typed).cast(spark_type)


def is_bad(value: str | Column, spark_type: T.DataType) -> Column:
    """A non-empty value that does not parse as ``spark_type`` (never true for strings)."""
    v = _c(value)
    if isinstance(spark_type, T.StringType):
        return F.lit(False)
    return F.coalesce(v != "", F.lit(False)) & ~F.coalesce(parses_as(v, spark_type), F.lit(False))


def inferred_type(value: str | Column) -> Column:
    """Narrowest of int, bigint, decimal, date, string that a non-empty value parses as."""
    v = _c(value)
    return (
        F.when(parses_as(v, T.IntegerType()), F.lit(0))
        .when(parses_as(v, T.LongType()), F.lit(1))
        .when(v.rlike(DECIMAL_TEXT), F.lit(2))
        .when(parses_as(v, T.DateType()), F.lit(3))
        .otherwise(F.lit(4))
    )


INFERRED_NAMES = ["int", "bigint", "decimal", "date", "string"]


def csv_field(value: str | Column) -> Column:
    """A text value as a CSV field: NULL stays empty, the empty string becomes ``""``, and a
    value holding a comma, double quote, CR or LF is quoted with inner quotes doubled."""
    v = _c(value)
    quoted = F.concat(F.lit('"'), F.replace(v, F.lit('"'), F.lit('""')), F.lit('"'))
    return (F.when(v.isNull(), F.lit(None).cast("string")).when(v == "", F.lit('""'))
            .when(v.rlike('[,"\r\n]'), quoted).otherwise(v))


def csv_record(fields: Column) -> Column:
    """One CSV record from an array of text fields (NULL elements become empty fields).

    A single NULL field becomes ``""``, since CSV readers skip empty lines."""
    record = F.array_join(F.transform(fields, csv_field), ",", "")
    return F.when(record == "", F.lit('""')).otherwise(record)
