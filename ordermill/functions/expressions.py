"""Column expressions shared by the reports and jobs. All are built-in, codegen-friendly."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(15,2)"
SUM_MONEY = "decimal(38,2)"
SUM_MONEY4 = "decimal(38,4)"
SUM_MONEY6 = "decimal(38,6)"


def as_date(value: str | dt.date) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(value)


def as_decimal(value) -> Decimal:
    return value if isinstance(value, Decimal) else Decimal(str(value))


def lit_date(value: str | dt.date) -> Column:
    return F.lit(as_date(value))


def lit_decimal(value) -> Column:
    """A decimal literal with exactly the scale it is written with (0.06 stays decimal(2,2))."""
    return F.lit(as_decimal(value))


def disc_price(price: str = "l_extendedprice", discount: str = "l_discount") -> Column:
    """price x (1 - discount), exact: decimal(15,2) x decimal(16,2) -> decimal(32,4)."""
    return F.col(price) * (F.lit(1) - F.col(discount))


def charge(price: str = "l_extendedprice", discount: str = "l_discount", tax: str = "l_tax") -> Column:
    return disc_price(price, discount) * (F.lit(1) + F.col(tax))


def in_window(col: str | Column, start, months: int) -> Column:
    """Half-open window start <= col < start + months."""
    c = F.col(col) if isinstance(col, str) else col
    s = as_date(start)
    return (c >= F.lit(s)) & (c < F.add_months(F.lit(s), months))


def like_escape(text: str) -> str:
    """Escape LIKE wildcards so a word is matched literally."""
    return text.replace("\\", "\\\\").replace("%", "\\%").replace("_", "\\_")


def contains_in_order(col: str | Column, *words: str) -> Column:
    """True when ``words`` occur in ``col`` in order (LIKE '%w1%w2%'), case-sensitive."""
    c = F.col(col) if isinstance(col, str) else col
    return c.like("%" + "%".join(like_escape(w) for w in words) + "%")


def ratio_double(numerator: Column, denominator: Column) -> Column:
    """Exact sums divided as doubles; NULL when the denominator is NULL or zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))
