"""The eight decision-support tables: declared columns, types and constraints.

Each column is declared as (name, declared SQL type, nullable). Declared INTEGER key columns
(names ending in ``key``) are widened to ``bigint`` so keys beyond 2^31 fit; other INTEGER
columns stay ``int``. VARCHAR(n) maps to ``string`` with n kept for constraint checks.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import types as T

# Declared layout of the eight tables, in file column order: (column, DDL type, nullable).
DDL: dict[str, list[tuple[str, str, bool]]] = {
    "nation": [
        ("n_nationkey", "INTEGER", False),
        ("n_name", "VARCHAR(25)", False),
        ("n_regionkey", "INTEGER", False),
        ("n_comment", "VARCHAR(152)", True),
    ],
    "region": [
        ("r_regionkey", "INTEGER", False),
        ("r_name", "VARCHAR(25)", False),
        ("r_comment", "VARCHAR(152)", True),
    ],
    "part": [
        ("p_partkey", "INTEGER", False),
        ("p_name", "VARCHAR(55)", False),
        ("p_mfgr", "VARCHAR(25)", False),
        ("p_brand", "VARCHAR(10)", False),
        ("p_type", "VARCHAR(25)", False),
        ("p_size", "INTEGER", False),
        ("p_container", "VARCHAR(10)", False),
        ("p_retailprice", "DECIMAL(15,2)", False),
        ("p_comment", "VARCHAR(23)", False),
    ],
    "supplier": [
        ("s_suppkey", "INTEGER", False),
        ("s_name", "VARCHAR(25)", False),
        ("s_address", "VARCHAR(40)", False),
        ("s_nationkey", "INTEGER", False),
        ("s_phone", "VARCHAR(15)", False),
        ("s_acctbal", "DECIMAL(15,2)", False),
        ("s_comment", "VARCHAR(101)", False),
    ],
    "partsupp": [
        ("ps_partkey", "INTEGER", False),
        ("ps_suppkey", "INTEGER", False),
        ("ps_availqty", "INTEGER", False),
        ("ps_supplycost", "DECIMAL(15,2)", False),
        ("ps_comment", "VARCHAR(199)", False),
    ],
    "customer": [
        ("c_custkey", "INTEGER", False),
        ("c_name", "VARCHAR(25)", False),
        ("c_address", "VARCHAR(40)", False),
        ("c_nationkey", "INTEGER", False),
        ("c_phone", "VARCHAR(15)", False),
        ("c_acctbal", "DECIMAL(15,2)", False),
        ("c_mktsegment", "VARCHAR(10)", False),
        ("c_comment", "VARCHAR(117)", False),
    ],
    "orders": [
        ("o_orderkey", "INTEGER", False),
        ("o_custkey", "INTEGER", False),
        ("o_orderstatus", "VARCHAR(1)", False),
        ("o_totalprice", "DECIMAL(15,2)", False),
        ("o_orderdate", "DATE", False),
        ("o_orderpriority", "VARCHAR(15)", False),
        ("o_clerk", "VARCHAR(15)", False),
        ("o_shippriority", "INTEGER", False),
        ("o_comment", "VARCHAR(79)", False),
    ],
    "lineitem": [
        ("l_orderkey", "INTEGER", False),
        ("l_partkey", "INTEGER", False),
        ("l_suppkey", "INTEGER", False),
        ("l_linenumber", "INTEGER", False),
        ("l_quantity", "DECIMAL(15,2)", False),
        ("l_extendedprice", "DECIMAL(15,2)", False),
        ("l_discount", "DECIMAL(15,2)", False),
        ("l_tax", "DECIMAL(15,2)", False),
        ("l_returnflag", "VARCHAR(1)", False),
        ("l_linestatus", "VARCHAR(1)", False),
        ("l_shipdate", "DATE", False),
        ("l_commitdate", "DATE", False),
        ("l_receiptdate", "DATE", False),
        ("l_shipinstruct", "VARCHAR(25)", False),
        ("l_shipmode", "VARCHAR(10)", False),
        ("l_comment", "VARCHAR(44)", False),
    ],
}

# Canonical table order used by every multi-table job and report.
TABLES = ["region", "nation", "supplier", "part", "partsupp", "customer", "orders", "lineitem"]

# Logical key of each table, as the reports join on it.
KEYS: dict[str, list[str]] = {
    "region": ["r_regionkey"],
    "nation": ["n_nationkey"],
    "supplier": ["s_suppkey"],
    "part": ["p_partkey"],
    "partsupp": ["ps_partkey", "ps_suppkey"],
    "customer": ["c_custkey"],
    "orders": ["o_orderkey"],
    "lineitem": ["l_orderkey", "l_linenumber"],
}

_VARCHAR = re.compile(r"VARCHAR\((\d+)\)")


@dataclass(frozen=True)
class Column:
    name: str
    ddl_type: str
    nullable: bool

    @property
    def spark_type(self) -> T.DataType:
        if self.ddl_type == "INTEGER":
            return T.LongType() if self.name.endswith("key") else T.IntegerType()
        if self.ddl_type == "DECIMAL(15,2)":
            return T.DecimalType(15, 2)
        if self.ddl_type == "DATE":
            return T.DateType()
        return T.StringType()

    @property
    def max_length(self) -> int | None:
        m = _VARCHAR.fullmatch(self.ddl_type)
        return int(m.group(1)) if m else None


def columns(table: str) -> list[Column]:
    return [Column(n, t, nl) for n, t, nl in DDL[table]]


def struct_type(table: str) -> T.StructType:
    """Spark schema of a table; VARCHAR lengths are kept in the field metadata."""
    fields = []
    for c in columns(table):
        meta = {"max_length": c.max_length} if c.max_length is not None else {}
        fields.append(T.StructField(c.name, c.spark_type, True, meta))
    return T.StructType(fields)


def width(table: str) -> int:
    return len(DDL[table])
