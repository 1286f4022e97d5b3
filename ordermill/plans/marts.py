"""Wide tables that answer common questions without joins."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.functions.expressions import SUM_MONEY4, disc_price


def order_lines(t: Mapping[str, DataFrame]) -> DataFrame:
    """Every order line with its order, customer, supplier, part, revenue and profit.

    Each line gives exactly one row, also if a row that it refers to is missing (its columns are NULL)
    or stored several times (the greatest version counts). Orders meet their customers first, so the
    lines themselves are joined once for each of order, supplier, part and stock.
    """
    def one_per_key(table: str, *columns: str) -> DataFrame:
        keys = schemas.KEYS[table]
        return t[table].groupBy(*keys).agg(F.max(F.struct(*columns)).alias("row")).select(*keys, "row.*")

    places = one_per_key("nation", "n_name", "n_regionkey").join(
        one_per_key("region", "r_name"), F.col("n_regionkey") == F.col("r_regionkey"), "left")

    def placed(rows: DataFrame, nation: str, prefix: str) -> DataFrame:
        names = places.select(F.col("n_nationkey").alias(f"{prefix}_nationkey"), F.col("n_name").alias(f"{prefix}_nation"),
                              F.col("r_name").alias(f"{prefix}_region"))
        return rows.join(names, F.col(nation) == F.col(f"{prefix}_nationkey"), "left")

    customers = placed(one_per_key("customer", "c_mktsegment", "c_nationkey"), "c_nationkey", "cust")
    orders = one_per_key("orders", "o_custkey", "o_orderdate").join(customers, F.col("o_custkey") == F.col("c_custkey"), "left")
    suppliers = placed(one_per_key("supplier", "s_nationkey"), "s_nationkey", "supp")
    cost = F.col("ps_supplycost") * F.col("l_quantity")
    return (
        t["lineitem"]
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"), "left")
        .join(one_per_key("part", "p_brand", "p_type"), F.col("l_partkey") == F.col("p_partkey"), "left")
        .join(one_per_key("partsupp", "ps_supplycost"),
              (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey")), "left")
        .join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"), "left")
        .select("l_orderkey", "l_linenumber", "l_partkey", "l_suppkey", "l_shipdate", "l_quantity", "o_custkey", "o_orderdate",
                "c_mktsegment", "cust_nation", "cust_region", "supp_nation", "supp_region", "p_brand", "p_type",
                disc_price().cast(SUM_MONEY4).alias("revenue"), (disc_price() - cost).cast(SUM_MONEY4).alias("profit"))
    )
