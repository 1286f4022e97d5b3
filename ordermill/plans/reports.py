"""The twenty-two business reports over the eight typed tables.

Each report is a function ``(tables, **parameters) -> DataFrame``; parameters are typed
values (dates, decimals, strings), bound as literals, never spliced into text. Money stays
exact decimal end to end; shares and averages are computed from exact sums as doubles.
Threshold comparisons against averages or fractions are cross-multiplied so they stay exact.

Scale notes shared by all reports:
* Aggregations run partial (map-side) before their shuffle, so hot keys (one supplier
  shipping a tenth of all lines, one part or customer holding a few percent) collapse to
  one row per task before they move.
* Dimension joins (nation, region, filtered parts) are small and are broadcast by Spark's
  size-estimated threshold; large-to-large joins stay sort-merge with adaptive skew splits.
* Wherever a per-key value is compared back to rows (minimum cost, average quantity), the
  key aggregate is joined back instead of using a window, so a hot key never lands in a
  single task.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.functions.expressions import (
    SUM_MONEY,
    SUM_MONEY4,
    SUM_MONEY6,
    charge,
    contains_in_order,
    disc_price,
    in_window,
    lit_date,
    lit_decimal,
    ratio_double,
)
from ordermill.operators.relational import anti_join, anti_join_not_in, semi_join, top_k

Tables = Mapping[str, DataFrame]


def q01_pricing_summary(t: Tables, delta_days: int = 90) -> DataFrame:
    """Totals and averages of shipped lines per return flag and line status."""
    cutoff = F.date_sub(lit_date("1998-12-01"), delta_days)
    return (
        t["lineitem"]
        .where(F.col("l_shipdate") <= cutoff)
        .groupBy("l_returnflag", "l_linestatus")
        .agg(
            F.sum("l_quantity").cast(SUM_MONEY).alias("sum_qty"),
            F.sum("l_extendedprice").cast(SUM_MONEY).alias("sum_base_price"),
            F.sum(disc_price()).cast(SUM_MONEY4).alias("sum_disc_price"),
            F.sum(charge()).cast(SUM_MONEY6).alias("sum_charge"),
            (F.sum("l_quantity").cast("double") / F.count("l_quantity")).alias("avg_qty"),
            (F.sum("l_extendedprice").cast("double") / F.count("l_extendedprice")).alias("avg_price"),
            (F.sum("l_discount").cast("double") / F.count("l_discount")).alias("avg_disc"),
            F.count(F.lit(1)).alias("count_order"),
        )
        .orderBy("l_returnflag", "l_linestatus")
    )


def _regional_suppliers(t: Tables, region: str) -> DataFrame:
    """Suppliers whose nation lies in the region, with the nation name."""
    nations = t["nation"].join(
        t["region"].where(F.col("r_name") == region), F.col("n_regionkey") == F.col("r_regionkey")
    )
    return t["supplier"].join(nations, F.col("s_nationkey") == F.col("n_nationkey"))


def q02_min_cost_supplier(t: Tables, size: int = 15, type_suffix: str = "BRASS",
                          region: str = "EUROPE", k: int | None = 100) -> DataFrame:
    """Suppliers of a region offering each candidate part at the region's lowest cost."""
    parts = t["part"].where((F.col("p_size") == size) & F.col("p_type").endswith(type_suffix)).select(
        "p_partkey", "p_mfgr")
    suppliers = _regional_suppliers(t, region).select(
        "s_suppkey", "s_acctbal", "s_name", "s_address", "s_phone", "s_comment", "n_name")
    stock = (
        t["partsupp"].select("ps_partkey", "ps_suppkey", "ps_supplycost")
        .join(parts.select(F.col("p_partkey").alias("ps_partkey")), "ps_partkey", "left_semi")
        .join(suppliers.select(F.col("s_suppkey").alias("ps_suppkey")), "ps_suppkey", "left_semi")
    )
    lowest = stock.groupBy(F.col("ps_partkey").alias("m_partkey")).agg(F.min("ps_supplycost").alias("min_cost"))
    best = stock.join(lowest, (F.col("ps_partkey") == F.col("m_partkey"))
                      & (F.col("ps_supplycost") == F.col("min_cost"))).select("ps_partkey", "ps_suppkey")
    out = (
        best.join(parts, F.col("ps_partkey") == F.col("p_partkey"))
        .join(suppliers, F.col("ps_suppkey") == F.col("s_suppkey"))
    )
    return top_k(
        out, k,
        F.col("s_acctbal").desc(), F.col("n_name"), F.col("s_name"), F.col("p_partkey"), F.col("s_suppkey"),
    ).select("s_acctbal", "s_name", "n_name", "p_partkey", "p_mfgr", "s_address", "s_phone", "s_comment")


def q03_shipping_priority(t: Tables, segment: str = "BUILDING", date: str | dt.date = "1995-03-15",
                          k: int | None = 10) -> DataFrame:
    """Unshipped orders of a segment with the highest revenue still to ship on a date."""
    d = lit_date(date)
    customers = t["customer"].where(F.col("c_mktsegment") == segment).select("c_custkey")
    orders = (
        t["orders"].where(F.col("o_orderdate") < d)
        .join(customers, F.col("o_custkey") == F.col("c_custkey"))
        .select("o_orderkey", "o_orderdate", "o_shippriority")
    )
    lines = t["lineitem"].where(F.col("l_shipdate") > d).select(
        "l_orderkey", disc_price().alias("volume"))
    revenue = (
        lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("l_orderkey", "o_orderdate", "o_shippriority")
        .agg(F.sum("volume").cast(SUM_MONEY4).alias("revenue"))
    )
    return top_k(revenue, k, F.col("revenue").desc(), F.col("o_orderdate"), F.col("l_orderkey")).select(
        "l_orderkey", "revenue", "o_orderdate", "o_shippriority")


def q04_order_priority(t: Tables, start: str | dt.date = "1993-07-01") -> DataFrame:
    """Orders of a quarter with a line received after its commit date, per priority."""
    late = t["lineitem"].where(F.col("l_commitdate") < F.col("l_receiptdate")).select(
        F.col("l_orderkey").alias("o_orderkey"))
    orders = t["orders"].where(in_window("o_orderdate", start, 3))
    return (
        semi_join(orders, late, ["o_orderkey"], distinct_first=True)
        .groupBy("o_orderpriority")
        .agg(F.count(F.lit(1)).alias("order_count"))
        .orderBy("o_orderpriority")
    )


def q05_local_supplier_volume(t: Tables, region: str = "ASIA", start: str | dt.date = "1994-01-01") -> DataFrame:
    """Revenue per nation of a region where customer and supplier share the nation."""
    suppliers = _regional_suppliers(t, region).select("s_suppkey", "s_nationkey", "n_name")
    orders = t["orders"].where(in_window("o_orderdate", start, 12)).select("o_orderkey", "o_custkey")
    customers = t["customer"].select("c_custkey", "c_nationkey")
    lines = t["lineitem"].select("l_orderkey", "l_suppkey", disc_price().alias("volume"))
    joined = (
        lines.join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"))
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(customers, (F.col("o_custkey") == F.col("c_custkey")) & (F.col("c_nationkey") == F.col("s_nationkey")))
    )
    return (
        joined.groupBy("n_name").agg(F.sum("volume").cast(SUM_MONEY4).alias("revenue"))
        .orderBy(F.col("revenue").desc(), F.col("n_name"))
    )


def q06_forecast_revenue(t: Tables, start: str | dt.date = "1994-01-01", discount="0.06",
                         quantity="24") -> DataFrame:
    """Revenue gained by removing small discounts on low-quantity lines in a year."""
    d = lit_decimal(discount)
    step = lit_decimal("0.01")
    return (
        t["lineitem"]
        .where(in_window("l_shipdate", start, 12)
               & F.col("l_discount").between(d - step, d + step)
               & (F.col("l_quantity") < lit_decimal(quantity)))
        .agg(F.sum(F.col("l_extendedprice") * F.col("l_discount")).cast(SUM_MONEY4).alias("revenue"))
    )


def q07_volume_shipping(t: Tables, nation1: str = "DORMANTH", nation2: str = "IRUNDEL") -> DataFrame:
    """Shipped revenue between two nations in both directions, per ship year 1995-1996."""
    pair = [nation1, nation2]
    supp_nation = t["nation"].where(F.col("n_name").isin(pair)).select(
        F.col("n_nationkey").alias("sn_key"), F.col("n_name").alias("supp_nation"))
    cust_nation = t["nation"].where(F.col("n_name").isin(pair)).select(
        F.col("n_nationkey").alias("cn_key"), F.col("n_name").alias("cust_nation"))
    suppliers = t["supplier"].select("s_suppkey", "s_nationkey").join(
        supp_nation, F.col("s_nationkey") == F.col("sn_key"))
    customers = t["customer"].select("c_custkey", "c_nationkey").join(
        cust_nation, F.col("c_nationkey") == F.col("cn_key"))
    lines = t["lineitem"].where(
        F.col("l_shipdate").between(lit_date("1995-01-01"), lit_date("1996-12-31"))
    ).select("l_orderkey", "l_suppkey", F.year("l_shipdate").alias("l_year"), disc_price().alias("volume"))
    joined = (
        lines.join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"))
        .join(t["orders"].select("o_orderkey", "o_custkey"), F.col("l_orderkey") == F.col("o_orderkey"))
        .join(customers, F.col("o_custkey") == F.col("c_custkey"))
        .where(((F.col("supp_nation") == nation1) & (F.col("cust_nation") == nation2))
               | ((F.col("supp_nation") == nation2) & (F.col("cust_nation") == nation1)))
    )
    return (
        joined.groupBy("supp_nation", "cust_nation", "l_year")
        .agg(F.sum("volume").cast(SUM_MONEY4).alias("revenue"))
        .orderBy("supp_nation", "cust_nation", "l_year")
    )


def q08_market_share(t: Tables, nation: str = "DORMANTH", region: str = "AMERICA",
                     part_type: str = "ECONOMY ANODIZED STEEL") -> DataFrame:
    """A nation's suppliers' share of one part type's revenue in a region, per order year."""
    parts = t["part"].where(F.col("p_type") == part_type).select(F.col("p_partkey"))
    region_nations = t["nation"].join(
        t["region"].where(F.col("r_name") == region), F.col("n_regionkey") == F.col("r_regionkey")
    ).select(F.col("n_nationkey").alias("cn_key"))
    customers = t["customer"].select("c_custkey", "c_nationkey").join(
        region_nations, F.col("c_nationkey") == F.col("cn_key")).select("c_custkey")
    orders = t["orders"].where(
        F.col("o_orderdate").between(lit_date("1995-01-01"), lit_date("1996-12-31"))
    ).select("o_orderkey", "o_custkey", F.year("o_orderdate").alias("o_year"))
    suppliers = t["supplier"].select("s_suppkey", "s_nationkey").join(
        t["nation"].select(F.col("n_nationkey").alias("sn_key"), F.col("n_name").alias("supp_nation")),
        F.col("s_nationkey") == F.col("sn_key"), "left")
    lines = t["lineitem"].select("l_orderkey", "l_partkey", "l_suppkey", disc_price().alias("volume"))
    joined = (
        lines.join(parts, F.col("l_partkey") == F.col("p_partkey"))
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(customers, F.col("o_custkey") == F.col("c_custkey"))
        .join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"))
    )
    own = F.when(F.col("supp_nation") == nation, F.col("volume")).otherwise(F.lit(0))
    return (
        joined.groupBy("o_year")
        .agg(ratio_double(F.sum(own), F.sum("volume")).alias("mkt_share"))
        .orderBy("o_year")
    )


def q09_product_profit(t: Tables, color: str = "green") -> DataFrame:
    """Profit on parts whose name contains a word, per supplier nation and order year."""
    parts = t["part"].where(F.col("p_name").contains(color)).select("p_partkey")
    lines = t["lineitem"].join(parts, F.col("l_partkey") == F.col("p_partkey")).select(
        "l_orderkey", "l_partkey", "l_suppkey", "l_quantity", disc_price().alias("volume"))
    stock = t["partsupp"].select("ps_partkey", "ps_suppkey", "ps_supplycost")
    suppliers = t["supplier"].select("s_suppkey", "s_nationkey").join(
        t["nation"].select("n_nationkey", F.col("n_name").alias("nation")),
        F.col("s_nationkey") == F.col("n_nationkey"))
    orders = t["orders"].select("o_orderkey", F.year("o_orderdate").alias("o_year"))
    joined = (
        lines.join(stock, (F.col("l_partkey") == F.col("ps_partkey")) & (F.col("l_suppkey") == F.col("ps_suppkey")))
        .join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"))
        .join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    )
    profit = F.col("volume") - F.col("ps_supplycost") * F.col("l_quantity")
    return (
        joined.groupBy("nation", "o_year")
        .agg(F.sum(profit).cast(SUM_MONEY4).alias("sum_profit"))
        .orderBy(F.col("nation"), F.col("o_year").desc())
    )


def q10_returned_items(t: Tables, start: str | dt.date = "1993-10-01", k: int | None = 20) -> DataFrame:
    """Customers whose returned lines in a quarter's orders lost the most revenue."""
    orders = t["orders"].where(in_window("o_orderdate", start, 3)).select("o_orderkey", "o_custkey")
    lines = t["lineitem"].where(F.col("l_returnflag") == "R").select("l_orderkey", disc_price().alias("volume"))
    per_customer = (
        lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
        .groupBy("o_custkey").agg(F.sum("volume").cast(SUM_MONEY4).alias("revenue"))
    )
    attributes = ["c_custkey", "c_name", "c_acctbal", "n_name", "c_address", "c_phone", "c_comment"]
    out = (
        per_customer.join(t["customer"], F.col("o_custkey") == F.col("c_custkey"))
        .join(t["nation"].select("n_nationkey", "n_name"), F.col("c_nationkey") == F.col("n_nationkey"))
        .groupBy(*attributes).agg(F.sum("revenue").cast(SUM_MONEY4).alias("revenue"))
    )
    return top_k(out, k, F.col("revenue").desc(), F.col("c_custkey")).select(
        "c_custkey", "c_name", "revenue", "c_acctbal", "n_name", "c_address", "c_phone", "c_comment")


def q11_important_stock(t: Tables, nation: str = "DORMANTH", fraction=None) -> DataFrame:
    """Parts whose stock value at a nation's suppliers exceeds a fraction of the nation's total.

    ``fraction`` defaults to 0.3 / (number of suppliers), so the share of parts returned
    stays steady across data sizes. The test ``value > fraction x total`` is evaluated as
    ``value x denominator > numerator x total`` on exact decimals.
    """
    suppliers = t["supplier"].select("s_suppkey", "s_nationkey").join(
        t["nation"].where(F.col("n_name") == nation).select("n_nationkey"),
        F.col("s_nationkey") == F.col("n_nationkey")).select("s_suppkey")
    stock = t["partsupp"].join(suppliers, F.col("ps_suppkey") == F.col("s_suppkey"))
    value = (
        stock.groupBy("ps_partkey")
        .agg(F.sum(F.col("ps_supplycost") * F.col("ps_availqty")).cast(SUM_MONEY).alias("value"))
    )
    total = stock.agg(F.sum(F.col("ps_supplycost") * F.col("ps_availqty")).cast(SUM_MONEY)).scalar()
    if fraction is None:
        # 0.3 / n  ->  value * n * 10 > total * 3
        n = t["supplier"].agg(F.count(F.lit(1))).scalar()
        passes = F.col("value") * n * F.lit(10) > total * F.lit(3)
    else:
        over, under = Decimal(str(fraction)).as_integer_ratio()
        passes = F.col("value") * F.lit(Decimal(under)) > total * F.lit(Decimal(over))
    return value.where(passes).orderBy(F.col("value").desc(), F.col("ps_partkey"))


def q12_shipping_modes(t: Tables, mode1: str = "MAIL", mode2: str = "SHIP",
                       start: str | dt.date = "1994-01-01") -> DataFrame:
    """Late-received lines of two ship modes in a year, by order priority class."""
    lines = t["lineitem"].where(
        F.col("l_shipmode").isin(mode1, mode2)
        & (F.col("l_commitdate") < F.col("l_receiptdate"))
        & (F.col("l_shipdate") < F.col("l_commitdate"))
        & in_window("l_receiptdate", start, 12)
    ).select("l_orderkey", "l_shipmode")
    joined = lines.join(t["orders"].select("o_orderkey", "o_orderpriority"),
                        F.col("l_orderkey") == F.col("o_orderkey"))
    high = F.col("o_orderpriority").isin("1-URGENT", "2-HIGH")
    return (
        joined.groupBy("l_shipmode")
        .agg(F.count_if(F.coalesce(high, F.lit(False))).alias("high_line_count"),
             F.count_if(~F.coalesce(high, F.lit(False))).alias("low_line_count"))
        .orderBy("l_shipmode")
    )


def q13_customer_distribution(t: Tables, word1: str = "special", word2: str = "requests") -> DataFrame:
    """Histogram of customers by number of orders, ignoring orders mentioning two words.

    Orders are counted per customer key first (partial aggregation flattens a hot
    customer), then every customer key is matched to its count with a left join, so customers
    with no counted order fall in bucket 0. A customer stored several times is counted once, with
    its orders as often as it is stored.
    """
    counted = (
        t["orders"]
        .where(F.col("o_comment").isNotNull() & ~contains_in_order("o_comment", word1, word2))
        .groupBy("o_custkey").agg(F.count("o_orderkey").alias("n_orders"))
    )
    customers = t["customer"].groupBy("c_custkey").agg(F.count(F.lit(1)).alias("copies"))
    per_customer = customers.join(
        counted, F.col("c_custkey") == F.col("o_custkey"), "left"
    ).select((F.coalesce(F.col("n_orders"), F.lit(0)) * F.col("copies")).cast("bigint").alias("c_count"))
    return (
        per_customer.groupBy("c_count").agg(F.count(F.lit(1)).alias("custdist"))
        .orderBy(F.col("custdist").desc(), F.col("c_count").desc())
    )


def q14_promotion_effect(t: Tables, start: str | dt.date = "1995-09-01") -> DataFrame:
    """Percentage of a month's shipped revenue from promotional parts."""
    lines = t["lineitem"].where(in_window("l_shipdate", start, 1)).select("l_partkey", disc_price().alias("volume"))
    joined = lines.join(t["part"].select("p_partkey", "p_type"), F.col("l_partkey") == F.col("p_partkey"))
    promo = F.when(F.col("p_type").startswith("PROMO"), F.col("volume")).otherwise(F.lit(0))
    return joined.agg(
        (F.lit(100.0) * ratio_double(F.sum(promo), F.sum("volume"))).alias("promo_revenue"))


def q15_top_supplier(t: Tables, start: str | dt.date = "1996-01-01") -> DataFrame:
    """The supplier(s) with the highest shipped revenue in a quarter; ties all kept."""
    revenue = (
        t["lineitem"].where(in_window("l_shipdate", start, 3))
        .groupBy("l_suppkey").agg(F.sum(disc_price()).cast(SUM_MONEY4).alias("total_revenue"))
    )
    best = revenue.agg(F.max("total_revenue")).scalar()
    top = revenue.where(F.col("total_revenue") == best)
    return (
        t["supplier"].join(top, F.col("s_suppkey") == F.col("l_suppkey"))
        .select("s_suppkey", "s_name", "s_address", "s_phone", "total_revenue")
        .orderBy("s_suppkey")
    )


def q16_parts_supplier(t: Tables, brand: str = "Brand#45", type_prefix: str = "MEDIUM POLISHED",
                       sizes: Sequence[int] = (49, 14, 23, 45, 19, 3, 36, 9)) -> DataFrame:
    """Distinct suppliers per brand, type and size, excluding suppliers with complaints."""
    parts = t["part"].where(
        (F.col("p_brand") != brand) & ~F.col("p_type").startswith(type_prefix) & F.col("p_size").isin(list(sizes))
    ).select("p_partkey", "p_brand", "p_type", "p_size")
    complaints = t["supplier"].where(contains_in_order("s_comment", "Customer", "Complaints")).select("s_suppkey")
    stock = t["partsupp"].select("ps_partkey", "ps_suppkey").join(parts, F.col("ps_partkey") == F.col("p_partkey"))
    return (
        anti_join_not_in(stock, "ps_suppkey", complaints, "s_suppkey")
        .groupBy("p_brand", "p_type", "p_size")
        .agg(F.count_distinct("ps_suppkey").alias("supplier_cnt"))
        .orderBy(F.col("supplier_cnt").desc(), "p_brand", "p_type", "p_size")
    )


def q17_small_quantity_revenue(t: Tables, brand: str = "Brand#23", container: str = "MED BOX") -> DataFrame:
    """Yearly revenue lost without small-quantity lines of one brand and container.

    A line is small when quantity < 0.2 x its part's mean quantity, tested exactly as
    quantity x 5 x count < sum over the part's lines.
    """
    parts = t["part"].where((F.col("p_brand") == brand) & (F.col("p_container") == container)).select("p_partkey")
    lines = t["lineitem"].select("l_partkey", "l_quantity", "l_extendedprice").join(
        parts, F.col("l_partkey") == F.col("p_partkey"), "left_semi")
    per_part = lines.groupBy(F.col("l_partkey").alias("a_partkey")).agg(
        F.sum("l_quantity").alias("qty_sum"), F.count("l_quantity").alias("qty_n"))
    small = lines.join(parts, F.col("l_partkey") == F.col("p_partkey")).join(
        per_part, F.col("l_partkey") == F.col("a_partkey")).where(
        F.col("l_quantity") * F.lit(5) * F.col("qty_n") < F.col("qty_sum"))
    return small.agg((F.sum("l_extendedprice").cast("double") / F.lit(7.0)).alias("avg_yearly"))


def q18_large_volume_customer(t: Tables, quantity=250, k: int | None = 100) -> DataFrame:
    """The largest orders whose total quantity exceeds a bound, with their customers.

    Rows that are equal in all columns but the quantity form one row, with the sum of their quantities.
    """
    big = (
        t["lineitem"].groupBy("l_orderkey").agg(F.sum("l_quantity").cast(SUM_MONEY).alias("sum_qty"))
        .where(F.col("sum_qty") > lit_decimal(quantity))
    )
    out = (
        big.join(t["orders"].select("o_orderkey", "o_custkey", "o_orderdate", "o_totalprice"),
                 F.col("l_orderkey") == F.col("o_orderkey"))
        .join(t["customer"].select("c_custkey", "c_name"), F.col("o_custkey") == F.col("c_custkey"))
        .groupBy("c_name", "c_custkey", "o_orderkey", "o_orderdate", "o_totalprice")
        .agg(F.sum("sum_qty").cast(SUM_MONEY).alias("sum_qty"))
    )
    return top_k(out, k, F.col("o_totalprice").desc(), F.col("o_orderdate"), F.col("o_orderkey")).select(
        "c_name", "c_custkey", "o_orderkey", "o_orderdate", "o_totalprice", "sum_qty")


# Container lists of the three alternatives of the discounted-revenue report.
Q19_CONTAINERS = (
    ("SM CASE", "SM BOX", "SM PACK", "SM PKG"),
    ("MED BAG", "MED BOX", "MED PKG", "MED PACK"),
    ("LG CASE", "LG BOX", "LG PACK", "LG PKG"),
)
Q19_MAX_SIZE = (5, 10, 15)


def q19_discounted_revenue(t: Tables, brands: Sequence[str] = ("Brand#12", "Brand#23", "Brand#34"),
                           quantities: Sequence = (1, 10, 20)) -> DataFrame:
    """Revenue of air-shipped, hand-delivered lines for three brand/container/size/quantity sets."""
    lines = t["lineitem"].where(
        F.col("l_shipmode").isin("AIR", "AIR REG") & (F.col("l_shipinstruct") == "DELIVER IN PERSON")
    ).select("l_partkey", "l_quantity", disc_price().alias("volume"))
    parts = t["part"].where(
        F.col("p_brand").isin(list(brands))
        & F.col("p_container").isin([c for group in Q19_CONTAINERS for c in group])
        & F.col("p_size").between(1, max(Q19_MAX_SIZE))
    ).select("p_partkey", "p_brand", "p_container", "p_size")
    alternatives = None
    for brand, containers, max_size, q in zip(brands, Q19_CONTAINERS, Q19_MAX_SIZE, quantities):
        lo = lit_decimal(q)
        cond = (
            (F.col("p_brand") == brand) & F.col("p_container").isin(list(containers))
            & F.col("l_quantity").between(lo, lo + F.lit(10)) & F.col("p_size").between(1, max_size)
        )
        alternatives = cond if alternatives is None else alternatives | cond
    return (
        lines.join(parts, F.col("l_partkey") == F.col("p_partkey")).where(alternatives)
        .agg(F.sum("volume").cast(SUM_MONEY4).alias("revenue"))
    )


def q20_part_promotion(t: Tables, color: str = "forest", start: str | dt.date = "1994-01-01",
                       nation: str = "DORMANTH") -> DataFrame:
    """A nation's suppliers with surplus stock of parts named after a word, against a year's shipments."""
    parts = t["part"].where(F.col("p_name").startswith(color)).select("p_partkey")
    shipped = (
        t["lineitem"].where(in_window("l_shipdate", start, 12))
        .join(parts, F.col("l_partkey") == F.col("p_partkey"), "left_semi")
        .groupBy("l_partkey", "l_suppkey").agg(F.sum("l_quantity").alias("qty"))
    )
    surplus = (
        t["partsupp"].join(parts, F.col("ps_partkey") == F.col("p_partkey"), "left_semi")
        .join(shipped, (F.col("ps_partkey") == F.col("l_partkey")) & (F.col("ps_suppkey") == F.col("l_suppkey")))
        .where(F.col("ps_availqty").cast("bigint") * F.lit(2) > F.col("qty"))
        .select("ps_suppkey").distinct()
    )
    suppliers = t["supplier"].join(
        t["nation"].where(F.col("n_name") == nation).select("n_nationkey"), F.col("s_nationkey") == F.col("n_nationkey"))
    return (
        suppliers.join(surplus, F.col("s_suppkey") == F.col("ps_suppkey"), "left_semi")
        .select("s_name", "s_address").orderBy("s_name", "s_address")
    )


def q21_waiting_suppliers(t: Tables, nation: str = "IRUNDEL", k: int | None = 100) -> DataFrame:
    """Suppliers who were the only late supplier on otherwise punctual multi-supplier orders.

    Per order, one aggregate records the smallest and largest supplier key and the smallest
    and largest key among late lines. The order has another supplier when the two keys
    differ, and the late line's supplier is the only late one when the late keys agree.
    This replaces the EXISTS / NOT EXISTS self-joins with one shuffle of lineitem.
    """
    late = F.col("l_receiptdate") > F.col("l_commitdate")
    lines = t["lineitem"].select("l_orderkey", "l_suppkey", "l_receiptdate", "l_commitdate")
    per_order = lines.groupBy(F.col("l_orderkey").alias("g_orderkey")).agg(
        F.min("l_suppkey").alias("lo_supp"), F.max("l_suppkey").alias("hi_supp"),
        F.min(F.when(late, F.col("l_suppkey"))).alias("lo_late"),
        F.max(F.when(late, F.col("l_suppkey"))).alias("hi_late"),
    ).where((F.col("lo_supp") != F.col("hi_supp")) & (F.col("lo_late") == F.col("hi_late")))
    suppliers = t["supplier"].select("s_suppkey", "s_name", "s_nationkey").join(
        t["nation"].where(F.col("n_name") == nation).select("n_nationkey"), F.col("s_nationkey") == F.col("n_nationkey"))
    finished = t["orders"].where(F.col("o_orderstatus") == "F").select("o_orderkey")
    counted = (
        lines.where(late)
        .join(suppliers, F.col("l_suppkey") == F.col("s_suppkey"))
        .join(finished, F.col("l_orderkey") == F.col("o_orderkey"))
        .join(per_order, F.col("l_orderkey") == F.col("g_orderkey"), "left_semi")
    )
    return top_k(
        counted.groupBy("s_name").agg(F.count(F.lit(1)).alias("numwait")),
        k, F.col("numwait").desc(), F.col("s_name"),
    )


def q22_sales_opportunity(t: Tables, codes: Sequence[str] = ("13", "31", "23", "29", "30", "18", "17")) -> DataFrame:
    """Customers in given phone codes who never ordered and hold above-average balances.

    The average positive balance is a scalar subquery; ``balance > sum / n`` is tested as
    ``balance x n > sum``. Order keys are de-duplicated map-side before the anti join, so a
    customer holding many orders does not skew it.
    """
    customers = t["customer"].select(
        "c_custkey", "c_acctbal", F.substring("c_phone", 1, 2).alias("cntrycode")
    ).where(F.col("cntrycode").isin(list(codes)) & F.col("c_acctbal").isNotNull())
    stats = customers.where(F.col("c_acctbal") > lit_decimal("0.00")).agg(
        F.struct(F.sum("c_acctbal").alias("total"), F.count(F.lit(1)).alias("n")).alias("s")).scalar()
    rich = customers.where(F.col("c_acctbal") * stats["n"] > stats["total"])
    never_ordered = anti_join(rich, t["orders"].select(F.col("o_custkey").alias("c_custkey")),
                              ["c_custkey"], distinct_first=True)
    return (
        never_ordered.groupBy("cntrycode")
        .agg(F.count(F.lit(1)).alias("numcust"), F.sum("c_acctbal").cast(SUM_MONEY).alias("totacctbal"))
        .orderBy("cntrycode")
    )


REPORTS = {
    "q01_pricing_summary": q01_pricing_summary,
    "q02_min_cost_supplier": q02_min_cost_supplier,
    "q03_shipping_priority": q03_shipping_priority,
    "q04_order_priority": q04_order_priority,
    "q05_local_supplier_volume": q05_local_supplier_volume,
    "q06_forecast_revenue": q06_forecast_revenue,
    "q07_volume_shipping": q07_volume_shipping,
    "q08_market_share": q08_market_share,
    "q09_product_profit": q09_product_profit,
    "q10_returned_items": q10_returned_items,
    "q11_important_stock": q11_important_stock,
    "q12_shipping_modes": q12_shipping_modes,
    "q13_customer_distribution": q13_customer_distribution,
    "q14_promotion_effect": q14_promotion_effect,
    "q15_top_supplier": q15_top_supplier,
    "q16_parts_supplier": q16_parts_supplier,
    "q17_small_quantity_revenue": q17_small_quantity_revenue,
    "q18_large_volume_customer": q18_large_volume_customer,
    "q19_discounted_revenue": q19_discounted_revenue,
    "q20_part_promotion": q20_part_promotion,
    "q21_waiting_suppliers": q21_waiting_suppliers,
    "q22_sales_opportunity": q22_sales_opportunity,
}
