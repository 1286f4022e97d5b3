"""Runs of many reports: a power run, a parameter sweep, concurrent streams, dumps to reports."""

from __future__ import annotations

import datetime as dt
import random
import time
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from decimal import Decimal

from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions.expressions import SUM_MONEY4
from ordermill.plans import reports, validation
from ordermill.plans.loading import load_typed_tables, loaded_tables
from ordermill.sources.tables import catalog_tables, save_bucketed

SUITE_SCHEMA = T.StructType([T.StructField("report", T.StringType()), T.StructField("rows", T.LongType())])


def write_report(df: DataFrame, dest: str, mode: str = "errorifexists") -> int:
    """Writes a report result as Parquet and returns its row count, counted while writing.

    Results are sorted globally, so the part files hold the rows in the report's order.
    """
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode(mode).parquet(dest)
    return seen.get["rows"]


def run_report_suite(spark: SparkSession, tables: Mapping[str, DataFrame], out: str,
                     names: Sequence[str] | None = None) -> DataFrame:
    """Runs every report once, in order, writing each result to ``<out>/<report>``."""
    rows = []
    for name in names or list(reports.REPORTS):
        rows.append((name, write_report(reports.REPORTS[name](tables), f"{out.rstrip('/')}/{name}")))
    return spark.createDataFrame(rows, SUITE_SCHEMA)


def differing_rows(one: DataFrame, other: DataFrame, tolerance: float = 1e-9) -> int:
    """Rows found in only one of two results of the same columns, each surplus copy counted.

    NULL equals NULL and text compares exactly, but doubles may differ by ``tolerance`` in proportion.
    """
    doubles = [f.name for f in one.schema.fields if isinstance(f.dataType, T.DoubleType)]
    rows = one.withColumn("__side", F.lit(1)).unionAll(other.withColumn("__side", F.lit(-1)))
    keys = [c for c in one.columns if c not in doubles]
    for c in doubles:
        # in the order of their values, those that are close to the one before belong to it
        order = Window.partitionBy(F.lit(0), *keys).orderBy(c)
        before = F.lag(c).over(order)
        close = before.eqNullSafe(F.col(c)) | F.coalesce(F.abs(F.col(c) - before) <= tolerance * F.greatest(F.abs(c), F.abs(before)), F.lit(False))
        rows = rows.withColumn("__apart", F.when(close, 0).otherwise(1))
        rows = rows.withColumn(f"__{c}", F.sum("__apart").over(order.rowsBetween(Window.unboundedPreceding, 0)))
        keys.append(f"__{c}")
    surplus = rows.groupBy(*keys).agg(F.abs(F.sum("__side")).alias("n"))
    return surplus.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]


def compare_bucketed_suite(spark: SparkSession, tables: Mapping[str, DataFrame], database: str, out: str, buckets: int = 64) -> DataFrame:
    """Runs every report over ``tables`` as given and over a copy bucketed by join keys, and compares the results.

    The copy goes to the catalog database ``database`` (under ``<out>/tables``). Results are written to
    ``<out>/plain`` and ``<out>/bucketed``, and the seconds that each report took to ``<out>/timings``.
    Returns per report the rows of its result and how many rows differ.
    """
    save_bucketed(spark, tables, database, buckets, location=f"{out}/tables")
    rows, timings = [], []
    for name, report in reports.REPORTS.items():
        counts, seconds = {}, []
        for kind, source in (("plain", tables), ("bucketed", catalog_tables(spark, database))):
            began = time.perf_counter()
            counts[kind] = write_report(report(source), f"{out}/{kind}/{name}")
            seconds.append(round(time.perf_counter() - began, 3))
        one, other = (spark.read.parquet(f"{out}/{kind}/{name}") for kind in ("plain", "bucketed"))
        rows.append((name, counts["bucketed"], differing_rows(one, other)))
        timings.append((name, *seconds))
    spark.createDataFrame(timings, "report string, plain_seconds double, bucketed_seconds double").coalesce(1).write.parquet(f"{out}/timings")
    return spark.createDataFrame(rows, "report string, rows bigint, differing_rows bigint")


def dump_to_reports(spark: SparkSession, root: str, out: str) -> DataFrame:
    """End to end: dump files -> typed tables -> constraint checks -> all reports.

    Writes ``<out>/tables/<table>``, ``<out>/constraint_violations`` and
    ``<out>/reports/<report>``; returns the row count of every report.
    """
    load_typed_tables(spark, root, f"{out}/tables").collect()
    tables = loaded_tables(spark, f"{out}/tables")
    validation.constraint_violations(tables, label_prefix="").write.parquet(f"{out}/constraint_violations")
    return run_report_suite(spark, tables, f"{out}/reports")


def forecast_revenue_grid(spark: SparkSession, starts: Sequence[dt.date], discounts: Sequence[Decimal],
                          quantities: Sequence[Decimal]) -> DataFrame:
    """Every combination of the forecast-revenue parameters, as typed rows."""
    rows = [(s, d, q) for s in starts for d in discounts for q in quantities]
    return spark.createDataFrame(rows, "start_date date, discount decimal(15,2), quantity decimal(15,2)")


def sweep_forecast_revenue(lineitem: DataFrame, grid: DataFrame) -> DataFrame:
    """The forecast-revenue report for every parameter set of ``grid`` in one job.

    Lines are first reduced to revenue per (ship date, discount, quantity), a table bounded
    by the value domains (days x discounts x quantities) rather than by the data; each
    parameter set then sums the cells inside its window, discount band and quantity bound.
    Every set appears, with NULL when no line qualifies.
    """
    cells = lineitem.groupBy("l_shipdate", "l_discount", "l_quantity").agg(
        F.sum(F.col("l_extendedprice") * F.col("l_discount")).alias("cell_revenue"))
    # a discount band holds a few exact values, so that the join can match on them
    hundredths = F.sequence(F.ceil(F.col("discount") * 100 - 1).cast("int"), F.floor(F.col("discount") * 100 + 1).cast("int"))
    bands = grid.withColumn("hundredth", F.explode(hundredths))
    matches = (
        (F.col("l_shipdate") >= F.col("start_date"))
        & (F.col("l_shipdate") < F.add_months(F.col("start_date"), 12))
        & ((F.col("l_discount") * 100).cast("int") == F.col("hundredth"))
        & (F.col("l_quantity") < F.col("quantity"))
    )
    keys = ["start_date", "discount", "quantity"]
    matched = (
        cells.join(bands, matches, "inner")
        .groupBy(*keys).agg(F.sum("cell_revenue").cast(SUM_MONEY4).alias("revenue"))
    )
    return grid.join(matched, keys, "left").select(*keys, "revenue").orderBy(*keys)


def default_forecast_grid(spark: SparkSession) -> DataFrame:
    """Years 1993-1997, discounts 0.02-0.09 by 0.01, quantities 24 and 25: 80 sets."""
    starts = [dt.date(y, 1, 1) for y in range(1993, 1998)]
    discounts = [Decimal(f"0.0{i}") for i in range(2, 10)]
    return forecast_revenue_grid(spark, starts, discounts, [Decimal("24"), Decimal("25")])


def _drawn_values(df: DataFrame, col, k: int, seed: int) -> list:
    """``k`` of a column's distinct non-NULL values, any of which another seed can draw."""
    values = df.select(col.alias("v") if not isinstance(col, str) else F.col(col).alias("v")).where(F.col("v").isNotNull()).distinct()
    return [r.v for r in values.orderBy(F.xxhash64("v", F.lit(seed)), "v").limit(k).collect()]


def parameter_domain(tables: Mapping[str, DataFrame], seed: int = 0) -> dict[str, list]:
    """Values to draw stream parameters from, taken from the data itself.

    Every list is a bounded draw from all values of a column, which differs with the seed.
    """
    dates = tables["orders"].agg(F.min(F.year("o_orderdate")), F.max(F.year("o_orderdate"))).first()
    first, last = (dates[0] or 1995), (dates[1] or 1995)
    return {
        "nations": _drawn_values(tables["nation"], "n_name", 25, seed),
        "regions": _drawn_values(tables["region"], "r_name", 5, seed),
        "segments": _drawn_values(tables["customer"], "c_mktsegment", 5, seed),
        "colors": _drawn_values(tables["part"], F.explode(F.split("p_name", " ")), 20, seed),
        "brands": _drawn_values(tables["part"], "p_brand", 25, seed),
        "types": _drawn_values(tables["part"], "p_type", 50, seed),
        "containers": _drawn_values(tables["part"], "p_container", 40, seed),
        "years": list(range(first, max(first, last - 1) + 1)),
    }


def stream_parameters(stream: int, domain: Mapping[str, list]) -> dict[str, dict]:
    """Parameters of one query stream, drawn reproducibly (seeded by the stream number)."""
    rng = random.Random(stream)

    def pick(name: str, default):
        values = domain.get(name) or [default]
        return rng.choice(values)

    def pair(name: str, default):
        values = domain.get(name) or [default]
        return tuple(rng.sample(values, 2)) if len(values) >= 2 else (values[0], values[0])

    year = pick("years", 1995)
    n1, n2 = pair("nations", "")
    part_type = pick("types", "STANDARD")
    return {
        "q01_pricing_summary": {"delta_days": rng.randint(60, 120)},
        "q02_min_cost_supplier": {"size": rng.randint(1, 50), "type_suffix": part_type.split(" ")[-1],
                                  "region": pick("regions", "")},
        "q03_shipping_priority": {"segment": pick("segments", ""), "date": dt.date(year, 3, rng.randint(1, 31))},
        "q04_order_priority": {"start": dt.date(year, rng.choice([1, 4, 7, 10]), 1)},
        "q05_local_supplier_volume": {"region": pick("regions", ""), "start": dt.date(year, 1, 1)},
        "q06_forecast_revenue": {"start": dt.date(year, 1, 1), "discount": Decimal(f"0.0{rng.randint(2, 9)}"),
                                 "quantity": Decimal(rng.randint(24, 25))},
        "q07_volume_shipping": {"nation1": n1, "nation2": n2},
        "q08_market_share": {"nation": n1, "region": pick("regions", ""), "part_type": part_type},
        "q09_product_profit": {"color": pick("colors", "")},
        "q10_returned_items": {"start": dt.date(year, rng.choice([1, 4, 7, 10]), 1)},
        "q11_important_stock": {"nation": n1},
        "q12_shipping_modes": {"start": dt.date(year, 1, 1)},
        "q13_customer_distribution": {},
        "q14_promotion_effect": {"start": dt.date(year, rng.randint(1, 12), 1)},
        "q15_top_supplier": {"start": dt.date(year, rng.choice([1, 4, 7, 10]), 1)},
        "q16_parts_supplier": {"brand": pick("brands", ""), "type_prefix": " ".join(part_type.split(" ")[:2])},
        "q17_small_quantity_revenue": {"brand": pick("brands", ""), "container": pick("containers", "")},
        "q18_large_volume_customer": {"quantity": rng.randint(200, 300)},
        "q19_discounted_revenue": {"brands": tuple(pick("brands", "") for _ in range(3))},
        "q20_part_promotion": {"color": pick("colors", ""), "start": dt.date(year, 1, 1), "nation": n2},
        "q21_waiting_suppliers": {"nation": n2},
        "q22_sales_opportunity": {},
    }


def report_throughput_streams(spark: SparkSession, tables: Mapping[str, DataFrame], streams: int = 2,
                              seed: int = 0) -> DataFrame:
    """Runs ``streams`` concurrent query streams, each executing every report once in its
    own order with its own parameters (drawn from the data's own values). Returns one row
    per stream and report with the position in the stream, the rows returned and the
    elapsed seconds. Streams share the cluster; under the FAIR scheduler each stream gets
    its own pool."""

    domain = parameter_domain(tables, seed)

    def run(stream: int) -> list[tuple]:
        order = list(reports.REPORTS)
        random.Random(seed * 1000 + stream).shuffle(order)
        params = stream_parameters(seed * 1000 + stream, domain)
        spark.sparkContext.setLocalProperty("spark.scheduler.pool", f"stream-{stream}")
        out = []
        for position, name in enumerate(order, start=1):
            began = time.perf_counter()
            # written out in full: a mere count would let Spark leave out the report's sums
            seen = Observation()
            (reports.REPORTS[name](tables, **params[name]).observe(seen, F.count(F.lit(1)).alias("n"))
             .write.format("noop").mode("overwrite").save())
            out.append((stream, position, name, seen.get["n"], round(time.perf_counter() - began, 3)))
        return out

    with ThreadPoolExecutor(max_workers=streams) as pool:
        results = [row for rows in pool.map(run, range(1, streams + 1)) for row in rows]
    schema = "stream int, position int, report string, rows bigint, seconds double"
    return spark.createDataFrame(results, schema)
