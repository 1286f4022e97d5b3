"""Ready-to-run jobs: each takes ``(spark, folder)`` and returns its result DataFrame.

``folder`` holds the input tables as Parquet (``dss_<table>.parquet`` for the eight typed
tables, ``dump_lines.parquet`` for raw dump lines). Reports run with their default
parameters; the modules under ``ordermill.plans`` take explicit parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.plans import deliveries, dump_lines, export, marts, refresh, reports, suites, validation
from ordermill.session import new_work_dir
from ordermill.sources.tables import load_tables, read_table


def q01_pricing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Totals and averages of shipped lines per return flag and line status."""
    return reports.q01_pricing_summary(load_tables(spark, folder))


def q02_min_cost_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers of a region offering each candidate part at the region's lowest cost."""
    return reports.q02_min_cost_supplier(load_tables(spark, folder))


def q03_shipping_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Unshipped orders of a segment with the highest revenue still to ship on a date."""
    return reports.q03_shipping_priority(load_tables(spark, folder))


def q04_order_priority(spark: SparkSession, folder: str) -> DataFrame:
    """Orders of a quarter with a line received after its commit date, per priority."""
    return reports.q04_order_priority(load_tables(spark, folder))


def q05_local_supplier_volume(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per nation of a region where customer and supplier share the nation."""
    return reports.q05_local_supplier_volume(load_tables(spark, folder))


def q06_forecast_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue gained by removing small discounts on low-quantity lines in a year."""
    return reports.q06_forecast_revenue(load_tables(spark, folder))


def q07_volume_shipping(spark: SparkSession, folder: str) -> DataFrame:
    """Shipped revenue between two nations in both directions, per ship year 1995-1996."""
    return reports.q07_volume_shipping(load_tables(spark, folder))


def q08_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """A nation's suppliers' share of one part type's revenue in a region, per order year."""
    return reports.q08_market_share(load_tables(spark, folder))


def q09_product_profit(spark: SparkSession, folder: str) -> DataFrame:
    """Profit on parts whose name contains a word, per supplier nation and order year."""
    return reports.q09_product_profit(load_tables(spark, folder))


def q10_returned_items(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose returned lines in a quarter's orders lost the most revenue."""
    return reports.q10_returned_items(load_tables(spark, folder))


def q11_important_stock(spark: SparkSession, folder: str) -> DataFrame:
    """Parts whose stock value at a nation's suppliers exceeds a fraction of the nation's total."""
    return reports.q11_important_stock(load_tables(spark, folder))


def q12_shipping_modes(spark: SparkSession, folder: str) -> DataFrame:
    """Late-received lines of two ship modes in a year, by order priority class."""
    return reports.q12_shipping_modes(load_tables(spark, folder))


def q13_customer_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Histogram of customers by number of orders, ignoring orders mentioning two words."""
    return reports.q13_customer_distribution(load_tables(spark, folder))


def q14_promotion_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Percentage of a month's shipped revenue from promotional parts."""
    return reports.q14_promotion_effect(load_tables(spark, folder))


def q15_top_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """The supplier(s) with the highest shipped revenue in a quarter; ties all kept."""
    return reports.q15_top_supplier(load_tables(spark, folder))


def q16_parts_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct suppliers per brand, type and size, excluding suppliers with complaints."""
    return reports.q16_parts_supplier(load_tables(spark, folder))


def q17_small_quantity_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Yearly revenue lost without small-quantity lines of one brand and container."""
    return reports.q17_small_quantity_revenue(load_tables(spark, folder))


def q18_large_volume_customer(spark: SparkSession, folder: str) -> DataFrame:
    """The largest orders whose total quantity exceeds a bound, with their customers."""
    return reports.q18_large_volume_customer(load_tables(spark, folder))


def q19_discounted_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue of air-shipped, hand-delivered lines for three brand/container/size/quantity sets."""
    return reports.q19_discounted_revenue(load_tables(spark, folder))


def q20_part_promotion(spark: SparkSession, folder: str) -> DataFrame:
    """A nation's suppliers with surplus stock of parts named after a word, against a year's shipments."""
    return reports.q20_part_promotion(load_tables(spark, folder))


def q21_waiting_suppliers(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers who were the only late supplier on otherwise punctual multi-supplier orders."""
    return reports.q21_waiting_suppliers(load_tables(spark, folder))


def q22_sales_opportunity(spark: SparkSession, folder: str) -> DataFrame:
    """Customers in given phone codes who never ordered and hold above-average balances."""
    return reports.q22_sales_opportunity(load_tables(spark, folder))


def check_constraints(spark: SparkSession, folder: str) -> DataFrame:
    """NOT NULL and VARCHAR length violations per column of the eight tables."""
    return validation.constraint_violations(load_tables(spark, folder))


def check_key_uniqueness(spark: SparkSession, folder: str) -> DataFrame:
    """Key repeats, exact repeats and conflicting versions per table."""
    return validation.key_uniqueness(load_tables(spark, folder))


def check_references(spark: SparkSession, folder: str) -> DataFrame:
    """Child rows without a parent, per join relationship."""
    return validation.orphan_references(load_tables(spark, folder))


def _dump_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_lines").select("file_name", "line_no", "line")


def infer_field_count(spark: SparkSession, folder: str) -> DataFrame:
    """Field-count histogram of every dump file with the file's width."""
    return dump_lines.field_counts(_dump_lines(spark, folder))


def profile_dump_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality profile of every dump file before conversion."""
    return dump_lines.quality_profile(_dump_lines(spark, folder))


def split_positional_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line dump lines as 16 positional text columns."""
    return dump_lines.positional_fields(_dump_lines(spark, folder), "lineitem", 16)


def parse_lenient_values(spark: SparkSession, folder: str) -> DataFrame:
    """Order-line dump fields cast to their declared types, bad values as NULL."""
    return dump_lines.lenient_values(_dump_lines(spark, folder), "lineitem")


def scan_inferred_types(spark: SparkSession, folder: str) -> DataFrame:
    """Inferred type of every field position of every dump file."""
    return dump_lines.inferred_types(_dump_lines(spark, folder))


def sweep_report_parameters(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast revenue for 80 parameter sets (5 years x 8 discounts x 2 quantities)."""
    return suites.sweep_forecast_revenue(load_tables(spark, folder)["lineitem"], suites.default_forecast_grid(spark))


def run_report_suite(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All twenty-two reports written under ``out`` (a fresh shared folder by default)."""
    return suites.run_report_suite(spark, load_tables(spark, folder), out or new_work_dir(spark, "reports"))


def report_throughput_streams(spark: SparkSession, folder: str) -> DataFrame:
    """Two concurrent streams of the twenty-two reports with their own orders and parameters."""
    return suites.report_throughput_streams(spark, load_tables(spark, folder), streams=2)


def export_tables_csv(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The eight tables as headerless CSV folders under ``out`` (a fresh shared folder by default)."""
    return export.export_tables_csv(spark, load_tables(spark, folder), out or new_work_dir(spark, "export"))


def dump_arrival_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Per dump file: whether it arrived after files of a later batch, and by how many hours."""
    return dump_lines.arrival_lateness(read_table(spark, folder, "dump_lines"))


def reconcile_order_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose stored total price disagrees with their lines."""
    return validation.order_total_differences(load_tables(spark, folder))


def quarantine_bad_lines(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Dump lines that break their table's schema, with the reason; all others are loaded under ``out``."""
    return deliveries.load_strictly(_dump_lines(spark, folder), out or new_work_dir(spark, "strict"))


def apply_refresh_sets(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Each delivery folder's orders inserted with their lines, and as many of the oldest orders deleted."""
    return refresh.apply_refresh_sets(_dump_lines(spark, folder), load_tables(spark, folder), state or new_work_dir(spark, "refreshed"))


def bucketed_report_suite(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """All reports over the tables as given and stored in buckets, with the rows that differ."""
    out = out or new_work_dir(spark, "bucketed")
    return suites.compare_bucketed_suite(spark, load_tables(spark, folder), f"bucketed_{out[-12:]}", out)


def build_order_line_mart(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Order lines with all that their keys lead to, written as one wide table to ``out``."""
    out = out or new_work_dir(spark, "order-lines")
    marts.order_lines(load_tables(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)
