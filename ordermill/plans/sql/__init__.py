"""Reference SQL (DuckDB dialect) stating what each report returns, used to test the reports.

Each file is named for what it computes and reads the tables as views named ``dss_<table>``.
"""

from __future__ import annotations

from pathlib import Path

_HERE = Path(__file__).parent


def read_sql(stem: str) -> str:
    return (_HERE / f"{stem}.sql").read_text()


# Report name -> reference SQL file stem, for the reports that have one.
REPORT_SQL = {
    "q01_pricing_summary": "pricing_summary",
    "q02_min_cost_supplier": "min_cost_supplier",
    "q06_forecast_revenue": "forecast_revenue",
    "q11_important_stock": "important_stock",
    "q14_promotion_effect": "promotion_effect",
    "q17_small_quantity_revenue": "small_quantity_revenue",
    "q18_large_volume_customer": "large_volume_customer",
    "q22_sales_opportunity": "sales_opportunity",
}
