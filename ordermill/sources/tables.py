"""Typed tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill import schemas


class Tables(Mapping[str, DataFrame]):
    """A lazily loaded set of the eight tables, keyed by their DDL name (``lineitem``...).

    Reports take a ``Tables`` so they run the same on Parquet, on tables loaded from dumps
    or on converted CSV.
    """

    def __init__(self, frames: Mapping[str, DataFrame] | None = None, loader=None):
        self._frames = dict(frames or {})
        self._loader = loader

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            if self._loader is None:
                raise KeyError(name)
            self._frames[name] = self._loader(name)
        return self._frames[name]

    def __iter__(self):
        return iter(schemas.TABLES)

    def __len__(self) -> int:
        return len(schemas.TABLES)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Select the declared columns of ``table`` in order, cast to their declared types."""
    return df.select([F.col(c.name).cast(c.spark_type).alias(c.name) for c in schemas.columns(table)])


def load_tables(spark: SparkSession, folder: str, prefix: str = "dss_", suffix: str = ".parquet") -> Tables:
    """Tables read from ``{folder}/{prefix}{name}{suffix}``, conformed to the declared schema.

    The casts are no-ops when the stored types already match, so Parquet predicate
    pushdown and column pruning still reach the scan.
    """

    def load(name: str) -> DataFrame:
        return conform(spark.read.parquet(f"{folder.rstrip('/')}/{prefix}{name}{suffix}"), name)

    return Tables(loader=load)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Any Parquet table of the folder by file stem (e.g. ``dump_lines``)."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def register_views(tables: Mapping[str, DataFrame], prefix: str = "") -> list[str]:
    """Registers each table as a temporary view named ``<prefix><table>``; returns the names.

    Views let teams run their own SQL over the same typed tables; drop them with
    ``spark.catalog.dropTempView(name)`` when done.
    """
    names = []
    for name in schemas.TABLES:
        view = f"{prefix}{name}"
        tables[name].createOrReplaceTempView(view)
        names.append(view)
    return names


def run_sql(spark: SparkSession, tables: Mapping[str, DataFrame], text: str, prefix: str = "",
            **params) -> DataFrame:
    """Runs SQL over the tables with typed values bound to named markers (``:name``).

    Values are bound by Spark, not spliced into the text, so dates stay dates and
    decimals stay exact.
    """
    register_views(tables, prefix)
    return spark.sql(text, args=params)


# Bucketing keys: tables joined on the same key share it, so Spark can join and aggregate
# them without shuffling either side (order lines with orders, stock with parts, ...).
BUCKET_KEYS = {
    "lineitem": "l_orderkey",
    "orders": "o_orderkey",
    "partsupp": "ps_partkey",
    "part": "p_partkey",
    "customer": "c_custkey",
    "supplier": "s_suppkey",
    "nation": "n_nationkey",
    "region": "r_regionkey",
}


def save_bucketed(spark: SparkSession, tables: Mapping[str, DataFrame], database: str, buckets: int,
                  location: str | None = None, mode: str = "errorifexists") -> list[str]:
    """Saves the eight tables as catalog tables ``<database>.<table>``, bucketed and sorted
    on their join keys into ``buckets`` buckets (one for the fixed tables nation and region).

    Reports reading these tables (``catalog_tables``) join order lines to orders and
    aggregate them per order without a shuffle, because both sides arrive partitioned alike.
    """
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}{where}")
    names = []
    for name in schemas.TABLES:
        key, n = BUCKET_KEYS[name], 1 if name in ("nation", "region") else buckets
        # rows are dealt to tasks as to buckets, so that each bucket is one file and not one for each task
        rows = tables[name].repartition(n, key)
        rows.write.mode(mode).format("parquet").bucketBy(n, key).sortBy(key).saveAsTable(f"{database}.{name}")
        names.append(f"{database}.{name}")
    return names


def catalog_tables(spark: SparkSession, database: str) -> Tables:
    """Tables read from the catalog (for example those written by ``save_bucketed``)."""
    return Tables(loader=lambda name: spark.table(f"{database}.{name}"))
