"""Loading dump files and converted CSV into the eight typed tables.

Each table is read from all batches at once (``<root>/*/<table>.tbl``), so a table's
files are one scan split across the cluster. Fields are parsed exactly (see
``ordermill.functions.parsing``); a bad value becomes NULL and is counted. Counts are
collected with ``Observation`` metrics during the write, so each table is read once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill import schemas
from ordermill.functions import parsing as P
from ordermill.plans.conversion import CSV_READ
from ordermill.session import run_concurrently
from ordermill.sources.fs import FileSystem
from ordermill.sources.tables import Tables

LOAD_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("bad_values", T.LongType()),
    T.StructField("short_rows", T.LongType()),
    T.StructField("long_rows", T.LongType()),
])


def typed_columns(fields: Column, table: str) -> list[Column]:
    """The declared columns of ``table`` from an array of text fields; what doesn't parse exactly is NULL."""
    return [P.parse_exact(F.get(fields, F.lit(i)), c.spark_type).alias(c.name) for i, c in enumerate(schemas.columns(table))]


def typed_from_fields(fields: DataFrame, table: str, n_fields: str | None = None) -> DataFrame:
    """Parses text columns ``_c0 ... _c{n-1}`` into the declared columns of ``table``.

    Adds ``__bad`` (bad values in the row) and, when ``n_fields`` names the row's field
    count, ``__short`` and ``__long`` flags against the declared width.
    """
    cols = schemas.columns(table)
    typed = [P.parse_exact(F.col(f"_c{i}"), c.spark_type).alias(c.name) for i, c in enumerate(cols)]
    bad = sum((P.is_bad(F.col(f"_c{i}"), c.spark_type).cast("int") for i, c in enumerate(cols)), F.lit(0))
    extra = [bad.alias("__bad")]
    if n_fields is not None:
        extra += [(F.col(n_fields) < len(cols)).alias("__short"), (F.col(n_fields) > len(cols)).alias("__long")]
    return fields.select(*typed, *extra)


def dump_records(spark: SparkSession, paths: str | Sequence[str], table: str) -> DataFrame:
    """Non-blank dump lines of ``table`` parsed under its declared schema (with flags)."""
    lines = spark.read.option("lineSep", "\n").text(paths if isinstance(paths, str) else list(paths))
    body = P.line_body("value")
    width = schemas.width(table)
    fields = lines.where(body != "").select(
        *[c.alias(f"_c{i}") for i, c in enumerate(P.padded(P.split_fields(body), width, empty_as_null=False))],
        P.field_count(body).alias("__n"),
    )
    return typed_from_fields(fields, table, "__n")


def _write_observed(df: DataFrame, dest: str, mode: str, with_shape: bool) -> dict:
    seen = Observation()
    metrics = [F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("__bad"), F.lit(0)).cast("bigint").alias("bad")]
    if with_shape:
        metrics += [F.count_if("__short").alias("short"), F.count_if("__long").alias("long")]
    observed = df.observe(seen, *metrics)
    observed.drop("__bad", "__short", "__long").write.mode(mode).parquet(dest)
    return seen.get


def load_typed_tables(spark: SparkSession, root: str, out: str, tables: Sequence[str] = schemas.TABLES,
                      mode: str = "errorifexists", parallel: int = 8) -> DataFrame:
    """Loads ``<root>/*/<table>.tbl`` into Parquet tables ``<out>/<table>``.

    Blank lines are skipped, missing fields are NULL, extra fields are ignored, empty
    fields are NULL and bad numeric or date values are NULL. Returns per table present:
    rows loaded, bad values, short rows and long rows (against the declared width).
    """
    present = [(t, files) for t in tables if (files := _matches(spark, f"{root.rstrip('/')}/*/{t}.tbl", dirs=False))]

    def load(item):
        table, files = item
        stats = _write_observed(dump_records(spark, files, table), f"{out.rstrip('/')}/{table}", mode, True)
        return table, stats["rows"], stats["bad"], stats["short"], stats["long"]

    return spark.createDataFrame(run_concurrently(load, present, parallel), LOAD_SCHEMA)


def _matches(spark: SparkSession, pattern: str, dirs: bool) -> list[str]:
    return [e.path for e in FileSystem(spark).glob(pattern) if e.is_dir == dirs]


def load_converted_csv(spark: SparkSession, root: str, out: str, tables: Sequence[str] = schemas.TABLES,
                       suffix: str = ".csv", mode: str = "errorifexists", parallel: int = 8) -> DataFrame:
    """Reads ``<root>/*/<table>.csv`` output folders back under the declared schemas.

    Fields are read as text (fewer fields become NULL, extra fields are ignored) and then
    parsed exactly, so a value that fails its type becomes NULL and is counted, as a bulk
    loader would report it. A folder without success marker is half written and raises an error. Writes ``<out>/<table>``; returns (table_name, rows, bad_values).
    """
    present = [(t, f) for t in tables if (f := _matches(spark, f"{root.rstrip('/')}/*/{t}{suffix}", dirs=True))]
    fs = FileSystem(spark)
    if partial := [f for _, folders in present for f in folders if not fs.is_complete(f)]:
        raise ValueError(f"not completely written: {', '.join(partial)}")

    def load(item):
        table, folders = item
        width = schemas.width(table)
        text_schema = T.StructType([T.StructField(f"_c{i}", T.StringType()) for i in range(width)])
        raw = spark.read.schema(text_schema).options(**CSV_READ).csv(folders)
        stats = _write_observed(typed_from_fields(raw, table), f"{out.rstrip('/')}/{table}", mode, False)
        return table, stats["rows"], stats["bad"]

    results = run_concurrently(load, present, parallel)
    schema = T.StructType([T.StructField("table_name", T.StringType()), T.StructField("rows", T.LongType()),
                           T.StructField("bad_values", T.LongType())])
    return spark.createDataFrame(results, schema)


def loaded_tables(spark: SparkSession, out: str) -> Tables:
    """The tables written by ``load_typed_tables`` / ``load_converted_csv``, as ``Tables``."""
    from ordermill.sources.tables import conform

    return Tables(loader=lambda name: conform(spark.read.parquet(f"{out.rstrip('/')}/{name}"), name))
