"""Bringing delivered dump files into stored tables: keyed merges and strict loads."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill import schemas
from ordermill.functions import parsing as P
from ordermill.plans.loading import typed_columns
from ordermill.session import run_concurrently
from ordermill.sources.dumps import read_dump_lines
from ordermill.sources.fs import FileSystem

MERGE_SCHEMA = "table_name string, inserted bigint, updated bigint, rows bigint, decimal_total decimal(38,2)"


def latest_delivered(spark: SparkSession, paths: Sequence[str], table: str) -> DataFrame:
    """The last delivered row of each key of ``table``: the key columns and ``delivered``, the whole row.

    The row that arrived last counts: by its file's modification time, then file name, then place
    in the file. Rows with a NULL in their key are left out.
    """
    lines = read_dump_lines(spark, paths, keep_blank=False, arrival=True)
    keys = schemas.KEYS[table]
    row = F.struct(*typed_columns(P.split_fields(P.line_body("line")), table))
    rows = lines.select("arrived", "file_name", "block_start", "row_id", row.alias("row"))
    rows = rows.select(*[F.col(f"row.{k}").alias(k) for k in keys], "row", F.struct("arrived", "file_name", "block_start", "row_id").alias("order"))
    return rows.dropna(subset=keys).groupBy(*keys).agg(F.max_by("row", "order").alias("delivered"))


def merge_deliveries(spark: SparkSession, tables: Mapping[str, DataFrame], root: str, out: str,
                     names: Sequence[str] = schemas.TABLES, parallel: int = 4) -> DataFrame:
    """Merges the dump files ``<root>/*/<table>.tbl`` into the stored tables, written to ``<out>/<table>``.

    Each key ends with one row: the one delivered last, taken whole with its NULLs, else the stored
    one (of several stored versions the greatest). The stored tables stay as they are, and merging the
    same files into the result again changes nothing. Returns per table: keys inserted, keys whose row
    changed, rows after the merge, and the sum of all its decimal columns.
    """
    fs = FileSystem(spark)

    def merge(table: str) -> tuple:
        keys, names = schemas.KEYS[table], [c.name for c in schemas.columns(table)]
        stored = tables[table].groupBy(*keys).agg(F.max(F.struct(*names)).alias("stored"))
        files = [e.path for e in fs.glob(f"{root.rstrip('/')}/*/{table}.tbl") if not e.is_dir]
        if files:
            rows = stored.join(latest_delivered(spark, files, table), keys, "full_outer")
        else:
            rows = stored.withColumn("delivered", F.lit(None).cast(stored.schema["stored"].dataType))
        inserted = F.count_if(F.col("stored").isNull())
        updated = F.count_if(F.col("stored").isNotNull() & F.col("delivered").isNotNull() & ~F.col("stored").eqNullSafe(F.col("delivered")))
        merged = rows.select(F.coalesce("delivered", "stored").alias("row"), "stored", "delivered")
        money = [F.coalesce(F.col(f"row.{c.name}"), F.lit(0)).cast("decimal(38,2)") for c in schemas.columns(table) if isinstance(c.spark_type, T.DecimalType)]
        total = F.coalesce(F.sum(sum(money[1:], money[0]).cast("decimal(38,2)")), F.lit(0)) if money else F.lit(0)
        seen = Observation()
        (merged.observe(seen, inserted.alias("inserted"), updated.alias("updated"), F.count(F.lit(1)).alias("rows"),
                        total.cast("decimal(38,2)").alias("total"))
         .select("row.*").write.parquet(f"{out.rstrip('/')}/{table}"))
        found = seen.get
        return table, found["inserted"], found["updated"], found["rows"], found["total"]

    return spark.createDataFrame(run_concurrently(merge, names, parallel), MERGE_SCHEMA)


def first_fault(fields: Column, n_fields: Column, table: str) -> Column:
    """Why a line doesn't satisfy the schema of ``table``, as (reason, column_name); NULL if it does.

    A wrong field count is the only fault given. Otherwise the leftmost column at fault decides: a
    value is missing, unparsable or too long.
    """
    def fault(reason: str, column: str | None) -> Column:
        return F.struct(F.lit(reason).alias("reason"), F.lit(column).cast("string").alias("column_name"))

    checks = [F.when(n_fields != schemas.width(table), fault("field_count", None))]
    for i, c in enumerate(schemas.columns(table)):
        value = F.get(fields, F.lit(i))
        check = F.when(P.is_bad(value, c.spark_type), fault("unparsable", c.name))
        if c.max_length is not None:
            check = check.when(F.char_length(value) > c.max_length, fault("too_long", c.name))
        checks.append(F.when(value == "", fault("missing", c.name) if not c.nullable else F.lit(None)).otherwise(check))
    return F.coalesce(*checks)


def load_strictly(lines: DataFrame, out: str, parallel: int = 4) -> DataFrame:
    """Loads only lines that satisfy their table's declared schema, and quarantines all others.

    ``lines`` has file_name (``<batch>/<table>.tbl``), line_no and line. Lines sent twice count once and
    blank ones are ignored. Good lines go to typed tables ``<out>/<table>``, each bad one to
    ``<out>/quarantine`` with reason ('field_count', 'missing', 'unparsable' or 'too_long'; 'no_schema'
    if the table isn't declared) and the column at fault. Returns the quarantine table.
    """
    spark, out = lines.sparkSession, out.rstrip("/")
    body = P.line_body("line")
    # the lines are dealt by table once, so that each table's jobs read its own lines only
    dealt = f"{out}/_lines"
    once = lines.where(body != "").select("file_name", "line_no", "line").dropDuplicates(["file_name", "line_no"])
    once.withColumn("table_name", P.table_of("file_name")).write.partitionBy("table_name").parquet(dealt)
    schema = "file_name string, line_no bigint, line string, table_name string"
    stored = spark.read.schema(schema).parquet(dealt)

    def judged(table: str) -> DataFrame:
        rows = stored.where(F.col("table_name") == table).withColumn("fields", P.split_fields(body))
        return rows.withColumn("fault", first_fault(F.col("fields"), F.size("fields"), table))

    def load(table: str) -> None:
        rows = judged(table).where("fault is null")
        rows.select(*typed_columns(F.col("fields"), table)).write.parquet(f"{out}/{table}")

    run_concurrently(load, schemas.TABLES, parallel)
    columns = ["file_name", "line_no", "reason", "column_name", "line"]
    bad = stored.where(~F.col("table_name").isin(schemas.TABLES)).select(
        "file_name", "line_no", F.lit("no_schema").alias("reason"), F.lit(None).cast("string").alias("column_name"), "line")
    for table in schemas.TABLES:
        bad = bad.unionAll(judged(table).where("fault is not null").select("file_name", "line_no", "fault.*", "line").select(columns))
    bad.write.parquet(f"{out}/quarantine")
    FileSystem(spark).remove_own(dealt)
    return spark.read.parquet(f"{out}/quarantine")
