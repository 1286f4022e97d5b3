"""Continuous processing of dump files arriving in a landing folder.

The stream is Spark's file source over ``<landing>/*/*.tbl`` read as binary-file metadata
(path, modification time; contents are not read by the stream itself). The source's
checkpoint records which files each micro-batch took, so after a stop and restart every
file is handed out exactly once. Each micro-batch is processed in ``foreachBatch`` with the
batch jobs of this library, and every write it makes is idempotent for its batch id:

* conversion writes ``<out>/<batch>/<table>.csv`` through Spark's committer and skips
  complete outputs, so a replayed micro-batch rewrites only what was left partial;
* typed loading appends to ``<out>/<table>/load_batch=<id>`` with dynamic partition
  overwrite, so a replay replaces its own partition instead of appending twice;
* per-file and per-table statistics go to ``<out>/_status/load_batch=<id>`` the same way.

Files that arrive late, after files of later deliveries, are simply picked up by the next
micro-batch; ``maxFileAge`` is set high so no late file is ever ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill import schemas
from ordermill.plans import conversion
from ordermill.plans.loading import dump_records

ARRIVAL_STATUS = T.StructType([
    T.StructField("batch", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("arrived_at", T.TimestampNTZType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("short_rows", T.LongType()),
    T.StructField("long_rows", T.LongType()),
])

# Fixed schema of Spark's binary-file source.
BINARY_FILE = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])

LOAD_STATUS = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("bad_values", T.LongType()),
    T.StructField("short_rows", T.LongType()),
    T.StructField("long_rows", T.LongType()),
])


def arrivals(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of dump files appearing under ``<landing>/<batch>/<table>.tbl``.

    ``arrived_at`` is the file's modification time as a wall-clock time in the session's
    time zone.
    """
    reader = (spark.readStream.format("binaryFile").schema(BINARY_FILE)
              .option("maxFileAge", "36500d")
              .option("pathGlobFilter", "*.tbl"))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    files = reader.load(f"{landing.rstrip('/')}/*/")
    return files.select(
        "path",
        F.regexp_extract("path", r"([^/]+)/[^/]+$", 1).alias("batch"),
        F.regexp_replace(F.regexp_extract("path", r"([^/]+)$", 1), r"\.tbl$", "").alias("table_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("arrived_at"),
    )


def _write_status(spark: SparkSession, rows: list[tuple], schema: T.StructType, dest: str, batch_id: int) -> None:
    (spark.createDataFrame(rows, schema).withColumn("load_batch", F.lit(batch_id))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("load_batch").parquet(dest))


def _start(files: DataFrame, handler, checkpoint: str, trigger: dict, name: str):
    writer = files.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).queryName(name)
    return writer.trigger(**trigger).start()


def convert_arrivals(spark: SparkSession, landing: str, out: str, checkpoint: str,
                     trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Starts a stream converting each arriving dump file to ``<out>/<batch>/<table>.csv``.

    Returns the ``StreamingQuery``. With the default trigger (``availableNow``) it converts
    everything present and stops; pass ``{"processingTime": "1 minute"}`` to keep watching.
    """

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        # One row per newly arrived file: metadata, bounded by the files of one trigger.
        files = batch_df.collect()
        if not files:
            return
        statuses = conversion.convert_paths(spark, [(f.path, f.batch, f.table_name) for f in files], out)
        if lost := [f"{s.batch}/{s.table_name}" for s in statuses if s.lost]:
            # failing the micro-batch makes a restart replay it; what is written by then is skipped
            raise OSError(f"could not read or write {', '.join(lost)}")
        arrived = {(f.batch, f.table_name): f.arrived_at for f in files}
        rows = [(s.batch, s.table_name, arrived[(s.batch, s.table_name)], s.status, s.rows, s.short_rows,
                 s.long_rows) for s in statuses]
        _write_status(spark, rows, ARRIVAL_STATUS, f"{out.rstrip('/')}/_status", batch_id)

    return _start(arrivals(spark, landing, max_files_per_trigger), handle, checkpoint,
                  trigger or {"availableNow": True}, "convert_arrivals")


def converted_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """Final state of a conversion stream: one row per file, from its latest micro-batch."""
    status = spark.read.parquet(f"{out.rstrip('/')}/_status")
    latest = status.groupBy("batch", "table_name").agg(F.max("load_batch").alias("load_batch"))
    return status.join(latest, ["batch", "table_name", "load_batch"]).select(
        "batch", "table_name", "arrived_at", "rows", "short_rows", "long_rows")


def load_arrivals(spark: SparkSession, landing: str, out: str, checkpoint: str,
                  trigger: dict | None = None, max_files_per_trigger: int | None = None):
    """Starts a stream appending each arriving dump file to its typed table ``<out>/<table>``.

    Rows carry ``load_batch`` (the micro-batch id) as a partition column; statistics per
    table and micro-batch go to ``<out>/_status``. Returns the ``StreamingQuery``.
    """

    def handle(batch_df: DataFrame, batch_id: int) -> None:
        files = batch_df.collect()
        by_table: dict[str, list[str]] = {}
        for f in files:
            if f.table_name in schemas.DDL:
                by_table.setdefault(f.table_name, []).append(f.path)
        rows = []
        for table, paths in sorted(by_table.items()):
            seen = Observation()
            parsed = dump_records(spark, paths, table).observe(
                seen, F.count(F.lit(1)).alias("rows"), F.coalesce(F.sum("__bad"), F.lit(0)).cast("bigint").alias("bad"),
                F.count_if("__short").alias("short"), F.count_if("__long").alias("long"))
            (parsed.drop("__bad", "__short", "__long").withColumn("load_batch", F.lit(batch_id))
             .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
             .partitionBy("load_batch").parquet(f"{out.rstrip('/')}/{table}"))
            m = seen.get
            rows.append((table, m["rows"], m["bad"], m["short"], m["long"]))
        _write_status(spark, rows, LOAD_STATUS, f"{out.rstrip('/')}/_status", batch_id)

    return _start(arrivals(spark, landing, max_files_per_trigger), handle, checkpoint,
                  trigger or {"availableNow": True}, "load_arrivals")


def loaded_arrivals(spark: SparkSession, out: str) -> DataFrame:
    """Totals per table over all micro-batches of a loading stream."""
    return spark.read.parquet(f"{out.rstrip('/')}/_status").groupBy("table_name").agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("rows", "bad_values", "short_rows", "long_rows")])


def typed_table(spark: SparkSession, out: str, table: str) -> DataFrame:
    """A typed table written by ``load_arrivals``, with its declared columns."""
    return spark.read.parquet(f"{out.rstrip('/')}/{table}").select(*[c.name for c in schemas.columns(table)])
