"""Exporting typed tables to CSV, compacting CSV part files and verifying conversions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill import schemas
from ordermill.functions import parsing as P
from ordermill.plans.conversion import CSV_READ, CSV_WRITE, file_stats
from ordermill.sources.dumps import discover_dump_files, file_path, number_lines, read_dump_lines, record_order
from ordermill.session import run_concurrently
from ordermill.sources.fs import FileSystem

# Per-file tables (one row per dump file) are broadcast only up to this many files.
MAX_BROADCAST_FILES = 200_000

EXPORT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
])

COMPACT_SCHEMA = T.StructType([
    T.StructField("batch", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("files", T.IntegerType()),
    T.StructField("bytes", T.LongType()),
    T.StructField("records", T.LongType()),
])


def csv_ready(df: DataFrame) -> DataFrame:
    """Columns rendered as CSV text: decimals with their declared scale, dates yyyy-mm-dd."""
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.DateType):
            c = F.date_format(c, "yyyy-MM-dd")
        elif isinstance(f.dataType, (T.DecimalType, T.IntegralType)):
            c = c.cast("string")
        out.append(c.alias(f.name))
    return df.select(*out)


def export_tables_csv(spark: SparkSession, tables: Mapping[str, DataFrame], out: str,
                      names: Sequence[str] = schemas.TABLES, overwrite: bool = False,
                      label_prefix: str = "dss_", parallel: int = 8) -> DataFrame:
    """Writes each table to ``<out>/<label_prefix><name>`` as headerless CSV.

    Fields keep the table's column order; NULL is an empty unquoted field and the empty
    string is ``""``; fields with a comma, quote, CR or LF are quoted with inner quotes
    doubled. A folder that already holds Spark's success marker is kept and reported
    'skipped' unless ``overwrite`` is set. Rows are counted while writing.
    """
    fs = FileSystem(spark)

    def export(name: str) -> tuple:
        label = label_prefix + name
        dest = f"{out.rstrip('/')}/{label}"
        if fs.is_complete(dest) and not overwrite:
            return label, "skipped", None
        seen = Observation()
        df = csv_ready(tables[name]).observe(seen, F.count(F.lit(1)).alias("rows"))
        mode = "overwrite" if (overwrite or fs.exists(dest)) else "errorifexists"
        df.write.mode(mode).options(**CSV_WRITE).csv(dest)
        return label, "written", seen.get["rows"]

    return spark.createDataFrame(run_concurrently(export, names, parallel), EXPORT_SCHEMA)


def compact_folder(spark: SparkSession, src: str, dest: str, n_files: int | None = None,
                   target_file_bytes: int = 1 << 30) -> tuple[int, int, int] | None:
    """Merges the part files of ``src`` into at most ``n_files`` files under ``dest``.

    The concatenation of the output files in the order of their part numbers equals that of the
    input parts, byte for byte: lines are read with their file, split offset and row id,
    range-partitioned on that key into ``n_files`` ordered partitions and sorted within
    each. ``n_files=None`` sizes the output to about ``target_file_bytes`` per file, so a
    very large folder is not funnelled through one writer. A complete ``dest`` is
    kept if it is newer than ``src``, else replaced. Returns (files, bytes, records), or None
    when ``src`` has no part file or no success marker.
    """
    fs = FileSystem(spark)
    parts = fs.part_files(src)
    if not parts or not fs.is_complete(src):
        return None
    if fs.is_complete(dest) and fs.completed_ms(dest) > max(fs.completed_ms(src), *(p.modified_ms for p in parts)):
        # Compacted since the source last changed: keep it and report what it holds.
        kept = fs.part_files(dest)
        return len(kept), sum(p.length for p in kept), spark.read.option("lineSep", "\n").text(dest).count()
    if n_files is None:
        n_files = max(1, -(-sum(p.length for p in parts) // target_file_bytes))
    lines = read_dump_lines(spark, [p.path for p in parts])
    key = [record_order("path"), "block_start", "row_id"]
    seen = Observation()
    merged = (
        lines.repartitionByRange(n_files, *key).sortWithinPartitions(*key)
        .select(F.col("line").alias("value"))
        .observe(seen, F.count(F.lit(1)).alias("records"))
    )
    merged.write.mode("overwrite" if fs.exists(dest) else "errorifexists").option("lineSep", "\n").text(dest)
    written = fs.part_files(dest)
    return len(written), sum(p.length for p in written), seen.get["records"]


def compact_outputs(spark: SparkSession, root: str, dest_root: str, n_files: int | None = None,
                    suffix: str = ".csv", parallel: int = 8) -> DataFrame:
    """Compacts every ``<root>/<batch>/<table><suffix>`` folder into ``dest_root``.

    One row per folder: batch, table_name, files written, bytes and records. A folder
    without part files or success marker fails and gets no output (its counts are NULL).
    """
    folders = [f for f in FileSystem(spark).glob(f"{root.rstrip('/')}/*/*{suffix}") if f.is_dir]

    def compact(folder) -> tuple:
        batch = folder.path.rstrip("/").rsplit("/", 2)[-2]
        table = folder.name[: -len(suffix)]
        done = compact_folder(spark, folder.path, f"{dest_root.rstrip('/')}/{batch}/{folder.name}", n_files)
        return (batch, table, *(done if done else (None, None, None)))

    return spark.createDataFrame(run_concurrently(compact, folders, parallel), COMPACT_SCHEMA)


def digest(fields: Column) -> Column:
    """A hash of an array of text that tells NULL, empty and differently split fields apart."""
    return F.sha2(F.to_json(fields), 256)


def verify_conversion(spark: SparkSession, root: str, suffix: str = ".csv") -> DataFrame:
    """Compares each converted CSV output with its dump file, record by record.

    Dump side: non-blank lines numbered in file order and split into fields padded or cut
    to the file's width, empty fields NULL. CSV side: records read back in part-file order
    and numbered the same way. Records are matched on (file, position) with a full outer
    join (partitioned by position, so no file lands in one task) of hashes of their fields. One row per dump file:
    dump_records, csv_records, mismatched (differing pairs plus unmatched records).
    """
    manifest = discover_dump_files(spark, root)
    paths = [r.path for r in manifest.select("path").collect()]
    if not paths:
        return spark.createDataFrame([], "batch string, table_name string, dump_records bigint, "
                                         "csv_records bigint, mismatched bigint")
    # One (file, width) row per dump file: collected once, broadcast while within the limit.
    width_rows = file_stats(read_dump_lines(spark, paths)).select("file_name", "width").collect()
    max_width = max([r.width or 0 for r in width_rows] + [1])
    widths = spark.createDataFrame(width_rows, "file_name string, width int")
    if len(width_rows) <= MAX_BROADCAST_FILES:
        widths = F.broadcast(widths)

    dump = number_lines(read_dump_lines(spark, paths, keep_blank=False), group=["path"], out="pos")
    dump = dump.join(widths, "file_name").select(
        P.batch_of("file_name").alias("batch"), P.table_of("file_name").alias("table_name"), "pos",
        digest(P.padded(P.split_fields(P.line_body("line")), F.col("width"), empty_as_null=True)).alias("fields"))

    fs = FileSystem(spark)
    folders = [e.path for e in fs.glob(f"{root.rstrip('/')}/*/*{suffix}") if e.is_dir]
    names = [f"_c{i}" for i in range(max_width + 1)]  # one more than any file has, to notice extra fields
    csv_schema = T.StructType([T.StructField(name, T.StringType()) for name in names])
    if folders:
        raw = spark.read.schema(csv_schema).options(**CSV_READ).csv(folders).select(
            file_path().alias("path"), F.col("_metadata.file_block_start").alias("block_start"),
            F.monotonically_increasing_id().alias("row_id"), F.array(*names).alias("all"))
        raw = raw.withColumn("folder", F.regexp_extract("path", r"^(.*)/[^/]*$", 1))
        csv = number_lines(raw, group=["folder"], out="pos").select(
            F.regexp_extract("folder", r"([^/]+)/[^/]+$", 1).alias("batch"),
            F.regexp_replace(F.regexp_extract("folder", r"([^/]+)$", 1), f"{suffix.replace('.', '[.]')}$", "")
            .alias("table_name"),
            "pos", "all")
        csv = csv.join(widths.select(P.batch_of("file_name").alias("batch"),
                                     P.table_of("file_name").alias("table_name"), "width"),
                       ["batch", "table_name"], "left")
        # extra fields stay in the hashed array; a one-column record holds "" for a NULL
        filled = F.exists(F.slice("all", F.col("width") + 1, max_width + 1), lambda v: v.isNotNull())
        own = F.slice("all", 1, F.col("width"))
        own = F.when(F.col("width") == 1, F.transform(own, lambda v: F.nullif(v, F.lit("")))).otherwise(own)
        csv = csv.select("batch", "table_name", "pos", digest(F.when(filled, F.col("all")).otherwise(own)).alias("fields_csv"))
    else:
        csv = spark.createDataFrame([], "batch string, table_name string, pos long, fields_csv string")

    pairs = dump.join(csv, ["batch", "table_name", "pos"], "full_outer")
    differs = ~F.coalesce(F.col("fields") == F.col("fields_csv"), F.lit(False))
    per_file = pairs.groupBy("batch", "table_name").agg(
        F.count("fields").alias("dump_records"), F.count("fields_csv").alias("csv_records"),
        F.count_if(differs).alias("mismatched"))
    files = manifest.select("batch", "table_name")
    return files.join(per_file, ["batch", "table_name"], "left").select(
        "batch", "table_name",
        F.coalesce("dump_records", F.lit(0)).cast("bigint").alias("dump_records"),
        F.coalesce("csv_records", F.lit(0)).cast("bigint").alias("csv_records"),
        F.coalesce("mismatched", F.lit(0)).cast("bigint").alias("mismatched"))
