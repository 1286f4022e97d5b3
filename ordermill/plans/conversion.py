"""Conversion of dump folders to headerless CSV, safe to rerun.

A folder run has three steps:

1. **Plan** (metadata only): list ``<root>/<batch>/<table>.tbl`` and the existing
   ``<table>.csv`` outputs; each file is written, skipped (a complete output exists, i.e.
   it holds Spark's ``_SUCCESS`` marker) or overwritten (``overwrite`` is set). An output
   without the marker is partial and is written again.
2. **Measure** (one scan of the files to convert, one tiny aggregate): each file's width
   (field count of its first line), its non-blank lines and how many are shorter or longer
   than the width. A blank first line fails the file; in strict mode so does any line of
   the wrong width. Failed files are decided here, before anything is written.
3. **Write**: all outputs in one Spark job. Records are encoded as CSV text and written
   with ``partitionBy(batch, table_name)`` into a staging folder this run creates; each
   finished partition folder is then marked with ``_SUCCESS`` and renamed to
   ``<batch>/<table>.csv``. An output that is there already stays until then; it is moved to
   ``_replaced-<run>/<batch>/<table>.csv`` and kept, for whoever runs the job to remove. No plan
   has a shuffle: part files follow the order of the input splits (sorted only within each
   task), so records keep the dump's order. A failed job leaves all earlier outputs in place.

``convert_changed`` also marks each output with a fingerprint of the dump it came from, and
converts again only what has another one.

Field rules: pieces between '|' after removing a trailing carriage return and one closing
'|'; each non-blank line becomes a record of exactly ``width`` fields (missing ones NULL,
extra ones dropped); empty fields are NULL; text is written exactly, quoted only as CSV
needs (comma, double quote, CR or LF), inner quotes doubled.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from py4j.protocol import Py4JError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions import parsing as P
from ordermill.session import run_concurrently
from ordermill.sources.dumps import discover_dump_files, file_path, number_lines, read_dump_lines
from ordermill.sources.fs import SUCCESS, FileSystem

LOG = logging.getLogger(__name__)

# A failed Spark job or file-system call marks its files 'failed'; other errors propagate.
JOB_FAILURES = (PySparkException, Py4JError, OSError)

# Options of every CSV this library writes or reads back: comma separated, no header,
# '"' quoting with doubled quotes, NULL as an empty unquoted field, the empty string as "",
# blanks kept, '\n' record separator.
CSV_WRITE = {
    "sep": ",", "quote": '"', "escape": '"', "header": "false", "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "lineSep": "\n",
    "encoding": "UTF-8",
}
# Reading back: an unquoted empty field is NULL and "" is the empty string. Spark treats a
# field equal to ``nullValue`` as NULL; setting it to U+0000, which dump text never holds,
# leaves only the unquoted empty field as NULL.
CSV_READ = {
    "sep": ",", "quote": '"', "escape": '"', "header": "false", "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false", "lineSep": "\n", "mode": "PERMISSIVE", "encoding": "UTF-8",
    "nullValue": "\u0000",
}

STATUS_SCHEMA = T.StructType([
    T.StructField("batch", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("action", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("short_rows", T.LongType()),
    T.StructField("long_rows", T.LongType()),
])

OUTPUT_SCHEMA = T.StructType([
    T.StructField("batch", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("complete", T.BooleanType()),
])


def plan_conversions(files: DataFrame, outputs: DataFrame, overwrite: bool) -> DataFrame:
    """Action per dump file: 'overwrite', 'skip' or 'write'.

    ``files`` has (batch, table_name); ``outputs`` lists existing outputs as
    (batch, table_name, complete). An existing output (complete or not) is overwritten when
    ``overwrite`` is set; a complete one is skipped otherwise; anything else is written.
    Outputs without a dump file are ignored. Names match exactly.
    """
    existing = outputs.groupBy("batch", "table_name").agg(F.max(F.col("complete").cast("boolean")).alias("complete"))
    joined = files.join(existing, ["batch", "table_name"], "left")
    action = (
        F.when(F.col("complete").isNotNull() & F.lit(overwrite), F.lit("overwrite"))
        .when(F.coalesce(F.col("complete"), F.lit(False)) & ~F.lit(overwrite), F.lit("skip"))
        .otherwise(F.lit("write"))
    )
    return joined.select(*files.columns, action.alias("action"))


def output_state(spark: SparkSession, root: str, suffix: str = ".csv") -> dict[tuple[str, str], bool]:
    """``(batch, table) -> complete`` for every output folder ``<root>/<batch>/<table><suffix>``.

    Two glob calls (folders, then success markers) instead of one listing per folder, so
    planning stays cheap with many batches.
    """
    fs = FileSystem(spark)
    base = root.rstrip("/")

    def key(folder: str) -> tuple[str, str] | None:
        parts = folder.rstrip("/").rsplit("/", 2)
        if len(parts) < 3 or parts[-2].startswith(("_", ".")):
            return None
        return parts[-2], parts[-1][: -len(suffix)]

    state = {}
    for e in fs.glob(f"{base}/*/*{suffix}"):
        k = key(e.path)
        if e.is_dir and k:
            state[k] = False
    for e in fs.glob(f"{base}/*/*{suffix}/{SUCCESS}"):
        k = key(e.path.rsplit("/", 1)[0])
        if k in state:
            state[k] = True
    return state


def existing_outputs(spark: SparkSession, root: str, suffix: str = ".csv") -> DataFrame:
    """Output folders ``<root>/<batch>/<table><suffix>`` with whether each is complete."""
    rows = [(b, t, c) for (b, t), c in sorted(output_state(spark, root, suffix).items())]
    return spark.createDataFrame(rows, OUTPUT_SCHEMA)


def file_stats(lines: DataFrame) -> DataFrame:
    """Per file (``path``): width, non-blank rows, short and long rows.

    ``lines`` comes from ``read_dump_lines``. Lines are reduced to a histogram of field
    counts per file (partial aggregation, a few rows per task), carrying the position of
    the first line seen with each count; the width is the count of the earliest one.
    """
    counted = lines.select("path", "file_name", "block_start", "row_id",
                           P.field_count(P.line_body("line")).alias("n_fields"))
    hist = counted.groupBy("path", "file_name", "n_fields").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("block_start", "row_id")).alias("first"))
    hist = hist.withColumn("width", F.min_by("n_fields", "first").over(Window.partitionBy("path")))
    nonblank = F.col("n_fields") > 0
    return hist.groupBy("path", "file_name").agg(
        F.first("width").cast("int").alias("width"),
        F.sum(F.when(nonblank, F.col("n")).otherwise(0)).cast("bigint").alias("rows"),
        F.sum(F.when(nonblank & (F.col("n_fields") < F.col("width")), F.col("n")).otherwise(0))
        .cast("bigint").alias("short_rows"),
        F.sum(F.when(F.col("n_fields") > F.col("width"), F.col("n")).otherwise(0)).cast("bigint").alias("long_rows"),
    )


@dataclass
class _Task:
    batch: str
    table_name: str
    path: str
    action: str
    dest: str
    replace: bool
    width: int | None = None
    rows: int | None = None
    short_rows: int | None = None
    long_rows: int | None = None
    status: str = "pending"
    lost: bool = False  # failed on reading or writing, not for its contents
    fingerprint: str | None = None  # of the dump file, where it is to be recorded


def _output_path(root: str, batch: str, table: str, suffix: str) -> str:
    return f"{root.rstrip('/')}/{batch}/{table}{suffix}"


def _plan(spark: SparkSession, root: str, out_root: str, overwrite: bool, only: Sequence[str] | None,
          suffix: str) -> list[_Task]:
    manifest = discover_dump_files(spark, root)
    if only is not None:
        wanted = list(only)
        manifest = manifest.where(F.concat_ws("/", "batch", F.concat("table_name", F.lit(".tbl"))).isin(wanted))
    state = output_state(spark, out_root, suffix)
    outputs = spark.createDataFrame([(b, t, c) for (b, t), c in state.items()], OUTPUT_SCHEMA)
    planned = plan_conversions(manifest, outputs, overwrite)
    tasks = []
    # One row per dump file: file metadata, bounded by the number of files, not their size.
    for r in planned.select("batch", "table_name", "path", "action").orderBy("batch", "table_name").collect():
        dest = _output_path(out_root, r.batch, r.table_name, suffix)
        replace = r.action == "overwrite" or (r.action == "write" and (r.batch, r.table_name) in state)
        task = _Task(r.batch, r.table_name, r.path, r.action, dest, replace)
        if r.action == "skip":
            task.status = "skipped"
        tasks.append(task)
    return tasks


def _measure(spark: SparkSession, tasks: list[_Task]) -> None:
    """Width and counts of every pending file in one scan; if that scan fails (a file
    vanished or cannot be read), files are measured one by one and only the unreadable
    ones are marked failed."""
    todo = [t for t in tasks if t.status == "pending"]
    if not todo:
        return
    try:
        rows = file_stats(read_dump_lines(spark, [t.path for t in todo])).collect()
    except JOB_FAILURES as err:
        LOG.warning("measuring %d files together failed, measuring one by one: %s", len(todo), err)

        def one(t: _Task) -> list:
            try:
                return file_stats(read_dump_lines(spark, t.path)).collect()
            except JOB_FAILURES:
                return []

        rows = [r for found in run_concurrently(one, todo) for r in found]
    by_path = {r.path: r for r in rows}
    fs = FileSystem(spark)
    for t in todo:
        r = by_path.get(fs.qualify(t.path)) or by_path.get(t.path)
        if r is None:
            t.status, t.width, t.lost = "failed", None, True
            continue
        t.width, t.rows, t.short_rows, t.long_rows = r.width, r.rows, r.short_rows, r.long_rows


# An output's marker of the dump it came from: this prefix, the dump's fingerprint and the output's records.
SOURCE = "_source-"

# Files per batched write job; each job broadcasts one (file, width) row per file.
MAX_FILES_PER_JOB = 50_000


def _csv_lines(spark: SparkSession, chunk: list[_Task]) -> DataFrame:
    """Non-blank lines of the chunk's files as CSV records of each file's width."""
    widths = spark.createDataFrame([(f"{t.batch}/{t.table_name}.tbl", t.width) for t in chunk],
                                   "file_name string, __width int")
    lines = read_dump_lines(spark, [t.path for t in chunk])
    body = P.line_body("line")
    fields = P.padded(P.split_fields(body), F.col("__width"), empty_as_null=True)
    return lines.where(body != "").join(F.broadcast(widths), "file_name").withColumn(
        "value", P.csv_record(fields))


def _plain_lines(spark: SparkSession, chunk: list[_Task]) -> DataFrame:
    """Every line of the chunk's files with its delimiters swapped (no quoting)."""
    body = P.line_body("line")
    return read_dump_lines(spark, [t.path for t in chunk]).withColumn(
        "value", F.replace(F.regexp_replace(body, r"\|\z", ""), F.lit("|"), F.lit(",")))


def _place(fs: FileSystem, task: _Task, written: str | None, replaced: str) -> None:
    """Puts a completely written output where it belongs; the one it replaces goes to ``replaced``."""
    aside = f"{replaced}/{task.batch}/{task.dest.rsplit('/', 1)[1]}"
    placed = False
    if written is not None:
        fs.touch(f"{written}/{SUCCESS}")
        if task.fingerprint:
            fs.touch(f"{written}/{SOURCE}{task.fingerprint}-{task.rows}")
        fs.mkdirs(task.dest.rsplit("/", 1)[0])
        if task.replace:
            fs.mkdirs(aside.rsplit("/", 1)[0])
        if not task.replace or fs.rename(task.dest, aside):
            placed = fs.rename(written, task.dest)
            if not placed and task.replace:
                fs.rename(aside, task.dest)
    if placed:
        task.status = "written"
    else:
        task.status, task.rows, task.lost = "failed", None, True


def _write_outputs(spark: SparkSession, tasks: list[_Task], out_root: str, parallel: int, encode=_csv_lines) -> None:
    """Writes every pending task's output, in one job per chunk of files.

    ``encode(spark, chunk)`` gives the chunk's lines with their output ``value``. If a chunk's job
    fails, its files are written one by one, so that only the faulty ones fail.
    """
    pending = [t for t in tasks if t.status == "pending"]
    fs, run = FileSystem(spark), uuid.uuid4().hex

    def write(chunk: list[_Task]) -> None:
        staging = f"{out_root.rstrip('/')}/_staging-{uuid.uuid4().hex}"
        out = (
            encode(spark, chunk)
            .select(P.batch_of("file_name").alias("batch"), P.table_of("file_name").alias("table_name"),
                    "path", "block_start", "row_id", "value")
            .sortWithinPartitions("batch", "table_name", "path", "block_start", "row_id")
            .select("batch", "table_name", "value")
        )
        try:
            out.write.partitionBy("batch", "table_name").option("lineSep", "\n").text(staging)
            written = {}
            for b in fs.list(staging):
                if b.is_dir and b.name.startswith("batch="):
                    for tdir in fs.list(b.path):
                        if tdir.is_dir and tdir.name.startswith("table_name="):
                            key = (unquote(b.name[len("batch="):]), unquote(tdir.name[len("table_name="):]))
                            written[key] = tdir.path
            # Metadata calls only (markers, renames); run them side by side for many files.
            run_concurrently(lambda t: _place(fs, t, written.get((t.batch, t.table_name)), f"{out_root.rstrip('/')}/_replaced-{run}"),
                             chunk, 16)
        except JOB_FAILURES as err:
            LOG.warning("conversion of %d files failed: %s", len(chunk), err)
            left = [t for t in chunk if t.status == "pending"]
            if len(chunk) > 1:
                run_concurrently(lambda t: write([t]), left, parallel)
            else:
                for t in left:
                    t.status, t.rows, t.lost = "failed", None, True
        finally:
            if fs.exists(staging):
                fs.remove_own(staging)

    for start in range(0, len(pending), MAX_FILES_PER_JOB):
        write(pending[start:start + MAX_FILES_PER_JOB])


def _statuses(spark: SparkSession, tasks: list[_Task]) -> DataFrame:
    rows = [(t.batch, t.table_name, t.action, t.status, t.rows, t.short_rows, t.long_rows) for t in tasks]
    return spark.createDataFrame(rows, STATUS_SCHEMA)


def _fail_unfit(tasks: list[_Task], strict: bool) -> None:
    """Fails pending files with a blank first line and, if ``strict``, with lines of another width."""
    for t in tasks:
        if t.status == "pending" and not t.width:
            t.status, t.rows, t.short_rows, t.long_rows = "failed", None, None, None
        elif t.status == "pending" and strict and (t.short_rows or t.long_rows):
            t.status, t.rows = "failed", None


def _missing(spark: SparkSession, root: str, tasks: list[_Task], expected: Sequence[str]) -> list[_Task]:
    """Tasks reporting expected tables without a (non-empty) dump file in a batch folder."""
    present = {(t.batch, t.table_name) for t in tasks}
    batches = [e.name for e in FileSystem(spark).list(root) if e.is_dir and not e.name.startswith(("_", "."))]
    out = []
    for batch in batches:
        for table in expected:
            if (batch, table) not in present:
                task = _Task(batch, table, "", "write", "", False)
                task.status = "missing"
                out.append(task)
    return out


def convert_folder(spark: SparkSession, root: str, overwrite: bool = False, strict: bool = False,
                   only: Sequence[str] | None = None, out_root: str | None = None,
                   parallel: int = 8, expected: Sequence[str] | None = None) -> DataFrame:
    """Converts every ``<batch>/<table>.tbl`` under ``root`` to ``<batch>/<table>.csv``.

    Returns one status row per dump file: batch, table_name, action, status ('written',
    'skipped' or 'failed'), rows, short_rows, long_rows. ``only`` restricts the run to the
    named files (``<batch>/<table>.tbl``); ``strict`` fails a file that has any non-blank
    line whose field count differs from the width; ``out_root`` places outputs under another
    root with the same layout. With ``expected`` table names, every batch folder lacking one
    of them (or holding it as a zero-byte file) also gets a row with status 'missing'.
    """
    out_root = out_root or root
    tasks = _plan(spark, root, out_root, overwrite, only, ".csv")
    missing = _missing(spark, root, tasks, expected) if expected else []
    _measure(spark, tasks)
    _fail_unfit(tasks, strict)
    for t in tasks:
        if t.status == "skipped":
            t.rows = t.short_rows = t.long_rows = None
    _write_outputs(spark, tasks, out_root, parallel)
    return _statuses(spark, tasks + missing)


def fingerprints(spark: SparkSession, files: Sequence[tuple[str, int]]) -> dict[str, str]:
    """``path -> fingerprint`` of dump files ``(path, size)``: their size and a hash of all lines in order.

    It depends on the content alone, not on times or on how the file is split for reading.
    """
    if not files:
        return {}
    fs = FileSystem(spark)
    lines = number_lines(read_dump_lines(spark, [path for path, _ in files]))
    hashed = lines.groupBy("path").agg(F.sum(F.xxhash64("line_no", "line").cast("decimal(20,0)")).cast("string").alias("hash"))
    found = {r.path: r.hash for r in hashed.collect()}  # one row per file
    return {path: f"{size}.{(found.get(fs.qualify(path)) or found.get(path) or '0').replace('-', 'm')}" for path, size in files}


def convert_changed(spark: SparkSession, root: str, out_root: str | None = None, strict: bool = False, parallel: int = 8) -> DataFrame:
    """Converts the dump files whose content differs from what their output was made of.

    Each output holds a marker with the fingerprint of its dump. A file without a finished output
    is written; one whose output has another fingerprint, or none, is overwritten; others are
    skipped, whatever their times say. Rules and status rows are those of ``convert_folder``, but
    ``rows`` also counts the records of skipped outputs. A failed file keeps its earlier output.
    """
    out_root = out_root or root
    tasks = _plan(spark, root, out_root, True, None, ".csv")
    sizes = {r.path: r.size_bytes for r in discover_dump_files(spark, root).select("path", "size_bytes").collect()}
    current = fingerprints(spark, [(t.path, sizes[t.path]) for t in tasks])
    fs = FileSystem(spark)
    state = output_state(spark, out_root)
    markers = {}
    for marker in fs.glob(f"{out_root.rstrip('/')}/*/*.csv/{SOURCE}*"):
        folder, name = marker.path.rsplit("/", 1)
        markers[tuple(folder.rsplit("/", 2)[1:])] = name[len(SOURCE):].rsplit("-", 1)
    for t in tasks:
        t.fingerprint = current[t.path]
        made_of, records = markers.get((t.batch, f"{t.table_name}.csv"), (None, None))
        if not state.get((t.batch, t.table_name)):
            t.action = "write"
        elif made_of == t.fingerprint:
            t.action, t.status, t.rows = "skip", "skipped", int(records)
    _measure(spark, tasks)
    _fail_unfit(tasks, strict)
    _write_outputs(spark, tasks, out_root, parallel)
    return _statuses(spark, tasks)


def rewrite_folder_plain(spark: SparkSession, root: str, overwrite: bool = False,
                         out_root: str | None = None, parallel: int = 8) -> DataFrame:
    """Writes each dump file as comma-delimited text by swapping delimiters only.

    Per line: the trailing carriage return and one closing '|' are removed and every other
    '|' becomes ','. Nothing is quoted, so commas inside fields add columns; blank lines stay
    blank. Output ``<batch>/<table>.csv`` keeps the line order; complete outputs are skipped
    unless ``overwrite`` is set. Returns one status row per dump file (counts are lines).
    """
    out_root = out_root or root
    tasks = _plan(spark, root, out_root, overwrite, None, ".csv")
    pending = [t for t in tasks if t.status == "pending"]
    if pending:
        # Lines per file (one small aggregate); new outputs then go out in one batched job.
        counts = {r.file_name: r.n for r in read_dump_lines(spark, [t.path for t in pending])
                  .groupBy("file_name").agg(F.count(F.lit(1)).alias("n")).collect()}
        for t in pending:
            t.rows = counts.get(f"{t.batch}/{t.table_name}.tbl", 0)
    _write_outputs(spark, tasks, out_root, parallel, encode=_plain_lines)
    return _statuses(spark, tasks)


def output_record_counts(spark: SparkSession, root: str, suffix: str = ".csv") -> DataFrame:
    """Records in every complete ``<root>/<batch>/<table><suffix>`` output, in one scan."""
    folders = [_output_path(root, b, t, suffix) for (b, t), complete in output_state(spark, root, suffix).items()
               if complete]
    schema = "batch string, table_name string, records bigint"
    if not folders:
        return spark.createDataFrame([], schema)
    # the names are taken from the few paths counted, not from every line's
    files = spark.read.option("lineSep", "\n").text(folders).groupBy(file_path().alias("path")).agg(F.count(F.lit(1)).alias("n"))
    folder = F.substring_index("path", "/", -3)
    named = files.select(F.substring_index(folder, "/", 1).alias("batch"), F.split_part(folder, F.lit("/"), F.lit(2)).alias("folder"), "n")
    return named.groupBy("batch", "folder").agg(F.sum("n").alias("records")).select(
        "batch", F.expr(f"substring(folder, 1, length(folder) - {len(suffix)})").alias("table_name"), "records")


def output_digests(spark: SparkSession, root: str, suffix: str = ".csv") -> DataFrame:
    """A digest of the lines and their order in every complete output, to compare two runs.

    How the lines are split into part files makes no difference."""
    folders = [_output_path(root, b, t, suffix) for (b, t), complete in output_state(spark, root, suffix).items()
               if complete]
    if not folders:
        return spark.createDataFrame([], "batch string, table_name string, digest decimal(38,0)")
    lines = spark.read.option("lineSep", "\n").text(folders).select(
        "value", file_path().alias("path"), F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"))
    lines = lines.withColumn("folder", F.regexp_extract("path", r"^(.*)/[^/]*$", 1))
    placed = number_lines(lines, group=["folder"], out="pos")
    return placed.groupBy("folder").agg(F.sum(F.xxhash64("pos", "value").cast("decimal(20,0)")).cast("decimal(38,0)").alias("digest")).select(
        F.regexp_extract("folder", r"([^/]+)/[^/]+$", 1).alias("batch"),
        F.expr(f"substring(substring_index(folder, '/', -1), 1, length(substring_index(folder, '/', -1)) - {len(suffix)})").alias("table_name"),
        "digest")


def convert_paths(spark: SparkSession, files: Sequence[tuple[str, str, str]], out_root: str,
                  strict: bool = False, parallel: int = 8) -> list[_Task]:
    """Converts explicitly named dump files ``(path, batch, table_name)`` under ``out_root``.

    Used by the arrival stream: complete outputs are skipped (so a replayed micro-batch
    does not convert twice), every file is measured so its counts are always reported, and
    the rest follows ``convert_folder``. Returns one task record per file.
    """
    fs = FileSystem(spark)

    def task(file: tuple[str, str, str]) -> _Task:
        path, batch, table = file
        dest = _output_path(out_root, batch, table, ".csv")
        complete = fs.is_complete(dest)
        return _Task(batch, table, path, "skip" if complete else "write", dest, fs.exists(dest) and not complete)

    tasks = run_concurrently(task, files, 16)
    for t in tasks:
        t.status = "pending"
    _measure(spark, tasks)
    for t in tasks:
        if t.action == "skip" and t.status == "pending":
            t.status = "skipped"
    _fail_unfit(tasks, strict)
    _write_outputs(spark, tasks, out_root, parallel)
    return tasks


def convert_file(spark: SparkSession, root: str, file_name: str, overwrite: bool = False,
                 strict: bool = False, out_root: str | None = None) -> DataFrame:
    """Converts one dump file ``<root>/<batch>/<table>.tbl`` (``file_name`` is
    ``<batch>/<table>.tbl``) to ``<batch>/<table>.csv``, with the same planning, rules and
    status row as ``convert_folder``; a rerun without ``overwrite`` skips a complete output."""
    return convert_folder(spark, root, overwrite=overwrite, strict=strict, only=[file_name], out_root=out_root)
