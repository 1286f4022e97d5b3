"""Dump delivery folders: ``<root>/<batch>/<table>.tbl`` files of pipe-terminated lines.

``discover_dump_files`` lists the files (metadata only, contents are never read).
``read_dump_lines`` reads lines with their position in the file: the file path, the
start offset of the input split holding the line and a row id that grows with the line's
position inside that split. ``number_lines`` turns that position into 1-based line
numbers without sorting or windowing whole files.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.sources.fs import FileSystem

# Above this many input splits the split-offset table is joined with a shuffle instead of
# being broadcast (one row per split, about 100 bytes each).
MAX_BROADCAST_SPLITS = 200_000

MANIFEST_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("batch", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("size_bytes", T.LongType()),
    T.StructField("modified", T.TimestampType()),
])


def file_path() -> Column:
    """The scanned file's path with percent-escapes decoded, as file listings report it.

    ``_metadata.file_path`` is a URI string (a space is ``%20``); '+' is protected first
    because URL decoding would turn it into a space. Most paths have no escapes and are taken
    as they are, which saves decoding them for every line.
    """
    uri = F.col("_metadata.file_path")
    return F.when(uri.contains("%"), F.url_decode(F.replace(uri, F.lit("+"), F.lit("%2B")))).otherwise(uri)


def relative_name(path: str | Column) -> Column:
    """``<batch>/<file>`` from a full path: its last two components.

    It is worked out for every line, where a regular expression would take longer than all the rest.
    """
    return F.substring_index(path, "/", -2)


def record_order(path: str | Column) -> Column:
    """Sorts the paths of a folder's part files in record order.

    A part number has five digits or more, so from part 100,000 on the order of names is not that
    of records. Here the number is padded; other paths are kept.
    """
    c = F.col(path) if isinstance(path, str) else path
    part = r"^(.*/part-)([0-9]+)([^/]*)$"
    padded = F.concat(F.regexp_extract(c, part, 1), F.lpad(F.regexp_extract(c, part, 2), 19, "0"), F.regexp_extract(c, part, 3))
    return F.when(c.rlike(part), padded).otherwise(c)


def literal_path(path: str) -> str:
    """``path`` with its glob characters escaped, as readers expand them."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def discover_dump_files(spark: SparkSession, root: str, suffix: str = ".tbl") -> DataFrame:
    """Dump files directly inside each batch folder of ``root`` whose name ends in ``suffix``.

    One row per file: path, batch, table_name (name without the suffix), size_bytes and
    modification time. Only file metadata is read; the glob matches exactly one folder level,
    so files deeper down (such as earlier outputs) are not listed. Zero-byte files are
    skipped by the binary-file source.
    """
    paths = [e.path for e in FileSystem(spark).glob(f"{root.rstrip('/')}/*/*{suffix}") if not e.is_dir]
    if not paths:
        return spark.createDataFrame([], MANIFEST_SCHEMA)
    files = spark.read.format("binaryFile").load([literal_path(p) for p in paths])
    rel = relative_name("path")
    return files.select(
        "path",
        F.regexp_extract(rel, r"^([^/]+)/", 1).alias("batch"),
        F.expr(f"substring(regexp_extract(path, '([^/]+)$', 1), 1, "
               f"length(regexp_extract(path, '([^/]+)$', 1)) - {len(suffix)})").alias("table_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified"),
    )


def read_dump_lines(spark: SparkSession, paths: str | Sequence[str], keep_blank: bool = True,
                    arrival: bool = False) -> DataFrame:
    """Lines of dump files with their position: path, file_name (``<batch>/<file>``),
    block_start, row_id and the raw line (a trailing carriage return is kept); with
    ``arrival`` also the file's modification time (arrived).

    Lines are split on '\\n' only, so a carriage return stays visible to the parsers.
    ``row_id`` is taken straight after the scan (and after dropping blank lines when
    ``keep_blank`` is false), so it is consecutive among the kept lines of each split.
    """
    reader = spark.read.option("lineSep", "\n")
    df = reader.text(paths if isinstance(paths, str) else [literal_path(p) for p in paths])
    if not keep_blank:
        df = df.where(F.regexp_replace("value", "\r\\z", "") != "")
    return df.select(
        file_path().alias("path"),
        relative_name(file_path()).alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.monotonically_increasing_id().alias("row_id"),
        F.col("value").alias("line"),
        *[F.col("_metadata.file_modification_time").alias("arrived")] * arrival,
    )


def number_lines(df: DataFrame, group: Sequence[str] = ("path",), path: str = "path",
                 block_start: str = "block_start", row_id: str = "row_id",
                 out: str = "line_no", max_broadcast: int = MAX_BROADCAST_SPLITS) -> DataFrame:
    """Adds 1-based positions within each ``group``, in file order (part number or
    path, offset, row).

    Rows are counted per input split (one tiny aggregate), running totals over the splits
    of each group give every split its first position, and each row adds its distance from
    the split's first row id. No step sorts or collects a whole file; the split table is
    broadcast only when its row count is within ``max_broadcast``.
    """
    keys = list(group) + ([path] if path not in group else []) + [block_start]
    splits = df.groupBy(*keys).agg(F.min(row_id).alias("__first_id"), F.count(F.lit(1)).alias("__n"))
    ordered = Window.partitionBy(*group).orderBy(record_order(path), block_start).rowsBetween(Window.unboundedPreceding, -1)
    offsets = splits.select(*keys, "__first_id",
                            F.coalesce(F.sum("__n").over(ordered), F.lit(0)).alias("__offset")).checkpoint()
    if offsets.count() <= max_broadcast:
        offsets = F.broadcast(offsets)
    return df.join(offsets, keys).withColumn(
        out, F.col("__offset") + (F.col(row_id) - F.col("__first_id")) + F.lit(1)
    ).drop("__offset", "__first_id")
