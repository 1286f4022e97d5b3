"""Line-level jobs over raw dump lines.

Input is a lines DataFrame ``(file_name, line_no, line)``: one row per physical line of a
dump file, ``file_name`` as ``<batch>/<table>.tbl``, ``line_no`` 1-based. The same shape
comes from reading a landing folder (``ordermill.sources.dumps.read_dump_lines``) or from a
table that already stores dump lines. A line sent twice appears as two rows with the same
``line_no``.

All jobs are narrow projections plus, where needed, one aggregate with map-side partial
aggregation; per-file results are tiny, so a very large file never lands in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.functions import parsing as P


def annotate(lines: DataFrame) -> DataFrame:
    """Adds batch, table_name, body (no CR), blank, n_fields and fields to each line."""
    return (
        lines
        .withColumn("batch", P.batch_of("file_name"))
        .withColumn("table_name", P.table_of("file_name"))
        .withColumn("body", P.line_body("line"))
        .withColumn("blank", P.is_blank("body"))
        .withColumn("n_fields", P.field_count("body"))
        .withColumn("fields", P.split_fields("body"))
    )


def field_counts(lines: DataFrame) -> DataFrame:
    """Lines per file and field count, with the file's width (field count of line 1).

    The aggregate keeps the smallest line number seen per (file, count); the width is then
    picked on that tiny result, so no window ever spans a file's lines.
    """
    hist = (
        annotate(lines)
        .groupBy("batch", "table_name", "n_fields")
        .agg(F.count(F.lit(1)).alias("n_lines"), F.min("line_no").alias("first_no"))
    )
    per_file = Window.partitionBy("batch", "table_name")
    return hist.select(
        "batch", "table_name", "n_fields", "n_lines",
        F.min_by("n_fields", "first_no").over(per_file).cast("int").alias("width"),
    )


def _expected_width() -> F.Column:
    pairs = []
    for name in schemas.TABLES:
        pairs += [F.lit(name), F.lit(schemas.width(name))]
    return F.create_map(*pairs)


def quality_profile(lines: DataFrame) -> DataFrame:
    """Per dump file: blank, CRLF, unterminated, short, long and repeated lines, longest line.

    Short and long are measured against the declared column count of the file's table.
    Lines are first grouped by (file, line number) so repeats are counted exactly; copies
    of a line are identical, so per-line measures are taken once and weighted by copies.
    """
    a = annotate(lines).withColumn("expected", _expected_width()[F.col("table_name")])
    nonblank = ~F.col("blank")
    per_line = a.groupBy("batch", "table_name", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.count_if(F.col("blank")).alias("blank_n"),
        F.count_if(P.has_cr("line")).alias("cr_n"),
        F.count_if(nonblank & ~P.closes_with_pipe("body")).alias("open_n"),
        F.count_if(nonblank & (F.col("n_fields") < F.col("expected"))).alias("short_n"),
        F.count_if(nonblank & (F.col("n_fields") > F.col("expected"))).alias("long_n"),
        F.max(F.char_length("body")).alias("chars"),
    )
    return per_line.groupBy("batch", "table_name").agg(
        F.sum("copies").cast("bigint").alias("lines"),
        F.sum("blank_n").cast("bigint").alias("blank_lines"),
        F.sum("cr_n").cast("bigint").alias("crlf_lines"),
        F.sum("open_n").cast("bigint").alias("no_closing_pipe"),
        F.sum("short_n").cast("bigint").alias("short_rows"),
        F.sum("long_n").cast("bigint").alias("long_rows"),
        (F.sum("copies") - F.count(F.lit(1))).cast("bigint").alias("repeated_lines"),
        F.max("chars").cast("int").alias("max_line_chars"),
    )


def positional_fields(lines: DataFrame, table: str = "lineitem", n: int = 16) -> DataFrame:
    """Non-blank lines of one table's files as ``n`` positional text columns.

    Empty fields stay empty strings; positions past a line's last field are NULL; fields
    past ``n`` are dropped.
    """
    a = annotate(lines.where(F.col("file_name").endswith(f"/{table}.tbl"))).where(~F.col("blank"))
    cols = P.padded(F.col("fields"), n, empty_as_null=False)
    return a.select("batch", "line_no", *[c.alias(f"col_{i}") for i, c in enumerate(cols)])


def lenient_values(lines: DataFrame, table: str = "lineitem") -> DataFrame:
    """Non-blank lines of one table's files, each field cast to its declared type.

    A value that is not in the exact form of its type becomes NULL instead of failing.
    """
    cols = schemas.columns(table)
    split = positional_fields(lines, table, len(cols))
    return split.select(
        "batch", "line_no",
        *[P.parse_exact(F.col(f"col_{i}"), c.spark_type).alias(c.name) for i, c in enumerate(cols)],
    )


def inferred_types(lines: DataFrame) -> DataFrame:
    """Per file and field position, the narrowest type every non-empty value parses as.

    Fields are exploded with their position and reduced to (min, max) of a type code per
    (file, position) with partial aggregation; int, bigint and decimal nest, date stands
    alone, anything else is string. Positions with no non-empty value are string.
    """
    a = annotate(lines).where(~F.col("blank"))
    cells = a.select("batch", "table_name", F.posexplode("fields").alias("field_index", "value"))
    code = F.when(F.col("value") != "", P.inferred_type("value"))
    agg = cells.groupBy("batch", "table_name", "field_index").agg(
        F.min(code).alias("lo"), F.max(code).alias("hi"))
    names = F.array(*[F.lit(n) for n in P.INFERRED_NAMES])
    chosen = (
        F.when(F.col("hi").isNull(), F.lit("string"))
        .when(F.col("hi") <= 2, F.get(names, F.col("hi")))
        .when((F.col("hi") == 3) & (F.col("lo") == 3), F.lit("date"))
        .otherwise(F.lit("string"))
    )
    return agg.select("batch", "table_name", F.col("field_index").cast("int"), chosen.alias("inferred_type"))


def plain_rewrite(lines: DataFrame) -> DataFrame:
    """Each line with its delimiters swapped: CR and one closing '|' removed, then every
    '|' replaced by ','. Nothing is quoted, so a comma inside a field becomes a column."""
    body = P.line_body("line")
    rewritten = F.replace(F.regexp_replace(body, r"\|\z", ""), F.lit("|"), F.lit(","))
    return lines.select(P.batch_of("file_name").alias("batch"), P.table_of("file_name").alias("table_name"),
                        "line_no", rewritten.alias("line"))


def arrival_lateness(lines: DataFrame) -> DataFrame:
    """Delivery lateness per dump file, from lines carrying ``arrived_at``.

    A file is late when it arrived after the first file of any later batch (batches in name
    order). ``hours_late`` is how long after that first later arrival it came (0 when on
    time). Lines are reduced to one row per file and then per batch before the running
    minimum over batches, so the window only ever sees one row per batch.
    """
    files = lines.groupBy("file_name").agg(F.min("arrived_at").alias("arrived_at")).select(
        P.batch_of("file_name").alias("batch"), P.table_of("file_name").alias("table_name"), "arrived_at")
    batches = files.groupBy("batch").agg(F.min("arrived_at").alias("batch_first"))
    later = Window.orderBy(F.col("batch").desc()).rowsBetween(Window.unboundedPreceding, -1)
    bounds = batches.select("batch", F.min("batch_first").over(later).alias("later_batches_first_arrival"))
    out = files.join(bounds, "batch")
    gap = F.timestamp_diff("MICROSECOND", F.col("later_batches_first_arrival"), F.col("arrived_at")) / F.lit(3.6e9)
    late = F.coalesce(F.col("arrived_at") > F.col("later_batches_first_arrival"), F.lit(False))
    return out.select("batch", "table_name", "arrived_at", "later_batches_first_arrival", late.alias("late"),
                      F.when(late, gap).otherwise(F.lit(0.0)).alias("hours_late"))
