"""Loading dump files of undeclared layout into typed tables, with types inferred from all values."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ordermill.functions import parsing as P
from ordermill.session import run_concurrently
from ordermill.sources.dumps import discover_dump_files, read_dump_lines

MOST_DIGITS = 38  # of a decimal
COLUMN_SCHEMA = "file_name string, field_index int, inferred_type string, filled bigint, min_value string, max_value string"


def column_summary(lines: DataFrame) -> DataFrame:
    """Type, filled values, and lowest and highest value of every field position of every file.

    The type is the first of int, bigint, decimal(p,s), date and string that all non-empty values fit
    exactly; decimals get the digits that their values need, 38 at most. Numbers are compared as text
    (by length, then digits), so no value is rounded. One aggregate over all files' fields.
    """
    fields = P.split_fields(P.line_body("line"))
    cells = lines.select("file_name", F.posexplode(fields).alias("field_index", "value")).withColumn("v", F.nullif("value", F.lit("")))
    v = F.col("v")
    number = v.rlike(P.DECIMAL_TEXT)
    whole = F.regexp_extract(v, r"^-?0*([0-9]*)", 1)
    fraction = F.regexp_extract(v, r"\.([0-9]*)\z", 1)
    cells = cells.select(
        "file_name", "field_index", "v", number.alias("number"), F.when(number, F.length(fraction)).alias("scale"),
        F.when(number, F.struct(F.length(whole).alias("length"), whole.alias("whole"), F.rtrim(fraction, F.lit("0")).alias("fraction"))).alias("size"),
        (v.startswith("-") & v.rlike("[1-9]")).alias("negative"),
        *[F.when(v.isNotNull(), P.parses_as(v, kind)).alias(name)
          for name, kind in (("int", T.IntegerType()), ("bigint", T.LongType()), ("date", T.DateType()))])
    below, above = F.when(F.col("negative"), F.col("size")), F.when(~F.col("negative"), F.col("size"))
    found = cells.groupBy("file_name", "field_index").agg(
        F.count("v").alias("filled"), *[F.min(kind).alias(kind) for kind in ("number", "int", "bigint", "date")],
        F.max("scale").alias("s"), F.max("size.length").alias("digits"), F.min("v").alias("first"), F.max("v").alias("last"),
        F.max(below).alias("lowest_below"), F.min(below).alias("highest_below"), F.min(above).alias("lowest_above"), F.max(above).alias("highest_above"))
    precision = F.greatest(F.col("digits") + F.col("s"), F.lit(1))
    kind = (F.when(F.col("filled") == 0, "string").when(F.col("int"), "int").when(F.col("bigint"), "bigint")
            .when(F.col("number") & (precision <= MOST_DIGITS), F.format_string("decimal(%d,%d)", precision, F.col("s")))
            .when(F.col("date"), "date").otherwise("string"))

    def written(size: Column, sign: str) -> Column:
        """A number's text with as many decimal places as its column has."""
        digits = F.when(size["whole"] == "", "0").otherwise(size["whole"])
        places = F.when(F.col("s") > 0, F.concat(F.lit("."), F.rpad(size["fraction"], F.col("s"), F.lit("0")))).otherwise("")
        return F.when(size.isNotNull(), F.concat(F.lit(sign), digits, places))

    numeric = ~F.col("inferred_type").isin("string", "date")
    low = F.coalesce(written(F.col("lowest_below"), "-"), written(F.col("lowest_above"), ""))
    high = F.coalesce(written(F.col("highest_above"), ""), written(F.col("highest_below"), "-"))
    return found.withColumn("inferred_type", kind).select(
        "file_name", F.col("field_index").cast("int"), "inferred_type", "filled",
        F.when(numeric, low).otherwise(F.col("first")).alias("min_value"), F.when(numeric, high).otherwise(F.col("last")).alias("max_value"))


def load_inferred(spark: SparkSession, root: str, out: str, parallel: int = 8) -> DataFrame:
    """Loads each dump file ``<root>/<batch>/<name>.tbl`` into its own typed table ``<out>/<batch>/<name>``.

    Columns are ``col_0``, ``col_1`` and so on, as many as the widest line has. Blank lines are skipped;
    empty and missing fields are NULL. Returns ``column_summary`` of all files.
    """
    files = discover_dump_files(spark, root).select("path", "batch", "table_name").collect()  # one row per file
    if not files:
        return spark.createDataFrame([], COLUMN_SCHEMA)
    summary = column_summary(read_dump_lines(spark, [f.path for f in files], keep_blank=False)).checkpoint()
    kinds: dict[str, dict[int, str]] = {}
    for r in summary.select("file_name", "field_index", "inferred_type").collect():  # one row per file and column
        kinds.setdefault(r.file_name, {})[r.field_index] = r.inferred_type

    def load(file) -> None:
        types = kinds.get(f"{file.batch}/{file.table_name}.tbl", {})
        fields = P.split_fields(P.line_body("line"))
        columns = [F.nullif(F.get(fields, F.lit(i)), F.lit("")).cast(types[i]).alias(f"col_{i}") for i in range(len(types))]
        if columns:
            read_dump_lines(spark, [file.path], keep_blank=False).select(*columns).write.parquet(f"{out.rstrip('/')}/{file.batch}/{file.table_name}")

    run_concurrently(load, files, parallel)
    return summary
