"""Validation of the typed tables: declared constraints, key uniqueness and references.

Each check is one aggregate per table (a single scan with partial aggregation), the
per-table results are unioned; nothing is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill import schemas
from ordermill.functions.expressions import charge, lit_decimal

Tables = Mapping[str, DataFrame]


def constraint_violations(t: Tables, label_prefix: str = "dss_") -> DataFrame:
    """Per declared column: NOT NULL violations and VARCHAR(n) overruns (in code points).

    One row per table and column, zeros included. Columns declared nullable and columns
    that are not VARCHAR report 0 for the respective check.
    """
    per_table = []
    for name in schemas.TABLES:
        checks = []
        for c in schemas.columns(name):
            nulls = F.lit(0).cast("bigint") if c.nullable else F.count_if(F.col(c.name).isNull())
            too_long = (F.count_if(F.char_length(c.name) > c.max_length) if c.max_length is not None
                        else F.lit(0).cast("bigint"))
            checks.append(F.struct(F.lit(c.name).alias("column_name"), nulls.alias("null_violations"),
                                   too_long.alias("length_violations")))
        per_table.append(
            t[name].agg(F.array(*checks).alias("checks"))
            .select(F.lit(label_prefix + name).alias("table_name"), F.inline("checks"))
        )
    out = per_table[0]
    for df in per_table[1:]:
        out = out.unionByName(df)
    return out


def key_uniqueness(t: Tables, label_prefix: str = "dss_") -> DataFrame:
    """Per table: rows, distinct keys, repeated-key rows, exact repeat rows, conflicting keys.

    Only keys and a hash of each row's content are shuffled. They are grouped by both first, so that
    a key with very many rows is spread, then by key. NULL keys group together, so NULL equals NULL.
    """
    per_table = []
    for name in schemas.TABLES:
        df = t[name]
        keys = schemas.KEYS[name]
        content = F.sha2(F.to_json(F.struct(*df.columns)), 256).alias("__content")
        versions = df.select(*keys, content).groupBy(*keys, "__content").agg(F.count(F.lit(1)).alias("n"))
        per_key = versions.groupBy(*keys).agg(F.sum("n").alias("rows"), F.count(F.lit(1)).alias("versions"))
        per_table.append(
            per_key.agg(
                F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
                F.count(F.lit(1)).alias("distinct_keys"),
                F.coalesce(F.sum("versions"), F.lit(0)).cast("bigint").alias("distinct_rows"),
                F.count_if(F.col("versions") > 1).alias("conflicting_keys"),
            ).select(
                F.lit(label_prefix + name).alias("table_name"),
                "rows", "distinct_keys",
                (F.col("rows") - F.col("distinct_keys")).alias("repeated_key_rows"),
                (F.col("rows") - F.col("distinct_rows")).alias("exact_repeat_rows"),
                "conflicting_keys",
            )
        )
    out = per_table[0]
    for df in per_table[1:]:
        out = out.unionByName(df)
    return out


# Join relationships the reports rely on: (child table, child columns, parent table).
REFERENCES = [
    ("nation", ["n_regionkey"], "region"),
    ("supplier", ["s_nationkey"], "nation"),
    ("customer", ["c_nationkey"], "nation"),
    ("partsupp", ["ps_partkey"], "part"),
    ("partsupp", ["ps_suppkey"], "supplier"),
    ("orders", ["o_custkey"], "customer"),
    ("lineitem", ["l_orderkey"], "orders"),
    ("lineitem", ["l_partkey"], "part"),
    ("lineitem", ["l_suppkey"], "supplier"),
    ("lineitem", ["l_partkey", "l_suppkey"], "partsupp"),
]


def orphan_references(t: Tables, label_prefix: str = "dss_") -> DataFrame:
    """Per relationship: child rows, and child rows whose non-NULL key has no parent row.

    Child keys are counted per distinct key first (map-side), so a hot key such as one
    supplier shipping a tenth of all lines becomes a single row before the anti join. Keys that
    are part of a composite key are counted from its counts, so that one scan serves them all.
    """
    def count_keys(child: str, cols: list[str]) -> DataFrame:
        wider = next((w for name, w, _ in REFERENCES if name == child and set(cols) < set(w)), None)
        if wider:
            return count_keys(child, wider).groupBy(*cols).agg(F.sum("n").alias("n"))
        return t[child].groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))

    per_relation = []
    for child, cols, parent in REFERENCES:
        parent_keys = [f"__p{i}" for i in range(len(cols))]
        parents = t[parent].select(
            [F.col(k).alias(a) for k, a in zip(schemas.KEYS[parent], parent_keys)]).distinct()
        counts = count_keys(child, cols)
        complete = F.lit(True)
        for c in cols:
            complete = complete & F.col(c).isNotNull()
        match = None
        for c, a in zip(cols, parent_keys):
            cond = F.col(c) == F.col(a)
            match = cond if match is None else match & cond
        orphans = counts.where(complete).join(parents, match, "left_anti")
        relation = f"{label_prefix}{child}.{','.join(cols)}->{label_prefix}{parent}"
        orphan_rows = orphans.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("bigint")).scalar()
        per_relation.append(
            t[child].agg(F.count(F.lit(1)).alias("child_rows"))
            .select(F.lit(relation).alias("relation"), "child_rows", orphan_rows.alias("orphan_rows"))
        )
    out = per_relation[0]
    for df in per_relation[1:]:
        out = out.unionByName(df)
    return out


def order_total_differences(t: Tables) -> DataFrame:
    """Orders whose stored total differs from the sum of their lines by more than rounding explains.

    Totals were summed from lines rounded to the cent, so each line may account for half a cent.
    Orders without lines are returned too. Every stored line counts, also one that was sent twice:
    ``repeated_lines`` tells how many lines repeat a line number of the order.
    """
    zero = F.lit(0).cast("decimal(38,6)")
    lines = t["lineitem"].groupBy("l_orderkey", "l_linenumber").agg(F.count(F.lit(1)).alias("n"), F.sum(charge()).alias("total"))
    lines = lines.groupBy("l_orderkey").agg(
        F.sum("n").alias("n"), F.count("l_linenumber").alias("numbers"), F.sum("total").alias("total"))
    total = F.coalesce(F.col("total").cast("decimal(38,6)"), zero)
    found = t["orders"].join(lines, F.col("o_orderkey") == F.col("l_orderkey"), "left").select(
        "o_orderkey", "o_totalprice", F.coalesce("n", F.lit(0)).cast("bigint").alias("lines"),
        (F.coalesce("n", F.lit(0)) - F.coalesce("numbers", F.lit(0))).cast("bigint").alias("repeated_lines"),
        total.alias("line_total"), (F.col("o_totalprice") - total).cast("decimal(38,6)").alias("difference"))
    return found.where((F.abs("difference") > F.col("lines") * lit_decimal("0.005")) | (F.col("lines") == 0))
