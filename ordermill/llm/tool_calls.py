"""Link tool calls to their results, order and check them, and write them as canonical JSON.

Expects three tables:

* calls: conv_id, turn, call_id, tool, arguments (a JSON object as text). An argument may stand for
  the result of another call of the conversation: ``{"$ref": "<call_id>"}``.
* results: conv_id, turn, call_id, content.
* schemas: tool, field, type (string, integer, number, boolean, array or object), required.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.session import new_work_dir

KEY = ["conv_id", "call_id"]


def json_type(value: Column) -> Column:
    """The JSON schema type of a variant; a reference to another call's result is "reference"."""
    kind = F.schema_of_variant(value)
    return (F.when(kind.startswith("OBJECT<`$ref`: STRING>") | kind.startswith("OBJECT<$ref: STRING>"), "reference")
            .when(kind.startswith("OBJECT"), "object").when(kind.startswith("ARRAY"), "array")
            .when(kind == "BIGINT", "integer").when(kind == "STRING", "string")
            .when(kind == "BOOLEAN", "boolean").when(kind == "VOID", "null").otherwise("number"))


def argument_errors(calls: DataFrame, schemas: DataFrame) -> DataFrame:
    """Add ``errors``: the sorted faults of each call's arguments under its tool's schema.

    A number field takes integers, and any field takes a reference. Arguments that are no JSON
    object, and tools without a schema, are one fault each. No faults give an empty array.
    """
    fields = F.struct("field", F.struct("type", F.coalesce("required", F.lit(False)).alias("required")))
    declared = (schemas.where("tool is not null and field is not null").dropDuplicates(["tool", "field"])
                .groupBy("tool").agg(F.map_from_entries(F.collect_list(fields)).alias("__schema")))
    given = calls.join(declared, "tool", "left").withColumn(
        "__given", F.when(F.try_parse_json("arguments").isNotNull(), F.from_json("arguments", "map<string,variant>")))
    names, schema = F.map_keys("__given"), F.col("__schema")
    missing = F.transform(F.filter(F.map_entries(schema), lambda e: e["value"]["required"] & ~F.array_contains(names, e["key"])),
                          lambda e: F.concat(F.lit("missing "), e["key"]))
    unknown = F.transform(F.array_except(names, F.map_keys(schema)), lambda n: F.concat(F.lit("unknown "), n))

    def wrong(entry: Column) -> Column:
        want, have = F.element_at(schema, entry["key"])["type"], json_type(entry["value"])
        fits = (want == have) | (have == "reference") | ((want == "number") & (have == "integer"))
        return F.map_contains_key(schema, entry["key"]) & ~fits

    mistyped = F.transform(F.filter(F.map_entries("__given"), wrong), lambda e: F.concat(F.lit("mistyped "), e["key"]))
    errors = (F.when(schema.isNull(), F.array(F.lit("unknown tool")))
              .when(F.col("__given").isNull(), F.array(F.lit("no JSON object")))
              .otherwise(F.sort_array(F.concat(missing, unknown, mistyped))))
    return given.withColumn("errors", errors).drop("__schema", "__given")


def call_steps(calls: DataFrame) -> DataFrame:
    """The topological order of the calls: conv_id, call_id and step.

    Step 0 holds the calls that use no other call's result, and each further step those whose last
    needed result came in the step before. Calls in a cycle, or that need an unknown call, have no row.
    A call that waits for one other takes over what that one waits for, so the rounds of this grow with
    the logarithm of a chain's length. Every round writes its state to the shared folder, and the next
    one plans from that table alone.
    """
    spark = calls.sparkSession
    folder = new_work_dir(spark, "steps")

    def stored(rows: DataFrame, turn: int) -> DataFrame:
        rows.write.parquet(f"{folder}/{turn}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{turn}")

    needed = F.array_distinct(F.regexp_extract_all("arguments", F.lit(r'\{\s*"\$ref"\s*:\s*"([^"]+)"\s*\}'), 1))
    waits = F.transform(F.coalesce(needed, F.array().cast("array<string>")), lambda c: F.struct(c.alias("needed"), F.lit(-1).alias("steps")))
    state = stored(calls.select(*KEY, F.lit(0).alias("step"), waits.alias("waits")), 0)
    before = None
    for turn in count(1):
        # the steps are negative, so that the longest way to the same call sorts first
        n, open_waits, steps = state.select("waits", F.reduce("waits", F.lit(0).cast("long"), lambda s, w: s + w["steps"]).alias("steps")).agg(
            F.count(F.lit(1)), F.coalesce(F.sum(F.size("waits")), F.lit(0)), F.coalesce(F.sum("steps"), F.lit(0))).first()
        if open_waits == 0 or (open_waits, steps) == before:
            return state.where(F.size("waits") == 0).select(*KEY, "step")
        before, longest = (open_waits, steps), -n
        others = state.select("conv_id", F.col("call_id").alias("needed"), F.col("step").alias("their_step"), F.col("waits").alias("theirs"))
        met = (state.select(*KEY, "step", F.inline_outer("waits")).join(others, ["conv_id", "needed"], "left")
               .withColumn("n", F.when(F.col("theirs").isNotNull(), F.size("theirs"))))
        further = F.get("theirs", F.lit(0))
        # no way is longer than all calls together, so one that grows beyond that is a cycle
        left = (F.when(F.col("needed").isNull() | (F.col("n") == 0), None)
                .when(F.col("n") == 1, F.struct(further["needed"].alias("needed"), F.greatest(F.col("steps") + further["steps"], F.lit(longest)).alias("steps")))
                .otherwise(F.struct("needed", "steps")))
        reached = F.greatest("step", F.when(F.col("n") <= 1, F.col("their_step") - F.col("steps")))
        merged = met.groupBy(*KEY).agg(F.max(reached).alias("step"), F.array_sort(F.collect_set(left)).alias("all"))
        first = lambda w, i: (i == 0) | (F.get("all", i - 1)["needed"] != w["needed"])
        state = merged.select(*KEY, "step", F.filter("all", first).alias("waits"))
        state = stored(state, turn)


def link_calls(calls: DataFrame, results: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row for every call, and for every result that isn't linked to one.

    Returns conv_id, call_id, turn, step (null in a cycle), status, errors and message, the canonical
    JSON: keys in order, no blanks, and nothing for what is null or can't be parsed. The status is
    linked, no result or no call. Of calls that repeat an identifier within a conversation, and of
    such results, only the earliest is linked; the others are "repeated". Rows without a conversation
    or an identifier are "no identifier". Nothing can refer to either, so they have no step.
    """
    identified = F.col("conv_id").isNotNull() & F.col("call_id").isNotNull()

    def placed(rows: DataFrame, *columns: str) -> DataFrame:
        earliest = Window.partitionBy(*KEY).orderBy("turn", *columns)
        return rows.where(identified).select(*KEY, "turn", *columns, F.row_number().over(earliest).alias("place"))

    known = placed(calls, "tool", "arguments")
    answers = placed(results, "content").select(F.col("conv_id").alias("result_conv"), F.col("call_id").alias("result_call"),
                                                F.col("turn").alias("result_turn"), "content", F.col("place").alias("result_place"))
    checked = argument_errors(known, schemas).join(call_steps(known.where("place = 1")), KEY, "left")
    both = checked.join(answers, (F.col("conv_id") == F.col("result_conv")) & (F.col("call_id") == F.col("result_call"))
                        & (F.col("place") == 1) & (F.col("result_place") == 1), "full")
    both = both.select(F.coalesce("conv_id", "result_conv").alias("conv_id"), F.coalesce("call_id", "result_call").alias("call_id"),
                       F.coalesce("turn", "result_turn").alias("turn"), F.when(F.col("place") == 1, F.col("step")).alias("step"),
                       "tool", "arguments", "errors", "content", "place", "result_place")
    unknown_calls = argument_errors(calls.where(~identified).select(*KEY, "turn", "tool", "arguments"), schemas)
    unknown_results = results.where(~identified).select(*KEY, "turn", "content")
    every = both.unionByName(unknown_calls, True).unionByName(unknown_results, True)
    status = (F.when(~identified, "no identifier").when(F.coalesce("place", "result_place") > 1, "repeated")
              .when(F.col("place").isNull(), "no call").when(F.col("result_place").isNull(), "no result").otherwise("linked"))
    message = F.to_json(F.struct(F.try_parse_json("arguments").alias("arguments"), F.col("call_id").alias("id"), F.col("tool").alias("name"),
                                 F.col("content").alias("result")))
    return every.select(*KEY, "turn", "step", status.alias("status"),
                        F.coalesce("errors", F.array().cast("array<string>")).alias("errors"), message.alias("message"))
