"""Stable assignment of records to weighted shards by rendezvous hashing.

Every shard draws a pseudo-random number from the record's key and the shard's own number, and
the record goes to the shard with the highest weighted draw. Adding a shard therefore moves only
the records that the new shard wins, and taking one away moves only the records it held.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) that ``key`` belongs to.

    A shard of weight 2 receives twice the records of one of weight 1. A null key is a key like
    any other, equal keys share a shard, and a tie of draws goes to the higher shard number.
    """
    if not weights or min(weights) <= 0 or not all(map(math.isfinite, weights)):
        raise ValueError("every shard needs a positive, finite weight")
    draws = []
    for shard, weight in enumerate(weights):
        # the upper 53 bits of the hash as a number strictly between 0 and 1
        bits = F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 11)
        uniform = (bits.cast("double") + 0.5) / float(1 << 53)
        draws.append(F.struct((-F.lit(float(weight)) / F.ln(uniform)).alias("draw"), F.lit(shard).alias("shard")))
    best = F.greatest(*draws) if len(draws) > 1 else draws[0]
    return best["shard"]


def number_in_groups(rows: DataFrame, group: str, order: Sequence[str], name: str = "slot",
                     block_rows: int = 100_000) -> DataFrame:
    """Number the rows of every group from 0 without gaps.

    A group of any size is numbered in blocks of about ``block_rows`` rows: each block is ordered
    on its own and starts after the total of the blocks before it, so no task holds a whole group.
    The order is by block and then by the ``order`` columns; rows that are equal in all of them
    take their numbers in any order.
    """
    n_blocks = max(1, math.ceil(rows.count() / block_rows))
    block = F.pmod(F.xxhash64(*order, F.lit("block")), F.lit(n_blocks))
    blocked = rows.withColumn("__block", block)
    before = Window.partitionBy(group).orderBy("__block").rowsBetween(Window.unboundedPreceding, -1)
    starts = (blocked.groupBy(group, "__block").agg(F.count(F.lit(1)).alias("__n"))
              .select(F.col(group).alias("__group"), F.col("__block").alias("__at"),
                      F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__start")))
    inside = F.row_number().over(Window.partitionBy(group, "__block").orderBy(*order))
    numbered = blocked.withColumn("__row", inside)
    return (numbered.join(starts, F.col(group).eqNullSafe(F.col("__group")) & (F.col("__block") == F.col("__at")))
            .withColumn(name, F.col("__start") + F.col("__row") - 1)
            .drop("__group", "__at", "__block", "__row", "__start"))


def shard_documents(documents: DataFrame, n_shards: int = 40) -> DataFrame:
    """Place every document in one of ``n_shards`` equal shards by its ``doc_id``.

    Returns doc_id, size (UTF-8 bytes of the text plus 16), text_crc32, law ("key"), shard, slot
    (position in the shard, gapless from 0) and grown_shard (the shard if there were one more).
    A null text has no bytes; rows that repeat a doc_id all stay and share its shard; an empty
    table gives an empty result. Other columns of the input are ignored.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    placed = documents.select(
        "doc_id",
        (F.octet_length(text) + 16).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col("doc_id"), [1.0] * n_shards).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (n_shards + 1)).alias("grown_shard"))
    return (number_in_groups(placed, "shard", ["doc_id", "size", "text_crc32"])
            .select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"))
