"""The pricing summary kept current while order lines are delivered month by month.

A delivery holds new lines as shipped and, later, the same lines as received. What each delivery
changed is stored with the lines that are still open, those not received yet. Of a received line
the next delivery only needs the key, as nothing can change it any more. Totals are carried on from
the last stored month instead of being summed over all lines anew.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.functions.expressions import SUM_MONEY, SUM_MONEY4, SUM_MONEY6, charge, disc_price, lit_date
from ordermill.schemas import KEYS
from ordermill.sources.fs import FileSystem

LINE = KEYS["lineitem"]
GROUP = ["l_returnflag", "l_linestatus"]
SUMS = {"sum_qty": SUM_MONEY, "sum_base_price": SUM_MONEY, "sum_disc_price": SUM_MONEY4, "sum_charge": SUM_MONEY6}
SUMMARY_SCHEMA = ("month date, l_returnflag string, l_linestatus string, " + ", ".join(f"{n} {t}" for n, t in SUMS.items())
                  + ", count_order bigint")
STORED = "through-"


def _version() -> Column:
    """What a version of a line adds to the summary."""
    values = [F.col("l_quantity"), F.col("l_extendedprice"), disc_price(), charge()]
    return F.struct(*GROUP, *[v.cast(t).alias(n) for v, (n, t) in zip(values, SUMS.items())])


def _stored(spark: SparkSession, state: str) -> list[str]:
    return [e.path for e in FileSystem(spark).glob(f"{state.rstrip('/')}/{STORED}*")]


def _changes(versions: DataFrame) -> DataFrame:
    """When each line's versions were added to the totals and taken back, and which lines are ``open``.

    The first shipped version counts until a received one arrives, which stays for good. Of several
    versions in one month the least counts, so that the choice doesn't depend on row order.
    """
    earliest = lambda received: F.min(F.when(F.col("received") == received, F.struct("month", "version")))
    lines = versions.groupBy(*LINE).agg(earliest(False).alias("shipped"), earliest(True).alias("final"))
    change = lambda month, received, back, of: F.struct(
        F.col(month).alias("month"), F.lit(received).alias("received"), F.lit(back).alias("taken_back"), F.col(of).alias("version"))
    shipped_first = F.col("shipped").isNotNull() & (F.col("final").isNull() | (F.col("shipped.month") < F.col("final.month")))
    both = F.array(
        F.when(shipped_first, change("shipped.month", False, False, "shipped.version")),
        F.when(shipped_first & F.col("final").isNotNull(), change("final.month", False, True, "shipped.version")),
        F.when(F.col("final").isNotNull(), change("final.month", True, False, "final.version")))
    return lines.select(*LINE, F.col("final").isNull().alias("open"), F.inline(F.filter(both, lambda c: c.isNotNull())))


def update_pricing_summary(deliveries: DataFrame, state: str) -> None:
    """Brings the totals stored in the folder ``state`` up to date with monthly deliveries of order lines.

    ``deliveries`` has the columns of lineitem, ``month`` (its first day) and ``received`` (false for
    a line as shipped). One or several months may arrive at once, each gets its own totals. Months up
    to the last stored one have been delivered before and change nothing; rows without a month are
    ignored. An update is stored whole, by one rename, or not at all.
    """
    spark, state = deliveries.sparkSession, state.rstrip("/")
    earlier = _stored(spark, state)
    last = dt.date.fromisoformat(earlier[-1].rsplit(STORED, 1)[1]) if earlier else None
    new = deliveries.where(F.col("month") > lit_date(last) if last else F.col("month").isNotNull())
    start, end = new.agg(F.min("month"), F.max("month")).first()
    if end is None:
        return
    versions = new.select(*LINE, "month", "received", _version().alias("version"))
    if earlier:
        still_open = spark.read.parquet(f"{earlier[-1]}/changes").where("open").select(versions.columns)
        final = spark.read.parquet(*[f"{path}/changes" for path in earlier]).where("received and not taken_back").select(
            *LINE, "month", "received", F.lit(None).cast(versions.schema["version"].dataType).alias("version"))
        versions = versions.unionByName(still_open).unionByName(final)
        start = (last.replace(day=1) + dt.timedelta(days=32)).replace(day=1)

    staging = f"{state}/_staging-{uuid.uuid4().hex[:12]}"
    _changes(versions).where((F.col("month") >= lit_date(start)) | F.col("open")).write.parquet(f"{staging}/changes")
    signed = lambda value: F.when(F.col("taken_back"), -value).otherwise(value)
    # a sum over no known value is NULL, so their number is kept too
    totals = spark.read.parquet(f"{staging}/changes").where(F.col("month") >= lit_date(start)).select("month", "taken_back", "version.*").groupBy("month", *GROUP).agg(
        *[F.coalesce(F.sum(signed(F.col(n))), F.lit(0)).cast(t).alias(n) for n, t in SUMS.items()],
        *[F.sum(signed(F.col(n).isNotNull().cast("long"))).alias(f"known_{n}") for n in SUMS],
        F.sum(signed(F.lit(1).cast("long"))).alias("count_order"))
    if earlier:
        totals = totals.unionByName(spark.read.parquet(f"{earlier[-1]}/totals").where(F.col("month") == lit_date(last)))
    # a change counts in its own month and in all later ones; these are a few rows for each month
    months = F.explode(F.sequence(F.greatest("month", lit_date(start)), lit_date(end), F.expr("interval 1 month")))
    running = totals.withColumn("month", months).groupBy("month", *GROUP).agg(
        *[F.sum(n).cast(t).alias(n) for n, t in SUMS.items()], *[F.sum(f"known_{n}").alias(f"known_{n}") for n in SUMS],
        F.sum("count_order").alias("count_order"))
    running.where("count_order > 0").coalesce(1).write.parquet(f"{staging}/totals")
    if not FileSystem(spark).rename(staging, f"{state}/{STORED}{end}"):
        raise RuntimeError(f"could not store the totals through {end} in {state}")


def stored_pricing_summary(spark: SparkSession, state: str) -> DataFrame:
    """The stored totals of each month, flag and status, over all lines delivered until then."""
    stored = _stored(spark, state)
    if not stored:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    return spark.read.parquet(*[f"{path}/totals" for path in stored]).select(
        "month", *GROUP, *[F.when(F.col(f"known_{n}") > 0, F.col(n)).alias(n) for n in SUMS], "count_order")
