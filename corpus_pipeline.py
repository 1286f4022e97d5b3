"""From raw documents to packed training sequences: filter, deduplicate, decontaminate, pack."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm import decontamination, near_duplicates, packing, quality, repeats
from ordermill.llm.tables import broadcast_if_small
from ordermill.session import new_work_dir


def without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """``docs`` but for the rows whose doc_id and text_hash are among the rejected; ids may be null."""
    gone = rejected.select(F.struct("doc_id", "text_hash").alias("__gone")).distinct()
    row = F.struct("doc_id", F.xxhash64("text").alias("text_hash"))
    return docs.join(broadcast_if_small(gone), row.eqNullSafe(F.col("__gone")), "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality classifier rejects."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return without(docs, quality.score_rows(docs, labels).where("predicted = 0"))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates, and one of identical rows."""
    return near_duplicates.keep_one_of_each(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut the passages of 50 bytes or more that an earlier document holds."""
    return repeats.remove_repeats(docs).withColumn("n_chars", F.length("text").cast("long"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that contain a passage of a benchmark item."""
    benchmark = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without(docs, decontamination.benchmark_hits(docs, benchmark))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the remaining documents and place them in training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("near duplicates", keep_one_of_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``; each one's result is kept as Parquet."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
