"""Ready-made jobs ``(spark, folder)`` that apply each operator to a folder's whole tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ordermill.llm import (
    decontamination, fill_in_middle, language_model, near_duplicates, packing, quality, repeats, sharding, spot_signatures,
    token_files, warc)
from ordermill.session import new_work_dir


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{table}.parquet")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's place among 40 shards, and where it would be among 41."""
    return sharding.shard_documents(read(spark, folder, "documents"))


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages as WARC files in the shared folder and list the records read back."""
    return warc.archive_pages(read(spark, folder, "pages"), new_work_dir(spark, "archives"))


def find_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document stand in benchmark items, in passages of ten words or more."""
    return decontamination.contamination(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def compare_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents and of half-edited copies, with their likeness."""
    return spot_signatures.compare_edits(read(spark, folder, "documents"))


def score_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality scores of all documents, learned from the labels of four fifths of them."""
    return quality.score_documents(read(spark, folder, "documents"), read(spark, folder, "labels"))


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the tokens of all documents lie in training sequences of 4096."""
    return packing.pack_documents(read(spark, folder, "documents"))


def score_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Log probabilities of all documents under a language model of six sevenths of them."""
    return language_model.score_texts(read(spark, folder, "documents"))


def measure_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document repeats 50 bytes or more of an earlier one."""
    return repeats.measure_repeats(read(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with the group of equal and nearly equal documents it belongs to."""
    return near_duplicates.near_duplicate_groups(read(spark, folder, "documents"))


def rearrange_texts(spark: SparkSession, folder: str) -> DataFrame:
    """All documents rearranged for fill-in-the-middle training, and what is restored from them."""
    return fill_in_middle.measure_rearranged(read(spark, folder, "documents"))


def store_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents as compressed files in the shared folder and read them back."""
    return token_files.store_tokens(read(spark, folder, "documents"), new_work_dir(spark, "tokens"))
