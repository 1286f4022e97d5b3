"""Find passages of benchmark items in training documents by winnowing.

Winnowing keeps the minimum hash of every run of neighbouring word k-grams. Two texts that share
``window`` words in a row share a whole run, so they keep the same minimum: joining these sparse
fingerprints misses no document. The few documents that join are then compared word by word.
"""

from __future__ import annotations

import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ordermill.llm.tables import broadcast_if_small

GRAM = 5
# all of ASCII but digits and letters
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def word_list(text: Column) -> Column:
    """Runs of ASCII letters, digits and all characters beyond ASCII; none for a null text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BREAKS), "")


def ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def winnow(texts: DataFrame, gram: int, run: int) -> DataFrame:
    """A row with a ``fingerprint`` for each distinct minimum hash of ``run`` neighbouring grams.

    Replaces the array column ``words``. Texts of fewer than ``gram + run - 1`` words have one row
    with a null. (With explode() instead, Spark would filter on the array's size first, and compute
    the words again for each of them to do so.)
    """
    hashes = F.transform(F.sequence(F.lit(0), F.size("words") - gram),
                         lambda i: F.xxhash64(*[F.get(F.col("words"), i + n) for n in range(gram)]))
    kept = texts.withColumn("fingerprint", F.when(F.size("words") >= gram + run - 1, hashes)).drop("words")
    if run > 1:
        minima = F.transform(F.sequence(F.lit(0), F.size("fingerprint") - run),
                             lambda i: F.least(*[F.get(F.col("fingerprint"), i + n) for n in range(run)]))
        kept = kept.withColumn("fingerprint", F.when(F.col("fingerprint").isNotNull(), minima))
    return kept.withColumn("fingerprint", F.explode_outer(F.array_distinct("fingerprint")))


def phrases(texts: DataFrame, length: int) -> DataFrame:
    """Every ``length`` neighbouring words of the column ``words`` as one string, with their start."""
    parts = F.transform(F.sequence(F.lit(0), F.size("words") - length),
                        lambda i: F.array_join(F.slice(F.col("words"), i + 1, length), " "))
    return (texts.withColumn("__parts", F.when(F.size("words") >= length, parts)).drop("words")
            .select("*", F.posexplode_outer("__parts").alias("start", "phrase")).drop("__parts"))


def benchmark_hits(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """Every place where ``window`` words in a row of an item stand in a document.

    An item of fewer words, but not none, must stand there whole. Case is ignored for ASCII
    letters. Returns doc_id, text_hash, item_id, start (in words) and length.
    """
    items = benchmark.select("item_id", word_list(ascii_lower("text")).alias("words")).where(F.size("words") > 0)
    items = items.withColumn("length", F.least(F.size("words"), F.lit(window)))
    lengths = sorted(r.length for r in items.select("length").distinct().collect())  # at most `window`
    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    # lower() also folds letters beyond ASCII, so it can only find more; the comparison below decides
    loose = keyed.select("doc_id", "text_hash", word_list(F.replace(F.lower("text"), F.lit("ς"), F.lit("σ"))).alias("words"))
    found, wanted = [], []
    for length in lengths:
        gram = min(GRAM, length)
        run = length - gram + 1 if length == window else 1
        gram = length - run + 1
        same = items.where(F.col("length") == length)
        folded = same.select(F.transform("words", lambda w: F.replace(F.lower(w), F.lit("ς"), F.lit("σ"))).alias("words"))
        marks = broadcast_if_small(winnow(folded, gram, run).distinct())
        found.append(winnow(loose, gram, run).join(marks, "fingerprint", "left_semi").select("doc_id", "text_hash"))
        wanted.append(phrases(same.select("item_id", "length", "words"), length)
                      .select("item_id", "length", "phrase").distinct())
    if not lengths:
        return keyed.where("false").select("doc_id", "text_hash", F.lit(None).cast("long").alias("item_id"),
                                           F.lit(0).alias("start"), F.lit(0).alias("length"))
    candidates = reduce(DataFrame.unionAll, found).distinct().select(F.struct("doc_id", "text_hash").alias("__key"))
    exact = (keyed.join(candidates, F.struct("doc_id", "text_hash").eqNullSafe(F.col("__key")), "left_semi").distinct()
             .select("doc_id", "text_hash", word_list(ascii_lower("text")).alias("words")))
    hits = [phrases(exact, length).join(broadcast_if_small(phrase), "phrase")
            .select("doc_id", "text_hash", "item_id", "start", "length") for length, phrase in zip(lengths, wanted)]
    return reduce(DataFrame.unionAll, hits)


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = 10) -> DataFrame:
    """How much of each document stands in the benchmark.

    Returns a row per document: doc_id, n_words, n_hit (words within any hit), n_items, items_sha256
    (of the found items' ids, sorted as strings and joined by commas) and contaminated. A null or
    empty text has no words and no hits. Rows that repeat a doc_id are judged by their own texts.
    """
    hits = benchmark_hits(documents, benchmark, window)
    words = (hits.select("doc_id", "text_hash", F.explode(F.sequence("start", F.col("start") + F.col("length") - 1)).alias("word"))
             .distinct().groupBy("doc_id", "text_hash").agg(F.count(F.lit(1)).alias("n_hit")))
    ids = F.sort_array(F.collect_set(F.col("item_id").cast("string")))
    items = hits.groupBy("doc_id", "text_hash").agg(ids.alias("items"))
    items = items.select(F.struct("doc_id", "text_hash").alias("__key"), "items")
    found = words.select(F.struct("doc_id", "text_hash").alias("__same"), "n_hit").join(
        items, F.col("__same").eqNullSafe(F.col("__key"))).drop("__same")
    every = documents.select("doc_id", F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("__row"),
                             F.size(word_list(F.col("text"))).cast("long").alias("n_words"))
    items = F.coalesce("items", F.array().cast("array<string>"))
    return every.join(found, F.col("__row").eqNullSafe(F.col("__key")), "left").select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).cast("long").alias("n_hit"),
        F.size(items).cast("long").alias("n_items"), F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        (F.coalesce("n_hit", F.lit(0)) > 0).alias("contaminated"))
