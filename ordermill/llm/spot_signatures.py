"""Document fingerprints from spot signatures: word chains at the places common words mark.

Common words (articles, prepositions, ...) are spread evenly over running text but are rare in
menus and other page furniture. Each one anchors a chain of the content words after it, and the
set of all chains is the fingerprint. Edits change only the chains they touch.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.tables import broadcast_if_small

# frequent function words of English, German, French and Spanish
COMMON_WORDS = """
a an and are as at be but by for from had has have he her his in is it not of on or she that the this to was were
which with you
als am an auch auf aus bei das dass dem den der des die ein eine einen einer er es für hat ich im in ist mit nicht
sich sie sind und von war wie zu zum zur
au aux avec ce dans de des du elle en est et il je la le les mais ne ou par pas plus pour que qui sa se son sur un
une
al como con de del el ella en entre es esta este ha la las lo los más no o para pero por que se sin su sus un una y
""".split()
CHAIN = 3  # content words in a chain
REACH = 6  # words without a common one after which every content word is an anchor
BLOCK = 1000  # neighbouring ids that are ordered together
BREAKS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def with_signatures(rows: DataFrame, text: str, name: str) -> DataFrame:
    """Add the sorted set of signatures of the column ``text`` as an array of integers.

    Equal texts have equal sets. A text without any word has an empty set; where common words are
    missing for a stretch, each content word there is an anchor, so any other text has signatures.
    """
    common = sorted(set(COMMON_WORDS))
    is_common = lambda word: F.coalesce(word.isin(common), F.lit(False))

    def content(word: Column, i: Column) -> Column:
        near = is_common(F.get(F.col("__words"), i - 2))
        for back in range(3, REACH + 1):
            near = near | is_common(F.get(F.col("__words"), i - back))
        anchored = is_common(F.get(F.col("__words"), i - 1)) | ~near
        return F.struct(word.alias("word"), anchored.alias("anchored"))

    def chain(spot: Column, i: Column) -> Column:
        following = [F.get(F.col("__content"), i + n)["word"] for n in range(1, CHAIN)]
        return F.when(spot["anchored"], F.hash(spot["word"], *following))

    words = F.array_remove(F.split(F.lower(F.coalesce(F.col(text), F.lit(""))), BREAKS), "")
    # a text of common words only is made of content words
    kept = F.filter(F.transform("__words", content), lambda spot: ~spot["word"].isin(common))
    return (rows.withColumn("__words", words)
            .withColumn("__content", kept)
            .withColumn("__content", F.when(F.size("__content") > 0, F.col("__content"))
                        .otherwise(F.transform("__words", lambda w: F.struct(w.alias("word"), F.lit(True).alias("anchored")))))
            .withColumn(name, F.sort_array(F.array_distinct(F.filter(F.transform("__content", chain), lambda s: s.isNotNull()))))
            .drop("__words", "__content"))


def likeness(one: str, other: str, least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets, 0 if it is below ``least``; two empty sets are equal.

    The sets' lengths alone bound the similarity, so sets of too different length aren't compared.
    """
    a, b = F.size(one), F.size(other)
    shared = F.size(F.array_intersect(one, other))
    similarity = shared / (a + b - shared)
    return (F.when(F.greatest(a, b) == 0, 1.0)
            .when(F.least(a, b) < F.greatest(a, b) * F.lit(least), 0.0)
            .when(F.least(a, b) == 0, 0.0)
            .when(similarity >= least, similarity).otherwise(0.0))


def following_blocks(firsts: DataFrame) -> DataFrame:
    """For each ``block`` its ``next_first``: the ``first`` of the next higher block, or of the lowest one.

    The blocks are sorted over all tasks. A single task only orders one row for each of those.
    """
    tasks = firsts.orderBy("block").withColumn("task", F.spark_partition_id()).checkpoint()
    order = Window.orderBy("task")
    everything = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    starts = tasks.groupBy("task").agg(F.min_by("first", F.struct("block")).alias("start"))
    starts = starts.select("task", F.coalesce(F.lead("start").over(order), F.first("start").over(everything)).alias("next_start"))
    inside = tasks.withColumn("next_first", F.lead("first").over(Window.partitionBy("task").orderBy("block")))
    return inside.join(F.broadcast(starts), "task").select("block", F.coalesce("next_first", "next_start").alias("next_first"))


def beside_next(rows: DataFrame, key: str, text: str) -> tuple[DataFrame, Window]:
    """``rows`` and a window in which ``lead`` finds the row with the next higher ``key``; the last finds the first.

    Keys are dealt into blocks of neighbouring values, whose rows are shuffled once. Each block also
    gets the first row of the next one as a ``__guest``, to be left out once the window was used.
    Rows of equal key are neighbours.
    """
    rows = rows.withColumns({"__block": F.floor(F.col(key) / BLOCK), "__tie": F.xxhash64(text)})
    firsts = rows.groupBy(F.col("__block").alias("block")).agg(F.min(F.struct(F.col(key).alias("key"), F.col("__tie").alias("tie"))).alias("first"))
    wanted = following_blocks(firsts).select("block", "next_first.*")
    guests = rows.join(broadcast_if_small(wanted), F.col(key).eqNullSafe(F.col("key")) & (F.col("__tie") == F.col("tie")))
    guests = guests.withColumn("__block", F.col("block")).select(*rows.columns, F.lit(True).alias("__guest"))
    dealt = rows.withColumn("__guest", F.lit(False)).unionByName(guests).repartition("__block")
    return dealt, Window.partitionBy("__block").orderBy("__guest", key, "__tie")


def compare_edits(documents: DataFrame) -> DataFrame:
    """Fingerprint each document and a copy whose second half comes from the next document.

    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and
    near_next. The last floor(n_chars / 2) characters are replaced by as many from the start of
    the text with the next higher doc_id (all of them if it has fewer). Null texts are empty.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    dealt, in_order = beside_next(texts, "doc_id", "text")
    half = F.floor(F.length("text") / 2).cast("int")
    # signatures are taken after the shuffle, which so moves each text once and nothing else
    edited = (
        with_signatures(dealt, "text", "signatures")
        .withColumn("next", F.lead(F.struct("text", "signatures")).over(in_order)).where(~F.col("__guest"))
        .select("doc_id", F.length("text").cast("long").alias("n_chars"), "signatures", F.col("next.signatures").alias("next"),
                F.concat(F.substring(F.col("text"), F.lit(1), F.length("text") - half),
                         F.substring(F.col("next.text"), F.lit(1), half)).alias("edited")))
    both = with_signatures(edited, "edited", "edited_signatures")
    written = lambda name: F.array_join(F.col(name).cast("array<string>"), " ")
    return both.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"), written("signatures").alias("fingerprint"),
        written("edited_signatures").alias("edited_fingerprint"),
        likeness("signatures", "edited_signatures").alias("near_edited"), likeness("signatures", "next").alias("near_next"))


def find_similar(queries: DataFrame, documents: DataFrame, least: float = 0.8) -> DataFrame:
    """All documents whose signature sets have a Jaccard similarity of ``least`` or more to a query's.

    Both inputs have doc_id and text. Returns query_id, doc_id and likeness; a query that is one of the
    documents finds itself too. Texts without words resemble nothing.

    Equal sets are compared once. Sets are partitioned by length so that similar ones lie in the same
    partition or a neighbouring one. There they meet if they share one of their lowest signatures: of n,
    two sets can differ in so few that the lowest n - ceil(n * least) + 1 can't all be missing.
    """
    def signed(rows: DataFrame) -> DataFrame:
        # stored before the filter, which Spark would else move to before the signatures and so take them twice
        found = with_signatures(rows.select("doc_id", "text"), "text", "signatures").checkpoint()
        written = F.array_join(F.col("signatures").cast("array<string>"), " ")
        return found.where(F.size("signatures") > 0).select("doc_id", "signatures", F.sha2(written, 256).alias("set"))

    def lowest(sets: DataFrame, name: str, reach: int) -> DataFrame:
        n = F.size("signatures")
        # a little under the exact bounds, so that rounding loses no pair
        partition = F.floor(F.log(n) / F.lit(math.log(1.000001 / least)))
        lows = F.slice("signatures", F.lit(1), n - F.ceil(n * F.lit(least) - 1e-6).cast("int") + 1)
        near = sets.select(F.col("set").alias(name), n.alias(f"{name}_length"), lows.alias("lows"),
                           F.explode(F.sequence(partition - reach, partition + reach)).alias("partition"))
        return near.select(name, f"{name}_length", "partition", F.explode("lows").alias("signature"))

    asked, stored = signed(queries), signed(documents)
    asked_sets, stored_sets = (rows.select("set", "signatures").dropDuplicates(["set"]) for rows in (asked, stored))
    shorter, longer = F.least("one_length", "other_length"), F.greatest("one_length", "other_length")
    pairs = (lowest(asked_sets, "one", 1).join(lowest(stored_sets, "other", 0), ["partition", "signature"])
             .where(shorter >= longer * F.lit(least) - 1e-6).select("one", "other").distinct())
    alike = (pairs.join(asked_sets.select(F.col("set").alias("one"), F.col("signatures").alias("a")), "one")
             .join(stored_sets.select(F.col("set").alias("other"), F.col("signatures").alias("b")), "other")
             .select("one", "other", likeness("a", "b", least).alias("likeness")).where("likeness > 0"))
    return (alike.join(asked.select(F.col("doc_id").alias("query_id"), F.col("set").alias("one")), "one")
            .join(stored.select("doc_id", F.col("set").alias("other")), "other").select("query_id", "doc_id", "likeness"))
