"""Near duplicates by Order MinHash, with candidates checked by a banded alignment.

A plain MinHash forgets where shingles stand. Here each sketch takes the few lowest-hashed word
shingles of a text, told apart by their occurrence, and lists them in text order: two texts agree
on a sketch only if they share those shingles in the same order, as edited copies do.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ordermill.llm.bytespans import RangeHashes, mixed, word_bounds
from ordermill.llm.tables import broadcast_if_small

WORDS = 5  # in a shingle
# Long texts of similarity 0.8 miss each other in all sketches once in 5,000 times, those of 20 shingles
# once in 1,900. Shorter ones miss each other more often, so their cores are compared too.
SKETCHES, PICKED = 16, 4
SHORT = 20  # shingles
PARITIES = 8  # longs of 64 bits, in which texts differ at most in as many bits as in shingles
ALIGNED = 2000  # pairs for each task that aligns them
# A task compares texts of a sketch with others in blocks: at most about BLOCK shingles on each side, where
# a text counts as TEXT_WEIGHT more than it has.
BLOCK, TEXT_WEIGHT = 2_000_000, 1000
_bytes = np.arange(256)
_lower = np.where((_bytes >= 65) & (_bytes <= 90), _bytes + 32, _bytes).astype(np.uint8)
_is_word = ((_bytes >= 48) & (_bytes <= 57)) | ((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128)
_seeds = mixed(np.arange(1, SKETCHES + 1, dtype=np.uint64))


def shingles(text: bytes) -> np.ndarray:
    """Hashes of each five words in a row; a text of fewer words, but not none, is one shingle."""
    codes = _lower[np.frombuffer(text, np.uint8)]
    words = RangeHashes(codes).of(*word_bounds(codes, _is_word))
    size = min(WORDS, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    return mixed(sum(words[i: n + i] * np.uint64(2 * i + 3) for i in range(size)))


def sketches(grams: np.ndarray) -> np.ndarray:
    """The ordered minimum shingles of a text under each seed, hashed to one number each."""
    order = np.argsort(grams, kind="stable")
    ordered = grams[order]
    firsts = np.flatnonzero(np.concatenate(([True], ordered[1:] != ordered[:-1])))
    occurrence = np.empty(len(grams), np.uint64)
    occurrence[order] = np.arange(len(grams)) - np.repeat(firsts, np.diff(np.append(firsts, len(grams))))
    labelled = mixed(grams + occurrence * np.uint64(0x9E3779B97F4A7C15))
    drawn = (labelled ^ _seeds[:, None]) * np.uint64(0xC4CEB9FE1A85EC53)
    drawn ^= drawn >> np.uint64(32)
    drawn *= np.uint64(0xFF51AFD7ED558CCD)
    if len(grams) > PICKED:
        picked = np.sort(np.argpartition(drawn, PICKED, axis=1)[:, :PICKED], axis=1)
    else:
        picked = np.tile(np.arange(len(grams)), (SKETCHES, 1))
    return mixed((grams[picked] * np.arange(3, 3 + 2 * picked.shape[1], 2, dtype=np.uint64)).sum(1) + _seeds)


def cores(grams: np.ndarray, least: float) -> list[int]:
    """Hashes of a short text's shingles without the first or last few, fewest left out first.

    No more are left out than a text of similarity ``least`` can lack: core number p lacks t shingles,
    where t * (t + 1) / 2 <= p. An edit of a short text changes the shingles at one of its ends.
    """
    n, found = len(grams), []
    for out in range(n if n < SHORT else 0):
        if (n - out) / n < least:
            break
        parts = [grams[i: n - out + i] for i in range(out + 1)]
        found += [(part * np.arange(3, 3 + 2 * len(part), 2, dtype=np.uint64)).sum() for part in parts]
    return mixed(np.array(found, np.uint64)).view(np.int64).tolist()


def core_links(texts: DataFrame, least: float) -> DataFrame:
    """Links (node, lower) that connect the short texts with a common core: doc, size and cores are given.

    Of the texts with a core, the one that has least besides it is similar to all that are similar to
    any, so it alone is linked with them.
    """
    filed = texts.select("doc", "size", F.posexplode("cores").alias("place", "core")).select(
        "doc", "core", F.floor((F.sqrt(8 * F.col("place") + 1) - 1) / 2).alias("out"), "size")
    filed = filed.select("doc", "core", "out", (F.col("size") - F.col("out")).alias("shared"))
    hubs = filed.groupBy("core", "shared").agg(F.min(F.struct("out", "doc")).alias("hub"), F.count(F.lit(1)).alias("n")).where("n > 1")
    near = F.col("shared") / (F.col("shared") + F.col("out") + F.col("hub.out")) >= least
    return (filed.join(hubs, ["core", "shared"]).where(near & (F.col("doc") != F.col("hub.doc")))
            .select(F.greatest("doc", "hub.doc").alias("node"), F.least("doc", "hub.doc").alias("lower")).distinct())


def common_in_order(a: np.ndarray, b: np.ndarray, band: int) -> int:
    """The longest common subsequence of two sequences, aligned at most ``band`` places apart.

    The dynamic programme's row is one long integer, with a bit for each place of ``a``. It is worked
    through in segments, so that each step only touches the places within the band.
    """
    row, segment = (1 << len(a)) - 1, max(band, 256)
    for start in range(0, len(b), segment):
        part = b[start: start + segment].tolist()
        low, high = max(0, start - band), min(len(a), start + len(part) + band)
        if low >= high:
            break
        places: dict[int, int] = {}
        for i, value in enumerate(a[low:high].tolist()):
            places[value] = places.get(value, 0) | 1 << i
        full = (1 << (high - low)) - 1
        own = row >> low & full
        before = own
        for j, value in enumerate(part, start):
            if matches := places.get(value):
                left = j - band - low
                matches &= ((1 << (2 * band + 1)) - 1) << left if left > 0 else (1 << (j + band + 1 - low)) - 1
                hit = own & matches
                own = (own + hit | own - hit) & full
        row ^= (before ^ own) << low
    return len(a) - row.bit_count()


def similarity(a: np.ndarray, b: np.ndarray, least: float) -> float:
    """Shingles that align in order, as a share of all of both texts; 0 if that is below ``least``."""
    total = len(a) + len(b)
    if min(len(a), len(b)) < least * max(len(a), len(b)) or not total:
        return 0.0
    needed = total * least / (1 + least)
    if np.count_nonzero(np.isin(a, b)) < needed - 1:  # no order can align more than occur at all
        return 0.0
    n = min(len(a), len(b))
    head = int(np.append(a[:n] != b[:n], True).argmax())
    n -= head
    tail = int(np.append(a[len(a) - n:][::-1] != b[len(b) - n:][::-1], True).argmax())
    # so many places can be left out of both texts together before the similarity is too low
    band = int(total * (1 - least) / (1 + least)) + 1
    shared = head + tail + common_in_order(a[head: len(a) - tail], b[head: len(b) - tail], band)
    found = shared / (total - shared)
    return found if found >= least else 0.0


def hung_lower(edges: DataFrame) -> DataFrame:
    """The same components with the edges (node, lower) moved towards the lowest node of each.

    First every node hangs its higher neighbours on the lowest node it knows, then its lower ones and
    itself. The number of edges stays the same, and no ends rise.
    """
    known = F.min("lower").over(Window.partitionBy("node"))
    both = edges.select(F.inline(F.array(F.struct("node", "lower"), F.struct(F.col("lower").alias("node"), F.col("node").alias("lower")))))
    higher = both.select("node", "lower", F.least("node", known).alias("known")).where("lower > node")
    edges = higher.select(F.col("lower").alias("node"), F.col("known").alias("lower"))
    return edges.withColumn("known", known).select(
        F.when(F.col("lower") == F.col("known"), F.col("node")).otherwise(F.col("lower")).alias("node"), F.col("known").alias("lower"))


def connected(edges: DataFrame) -> DataFrame:
    """The lowest node that each node of the edges (node, lower) is connected with: node, lowest.

    As ends only ever fall, their sum tells whether anything has changed. The rounds grow with the
    logarithm of the longest chain.
    """
    total = None
    while True:
        edges = hung_lower(edges).checkpoint()
        before, total = total, edges.agg(F.sum(F.col("node").cast("decimal(20,0)") + F.col("lower"))).first()[0]
        if total == before:
            return edges.select("node", F.col("lower").alias("lowest")).distinct()


def parities(grams: np.ndarray) -> np.ndarray:
    """Whether each of PARITIES * 64 slots gets an odd number of the shingles, as bits."""
    slots = np.bincount(grams % np.uint32(64 * PARITIES), minlength=64 * PARITIES)
    return np.packbits((slots & 1).astype(np.uint8)).view(np.int64)


def adjacent(texts: DataFrame, least: float) -> DataFrame:
    """Pairs (a, b) of texts that share a sketch and come next to each other in order of size.

    Each is paired with the one before it and with the first of its stretch: two pairs at most, however
    many texts share the sketch. As the sort splits ranges, not keys, such a crowd spreads over many
    tasks. The ends of a task's range are paired with themselves, as their neighbours may be elsewhere:
    so every text that shares a sketch with one of similar size is in some pair.
    """
    filed = texts.where("keys is not null").select("doc", "size", F.posexplode("keys").alias("sketch", "key"))
    order = ["sketch", "key", "size", "doc"]
    rows = filed.select(*order).repartitionByRange(*order).sortWithinPartitions(*order)

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = first = None
        for batch in batches:
            pairs = set()
            for row in zip(*(column.to_pylist() for column in batch.columns)):
                sketch, key, size, doc = row
                if before is None:
                    pairs.add((doc, doc))
                if first is None or (sketch, key) != first[:2] or first[2] < least * size:
                    first = row
                for other in (before, first):
                    if other and other[:2] == (sketch, key) and other[3] != doc and least * size <= other[2]:
                        pairs.add((min(doc, other[3]), max(doc, other[3])))
                before = row
            yield pairs_batch(pairs)
        if before:
            yield pairs_batch({(before[3], before[3])})

    def pairs_batch(pairs: set[tuple[int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([p[i] for p in pairs], pa.int64()) for i in (0, 1)], ["a", "b"])

    return rows.mapInArrow(scan, "a long, b long").distinct().checkpoint()


def crowd_links(texts: DataFrame, labels: DataFrame, least: float) -> DataFrame:
    """Links (node, lower) that connect all similar texts which share a sketch but no label yet.

    Given are doc, size, keys, grams and parities, and labels (node, lowest) of the texts that have any
    link. Where a sketch's texts have several labels, those without its most frequent one are compared
    with all, in blocks of bounded size. A text that was found similar to one of a label isn't compared with the others of that label, so
    a crowd of near copies takes about as many comparisons as it has texts.
    """
    weight = F.col("size") + TEXT_WEIGHT
    filed = texts.select("doc", "size", "keys").join(labels, F.col("doc") == F.col("node"), "left").select(
        "doc", "size", F.coalesce("lowest", "doc").alias("label"), F.posexplode("keys").alias("sketch", "key"))
    crowds = (filed.groupBy("sketch", "key", "label").agg(F.sum(weight).alias("n")).groupBy("sketch", "key")
              .agg(F.max_by("label", "n").alias("main"), F.max("n").alias("most"), F.sum("n").alias("n")).where("n > most"))
    crowds = crowds.select("sketch", "key", "main", F.ceil(F.col("n") / BLOCK).alias("columns"), F.ceil((F.col("n") - F.col("most")) / BLOCK).alias("rows"))
    spread = F.xxhash64("doc")
    members = filed.drop("size").join(crowds, ["sketch", "key"]).select(
        "sketch", "key", "doc", "label", "rows", "columns", F.pmod(spread, "columns").alias("column"),
        F.when(F.col("label") != F.col("main"), F.pmod(spread, "rows")).alias("row"))
    crossed = F.transform(F.sequence(F.lit(0).cast("long"), F.col("rows") - 1), lambda i: F.struct(i.alias("i"), F.col("column").alias("j")))
    own = F.transform(F.sequence(F.lit(0).cast("long"), F.col("columns") - 1), lambda j: F.struct(F.col("row").alias("i"), j.alias("j")))
    blocks = F.when(F.col("row").isNull(), crossed).otherwise(F.array_union(crossed, own))
    members = members.select("sketch", "key", "doc", "label", "row", "column", F.explode(blocks).alias("block"))

    def compare(key: tuple[pa.Scalar, ...], block: pa.Table) -> pa.Table:
        sketch, _, i, j = (k.as_py() for k in key)
        doc, size, row, column = (block[c].to_numpy() for c in ("doc", "size", "row", "column"))
        label = np.unique(block["label"].to_numpy(), return_inverse=True)[1]
        keys, bits = (np.stack(block[c].to_numpy()) for c in ("keys", "parities"))
        texts, found = block["grams"], []
        for x in np.flatnonzero(row == i):
            # two that aren't of the most frequent label meet twice, and similar ones in several sketches
            rivals = (column == j) & (label != label[x]) & (np.isnan(row) | (doc > doc[x])) & ~(keys[:, :sketch] == keys[x, :sketch]).any(1)
            rivals = np.flatnonzero(rivals & (np.minimum(size, size[x]) >= least * np.maximum(size, size[x])))
            # texts differ in at least as many shingles as in bits
            differing = np.bitwise_count((bits[rivals] ^ bits[x]).view(np.uint64)).sum(1)
            near = differing <= (size[rivals] + size[x]) * ((1 - least) / (1 + least)) + 1
            own = np.frombuffer(texts[int(x)].as_buffer(), np.uint32)
            for y in rivals[near][np.argsort(differing[near], kind="stable")]:
                if label[y] != label[x] and similarity(own, np.frombuffer(texts[int(y)].as_buffer(), np.uint32), least):
                    found.append((max(doc[x], doc[y]), min(doc[x], doc[y])))
                    label[label == label[y]] = label[x]
        return pa.table({c: pa.array([f[k] for f in found], pa.int64()) for k, c in enumerate(("node", "lower"))})

    return (members.join(texts, "doc")
            .select("sketch", "key", F.col("block.i").alias("i"), F.col("block.j").alias("j"), "doc", "label", F.col("row").cast("double").alias("row"),
                    "column", "size", "keys", "parities", "grams")
            .groupBy("sketch", "key", "i", "j").applyInArrow(compare, "node long, lower long"))


def near_duplicate_groups(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """Group documents whose texts are equal or near duplicates: doc_id and group_id.

    ``group_id`` is the lowest doc_id of the group, or null if no row of the group has an id. Texts are
    linked if at least ``least`` of their five-word shingles align, and links form groups. Letter case,
    punctuation and spacing don't matter, but texts without any word only group with equal ones; a null
    text is empty. Every row of the input has a row, and different texts may share an id.
    """
    def sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, sizes, short = [], [], []
            for text in batch.column(2):
                grams = shingles(text.as_buffer().to_pybytes())
                keys.append(sketches(grams).view(np.int64) if len(grams) else None)
                sizes.append(len(grams))
                short.append(cores(grams, least))
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(keys, pa.list_(pa.int64())), pa.array(sizes, pa.int64()),
                                              pa.array(short, pa.list_(pa.int64()))], ["doc_id", "content", "keys", "size", "cores"])

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    texts = texts.select("doc_id", F.unhex(F.md5("text")).alias("content"), "text")
    sketched = texts.mapInArrow(sketch, "doc_id long, content binary, keys array<long>, size long, cores array<long>").checkpoint()
    # from here on, one number stands for all equal texts
    unique = (sketched.groupBy("content").agg(F.first("keys").alias("keys"), F.first("size").alias("size"), F.first("cores").alias("cores"))
              .withColumn("doc", F.monotonically_increasing_id()).checkpoint())

    def shingle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [(shingles(t.as_buffer().to_pybytes()) >> np.uint64(32)).astype(np.uint32) for t in batch.column(3)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array([g.tobytes() for g in grams], pa.binary()),
                                              pa.array([parities(g) for g in grams], pa.list_(pa.int64()))], ["doc", "size", "keys", "grams", "parities"])

    def align(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column(i)] for i in (2, 3)]
            near = pa.array([similarity(a, b, least) > 0 for a, b in zip(*sides)], pa.bool_())
            yield pa.RecordBatch.from_arrays(batch.columns[:2], ["node", "lower"]).filter(near)

    pairs = adjacent(unique, least)
    crowded = unique.join(pairs.select(F.explode(F.array("a", "b")).alias("doc")).distinct(), "doc").select("content", "doc", "size", "keys")
    crowded = (texts.select("content", "text").join(crowded, "content").select("doc", "size", "keys", "text")
               .mapInArrow(shingle, "doc long, size long, keys array<long>, grams binary, parities array<long>").dropDuplicates(["doc"]).checkpoint())
    pairs = pairs.where("a != b")
    # aligning takes long for the bytes it reads, so the number of pairs decides that of tasks
    near = (pairs.join(crowded.select(F.col("doc").alias("a"), F.col("grams").alias("grams_a")), "a")
            .join(crowded.select(F.col("doc").alias("b"), F.col("grams").alias("grams_b")), "b")
            .select("b", "a", "grams_a", "grams_b").repartition(pairs.count() // ALIGNED + 1).mapInArrow(align, "node long, lower long"))
    edges = hung_lower(hung_lower(near.unionAll(core_links(unique, least)))).checkpoint()
    labels = edges.groupBy("node").agg(F.min("lower").alias("lowest"))
    merged = connected(edges.unionAll(crowd_links(crowded, labels, least)))
    state = unique.join(merged, F.col("doc") == F.col("node"), "left").select("content", F.coalesce("lowest", "doc").alias("label"))

    member = sketched.select("doc_id", "content").join(state, "content").select("doc_id", "label")
    lowest = member.groupBy("label").agg(F.min("doc_id").alias("group_id"))
    return member.join(lowest, "label").select("doc_id", "group_id")


def keep_one_of_each(documents: DataFrame, least: float = 0.8) -> DataFrame:
    """One row of each group of near duplicates, the one of lowest doc_id, with all columns.

    Rows are told apart by doc_id and text, so a doc_id may be null or stand for several texts. Of
    rows that are the same in both, one stays.
    """
    key = F.xxhash64("doc_id", "text")
    groups = near_duplicate_groups(documents.select(key.alias("doc_id"), "text"), least).select(F.col("doc_id").alias("key"), "group_id").distinct()
    rows = documents.groupBy(key.alias("key"), "doc_id").agg(F.count(F.lit(1)).alias("n"))
    members = groups.join(rows, "key").checkpoint()
    lowest = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "key"))["key"]
    kept = members.groupBy("group_id").agg(lowest.alias("key"))
    rejected = members.join(kept, "key", "left_anti").select(F.col("key").alias("__key"))
    left = documents.join(broadcast_if_small(rejected), key == F.col("__key"), "left_anti")
    repeated = members.where("n > 1").select(F.col("key").alias("__key"))
    if repeated.isEmpty():
        return left
    repeated = broadcast_if_small(repeated)
    return left.join(repeated, key == F.col("__key"), "left_anti").unionAll(
        left.join(repeated, key == F.col("__key"), "left_semi").dropDuplicates(["doc_id", "text"]))
