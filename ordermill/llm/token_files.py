"""Token ids as compressed files that many tasks decode in parallel.

One table of token frequencies serves all files (``<path>/frequencies``, Parquet). The files under
``<path>/blocks`` hold blocks of whole documents, with a mark between them at which readers may start.
A block's ids are coded by a range asymmetric numeral system (rANS): some thousand coders take turns
at the ids and share one stream of 32-bit words, so numpy runs all of them at once. Checkpoints in each
block hold the coders' states, so a reader of few ids decodes from the one before them only.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ordermill.llm.blocks import pack_arrays, pack_table, unpack_arrays, unpack_table
from ordermill.llm.packing import END_ID, WordEncoder

MARK = "\x1e<token-block>\x1e"
BLOCK_TOKENS = 1 << 20  # a block ends with the document that reaches this
PRECISION = 20  # the frequencies of all ids sum to 2**PRECISION
CODERS = 4096
CHECKPOINT_STEPS = 128  # ids of each coder from one checkpoint to the next

_encoder: tuple[str, WordEncoder] | None = None


def shared_encoder(definition: str) -> WordEncoder:
    """The tokenizer of this worker process, which remembers its words from one task to the next."""
    global _encoder
    if _encoder is None or _encoder[0] != definition:
        _encoder = definition, WordEncoder(definition)
    return _encoder[1]


def scaled_frequencies(counts: np.ndarray) -> np.ndarray:
    """The counts scaled to a sum of 2**PRECISION, with at least 1 for each id that occurs."""
    present = counts > 0
    spare = (1 << PRECISION) - np.count_nonzero(present)
    if spare < 0:
        raise ValueError(f"more than {1 << PRECISION} different ids")
    scaled = present + np.floor(counts / max(counts.sum(), 1) * spare).astype(np.int64)
    if present.any():
        scaled[counts.argmax()] += (1 << PRECISION) - scaled.sum()
    return scaled


class Coder:
    """Encodes and decodes blocks of ids under one table of frequencies."""

    def __init__(self, frequencies: np.ndarray):
        self.sizes = frequencies.astype(np.uint64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.ids = np.repeat(np.arange(len(frequencies), dtype=np.uint32), frequencies)  # of each slot

    def encode(self, ids: np.ndarray) -> bytes:
        """The ids as a stream of words, with checkpoints.

        States stay in [2**32, 2**64). Decoding gives back the last id coded, so coding starts at the end.
        """
        coders, ids = max(1, min(CODERS, len(ids) // 64)), ids.astype(np.intp)
        states = np.full(coders, 1 << 32, np.uint64)
        words, saved = [], []
        for step in range(-(-len(ids) // coders) - 1, -1, -1):
            part = ids[step * coders: (step + 1) * coders]
            x, size = states[: len(part)], self.sizes[part]
            full = (x >> np.uint64(64 - PRECISION)) >= size
            words.append(x[full].astype(np.uint32))
            x = np.where(full, x >> np.uint64(32), x)
            times = x // size
            states[: len(part)] = (times << np.uint64(PRECISION)) + (x - times * size) + self.starts[part]
            if step % CHECKPOINT_STEPS == 0:
                saved.append((states.copy(), len(words)))
        words.reverse()
        ends = np.cumsum([0, *map(len, words)])
        checkpoints = np.concatenate([s for s, _ in reversed(saved)] or [states])
        offsets = np.array([ends[len(words) - n] for _, n in reversed(saved)], np.int64)
        return pack_arrays(np.array([coders, len(ids)]), offsets, checkpoints, np.concatenate(words) if words else np.zeros(0, np.uint32))

    def decode(self, data: bytes, first: int = 0, last: int | None = None) -> np.ndarray:
        """The ids from number ``first`` up to ``last`` (all by default)."""
        (coders, n), offsets, checkpoints, words = unpack_arrays(data, np.int64, np.int64, np.uint64, np.uint32)
        last = n if last is None else min(last, n)
        if first >= last:
            return np.zeros(0, np.uint32)
        at = first // coders // CHECKPOINT_STEPS
        states, offset = checkpoints[at * coders: (at + 1) * coders].copy(), offsets[at]
        skipped = at * CHECKPOINT_STEPS * coders
        ids = np.empty(last - skipped, np.uint32)
        words = words.astype(np.uint64)
        for start in range(0, len(ids), coders):
            x = states[: min(coders, n - skipped - start)]
            slots = x & np.uint64((1 << PRECISION) - 1)
            found = self.ids[slots.view(np.int64)]
            x = self.sizes[found] * (x >> np.uint64(PRECISION)) + slots - self.starts[found]
            empty = np.flatnonzero(x < np.uint64(1 << 32))
            x[empty] = (x[empty] << np.uint64(32)) | words[offset: offset + len(empty)]
            offset += len(empty)
            states[: len(x)] = x
            ids[start: start + coders] = found[: len(ids) - start]
        return ids[first - skipped:]


def seal(*parts: bytes) -> bytes:
    """The parts with a checksum, masked so that the mark between blocks never occurs inside."""
    body = pack_arrays(*(np.frombuffer(p, np.uint8) for p in parts))
    body = zlib.crc32(body).to_bytes(4, "little") + body
    for mask in range(256):
        masked = bytes([mask]) + (np.frombuffer(body, np.uint8) ^ np.uint8(mask)).tobytes()
        if MARK.encode() not in masked:
            return masked
    raise ValueError("the mark occurs under every mask")


def unseal(block: bytes) -> list[bytes]:
    """The parts of a block; raises an error if its checksum is wrong."""
    body = (np.frombuffer(block, np.uint8, offset=1) ^ np.uint8(block[0])).tobytes()
    if zlib.crc32(memoryview(body)[4:]) != int.from_bytes(body[:4], "little"):
        raise ValueError("a block of token ids is damaged")
    return [part.tobytes() for part in unpack_arrays(body[4:], np.uint8, np.uint8)]


def tokenized(documents: DataFrame, definition: str) -> DataFrame:
    """Blocks of whole documents in ascending doc_id order: part, before (ids in earlier blocks of the
    part), n_tokens, documents (doc_id and length of each) and compressed ids."""
    shared = documents.sparkSession.sparkContext.broadcast(definition)
    end = END_ID.to_bytes(4, "little")

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, before = shared_encoder(shared.value), TaskContext.get().partitionId(), 0
        doc_ids, texts, size = [], [], 0

        def block() -> pa.RecordBatch:
            index = pa.table({"doc_id": pa.array(doc_ids, pa.int64()), "length": pa.array([len(t) // 4 for t in texts], pa.int64())})
            values = [part, before, size, pack_table(index), zstandard.compress(b"".join(texts), 1)]
            return pa.RecordBatch.from_arrays([pa.array([v]) for v in values], ["part", "before", "n_tokens", "documents", "ids"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                doc_ids.append(doc_id.as_py())
                texts.append(encoder.encode(text.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= BLOCK_TOKENS:
                    yield block()
                    before, doc_ids, texts, size = before + size, [], [], 0
        if size:
            yield block()

    tie = F.xxhash64("text")  # rows of equal id have a fixed order, and spread over several tasks
    rows = documents.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id", tie).sortWithinPartitions("doc_id", tie)
    return rows.mapInArrow(tokenize, "part long, before long, n_tokens long, documents binary, ids binary").checkpoint()


def count_ids(blocks: DataFrame) -> np.ndarray:
    """How often each id occurs. Only one row for each different id reaches the driver."""
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(0, np.int64)
        for batch in batches:
            for ids in batch.column(0):
                found = np.bincount(np.frombuffer(zstandard.decompress(ids.as_buffer()), "<u4"), minlength=len(counts))
                found[: len(counts)] += counts
                counts = found
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["id", "n"])

    rows = blocks.select("ids").mapInArrow(count, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toArrow()
    counts = np.zeros(int(max(rows["id"].to_numpy(), default=-1)) + 1, np.int64)
    counts[rows["id"].to_numpy()] = rows["n"].to_numpy()
    return counts


def write_tokens(documents: DataFrame, path: str, tokenizer: str | None = None) -> None:
    """Tokenize all documents whole and write their ids under ``path`` in ascending doc_id order.

    ``tokenizer`` is the path of a tokenizers file on the driver; by default word_bpe_49k.json in
    $TOKENIZER_DIR. Each document ends with an end id; a null or empty text has only that. Rows
    without an id come first, and repeated rows are written each.
    """
    spark = documents.sparkSession
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        blocks = tokenized(documents, file.read())
    frequencies = scaled_frequencies(count_ids(blocks))
    present = np.flatnonzero(frequencies)
    spark.createDataFrame(pa.table({"id": present, "frequency": frequencies[present]}), "id long, frequency long").coalesce(1).write.parquet(f"{path}/frequencies")
    # one row for each part: where its ids start among all
    totals = sorted(map(tuple, blocks.groupBy("part").agg(F.sum("n_tokens")).collect()))
    starts = dict(zip([part for part, _ in totals], np.cumsum([0, *(n for _, n in totals)]).tolist()))
    shared = spark.sparkContext.broadcast((frequencies, starts))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value[0])
        for batch in batches:
            for part, before, index, ids in zip(*batch.columns):
                start = np.array([shared.value[1][part.as_py()] + before.as_py()])
                head = start.tobytes() + index.as_py()
                stream = coder.encode(np.frombuffer(zstandard.decompress(ids.as_buffer()), "<u4"))
                yield pa.RecordBatch.from_arrays([pa.array([seal(head, stream)])], ["value"])

    (blocks.select("part", "before", "documents", "ids").mapInArrow(encode, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", MARK).text(f"{path}/blocks"))


def read_tokens(spark: SparkSession, path: str, first: int = 0, last: int | None = None) -> DataFrame:
    """The documents of the token files under ``path``: doc_id, start, n_tokens and ids.

    ``start`` counts the ids of all documents before; ``ids`` holds little-endian 32-bit numbers. With
    ``first`` or ``last``, only documents that overlap ids ``first`` to ``last`` (exclusive) are decoded.
    """
    table = spark.read.parquet(f"{path}/frequencies").toArrow()  # a row for each different id
    frequencies = np.zeros(int(max(table["id"].to_numpy(), default=-1)) + 1, np.int64)
    frequencies[table["id"].to_numpy()] = table["frequency"].to_numpy()
    shared = spark.sparkContext.broadcast(frequencies)

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = Coder(shared.value)
        for batch in batches:
            for value in batch.column(0):
                head, data = unseal(value.as_py())
                index = unpack_table(head[8:])
                ends = int.from_bytes(head[:8], "little") + np.cumsum(index["length"].to_numpy())
                starts = ends - index["length"].to_numpy()
                wanted = np.flatnonzero((ends > first) & (last is None or starts < last))
                if not len(wanted):
                    continue
                low, high, start = wanted[0], wanted[-1], starts[0]
                ids = coder.decode(data, int(starts[low] - start), int(ends[high] - start)).astype("<u4")
                offsets = np.append(starts[low: high + 1], ends[high]) - starts[low]
                binary = pa.Array.from_buffers(pa.large_binary(), high - low + 1, [None, pa.py_buffer(4 * offsets), pa.py_buffer(ids)])
                doc_ids = index["doc_id"].combine_chunks()[low: high + 1]
                yield pa.RecordBatch.from_arrays(
                    [doc_ids, pa.array(starts[low: high + 1]), pa.array(np.diff(offsets)), binary.cast(pa.binary())],
                    ["doc_id", "start", "n_tokens", "ids"])

    blocks = spark.read.option("lineSep", MARK).text(f"{path}/blocks").select(F.col("value").cast("binary"))
    return blocks.mapInArrow(decode, "doc_id long, start long, n_tokens long, ids binary")


def store_tokens(documents: DataFrame, path: str) -> DataFrame:
    """Write all documents' ids under ``path`` and return what the files say on reading them back.

    Returns doc_id, start, n_tokens and ids_crc32, a checksum of the ids as little-endian 32-bit numbers.
    """
    write_tokens(documents, path)
    return read_tokens(documents.sparkSession, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
