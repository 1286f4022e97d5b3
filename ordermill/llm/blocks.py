"""Questions from blocks of texts to keyed buckets, and the answers back to the blocks.

Counting words or finding shared passages by joining one row per word would shuffle far more than
the texts themselves. Here a task compares or counts within a block of some megabytes first, and
then sends each bucket of keys one compact row. The bucket sees what all blocks sent it and
answers each. Spark does the partitioning, shuffling and recovery of it all.

Blocks travel several to a row, and what those tell the same bucket is one message, since the number
of messages is that of rows times that of buckets.
"""

from __future__ import annotations

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_BYTES = 4 << 20
BLOCKS_IN_ROW = 4
BUCKET_BYTES = 1 << 20  # texts for each bucket of keys


def pack_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", 5))) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()


def unpack_table(data: bytes) -> pa.Table:
    return pa.ipc.open_stream(data).read_all()


def pack_arrays(*arrays: np.ndarray) -> bytes:
    return np.array([x.nbytes for x in arrays], np.int64).tobytes() + b"".join(x.tobytes() for x in arrays)


def unpack_arrays(data: bytes, *kinds: type) -> list[np.ndarray]:
    ends = np.cumsum([8 * len(kinds), *np.frombuffer(data, np.int64, len(kinds))])
    return [np.frombuffer(data[a:b], kind) for a, b, kind in zip(ends[:-1], ends[1:], kinds)]


def pack_messages(messages: dict[int, bytes]) -> bytes:
    """Messages by the block's place in its row, compressed together."""
    return zstandard.compress(pickle.dumps(messages))


def unpack_messages(data: bytes) -> dict[int, bytes]:
    return pickle.loads(zstandard.decompress(data))


def answers_by_block(answers: Sequence[bytes] | None, n_blocks: int) -> list[list[bytes]]:
    """What each block of a row was answered, in the order of the buckets."""
    found: list[list[bytes]] = [[] for _ in range(n_blocks)]
    for packed in answers or []:
        for place, answer in unpack_messages(packed).items():
            found[place].append(answer)
    return found


def pack_numbers(numbers: np.ndarray) -> np.ndarray:
    """64-bit numbers as bytes, the most significant ones of all numbers first: small numbers then
    compress to little more than their last bytes."""
    return np.ascontiguousarray(numbers.astype(">u8").view(np.uint8).reshape(-1, 8).T)


def unpack_numbers(planes: np.ndarray) -> np.ndarray:
    return np.ascontiguousarray(planes.reshape(8, -1).T).view(">u8").ravel().astype(np.uint64)


def pack_sorted(keys: np.ndarray) -> np.ndarray:
    """Sorted 64-bit keys as their differences."""
    return pack_numbers(np.diff(keys, prepend=np.uint64(0)))


def unpack_sorted(planes: np.ndarray) -> np.ndarray:
    return np.cumsum(unpack_numbers(planes), dtype=np.uint64)


def to_blocks(documents: DataFrame, others: Sequence[str] = ()) -> tuple[DataFrame, int]:
    """The (doc_id, text) rows as checkpointed, compressed blocks, and a number of buckets for them.

    A row holds up to BLOCKS_IN_ROW blocks. Null texts become empty ones. A text longer than a block is a block alone. The ``others`` are
    further columns to keep.
    """
    def collect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = TaskContext.get().partitionId() << 32
        waiting, size, blocks, total = [], 0, [], 0

        def row() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([n]), pa.array([total]), pa.array([blocks], pa.list_(pa.binary()))],
                                              ["block", "n_bytes", "texts"])
        for batch in batches:
            lengths = np.cumsum(pc.binary_length(batch.column(1)).to_numpy(zero_copy_only=False))
            start = 0
            while start < batch.num_rows:
                before = lengths[start - 1] if start else 0
                end = max(start + 1, int(np.searchsorted(lengths, before + BLOCK_BYTES - size, "right")))
                waiting.append(batch.slice(start, end - start))
                size += int(lengths[end - 1] - before)
                start = end
                if size >= BLOCK_BYTES or start < batch.num_rows:
                    blocks.append(pack_table(pa.Table.from_batches(waiting)))
                    total, waiting, size = total + size, [], 0
                    if len(blocks) == BLOCKS_IN_ROW:
                        yield row()
                        n, blocks, total = n + 1, [], 0
        if waiting:
            blocks.append(pack_table(pa.Table.from_batches(waiting)))
            total += size
        if blocks:
            yield row()

    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"), *others)
    blocks = texts.mapInArrow(collect, "block long, n_bytes long, texts array<binary>").checkpoint()
    total = blocks.agg(F.coalesce(F.sum("n_bytes"), F.lit(0))).first()[0]
    return blocks, max(8, math.ceil(total / BUCKET_BYTES))


def bucket_of(keys: np.ndarray, n_buckets: int) -> np.ndarray:
    """The bucket of each 64-bit hash; it rises with the hash, so sorted keys have sorted buckets."""
    return (keys >> np.uint64(32)) * np.uint64(n_buckets) >> np.uint64(32)


def bucket_slices(sorted_keys: np.ndarray, n_buckets: int) -> Iterator[tuple[int, slice]]:
    """Each bucket that sorted keys fall into, with where they lie."""
    buckets = bucket_of(sorted_keys, n_buckets)
    edges = np.flatnonzero(np.concatenate(([True], buckets[1:] != buckets[:-1], [True]))) if len(buckets) else [0]
    for start, end in zip(edges[:-1], edges[1:]):
        yield int(buckets[start]), slice(int(start), int(end))


def ask_buckets(blocks: DataFrame, question: Callable[..., Iterator[tuple[int, bytes]]],
                answer: Callable[[list[bytes]], list[bytes]]) -> DataFrame:
    """``blocks`` with a column ``answers``: what each bucket answered a row's blocks (packed), in their order.

    ``question`` gets a block's texts (and its earlier ``answers``, if there are any) and gives a
    message for each bucket; ``answer`` gets all messages to one bucket and gives a reply to each.
    """
    again = "answers" in blocks.columns

    def send(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                block, texts, *earlier = (c[row].as_py() for c in batch.columns)
                earlier = [answers_by_block(e, len(texts)) for e in earlier]
                sent: dict[int, dict[int, bytes]] = {}
                for place, packed in enumerate(texts):
                    for bucket, message in question(unpack_table(packed), *(e[place] for e in earlier)):
                        sent.setdefault(bucket, {})[place] = message
                buckets = list(sent)
                for start in range(0, len(buckets), 256):
                    some = buckets[start: start + 256]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(some, pa.int64()), pa.array([block] * len(some)), pa.array([pack_messages(sent.pop(b)) for b in some], pa.binary())],
                        ["bucket", "block", "message"])

    def reply(messages):
        asked = [unpack_messages(m) for m in messages["message"]]
        replies = iter(answer([m for row in asked for m in row.values()]))
        messages["message"] = [pack_messages({place: next(replies) for place in row}) for row in asked]
        return messages

    sent = blocks.select("block", "texts", *["answers"] * again).mapInArrow(send, "bucket long, block long, message binary")
    replies = sent.groupBy("bucket").applyInPandas(reply, "bucket long, block long, message binary")
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("bucket", "message"))), lambda r: r["message"])
    return blocks.drop("answers").join(replies.groupBy("block").agg(in_order.alias("answers")), "block", "left")


def map_blocks(blocks: DataFrame, function: Callable[[pa.Table, list[bytes]], pa.Table], schema: str) -> DataFrame:
    """The rows that ``function`` makes from each block's texts and answers."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts, answers in zip(*batch.columns):
                for block, answered in zip(texts, answers_by_block(answers.as_py(), len(texts))):
                    yield from function(unpack_table(block.as_py()), answered).to_batches()

    return blocks.select("texts", "answers").mapInArrow(run, schema)
