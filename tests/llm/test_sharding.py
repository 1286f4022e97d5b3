"""Shards, sizes and checksums against a plain computation over texts made up for the test."""

from __future__ import annotations

import math
import zlib

import xxhash

from ordermill.llm import sharding


def plain_shard(key: int | None, n_shards: int) -> int:
    def draw(shard: int) -> float:
        seed = 42 if key is None else xxhash.xxh64_intdigest(key.to_bytes(8, "little", signed=True), 42)
        number = xxhash.xxh64_intdigest(shard.to_bytes(4, "little"), seed) >> 11
        return -1 / math.log((number + 0.5) / 2**53)
    return max(range(n_shards), key=draw)


def test_every_document_goes_to_the_shard_with_the_highest_draw(spark):
    rows = [(i, "é" * (i % 7) + "text") for i in range(-50, 250)] + [(3, None), (3, ""), (None, "no id"), (None, "no id")]
    found = sharding.shard_documents(spark.createDataFrame(rows, "doc_id long, text string"), 7).collect()
    expected = [(i, len((t or "").encode()) + 16, zlib.crc32((t or "").encode()), plain_shard(i, 7), plain_shard(i, 8)) for i, t in rows]
    order = lambda row: tuple((v is None, v or 0) for v in row)
    assert sorted(((r.doc_id, r.size, r.text_crc32, r.shard, r.grown_shard) for r in found), key=order) == sorted(expected, key=order)
