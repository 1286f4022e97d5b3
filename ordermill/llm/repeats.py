"""Remove passages that an earlier document already holds, found on a Burrows-Wheeler transform.

All occurrences of a passage must meet in one place, and no place may hold the whole corpus.
Every window of ``length`` bytes is therefore filed under the smallest hash of the k-grams inside
it, which depends on the window's content alone. Neighbouring windows mostly share that k-gram and
travel as one string. Strings whose k-gram occurs in a single document stay at home. What meets in
a bucket is suffix-sorted, and interval expansion tells which windows are equal.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from ordermill.llm.blocks import (
    ask_buckets, bucket_slices, map_blocks, pack_arrays, pack_sorted, to_blocks, unpack_arrays, unpack_sorted)
from ordermill.llm.bytespans import RangeHashes, chunks, mixed, ranges

GRAM = 20
KEYS_BUCKETS = 16  # buckets whose keys alone are small enough to be looked at together
BETWEEN = 0xFF  # never occurs in UTF-8


def suffix_order(codes: np.ndarray, depth: int) -> np.ndarray:
    """The suffixes of ``codes`` in the order of their first ``depth`` bytes at least."""
    n, bits = len(codes), max(1, int(len(codes)).bit_length())
    index = np.arange(n, dtype=np.uint64)

    def sort(high: np.ndarray, width: int) -> np.ndarray:
        if width + bits <= 64:  # sorting numbers that carry their position is far faster than argsort
            return (np.sort(high << np.uint64(bits) | index) & np.uint64((1 << bits) - 1)).astype(np.int64)
        return np.argsort(high, kind="stable")

    padded = np.concatenate((codes, np.zeros(8, np.uint8))).astype(np.uint64)
    known = 5
    key, width = sum(padded[i: n + i] << np.uint64(8 * (known - 1 - i)) for i in range(known)), 8 * known
    while True:
        order = sort(key, width)
        if known >= depth:
            return order
        ordered = key[order]
        rank = np.empty(n, np.uint64)
        rank[order] = np.cumsum(np.concatenate(([1], ordered[1:] != ordered[:-1]))).astype(np.uint64)
        later = np.concatenate((rank[known:], np.zeros(min(known, n), np.uint64)))
        key, width, known = rank << np.uint64(bits) | later, 2 * bits, 2 * known


def equal_windows(codes: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix order and, for each place in it, whether a new group of equal ``length`` bytes starts.

    Starting from intervals of suffixes with the same first byte, every interval is extended
    backwards by the byte before each suffix. That finds the borders between suffixes with a common
    prefix of 1, 2, 3, ... bytes in turn, and ends at ``length``.
    """
    order = suffix_order(codes, length)
    before = codes[order - 1]  # the transform
    step = np.argsort(before, kind="stable")  # the suffixes one byte longer, in their order
    first = codes[order]
    border = np.concatenate(([True], first[1:] != first[:-1]))
    open_at = np.flatnonzero(~border)
    here, left = step[open_at], step[open_at - 1]
    for _ in range(length - 1):
        if not len(open_at):
            break
        interval = np.cumsum(border, dtype=np.int32)
        parted = interval[here] != interval[left]
        border[open_at[parted]] = True
        open_at, here, left = (x[~parted] for x in (open_at, here, left))
    return order, border


class Strings:
    """The strings that a block's windows travel in.

    For each: ``key`` (the k-gram hash it is filed under), ``content`` (a hash of its bytes), where it
    starts in ``codes``, how many windows it holds, and the row of its document.
    """

    def __init__(self, texts: pa.Table, length: int):
        self.length = length
        self.ids = pc.fill_null(texts["doc_id"], np.iinfo(np.int64).max).to_numpy().astype(np.int64)
        self.texts = [t.as_buffer().to_pybytes() for t in texts["text"].combine_chunks()]
        self.codes = np.frombuffer(bytes([BETWEEN]).join([*self.texts, b""]), np.uint8)
        found, at, row = [], 0, 0
        for run in chunks(self.texts):
            text_ends = np.cumsum([len(t) + 1 for t in run]) - 1
            codes = self.codes[at: at + int(text_ends[-1]) + 1]
            if len(codes) > length:
                found.append(self._of(codes, text_ends, at, row))
            at, row = at + len(codes), row + len(run)
        none = (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
        self.key, self.content, self.start, self.windows, self.row = map(np.concatenate, zip(*found or [none]))

    def _of(self, codes: np.ndarray, text_ends: np.ndarray, at: int, row: int) -> tuple[np.ndarray, ...]:
        hashes = RangeHashes(codes)
        low, size, span = hashes.grams(GRAM), self.length - GRAM + 1, 1
        while 2 * span <= size:
            low, span = np.minimum(low[:-span], low[span:]), 2 * span
        if span < size:
            low = np.minimum(low[: span - size], low[size - span:])
        passed = np.zeros(len(codes) + 1, np.int32)
        passed[text_ends + 1] = 1
        passed = np.cumsum(passed, dtype=np.int32)
        inside = passed[self.length:] == passed[: -self.length]  # windows that cross no text's end
        starts = np.flatnonzero(np.concatenate(([True], (low[1:] != low[:-1]) | (inside[1:] != inside[:-1]))))
        windows = np.diff(np.append(starts, len(low)))
        starts, windows = starts[inside[starts]], windows[inside[starts]]
        return (mixed(low[starts]), hashes.of(starts, starts + windows + self.length - 1), starts + at, windows,
                np.searchsorted(text_ends, starts) + row)

    def only(self, chosen: np.ndarray) -> None:
        for name in ("key", "content", "start", "windows", "row"):
            setattr(self, name, getattr(self, name)[chosen])


def first_owners(strings: list[tuple[np.ndarray, ...]], length: int) -> list[bytes]:
    """For each message of (contents, sizes, owners, bytes): its strings' windows, with the lowest
    document that holds an equal window anywhere in the bucket."""
    contents, sizes, owners = (np.concatenate([s[i] for s in strings]) for i in range(3))
    codes = np.concatenate([s[3] for s in strings])
    distinct, first, same = np.unique(contents, return_index=True, return_inverse=True)
    lowest = np.full(len(distinct), np.iinfo(np.int64).max)
    np.minimum.at(lowest, same, owners)
    starts = (np.cumsum(sizes) - sizes)[first]
    lengths = sizes[first].astype(np.int64)
    text = np.full(int(lengths.sum()) + len(first), BETWEEN, np.uint8)
    new_starts = np.cumsum(lengths + 1) - lengths - 1
    text[ranges(new_starts, lengths)] = codes[ranges(starts, lengths)]
    order, border = equal_windows(text, length)
    groups = np.flatnonzero(border)
    by_place = np.repeat(lowest, lengths + 1)[order]
    owner = np.empty(len(text), np.int64)
    owner[order] = np.repeat(np.minimum.reduceat(by_place, groups), np.diff(np.append(groups, len(text))))
    replies, at = [], 0
    for own, own_sizes, *_ in strings:
        windows = own_sizes.astype(np.int64) - length + 1
        values = owner[ranges(new_starts[same[at: at + len(own)]], windows)]
        runs = np.flatnonzero(np.concatenate(([True], values[1:] != values[:-1])))
        replies.append(pack_arrays(own, windows.astype(np.int32), values[runs], np.diff(np.append(runs, len(values))).astype(np.int32)))
        at += len(own)
    return replies


def repeated_spans(texts: pa.Table, replies: list[bytes], length: int) -> tuple[list[bytes], np.ndarray, np.ndarray]:
    """The texts without the bytes that earlier documents hold, and the number of bytes and of spans removed."""
    strings = Strings(texts, length)
    covered = np.zeros(len(strings.codes) + 1, np.int64)
    if replies:
        parts = [unpack_arrays(r, np.uint64, np.int32, np.int64, np.int32) for r in replies]
        contents, windows, values, runs = (np.concatenate([p[i] for p in parts]) for i in range(4))
        owners = np.repeat(values, runs)
        order = np.argsort(contents)
        at = np.searchsorted(contents, strings.content, sorter=order).clip(max=len(order) - 1)
        strings.only(contents[order[at]] == strings.content)
        at = order[np.searchsorted(contents, strings.content, sorter=order)]
        offsets = np.cumsum(windows, dtype=np.int64) - windows
        earlier = owners[ranges(offsets[at], strings.windows)] < np.repeat(strings.ids[strings.row], strings.windows)
        starts = ranges(strings.start, strings.windows)[earlier]
        covered += np.bincount(starts, minlength=len(covered)) - np.bincount(starts + length, minlength=len(covered))
    removed = np.cumsum(covered)[:-1] > 0
    kept, n_removed, n_spans, start = [], [], [], 0
    for text in strings.texts:
        gone = removed[start: start + len(text)]
        n_removed.append(int(np.count_nonzero(gone)))
        n_spans.append(int(np.count_nonzero(gone[1:] & ~gone[:-1]) + gone[:1].sum()))
        kept.append(strings.codes[start: start + len(text)][~gone].tobytes() if n_removed[-1] else text)
        start += len(text) + 1
    return kept, np.array(n_removed, np.int64), np.array(n_spans, np.int64)


def with_owners(blocks: DataFrame, n_buckets: int, length: int) -> DataFrame:
    """Answer each block with the first owners of those of its windows that may stand elsewhere."""
    def ask_shared(texts: pa.Table) -> Iterator[tuple[int, bytes]]:
        keys, counts = np.unique(Strings(texts, length).key, return_counts=True)
        for bucket, part in bucket_slices(keys, key_buckets):
            yield bucket, pack_arrays(pack_sorted(keys[part]), counts[part] > 1)

    def tell_shared(messages: list[bytes]) -> list[bytes]:
        parts = [unpack_arrays(m, np.uint8, bool) for m in messages]
        parts = [(unpack_sorted(k), twice) for k, twice in parts]
        keys = np.sort(np.concatenate([k for k, _ in parts] + [k[twice] for k, twice in parts]))
        shared = np.append(np.unique(keys[1:][keys[1:] == keys[:-1]]), np.uint64(0))
        return [k[shared[np.searchsorted(shared[:-1], k)] == k].tobytes() for k, _ in parts]

    def ask_owners(texts: pa.Table, answers: list[bytes] | None) -> Iterator[tuple[int, bytes]]:
        strings = Strings(texts, length)
        shared = np.frombuffer(b"".join(answers or []), np.uint64)
        if not len(shared):
            return
        at = np.searchsorted(shared, strings.key).clip(max=len(shared) - 1)
        strings.only(shared[at] == strings.key)
        # equal strings of a block travel once, with the lowest document that holds them
        order = np.lexsort((strings.ids[strings.row], strings.content, strings.key))
        content = strings.content[order]
        strings.only(order[np.concatenate(([True], content[1:] != content[:-1]))])
        sizes = strings.windows + length - 1
        for bucket, part in bucket_slices(strings.key, n_buckets):
            yield bucket, pack_arrays(strings.content[part], sizes[part].astype(np.int32), strings.ids[strings.row[part]],
                                      strings.codes[ranges(strings.start[part], sizes[part])])

    def tell_owners(messages: list[bytes]) -> list[bytes]:
        return first_owners([tuple(unpack_arrays(m, np.uint64, np.int32, np.int64, np.uint8)) for m in messages], length)

    # asking about keys alone takes fewer buckets than sending the strings
    key_buckets = max(8, n_buckets // KEYS_BUCKETS)
    return ask_buckets(ask_buckets(blocks, ask_shared, tell_shared), ask_owners, tell_owners)


def measure_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """What of each document's bytes is covered by ``length`` bytes that start in an earlier document.

    Returns doc_id, n_bytes, n_removed, n_spans and kept_sha256 (of the bytes left). Earlier means a
    smaller doc_id; rows that repeat a doc_id don't cover each other. A null text has no bytes.
    """
    def measure(texts: pa.Table, answers: list[bytes]) -> pa.Table:
        kept, n_removed, n_spans = repeated_spans(texts, answers, length)
        sizes = pc.binary_length(texts["text"]).cast(pa.int64())
        return pa.table({"doc_id": texts["doc_id"], "n_bytes": sizes, "n_removed": n_removed, "n_spans": n_spans,
                         "kept_sha256": [hashlib.sha256(k).hexdigest() for k in kept]})

    return map_blocks(with_owners(*to_blocks(documents), length), measure,
                      "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def remove_repeats(documents: DataFrame, length: int = 50) -> DataFrame:
    """The documents without the passages that earlier ones hold; all columns stay.

    A character that is only partly covered goes too. Documents of which nothing is left are dropped;
    those that were empty before stay.
    """
    others = [c for c in documents.columns if c not in ("doc_id", "text")]

    def cut(texts: pa.Table, answers: list[bytes]) -> pa.Table:
        kept, n_removed, _ = repeated_spans(texts, answers, length)
        left = pa.array([k.decode(errors="ignore") for k in kept], pa.string())
        table = texts.set_column(texts.column_names.index("text"), "text", left)
        return table.filter(pa.array([n == 0 or len(k) > 0 for n, k in zip(n_removed, kept)], pa.bool_()))

    order = documents.select("doc_id", "text", *others)
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in order.schema)
    return map_blocks(with_owners(*to_blocks(documents, others), length), cut, schema).select(*documents.columns)
