"""Score texts with a bigram language model smoothed by deleted interpolation.

A word's probability mixes its frequency after the word before it, its frequency anywhere, and a
uniform share. How much each part counts depends on how often the word before was seen. The
weights come from expectation-maximisation over held-out counts: every training word in turn is
taken out of the counts that predict it.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.blocks import (
    ask_buckets, bucket_slices, map_blocks, pack_arrays, pack_numbers, pack_sorted, to_blocks, unpack_arrays, unpack_numbers, unpack_sorted)
from ordermill.llm.bytespans import RangeHashes, chunks, mixed, word_bounds

HELD_OUT = 2  # documents with this remainder of crc32(doc_id) modulo 7 aren't learned from
SPACES = (9, 10, 11, 12, 13, 32)
LEVELS = 24  # context frequencies by powers of two
STEPS = 64  # probabilities by powers of the square root of two
_is_word = ~np.isin(np.arange(256), SPACES)
_lower = np.arange(256, dtype=np.uint8)
_lower[65:91] += 32
IS_TOKEN = np.uint64(1 << 8)
HASH_BITS = ~np.uint64((1 << 9) - 1)  # 55 bits: of a billion different words, about a dozen pairs would share a key
START, END = (mixed(np.array([n], np.uint64))[0] & HASH_BITS for n in (1, 2))


def token_keys(texts: pa.Table) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Keys of a block's tokens, of those before them and of the pairs, and each token's document.

    Every text ends in an END token. Keys of tokens have the bit IS_TOKEN, those of pairs and the start don't.
    The lowest byte is left out of all keys, since they make up most of what is shuffled.
    """
    keys, owners, at = [], [], 0
    for run in chunks(t.as_buffer().to_pybytes() for t in texts["text"].combine_chunks()):
        codes = _lower[np.frombuffer(b" ".join([*run, b""]), np.uint8)]
        ends_of_texts = np.cumsum([len(t) + 1 for t in run]) - 1
        begins, ends = word_bounds(codes, _is_word)
        owner = np.searchsorted(ends_of_texts, begins)
        last = np.searchsorted(owner, np.arange(len(run)), "right")
        keys.append(np.insert(RangeHashes(codes).of(begins, ends), last, END))
        owners.append(np.insert(owner, last, np.arange(len(run))) + at)
        at += len(run)
    token, owner = (np.concatenate(x) if x else np.zeros(0, np.uint64) for x in (keys, owners))
    token = token & HASH_BITS | IS_TOKEN
    before = np.concatenate(([START], token[:-1])) if len(token) else token
    before[1:][owner[1:] != owner[:-1]] = START
    pair = mixed(before * np.uint64(0x9E3779B97F4A7C15) + token) & HASH_BITS
    return token, before, pair, owner


def is_training(texts: pa.Table) -> np.ndarray:
    return np.array([zlib.crc32(str(i).encode()) % 7 != HELD_OUT for i in texts["doc_id"].to_pylist()], bool)


def count_corpus(blocks: DataFrame, n_buckets: int) -> DataFrame:
    """Answer every block with the training counts of all its tokens, starts and pairs."""
    def question(texts: pa.Table) -> Iterator[tuple[int, bytes]]:
        token, before, pair, owner = token_keys(texts)
        training = is_training(texts)[owner]
        starts = before[(before & IS_TOKEN) == 0]
        every = np.concatenate([token, pair, starts])
        weights = np.concatenate([training, training, training[(before & IS_TOKEN) == 0]])
        keys, at = np.unique(every, return_inverse=True)
        counts = np.bincount(at, weights=weights, minlength=len(keys)).astype(np.int64)
        for bucket, part in bucket_slices(keys, n_buckets):
            yield bucket, pack_arrays(pack_sorted(keys[part]), pack_numbers(counts[part]))

    def answer(messages: list[bytes]) -> list[bytes]:
        parts = [unpack_arrays(m, np.uint8, np.uint8) for m in messages]
        keys = np.concatenate([unpack_sorted(k) for k, _ in parts])
        counts = np.concatenate([unpack_numbers(c) for _, c in parts])
        distinct, at = np.unique(keys, return_inverse=True)
        totals = np.bincount(at, weights=counts).astype(np.int64)
        tokens = totals[(distinct & IS_TOKEN) > 0]
        # the first reply also carries how many tokens the bucket has seen, and how many kinds
        seen = np.array([tokens.sum(), np.count_nonzero(tokens)], np.int64)
        replies = np.split(totals[at], np.cumsum([len(c) // 8 for _, c in parts])[:-1])
        return [(seen if n == 0 else seen * 0).tobytes() + pack_numbers(r).tobytes() for n, r in enumerate(replies)]

    return ask_buckets(blocks, question, answer)


def looked_up(texts: pa.Table, answers: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """For each token of a block the counts of it, of its context and of both, and its document."""
    token, before, pair, owner = token_keys(texts)
    keys = np.unique(np.concatenate([token, pair, before[(before & IS_TOKEN) == 0]]))
    counts = np.concatenate([unpack_numbers(np.frombuffer(a, np.uint8, offset=16)) for a in answers]).astype(np.int64)
    of = lambda wanted: counts[np.searchsorted(keys, wanted)]
    return of(token), of(before), of(pair), owner


def mixture_weights(cells: np.ndarray, counts: np.ndarray, uniform: float, rounds: int = 50) -> np.ndarray:
    """Weights of pair, token and uniform probability for each level, by expectation-maximisation."""
    level, pair, token = np.unravel_index(cells, (LEVELS, STEPS, STEPS))
    probability = lambda step: np.where(step == STEPS - 1, 0.0, 2.0 ** (-step / 2))
    parts = np.column_stack([probability(pair), probability(token), np.full(len(cells), uniform)])
    weights = np.full((LEVELS, 3), 1 / 3)
    for _ in range(rounds):
        share = parts * weights[level]
        share *= (counts / share.sum(1))[:, None]
        # one count for each part keeps a level that was never seen at equal weights
        weights = np.column_stack([np.bincount(level, weights=s, minlength=LEVELS) for s in share.T]) + 1.0
        weights /= weights.sum(1, keepdims=True)
    return weights


def _level(context: np.ndarray) -> np.ndarray:
    return np.minimum(np.log2(np.maximum(context, 1)).astype(np.int64), LEVELS - 1)


def score_texts(documents: DataFrame) -> DataFrame:
    """The log10 probability of every whole text under a model of the training documents.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (single words with one
    added to each count) and score. A null or empty text has one token, its end. Without any
    training document, each token gets what the uniform share alone gives it.
    """
    blocks, n_buckets = to_blocks(documents)
    counted = count_corpus(blocks, n_buckets).checkpoint()  # read three times

    def seen(texts: pa.Table, answers: list[bytes]) -> pa.Table:
        both = np.sum([np.frombuffer(a, np.int64, 2) for a in answers], 0)
        return pa.table({"tokens": [int(both[0])], "kinds": [int(both[1])]})

    total, kinds = map_blocks(counted, seen, "tokens long, kinds long").agg(
        F.coalesce(F.sum("tokens"), F.lit(0)), F.coalesce(F.sum("kinds"), F.lit(0))).first()
    uniform = 1 / (kinds + 1)

    def held_out_cells(texts: pa.Table, answers: list[bytes]) -> pa.Table:
        token, context, pair, owner = looked_up(texts, answers)
        known = is_training(texts)[owner]
        token, context, pair = (x[known] - 1 for x in (token, context, pair))
        step = lambda part, of: np.where(part > 0, np.minimum(np.rint(-2 * np.log2(np.maximum(part, 1) / np.maximum(of, 1))), STEPS - 2), STEPS - 1)
        cells = np.ravel_multi_index([x.astype(np.int64) for x in (_level(context), step(pair, context), step(token, total - 1))],
                                     (LEVELS, STEPS, STEPS))
        cells, counts = np.unique(cells, return_counts=True)
        return pa.table({"cell": cells, "n": counts})

    # at most LEVELS * STEPS**2 cells, however large the corpus
    cells = map_blocks(counted, held_out_cells, "cell long, n long").groupBy("cell").agg(F.sum("n")).collect()
    weights = mixture_weights(np.array([c[0] for c in cells], np.int64), np.array([c[1] for c in cells], float), uniform)

    def score(texts: pa.Table, answers: list[bytes]) -> pa.Table:
        token, context, pair, owner = looked_up(texts, answers)
        w = weights[_level(context)]
        mixed_parts = w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * token / max(total, 1) + w[:, 2] * uniform
        # what a context never seen leaves over goes to the other parts
        mixed_parts /= np.where(context > 0, 1.0, 1 - w[:, 0])
        n = len(texts)
        add = lambda x: np.bincount(owner.astype(np.int64), weights=x, minlength=n)
        return pa.table({
            "doc_id": texts["doc_id"], "held_out": ~is_training(texts),
            "n_tokens": add(np.ones(len(token))).astype(np.int64), "n_known": add(token > 0).astype(np.int64),
            "train_tokens": np.full(n, total, np.int64), "base_score": add(np.log10((token + 1) / (total + kinds + 1))),
            "score": add(np.log10(mixed_parts))})

    kind = documents.schema["doc_id"].dataType.simpleString()
    return map_blocks(counted, score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, "
                                      "train_tokens long, base_score double, score double")
