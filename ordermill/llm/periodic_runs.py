"""Find stretches of words that repeat with a short period, and collapse them to one period.

A run is a maximal stretch in which words a period apart are equal. Every run holds a Lyndon word as
long as its period, one that is smaller than all its own suffixes, under an order of the words or
under the reverse order. The first phase of Baier's suffix sorting groups positions by the longest
Lyndon word that starts there. So both orders' groups name all possible periods and places, and
extending those to both sides gives the runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_WORDS, LEAST_PERIODS = 24, 3
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def lyndon_lengths(ranks: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word that starts at each position.

    Positions are grouped by their first word. From the highest group down, each group's word is
    final, and it lengthens the words of the closest positions before it in lower groups: these split
    off to new groups right above their old ones. Groups are intervals of ``order``.
    """
    n = len(ranks)
    by_rank = np.argsort(ranks, kind="stable")
    firsts = np.flatnonzero(np.diff(ranks[by_rank], prepend=-np.inf))
    sizes = np.diff(np.append(firsts, n))
    group, place = np.empty(n, np.int64), np.empty(n, np.int64)
    group[by_rank], place[by_rank] = np.repeat(firsts, sizes), np.arange(n)
    end_of, word = np.zeros(n, np.int64), [1] * n  # of the group that starts at each place
    end_of[firsts] = firsts + sizes
    order, group, place, end_of = by_rank.tolist(), group.tolist(), place.tolist(), end_of.tolist()
    before, lengths = list(range(-1, n - 1)), [1] * n
    end = n
    while end:
        start = group[order[end - 1]]
        length = word[start]
        times: dict[int, int] = {}
        for i in sorted(order[start:end]) if end - start > 1 else (order[start],):
            lengths[i] = length
            j = before[i]
            while j >= 0 and group[j] >= start:
                j = before[j]
            before[i] = j
            if j >= 0:
                times[j] = times.get(j, 0) + 1
        end = start
        lower: dict[int, list[tuple[int, int]]] = {}
        for j, n_times in times.items():
            lower.setdefault(group[j], []).append((n_times, j))
        for old, members in lower.items():
            members.sort(reverse=True)
            own, at, last = word[old], end_of[old], 0
            for n_times, j in members:
                if n_times != last:
                    upper, last = at, n_times
                at -= 1
                order[place[j]], place[order[at]] = order[at], place[j]
                order[at], place[j] = j, at
                word[at], end_of[at] = own + n_times * length, upper
                group[j] = at
            if at > old:
                end_of[old] = at
            # the members of one new group share the place where it starts
            for n_times, j in reversed(members):
                if n_times != last:
                    at, last = place[j], n_times
                group[j] = at
    return np.array(lengths)


def repeated_stretches(words: np.ndarray, least_words: int, least_periods: int) -> list[tuple[int, int]]:
    """Where runs can lie: stretches that repeat a gram of words at the distance of a period.

    In a run of at least ``least_words`` words and ``least_periods`` periods, every gram of the size
    used here that starts a period or more before its end occurs again. Chains from each occurrence to
    the next therefore cover the whole run.
    """
    size = -(-least_words * (least_periods - 1) // least_periods)
    n = len(words) - size + 1
    if n < 2:
        return []
    grams, width = words.astype(np.uint64), 1
    while 2 * width <= size:
        grams = (grams[:-width] * np.uint64(0x9E3779B97F4A7C15) + grams[width:]) * np.uint64(0xFF51AFD7ED558CCD)
        grams ^= grams >> np.uint64(32)
        width *= 2
    grams = grams[:n] * np.uint64(0xC4CEB9FE1A85EC53) + grams[size - width: size - width + n]
    order = np.argsort(grams, kind="stable")
    again = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    first, second = order[again], order[again + 1]
    near = second - first <= len(words) // least_periods
    if not near.any():
        return []
    depth = np.zeros(len(words) + 1, np.int64)
    np.add.at(depth, first[near], 1)
    np.add.at(depth, second[near] + size, -1)
    edges = np.flatnonzero(np.diff(np.cumsum(depth) > 0, prepend=False))
    return list(zip(edges[::2].tolist(), edges[1::2].tolist()))


def equal_words(words: np.ndarray, a: int, b: int, step: int) -> int:
    """How many words from ``a`` and ``b`` on are equal, going forward or backward (step 1 or -1)."""
    found, chunk = 0, 32
    room = len(words) - max(a, b) if step > 0 else min(a, b) + 1
    while found < room:
        size = min(chunk, room - found)
        low = found if step > 0 else -found - size + 1
        same = (words[a + low: a + low + size] == words[b + low: b + low + size])[::step]
        if not same.all():
            return found + int(same.argmin())
        found, chunk = found + size, 2 * chunk
    return found


def find_runs(words: np.ndarray, least_words: int = LEAST_WORDS, least_periods: int = LEAST_PERIODS) -> list[tuple[int, int, int]]:
    """All runs (start, length, period) of at least so many words and periods, in this order.

    ``words`` has a number for each word, equal for equal words. ``least_periods`` must be 3 or more.
    """
    runs = set()
    for low, high in repeated_stretches(words, least_words, least_periods):
        part = words[low:high]
        for ranks in (part, -part):
            periods = lyndon_lengths(ranks)
            # of three periods, two in a row start with such a Lyndon word
            at = np.flatnonzero(np.arange(len(part)) + periods < len(part))
            after = at + periods[at]
            at = at[(periods[after] == periods[at]) & (part[after] == part[at])]
            known: dict[int, int] = {}  # the end of the last run of each period
            for i, period in zip((at + low).tolist(), periods[at].tolist()):
                if i + 2 * period <= known.get(period, 0):
                    continue
                start = i - equal_words(words, i - 1, i + period - 1, -1) if i else 0
                end = i + period + equal_words(words, i, i + period, 1)
                if end - start >= 2 * period:
                    known[period] = end
                if end - start >= max(least_words, least_periods * period):
                    runs.add((start, end - start, period))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def collapse_runs(documents: DataFrame) -> DataFrame:
    """Every document's periodic runs, and its text with each run cut to its first period.

    Returns doc_id, n_words, runs (start, length and period in words, by start and period) and text
    (the words left, joined by a space). Runs have at least 24 words and three periods. Words are
    what ASCII white space separates. A null or empty text has no words; repeated rows have a row each.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, found, texts = [], [], []
            for text in batch.column(1):
                words = text.as_buffer().to_pybytes().split()
                numbers: dict[bytes, int] = {}
                coded = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int64)
                counts.append(len(words))
                runs = find_runs(coded)
                found.append([dict(zip(("start", "length", "period"), r)) for r in runs])
                if runs:
                    kept = np.ones(len(words), bool)
                    for start, length, period in runs:
                        kept[start + period: start + length] = False
                    words = [words[i] for i in np.flatnonzero(kept)]
                texts.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(counts, pa.int64()), pa.array(found, pa.list_(RUN)), pa.array(texts, pa.binary()).cast(pa.string())],
                ["doc_id", "n_words", "runs", "text"])

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_words long, runs array<struct<start long, length long, period long>>, text string")


def strongest(runs: Column) -> Column:
    """The run with the most periods; of equal ones the first. Null if there is none."""
    more = lambda best, run: best.isNull() | (run["length"] * best["period"] > best["length"] * run["period"])
    return F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(more(best, run), run).otherwise(best))


def measure_runs(documents: DataFrame) -> DataFrame:
    """Per document: the number of runs, the strongest one, and checksums of all runs and the collapsed text."""
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    rows = collapse_runs(documents).withColumn("best", strongest(F.col("runs")))
    return rows.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), "best.start", "best.length", "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("text", 256).alias("collapsed_sha256"))
