"""Rearrange texts for fill-in-the-middle training, with cuts at lines or characters.

A text is cut into prefix, middle and suffix, and the middle moves to the end, where a model learns
to predict it from both sides. Texts stay UTF-8 bytes throughout. Where a cut in characters meets a
position in bytes, a sparse index of the characters that take several bytes converts one into the
other; the stretches of ASCII between them need only addition.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
MARKS = [PREFIX.encode(), SUFFIX.encode(), MIDDLE.encode()]
FIELDS = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


class CharacterIndex:
    """Where the multibyte characters of a UTF-8 text stand, and how many bytes each has beyond one."""

    def __init__(self, codes: np.ndarray):
        self.bytes = np.flatnonzero(codes >= 0xC0)
        lead = codes[self.bytes]
        self.excess = np.concatenate(([0], np.cumsum(1 + (lead >= 0xE0) + (lead >= 0xF0))))
        self.chars = self.bytes - self.excess[:-1]
        self.n_chars = len(codes) - int(self.excess[-1])

    def to_bytes(self, chars: np.ndarray) -> np.ndarray:
        """The byte at which each character (counted from 0) starts."""
        return chars + self.excess[np.searchsorted(self.chars, chars)]

    def to_chars(self, offsets: np.ndarray) -> np.ndarray:
        """The number of characters before each byte; the byte must start a character."""
        return offsets - self.excess[np.searchsorted(self.bytes, offsets)]


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers below 2**32 that the seed and the document's id decide."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    return [int.from_bytes(digest[i: i + 4]) for i in range(0, 16, 4)]


def rearrange(text: bytes, numbers: list[int], unit: str, rate: int, spm_rate: int) -> tuple[int, str, int | None, int | None, bytes]:
    """One text's number of units, form, characters of prefix and middle, and output."""
    codes = np.frombuffer(text, np.uint8)
    index = None
    if unit == "line":
        ends = np.flatnonzero(codes == 10) + 1
        if len(codes) and codes[-1] != 10:
            ends = np.append(ends, len(codes))
        n = len(ends)
    else:
        index = CharacterIndex(codes)
        n = index.n_chars
    if not text or numbers[2] % 100 >= rate or any(mark in text for mark in MARKS):
        return n, "plain", None, None, text
    cuts = np.sort([numbers[0] % (n + 1), numbers[1] % (n + 1)])
    if unit == "line":
        at = np.concatenate(([0], ends))[cuts]
        chars = CharacterIndex(codes[: at[1]]).to_chars(at)
    else:
        at, chars = index.to_bytes(cuts), cuts
    prefix, middle, suffix = text[: at[0]], text[at[0]: at[1]], text[at[1]:]
    if numbers[3] % 100 < spm_rate:
        form, parts = "spm", (MARKS[1], suffix, MARKS[0], prefix, MARKS[2], middle)
    else:
        form, parts = "psm", (MARKS[0], prefix, MARKS[1], suffix, MARKS[2], middle)
    return n, form, int(chars[0]), int(chars[1] - chars[0]), b"".join(parts)


def fill_in_middle(documents: DataFrame, unit: str = "line", rate: int = 100, spm_rate: int = 50, seed: int = 7) -> DataFrame:
    """Every document's text rearranged: doc_id, n, form, prefix_chars, middle_chars and output.

    ``n`` is the number of units ("line" or "char") of the text; cuts fall between units. ``rate``
    percent of the texts are rearranged, and ``spm_rate`` percent of those in the form "spm", with the
    suffix first; the others are "psm". Texts that are empty or hold a mark stay "plain", without
    counts. ``seed`` and the id decide cuts and form, so a rerun gives the same. A null text is empty,
    rows without an id share one draw, and repeated rows are rearranged each.
    """
    if unit not in ("line", "char"):
        raise ValueError(f"unit must be 'line' or 'char', not {unit!r}")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in FIELDS.split(", ")]
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64()]
        for batch in batches:
            rows = [rearrange(text.as_buffer().to_pybytes(), draws(doc_id, seed), unit, rate, spm_rate)
                    for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1))]
            *counts, outputs = zip(*rows) if rows else [()] * 5
            columns = [pa.array(values, kind) for values, kind in zip(counts, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns, pa.array(outputs, pa.binary()).cast(pa.string())], names)

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    return texts.mapInArrow(run, FIELDS)


def restored(output: Column, form: Column) -> Column:
    """The text that ``fill_in_middle`` rearranged to ``output``, which holds each mark once."""
    def between(left: str, right: str) -> Column:
        return F.substring_index(F.substring_index(output, right, 1), left, -1)

    middle = F.substring_index(output, MIDDLE, -1)
    return (F.when(form == "psm", F.concat(between(PREFIX, SUFFIX), middle, between(SUFFIX, MIDDLE)))
            .when(form == "spm", F.concat(between(PREFIX, MIDDLE), middle, between(SUFFIX, PREFIX)))
            .otherwise(output))


def measure_rearranged(documents: DataFrame) -> DataFrame:
    """Every rearranged document's counts, with checksums of its output and of the text restored from it."""
    rows = fill_in_middle(documents)
    return rows.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
