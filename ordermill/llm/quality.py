"""A text quality classifier: regularised quadratic discriminant analysis of document statistics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermill.llm.bytespans import RangeHashes, chunks, word_bounds

FEATURES = ("log_bytes", "log_word_bytes", "capitals", "digits", "marks", "bars", "line_ends", "repeats", "marked_words")
_bytes = np.arange(256)
_upper = (_bytes >= 65) & (_bytes <= 90)
_digit = (_bytes >= 48) & (_bytes <= 57)
_letter = _upper | ((_bytes >= 97) & (_bytes <= 122)) | (_bytes >= 128)
_space = np.isin(_bytes, (0, 9, 10, 11, 12, 13, 32))
_mark = ~(_letter | _digit | _space)


def text_statistics(texts: list[bytes]) -> np.ndarray:
    """The FEATURES of each text, one row each; an empty text has zeros."""
    codes = np.frombuffer(b"\0".join([*texts, b""]), np.uint8)
    sizes = np.array([len(t) for t in texts])
    starts = np.concatenate(([0], np.cumsum(sizes + 1)[:-1]))
    count = lambda table: np.add.reduceat(table[codes].astype(np.int64), starts)
    share = lambda table, of: count(table) / (of + 50)  # short texts don't reach extreme shares
    begins, ends = word_bounds(codes, ~_space)
    owner = np.searchsorted(starts, begins, "right") - 1
    n_words = np.bincount(owner, minlength=len(texts))
    per_word = lambda x: np.bincount(owner, weights=x, minlength=len(texts)) / (n_words + 8)
    words = RangeHashes(codes).of(begins, ends)
    repeated = np.zeros(len(words))
    repeated[1:] = (words[1:] == words[:-1]) & (owner[1:] == owner[:-1])
    marked = _mark[codes[ends - 1]]
    letters = count(_letter)
    # square roots and logarithms bring the shares and sizes closer to a normal distribution
    return np.column_stack([
        np.log1p(sizes), np.log1p(per_word(ends - begins)), np.sqrt(share(_upper, letters)), np.sqrt(share(_digit, sizes)),
        np.sqrt(share(_mark, sizes)), np.sqrt(share(_bytes == ord("|"), sizes)), np.sqrt(share(_bytes == 10, sizes)),
        np.sqrt(per_word(repeated)), np.sqrt(per_word(marked))])


def with_statistics(documents: DataFrame) -> DataFrame:
    """doc_id, text_hash and the FEATURES of every document's whole text; a null text counts as empty."""
    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (t.as_buffer().to_pybytes() if t.is_valid else b"" for t in batch.column(1).cast(pa.binary()))
            found = [text_statistics(run) for run in chunks(texts)]
            if found:
                columns = np.concatenate(found).T
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(2), *map(pa.array, columns)], ["doc_id", "text_hash", *FEATURES])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text", F.xxhash64("text")).mapInArrow(
        measure, f"doc_id {kind}, text_hash long, " + ", ".join(f"{f} double" for f in FEATURES))


@dataclass
class Discriminant:
    """For each class a mean, the inverse Cholesky factor of its covariance, and a constant."""

    means: np.ndarray
    factors: np.ndarray
    constants: np.ndarray

    def probability(self, rows: np.ndarray) -> np.ndarray:
        """The probability of class 1 under the two classes' normal densities."""
        log_density = [c - 0.5 * (((rows - m) @ f.T) ** 2).sum(1) for m, f, c in zip(self.means, self.factors, self.constants)]
        return 1 / (1 + np.exp(np.clip(log_density[0] - log_density[1], -700, 700)))


def fit(statistics: DataFrame, labels: DataFrame, shrinkage: float = 0.1) -> Discriminant | None:
    """Fit on all rows whose doc_id has a quality label of 0 or 1; None if a class has no rows.

    Spark adds up the counts, sums and products, so only two small matrices reach the driver. Each
    covariance is drawn towards the pooled one and then its diagonal by ``shrinkage``.
    """
    n = len(FEATURES)
    rows = statistics.join(labels.where("quality in (0, 1)").select("doc_id", "quality"), "doc_id")
    products = [F.sum(F.col(FEATURES[i]) * F.col(FEATURES[j])).alias(f"p{i}_{j}") for i in range(n) for j in range(i + 1)]
    found = {r["quality"]: r for r in rows.groupBy("quality").agg(
        F.count(F.lit(1)).alias("n"), *[F.sum(f).alias(f"s{i}") for i, f in enumerate(FEATURES)], *products).collect()}
    if len(found) < 2:
        return None
    counts = np.array([found[c]["n"] for c in (0, 1)], float)
    means = np.array([[found[c][f"s{i}"] for i in range(n)] for c in (0, 1)]) / counts[:, None]
    raw = np.array([[[found[c][f"p{max(i, j)}_{min(i, j)}"] for j in range(n)] for i in range(n)] for c in (0, 1)])
    own = raw / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled = np.tensordot(counts / counts.sum(), own, 1)
    target = (1 - shrinkage) * pooled + shrinkage * np.diag(np.diag(pooled) + 1e-4)
    roots = np.linalg.cholesky((1 - shrinkage) * own + shrinkage * target + 1e-6 * np.eye(n))
    constants = np.log(counts / counts.sum()) - np.log(np.diagonal(roots, axis1=1, axis2=2)).sum(1)
    return Discriminant(means, np.linalg.inv(roots), constants)


def score_documents(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every document's whole text with a model learned from the labels of four fifths.

    Returns doc_id, held_out (no label of this row was learned from: crc32 of the doc_id modulo 5 is
    0), score (0 to 1) and predicted (1 from ``threshold`` on). Only the text decides the score.
    Where labels of one class are missing altogether, every score is 0.5.
    """
    return score_rows(documents, labels, threshold).drop("text_hash")


def score_rows(documents: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The scores with the text_hash of each row, which tells apart texts that share a doc_id."""
    statistics = with_statistics(documents).checkpoint()
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5
    model = fit(statistics, labels.where(fold != 0))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns[2:]])
            scores = model.probability(rows) if model else np.full(len(rows), 0.5)
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(scores)], ["doc_id", "text_hash", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return statistics.mapInArrow(score, f"doc_id {kind}, text_hash long, score double").select(
        "doc_id", "text_hash", F.coalesce(fold == 0, F.lit(False)).alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
