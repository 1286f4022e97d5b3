"""Pack tokenized documents into training sequences of equal length and similar cost."""

from __future__ import annotations

import os
import zlib
from array import array
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

END_ID = 2
GROUP_TOKENS = 1 << 20  # packed together: 256 sequences of 4096
ATTENTION = 1 / 24576  # cost of a token pair's attention, in costs of one token's other work
CACHED_WORDS = 400_000
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"  # the tokenizer keeps a row of these in one piece, but for an apostrophe
PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"


def _visible_bytes() -> list[str]:
    """How byte-level vocabularies write each byte: printable ones as they are, others from U+0100."""
    printable = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    shifted = iter(range(256, 512))
    return [chr(b) if b in printable else chr(next(shifted)) for b in range(256)]


class _Memory(dict):
    """Remembers what a function gave for each key."""

    def __init__(self, function: Callable[[str], bytes]):
        self.function = function

    def __missing__(self, key: str) -> bytes:
        found = self[key] = self.function(key)
        return found


class WordEncoder:
    """Encodes texts word by word and remembers the words, since the vocabulary never joins words.

    The result equals encoding whole texts. The memory is emptied when it holds CACHED_WORDS.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.visible = _visible_bytes()
        self.forget()

    def forget(self) -> None:
        self.words, self.parts = _Memory(self._word), _Memory(self._part)

    def _part(self, part: str) -> bytes:
        """Ids of lower-case letters, or of marks, that the tokenizer never splits further."""
        text = part if part.isascii() else "".join(map(self.visible.__getitem__, part.encode()))
        return array("I", [t.id for t in self.tokenizer.model.tokenize(text)]).tobytes()

    def _word(self, word: str) -> bytes:
        stem = word.rstrip(MARKS)
        if stem.isalpha() and (stem.isascii() or max(stem) < "İ"):
            # plain letters: ask the model for the lower-case stem alone, which many words share
            return self.parts[stem.lower()] + self.parts[word[len(stem):]]
        return array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of the text as little-endian 32-bit numbers."""
        if len(self.words) > CACHED_WORDS:
            self.forget()
        return b"".join(map(self.words.__getitem__, text.replace("\n", " ").split(" ")))


def assign(lengths: list[int], rooms: list[int]) -> list[tuple[int, int, int, int]]:
    """Distribute pieces over sequences: (piece, start, length, sequence) for each part.

    The rooms must hold all lengths exactly. Pieces go in descending length, each to the sequence of
    lowest cost (linear and quadratic) that has room; one that fits nowhere is cut to fill the
    emptiest sequence.
    """
    room, cost = np.array(rooms), np.zeros(len(rooms))
    waiting = sorted(((n, -i, 0) for i, n in enumerate(lengths) if n), reverse=True)
    parts = []
    for n, i, start in waiting:
        while n:
            fits = room >= n
            to = int(np.where(fits, cost, np.inf).argmin()) if fits.any() else int(room.argmax())
            part = min(n, int(room[to]))
            parts.append((-i, start, part, to))
            room[to] -= part
            cost[to] += part + ATTENTION * part * part
            n, start = n - part, start + part
    return parts


def pack_documents(documents: DataFrame, tokenizer: str | None = None, length: int = 4096) -> DataFrame:
    """Tokenize every document whole, add an end id, and pack all ids into sequences of ``length``.

    ``tokenizer`` is the path of a tokenizers file on the driver; by default word_bpe_49k.json in
    $TOKENIZER_DIR. Returns a row per piece: doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id and offset. Every task packs its own documents in groups of GROUP_TOKENS, and passes
    what doesn't fill a sequence to the next group. Its last ids fill sequences of powers of two, so
    nothing is padded. A null or empty text has only the end id. Repeated rows are packed each.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    with open(path, encoding="utf-8") as file:
        definition = documents.sparkSession.sparkContext.broadcast(file.read())
    end = END_ID.to_bytes(4, "little")

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = WordEncoder(definition.value)
        next_id = TaskContext.get().partitionId() << 40
        waiting: list[tuple] = []  # doc_id, start, ids, all tokens of the document

        def packed(rooms: list[int]) -> pa.RecordBatch:
            nonlocal next_id
            used, rows = [0] * len(rooms), []
            for piece, start, n, to in assign([len(p[2]) // 4 for p in waiting], rooms):
                doc_id, first, ids, total = waiting[piece]
                rows.append((doc_id, first + start, n, zlib.crc32(memoryview(ids)[4 * start: 4 * (start + n)]), total,
                             next_id + to, used[to]))
                used[to] += n
            next_id += len(rooms)
            names = [x.split()[0] for x in PIECES.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)], names)

        size = 0
        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                ids = encoder.encode(text.as_py() or "") + end
                waiting.append((doc_id.as_py(), 0, ids, len(ids) // 4))
                size += len(ids) // 4
                if size >= GROUP_TOKENS:
                    over, (doc_id, _, ids, total) = size % length, waiting[-1]
                    # the document that filled the group is cut, or waits whole if it is too short
                    over = min(over, total)
                    waiting[-1] = (doc_id, 0, ids[: 4 * (total - over)], total)
                    rest = (size - over) % length
                    yield packed([length] * ((size - over) // length) + [1 << b for b in range(rest.bit_length()) if rest >> b & 1])
                    waiting, size = ([(doc_id, total - over, ids[4 * (total - over):], total)] if over else []), over
        if size:
            yield packed([length] * (size // length) + [1 << b for b in range(length.bit_length()) if size % length >> b & 1])

    return documents.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(pack, PIECES)
