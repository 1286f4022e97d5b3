"""Web archives (WARC 1.1, one gzip member per record), written and read by Spark in parallel.

Reading splits archives of any size: every task scans its byte range for the magic bytes of a
gzip member and owns the members that start inside. The magic can also occur by chance within
compressed data, so a candidate counts only if it decodes to a WARC header and to the end of its
stream; otherwise its bytes continue the member before it, also across a range's border.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MAGIC = b"\x1f\x8b\x08"
RECORD_URN = "urn:x-record:"
FIELDS = ("record_id long, target_uri string, record_type string, refers_to long, "
          "payload_bytes long, payload_digest string, payload binary")


def archive_record(record_id: int, uri: str | None, payload: bytes, refers_to: int | None,
                   date: str, level: int = 3) -> bytes:
    """One compressed record: a response with its payload, or a revisit that names the response."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = (b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            b"Content-Length: %d\r\n\r\n" % len(payload))
    body = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: <{RECORD_URN}{record_id}>", f"WARC-Date: {date}",
             "WARC-Target-URI: " + "".join((uri or "urn:x-unknown").split()),
             f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response"]
    if refers_to is not None:
        lines += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                  f"WARC-Refers-To: <{RECORD_URN}{refers_to}>"]
    head = "\r\n".join([*lines, f"Content-Length: {len(body)}", "", ""]).encode()
    packer = zlib.compressobj(level, zlib.DEFLATED, 31)
    return packer.compress(head + body + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, path: str, date: str = "1970-01-01T00:00:00Z") -> None:
    """Write a record for every row of (record_id, uri, payload) to archive files under ``path``.

    Of the records with equal payloads, the one with the largest id holds the payload and the
    others are revisits that refer to it. Null payloads are empty; a record without an id is always
    a response. Rows that repeat both an id
    and a payload are all written; where that is the largest id, all of them are responses.
    """
    rows = pages.select("record_id", "uri", F.coalesce(F.col("payload").cast("binary"), F.lit(b"")).alias("payload"))
    rows = rows.withColumn("digest", F.sha1("payload"))
    holders = rows.groupBy("digest").agg(F.max("record_id").alias("holder"))
    rows = rows.join(holders, "digest").select(
        "record_id", "uri", "payload", F.when(F.col("record_id") != F.col("holder"), F.col("holder")).alias("refers_to"))

    def compress(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                columns = [c.to_pylist() for c in batch.slice(at, 500).columns]
                members = [archive_record(i, uri, payload, other, date) for i, uri, payload, other in zip(*columns)]
                # the text writer ends each row with the separator, a zero byte; a member ends with the
                # high byte of its length, which is zero below 16 MB. Above that the zero is padding.
                members = [m[:-1] if m[-1] == 0 else m for m in members]
                yield pa.RecordBatch.from_arrays([pa.array(members, pa.binary())], ["value"])

    (rows.mapInArrow(compress, "value binary").select(F.col("value").cast("string"))
     .write.option("lineSep", "\x00").text(path))


class _Members:
    """Puts the fragments between magic bytes together to whole members."""

    def __init__(self) -> None:
        self.open = b""
        self.stray: list[bytes] = []

    @staticmethod
    def _decoded(data: bytes) -> tuple[bytes, bool] | None:
        """The content so far and whether the stream is complete; None if no record starts here."""
        stream = zlib.decompressobj(31)
        try:
            content = stream.decompress(data)
        except zlib.error:
            return None
        return (content, stream.eof) if b"WARC/".startswith(content[:5]) else None

    def add(self, piece: bytes) -> bytes | None:
        """The content of the member that this piece completes, if it does."""
        if self.open:
            if found := self._decoded(self.open + piece):
                self.open = b"" if found[1] else self.open + piece
                return found[0] if found[1] else None
            self.stray.append(self.open)  # it was cut off: the new piece starts afresh
            self.open = b""
        found = self._decoded(piece)
        if found is None:
            self.stray.append(piece)
        elif found[1]:
            return found[0]
        else:
            self.open = piece
        return None

    def rest(self) -> list[bytes]:
        """Pieces that belong to no whole member seen here, in order."""
        left = [*self.stray, *[self.open] * bool(self.open)]
        self.open, self.stray = b"", []
        return left


def parse_record(content: bytes, with_payload: bool) -> tuple:
    """The FIELDS of one record; a response's length and digest are taken from its payload."""
    head, _, body = content.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda urn: None if urn.endswith(":None>") else int(urn[len(RECORD_URN) + 1: -1])
    kind = fields["WARC-Type"]
    if kind == "revisit":
        size = int(next(x for x in http.split(b"\r\n") if x.startswith(b"Content-Length: "))[16:])
        digest, payload = fields["WARC-Payload-Digest"].removeprefix("sha1:"), None
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    refers_to = number(fields["WARC-Refers-To"]) if "WARC-Refers-To" in fields else None
    return (number(fields["WARC-Record-ID"]), fields["WARC-Target-URI"], kind, refers_to, size, digest,
            payload if with_payload else None)


def read_archives(spark: SparkSession, path: str, with_payload: bool = True) -> DataFrame:
    """The records of all archives under ``path``, whose names must not end in a codec's suffix.

    Returns record_id, target_uri, record_type, refers_to, payload_bytes, payload_digest and
    payload (null for revisits). Bytes that belong to no whole record are left out.
    """
    fragments = (spark.read.option("encoding", "ISO-8859-1").option("lineSep", MAGIC.decode("latin-1")).text(path)
                 .select(F.col("value").cast("binary"), F.col("_metadata.file_path"), F.col("_metadata.file_block_start")))

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members, at = _Members(), None
        schema = pa.schema([("record_id", pa.int64()), ("target_uri", pa.string()), ("record_type", pa.string()),
                            ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
                            ("payload", pa.binary()), ("file", pa.string()), ("block", pa.int64()),
                            ("piece", pa.int32()), ("rest", pa.binary())])
        rest = lambda: [(None,) * 7 + (*at, n, piece) for n, piece in enumerate(members.rest())] if at else []
        batched = lambda rows: pa.RecordBatch.from_arrays(
            [pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)
        for batch in batches:
            rows = []
            for value, file, block in zip(*(c.to_pylist() for c in batch.columns)):
                if (file, block) != at:
                    rows += rest()
                    at = (file, block)
                    if block == 0:
                        continue  # what precedes the file's first magic bytes
                if (content := members.add(MAGIC + value)) is not None:
                    rows.append((*parse_record(content, with_payload), None, None, None, None))
            if rows:
                yield batched(rows)
        if rows := rest():
            yield batched(rows)

    def stitch(pieces):
        import pandas as pd

        members = _Members()
        found = [members.add(x) for x in pieces.sort_values(["block", "piece"])["rest"]]
        rows = [parse_record(x, with_payload) for x in found if x is not None]
        return pd.DataFrame(rows, columns=[x.split()[0] for x in FIELDS.split(", ")]).astype({"record_id": "Int64", "refers_to": "Int64"})

    decoded = fragments.mapInArrow(decode, f"{FIELDS}, file string, block long, piece int, rest binary")
    whole = decoded.where("rest is null").drop("file", "block", "piece", "rest")
    # records cut by the border of a byte range right before chance magic bytes: hardly ever any
    return whole.unionByName(decoded.where("rest is not null").groupBy("file").applyInPandas(stitch, FIELDS))


def archive_pages(pages: DataFrame, path: str) -> DataFrame:
    """Archive every page under ``path`` and return what the archives say on reading them back.

    Returns page_id, payload_bytes, payload_digest, record_type and refers_to (the page that
    holds an equal payload). Null html is an empty payload; an empty table gives no rows.
    """
    write_archives(pages.select(F.col("page_id").alias("record_id"), F.col("url").alias("uri"),
                                F.col("html").alias("payload")), path)
    return read_archives(pages.sparkSession, path, with_payload=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to")
