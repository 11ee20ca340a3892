"""Web archives (WARC): pages are written as records and read back as a table of chunks.

An oversized payload is never one value: it is stored as a record and its
continuation records, each of bounded size, and comes back as one row for each
chunk, numbered within its record, with the digest of all bytes up to there.
"""

from __future__ import annotations

import hashlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import datetime, timezone
from urllib.parse import unquote_plus

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.llm.support import LIST_BYTES
from estatelens.operators.joins import broadcast_if_small
from estatelens.sources.workspace import cut_lineage

#: Ends the headers of a record, and the record itself.
END = "\r\n\r\n"
#: Payload bytes that one record, or one row of the chunk table, holds at most.
CHUNK_BYTES = 1 << 20
#: Rows are handed to Spark whenever they hold so many bytes.
HAND_OVER_BYTES = 1 << 23

SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = (
    "record_id string, uri string, record_type string, refers_to string, chunk int, data binary, "
    "payload_bytes long, payload_digest string, last boolean, intact boolean"
)


def sha1_base32(data: Column) -> Column:
    """The SHA-1 digest as archives write it. Ten hex digits are eight digits of base 32."""
    own, usual = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"
    parts = [F.lpad(F.conv(F.substring(F.sha1(data), at, 10), 16, 32), 8, "0") for at in range(1, 41, 10)]
    return F.translate(F.concat(*parts), own, usual)


def _headers(**fields: Column | str) -> Column:
    """Header lines of a record; fields that are null are left out."""
    lines = [
        F.concat(F.lit("\r\n" + name.replace("_", "-") + ": "), value if isinstance(value, Column) else F.lit(value))
        for name, value in fields.items()
    ]
    return F.concat(F.lit("WARC/1.1"), *(F.coalesce(line, F.lit("")) for line in lines), F.lit(END))


def _name(number: Column) -> Column:
    return F.concat(F.lit("<urn:x-record:"), F.url_encode(number.cast("string")), F.lit(">"))


def write_archives(
    pages: DataFrame,
    path: str,
    record_id: str = "page_id",
    uri: str = "url",
    payload: str = "html",
    least_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write a record for each page to gzipped archives in the new folder ``path``.

    Of pages with equal payloads of ``least_bytes`` or more, the one with the
    smallest id is a ``response``; the others are ``revisit`` records that name it
    and hold no payload. A payload of more than ``chunk_bytes`` goes on in
    continuation records right after its own.

    A null payload counts as empty and a null address is left out. Rows that
    repeat the smallest id are responses too; a null id never is the smallest
    unless all are null, and is written as an empty one. An empty table gives
    archives without records. Other columns are ignored.
    """
    data = F.coalesce(F.col(payload), F.lit("")).cast("binary")
    content = F.when(F.octet_length(data) >= least_bytes, F.sha2(data, 256))
    rows = pages.select(F.col(record_id).alias("id"), F.col(uri).alias("uri"), data.alias("data"), content.alias("content"))
    repeated = rows.groupBy("content").agg(F.min("id").alias("first"), F.count("*").alias("copies")).where("copies > 1")
    first = broadcast_if_small(cut_lineage(repeated.where("content is not null").drop("copies"), "repeated-payloads"), LIST_BYTES)
    revisit = F.col("first").isNotNull() & ~F.col("id").eqNullSafe(F.col("first"))
    size = F.octet_length("data")
    pieces = F.transform(
        F.sequence(F.lit(0), F.greatest(F.ceil(size / chunk_bytes).cast("int") - 1, F.lit(0))),
        lambda at: F.substring(F.col("data"), at * chunk_bytes + 1, F.lit(chunk_bytes)),
    )
    records = (
        rows.join(first, "content", "left")
        .select(
            F.coalesce(F.col("id").cast("string"), F.lit("")).alias("id"),
            F.regexp_replace("uri", r"[\x00-\x20\x7F]+", "%20").alias("uri"),
            F.when(revisit, F.col("first")).alias("first"),
            size.alias("size"),
            sha1_base32(F.col("data")).alias("digest"),
            F.when(revisit, F.array(F.lit(b""))).otherwise(pieces).alias("pieces"),
        )
        .select("*", F.size("pieces").alias("parts"), F.posexplode("pieces").alias("part", "piece"))
        .drop("pieces")
    )
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "), F.col("size"), F.lit(END))
    now = datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    several = F.col("parts") > 1
    opening = _headers(
        WARC_Type=F.when(F.col("first").isNull(), "response").otherwise("revisit"),
        WARC_Record_ID=_name(F.col("id")),
        WARC_Date=now,
        WARC_Target_URI=F.col("uri"),
        WARC_Payload_Digest=F.concat(F.lit("sha1:"), F.col("digest")),
        WARC_Refers_To=_name(F.col("first")),
        WARC_Profile=F.when(F.col("first").isNotNull(), SAME_PAYLOAD),
        WARC_Segment_Number=F.when(several, "1"),
        Content_Type="application/http; msgtype=response",
        Content_Length=(F.octet_length(http) + F.octet_length("piece")).cast("string"),
    )
    number = (F.col("part") + 1).cast("string")
    further = _headers(
        WARC_Type="continuation",
        WARC_Record_ID=_name(F.concat(F.col("id"), F.lit("#"), number)),
        WARC_Date=now,
        WARC_Segment_Origin_ID=_name(F.col("id")),
        WARC_Segment_Number=number,
        WARC_Segment_Total_Length=F.when(F.col("part") == F.col("parts") - 1, (F.octet_length(http) + F.col("size")).cast("string")),
        Content_Length=F.octet_length("piece").cast("string"),
    )
    head = F.when(F.col("part") == 0, F.concat(opening, http)).otherwise(further)
    whole = F.concat(head.cast("binary"), F.col("piece")).cast("string")
    # What ends a line here is what ends a record.
    records.select(whole.alias("value")).write.option("lineSep", END).option("compression", "gzip").text(path)


class _Bytes:
    """Bytes that come in blocks, taken from the front."""

    def __init__(self, blocks: Iterator[bytes]) -> None:
        self.blocks, self.held, self.at = blocks, b"", 0

    def _more(self) -> bool:
        block = next(self.blocks, None)
        if block is None:
            return False
        self.held, self.at = self.held[self.at :] + block, 0
        return True

    def until(self, end: bytes) -> bytes | None:
        """What comes before ``end``, which is skipped; None after the last block."""
        while (found := self.held.find(end, self.at)) < 0:
            if not self._more():
                if self.held[self.at :].strip():
                    raise ValueError("an archive ends inside a record")
                return None
        out, self.at = self.held[self.at : found], found + len(end)
        return out

    def take(self, size: int) -> bytes:
        while len(self.held) - self.at < size:
            if not self._more():
                raise ValueError("an archive ends inside a record")
        out, self.at = self.held[self.at : self.at + size], self.at + size
        return out


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def _plain_name(name: str | None) -> str | None:
    return None if name is None else unquote_plus(name.strip("<>").removeprefix("urn:x-record:"))


def archive_chunks(blocks: Iterator[bytes], chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> Iterator[tuple]:
    """The rows of ``CHUNKS`` for the pages among the records of some archives."""
    stream, end = _Bytes(blocks), END.encode()
    record, declared, digest, chunk, passed = (None,), None, hashlib.sha1(), 0, 0
    while (head := stream.until(end)) is not None:
        if not head.strip():
            continue
        fields = _fields(head.lstrip())
        kind, left, size = fields["warc-type"], int(fields["content-length"]), None
        if kind in ("response", "revisit", "resource"):
            record = (_plain_name(fields["warc-record-id"]), fields.get("warc-target-uri"), kind, _plain_name(fields.get("warc-refers-to")))
            declared = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
            digest, chunk, passed = hashlib.sha1(), 0, 0
            if left and fields.get("content-type", "").startswith("application/http"):
                http = stream.until(end) or b""
                left -= len(http) + len(end)
                size = _fields(http).get("content-length")
        elif kind == "continuation":
            if _plain_name(fields["warc-segment-origin-id"]) != record[0]:
                raise ValueError("a continuation record doesn't follow its own record")
        else:
            while left:
                left -= len(stream.take(min(left, chunk_bytes)))
            continue
        if kind == "revisit":
            stream.take(left)
            yield *record, 0, None, None if size is None else int(size), declared, True, None
            continue
        ended = "warc-segment-number" not in fields or "warc-segment-total-length" in fields
        while True:
            piece = stream.take(min(left, chunk_bytes))
            left -= len(piece)
            passed += len(piece)
            digest.update(piece)
            so_far, last = b32encode(digest.digest()).decode(), ended and not left
            yield *record, chunk, piece if with_data else None, passed, so_far, last, so_far == declared if last and declared else None
            chunk += 1
            if not left:
                break


def read_archives(spark: SparkSession, path: str, chunk_bytes: int = CHUNK_BYTES, with_data: bool = True) -> DataFrame:
    """The pages in gzipped archives as a table of chunks.

    A row for each chunk of a payload, numbered from 0 within its record:
    ``record_id``, ``uri``, ``record_type``, ``refers_to`` (the record that a revisit
    repeats), ``chunk``, ``data`` (null unless ``with_data``), ``payload_bytes`` and
    ``payload_digest`` of the payload up to and with this chunk, ``last``, and
    ``intact``: in the last chunk, whether the digest is the one its record states.
    An empty payload has one empty chunk. A revisit has one row without data,
    whose size and digest are those its record states for the whole payload.

    Each file is read by one task from front to end and is never held as a
    whole, nor is a record. Records of other types are passed over.
    """

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.split()[0] for field in CHUNKS.split(", ")]
        end = END.encode()
        frame = lambda rows: pd.DataFrame(rows, columns=names).astype({"payload_bytes": "Int64", "intact": "boolean"})
        rows, size = [], 0
        for row in archive_chunks((end.join([*batch["value"], b""]) for batch in batches), chunk_bytes, with_data):
            rows.append(row)
            size += 200 + len(row[5] or b"")
            if size > HAND_OVER_BYTES:
                yield frame(rows)
                rows, size = [], 0
        yield frame(rows)

    # Gzipped files are never split, so the lines of each come in order.
    return spark.read.option("lineSep", END).text(path).select(F.col("value").cast("binary")).mapInPandas(chunks, CHUNKS)
