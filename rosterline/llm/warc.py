"""Write web pages as WARC archives and read such archives back, chunk by chunk.

A payload is a run of rows: the record it belongs to, the number of the chunk and
its bytes. In the archive, each chunk is one record segment, as the WARC 1.1
standard has it for payloads that are too large for one record. Readers never
hold more than a chunk of a payload: each row comes with the size and the SHA-1
of the payload up to its end, so that the last row of a record tells those of the
whole.

Payloads that were archived already are not stored again. Their records are
``revisit`` records, which name the record that has the payload.

Spark writes and reads the files as text whose lines end in record marks, so they
may lie in any store that Spark knows. They are gzip files, each of which one
task reads from the beginning to the end, which keeps chunks in their order.

Cases: a null payload is empty. Rows without ``record_id`` are archived under an
empty one and are never revisited. Rows that repeat id and payload are archived
each. An empty table gives an archive without records. Extra columns are ignored.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rosterline.llm.corpus import stored

VERSION = b"WARC/1.1\r\n"
RECORD_START = VERSION + b"WARC-Type: "
RECORD_END = b"\r\n\r\n"
CHUNK_BYTES = 1 << 16
BATCH_BYTES = 1 << 24
ID_SCHEME = "page:"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
CHUNKS = {
    "record_id": pa.string(), "record_type": pa.string(), "refers_to": pa.string(), "chunk": pa.int32(), "last": pa.bool_(),
    "payload_bytes": pa.int64(), "payload_digest": pa.string(), "intact": pa.bool_(), "payload": pa.binary(),
}


def with_revisits(pages: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """``pages`` with ``digest`` and with ``refers_to``, the greatest id that has the same payload, where that is another one.

    Payloads below ``min_bytes`` are always stored. Only ids and digests are grouped.
    """
    payload = F.coalesce("payload", F.lit(b""))
    hashed = pages.select("record_id", "uri", payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = stored(hashed.where(F.octet_length("payload") >= min_bytes).select("record_id", "digest"), "warc")
    copied = large.groupBy("digest").agg(F.max("record_id").alias("refers_to"), F.count("record_id").alias("copies")).where("copies > 1")
    revisits = large.join(copied, "digest").where("record_id < refers_to").select("record_id", "digest", "refers_to").distinct()
    return hashed.join(stored(revisits, "warc"), ["record_id", "digest"], "left")


def cuts(payload: bytes, chunk_bytes: int) -> Iterator[memoryview]:
    """The payload in chunks, none of which contains what looks like the start of a record."""
    at, view = 0, memoryview(payload)
    while at < len(payload) or not at:
        end = min(at + chunk_bytes, len(payload))
        mark = payload.find(RECORD_START, at, end)
        end = mark + len(VERSION) if mark >= 0 else end
        yield view[at:end]
        at = end or 1


def header(fields: dict[str, object]) -> bytes:
    """Header lines; white space and control characters inside a value are percent-encoded."""
    safe = lambda v: "".join(c if c > " " else f"%{ord(c):02X}" for c in str(v))
    lines = [f"{name}: {safe(value)}" for name, value in fields.items() if value is not None]
    return VERSION + "\r\n".join(lines).encode() + RECORD_END


def record_segments(row: dict, date: str, chunk_bytes: int) -> Iterator[bytes]:
    """The archive text of one page, segment by segment."""
    name = f"<{ID_SCHEME}{row['record_id']}>"
    shared = {
        "WARC-Record-ID": name,
        "WARC-Date": date,
        "WARC-Target-URI": row["uri"] or "about:blank",
        "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "Payload-Length": len(row["payload"]),
    }
    if row["refers_to"] is not None:
        yield header({"WARC-Type": "revisit", **shared, "WARC-Refers-To": f"<{ID_SCHEME}{row['refers_to']}>", "WARC-Profile": REVISIT_PROFILE, "Content-Length": 0})
        return
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['payload'])}\r\n\r\n".encode()
    segments, size = list(cuts(row["payload"], chunk_bytes)), len(http) + len(row["payload"])
    for number, chunk in enumerate(segments, 1):
        part = {"WARC-Segment-Number": number} if len(segments) > 1 else {}
        if number == len(segments) > 1:
            part["WARC-Segment-Total-Length"] = size
        if number == 1:
            yield header({"WARC-Type": "response", **shared, **part, "Content-Type": "application/http;msgtype=response", "Content-Length": len(http) + len(chunk)}) + http + chunk
        else:
            own = {"WARC-Record-ID": f"<{ID_SCHEME}{row['record_id']}#{number}>", "WARC-Segment-Origin-ID": name, "WARC-Date": date}
            yield header({"WARC-Type": "continuation", **own, **part, "Content-Length": len(chunk)}) + chunk


def write_archives(pages: DataFrame, path: str, min_bytes: int = 1000, chunk_bytes: int = CHUNK_BYTES, date: datetime | None = None) -> None:
    """Archive ``pages`` (``record_id`` of any type that has an order, ``uri``, binary ``payload``) below ``path``, one file per task."""
    stamp = (date or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for i in range(batch.num_rows):
                row = {name: batch[name][i].as_py() for name in batch.schema.names}
                for segment in record_segments(row, stamp, chunk_bytes):
                    held.append(segment)
                    size += len(segment)
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["value"])
                        held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["value"])

    texts = {"record_id": F.coalesce(F.col("record_id").cast("string"), F.lit("")), "refers_to": F.col("refers_to").cast("string")}
    rows = with_revisits(pages, min_bytes).withColumns(texts)
    segments = rows.mapInArrow(run, "value binary").select(F.col("value").cast("string"))
    segments.write.option("lineSep", RECORD_END.decode()).option("compression", "gzip").text(path)


def bare_id(uri: str) -> str:
    return uri[1:-1].removeprefix(ID_SCHEME)


def read_segment(text: bytes) -> tuple[dict[str, str], bytes]:
    """Header fields by lower-case name, and the content."""
    head, _, rest = text.partition(RECORD_END)
    fields = dict(line.split(": ", 1) for line in ("warc-type: " + head.decode()).split("\r\n"))
    fields = {name.lower(): value for name, value in fields.items()}
    size = int(fields["content-length"])
    if len(rest) < size:
        raise ValueError(f"record {fields['warc-record-id']} ends after {len(rest)} of {size} bytes")
    return fields, rest[:size]


def chunk_rows(texts: Iterator[bytes]) -> Iterator[dict]:
    """A row for each chunk of every record, with size and digest of the payload up to there."""
    fields, sha1, size, number = {}, None, 0, 0
    for text in texts:
        own, content = read_segment(text)
        if own["warc-type"] == "continuation":
            number += 1
            if (own.get("warc-segment-origin-id"), own.get("warc-segment-number")) != (fields.get("warc-record-id"), str(number)):
                raise ValueError(f"segment {own['warc-record-id']} doesn't follow the one before it")
        else:
            fields, sha1, size, number = own, hashlib.sha1(), 0, 1
            if own.get("content-type", "").startswith("application/http"):
                content = content.partition(RECORD_END)[2]
        sha1.update(content)
        size += len(content)
        named = fields.get("warc-payload-digest", "")
        named = base64.b32decode(named.removeprefix("sha1:")).hex() if named.startswith("sha1:") else None
        revisit = fields["warc-type"] == "revisit"
        last = "warc-segment-total-length" in own or "warc-segment-number" not in own
        yield {
            "record_id": bare_id(fields["warc-record-id"]),
            "record_type": fields["warc-type"],
            "refers_to": bare_id(fields["warc-refers-to"]) if revisit else None,
            "chunk": number,
            "last": last,
            "payload_bytes": int(fields.get("payload-length", 0)) if revisit else size,
            "payload_digest": named if revisit else sha1.hexdigest(),
            "intact": None if revisit or not last or named is None else sha1.hexdigest() == named,
            "payload": content,
        }


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """The chunk table of all archives below ``path``.

    Columns: record_id, record_type, refers_to, chunk (from 1), last, payload_bytes
    and payload_digest (up to the end of the chunk), intact (on the last chunk:
    whether the digest is the archived one) and payload, which is null unless
    ``payloads`` are asked for. A revisit is one row with the size and digest of
    the payload that it refers to. Archives by others are read too, if every record
    begins with its type; what they don't say is null or, for sizes, 0.
    """
    names = list(CHUNKS)

    def batch_of(rows: list[dict]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([r[n] for r in rows], kind) for n, kind in CHUNKS.items()], names=names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        texts = (text for batch in batches for value in batch["value"] if (text := value.as_py()))
        held, size = [], 0
        for row in chunk_rows(texts):
            size += len(row["payload"]) + 200
            held.append(row if payloads else row | {"payload": None})
            if size >= BATCH_BYTES:
                yield batch_of(held)
                held, size = [], 0
        yield batch_of(held)

    schema = "record_id string, record_type string, refers_to string, chunk int, last boolean, payload_bytes bigint, payload_digest string, intact boolean, payload binary"
    segments = spark.read.option("lineSep", RECORD_START.decode()).text(path)
    return segments.select(F.col("value").cast("binary")).mapInArrow(run, schema)
