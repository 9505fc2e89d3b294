"""WARC archives of web pages: a writer, and a sequential reader.

Every record is a gzip member of its own, so reading can begin at any of them.
The reader inflates a file piece by piece, finds the end of each record by its
content length, and checks its digests on the way.  Its memory doesn't grow
with a file, nor with a record unless payloads are asked for.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillcast.llm.shared import broadcast_if_small, stored

CHUNK = 1 << 20
MEMBER = b"\x1f\x8b\x08"
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
COLUMNS = (
    "file string, start long, record_type string, record_id string, target_uri string, refers_to string, "
    "payload_bytes long, payload_digest string, problem string, payload binary"
)


def _digest(hashed) -> str:
    return base64.b32encode(hashed.digest()).decode()


def _headers(lines: dict[str, str | None]) -> bytes:
    return "".join(f"{name}: {value}\r\n" for name, value in lines.items() if value is not None).encode()


def page_record(record_id: str, url: str | None, payload: bytes, first: str | None, date: str) -> bytes:
    """One page as a gzip member: a response, or a revisit of the record ``first`` without the payload."""
    http = b"HTTP/1.1 200 OK\r\n" + _headers({"Content-Type": "text/html; charset=utf-8", "Content-Length": str(len(payload))}) + b"\r\n"
    block = http if first else http + payload
    head = _headers({
        "WARC-Type": "revisit" if first else "response",
        "WARC-Record-ID": f"<{record_id}>",
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Date": date,
        "WARC-Profile": SAME_PAYLOAD if first else None,
        "WARC-Refers-To": f"<{first}>" if first else None,
        "WARC-Payload-Digest": "sha1:" + _digest(hashlib.sha1(payload)),
        "WARC-Block-Digest": "sha1:" + _digest(hashlib.sha1(block)),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    })
    pack = zlib.compressobj(6, zlib.DEFLATED, 31)
    return b"".join([pack.compress(b"WARC/1.1\r\n" + head + b"\r\n"), pack.compress(block), pack.compress(b"\r\n\r\n"), pack.flush()])


def write_warc(pages: DataFrame, path: str, least_bytes: int = 0, date: dt.datetime | None = None, file_records: int = 100_000) -> None:
    """Write a record for every row of ``page_id``, ``url`` and ``html`` to files under ``path``.

    The payload is the html in UTF-8, null as empty.  Of pages with equal
    payloads of at least ``least_bytes``, the one with the smallest id is
    written whole and the others as revisits that refer to it.  Rows that share
    that id are all written whole, and so is a payload whose rows have no id.
    The record id is the page id behind ``urn:page:``.  A file gets at most
    ``file_records`` records.
    """
    html = F.coalesce("html", F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", html.alias("payload"), F.sha1(html).alias("digest"))
    size = F.octet_length("payload")
    copies = rows.filter(size >= least_bytes).groupBy(F.col("digest").alias("of")).agg(F.min("page_id").alias("first"), F.count(F.lit(1)).alias("n"))
    copies = stored(copies.filter("n > 1").drop("n"), "copies")
    met = rows.join(broadcast_if_small(copies, 100), F.col("digest") == F.col("of"), "left")
    first = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    text = "string"
    met = met.select(F.coalesce(F.col("page_id").cast(text), F.lit("")).alias("page_id"), "url", "payload", first.cast(text).alias("first"))
    stamp = (date or dt.datetime.now(dt.timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def name(page_id: str | None) -> str | None:
        return None if page_id is None else "urn:page:" + quote(page_id)

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            plain = (batch.column(c).to_pylist() for c in ("page_id", "url", "first"))
            for page_id, url, first, payload in zip(*plain, batch.column("payload")):
                member = page_record(name(page_id), url, payload.as_buffer().to_pybytes(), name(first), stamp)
                # The writer ends each row with a zero byte.  A member nearly always ends with one itself, the top
                # byte of its size; behind others it is padding, which gzip allows between members.
                yield pa.RecordBatch.from_pydict({"member": [member.removesuffix(b"\0")]})

    packed = met.mapInArrow(pack, "member binary").select(F.col("member").cast("string"))
    packed.write.option("lineSep", "\0").option("maxRecordsPerFile", file_records).text(path)


class RecordReader:
    """Takes a record's bytes as they come, and keeps only what is asked for."""

    def __init__(self, keep: bool):
        self.keep, self.head, self.warc, self.http, self.left = keep, b"", None, None, None
        self.block, self.payload, self.size, self.parts, self.tail = hashlib.sha1(), hashlib.sha1(), 0, [], b""

    def _split(self, data: bytes) -> tuple[dict[str, str] | None, bytes]:
        """The header lines, once they are whole, and the bytes behind them."""
        self.head += data
        end = self.head.find(b"\r\n\r\n")
        if end < 0:
            if len(self.head) > CHUNK:
                raise ValueError("header")
            return None, b""
        lines, rest = self.head[:end].decode("utf-8", "replace").split("\r\n"), self.head[end + 4 :]
        self.head = b""
        pairs = (line.partition(":") for line in lines[1:])
        return {"": lines[0], **{name.strip().lower(): value.strip() for name, _, value in pairs}}, rest

    def feed(self, data: bytes) -> None:
        if self.warc is None:
            self.warc, data = self._split(data)
            if self.warc is None:
                return
            if not self.warc[""].startswith("WARC/") or not self.warc.get("content-length", "").isdigit():
                raise ValueError("header")
            self.left = int(self.warc["content-length"])
            if not self.warc.get("content-type", "").startswith("application/http"):
                self.http = {}
        own, self.tail = data[: self.left], self.tail + data[self.left :][:8]
        self.left -= len(own)
        self.block.update(own)
        if self.http is None:
            self.http, own = self._split(own)
        self.payload.update(own)
        self.size += len(own)
        if self.keep:
            self.parts.append(own)

    def row(self) -> dict:
        """The record's columns.  A revisit has the size and digest of the payload that it refers to."""
        if self.warc is None:
            raise ValueError("header")
        warc, http, revisit = self.warc, self.http or {}, self.warc.get("warc-type") == "revisit"
        told, found = warc.get("warc-payload-digest", "").removeprefix("sha1:"), _digest(self.payload)
        problem = None
        if self.left or self.tail != b"\r\n\r\n":
            problem = "length"
        elif warc.get("warc-block-digest", "").removeprefix("sha1:") not in ("", _digest(self.block)) or not revisit and told not in ("", found):
            problem = "digest"
        length = http.get("content-length", "")
        return {
            "record_type": warc.get("warc-type"), "record_id": warc.get("warc-record-id", "").strip("<>"), "target_uri": warc.get("warc-target-uri"),
            "refers_to": warc["warc-refers-to"].strip("<>") if "warc-refers-to" in warc else None,
            "payload_bytes": (int(length) if length.isdigit() else None) if revisit else self.size,
            "payload_digest": told if revisit else found, "problem": problem, "payload": b"".join(self.parts) if self.keep and not revisit else None,
        }


def read_records(source, keep: bool = False) -> Iterator[dict]:
    """All records of an open archive, in order, each with its ``start`` in the file.

    A member that can't be inflated to its end gives a row with only ``start``
    and ``problem``, and reading goes on at the next member behind its start.
    """
    rest, at = b"", 0
    while True:
        rest = rest or source.read(CHUNK)
        if not rest:
            return
        padding = len(rest) - len(rest.lstrip(b"\0"))
        rest, at = rest[padding:], at + padding
        if not rest:
            continue
        start, record, unpack = at, RecordReader(keep), zlib.decompressobj(31)
        try:
            while not unpack.eof:
                rest = rest or source.read(CHUNK)
                if not rest:
                    raise ValueError("truncated")
                data = unpack.decompress(rest, CHUNK)
                left = unpack.unused_data if unpack.eof else unpack.unconsumed_tail
                rest, at = left, at + len(rest) - len(left)
                record.feed(data)
            yield {"start": start, **record.row()}
        except (ValueError, zlib.error) as error:
            yield {"start": start, "problem": str(error) if isinstance(error, ValueError) else "gzip"}
            at = start + 1
            source.seek(at)
            rest = source.read(CHUNK)
            while (found := rest.find(MEMBER)) < 0:
                more = source.read(CHUNK)
                if not more:
                    return
                at += max(len(rest) - 2, 0)
                rest = rest[-2:] + more
            rest, at = rest[found:], at + found


def read_warc(spark: SparkSession, path: str, payloads: bool = False) -> DataFrame:
    """A row for every record of the archives under ``path``, with ``payload`` only if asked for.

    A task reads one file at a time from start to end.  The files must lie where
    every executor reaches them, in a store that pyarrow can open.  ``problem``
    is null for a sound record, else ``length``, ``digest``, ``header``,
    ``gzip`` or ``truncated``.
    """
    listed = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
    files = listed.select(F.col("path").alias("file"), "length").filter("length > 0")
    names = COLUMNS.replace(" string", "").replace(" long", "").replace(" binary", "").split(", ")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64() if n in ("start", "payload_bytes") else pa.binary() if n == "payload" else pa.string() for n in names]

        def batch_of(rows: list[dict]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([r.get(n) for r in rows], k) for n, k in zip(names, kinds)], names=names)

        for batch in batches:
            for file in batch.column("file").to_pylist():
                store, place = FileSystem.from_uri(quote(file, safe="/:@"))
                with store.open_input_file(place) as source:
                    rows, held = [], 0
                    for row in read_records(source, payloads):
                        rows.append({"file": file, **row})
                        held += 1000 + len(row.get("payload") or b"")
                        if held > CHUNK:
                            yield batch_of(rows)
                            rows, held = [], 0
                    yield batch_of(rows)

    dealt = files.repartition(max(spark.sparkContext.defaultParallelism, min(files.count(), 10_000)), "file")
    found = dealt.select("file").mapInArrow(read, COLUMNS)
    return found if payloads else found.drop("payload")
