"""Web archives (WARC): one gzip member per record, written and read in sequence."""

from __future__ import annotations

import datetime as dt
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradeweave.llm.files import open_input, read_files, write_files
from tradeweave.llm.tables import read, stored
from tradeweave.llm.texts import SLICE_BYTES

#: Payloads shorter than this are always stored, never referred to.
LEAST_SHARED_BYTES = 100
READ_BYTES = 1 << 16
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD = "urn:page:"


def _digest(data: bytes) -> str:
    return f"sha256:{hashlib.sha256(data).hexdigest()}"


def record_bytes(key: object, url: str | None, payload: bytes, refers_to: object, date: str) -> bytes:
    """One record as a gzip member: a response, or a revisit without its payload.

    The HTTP header's Content-Length states the full payload's size in both.
    """
    revisit = refers_to is not None
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{_RECORD}{'' if key is None else quote(str(key), safe='')}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "", safe=":/?#[]@!$&'()*+,;=%~"),
        "Content-Type": "application/http; msgtype=response",
        "WARC-Payload-Digest": _digest(payload),
        "WARC-Block-Digest": _digest(block),
        "Content-Length": len(block),
    }
    if revisit:
        fields |= {"WARC-Profile": REVISIT_PROFILE, "WARC-Refers-To": f"<{_RECORD}{quote(str(refers_to), safe='')}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode() + block + b"\r\n\r\n") + packer.flush()


def members(file: pa.NativeFile) -> Iterator[bytes]:
    """Decompress a file of gzip members, reading a bounded piece at a time."""
    data = file.read(READ_BYTES)
    while data:
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            if not data:
                raise ValueError("the archive ends inside a record")
            parts.append(unpacker.decompress(data))
            data = unpacker.unused_data if unpacker.eof else file.read(READ_BYTES)
        yield b"".join(parts)
        data = data or file.read(READ_BYTES)


def _fields(lines: list[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines if line)
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def parse_record(data: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """WARC fields, HTTP fields and payload; raises if length or digest is wrong."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.split(b"\r\n")
    if not found or not version.startswith(b"WARC/"):
        raise ValueError("not a WARC record")
    warc = _fields(lines)
    length = int(warc["content-length"])
    block = rest[:length]
    if len(block) < length or rest[length:] != b"\r\n\r\n":
        raise ValueError("a record's length differs from its Content-Length")
    if _digest(block) != warc["warc-block-digest"]:
        raise ValueError("a record's block doesn't match its digest")
    http, _, payload = block.partition(b"\r\n\r\n")
    if warc["warc-type"] == "response" and _digest(payload) != warc["warc-payload-digest"]:
        raise ValueError("a payload doesn't match its digest")
    return warc, _fields(http.split(b"\r\n")[1:]), payload


def _key(field: str | None) -> str | None:
    return unquote(field.strip("<>").removeprefix(_RECORD)) or None if field else None


def write_archives(pages: DataFrame, key: str, url: str, payload: str, date: str | None = None) -> DataFrame:
    """Write one record per row to archives in the shared folder; returns their list.

    Of rows with equal payloads of at least 100 bytes, those with the smallest key
    are stored as responses and the others refer to it. Null payloads are empty.
    Rows with a null key refer to an equal payload's smallest key if there is one.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    body = F.coalesce(F.col(payload).cast("binary"), F.lit(b""))
    rows = pages.select(F.col(key).alias("key"), F.col(url).cast("string").alias("url"), body.alias("body")).withColumn("digest", F.sha2("body", 256))
    large = rows.where(F.octet_length("body") >= LEAST_SHARED_BYTES).select("key", "digest")
    firsts = large.groupBy("digest").agg(F.min("key").alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    # Written, so that Spark can split the copies of one payload over many tasks.
    firsts = stored(firsts, "shared-payloads")
    again = large.join(firsts, "digest").where("key is null or key > first").distinct().select(F.col("key").alias("k"), F.col("digest").alias("d"), "first")
    marked = rows.join(again, F.col("key").eqNullSafe(F.col("k")) & (F.col("digest") == F.col("d")), "left").select("key", "url", "body", "first")

    def write(out: pa.NativeFile, batches: Iterator[pa.RecordBatch]) -> int:
        n = 0
        for batch in batches:
            for i in range(len(batch)):
                out.write(record_bytes(*(batch.column(c)[i].as_py() for c in range(4)), date))
            n += len(batch)
        return n

    return write_files(marked, "archives", ".warc.gz", write)


def read_archives(files: DataFrame, payloads: bool = True) -> DataFrame:
    """Records of listed archives, each checked against its length and digests.

    Columns: key, url, record_type, refers_to, payload_bytes, payload_digest and
    payload (null for revisits, and for all records without ``payloads``).
    """

    def rows(file: dict) -> Iterator[pa.RecordBatch]:
        made, size = [], 0
        with open_input(file["path"]) as opened:
            for data in members(opened):
                warc, http, payload = parse_record(data)
                kind = warc["warc-type"]
                held = payload if payloads and kind == "response" else None
                made.append((_key(warc["warc-record-id"]), unquote(warc["warc-target-uri"]), kind, _key(warc.get("warc-refers-to")), int(http["content-length"]), warc["warc-payload-digest"].partition(":")[2], held))
                size += len(held or b"") + 500
                if size > SLICE_BYTES:
                    yield _batch(made)
                    made, size = [], 0
        if made:
            yield _batch(made)

    return read_files(files, rows, "key string, url string, record_type string, refers_to string, payload_bytes long, payload_digest string, payload binary")


def _batch(made: list[tuple]) -> pa.RecordBatch:
    kinds = [pa.string()] * 4 + [pa.int64(), pa.string(), pa.binary()]
    names = ["key", "url", "record_type", "refers_to", "payload_bytes", "payload_digest", "payload"]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*made), kinds)], names=names)


def page_archives(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Archive every page, then read the archives back and describe each record."""
    pages = read(spark, tables_dir, "pages")
    found = read_archives(write_archives(pages, "page_id", "url", "html"), payloads=False)
    return found.select(F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type", F.col("refers_to").cast("long").alias("refers_to"))
