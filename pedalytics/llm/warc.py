"""Writing pages to WARC archives and reading archives in parallel.

Every record is a gzip member of its own, so a reader can start at any of them. The writer hands
finished members to Spark's text sink, which commits files atomically on every file system that
Spark can write; the sink's line separator is an empty gzip member, so the archive stays a valid
sequence of members. (The sink names the files ``part-*.txt``; their content is ``.warc.gz``.)

The reader cuts files into byte ranges. A task looks for gzip magic from the start of its range,
accepts a place only if a WARC header can be decoded there, and reads every record that starts
inside its range, the last one past its end. Each record therefore belongs to exactly one task.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

GZIP = 31  # zlib's window bits for a gzip member
MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 20
RECORDS = ("path string, offset long, record_type string, record_id string, target_uri string, refers_to string, "
           "payload_bytes long, payload_digest string, payload binary")


class DamagedArchive(ValueError):
    """An archive is cut off, damaged or not compressed record by record."""


def _member(data: bytes) -> bytes:
    packer = zlib.compressobj(6, zlib.DEFLATED, GZIP)
    return packer.compress(data) + packer.flush()


def _record(record_id: str, uri: str | None, refers_to: str | None, digest: str, length: int, payload: bytes, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {length}\r\n\r\n".encode()
    fields = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{record_id}>", f"WARC-Date: {date}"]
    if uri is not None:
        fields.append("WARC-Target-URI: " + re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", uri))
    if refers_to:
        fields += [f"WARC-Refers-To: <{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    fields += [f"WARC-Payload-Digest: sha256:{digest}", "Content-Type: application/http; msgtype=response",
               f"Content-Length: {len(http) + len(payload)}"]
    return "\r\n".join(fields).encode() + b"\r\n\r\n" + http + payload + b"\r\n\r\n"


def write_warc(pages: DataFrame, path: str, min_revisit_bytes: int = 100, id_prefix: str = "urn:page:",
               date: str = "1970-01-01T00:00:00Z") -> None:
    """Write one record per row of page_id, url and html to a new folder of archives.

    Of the pages with equal payloads of at least ``min_revisit_bytes`` bytes, the one with the
    smallest page_id is stored in full, and the others are revisit records that refer to it. A null
    html is an empty payload, a null url is left out, and a row without page_id gets the id
    ``urn:page:null`` and is never referred to. Rows that repeat a page_id are records of their own.
    Other columns are ignored. ``date`` is the capture date of all records.

    Payloads are compared by digest. Only digests take part in the search for copies, so a page that
    makes up much of the table is counted where it is read and joined as small rows; the texts
    themselves move once, by page_id.
    """
    html = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keys = pages.select("page_id", F.octet_length(html).alias("length"), F.sha2(html, 256).alias("digest"))
    large = keys.where((F.col("length") >= min_revisit_bytes) & F.col("page_id").isNotNull())
    copied = large.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    revisits = (large.join(copied, "digest").where(F.col("page_id") != F.col("refers_to"))
                .select("page_id", "digest", "refers_to").distinct())
    # an id may stand on several pages, so the digest has to match as well
    rows = pages.select("page_id", "url", "html", F.sha2(html, 256).alias("digest")).join(revisits, ["page_id", "digest"], "left")

    @F.pandas_udf("binary")
    def member(page_id: pd.Series, url: pd.Series, html: pd.Series, refers_to: pd.Series, digest: pd.Series, length: pd.Series) -> pd.Series:
        return pd.Series([
            _member(_record(i, u, r, d, n, b"" if r else (h or "").encode(), date))
            for i, u, h, r, d, n in zip(page_id, url, html, refers_to, digest, length)])

    named = lambda c: F.concat(F.lit(id_prefix), F.col(c).cast("string"))
    full = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    (rows.select(member(F.coalesce(named("page_id"), F.lit(id_prefix + "null")), "url",
                        F.when(F.col("refers_to").isNull(), F.col("html")), named("refers_to"),
                        "digest", F.octet_length(full)).cast("string").alias("value"))
     .write.option("encoding", "ISO-8859-1").option("lineSep", _member(b"").decode("latin-1")).text(path))


def read_warc(spark: SparkSession, path: str, range_bytes: int = 64 << 20, payloads: bool = True) -> DataFrame:
    """Records of all archives below ``path``, one row each.

    Returns path and offset of the record, record_type, record_id, target_uri and refers_to (without
    angle brackets), payload_bytes, payload_digest (SHA-256 in hex) and payload. The payload is the
    HTTP body, or the whole block of a record that holds no HTTP message. A revisit has a null
    payload; its size and digest are those its headers state. Digests of other records are computed
    from what was read. ``payloads=False`` leaves the payload column null and saves moving it.
    Ranges of ``range_bytes`` are read in parallel; memory is bounded by the largest gzip member. Members
    may hold several records, which then share its offset. A file that is not compressed, cut off or
    damaged anywhere is an error.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "length").where("length > 0")
    ranges = files.select("path", F.explode(F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(range_bytes).cast("long"))).alias("start"))
    spread = ranges.repartition(max(spark.sparkContext.defaultParallelism, int(spark.conf.get("spark.sql.shuffle.partitions"))), "path", "start")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in RECORDS.split(", ")]
        for batch in batches:
            for uri, start in zip(batch["path"].to_pylist(), batch["start"].to_pylist()):
                rows, held = [], 0
                for row in records_in_range(uri, start, start + range_bytes, payloads):
                    rows.append(row)
                    held += len(row[-1] or b"") + 500
                    if held > CHUNK * 8:
                        yield _batch(rows, names)
                        rows, held = [], 0
                yield _batch(rows, names)

    return spread.mapInArrow(read, RECORDS)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    kinds = [pa.string(), pa.int64(), *[pa.string()] * 4, pa.int64(), pa.string(), pa.binary()]
    return pa.record_batch([pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)], names=names)


def records_in_range(uri: str, start: int, end: int, payloads: bool) -> Iterator[tuple]:
    """The records of one archive that start in ``[start, end)``.

    Where a member ends, the next one has to begin, or the archive is damaged. So that no damage is
    taken for a chance find of gzip magic, the member after the range's last is decoded here as well.
    """
    fs, name = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    with fs.open_input_file(name) as file:
        length, at, known = file.size(), start, start == 0
        while at < length and (known or at < end):
            if not known:
                at = _next_magic(file, at, end)
                if at is None:
                    return
            data, size = _decode(file, at)
            if data is None and known:
                raise DamagedArchive(f"{uri} has no whole gzip member with WARC records at byte {at}")
            if data is None:
                at += 1
                continue
            if at >= end:
                return
            for record in _split(data):
                yield (uri, at, *_parse(record, payloads))
            at, known = at + size, True


def _split(data: bytes) -> Iterator[bytes]:
    """The records of a member, one after the other; an empty member has none."""
    at = 0
    while at < len(data):
        block = data.index(b"\r\n\r\n", at) + 4
        end = block + int(_fields(data[at:block])["content-length"])
        yield data[at:end]
        at = end
        while data.startswith(b"\r\n", at):
            at += 2


def _next_magic(file, at: int, end: int) -> int | None:
    while at < end:
        file.seek(at)
        window = file.read(min(CHUNK, end - at) + len(MAGIC) - 1)
        found = window.find(MAGIC)
        if found >= 0:
            return at + found
        if len(window) < len(MAGIC):
            return None
        at += len(window) - len(MAGIC) + 1
    return None


def _decode(file, at: int) -> tuple[bytes | None, int]:
    """Content and size of the member at ``at``; no content if no WARC record or empty member starts there."""
    file.seek(at)
    unpacker, parts, size = zlib.decompressobj(GZIP), [], 0
    while not unpacker.eof:
        chunk = file.read(CHUNK if parts else 1 << 16)
        if not chunk:
            return None, 0
        try:
            part = unpacker.decompress(chunk)
        except zlib.error:
            return None, 0
        size += len(chunk)
        if part:
            parts.append(part)
            if not parts[0].startswith(b"WARC/"[:len(parts[0])]):
                return None, 0
    return b"".join(parts), size - len(unpacker.unused_data)


def _fields(head: bytes) -> dict[str, str]:
    pairs = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in pairs}


def _parse(data: bytes, payloads: bool) -> tuple:
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _fields(head)
    block = rest[:int(warc.get("content-length", len(rest)))]
    http, payload = {}, block
    if warc.get("content-type", "").startswith("application/http"):
        top, _, payload = block.partition(b"\r\n\r\n")
        http = _fields(top)
    link = lambda name: warc[name].strip("<>") if name in warc else None
    if warc.get("warc-type") == "revisit":
        size, digest, payload = int(http.get("content-length", 0)), warc.get("warc-payload-digest", "").removeprefix("sha256:") or None, None
    else:
        size, digest = len(payload), hashlib.sha256(payload).hexdigest()
    return (warc.get("warc-type"), link("warc-record-id"), warc.get("warc-target-uri"), link("warc-refers-to"),
            size, digest, payload if payloads else None)
