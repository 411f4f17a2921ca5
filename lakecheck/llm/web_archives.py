"""Web archives (WARC) in ZIP packages: write pages into them and read their records by byte ranges.

A package holds WARC files and an index of their records, as web archives are exchanged.  Reading never unpacks it: the
ZIP directory says where the members lie, the index where each record lies in its file, and tasks then read
ranges of neighbouring records, so that one large package is shared between many tasks.  Writing gives each partition
a package of its own.  Pages whose payload another page has as well are stored once; the others refer to it.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import math
import re
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from typing import NamedTuple
from urllib.parse import urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakecheck.llm.joins import checked_broadcast
from lakecheck.llm.zip_members import STORED, PackageWriter, RangeFile, data_start, read_member, read_members

#: Ends every WARC record, and is the line separator with which Spark writes records one after another.
RECORD_END = "\r\n\r\n"
_END = RECORD_END.encode()
_ID = "urn:page:"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
#: Neighbouring records are read together up to this many bytes.
RANGE_BYTES = 8 << 20
#: Bytes of packages that one task reads, about.
TASK_BYTES = 128 << 20
_OUTPUT_BYTES = 8 << 20


# ---------------------------------------------------------------------------
# Writing
# ---------------------------------------------------------------------------


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, written_at: datetime | None = None) -> None:
    """Write a record for each page into packages in ``folder``, which must not exist yet.

    ``pages`` has page_id, url and html; other columns are not read.  The payload is the html in UTF-8, empty if it is
    NULL.  Of the pages with equal payloads of at least ``least_bytes`` bytes, the one with the largest page_id is
    stored as a response and the others as revisits that refer to it.  Smaller payloads are always stored.  Repeated
    rows get a record each.  No pages give no packages.
    """
    payload = F.coalesce("html", F.lit("")).cast("binary")
    pages = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"))
    large = pages.where(F.octet_length("payload") >= least_bytes).groupBy("digest")
    copied = large.agg(F.max("page_id").alias("response_id"), F.count(F.lit(1)).alias("copies"))
    copied = copied.where("copies > 1").select(F.col("digest").alias("copied_digest"), "response_id")
    refers = F.when(F.col("response_id") != F.col("page_id"), F.col("response_id")).alias("refers_to")
    records = pages.join(checked_broadcast(copied), F.col("digest") == F.col("copied_digest"), "left").select(
        F.col("page_id").cast("string"), "url", "payload", "digest", refers.cast("string"))
    date = (written_at or datetime.now(timezone.utc)).strftime("%Y-%m-%dT%H:%M:%SZ")
    parts = records.mapInArrow(lambda batches: _package(batches, date), "part binary")
    # The text writer passes bytes on as they are and ends each row as a record ends.
    parts.select(F.col("part").cast("string")).write.option("lineSep", RECORD_END).option("maxRecordsPerFile", 0).option(
        "compression", "none").text(folder)


def _record(page_id: str | None, url: str | None, payload: bytes, digest: str, refers_to: str | None, date: str) -> bytes:
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    if refers_to is None:
        block += payload
    lines = ["WARC/1.1", f"WARC-Type: {'revisit' if refers_to else 'response'}", f"WARC-Record-ID: <{_ID}{page_id or ''}>",
             f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{digest}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {url}")
    if refers_to:
        lines += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: <{_ID}{refers_to}>"]
    lines += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def _index_key(url: str) -> str:
    """The url with its host's parts in reverse, so that an index in order keeps the pages of a site together."""
    try:
        parts = urlsplit(url)
        host = ",".join(reversed((parts.hostname or "").split(".")))
    except ValueError:
        return url
    return f"{host}){parts.path}{'?' + parts.query if parts.query else ''}".lower()


def _package(batches: Iterable[pa.RecordBatch], date: str) -> Iterator[pa.RecordBatch]:
    """One package: a row for each record, then a row for the index and the directory."""
    package, index, rows, size = PackageWriter(), [], [], 0
    stamp = re.sub("[^0-9]", "", date)
    for batch in batches:
        for at in range(batch.num_rows):
            page_id, url, payload, digest, refers_to = (column[at].as_py() for column in batch.columns)
            # White space and control characters would end the header line.
            url = url and re.sub(r"[\x00-\x20\x7f]", lambda x: f"%{ord(x[0]):02X}", url)
            digest = base64.b32encode(bytes.fromhex(digest)).decode()
            record = _record(page_id, url, payload, digest, refers_to, date)
            head = b"" if index else package.begin("archive/data.warc")
            entry = {"url": url, "digest": f"sha1:{digest}", "offset": package.size, "length": len(record) + len(_END),
                     "filename": "data.warc"}
            index.append(f"{_index_key(url or '')} {stamp} {json.dumps(entry)}")
            package.add(record)
            package.add(_END)
            rows.append(head + record)
            size += len(record)
            if size >= _OUTPUT_BYTES:
                yield pa.record_batch([pa.array(rows, pa.binary())], ["part"])
                rows, size = [], 0
    if index:
        lines = ("\n".join(sorted(index)) + "\n").encode()
        last = package.end() + package.begin("indexes/index.cdxj") + lines
        package.add(lines)
        rows.append(last + package.end() + package.close(comment_size=len(_END)))
        yield pa.record_batch([pa.array(rows, pa.binary())], ["part"])


# ---------------------------------------------------------------------------
# Reading
# ---------------------------------------------------------------------------


class Place(NamedTuple):
    """Where a record lies in its package."""

    offset: int
    length: int


class _OpenFile:
    """A file of any store that pyarrow can reach, read by ranges."""

    def __init__(self, path: str):
        store, inner = FileSystem.from_uri(path)
        self.file = store.open_input_file(inner)

    def size(self) -> int:
        return self.file.size()

    def read_at(self, nbytes: int, offset: int) -> bytes:
        return self.file.read_at(nbytes, offset)


def find_records(file: RangeFile) -> Iterator[Place]:
    """The places of all records of a package, by its indexes; WARC files without one are searched record by record."""
    members = read_members(file)
    archives = {x.name.rsplit("/", 1)[-1]: x for x in members if re.search(r"\.warc(\.gz)?$", x.name)}
    starts = {}
    for name, member in archives.items():
        if member.method != STORED:
            raise ValueError(f"{member.name} is compressed by the package; only stored members can be read by ranges")
        starts[name] = data_start(file, member)
    indexed = set()
    for member in members:
        if re.search(r"\.cdxj?(\.gz)?$", member.name):
            data = read_member(file, member)
            for line in (gzip.decompress(data) if member.name.endswith(".gz") else data).splitlines():
                if b"{" in line:
                    entry = json.loads(line[line.index(b"{") :])
                    name = entry["filename"].rsplit("/", 1)[-1]
                    if name in starts:
                        indexed.add(name)
                        yield Place(starts[name] + int(entry["offset"]), int(entry["length"]))
    for name in archives.keys() - indexed:
        yield from _walk(file, starts[name], starts[name] + archives[name].size, name.endswith(".gz"))


def _walk(file: RangeFile, at: int, end: int, compressed: bool) -> Iterator[Place]:
    while at < end:
        if compressed:
            # Each record is a gzip stream of its own.
            stream, length = zlib.decompressobj(31), 0
            while not stream.eof and at + length < end:
                data = file.read_at(min(1 << 16, end - at - length), at + length)
                left = stream.decompress(data, 1 << 20)
                while left and not stream.eof:
                    left = stream.decompress(stream.unconsumed_tail, 1 << 20)
                length += len(data) - len(stream.unused_data)
        else:
            head, size = b"", 1 << 12
            while _END not in head and len(head) < end - at:
                head = file.read_at(min(size, end - at), at)
                size *= 4
            head = head[: head.index(_END)]
            length = len(head) + len(_END) + int(_headers(head)["content-length"]) + len(_END)
        yield Place(at, length)
        at += length


def _headers(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse_record(data: bytes) -> dict:
    """A record's fields; see :func:`read_archives`."""
    if data[:2] == b"\x1f\x8b":
        data = gzip.decompress(data)
    head, _, rest = data.partition(_END)
    warc = _headers(head)
    payload, http = rest[: int(warc["content-length"])], {}
    if warc.get("content-type", "").replace(" ", "").startswith("application/http"):
        http_head, _, payload = payload.partition(_END)
        http = _headers(http_head)
    kind = warc["warc-type"]
    if kind == "revisit":
        size, digest, payload = http.get("content-length"), warc.get("warc-payload-digest", "").removeprefix("sha1:"), None
    else:
        size, digest = len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {"record_id": warc["warc-record-id"].strip("<>"), "record_type": kind, "target_uri": warc.get("warc-target-uri"),
            "refers_to": (warc.get("warc-refers-to") or "").strip("<>") or None, "payload_digest": digest or None,
            "payload_bytes": None if size is None else int(size), "payload": payload}


_FIELDS = {"record_id": pa.string(), "record_type": pa.string(), "target_uri": pa.string(), "refers_to": pa.string(),
           "payload_digest": pa.string(), "payload_bytes": pa.int64(), "payload": pa.binary()}


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """All records of the ZIP packages in ``folder``, a path or URI that pyarrow can open on every executor.

    Returns record_id, record_type, target_uri, refers_to (record_id of a revisit's response), payload_digest (base32
    SHA-1), payload_bytes and payload.  A revisit has no payload; its digest and size are those of the response.  Size and
    digest of other records are taken from the payload itself.  Fields that a record lacks are NULL.  WARC files may be
    plain or compressed record by record, but must be stored in the package without further compression.  Empty files
    give no rows.
    """
    files = spark.read.format("binaryFile").load(folder).where("length > 0").select("path", "length")
    # The rows between the steps are small, so the bytes behind them decide on the number of tasks.
    size = files.agg(F.coalesce(F.sum("length"), F.lit(0))).first()[0]
    tasks = max(spark.sparkContext.defaultParallelism, math.ceil(size / TASK_BYTES))

    def locate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows: list[tuple] = []
                for place in sorted(find_records(_OpenFile(path))):
                    # A range begins where the last one is full; its records may leave gaps.
                    if not rows or place.offset + place.length - rows[-1][1] > RANGE_BYTES:
                        rows.append((path, place.offset, [], []))
                    rows[-1][2].append(place.offset - rows[-1][1])
                    rows[-1][3].append(place.length)
                if rows:
                    kinds = pa.string(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int64())
                    yield pa.record_batch([pa.array(x, t) for x, t in zip(zip(*rows, strict=True), kinds, strict=True)],
                                          ["path", "start", "offsets", "lengths"])

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                size = row["offsets"][-1] + row["lengths"][-1]
                data = memoryview(_OpenFile(row["path"]).read_at(size, row["start"]))
                found = [parse_record(bytes(data[at : at + length]))
                         for at, length in zip(row["offsets"], row["lengths"], strict=True)]
                yield pa.record_batch([pa.array([x[name] for x in found], kind) for name, kind in _FIELDS.items()],
                                      list(_FIELDS))

    ranges = files.select("path").repartition(tasks, "path").mapInArrow(
        locate, "path string, start long, offsets array<long>, lengths array<long>")
    return ranges.repartition(tasks, "path", "start").mapInArrow(
        read, "record_id string, record_type string, target_uri string, refers_to string, payload_digest string, "
              "payload_bytes long, payload binary")


def page_id(record_id: str) -> Column:
    """The page_id of a record that :func:`write_archives` wrote, from its record_id or refers_to column."""
    return F.expr(f"try_cast(nullif(replace({record_id}, '{_ID}', ''), '') as long)")
