"""Packed web archives: round trips on made-up pages, and packages written by Python's own zipfile."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import json
import os
import re
import zipfile

import pytest

from lakecheck.llm import zip_members
from lakecheck.llm.web_archives import find_records, page_id, parse_record, read_archives, write_archives
from lakecheck.llm.zip_members import data_start, read_member, read_members

SCHEMA = "page_id long, url string, html string, payload int"


class Bytes:
    """A package in memory."""

    def __init__(self, data: bytes):
        self.data = data

    def size(self):
        return len(self.data)

    def read_at(self, nbytes, offset):
        return self.data[offset : offset + nbytes]


def base32_sha1(data: bytes) -> str:
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


PAGES = [(1, "http://a.example/x y\r\nz", "<p>one</p>"), (2, "https://b.example/?q=1", "<p>\r\n\r\nPK\x05\x06 größer</p>"),
         (3, None, "<p>one</p>"), (4, "http://[bad", None), (5, "", ""), (6, "http://a.example/", "<p>one</p>"),
         (7, "http://a.example/", "x" * 300_000), (8, "http://c.example/", "\x00\n\r\n\r\n")]


@pytest.mark.parametrize("least_bytes", [0, 5])
def test_round_trip(spark, tmp_path, least_bytes):
    folder = f"file://{tmp_path}/packages"
    write_archives(spark.createDataFrame([(*x, 0) for x in PAGES], SCHEMA).repartition(3), folder, least_bytes)
    rows = read_archives(spark, folder).withColumns({"page": page_id("record_id"), "response": page_id("refers_to")}).collect()
    got = {r.page: (r.record_type, r.response, r.payload_bytes, r.payload_digest, r.payload) for r in rows}
    assert len(rows) == len(PAGES)
    payloads = {i: (html or "").encode() for i, _, html in PAGES}
    for i, payload in payloads.items():
        last = max(j for j, other in payloads.items() if other == payload)
        response = last == i or len(payload) < least_bytes
        assert got[i] == ("response" if response else "revisit", None if response else last, len(payload),
                          base32_sha1(payload), payload if response else None)
    assert next(r.target_uri for r in rows if r.page == 1) == "http://a.example/x%20y%0D%0Az"


def test_packages_are_valid_zip_files(spark, tmp_path):
    write_archives(spark.createDataFrame([(*x, 0) for x in PAGES], SCHEMA).coalesce(1), f"{tmp_path}/packages")
    name, = (x for x in os.listdir(tmp_path / "packages") if x.startswith("part-"))
    with zipfile.ZipFile(tmp_path / "packages" / name) as package:
        assert package.testzip() is None
        assert package.namelist() == ["archive/data.warc", "indexes/index.cdxj"]
        archive = package.read("archive/data.warc")
    assert len(re.findall(rb"WARC/1\.1\r\n", archive)) == len(PAGES)
    assert archive.endswith(b"\r\n\r\n")


def record(number: int, kind: str = "resource", body: bytes = b"text") -> bytes:
    return (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:x:{number}>\r\nContent-Length: {len(body)}\r\n\r\n"
            .encode() + body + b"\r\n\r\n")


@pytest.mark.parametrize("long_form", [False, True])
@pytest.mark.parametrize("compressed", [False, True])
@pytest.mark.parametrize("indexed", [False, True])
def test_packages_of_other_writers(monkeypatch, long_form, compressed, indexed):
    bodies = [b"a" * 9, b"", b"\r\n\r\n" * 3000, os.urandom(200_000)]
    records = [record(i, body=body) for i, body in enumerate(bodies)]
    stored = [gzip.compress(x) for x in records] if compressed else records
    name = "data.warc.gz" if compressed else "data.warc"
    if long_form:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as package:
        package.writestr("pages/pages.jsonl", "{}", zipfile.ZIP_DEFLATED)
        package.writestr(f"archive/{name}", b"".join(stored))
        if indexed:
            places = [sum(map(len, stored[:i])) for i in range(len(stored))]
            lines = [f"key 2024 {json.dumps({'offset': str(at), 'length': len(x), 'filename': name})}"
                     for at, x in zip(places, stored, strict=True)]
            package.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(lines).encode()), zipfile.ZIP_DEFLATED)
        package.comment = b"made up for this test PK"
    file = Bytes(out.getvalue())
    found = [parse_record(file.read_at(place.length, place.offset)) for place in find_records(file)]
    assert [x["payload"] for x in found] == bodies
    assert [x["record_id"] for x in found] == [f"urn:x:{i}" for i in range(len(bodies))]


def test_damaged_and_compressed_packages_are_named():
    with pytest.raises(ValueError, match="no end of central directory"):
        read_members(Bytes(b"not a package"))
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w", zipfile.ZIP_DEFLATED) as package:
        package.writestr("archive/data.warc", record(1))
    with pytest.raises(ValueError, match="compressed by the package"):
        list(find_records(Bytes(out.getvalue())))


def test_writer_and_reader_of_members_agree():
    package, out = zip_members.PackageWriter(), b""
    for name, data in (("a", b""), ("größe", b"xyz" * 50)):
        out += package.begin(name) + data
        package.add(data)
        out += package.end()
    out += package.close()
    members = read_members(Bytes(out))
    assert [(x.name, read_member(Bytes(out), x)) for x in members] == [("a", b""), ("größe", b"xyz" * 50)]
    assert out[data_start(Bytes(out), members[1]) :].startswith(b"xyz")


def test_no_pages(spark, tmp_path):
    write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0
