import base64
import gzip
import hashlib
import io
import json
import zipfile
from collections import defaultdict

import pyarrow as pa
import pytest
from pyarrow import fs

from tallyloom.llm import warc, zip_ranges

PAGES = "page_id long, url string, html string, record_type string, payload binary"


def made_up_pages(spark):
    html = [None, "", "<p>a</p>", "<p>a</p>", "é\r\n\r\nWARC/1.1", "x" * 3_000_000, "<p>b</p>", "<p>b</p>", "<p>c</p>"]
    urls = ["http://a.example/ü?q=1 2", None, "", "http://a.example/\r\nWARC-Type: x", *["http://b.example/"] * 5]
    ids = [10, 11, 12, 15, 14, 13, None, 20, None]
    return spark.createDataFrame([(i, u, h, None, None) for i, u, h in zip(ids, urls, html)], PAGES)


def expected_rows(pages):
    groups = defaultdict(list)
    for r in pages.collect():
        groups[(r.html or "").encode()].append(r.page_id)
    for payload, ids in groups.items():
        newest = max((i for i in ids if i is not None), default=None)
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        for i in ids:
            refers_to = None if i == newest else newest
            yield i, "revisit" if refers_to else "response", refers_to, len(payload), digest, None if refers_to else payload


def test_records_come_back_as_written(spark):
    pages = made_up_pages(spark)
    records = warc.read_packages(warc.write_packages(pages))
    got = [
        (r.page_id, r.record_type, r.refers_to, r.payload_bytes, r.payload_digest, r.payload and bytes(r.payload))
        for r in records.collect()
    ]
    expected = [(*row[:5], row[5] or (None if row[5] is None else b"")) for row in expected_rows(pages)]
    assert sorted(map(repr, got)) == sorted(map(repr, expected))


def test_many_small_packages(spark):
    pages = spark.range(40).selectExpr("id AS page_id", "'u' AS url", "string(id) AS html")
    packages = warc.write_packages(pages, package_bytes=1)
    assert packages.count() == 40
    assert sorted(r.page_id for r in warc.read_packages(packages).collect()) == list(range(40))


def test_packages_with_several_archives_and_indexes(spark, scratch_dir):
    def packed(i):
        return gzip.compress(warc.record(i, "http://a.example/", b"page %d" % i, None, "2000-01-01T00:00:00Z"))

    def line(name, offset, length):
        place = {"url": "http://a.example/", "filename": name, "offset": str(offset), "length": str(length)}
        return f"example,a)/ 20000101000000 {json.dumps(place)}\n"

    first, second, third = map(packed, (1, 2, 3))
    foreign = gzip.compress(gzip.decompress(packed(4)).replace(b"<urn:page:4>", b"<urn:uuid:4>"))
    with zipfile.ZipFile(f"{scratch_dir}/other.wacz", "w") as z:
        z.writestr("archive/", b"")
        z.writestr("archive/one.warc.gz", first + second)
        z.writestr("archive/two.warc.gz", third + foreign)
        plain = line("one.warc.gz", len(first), len(second)) + line("one.warc.gz", 0, len(first))
        z.writestr("indexes/one.cdxj", plain)
        z.writestr("indexes/index.idx", '!meta 0 {"format": "cdxj-gzip-1.0"}\n')
        more = line("archive/two.warc.gz", 0, len(third)) + line("two.warc.gz", len(third), len(foreign))
        z.writestr("indexes/two.cdx.gz", gzip.compress(more.encode()))
    packages = spark.createDataFrame([(f"file://{scratch_dir}/other.wacz",)], "uri string")
    got = {(r.page_id, bytes(r.payload)) for r in warc.read_packages(packages).collect()}
    assert got == {(1, b"page 1"), (2, b"page 2"), (3, b"page 3"), (None, b"page 4")}


def test_no_pages(spark):
    assert warc.read_packages(warc.write_packages(made_up_pages(spark).limit(0))).collect() == []


def as_source(data):
    return pa.BufferReader(data)


@pytest.mark.parametrize("zip64", [False, True])
def test_members_are_found_in_place(zip64, monkeypatch):
    if zip64:  # makes zipfile write ZIP64 fields for small files as well
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("a/größe.txt", b"first member")
        z.writestr("b.txt", b"packed" * 9, compress_type=zipfile.ZIP_DEFLATED)
        z.writestr("c.txt", b"")
        z.writestr("d.txt", b"last PK\x05\x06 member")
        z.comment = b"a comment with PK\x05\x06 inside, and some more text"
    source = as_source(out.getvalue())
    found = {m.name: m for m in zip_ranges.members(source)}
    assert list(found) == ["a/größe.txt", "b.txt", "c.txt", "d.txt"]
    for name, content in (("a/größe.txt", b"first member"), ("c.txt", b""), ("d.txt", b"last PK\x05\x06 member")):
        m = found[name]
        assert source.read_at(m.size, zip_ranges.data_offset(source, m)) == content
    with pytest.raises(ValueError, match="compressed"):
        zip_ranges.data_offset(source, found["b.txt"])


def test_other_files_are_refused():
    with pytest.raises(ValueError, match="not a ZIP file"):
        zip_ranges.members(as_source(b"PK\x05\x06 too short"))


def test_packages_are_ordinary_zip_files(spark):
    packages = warc.write_packages(made_up_pages(spark)).collect()
    for p in packages:
        filesystem, path = fs.FileSystem.from_uri(p.uri)
        with filesystem.open_input_file(path) as source, zipfile.ZipFile(source) as z:
            assert z.testzip() is None
            assert z.namelist() == [warc.ARCHIVE, warc.INDEX]
