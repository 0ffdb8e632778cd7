"""Web pages as WARC records in ZIP packages, written and read by Spark tasks.

A package written here holds two stored members: ``archive/data.warc.gz``, with
each record compressed on its own, and ``indexes/index.cdxj``, with a line for
each record that tells its place.  Readers take any number of members below
``archive/`` and ``indexes/``, find them through the central directory and read
records in place, several tasks sharing a large package.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zipfile
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyloom.llm import zip_ranges
from tallyloom.llm.common import as_batch, flat_map_rows, text_bytes, write_table
from tallyloom.session import arrow_uri, fresh_dir

ARCHIVES, INDEXES = "archive/", "indexes/"
ARCHIVE, INDEX = ARCHIVES + "data.warc.gz", INDEXES + "index.cdxj"
PACKAGE_BYTES = 256 << 20
RANGE_BYTES = 4 << 20
RANGES_PER_TASK = 4
COMPRESSION = 4
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def page_urn(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of_urn(urn: str | None) -> int | None:
    """The page's id; null for records that were named in another way."""
    found = re.fullmatch(r"<urn:page:(-?\d+)>", urn or "")
    return int(found[1]) if found else None


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or one that refers to the record of page ``refers_to`` for its payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if refers_to is None else b"")
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": page_urn(page_id),
        "WARC-Date": date,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if url:
        fields["WARC-Target-URI"] = quote(url, safe="%/:?#[]@!$&'()*+,;=~")
    if refers_to is not None:
        fields |= {"WARC-Refers-To": page_urn(refers_to), "WARC-Profile": REVISIT_PROFILE}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + block + b"\r\n\r\n"


def header_fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8").split("\r\n")[1:]
    return {name.strip().lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}


def parse_record(data: bytes) -> tuple:
    """``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload`` of a record.

    Length and digest of a response are those of the payload found; a revisit
    states them for the payload it leaves out.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = header_fields(head)
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    return (
        page_of_urn(fields["warc-record-id"]),
        fields.get("warc-target-uri"),
        fields["warc-type"],
        page_of_urn(fields.get("warc-refers-to")),
        int(header_fields(http)["content-length"]) if revisit else len(payload),
        fields["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        None if revisit else payload,
    )


class Package:
    """One package while it is written; its index waits in memory."""

    def __init__(self, filesystem, folder: str):
        self.name = f"{uuid.uuid4().hex}.wacz"
        self.out = filesystem.open_output_stream(f"{folder}/{self.name}")
        self.zip = zipfile.ZipFile(self.out, "w", zipfile.ZIP_STORED)
        self.archive, self.size, self.index = self.zip.open(ARCHIVE, "w", force_zip64=True), 0, []

    def add(self, url: str | None, data: bytes) -> None:
        packed = gzip.compress(data, COMPRESSION, mtime=0)
        self.archive.write(packed)
        place = {"filename": ARCHIVE, "offset": self.size, "length": len(packed)}
        self.index.append(f"{quote(url or '-')} {json.dumps(place)}\n")
        self.size += len(packed)

    def close(self) -> None:
        self.archive.close()
        self.zip.writestr(INDEX, "".join(self.index))
        self.zip.close()
        self.out.close()


def write_packages(
    pages: DataFrame,
    folder: str | None = None,
    package_bytes: int = PACKAGE_BYTES,
    date: str = "2000-01-01T00:00:00Z",
) -> DataFrame:
    """Write a WARC record for each row of ``pages``; returns ``uri, records`` of each package.

    The payload is ``html`` in UTF-8; null counts as empty.  Of equal payloads
    the one with the largest ``page_id`` is a response and the others revisit
    it.  Rows without ``page_id`` are responses unless a page with an id has
    their payload.  Further columns are left out.  Packages that a lost or
    repeated task leaves behind are not in the result.
    """
    spark = pages.sparkSession
    target = arrow_uri(spark, folder or fresh_dir(spark, "packages"))
    rows = pages.select(F.col("page_id").cast("bigint"), "url", text_bytes("html").alias("payload"))
    rows = rows.withColumn("sha1", F.sha1("payload"))
    repeated = (
        rows.groupBy("sha1")
        .agg(F.max("page_id").alias("newest"), F.count(F.lit(1)).alias("n"))
        .where("n > 1 AND newest IS NOT NULL")
        .select("sha1", "newest")
    )
    refers_to = F.when(~F.col("page_id").eqNullSafe(F.col("newest")), F.col("newest"))
    records = rows.join(repeated, "sha1", "left").select("page_id", "url", "payload", refers_to)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyarrow import fs

        filesystem, root = fs.FileSystem.from_uri(target)
        filesystem.create_dir(root, recursive=True)
        package, done = None, []
        for batch in batches:
            for row in zip(*batch.columns):
                page_id, url, payload, earlier = (value.as_py() for value in row)
                package = package or Package(filesystem, root)
                package.add(url, record(page_id, url, payload, earlier, date))
                if package.size >= package_bytes:
                    package.close()
                    done.append((f"{target}/{package.name}", len(package.index)))
                    package = None
        if package:
            package.close()
            done.append((f"{target}/{package.name}", len(package.index)))
        if done:
            yield as_batch(done, schema)

    schema = pa.schema([("uri", pa.string()), ("records", pa.int64())])
    return write_table(records.mapInArrow(write, "uri string, records long"), "package_list")


def indexed_places(index: bytes) -> Iterator[tuple[str, int, int]]:
    """``filename, offset, length`` of each record in an index, which may be compressed."""
    for line in (gzip.decompress(index) if index.startswith(b"\x1f\x8b") else index).splitlines():
        if line.strip() and not line.startswith(b"!"):  # lines with "!" describe the index itself
            place = json.loads(line[line.index(b" {") :])
            yield place["filename"], int(place["offset"]), int(place["length"])


def record_places(source) -> dict[int, int]:
    """Length by offset in the package of every record that its indexes list."""
    found = {m.name: m for m in zip_ranges.members(source)}
    starts, places = {}, {}
    for name, member in found.items():
        # Files named .idx list the parts of a compressed index, not records.
        if not name.startswith(INDEXES) or name.endswith(("/", ".idx")):
            continue
        for filename, offset, length in indexed_places(source.read_at(member.size, zip_ranges.data_offset(source, member))):
            if filename not in starts:
                archive = found[filename if filename.startswith(ARCHIVES) else ARCHIVES + filename]
                starts[filename] = zip_ranges.data_offset(source, archive)
            places[starts[filename] + offset] = length
    return places


def whole_records(places: dict[int, int]) -> Iterator[tuple[int, list[int]]]:
    """Offset and record lengths of stretches of neighbouring records."""
    at, end, lengths = 0, 0, []
    for begin, length in sorted(places.items()):
        if lengths and (begin != end or end - at >= RANGE_BYTES):
            yield at, lengths
            lengths = []
        at = at if lengths else begin
        end = begin + length
        lengths.append(length)
    if lengths:
        yield at, lengths


def record_ranges(packages: DataFrame) -> DataFrame:
    """``uri, offset, lengths``: stretches of a few megabytes of records in each package."""

    def make():
        from pyarrow import fs

        def locate(uri: str):
            filesystem, path = fs.FileSystem.from_uri(uri)
            with filesystem.open_input_file(path) as source:
                places = record_places(source)
            for at, lengths in whole_records(places):
                yield uri, at, lengths

        return locate

    each_package = packages.select("uri").repartitionByRange(max(1, packages.count()), "uri")
    return flat_map_rows(each_package, make, "uri string, offset long, lengths array<long>")


def read_packages(packages: DataFrame, with_payload: bool = True) -> DataFrame:
    """``page_id, url, record_type, refers_to, payload_bytes, payload_digest, payload`` of each record.

    ``payload`` is null for revisits, and for all records if it isn't wanted.
    """

    def make():
        from pyarrow import fs

        def read(uri: str, offset: int, lengths: list[int]):
            filesystem, path = fs.FileSystem.from_uri(uri)
            with filesystem.open_input_file(path) as source:
                data = memoryview(source.read_at(sum(lengths), offset))
            for length in lengths:
                *fields, payload = parse_record(gzip.decompress(data[:length]))
                yield *fields, payload if with_payload else None
                data = data[length:]

        return read

    ranges = write_table(record_ranges(packages), "record_ranges")
    return flat_map_rows(
        ranges.repartition(ranges.count() // RANGES_PER_TASK + 1),
        make,
        "page_id long, url string, record_type string, refers_to long, "
        "payload_bytes long, payload_digest string, payload binary",
    )
