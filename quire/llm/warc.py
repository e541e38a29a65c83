"""WARC records in ZIP-packaged web archives.

A package is a ZIP file that stores, without further compression, an
``archive/*.warc.gz`` member whose records are gzip members of their own, and
an ``indexes/*.cdxj`` member that names each record's range.  Reading takes
the ZIP directory and the indexes, then fetches records by byte range; nothing
is extracted and no archive is read as a whole by one task.

Files are reached through Arrow file systems, so a package can lie in any
store that Arrow opens.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs as stores
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quire.llm.tables import read, staged, staged_small
from quire.workspace import new_run_folder

#: Payloads of fewer bytes are always stored, equal or not.
MIN_REVISIT_BYTES = 1000
#: A package is closed when it holds so many compressed bytes.
PACKAGE_BYTES = 256 << 20
RECORDS_DATE = "1970-01-01T00:00:00Z"
_REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_DATA, _INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
_READ_AT_ONCE = 8 << 20

PACKAGES = "package string, records long, bytes long"
RANGES = "package string, offset long, length long"
LEFT_OUT = "package string, member string, reason string"
RECORDS = ("page_id long, url string, record_type string, payload binary, payload_bytes long, "
           "payload_digest string, refers_to long")


def _store(path: str) -> tuple[stores.FileSystem, str]:
    return stores.FileSystem.from_uri(re.sub(r"^file:/+", "/", path))


def _header(url: str | None) -> str:
    return re.sub(r"[\x00-\x20\x7f]", lambda m: f"%{ord(m[0]):02X}", url or "")


def _record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """A response, or a revisit that refers to the response with an equal payload."""
    name = lambda i: f"<urn:page:{'' if i is None else i}>"
    digest = "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if refers_to is None else b"")
    lines = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
             f"WARC-Record-ID: {name(page_id)}", f"WARC-Date: {RECORDS_DATE}", f"WARC-Payload-Digest: {digest}",
             "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if url is not None:
        lines.append(f"WARC-Target-URI: {_header(url)}")
    if refers_to is not None:
        lines += [f"WARC-Profile: {_REVISIT}", f"WARC-Refers-To: {name(refers_to)}"]
    return ("\r\n".join(lines) + "\r\n\r\n").encode() + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    pack = zlib.compressobj(3, zlib.DEFLATED, 31)
    return pack.compress(data) + pack.flush()


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Writes ``pages`` (page_id, url, html, refers_to) and returns the packages written.

    Each task writes packages of its own under fresh names, and only those of
    tasks that finished are returned, so a repeated task leaves no double
    records.  Null html is an empty payload.
    """
    def written(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in zip(*(batch.column(c) for c in ("page_id", "url", "html", "refers_to"))))
        row = next(rows, None)
        while row is not None:
            path, lines, size = f"{folder}/{uuid.uuid4().hex}.wacz", [], 0
            store, place = _store(path)
            with store.open_output_stream(place) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(_DATA, "w", force_zip64=True) as member:
                    while row is not None and size < PACKAGE_BYTES:
                        page_id, url, html, refers_to = (x.as_py() for x in row)
                        data = _gzip(_record(page_id, url, (html or "").encode(), refers_to))
                        member.write(data)
                        lines.append(f"{_header(url) or '-'} {RECORDS_DATE[:4]} " + json.dumps(
                            {"filename": _DATA, "offset": size, "length": len(data)}))
                        size += len(data)
                        row = next(rows, None)
                package.writestr(_INDEX, "\n".join(sorted(lines)) + "\n")
            yield pa.RecordBatch.from_pydict({"package": [path], "records": [len(lines)], "bytes": [size]})

    return staged(pages.select("page_id", "url", "html", "refers_to").mapInArrow(written, PACKAGES), "packages")


def _stored(package: zipfile.ZipFile, info: zipfile.ZipInfo) -> tuple[int, int]:
    """Byte range of a stored member's data, past its local header."""
    package.fp.seek(info.header_offset)
    head = package.fp.read(30)
    return info.header_offset + 30 + int.from_bytes(head[26:28], "little") + int.from_bytes(head[28:30], "little"), info.file_size


def _archives(package: zipfile.ZipFile) -> tuple[dict[str, tuple[int, int]], dict[str, str]]:
    """Byte ranges of the archive members that can be read by range, and why the others can't."""
    found, left_out = {}, {}
    for info in package.infolist():
        if not info.filename.startswith("archive/") or info.is_dir() or not info.file_size:
            continue
        if info.compress_type != zipfile.ZIP_STORED:
            left_out[info.filename] = "compressed inside the package"
            continue
        start, size = _stored(package, info)
        package.fp.seek(start)
        if package.fp.read(2) == b"\x1f\x8b":
            found[info.filename] = start, size
        else:
            left_out[info.filename] = "not in gzip members"
    return found, left_out


def _indexed(line: bytes) -> tuple[str, int, int] | None:
    """File, offset and length that an index line names: JSON after the key, or the last columns of the older format."""
    try:
        if b"{" in line:
            entry = json.loads(line[line.index(b"{"):])
            return entry["filename"], int(entry["offset"]), int(entry["length"])
        length, offset, name = line.split()[-3:]
        return name.decode(), int(offset), int(length)
    except (ValueError, KeyError, TypeError):
        return None


def _records_of(file: pa.NativeFile, start: int, size: int) -> Iterator[tuple[int, int]]:
    """Byte ranges of the gzip members in a range, read piece by piece; one that is cut off at the end has none."""
    unpack, first, at, end = zlib.decompressobj(31), start, start, start + size
    while at < end and (data := file.read_at(min(_READ_AT_ONCE, end - at), at)):
        for i in range(0, len(data), 1 << 16):
            rest = data[i : i + (1 << 16)]
            at += len(rest)
            while rest:
                unpack.decompress(rest)
                rest = unpack.unused_data
                if unpack.eof:
                    yield first, at - len(rest) - first
                    unpack, first = zlib.decompressobj(31), at - len(rest)


def locate(packages: DataFrame) -> DataFrame:
    """Byte ranges of all records in ``packages (package)``, from their directories and indexes.

    The central directory, or its ZIP64 form in large packages, gives the
    members.  Indexes may be gzipped, and name a record twice; lines that name
    no record are ignored.  An archive member that no index names is read
    through once, in small pieces, to find its records.  ``left_out`` lists the
    members that cannot be read by range.
    """
    def located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (x for batch in batches for x in batch.column("package").to_pylist()):
            store, place = _store(path)
            with store.open_input_file(place) as file, zipfile.ZipFile(file) as package:
                members, _ = _archives(package)
                seen, found = set(), set()
                for name in package.namelist():
                    if not (name.startswith("indexes/") and name.removesuffix(".gz").endswith((".cdxj", ".cdx"))):
                        continue
                    with package.open(name) as packed:
                        for entry in map(_indexed, gzip.open(packed) if name.endswith(".gz") else packed):
                            member = entry and (entry[0] if "/" in entry[0] else f"archive/{entry[0]}")
                            if member in members:
                                seen.add(member)
                                found.add((members[member][0] + entry[1], entry[2]))
                for name in members.keys() - seen:
                    found.update(_records_of(file, *members[name]))
                found = sorted(found)
                for i in range(0, len(found), 10_000):
                    offsets, lengths = zip(*found[i : i + 10_000])
                    yield pa.RecordBatch.from_pydict({"package": [path] * len(offsets), "offset": offsets, "length": lengths})

    return packages.select("package").mapInArrow(located, RANGES)


def left_out(packages: DataFrame) -> DataFrame:
    """Archive members of ``packages (package)`` that ``locate`` has no ranges for, with the reason."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (x for batch in batches for x in batch.column("package").to_pylist()):
            store, place = _store(path)
            with store.open_input_file(place) as file, zipfile.ZipFile(file) as package:
                if found := _archives(package)[1]:
                    yield pa.RecordBatch.from_pydict({"package": [path] * len(found), "member": list(found), "reason": list(found.values())})

    return packages.select("package").mapInArrow(listed, LEFT_OUT)


def _digest(named: str | None) -> str | None:
    """A SHA-1 in base 32 or hex as lower-case hex; any other digest as it stands."""
    kind, _, value = (named or "").partition(":")
    if kind.lower() == "sha1" and re.fullmatch(r"[A-Za-z2-7]{32}", value):
        return base64.b32decode(value.upper()).hex()
    return value.lower() if kind.lower() == "sha1" else named


def _parsed(record: bytes) -> tuple | None:
    """Fields of a response or revisit record; other kinds have none."""
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in head.decode(errors="replace").split("\r\n")[1:])}
    kind = fields.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = rest[: int(fields["content-length"])].partition(b"\r\n\r\n")
    page = lambda name: int(m[1]) if (m := re.fullmatch(r"<urn:page:(-?\d+)>", fields.get(name, ""))) else None
    if kind == "response":
        size, digest = len(payload), hashlib.sha1(payload).hexdigest()
    else:
        length = re.search(rb"(?i)\r\ncontent-length: *(\d+)", http)
        size, digest, payload = int(length[1]) if length else None, _digest(fields.get("warc-payload-digest")), None
    return page("warc-record-id"), fields.get("warc-target-uri"), kind, payload, size, digest, page("warc-refers-to")


def read_records(ranges: DataFrame) -> DataFrame:
    """The records at ``ranges (package, offset, length)``.

    A revisit has no payload, but the size and digest of the one it refers to,
    as far as its headers tell; digests other than SHA-1 keep their prefix.
    Ranges that follow each other are fetched together, up to a few megabytes.
    """
    names = [x.split()[0] for x in RECORDS.split(", ")]
    kinds = [pa.int64(), pa.string(), pa.string(), pa.binary(), pa.int64(), pa.string(), pa.int64()]

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = sorted(zip(*(batch.column(c).to_pylist() for c in ("package", "offset", "length"))))
            i = 0
            while i < len(spans):
                path, start, length = spans[i]
                end, j = start + length, i + 1
                while j < len(spans) and spans[j][:2] == (path, end) and end - start < _READ_AT_ONCE:
                    end, j = end + spans[j][2], j + 1
                store, place = _store(path)
                with store.open_input_file(place) as file:
                    data = file.read_at(end - start, start)
                cuts = ((at - start, at - start + size) for _, at, size in spans[i:j])
                rows = [row for a, b in cuts if (row := _parsed(zlib.decompress(data[a:b], 31)))]
                for k in range(0, len(rows), 500):
                    columns = zip(*rows[k : k + 500])
                    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)], names)
                i = j

    return ranges.mapInArrow(fetched, RECORDS)


def with_revisits(pages: DataFrame, least: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages`` (page_id, html) with ``refers_to``.

    Of pages with equal html of at least ``least`` bytes, that with the
    largest page_id keeps it and the others refer to it.
    """
    payload = F.encode("html", "UTF-8")
    digest = F.when(F.octet_length("html") >= least, F.sha1(payload))
    pages = pages.withColumn("_digest", digest)
    copies = (pages.where("_digest IS NOT NULL").groupBy("_digest")
              .agg(F.max("page_id").alias("_keeps"), F.count("*").alias("_n")).where("_n > 1").drop("_n"))
    joined = pages.join(staged_small(copies, "copies"), "_digest", "left")
    return (joined.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("_keeps")), F.col("_keeps")))
            .drop("_digest", "_keeps"))


def archive_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Packages all crawled pages and lists the records read back from the packages."""
    pages = with_revisits(read(spark, tables_dir, "pages").select("page_id", "url", "html"))
    packages = write_packages(pages, new_run_folder(spark, "web-archive"))
    ranges = staged(locate(packages.repartition(spark.sparkContext.defaultParallelism)), "record-ranges")
    return read_records(ranges).drop("url", "payload")
