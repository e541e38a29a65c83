"""Web archives with the records, digests and indexes that other tools write.  All records here are made up."""

import gzip
import hashlib
import json
import random
import zipfile

from quire.llm import warc


def record(kind, block, **fields):
    lines = ["WARC/1.0", f"WARC-Type: {kind}", f"Content-Length: {len(block)}",
             *(f"{k.replace('_', '-')}: {v}" for k, v in fields.items())]
    return gzip.compress("\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")


def test_other_records_digests_and_indexes(spark, tmp_path):
    page = random.Random(1).randbytes(300_000)
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n"
    digest = hashlib.sha1(b"a").hexdigest()
    first = [record("warcinfo", b"software: made up"),
             record("response", http + page, WARC_Target_URI="http://a/", WARC_Record_ID="<urn:uuid:1>"),
             record("revisit", http, WARC_Target_URI="http://b/", WARC_Payload_Digest=f"sha1:{digest.upper()}"),
             record("revisit", b"", WARC_Target_URI="http://c/", WARC_Payload_Digest="sha256:00ff"),
             record("revisit", http, WARC_Target_URI="http://d/")]
    places = [sum(map(len, first[:i])) for i in range(len(first))]
    lines = [f"k 2020 {json.dumps({'filename': 'a.warc.gz', 'offset': str(at), 'length': str(len(x))})}" for at, x in zip(places, first)]
    older = [" CDX N b a m s k r M S V g", *(f"k 2020 u text/html 200 x - - {len(x)} {at} a.warc.gz" for at, x in zip(places, first)), ""]
    second = b"".join(record("response", http + page[:n], WARC_Target_URI=f"http://e/{n}") for n in (0, 5, 200_000))
    path = tmp_path / "a.wacz"
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/a.warc.gz", b"".join(first))
        package.writestr("archive/b.warc.gz", second + second[:20])
        package.writestr("archive/c.warc", b"WARC/1.0\r\n")
        package.writestr("archive/d.warc.gz", second, zipfile.ZIP_DEFLATED)
        package.writestr("archive/empty.warc.gz", b"")
        package.writestr("indexes/index.cdxj.gz", gzip.compress("\n".join(['!meta {"format": "x"}', *lines]).encode()))
        package.writestr("indexes/index.cdx", "\n".join(older))
    packages = spark.createDataFrame([(str(path),)], "package string")
    got = {r.url: (r.record_type, r.payload_bytes, r.payload_digest) for r in warc.read_records(warc.locate(packages)).collect()}
    sha = lambda data: hashlib.sha1(data).hexdigest()
    assert got == {"http://a/": ("response", 300_000, sha(page)), "http://b/": ("revisit", None, digest),
                   "http://c/": ("revisit", None, "sha256:00ff"), "http://d/": ("revisit", None, None),
                   **{f"http://e/{n}": ("response", n, sha(page[:n])) for n in (0, 5, 200_000)}}
    assert warc.locate(packages).count() == len(first) + 3
    assert {(r.member, r.reason) for r in warc.left_out(packages).collect()} == {
        ("archive/c.warc", "not in gzip members"), ("archive/d.warc.gz", "compressed inside the package")}
