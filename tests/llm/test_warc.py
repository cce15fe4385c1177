"""WARC packages: exact round trips, revisits and ZIP directories."""

import gzip
import hashlib
import json
import struct
import zipfile

import pytest
from pyarrow.fs import LocalFileSystem

from firewx.llm import warc

LONG = "<p>made up for the test \r\n\r\n é</p>" * 40
#: Made-up pages: copies, nulls in every column, a repeated row, blank lines inside a payload.
PAGES = [(1, "http://a.example/x y", LONG), (2, "http://b.example/é", LONG), (3, None, "short"), (4, "http://c.example", "short"),
         (5, "not a url", None), (5, "not a url", None), (6, "", ""), (None, "http://d.example", LONG), (7, "http://a.example/z", LONG + "!"),
         (7, "http://a.example/z", LONG + "!")]


@pytest.fixture(scope="module")
def packages(spark, tmp_path_factory):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string").selectExpr("*", "1 as response", "2 as sha1")
    return warc.write(pages.repartition(3), str(tmp_path_factory.mktemp("warc")))


def test_records_come_back_as_they_were(packages):
    rows = warc.records(warc.index(packages)).collect()
    assert len(rows) == len(PAGES)
    got = sorted((r["key"] or "", r["record_type"], r["refers_to"] or "", bytes(r["payload"] or b"").decode(), r["payload_bytes"], r["payload_digest"])
                 for r in rows)
    expected = []
    for key, _, page in PAGES:
        data = (page or "").encode()
        revisit = page == LONG and key != 2
        expected.append(("" if key is None else str(key), "revisit" if revisit else "response", "2" if revisit else "",
                         "" if revisit else page or "", len(data), hashlib.sha1(data).hexdigest()))
    assert got == sorted(expected)


def test_one_record_is_found_by_its_url(packages):
    found = warc.records(warc.index(packages).where("url = 'http://a.example/x%20y'")).collect()
    assert [r["key"] for r in found] == ["1"]


def test_empty_table_gives_no_records(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.records(warc.index(warc.write(pages, str(tmp_path)))).count() == 0


@pytest.mark.parametrize("index", ["cdxj", "compressed", "deflated", "old", None])
@pytest.mark.parametrize("packed", [True, False])
def test_packages_of_other_writers(spark, tmp_path, monkeypatch, index, packed):
    monkeypatch.setattr(warc, "STEP_BYTES", 50)
    pack = gzip.compress if packed else bytes
    # Made-up records: a note of the crawler, a request, and pages without a digest or with one of another kind.
    head = "WARC/1.0\r\nWARC-Type: {}\r\nWARC-Record-ID: <urn:uuid:{}>\r\nWARC-Target-URI: http://a.example/{}\r\n{}Content-Length: {}\r\n\r\n"
    pages = [b"<p>made up</p>" * 300, b"", b"\xff\r\n\r\n"]
    data, lines = pack(head.format("warcinfo", 8, "", "", 2).encode() + b"hi\r\n\r\n"), ["!meta 0 {}"]
    for n, page in enumerate(pages):
        block = b"HTTP/1.1 200 OK\r\nX: \xe9\r\n\r\n" + page
        digest = "WARC-Payload-Digest: sha256:00ff\r\n" if n else ""
        one = pack(head.format("response", n, n, digest, len(block)).encode() + block + b"\r\n\r\n")
        lines.append(f'example,a)/{n} 2026 ' + json.dumps({"url": f"http://a.example/{n}", "filename": "x.warc.gz", "offset": str(len(data)), "length": str(len(one))}))
        data += one + pack(head.format("request", 9, n, "", 0).encode() + b"\r\n\r\n")
    path = str(tmp_path / "a.zip")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("archive/x.warc.gz", data)
        text = "\n".join(lines).encode()
        if index == "compressed":
            z.writestr("indexes/index.cdx.gz", gzip.compress(text[:90]) + gzip.compress(text[90:]))
        elif index == "old":
            z.writestr("indexes/index.cdx", " CDX N b a m s k r M S V g\nexample,a)/ 2026 http://a.example/0 text/html 200 - - - 9 0 x.warc.gz\n")
        elif index:
            z.writestr("indexes/index.cdxj", text, zipfile.ZIP_DEFLATED if index == "deflated" else zipfile.ZIP_STORED)
    rows = warc.records(warc.index(spark.createDataFrame([(path,)], "package string"))).collect()
    got = {r["url"]: (bytes(r["payload"]), r["payload_digest"]) for r in rows}
    assert len(rows) == 3 and got == {f"http://a.example/{n}": (p, hashlib.sha1(p).hexdigest()) for n, p in enumerate(pages)}


def opened(path):
    return LocalFileSystem().open_input_file(str(path))


def test_directory_agrees_with_the_standard_library(tmp_path):
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("archive/one", b"first")
        z.writestr("two", b"second" * 100, zipfile.ZIP_DEFLATED)
        with z.open("archive/three", "w", force_zip64=True) as m:
            m.write(b"third")
        z.comment = b"a comment"
    with opened(path) as f:
        one, two, three = warc.directory(f)
        assert f.read_at(one.size, warc.data_start(f, one)) == b"first"
        assert f.read_at(three.size, warc.data_start(f, three)) == b"third"
        with pytest.raises(ValueError, match="compressed"):
            warc.data_start(f, two)


def test_zip64_directory(tmp_path, monkeypatch):
    # With its limits lowered the standard library writes ZIP64 directories for small files as well.
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 3)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    path = tmp_path / "a.zip"
    with zipfile.ZipFile(path, "w") as z:
        for name in ("one", "two"):
            with z.open(name, "w", force_zip64=True) as m:
                m.write(name.encode() * 5)
    raw = path.read_bytes()
    assert b"PK\6\6" in raw and struct.pack("<L", 0xFFFFFFFF) in raw
    with opened(path) as f:
        assert [f.read_at(m.size, warc.data_start(f, m)) for m in warc.directory(f)] == [b"one" * 5, b"two" * 5]


def test_damage_is_reported(tmp_path):
    (tmp_path / "a.zip").write_bytes(b"no archive at all")
    with opened(tmp_path / "a.zip") as f, pytest.raises(ValueError, match="not a ZIP"):
        warc.directory(f)
    data = warc.record("1", "u", b"payload", hashlib.sha1(b"payload").hexdigest(), None, "2026-01-31T12:00:00Z")
    assert warc.parse(data)["payload"] == b"payload"
    with pytest.raises(ValueError, match="digest"):
        warc.parse(data.replace(b"payload\r\n\r\n", b"changed\r\n\r\n"))
