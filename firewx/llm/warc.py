"""Web pages as WARC records in ZIP packages, read by range and never unpacked.

A package is a ZIP file with two members: compressed WARC records, each a gzip
member of its own, and a sorted index of where each record lies.  Both are stored in
the ZIP as they are, so the package's central directory and the index lead to the
bytes of any single record.

Packages of other writers are read too: their indexes may be compressed, lead to several archive members, or be missing, in
which case the records are found by going through the archive.

Packages are read and written through :mod:`pyarrow.fs`, so they may lie in any
store it knows (local and shared folders, HDFS, S3, GCS).
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import re
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import NamedTuple
from urllib.parse import quote, unquote

import pandas as pd
from pyarrow import NativeFile
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firewx.llm import text as T
from firewx.session import materialize, new_work_dir

#: Of equal payloads with at least so many bytes, one is stored and the others refer to it.
REVISIT_BYTES = 1000
#: A package takes no more records once its data has this size.
PACKAGE_BYTES = 1 << 30
#: Payload bytes that a Python worker hands back to Spark at once.
BATCH_BYTES = 16_000_000
#: Bytes read at once when an archive has no index, and those that hold a record's own header.
STEP_BYTES, HEAD_BYTES = 1 << 20, 1 << 16

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ID = "urn:record:"
#: Printable ASCII, which stays as it is in a URL.
_PRINTABLE = "".join(map(chr, range(33, 127)))


# ZIP directories. Fields as in the format's description, little-endian.

_END = struct.Struct("<4s4H2LH")
_END64_PLACE = struct.Struct("<4sLQL")
_END64 = struct.Struct("<4sQ2H2L4Q")
_ENTRY = struct.Struct("<4s6H3L5H2L")
_LOCAL = struct.Struct("<4s5H3L2H")
#: Stands in a 32-bit field whose value is in the ZIP64 part.
_SEE_64 = 0xFFFFFFFF


class Member(NamedTuple):
    name: str
    header: int
    size: int
    stored: bool


def directory(f: NativeFile) -> list[Member]:
    """The members that the central directory of a ZIP file lists, ZIP64 included."""
    tail_at = max(0, f.size() - _END.size - 0xFFFF)
    tail = f.read_at(f.size() - tail_at, tail_at)
    at = tail.rfind(b"PK\5\6")
    if at < 0:
        raise ValueError("not a ZIP file: it has no end of central directory")
    *_, size, start, _ = _END.unpack_from(tail, at)
    place = tail_at + at - _END64_PLACE.size
    if place >= 0 and (found := f.read_at(_END64_PLACE.size, place)).startswith(b"PK\6\7"):
        end64 = _END64_PLACE.unpack(found)[2]
        *_, size, start = _END64.unpack(f.read_at(_END64.size, end64))

    listed, at, members = f.read_at(size, start), 0, []
    while at < size:
        fields = _ENTRY.unpack_from(listed, at)
        if fields[0] != b"PK\1\2":
            raise ValueError("the ZIP file's central directory is damaged")
        method, packed, plain, header = fields[4], fields[8], fields[9], fields[16]
        name_at = at + _ENTRY.size
        extra_at = name_at + fields[10]
        end = extra_at + fields[11]
        if _SEE_64 in (packed, plain, header):
            # Only the values that did not fit are there, in this order.
            wide = _wide(listed[extra_at:end])
            plain = next(wide) if plain == _SEE_64 else plain
            packed = next(wide) if packed == _SEE_64 else packed
            header = next(wide) if header == _SEE_64 else header
        members.append(Member(listed[name_at:extra_at].decode(), header, packed, method == 0))
        at = end + fields[12]
    return members


def _wide(extra: bytes) -> Iterator[int]:
    """The 64-bit values in an entry's extra fields."""
    at = 0
    while at < len(extra):
        kind, size = struct.unpack_from("<2H", extra, at)
        if kind == 1:
            yield from struct.unpack_from(f"<{size // 8}Q", extra, at + 4)
        at += 4 + size


def _start(f: NativeFile, member: Member) -> int:
    *_, name, extra = _LOCAL.unpack(f.read_at(_LOCAL.size, member.header))
    return member.header + _LOCAL.size + name + extra


def data_start(f: NativeFile, member: Member) -> int:
    """Where a stored member's bytes begin."""
    if not member.stored:
        raise ValueError(f"{member.name} is compressed in its ZIP file, so no part of it can be read alone")
    return _start(f, member)


def content(f: NativeFile, member: Member) -> bytes:
    """All of a member, unpacked if it is compressed in the ZIP file, as a gzip file, or both."""
    data = f.read_at(member.size, _start(f, member))
    if not member.stored:
        data = zlib.decompress(data, -zlib.MAX_WBITS)
    return gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data


# Records.


def _written_digest(sha1: str) -> str:
    return "sha1:" + base64.b32encode(bytes.fromhex(sha1)).decode()


def _record_id(key: str | None, url: str) -> str:
    return f"<{_ID}{quote(key, safe='')}>" if key is not None else f"<{uuid.uuid5(uuid.NAMESPACE_URL, url).urn}>"


def _key(record_id: str | None) -> str | None:
    """The key in a record's id; None for a record of a row without key, or of another writer."""
    found = re.fullmatch(f"<{_ID}(.*)>", record_id or "")
    return unquote(found[1]) if found else None


def record(key: str | None, url: str, payload: bytes, sha1: str, response: str | None, date: str) -> bytes:
    """A response record, or a revisit of the record with the key ``response``."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    block = http.encode() + (payload if response is None else b"")
    fields = {"WARC-Type": "response" if response is None else "revisit", "WARC-Record-ID": _record_id(key, url),
              "WARC-Date": date, "WARC-Target-URI": url, "WARC-Payload-Digest": _written_digest(sha1)}
    if response is not None:
        fields |= {"WARC-Refers-To": _record_id(response, url), "WARC-Profile": REVISIT_PROFILE}
    fields |= {"Content-Type": "application/http;msgtype=response", "Content-Length": str(len(block))}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v)
    return head.encode() + b"\r\n" + block + b"\r\n\r\n"


def _fields(head: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def parse(data: bytes) -> dict[str, object]:
    """A response or revisit record as a row of :func:`records`.

    A payload is checked against its SHA-1 digest; where the record has none, the row's digest is computed.
    """
    head, _, rest = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[:int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    row = {"key": _key(fields["warc-record-id"]), "url": fields.get("warc-target-uri"),
           "record_type": fields["warc-type"], "refers_to": _key(fields.get("warc-refers-to"))}
    written = re.fullmatch("sha1:([A-Z2-7]{32})", fields.get("warc-payload-digest", ""))
    digest = base64.b32decode(written[1]).hex() if written else None
    if row["record_type"] == "revisit":
        size = _fields(http).get("content-length")
        return row | {"payload": None, "payload_bytes": None if size is None else int(size), "payload_digest": digest}
    found = hashlib.sha1(payload).hexdigest()
    if digest not in (None, found):
        raise ValueError(f"the payload of record {fields['warc-record-id']} does not match its digest")
    return row | {"payload": payload, "payload_bytes": len(payload), "payload_digest": found}


def _packed_heads(f: NativeFile, start: int, size: int) -> Iterator[tuple[bytes, int, int]]:
    """The beginning, offset and length of each gzip member from ``start`` on, read in steps."""
    at = begin = 0
    head, unzip = b"", zlib.decompressobj(31)
    while at < size:
        data = f.read_at(min(STEP_BYTES, size - at), start + at)
        at += len(data)
        while data:
            out = unzip.decompress(data, STEP_BYTES)
            head += out[:HEAD_BYTES - len(head)]
            data = unzip.unused_data if unzip.eof else unzip.unconsumed_tail
            if unzip.eof:
                yield head, begin, at - len(data) - begin
                begin, head, unzip = at - len(data), b"", zlib.decompressobj(31)
    if begin < size:
        head += unzip.flush()[:HEAD_BYTES - len(head)]
        if not unzip.eof:
            raise ValueError("the archive ends within a record")
        yield head, begin, size - begin


def _plain_heads(f: NativeFile, start: int, size: int) -> Iterator[tuple[bytes, int, int]]:
    """As :func:`_packed_heads`, for records that are not compressed."""
    at = 0
    while at < size:
        head = f.read_at(min(HEAD_BYTES, size - at), start + at)
        length = head.index(b"\r\n\r\n") + 4 + int(_fields(head.partition(b"\r\n\r\n")[0])["content-length"]) + 4
        yield head, at, length
        at += length


def scan(f: NativeFile, start: int, size: int) -> Iterator[tuple[str | None, int, int]]:
    """URL, offset and length of the responses and revisits in the archive of ``size`` bytes at ``start``."""
    heads = _packed_heads if f.read_at(min(2, size), start) == b"\x1f\x8b" else _plain_heads
    for head, offset, length in heads(f, start, size):
        fields = _fields(head.partition(b"\r\n\r\n")[0])
        if fields.get("warc-type") in ("response", "revisit"):
            yield fields.get("warc-target-uri"), offset, length


def url_key(url: str) -> str:
    """A URL with its host turned round, so that the pages of a domain sort together."""
    host, path = re.match(r"(?:\w+://)?([^/?#]*)(.*)", url).groups()
    return ",".join(reversed(host.lower().split("."))) + ")" + path


# Packages.

PLACE = ["package", "url", "start", "length"]


def _write_package(path: str, rows: Iterator[tuple], date: str) -> int:
    """Writes rows to a new package until they end or it is full; returns their number."""
    store, at = FileSystem.from_uri(path)
    store.create_dir(at.rpartition("/")[0])
    lines, offset, stamp = [], 0, re.sub(r"\D", "", date)
    with store.open_output_stream(at) as out, zipfile.ZipFile(out, "w") as package:
        with package.open(DATA, "w", force_zip64=True) as data:
            for key, url, payload, sha1, response in rows:
                url = quote(url or "", safe=_PRINTABLE)
                packed = gzip.compress(record(key, url, payload, sha1, response, date), 6, mtime=0)
                data.write(packed)
                entry = {"url": url, "digest": _written_digest(sha1), "filename": DATA, "offset": offset, "length": len(packed)}
                lines.append(f"{url_key(url)} {stamp} {json.dumps(entry)}\n")
                offset += len(packed)
                if offset >= PACKAGE_BYTES:
                    break
        package.writestr(INDEX, "".join(sorted(lines)))
    return len(lines)


def write(pages: DataFrame, folder: str, key: str = "page_id", url: str = "url", payload: str = "html",
          date: str | None = None) -> DataFrame:
    """Writes a record per row of ``pages`` into packages below ``folder``; returns ``(package, records)``.

    Among rows whose payloads are equal and have :data:`REVISIT_BYTES` or more, the one
    with the largest key is a response and the others are revisits of it; rows that repeat
    this key, or have none in a group without any, are all responses.  Null payloads are empty.  A
    null URL is left out; white space and characters beyond ASCII in URLs are percent-encoded.
    ``date`` is the records' time, ``2026-01-31T12:00:00Z``, now by default.

    The packages of a task that is lost and runs again have other names, and the
    result lists each record's package once, so read the packages it lists, not all that lie in the folder.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def packages(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = (row for frame in frames for row in frame.itertuples(index=False, name=None))
        for first in rows:
            path = f"{folder}/{uuid.uuid4().hex}.zip"
            yield pd.DataFrame({"package": [path], "records": [_write_package(path, chain([first], rows), date)]})

    content = T.whole(F.col(payload).cast("string")).cast("binary")
    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), content.alias("payload"), F.sha1(content).alias("sha1"))
    stored = (rows.where(F.octet_length("payload") >= REVISIT_BYTES).groupBy("sha1")
              .agg(F.max("key").alias("response"), F.count("*").alias("copies")).where("copies > 1"))
    other = F.when(~F.col("key").eqNullSafe(F.col("response")), F.col("response"))
    given = rows.join(stored, "sha1", "left").select(
        F.col("key").cast("string"), "url", "payload", "sha1", other.cast("string").alias("response"))
    # Written once: reading the result again must not write the packages again.
    return materialize(given.mapInPandas(packages, "package string, records long"), "packages")


def index(packages: DataFrame) -> DataFrame:
    """Where each record lies: ``(package, url, start, length)`` from the indexes of ``packages`` (column ``package``).

    Archive members that no index line names are gone through record by record.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for path in (p for frame in frames for p in frame["package"]):
            store, at = FileSystem.from_uri(path)
            with store.open_input_file(at) as f:
                members = directory(f)
                archives = {m.name.removeprefix("archive/"): m for m in members if re.fullmatch(r"archive/.*\.warc(\.gz)?", m.name)}
                starts = {name: data_start(f, m) for name, m in archives.items()}
                named = set()
                for m in (m for m in members if re.fullmatch(r"indexes/.*\.cdxj?(\.gz)?", m.name)):
                    found = []
                    for line in content(f, m).decode().splitlines():
                        entry = line.partition("{")
                        if not line.startswith("!") and entry[1]:
                            x = json.loads("{" + entry[2])
                            name = x["filename"].removeprefix("archive/")
                            found.append((path, x["url"], starts[name] + int(x["offset"]), int(x["length"])))
                            named.add(name)
                    yield pd.DataFrame(found, columns=PLACE)
                for name in archives.keys() - named:
                    found = [(path, url, starts[name] + offset, length) for url, offset, length in scan(f, starts[name], archives[name].size)]
                    yield pd.DataFrame(found, columns=PLACE)

    # A package is a short row but a long read: each gets a task.
    each = packages.select("package").repartition(max(1, packages.count()))
    return each.mapInPandas(read, "package string, url string, start long, length long")


def records(places: DataFrame) -> DataFrame:
    """The records at ``places``, rows of :func:`index` or a choice of them; only their bytes are read.

    Returns ``(key, url, record_type, refers_to, payload, payload_bytes, payload_digest)``.  A
    revisit has no payload of its own; its size and digest are those of the page it stands for.
    """
    def read(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for path, wanted in frame.sort_values(["package", "start"]).groupby("package"):
                store, at = FileSystem.from_uri(path)
                rows, held = [], 0
                with store.open_input_file(at) as f:
                    for start, length in zip(wanted["start"], wanted["length"]):
                        data = f.read_at(length, start)
                        rows.append(parse(gzip.decompress(data) if data.startswith(b"\x1f\x8b") else data))
                        held += len(rows[-1]["payload"] or b"")
                        if held >= BATCH_BYTES:
                            yield pd.DataFrame(rows)
                            rows, held = [], 0
                if rows:
                    yield pd.DataFrame(rows)

    return places.mapInPandas(read, "key string, url string, record_type string, refers_to string, "
                                    "payload binary, payload_bytes long, payload_digest string")


def page_records(spark: SparkSession, base: str) -> DataFrame:
    """Writes every stored page to packages in the shared work folder and reads all records back."""
    pages = T.read(spark, base, "pages")
    found = records(index(write(pages, new_work_dir(spark, "warc"))))
    return found.select(F.col("key").cast("long").alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                        F.col("refers_to").cast("long").alias("refers_to"))
