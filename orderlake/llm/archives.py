"""Web archives: pages as WARC records, in ZIP packages that are read in place.

A package is a ZIP file whose members are stored, not compressed: one WARC file
of separately compressed records, and an index of their offsets. Because
members are stored, a record's bytes can be fetched from the package by range.
The reader finds members through the ZIP's central directory (with its 64-bit
form), fetches the index, and hands out ranges of records to tasks.

Packages live in a folder that all executors share, on any store that Arrow's
file systems open by address. A package is named only in the result of the task
that finished it, so a repeated or lost task leaves at most a file that nobody reads.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import json
import struct
import uuid
import zipfile
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

WARC_MEMBER = "archive/data.warc.gz"
INDEX_MEMBER = "indexes/offsets.jsonl"
MIN_REVISIT_BYTES = 1000
RANGE_BYTES = 4 << 20
PACKAGE_BYTES = 512 << 20
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE = "urn:page:"
_EPOCH = "1970-01-01T00:00:00Z"


def _open(address: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(address if "://" in address or address.startswith("file:") else f"file://{address}")


# Records


def warc_record(page_id: int | None, url: str | None, payload: bytes, size: int, digest: str, refers_to: int | None) -> bytes:
    """One compressed record. A revisit holds the HTTP headers and no payload. Without a page id the record has an id of its own."""
    record_id = f"urn:uuid:{uuid.uuid4()}" if page_id is None else f"{_PAGE}{page_id}"
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    target = "".join(c for c in url or "" if c.isprintable() and c != " ") or record_id
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<{record_id}>",
        "WARC-Date": _EPOCH, "WARC-Target-URI": target, "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(block)}
    if refers_to is not None:
        fields |= {"WARC-Refers-To": f"<urn:page:{refers_to}>", "WARC-Profile": _PROFILE}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items())
    return gzip.compress(head.encode() + b"\r\n" + block + b"\r\n\r\n", compresslevel=1, mtime=0)


def parse_records(data: bytes) -> Iterator[tuple[dict[str, str], bytes, bytes]]:
    """(WARC fields, HTTP headers, payload) of each record in uncompressed data."""
    at = 0
    while at < len(data):
        block = data.index(b"\r\n\r\n", at) + 4
        fields = dict(line.split(": ", 1) for line in data[at:block - 4].decode().split("\r\n")[1:])
        at = block + int(fields["Content-Length"])
        http, _, payload = data[block:at].partition(b"\r\n\r\n")
        at += 4
        yield fields, http, payload


# Packages


class PackageWriter:
    """Writes one package; `close` adds the index."""

    def __init__(self, address: str):
        system, path = _open(address)
        self.stream = system.open_output_stream(path)
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED, allowZip64=True)
        self.member = self.zip.open(WARC_MEMBER, "w", force_zip64=True)
        self.size, self.offsets = 0, []

    def add(self, record: bytes) -> None:
        self.member.write(record)
        self.offsets.append((self.size, len(record)))
        self.size += len(record)

    def close(self) -> None:
        self.member.close()
        self.zip.writestr(INDEX_MEMBER, "".join(json.dumps({"offset": o, "length": n}) + "\n" for o, n in self.offsets))
        self.zip.close()
        self.stream.close()


@dataclass(frozen=True)
class Member:
    name: str
    start: int  # of its bytes in the package
    size: int


def _wide(extra: bytes, values: list[int]) -> list[int]:
    """Central-directory values with those that are too large for 32 bits taken from the 64-bit extra field."""
    at = 0
    while at + 4 <= len(extra):
        kind, size = struct.unpack_from("<HH", extra, at)
        if kind == 1:
            wide = iter(struct.unpack_from(f"<{size // 8}Q", extra, at + 4))
            return [next(wide) if v == 0xFFFFFFFF else v for v in values]
        at += 4 + size
    return values


def stored_members(file, size: int) -> list[Member]:
    """The stored members of a ZIP file, from its central directory. `file` has `read_at(bytes, offset)`."""
    tail_at = max(0, size - 65_557)  # the end record and the longest comment
    tail = file.read_at(size - tail_at, tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP file")
    count, length, start = struct.unpack_from("<H2I", tail, end + 10)
    if 0xFFFF == count or 0xFFFFFFFF in (length, start):
        locator = file.read_at(20, tail_at + end - 20)
        where = struct.unpack_from("<Q", locator, 8)[0]
        count, length, start = struct.unpack_from("<3Q", file.read_at(56, where), 32)
    directory, at, found = file.read_at(length, start), 0, []
    for _ in range(count):
        method = struct.unpack_from("<H", directory, at + 10)[0]
        packed, full, name_n, extra_n, comment_n = struct.unpack_from("<2I3H", directory, at + 20)
        local = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46:at + 46 + name_n].decode()
        full, packed, local = _wide(directory[at + 46 + name_n:at + 46 + name_n + extra_n], [full, packed, local])
        if method == 0:
            own = struct.unpack_from("<2H", file.read_at(30, local), 26)
            found.append(Member(name, local + 30 + sum(own), full))
        at += 46 + name_n + extra_n + comment_n
    return found


# Jobs


def write_packages(pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
                   min_revisit_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Writes a record per page and returns the packages written (`package`, an address).

    The payload is the html in UTF-8, empty for null. Of pages with equal payloads (by SHA-1) of
    `min_revisit_bytes` or more, that with the largest id is a response and the others revisit it;
    all else are responses. Repeated rows of a response's id are all responses. Pages without an id
    are responses, too, under a record id of their own; they are read back without an id.
    The list of packages is written to the folder too, so reading it never writes packages again.
    """
    html = F.coalesce(F.col(html_col), F.lit(""))
    marked = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col(url_col).cast("string").alias("url"),
                          html.alias("html"), F.octet_length(html).alias("size"), F.sha1(html).alias("digest"))
    shared = (marked.where(F.col("size") >= min_revisit_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("response"), F.min("page_id").alias("least"))
              .where("least < response").select("digest", "response"))
    records = marked.join(shared, "digest", "left").withColumn(
        "refers_to", F.when(F.col("page_id") < F.col("response"), F.col("response"))).select(
        "page_id", "url", F.when(F.col("refers_to").isNull(), F.col("html")).alias("html"), "size", "digest", "refers_to")

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        package, address = None, ""
        for rows in batches:
            for page, url, html, size, digest, refers in rows.itertuples(index=False, name=None):
                if package is None:
                    address = f"{folder}/{uuid.uuid4().hex}.wacz"
                    package = PackageWriter(address)
                package.add(warc_record(None if pd.isna(page) else int(page), url, (html or "").encode("utf-8", "surrogatepass"), size, digest,
                                        None if pd.isna(refers) else int(refers)))
                if package.size >= PACKAGE_BYTES:
                    package.close()
                    package = None
                    yield pd.DataFrame({"package": [address]})
        if package is not None:
            package.close()
            yield pd.DataFrame({"package": [address]})

    spark = pages.sparkSession
    # Ids go through as text, so that a null next to them doesn't turn them into inexact numbers.
    text_ids = records.withColumns({c: F.col(c).cast("string") for c in ("page_id", "refers_to")})
    text_ids.mapInPandas(write, "package string").write.parquet(f"{folder}/written")
    return spark.read.parquet(f"{folder}/written")


def read_packages(packages: DataFrame) -> DataFrame:
    """One row per record of the packages: page_id, url, record_type, payload_bytes, payload_digest, refers_to, html.

    A response's size and digest are those of the payload read back; one that differs from its headers is an error.
    A revisit tells its payload's size and digest; its html is null.
    """

    def ranges(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for address in rows["package"]:
                system, path = _open(address)
                with system.open_input_file(path) as file:
                    members = {m.name: m for m in stored_members(file, file.size())}
                    index, data = members[INDEX_MEMBER], members[WARC_MEMBER]
                    entries = [json.loads(x) for x in file.read_at(index.size, index.start).splitlines()]
                found, start = [], 0
                for e in entries:
                    end = e["offset"] + e["length"]
                    if end - start >= RANGE_BYTES or e is entries[-1]:
                        found.append((address, data.start + start, end - start))
                        start = end
                yield pd.DataFrame(found, columns=["package", "start", "length"])

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            for address, start, length in rows.itertuples(index=False, name=None):
                system, path = _open(address)
                with system.open_input_file(path) as file:
                    data = file.read_at(length, start)
                yield pd.DataFrame(_records(data), columns=[
                    "page_id", "url", "record_type", "payload_bytes", "payload_digest", "refers_to", "html"], dtype=object)

    placed = packages.mapInPandas(ranges, "package string, start long, length long")
    spread = placed.repartition(packages.sparkSession.sparkContext.defaultParallelism * 4, "package", "start")
    read = spread.mapInPandas(records, "page_id string, url string, record_type string, payload_bytes string, "
                                       "payload_digest string, refers_to string, html string")
    return read.withColumns({c: F.col(c).cast("long") for c in ("page_id", "payload_bytes", "refers_to")})


def _records(data: bytes) -> Iterator[tuple]:
    # gzip.decompress copies all that is left of the data for every record.
    for fields, http, payload in parse_records(gzip.GzipFile(fileobj=io.BytesIO(data)).read()):
        size = int(next(h.split(b": ")[1] for h in http.split(b"\r\n") if h.startswith(b"Content-Length")))
        digest = fields["WARC-Payload-Digest"][5:]
        refers = fields.get("WARC-Refers-To")
        if refers is None:
            stated, (size, digest) = (size, digest), (len(payload), hashlib.sha1(payload).hexdigest())
            if stated != (size, digest):
                raise ValueError(f"{fields['WARC-Record-ID']}: the payload has {size} bytes and SHA-1 {digest}, its headers say {stated}")
        record_id = fields["WARC-Record-ID"][1:-1]
        yield (record_id.removeprefix(_PAGE) if record_id.startswith(_PAGE) else None, fields["WARC-Target-URI"], fields["WARC-Type"], str(size),
               digest, refers and refers[10:-1],
               payload.decode("utf-8", "replace") if refers is None else None)
