"""Web records in ZIP-packaged WARC archives.

An archive is a ZIP file with stored (not compressed) members: a WARC file, whose
records are gzip members of their own, and an index of where each record begins.
The reader takes the central directory from the end of the file, follows its
ZIP64 records where sizes ask for it, and reads the index and then byte ranges of
the WARC file in place; nothing is extracted, and ranges of one archive spread
over the cluster.

Rules for odd input: a NULL or empty payload makes a record with an empty
payload; a NULL url is written as the record's own name; pages without id keep
their record but are never named by others; rows that repeat an id each make a
record; an empty table makes no archive and reads as an empty result.
"""

from __future__ import annotations

import gzip
import hashlib
import io
import re
import struct
import uuid
import zipfile
from collections.abc import Iterator
from itertools import islice, starmap
from urllib.parse import quote

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carecall.llm.tables import new_folder, saved

WARC_MEMBER, INDEX_MEMBER = "archive/data.warc.gz", "indexes/data.idx"
LEAST_SHARED_BYTES = 100  # shorter payloads are always written out
ARCHIVE_BYTES = 256 << 20
RANGE_BYTES = 8 << 20
ROWS_AT_ONCE = 256
RECORD = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string, payload binary"


def open_folder(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a Hadoop-style path, and the path on it."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/+", "file:///", path) if ":" in path else f"file://{path}")


# Writing


def page_name(page_id: int | None) -> str:
    return f"<urn:page:{'' if page_id is None else page_id}>"


def page_of(name: str | None) -> int | None:
    found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
    return int(found[1]) if found else None


def warc_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit that has only the payload's length and digest."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: {page_name(page_id)}",
            f"WARC-Target-URI: {quote(url, safe=':/?#[]@!$&()*+,;=%~') if url else page_name(page_id)[1:-1]}", f"WARC-Date: {date}",
            f"WARC-Payload-Digest: sha256:{hashlib.sha256(payload).hexdigest()}"]
    if refers_to is not None:
        head += [f"WARC-Refers-To: {page_name(refers_to)}",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    head += ["Content-Type: application/http;msgtype=response", f"Content-Length: {len(block)}"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


class ArchiveWriter:
    """One archive; `add` streams a record out, `close` adds the index and returns the file's name and size."""

    def __init__(self, folder: str):
        files, root = open_folder(folder)
        files.create_dir(root)
        self.path = f"{folder}/{uuid.uuid4().hex}.wacz"
        self.stream = files.open_output_stream(f"{root}/{self.path.rpartition('/')[2]}")
        self.zip = zipfile.ZipFile(self.stream, "w", zipfile.ZIP_STORED, allowZip64=True)
        self.member = self.zip.open(WARC_MEMBER, "w", force_zip64=True)
        self.size, self.ends = 0, []

    def add(self, record: bytes) -> None:
        packed = gzip.compress(record, 1, mtime=0)
        self.member.write(packed)
        self.size += len(packed)
        self.ends.append(self.size)

    def close(self) -> tuple[str, int]:
        self.member.close()
        self.zip.writestr(INDEX_MEMBER, struct.pack(f"<{len(self.ends)}Q", *self.ends))
        self.zip.close()
        self.stream.close()
        return self.path, len(self.ends)


def revisits(pages: DataFrame) -> DataFrame:
    """(page_id, digest, refers_to) of the pages whose payload a page with a smaller id has too."""
    known = pages.where((F.octet_length("html") >= LEAST_SHARED_BYTES) & F.col("page_id").isNotNull())
    digests = saved(known.select("page_id", F.sha2(F.col("html").cast("binary"), 256).alias("digest")), "digests")
    shared = saved(digests.groupBy("digest").agg(F.min("page_id").alias("refers_to"), F.max("page_id").alias("last"))
                   .where("refers_to < last").drop("last"), "shared-payloads")
    return digests.join(shared, "digest").where("page_id > refers_to").distinct()


def write_archives(pages: DataFrame, folder: str, date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write a record per row of `pages` (page_id, url, html) and return the archives (path, records).

    Of equal payloads only the one with the smallest page_id is stored. A
    repeated task writes new files; the returned table, which is saved, names
    only those of tasks that succeeded.
    """

    def written(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, done = None, []
        for batch in batches:
            ids, refers = batch["page_id"].astype("Int64"), batch["refers_to"].astype("Int64")
            for page, url, html, other in zip(ids, batch["url"], batch["html"], refers):
                out = out or ArchiveWriter(folder)
                out.add(warc_record(None if pd.isna(page) else int(page), url, (html or "").encode("utf-8", "replace"),
                                    None if pd.isna(other) else int(other), date))
                if out.size >= ARCHIVE_BYTES:
                    done.append(out.close())
                    out = None
        if out:
            done.append(out.close())
        yield pd.DataFrame(done, columns=["path", "records"])

    # Pages join by id and digest: ids are spread evenly, however many pages share a payload.
    digest = F.when(F.octet_length("html") >= LEAST_SHARED_BYTES, F.sha2(F.col("html").cast("binary"), 256))
    rows = (pages.select("page_id", "url", "html", digest.alias("digest")).join(revisits(pages), ["page_id", "digest"], "left")
            .select("page_id", "url", "html", "refers_to"))
    return saved(rows.mapInPandas(written, "path string, records long"), "archives")


# Reading


def central_directory(file, size: int) -> dict[str, tuple[int, int]]:
    """Where the data of each stored member begins and ends, by name. `file` needs seek and read."""

    def read(at: int, count: int) -> bytes:
        file.seek(at)
        return file.read(count)

    tail_at = max(0, size - 65_557)  # the end record, and the longest comment behind it
    tail = read(tail_at, size - tail_at)
    end = tail.rfind(b"PK\5\6")
    if end < 0:
        raise ValueError("no ZIP central directory")
    count, length, at = struct.unpack("<HII", tail[end + 10:end + 20])
    locator = read(tail_at + end - 20, 20) if tail_at + end >= 20 else b""
    if locator[:4] == b"PK\6\7":
        record = read(struct.unpack("<Q", locator[8:16])[0], 56)
        count, length, at = struct.unpack("<QQQ", record[32:56])
    directory, place, found = read(at, length), 0, {}
    for _ in range(count):
        method, packed, plain, name_size, extra_size, comment, local = struct.unpack(
            "<10xH8xIIHHH8xI", directory[place:place + 46])
        name = directory[place + 46:place + 46 + name_size].decode("utf-8", "replace")
        extra = directory[place + 46 + name_size:place + 46 + name_size + extra_size]
        place += 46 + name_size + extra_size + comment
        while len(extra) >= 4:
            kind, long = struct.unpack("<HH", extra[:4])
            if kind == 1:  # 64-bit values stand here for those that the entry marks as too large, in this order
                wide = iter(struct.unpack(f"<{long // 8}Q", extra[4:4 + long // 8 * 8]))
                plain, packed, local = (next(wide) if x == 0xFFFFFFFF else x for x in (plain, packed, local))
            extra = extra[4 + long:]
        if method == 0:
            sizes = struct.unpack("<HH", read(local + 26, 4))
            found[name] = (local + 30 + sum(sizes), local + 30 + sum(sizes) + packed)
    return found


def byte_ranges(path: str) -> Iterator[tuple[str, int, int]]:
    """Ranges of whole records, of about RANGE_BYTES each; a WARC member without index is one range."""
    files, at = open_folder(path)
    with files.open_input_file(at) as file:
        members = central_directory(file, file.size())
        for name, (begin, end) in members.items():
            if not name.endswith((".warc", ".warc.gz")):
                continue
            index = members.get("indexes/" + name.rpartition("/")[2].partition(".")[0] + ".idx")
            if not index:
                yield path, begin, end
                continue
            file.seek(index[0])
            last = 0
            for (stop,) in struct.iter_unpack("<Q", file.read(index[1] - index[0])):
                if stop - last >= RANGE_BYTES or begin + stop == end:
                    yield path, begin + last, begin + stop
                    last = stop


class Part(io.RawIOBase):
    """The bytes from `begin` to `end` of an open file, read as they are asked for."""

    def __init__(self, file, begin: int, end: int):
        file.seek(begin)
        self.file, self.left = file, end - begin

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        data = self.file.read(min(len(buffer), self.left))
        self.left -= len(data)
        buffer[:len(data)] = data
        return len(data)


def parse_records(data) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers (names in lower case) and block of each WARC record of a stream."""
    while line := data.readline():
        if not line.startswith(b"WARC/"):
            continue
        headers = {}
        while (line := data.readline().strip()):
            name, _, value = line.decode("utf-8", "replace").partition(":")
            headers[name.strip().lower()] = value.strip()
        yield headers, data.read(int(headers.get("content-length", 0)))


def read_archives(archives: DataFrame) -> DataFrame:
    """The response and revisit records of `archives` (path), with the columns of RECORD.

    Length and digest are those of the full payload: computed from it for a
    response, as recorded for a revisit, whose `payload` is NULL.
    """

    def located(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path in batch["path"]:
                yield pd.DataFrame(byte_ranges(path), columns=["path", "begin", "end"])

    def records(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [c.split()[0] for c in RECORD.split(", ")]
        for batch in batches:
            for path, begin, end in batch.itertuples(index=False):
                files, at = open_folder(path)
                with files.open_input_file(at) as file:
                    raw = io.BufferedReader(Part(file, begin, end), 1 << 20)
                    zipped = raw.peek(2)[:2] == b"\x1f\x8b"
                    found = filter(None, starmap(page_row, parse_records(gzip.GzipFile(fileobj=raw) if zipped else raw)))
                    while rows := list(islice(found, ROWS_AT_ONCE)):
                        yield pd.DataFrame(rows, columns=names).astype({"page_id": "Int64", "refers_to": "Int64"})

    ranges = archives.select("path").mapInPandas(located, "path string, begin long, end long")
    # The ranges are few small rows, which only a given number of partitions keeps apart.
    parts = int(archives.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return ranges.repartition(parts, F.col("path"), F.col("begin")).mapInPandas(records, RECORD)


def page_row(headers: dict[str, str], block: bytes) -> tuple | None:
    kind = headers.get("warc-type")
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = block.partition(b"\r\n\r\n")
    name, url = page_of(headers.get("warc-record-id")), headers.get("warc-target-uri")
    if kind == "response":
        return name, len(payload), hashlib.sha256(payload).hexdigest(), kind, None, url, payload
    length = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    digest = headers.get("warc-payload-digest", "").rpartition(":")[2]
    return name, int(length[1]) if length else 0, digest, kind, page_of(headers.get("warc-refers-to")), url, None


def archive_pages(pages: DataFrame) -> DataFrame:
    """Write `pages` to archives in a new shared folder and read their records back."""
    return read_archives(write_archives(pages, new_folder(pages.sparkSession, "warc")))
