"""WARC records packaged in ZIP archives, read by byte range without extraction.

An archive holds two members, both stored rather than compressed:
``archive/data.warc.gz``, one gzip member per record, and ``indexes/index.cdx``,
one line per record with its place.  Because the members are stored, a record is a
byte range of the archive: the reader takes the central directory from the end of
the file (with its ZIP64 form, for large members), finds where each member begins,
and then fetches only the ranges it needs.
"""

from __future__ import annotations

import base64
import hashlib
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelkit.llm.storage import open_store, written
from reelkit.sources.locations import run_folder

DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdx"
#: Bytes of records after which a task begins another archive.
ARCHIVE_BYTES = 1 << 30
#: Bytes of records that one read fetches, about.
RANGE_BYTES = 4 << 20
#: Signatures of the end record, its ZIP64 form, the locator of that, a directory entry and a member.
END, END64, LOCATOR, ENTRY, MEMBER = b"PK\5\6", b"PK\6\6", b"PK\6\7", b"PK\1\2", b"PK\3\4"
_FULL32, _FULL16 = 0xFFFFFFFF, 0xFFFF


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def warc_record(page_id: int, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response record, or a revisit of page ``refers_to`` that leaves the payload out."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    block = http if refers_to is not None else http + payload
    lines = [
        "WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
        f"WARC-Target-URI: {quote(url or f'urn:page:{page_id}', safe=':/?#[]@!$&()*+,;=%~-._' + chr(39))}", f"WARC-Payload-Digest: sha1:{digest(payload)}",
        "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if refers_to is not None:
        lines += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[dict[str, str], dict[str, str], bytes]:
    """(WARC headers, HTTP headers, payload) of an uncompressed record."""
    head, _, rest = record.partition(b"\r\n\r\n")
    warc = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http_head, _, payload = rest[: int(warc["Content-Length"])].partition(b"\r\n\r\n")
    return warc, dict(line.split(": ", 1) for line in http_head.decode().split("\r\n")[1:]), payload


def page_number(record_id: str | None) -> int | None:
    """The page id in a record id ``<urn:page:ID>``."""
    return int(record_id[1:-1].rpartition(":")[2]) if record_id else None


def read_range(source, start: int, size: int) -> bytes:
    source.seek(start)
    data = source.read(size)
    if len(data) != size:
        raise ValueError("the archive ends early")
    return data


def stored_members(source, size: int) -> dict[str, tuple[int, int]]:
    """Name to (first byte, number of bytes) of the stored members of a ZIP archive.

    Reads the end of the file, the directory and each member's own header.
    Compressed or encrypted members can't be read by range and are left out.
    """
    tail_size = min(size, 22 + _FULL16 + 20)
    tail = read_range(source, size - tail_size, tail_size)
    at = tail.rfind(END)
    while at >= 0 and at + 22 + int.from_bytes(tail[at + 20 : at + 22], "little") != len(tail):
        at = tail.rfind(END, 0, at)  # the signature can also occur in the comment
    if at < 0:
        raise ValueError("not a ZIP archive")
    count, length, start = struct.unpack_from("<HII", tail, at + 10)
    if at >= 20 and tail[at - 20 : at - 16] == LOCATOR:
        record = read_range(source, struct.unpack_from("<Q", tail, at - 12)[0], 56)
        if record[:4] != END64:
            raise ValueError("damaged ZIP64 end record")
        count, length, start = struct.unpack_from("<QQQ", record, 32)
    directory, found, at = read_range(source, start, length), {}, 0
    for _ in range(count):
        if directory[at : at + 4] != ENTRY:
            raise ValueError("damaged ZIP directory")
        flags, method = struct.unpack_from("<HH", directory, at + 8)
        packed, full, name_size, extra_size, comment_size = struct.unpack_from("<IIHHH", directory, at + 20)
        offset = struct.unpack_from("<I", directory, at + 42)[0]
        name = directory[at + 46 : at + 46 + name_size].decode("utf-8" if flags & 0x800 else "cp437")
        extra, k = directory[at + 46 + name_size : at + 46 + name_size + extra_size], 0
        while k + 4 <= len(extra):
            kind, n = struct.unpack_from("<HH", extra, k)
            if kind == 1:  # 64-bit values, only of the fields that are full
                wide = iter(struct.unpack_from(f"<{n // 8}Q", extra, k + 4))
                full = next(wide) if full == _FULL32 else full
                packed = next(wide) if packed == _FULL32 else packed
                offset = next(wide) if offset == _FULL32 else offset
            k += 4 + n
        if method == 0 and not flags & 1:
            header = read_range(source, offset, 30)
            if header[:4] != MEMBER:
                raise ValueError("damaged ZIP member")
            found[name] = (offset + 30 + sum(struct.unpack_from("<HH", header, 26)), packed)
        at += 46 + name_size + extra_size + comment_size
    return found


def _write(folder: str, date: str, archive_bytes: int):
    def run(batches):
        store, base = open_store(folder)
        rows = ((i, u, h, r) for b in batches for i, u, h, r in zip(*(c.to_pylist() for c in b.columns)))
        row = next(rows, None)
        while row:
            path, index, written_bytes = f"{base}/{uuid.uuid4().hex}.zip", [], 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as archive:
                with archive.open(DATA, "w", force_zip64=True) as data:
                    while row and written_bytes < archive_bytes:
                        page_id, url, html, refers_to = row
                        packer = zlib.compressobj(1, wbits=31)
                        record = packer.compress(warc_record(page_id, url, (html or "").encode(), refers_to, date)) + packer.flush()
                        data.write(record)
                        index.append(f"{page_id} {written_bytes} {len(record)}\n")
                        written_bytes += len(record)
                        row = next(rows, None)
                archive.writestr(INDEX, "".join(index))
            yield pa.RecordBatch.from_pydict({"path": [path], "n_records": pa.array([len(index)], pa.int64())})

    return run


def _ranges(folder: str):
    def run(batches):
        store, _ = open_store(folder)
        for batch in batches:
            for path in batch.column(0).to_pylist():
                with store.open_input_file(path) as source:
                    members = stored_members(source, source.size())
                    begin = members[DATA][0]
                    lines = read_range(source, *members[INDEX]).decode().splitlines()
                starts, sizes = [], []
                for line in [*lines, None]:
                    offset, size = map(int, line.split()[1:]) if line else (0, 0)
                    if sizes and (line is None or offset - starts[0] >= RANGE_BYTES):
                        yield pa.RecordBatch.from_pydict({"path": [path], "start": pa.array([begin + starts[0]], pa.int64()), "sizes": pa.array([sizes], pa.list_(pa.int32()))})
                        starts, sizes = [], []
                    starts.append(offset)
                    sizes.append(size)

    return run


def _records(folder: str):
    def rows(source, start: int, sizes: list[int]) -> Iterator[tuple]:
        data, at = read_range(source, start, sum(sizes)), 0
        for size in sizes:
            warc, http, payload = parse_record(zlib.decompress(data[at : at + size], 31))
            at += size
            kind, stated = warc["WARC-Type"], warc["WARC-Payload-Digest"].removeprefix("sha1:")
            if kind == "response" and digest(payload) != stated:
                raise ValueError(f"damaged record {warc['WARC-Record-ID']}")
            size_of_payload = len(payload) if kind == "response" else int(http["Content-Length"])
            yield (page_number(warc["WARC-Record-ID"]), warc["WARC-Target-URI"], size_of_payload, stated, kind,
                   page_number(warc.get("WARC-Refers-To")), payload if kind == "response" else None)

    kinds = [pa.int64(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.binary()]
    names = ["page_id", "url", "payload_bytes", "payload_digest", "record_type", "refers_to", "payload"]

    def run(batches):
        store, _ = open_store(folder)
        for batch in batches:
            for path, start, sizes in zip(*(c.to_pylist() for c in batch.columns)):
                with store.open_input_file(path) as source:
                    columns = list(zip(*rows(source, start, sizes)))
                yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)

    return run


def write_archives(
    pages: DataFrame, folder: str, id_col: str = "page_id", url_col: str = "url", html_col: str = "html",
    least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """One WARC record per page row, in ZIP archives under ``folder``; returns ``(path, n_records)``.

    Of pages with equal payloads of at least ``least_bytes`` the one with the smallest
    id is written in full and the others as revisits of it; rows that repeat that id are
    all written in full.  A null payload is empty.  Rows with a null id are left out.
    Tasks that are repeated write new archives; those of lost attempts are in no row.
    """
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), F.col(html_col).alias("html")).filter("id IS NOT NULL")
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    keyed = rows.filter(F.octet_length(payload) >= least_bytes).select("id", F.sha1(payload).alias("key"))
    groups = keyed.groupBy("key").agg(F.min("id").alias("first"), F.max("id").alias("last")).filter("first < last")
    revisits = written(keyed.join(groups, "key").filter("id > first").groupBy("id", "key").agg(F.first("first").alias("refers_to")), "revisits")
    linked = rows.withColumn("key", F.sha1(payload)).join(revisits, ["id", "key"], "left").select("id", "url", "html", "refers_to")
    store, base = open_store(folder)
    store.create_dir(base)
    return written(linked.mapInArrow(_write(folder, date, archive_bytes), "path string, n_records long"), "archives")


def read_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Every record of the archives: id, url, payload size and digest, type, ``refers_to``, and the payload of responses.

    Directories and indexes are read first; the records are then fetched in ranges
    of bounded size, spread over all tasks however few archives hold them.
    """
    files = max(1, archives.count())
    ranges = written(archives.select("path").repartition(files, "path").mapInArrow(_ranges(folder), "path string, start long, sizes array<int>"), "ranges")
    tasks = max(archives.sparkSession.sparkContext.defaultParallelism, ranges.count() // 8)
    schema = "page_id long, url string, payload_bytes long, payload_digest string, record_type string, refers_to long, payload binary"
    return ranges.repartition(tasks, "path", "start").mapInArrow(_records(folder), schema)


def archive_pages(spark: SparkSession, folder: str) -> DataFrame:
    """All pages written as WARC records in ZIP archives, and what the archives then say of each."""
    target = run_folder(spark, "web-archives")
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return read_archives(write_archives(pages, target), target).drop("payload", "url")
