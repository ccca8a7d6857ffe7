"""Web archives in ZIP packages: write pages as WARC records and read them back.

A package holds the members ``archive/data.warc.gz`` and ``indexes/index.cdxj``,
both stored without further compression. So a reader finds any record by a few
range reads: the end of the package names its directory, the directory the
members, the index the records. Nothing is unpacked to disk, and each record is
compressed on its own.

Pages with equal payloads are stored once: the others are ``revisit`` records.
"""

from __future__ import annotations

import hashlib
import json
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forecheck.llm.shared import materialize, sent_whole, shared_dir

#: A package is closed once its records exceed so many bytes.
PACKAGE_BYTES = 64 << 20
#: Shorter payloads are always stored.
LEAST_REVISIT = 100
DATA, INDEX = "archive/data.warc.gz", "indexes/index.cdxj"


def warc_record(page_id: int | None, url: str | None, payload: bytes, digest: str, refers_to: int | None) -> bytes:
    """One record. A revisit has the response's HTTP header, length included, but no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    body = http if refers_to is not None else http + payload
    target = "".join(c for c in url or "" if c > " ")
    head = [
        "WARC/1.1",
        f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
        f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>",
        f"WARC-Target-URI: {target}",
        f"WARC-Payload-Digest: sha256:{digest}",
        "Content-Type: application/http; msgtype=response",
        f"Content-Length: {len(body)}",
    ]
    if refers_to is not None:
        head += [f"WARC-Refers-To: <urn:page:{refers_to}>", "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n"


def parse_record(record: bytes) -> tuple[int | None, int, str, str, int | None]:
    """Page id, payload size, payload digest, record type and the page referred to."""
    head, _, body = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = body[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = fields["WARC-Record-ID"][len("<urn:page:") : -1]
    page_id = int(page) if page else None
    if fields["WARC-Type"] == "response":
        return page_id, len(payload), hashlib.sha256(payload).hexdigest(), "response", None
    size = int(http.decode().split("Content-Length: ")[1].split("\r\n")[0])
    return page_id, size, fields["WARC-Payload-Digest"].removeprefix("sha256:"), "revisit", int(fields["WARC-Refers-To"][len("<urn:page:") : -1])


def _read(file: BinaryIO, at: int, size: int) -> bytes:
    file.seek(at)
    return file.read(size)


def zip_members(file: BinaryIO, size: int) -> dict[str, tuple[int, int]]:
    """Where each stored member's data begins and how long it is, from the central directory.

    Follows the ZIP64 records where 16 or 32 bits don't suffice. ``file`` needs
    only ``seek`` and ``read``; compressed members are left out.
    """
    tail_at = max(0, size - 65_557)  # the end record with its longest comment
    tail = _read(file, tail_at, size - tail_at)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP package: it has no end of central directory")
    entries, length, start = struct.unpack("<HII", tail[end + 10 : end + 20])
    locator = tail_at + end - 20
    if locator >= 0 and _read(file, locator, 4) == b"PK\x06\x07":
        at = struct.unpack("<Q", _read(file, locator + 8, 8))[0]
        entries, length, start = struct.unpack("<QQQ", _read(file, at + 32, 24))
    directory, place, members = _read(file, start, length), 0, {}
    for _ in range(entries):
        method, = struct.unpack("<H", directory[place + 10 : place + 12])
        packed, full, name, extra, comment = struct.unpack("<IIHHH", directory[place + 20 : place + 34])
        local = struct.unpack("<I", directory[place + 42 : place + 46])[0]
        title = directory[place + 46 : place + 46 + name].decode()
        more = directory[place + 46 + name : place + 46 + name + extra]
        while len(more) >= 4:
            kind, n = struct.unpack("<HH", more[:4])
            if kind == 1:  # 64-bit values stand here for those that are full, in this order
                values = iter(struct.unpack(f"<{n // 8}Q", more[4 : 4 + n // 8 * 8]))
                full = next(values) if full == 0xFFFFFFFF else full
                packed = next(values) if packed == 0xFFFFFFFF else packed
                local = next(values) if local == 0xFFFFFFFF else local
            more = more[4 + n :]
        if method == 0:
            own_name, own_extra = struct.unpack("<HH", _read(file, local + 26, 4))
            members[title] = (local + 30 + own_name + own_extra, full)
        place += 46 + name + extra + comment
    return members


def package_records(file: BinaryIO, size: int) -> Iterator[bytes]:
    """Every record that the package's indexes list, one range read each."""
    members = zip_members(file, size)
    for index in sorted(m for m in members if m.startswith("indexes/") and m.endswith(".cdxj")):
        for line in _read(file, *members[index]).decode().splitlines():
            entry = json.loads(line.split(" ", 2)[2])
            start = members["archive/" + entry["filename"]][0]
            yield zlib.decompress(_read(file, start + entry["offset"], entry["length"]), wbits=31)


def write_packages(pages: DataFrame, folder: str) -> DataFrame:
    """Write ``page_id``, ``url``, ``payload`` (binary), ``digest`` and
    ``refers_to`` to packages in ``folder``, which all executors must reach.
    Returns each package's ``path``, ``size`` and number of ``records``.

    Each attempt of a task writes files of its own, and only those of
    finished tasks are returned, so lost executors leave no half a package.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in zip(*(c.to_pylist() for c in b.columns)))
        store, root = fs.FileSystem.from_uri(folder)
        row = next(rows, None)
        while row is not None:
            path = f"{root}/{uuid.uuid4().hex}.wacz"
            index, offset = [], 0
            with store.open_output_stream(path) as out, zipfile.ZipFile(out, "w", zipfile.ZIP_STORED) as package:
                with package.open(zipfile.ZipInfo(DATA), "w", force_zip64=True) as data:
                    while row is not None and offset < PACKAGE_BYTES:
                        page_id, url, payload, digest, refers_to = row
                        packer = zlib.compressobj(3, zlib.DEFLATED, 31)
                        record = packer.compress(warc_record(page_id, url, payload, digest, refers_to)) + packer.flush()
                        data.write(record)
                        index.append(f"page:{page_id} - " + json.dumps({"filename": DATA.rpartition("/")[2], "offset": offset, "length": len(record)}))
                        offset += len(record)
                        row = next(rows, None)
                package.writestr(zipfile.ZipInfo(INDEX), "\n".join(index))
            yield pa.RecordBatch.from_pylist([{"path": path, "size": store.get_file_info(path).size, "records": len(index)}])

    return pages.select("page_id", "url", "payload", "digest", "refers_to").mapInArrow(write, "path string, size long, records long")


def read_packages(packages: DataFrame, folder: str) -> DataFrame:
    """The records of the packages at ``path`` (with their ``size``), in the store of ``folder``."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        for batch in batches:
            for path, size in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                with store.open_input_file(path) as file:
                    rows = [parse_record(r) for r in package_records(file, size)]
                yield pa.RecordBatch.from_arrays([pa.array([r[i] for r in rows], k) for i, k in enumerate(kinds)], names)

    return packages.select("path", "size").mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archive_pages(pages: DataFrame) -> DataFrame:
    """Archive the ``html`` of every page and return what the packages hold.

    Of pages with equal payloads of at least ``LEAST_REVISIT`` bytes, the one
    with the smallest ``page_id`` is a response and the others revisit it.
    Returns ``page_id``, ``payload_bytes``, ``payload_digest`` (SHA-256 of the
    payload in UTF-8), ``record_type`` and ``refers_to``. A null html has an
    empty payload. Rows without an id revisit others but aren't revisited; rows
    that share the smallest id are all responses. Other columns are ignored.

    Packages go to a new folder in ``spark.checkpoint.dir`` and stay there.
    """
    folder = f"{shared_dir(pages.sparkSession)}/packages-{uuid.uuid4().hex}"
    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    rows = pages.select(F.col("page_id").cast("long"), "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    equal = rows.filter(F.octet_length("payload") >= LEAST_REVISIT).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("n")).filter("n > 1 and first is not null")
    typed = rows.join(sent_whole(equal.select("digest", "first")), "digest", "left").withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first")))
    return read_packages(materialize(write_packages(typed, folder)).repartition("path"), folder)
