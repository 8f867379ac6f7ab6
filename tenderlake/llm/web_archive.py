"""Web archives with a two-level capture index.

Pages are written as WARC records, each compressed on its own, so one can be
read without the rest.  Of captures with equal payloads one is stored whole;
the others are revisit records that name it.

The index has a line per capture, sorted by URL with the host reversed, so a
site's captures stand together.  Lines are compressed in blocks; a sparse
directory holds each block's first key and place.  A lookup searches the
directory in memory, then one block, and reads one range of one archive.

Archives and index blocks are written by tasks to files of their own under a
shared folder.  A task that is run again writes new files, and only those
that the finished task reports are ever read.
"""

from __future__ import annotations

import base64
import hashlib
import json
import re
import uuid
import zlib
from bisect import bisect_left, bisect_right
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import lru_cache
from urllib.parse import urlsplit

import pandas as pd
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tenderlake.session import WorkTables

#: Index lines in a compressed block.
BLOCK_LINES = 3_000
#: An archive is closed once it is this long, in bytes.
ARCHIVE_BYTES = 1 << 30


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    """The file system and path of a URI, whichever way its scheme's slashes are written."""
    return fs.FileSystem.from_uri(re.sub(r"^file:/*", "file:///", uri) if ":" in uri else f"file://{uri}")


def capture_key(url: str, page_id: int) -> str:
    """Sort key of a capture: reversed host, path and query in lower case, then the page's number."""
    try:
        parts = urlsplit(url.strip().lower())
        host, port = parts.hostname or "", parts.port
    except ValueError:  # not a URL
        return f"{re.sub(r'\s', '+', url)} {page_id:020d}"
    place = ",".join(reversed(host.split("."))) + (f":{port}" if port else "")
    rest = (parts.path or "/") + (f"?{parts.query}" if parts.query else "")
    return f"{place}){re.sub(r'\s', '+', rest)} {page_id:020d}"


def _record(page: object, date: str) -> bytes:
    """A whole WARC record; a revisit keeps the HTTP header but not the payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page.payload_bytes}\r\n\r\n".encode()
    revisit = page.refers_to is not None
    block = http if revisit else http + page.payload
    url = re.sub(r"\s", "%20", page.url)
    header = ["WARC/1.1", f"WARC-Type: {'revisit' if revisit else 'response'}", f"WARC-Record-ID: <urn:page:{page.page_id}>",
              f"WARC-Target-URI: {url}", f"WARC-Date: {date}", f"WARC-Payload-Digest: sha1:{page.digest}",
              "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}"]
    if revisit:
        header += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   f"WARC-Refers-To: <urn:page:{page.refers_to}>"]
    return "\r\n".join(header).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def _gzip(data: bytes) -> bytes:
    packer = zlib.compressobj(3, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def with_first_captures(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """(page_id, url, payload, payload_bytes, digest, refers_to) of ``pages`` (page_id, url, html).

    Of pages with equal payloads of at least ``least_bytes`` the one with the
    largest id is stored; the others refer to it and carry no payload.  Only
    digests are grouped, so a frequent payload moves no text.
    """
    payload = F.coalesce(F.col("html").cast("binary"), F.lit(b""))
    digests = pages.select("page_id", F.sha1(payload).alias("sha1"), F.octet_length(payload).alias("payload_bytes"))
    stored = digests.groupBy("sha1").agg(F.max("page_id").alias("stored"))
    places = digests.distinct().join(stored, "sha1").select(
        F.col("page_id").alias("id"), F.col("sha1").alias("id_sha1"), "payload_bytes",
        F.when((F.col("payload_bytes") >= least_bytes) & (F.col("stored") != F.col("page_id")), F.col("stored")).alias("refers_to"))
    return (pages.select("page_id", F.coalesce("url", F.lit("")).alias("url"), payload.alias("payload"), F.sha1(payload).alias("sha1"))
            .join(places, (F.col("page_id") == F.col("id")) & (F.col("sha1") == F.col("id_sha1")))
            .select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
                    "payload_bytes", "sha1", "refers_to"))


def write_archives(captures: DataFrame, folder: str, date: str) -> DataFrame:
    """Write WARC files to ``folder``; one row (key, archive, offset, length) per record, in a lazy frame.

    Save the result before reading it twice, or the archives are written again.
    """

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, where = _open(folder)
        archive, out = "", None
        try:
            for batch in batches:
                batch["digest"] = [base64.b32encode(bytes.fromhex(h)).decode() for h in batch["sha1"]]
                rows = []
                for page in batch.itertuples():
                    if out is None or out.tell() >= ARCHIVE_BYTES:
                        if out is not None:
                            out.close()
                        archive = f"{uuid.uuid4().hex}.warc.gz"
                        out = files.open_output_stream(f"{where}/{archive}", compression=None)
                    record, offset = _gzip(_record(page, date)), out.tell()
                    out.write(record)
                    rows.append((capture_key(page.url, page.page_id), archive, offset, len(record)))
                yield pd.DataFrame(rows, columns=["key", "archive", "offset", "length"])
        finally:
            if out is not None:
                out.close()

    return captures.withColumn("refers_to", F.col("refers_to").cast("string")).mapInPandas(write, "key string, archive string, offset long, length long")


def write_index(records: DataFrame, folder: str) -> DataFrame:
    """Write sorted, compressed blocks of index lines; one row (first, file, offset, length) per block."""

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        files, where = _open(folder)
        name, lines, blocks = f"{uuid.uuid4().hex}.cdx.gz", [], []
        with files.open_output_stream(f"{where}/{name}", compression=None) as out:

            def close_block() -> None:
                block, offset = _gzip("\n".join(lines).encode()), out.tell()
                out.write(block)
                blocks.append((lines[0].split(" {")[0], name, offset, len(block)))
                lines.clear()

            for batch in batches:
                for key, *place in batch[["key", "archive", "offset", "length"]].itertuples(index=False):
                    lines.append(f"{key} {json.dumps(dict(zip(('archive', 'offset', 'length'), place)))}")
                    if len(lines) == BLOCK_LINES:
                        close_block()
            if lines:
                close_block()
        yield pd.DataFrame(blocks, columns=["first", "file", "offset", "length"])

    return (records.repartitionByRange("key").sortWithinPartitions("key")
            .mapInPandas(write, "first string, file string, offset long, length long"))


class CaptureIndex:
    """Finds captures in the index and reads their records; used within a task."""

    def __init__(self, folder: str, directory: list[tuple[str, str, int, int]]):
        self._files, self._folder = _open(folder)
        self._directory = directory
        self._firsts = [row[0] for row in directory]
        self._block = lru_cache(maxsize=8)(self._read_block)
        self._file = lru_cache(maxsize=32)(lambda name: self._files.open_input_file(f"{self._folder}/{name}"))

    def _range(self, name: str, offset: int, length: int) -> bytes:
        return zlib.decompress(self._file(name).read_at(length, offset), 31)

    def _read_block(self, n: int) -> tuple[list[str], list[str]]:
        lines = [line.split(" {", 1) for line in self._range(*self._directory[n][1:]).decode().split("\n")]
        return [key for key, _ in lines], ["{" + place for _, place in lines]

    def find(self, start: str) -> Iterator[tuple[str, dict]]:
        """All captures whose key begins with ``start``: a capture's whole key, or a URL's and a space."""
        n = max(0, bisect_left(self._firsts, start) - 1)
        while n < len(self._firsts) and (self._firsts[n] <= start or self._firsts[n].startswith(start)):
            keys, places = self._block(n)
            for at in range(bisect_left(keys, start), bisect_right(keys, start + "\U0010ffff")):
                yield keys[at], json.loads(places[at])
            n += 1

    def read(self, place: dict) -> tuple[dict[str, str], bytes, bytes]:
        """WARC header, HTTP header and payload of a record."""
        header, _, rest = self._range(place["archive"], place["offset"], place["length"]).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        http, _, payload = rest[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
        return fields, http, payload


def read_captures(wanted: DataFrame, folder: str, directory: DataFrame) -> DataFrame:
    """(page_id, payload, payload_bytes, payload_digest, record_type, refers_to) of ``wanted`` (page_id, url).

    A task looks up about four blocks' worth of neighbouring keys.  The
    directory has a row for thousands of captures and goes to every task.
    """
    rows = sorted(map(tuple, directory.select("first", "file", "offset", "length").collect()))

    def look_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        index = CaptureIndex(folder, rows)
        for batch in batches:
            for start in range(0, len(batch), 500):
                out = []
                for page_id, key in batch[["page_id", "key"]].iloc[start:start + 500].itertuples(index=False):
                    _, place = next(index.find(key))
                    fields, http, payload = index.read(place)
                    revisit = fields["WARC-Type"] == "revisit"
                    digest = (fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit
                              else base64.b32encode(hashlib.sha1(payload).digest()).decode())
                    size = int(re.search(rb"Content-Length: (\d+)", http)[1]) if revisit else len(payload)
                    refers_to = int(fields["WARC-Refers-To"][10:-1]) if revisit else None
                    out.append((page_id, None if revisit else payload, size, digest, fields["WARC-Type"], refers_to))
                yield pd.DataFrame(out, columns=["page_id", "payload", "payload_bytes", "payload_digest", "record_type",
                                                 "refers_to"]).astype({"refers_to": "Int64"})

    key = F.pandas_udf(lambda urls, ids: pd.Series(map(capture_key, urls, ids), dtype=str), "string")
    return (wanted.select("page_id", key(F.coalesce("url", F.lit("")), "page_id").alias("key"))
            .repartitionByRange(max(1, len(rows) // 4), "key")
            .mapInPandas(look_up, "page_id long, payload binary, payload_bytes long, payload_digest string, "
                                  "record_type string, refers_to long"))


def archive_pages(pages: DataFrame, least_bytes: int = 0, date: datetime | None = None) -> tuple[str, DataFrame]:
    """Write ``pages`` (page_id, url, html) as indexed archives; their folder and the index's directory.

    A null html is an empty payload and a null url an empty one.  Pages
    without an id are left out; a repeated row is one more record.
    """
    work = WorkTables(pages.sparkSession, "web-archive")
    files, where = _open(f"{work.folder}/archives")
    files.create_dir(where)
    folder, stamp = f"{work.folder}/archives", (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")
    records = work.save(write_archives(with_first_captures(pages, least_bytes), folder, stamp), "records")
    return folder, work.save(write_index(records, folder), "directory")
