"""Web pages in WARC files, with a two-level index of the captures.

**Archive.** Each page is a gzip member of its own, so it can be read alone. A
payload that another page already has is written as a ``revisit`` record that
refers to the first one.

**Index.** Captures are sorted by URL key, with the host reversed
(``org,example,www)/path``), so that a site's pages lie together. They are stored in
compressed blocks of a few thousand lines; a sparse directory holds one row per
block. A lookup searches the directory, reads and searches single blocks, and then
reads single records.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import zlib
from bisect import bisect_left
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
import pyarrow.dataset as ds
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedsmith.llm.storage import locate, new_file, open_file
from feedsmith.llm.url_rules import url_host
from feedsmith.session import fresh_dir, materialize
from feedsmith.tables import read_table

#: Captures per compressed index block.
BLOCK_LINES = 3000
#: A task starts a new archive file beyond this size.
FILE_BYTES = 1 << 30
#: Smaller payloads are always written in full.
MIN_REVISIT_BYTES = 0
NO_DATE = "1970-01-01T00:00:00Z"

_SAFE = "".join(map(chr, range(0x21, 0x7F)))


def capture_key(url: Column, page_id: Column) -> Column:
    """Sort key of a capture: the URL with its host reversed, then the page."""
    host = F.array_join(F.reverse(F.split(url_host(url), r"\.")), ",")
    rest = F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*(.*)", 1), F.lit(""))
    # Index lines are split at tabs and newlines, which a broken URL can hold anywhere.
    plain = F.regexp_replace(F.concat(host, F.lit(")"), rest), r"[\x00-\x20\x7f]", "%20")
    return F.concat(plain, F.lit(" "), F.lpad(F.coalesce(page_id.cast("string"), F.lit("-")), 20, "0"))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None, date: str) -> bytes:
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if first is not None else http + payload
    head = [
        "WARC/1.1", f"WARC-Type: {'response' if first is None else 'revisit'}", f"WARC-Record-ID: <urn:page:{page_id}>", f"WARC-Date: {date}",
        f"WARC-Payload-Digest: sha1:{digest}", "Content-Type: application/http; msgtype=response", f"Content-Length: {len(block)}",
    ]
    if url is not None:
        head.append(f"WARC-Target-URI: {quote(url, safe=_SAFE)}")
    if first is not None:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest", f"WARC-Refers-To: <urn:page:{first}>"]
    return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n", compresslevel=3, mtime=0)


def parse_record(member: bytes) -> dict:
    """What a record written here says: page, type, reference, and size and digest of the full payload."""
    head, _, rest = gzip.decompress(member).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = rest[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    page = lambda name: None if fields[name] == "<urn:page:None>" else int(fields[name][len("<urn:page:"): -1])
    revisit = fields["WARC-Type"] == "revisit"
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    if not revisit and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"record {fields['WARC-Record-ID']} is damaged")
    return {
        "page_id": page("WARC-Record-ID"), "payload_bytes": int(http.rpartition(b": ")[2]), "payload_digest": digest,
        "record_type": fields["WARC-Type"], "refers_to": page("WARC-Refers-To") if revisit else None,
    }


def write_archive(pages: DataFrame, folder: str, min_revisit_bytes: int = MIN_REVISIT_BYTES, date: str = NO_DATE) -> DataFrame:
    """Write ``pages`` (``page_id, url, html``) as WARC files in ``folder``; returns the captures.

    A capture is ``key, file, offset, length``. Of pages with equal payloads of at
    least ``min_revisit_bytes``, that with the smallest ``page_id`` is written in full
    (each of its rows, if it is repeated); pages without an id are always written in
    full. A null ``html`` is an empty payload.
    """
    html = F.coalesce("html", F.lit(""))
    rows = pages.select("page_id", "url", html.alias("html"), F.sha1(html.cast("binary")).alias("sha1"))
    same = rows.where(F.octet_length("html") >= min_revisit_bytes).groupBy("sha1").agg(F.min("page_id").alias("first"), F.max("page_id").alias("last"))
    same = materialize(same.where("first < last").select("sha1", "first"), "shared-payloads")
    marked = rows.join(same, "sha1", "left").select(
        "page_id", "url", "html", F.when(F.col("page_id") != F.col("first"), F.col("first")).alias("first"), capture_key(F.col("url"), F.col("page_id")).alias("key"), "sha1"
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = stream = None
        at = 0
        for batch in batches:
            found = []
            columns = [batch.column(k) for k in range(batch.num_columns)]
            columns[2] = columns[2].cast(pa.binary())
            for page_id, url, payload, first, key, sha1 in zip(*(c.to_pylist() for c in columns)):
                if stream is None or at > FILE_BYTES:
                    if stream is not None:
                        stream.close()
                    (path, stream), at = new_file(folder, ".warc.gz"), 0
                member = _record(page_id, url, payload, base64.b32encode(bytes.fromhex(sha1)).decode(), first, date)
                stream.write(member)
                found.append((key, path, at, len(member)))
                at += len(member)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["key", "file", "offset", "length"])
        if stream is not None:
            stream.close()

    return materialize(marked.mapInArrow(write, "key string, file string, offset long, length long"), "captures")


def build_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> str:
    """Write the sorted captures as compressed blocks in ``folder``; returns the path of the block directory."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path = stream = None
        at, lines = 0, []

        def block() -> pa.RecordBatch:
            nonlocal at, lines
            packed = zlib.compress("\n".join("\t".join(map(str, x)) for x in lines).encode())
            stream.write(packed)
            row = {"first": lines[0][0], "last": lines[-1][0], "path": path, "offset": at, "length": len(packed)}
            at, lines = at + len(packed), []
            return pa.RecordBatch.from_pylist([row])

        for batch in batches:
            for line in zip(*(batch.column(k).to_pylist() for k in range(4))):
                if stream is None:
                    path, stream = new_file(folder, ".cdx.z")
                lines.append(line)
                if len(lines) == block_lines:
                    yield block()
        if lines:
            yield block()
        if stream is not None:
            stream.close()

    directory = fresh_dir(captures.sparkSession, "capture-directory")
    ordered = captures.repartitionByRange("key").sortWithinPartitions("key")
    ordered.mapInArrow(write, "first string, last string, path string, offset long, length long").write.parquet(directory)
    return directory


def find_captures(keys: DataFrame, directory: str) -> DataFrame:
    """``file, offset, length`` of all captures whose key is in ``keys`` (one column ``key``).

    Each task gets a range of the keys, and reads the rows of the directory and the
    index blocks that this range touches.
    """

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, inner = locate(directory)
        rows = ds.dataset(inner, filesystem=system, format="parquet")
        for batch in batches:
            wanted = batch.column(0).to_pylist()
            if not wanted:
                continue
            near = rows.to_table(filter=(ds.field("last") >= wanted[0]) & (ds.field("first") <= wanted[-1])).sort_by("first").to_pylist()
            lasts, found = [r["last"] for r in near], []
            opened: tuple[int, list[list[str]], list[str]] = (-1, [], [])
            for key in wanted:
                k = bisect_left(lasts, key)
                while k < len(near) and near[k]["first"] <= key:
                    if opened[0] != k:
                        with open_file(near[k]["path"]) as file:
                            file.seek(near[k]["offset"])
                            lines = [x.split("\t") for x in zlib.decompress(file.read(near[k]["length"])).decode().split("\n")]
                        opened = (k, lines, [x[0] for x in lines])
                    at = bisect_left(opened[2], key)
                    while at < len(opened[2]) and opened[2][at] == key:
                        found.append((opened[1][at][1], int(opened[1][at][2]), int(opened[1][at][3])))
                        at += 1
                    k += 1
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found)], names=["file", "offset", "length"])

    ordered = keys.select("key").distinct().repartitionByRange("key").sortWithinPartitions("key")
    return ordered.mapInArrow(search, "file string, offset long, length long")


#: Bytes of the archive that a task reads.
BYTES_PER_TASK = 16 << 20


def read_records(places: DataFrame) -> DataFrame:
    """What the records at ``file, offset, length`` say; their payloads are checked against their digests."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]
        types = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        path = file = None
        for batch in batches:
            found = []
            for name, offset, length in zip(*(batch.column(k).to_pylist() for k in range(3))):
                if name != path:
                    if file is not None:
                        file.close()
                    path, file = name, open_file(name)
                file.seek(offset)
                found.append(parse_record(file.read(length)))
            yield pa.RecordBatch.from_arrays([pa.array([f[n] for f in found], type=t) for n, t in zip(names, types)], names=names)

    # The places are few bytes, but what lies there isn't: the number of tasks follows the bytes to read.
    places = materialize(places, "capture-places")
    tasks = -(-(places.agg(F.sum("length")).first()[0] or 1) // BYTES_PER_TASK)
    ordered = places.repartitionByRange(tasks, "file", "offset").sortWithinPartitions("file", "offset")
    return ordered.mapInArrow(read, "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long")


def archived_pages(pages: DataFrame) -> DataFrame:
    """Archive ``pages``, index the archive, and look all of them up again.

    Returns a row per page: ``page_id, payload_bytes, payload_digest`` (SHA-1 in base
    32), ``record_type``, and ``refers_to``, the page that holds a revisit's payload.
    """
    folder = fresh_dir(pages.sparkSession, "archive")
    captures = write_archive(pages, folder)
    directory = build_index(captures, folder)
    return read_records(find_captures(pages.select(capture_key(F.col("url"), F.col("page_id")).alias("key")), directory))


def archived_pages_from_tables(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ``pages`` table, read back from its archive."""
    return archived_pages(read_table(spark, tables_dir, "pages"))
