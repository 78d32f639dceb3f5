"""Web archives: writing pages as WARC records, and a two-level capture index to read them back.

The index sorts captures by their URL key, the host in reverse (``com,example)/path``), into
compressed blocks of a few thousand lines. A sparse directory holds the first key of each block with
the block's place, so that looking up a key is a binary search and one short read.
"""

from __future__ import annotations

import bisect
import hashlib
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import urlsplit
from uuid import NAMESPACE_URL, uuid4, uuid5

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from secmdm.functions.groups import with_group_figures
from secmdm.llm.storage import ROW_KEY, number_rows, open_folder, prepare_text_session, stored

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
BLOCK_LINES = 3000
_ENTRY = "page_id long, url string, file string, at long, size long"


def url_key(url: str | None) -> str:
    """The sort key of a URL: its host's labels in reverse, then path and query in lower case.

    Scheme, user, a leading ``www``, the default port and the fragment do not count. A null or
    unreadable URL sorts by its own text.
    """
    try:
        parts = urlsplit(url or "")
        host, port = parts.hostname or "", parts.port
    except ValueError:
        return (url or "").lower()
    labels = ",".join(reversed(re.sub(r"^www\d*\.", "", host).split(".")))
    place = f":{port}" if port and port not in (80, 443) else ""
    query = f"?{parts.query}" if parts.query else ""
    return f"{labels}{place}){parts.path or '/'}{query}".lower()


def payload_digest(payload: bytes) -> str:
    """The SHA-1 of a payload in base 32, as WARC headers give it after ``sha1:``."""
    return b32encode(hashlib.sha1(payload).digest()).decode()


def _record_id(row: int) -> str:
    return f"<urn:uuid:{uuid5(NAMESPACE_URL, f'row:{row}')}>"


def _record(row: int, page_id: int | None, url: str | None, payload: bytes, when: str, first: dict | None) -> bytes:
    """One WARC record, its own gzip member. A revisit has no payload but names the record that has it: ``first``."""
    target, size = re.sub(r"[\r\n]+", " ", url or ""), len(payload)
    head = ["WARC/1.1", f"WARC-Type: {'revisit' if first else 'response'}", f"WARC-Record-ID: {_record_id(row)}", f"WARC-Date: {when}",
            f"WARC-Target-URI: {target}", f"WARC-Payload-Digest: sha1:{payload_digest(payload)}", f"X-Page-ID: {page_id}", f"X-Payload-Length: {size}"]
    if first:
        head += [f"WARC-Profile: {REVISIT_PROFILE}", f"WARC-Refers-To: {_record_id(first['row'])}", f"X-Refers-To-Page-ID: {first['page_id']}"]
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
    body = http + (b"" if first else payload)
    head += ["Content-Type: application/http; msgtype=response", f"Content-Length: {len(body)}"]
    squeeze = zlib.compressobj(4, zlib.DEFLATED, 31)
    return squeeze.compress("\r\n".join(head).encode() + b"\r\n\r\n" + body + b"\r\n\r\n") + squeeze.flush()


def parse_record(member: bytes) -> tuple[dict[str, str], bytes]:
    """The headers of a record, names in lower case, and its payload without the HTTP head."""
    raw = zlib.decompress(member, 31)
    head, _, rest = raw.partition(b"\r\n\r\n")
    headers = {k.lower(): v for k, _, v in (line.partition(": ") for line in head.decode().split("\r\n")[1:])}
    return headers, rest[:int(headers["content-length"])].partition(b"\r\n\r\n")[2]


def write_archives(pages: DataFrame, folder: str, least_revisit: int = 0, row_key: str | None = None) -> DataFrame:
    """Writes a record per row of ``pages`` (``page_id``, ``url``, ``html``) under ``folder``; returns its captures.

    The captures are ``page_id, url, file, at, size``: where each record's gzip member lies. Of
    records with equal payloads of at least ``least_revisit`` bytes the one with the smallest page_id
    is a response and the others revisit it; a null page_id comes last, and of rows that repeat a page_id
    one is the response. A null html is an empty payload. ``row_key`` names a column of unique longs;
    without it the pages are stored and numbered first. An attempt that dies leaves a file that no
    capture names.
    """
    prepare_text_session(pages.sparkSession)
    if row_key is None:
        pages, row_key = number_rows(stored(pages.select("page_id", "url", "html"), "pages")), ROW_KEY
    rows = pages.select(F.col(row_key).alias("row"), F.col("page_id").cast("long").alias("page_id"), "url", F.coalesce("html", F.lit("")).alias("html"))
    payload = F.col("html").cast("binary")
    digests = stored(rows.select("row", "page_id", F.unhex(F.sha1(payload)).alias("sha"), F.octet_length(payload).alias("bytes")), "payload-digests")
    first = F.min(F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "row")).alias("first")
    same = with_group_figures(digests.where(F.col("bytes") >= least_revisit), ["sha", "bytes"], first)
    revisits = stored(same.where("row != first.row").select("row", "first"), "revisits")
    when = datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, at = None, f"pages-{TaskContext.get().partitionId():06d}-{uuid4().hex}.warc.gz", 0
        store, root = open_folder(folder)
        try:
            for batch in batches:
                places = []
                for page_id, url, row, html, first in zip(*(c.to_pylist() for c in batch.columns)):
                    if out is None:
                        store.create_dir(root, recursive=True)
                        out = store.open_output_stream(f"{root}/{name}", compression=None)
                    member = _record(row, page_id, url, html.encode("utf-8"), when, first)
                    out.write(member)
                    places.append((at, len(member)))
                    at += len(member)
                if places:
                    starts, sizes = zip(*places)
                    yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array([name] * len(places)), pa.array(starts, pa.int64()), pa.array(sizes, pa.int64())],
                                                     names=["page_id", "url", "file", "at", "size"])
        finally:
            if out is not None:
                out.close()

    linked = rows.join(revisits, "row", "left")
    return stored(linked.select("page_id", "url", "row", "html", "first").mapInArrow(write, _ENTRY), "captures")


def build_index(captures: DataFrame, folder: str, block_lines: int = BLOCK_LINES) -> DataFrame:
    """Writes the sorted captures as compressed blocks under ``folder``; returns the block directory.

    The directory has one row per block: ``first_key, last_key, file, at, size, lines``, in the order of
    the keys. A line of a block is the key and the capture's page_id, file, place and size, by tabs.
    """
    def key(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [re.sub(r"\s", lambda m: f"%{ord(m[0]):02x}", url_key(url)) for url in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.string()), batch.column(0), *batch.columns[2:]], names=["url_key", "page_id", "file", "at", "size"])

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        lines: list[tuple[str, str]] = []
        blocks: list[dict] = []
        out, name, at = None, f"index-{TaskContext.get().partitionId():06d}-{uuid4().hex}.gz", 0

        def close_block() -> None:
            nonlocal at, lines, out
            if out is None:
                store.create_dir(root, recursive=True)
                out = store.open_output_stream(f"{root}/{name}", compression=None)
            squeeze = zlib.compressobj(6, zlib.DEFLATED, 31)
            member = squeeze.compress("\n".join(line for _, line in lines).encode()) + squeeze.flush()
            out.write(member)
            blocks.append({"first_key": lines[0][0], "last_key": lines[-1][0], "file": name, "at": at, "size": len(member), "lines": len(lines)})
            at += len(member)
            lines = []

        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                lines.append((row[0], "\t".join(map(str, row))))
                if len(lines) == block_lines:
                    close_block()
        if lines:
            close_block()
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pylist(blocks)

    keyed = captures.select("page_id", "url", "file", "at", "size").mapInArrow(key, "url_key string, page_id long, file string, at long, size long")
    ordered = keyed.repartitionByRange("url_key", "page_id").sortWithinPartitions("url_key", "page_id")
    return stored(ordered.mapInArrow(write, "first_key string, last_key string, file string, at long, size long, lines long"), "index-directory")


def _read(store: fs.FileSystem, path: str, at: int, size: int) -> bytes:
    with store.open_input_file(path) as f:
        return f.read_at(size, at)


def _number(header: str) -> int | None:
    return None if header == "None" else int(header)


def _lines(block: bytes) -> list[list[str]]:
    return [line.split("\t") for line in zlib.decompress(block, 31).decode().split("\n")]


class CaptureIndex:
    """Looks up single URLs; the directory is one short row per block of captures."""

    def __init__(self, directory: DataFrame, folder: str):
        self.blocks = directory.orderBy("first_key", "last_key").collect()
        self.keys = [b["last_key"] for b in self.blocks]
        self.store, self.root = open_folder(folder)

    def find(self, url: str) -> list[tuple[dict[str, str], bytes]]:
        """The records of a URL in the order of their page_id: headers and payload."""
        key = re.sub(r"\s", lambda m: f"%{ord(m[0]):02x}", url_key(url))
        found = []
        for block in self.blocks[bisect.bisect_left(self.keys, key):]:
            if block["first_key"] > key:
                break
            lines = _lines(_read(self.store, f"{self.root}/{block['file']}", block["at"], block["size"]))
            for _, _, file, at, size in lines[bisect.bisect_left(lines, key, key=lambda x: x[0]):bisect.bisect_right(lines, key, key=lambda x: x[0])]:
                found.append(parse_record(_read(self.store, f"{self.root}/{file}", int(at), int(size))))
        return found


def read_archives(directory: DataFrame, folder: str) -> DataFrame:
    """Every record that the index knows, read back: ``page_id, url, record_type, refers_to, payload_bytes, payload_digest, html``.

    ``payload_bytes`` and ``payload_digest`` are those of the full payload; a response's are worked out
    from what was read, a revisit has them from its headers and a null ``html``.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = open_folder(folder)
        for block in (b for batch in batches for b in batch.to_pylist()):
            places = sorted(((f, int(a), int(s)) for _, _, f, a, s in _lines(_read(store, f"{root}/{block['file']}", block["at"], block["size"]))))
            files: dict[str, pa.NativeFile] = {}
            rows = []
            for file, at, size in places:
                if file not in files:
                    files[file] = store.open_input_file(f"{root}/{file}")
                headers, payload = parse_record(files[file].read_at(size, at))
                revisit = headers["warc-type"] == "revisit"
                rows.append({
                    "page_id": _number(headers["x-page-id"]), "url": headers["warc-target-uri"], "record_type": headers["warc-type"],
                    "refers_to": _number(headers["x-refers-to-page-id"]) if revisit else None,
                    "payload_bytes": int(headers["x-payload-length"]) if revisit else len(payload),
                    "payload_digest": headers["warc-payload-digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
                    "html": None if revisit else payload.decode("utf-8")})
                if len(rows) == 200:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows = []
            for f in files.values():
                f.close()
            if rows:
                yield pa.RecordBatch.from_pylist(rows, schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("html", pa.string())])
    blocks = max(directory.count(), 1)
    return directory.repartition(blocks).mapInArrow(read, "page_id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string, html string")
