"""Web archives (WARC): writing pages, rewriting monolithic archives, reading by offset.

An archive that was compressed as one gzip stream can only be read from its
start.  The normaliser inflates such a stream once, writes every record as a
gzip member of its own, and lists the members' offsets in an index file beside
the archive, so that any record can be read alone.

Archives are files in the shared folder.  Each task writes files under names
of its own and reports them in its result row; files of tasks that were lost
or repeated are in nobody's result and are never read.
"""

from __future__ import annotations

import base64
import datetime as dt
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marquee.llm.columns import store, text_pieces
from marquee.operators.joins import join_lookup
from marquee.session import fresh_path

GZIP = 31  # zlib window bits for gzip framing
LEVEL = 4
CHUNK = 1 << 20
END = b"\r\n\r\n"
PRINTABLE = "".join(map(chr, range(0x21, 0x7F)))


def _open(uri: str):
    """The file system and path of a URI, also of Hadoop's short form ``file:/x``."""
    from pyarrow.fs import FileSystem

    uri = re.sub(r"^file:/(?!/)", "file:///", uri)
    return FileSystem.from_uri(uri if "://" in uri else f"file://{uri}")


def make_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """A response with its payload, or a revisit that names the page with the same payload."""
    digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    block = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    head = ["WARC/1.1", f"WARC-Type: {'response' if refers_to is None else 'revisit'}",
            f"WARC-Record-ID: <urn:page:{'' if page_id is None else page_id}>", f"WARC-Date: {date}",
            f"WARC-Target-URI: {quote(url or 'about:blank', safe=PRINTABLE)}", f"WARC-Payload-Digest: sha1:{digest}",
            "Content-Type: application/http; msgtype=response"]
    if refers_to is None:
        block += payload
    else:
        head += ["WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                 f"WARC-Refers-To: <urn:page:{refers_to}>"]
    return "\r\n".join([*head, f"Content-Length: {len(block)}"]).encode() + END + block + END


def _headers(data: bytes) -> dict[str, str]:
    lines = (line.partition(":") for line in data.decode("utf-8", "replace").split("\r\n")[1:])
    return {name.strip().lower(): value.strip() for name, _, value in lines}


def split_records(chunks: Iterator[bytes]) -> Iterator[bytes]:
    """Whole records, from the inflated text of an archive in pieces of any size."""
    held = bytearray()
    need = 0
    for chunk in chunks:
        held += chunk
        while len(held) >= need:
            head = held.find(END)
            if head < 0:
                break
            need = head + 2 * len(END) + int(_headers(bytes(held[:head]))["content-length"])
            if len(held) < need:
                break
            yield bytes(held[:need])
            del held[:need]
            need = 0
    if held.strip():
        raise ValueError("the archive ends inside a record")


def inflate(file) -> Iterator[bytes]:
    """The content of a gzip file, of one member or many, read once from start to end."""
    stream = zlib.decompressobj(GZIP)
    while data := file.read(CHUNK):
        while data:
            if stream.eof:
                stream = zlib.decompressobj(GZIP)
            yield stream.decompress(data, 4 * CHUNK)
            while stream.unconsumed_tail:
                yield stream.decompress(stream.unconsumed_tail, 4 * CHUNK)
            data = stream.unused_data
    if not stream.eof:
        raise ValueError("the archive's gzip stream is cut off")


def write_archives(pages: DataFrame, folder: str, date: str | None = None) -> DataFrame:
    """Write each task's pages as one archive, compressed as a single stream.

    ``pages`` has ``page_id, url, html, refers_to``.  Returns ``path, records``.
    """
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0
        system, name = _open(path)
        with system.open_output_stream(name, compression=None) as file:
            stream = zlib.compressobj(LEVEL, wbits=GZIP)
            for piece in text_pieces(batches, 2):
                for row in zip(*(c.to_pylist() for c in piece.columns)):
                    page_id, url, html, refers_to = row
                    file.write(stream.compress(make_record(page_id, url, (html or "").encode(), refers_to, date)))
                    count += 1
            file.write(stream.flush())
        yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([count], pa.int64())})

    _make_folder(folder)
    return store(pages.select("page_id", "url", "html", "refers_to").mapInArrow(write, "path string, records long"), "archives")


def _make_folder(folder: str) -> None:
    system, name = _open(folder)
    system.create_dir(name, recursive=True)


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite archives with one gzip member per record and an index file beside each.

    The index ``<archive>.idx`` has a line ``offset length record-id`` for each
    member.  Returns ``path, records`` of the new archives.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for source in (path for batch in batches for path in batch.column(0).to_pylist()):
            path, at, count = f"{folder}/{uuid.uuid4().hex}.warc.gz", 0, 0
            system, name = _open(path)
            old, old_name = _open(source)
            with (old.open_input_stream(old_name, compression=None) as file,
                  system.open_output_stream(name, compression=None) as out,
                  system.open_output_stream(f"{name}.idx", compression=None) as index):
                for record in split_records(inflate(file)):
                    member = zlib.compress(record, LEVEL, wbits=GZIP)
                    out.write(member)
                    key = _headers(record[:record.index(END)])["warc-record-id"]
                    index.write(f"{at} {len(member)} {key}\n".encode())
                    at += len(member)
                    count += 1
            yield pa.RecordBatch.from_pydict({"path": [path], "records": pa.array([count], pa.int64())})

    _make_folder(folder)
    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return store(spread.mapInArrow(rewrite, "path string, records long"), "normalised-archives")


def parse_record(record: bytes) -> tuple:
    """The row of one record, its payload checked against the digest."""
    head, _, block = record.partition(END)
    fields = _headers(head)
    http, _, payload = block[:-len(END)].partition(END)
    digest = base64.b32decode(fields["warc-payload-digest"].removeprefix("sha1:")).hex()
    page = lambda key: int(x) if (x := fields.get(key, "").removeprefix("<urn:page:").rstrip(">")) else None
    kind = fields["warc-type"]
    if kind == "response" and hashlib.sha1(payload).hexdigest() != digest:
        raise ValueError(f"payload of page {page('warc-record-id')} does not match its digest")
    return (page("warc-record-id"), int(_headers(http)["content-length"]), digest, kind, page("warc-refers-to"),
            unquote(fields["warc-target-uri"]), payload.decode() if kind == "response" else None)


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Every record of normalised archives, read member by member through the index files.

    Returns ``page_id, payload_bytes, payload_digest, record_type, refers_to,
    url, html``; ``html`` is null for revisits, and left out on request.
    """
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url", "html"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.string()]
    width = len(names) - (not with_payload)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (path for batch in batches for path in batch.column(0).to_pylist()):
            system, name = _open(path)
            rows, held = [], 0
            with system.open_input_stream(f"{name}.idx", compression=None) as index:
                members = [tuple(map(int, line.split()[:2])) for line in index.read().splitlines()]
            with system.open_input_file(name) as file:
                for k, (offset, length) in enumerate(members):
                    file.seek(offset)
                    record = zlib.decompress(file.read(length), wbits=GZIP)
                    rows.append(parse_record(record)[:width])
                    held += len(record)
                    if held > 4 * CHUNK or k == len(members) - 1:
                        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names[:width])
                        rows, held = [], 0

    schema = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long, url string"
    spread = archives.select("path").repartition(max(1, archives.count()), "path")
    return spread.mapInArrow(read, schema + (", html string" if with_payload else ""))


def link_revisits(pages: DataFrame, least_bytes: int = 1000) -> DataFrame:
    """Pages with ``refers_to``: the largest page id that has the same payload.

    Null for that page itself, and for payloads under ``least_bytes``.
    """
    size = F.octet_length("html")
    known = pages.select("page_id", "url", "html").withColumn("digest", F.sha1(F.coalesce("html", F.lit("")).cast("binary")))
    shared = (known.where(size >= least_bytes).groupBy("digest")
              .agg(F.max("page_id").alias("original"), F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    linked = join_lookup(known, store(shared, "shared-payloads"), "digest", "left")
    revisits = F.col("original").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("original"))
    return linked.select("page_id", "url", "html", F.when(revisits, F.col("original")).alias("refers_to"))


def archive_pages(pages: DataFrame, folder: str | None = None) -> DataFrame:
    """Archive pages and return the normalised archives (``path, records``).

    ``pages`` has ``page_id, url, html``; other columns are not read.  Null
    html is an empty payload, and a null url is written as ``about:blank``.
    Repeated rows are archived each on their own.  Without a ``folder``, the
    archives go to a new one under the session's shared folder.
    """
    folder = folder or fresh_path(pages.sparkSession, "web-archives")
    monolithic = write_archives(link_revisits(pages.withColumn("page_id", F.col("page_id").cast("long"))), f"{folder}/monolithic")
    return normalise_archives(monolithic, f"{folder}/records")
