"""Web archives: Zstandard-compressed WARC files with a shared dictionary.

An archive starts with a skippable frame that holds the dictionary, followed
by one compressed frame for each record. Pages with equal payloads are stored
once; the others are revisit records that refer to the stored one.
"""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Iterator
from typing import BinaryIO

import pandas as pd
import zstandard
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casebook.llm.storage import new_folder, stored

DICTIONARY_MAGIC = 0x184D2A5D
SCHEME = re.compile(r"[a-zA-Z][\w+.-]*:")
S3_SCHEMES = {"s3a": "s3", "s3n": "s3"}
FRAME_MAGIC = b"\x28\xb5\x2f\xfd"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
RECORD = ("url string, page_id string, record_type string, refers_to string, payload_digest string, "
          "payload_bytes long, payload binary")


class ArchiveError(ValueError):
    """An archive that does not hold what its headers say."""


def locate(path: str) -> tuple[fs.FileSystem, str]:
    """The file system of a path or URI that all executors share, and the path on it.

    Addresses are read as Spark writes them: unescaped, and with ``s3a`` or
    ``s3n`` for S3. HDFS needs its native client library on every executor.
    """
    scheme, _, rest = path.partition(":") if SCHEME.match(path) else ("file", "", path)
    if scheme.lower() == "file":
        return fs.LocalFileSystem(), "/" + rest.lstrip("/")
    authority, _, name = rest.removeprefix("//").partition("/")
    files, root = fs.FileSystem.from_uri(f"{S3_SCHEMES.get(scheme.lower(), scheme)}://{authority}/")
    return files, f"{root.rstrip('/')}/{name}"


def dictionary_frame(dictionary: bytes) -> bytes:
    """The skippable frame that carries ``dictionary`` at the start of an archive."""
    return DICTIONARY_MAGIC.to_bytes(4, "little") + len(dictionary).to_bytes(4, "little") + dictionary


def header_block(first: str, fields: dict[str, str | int | None]) -> bytes:
    lines = [first, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def record_bytes(url: str | None, page_id: str | None, payload: bytes, length: int, digest: str,
                 refers_to: str | None) -> bytes:
    """One WARC record: a response with its payload, or a revisit of ``refers_to`` with HTTP headers only."""
    http = header_block("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=utf-8", "Content-Length": length})
    block = http if refers_to is not None else http + payload
    # A header value is one line; the line breaks and percent signs of odd URLs are escaped.
    target = None if url is None else url.replace("%", "%25").replace("\r", "%0D").replace("\n", "%0A")
    head = header_block("WARC/1.1", {
        "WARC-Type": "response" if refers_to is None else "revisit", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>",
        "WARC-Target-URI": target, "WARC-Page-ID": page_id, "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": None if refers_to is None else REVISIT_PROFILE, "WARC-Refers-To-Page-ID": refers_to,
        "Content-Type": "application/http;msgtype=response", "Content-Length": len(block)})
    return head + block + b"\r\n\r\n"


def split_headers(data: bytes, first: str) -> tuple[dict[str, str], bytes]:
    """The header fields and the rest of ``data``, whose first line must start with ``first``."""
    head, separator, rest = data.partition(b"\r\n\r\n")
    lines = head.decode().split("\r\n")
    if not separator or not lines[0].startswith(first):
        raise ArchiveError(f"expected a {first} header, found {lines[0][:40]!r}")
    return dict(line.split(": ", 1) for line in lines[1:]), rest


def parse_record(data: bytes) -> tuple:
    """Check one record's headers, lengths and digest, and return it as a row of ``RECORD``."""
    fields, rest = split_headers(data, "WARC/1.")
    length = int(fields["Content-Length"])
    if len(rest) != length + 4 or rest[length:] != b"\r\n\r\n":
        raise ArchiveError(f"record of {len(rest) - 4} bytes, its header says {length}")
    http, payload = split_headers(rest[:length], "HTTP/")
    size, digest, kind = int(http["Content-Length"]), fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and (len(payload) != size or hashlib.sha1(payload).hexdigest() != digest):
        raise ArchiveError("the payload does not match its length or digest")
    if kind == "revisit" and payload:
        raise ArchiveError("a revisit record holds a payload")
    url = fields.get("WARC-Target-URI")
    url = None if url is None else url.replace("%0A", "\n").replace("%0D", "\r").replace("%25", "%")
    return (url, fields.get("WARC-Page-ID"), kind, fields.get("WARC-Refers-To-Page-ID"), digest, size,
            payload if kind == "response" else None)


def read_archive(file: BinaryIO, chunk: int = 1 << 20) -> Iterator[tuple]:
    """Read an archive record by record: its dictionary first, then one frame for each record."""
    head = file.read(8)
    if len(head) < 8 or int.from_bytes(head[:4], "little") != DICTIONARY_MAGIC:
        raise ArchiveError("the archive does not start with a dictionary frame")
    size = int.from_bytes(head[4:], "little")
    dictionary = file.read(size)
    if len(dictionary) != size:
        raise ArchiveError("the dictionary frame is cut short")
    if dictionary.startswith(FRAME_MAGIC):
        dictionary = zstandard.ZstdDecompressor().decompressobj().decompress(dictionary)
    reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary) if dictionary else None)
    data = file.read(chunk)
    while data:
        frame, parts = reader.decompressobj(), []
        while True:
            parts.append(frame.decompress(data))
            if frame.eof:
                break
            data = file.read(chunk)
            if not data:
                raise ArchiveError("the last record is cut short")
        yield parse_record(b"".join(parts))
        data = frame.unused_data or file.read(chunk)


def train_dictionary(pages: DataFrame, size: int = 32768, max_pages: int = 500) -> bytes:
    """A compression dictionary fitted on at most ``max_pages`` pages; empty if they are too few to fit one."""
    rows = (pages.where("length(html) > 0").select(F.substring("html", 1, 20000).alias("html"))
            .limit(max_pages).collect())
    try:
        return zstandard.train_dictionary(size, [r["html"].encode() for r in rows]).as_bytes()
    except (zstandard.ZstdError, ValueError):
        return b""


def plan_records(pages: DataFrame, min_revisit_bytes: int = 1000) -> DataFrame:
    """Decide which pages are stored in full and which revisit an equal payload.

    Of equal payloads of at least ``min_revisit_bytes``, the one with the
    largest ``page_id`` is the response. If its row is repeated, each copy is.
    """
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha1(payload).alias("digest"),
                          F.length(payload).cast("long").alias("length"))
    # Only payloads that are held more than once; the page contents take no part in this shuffle.
    repeated = stored(hashed.where(F.col("length") >= min_revisit_bytes).groupBy("digest")
                      .agg(F.max("page_id").alias("kept"), F.count(F.lit(1)).alias("n")).where("n > 1")
                      .select("digest", "kept"), "repeated-payloads")
    refers_to = F.when(~F.col("kept").eqNullSafe(F.col("page_id")), F.col("kept"))
    return (hashed.join(repeated, "digest", "left").withColumn("refers_to", refers_to)
            .select("page_id", "url", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
                    "digest", "length", "refers_to"))


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = 256 << 20,
                   min_revisit_bytes: int = 1000) -> DataFrame:
    """Write ``pages`` (``page_id``, ``url``, ``html``) as archives into ``folder``; returns their paths as ``path``.

    Each task writes archives of about ``archive_bytes`` under names of its
    own. Only archives of tasks that succeeded are listed, so that a retried
    or lost task leaves no record twice. A NULL page has an empty payload.
    """
    dictionary = pages.sparkSession.sparkContext.broadcast(train_dictionary(pages))

    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shared = dictionary.value
        files, root = locate(folder)
        files.create_dir(root, recursive=True)
        frames = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(shared) if shared else None)
        out, paths, written = None, [], 0
        for batch in batches:
            for page_id, url, payload, digest, length, refers_to in batch.itertuples(index=False):
                if out is None or written >= archive_bytes:
                    if out is not None:
                        out.close()
                    paths.append(f"{folder}/{uuid.uuid4().hex}.warc.zst")
                    out, written = files.open_output_stream(f"{root}/{paths[-1].rsplit('/', 1)[1]}"), 0
                    out.write(dictionary_frame(shared))
                frame = frames.compress(record_bytes(url, page_id, payload or b"", length, digest, refers_to))
                out.write(frame)
                written += len(frame)
        if out is not None:
            out.close()
        yield pd.DataFrame({"path": paths}, dtype="object")

    planned = plan_records(pages, min_revisit_bytes).withColumns(
        {"page_id": F.col("page_id").cast("string"), "refers_to": F.col("refers_to").cast("string")})
    return stored(planned.mapInPandas(write, "path string"), "archives")


def read_archives(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """Read every archive listed in ``path``, one row per record; a damaged archive fails the job."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names = [field.strip().split()[0] for field in RECORD.split(",")]
        for batch in batches:
            for path in batch["path"]:
                files, name = locate(path)
                with files.open_input_stream(name) as file:
                    rows, held = [], 0
                    for row in read_archive(file):
                        rows.append(row if with_payload else (*row[:-1], None))
                        held += len(rows[-1][-1] or b"") + 500
                        if held > 8 << 20:
                            yield pd.DataFrame(rows, columns=names, dtype="object")
                            rows, held = [], 0
                    yield pd.DataFrame(rows, columns=names, dtype="object")

    paths = archives.select("path")
    spread = max(1, min(paths.count(), 10000))
    return paths.repartition(spread).mapInPandas(read, RECORD)


def archive_round_trip(spark: SparkSession, pages: DataFrame) -> DataFrame:
    """Archive all pages and list the records read back, with ids of their original type."""
    kind = pages.schema["page_id"].dataType
    records = read_archives(write_archives(pages, new_folder(spark, "archives")), with_payload=False)
    return records.select(F.col("page_id").cast(kind).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          F.col("refers_to").cast(kind).alias("refers_to"), "url")
