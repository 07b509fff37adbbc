"""WARC archives compressed with Zstandard: one frame per record, a dictionary in front.

Each writing task makes its own archives in a shared folder and lists them in a
table; only the lists of tasks that finished count, so a repeated task leaves no
record twice.  An archive starts with a skippable frame that holds the
dictionary its records were compressed with.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
import uuid
from collections.abc import Iterable, Iterator
from datetime import datetime, timezone
from itertools import islice

import pyarrow as pa
import pyarrow.fs as pafs
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskgraph.session import checkpoint_root, scratch_dir

# A skippable frame with this number holds a dictionary.
DICTIONARY_FRAME = 0x184D2A5D
ZSTD_FRAME = b"\x28\xb5\x2f\xfd"
DICTIONARY_BYTES = 16_384
# Pages at the start of an archive that its dictionary is trained on.
TRAINED_ON = 200
# A new archive is begun after so many compressed bytes.
ARCHIVE_BYTES = 1 << 28
READ_BYTES = 1 << 20
# Tasks that an archive list is spread over at most; each then reads several archives.
MOST_READERS = 10_000
SAME_PAYLOAD = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


class ArchiveError(ValueError):
    """An archive that does not follow the format."""


def _open(path: str, mode: str):
    """A file on any file system that Arrow knows."""
    system, inner = pafs.FileSystem.from_uri(path if re.match(r"\w+:", path) else f"file://{path}")
    return system.open_output_stream(inner, compression=None) if mode == "w" else system.open_input_stream(inner, compression=None)


# ---------------------------------------------------------------- records

def record(page_id, url: str | None, payload: bytes, first, date: str) -> bytes:
    """One WARC record; with ``first``, a revisit of that page's equal payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http + (payload if first is None else b"")
    head = [("WARC-Type", "response" if first is None else "revisit"), ("WARC-Record-ID", f"<urn:page:{page_id}>"),
            ("WARC-Date", date),
            ("WARC-Payload-Digest", "sha1:" + base64.b32encode(hashlib.sha1(payload).digest()).decode())]
    if url is not None:
        head.append(("WARC-Target-URI", re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", url)))
    if first is not None:
        head += [("WARC-Refers-To", f"<urn:page:{first}>"), ("WARC-Profile", SAME_PAYLOAD)]
    head += [("Content-Type", "application/http;msgtype=response"), ("Content-Length", str(len(block)))]
    lines = "".join(f"{name}: {value}\r\n" for name, value in head)
    return f"WARC/1.1\r\n{lines}\r\n".encode() + block + b"\r\n\r\n"


def parse_record(data: bytes) -> dict:
    """The fields of one record, after checking its version, headers, lengths and digest."""
    head, found, rest = data.partition(b"\r\n\r\n")
    version, *lines = head.decode("utf-8").split("\r\n")
    fields = {name.strip().lower(): value.strip() for name, _, value in (x.partition(":") for x in lines)}
    if not found or not re.fullmatch(r"WARC/1\.[01]", version):
        raise ArchiveError("a record does not start with a WARC header")
    if missing := {"warc-type", "warc-record-id", "warc-date", "content-length"} - fields.keys():
        raise ArchiveError(f"a record lacks {', '.join(sorted(missing))}")
    size = int(fields["content-length"])
    if len(rest) != size + 4 or rest[size:] != b"\r\n\r\n":
        raise ArchiveError("a record's length differs from its Content-Length")
    http, _, payload = rest[:size].partition(b"\r\n\r\n")
    told = re.search(rb"(?im)^content-length:\s*(\d+)", http)
    length = int(told[1]) if told else len(payload)
    digest = fields.get("warc-payload-digest", "").removeprefix("sha1:")
    if fields["warc-type"] == "response" and (
            length != len(payload) or digest != base64.b32encode(hashlib.sha1(payload).digest()).decode()):
        raise ArchiveError("a payload differs from its length or digest")
    page = lambda name: fields[name].removeprefix("<urn:page:").removesuffix(">") if name in fields else None
    return {"page_id": page("warc-record-id"), "url": fields.get("warc-target-uri"), "payload_bytes": length,
            "payload_digest": digest, "record_type": fields["warc-type"], "refers_to": page("warc-refers-to"),
            "payload": payload if fields["warc-type"] == "response" else None}


def read_records(path: str) -> Iterator[bytes]:
    """The records of one archive, one after another."""
    with _open(path, "r") as file:
        start = file.read(8)
        words = None
        if len(start) == 8 and struct.unpack("<I", start[:4])[0] == DICTIONARY_FRAME:
            words = file.read(struct.unpack("<I", start[4:])[0])
            if words[:4] == ZSTD_FRAME:
                words = zstandard.ZstdDecompressor().decompress(words)
            start = b""
        reader = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(words) if words else None)
        waiting = start
        while waiting := waiting or file.read(READ_BYTES):
            frame, parts = reader.decompressobj(), []
            while True:
                parts.append(frame.decompress(waiting))
                waiting = frame.unused_data if frame.eof else file.read(READ_BYTES)
                if frame.eof:
                    break
                if not waiting:
                    raise ArchiveError(f"{path} ends within a record")
            yield b"".join(parts)


# ---------------------------------------------------------------- tables

def with_first_copies(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Add ``first``: for a page whose payload equals that of others, the largest id among
    them, unless that is the page itself; null for payloads under ``least_bytes``."""
    payload = F.coalesce("html", F.lit(""))
    marked = pages.withColumn("digest", F.when(F.octet_length(payload) >= least_bytes, F.sha1(payload)))
    copies = (marked.where("digest IS NOT NULL").groupBy("digest")
              .agg(F.max("page_id").alias("last"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
              .drop("copies").checkpoint())
    return (marked.join(copies, "digest", "left").drop("digest")
            .withColumn("first", F.when(F.col("last") != F.col("page_id"), F.col("last"))).drop("last"))


def write_archives(pages: DataFrame, folder: str, least_bytes: int = 0, date: str | None = None) -> DataFrame:
    """Write a record per row of ``pages(page_id, url, html)`` and return the archives' list.

    A null html is an empty payload.  Rows with equal payloads are stored once, by the
    row with the largest id; rows equal in id too are all stored.
    """
    checkpoint_root(pages.sparkSession)
    date = date or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")

    def rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for values in zip(*(batch.column(k) for k in range(4))):
                page_id, url, html, first = (v.as_py() for v in values)
                yield page_id, url, (html or "").encode(), first

    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        source, ended = rows(batches), False
        while not ended:
            early = [record(*row, date) for row in islice(source, TRAINED_ON)]
            if not early:
                return
            try:
                words = zstandard.train_dictionary(DICTIONARY_BYTES, early)
            except zstandard.ZstdError:  # too few or too short for training
                words = zstandard.ZstdCompressionDict(b"".join(early)[:DICTIONARY_BYTES],
                                                      dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            packer = zstandard.ZstdCompressor(dict_data=words)
            path, size, count = f"{folder}/{uuid.uuid4().hex}.warc.zst", 0, 0
            with _open(path, "w") as file:
                raw = words.as_bytes()
                file.write(struct.pack("<II", DICTIONARY_FRAME, len(raw)) + raw)
                ended = True
                for data in early:
                    size += file.write(packer.compress(data)) or 0
                    count += 1
                for row in source:
                    size += file.write(packer.compress(record(*row, date))) or 0
                    count += 1
                    if size >= ARCHIVE_BYTES:
                        ended = False
                        break
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [count]})

    columns = with_first_copies(pages.select("page_id", "url", "html"), least_bytes)
    columns.select("page_id", "url", "html", "first").mapInArrow(write, "path string, records bigint").write.parquet(f"{folder}/list")
    return pages.sparkSession.read.parquet(f"{folder}/list")


def read_archives(archives: DataFrame, payloads: bool = True) -> DataFrame:
    """All records of the archives in the column ``path``, with the payloads unless told otherwise.

    Raises ``ArchiveError`` for records with missing headers, wrong lengths or digests.
    """
    schema = ("page_id string, url string, payload_bytes bigint, payload_digest string, record_type string, "
              "refers_to string" + ", payload binary" * payloads)
    names = [c.split()[0] for c in schema.split(", ")]

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                made, size = [], 0
                for data in read_records(path):
                    made.append(parse_record(data))
                    size += len(data)
                    if size > 16 * READ_BYTES:
                        yield rows_of(made)
                        made, size = [], 0
                yield rows_of(made)

    def rows_of(made: list[dict]) -> pa.RecordBatch:
        kinds = {"payload_bytes": pa.int64(), "payload": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array([m[n] for m in made], kinds.get(n, pa.string())) for n in names], names=names)

    # One archive is read by one task; the list of archives is short.
    tasks = max(1, min(archives.count(), MOST_READERS))
    return archives.select("path").repartition(tasks, "path").mapInArrow(read, schema)


def archived_pages(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Write ``pages`` to archives in a new shared folder and read their records back."""
    folder = scratch_dir(pages.sparkSession, "warc")
    kind = pages.schema["page_id"].dataType
    read = read_archives(write_archives(pages, folder, least_bytes), payloads=False)
    number = lambda name: F.when(F.col(name) != "None", F.col(name)).cast(kind).alias(name)
    return read.select(number("page_id"), "payload_bytes", "payload_digest", "record_type", number("refers_to"), "url")
