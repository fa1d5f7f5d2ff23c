"""Reading and writing WARC 1.1 archives, with revisit records for duplicate payloads."""

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import datetime, timedelta
from functools import partial
from itertools import chain
from pathlib import PurePosixPath
from time import time_ns
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    sha2,
    struct,
    substring_index,
    unhex,
    unix_micros,
)

from wordatlas.llm.batches import limit_arrow_batch_size
from wordatlas.llm.columns import named
from wordatlas.llm.groups import with_group_aggregates
from wordatlas.plans.joins import SizedLookup
from wordatlas.plans.layout import register_module_by_value, task_count
from wordatlas.plans.workspace import materialize
from wordatlas.sources.files import Location

register_module_by_value(__name__)

ARCHIVE_BYTES = 2**30
_LISTING = "archives"
_READ_BYTES = 2**14
_BATCH_BYTES = 2**22
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_URL_SAFE = "%!#$&'()*+,/:;=?@[]"
RECORD_FIELDS = {
    "page_id": pa.int64(),
    "url": pa.string(),
    "captured_at": pa.timestamp("us", "UTC"),
    "record_type": pa.string(),
    "payload_bytes": pa.int64(),
    "payload_digest": pa.string(),
    "refers_to": pa.int64(),
    "archive": pa.string(),
    "offset": pa.int64(),
    "length": pa.int64(),
}
RECORD_SCHEMA = (
    "page_id bigint, url string, captured_at timestamp, record_type string, payload_bytes bigint, "
    "payload_digest string, refers_to bigint, archive string, offset bigint, length bigint"
)


class RecordMetadata(NamedTuple):
    """Metadata of a WARC record, including the ``offset`` and ``length`` of its gzip member."""

    page_id: int | None
    url: str
    captured_at: datetime
    record_type: str
    payload_bytes: int
    payload_digest: str
    refers_to: int | None
    archive: str
    offset: int
    length: int


def write_archives(
    pages: DataFrame,
    folder: str,
    captured_at: Column,
    min_revisit_bytes: int = 0,
    id_col: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> None:
    """Write one WARC record per row to a new ``folder``, with UTF-8 HTML as the payload.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest integer
    id is written as a ``response`` and the others as ``revisit`` records that refer to it.
    Duplicate rows each get a record, and a row with a null id is always a response. Null HTML
    becomes an empty payload, a null timestamp the Unix epoch, and a null or empty URL
    ``about:blank``; other URLs are percent-encoded as needed. Payloads are never truncated. Other
    columns are ignored, and empty input produces a folder with no archives.

    Each record is a separate gzip member, which allows random access by offset. Each task attempt
    writes uniquely named files, and the folder's ``archives`` manifest lists only the files of
    committed attempts. A lost executor can therefore only leave orphan files that are never read.
    """
    target = Location(pages.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} is not empty")
    # Create the manifest folder first so a failed run's files aren't read as third-party archives.
    (target / _LISTING).make_folder()
    rows = pages.select(
        named(id_col).cast("bigint").alias("id"),
        named(url).cast("string").alias("url"),
        coalesce(unix_micros(captured_at), lit(0)).alias("time"),
        coalesce(named(html).cast("string"), lit("")).cast("binary").alias("payload"),
    ).withColumn("content", unhex(sha2("payload", 256)))

    eligible = rows.filter(
        col("id").isNotNull() & (F.length("payload") >= min_revisit_bytes)
    )
    eligible = materialize(eligible.drop("payload"))
    aggregates = [
        F.max(struct("id", "url", "time")).alias("original"),
        F.min("id").alias("first"),
    ]
    duplicates = with_group_aggregates(
        eligible, ["content"], aggregates, expr("first < original.id")
    )
    duplicates = duplicates.filter("id < original.id").select(
        "id", "content", "original"
    )
    revisits = SizedLookup(duplicates.distinct())
    records = rows.join(revisits.hinted(), ["id", "content"], "left").drop("content")
    limit_arrow_batch_size(pages.sparkSession)
    write_partition = partial(_write, target.uri(), ARCHIVE_BYTES)
    manifest = records.mapInArrow(
        write_partition, "archive string, records bigint, bytes bigint"
    )
    manifest.write.parquet((target / _LISTING).path, mode="append")


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``folder`` and name of each ``archive``, repartitioned for parallel reads.

    Uses the manifest from ``write_archives`` if present, otherwise all ``*.warc.gz`` in the folder.
    """
    source = Location(spark, folder)
    if (source / _LISTING).exists():
        listing = spark.read.parquet((source / _LISTING).path)
    else:
        files = spark.read.load(source.path, "binaryFile", pathGlobFilter="*.warc.gz")
        name = substring_index("path", "/", -1).alias("archive")
        listing = files.select(name, col("length").alias("bytes"))
    listing = listing.withColumn("folder", lit(source.uri()))
    total_bytes = listing.agg(F.sum("bytes")).first()[0] or 0
    return listing.repartition(max(task_count(spark), total_bytes // ARCHIVE_BYTES))


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all response and revisit records in a folder. ``payload`` is null for revisits.

    Third-party archives are supported if each record is a gzip member; their page ids are null. A
    truncated archive or a payload that does not match its SHA-1 digest fails the job.
    """
    return list_archives(spark, folder).mapInArrow(
        _read, f"{RECORD_SCHEMA}, payload binary"
    )


def scan_archives(
    listing: Iterable[pa.RecordBatch],
) -> Iterator[tuple[RecordMetadata, bytes | None]]:
    """Stream the records and payloads for batches of ``list_archives`` rows. Runs on executors."""
    for entry in chain.from_iterable(batch.to_pylist() for batch in listing):
        filesystem, path = _resolve_path(entry["folder"], entry["archive"])
        record_count = 0
        with filesystem.open_input_stream(
            path, compression=None, buffer_size=2**20
        ) as stream:
            for offset, length, member in _iter_gzip_members(stream):
                if parsed := _parse_record(member, entry["archive"], offset, length):
                    record_count += 1
                    yield parsed
        if record_count != entry.get("records", record_count):
            raise ValueError(
                f"{path} holds {record_count} of {entry['records']} records"
            )


def _resolve_path(folder: str, name: str) -> tuple[fs.FileSystem, str]:
    filesystem, path = fs.FileSystem.from_uri(
        quote(folder.replace("s3a://", "s3://", 1), ":/@")
    )
    return filesystem, str(PurePosixPath(path, name))


def _write(
    folder: str, limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, 64)
        for batch in batches
        for start in range(0, len(batch), 64)
    )
    members = (
        _build_page_record(page) for chunk in chunks for page in chunk.to_pylist()
    )
    for first_member in members:
        name = f"{uuid.uuid4().hex}.warc.gz"
        filesystem, path = _resolve_path(folder, name)
        with filesystem.open_output_stream(
            path, compression=None, buffer_size=2**20
        ) as stream:
            bytes_written, record_count = stream.write(_build_warcinfo_record(name)), 0
            for member in chain([first_member], members):
                bytes_written, record_count = (
                    bytes_written + stream.write(member),
                    record_count + 1,
                )
                if bytes_written >= limit:
                    break
        yield pa.record_batch(
            {"archive": [name], "records": [record_count], "bytes": [bytes_written]}
        )


def _build_warcinfo_record(name: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": _format_warc_date(time_ns() // 1000),
        "WARC-Filename": name,
        "Content-Type": "application/warc-fields",
    }
    return _compress_record(
        headers, b"software: wordatlas\r\nformat: WARC File Format 1.1\r\n"
    )


def _build_page_record(page: dict) -> bytes:
    payload = page["payload"]
    original = page["original"]
    digest = _digest(payload)
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _format_record_id(page["id"], page["time"], digest),
        "WARC-Date": _format_warc_date(page["time"]),
        "WARC-Target-URI": _encode_target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http;msgtype=response",
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _format_record_id(
                original["id"], original["time"], digest
            ),
            "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
            "WARC-Refers-To-Date": _format_warc_date(original["time"]),
        }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    return _compress_record(
        headers,
        _serialize_headers("HTTP/1.1 200 OK", http_headers)
        + (b"" if original else payload),
    )


def _digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def _format_record_id(page_id: int | None, micros: int, digest: str) -> str:
    return f"<urn:x-page:{'' if page_id is None else page_id}:{micros}:{digest}>"


def _parse_page_id(record_id: str) -> int | None:
    return (
        int(match[1])
        if (match := re.match(r"<urn:x-page:(-?\d+):", record_id))
        else None
    )


def _format_warc_date(micros: int) -> str:
    return (datetime(1970, 1, 1) + timedelta(microseconds=micros)).isoformat() + "Z"


def _encode_target_uri(url: str | None) -> str:
    return quote(url, _URL_SAFE) if url else "about:blank"


def _serialize_headers(start_line: str, headers: dict) -> bytes:
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items()),
        "",
        "",
    ]
    return "\r\n".join(lines).encode()


def _split_headers_and_body(message: bytes) -> tuple[dict[str, str], bytes]:
    """Return the headers, keyed by lowercase name, and the body. The start line is skipped."""
    head, _, body = message.partition(b"\r\n\r\n")
    fields = (
        line.partition(":") for line in head.decode(errors="replace").split("\r\n")[1:]
    )
    return {name.lower(): value.strip() for name, _, value in fields}, body


def _compress_record(headers: dict, block: bytes) -> bytes:
    head = _serialize_headers("WARC/1.1", headers | {"Content-Length": len(block)})
    return zlib.compress(head + block + b"\r\n\r\n", level=1, wbits=31)


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member."""
    offset, data = 0, stream.read(_READ_BYTES)
    while data:
        decompressor = zlib.decompressobj(wbits=31)
        chunks = []
        bytes_consumed = 0
        while data and not decompressor.eof:
            chunks.append(decompressor.decompress(data))
            bytes_consumed += len(data) - len(decompressor.unused_data)
            data = decompressor.unused_data or stream.read(_READ_BYTES)
        if not decompressor.eof:
            raise ValueError(f"the archive ends inside the record at offset {offset}")
        yield offset, bytes_consumed, b"".join(chunks)
        offset += bytes_consumed


def _parse_record(
    member: bytes, name: str, offset: int, length: int
) -> tuple[RecordMetadata, bytes | None] | None:
    headers, body = _split_headers_and_body(member)
    record_type = headers["warc-type"]
    size = int(headers["content-length"])
    if body[size:] != b"\r\n\r\n":
        raise ValueError(
            f"the gzip member at offset {offset} of {name} is not one whole record"
        )
    if record_type not in ("response", "revisit"):
        return None
    is_http = headers.get("content-type", "").startswith("application/http")
    http_headers, payload = (
        _split_headers_and_body(body[:size]) if is_http else ({}, body[:size])
    )
    digest_match = re.fullmatch(
        "sha1:([A-Z2-7]{32})", headers.get("warc-payload-digest", "")
    )
    if record_type == "revisit":
        content_length = http_headers.get("content-length", "")
        payload = None
        digest = digest_match[1] if digest_match else ""
        size = int(content_length) if content_length.isdecimal() else None
    else:
        digest, size = _digest(payload), len(payload)
        if digest_match and digest_match[1] != digest:
            raise ValueError(
                f"the payload at offset {offset} of {name} does not match its digest"
            )
    record = RecordMetadata(
        page_id=_parse_page_id(headers["warc-record-id"]),
        url=headers["warc-target-uri"].strip("<>"),
        captured_at=datetime.fromisoformat(headers["warc-date"]),
        record_type=record_type,
        payload_bytes=size,
        payload_digest=digest,
        refers_to=_parse_page_id(headers.get("warc-refers-to", "")),
        archive=name,
        offset=offset,
        length=length,
    )
    return record, payload


def _read(listing: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema(RECORD_FIELDS | {"payload": pa.binary()})
    rows, batch_bytes = [], 0
    for record, payload in scan_archives(listing):
        rows.append(record._asdict() | {"payload": payload})
        batch_bytes += record.length + len(payload or b"")
        if batch_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_bytes = [], 0
    yield pa.RecordBatch.from_pylist(rows, schema)
