"""Write web pages to indexed ZIP packages of WARC records, deduplicating payloads."""

import gzip
import uuid
import zipfile
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freightlens.llm.archive_reader import MANIFEST, resolve_filesystem
from freightlens.llm.batches import iter_chunks
from freightlens.llm.columns import text_bytes, sanitize_text
from freightlens.llm.warc import (
    REVISIT_PROFILE,
    format_index_line,
    format_record,
    payload_digest,
)
from freightlens.workspace import resolve_uri, materialize

PAGE_ID_FIELD = "WARC-Page-ID"
PACKAGE_BYTES = 1 << 30

# Each package's index is sorted in memory, so cap the record count as well as the size.
_MAX_PACKAGE_RECORDS = 200_000
_WARC_MEMBER_NAME = "data.warc.gz"
_HTTP_HEADER = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"


def write_packages(
    pages: DataFrame,
    folder: str,
    captured_at: datetime,
    min_revisit_bytes: int = 0,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one WARC record per (``page_id``, ``url``, ``html``) row to a new folder.

    Among pages with identical payloads of at least ``min_revisit_bytes``, the one with the largest
    id is written as a response and the rest as revisits that refer to it. The result lists each
    ``package`` with its ``records`` count and is saved in the folder as ``manifest``. The manifest
    is the source of truth: each task attempt writes its own files, and files from failed attempts
    are not listed.

    Null html becomes an empty payload, and html is never truncated. A missing URL is written as
    ``about:blank``. Null ids rank lowest. Duplicate rows each get a record, all of the same type.
    Other columns are ignored, and empty input produces no packages.
    """
    url = sanitize_text("url").alias("url")
    payload = text_bytes("html").alias("payload")
    content_hash = F.unhex(F.sha2("payload", 256))
    hashed_pages = pages.select(payload, "page_id", url).withColumn(
        "content", content_hash
    )
    # Join back only the duplicated payloads, which usually keeps this side of the join small.
    duplicates = materialize(
        hashed_pages.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("content")
        .agg(F.max("page_id").alias("original_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    captures = hashed_pages.join(duplicates, "content", "left").drop(
        "content", "copies"
    )
    spark = pages.sparkSession
    write_partition = partial(
        _write, resolve_uri(spark, folder), captured_at.astimezone(UTC), package_bytes
    )
    manifest = captures.mapInArrow(write_partition, "package string, records long")
    manifest.write.parquet(f"{folder}/{MANIFEST}")
    return spark.read.schema(manifest.schema).parquet(f"{folder}/{MANIFEST}")


def _write(
    folder: str,
    captured_at: datetime,
    package_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    chunks = (
        chunk for batch in batches for chunk in iter_chunks(batch.to_struct_array())
    )
    captures = (capture for chunk in chunks for capture in chunk.to_pylist())
    file_system, path = resolve_filesystem(folder)
    for first in captures:
        filename = f"{uuid.uuid4().hex}.zip"
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{filename}", buffer_size=1 << 20
        ) as file:
            num_records = _write_package(
                file, chain([first], captures), captured_at, package_bytes
            )
        yield pa.record_batch(
            {"package": [f"{folder}/{filename}"], "records": [num_records]}
        )


def _write_package(
    file: pa.NativeFile,
    captures: Iterable[dict],
    captured_at: datetime,
    package_bytes: int,
) -> int:
    """Write captures until the package is full and return the record count.

    Each record is a separate gzip member so that it can be read independently.
    """
    index, offset = [], 0
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    with zipfile.ZipFile(file, "w") as package:
        with package.open(
            f"archive/{_WARC_MEMBER_NAME}", "w", force_zip64=True
        ) as member:
            for capture in captures:
                url = (
                    quote(capture.pop("url"), safe="!#$%&'()*+,/:;=?@[]")
                    or "about:blank"
                )
                length = member.write(
                    gzip.compress(_build_warc_record(url, date, **capture), 4, mtime=0)
                )
                location = {
                    "filename": _WARC_MEMBER_NAME,
                    "offset": offset,
                    "length": length,
                }
                index.append(format_index_line(url, timestamp, **location))
                offset += length
                if offset >= package_bytes or len(index) >= _MAX_PACKAGE_RECORDS:
                    break
        package.writestr(
            "indexes/index.cdxj", "".join(sorted(index)), zipfile.ZIP_DEFLATED
        )
    return len(index)


def _build_warc_record(
    url: str, date: str, payload: bytes, page_id: int, original_id: int | None
) -> bytes:
    digest = payload_digest(payload)

    def make_record_id(target_page_id: int) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{target_page_id} {digest}').urn}>"

    is_revisit = original_id not in (None, page_id)
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page_id),
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "WARC-Profile": REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(original_id) if is_revisit else None,
        PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(
        headers, _HTTP_HEADER % len(payload) + (b"" if is_revisit else payload)
    )
