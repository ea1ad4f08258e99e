"""Read WARC records from ZIP packages, such as WACZ files, without extracting them.

The first stage reads only each package's central directory and indexes, and splits its WARC members
into byte ranges at record boundaries. The second stage reads the ranges, so many tasks can read one
large package in parallel. Executors open packages through ``pyarrow.fs``, which supports local,
HDFS, S3, GCS and Azure URIs.
"""

import gzip
import math
import posixpath
import re
from collections import defaultdict
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from freightlens.llm.warc import Record, parse_index, parse_records, payload_digest
from freightlens.llm.zip_directory import (
    STORED,
    read_data_offset,
    open_range,
    read_directory,
)
from freightlens.workspace import materialize

MANIFEST = "manifest"
RANGE_BYTES = 32 << 20

_BATCH_BYTES = 4 << 20
_RANGE_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "member": pa.string(),
        "method": pa.int32(),
        "start": pa.int64(),
        "size": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "package": pa.string(),
        "member": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "url": pa.string(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_header": pa.string(),
        "payload": pa.binary(),
        "payload_digest": pa.string(),
    }
)


def find_packages(spark: SparkSession, path: str) -> DataFrame:
    """List the ``.wacz`` and ``.zip`` files under a path as ``package`` rows, without opening them.

    If a folder has a manifest, only the packages it lists are returned. Any others come from failed
    writer task attempts and are truncated or contain duplicate records. The manifest stays valid if
    the folder is moved.
    """
    uri = F.col("_metadata.file_path")
    package = F.col("package")
    files = spark.read.format("binaryFile").load(
        path, pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    parquet_rows = spark.read.schema("package string").parquet(
        path, pathGlobFilter="*.parquet", recursiveFileLookup=True
    )
    manifest_pattern = f"/{MANIFEST}/[^/]*$"
    folder = F.regexp_replace(uri, manifest_pattern, "/")
    filename = F.substring_index(package, "/", -1)
    manifest_entries = parquet_rows.where(
        uri.rlike(manifest_pattern) & package.isNotNull()
    ).select(folder.alias("folder"), F.concat(folder, filename).alias("package"))
    discovered = files.select(
        F.regexp_replace(uri, "[^/]+$", "").alias("folder"), uri.alias("package")
    )
    return (
        discovered.join(manifest_entries, "folder", "anti")
        .unionByName(manifest_entries)
        .select("package")
    )


def read_records(packages: DataFrame, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """Read all records from the ``.warc`` and ``.warc.gz`` members of each ``package`` URI.

    Each row has ``package``, ``member``, ``record_id``, ``record_type``, ``url``, ``headers``
    (keyed by lowercase name), ``http_header``, ``payload`` and ``payload_digest`` (computed from
    the bytes read). Revisits have a null payload and digest; use ``resolve_revisits`` to look them
    up. A task buffers a few megabytes of records, or a single larger record.

    Byte ranges cover each member completely, so records missing from an index are still read.
    Unindexed or deflated members are streamed as a single range. Null URIs are skipped, duplicate
    URIs are read once, other columns are ignored, and empty input returns no rows. A corrupt
    package fails the job with an error that names it.
    """
    parallelism = packages.sparkSession.sparkContext.defaultParallelism
    package_uris = (
        packages.select("package")
        .dropna()
        .repartition(parallelism, "package")
        .distinct()
    )
    plan = partial(_plan_ranges, range_bytes=range_bytes)
    ranges = materialize(
        package_uris.mapInArrow(plan, from_arrow_schema(_RANGE_SCHEMA))
    )
    num_ranges, total_bytes = ranges.agg(
        F.count("*"), F.zeroifnull(F.sum("size"))
    ).first()
    num_partitions = max(
        1, min(num_ranges, max(parallelism, math.ceil(total_bytes / range_bytes)))
    )
    return ranges.repartition(num_partitions).mapInArrow(
        _read_ranges, from_arrow_schema(_RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the ``columns`` of the record each revisit refers to.

    It is null for other record types. ``records`` is scanned three times, so it should be
    materialized. Only revisits are joined, and adaptive query execution handles the skew when many
    of them refer to the same record.
    """
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits, non_revisits = (
        records.drop("original").where(condition)
        for condition in (is_revisit, ~is_revisit)
    )
    originals = materialize(
        non_revisits.select(
            F.col("record_id").alias("original_id"),
            F.struct(*columns).alias("original"),
        )
        .dropna(subset="original_id")
        .dropDuplicates(["original_id"])
    )
    join_condition = F.col("headers")["warc-refers-to"] == originals["original_id"]
    resolved = revisits.join(originals, join_condition, "left").drop(
        originals["original_id"]
    )
    return resolved.unionByName(non_revisits, allowMissingColumns=True)


def resolve_filesystem(uri: str) -> tuple[fs.FileSystem, str]:
    """Return the PyArrow file system and path for a Spark URI, mapping s3a and s3n to s3."""
    return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _plan_ranges(
    batches: Iterator[pa.RecordBatch], range_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for package in batch["package"].to_pylist():
            with _open_package(package) as file:
                rows = [
                    (package, *byte_range)
                    for byte_range in _iter_byte_ranges(file, range_bytes)
                ]
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows, pa.struct(_RANGE_SCHEMA))
            )


def _iter_byte_ranges(
    file: pa.NativeFile, range_bytes: int
) -> Iterator[tuple[str, int, int, int]]:
    members = read_directory(file)
    # For each member, keep one indexed offset per ``range_bytes`` interval as a split point.
    split_points = defaultdict(dict)
    for index in (
        member for member in members if re.search(r"\.cdxj?(\.gz)?$", member.name)
    ):
        lines = _open_member_stream(
            file,
            index.name,
            index.method,
            read_data_offset(file, index),
            index.stored_size,
        )
        for name, offset in parse_index(lines):
            split_points[posixpath.basename(name)].setdefault(
                offset // range_bytes, offset
            )

    warc_members = [
        member for member in members if member.name.endswith((".warc", ".warc.gz"))
    ]
    names = [posixpath.basename(member.name) for member in warc_members]
    for member, name in zip(warc_members, names, strict=True):
        can_split = member.method == STORED and names.count(name) == 1
        bounds = sorted({**(split_points[name] if can_split else {}), 0: 0}.values())
        if bounds[-1] > member.stored_size:
            raise ValueError(f"An index points past the end of {member.name}")
        data_offset = read_data_offset(file, member)
        for start, end in zip(bounds, [*bounds[1:], member.stored_size], strict=True):
            yield member.name, member.method, data_offset + start, end - start


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for package, member, *range_args in zip(
            *batch.to_pydict().values(), strict=True
        ):
            rows, buffered_bytes = [], 0
            with _open_package(package) as file:
                for record in parse_records(
                    _open_member_stream(file, member, *range_args)
                ):
                    rows.append(
                        {"package": package, "member": member, **_record_to_row(record)}
                    )
                    buffered_bytes += len(record.block) + 1_000
                    if buffered_bytes >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)
                        rows, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(rows, _RECORD_SCHEMA)


def _record_to_row(record: Record) -> dict:
    headers, (http_header, payload) = record.headers, record.http_parts()
    has_payload = headers.get("warc-type") != "revisit"
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "url": headers.get("warc-target-uri"),
        "headers": list(headers.items()),
        "http_header": None if http_header is None else http_header.decode("latin-1"),
        "payload": payload if has_payload else None,
        "payload_digest": payload_digest(payload) if has_payload else None,
    }


def _open_member_stream(
    file: pa.NativeFile, name: str, method: int, start: int, size: int
) -> BinaryIO:
    stream = open_range(file, start, size, method)
    return gzip.GzipFile(fileobj=stream, mode="rb") if name.endswith(".gz") else stream


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    file_system, path = resolve_filesystem(package)
    try:
        with file_system.open_input_file(path) as file:
            yield file
    except Exception as error:
        error.add_note(f"while reading the package {package}")
        raise
