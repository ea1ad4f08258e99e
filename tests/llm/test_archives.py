import base64
import gzip
import hashlib
import io
import shutil
import zipfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from freightlens.llm.archive_reader import find_packages, read_records
from freightlens.llm.archive_writer import write_packages
from freightlens.llm.queries import archive_round_trip
from freightlens.llm.warc import format_index_line, format_record, parse_records
from freightlens.llm.zip_directory import read_data_offset, open_range, read_directory
from tests.builders import START, create_df, records
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"


def digest(html):
    return base64.b32encode(hashlib.sha1((html or "").encode()).digest()).decode()


def resource(record_id):
    return format_record(
        {"WARC-Type": "resource", "WARC-Record-ID": record_id}, b"body %d" % record_id
    )


@pytest.mark.parametrize("zip64", [False, True])
def test_reads_members_written_by_zipfile(monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 40)
    contents = {
        "empty": b"",
        "é/stored": generate_text(1).encode(),
        "deflated": generate_text(2, 400_000).encode(),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\5\6 is also how the end record starts"
        for name, data in contents.items():
            package.writestr(
                name, data, zipfile.ZIP_DEFLATED if name == "deflated" else None
            )
    assert (b"PK\6\6" in buffer.getvalue()) == zip64
    file = pa.BufferReader(buffer.getvalue())
    assert contents == {
        m.name: open_range(
            file, read_data_offset(file, m), m.stored_size, m.method
        ).read()
        for m in read_directory(file)
    }


@pytest.mark.parametrize("data", [b"", b"PK\5\6", b"not a package" * 9])
def test_rejects_invalid_zip_file(data):
    with pytest.raises(ValueError, match="central directory"):
        read_directory(pa.BufferReader(data))


def test_parses_records_by_content_length_and_rejects_truncated_record():
    nested = format_record({"Note": "folded\r\n line"}, resource(1))
    (record,) = parse_records(io.BytesIO(nested))
    assert (record.headers["note"], record.block) == ("folded line", resource(1))
    with pytest.raises(ValueError, match="cut off"):
        list(parse_records(io.BytesIO(nested[:-9])))


def test_reads_all_records_from_third_party_packages_with_or_without_index(
    spark, tmp_path
):
    raw_records = [resource(n) for n in range(10, 16)]
    partial_index = "".join(
        format_index_line(
            "http://example.com/", "2025", filename="a.warc", offset=str(offset)
        )
        for offset in (4 * len(raw_records[0]), 2 * len(raw_records[0]))
    )
    with zipfile.ZipFile(tmp_path / "one crawl.wacz", "w") as package:
        package.writestr("archive/a.warc", b"".join(raw_records))
        package.writestr(
            "archive/b.warc.gz", gzip.compress(resource(16) + resource(17))
        )
        package.writestr("archive/c.warc", resource(18), zipfile.ZIP_DEFLATED)
        package.writestr("indexes/index.cdx.gz", gzip.compress(partial_index.encode()))
        package.writestr("datapackage.json", "{}")
    zipfile.ZipFile(tmp_path / "empty.zip", "w").close()
    packages = find_packages(spark, str(tmp_path))
    input_df = packages.union(packages).union(
        create_df(spark, "package string", [(None,)])
    )
    rows = records(read_records(input_df, range_bytes=100))
    assert sorted(row["payload"] for row in rows) == [
        b"body %d" % n for n in range(10, 19)
    ]

    # Deliberately corrupt a package by truncating it.
    (tmp_path / "broken.zip").write_bytes(
        (tmp_path / "one crawl.wacz").read_bytes()[:-30]
    )
    with pytest.raises(PythonException, match="broken.zip"):
        read_records(find_packages(spark, str(tmp_path)))


def test_large_packages_are_split_across_tasks_and_readable_by_standard_tools(
    spark, tmp_path
):
    pages = create_df(
        spark,
        PAGES_SCHEMA,
        [(n, f"http://example.com/{n}", generate_text(n)) for n in range(60)],
    )
    packages = write_packages(
        pages.coalesce(1), f"{tmp_path}/a crawl", START, package_bytes=25_000
    )
    files = list(tmp_path.glob("a crawl/*.zip"))
    assert packages.count() == len(files) == 2
    rows = records(
        read_records(packages, 4_000).withColumn("task", F.spark_partition_id())
    )
    assert sorted((row["url"], row["payload"].decode()) for row in rows) == sorted(
        (row.url, row.html) for row in pages.collect()
    )
    assert len({row["task"] for row in rows}) > len(files)
    with zipfile.ZipFile(files[0]) as package:
        assert gzip.decompress(package.read("archive/data.warc.gz")).startswith(
            b"WARC/1.1\r\n"
        )


def test_edge_case_and_duplicate_pages_round_trip(spark, tmp_path):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\n\0"
    long_html = generate_text(1, 900_000)
    rows = [
        (1, None, None),
        (2, "", ""),
        (3, "a\r\nb: é", warc_like_html),
        (None, "x", warc_like_html),
    ]
    rows += [
        (9, "x", warc_like_html),
        (9, "x", warc_like_html),
        (4, "y", long_html),
        (None, "z", "alone"),
    ]
    pages = with_conflicting_columns(
        create_df(spark, PAGES_SCHEMA, rows), "payload", "content", "original_id"
    )
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    original_ids = [2, None, 9, 9, None, None, None, None]
    expected = [
        (
            page_id,
            len((html or "").encode()),
            digest(html),
            "revisit" if original_id else "response",
            original_id,
        )
        for (page_id, _, html), original_id in zip(rows, original_ids, strict=True)
    ]
    actual = map(tuple, archive_round_trip(spark, str(tmp_path)).collect())
    assert sorted(actual, key=str) == sorted(expected, key=str)


def test_empty_table_produces_no_records(spark, tmp_path):
    assert (
        read_records(
            write_packages(create_df(spark, PAGES_SCHEMA, []), str(tmp_path), START)
        ).count()
        == 0
    )


def test_archive_round_trip_returns_every_sample_page(spark, tiny_tables):
    pages = pq.read_table(f"{tiny_tables}/pages.parquet").to_pylist()
    actual = (
        archive_round_trip(spark, tiny_tables)
        .select("page_id", "payload_digest")
        .collect()
    )
    assert sorted(map(tuple, actual)) == sorted(
        (p["page_id"], digest(p["html"])) for p in pages
    )


def test_ignores_orphaned_packages_from_failed_task_attempts(spark, tmp_path):
    pages = create_df(spark, PAGES_SCHEMA, [(1, "a", "x"), (2, "b", "y")])
    write_packages(pages.coalesce(1), str(tmp_path / "written"), START)
    crawls_dir = tmp_path / "all crawls"
    output_dir = shutil.copytree(tmp_path / "written", crawls_dir / "ours")
    (package,) = output_dir.glob("*.zip")
    # Simulate two failed task attempts: one after writing its package, the other mid-write.
    (output_dir / "repeated.zip").write_bytes(package.read_bytes())
    (output_dir / "cut-off.zip").write_bytes(package.read_bytes()[:100])
    (crawls_dir / "theirs.wacz").write_bytes(package.read_bytes())
    (crawls_dir / "unrelated.parquet").write_text("never opened")

    rows = read_records(find_packages(spark, str(crawls_dir))).collect()
    expected = {package.name, "theirs.wacz"}
    assert sorted((row.package.rpartition("/")[2], row.url) for row in rows) == sorted(
        (name, url) for name in expected for url in "ab"
    )
