import gzip
import io
import json
import random
import zipfile

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dinelens.llm.archive_reader import (
    header,
    list_archives,
    read_index,
    read_records,
    resolve_revisits,
)
from dinelens.llm.archive_writer import PAGE_ID_HEADER, write_archives
from dinelens.llm.zip_directory import ArchiveError, list_members, read_member_lines
from tests.helpers import assert_rows_equal, make_df, collect_tuples

PAGES_SCHEMA = "page_id bigint, url string, html string"


def record(record_id):
    body = f"body {record_id}\r\n\r\nmore".encode()
    return (
        b"WARC/1.0\r\nwarc-type: resource\r\ncontent-length: %d\r\n\r\n%s\r\n\r\n"
        % (len(body), body)
    )


def write_third_party_package(path, warc_method=zipfile.ZIP_STORED, shift=0):
    """Write a simulated third-party WACZ package with plain and gzipped WARC files and a block-gzipped index."""
    index_lines = [b'!meta 0 {"format": "cdxj-gzip-1.0"}\n']
    with zipfile.ZipFile(path, "w") as package:
        for name, encode, record_ids in (
            ("a.warc", bytes, range(3)),
            ("b.warc.gz", gzip.compress, range(3, 6)),
        ):
            content = b""
            for record_id in record_ids:
                encoded = encode(record(record_id))
                entry = {
                    "url": f"u{record_id}",
                    "filename": name,
                    "offset": str(len(content) + shift),
                    "length": len(encoded),
                }
                index_lines.append(f"key 20200101000000 {json.dumps(entry)}\n".encode())
                content += encoded
            package.writestr(f"archive/{name}", content + bytes(shift), warc_method)
        package.writestr(
            "indexes/index.cdx.gz", b"".join(map(gzip.compress, index_lines))
        )


@pytest.mark.parametrize("zip64_limit", [zipfile.ZIP64_LIMIT, 10])
def test_central_directory_locates_every_member(monkeypatch, zip64_limit):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", zip64_limit)
    contents = {"first": b"x" * 50, "empty": b"", "dir/é": b"PK\x05\x06" * 9}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = b"PK\x05\x06" + b"looks like the end record" + b"PK\x05\x06"
        for name, content in contents.items():
            package.writestr(name, content)
        package.writestr("lines", b"one\n\ntwo", zipfile.ZIP_DEFLATED)
    assert (b"PK\x06\x06" in buffer.getvalue()) == (zip64_limit == 10)
    file = pa.BufferReader(buffer.getvalue())
    *stored, deflated = list_members(file)
    assert {
        member.name: file.read_at(member.size, member.start) for member in stored
    } == contents
    assert list(read_member_lines(file, deflated)) == [b"one", b"two"]


@pytest.mark.parametrize("content", [b"", b"PK\x05\x06", b"no archive at all" * 9])
def test_rejects_non_zip_files(content):
    with pytest.raises(ArchiveError):
        list_members(pa.BufferReader(content))


def test_filtered_index_reads_only_matching_records(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    write_third_party_package(tmp_path / "other tool.wacz")
    archives = list_archives(spark, str(tmp_path))
    records = read_records(
        read_index(archives.union(archives)).where("url in ('u0', 'u2', 'u4')")
    )
    expected = [
        ("resource", f"body {record_id}\r\n\r\nmore".encode())
        for record_id in (0, 2, 4)
    ]
    assert_rows_equal(collect_tuples(records, "record_type", "payload"), expected)


# These packages are intentionally malformed.
@pytest.mark.parametrize(
    "flaw, message",
    [
        ({"warc_method": zipfile.ZIP_DEFLATED}, "not a stored member"),
        ({"shift": 3}, "not a whole WARC"),
    ],
)
def test_malformed_package_error_includes_file_name(spark, tmp_path, flaw, message):
    write_third_party_package(tmp_path / "bad.wacz", **flaw)
    with pytest.raises(Exception, match=f"bad.wacz.*{message}"):
        read_records(read_index(list_archives(spark, str(tmp_path)))).collect()


@pytest.mark.parametrize("session", ["spark", "large_spark"])
def test_pages_round_trip_with_deduplicated_payloads(request, session, tmp_path):
    spark = request.getfixturevalue(session)
    large_html = "é" * 50
    small_html = "x" * 99
    huge_html = random.Random(0).randbytes(3 << 20).hex()
    # A synthetic payload and URL that mimic WARC syntax.
    warc_like_html = "\r\n\r\nWARC/1.1\r\nContent-Length: 1\r\n\r\n"
    injection_url = "http://a/\r\nWARC-Type: revisit"
    responses = [
        (1, "b", large_html),
        (1, "b", large_html),
        (2, None, small_html),
        (3, "c", small_html),
        (4, "d", None),
        (5, "e", ""),
    ]
    responses += [(6, injection_url, warc_like_html), (7, "g", huge_html)]
    revisits = [(8, "a", large_html), (8, "a", large_html), (None, "a", large_html)]
    pages = make_df(spark, revisits + responses, PAGES_SCHEMA).withColumns(
        {"digest": F.lit(1), "payload": F.lit(2)}
    )
    packages = write_archives(pages.coalesce(2), str(tmp_path), max_archive_bytes=1000)
    assert packages.count() > 2

    # Simulate partial output from a failed task attempt.
    (tmp_path / "abandoned.wacz").write_bytes(b"half a package")
    records = read_records(read_index(list_archives(spark, str(tmp_path))))
    resolved = resolve_revisits(
        records.withColumn("page_id", header(PAGE_ID_HEADER).cast("long")),
        "page_id",
        "payload",
    )
    columns = (
        "page_id",
        "record_type",
        "length(payload)",
        "original.page_id as holder",
        "original.payload",
    )
    assert_rows_equal(
        collect_tuples(resolved.selectExpr(*columns)),
        [
            (i, "response", len((html or "").encode()), i, (html or "").encode())
            for i, _, html in responses
        ]
        + [(i, "revisit", 0, 1, html.encode()) for i, _, html in revisits],
    )


def test_package_is_readable_by_standard_tools(spark, tmp_path):
    write_archives(
        make_df(
            spark, [(1, "https://www.example.com/A?b#c", "<p>hi</p>")], PAGES_SCHEMA
        ),
        str(tmp_path),
    )
    [path] = tmp_path.glob("*.wacz")
    with zipfile.ZipFile(path) as package:
        assert package.testzip() is None
        assert gzip.decompress(package.read("archive/data.warc.gz")).endswith(
            b"\r\n\r\n<p>hi</p>\r\n\r\n"
        )
        assert package.read("indexes/index.cdxj").startswith(b"com,example,www)/a?b 2")


def test_empty_input_returns_no_records(spark, tmp_path):
    records = read_records(
        read_index(write_archives(make_df(spark, [], PAGES_SCHEMA), str(tmp_path)))
    )
    assert resolve_revisits(records, "payload").count() == 0
