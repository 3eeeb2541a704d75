"""Write pages to ZIP-packaged web archives (WACZ) with payload deduplication."""

import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelens.llm.archive_reader import MANIFEST, resolve_uri
from dinelens.llm.batches import limit_arrow_batch_size
from dinelens.llm.columns import text_or_empty
from dinelens.llm.zip_directory import GZIP
from dinelens.operators.skew import join_lookup
from dinelens.sources.storage import materialize, qualify_path, release, write_new

PAGE_ID_HEADER = "WARC-Page-ID"

# The WARC 1.1 profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_UNSAFE_IN_HEADER = re.compile(r"[\x00-\x20\x7f]")
_HOST_AND_REST = re.compile(r"(?:[^/]*//)?([^/?#]*)([^#]*)")
_ROWS_PER_BATCH = 256
_GZIP_LEVEL = 3


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 100,
    max_archive_bytes: int = 256 << 20,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write one WARC record per row of ``page_id, url, html`` and return ``archive, records`` per archive.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first page by ID (nulls
    last) and then URL becomes a response, and the rest become revisits that refer to it. Exact
    duplicate rows are written again. Null HTML becomes an empty payload, and the header for a null ID
    or URL is omitted. Spaces and control characters in URLs are percent-encoded. Other columns are
    ignored, and empty input produces no archives. The writer rolls over to a new archive after
    reaching ``max_archive_bytes`` and never splits a page. All records are dated ``captured_at``,
    which defaults to the current time.

    ``folder`` must not already contain a manifest, and executors must be able to access it through
    PyArrow (a shared mount, HDFS or an object store). Each task attempt uses unique file names and the
    manifest lists only archives from committed attempts, so executor loss does not duplicate records.
    """
    limit_arrow_batch_size(pages.sparkSession)
    payload = F.encode(text_or_empty("html"), "UTF-8")
    captures = pages.select(
        _capture_key().alias("capture"),
        payload.alias("payload"),
        F.sha2(payload, 256).alias("digest"),
    )
    by_digest = captures.where(F.length("payload") >= min_revisit_bytes).groupBy(
        "digest"
    )
    digest_stats = by_digest.agg(
        F.min("capture").alias("first"), F.count("*").alias("copies")
    )
    originals = materialize(digest_stats.where("copies > 1").drop("copies"))

    is_revisit = F.col("first") != F.col("capture")
    records = join_lookup(captures, originals, ["digest"], "left").select(
        "capture",
        "digest",
        F.length("payload").alias("size"),
        F.when(is_revisit, F.col("first")).alias("original"),
        F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload")).alias("payload"),
    )
    folder = qualify_path(pages.sparkSession, folder)
    date = (captured_at or datetime.now(UTC)).astimezone(UTC)
    write_partition = partial(
        _write_packages,
        folder=folder,
        max_bytes=max_archive_bytes,
        date=f"{date:%Y-%m-%dT%H:%M:%SZ}",
    )
    manifest = write_new(
        records.mapInArrow(write_partition, "archive string, records long"),
        f"{folder}/{MANIFEST}",
    )
    release(originals)
    return manifest


def _capture_key() -> Column:
    """Build the key that identifies a page. Among duplicate payloads, the lowest key is the original."""
    return F.struct(F.col("page_id").isNull().alias("unnamed"), "page_id", "url")


def _write_packages(
    batches: Iterable[pa.RecordBatch], folder: str, max_bytes: int, date: str
) -> Iterator[pa.RecordBatch]:
    chunks = (
        batch.slice(start, _ROWS_PER_BATCH)
        for batch in batches
        for start in range(0, len(batch), _ROWS_PER_BATCH)
    )
    rows = (row for chunk in chunks for row in chunk.to_pylist())
    for first_row in rows:
        archive = f"{folder}/{uuid.uuid4().hex}.wacz"
        file_system, path = resolve_uri(archive)
        with file_system.open_output_stream(
            path, buffer_size=1 << 20
        ) as file, zipfile.ZipFile(file, "w") as zip_file:
            record_count = _write_package_contents(
                zip_file, chain([first_row], rows), max_bytes, date
            )
        yield pa.record_batch({"archive": [archive], "records": [record_count]})


def _write_package_contents(
    zip_file: zipfile.ZipFile, rows: Iterator[dict], max_bytes: int, date: str
) -> int:
    """Write rows until ``max_bytes`` is reached, add the index and metadata, and return the record count."""
    index_lines = []
    offset = 0
    checksum = hashlib.sha256()
    timestamp = re.sub(r"\D", "", date)
    with zip_file.open("archive/data.warc.gz", "w", force_zip64=True) as warc:
        for row in rows:
            record = zlib.compress(_serialize_record(row, date), _GZIP_LEVEL, GZIP)
            warc.write(record)
            checksum.update(record)
            index_lines.append(_format_index_line(row, timestamp, offset, len(record)))
            offset += len(record)
            if offset >= max_bytes:
                break
    index = b"".join(sorted(index_lines))
    zip_file.writestr("indexes/index.cdxj", index, zipfile.ZIP_DEFLATED, _GZIP_LEVEL)
    resources = [
        _resource_descriptor("archive/data.warc.gz", checksum.hexdigest(), offset),
        _resource_descriptor(
            "indexes/index.cdxj", hashlib.sha256(index).hexdigest(), len(index)
        ),
    ]
    metadata = {
        "profile": "data-package",
        "wacz_version": "1.1.1",
        "created": date,
        "resources": resources,
    }
    zip_file.writestr("datapackage.json", json.dumps(metadata))
    return len(index_lines)


def _serialize_record(row: dict, date: str) -> bytes:
    capture = row["capture"]
    original = row["original"]
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['size']}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, row["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(capture["url"]),
        PAGE_ID_HEADER: _escape_header_value(capture["page_id"]),
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(http_headers) + len(row["payload"]),
    }
    if original:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(original, row["digest"])
        fields["WARC-Refers-To-Target-URI"] = _escape_header_value(original["url"])
    warc_headers = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    return (
        f"WARC/1.1\r\n{warc_headers}\r\n{http_headers}".encode()
        + row["payload"]
        + b"\r\n\r\n"
    )


def _record_id(capture: dict, digest: str) -> str:
    """Derive a deterministic record ID, so a revisit can reference a response written by another task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, ascii((capture['page_id'], capture['url'], digest))).urn}>"


def _format_index_line(row: dict, timestamp: str, offset: int, length: int) -> bytes:
    """Format a CDXJ line keyed by a SURT-style URL, which sorts by host starting at the top-level domain."""
    url = _escape_header_value(row["capture"]["url"])
    host, path_and_query = _HOST_AND_REST.match((url or "").lower()).groups()
    entry = {
        "url": url,
        "mime": "warc/revisit" if row["original"] else "text/html",
        "status": 200,
        "digest": f"sha256:{row['digest']}",
        "filename": "data.warc.gz",
        "offset": offset,
        "length": length,
    }
    return f"{','.join(reversed(host.split('.')))}){path_and_query or '/'} {timestamp} {json.dumps(entry)}\n".encode()


def _resource_descriptor(path: str, digest: str, size: int) -> dict:
    return {
        "name": path.rpartition("/")[2],
        "path": path,
        "hash": f"sha256:{digest}",
        "bytes": size,
    }


def _escape_header_value(value: object) -> str | None:
    return (
        None
        if value is None
        else _UNSAFE_IN_HEADER.sub(lambda match: quote(match[0]), str(value))
    )
