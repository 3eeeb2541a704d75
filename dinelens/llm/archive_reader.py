"""Read WARC records directly from ZIP-packaged web archives (WACZ).

An archive contains WARC files as stored (uncompressed) ZIP members, plus CDXJ indexes of their
records. ``read_index`` parses the ZIP directories and indexes into a DataFrame of byte ranges, which
can be filtered so that ``read_records`` fetches only the ranges needed. This lets many tasks read
one large archive in parallel without extracting it.
"""

import json
import posixpath
import re
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import batched, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from dinelens.llm.columns import unique_column_name
from dinelens.llm.zip_directory import (
    GZIP,
    STORED,
    ArchiveError,
    list_members,
    read_member_lines,
)
from dinelens.operators.skew import join_lookup, task_count
from dinelens.sources.storage import list_folder, materialize

MANIFEST = "_manifest"

_INDEX_NAME = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_CONTENT_LENGTH = re.compile(rb"(?im)^content-length:[ \t]*(\d+)")
_HTTP_CONTENT_TYPE = re.compile(rb"(?im)^content-type:[ \t]*application/http")
_GZIP_MAGIC = b"\x1f\x8b"
_BLANK_LINE = b"\r\n\r\n"

# Records that start in the same span of an archive go to the same task. Their reads are coalesced
# unless reading the gap between them would cost more than a new request.
_SPAN_BYTES = 2 << 20
_GAP_BYTES = 64 << 10
_ENTRIES_PER_BATCH = 10_000

_INDEX_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "member": pa.string(),
        "url": pa.string(),
        "timestamp": pa.string(),
        "mime": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "offset": pa.int64(),
        "headers": pa.string(),
        "payload": pa.binary(),
    }
)


def list_archives(spark: SparkSession, folder: str) -> DataFrame:
    """List a folder's ``archive`` paths from its manifest, falling back to a recursive file listing."""
    if MANIFEST in list_folder(spark, folder):
        return spark.read.schema("archive string").parquet(f"{folder}/{MANIFEST}")
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.{wacz,zip}", recursiveFileLookup=True
    )
    return files.select(F.col("path").alias("archive"))


def read_index(archives: DataFrame) -> DataFrame:
    """Return one row per indexed record: ``archive, member, url, timestamp, mime, offset, length``.

    ``offset`` is relative to the start of the archive. Null and duplicate ``archive`` paths are
    skipped, other columns are ignored, and empty input returns no rows. If an archive is corrupt, has
    no index, or has ZIP-compressed WARC files, the job fails with an error that includes its path.
    """
    paths = (
        archives.select("archive")
        .dropna()
        .repartition(task_count(archives.sparkSession), "archive")
    )
    return paths.distinct().mapInArrow(
        _read_index_batches, from_arrow_schema(_INDEX_SCHEMA)
    )


def read_records(index: DataFrame) -> DataFrame:
    """Read the WARC record for each index row, preserving duplicates and skipping incomplete rows.

    Returns ``archive, offset, record_type, record_id, url, date, refers_to``, the WARC ``headers``
    as text, and the ``payload``: the raw HTTP body, or the whole block for non-HTTP records. A
    revisit's payload is empty; see ``resolve_revisits``. Each task buffers one span of an archive at
    a time, or one record if that is larger.
    """
    ranges = index.select("archive", "offset", "length").dropna()
    partitioned = ranges.repartition(
        task_count(index.sparkSession), "archive", F.expr(f"offset div {_SPAN_BYTES}")
    )
    records = partitioned.sortWithinPartitions("archive", "offset").mapInArrow(
        _read_record_batches, from_arrow_schema(_RECORD_SCHEMA)
    )
    return records.select(
        "archive",
        "offset",
        header("WARC-Type").alias("record_type"),
        header("WARC-Record-ID").alias("record_id"),
        header("WARC-Target-URI").alias("url"),
        header("WARC-Date").try_cast("timestamp").alias("date"),
        header("WARC-Refers-To").alias("refers_to"),
        "headers",
        "payload",
    )


def header(name: str) -> Column:
    """Extract a field from the WARC ``headers`` by case-insensitive name, or null if missing or empty."""
    return F.nullif(
        F.regexp_extract("headers", rf"(?i)\n{re.escape(name)}:[ \t]*([^\r\n]*)", 1),
        F.lit(""),
    )


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Add an ``original`` struct with the ``columns`` of the record that contains the payload.

    Revisits resolve to the record in ``refers_to``, or to null if it is missing from ``records``.
    All other records resolve to themselves. Only revisits are joined, and hot keys are spread across
    several tasks. The input is materialized, so select only the columns you need first.
    """
    materialized = materialize(records.drop("original"))
    original = F.struct(*columns).alias("original")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    revisits = materialized.where(is_revisit)
    non_revisits = materialized.where(~is_revisit)
    join_key = unique_column_name(materialized, "holder")
    referenced_ids = materialize(
        revisits.select(F.col("refers_to").alias(join_key)).distinct()
    )
    referenced = non_revisits.select(F.col("record_id").alias(join_key), original).join(
        referenced_ids, join_key, "semi"
    )
    originals = materialize(referenced.dropDuplicates([join_key]))
    resolved = join_lookup(
        revisits.withColumn(join_key, F.col("refers_to")), originals, [join_key], "left"
    )
    return non_revisits.select("*", original).unionByName(resolved.drop(join_key))


def resolve_uri(uri: str) -> tuple[FileSystem, str]:
    """Resolve a Spark-style (unescaped) URI to a PyArrow file system and path."""
    return FileSystem.from_uri(uri if uri.startswith("/") else quote(uri, safe=":/@"))


@contextmanager
def _open_archive(archive: str) -> Iterator[pa.NativeFile]:
    file_system, path = resolve_uri(archive)
    with file_system.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, KeyError, zlib.error) as error:
            raise ArchiveError(f"{archive}: {error}") from error


def _read_index_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch["archive"].to_pylist():
            with _open_archive(archive) as file:
                for entries in batched(
                    _read_index_entries(archive, file), _ENTRIES_PER_BATCH
                ):
                    yield pa.record_batch(list(zip(*entries)), schema=_INDEX_SCHEMA)


def _read_index_entries(archive: str, file: pa.NativeFile) -> Iterator[tuple]:
    members = list_members(file)
    warcs = {
        posixpath.basename(member.name): member
        for member in members
        if member.name.startswith("archive/")
    }
    indexes = [member for member in members if _INDEX_NAME.fullmatch(member.name)]
    if not indexes:
        raise ArchiveError("the package has no index")
    for index in indexes:
        for line in read_member_lines(file, index):
            if line.startswith(b"!"):
                continue
            _, timestamp, fields = line.decode().split(" ", 2)
            entry = json.loads(fields)
            warc = warcs.get(posixpath.basename(entry["filename"]))
            offset = int(entry["offset"])
            length = int(entry["length"])
            if warc is None or warc.method != STORED:
                raise ArchiveError(f"{entry['filename']} is not a stored member")
            if not 0 <= offset < offset + length <= warc.size:
                raise ArchiveError(f"{index.name} points outside {warc.name}")
            yield archive, warc.name, entry.get("url"), timestamp, entry.get(
                "mime"
            ), warc.start + offset, length


def _read_record_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ranges = (
        row
        for batch in batches
        for row in zip(*(column.to_pylist() for column in batch.columns))
    )
    for archive, archive_ranges in groupby(ranges, itemgetter(0)):
        with _open_archive(archive) as file:
            for group in _group_nearby_ranges(
                (offset, offset + length) for _, offset, length in archive_ranges
            ):
                base = group[0][0]
                data = file.read_at(max(end for _, end in group) - base, base)
                records = [
                    (archive, start, *_split_record(data[start - base : end - base]))
                    for start, end in group
                ]
                yield pa.record_batch(list(zip(*records)), schema=_RECORD_SCHEMA)


def _group_nearby_ranges(
    ranges: Iterable[tuple[int, int]],
) -> Iterator[list[tuple[int, int]]]:
    """Group sorted byte ranges that are close enough to fetch in a single read."""
    group = []
    for start, end in ranges:
        if group and (
            start - group[-1][1] > _GAP_BYTES or start - group[0][0] > _SPAN_BYTES
        ):
            yield group
            group = []
        group.append((start, end))
    yield group


def _split_record(record: bytes) -> tuple[str, bytes]:
    """Split a WARC record into headers and payload, decompressing it first if it is gzipped."""
    if record.startswith(_GZIP_MAGIC):
        record = zlib.decompress(record, GZIP)
    headers, _, rest = record.partition(_BLANK_LINE)
    length_match = _CONTENT_LENGTH.search(headers)
    if (
        not headers.startswith(b"WARC/")
        or length_match is None
        or len(rest) < int(length_match[1])
    ):
        raise ArchiveError("an indexed range is not a whole WARC record")
    block = rest[: int(length_match[1])]
    return headers.decode(errors="replace"), (
        block.partition(_BLANK_LINE)[2] if _HTTP_CONTENT_TYPE.search(headers) else block
    )
