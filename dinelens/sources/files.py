"""Readers for raw text files: JSON Lines, CSV, lexicons and unparsed lines."""

from collections.abc import Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dinelens.functions.records import parse_csv_fields
from dinelens.operators.ranking import with_global_row_number
from dinelens.operators.skew import join_lookup
from dinelens.sources.csv_records import extract_file_headers, read_csv_records
from dinelens.sources.tables import Table

MAX_HEADERS = 1000

_OFFSET_BITS = 41

# Include size and modification time so that an overwritten file is treated as a new file.
_FILE_KEY_COLUMNS = ["file_name", "file_size", "modified"]


def read_json_lines(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read JSON Lines files. Archived data must be valid, so a malformed line fails the job."""
    return spark.read.schema(schema).json(path, mode="FAILFAST")


def read_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read quoted CSV records into string columns ``_c0``, ``_c1`` and so on.

    Multiline records are supported, and header lines are treated as data. The record with the most
    fields determines the column count. Empty or missing fields are null.
    """
    records = read_csv_records(spark, path)
    num_columns = records.agg(F.max(F.size("fields"))).first()[0] or 0
    return records.select(*(_get_field(i).alias(f"_c{i}") for i in range(num_columns)))


def read_csv_with_header(
    spark: SparkSession, path: str, required_positions: Sequence[int] = ()
) -> DataFrame:
    """Read CSV files like ``read_csv``, using each file's first record as its header.

    Files may differ in column order, case and presence. The output has the columns of the first file
    in name order, followed by any that later files add. Fields beyond a file's header are dropped. An empty
    column name becomes ``_c<position>``, and a duplicate name is suffixed with its position.

    Raises:
        ValueError: If a file is missing a column that the first file has at one of ``required_positions``,
            or if there are more than ``MAX_HEADERS`` distinct headers, as can happen with headerless files.
    """
    records = read_csv_records(spark, path)
    headers = extract_file_headers(records)
    distinct_headers = (
        headers.groupBy("header")
        .agg(F.min("file_name").alias("file"))
        .orderBy("file")
        .take(MAX_HEADERS + 1)
    )
    if len(distinct_headers) > MAX_HEADERS:
        raise ValueError(
            f"the files in {path} have over {MAX_HEADERS} different headers"
        )
    if not distinct_headers:
        return records.select()

    names, positions = {}, []
    for header, file in distinct_headers:
        file_columns = _normalize_column_names(header)
        positions.append({name.lower(): i for i, name in enumerate(file_columns)})
        names |= {
            name.lower(): name for name in file_columns if name.lower() not in names
        }
        if missing_columns := [
            names[key]
            for key, i in positions[0].items()
            if i in required_positions and key not in positions[-1]
        ]:
            raise ValueError(
                f"{file} lacks the columns {missing_columns} of {distinct_headers[0].file}"
            )
    field_indices = pa.array(
        [
            [file_positions.get(key, -1) for key in names]
            for file_positions in positions
        ],
        pa.list_(pa.int32()),
    )
    indices_by_header = spark.createDataFrame(
        pa.table(
            {
                "header": [header for header, _ in distinct_headers],
                "slots": field_indices,
            }
        )
    )
    indices_by_file = join_lookup(headers, indices_by_header, ["header"]).drop("header")
    data_rows = join_lookup(records, indices_by_file, ["file_name"]).where(
        "position != header_position"
    )
    return data_rows.select(
        *(_get_field(F.col("slots")[i]) for i in range(len(names)))
    ).toDF(*names.values())


def drop_header_rows(records: DataFrame) -> DataFrame:
    """Drop rows in which every value equals its column name, regardless of position in the file."""
    names = records.columns
    return records.where(
        F.array(*(records[i] for i in range(len(names)))) != F.lit(names)
    )


def select_fields(records: DataFrame, fields: Mapping[str, str]) -> DataFrame:
    """Select and rename columns using a ``{new name: source column}`` mapping."""
    return records.select(*fields.values()).toDF(*fields)


def select_positions(records: DataFrame, positions: Mapping[str, int]) -> DataFrame:
    """Select columns using a ``{new name: position}`` mapping. Positions past the last column yield null."""
    num_columns = len(records.columns)
    null_column = F.lit(None).cast("string")
    fields = [
        records[i] if i < num_columns else null_column for i in positions.values()
    ]
    return records.select(*fields).toDF(*positions)


def read_lines(
    spark: SparkSession, path: str, file_registry: Table | None = None
) -> DataFrame:
    """Read text files as ``(line_id, file_name, raw_line)``; see ``with_line_ids``."""
    return with_line_ids(with_file_metadata(spark.read.text(path)), file_registry)


def with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Return the lines of a batch or streaming text source with their file metadata and split offset."""
    return text_df.selectExpr(
        "_metadata.file_path as file_name",
        "_metadata.file_size as file_size",
        "_metadata.file_modification_time as modified",
        "_metadata.file_block_start as offset",
        "value as raw_line",
    )


def with_line_ids(lines: DataFrame, file_registry: Table | None = None) -> DataFrame:
    """Assign a ``line_id`` to a batch of lines from ``with_file_metadata``, unless the column already exists.

    IDs increase within a file, and across files in name order. ``file_registry`` tracks files from
    previous runs, so files ingested later get higher IDs regardless of name. Each file split is
    numbered independently to avoid processing a large file in a single task.
    """
    if "line_id" in lines.columns:
        return lines
    split_window = Window.partitionBy("file_name", "offset").orderBy("arrival")
    with_read_order = lines.withColumn("arrival", F.monotonically_increasing_id())
    numbered_lines = with_read_order.withColumn(
        "line", F.row_number().over(split_window)
    )
    return join_lookup(
        numbered_lines,
        _assign_file_numbers(
            lines.select(*_FILE_KEY_COLUMNS).distinct(), file_registry
        ),
        _FILE_KEY_COLUMNS,
    ).selectExpr(
        f"(position - 1) * {1 << _OFFSET_BITS} + 2 * offset + line as line_id",
        "file_name",
        "raw_line",
    )


def read_lexicon(spark: SparkSession, path: str) -> DataFrame:
    """Read a headerless lexicon as ``(line_id, term)``, using the first field of each line as the term."""
    return read_lines(spark, path).select(
        "line_id", F.get(parse_csv_fields("raw_line"), 0).alias("term")
    )


def read_ids(spark: SparkSession, path: str) -> DataFrame:
    """Read one ``id`` per line. Blank lines are skipped, so an empty ID must be written as ``""``."""
    lines = spark.read.text(path).where("value != ''")
    return lines.select(F.get(parse_csv_fields("value"), 0).alias("id")).dropna()


def _get_field(position: Column | int) -> Column:
    return F.nullif(F.get("fields", position), F.lit(""))


def _normalize_column_names(header: Sequence[str]) -> list[str]:
    """Return the header's column names, made non-empty and unique (case-insensitive)."""
    names = {}
    for i, raw_name in enumerate(header):
        name = raw_name or f"_c{i}"
        while name.lower() in names:
            name += f"_{i}"
        names[name.lower()] = name
    return list(names.values())


def _assign_file_numbers(files: DataFrame, file_registry: Table | None) -> DataFrame:
    if file_registry is None:
        return with_global_row_number(files, _FILE_KEY_COLUMNS)
    if not file_registry.folders():
        return file_registry.upsert(with_global_row_number(files, _FILE_KEY_COLUMNS))
    known_files = file_registry.read()
    new_files = with_global_row_number(
        files.join(known_files, _FILE_KEY_COLUMNS, "anti"), _FILE_KEY_COLUMNS
    )
    file_registry.upsert(
        new_files.withColumn("position", F.col("position") + known_files.count())
    )
    return file_registry.read()
