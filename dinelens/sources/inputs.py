"""Readers for named job inputs, stored as Parquet tables or raw files."""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from dinelens.sources import files
from dinelens.sources.schemas import HOSPITAL_POSITIONS, JSON_KEYS, TABLES, to_ddl
from dinelens.sources.tables import Table

# By default, Spark ignores files over a week older than the newest one, which can drop late-arriving files.
_MAX_FILE_AGE = "36500d"

# Options for Spark's built-in CSV reader (one task per file): preserve quoted newlines and validate headers against the schema.
_STRICT_CSV_OPTIONS = {
    "escape": '"',
    "header": True,
    "multiLine": True,
    "enforceSchema": False,
}


def is_table(path: str | None) -> bool:
    """Return whether the path refers to a Parquet table rather than raw files."""
    return path is not None and path.rstrip("/").endswith(".parquet")


def read_input(
    spark: SparkSession, name: str, path: str | None, file_registry: Table | None = None
) -> DataFrame:
    """Read an input with its declared schema, or return an empty DataFrame if ``path`` is ``None``.

    A path ending in ``.parquet`` is read as a table. Otherwise, reviews and businesses are JSON
    Lines, hospital reports and pair requests are CSV with a header, ``*_lines`` inputs are unparsed
    text, and the lexicon and targets are headerless CSV. ``file_registry`` preserves file
    ingestion order across runs.
    """
    columns = TABLES[name]
    if path is None:
        return spark.range(0).selectExpr(
            *(
                f"cast(null as {data_type}) as {column}"
                for column, data_type in columns.items()
            )
        )
    if is_table(path):
        return spark.read.schema(to_ddl(columns)).parquet(path)
    if name in ("reviews", "businesses"):
        return _read_json_records(
            name, lambda schema: files.read_json_lines(spark, path, schema)
        )
    if name == "hospital_reports":
        return _select_hospital_fields(
            files.read_csv_with_header(spark, path, list(HOSPITAL_POSITIONS.values()))
        )
    if name.endswith("_lines"):
        return files.read_lines(spark, path, file_registry)
    if name == "lexicon":
        return files.read_lexicon(spark, path)
    if name == "pair_requests":
        return spark.read.schema(to_ddl(columns)).csv(path, **_STRICT_CSV_OPTIONS)
    return files.read_ids(spark, path).toDF(*columns)


def stream_input(
    spark: SparkSession, name: str, folder: str, batch_bytes: int
) -> DataFrame:
    """Stream existing and new files from a directory in micro-batches of about ``batch_bytes``.

    Formats and columns match ``read_input``, with two exceptions: raw lines have the ``with_file_metadata``
    schema so that IDs can be assigned per micro-batch, and all CSV files must have the same header.
    """
    reader = spark.readStream.option("maxBytesPerTrigger", batch_bytes).option(
        "maxFileAge", _MAX_FILE_AGE
    )
    if is_table(folder):
        return reader.schema(to_ddl(TABLES[name])).parquet(folder)
    if name in ("reviews", "businesses"):
        return _read_json_records(
            name, lambda schema: reader.schema(schema).json(folder, mode="FAILFAST")
        )
    if name == "hospital_reports":
        header_schema = spark.read.csv(folder, **_STRICT_CSV_OPTIONS).schema
        return _select_hospital_fields(
            reader.schema(header_schema).csv(folder, **_STRICT_CSV_OPTIONS)
        )
    if name.endswith("_lines"):
        return files.with_file_metadata(reader.text(folder))
    raise ValueError(f"raw {name} files cannot be streamed")


def create_ids_df(spark: SparkSession, column: str, ids: Sequence[str]) -> DataFrame:
    """Create a single-column DataFrame from a sequence of IDs."""
    return spark.createDataFrame(pa.table({column: pa.array(list(ids), pa.string())}))


def _read_json_records(name: str, read_fn: Callable[[str], DataFrame]) -> DataFrame:
    json_key_by_column = {
        column: JSON_KEYS.get(column, column) for column in TABLES[name]
    }
    schema = to_ddl(
        {
            json_key_by_column[column]: data_type
            for column, data_type in TABLES[name].items()
        }
    )
    return files.select_fields(read_fn(schema), json_key_by_column)


def _select_hospital_fields(records: DataFrame) -> DataFrame:
    positions = {column: i for i, column in enumerate(TABLES["hospital_reports"])}
    return files.select_positions(files.drop_header_rows(records), positions)
