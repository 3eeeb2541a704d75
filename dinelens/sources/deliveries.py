"""Line-level parsing and validation of delivered files.

Each parser takes ``(line_id, file_name, raw_line)`` and adds the typed fields and a rejection
``reason``, which is null for accepted lines. Malformed lines never fail a job.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelens.functions.records import (
    parse_csv_fields,
    json_number,
    parse_json_object,
    json_string,
)
from dinelens.operators.skew import join_lookup
from dinelens.sources.schemas import HOSPITAL_POSITIONS


class Field(NamedTuple):
    """A JSON field definition: its output column, source key and typed reader."""

    column: str
    key: str
    read: Callable[[str], Column] = json_string
    required: bool = True


REVIEW_SCHEMA = (
    Field("review_id", "review_id"),
    Field("user_id", "user_id"),
    Field("business_id", "business_id"),
    Field("stars", "stars", json_number),
    Field("review_date", "date"),
    Field("text", "text", required=False),
)

BUSINESS_SCHEMA = (
    Field("business_id", "business_id"),
    Field("postal_code", "postal_code"),
)

_LINE_COLUMNS = ("line_id", "file_name", "raw_line")


def parse_json_lines(lines: DataFrame, schema: Sequence[Field]) -> DataFrame:
    """Parse lines, accepting those that are a single JSON object with all required fields correctly typed."""
    record = parse_json_object("raw_line", [field.key for field in schema])
    typed = _with_parsed_column(lines, "record", record).select(
        *_LINE_COLUMNS,
        "record",
        *(field.read(f"record.{field.key}").alias(field.column) for field in schema),
    )
    required_field_checks = " ".join(
        f"when {field.column} is null then 'missing or mistyped {field.key}'"
        for field in schema
        if field.required
    )
    reason = f"""case
        when trim(raw_line) = '' then 'blank line'
        when record is null then 'not one JSON object'
        {required_field_checks}
    end"""
    return typed.withColumn("reason", F.expr(reason)).drop("record")


def parse_review_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate delivered reviews."""
    return parse_json_lines(lines, REVIEW_SCHEMA)


def parse_business_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate delivered business updates."""
    return parse_json_lines(lines, BUSINESS_SCHEMA)


def parse_hospital_lines(lines: DataFrame) -> DataFrame:
    """Parse and validate delivered hospital records by column position, skipping header lines."""
    min_fields = max(HOSPITAL_POSITIONS.values()) + 1
    return _parse_csv_lines(lines).selectExpr(
        *_LINE_COLUMNS,
        *(
            f"nullif(get(fields, {i}), '') as {name}"
            for name, i in HOSPITAL_POSITIONS.items()
        ),
        f"""case
            when fields is null then 'broken quoting'
            when size(fields) < {min_fields} then 'fewer than {min_fields} fields'
        end as reason""",
    )


PARSERS = {
    "review_lines": parse_review_lines,
    "business_lines": parse_business_lines,
    "hospital_lines": parse_hospital_lines,
}


def explode_csv_fields(lines: DataFrame) -> DataFrame:
    """Explode CSV lines into ``(line_id, column_name, value)`` rows, using each file's header.

    Values without a header column and header columns without a value are dropped. For duplicate
    column names, the last value is kept.
    """
    records = _parse_csv_lines(lines).where("raw_line != '' and header_line != ''")
    named_fields = records.selectExpr(
        "line_id", "fields", "slice(header, 1, size(fields)) as names"
    )
    return (
        named_fields.where("fields is not null")
        .selectExpr("*", "posexplode(names) as (i, column_name)")
        .where("not array_contains(slice(names, i + 2, size(names)), column_name)")
        .selectExpr("line_id", "column_name", "nullif(fields[i], '') as value")
    )


def select_accepted(parsed: DataFrame) -> DataFrame:
    """Return ``line_id`` and the typed fields of the accepted lines."""
    return parsed.where("reason is null").drop("file_name", "raw_line", "reason")


def select_rejected(parsed: DataFrame) -> DataFrame:
    """Return the rejected raw lines with their rejection reason."""
    return parsed.where("reason is not null").select(*_LINE_COLUMNS, "reason")


def _parse_csv_lines(lines: DataFrame) -> DataFrame:
    """Return the non-header lines with their parsed ``fields`` and their file's ``header``."""
    headers = (
        lines.groupBy("file_name")
        .agg(
            F.expr("min(line_id) as header_id"),
            F.expr("min_by(raw_line, line_id) as header_line"),
        )
        .withColumn("header", parse_csv_fields("header_line"))
    )
    records = join_lookup(lines, headers, ["file_name"]).where("line_id != header_id")
    return _with_parsed_column(records, "fields", parse_csv_fields("raw_line")).where(
        "(fields = header) is not true"
    )


def _with_parsed_column(lines: DataFrame, name: str, parsed: Column) -> DataFrame:
    """Add a column through a generator (explode) so that downstream filters do not each reparse the line."""
    return lines.withColumn(name, F.explode(F.array(parsed)))
