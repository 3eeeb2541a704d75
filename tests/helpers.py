"""Helpers for building test tables and comparing results."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from dinelens.sources.schemas import TABLES

_ARROW_TYPES = {"string": pa.string(), "bigint": pa.int64(), "double": pa.float64()}

RATINGS_SCHEMA = "user_id string, business_id string, stars double"
LINES_SCHEMA = "line_id bigint, file_name string, raw_line string"


def make_arrow_table(rows, columns):
    rows = list(rows)
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[dtype])
            for i, (name, dtype) in enumerate(columns.items())
        }
    )


def make_df(spark, rows, schema):
    columns = dict(column.split() for column in schema.split(","))
    return spark.createDataFrame(make_arrow_table(rows, columns))


def make_lexicon_df(spark, terms):
    return make_df(spark, enumerate(terms), "line_id bigint, term string")


def write_tables(folder: Path, **rows) -> str:
    """Write every input table as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for name, columns in TABLES.items():
        pq.write_table(
            make_arrow_table(rows.get(name, ()), columns), folder / f"{name}.parquet"
        )
    return str(folder)


def run_sql(data_dir, query, **extra_tables: pa.Table) -> pa.Table:
    with duckdb.connect() as connection:
        for name, table in extra_tables.items():
            connection.register(name, table)
        for name in TABLES:
            connection.execute(
                f"create view {name} as from '{data_dir}/{name}.parquet'"
            )
        return connection.sql(query).to_arrow_table()


def collect_tuples(rows, *columns):
    """Collect the rows of a DataFrame or Arrow table as plain tuples."""
    table = rows if isinstance(rows, pa.Table) else rows.toArrow()
    return list(
        zip(*(table[name].to_pylist() for name in columns or table.column_names))
    )


def assert_rows_equal(actual, expected, tolerance=2e-9):
    """Assert that the rows match, ignoring order and comparing floats within a tolerance."""
    actual = sorted(actual, key=_sort_key)
    expected = sorted(expected, key=_sort_key)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        matches = (
            _is_close(a, b, tolerance)
            for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert actual_row == expected_row or all(matches), (actual_row, expected_row)


def assert_tables_equal(actual: pa.Table, expected: pa.Table):
    columns = sorted(expected.column_names)
    assert sorted(actual.column_names) == columns
    assert [actual[name].type.id for name in columns] == [
        expected[name].type.id for name in columns
    ]
    assert_rows_equal(
        collect_tuples(actual, *columns), collect_tuples(expected, *columns)
    )


def _sort_key(row):
    non_float_key = [repr(None if isinstance(value, float) else value) for value in row]
    return non_float_key, [
        repr(round(value, 6) + 0.0) for value in row if isinstance(value, float)
    ]


def _is_close(a, b, tolerance):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=tolerance) or (
            a != a and b != b
        )
    return a == b
