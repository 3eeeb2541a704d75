"""Helpers for adding columns to a caller's DataFrame without name collisions."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a column name not already used in ``df``, ignoring the case of existing columns."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def unpack(df: DataFrame, struct_name: str) -> DataFrame:
    """Flatten a struct column into top-level columns, replacing any with the same names."""
    fields = df.schema[struct_name].dataType.names
    return df.withColumns({field: F.col(struct_name)[field] for field in fields}).drop(
        struct_name
    )


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of an expensive struct expression as columns, replacing any with the same names.

    The struct is wrapped in a generator because Catalyst would inline a plain projection into
    every downstream filter on one of its fields and recompute it there.
    """
    temp_name = unique_column_name(df, "fields")
    return unpack(df.withColumn(temp_name, F.explode(F.array(struct))), temp_name)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if a lambda references it."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def text_or_empty(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def filter_documents(
    docs: DataFrame,
    filter_func: Callable[[DataFrame], DataFrame],
    text_col: str = "text",
) -> DataFrame:
    """Apply ``filter_func`` to ``doc_id`` and ``text``, and return the retained rows with all columns unchanged."""
    wrapped = docs.select(
        "doc_id", F.col(text_col).alias("text"), F.struct("*").alias("row")
    )
    return filter_func(wrapped).select("row.*")
