"""Column expressions for parsing individual JSON lines and CSV records.

Spark's built-in readers repair or coerce bad input where possible. These expressions detect
malformed records instead, so that they can be quarantined.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# A quoted field with inner quotes doubled, an unquoted field, or an empty field.
_CSV_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_VALID_CSV_RECORD = rf"\A(?:{_CSV_FIELD},)++\z"

# The content of a quoted field, without the enclosing quotes.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'


def parse_json_object(line_col: str, keys: Iterable[str]) -> Column:
    """Parse the given keys into a struct of variants, or null unless the line is exactly one JSON object.

    ``from_json`` ignores trailing content after the first value. To detect it, the line is wrapped
    in an array and followed by a sentinel derived from its hash. The sentinel is the second element
    only if the line contains exactly one complete value.
    """
    fields = ", ".join(f"`{key}`: variant" for key in keys)
    wrapped = F.expr(
        f"""concat('[', {line_col}, ',{{"_seal":"', xxhash64({line_col}), '"}}]')"""
    )
    parsed = F.from_json(
        wrapped, f"array<struct<{fields}, _seal: string>>", _STRICT_JSON
    )
    sentinel = F.xxhash64(line_col).cast("string")

    def get_first_if_valid(values: Column) -> Column:
        return F.when(F.get(values, 1)["_seal"] == sentinel, F.get(values, 0))

    return F.transform(F.array(parsed), get_first_if_valid)[0]


def json_string(variant: str) -> Column:
    """Extract a JSON string from a variant, or null for any other type."""
    return F.expr(
        f"if(schema_of_variant({variant}) = 'STRING', try_cast({variant} as string), null)"
    )


def json_number(variant: str) -> Column:
    """Extract a finite JSON number from a variant, or null for any other value, including quoted numbers."""
    number = f"try_cast({variant} as double)"
    return F.expr(
        f"if(schema_of_variant({variant}) rlike '^(BIGINT|DECIMAL|DOUBLE)'"
        f" and abs({number}) < double('infinity'), {number}, null)"
    )


def parse_csv_fields(line_col: str) -> Column:
    """Split a CSV line into unquoted fields, or return null if its quoting is malformed."""
    delimited = F.concat(line_col, F.lit(","))
    raw_fields = F.regexp_extract_all(delimited, F.lit(f"({_CSV_FIELD}),"), 1)
    return F.when(delimited.rlike(_VALID_CSV_RECORD), F.transform(raw_fields, _unquote))


def parse_csv_fields_lenient(record_col: str) -> Column:
    """Split a CSV record into unquoted fields, allowing unclosed quotes and keeping text after a closing quote."""
    field_pattern = F.lit(f',(?:"({_QUOTED_CONTENT})"?+)?+([^,]*+)')
    quoted, rest = (
        F.regexp_extract_all(F.concat(F.lit(","), record_col), field_pattern, group)
        for group in (1, 2)
    )
    unquoted = F.zip_with(
        quoted,
        rest,
        lambda inner, outer: F.concat(F.replace(inner, F.lit('""'), F.lit('"')), outer),
    )
    return F.when(F.col(record_col).contains('"'), unquoted).otherwise(
        F.split(record_col, ",")
    )


def has_valid_quoting(record_col: str) -> Column:
    """Check that every quoted field in a record is closed and has no text after its closing quote."""
    return ~F.col(record_col).contains('"') | F.concat(record_col, F.lit(",")).rlike(
        _VALID_CSV_RECORD
    )


def ends_in_quotes(text: Column) -> Column:
    """Check whether a partial record ends inside an unclosed quoted field."""
    return text.rlike(
        rf'\A(?:(?:"{_QUOTED_CONTENT}"[^,]*+|[^",][^,]*+|),)*+"{_QUOTED_CONTENT}\z'
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)
