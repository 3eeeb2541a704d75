"""Column expressions for parsing, validating and rounding numbers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stricter than Spark's cast, which also accepts "1d", "0x1p3", "NaN" and "Infinity".
_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]++\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"


def is_finite(number: Column | str) -> Column:
    """Check that a number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return F.abs(number) < float("inf")


def parse_decimal(col_name: str) -> Column:
    """Parse a string column as a finite decimal number, returning null for invalid values."""
    text = F.col(col_name)
    number = text.try_cast("double")
    return F.when(text.rlike(_DECIMAL_PATTERN) & is_finite(number), number)


def round_coefficient(expression: str) -> Column:
    """Round a cosine or correlation to 12 decimals so that floating-point error does not affect tie-breaking.

    Unlike ``round``, this avoids allocating a decimal object per row, which matters on pairwise tables.
    """
    return F.expr(
        f"sign({expression}) * floor(abs({expression}) * 1e12 + 0.5d) / 1e12 + 0d"
    )
