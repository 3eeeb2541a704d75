"""Extract calendar periods from date strings that may be malformed."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def extract_month(col_name: str) -> Column:
    """Extract the leading ``yyyy-MM`` from a string column, or null if there is none."""
    return F.expr(
        f"if({col_name} rlike '^[0-9]{{4}}-(0[1-9]|1[0-2])', left({col_name}, 7), null)"
    )


def month_number(col_name: str) -> Column:
    """Convert ``yyyy-MM`` to an index that increases by one per calendar month."""
    return F.expr(
        f"try_cast(left({col_name}, 4) as int) * 12 + try_cast(substr({col_name}, 6, 2) as int)"
    )


def extract_week_start(col_name: str) -> Column:
    """Return the Monday on or before a string's leading ``yyyy-MM-dd`` date, or null if there is none."""
    date_sql = f"try_cast(left({col_name}, 10) as date)"
    return F.expr(
        f"if({col_name} rlike '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}',"
        f" string(date_sub({date_sql}, weekday({date_sql}))), null)"
    )


def day_number(col_name: str) -> Column:
    """Return days since the Unix epoch, or null unless the entire string is a valid ``yyyy-MM-dd`` date."""
    text = F.col(col_name)
    return F.when(
        text.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
        F.unix_date(text.try_cast("date")),
    )
