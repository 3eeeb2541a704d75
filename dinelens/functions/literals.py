"""Helpers for building large literal columns."""

import json

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_literal(values: list, element_type: str) -> Column:
    """Build an array column from a single JSON literal. ``lit`` would call into the JVM once per element."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")
