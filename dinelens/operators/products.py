"""Block multiplication of sparse matrices stored in coordinate format (one entry per row)."""

from collections.abc import Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BLOCK_UNITS = 2048
CHUNK_COLUMNS = 256


def compute_cross_products(
    left: DataFrame,
    right: DataFrame,
    products: Mapping[str, tuple[str, str]],
    num_units: int,
    num_columns: int,
) -> DataFrame:
    """Sum the products of left and right values over ``unit`` for each ``(i, j)`` pair.

    ``left`` has columns ``(unit, i, values...)`` and ``right`` has ``(unit, j, values...)``, each with
    at most one row per cell. ``products`` maps each output column to the left and right columns to
    multiply. ``num_units`` and ``num_columns`` are approximate distinct counts of ``unit`` and ``j``.

    A join on ``unit`` would produce every ``(i, j)`` combination for each unit. Instead, each task
    multiplies a block of units for a chunk of columns, and only the partial sums are shuffled.
    Pairs missing from the result have a sum of 0.
    """

    def multiply_block(left_pdf: pd.DataFrame, right_pdf: pd.DataFrame) -> pd.DataFrame:
        if left_pdf.empty or right_pdf.empty:
            return pd.DataFrame()
        unit_codes, unit_labels = pd.factorize(
            pd.concat([left_pdf["unit"], right_pdf["unit"]])
        )
        (i_codes, i_labels), (j_codes, j_labels) = pd.factorize(
            left_pdf["i"]
        ), pd.factorize(right_pdf["j"])
        sums = {
            "i": np.repeat(i_labels, len(j_labels)),
            "j": np.tile(j_labels, len(i_labels)),
        }
        for name, (left_col, right_col) in products.items():
            x = np.zeros((len(i_labels), len(unit_labels)))
            y = np.zeros((len(unit_labels), len(j_labels)))
            x[i_codes, unit_codes[: len(left_pdf)]] = left_pdf[left_col]
            y[unit_codes[len(left_pdf) :], j_codes] = right_pdf[right_col]
            sums[name] = (x @ y).ravel()
        return pd.DataFrame(sums)

    block_expr = f"pmod(xxhash64(unit), {num_units // BLOCK_UNITS + 1}) as block"
    num_chunks = num_columns // CHUNK_COLUMNS + 1
    left_blocks = left.selectExpr(
        block_expr, f"explode(sequence(0L, {num_chunks - 1}L)) as chunk", "*"
    )
    right_blocks = right.selectExpr(
        block_expr, f"pmod(xxhash64(j), {num_chunks}) as chunk", "*"
    )
    schema = StructType([left.schema["i"], right.schema["j"]])
    for name in products:
        schema.add(name, "double")
    cogrouped = left_blocks.groupBy("block", "chunk").cogroup(
        right_blocks.groupBy("block", "chunk")
    )
    partial_sums = cogrouped.applyInPandas(multiply_block, schema)
    if num_units < BLOCK_UNITS:
        return partial_sums
    return partial_sums.groupBy("i", "j").agg(
        *(F.sum(name).alias(name) for name in products)
    )
