"""Pack document pieces into fixed-length training sequences.

A global length histogram determines the packing plan: how many sequences to fill with each pattern
(combination of lengths). Pieces are then numbered in order of length, and each range of row numbers
is assigned to one slot of one pattern. No step collects all pieces of one length into a single
partition, however skewed the lengths are.
"""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dinelens.functions.literals import array_literal
from dinelens.llm.columns import unique_column_name
from dinelens.llm.packing_plan import Pattern, plan_packing, planned_sizes
from dinelens.llm.word_cache import TOKEN_DTYPE
from dinelens.operators.ranking import with_global_row_number
from dinelens.sources.storage import materialize

_SLOT_SCHEMA = pa.schema(
    dict.fromkeys(("size", "first_position", "repeats", "first_sequence"), pa.int64())
)


def pack_pieces(
    pieces: DataFrame, window: int = 2048, max_depth: int = 3, n_bins: int = 256
) -> DataFrame:
    """Add each piece's ``sequence_id`` (consecutive from 0) and its ``offset`` in that sequence.

    ``pieces`` must have a ``length`` of at most ``window`` tokens, as produced by ``tokenize_into_pieces``;
    a longer piece raises ``ValueError``. The plan rounds lengths up into about ``n_bins`` bins and solves
    for patterns of up to ``max_depth`` pieces. Offsets use the actual lengths and leave no gaps.

    Every row is assigned once, including duplicates. Pieces of equal length are ordered by a hash of their
    columns, so the result does not depend on the partitioning. A piece whose length is null or below
    1 gets nulls, and empty input gives empty output. Existing ``sequence_id`` and ``offset`` columns are
    replaced. All other columns pass through and are shuffled only once.
    """
    pieces = pieces.drop("sequence_id", "offset")
    row_id_col = unique_column_name(pieces, "row")
    tiebreaker_col = unique_column_name(pieces, "tie")
    hashable_cols = [
        pieces[i]
        for i, (_, dtype) in enumerate(pieces.dtypes)
        if "map<" not in dtype and "variant" not in dtype
    ]
    keyed_df = materialize(
        pieces.withColumns(
            {
                row_id_col: F.monotonically_increasing_id(),
                tiebreaker_col: F.xxhash64(*hashable_cols),
            }
        ),
        "zstd",
    )
    lengths = keyed_df.where("length > 0").select(row_id_col, tiebreaker_col, "length")

    histogram = np.zeros(window + 1, np.int64)
    for length, count in (
        lengths.groupBy(F.least("length", F.lit(window + 1))).count().collect()
    ):
        if length > window:
            raise ValueError(f"a piece does not fit a window of {window} tokens")
        histogram[length] = count
    bin_width = -(-window // n_bins)
    sizes = planned_sizes(histogram, bin_width)
    slots = pieces.sparkSession.createDataFrame(
        _build_slot_table(
            plan_packing(np.bincount(sizes, histogram), max_depth, bin_width - 1)
        )
    )

    size = F.get(array_literal(sizes.tolist(), "long"), F.col("length").cast("int"))
    numbered_df = with_global_row_number(
        lengths, ["length", tiebreaker_col, row_id_col]
    ).withColumn("size", size)
    repeat_index = F.col("position") - F.col("first_position")
    matched_df = numbered_df.join(F.broadcast(slots), "size").where(
        (repeat_index >= 0) & (repeat_index < F.col("repeats"))
    )
    assigned_df = matched_df.withColumn(
        "sequence_id", F.col("first_sequence") + repeat_index
    )
    end_offset = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy(F.desc("position"))
    )
    assignments = assigned_df.select(
        row_id_col, "sequence_id", (end_offset - F.col("length")).alias("offset")
    )
    return keyed_df.join(assignments.hint("shuffle_hash"), row_id_col, "left").drop(
        row_id_col, tiebreaker_col
    )


def assemble_sequences(
    packed_pieces: DataFrame, pad_id: int, window: int = 2048
) -> DataFrame:
    """Concatenate packed pieces into rows of ``sequence_id``, ``ids`` padded to ``window``, ``doc_ids`` and ``lengths``.

    ``doc_ids`` and ``lengths`` list the pieces in order, as needed to build an attention mask. Unassigned
    rows are skipped, and empty input gives empty output.
    """
    piece = F.struct("offset", "length", "doc_id", "ids")
    pieces_by_sequence = packed_pieces.dropna(subset="sequence_id").groupBy(
        "sequence_id"
    )
    sequences = pieces_by_sequence.agg(
        F.sort_array(F.collect_list(piece)).alias("pieces")
    )
    token_ids = F.aggregate("pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x))
    return sequences.select(
        "sequence_id",
        F.rpad(
            token_ids,
            window * TOKEN_DTYPE.itemsize,
            F.lit(np.array(pad_id, TOKEN_DTYPE).tobytes()),
        ).alias("ids"),
        F.col("pieces.doc_id").alias("doc_ids"),
        F.col("pieces.length").alias("lengths"),
    )


def _build_slot_table(plan: Counter[Pattern]) -> pa.Table:
    """Build one row per slot of each pattern. The row count is bounded by the histogram bins, not the corpus size."""
    slot_specs, sequence_id = [], 0
    for pattern, repeats in sorted(plan.items(), reverse=True):
        slot_specs += [(size, sequence_id, repeats) for size in pattern]
        sequence_id += repeats
    slots, position = [], 1
    for size, sequence_id, repeats in sorted(slot_specs):
        slots.append(
            {
                "size": size,
                "first_position": position,
                "repeats": repeats,
                "first_sequence": sequence_id,
            }
        )
        position += repeats
    return pa.Table.from_pylist(slots, _SLOT_SCHEMA)
