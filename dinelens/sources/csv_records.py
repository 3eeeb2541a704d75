"""Parallel parsing of multiline CSV records in files of any size.

Whether a line break ends a record depends on the quote state, and therefore on all preceding input in
the file. However, a *block* of consecutive lines can start in only two states: inside or outside quotes.
Each task numbers its records for both states. A prefix scan over one summary row per block then
resolves the actual state, and only the lines of multiline records are shuffled for reassembly.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from dinelens.functions.records import (
    ends_in_quotes,
    has_valid_quoting,
    parse_csv_fields_lenient,
)
from dinelens.operators.skew import join_lookup
from dinelens.sources.storage import materialize, materialize_with_metrics

# A record must fit in one row of one task, and an unclosed quote can turn the rest of a huge file into one record.
MAX_RECORD_BYTES = 128 << 20

# Per-line state, computed for a block that starts outside quotes (0) and inside quotes (1): the number of
# records started so far in the block, whether the line continues a record, and whether it leaves a quote open.
_QUOTE_STATE_FIELDS = {"nth": "long", "continues": "boolean", "open": "boolean"}
_RECORD_BYTES_SQL = "nvl(sum(octet_length(raw_line) + octet_length(ending)), 0)"


def read_csv_records(
    spark: SparkSession, path: str, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Read records from CSV files, with one task per input split; see ``parse_csv_records``.

    LF, CRLF and CR all end a line and are preserved inside quotes. An unterminated last line is
    treated as ending in LF. The result has no ``line_id`` column.
    """
    split_lines = F.regexp_extract_all(
        F.concat("value", F.lit("\n")), F.lit(r"[^\r]*+\r\n?|[^\r]++"), 0
    )
    has_inner_break = F.col("value").contains("\r") & (
        F.instr("value", "\r") < F.length("value")
    )
    lines = spark.read.text(path, lineSep="\n").select(
        F.col("_metadata.file_path").alias("file_name"),
        F.col("_metadata.file_block_start").alias("block"),
        F.make_valid_utf8("value").alias("value"),
    )
    terminated_lines = F.when(has_inner_break, split_lines).otherwise(
        F.array(F.concat("value", F.lit("\n")))
    )
    block_lines = lines.withColumn("line", F.explode(terminated_lines)).selectExpr(
        "file_name",
        "block",
        "monotonically_increasing_id() as line_id",
        "trim(trailing char(13) || char(10) from line) as raw_line",
        "right(line, octet_length(line) - octet_length(raw_line)) as ending",
    )
    return _assemble_records(block_lines, max_record_bytes).drop("line_id")


def parse_csv_records(
    lines: DataFrame, max_record_bytes: int = MAX_RECORD_BYTES
) -> DataFrame:
    """Parse CSV records from ``(line_id, file_name, raw_line)`` rows, treating each line as ending in LF.

    A quoted field extends to the next unescaped (not doubled) quote, or to the end of the file. Text after the
    closing quote is appended to the field, and quotes elsewhere are literal. Empty lines between records are skipped.

    Returns:
        ``file_name``; ``position``, the sort key within a file; the first ``line_id`` and ``n_lines``;
        the raw ``text``; its ``fields``; and ``sound``, whether each quote closes at the end of its field.

    Raises:
        ValueError: If a record exceeds ``max_record_bytes``. Sizes are checked before a record's lines are
            collected into one task, and the message shows the start of the record.
    """
    ordered = lines.repartitionByRange("file_name", "line_id").sortWithinPartitions(
        "file_name", "line_id"
    )
    block_lines = ordered.selectExpr(
        "file_name",
        "spark_partition_id() as block",
        "line_id",
        "raw_line",
        "char(10) as ending",
    )
    return _assemble_records(block_lines, max_record_bytes)


def extract_file_headers(records: DataFrame) -> DataFrame:
    """Return each ``file_name`` with the fields of its first record as ``header``, and the ``header_position``."""
    candidates = records.where("position.nth = 1").groupBy("file_name")
    header = candidates.agg(
        F.expr("min_by(fields, position) as header"),
        F.expr("min(position) as header_position"),
    )
    return materialize(header)


def validate_records(records: DataFrame) -> DataFrame:
    """Drop records that match their file's header and add a rejection ``reason`` to malformed ones."""
    data_records = join_lookup(
        records, extract_file_headers(records), ["file_name"]
    ).where("fields != header")
    reason = """case
        when not sound then 'broken quoting'
        when size(fields) != size(header) then concat(size(fields), ' fields instead of ', size(header))
    end as reason"""
    return data_records.selectExpr(*records.drop("position", "sound").columns, reason)


def _assemble_records(lines: DataFrame, max_record_bytes: int) -> DataFrame:
    """Assemble records from lines that are already sorted within each ``file_name`` and ``block``."""
    annotated, total_bytes = materialize_with_metrics(
        _add_quote_states(lines), _RECORD_BYTES_SQL
    )
    resolved = join_lookup(
        annotated,
        materialize(_find_blocks_inside_quotes(annotated)),
        ["file_name", "block"],
        "left",
    )
    record_lines = resolved.selectExpr(
        *lines.columns,
        *(
            f"if(carried is null, {field}_0, {field}_1) as {field}"
            for field in _QUOTE_STATE_FIELDS
        ),
        "if(nth = 0, carried, struct(block, nth)) as position",
    )
    single_line_records = record_lines.where(
        "not continues and not open and raw_line != ''"
    )
    multiline_groups = record_lines.where("continues or open").groupBy(
        "file_name", "position"
    )
    if total_bytes > max_record_bytes:
        _check_record_size(multiline_groups, max_record_bytes)
    fragment_sql = (
        "struct(block, line_id, if(open, raw_line || ending, raw_line) as text)"
    )
    multiline_records = multiline_groups.agg(
        F.expr("min(line_id) as line_id"),
        F.expr("count(*) as n_lines"),
        F.expr(
            f"array_join(sort_array(collect_list({fragment_sql})).text, '') as text"
        ),
    )
    records = multiline_records.union(
        single_line_records.selectExpr(
            "file_name", "position", "line_id", "1L", "raw_line"
        )
    )
    # Wrap the parser in a generator (explode) so that downstream expressions do not each reparse the text.
    fields = F.explode(F.array(parse_csv_fields_lenient("text"))).alias("fields")
    return records.select("*", fields, has_valid_quoting("text").alias("sound"))


def _check_record_size(records: GroupedData, limit: int) -> None:
    preview = F.expr(
        "min(struct(block, line_id, left(raw_line, 80) as text)).text as start"
    )
    record_sizes = records.agg(F.expr(f"{_RECORD_BYTES_SQL} as bytes"), preview)
    for record in record_sizes.where(f"bytes > {limit}").take(1):
        raise ValueError(
            f"a record of {record.file_name} has {record.bytes} bytes, over the limit of {limit};"
            f" is a quote left open? It starts with {record.start!r}"
        )


def _add_quote_states(lines: DataFrame) -> DataFrame:
    state_columns = [
        f"{field}_{state}" for field in _QUOTE_STATE_FIELDS for state in (0, 1)
    ]
    state_ddl = ", ".join(
        f"{name} {_QUOTE_STATE_FIELDS[name[:-2]]}" for name in state_columns
    )

    def scan_quote_states(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        block_key = in_quotes = record_count = None
        for batch in batches:
            files, blocks = batch["file_name"], batch["block"]
            boundaries = pc.or_(
                pc.not_equal(files[1:], files[:-1]),
                pc.not_equal(blocks[1:], blocks[:-1]),
            )
            for start, end in pairwise(
                [0, *(np.flatnonzero(boundaries) + 1), len(batch)]
            ):
                if block_key != (
                    block_key := (files[start].as_py(), blocks[start].as_py())
                ):
                    in_quotes = np.array([[False], [True]])
                    record_count = 0
                chunk = batch[start:end]
                opens, stays_open, non_empty = (
                    np.asarray(chunk[name]) for name in ("opens", "stays", "filled")
                )
                # The quote state comes from the last line that resets it, plus the parity of the toggles since.
                toggles = np.cumsum(opens & ~stays_open)
                last_reset = np.maximum.accumulate(
                    np.where(opens == stays_open, np.arange(len(chunk)), -1)
                )
                after = (
                    np.where(
                        last_reset < 0,
                        in_quotes,
                        opens[last_reset] + toggles[last_reset],
                    )
                    + toggles
                ) % 2 == 1
                before = np.hstack([in_quotes, after[:, :-1]])
                record_nums = record_count + np.cumsum(~before & non_empty, axis=1)
                in_quotes = after[:, -1:]
                record_count = record_nums[:, -1:]
                base = chunk.drop_columns(["opens", "stays", "filled"])
                yield pa.record_batch(
                    [*base.columns, *record_nums, *before, *after],
                    [*base.column_names, *state_columns],
                )

    line = F.col("raw_line")
    has_quote = line.contains('"')
    flagged = lines.select(
        "*",
        (has_quote & ends_in_quotes(line)).alias("opens"),
        (~has_quote | ends_in_quotes(F.concat(F.lit('"'), line))).alias("stays"),
        (line != "").alias("filled"),
    )
    return flagged.mapInArrow(
        scan_quote_states,
        StructType([*lines.schema.toNullable(), *StructType.fromDDL(state_ddl)]),
    )


def _find_blocks_inside_quotes(annotated: DataFrame) -> DataFrame:
    """Return the blocks that start inside quotes, with the position of the continued record as ``carried``.

    A block changes the quote state the same way a line does, so this repeats the prefix scan at block level.
    """
    file_window = "over (partition by file_name order by block rows between unbounded preceding and {})"
    running_window = file_window.format("current row")
    preceding_window = file_window.format("1 preceding")
    summaries = annotated.groupBy("file_name", "block").agg(
        *(
            F.max_by(name, "line_id").alias(name)
            for name in ("nth_0", "nth_1", "open_0", "open_1")
        )
    )
    last_reset = (
        f"last(if(open_0 = open_1, int(open_0) + flips, null), true) {preceding_window}"
    )
    return (
        summaries.selectExpr(
            "*", f"sum(int(open_0 and not open_1)) {running_window} as flips"
        )
        .selectExpr(
            "*",
            f"(nvl({last_reset}, 0) + nvl(last(flips) {preceding_window}, 0)) % 2 = 1 as inside",
        )
        .selectExpr("*", "if(inside, nth_1, nth_0) as nth")
        .selectExpr(
            "*",
            f"last(if(nth > 0, struct(block, nth), null), true) {preceding_window} as carried",
        )
        .where("inside")
        .select("file_name", "block", "carried")
    )
