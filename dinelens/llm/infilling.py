"""Fill-in-the-middle: move a random middle part of each text to its end (Bavarian et al., 2022).

A text is cut only between *units*, such as lines. One full match of ``(unit)*`` by the ``regex``
library keeps every repetition of the group, so the list of their ends gives the number of units and
both cut offsets without a loop. The draws, the rearranging and its inverse are built-in functions.
"""

from dataclasses import dataclass
from itertools import product

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dinelens.llm.batches import chunk_slices, limit_arrow_batch_size, struct_array
from dinelens.llm.columns import unique_column_name, text_or_empty, with_struct_fields

LINE_PATTERN = r"[^\n]*\n|[^\n]+"
WORD_PATTERN = r"\S+\s*|\s+"
GRAPHEME_PATTERN = r"\X"


@dataclass(frozen=True)
class InfillingConfig:
    """How texts are rearranged.

    Attributes:
        unit: A pattern for the pieces that are never cut, matched left to right.
        percent: The share of documents that are rearranged.
        suffix_first_percent: The share of those whose form is ``spm`` rather than ``psm``.
        seed: Hashed with each document's id to draw its cuts and its form.
        markers: What announces the prefix, the suffix and the middle.
    """

    unit: str = LINE_PATTERN
    percent: int = 100
    suffix_first_percent: int = 50
    seed: int = 7
    markers: tuple[str, str, str] = ("<P>", "<S>", "<M>")

    def __post_init__(self) -> None:
        if not (0 <= self.percent <= 100 and 0 <= self.suffix_first_percent <= 100):
            raise ValueError("shares must lie between 0 and 100 percent")
        if regex.fullmatch(self.unit, ""):
            raise ValueError("a unit must not be empty")
        if len(set(self.markers) - {""}) != 3 or self._markers_overlap():
            raise ValueError(
                "the three markers must differ, and none may begin inside another"
            )

    def _markers_overlap(self) -> bool:
        """Whether a marker can begin within a marker, so that joining the parts could forge one."""
        return any(
            marker.startswith(other, at) or other.startswith(marker[at:])
            for marker, other in product(self.markers, repeat=2)
            for at in range(marker == other, len(marker))
        )


def fill_in_middle(
    docs: DataFrame, infilling: InfillingConfig = InfillingConfig(), text: str = "text"
) -> DataFrame:
    """Add each whole text's ``n`` units, its ``form``, ``prefix_chars``, ``middle_chars`` and ``output``.

    Both cuts are drawn from the ``n + 1`` unit boundaries; if they tie, the middle is empty. The output
    has the marked prefix, suffix and middle in the order that the form, ``psm`` or ``spm``, names.

    The form is ``plain``, the output the text and both lengths null if the document is not drawn, or
    if its text is null or empty, holds a marker, or is not made up of units (then ``n`` is 0). Time and
    memory are linear in a text's length. The draws depend on the seed and ``doc_id`` alone, so repeated
    rows come out alike, and a null id draws as an empty one. An empty table stays empty, and columns
    with these five names are replaced.
    """
    limit_arrow_batch_size(docs.sparkSession)
    body = text_or_empty(text)
    cuts = unique_column_name(docs, "cuts")
    first, second, chance, order = _seeded_random_columns(infilling.seed)
    cut = docs.withColumn(cuts, _cut_offsets(body, first, second, infilling.unit))
    n, start, end = (F.col(cuts)[field] for field in ("n", "start", "end"))

    is_plain = (n == 0) | (chance % 100 >= infilling.percent)
    for marker in infilling.markers:
        is_plain |= body.contains(marker)
    parts = (
        F.left(body, start),
        F.substr(body, end + 1),
        F.substr(body, start + 1, end - start),
    )
    prefix, suffix, middle = (
        F.concat(F.lit(marker), part) for marker, part in zip(infilling.markers, parts)
    )

    def laid_out(
        form: str,
        output: Column,
        prefix_chars: Column = start,
        middle_chars: Column = end - start,
    ) -> Column:
        return F.struct(
            n.cast("long").alias("n"),
            F.lit(form).alias("form"),
            prefix_chars.cast("long").alias("prefix_chars"),
            middle_chars.cast("long").alias("middle_chars"),
            output.alias("output"),
        )

    result = (
        F.when(is_plain, laid_out("plain", body, F.lit(None), F.lit(None)))
        .when(
            order % 100 < infilling.suffix_first_percent,
            laid_out("spm", F.concat(suffix, prefix, middle)),
        )
        .otherwise(laid_out("psm", F.concat(prefix, suffix, middle)))
    )
    return with_struct_fields(cut, result).drop(cuts)


def restore_text(
    output: Column, form: Column, infilling: InfillingConfig = InfillingConfig()
) -> Column:
    """The text that ``fill_in_middle`` was given, from its output and form alone."""
    of_prefix, of_suffix, of_middle = infilling.markers

    def between(opening: str, closing: str) -> Column:
        return F.substring_index(F.substring_index(output, closing, 1), opening, -1)

    middle = F.substring_index(output, of_middle, -1)
    return (
        F.when(
            form == "psm",
            F.concat(
                between(of_prefix, of_suffix), middle, between(of_suffix, of_middle)
            ),
        )
        .when(
            form == "spm",
            F.concat(
                between(of_prefix, of_middle), middle, between(of_suffix, of_prefix)
            ),
        )
        .otherwise(output)
    )


def _seeded_random_columns(seed: int) -> list[Column]:
    """Four unsigned 32-bit numbers per document, from the SHA-256 of ``seed:doc_id``."""
    digest = F.sha2(
        F.concat_ws("", F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256
    )
    return [
        F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)
    ]


def _cut_offsets(
    text: Column, first_draw: Column, second_draw: Column, unit: str
) -> Column:
    """The ``n`` units of a text, and the code points before the ``start`` and the ``end`` of its middle."""
    # No repetition is ever given back, so the units are those of a scan from left to right.
    units = regex.compile(f"((?>{unit}))*+")

    def cut(text: str, first: int, second: int) -> tuple[int, int, int]:
        match = units.fullmatch(text)
        ends = match.ends(1) if match else []
        low, high = sorted((first % (len(ends) + 1), second % (len(ends) + 1)))
        return len(ends), ends[low - 1] if low else 0, ends[high - 1] if high else 0

    @F.arrow_udf("n int, start int, end int")
    def cuts(texts: pa.Array, firsts: pa.Array, seconds: pa.Array) -> pa.Array:
        decoded = (
            text for rows in chunk_slices(texts) for text in texts[rows].to_pylist()
        )
        found = map(
            cut, decoded, firsts.to_numpy().tolist(), seconds.to_numpy().tolist()
        )
        n, start, end = np.array(list(found), np.int32).reshape(-1, 3).T
        return struct_array(n=n, start=start, end=end)

    return cuts(text, first_draw, second_draw)
