"""Document fingerprinting by winnowing (Schleimer, Wilkerson and Aiken, 2003).

Computes a rolling hash of every character k-gram and selects the minimum of each sliding window,
taking the rightmost on ties. Two texts that share a passage of ``k + window - 1`` characters are
guaranteed to share a hash, whose positions locate the match. Whitespace and case are ignored.
"""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dinelens.llm.batches import (
    counts_to_offsets,
    chunk_slices,
    limit_arrow_batch_size,
    struct_array,
)
from dinelens.llm.columns import let, text_or_empty, with_struct_fields
from dinelens.llm.hashing import RollingHash
from dinelens.operators.skew import join_lookup
from dinelens.sources.storage import materialize

FINGERPRINT_SCHEMA = "hashes array<long>, positions array<int>"

_LOW_BITS_MASK = np.uint64(0xFFFFFFFF)

# Lookup table by code point. The last entry covers all higher code points, none of which is whitespace.
_IS_NON_WHITESPACE = np.array([not chr(code).isspace() for code in range(0x3002)])


@dataclass(frozen=True)
class WinnowingConfig:
    """Winnowing parameters. Matches under ``k`` characters are noise; about ``2 / (window + 1)`` of hashes are kept."""

    k: int = 25
    window: int = 40

    def __post_init__(self) -> None:
        if min(self.k, self.window) < 1:
            raise ValueError("k and window must be positive")

    def of(self, text: str) -> Column:
        """Fingerprint a text column as a struct of ``hashes`` and their ``positions``, in text order.

        Positions are zero-based code point offsets into the original text. A text with less than one
        window of hashes yields its minimum hash, and a text under ``k`` characters is hashed whole.
        Null, empty or blank texts yield no hashes. Time and memory are linear in the text length.
        """
        limit_arrow_batch_size(SparkSession.active())

        @F.arrow_udf(FINGERPRINT_SCHEMA)
        def fingerprints(texts: pa.Array) -> pa.Array:
            return self.of_texts(texts)

        return fingerprints(text_or_empty(text))

    def of_texts(self, texts: pa.Array) -> pa.StructArray:
        """Fingerprint a non-empty Arrow array of non-null texts within a task; see ``of``."""
        lowercased = (
            text
            for chunk in chunk_slices(texts)
            for text in pc.utf8_lower(texts[chunk]).to_pylist()
        )
        hashes, positions = zip(*map(self._winnow, lowercased))
        offsets = counts_to_offsets([len(text_hashes) for text_hashes in hashes])
        return struct_array(
            hashes=pa.ListArray.from_arrays(
                offsets, np.concatenate(hashes).view(np.int64)
            ),
            positions=pa.ListArray.from_arrays(offsets, np.concatenate(positions)),
        )

    def _winnow(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
        positions = np.flatnonzero(_IS_NON_WHITESPACE.take(code_points, mode="clip"))
        if not len(positions):
            return np.empty(0, np.uint64), np.empty(0, np.int32)
        k = min(self.k, len(positions))
        hashes = self._hasher.spans(
            code_points[positions], slice(len(positions) - k + 1), slice(k, None)
        )
        min_indices = window_minima(hashes, min(self.window, len(hashes)))
        return hashes[min_indices], positions[min_indices].astype(np.int32)

    @cached_property
    def _hasher(self) -> RollingHash:
        return RollingHash()


def window_minima(hashes: np.ndarray, window: int) -> np.ndarray:
    """Return the distinct indices of each sliding window's rightmost minimum, comparing the high 32 bits.

    The low bits store the inverted index, so a plain minimum breaks ties to the right. Minima are
    computed by repeatedly doubling the window width.
    """
    keys = (hashes | _LOW_BITS_MASK) - np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while width < window:
        shift = min(width, window - width)
        keys = np.minimum(keys[:-shift], keys[shift:])
        width = width + shift
    unique_keys = np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])
    return (~unique_keys & _LOW_BITS_MASK).view(np.int64)


def fingerprint(
    docs: DataFrame, config: WinnowingConfig = WinnowingConfig(), text: str = "text"
) -> DataFrame:
    """Add or overwrite ``hashes`` and ``positions``, computed over the full text; see ``WinnowingConfig.of``.

    Rows are fingerprinted independently, so duplicates are preserved and empty input gives empty output.
    """
    return with_struct_fields(docs, config.of(text))


def jaccard_similarity(left: Column, right: Column) -> Column:
    """Return the Jaccard similarity of two hash arrays as sets: 1 if both are empty, null if either is null."""
    total_size = F.size(F.array_distinct(left)) + F.size(F.array_distinct(right))
    union_size = F.size(F.array_union(left, right))
    return let(
        union_size,
        lambda size: F.when(size == 0, 1.0).otherwise((total_size - size) / size),
    )


def format_hashes(hashes: Column) -> Column:
    """Format an array of hashes as space-separated decimal numbers."""
    return F.concat_ws(" ", hashes.cast("array<string>"))


def find_copied_passages(fingerprints_df: DataFrame) -> DataFrame:
    """Find passages each document shares with one that has a lower ``doc_id``, given ``fingerprint`` output.

    Each hash is matched only to its first occurrence in the corpus, so a widely shared passage produces
    a few rows per document rather than all pairs. Returns ``doc_id``, ``source_id``, the number of
    ``shared_hashes``, their ``first_position`` and ``last_position``, and the ``source_position`` of
    the first match. Rows with a null id are ignored, and duplicate rows are counted once.
    """
    hash_positions = F.inline(F.arrays_zip("hashes", "positions")).alias(
        "hash", "position"
    )
    postings_df = materialize(
        fingerprints_df.dropna(subset="doc_id").select("doc_id", hash_positions)
    )
    hash_stats_df = postings_df.groupBy("hash").agg(
        F.expr("min((doc_id, position)) as source"), F.expr("max(doc_id) as last")
    )
    sources_df = materialize(hash_stats_df.where("source.doc_id < last").drop("last"))
    matches_df = join_lookup(postings_df, sources_df, ["hash"]).where(
        "doc_id != source.doc_id"
    )
    return matches_df.groupBy("doc_id", F.col("source.doc_id").alias("source_id")).agg(
        F.count_distinct("position").alias("shared_hashes"),
        F.min("position").alias("first_position"),
        F.max("position").alias("last_position"),
        F.min_by("source.position", "position").alias("source_position"),
    )
