"""Vectorized 64-bit hashing of array spans. Hashes are deterministic across machines and runs."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dinelens.llm.batches import utf8_bytes

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_FIRST = np.uint64(0xBF58476D1CE4E5B9)
_SECOND = np.uint64(0x94D049BB133111EB)

_GOLDEN_RATIO_MOD_INVERSE = np.uint64(pow(int(GOLDEN_RATIO_64), -1, 1 << 64))

# Byte-to-class lookup tables for ``token_hashes``. Non-ASCII bytes are treated as letters.
WHITESPACE_SPLIT_TABLE = bytes(
    0 if bytes([byte]).isspace() else 1 for byte in range(256)
)
PUNCTUATION_SPLIT_TABLE = bytes(
    1 if byte > 127 or chr(byte).isalnum() else 2 * WHITESPACE_SPLIT_TABLE[byte]
    for byte in range(256)
)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to uint64 values, so that each output bit depends on every input bit."""
    mixed = values ^ (values >> 30)
    mixed *= _FIRST
    mixed ^= mixed >> 27
    mixed *= _SECOND
    mixed ^= mixed >> 31
    return mixed


class RollingHash:
    """A polynomial rolling hash that uses prefix sums to hash each span in constant time."""

    def __init__(self) -> None:
        self._powers = self._inverses = np.empty(0, np.uint64)

    def spans(
        self, symbols: np.ndarray, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        """Return the position-independent hash of ``symbols[start:end]`` for each span."""
        if len(self._powers) <= len(symbols):
            capacity = len(symbols) * 5 // 4 + 1
            self._powers, self._inverses = (
                np.cumprod(np.full(capacity, base))
                for base in (GOLDEN_RATIO_64, _GOLDEN_RATIO_MOD_INVERSE)
            )
        prefix_sums = np.zeros(len(symbols) + 1, np.uint64)
        np.add(symbols, 1, out=prefix_sums[1:], dtype=np.uint64)
        prefix_sums[1:] *= self._powers[: len(symbols)]
        np.cumsum(prefix_sums, out=prefix_sums)
        return mix64((prefix_sums[ends] - prefix_sums[starts]) * self._inverses[starts])

    def token_hashes(
        self, texts: pa.Array, split_table: bytes
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every lowercased token and the index of its source text.

        A token is a run of bytes with the same nonzero class in ``split_table``.
        """
        data, offsets = utf8_bytes(pc.utf8_lower(texts))
        byte_classes = np.frombuffer(data.tobytes().translate(split_table), np.uint8)
        is_boundary = np.empty(len(data) + 1, bool)
        np.not_equal(byte_classes[1:], byte_classes[:-1], out=is_boundary[1:-1])
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        token_runs = np.flatnonzero(byte_classes[boundaries[:-1]])
        starts = boundaries[token_runs]
        text_indices = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(starts, offsets))
        )
        return self.spans(data, starts, boundaries[token_runs + 1]), text_indices
