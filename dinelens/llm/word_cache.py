"""Per-word tokenization cache. Most words in a corpus repeat, so each distinct word is tokenized once."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa

from dinelens.llm.batches import binary_array, utf8_bytes

CHUNK_BYTES = 2 << 20

# Binary format of all serialized token ids.
TOKEN_DTYPE = np.dtype("<u4")


class BoundedCache(dict):
    """Memoizes a function by argument. A miss clears the cache once it holds ``max_size`` entries."""

    def __init__(self, compute: Callable, max_size: int = 500_000) -> None:
        self._compute, self._limit = compute, max_size

    def __missing__(self, key):
        if len(self) >= self._limit:
            self.clear()
        value = self[key] = self._compute(key)
        return value


class WordCache:
    """Encodes texts word by word with caching. ``encode`` maps a UTF-8 word to token ids as ``TOKEN_DTYPE`` bytes."""

    def __init__(
        self, encode: Callable[[bytes], bytes], max_word_bytes: int = 64
    ) -> None:
        self._encode = encode
        self._known = BoundedCache(encode)
        self._max_word_bytes = max_word_bytes

    def encode(
        self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts delimited by ``offsets`` in ``data`` into concatenated token ids and per-text offsets.

        ``split_mask[i]`` is true if no token can span bytes ``i`` and ``i + 1``.
        """
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = split_mask
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        words = binary_array(data, boundaries).dictionary_encode()
        vocab = words.dictionary.to_numpy(zero_copy_only=False)
        cache = self._known
        max_bytes = self._max_word_bytes
        encoded = [
            cache[word] if len(word) <= max_bytes else self._encode(word)
            for word in vocab
        ]
        token_bytes, word_offsets = utf8_bytes(
            pa.array(encoded, pa.large_binary()).take(words.indices)
        )
        return (
            token_bytes.view(TOKEN_DTYPE),
            word_offsets[np.searchsorted(boundaries, offsets)] // TOKEN_DTYPE.itemsize,
        )
