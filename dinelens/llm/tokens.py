"""Tokenize documents and split their token ids into pieces that each fit a training window."""

import json
from array import array
from collections.abc import Iterable, Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from dinelens.llm.batches import (
    binary_array,
    counts_to_offsets,
    chunk_slices,
    enumerate_runs,
    limit_arrow_batch_size,
    utf8_bytes,
)
from dinelens.llm.columns import text_or_empty
from dinelens.llm.word_cache import CHUNK_BYTES, TOKEN_DTYPE, WordCache

# Byte-level vocabularies map bytes that are unprintable in Latin-1 to code points starting at U+0100.
_UNPRINTABLE = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_CHARACTERS = [
    chr(0x100 + _UNPRINTABLE.index(byte) if byte in _UNPRINTABLE else byte)
    for byte in range(256)
]


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    window: int = 2048,
    text_col: str = "text",
) -> DataFrame:
    """Tokenize each full text, append ``end_id``, and split the ids into pieces of at most ``window`` tokens.

    ``tokenizer_path`` is a ``tokenizers`` JSON file that only needs to exist on the driver. Returns
    ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``ids`` (little-endian uint32) per piece; other
    columns are ignored. A null or empty text produces one piece containing only ``end_id``. A null
    ``doc_id`` is preserved, duplicate rows produce duplicate pieces, and empty input gives empty output.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = docs.select("doc_id", text_or_empty(text_col).alias("text"))
    tokenize_partition = partial(
        _tokenize_batches,
        definition=Path(tokenizer_path).read_text("utf-8"),
        end_id=end_id,
        window=window,
    )
    return texts.mapInArrow(
        tokenize_partition,
        f"doc_id {texts.dtypes[0][1]}, start long, length long, doc_tokens long, ids binary",
    )


def _tokenize_batches(
    batches: Iterable[pa.RecordBatch], definition: str, end_id: int, window: int
) -> Iterator[pa.RecordBatch]:
    tokenizer = None
    for batch in batches:
        tokenizer = tokenizer or _TextTokenizer(definition)
        for docs in (
            batch[row_slice] for row_slice in chunk_slices(batch["text"], CHUNK_BYTES)
        ):
            ids, offsets = tokenizer.encode(docs["text"])
            ids = np.insert(ids, offsets[1:], end_id)
            token_counts = np.diff(offsets) + 1
            doc_idx, piece_idx = enumerate_runs(-(-token_counts // window))
            lengths = np.minimum(token_counts[doc_idx] - piece_idx * window, window)
            yield pa.record_batch(
                {
                    "doc_id": docs["doc_id"].take(doc_idx),
                    "start": piece_idx * window,
                    "length": lengths,
                    "doc_tokens": token_counts[doc_idx],
                    "ids": binary_array(
                        ids, counts_to_offsets(lengths) * TOKEN_DTYPE.itemsize
                    ),
                }
            )


class _TextTokenizer:
    """``Tokenizer`` wrapper that adds no special tokens and caches ids per word for plain byte-level vocabularies."""

    def __init__(self, definition: str) -> None:
        self._library = Tokenizer.from_str(definition)
        self._library.no_truncation()
        self._library.no_padding()
        self._merge = self._library.model.tokenize
        self._words = (
            WordCache(self._encode_word)
            if _is_plain_byte_level(json.loads(definition))
            else None
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self._words:
            data, offsets = utf8_bytes(texts)
            return self._words.encode(data, offsets, _word_ends(data))
        encodings = self._library.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return np.concatenate(
            [np.array(enc.ids, TOKEN_DTYPE) for enc in encodings]
        ), counts_to_offsets([len(enc) for enc in encodings])

    def _encode_word(self, word: bytes) -> bytes:
        if word.decode().removeprefix(" ").isalpha():
            ids = [
                token.id
                for token in self._merge(
                    word.decode("latin-1").translate(_BYTE_CHARACTERS)
                )
            ]
        else:
            ids = self._library.encode(word.decode(), add_special_tokens=False).ids
        return array("I", ids).tobytes()


def _is_plain_byte_level(definition: dict) -> bool:
    """Return whether a tokenizer only applies the byte-level split regex, so that ``_word_ends`` is valid for it."""
    pre_tokenizer = definition["pre_tokenizer"] or {}
    uses_byte_level_regex = pre_tokenizer.get(
        "type"
    ) == "ByteLevel" and pre_tokenizer.get("use_regex", True)
    preserves_added_tokens = all(
        not (
            token["content"].isalpha()
            or set(token["content"]) & set(" .,")
            or token["lstrip"]
            or token["rstrip"]
        )
        for token in definition["added_tokens"]
    )
    return (
        uses_byte_level_regex
        and not pre_tokenizer["add_prefix_space"]
        and not definition["normalizer"]
        and preserves_added_tokens
    )


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Return a mask of bytes after which the byte-level regex always splits.

    These end a non-whitespace character before a space, or a letter before a period or comma.
    """
    current_byte, next_byte = data[:-1], data[1:]
    is_non_space = (current_byte > 0x20) & (current_byte < 0x7F)
    # These UTF-8 lead bytes cover U+00C0 to U+07FF, a range that contains no whitespace.
    is_non_space[1:] |= (current_byte[:-1] >= 0xC3) & (current_byte[:-1] <= 0xDF)
    is_letter = (current_byte | 0x20 >= ord("a")) & (current_byte | 0x20 <= ord("z"))
    return is_non_space & (next_byte == ord(" ")) | is_letter & (
        (next_byte == ord(".")) | (next_byte == ord(","))
    )
