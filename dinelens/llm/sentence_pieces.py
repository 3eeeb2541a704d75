"""SentencePiece encoding and decoding of text columns, matching the library's output.

Both run in a single scan without a shuffle. Texts are split into words at boundaries that no piece
can span, and each task tokenizes each distinct word once.
"""

import re
from collections.abc import Iterator
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dinelens.llm.backtracking import BacktrackingSplitter
from dinelens.llm.batches import (
    binary_array,
    counts_to_offsets,
    map_texts,
    struct_array,
    utf8_bytes,
)
from dinelens.llm.columns import text_or_empty, with_struct_fields
from dinelens.llm.piece_model import (
    BYTE,
    CONTROL,
    NORMAL,
    SPACE_MARK,
    UNKNOWN,
    PieceModel,
)
from dinelens.llm.word_cache import CHUNK_BYTES, TOKEN_DTYPE, BoundedCache, WordCache

_ROWS_PER_DECODE = 512
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode(
    docs: DataFrame,
    model: PieceModel,
    begin: bool = False,
    end: bool = True,
    text_col: str = "text",
) -> DataFrame:
    """Add or replace ``ids`` with each full text's token ids. ``begin`` and ``end`` add the BOS and EOS ids.

    A null text is treated as empty and produces no content tokens. Time and memory are linear in text
    length, even for a single long word. Merges with equal scores are applied leftmost first. Rows are
    encoded independently, so duplicates are preserved and empty input gives empty output.
    """
    encoder = _Encoder(model, begin, end)
    return docs.withColumn(
        "ids",
        map_texts(text_or_empty(text_col), encoder.encode, "array<int>", CHUNK_BYTES),
    )


def decode(df: DataFrame, model: PieceModel, ids_col: str = "ids") -> DataFrame:
    """Add or replace ``decoded`` with the text decoded from each array of token ids.

    Control ids and null ids are skipped, and a null array is treated as empty. Each invalid UTF-8
    byte becomes U+FFFD. Out-of-vocabulary ids decode as the unknown piece.
    """
    decoder = _Decoder(model)

    @F.arrow_udf("string")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for offset in range(0, len(batch), _ROWS_PER_DECODE):
                yield decoder.decode(batch.slice(offset, _ROWS_PER_DECODE))

    non_null_ids = F.coalesce(F.array_compact(ids_col), F.array()).cast("array<long>")
    return df.withColumn("decoded", decode_batches(non_null_ids))


def round_trip(
    docs: DataFrame,
    model: PieceModel,
    begin: bool = False,
    end: bool = True,
    text_col: str = "text",
) -> DataFrame:
    """Apply ``encode`` and then ``decode`` in one pass, to evaluate a vocabulary on a corpus."""
    encoder = _Encoder(model, begin, end)
    decoder = _Decoder(model)

    def encode_and_decode(texts: pa.Array) -> pa.StructArray:
        ids = encoder.encode(texts)
        return struct_array(ids=ids, decoded=decoder.decode(ids))

    result_struct = map_texts(
        text_or_empty(text_col),
        encode_and_decode,
        "ids array<int>, decoded string",
        CHUNK_BYTES,
    )
    return with_struct_fields(docs, result_struct)


class _Encoder:
    """SentencePiece encoder whose lookup tables are built lazily in each task."""

    def __init__(self, model: PieceModel, begin: bool, end: bool) -> None:
        self._model = model
        control_ids = model.ids_of(CONTROL)
        self._begin_id = control_ids[model.begin_piece] if begin else None
        self._end_id = control_ids[model.end_piece] if end else None

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = pc.replace_substring(texts, SPACE_MARK, " ")
        if self._model.dummy_prefix:
            normalized = pc.if_else(
                pc.equal(normalized, ""),
                normalized,
                pc.binary_replace_slice(normalized, 0, 0, " "),
            )
        data, offsets = utf8_bytes(normalized)
        split_mask = self._never_spanned[data[:-1].astype(np.uint16) << 8 | data[1:]]
        ids, offsets = self._words.encode(data, offsets, split_mask)
        for special_id, offset_slice in (
            (self._begin_id, slice(None, -1)),
            (self._end_id, slice(1, None)),
        ):
            if special_id is not None:
                ids = np.insert(ids, offsets[offset_slice], special_id)
                offsets = offsets + np.arange(len(offsets))
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32))

    @cached_property
    def _never_spanned(self) -> np.ndarray:
        """Mask of byte pairs that are safe to split: the second starts a character and no piece contains the pair."""
        can_split = np.ones((256, 256), bool)
        can_split[:, 0x80:0xC0] = False
        data, offsets = utf8_bytes(
            pa.array(list(self._model.ids_of(NORMAL)), pa.string())
        )
        inner_positions = np.delete(np.arange(len(data)), offsets[:-1])
        can_split[data[inner_positions - 1], data[inner_positions]] = False
        return can_split.ravel()

    @cached_property
    def _words(self) -> WordCache:
        normal_ids = self._model.ids_of(NORMAL)
        byte_ids = self._model.ids_of(BYTE)
        splitter = BacktrackingSplitter(
            {piece: self._model.scores[i] for piece, i in normal_ids.items()}
        )

        def encode_piece(piece: str) -> bytes:
            ids = (
                [normal_ids[piece]]
                if piece in normal_ids
                else [byte_ids[f"<0x{byte:02X}>"] for byte in piece.encode()]
            )
            return np.array(ids, TOKEN_DTYPE).tobytes()

        piece_cache = BoundedCache(encode_piece)
        return WordCache(
            lambda word: b"".join(
                [piece_cache[piece] for piece in splitter.split(word.decode())]
            )
        )


class _Decoder:
    def __init__(self, model: PieceModel) -> None:
        self._kinds = np.array(model.kinds, np.int8)
        self._unknown_id = model.kinds.index(UNKNOWN)
        surfaces = [
            _piece_to_bytes(piece, kind, model)
            for piece, kind in zip(model.pieces, model.kinds)
        ]
        # The first piece of a text carries the dummy prefix, so keep a second set of surface forms without it.
        initial_surfaces = [
            (
                surface.removeprefix(b" ")
                if kind == NORMAL and model.dummy_prefix
                else surface
            )
            for surface, kind in zip(surfaces, model.kinds)
        ]
        self._surfaces = pa.array(surfaces + initial_surfaces, pa.large_binary())

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().to_numpy()
        row_offsets = counts_to_offsets(id_lists.value_lengths().to_numpy())
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, self._unknown_id)
        kinds = self._kinds[ids]
        content_positions = np.append(np.flatnonzero(kinds != CONTROL), len(ids))
        initial_positions = content_positions[
            np.searchsorted(content_positions, row_offsets[:-1])
        ]
        ids[initial_positions[initial_positions < row_offsets[1:]]] += len(self._kinds)
        surfaces = self._surfaces.take(ids)

        bytes_after_control = (
            np.flatnonzero((kinds[:-1] == CONTROL) & (kinds[1:] == BYTE)) + 1
        )
        if np.isin(bytes_after_control, initial_positions).all():
            data, byte_offsets = utf8_bytes(surfaces)
            try:
                return binary_array(data, byte_offsets[row_offsets]).cast(pa.string())
            except pa.ArrowInvalid:
                pass
        texts = [
            _decode_with_byte_fallback(
                surfaces[start:end].to_pylist(), kinds[start:end]
            )
            for start, end in zip(row_offsets, row_offsets[1:])
        ]
        return pa.array(texts, pa.string())


def _piece_to_bytes(piece: str, kind: int, model: PieceModel) -> bytes:
    if kind == BYTE:
        return bytes([int(piece.strip("<>"), 16)])
    return {NORMAL: piece, UNKNOWN: model.unknown_surface, CONTROL: ""}[kind].encode()


def _decode_with_byte_fallback(surfaces: list[bytes], kinds: np.ndarray) -> str:
    """Decode pieces whose byte-fallback runs may be invalid UTF-8, replacing each invalid byte with U+FFFD."""
    runs = (
        b"".join(surface for _, surface in run)
        for _, run in groupby(zip(kinds, surfaces), lambda piece: piece[0])
    )
    return _ESCAPED_BYTE.sub(
        "�", "".join(run.decode(errors="surrogateescape") for run in runs)
    )
