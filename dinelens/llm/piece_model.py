"""Parse the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

# Piece types, the BPE model type, and field numbers from the SentencePiece protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
_PIECES = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_BEGIN_PIECE = 46
_END_PIECE = 47
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5

SPACE_MARK = "▁"


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary's ``pieces``, ``scores`` and ``kinds``, indexed by id, with ``SPACE_MARK`` replaced by a space."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    dummy_prefix: bool = True
    unknown_surface: str = " ⁇ "
    begin_piece: str = "<s>"
    end_piece: str = "</s>"

    def ids_of(self, kind: int) -> dict[str, int]:
        """Return a piece-to-id mapping for all pieces of the given kind."""
        return {
            piece: i for i, piece in enumerate(self.pieces) if self.kinds[i] == kind
        }


def read_piece_model(path: str) -> PieceModel:
    """Read a BPE model that uses byte fallback and does not normalize its input.

    Any other model raises ``ValueError``, because its ids would silently differ from SentencePiece's.
    """
    fields = list(_iter_protobuf_fields(Path(path).read_bytes()))
    entries = [
        dict(_iter_protobuf_fields(value))
        for field_number, value in fields
        if field_number == _PIECES
    ]
    specs = dict(fields)
    trainer, normalizer, denormalizer = (
        dict(_iter_protobuf_fields(specs.get(n, b"")))
        for n in (_TRAINER, _NORMALIZER, _DENORMALIZER)
    )
    kinds = tuple(entry.get(_KIND, NORMAL) for entry in entries)
    incompatibilities = {
        "is not a merge model": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
        "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
        "rewrites characters": normalizer.get(_CHARACTER_MAP)
        or denormalizer.get(_CHARACTER_MAP),
        "squeezes spaces": normalizer.get(_SQUEEZE_SPACES, True),
        "does not mark spaces as prefixes": trainer.get(_SPACE_AS_SUFFIX)
        or not normalizer.get(_ESCAPE_SPACES, True),
        "has user-defined or unused pieces": set(kinds)
        - {NORMAL, UNKNOWN, CONTROL, BYTE},
    }
    if errors := [reason for reason, applies in incompatibilities.items() if applies]:
        raise ValueError(f"{path} {' and '.join(errors)}")
    optional_fields = {
        "unknown_surface": _UNKNOWN_SURFACE,
        "begin_piece": _BEGIN_PIECE,
        "end_piece": _END_PIECE,
    }
    return PieceModel(
        tuple(entry[_TEXT].decode().replace(SPACE_MARK, " ") for entry in entries),
        tuple(struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries),
        kinds,
        bool(normalizer.get(_DUMMY_PREFIX, True)),
        **{
            name: trainer[field_number].decode()
            for name, field_number in optional_fields.items()
            if field_number in trainer
        },
    )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each protobuf field: an integer for varints, raw bytes otherwise."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        elif wire_type in (1, 2, 5):
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else (8 if wire_type == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        else:
            raise ValueError("not a SentencePiece model")
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] > 0x7F:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
