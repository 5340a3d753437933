"""Parser for SentencePiece ``.model`` files."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

from martsmith.errors import MartsmithError

_UNIGRAM, _BPE = 1, 2


class PieceKind(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    text: str
    score: float
    kind: PieceKind


@dataclass(frozen=True)
class PieceModel:
    """A vocabulary indexed by piece id, and the normalisation rules applied before tokenization."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    add_dummy_prefix: bool = True
    remove_extra_spaces: bool = True
    character_map: bytes = b""
    unknown_surface: str = " ⁇ "

    @property
    def unknown_id(self) -> int:
        return next(
            piece_id
            for piece_id, piece in enumerate(self.pieces)
            if piece.kind == PieceKind.UNKNOWN
        )

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a unigram or BPE model, rejecting unsupported options that would produce incorrect encodings."""
        # Field numbers come from SentencePiece's public protobuf schema.
        model_fields = list(_fields(content))
        entries = (
            dict(_fields(value))
            for field_number, value in model_fields
            if field_number == 1
        )
        pieces = tuple(
            Piece(entry[1].decode(), entry.get(2, 0.0), PieceKind(entry.get(3, 1)))
            for entry in entries
        )
        trainer, normaliser = (
            dict(_fields(dict(model_fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        unsupported = {
            "a model type other than unigram or BPE": trainer.get(3, _UNIGRAM)
            not in (_UNIGRAM, _BPE),
            "white space as a suffix": trainer.get(24, False),
            "unescaped white space": not normaliser.get(5, True),
            "user-defined or unused pieces": any(
                piece.kind in (PieceKind.USER_DEFINED, PieceKind.UNUSED)
                for piece in pieces
            ),
        }
        if reasons := [reason for reason, applies in unsupported.items() if applies]:
            raise MartsmithError(f"the tokenizer model uses {' and '.join(reasons)}")
        return cls(
            pieces,
            is_bpe=trainer.get(3) == _BPE,
            add_dummy_prefix=bool(normaliser.get(3, True)),
            remove_extra_spaces=bool(normaliser.get(4, True)),
            character_map=normaliser.get(2, b""),
            unknown_surface=(
                trainer[44].decode() if 44 in trainer else cls.unknown_surface
            ),
        )


def _fields(message: bytes) -> Iterator[tuple[int, int | float | bytes]]:
    """Yield ``(field_number, value)`` for each integer, float or bytes field in a protobuf message."""
    position = 0
    while position < len(message):
        tag, position = _read_varint(message, position)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, position = _read_varint(message, position)
        elif wire_type == 2:
            size, position = _read_varint(message, position)
            value = message[position : position + size]
            position = position + size
        elif wire_type == 5:
            value = struct.unpack_from("<f", message, position)[0]
            position = position + 4
        else:
            raise MartsmithError("the file is not a SentencePiece model")
        yield field_number, value


def _read_varint(message: bytes, position: int) -> tuple[int, int]:
    value = shift = 0
    while message[position] & 0x80:
        value |= (message[position] & 0x7F) << shift
        position, shift = position + 1, shift + 7
    return value | message[position] << shift, position + 1
