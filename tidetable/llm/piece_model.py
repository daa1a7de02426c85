"""Parser for the parts of a SentencePiece model file needed for encoding and decoding."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from typing import NamedTuple

# SentencePiece's whitespace marker.
SPACE = "▁"

# Protobuf field numbers, enum values and wire types used by the model file.
_PIECES, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM, _SPACE_AS_SUFFIX, _UNKNOWN_SURFACE = 3, 24, 44
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_UNIGRAM, _BPE = 1, 2
_VARINT, _DELIMITED, _FIXED_SIZES = 0, 2, {1: 8, 5: 4}


class PieceType(IntEnum):
    """The type of a vocabulary piece."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


class Piece(NamedTuple):
    """A vocabulary entry. Its index in the vocabulary is its token id."""

    text: str
    score: float
    kind: PieceType


@dataclass(frozen=True)
class PieceModel:
    """A SentencePiece model's vocabulary, tokenization algorithm and normalization rules."""

    pieces: tuple[Piece, ...]
    is_bpe: bool
    character_map: bytes
    dummy_prefix: bool
    squeeze_spaces: bool
    unknown_surface: str

    @classmethod
    def parse(cls, content: bytes) -> PieceModel:
        """Parse a unigram or BPE model, rejecting options that would be encoded incorrectly."""
        pieces = []
        specs = {_TRAINER: {}, _NORMALIZER: {}, _DENORMALIZER: {}}
        for field_number, message in _fields(content):
            if field_number == _PIECES:
                piece = dict(_fields(message))
                (score,) = struct.unpack("<f", piece.get(_SCORE, bytes(4)))
                pieces.append(
                    Piece(piece[_TEXT].decode(), score, PieceType(piece.get(_KIND, 1)))
                )
            elif field_number in specs:
                specs[field_number].update(_fields(message))
        trainer = specs[_TRAINER]
        normalizer = specs[_NORMALIZER]
        algorithm = trainer.get(_ALGORITHM, _UNIGRAM)
        kinds = {piece.kind for piece in pieces}
        unsupported = {
            "word and character models": algorithm not in (_UNIGRAM, _BPE),
            "user-defined and unused pieces": kinds
            & {PieceType.USER_DEFINED, PieceType.UNUSED},
            "models without an unknown piece": PieceType.UNKNOWN not in kinds,
            "spaces as suffixes": trainer.get(_SPACE_AS_SUFFIX),
            "unescaped spaces": not normalizer.get(_ESCAPE_SPACES, True),
            "denormalization rules": specs[_DENORMALIZER].get(_CHARACTER_MAP),
        }
        if rejected := [option for option, is_used in unsupported.items() if is_used]:
            raise ValueError(f"not supported: {'; '.join(rejected)}")
        return cls(
            tuple(pieces),
            is_bpe=algorithm == _BPE,
            character_map=normalizer.get(_CHARACTER_MAP, b""),
            dummy_prefix=bool(normalizer.get(_DUMMY_PREFIX, True)),
            squeeze_spaces=bool(normalizer.get(_SQUEEZE_SPACES, True)),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )

    def ids_of(self, kind: PieceType) -> dict[str, int]:
        """Return a mapping from text to token id for pieces of the given type."""
        return {
            piece.text: id_
            for id_, piece in enumerate(self.pieces)
            if piece.kind == kind
        }


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            value |= (message[offset] & 0x7F) << shift
            offset, shift = offset + 1, shift + 7
            if message[offset - 1] < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == _VARINT:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == _DELIMITED else _FIXED_SIZES[wire_type]
            yield field_number, message[offset : offset + size]
            offset += size
