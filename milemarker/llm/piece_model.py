"""Read the vocabulary from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

SPACE_MARK = "▁"

# Enum values and field numbers from SentencePiece's protobuf schema.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_SPELLING, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE_FIELD = 3
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_TRIMS_SPACES = 4


@dataclass(frozen=True)
class PieceModel:
    """Each token id's piece text (space marks replaced by spaces), merge score and piece type."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    adds_space: bool

    @classmethod
    def load(cls, path: str | Path) -> "PieceModel":
        """Read a lossless BPE model: one with byte fallback that does not normalise its input."""
        fields = list(_fields(Path(path).read_bytes()))
        entries = [
            dict(_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer, normalizer = (
            dict(_fields(dict(fields)[n])) for n in (_TRAINER, _NORMALIZER)
        )
        kinds = [entry.get(_KIND, NORMAL) for entry in entries]
        if (
            trainer.get(_MODEL_TYPE_FIELD) != _BPE_MODEL_TYPE
            or kinds.count(BYTE) != 256
        ):
            raise ValueError(f"{path} is not a BPE model with byte fallback")
        if normalizer.get(_CHARACTER_MAP) or normalizer.get(_TRIMS_SPACES, True):
            raise ValueError(f"{path} normalises its input")
        if not set(kinds) <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(f"{path} has user-defined or disabled pieces")
        return cls(
            [entry[_SPELLING].decode().replace(SPACE_MARK, " ") for entry in entries],
            [struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries],
            kinds,
            bool(normalizer.get(_ADDS_SPACE, True)),
        )

    def ids_of(self, kind: int) -> list[int]:
        """Return the token ids of the given piece type, in ascending order."""
        return [
            token_id
            for token_id, piece_kind in enumerate(self.kinds)
            if piece_kind == kind
        ]

    def surface(self, token_id: int) -> bytes:
        """Return the bytes that a token id decodes to."""
        piece = self.pieces[token_id]
        kind = self.kinds[token_id]
        if kind == BYTE:
            return bytes([int(piece.strip("<>"), 16)])
        return {CONTROL: "", UNKNOWN: " ⁇ "}.get(kind, piece).encode()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the field number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else ({1: 8, 5: 4}[tag & 7], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value |= (message[offset] & 0x7F) << shift
        offset, shift = offset + 1, shift + 7
    return value | message[offset] << shift, offset + 1
