"""Parse the vocabulary and normalisation settings from a SentencePiece model file."""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from pathlib import Path

from phasorlake.llm.normalising import SPACE_MARK, Normaliser

# Field numbers in the model file's protocol buffer messages.
_PIECE = 1
_TRAINER = 2
_NORMALISER = 3
_DENORMALISER = 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_ALGORITHM = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_UNKNOWN_SURFACE = 44
_CHARACTER_MAP = 2
_DUMMY_PREFIX = 3
_SQUEEZE_SPACES = 4
_ESCAPE_SPACES = 5
_BPE = 2

# Protocol buffer wire types, and the byte sizes of the fixed-width types.
_VARINT, _SIZED = 0, 2
_FIXED_BYTES = {1: 8, 5: 4}


class PieceType(IntEnum):
    """Piece types, numbered as in the model file."""

    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """A model's ``pieces`` (space marks unescaped), ``scores`` and ``kinds``, indexed by id."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    byte_fallback: bool
    unknown_surface: bytes
    normaliser: Normaliser

    def surfaces(self) -> list[bytes]:
        """Return the decoded bytes for each piece id."""
        overrides = {PieceType.UNKNOWN: self.unknown_surface, PieceType.CONTROL: b""}
        return [
            (
                bytes.fromhex(piece[3:5])
                if kind == PieceType.BYTE
                else overrides.get(kind, piece.encode())
            )
            for piece, kind in zip(self.pieces, self.kinds)
        ]


def _read_varint(message: bytes, pos: int) -> tuple[int, int]:
    value = shift = 0
    while message[pos] & 0x80:
        value = value | (message[pos] & 0x7F) << shift
        shift = shift + 7
        pos = pos + 1
    return value | message[pos] << shift, pos + 1


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    pos = 0
    while pos < len(message):
        tag, pos = _read_varint(message, pos)
        if tag & 7 == _VARINT:
            value, pos = _read_varint(message, pos)
        else:
            size, pos = (
                _read_varint(message, pos)
                if tag & 7 == _SIZED
                else (_FIXED_BYTES[tag & 7], pos)
            )
            value, pos = message[pos : pos + size], pos + size
        yield tag >> 3, value


def parse_model(content: bytes) -> PieceModel:
    """Parse a serialised SentencePiece model.

    Raises ``ValueError`` if the model's behaviour cannot be reproduced exactly: it isn't BPE, has
    unused pieces or a denormaliser, or doesn't escape spaces as word prefixes.
    """
    fields = list(_fields(content))
    # Merge repeated occurrences of a message; later fields override earlier ones.
    trainer_spec, normaliser_spec, denormaliser_spec = (
        dict(
            _fields(
                b"".join(value for number, value in fields if number == spec_number)
            )
        )
        for spec_number in (_TRAINER, _NORMALISER, _DENORMALISER)
    )
    entries = [dict(_fields(value)) for number, value in fields if number == _PIECE]
    kinds = [entry.get(_KIND, PieceType.NORMAL.value) for entry in entries]
    texts = [entry[_TEXT].decode() for entry in entries]
    user_defined = {
        text: id_
        for id_, text in enumerate(texts)
        if kinds[id_] == PieceType.USER_DEFINED
    }
    unsupported = {
        "another algorithm than BPE": trainer_spec.get(_ALGORITHM) != _BPE,
        "unused pieces": PieceType.UNUSED in kinds,
        "a denormaliser": denormaliser_spec.get(_CHARACTER_MAP),
        "spaces as suffixes": trainer_spec.get(_SPACE_AS_SUFFIX),
        "unmarked spaces": not normaliser_spec.get(_ESCAPE_SPACES, 1)
        or " " in "".join(user_defined),
    }
    if features := [feature for feature, is_used in unsupported.items() if is_used]:
        raise ValueError(f"models with {' and '.join(features)} are not supported")
    return PieceModel(
        pieces=[text.replace(SPACE_MARK, " ") for text in texts],
        scores=[
            struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
        ],
        kinds=kinds,
        byte_fallback=bool(trainer_spec.get(_BYTE_FALLBACK)),
        unknown_surface=trainer_spec.get(_UNKNOWN_SURFACE, " ⁇ ".encode()),
        normaliser=Normaliser(
            normaliser_spec.get(_CHARACTER_MAP, b""),
            adds_space=bool(normaliser_spec.get(_DUMMY_PREFIX, 1)),
            squeezes_spaces=bool(normaliser_spec.get(_SQUEEZE_SPACES, 1)),
            user_defined=user_defined,
        ),
    )


def read_model(path: str) -> PieceModel:
    """Load a model from a local ``.model`` file; see ``parse_model``."""
    return parse_model(Path(path).read_bytes())
