"""SentencePiece vocabulary loading and token decoding."""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from enum import IntEnum
from itertools import groupby

import numpy as np
import pyarrow as pa

from seismicspark.llm.files import open_file
from seismicspark.llm.tasks import to_byte_ranges

SPACE_MARKER = "▁"

# Protobuf field numbers for the model, piece, trainer and normalizer messages, in that order.
_PIECE, _TRAINER, _NORMALIZER, _DENORMALIZER = 1, 2, 3, 5
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE, _SPACE_AS_SUFFIX, _BYTE_FALLBACK, _UNKNOWN_SURFACE, _END_PIECE = (
    3,
    24,
    35,
    44,
    47,
)
_CHARACTER_MAP, _DUMMY_PREFIX, _SQUEEZE_SPACES, _ESCAPE_SPACES = 2, 3, 4, 5
_BPE_MODEL_TYPE = 2


class PieceType(IntEnum):
    NORMAL = 1
    UNKNOWN = 2
    CONTROL = 3
    USER_DEFINED = 4
    UNUSED = 5
    BYTE = 6


@dataclass(frozen=True)
class PieceModel:
    """The text, merge score and piece type of each token id. `SPACE_MARKER` is stored as a plain space."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    adds_space: bool
    end_id: int
    unknown_surface: str

    @classmethod
    def read(cls, path: str) -> PieceModel:
        """Load a BPE model with byte fallback and no text normalisation. Raise `ValueError` for unsupported models."""
        with open_file(path) as file:
            fields = list(_iter_protobuf_fields(file.read()))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECE
        ]
        trainer, normalizer, denormalizer = [
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        ]
        pieces = [entry[_TEXT].decode().replace(SPACE_MARKER, " ") for entry in entries]
        piece_types = [entry.get(_KIND, int(PieceType.NORMAL)) for entry in entries]
        normal_pieces = {
            piece
            for piece, piece_type in zip(pieces, piece_types)
            if piece_type == PieceType.NORMAL
        }
        incompatibilities = {
            "is not of the merge type": trainer.get(_MODEL_TYPE) != _BPE_MODEL_TYPE,
            "has no byte fallback": not trainer.get(_BYTE_FALLBACK),
            "rewrites characters": normalizer.get(_CHARACTER_MAP)
            or denormalizer.get(_CHARACTER_MAP),
            "drops white space": normalizer.get(_SQUEEZE_SPACES, True)
            or not normalizer.get(_ESCAPE_SPACES, True),
            "has pieces that end or span words": trainer.get(_SPACE_AS_SUFFIX)
            or any(" " in piece.lstrip(" ") for piece in normal_pieces),
            "has user-defined or unused pieces": PieceType.USER_DEFINED in piece_types
            or PieceType.UNUSED in piece_types,
            "lacks a character of one of its pieces": not normal_pieces.issuperset(
                "".join(normal_pieces)
            ),
        }
        if errors := [
            reason for reason, applies in incompatibilities.items() if applies
        ]:
            raise ValueError(
                f"The model {path} cannot be used, as it {' and '.join(errors)}."
            )
        return cls(
            pieces=pieces,
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=piece_types,
            adds_space=bool(normalizer.get(_DUMMY_PREFIX, True)),
            end_id=pieces.index(trainer.get(_END_PIECE, b"</s>").decode()),
            unknown_surface=trainer.get(_UNKNOWN_SURFACE, " ⁇ ".encode()).decode(),
        )

    def ids_of(self, piece_type: PieceType) -> dict[str, int]:
        return {
            piece: token_id
            for token_id, piece in enumerate(self.pieces)
            if self.kinds[token_id] == piece_type
        }

    def byte_ids(self) -> np.ndarray:
        """Return the byte-fallback token id for each byte value."""
        ids = self.ids_of(PieceType.BYTE)
        return np.array([ids[f"<0x{byte:02X}>"] for byte in range(256)], np.int32)


class PieceDecoder:
    """Decodes lists of token ids to text."""

    def __init__(self, model: PieceModel) -> None:
        special_surfaces = {
            PieceType.CONTROL: "",
            PieceType.UNKNOWN: model.unknown_surface,
        }
        surfaces = [
            special_surfaces.get(piece_type, piece).encode()
            for piece, piece_type in zip(model.pieces, model.kinds)
        ]
        for byte, token_id in enumerate(model.byte_ids()):
            surfaces[token_id] = bytes([byte])
        self._surfaces = surfaces
        self._surface_array = pa.array(surfaces, pa.large_binary())
        self._is_fragment = np.isin(np.arange(len(surfaces)), model.byte_ids()[0x80:])
        self._added_space = np.array(
            [model.adds_space and piece.startswith(" ") for piece in model.pieces],
            np.int64,
        )

    def decode(self, id_lists: pa.ListArray) -> pa.Array:
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        if ((ids < 0) | (ids >= len(self._surfaces))).any():
            raise ValueError(
                f"Every id must lie between 0 and {len(self._surfaces) - 1}."
            )
        data, offsets = to_byte_ranges(self._surface_array.take(ids))
        row_ends = np.cumsum(id_lists.value_lengths().fill_null(0).to_numpy())
        texts = []
        for start, end in zip([0, *row_ends[:-1]], row_ends):
            if self._is_fragment[ids[start:end]].any():
                text = self._mended(ids[start:end])
            else:
                text = data[offsets[start] : offsets[end]].tobytes()
            first_nonempty_index = (
                np.searchsorted(offsets, offsets[start], side="right") - 1
            )
            texts.append(
                text[self._added_space[ids[first_nonempty_index]] :] if text else text
            )
        return pa.array(texts, pa.string())

    def _mended(self, ids: np.ndarray) -> bytes:
        """Decode `ids` to bytes, substituting U+FFFD for each byte token that is not part of a valid UTF-8 sequence."""
        runs = groupby(ids.tolist(), self._is_fragment.__getitem__)
        chunks = [b"".join(map(self._surfaces.__getitem__, run)) for _, run in runs]
        escaped = "".join(chunk.decode(errors="surrogateescape") for chunk in chunks)
        return re.sub("[\udc80-\udcff]", "�", escaped).encode()


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield (field number, value) for each field in a protobuf message."""
    offset = 0

    def read_varint() -> int:
        nonlocal offset
        value = shift = 0
        while True:
            byte = message[offset]
            value, shift, offset = value | (byte & 0x7F) << shift, shift + 7, offset + 1
            if byte < 0x80:
                return value

    while offset < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            length = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[offset : offset + length]
            offset += length
