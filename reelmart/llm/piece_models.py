"""Parse the vocabulary from a SentencePiece model file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

from sentencepiece import SentencePieceProcessor

# Field numbers and enum values from SentencePiece's protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_ADD_DUMMY_PREFIX = 3
_UNIGRAM, _BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6

SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class SentencePieceModel:
    """The piece, score and type of each token id. The SentencePiece library is used only for text normalization."""

    pieces: list[str]
    scores: list[float]
    kinds: list[int]
    is_bpe: bool
    adds_space: bool
    normalizer: SentencePieceProcessor

    @classmethod
    def load(cls, path: str) -> SentencePieceModel:
        """Load a model file. The file does not need to be available on the executors."""
        return cls.parse(Path(path).read_bytes())

    @classmethod
    def parse(cls, model_proto: bytes) -> SentencePieceModel:
        """Accepts unigram and BPE models that mark the start of words and have no user-defined or unused pieces."""
        fields = list(_iter_protobuf_fields(model_proto))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == _PIECES
        ]
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER)
        )
        piece_types = [entry.get(_KIND, NORMAL) for entry in entries]
        model_type = trainer_spec.get(_MODEL_TYPE, _UNIGRAM)
        if model_type not in (_UNIGRAM, _BPE) or trainer_spec.get(_SPACE_AS_SUFFIX):
            raise ValueError(
                "Only unigram and BPE models that mark the start of words are supported"
            )
        if not set(piece_types) <= {NORMAL, UNKNOWN, CONTROL, BYTE}:
            raise ValueError(
                "Models with user-defined or unused pieces are not supported"
            )
        return cls(
            pieces=[entry[_TEXT].decode() for entry in entries],
            scores=[
                struct.unpack("<f", entry.get(_SCORE, bytes(4)))[0] for entry in entries
            ],
            kinds=piece_types,
            is_bpe=model_type == _BPE,
            adds_space=bool(normalizer_spec.get(_ADD_DUMMY_PREFIX, True)),
            normalizer=SentencePieceProcessor(model_proto=model_proto),
        )

    def ids_of(self, piece_type: int) -> list[int]:
        """Return the ids of all pieces of the given type."""
        return [
            piece_id
            for piece_id, actual_type in enumerate(self.kinds)
            if actual_type == piece_type
        ]

    def surface(self, piece_id: int) -> bytes:
        """Return the UTF-8 bytes that a token id decodes to."""
        piece_type = self.kinds[piece_id]
        text = self.pieces[piece_id]
        if piece_type == BYTE:
            return bytes([int(text[1:-1], 16)])
        return (
            {CONTROL: "", UNKNOWN: " \N{DOUBLE QUESTION MARK} "}
            .get(piece_type, text.replace(SPACE_MARK, " "))
            .encode()
        )


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield the number and value of each field in a protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        field_number, wire_type = divmod(tag, 8)
        if wire_type == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if wire_type == 2
                else ({1: 8, 5: 4}[wire_type], offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield field_number, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] >= 128:
        value = value | (message[offset] & 127) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
