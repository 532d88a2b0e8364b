"""Parse the tokenization settings of a SentencePiece model, which its library loads but does not expose."""

import io
import struct
from collections.abc import Iterator
from pathlib import Path

PIECE_SPACE = "▁"

# Field numbers and enum values from the public SentencePiece protobuf schema.
_PIECES, _TRAINER, _NORMALIZER = 1, 2, 3
_TEXT, _SCORE, _KIND = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_CHARACTER_MAP = 2
_ADDS_SPACE = 3
_TRIMS_SPACES = 4
_ESCAPES_SPACES = 5
_NORMAL, _USER_DEFINED, _UNUSED = 1, 4, 5
_BPE_MODEL_TYPE = 2

# Size in bytes of each fixed-width protobuf wire type.
_FIXED_WIRE_TYPE_SIZES = {1: 8, 5: 4}


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialized protobuf message."""
    stream = io.BytesIO(message)

    def read_varint() -> int:
        (byte,) = stream.read(1)
        return byte if byte < 0x80 else byte & 0x7F | read_varint() << 7

    while stream.tell() < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        yield field_number, (
            stream.read(_FIXED_WIRE_TYPE_SIZES.get(wire_type) or read_varint())
            if wire_type
            else read_varint()
        )


def parse_piece_bpe(model_bytes: bytes) -> tuple[dict[str, float], str]:
    """Return the score of each normal piece and the dummy prefix that the model prepends to a text.

    Raises ``ValueError`` unless the model is BPE with byte fallback, no normalisation and no user-defined pieces.
    """
    model_fields = list(_fields(model_bytes))
    trainer, normalizer = (
        dict(_fields(dict(model_fields).get(number, b"")))
        for number in (_TRAINER, _NORMALIZER)
    )
    pieces = [
        dict(_fields(piece)) for number, piece in model_fields if number == _PIECES
    ]
    scores = {
        piece[_TEXT].decode(): struct.unpack("<f", piece.get(_SCORE, bytes(4)))[0]
        for piece in pieces
        if piece.get(_KIND, _NORMAL) == _NORMAL
    }
    is_supported = (
        trainer.get(_MODEL_TYPE) == _BPE_MODEL_TYPE
        and trainer.get(_BYTE_FALLBACK)
        and not trainer.get(_SPACE_AS_SUFFIX)
        and not (normalizer.get(_CHARACTER_MAP) or normalizer.get(_TRIMS_SPACES, True))
        and normalizer.get(_ESCAPES_SPACES, True)
        and not any(piece.get(_KIND) in (_USER_DEFINED, _UNUSED) for piece in pieces)
        and {PIECE_SPACE, *"".join(scores)} <= scores.keys()
    )
    if not is_supported:
        raise ValueError(
            "this is no SentencePiece BPE model with byte fallback and without normalisation"
        )
    return scores, PIECE_SPACE if normalizer.get(_ADDS_SPACE, True) else ""


def read_piece_bpe(path: str) -> bytes:
    """Read a model file, validate it with ``parse_piece_bpe`` and return its bytes."""
    model_bytes = Path(path).read_bytes()
    parse_piece_bpe(model_bytes)
    return model_bytes
