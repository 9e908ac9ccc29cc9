"""Read the vocabulary and options of a SentencePiece ``.model`` file."""

from __future__ import annotations

import struct
from collections.abc import Iterator
from dataclasses import dataclass

SPACE_SYMBOL = "\N{LOWER ONE EIGHTH BLOCK}"

# Enum values from the SentencePiece protobuf schema: the piece types and the BPE model type.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_BPE_MODEL_TYPE = 2


@dataclass(frozen=True)
class SentencePieceModel:
    """Pieces indexed by id, with ``SPACE_SYMBOL`` replaced by a plain space. Higher-scoring pieces are merged first."""

    pieces: tuple[str, ...]
    scores: tuple[float, ...]
    kinds: tuple[int, ...]
    adds_space: bool = True
    unknown_text: str = " \N{DOUBLE QUESTION MARK} "
    begin_piece: str = "<s>"
    end_piece: str = "</s>"

    @classmethod
    def parse(cls, content: bytes) -> SentencePieceModel:
        """Parse a BPE model with byte fallback and no text normalization; raise ``ValueError`` for any other model."""
        fields = list(_iter_protobuf_fields(content))
        entries = [
            dict(_iter_protobuf_fields(value))
            for field_number, value in fields
            if field_number == 1
        ]
        trainer_spec, normalizer_spec = (
            dict(_iter_protobuf_fields(dict(fields).get(field_number, b"")))
            for field_number in (2, 3)
        )
        model = cls(
            pieces=tuple(
                entry[1].decode().replace(SPACE_SYMBOL, " ") for entry in entries
            ),
            scores=tuple(
                struct.unpack("<f", entry.get(2, bytes(4)))[0] for entry in entries
            ),
            kinds=tuple(entry.get(3, NORMAL) for entry in entries),
            adds_space=bool(normalizer_spec.get(3, True)),
            unknown_text=trainer_spec.get(44, cls.unknown_text.encode()).decode(),
            begin_piece=trainer_spec.get(46, cls.begin_piece.encode()).decode(),
            end_piece=trainer_spec.get(47, cls.end_piece.encode()).decode(),
        )
        normal_pieces = model.ids(NORMAL)
        checks = {
            "is not a merge (BPE) model": trainer_spec.get(3) != _BPE_MODEL_TYPE,
            "has no byte fallback": len(model.ids(BYTE)) != 256,
            "marks the ends of words": trainer_spec.get(24),
            "rewrites characters": normalizer_spec.get(2),
            "removes extra white space": normalizer_spec.get(4, True),
            "has user-defined or unused pieces": set(model.kinds)
            - {NORMAL, UNKNOWN, CONTROL, BYTE},
            "lacks characters of its own pieces": set(" ".join(normal_pieces))
            - set(normal_pieces),
        }
        if errors := [message for message, failed in checks.items() if failed]:
            raise ValueError(f"unsupported SentencePiece model: it {', '.join(errors)}")
        return model

    def ids(self, kind: int) -> dict[str, int]:
        return {
            piece: piece_id
            for piece_id, piece in enumerate(self.pieces)
            if self.kinds[piece_id] == kind
        }

    def byte_ids(self) -> list[int]:
        """Return the id of the byte-fallback piece for each byte value."""
        ids = self.ids(BYTE)
        return [ids[f"<0x{value:02X}>"] for value in range(256)]


def _iter_protobuf_fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` for each field of a serialized protobuf message."""
    pos = 0

    def read_varint() -> int:
        nonlocal pos
        value = shift = 0
        while True:
            byte = message[pos]
            value, shift, pos = value | (byte & 0x7F) << shift, shift + 7, pos + 1
            if byte < 0x80:
                return value

    while pos < len(message):
        field_number, wire_type = divmod(read_varint(), 8)
        if wire_type == 0:
            yield field_number, read_varint()
        else:
            size = read_varint() if wire_type == 2 else {1: 8, 5: 4}[wire_type]
            yield field_number, message[pos : pos + size]
            pos += size
