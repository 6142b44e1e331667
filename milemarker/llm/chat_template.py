"""Chat template: role markers, escaping, tokenization, decoding and parsing.

A conversation is formatted as ``<s>[SYSTEM]...[/SYSTEM][INST]...[/INST][ANSWER]...</s>``, and a
turn with any other role as ``[ROLE]name[TEXT]...[/ROLE]``. If a text contains one of these control
strings, its first character is escaped as ``&#<code point>;`` so that no text can inject a turn.
"""

import re
from collections.abc import Sequence
from functools import cached_property, lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from sentencepiece import SentencePieceProcessor

from milemarker.llm.batches import flatten_bytes
from milemarker.llm.piece_model import SPACE_MARK

BEGIN, END = "<s>", "</s>"
ASSISTANT = "assistant"
# Upper bounds on turn size: a token is at least one byte, and escaping at most triples the bytes.
MAX_TOKENS_PER_BYTE = 3
MAX_MARKER_TOKENS = len("<s>[ROLE][TEXT][/ROLE]")

_ROLE_MARKERS = {
    "system": ("[SYSTEM]", "[/SYSTEM]"),
    "user": ("[INST]", "[/INST]"),
    ASSISTANT: ("[ANSWER]", END),
}
_ROLE_BY_MARKER = {opening: role for role, (opening, _) in _ROLE_MARKERS.items()}
_CONTROL_PATTERN = r"</?s>|\[/?(?:SYSTEM|INST|ANSWER|ROLE|TEXT)\]"
# SentencePiece would decode its whitespace symbol, U+2581, as a space, so it is escaped too.
_NEEDS_ESCAPE = re.compile(rf"{_CONTROL_PATTERN}|<unk>|&#|{SPACE_MARK}")
_ESCAPE_SEQUENCE = re.compile(r"&#(\d+);")
# Protobuf field that disables ``add_dummy_prefix`` (the leading space) when appended to a model.
_NO_LEADING_SPACE = b"\x1a\x02\x18\x00"


class Turn(NamedTuple):
    """A single message in a conversation."""

    role: str
    text: str


def escape(text: str) -> str:
    """Escape all control strings in the text."""
    return _NEEDS_ESCAPE.sub(lambda match: f"&#{ord(match[0][0])};{match[0][1:]}", text)


def unescape(text: str) -> str:
    """Invert ``escape`` to restore the original text."""
    return _ESCAPE_SEQUENCE.sub(lambda match: chr(int(match[1])), text)


def parse_conversation(formatted_text: str) -> list[Turn]:
    """Parse a formatted conversation into its turns."""
    _, *segments = re.split(f"({_CONTROL_PATTERN})", formatted_text)
    turns, role = [], ""
    for marker, content in zip(segments[::2], segments[1::2]):
        if marker == "[ROLE]":
            role = unescape(content)
        elif marker == "[TEXT]" or marker in _ROLE_BY_MARKER:
            turns.append(Turn(_ROLE_BY_MARKER.get(marker, role), unescape(content)))
    return turns


class ChatTokenizer:
    """Applies the chat template with a lossless SentencePiece model, using BOS/EOS as markers."""

    def __init__(self, model: bytes) -> None:
        self._pieces = SentencePieceProcessor(model_proto=model + _NO_LEADING_SPACE)
        self._encode_mark = lru_cache(self._pieces.encode)

    def encode(self, turn: Turn, first: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return a turn's token ids and its loss mask, which is true only for assistant text.

        Markers and text are encoded separately, so no token spans a mask boundary.
        """
        opening, closing = _ROLE_MARKERS.get(turn.role) or (
            f"[ROLE]{escape(turn.role)}[TEXT]",
            "[/ROLE]",
        )
        prefix_ids = [self._pieces.bos_id()] * first + self._encode_mark(opening)
        suffix_ids = (
            [self._pieces.eos_id()] if closing == END else self._encode_mark(closing)
        )
        token_ids = np.array(
            prefix_ids + self._pieces.encode(escape(turn.text)) + suffix_ids, np.int32
        )
        loss_mask = np.zeros(len(token_ids), bool)
        loss_mask[len(prefix_ids) : -len(suffix_ids)] = turn.role == ASSISTANT
        return token_ids, loss_mask

    def decode(self, token_ids: Sequence[int]) -> str:
        """Decode token ids to formatted text, without unescaping it."""
        data, _ = flatten_bytes(self._surfaces.take(np.asarray(token_ids, np.int32)))
        return data.tobytes().decode()

    @cached_property
    def _surfaces(self) -> pa.Array:
        """Lookup table from token id to its decoded bytes."""
        ids = list(range(len(self._pieces)))
        surfaces = [
            (
                bytes.fromhex(piece[3:5])
                if is_byte
                else piece.replace(SPACE_MARK, " ").encode()
            )
            for piece, is_byte in zip(
                self._pieces.id_to_piece(ids), self._pieces.is_byte(ids)
            )
        ]
        surfaces[self._pieces.bos_id()] = BEGIN.encode()
        surfaces[self._pieces.eos_id()] = END.encode()
        return pa.array(surfaces, pa.large_binary())
