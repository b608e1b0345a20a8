"""Vocabulary parsing and the merge algorithm for SentencePiece BPE models."""

import os
import re
import struct
from collections import Counter
from collections.abc import Iterable, Iterator
from heapq import heapify, heappop, heappush

from pyspark.sql import SparkSession

DEFAULT_MODEL_FILE = "piece_bpe_32k.model"

# Piece types, protobuf field numbers and the whitespace marker from the public SentencePiece model format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
_PIECE = 1
_TRAINER = 2
_NORMALIZER = 3
_DENORMALIZER = 5
_PIECE_TEXT, _PIECE_SCORE, _PIECE_TYPE = 1, 2, 3
_MODEL_TYPE = 3
_SPACE_AS_SUFFIX = 24
_BYTE_FALLBACK = 35
_BEGIN_ID = 41
_END_ID = 42
_UNKNOWN_TEXT = 44
_CHARACTER_MAP = 2
_LEADING_SPACE = 3
_SQUEEZE_SPACES = 4
_MARK_SPACES = 5
_MERGE_MODEL = 2
_SPACE_MARK = "▁"

_STRETCH_CHARS = 1 << 20


def default_model_path() -> str:
    """Return the default model's path in the directory set by the ``TOKENIZER_DIR`` environment variable."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(
            f"Pass a model path, or set TOKENIZER_DIR to the folder that holds {DEFAULT_MODEL_FILE}."
        )
    return f"{os.environ['TOKENIZER_DIR'].rstrip('/')}/{DEFAULT_MODEL_FILE}"


def read_model(spark: SparkSession, path: str | None = None) -> bytes:
    """Read a model file from a local path on the submitting machine or from any URI that Spark supports."""
    path = path or default_model_path()
    if "://" in path:
        return bytes(spark.read.format("binaryFile").load(path).first().content)
    with open(path, "rb") as file:
        return file.read()


class Vocabulary:
    """A model's ``pieces`` and their types (``kinds``), indexed by ID, with whitespace markers replaced by spaces.

    The model must use BPE with byte fallback, apply no character or whitespace normalization, and have no pieces
    that cross word boundaries. Other models raise ``ValueError`` because text would be encoded incorrectly.
    """

    def __init__(self, model: bytes):
        model_fields = list(_fields(model))
        entries = [
            dict(_fields(value))
            for field_number, value in model_fields
            if field_number == _PIECE
        ]
        trainer, normalizer, denormalizer = (
            dict(_fields(dict(model_fields).get(field_number, b"")))
            for field_number in (_TRAINER, _NORMALIZER, _DENORMALIZER)
        )
        self.pieces = [
            entry[_PIECE_TEXT].decode().replace(_SPACE_MARK, " ") for entry in entries
        ]
        self.kinds = [entry.get(_PIECE_TYPE, NORMAL) for entry in entries]
        self.ids = {
            self.pieces[piece_id]: piece_id
            for piece_id, kind in enumerate(self.kinds)
            if kind == NORMAL
        }
        self.byte_ids = {
            int(self.pieces[piece_id][1:-1], 16): piece_id
            for piece_id, kind in enumerate(self.kinds)
            if kind == BYTE
        }
        self.begin_id = trainer.get(_BEGIN_ID, 1)
        self.end_id = trainer.get(_END_ID, 2)
        self.unknown_text = trainer.get(_UNKNOWN_TEXT, " ⁇ ".encode()).decode()
        self.leading_space = " " if normalizer.get(_LEADING_SPACE, 1) else ""
        self._ranks = {
            piece: -struct.unpack("<f", entries[piece_id].get(_PIECE_SCORE, bytes(4)))[
                0
            ]
            for piece, piece_id in self.ids.items()
        }
        alphabets = _partition_alphabet(self.ids)
        requirements = {
            "be a merge model": trainer.get(_MODEL_TYPE) == _MERGE_MODEL,
            "fall back on bytes": trainer.get(_BYTE_FALLBACK),
            "have no user-defined or unused pieces": set(self.kinds)
            <= {NORMAL, UNKNOWN, CONTROL, BYTE},
            "have begin and end pieces": max(self.begin_id, self.end_id)
            < len(self.pieces),
            "leave characters alone": not normalizer.get(_CHARACTER_MAP)
            and not denormalizer.get(_CHARACTER_MAP),
            "keep and mark all spaces": not normalizer.get(_SQUEEZE_SPACES, 1)
            and normalizer.get(_MARK_SPACES, 1),
            "put spaces before words": not trainer.get(_SPACE_AS_SUFFIX),
            "have no piece across words": not any(
                " " in piece.lstrip(" ") for piece in self.ids
            ),
            "have each character of its pieces as a piece": {" "}.union(*alphabets)
            <= self.ids.keys(),
        }
        if unmet := [
            requirement for requirement, is_met in requirements.items() if not is_met
        ]:
            raise ValueError(f"The SentencePiece model must {' and '.join(unmet)}.")
        word_pattern = "|".join(f"[{re.escape(alphabet)}]+" for alphabet in alphabets)
        self._pre_token = re.compile(
            f" *+(?:{word_pattern})| +|." if alphabets else " +|.", re.DOTALL
        )

    def pre_tokens(self, text: str) -> Iterator[list[str]]:
        """Split text at boundaries no piece can cross, yielding pre-tokens in chunks of about a million characters.

        A pre-token is a run of characters from one alphabet with any leading spaces, or a single character that
        appears in no longer piece. Each pre-token is encoded independently.
        """
        text = self.leading_space + text.replace(_SPACE_MARK, " ") if text else ""
        start = 0
        while start < len(text):
            end = self._pre_token.match(
                text, min(start + _STRETCH_CHARS, len(text) - 1)
            ).end()
            yield self._pre_token.findall(text, start, end)
            start = end

    def merge(self, text: str) -> list[str]:
        """Apply BPE: start from characters and repeatedly merge the highest-scoring adjacent pair, leftmost on ties."""
        ranks, size = self._ranks, len(text)
        # Indexed by symbol start offset: the symbol's end (0 once merged away) and the previous symbol's start.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        heap = [
            (ranks[pair], pos, pos + 2)
            for pos in range(size - 1)
            if (pair := text[pos : pos + 2]) in ranks
        ]
        heapify(heap)
        while heap:
            _, start, end = heappop(heap)
            middle = ends[start]
            if not 0 < middle < end or ends[middle] != end:
                continue
            ends[start], ends[middle], prev_starts[end] = end, 0, start
            if start and (piece := text[prev_starts[start] : end]) in ranks:
                heappush(heap, (ranks[piece], prev_starts[start], end))
            if end < size and (piece := text[start : ends[end]]) in ranks:
                heappush(heap, (ranks[piece], start, ends[end]))
        return [text[start:end] for start, end in enumerate(ends) if end]

    def whole_tokens(self) -> frozenset[str]:
        """Return the pieces that BPE encodes as a single token. Vocabulary membership alone does not guarantee this."""
        return frozenset(piece for piece in self.ids if len(self.merge(piece)) == 1)


def _partition_alphabet(pieces: Iterable[str]) -> list[str]:
    """Partition the characters of multi-character pieces into minimal sets such that no piece spans two sets.

    The sets are ordered by the number of pieces that use them, descending.
    """
    alphabet_by_char: dict[str, frozenset[str]] = {}
    words = [word for piece in pieces if len(piece) > 1 and (word := piece.lstrip(" "))]
    for word in words:
        if not alphabet_by_char.get(word[0], frozenset()).issuperset(word):
            merged = frozenset().union(
                *(alphabet_by_char.get(character, character) for character in word)
            )
            alphabet_by_char |= dict.fromkeys(merged, merged)
    return [
        "".join(sorted(alphabet))
        for alphabet, _ in Counter(
            alphabet_by_char[word[0]] for word in words
        ).most_common()
    ]


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Yield ``(field_number, value)`` pairs from a serialized protobuf message."""
    offset = 0
    while offset < len(message):
        tag, offset = _read_varint(message, offset)
        if tag & 7 == 0:
            value, offset = _read_varint(message, offset)
        else:
            size, offset = (
                _read_varint(message, offset)
                if tag & 7 == 2
                else (8 if tag & 7 == 1 else 4, offset)
            )
            value = message[offset : offset + size]
            offset = offset + size
        yield tag >> 3, value


def _read_varint(message: bytes, offset: int) -> tuple[int, int]:
    value = shift = 0
    while message[offset] & 0x80:
        value = value | (message[offset] & 0x7F) << shift
        shift = shift + 7
        offset = offset + 1
    return value | message[offset] << shift, offset + 1
