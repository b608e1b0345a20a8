"""SentencePiece encoding and decoding, using a backtracking BPE encoder.

A token sequence is the BPE encoding of its text if and only if every adjacent pair, re-encoded on its own,
yields the same two tokens. The encoder therefore scans left to right, trying the tokens at the current position
from longest to shortest until one is compatible with the previous token. If none is, it marks the position as
failed and backtracks. A prefix has only one valid encoding, so no position is entered twice and the running time
is linear in the text length.
"""

import hashlib
import re
from array import array
from collections.abc import Iterable
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from feedwright.llm.batches import BoundedCache, cache_per_worker
from feedwright.llm.frames import sanitize_text, with_struct_fields
from feedwright.llm.vocabulary import CONTROL, NORMAL, UNKNOWN, Vocabulary, read_model

_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class Encoder:
    """Encodes text to token ids. ``whole_tokens`` is the prevalidated set of tokens that can appear in an encoding."""

    def __init__(self, model: bytes, whole_tokens: frozenset[str]):
        self._vocabulary = Vocabulary(model)
        self._matcher = ahocorasick.Automaton()
        self._shorter = {}
        for token in whole_tokens:
            self._matcher.add_word(token, token)
            prefixes = (token[:size] for size in range(len(token) - 1, 0, -1))
            self._shorter[token] = next(
                (prefix for prefix in prefixes if prefix in whole_tokens), None
            )
        self._matcher.make_automaton()
        self._compatible = BoundedCache(self._survives_merging, capacity=300_000)
        self._packed = BoundedCache(self._pack)

    def encode(self, text: str, framed: bool) -> bytes:
        """Return the token ids packed as 32-bit integers, with BOS and EOS ids added if ``framed``."""
        vocabulary = self._vocabulary
        body = b"".join(
            b"".join(map(self._packed.__getitem__, chunk))
            for chunk in vocabulary.pre_tokens(text)
        )
        return (
            b"".join(
                (
                    array("i", [vocabulary.begin_id]),
                    body,
                    array("i", [vocabulary.end_id]),
                )
            )
            if framed
            else body
        )

    def _pack(self, pre_token: str) -> bytes:
        vocabulary = self._vocabulary
        if pre_token[0] not in vocabulary.ids:
            return array(
                "i", map(vocabulary.byte_ids.get, pre_token.encode())
            ).tobytes()
        return array("i", map(vocabulary.ids.get, self._backtrack(pre_token))).tobytes()

    def _backtrack(self, text: str) -> list[str]:
        longest_match = [None] * (len(text) + 1)
        for last_idx, token in self._matcher.iter(text):
            longest_match[last_idx + 1 - len(token)] = token
        failed_bitset = bytearray(len(text) // 8 + 1)
        tokens, position, token = [], 0, longest_match[0]
        while position < len(text):
            if token is None:
                failed_bitset[position >> 3] |= 1 << (position & 7)
                position -= len(tokens[-1])
                token = self._shorter[tokens.pop()]
                continue
            end = position + len(token)
            if failed_bitset[end >> 3] >> (end & 7) & 1 or (
                tokens and not self._compatible[tokens[-1], token]
            ):
                token = self._shorter[token]
            else:
                tokens.append(token)
                position, token = end, longest_match[end]
        return tokens

    def _survives_merging(self, pair: tuple[str, str]) -> bool:
        return tuple(self._vocabulary.merge("".join(pair))) == pair


class Decoder:
    """Decodes token ids to text."""

    def __init__(self, model: bytes):
        self._vocabulary = vocabulary = Vocabulary(model)
        self._kinds = np.array(vocabulary.kinds)
        self._unknown_id = vocabulary.kinds.index(UNKNOWN)
        self._spellings = np.array(
            [piece.encode() for piece in vocabulary.pieces], object
        )
        self._spellings[self._kinds == CONTROL] = b""
        self._spellings[self._unknown_id] = vocabulary.unknown_text.encode()
        for byte, token_id in vocabulary.byte_ids.items():
            self._spellings[token_id] = bytes([byte])

    def decode(self, ids: np.ndarray) -> str:
        """Decode token ids, stripping the leading space added during encoding."""
        ids = np.where((ids >= 0) & (ids < len(self._kinds)), ids, self._unknown_id)
        piece_types = self._kinds[ids]
        # Split at control pieces so that bytes on either side never combine into one character.
        text = "".join(
            map(
                self._spell,
                np.split(ids, np.flatnonzero(piece_types[1:-1] == CONTROL) + 1),
            )
        )
        starts_with_normal_piece = NORMAL in piece_types[piece_types != CONTROL][:1]
        return (
            text.removeprefix(self._vocabulary.leading_space)
            if starts_with_normal_piece
            else text
        )

    def decode_all(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token ids to a string."""
        return pa.array(map(self.decode, id_arrays(id_lists)), pa.string())

    def _spell(self, ids: np.ndarray) -> str:
        raw_bytes = b"".join(self._spellings[ids].tolist())
        try:
            return raw_bytes.decode()
        except UnicodeDecodeError:
            return _INVALID_BYTE_PATTERN.sub(
                "\ufffd", raw_bytes.decode(errors="surrogateescape")
            )


class PieceCodec:
    """Exposes a model's encoder and decoder as column functions. Spark runs nested calls in one Python worker.

    Token ids are 16-bit integers if the vocabulary fits, and 32-bit otherwise.
    """

    def __init__(self, spark: SparkSession, model_path: str | None = None):
        model = read_model(spark, model_path)
        vocabulary = Vocabulary(model)
        self._encoder = cache_per_worker(
            spark, Encoder, model, vocabulary.whole_tokens()
        )
        self._decoder = cache_per_worker(spark, Decoder, model)
        self.sql_type, self._id_type = (
            ("smallint", np.int16)
            if len(vocabulary.pieces) <= 2**15
            else ("int", np.int32)
        )

    def encode(self, text: Column, framed: bool = True) -> Column:
        """Encode a non-null text column to token ids."""
        get_encoder = self._encoder
        id_type = self._id_type

        @F.arrow_udf(f"array<{self.sql_type}>")
        def encode_batch(texts: pa.Array) -> pa.Array:
            packed = [
                get_encoder().encode(value, framed) for value in texts.to_pylist()
            ]
            offsets = pa.array(
                accumulate((len(ids) // 4 for ids in packed), initial=0), pa.int32()
            )
            return pa.ListArray.from_arrays(
                offsets, np.frombuffer(b"".join(packed), np.int32).astype(id_type)
            )

        return encode_batch(text)

    def decode(self, ids: Column) -> Column:
        """Decode a column of token ids to text."""
        get_decoder = self._decoder

        @F.arrow_udf("string")
        def decode_batch(id_lists: pa.Array) -> pa.Array:
            return get_decoder().decode_all(id_lists)

        return decode_batch(ids)

    def round_trip(self, text: Column) -> Column:
        """Return a struct of the text's token ``ids``, including BOS and EOS, and the text ``decoded`` from them."""
        get_decoder = self._decoder

        @F.arrow_udf(f"ids array<{self.sql_type}>, decoded string")
        def with_decoded(id_lists: pa.Array) -> pa.Array:
            return pa.StructArray.from_arrays(
                [id_lists, get_decoder().decode_all(id_lists)], ["ids", "decoded"]
            )

        return with_decoded(self.encode(text))


def encode_texts(
    documents: DataFrame,
    model_path: str | None = None,
    text_col: str = "text",
    framed: bool = True,
) -> DataFrame:
    """Add an ``ids`` column of SentencePiece token ids, with BOS and EOS ids added if ``framed``.

    Null text is treated as empty, and text is never truncated. Out-of-vocabulary characters use byte fallback,
    and strings such as ``<s>`` are encoded as ordinary text. Duplicate rows are preserved, and an existing
    ``ids`` column is overwritten. Does not shuffle.
    """
    ids = PieceCodec(documents.sparkSession, model_path).encode(
        sanitize_text(text_col), framed
    )
    return with_struct_fields(documents, F.struct(ids.alias("ids")))


def encode_and_verify(
    documents: DataFrame, model_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Encode like ``encode_texts``, and add a ``lossless`` flag for whether the ids decode to the original text."""
    codec = PieceCodec(documents.sparkSession, model_path)

    # Send only a digest of the decoded text back to the JVM. It is held in ``lossless`` until the flag overwrites it.
    @F.arrow_udf(f"ids array<{codec.sql_type}>, lossless string")
    def hash_decoded(round_trips: pa.Array) -> pa.Array:
        digests = sha256_digests(
            round_trips.field("decoded").cast(pa.binary()).to_pylist()
        )
        return pa.StructArray.from_arrays(
            [round_trips.field("ids"), digests], ["ids", "lossless"]
        )

    encoded = with_struct_fields(
        documents, hash_decoded(codec.round_trip(sanitize_text(text_col)))
    )
    return encoded.withColumn(
        "lossless", F.col("lossless") == F.sha2(sanitize_text(text_col), 256)
    )


def decode_ids(
    df: DataFrame, model_path: str | None = None, ids_col: str = "ids"
) -> DataFrame:
    """Add a ``decoded`` column with the SentencePiece decoding of each row's token ids.

    Control ids are dropped, and each invalid UTF-8 byte becomes U+FFFD. A null list is treated as empty. Null and
    out-of-vocabulary ids decode as the unknown piece. An existing ``decoded`` column is overwritten.
    """
    return with_struct_fields(
        df,
        F.struct(
            PieceCodec(df.sparkSession, model_path)
            .decode(F.col(ids_col))
            .alias("decoded")
        ),
    )


def id_arrays(id_lists: pa.Array) -> list[np.ndarray]:
    """Convert each list of ids to a NumPy array. A null list becomes empty and a null id becomes -1."""
    ends = np.cumsum(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    return np.split(pc.list_flatten(id_lists).fill_null(-1).to_numpy(), ends)[:-1]


def sha256_digests(buffers: Iterable) -> pa.Array:
    """Return the lowercase hex SHA-256 digest of each buffer."""
    return pa.array(
        [hashlib.sha256(buffer).hexdigest() for buffer in buffers], pa.string()
    )
