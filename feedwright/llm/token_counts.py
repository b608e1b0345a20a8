"""Exact token counting without materializing the tokens.

Before reading any text, BPE is run on each vocabulary piece to determine which ones encode as a single token.
Pre-tokens in that set are counted with a lookup, so only the rest need BPE merging.
"""

from itertools import filterfalse

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.batches import BoundedCache, cache_per_worker
from feedwright.llm.frames import sanitize_text, with_struct_fields
from feedwright.llm.vocabulary import Vocabulary, read_model


class TokenCounter:
    """Counts tokens, skipping BPE for ``whole_tokens``, the pieces verified to encode as a single token."""

    def __init__(self, model: bytes, whole_tokens: frozenset[str]):
        self._vocabulary = Vocabulary(model)
        self._whole_tokens = whole_tokens
        self._merged_lengths = BoundedCache(self._merged_length)

    def count(self, text: str) -> tuple[int, int]:
        """Return the total token count and the number of tokens that needed no BPE merging."""
        n_whole = n_merged = 0
        for pre_tokens in self._vocabulary.pre_tokens(text):
            to_merge = list(filterfalse(self._whole_tokens.__contains__, pre_tokens))
            n_whole += len(pre_tokens) - len(to_merge)
            n_merged += sum(map(self._merged_lengths.__getitem__, to_merge))
        return n_whole + n_merged, n_whole

    def _merged_length(self, pre_token: str) -> int:
        piece_ids = self._vocabulary.ids
        return sum(
            1 if piece in piece_ids else len(piece.encode())
            for piece in self._vocabulary.merge(pre_token)
        )


def count_tokens(
    documents: DataFrame, model_path: str | None = None, text_col: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the SentencePiece token count, and ``n_whole_tokens``, the number counted by lookup.

    BOS and EOS tokens are not added, and strings such as ``<s>`` are treated as plain text. Null or empty text has
    zero tokens, and long text is never truncated. Duplicate rows are preserved, and existing columns with the same
    names are overwritten. No shuffle is required.
    """
    spark = documents.sparkSession
    model = read_model(spark, model_path)
    get_counter = cache_per_worker(
        spark, TokenCounter, model, Vocabulary(model).whole_tokens()
    )

    @F.arrow_udf("n_tokens bigint, n_whole_tokens bigint")
    def compute_token_counts(texts: pa.Array) -> pa.Array:
        result_type = pa.struct({"n_tokens": pa.int64(), "n_whole_tokens": pa.int64()})
        return pa.array(map(get_counter().count, texts.to_pylist()), result_type)

    return with_struct_fields(documents, compute_token_counts(sanitize_text(text_col)))
