"""Per-document text statistics used by the quality rules."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.batches import (
    EncodedTokens,
    dictionary_encode_tokens,
    dictionary_encode_words,
)
from feedwright.llm.frames import sanitize_text, with_struct_fields

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_upper_words",
    "n_letter_words",
)


def with_text_signals(documents: DataFrame, text_col: str = "text") -> DataFrame:
    """Add the ``SIGNALS`` columns, computed over the full text. All counts are 0 for null or empty text.

    Words are split on ASCII whitespace, and ``word_chars`` counts their code points. ``n_symbols`` counts the
    characters ``#*$%&|<>``. ``n_dup_lines`` counts non-blank lines that equal an earlier line. ``n_repeat_words``
    counts words in a trigram that occurs more than once in the text. ``n_upper_words`` counts words with uppercase
    but no lowercase letters, and ``n_letter_words`` counts words with at least one letter.

    Duplicate rows are preserved, and existing columns with the same names are overwritten.
    """

    @F.arrow_udf(", ".join(f"{name} bigint" for name in SIGNALS))
    def compute_signals(texts: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(_count(texts), SIGNALS)

    return with_struct_fields(documents, compute_signals(sanitize_text(text_col)))


def _count(texts: pa.Array) -> list[np.ndarray]:
    words = dictionary_encode_words(texts)

    def count_per_doc(
        doc_indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(doc_indices, weights, len(texts)).astype(np.int64)

    def sum_over_words(values_by_code: pa.Array) -> np.ndarray:
        return count_per_doc(
            words.owners, values_by_code.cast(pa.int64()).to_numpy()[words.codes]
        )

    return [
        count_per_doc(words.owners),
        sum_over_words(pc.utf8_length(words.distinct)),
        sum_over_words(pc.count_substring_regex(words.distinct, "[#*$%&|<>]")),
        count_per_doc(_duplicate_line_doc_indices(texts)),
        count_per_doc(words.owners[_in_repeated_window(words, 3)]),
        sum_over_words(pc.utf8_is_upper(words.distinct)),
        sum_over_words(pc.match_substring_regex(words.distinct, r"\pL")),
    ]


def _duplicate_line_doc_indices(texts: pa.Array) -> np.ndarray:
    lines = dictionary_encode_tokens(pc.split_pattern(texts, "\n"))
    has_word = ~pc.ascii_is_space(lines.distinct).to_numpy(zero_copy_only=False)[
        lines.codes
    ]
    doc_indices = lines.owners[has_word]
    return np.delete(
        doc_indices,
        np.unique(
            _factorize_pairs(doc_indices, lines.codes[has_word]), return_index=True
        )[1],
    )


def _in_repeated_window(words: EncodedTokens, width: int) -> np.ndarray:
    starts = np.flatnonzero(
        words.owners[width - 1 :]
        == words.owners[: max(len(words.owners) - width + 1, 0)]
    )
    window_codes = words.owners[starts]
    # Extend the windows one word at a time, pruning any that become unique within their document.
    for offset in range(width):
        window_codes = _factorize_pairs(window_codes, words.codes[starts + offset])
        is_repeated = np.bincount(window_codes)[window_codes] > 1
        starts = starts[is_repeated]
        window_codes = window_codes[is_repeated]
    is_covered = np.zeros(len(words.codes), bool)
    for offset in range(width):
        is_covered[starts + offset] = True
    return is_covered


def _factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode ``(left, right)`` pairs as dense integer codes, with one code per distinct pair."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )
