"""Language identification using unigram models over a fixed vocabulary, marginalised over all segmentations.

Each language has its own distribution over the same subword pieces. A word's likelihood is the product of its piece
probabilities, summed over all segmentations with the forward algorithm. Training uses expectation
maximisation (EM), with expected piece counts from the forward-backward algorithm.

An extra "unknown" language has a uniform distribution over pieces. It is never predicted, but it absorbs the
probability mass of text that fits none of the trained languages, so that such text gets a low score.

Only lowercased runs of letters are scored, so digits, symbols and capitalisation carry no language signal.
Text without spaces is scored in full by splitting it into words of at most ``_MAX_WORD_LENGTH`` letters.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedwright.llm.batches import (
    BoundedCache,
    EncodedTokens,
    dictionary_encode_tokens,
    dictionary_encode_words,
    cache_per_worker,
    run_bounds,
)
from feedwright.llm.frames import (
    limit_arrow_batch_size,
    sanitize_text,
    with_struct_fields,
)
from feedwright.llm.vocabulary import Vocabulary, read_model
from feedwright.scratch import stage

UNDETERMINED = "und"

# Bounds the model size, since every worker holds the full piece-by-language matrix in memory.
MAX_LANGUAGES = 500

_MAX_WORD_LENGTH = 200
_LATTICE_CELLS = 400_000
_UNIFORM_SMOOTHING_WEIGHT = 0.01
_UNKNOWN_LANGUAGE_PRIOR = 0.001
# Byte fallback maps the bytes of out-of-vocabulary characters to the Private Use Area, which contains no letters.
_FIRST_BYTE_SYMBOL = 0xE000


@dataclass(frozen=True)
class LanguageModel:
    """Model parameters: ``log_priors`` per language and ``log_probabilities`` per ``vocabulary`` piece and language."""

    vocabulary: bytes
    languages: list[str]
    log_priors: np.ndarray
    log_probabilities: np.ndarray

    def with_unknown_language(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the log priors and log probabilities with the unknown language appended."""
        vocab_size = len(self.log_probabilities)
        log_priors = np.append(
            self.log_priors + np.log1p(-_UNKNOWN_LANGUAGE_PRIOR),
            np.log(_UNKNOWN_LANGUAGE_PRIOR),
        )
        return log_priors, np.column_stack(
            (self.log_probabilities, np.full(vocab_size, -np.log(vocab_size)))
        )


class Lattice:
    """Segmentation lattice for a batch of words. Nodes are positions between characters, and edges are pieces."""

    def __init__(
        self,
        starts: np.ndarray,
        ends: np.ndarray,
        piece_ids: np.ndarray,
        word_lengths: np.ndarray,
    ):
        self._starts = starts
        self._ends = ends
        self._pieces = piece_ids
        self._lasts = np.cumsum(word_lengths + 1) - 1
        self._firsts = self._lasts - word_lengths
        self._words = np.repeat(np.arange(len(word_lengths)), word_lengths + 1)[ends]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return the log-likelihood of each word under each language, marginalised over all segmentations."""
        return self._sweep(self._starts, self._ends, self._firsts, log_probabilities)[
            self._lasts
        ]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return the expected count of each piece under one language, weighted by ``word_counts``."""
        forward = self._sweep(self._starts, self._ends, self._firsts, log_probabilities)
        backward = self._sweep(self._ends, self._starts, self._lasts, log_probabilities)
        edge_log_probs = (
            forward[self._starts]
            + log_probabilities[self._pieces]
            + backward[self._ends]
        )
        edge_counts = (
            np.exp(edge_log_probs - forward[self._lasts][self._words])
            * word_counts[self._words]
        )
        return np.bincount(self._pieces, edge_counts, len(log_probabilities))

    def _sweep(
        self,
        sources: np.ndarray,
        targets: np.ndarray,
        origins: np.ndarray,
        weights: np.ndarray,
    ) -> np.ndarray:
        """Compute each node's log-sum-exp over all paths from its word's origin, vectorised across words."""
        log_sums = np.full((self._lasts[-1] + 1, *weights.shape[1:]), -np.inf)
        log_sums[origins] = 0
        steps = np.abs(targets - origins[self._words])
        order = np.argsort(steps * len(log_sums) + targets, kind="stable")
        sources = sources[order]
        targets = targets[order]
        piece_ids = self._pieces[order]
        for start, end in pairwise(run_bounds(steps[order]).tolist()):
            target_offsets = run_bounds(targets[start:end])[:-1]
            path_scores = log_sums[sources[start:end]] + weights[piece_ids[start:end]]
            log_sums[targets[start + target_offsets]] = np.logaddexp.reduceat(
                path_scores, target_offsets
            )
        return log_sums


class Segmenter:
    """Finds all vocabulary pieces in words, using byte fallback for out-of-vocabulary characters."""

    def __init__(self, model_bytes: bytes):
        vocabulary = Vocabulary(model_bytes)
        byte_symbol_ids = {
            chr(_FIRST_BYTE_SYMBOL + byte): piece_id
            for byte, piece_id in vocabulary.byte_ids.items()
        }
        self._known = vocabulary.ids
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._lengths = np.zeros(len(vocabulary.pieces), np.int64)
        for piece, piece_id in (vocabulary.ids | byte_symbol_ids).items():
            self._matcher.add_word(piece, piece_id)
            self._lengths[piece_id] = len(piece)
        self._matcher.make_automaton()

    def lattices(
        self, words: list[str], num_languages: int = 1
    ) -> Iterator[tuple[slice, Lattice]]:
        """Yield ``(word_slice, lattice)`` pairs, chunking ``words`` to bound the size of each lattice."""
        cumulative_cells = np.cumsum([len(word) + 2 for word in words]) * num_languages
        for start, end in pairwise(
            run_bounds(cumulative_cells // _LATTICE_CELLS).tolist()
        ):
            yield slice(start, end), self._lattice(words[start:end])

    def _lattice(self, words: list[str]) -> Lattice:
        # This Unicode noncharacter never appears in a word or piece, so it gives each word its own final node.
        separator = "\uffff"
        text = " " + f"{separator} ".join(words)
        if unknown_chars := set(text) - self._known.keys() - {separator}:
            byte_fallback = {
                ord(char): "".join(
                    chr(_FIRST_BYTE_SYMBOL + byte) for byte in char.encode()
                )
                for char in unknown_chars
            }
            text = text.translate(byte_fallback)
        end_indices, piece_ids = (
            np.fromiter(chain.from_iterable(self._matcher.iter(text)), np.int64)
            .reshape(-1, 2)
            .T
        )
        word_lengths = np.fromiter(map(len, text.split(separator)), np.int64)
        return Lattice(
            end_indices + 1 - self._lengths[piece_ids],
            end_indices + 1,
            piece_ids,
            word_lengths,
        )


class Scorer:
    """Scores texts against all languages. Word likelihoods are cached until the cache is full, with no eviction."""

    REMEMBERED_CELLS = 3_000_000

    def __init__(
        self, model_bytes: bytes, log_priors: np.ndarray, log_probabilities: np.ndarray
    ):
        self._segmenter = Segmenter(model_bytes)
        self._log_priors = log_priors
        self._log_probabilities = log_probabilities
        self._rows: dict[str, int] = {}
        self._remembered = np.zeros(
            (self.REMEMBERED_CELLS // max(len(log_priors), 4), len(log_priors))
        )

    def log_posteriors(self, texts: pa.Array) -> np.ndarray:
        """Return the log posterior probability of each language for each text."""
        tokens, words = _tokenize_letter_runs(texts)
        scores = np.empty((len(texts), len(self._log_priors)))
        for language_index, word_scores in enumerate(
            self._log_likelihoods(words.distinct.to_pylist()).T
        ):
            token_scores = np.bincount(
                words.owners, word_scores[words.codes], len(tokens.distinct)
            )
            scores[:, language_index] = np.bincount(
                tokens.owners, token_scores[tokens.codes], len(texts)
            )
        scores += self._log_priors
        return scores - np.logaddexp.reduce(scores, axis=1, keepdims=True)

    def _log_likelihoods(self, words: list[str]) -> np.ndarray:
        cache_rows = np.array([self._rows.get(word, -1) for word in words], np.int64)
        word_scores = self._remembered[cache_rows]
        cache_misses = np.flatnonzero(cache_rows < 0)
        for word_slice, lattice in self._segmenter.lattices(
            [words[i] for i in cache_misses], len(self._log_priors)
        ):
            word_scores[cache_misses[word_slice]] = lattice.log_likelihoods(
                self._log_probabilities
            )
        num_cached = len(self._rows)
        indices_to_cache = [
            i
            for i in cache_misses[: len(self._remembered) - num_cached].tolist()
            if len(words[i]) <= BoundedCache.LONGEST_KEY
        ]
        self._remembered[num_cached : num_cached + len(indices_to_cache)] = word_scores[
            indices_to_cache
        ]
        self._rows.update(
            (words[i], row) for row, i in enumerate(indices_to_cache, num_cached)
        )
        return word_scores


def train_language_model(
    labelled_df: DataFrame,
    model_path: str | None = None,
    documents_per_language: int = 2_000,
    iterations: int = 3,
    key_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
) -> LanguageModel:
    """Fit per-language piece probabilities over the fixed vocabulary of a SentencePiece model.

    Training uses the full text of a stratified sample, averaging up to ``documents_per_language`` rows per language.
    Sampling hashes both key and text, so keys may be null or non-unique. Rows with a null language or no letters
    contribute no words, and duplicate rows count once per occurrence. Without usable training data, the model has
    no languages. Raises ``ValueError`` if there are more than ``MAX_LANGUAGES`` languages.
    """
    spark = labelled_df.sparkSession
    vocabulary = read_model(spark, model_path)
    vocab_size = len(Vocabulary(vocabulary).pieces)
    sample_hash = F.xxhash64(key_col, text_col).alias("draw")
    training_df = labelled_df.select(
        F.col(lang_col).alias("lang"),
        sanitize_text(text_col).alias("text"),
        sample_hash,
    )
    word_counts_df, document_counts = _sample_word_counts(
        training_df.filter(F.col("lang").isNotNull()), documents_per_language
    )
    languages = sorted(
        row.lang for row in word_counts_df.select("lang").distinct().collect()
    )
    probabilities = np.full((vocab_size, len(languages)), 1 / vocab_size)
    get_segmenter = cache_per_worker(spark, Segmenter, vocabulary)
    for _ in range(iterations if languages else 0):
        counts = _expected_counts(
            word_counts_df, get_segmenter, languages, np.log(probabilities)
        )
        probabilities = (1 - _UNIFORM_SMOOTHING_WEIGHT) * counts / counts.sum(
            axis=0
        ) + _UNIFORM_SMOOTHING_WEIGHT / vocab_size
    priors = np.array([document_counts[language] for language in languages]) / max(
        sum(document_counts.values()), 1
    )
    return LanguageModel(vocabulary, languages, np.log(priors), np.log(probabilities))


def identify_languages(
    documents: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add the most likely language of each row's full text as ``lang_pred`` and its probability as ``score``.

    Only the text column is used. Null text or text without letters gets ``und`` with score 0, as does every row if
    the model has no languages. Text unlike any trained language gets the closest one, with a score near 0. Ties
    go to the language that sorts first. Duplicate rows are preserved, and existing columns with these names are
    overwritten. No shuffle is needed.
    """
    if not model.languages:
        return documents.withColumns(
            {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )
    get_scorer = cache_per_worker(
        documents.sparkSession, Scorer, model.vocabulary, *model.with_unknown_language()
    )
    languages = model.languages

    @F.arrow_udf("lang_pred string, score double")
    def predict_udf(texts: pa.Array) -> pa.Array:
        log_posteriors = get_scorer().log_posteriors(texts)[:, :-1]
        has_letter = pc.match_substring_regex(texts, r"\pL")
        predictions = pc.if_else(
            has_letter,
            pa.array(languages).take(log_posteriors.argmax(axis=1)),
            UNDETERMINED,
        )
        scores = pc.if_else(has_letter, np.exp(log_posteriors.max(axis=1)), 0.0)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])

    return with_struct_fields(documents, predict_udf(sanitize_text(text_col)))


def _tokenize_letter_runs(texts: pa.Array) -> tuple[EncodedTokens, EncodedTokens]:
    """Split texts into tokens on whitespace, then split each distinct token into lowercased runs of letters."""
    tokens = dictionary_encode_words(texts)
    chunked_tokens = pc.replace_substring_regex(
        pc.utf8_lower(tokens.distinct), f".{{{_MAX_WORD_LENGTH}}}", r"\0 "
    )
    return tokens, dictionary_encode_tokens(
        pc.split_pattern_regex(chunked_tokens, r"[^\pL\pM]+")
    )


def _sample_word_counts(
    df: DataFrame, documents_per_language: int
) -> tuple[DataFrame, dict[str, int]]:
    """Return the sample's ``count`` per ``lang`` and ``word``, and each language's document count before sampling."""
    document_counts = dict(
        df.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(document_counts) > MAX_LANGUAGES:
        raise ValueError(f"A language model holds at most {MAX_LANGUAGES} languages.")
    document_count_map = F.create_map(
        *map(F.lit, chain.from_iterable(document_counts.items()))
    ).cast("map<string, bigint>")

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                tokens, words = _tokenize_letter_runs(
                    batch["text"].filter(pc.equal(batch["lang"], language))
                )
                counts = np.bincount(
                    words.codes, np.bincount(tokens.codes)[words.owners]
                ).astype(np.int64)
                columns = [pa.repeat(language, len(counts)), words.distinct, counts]
                yield pa.record_batch(columns, ["lang", "word", "count"])

    sample_df = df.filter(
        F.pmod("draw", document_count_map[F.col("lang")]) < documents_per_language
    )
    partial_counts_df = limit_arrow_batch_size(sample_df).mapInArrow(
        count_words, "lang string, word string, count bigint"
    )
    word_counts_df = partial_counts_df.groupBy("lang", "word").agg(
        F.sum("count").alias("count")
    )
    return stage(word_counts_df, "language-words"), document_counts


def _expected_counts(
    word_counts_df: DataFrame,
    get_segmenter: Callable[[], Segmenter],
    languages: list[str],
    log_probabilities: np.ndarray,
) -> np.ndarray:
    """Run one E-step and return the expected count for each piece and language."""
    broadcast_log_probs = word_counts_df.sparkSession.sparkContext.broadcast(
        log_probabilities
    )

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros_like(broadcast_log_probs.value)
        for batch in batches:
            for language in batch["lang"].unique().to_pylist():
                language_batch = batch.filter(pc.equal(batch["lang"], language))
                language_index = languages.index(language)
                for word_slice, lattice in get_segmenter().lattices(
                    language_batch["word"].to_pylist()
                ):
                    word_counts = language_batch["count"].to_numpy()[word_slice]
                    counts[:, language_index] += lattice.expected_counts(
                        broadcast_log_probs.value[:, language_index], word_counts
                    )
        nonzero_indices = np.flatnonzero(counts)
        yield pa.record_batch(
            {"cell": nonzero_indices, "count": counts.flat[nonzero_indices]}
        )

    totals = (
        word_counts_df.mapInArrow(count_pieces, "cell bigint, count double")
        .groupBy("cell")
        .sum("count")
        .toArrow()
    )
    counts = np.zeros_like(log_probabilities)
    counts.flat[totals[0].to_numpy()] = totals[1].to_numpy()
    return counts
