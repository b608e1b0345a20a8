import math
import zlib
from collections import Counter

import numpy as np
import pytest

from feedwright.llm import queries
from feedwright.llm.language_id import (
    Segmenter,
    identify_languages,
    train_language_model,
)
from feedwright.llm.vocabulary import Vocabulary
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import generate_text

# Synthetic languages. The last one uses an out-of-vocabulary script.
SYLLABLES = {
    "aa": "ba ke di lo mu",
    "bb": "sch ung ei ker lo",
    "cc": "ми ро да ку",
    "dd": "𐌰𐌱 𐌲 𐌳𐌴",
}
WORDS = ["a", "nation", "unbelievable", "aaaaaaaaaa", "мир"]


def segmentations(text: str, piece_ids: dict[str, int]) -> list[list[int]]:
    if not text:
        return [[]]
    prefix_lengths = [
        length for length in range(1, len(text) + 1) if text[:length] in piece_ids
    ]
    return [
        [piece_ids[text[:length]], *rest]
        for length in prefix_lengths
        for rest in segmentations(text[length:], piece_ids)
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (n, generate_text(n, 60, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for n in range(20)
    ]
    rows += [
        (None, None, "aa"),
        (98, "123", "no-letters"),
        (99, "unlabelled", None),
        rows[0],
    ]
    return train_language_model(
        make_df(spark, rows, "doc_id bigint, text string, lang string"),
        documents_per_language=9,
    )


def test_lattice_matches_brute_force_segmentation(library):
    model_proto = library.serialized_model_proto()
    piece_ids = Vocabulary(model_proto).ids
    probabilities = np.random.default_rng(1).dirichlet(np.ones(32000), 2).T
    [(_, lattice)] = Segmenter(model_proto).lattices(WORDS)
    likelihoods, counts = [], Counter()
    for word_count, word in enumerate(WORDS, 1):
        paths = segmentations(f" {word}", piece_ids)
        likelihoods.append(sum(probabilities[path].prod(axis=0) for path in paths))
        for path in paths:
            for piece in path:
                counts[piece] += (
                    word_count * probabilities[path, 0].prod() / likelihoods[-1][0]
                )
    np.testing.assert_allclose(
        lattice.log_likelihoods(np.log(probabilities)), np.log(likelihoods)
    )
    lattice_counts = lattice.expected_counts(
        np.log(probabilities[:, 0]), np.arange(1, len(WORDS) + 1)
    )
    np.testing.assert_allclose(
        lattice_counts, [counts[piece] for piece in range(32000)]
    )


def test_accuracy_on_held_out_sample_documents(spark, sample_dir, sample_documents):
    predictions = collect_sorted_rows(queries.predicted_languages(spark, sample_dir))
    assert [row[1] for row in predictions] == [
        zlib.crc32(b"%d" % document["doc_id"]) % 4 == 2 for document in sample_documents
    ]
    is_correct = [
        row[2] == document["lang"]
        for row, document in zip(predictions, sample_documents, strict=True)
        if row[1]
    ]
    assert np.mean(is_correct) >= 0.97 and all(0 <= row[3] <= 1 for row in predictions)


def test_handles_edge_case_texts_and_column_name_collisions(spark, model):
    cases = [
        (generate_text(100, 8, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    cases += [
        (None, "und"),
        ("", "und"),
        ("12 + 34 = 😀 \u0301", "und"),
        ("SCHUNG!! EIKER$$$", "bb"),
        cases[0],
    ]
    cases += [
        (
            f"{generate_text(1, 500, SYLLABLES['bb'])} {generate_text(2, 200_000, SYLLABLES['aa'])}",
            "aa",
        )
    ]
    cases += [("миро" * 500_000, "cc")]
    df = make_df(
        spark,
        [(n, text, "x") for n, (text, _) in enumerate(cases)],
        "record int, text string, score string",
    )
    predictions = collect_sorted_rows(
        identify_languages(df, model), "record", "lang_pred", "score"
    )
    assert model.languages == list(SYLLABLES)
    assert [lang for _, lang, _ in predictions] == [lang for _, lang in cases]
    assert all(
        math.isclose(score, lang != "und", abs_tol=0.01)
        for _, lang, score in predictions
    )
    assert collect_sorted_rows(
        identify_languages(df.filter("text IS NULL"), model), "lang_pred"
    ) == [("und",)]


def test_unseen_language_gets_known_label_with_low_score(spark, model):
    unseen_texts = [
        "The committee will publish its findings next week. " * repeats
        for repeats in (1, 5000)
    ]
    unseen_texts += [
        "Η επιτροπή θα δημοσιεύσει τα πορίσματα",
        generate_text(1, 40, "xq zv wj qf hx"),
    ]
    mixed_text = f"{generate_text(100, 60, SYLLABLES['bb'])} {unseen_texts[0]}"
    df = make_df(
        spark,
        list(enumerate([*unseen_texts, mixed_text])),
        "doc_id bigint, text string",
    )
    *unseen_predictions, mixed_prediction = collect_sorted_rows(
        identify_languages(df, model), "doc_id", "lang_pred", "score"
    )
    assert all(
        lang in SYLLABLES and 0 <= score < 0.01 for _, lang, score in unseen_predictions
    )
    assert mixed_prediction == (4, "bb", pytest.approx(1))


def test_predicts_undetermined_without_training_labels(spark):
    df = make_df(
        spark, [(1, "some words", None)], "doc_id bigint, text string, lang string"
    )
    assert collect_sorted_rows(
        identify_languages(df, train_language_model(df)), "lang_pred", "score"
    ) == [("und", 0.0)]


def test_samples_languages_with_duplicate_doc_ids(spark):
    rows = [
        (7, generate_text(n, 20, SYLLABLES[lang]), lang)
        for lang in ("aa", "bb")
        for n in range(500)
    ]
    labelled_df = make_df(spark, rows, "doc_id bigint, text string, lang string")
    assert train_language_model(
        labelled_df, documents_per_language=20, iterations=1
    ).languages == ["aa", "bb"]
