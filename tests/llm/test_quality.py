import math
import random
import re
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest

from feedwright.llm import queries
from feedwright.llm.quality import (
    QualityPolicy,
    Rule,
    binomial_upper_bound,
    calibrate_cutoffs,
    apply_quality_rules,
)
from tests.builders import make_df, collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, write_corpus, generate_text

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def reference_signals(text: str) -> tuple:
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols, base_failed = len(re.findall("[#*$%&|<>]", text)), len(
        words
    ) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


@pytest.mark.parametrize(
    ("failures", "trials"), [(0, 1), (0, 90), (3, 40), (250, 900), (39, 40)]
)
def test_binomial_upper_bound_is_exact(failures, trials):
    rate = binomial_upper_bound(failures, trials, 0.01)
    tail_probability = sum(
        math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
        for n in range(failures + 1)
    )
    assert tail_probability == pytest.approx(0.01, rel=1e-6)


def test_binomial_upper_bound_edge_cases():
    assert binomial_upper_bound(0, 0, 0.05) == binomial_upper_bound(7, 7, 0.05) == 1
    assert binomial_upper_bound(10**7, 10**9, 0.05) == pytest.approx(
        0.01 + 1.645 * math.sqrt(0.0099 / 1e9), abs=1e-7
    )


def test_signals_match_reference_and_low_quality_documents_are_rejected(
    spark, tmp_path, sample_documents
):
    rng = random.Random(5)
    # The first three transforms deliberately degrade the synthetic text.
    transforms = [
        str.upper,
        lambda text: text.replace(" ", " | "),
        lambda text: text.replace(" ", "$$$ "),
        str,
        str,
        str,
    ]
    documents = [
        (n, transforms[n % 6](generate_text(n, 80)), [None, "aa"][n // 600])
        for n in range(1200)
    ]
    labels = [(n, int(n % 6 >= 3)) for n in range(1200) if n % 7] + [
        (3, 1),
        (7, None),
        (None, 0),
    ]
    random_texts = [
        "".join(rng.choices(["a", "b", "<", " ", " ", "\n", "\r\n"], k=size))
        for size in range(300)
    ]
    unlabelled_texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        generate_text(1, 300_000),
        "a " * 50_000,
        *(doc["text"] for doc in sample_documents),
    ]
    documents += [
        (2000 + n, text, "unlabelled") for n, text in enumerate(unlabelled_texts)
    ]
    documents += [documents[-1]]

    actual = collect_sorted_rows(
        queries.quality_verdicts(
            spark, write_corpus(tmp_path, documents=documents, labels=labels)
        )
    )
    assert [row[:7] for row in actual] == [
        (n, *reference_signals(text or "")) for n, text, _ in documents
    ]
    assert [row[7] for row in actual[:1200]] == [n % 6 >= 3 for n in range(1200)]
    assert [row[8] for row in actual[:4]] == ["shouting", "symbols", "symbols", None]
    assert all(kept != base_failed for *_, base_failed, kept, _ in actual[1200:])


def test_false_rejection_rate_is_bounded_when_classes_overlap(spark):
    """Most labelled texts are bad and their signals overlap with good ones, so an unconstrained cutoff is too strict."""
    rng, n_docs = np.random.default_rng(6), 40_000
    is_good = rng.random(n_docs) < 0.3
    strata = rng.choice(["a", "b", "few"], n_docs, p=[0.6, 0.398, 0.002])
    is_elevated = rng.random(n_docs) < np.where(is_good, 0.2, 0.9)
    signal_values = is_elevated * rng.uniform(0, 10, n_docs) + 100 * (strata == "b")
    rows = [
        (n, str(strata[n]), float(signal_values[n]), 100, 0, "own")
        for n in range(n_docs)
    ]
    signals_df = make_df(
        spark,
        rows,
        "doc_id long, lang string, x double, n_words long, n_repeat_words long, limits string",
    )
    labels_df = make_df(
        spark,
        [(n, int(is_good[n])) for n in range(n_docs // 2)],
        "doc_id long, quality int",
    )
    policy = QualityPolicy(rules=[Rule("high", "x", 0.01)])

    cutoffs_df = calibrate_cutoffs(signals_df, labels_df, policy)
    bounds = dict(collect_sorted_rows(cutoffs_df, "stratum", "false_rejection_bound"))
    assert set(bounds) == {"a", "b"} and max(bounds.values()) <= 0.05
    verdicts = collect_sorted_rows(
        apply_quality_rules(signals_df, cutoffs_df, policy), "doc_id", "kept", "limits"
    )
    is_kept = np.array([row[1] for row in verdicts])
    is_holdout = np.arange(n_docs) >= n_docs // 2
    unconstrained_df = calibrate_cutoffs(
        signals_df, labels_df, replace(policy, max_false_rejection=0.5)
    )
    unconstrained_rates = dict(
        collect_sorted_rows(
            unconstrained_df.selectExpr("stratum", "good_rejected / good")
        )
    )
    for stratum in bounds:
        assert 0.95 <= is_kept[is_holdout & is_good & (strata == stratum)].mean() < 1
        assert (
            is_kept[is_holdout & ~is_good & (strata == stratum)].mean()
            < is_kept[is_holdout & is_good & (strata == stratum)].mean()
        )
        assert unconstrained_rates[stratum] > 0.05
    assert is_kept[strata == "few"].all() and {row[2] for row in verdicts} == {"own"}
