"""Suffix array utilities for finding token sequences shared by multiple pages."""

import numpy as np


def suffix_array(tokens: np.ndarray) -> np.ndarray:
    """Return the start positions of all suffixes in lexicographic order, using prefix doubling.

    Each iteration sorts only the suffixes that are still tied, so input with few long repeats converges quickly.
    """
    size = len(tokens)
    order, tied = np.arange(size), np.arange(size)
    ranks = np.zeros(size + 1, np.int64)
    keys, prefix_length = tokens, 1
    while len(tied):
        key_order = np.argsort(keys)
        order[tied], keys = order[tied][key_order], keys[key_order]
        is_run_start = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        ranks[order[tied]] = np.maximum.accumulate(
            np.where(is_run_start[:-1], tied + 1, 0)
        )
        tied = tied[~(is_run_start[:-1] & is_run_start[1:])]
        keys = (
            ranks[order[tied]] * (size + 1)
            + ranks[np.minimum(order[tied] + prefix_length, size)]
        )
        prefix_length *= 2
    return order


def window_support(
    tokens: np.ndarray, doc_indices: np.ndarray, width: int
) -> np.ndarray:
    """Count the distinct documents containing the ``width``-token window starting at each position (at least 1).

    Tokens and document indices must be non-negative. Suffixes that start with the same window are adjacent in the
    suffix array.
    """
    size = len(tokens)
    order = suffix_array(tokens)
    padded = np.concatenate((tokens, -np.arange(1, width + 1)))
    matches = np.arange(1, size)
    for offset in range(width):
        matches = matches[
            padded[order[matches] + offset] == padded[order[matches - 1] + offset]
        ]
    is_interval_start = np.ones(size, bool)
    is_interval_start[matches] = False
    is_repeated = ~is_interval_start
    is_repeated[matches - 1] = True

    interval_ids = np.cumsum(is_interval_start[is_repeated])
    starts = order[is_repeated]
    n_docs = doc_indices.max(initial=0) + 1
    pairs = np.sort(interval_ids * n_docs + doc_indices[starts])
    support = np.ones(size, np.int64)
    support[starts] = np.bincount(pairs[np.diff(pairs, prepend=-1) != 0] // n_docs)[
        interval_ids
    ]
    return support


def covering_max(window_values: np.ndarray, width: int) -> np.ndarray:
    """Return, for each token, the maximum value over all ``width``-token windows that contain it."""
    rolling_max = window_values.copy()
    for offset in range(1, width):
        np.maximum(
            rolling_max[offset:], window_values[:-offset], out=rolling_max[offset:]
        )
    return rolling_max
