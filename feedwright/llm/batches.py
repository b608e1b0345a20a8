"""Helpers for Python workers: per-worker caching and dictionary encoding of text."""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession


def cache_per_worker(spark: SparkSession, factory: Callable, *args) -> Callable:
    """Return a getter for use in tasks that lazily computes ``factory(*args)`` once per Python worker.

    The arguments are broadcast, so they must be bounded in size and use only built-in or NumPy types.
    """
    broadcast = spark.sparkContext.broadcast({"data": args})

    def get_or_create():
        worker_state = broadcast.value
        if "built" not in worker_state:
            worker_state["built"] = factory(*worker_state["data"])
        return worker_state["built"]

    return get_or_create


class BoundedCache(dict):
    """A dict that memoises ``compute(key)``. Only short keys are cached, and all entries are evicted when full."""

    LONGEST_KEY = 48

    def __init__(self, compute: Callable, capacity: int = 600_000):
        super().__init__()
        self.compute, self.capacity = compute, capacity

    def __missing__(self, key):
        value = self.compute(key)
        if len(key) <= self.LONGEST_KEY:
            if len(self) >= self.capacity:
                self.clear()
            self[key] = value
        return value


class EncodedTokens(NamedTuple):
    """Dictionary-encoded tokens for a batch of texts, in input order.

    For each token, ``owners`` holds its source row index and ``codes`` its index in the ``distinct`` dictionary.
    """

    owners: np.ndarray
    codes: np.ndarray
    distinct: pa.Array


def dictionary_encode_tokens(token_lists: pa.Array) -> EncodedTokens:
    """Flatten a list array and dictionary-encode its non-empty strings."""
    tokens = pc.list_flatten(token_lists)
    is_non_empty = pc.greater(pc.binary_length(tokens), 0)
    encoded = tokens.filter(is_non_empty).dictionary_encode()
    row_indices = pc.list_parent_indices(token_lists).filter(is_non_empty)
    return EncodedTokens(
        row_indices.to_numpy(), encoded.indices.to_numpy(), encoded.dictionary
    )


def dictionary_encode_words(texts: pa.Array) -> EncodedTokens:
    """Split texts on ASCII whitespace and dictionary-encode the words."""
    return dictionary_encode_tokens(pc.ascii_split_whitespace(texts))


def run_bounds(keys: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of consecutive equal keys, followed by the end offset of the last run."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1], [True])))
