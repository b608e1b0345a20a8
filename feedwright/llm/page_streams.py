"""Tokenise a host's pages into one stream and count the distinct pages that contain each token window."""

from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

from feedwright.llm.batches import dictionary_encode_words, run_bounds
from feedwright.llm.suffix_arrays import covering_max, window_support

# Sentinel hash for a window present on every page, so its count is the number of distinct pages.
EVERY_PAGE = 0

_PAGE_END_SENTINEL = np.uint64(1 << 63)
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)
_TABLE_BITS = 19


class PageStream:
    """A token stream built from the words of text blocks, given each block's slot, page number and edition number.

    Each block is wrapped in its slot's token, and each page ends with a unique sentinel. A window is ``width``
    consecutive tokens. Pages of one edition share an article and count once. ``block_of`` maps each word to its block.
    """

    def __init__(
        self,
        texts: list[str],
        slots: list[int],
        pages: np.ndarray,
        editions: np.ndarray,
        width: int,
    ):
        self.block_of, word_codes, self._words = dictionary_encode_words(
            pa.array(texts, pa.large_string())
        )
        self._slots, slot_codes = np.unique(
            np.array(slots, np.uint64), return_inverse=True
        )
        self._first_page_end = len(self._words) + len(self._slots)
        self._width = width
        offsets = 2 * np.arange(len(texts)) + pages + 1
        bounds = run_bounds(self.block_of)
        self._places = np.arange(len(word_codes)) + offsets[self.block_of]
        slot_positions = np.stack((bounds[:-1] + offsets - 1, bounds[1:] + offsets))
        self._tokens = np.arange(slot_positions.max() + 2) + self._first_page_end
        self._tokens[self._places], self._tokens[slot_positions] = (
            word_codes,
            slot_codes + len(self._words),
        )
        self._editions = np.zeros(len(self._tokens), np.int64)
        self._editions[self._places], self._editions[slot_positions] = (
            editions[self.block_of],
            editions,
        )

    def window_hashes(self) -> np.ndarray:
        """Return the hash of every window that does not cross a page boundary."""
        return self._hashes[self._within_page]

    def sightings(
        self, hashes: np.ndarray, is_shared: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count the editions containing each of the sorted ``hashes``, excluding editions shared with other streams.

        For the editions flagged in ``is_shared``, also return ascending indices into ``hashes`` and each one's edition.
        """
        is_match, hash_idx = self._find(hashes)
        # The suffix array only needs the tokens in matching windows, so collapse each gap to one unique separator.
        covered = covering_max(is_match, self._width)
        positions = np.flatnonzero(covered | np.roll(covered, 1))
        tokens = np.where(
            covered[positions],
            self._tokens[positions],
            positions + self._first_page_end,
        )
        counts = np.zeros(len(hashes), np.int64)
        editions = self._editions[is_match]
        counts[hash_idx] = window_support(
            tokens, self._editions[positions], self._width
        )[is_match[positions]]
        pairs = np.sort((hash_idx * len(is_shared) + editions)[is_shared[editions]])
        hash_idx, editions = np.divmod(pairs[run_bounds(pairs)[:-1]], len(is_shared))
        return counts - np.bincount(hash_idx, minlength=len(hashes)), hash_idx, editions

    def repeats(
        self, pages: int, host_counts: tuple[np.ndarray, np.ndarray] | None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the highest support of any window covering each word, as a page count and a fraction of ``pages``.

        If the host has pages outside this stream, ``host_counts`` overrides the local counts. It holds the sorted
        hashes of possibly repeated windows, starting with ``EVERY_PAGE``, and their distinct page counts.
        """
        if host_counts is None:
            support = window_support(self._tokens, self._editions, self._width)
        else:
            hashes, page_counts = host_counts
            is_match, hash_idx = self._find(hashes)
            support = np.ones(len(is_match), np.int64)
            pages = page_counts[0]
            support[is_match] = page_counts[hash_idx]
        support = covering_max(support, self._width)[self._places]
        return support, support / pages

    def _find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a mask of window starts that match the sorted ``hashes``, and each match's index in ``hashes``."""
        # Prefilter on the leading hash bits so that most positions skip the binary search.
        prefix_table = np.zeros(1 << _TABLE_BITS, bool)
        shift = 64 - _TABLE_BITS
        prefix_table[hashes >> shift] = True
        is_match = prefix_table[self._hashes >> shift] & self._within_page
        candidates = np.flatnonzero(is_match)
        hash_idx = np.searchsorted(hashes, self._hashes[candidates]) % len(hashes)
        is_match[candidates] = hashes[hash_idx] == self._hashes[candidates]
        return is_match, hash_idx[is_match[candidates]]

    @cached_property
    def _within_page(self) -> np.ndarray:
        return ~covering_max(self._tokens[::-1] >= self._first_page_end, self._width)[
            ::-1
        ]

    @cached_property
    def _hashes(self) -> np.ndarray:
        """The polynomial hash of the window at each position, consistent across streams."""
        word_bytes = self._words.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        word_hashes = np.fromiter(
            map(xxhash.xxh64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )
        token_hashes = np.concatenate((word_hashes, self._slots, [_PAGE_END_SENTINEL]))[
            np.minimum(self._tokens, self._first_page_end)
        ]
        hashes = np.ones(len(token_hashes), np.uint64)
        padded = np.pad(token_hashes, (0, self._width))
        for offset in range(self._width):
            hashes *= _HASH_BASE
            hashes += padded[offset : offset + len(token_hashes)]
        return hashes
